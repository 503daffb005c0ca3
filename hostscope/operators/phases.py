"""Phases of steady behaviour in a host's crawl history.

The crawls of a host are cut into phases so that the shares of its status
buckets change little inside a phase.  Every phase costs a fixed amount, which
keeps noise from making phases of its own, and the cheapest of all ways to cut
is found by dynamic programming.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostscope.functions.metrics import pct_half_up
from hostscope.operators.build import CAPTURE_COLUMNS
from hostscope.operators.quality import dedupe_index
from hostscope.schema import CRAWL, KEY


def cut_into_phases(shares: np.ndarray, phase_cost: int) -> np.ndarray:
    """The phase, from 1, of every row of many series (series, rows, shares) of equal length.

    A phase also costs the distance of its values from their medians.  Of
    equally cheap ways the one with fewest phases counts, then the one whose
    second phase starts first, then its third, and so on.
    """
    series, rows, _ = shares.shape
    cost = np.zeros((series, rows + 1), dtype=np.int64)  # of the rows from here to the end
    phases = np.zeros((series, rows + 1), dtype=np.int64)
    following = np.zeros((series, rows), dtype=np.int64)  # where the next phase starts
    for first in range(rows - 1, -1, -1):
        options = []
        for end in range(first + 1, rows + 1):
            part = np.sort(shares[:, first:end], axis=1)
            half = (end - first) // 2
            spread = part[:, end - first - half:].sum(axis=(1, 2)) - part[:, :half].sum(axis=(1, 2))
            options.append(((spread + phase_cost + cost[:, end]) * (rows + 1) + phases[:, end] + 1) * (rows + 1) + end)
        best = np.min(options, axis=0)
        following[:, first] = best % (rows + 1)
        phases[:, first] = best // (rows + 1) % (rows + 1)
        cost[:, first] = best // (rows + 1) ** 2
    out = np.ones((series, rows), dtype=np.int64)
    start = following[:, 0].copy()
    for row in range(1, rows):
        new = start == row
        out[:, row] = out[:, row - 1] + new
        start[new] = following[new, row]
    return out


def host_phases(idx: DataFrame, min_captures: int = 20, phase_cost: int = 50) -> DataFrame:
    """Every host's phases with their first and last crawl and the sums of their captures.

    Crawls with fewer than ``min_captures`` page captures say too little and
    are left out.
    """
    count = lambda c: F.greatest(F.coalesce(F.col(c).cast("long"), F.lit(0)), F.lit(0)).alias(c)
    rows = dedupe_index(idx, CAPTURE_COLUMNS).select(CRAWL, KEY, *map(count, CAPTURE_COLUMNS))
    rows = rows.withColumn("captures", sum(map(F.col, CAPTURE_COLUMNS[1:]), F.col(CAPTURE_COLUMNS[0]))).where(F.col("captures") >= min_captures)
    shares = F.array(*[pct_half_up(F.col(c), F.col("captures")) for c in CAPTURE_COLUMNS])
    kept = F.struct(CRAWL, shares.alias("shares"), "captures", "fetch_200", "fetch_redirPerm", "fetch_gone")
    hosts = rows.groupBy(KEY).agg(F.sort_array(F.collect_list(kept)).alias("rows"))

    @F.pandas_udf("array<int>")
    def phase(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = [None] * len(batch)
            sizes = batch.map(len)
            for size in sizes.unique():
                at = np.flatnonzero(sizes == size)
                found = cut_into_phases(np.stack(batch.iloc[at].to_list()).reshape(len(at), -1, len(CAPTURE_COLUMNS)), phase_cost)
                for n, row in zip(at, found):
                    out[n] = row.tolist()
            yield pd.Series(out, dtype=object)

    numbered = hosts.withColumn("phases", phase(F.flatten(F.transform("rows", lambda r: r.shares))))
    return (numbered.select(KEY, F.explode(F.arrays_zip("rows", "phases")).alias("r")).select(KEY, F.col("r.phases").alias("phase"), "r.rows.*")
            .groupBy(KEY, "phase").agg(F.min(CRAWL).alias("first_crawl"), F.max(CRAWL).alias("last_crawl"), F.count("*").alias("crawls"),
                                       *[F.sum(c).alias(c) for c in ("captures", "fetch_200", "fetch_redirPerm", "fetch_gone")]))
