"""Score the quality of texts from their statistics.

A text is reduced to a few statistics of its characters, words and lines.
Random Fourier features of the standardised statistics approximate a Gaussian
kernel, ridge regression on them gives a raw score, and isotonic regression
turns that into the share of good texts among those that score alike.

The fit uses every labelled row: each task sums its part of the normal
equations, Spark adds the parts up, and the driver only solves a system of
``COMPONENTS`` unknowns and smooths a histogram of ``BINS`` bins.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hostscope.llm.tables import documents, held_out, labels, training_rows
from hostscope.session import checkpoint_root

THRESHOLD = 0.3
COMPONENTS = 160
BINS = 400
RIDGE = 1e-3
STATISTICS = ["log_chars", "upper", "digits", "spaces", "marks", "symbols", "repeated_marks", "symbol_starts",
              "word_length", "adjacent_repeats", "distinct_words", "line_length", "distinct_lines"]

# Classes of bytes: 1 lower-case letters and non-ASCII, 2 upper case, 3 digits, 4 white space,
# 5 marks usual in prose, 6 other symbols.
BYTE_CLASS = np.full(256, 6, dtype=np.uint8)
BYTE_CLASS[128:] = 1
for _chars, _class in ((b"abcdefghijklmnopqrstuvwxyz", 1), (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 2), (b"0123456789", 3),
                       (b" \t\r\n", 4), (b".,;:'\"?!()-", 5)):
    BYTE_CLASS[list(_chars)] = _class


def statistics(text: str) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``; zeros for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * len(STATISTICS)
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    kind = BYTE_CLASS[raw]
    size, count = len(raw), np.bincount(kind, minlength=7)
    mark = kind[1:] >= 5
    lines = [x for x in text.split("\n") if x]
    n = len(words)
    return [
        np.log1p(len(text)),
        count[2] / (count[1] + count[2] + 1),
        count[3] / size,
        count[4] / size,
        count[5] / n,
        min(count[6] / n, 4.0),
        np.count_nonzero(mark & (raw[1:] == raw[:-1])) / n,
        np.count_nonzero((kind[1:] == 6) & (kind[:-1] == 4)) / n,
        min(len(text) / n, 40.0),
        sum(map(operator.eq, words, islice(words, 1, None))) / n,
        len(set(words)) / n ** 0.85,
        np.log1p(n / len(lines)),
        len(set(lines)) / len(lines),
    ]


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def statistics_of(texts: pd.Series) -> pd.Series:
    return pd.Series([statistics(t) for t in texts])


@dataclass(frozen=True)
class QualityModel:
    """Scaling of the statistics, the random features, their weights and the calibration curve."""
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    share: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        wave = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.concatenate([wave, np.ones((len(z), 1))], axis=1)

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.edges, self.share)


def isotonic(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Non-decreasing shares good/total with the least squared error (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for g, t in zip(good, total):
        blocks.append([g, t, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g2, t2, n2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g2, blocks[-1][1] + t2, blocks[-1][2] + n2]
    return np.concatenate([np.full(int(n), g / t) for g, t, n in blocks])


def normal_equations(model: QualityModel, rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Z'Z and Z'y over rows of (stats, y), summed per task and then by Spark."""
    size = COMPONENTS + 1

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size + 1))
        for b in batches:
            if len(b):
                z = model.features(np.stack(b["stats"]))
                total += z.T @ np.concatenate([z, b["y"].to_numpy(dtype=float)[:, None]], axis=1)
        yield pd.DataFrame({"line": np.arange(size), "parts": list(total)})

    sums = rows.mapInPandas(part, "line int, parts array<double>").select("line", F.posexplode("parts"))
    cells = sums.groupBy("line", "pos").agg(F.sum("col").alias("v")).toPandas()
    full = np.zeros((size, size + 1))
    full[cells["line"], cells["pos"]] = cells["v"]
    return full[:, :-1], full[:, -1]


def fit(docs: DataFrame, marked: DataFrame) -> QualityModel | None:
    """Fit on every row of ``docs`` labelled by ``marked`` (doc_id, quality).

    None when no labelled row exists.
    """
    checkpoint_root(docs.sparkSession)
    stats = docs.select("doc_id", statistics_of(F.coalesce("text", F.lit(""))).alias("stats"))
    known = marked.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("y"))
    rows = stats.join(known, "doc_id").select("stats", "y").checkpoint()
    n = len(STATISTICS)
    moments = rows.agg(F.count("*").alias("n"), *(f(F.col("stats")[i]).alias(f"{k}{i}") for i in range(n)
                                                  for k, f in (("m", F.avg), ("s", F.stddev_pop)))).first()
    if not moments["n"]:
        return None
    rng = np.random.default_rng(11)
    scale = np.array([moments[f"s{i}"] for i in range(n)])
    model = QualityModel(
        mean=np.array([moments[f"m{i}"] for i in range(n)]), scale=np.where(scale > 1e-9, scale, 1.0),
        frequencies=rng.normal(0, 0.35, (n, COMPONENTS)), phases=rng.uniform(0, 2 * np.pi, COMPONENTS),
        weights=np.zeros(COMPONENTS + 1), edges=np.zeros(1), share=np.zeros(1))
    a, b = normal_equations(model, rows)
    penalty = np.eye(len(a)) * RIDGE * moments["n"] / COMPONENTS
    penalty[-1, -1] = 0
    return calibrate(replace(model, weights=np.linalg.lstsq(a + penalty, b, rcond=None)[0]), rows)


def calibrate(model: QualityModel, rows: DataFrame) -> QualityModel:
    """Add the share of good texts by raw score, from a histogram over all rows."""
    raw = F.pandas_udf(lambda s: pd.Series(model.raw(np.stack(s)) if len(s) else []), "double")
    bins = (rows.select(F.floor(F.least(F.greatest(raw("stats"), F.lit(-0.5)), F.lit(1.4999)) * (BINS / 2)).alias("bin"), "y")
            .groupBy("bin").agg(F.sum("y").alias("good"), F.count("*").alias("total")).orderBy("bin").toPandas())
    share = isotonic(bins["good"].to_numpy(), bins["total"].to_numpy())
    return replace(model, edges=(bins["bin"].to_numpy(dtype=float) + 0.5) / (BINS / 2), share=share)


def quality(model: QualityModel | None, text: Column) -> Column:
    """Quality of a text column, 0 to 1; null counts as empty.  Without a model every text scores 1."""
    if model is None:
        return F.lit(1.0)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([statistics(t) for t in texts])) if len(texts) else [], dtype=float)

    return score(F.coalesce(text, F.lit("")))


def score_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels outside the held-out fifth."""
    docs = documents(spark, sf_dir)
    model = fit(docs, training_rows(labels(spark, sf_dir)))
    return (docs.select("doc_id", held_out("doc_id").alias("held_out"), quality(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of acceptable quality, with their columns unchanged."""
    model = fit(docs, training_rows(labels(spark, sf_dir)))
    return docs.where(quality(model, F.col("text")) >= THRESHOLD)
