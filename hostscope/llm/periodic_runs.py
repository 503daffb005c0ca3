"""Find stretches of words that repeat over and over, and collapse them.

A run is a longest stretch of words in which every word equals the one a
period further on, and which is at least four periods long.  Periods are
searched one octave at a time, those from ``b`` to ``2b - 1`` together.  For an
octave the words are covered with overlapping tiles, each solved on its own:

* A run of the octave contains one of the boundaries at multiples of ``b``,
  with at least ``2b`` words behind it that recur one period later.  So only
  periods at which the boundary's Z-function (how far the words from the
  boundary agree with those a period further on) reaches ``2b`` matter.  Hashes
  of ``2b`` words find them for all boundaries of a tile at once.
* From there the agreement is followed forwards and backwards to its ends, or
  to the ends of the tile.

Texts longer than a tile are dealt out tile by tile, so one text is not one
task's work, and the intervals found for one document and period are stitched
where tiles cut them.  All other texts are one tile, solved where it is read.
A run also shows at the multiples of its period; the smallest counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostscope.llm.shingles import mix
from hostscope.llm.words import slices, word_hashes

REPEATS, SHORTEST = 4, 6
# Words of a tile, not counting the overlap; tiles of long periods are longer.
TILE_WORDS = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def octaves(words: int) -> range:
    """The exponents of the octaves whose shortest period fits ``REPEATS`` times."""
    return range((words // REPEATS).bit_length())


def tiles(words: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """(first octave, last octave, start, end) of every tile of a text.

    Octaves with short periods share their tiles.  Every boundary lies in a
    tile with four periods of words on both sides, as far as there are any.
    """
    shared = [k for k in octaves(words) if 8 << k <= size]
    for some in ([shared] if shared else []) + [[k] for k in octaves(words)[len(shared):]]:
        step, margin = max(size, 8 << some[-1]), 4 << some[-1]
        for start in range(0, words, step):
            yield some[0], some[-1], max(0, start - margin), min(words, start + step + margin)


def agreement(words: np.ndarray, at: int, period: int, forward: bool) -> int:
    """How many words from ``at`` on (or before it) equal the word a period further on."""
    length, total = 64, 0
    while True:
        if forward:
            left, right = words[at + total:at + total + length], words[at + total + period:at + total + period + length]
            left = left[:len(right)]
        else:
            low = max(0, at - total - length)
            left, right = words[low:at - total][::-1], words[low + period:at - total + period][::-1]
        wrong = np.flatnonzero(left != right)
        if len(wrong):
            return total + int(wrong[0])
        total += len(left)
        if len(left) < length:
            return total
        length *= 4


def agreeing_intervals(words: np.ndarray, octave: int) -> list[tuple[int, int, int]]:
    """(period, start, end): longest intervals whose words all recur one period later, for the periods of an octave.

    Finds every interval that contains a multiple of ``b`` followed by ``2b``
    agreeing words; ``end`` is exclusive.
    """
    b = 1 << octave
    window = words
    for k in range(octave + 1):  # hashes of 2, 4, ... 2b words
        half = 1 << k
        window = mix(window[:-half] * _ODD + window[half:]) if len(window) > half else window[:0]
    found: list[tuple[int, int, int]] = []
    boundaries = np.arange(0, max(len(window) - b, 0), b)
    rows = max(1, 4_000_000 // b)
    for first in range(0, len(boundaries), rows):
        some = boundaries[first:first + rows]
        later = some[:, None] + np.arange(b, 2 * b)
        alike = (window[np.minimum(later, len(window) - 1)] == window[some][:, None]) & (later < len(window))
        for n in np.flatnonzero(alike.any(axis=1)).tolist():
            at, period = int(some[n]), b + int(alike[n].argmax())
            if found and found[-1][0] == period and found[-1][1] <= at < found[-1][2]:
                continue
            found.append((period, at - agreement(words, at, period, False), at + agreement(words, at, period, True)))
    return found


def batch_fragments(words: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Agreeing intervals of many texts laid end to end: the texts' positions, and (period, start, end) rows.

    A word of its own after every text keeps intervals inside their text.  An
    octave only looks at the texts that are long enough for it.
    """
    size = np.bincount(text, minlength=texts)
    first = np.cumsum(size) - size
    which, found = [], [np.zeros((0, 3), dtype=np.int64)]
    for octave in octaves(int(size.max(initial=0))):
        long = np.flatnonzero(size >= max(REPEATS << octave, SHORTEST))
        if not len(long):
            break
        starts = np.cumsum(size[long] + 1) - size[long] - 1
        row = np.repeat(np.arange(len(long)), size[long])
        line = mix(np.arange(1, starts[-1] + size[long][-1] + 2, dtype=np.uint64) * _ODD)
        inner = np.arange(len(row)) + row
        line[inner] = words[np.arange(len(row)) - (starts[row] - row) + first[long][row]]
        intervals = np.array(agreeing_intervals(line, octave), dtype=np.int64).reshape(-1, 3)
        owner = np.searchsorted(starts, intervals[:, 1], "right") - 1
        intervals[:, 1:] -= starts[owner][:, None]
        which.append(long[owner])
        found.append(intervals)
    return np.concatenate([np.zeros(0, dtype=np.int64), *which]), np.concatenate(found)


def batch_runs(words: np.ndarray, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of many texts: the texts' positions, and (start, length, period) rows by start and period."""
    which, found = batch_fragments(words, text, texts)
    period, start, end = found.T
    length = end - start + period
    order = np.lexsort((period, length, start, which))
    order = order[length[order] >= np.maximum(SHORTEST, REPEATS * period[order])]
    which, rows = which[order], np.stack([start, length, period], axis=1)[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (which[1:] != which[:-1]) | (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    which, rows = which[new], rows[new]
    order = np.lexsort((rows[:, 2], rows[:, 0], which))
    return which[order], rows[order]


def collapsed(text: bytes, runs: np.ndarray) -> bytes:
    """The words of a text, joined by one space, without those that a run contains after its first period."""
    words = text.split()  # of bytes: at the same characters as in word_hashes
    if len(runs):
        keep = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[n] for n in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def solve_texts(docs: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) of texts that are one tile each."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                some = batch.slice(part.start, part.stop - part.start)
                which, rows = batch_runs(*word_hashes(some.column(1)), len(some))
                ends = np.concatenate([[0], np.cumsum(np.bincount(which, minlength=len(some)))])
                texts = [collapsed(t, rows[ends[n]:ends[n + 1]]) for n, t in enumerate(some.column(1).cast(pa.binary()).to_pylist())]
                runs = pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], names=["start", "length", "period"])
                yield pa.RecordBatch.from_arrays([some.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                                                  pa.array(texts, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(solve, f"doc_id long, runs array<{RUN}>, collapsed string")


def tile_fragments(docs: DataFrame, tile_words: int) -> DataFrame:
    """(doc_id, text_hash, period, start, end): agreeing intervals of long texts, cut at tiles."""
    ids = "doc_id long, text_hash long"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(len(batch)):
                doc = batch.slice(n, 1)
                words, _ = word_hashes(doc.column(2))
                for low, high, start, end in tiles(len(words), tile_words):
                    yield pa.RecordBatch.from_arrays(
                        [doc.column(0), doc.column(1), pa.array([low], pa.int32()), pa.array([high], pa.int32()),
                         pa.array([start], pa.int64()), pa.array([words[start:end].tobytes()], pa.binary())],
                        names=["doc_id", "text_hash", "low", "high", "start", "words"])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = pa.schema([(c, pa.int64()) for c in ("doc_id", "text_hash", "period", "start", "end")])
        for batch in batches:
            for tile in batch.to_pylist():
                words = np.frombuffer(tile["words"], dtype=np.uint64)
                found = [{"doc_id": tile["doc_id"], "text_hash": tile["text_hash"], "period": p, "start": tile["start"] + s, "end": tile["start"] + e}
                         for octave in range(tile["low"], tile["high"] + 1) for p, s, e in agreeing_intervals(words, octave)]
                yield pa.RecordBatch.from_pylist(found, schema=columns)

    dealt = docs.select("doc_id", "text_hash", "text").mapInArrow(cut, f"{ids}, low int, high int, start long, words binary")
    return (dealt.repartition(F.xxhash64("doc_id", "text_hash", "low", "start"))
            .mapInArrow(solve, f"{ids}, period long, start long, end long"))


def stitched_runs(found: DataFrame) -> DataFrame:
    """(doc_id, text_hash, start, length, period) of every run, from the intervals that tiles cut."""
    key = ["doc_id", "text_hash", "period"]
    in_order = Window.partitionBy(*key).orderBy("start", "end")
    before = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    whole = (found.distinct()
             .withColumn("new", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*key, "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
             .select("doc_id", "text_hash", "start", (F.col("end") + F.col("period") - F.col("start")).alias("length"), "period"))
    enough = F.col("length") >= F.greatest(F.lit(SHORTEST), REPEATS * F.col("period"))
    return whole.where(enough).groupBy("doc_id", "text_hash", "start", "length").agg(F.min("period").alias("period"))


def solve_long_texts(docs: DataFrame, tile_words: int) -> DataFrame:
    """(doc_id, runs, collapsed) of texts that are dealt out tile by tile."""
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = (stitched_runs(tile_fragments(docs, tile_words)).groupBy("doc_id", "text_hash")
             .agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))
             .select(F.col("doc_id").alias("run_doc"), F.col("text_hash").alias("run_hash"),
                     F.transform("runs", lambda r: F.struct(r.start.alias("start"), r.length.alias("length"), r.period.alias("period"))).alias("runs")))

    @F.pandas_udf("string")
    def collapse(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([collapsed(t.encode(), [(r["start"], r["length"], r["period"]) for r in some]).decode()
                          for t, some in zip(texts, runs)], dtype=object)

    same = F.col("doc_id").eqNullSafe(F.col("run_doc")) & (F.col("text_hash") == F.col("run_hash"))
    return (docs.join(found, same, "left").select("doc_id", "text", F.coalesce("runs", F.array().cast(f"array<{RUN}>")).alias("runs"))
            .select("doc_id", "runs", collapse("text", "runs").alias("collapsed")))


def with_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) with its runs and the text without their repetitions.

    Columns: doc_id; runs, an array of (start, length, period) in words, by
    start and period; collapsed, the words joined by one space, without those
    that a run contains after its first period.

    Null and empty texts have no runs and collapse to an empty text.  Rows
    that share an id are told apart by their text; rows repeated whole stay
    repeated, and rows without an id are kept.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # A text has at most one word per two characters.
    is_long = F.length("text") > 2 * tile_words
    return solve_texts(docs.where(~is_long)).unionByName(solve_long_texts(docs.where(is_long), tile_words))
