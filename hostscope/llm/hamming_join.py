"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document's signature holds ``VALUES`` MinHash values cut down to 16 bits.
Two documents at the similarity threshold differ in few of them, so all pairs
within that signature distance are candidates.  They are found without
comparing signatures: the signature is split into chunks, and by the pigeonhole
principle a pair within the distance differs in at most ``ERRORS`` values of
some chunk.  Every way to leave ``ERRORS`` values out of a chunk gives one key,
and documents that share a key are candidates.

Candidates are confirmed on their full sets of word sequences, in two passes.
The first compares every document with one other document of its keys, which
joins groups of near copies in time proportional to their size.  The second
compares documents that share a key and are still in different groups, and
only those, block by block.  Documents with equal sets are one node throughout.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.llm.components import components
from hostscope.llm.near_duplicates import smallest_linked
from hostscope.llm.shingles import WORDS, minhashes, mix, run_hashes
from hostscope.llm.tables import documents
from hostscope.llm.words import slices, word_hashes
from hostscope.session import checkpoint_root

PERCENT = 85
RECALL = 0.999999
VALUES, ERRORS = 64, 1
# Documents and word sequences of one block; a task compares at most two blocks.
BLOCK_DOCS, BLOCK_SHINGLES = 2048, 1_000_000
# Columns with at most so many entries are counted pair by pair.
FEW = 24
_SECOND = np.uint64(0xA0761D6478BD642F)


def distance_bound(similarity: float, recall: float, values: int = VALUES) -> int:
    """The signature distance that a pair at ``similarity`` keeps within with probability ``recall``."""
    total = 0.0
    for distance in range(values + 1):
        total += comb(values, distance) * (1 - similarity) ** distance * similarity ** (values - distance)
        if total >= recall:
            return distance
    return values


def chunk_keys(signature: np.ndarray, distance: int, errors: int = ERRORS) -> np.ndarray:
    """Keys per signature (row) such that rows that differ in at most ``distance`` values share one.

    With ``distance // (errors + 1) + 1`` chunks, one chunk has at most
    ``errors`` differences.
    """
    values = signature.shape[1]
    chunks = min(distance // (errors + 1) + 1, values)
    kept = [rest for chunk in np.array_split(np.arange(values), chunks)
            for rest in combinations(chunk.tolist(), max(len(chunk) - errors, 0))]
    keys = np.empty((len(signature), len(kept)), dtype=np.uint64)
    for n, rest in enumerate(kept):
        key = np.full(len(signature), n + 1, dtype=np.uint64)
        for column in rest:
            key = mix(key + signature[:, column])
        keys[:, n] = key
    return keys


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Positions of texts and the hashes of their distinct word sequences, in order of both."""
    hashes, which = run_hashes(*word_hashes(texts, lower=True), WORDS)
    order = np.lexsort((hashes, which))
    which, hashes = which[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (which[1:] != which[:-1]) | (hashes[1:] != hashes[:-1])
    return which[new], hashes[new]


def sign(docs: DataFrame, distance: int) -> DataFrame:
    """(doc_id, n_shingles, set_1, set_2, keys) of every document; equal sets have equal ``set_1`` and ``set_2``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                some = batch.slice(part.start, part.stop - part.start)
                which, hashes = shingle_sets(some.column(1))
                n = np.bincount(which, minlength=len(some))
                sums = np.zeros((2, len(some)), dtype=np.uint64)
                np.add.at(sums[0], which, mix(hashes))
                np.add.at(sums[1], which, mix(hashes ^ _SECOND))
                values, signed = minhashes(hashes, which, VALUES)
                keys = chunk_keys((mix(values.astype(np.uint64)) >> np.uint64(48)), distance).view(np.int64)
                ends = np.cumsum(np.bincount(signed, minlength=len(some)) * keys.shape[1])
                yield pa.RecordBatch.from_arrays([
                    some.column(0), pa.array(n), *(pa.array(s.view(np.int64)) for s in sums),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(keys.ravel()))],
                    names=["doc_id", "n_shingles", "set_1", "set_2", "keys"])

    return (docs.where("doc_id is not null").select("doc_id", "text")
            .mapInArrow(rows, "doc_id long, n_shingles long, set_1 long, set_2 long, keys array<long>"))


def shared_counts(row: np.ndarray, column: np.ndarray, rows: int, columns: int) -> np.ndarray:
    """How many columns every pair of rows has in common, given the (row, column) entries.

    Columns that few rows have are counted pair by pair, and so are those that
    few rows lack, by what is missing.  Only the others are multiplied out.
    """
    count = np.bincount(column, minlength=columns)
    rare = count <= FEW
    common = ~rare & (count >= rows - FEW)
    total = paired(row[rare[column]], column[rare[column]], rows)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for these, usual in ((np.flatnonzero(common), True), (np.flatnonzero(~rare & ~common), False)):
        width = max(256, 16_000_000 // rows)
        for first in range(0, len(these), width):
            some = these[first:first + width]
            place = np.full(columns, -1)
            place[some] = np.arange(len(some))
            mine = place[column] >= 0
            dense = np.zeros((rows, len(some)), dtype=np.float32)
            dense[row[mine], place[column[mine]]] = 1
            if usual:
                lacking, which = np.nonzero(dense == 0)
                lacks = np.bincount(lacking, minlength=rows)
                total += len(some) - lacks[:, None] - lacks[None, :] + paired(lacking, which, rows)
            else:
                total += (dense @ dense.T).astype(np.int64)
    return total


def paired(row: np.ndarray, column: np.ndarray, rows: int) -> np.ndarray:
    """``shared_counts`` by listing the pairs of every column."""
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    start, size = np.searchsorted(column, column), np.bincount(column, minlength=1)[column]
    left = np.repeat(np.arange(len(row)), size)
    step = np.arange(len(left)) - np.repeat(np.cumsum(size) - size, size)
    return np.bincount(row[left] * rows + row[start[left] + step], minlength=rows * rows).reshape(rows, rows)


def links_between(which: np.ndarray, hashes: np.ndarray, side: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of texts on different sides whose sets overlap by ``percent`` of their union.

    Every text outside the largest side is compared with all texts; texts of
    the largest side are not compared with each other.
    """
    n = len(side)
    size = np.bincount(which, minlength=n)
    _, side, count = np.unique(side, return_inverse=True, return_counts=True)
    rest = np.flatnonzero(side != count.argmax())
    in_rest = np.zeros(n, dtype=bool)
    in_rest[rest] = True
    # Only word sequences of the rest can be shared across sides.
    known = np.unique(hashes[in_rest[which]])
    column = np.searchsorted(known, hashes)
    hit = np.append(known, 0)[column] == hashes
    hit &= column < len(known)
    which, column = which[hit], column[hit]
    if len(rest) == 1:
        common = np.bincount(which, minlength=n)[None, :]
    else:
        common = shared_counts(which, column, n, len(known))[rest]
    union = size[rest][:, None] + size[None, :] - common
    i, j = np.nonzero((100 * common >= percent * union) & (union > 0) & (side[rest][:, None] != side[None, :]))
    return rest[i], j


def confirm(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """(a, b): confirmed links between members of one unit that are on different sides.

    ``members`` holds unit, side, doc_id and n_shingles.  Links that connect the
    same documents of a task are given as one star.  A unit too large for one
    task is cut into blocks: those of its largest side meet all other blocks,
    but not each other.
    """
    sides = members.groupBy("unit", "side").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    blocks = lambda n, s: F.ceil(F.greatest(n / BLOCK_DOCS, s / BLOCK_SHINGLES)).cast("int")
    units = (sides.groupBy("unit").agg(F.max(F.struct("n", "s", "side")).alias("main"), F.sum("n").alias("n"), F.sum("s").alias("s"))
             .select("unit", F.col("main.side").alias("main"), (blocks(F.col("n"), F.col("s")) <= 1).alias("small"),
                     F.greatest(blocks(F.col("n") - F.col("main.n"), F.col("s") - F.col("main.s")), F.lit(1)).alias("others"),
                     F.greatest(blocks(F.col("main.n"), F.col("main.s")), F.lit(1)).alias("mains")))
    spread = F.xxhash64("doc_id")
    in_main = F.col("side") == F.col("main")
    block = (F.when(F.col("small"), 0).when(in_main, F.col("others") + F.pmod(spread, F.col("mains")))
             .otherwise(F.pmod(spread, F.col("others")))).cast("int")
    partners = (F.when(F.col("small"), F.array(F.lit(0))).when(in_main, F.sequence(F.lit(0), F.col("others") - 1))
                .otherwise(F.sequence(F.lit(0), F.col("others") + F.col("mains") - 1)))
    shingles = members.agg(F.sum("n_shingles")).first()[0] or 0
    tasks = max(1, -(-shingles // (BLOCK_SHINGLES // 4)))
    placed = (members.join(units, "unit").withColumn("block", block).withColumn("other", F.explode(partners))
              .select("doc_id", "unit", "side", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"),
                      "small"))
    # Small units share tasks; each pair of blocks of a large unit has its own.
    task = F.when(F.col("small"), F.pmod(F.xxhash64("unit"), F.lit(tasks))).otherwise(F.xxhash64("unit", "left", "right"))
    rows = docs.select("doc_id", "text").join(placed, "doc_id").select(task.alias("task"), "unit", "left", "right", "side", "doc_id", "text")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = [np.zeros((0, 2), dtype=np.int64)]
        for _, unit in rows.groupby(["unit", "left", "right"], sort=False):
            ids, side = unit["doc_id"].to_numpy(), unit["side"].to_numpy()
            if (side == side[0]).all():
                continue
            i, j = links_between(*shingle_sets(pa.array(unit["text"], pa.large_string())), side, percent)
            low = smallest_linked(ids, i, j)
            found.append(np.stack([ids, low], axis=1)[ids != low])
        return pd.DataFrame(np.concatenate(found), columns=["a", "b"])

    return rows.groupBy("task").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = PERCENT, recall: float = RECALL) -> DataFrame:
    """The group of every document of ``docs`` (doc_id, text).

    Two documents are linked when their sets of distinct five-word sequences,
    with A to Z in lower case, have at least ``percent`` of their union in
    common.  Columns: doc_id; n_shingles, the size of its set; component_id,
    the smallest doc_id reachable over links; kept, whether that is its own.

    A text with fewer than five words has one sequence, all of them.  Null
    and empty texts have none and are linked with nothing.  Rows without an
    id are left out.  Rows that share an id are one document, linked with
    whatever any of its texts is linked with.
    """
    checkpoint_root(docs.sparkSession)
    signed = sign(docs, distance_bound(percent / 100, recall)).checkpoint()
    same = ["set_1", "set_2", "n_shingles"]
    sets = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id"))
    nodes = signed.join(sets, [*same, "doc_id"], "left_semi")
    paths = nodes.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    shared = paths.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    paths = paths.join(shared.select("key", "first"), "key").checkpoint()

    # First pass: every document with the smallest one that it shares a key with.
    stars = (paths.groupBy("doc_id", "n_shingles").agg(F.min("first").alias("unit")).where("unit < doc_id")
             .withColumn("side", F.lit(1).cast("long")))
    heads = nodes.join(stars.select(F.col("unit").alias("doc_id")).distinct(), "doc_id").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("unit"), F.lit(0).cast("long").alias("side"))
    links = confirm(docs, stars.unionByName(heads).checkpoint(), percent).checkpoint()
    group = components(links)

    # Second pass: documents that share a key, but not yet a group.
    labelled = (paths.join(group.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .select("key", "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("side")))
    mixed = labelled.groupBy("key").agg(F.min("side").alias("low"), F.max("side").alias("high")).where("low < high")
    apart = labelled.join(mixed.select("key", "low"), "key").drop("key").distinct().checkpoint()
    units = components(apart.select(F.col("side").alias("a"), F.col("low").alias("b")))
    members = (apart.drop("low").distinct().join(units.select(F.col("node").alias("side"), F.col("component").alias("unit")), "side"))
    links = links.unionByName(confirm(docs, members.checkpoint(), percent)).checkpoint()

    named = sets.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        *same, F.coalesce("component", "doc_id").alias("component_id"))
    return (signed.join(named, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("component_id") == F.col("doc_id")))


def group_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(documents(spark, sf_dir))
