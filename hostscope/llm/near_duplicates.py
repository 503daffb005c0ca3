"""Join documents whose sets of five-word sequences are similar.

Candidates come from a forest of sorted MinHash prefix tries: texts that share
a long enough prefix in any tree.  Groups of candidates are then verified
exactly, all pairs inside a group, so a text linked to a found candidate is
compared with the whole group even when their own prefixes differ.

Copies of a text are one node, however many there are.  Links are counted
where they are verified and never written out as pairs; groups too large for
one task are cut into blocks that are compared block by block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.llm.components import components
from hostscope.llm.prefix_forest import TREES, candidate_groups, paths, prefix_lengths, set_sizes
from hostscope.llm.shingles import shingle_hashes
from hostscope.llm.tables import documents
from hostscope.session import checkpoint_root

SIMILARITY = 0.8
RECALL = 0.99999
# Characters whose signatures are worked out together.
BATCH_CHARS = 1_000_000
# A verification task gets about this many characters and texts.
TASK_CHARS, TASK_TEXTS = 8_000_000, 2048


def batches_of(texts: list[str], chars: int) -> Iterator[slice]:
    start = size = 0
    for n, t in enumerate(texts):
        size += len(t)
        if size >= chars:
            yield slice(start, n + 1)
            start, size = n + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def signatures(docs: DataFrame, lengths: np.ndarray, trees: int = TREES) -> DataFrame:
    """(doc_id, text_key, chars, length, paths) of every document; equal texts have equal keys.

    ``paths`` has the text's place in every tree, none for a text without
    words.  ``lengths`` gives the prefix length for each size of set.
    """
    path = pa.struct([("high", pa.int64()), ("low", pa.int64())])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for part in batches_of(texts := b.column(1).to_pylist(), BATCH_CHARS):
                some = texts[part]
                hashes, which = shingle_hashes(some)
                high, low, signed = paths(hashes, which, trees)
                ends = np.zeros(len(some) + 1, dtype=np.int32)
                ends[signed + 1] = trees
                places = pa.StructArray.from_arrays([pa.array(high.ravel()), pa.array(low.ravel())], fields=list(path))
                yield pa.RecordBatch.from_arrays([
                    b.column(0)[part.start:part.stop],
                    pa.array([hashlib.md5(t.encode("utf-8", "replace")).digest() for t in some], pa.binary()),
                    pa.array([len(t) for t in some], pa.int64()), pa.array(lengths[set_sizes(hashes, which, len(some))], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), places)],
                    names=["doc_id", "text_key", "chars", "length", "paths"])

    return (docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(sign, "doc_id long, text_key binary, chars long, length int, paths array<struct<high:long,low:long>>"))


def similar_pairs(texts: list[str], block: np.ndarray, crossing: bool, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of all pairs at or above the similarity; only pairs of different blocks if ``crossing``."""
    which, hashes = distinct_shingles(texts)
    n = len(texts)
    size = np.bincount(which, minlength=n)
    _, column, count = np.unique(hashes, return_inverse=True, return_counts=True)
    common = np.zeros((n, n), dtype=np.float32)
    shared = count[column] > 1
    which, column = which[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    which, column = which[order], column[order]
    width = max(256, 16_000_000 // max(n, 1))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, [first, first + width])
        dense = np.zeros((n, min(width, int(column[-1]) + 1 - first)), dtype=np.float32)
        dense[which[lo:hi], column[lo:hi] - first] = 1
        common += dense @ dense.T
    union = size[:, None] + size[None, :] - common
    alike = np.triu((common >= similarity * union - 1e-4) & (union > 0), 1)
    if crossing:
        alike &= block[:, None] != block[None, :]
    return np.nonzero(alike)


def distinct_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text positions and hashes, every hash once per text."""
    hashes, which = shingle_hashes(texts)
    order = np.lexsort((hashes, which))
    which, hashes = which[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (which[1:] != which[:-1]) | (hashes[1:] != hashes[:-1])
    return which[new], hashes[new]


def smallest_linked(ids: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """For every id the smallest id it is connected with through the links (i, j)."""
    label = ids.copy()
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        if (label == before).all():
            return label


def verify(docs: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, low, links) per text and task: its verified links, and the smallest text they connect it with."""
    members = groups.join(texts.select(F.col("doc_id").alias("node"), "chars"), "node")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / TASK_TEXTS), F.ceil(F.sum("chars") / TASK_CHARS))
                                             .cast("int").alias("blocks"))
    chars = members.agg(F.sum("chars")).first()[0] or 0
    tasks = max(1, -(-chars // (TASK_CHARS // 4)))
    placed = (members.join(sizes, "component")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.col("node").alias("doc_id"), "component", "block", F.least("block", "other").alias("left"),
                      F.greatest("block", "other").alias("right"), "blocks"))
    # Small groups share tasks; each pair of blocks of a large group has its own.
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(tasks))).otherwise(
        F.xxhash64("component", "left", "right"))
    rows = (docs.select("doc_id", "text").join(placed, "doc_id")
            .select("doc_id", "text", "component", "block", "left", "right", task.alias("task")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, left, right), g in rows.groupby(["component", "left", "right"], sort=False):
            g = g.drop_duplicates("doc_id")
            ids = g["doc_id"].to_numpy()
            i, j = similar_pairs(g["text"].tolist(), g["block"].to_numpy(), left != right, similarity)
            links = np.bincount(i, minlength=len(ids)) + np.bincount(j, minlength=len(ids))
            low = smallest_linked(ids, i, j)
            linked = links > 0
            out.append(pd.DataFrame({"doc_id": ids[linked], "low": low[linked], "links": links[linked]}))
        return pd.concat(out)

    return rows.groupBy("task").applyInPandas(compare, "doc_id long, low long, links long")


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The class of every document of ``docs`` (doc_id, text).

    Columns: doc_id; class_id, the smallest doc_id among all documents it is
    connected with; links, the number of different texts it is similar to;
    copies, the number of documents with exactly its text.  Null texts count
    as empty; empty texts are copies of each other.  Rows without an id are
    left out; rows that repeat an id are one document.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, prefix_lengths(TREES, similarity, recall)).checkpoint()
    copies = signed.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    texts = signed.join(copies.select("text_key", F.col("first_id").alias("doc_id")), ["text_key", "doc_id"], "left_semi")
    groups = candidate_groups(texts)
    found = verify(docs, groups, texts, similarity).checkpoint()
    classes = components(found.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
    linked = (found.groupBy(F.col("doc_id").alias("first_id")).agg(F.sum("links").alias("links"))
              .join(classes.select(F.col("node").alias("first_id"), F.col("component").alias("class_id")), "first_id"))
    by_text = copies.join(linked, "first_id", "left")
    return (signed.select("doc_id", "text_key").join(by_text, "text_key")
            .select("doc_id", F.coalesce("class_id", "first_id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links"), "copies"))


def join_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates(documents(spark, sf_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every class; rows without an id stay.

    Rows that share an id but not their text are documents of their own; of
    rows that share both, one stays.
    """
    checkpoint_root(spark)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        extra = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
        return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
    row_key = "row_key"
    while row_key in docs.columns:
        row_key += "_"
    several = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    rows = (docs.join(repeated, "doc_id", "left_anti").withColumn(row_key, F.col("doc_id"))
            .unionByName(several.withColumn(row_key, F.xxhash64("doc_id", "text"))))
    classes = (near_duplicates(rows.select(F.col(row_key).alias("doc_id"), "text"))
               .select(F.col("doc_id").alias(row_key), "class_id").join(rows.select(row_key, "doc_id"), row_key))
    first = classes.groupBy("class_id").agg(F.min(F.struct("doc_id", row_key)).alias("first"))
    extra = classes.join(first, "class_id").where(F.col(row_key) != F.col(f"first.{row_key}")).select(row_key)
    return rows.join(extra, row_key, "left_anti").select(docs.columns)
