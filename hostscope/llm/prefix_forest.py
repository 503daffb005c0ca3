"""A forest of sorted MinHash prefix tries, which finds candidates for a similarity join.

Every tree sorts all texts by a path of ``DEPTH`` MinHash values of its own.
Texts below one node of a tree's trie then stand next to each other, so the
tries need no table of nodes: the values that neighbours have in common tell
how deep their node is.

Whole paths only bring together texts that are almost equal.  The matched
prefix is therefore shortened until a pair that is just similar enough is found
in some tree with the target recall.  How far depends on the texts: a short
text has few word sequences, so anything similar to it is very similar, and
longer prefixes will do.  This keeps short texts, which share many values by
chance, out of each other's groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostscope.llm.components import components
from hostscope.llm.shingles import minhashes, mix

# Values of a path.  Each takes 16 bits of two 64-bit numbers; the first shares its 16 with the tree's number.
DEPTH = 8
TREES = 30
# Sets of fewer word sequences have a prefix length of their own.
SHORT_SET = 8
ROW = "high long, low long, length int, doc_id long"
ROW_NAMES = ["high", "low", "length", "doc_id"]


def prefix_length(trees: int, similarity: float, recall: float) -> int:
    """The longest prefix with which ``trees`` trees find a pair of this similarity with the recall; 1 if none does."""
    return next((k for k in range(DEPTH, 1, -1) if 1 - (1 - similarity ** k) ** trees >= recall), 1)


def lowest_similarity(size: int, similarity: float) -> float:
    """The lowest similarity, not under ``similarity``, that a set of ``size`` elements can have with any set."""
    return min(common / (size + other - common)
               for other in range(1, int(size / similarity + 1e-6) + 1) for common in range(1, min(size, other) + 1)
               if common / (size + other - common) >= similarity - 1e-6)


def prefix_lengths(trees: int, similarity: float, recall: float) -> np.ndarray:
    """The prefix length of texts with 0, 1, ... distinct word sequences; the last entry is for all larger sets."""
    short = [prefix_length(trees, lowest_similarity(n, similarity), recall) for n in range(1, SHORT_SET)]
    return np.array([DEPTH, *short, prefix_length(trees, similarity, recall)], dtype=np.int32)


def set_sizes(hashes: np.ndarray, text: np.ndarray, count: int) -> np.ndarray:
    """Distinct hashes of each of ``count`` texts, ``SHORT_SET`` for all larger sets."""
    size = np.bincount(text, minlength=count)
    few = size[text] < SHORT_SET
    order = np.lexsort((hashes[few], text[few]))
    h, t = hashes[few][order], text[few][order]
    new = np.ones(len(h), dtype=bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    return np.where(size < SHORT_SET, np.bincount(t[new], minlength=count), SHORT_SET)


def paths(hashes: np.ndarray, text: np.ndarray, trees: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The two numbers of every text's path in every tree, one row per text with hashes, and the texts' positions."""
    values, which = minhashes(hashes, text, trees * DEPTH)
    values = (mix(values.astype(np.uint64)) >> np.uint64(48)).reshape(len(which), trees, DEPTH)
    values[:, :, 0] = values[:, :, 0] & np.uint64(255) | np.arange(trees, dtype=np.uint64) << np.uint64(8)
    shift = np.array([48, 32, 16, 0], dtype=np.uint64)
    high, low = (np.bitwise_or.reduce(values[:, :, k:k + 4] << shift, axis=2).view(np.int64) for k in (0, 4))
    return high, low, which


def linked_rows(high: np.ndarray, low: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows and of the earlier rows they are linked to, given rows in the order of their paths.

    Two rows belong together when they share as long a prefix as either of
    them needs.  Each row is linked to the first one of its group only.
    """
    x, y = ((v[1:] ^ v[:-1]).view(np.uint64) for v in (high, low))
    shared = sum((x >> np.uint64(s) == 0).astype(np.int32) for s in (48, 32, 16, 0))
    shared += (x == 0) * sum((y >> np.uint64(s) == 0).astype(np.int32) for s in (48, 32, 16, 0))
    rows, heads = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for depth in np.unique(length).tolist():
        node = np.concatenate([[0], np.cumsum(shared < depth)])
        inside = np.flatnonzero(length <= depth)
        starts = np.flatnonzero(np.diff(node[inside], prepend=-1))
        # Rows that need less are linked at their own depth, unless one of this depth joins them.
        joined = np.logical_or.reduceat(length[inside] == depth, starts)
        sizes = np.diff(starts, append=len(inside))
        head = np.repeat(inside[starts], sizes)
        linked = np.repeat(joined, sizes) & (head != inside)
        rows.append(inside[linked])
        heads.append(head[linked])
    return np.concatenate(rows), np.concatenate(heads)


def outermost(rows: np.ndarray, last: bool) -> np.ndarray:
    """For every depth the first or last row that is matched there; they stand for the others beyond a border."""
    found = {int(at[-1 if last else 0]) for depth in range(1, DEPTH + 1) if len(at := np.flatnonzero(rows[2] <= depth))}
    return rows[:, sorted(found)]


def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between rows that come in the order of their paths.

    The outermost rows of the whole input follow, each with the link (null,
    null), so that groups can be joined across the borders of partitions.
    """
    first = before = np.zeros((4, 0), dtype=np.int64)
    for batch in batches:
        new = np.stack([batch.column(name).to_numpy().astype(np.int64) for name in ROW_NAMES])
        rows = np.concatenate([before, new], axis=1)
        if not rows.shape[1]:
            continue
        i, j = linked_rows(*rows[:3])
        ids = rows[3]
        pairs = np.unique(np.stack([ids[i], ids[j]]), axis=1)
        yield output(np.zeros((4, pairs.shape[1]), dtype=np.int64), pairs)
        first = outermost(np.concatenate([first, new], axis=1), last=False)
        before = outermost(rows, last=True)
    yield output(np.concatenate([first, before], axis=1), None)


def output(rows: np.ndarray, pairs: np.ndarray | None) -> pa.RecordBatch:
    ends = [pa.nulls(rows.shape[1], pa.int64())] * 2 if pairs is None else [pa.array(p, pa.int64()) for p in pairs]
    types = pa.int64(), pa.int64(), pa.int32(), pa.int64()
    return pa.RecordBatch.from_arrays([*(pa.array(r, t) for r, t in zip(rows, types)), *ends], names=[*ROW_NAMES, "a", "b"])


def candidate_groups(texts: DataFrame) -> DataFrame:
    """(node, component): texts that share a long enough prefix in any tree, directly or through others.

    ``texts`` has doc_id, length (the prefix length that the text needs) and
    paths, an array of (high, low) with one entry per tree.  Ids break ties
    in the sort, so texts with equal paths spread over as many tasks as they fill.
    """
    result = f"{ROW}, a long, b long"
    rows = texts.select(F.explode("paths").alias("path"), "length", "doc_id").select("path.high", "path.low", "length", "doc_id")
    found = rows.orderBy("high", "low", "doc_id").mapInArrow(link_neighbours, result).checkpoint()
    # At most 16 rows per partition.
    borders = found.where("a is null").select(ROW_NAMES).distinct().repartition(1).sortWithinPartitions("high", "low", "doc_id")
    links = found.unionByName(borders.mapInArrow(link_neighbours, result))
    return components(links.where("a is not null").select("a", "b"))
