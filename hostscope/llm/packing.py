"""Pack tokenised documents into training sequences of a fixed length.

Documents are spread over groups of bounded size, and each group is packed by
best-fit decreasing.  A lower bound from dual-feasible functions, applied to
the lengths in the emptiest sequences of all groups together, then tells how
many of these sequences could still be saved.  Only the sequences that this
needs are released, exchanged between groups and packed again, until the bound
says that nothing can be saved or one group holds all that is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostscope.llm.tables import documents
from hostscope.llm.word_pieces import chunk_ids, default_tokenizer
from hostscope.session import checkpoint_root

CAPACITY = 2048
GROUP_PIECES = 2048
# Pieces of a group that packs released sequences again.
MIXED_PIECES = 65_536
# From the second exchange on, at most one in so many pieces moves again.
SHRINK = 16
# Sequences are told apart by so many steps of free space.
STEPS = 64
END = (0).to_bytes(4, "little")


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of every document: doc_id, piece, start, length, ids_crc32.

    A document is its token ids followed by id 0; only documents longer than
    ``capacity`` are cut.  Null texts count as empty.
    """
    step = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = chunk_ids(tokenizer)
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column(0).to_pylist(), b.column(1)):
                data = ids.encode(text.as_py() or "") + END
                for n, at in enumerate(range(0, len(data), step)):
                    part = data[at:at + step]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def lower_bound(lengths: np.ndarray, capacity: int, counts: np.ndarray | None = None) -> int:
    """The fewest sequences that can hold these lengths, by dual-feasible functions.

    With ``counts``, each length stands for so many pieces.

    Each function maps lengths so that whatever fits into one sequence maps to
    at most one; the sum of the mapped lengths is then a bound.  The first
    family counts lengths over ``capacity - e`` as whole sequences and drops
    those under ``e``; the second rounds down to multiples of 1/k.
    """
    count = np.bincount(lengths, counts, minlength=capacity + 1).astype(np.int64)
    total = np.concatenate([[0], np.cumsum(count * np.arange(capacity + 1))])
    number = np.concatenate([[0], np.cumsum(count)])
    e = np.arange(0, capacity // 2 + 1)
    whole = number[-1] - number[capacity - e + 1]
    best = int((whole + -(-(total[capacity - e + 1] - total[e]) // capacity)).max())
    size = np.arange(capacity + 1)
    for k in range(2, 20):
        exact = (k + 1) * size % capacity == 0
        # In units of 1 / (k * capacity).
        mapped = np.where(exact, size * k, (k + 1) * size // capacity * capacity)
        best = max(best, int(-(-(count * mapped).sum() // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence number and offset of every length, and the space left in each sequence."""
    place, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    free: list[int] = []
    by_space: dict[int, list[int]] = {}
    spaces = 0  # bit s is set when some sequence has s tokens free
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            same = by_space[space]
            b = same.pop()
            if not same:
                spaces ^= 1 << space
        else:
            b, space = len(free), capacity
            free.append(capacity)
        place[k], offset[k] = b, capacity - space
        left = space - size
        free[b] = left
        if left:
            by_space.setdefault(left, []).append(b)
            spaces |= 1 << left
    return place, offset, free


def pack_round(pieces: DataFrame, level: int, capacity: int) -> DataFrame:
    """Pack every group on its own; ``free`` is the space left in a piece's sequence.

    A group that was packed before keeps its old sequences unless it now needs fewer.
    """
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        place, offset, free = best_fit_decreasing(group["length"].to_numpy(), capacity)
        if "sequence_id" in group and group["sequence_id"].nunique() <= len(free):
            return group
        # 5 bits for the level, 26 for the group and 32 for the sequence inside it.
        group["sequence_id"] = (level << 58) + (group["pack_group"].to_numpy() << 32) + place
        group["offset"] = offset
        group["free"] = np.array(free)[place]
        return group

    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, pack_group long"
    result = f"{columns}, sequence_id long, offset long, free long"
    return pieces.groupBy("pack_group").applyInPandas(pack, result)


def step_to_release(counts: pd.DataFrame, capacity: int, most: int) -> tuple[int, int]:
    """The step of free space from which on sequences are released, and their pieces; no pieces if none can be saved.

    ``counts`` has the pieces and sequences of every step and length.  Taking
    the emptiest sequences first, it is the highest step with which the bound
    allows the largest saving, among those that release at most ``most`` pieces.
    """
    held = np.zeros(capacity + 1, dtype=np.int64)
    sequences = saved = 0
    found = STEPS, 0
    for step, part in sorted(counts.groupby("step"), key=lambda p: -p[0]):
        held[part["length"]] += part["pieces"].to_numpy()
        sequences += int(part["sequences"].sum())
        if held.sum() > most:
            break
        can_save = sequences - lower_bound(np.arange(capacity + 1), capacity, held)
        if can_save > saved:
            saved, found = can_save, (int(step), int(held.sum()))
    return found


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens."""
    checkpoint_root(pieces.sparkSession)
    pieces = pieces.checkpoint()
    moving = most = pieces.count()
    groups = -(-moving // GROUP_PIECES) or 1
    step = F.floor(F.col("free") * STEPS / capacity)
    done, level = None, 0
    todo = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    while True:
        packed = pack_round(todo, level, capacity).checkpoint()
        least = moving = 0
        if groups > 1:
            counts = packed.where("free > 0").groupBy(step.alias("step"), "length").agg(
                F.count("*").alias("pieces"), F.count_if(F.col("offset") == 0).alias("sequences"))
            least, moving = step_to_release(counts.toPandas(), capacity, most)
        released = (F.col("free") > 0) & (step >= least)
        closed = packed.where(~released) if moving else packed
        done = closed if done is None else done.unionByName(closed)
        if not moving:
            return done.drop("pack_group", "free")
        # Whole sequences move together, so the old packing stays available.
        groups, level = -(-moving // MIXED_PIECES), level + 1
        most = max(MIXED_PIECES, moving // SHRINK)
        todo = packed.where(released).withColumn("pack_group", F.pmod(F.xxhash64("sequence_id"), F.lit(groups)))


def pack_documents(spark: SparkSession, sf_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's place in sequences of at most 2048 tokens."""
    return pack_corpus(documents(spark, sf_dir), tokenizer)


def pack_corpus(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenise, cut and pack the texts of ``docs`` (doc_id, text)."""
    return pack_pieces(cut_pieces(docs, tokenizer or default_tokenizer()))
