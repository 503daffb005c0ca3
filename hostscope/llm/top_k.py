"""Exact top-k search by inner product over integer vectors.

Queries and candidates are dealt into blocks, and every pair of a query block
and a candidate block is one task-sized cell.  Inside a cell the candidates
lie dimension by dimension.  Scores grow one block of dimensions at a time;
what the remaining dimensions can still add is bounded by the product of the
remaining lengths (Cauchy-Schwarz), and pairs that cannot reach the query's
k-th best score so far are dropped.  Cells return their best k per query, and
the overall best k are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hostscope.llm.tables import read

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 4096
# Candidates scored at once, and dimensions added per step.
CHUNK = 1024
STEP = 16
# Largest sum that single and double precision hold exactly.
EXACT_SINGLE, EXACT_DOUBLE = 2.0 ** 24, 2.0 ** 53


def usable(vector: Column) -> Column:
    """True for vectors with at least one component and only finite ones."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def scaled(vector: Column, factor: int) -> Column:
    """Every component as floor(factor * x), computed in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor))


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows."""
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best ``k`` candidates of every query, ties to the smaller id; a query never finds itself.

    Returns query positions, candidate ids and scores.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if reach >= EXACT_DOUBLE:
        kind = object  # exact at any size
    else:
        kind = np.float32 if reach < EXACT_SINGLE else np.float64
    # The dimensions with most mass come first, so the bounds tighten early.
    by_mass = np.argsort(-np.abs(vectors.astype(float)).sum(axis=0), kind="stable")
    q, v = queries[:, by_mass].astype(kind), vectors[:, by_mass].astype(kind).T.copy()
    starts = list(range(0, len(v), STEP))
    q_rest = [np.sqrt((q[:, s:].astype(float) ** 2).sum(axis=1)) for s in starts]
    v_rest = [np.sqrt((v[s:].astype(float) ** 2).sum(axis=0)) for s in starts]
    rows, found, scores = (np.zeros(0, dtype=np.int64) for _ in range(3))
    floor = np.full(len(q), -np.inf)
    for at in range(0, v.shape[1], CHUNK):
        block = v[:, at:at + CHUNK]
        alive = None  # all pairs, until few enough are left to list them
        partial = np.zeros((len(q), block.shape[1]), dtype=kind)
        for n, s in enumerate(starts):
            if alive is None:
                partial += q[:, s:s + STEP] @ block[s:s + STEP]
            else:
                i, j = alive
                partial = partial + np.einsum("nd,nd->n", q[i, s:s + STEP], block[s:s + STEP].T[j])
            if n + 1 == len(starts) or not np.isfinite(floor).all():
                continue
            # A little slack keeps rounding in the bound from dropping a true result.
            if alive is None:
                bound = q_rest[n + 1][:, None] * v_rest[n + 1][None, at:at + CHUNK]
                keep = partial + bound * 1.0001 + 0.5 >= floor[:, None]
                if keep.mean() < 0.1:
                    alive = np.nonzero(keep)
                    partial = partial[alive]
            else:
                i, j = alive
                keep = partial + q_rest[n + 1][i] * v_rest[n + 1][at + j] * 1.0001 + 0.5 >= floor[i]
                alive, partial = (i[keep], j[keep]), partial[keep]
        if alive is None:
            alive = np.nonzero(partial >= floor[:, None])
            partial = partial[alive]
        i, j = alive
        good = (partial >= floor[i]) & (ids[at + j] != query_ids[i])
        rows = np.concatenate([rows, i[good]])
        found = np.concatenate([found, ids[at + j[good]]])
        scores = np.concatenate([scores, partial[good].astype(np.int64)])
        best = np.lexsort((found, -scores, rows))
        rows, found, scores = rows[best], found[best], scores[best]
        first = np.searchsorted(rows, np.arange(len(q)))
        rank = np.arange(len(rows)) - first[rows]
        floor[rows[rank == k - 1]] = scores[rank == k - 1]
        rows, found, scores = rows[rank < k], found[rank < k], scores[rank < k]
    return rows, found, scores


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` best partners of every query row of ``vectors`` (vec_id, vector of integers).

    Only vectors of the same length are compared.  Vectors must not be null or
    hold nulls.  Columns: query_id, rank (from 1), vec_id, score.
    """
    vectors = vectors.select("vec_id", "vector", F.size("vector").alias("width"), is_query.alias("is_query"))
    counts = vectors.agg(F.count("*").alias("n"), F.count_if("is_query").alias("q")).first()
    query_blocks, blocks = -(-counts.q // QUERY_BLOCK) or 1, -(-counts.n // CANDIDATE_BLOCK) or 1
    spread = F.xxhash64("vec_id")
    queries = (vectors.where("is_query").withColumn("query_block", F.pmod(spread, F.lit(query_blocks)).cast("int"))
               .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    candidates = (vectors.withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))
                  .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))
    cell = ["width", "query_block", "block"]

    def best_of_cell(left: pa.Table, right: pa.Table) -> pa.Table:
        ids = left["vec_id"].to_numpy()
        rows, found, scores = (search(matrix(left["vector"]), ids, matrix(right["vector"]), right["vec_id"].to_numpy(), k)
                               if left.num_rows and right.num_rows else (np.zeros(0, dtype=np.int64),) * 3)
        return pa.table({"query_id": ids[rows] if len(ids) else rows, "vec_id": found, "score": scores})

    columns = ["vec_id", "vector", *cell]
    best = (queries.select(columns).groupBy(cell).cogroup(candidates.select(columns).groupBy(cell))
            .applyInArrow(best_of_cell, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, sf_dir: str, k: int = 20, every: int = 20, factor: int = 64) -> DataFrame:
    """The ``k`` best partners of every ``every``-th embedding, over components scaled to integers."""
    rows = read(spark, sf_dir, "embeddings").where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
    return top_k(rows.select("vec_id", scaled(F.col("embedding"), factor).alias("vector")), F.col("vec_id") % every == 0, k)
