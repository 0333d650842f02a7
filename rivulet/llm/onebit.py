"""Largest inner products found with randomly rotated one-bit codes.

A vector is rotated into ``CODE_BITS`` dimensions and only the signs are kept. With one scalar
per vector the signs give an unbiased estimate of its inner product with any query and a bound
on the estimate's error. For each query, only vectors whose upper bound reaches the k-th
largest lower bound are compared exactly.

Queries and vectors are dealt to blocks of bounded size, and every query block meets every
vector block in a task of its own, whose k best per query are ranked once more at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rivulet.sources.tables import read_table

CODE_BITS = 256
# Width of the error bound in standard deviations of the estimate.
BOUND = 2.5
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
_QUERIES_AT_ONCE = 256


def rotation(dimensions: int, bits: int, seed: int = 0) -> np.ndarray:
    """A random map with orthonormal columns from ``dimensions`` to at least ``bits`` dimensions."""
    size = max(bits, -(-dimensions // 8) * 8)
    columns, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, dimensions)))
    return columns


def encode(vectors: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and the scale and the error bound of their estimates."""
    turned = vectors @ turn.T
    length = np.linalg.norm(vectors, axis=1)
    size = turn.shape[0]
    kept = np.abs(turned).sum(axis=1) / (length * np.sqrt(size))  # cosine between a vector and its signs
    scale = length / (kept * np.sqrt(size))
    error = BOUND * length * np.sqrt(np.maximum(1 - kept**2, 0)) / (kept * np.sqrt(size - 1))
    return np.packbits(turned > 0, axis=1), scale, error


def _block_best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int) -> Iterator[tuple]:
    """(query_id, vec_id, score) of each query's k nearest in one block, with ties to smaller ids."""
    codes, scale, error = encode(vectors, turn)
    signs = np.unpackbits(codes, axis=1, count=turn.shape[0]).astype(np.float32) * 2 - 1
    for first in range(0, len(queries), _QUERIES_AT_ONCE):
        some = queries[first : first + _QUERIES_AT_ONCE]
        estimate = (some @ turn.T).astype(np.float32) @ signs.T * scale.astype(np.float32)
        slack = np.linalg.norm(some, axis=1)[:, None] * error
        own = query_ids[first : first + _QUERIES_AT_ONCE, None] == ids
        low = np.where(own, -np.inf, estimate - slack)
        least = np.partition(low, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(some), -np.inf)
        near = (estimate + slack >= least[:, None]) & ~own
        for number, query in enumerate(some):
            at = np.flatnonzero(near[number])
            score = (vectors[at] * query).sum(axis=1)
            best = np.lexsort((ids[at], -score))[:k]
            yield query_ids[first + number], ids[at[best]], score[best]


def _usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """(id, vector as doubles) of the rows that can take part."""
    values = F.col(vector).cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    zero = F.forall(values, lambda x: x == 0)
    return vectors.where(F.col(key).isNotNull() & values.isNotNull()).where(~bad & ~zero).select(F.col(key).alias("id"), values.alias("vector"))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows with the largest inner product for each query.

    Queries are the rows for which ``is_query`` (a condition on the column ``id``) holds; a
    query's own id is no candidate. Scores are exact, in double precision, and ties go to the
    smaller id. Rows without an id, and vectors that are null, zero or hold null or non-finite
    components, take no part; vectors of another length than a query's are not compared with it.
    A row that repeats another's id and vector counts once.
    """
    rows = _usable(vectors, key, vector).groupBy("id", "vector").agg(F.lit(1).alias("one")).drop("one")
    rows = rows.withColumn("size", F.size("vector"))
    total = rows.agg(F.count("id"), F.count(F.when(is_query, 1))).first()
    blocks, query_blocks = max(1, -(-total[0] // BLOCK_VECTORS)), max(1, -(-total[1] // BLOCK_QUERIES))
    code = F.xxhash64("id", "vector")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = rows.withColumn("block", F.pmod(code, F.lit(blocks)).cast("int")).withColumn("query_block", every(query_blocks))
    right = rows.where(is_query).withColumn("query_block", F.pmod(code, F.lit(query_blocks)).cast("int")).withColumn("block", every(blocks))

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        values = table.column("vector").combine_chunks()
        values = values.chunk(0) if isinstance(values, pa.ChunkedArray) else values
        return table.column("id").to_numpy(), values.flatten().to_numpy().reshape(len(table), -1)

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(candidates) and len(queries):
            ids, block = matrix(candidates)
            found = list(_block_best(ids, block, *matrix(queries), rotation(block.shape[1], CODE_BITS), k))
        lengths = [len(x[1]) for x in found]
        return pa.table(
            {
                "query_id": pa.array(np.repeat([x[0] for x in found], lengths).astype(np.int64)),
                "vec_id": pa.array(np.concatenate([x[1] for x in found]) if found else np.array([], dtype=np.int64)),
                "score": pa.array(np.concatenate([x[2] for x in found]) if found else np.array([], dtype=float)),
            }
        )

    on = ["size", "block", "query_block"]
    best = left.groupBy(*on).cogroup(right.groupBy(*on)).applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose vec_id is divisible by 20."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("id") % 20 == 0)
