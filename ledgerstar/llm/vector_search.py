"""Exact search for the vectors with the largest inner products, without random access.

Per dimension a block's vectors form a list sorted by value.  The lists are
read from the end that adds most to a query's score, all to the same depth.
What was read gives each vector a lower and an upper bound; once no other
vector's upper bound reaches the k-th lower bound, only few are left, whose
scores are then resolved.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.tables import int64s, key_groups, read_table, shuffle_width

#: Vectors and queries that meet in one block.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 1024
#: Parts of the lists after which the bounds are compared.
DEPTHS = (0.2, 0.4, 0.6, 0.8)


def _top(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its ``k`` best vectors other than itself: positions and scores."""
    n = len(ids)
    size = np.abs(vectors).max(initial=0) * np.abs(queries).max(initial=0) * queries.shape[1]
    kind = np.float32 if size < 1 << 23 else np.float64
    order = np.argsort(vectors, axis=0, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(n)[:, None], axis=0)
    values = np.take_along_axis(vectors, order, axis=0).astype(kind)
    rise, fall = np.maximum(queries, 0).astype(kind), np.minimum(queries, 0).astype(kind)
    slack = 0 if kind == np.float32 else size * 1e-12
    left = np.arange(len(queries))
    for depth in DEPTHS:
        read = math.ceil(depth * n)
        if n <= 64 * k or not len(left):
            break
        top, bottom = rank >= n - read, rank < read
        seen = np.hstack([vectors * top, vectors * bottom, ~top, ~bottom]).astype(kind)
        up, down = rise[left], fall[left]
        # An unread value lies between the last one read and the far end of its list.
        high = seen @ np.hstack([up, down, up * values[n - read], down * values[read - 1]]).T
        low = seen @ np.hstack([up, down, up * values[0], down * values[-1]]).T
        itself = ids[:, None] == query_ids[left]
        low[itself], high[itself] = -np.inf, -np.inf
        bar = np.partition(low, n - k, axis=0)[n - k]
        open_ = high >= bar - slack
        done = open_.sum(0) <= 64 * k
        for q in np.flatnonzero(done):
            yield left[q], *_resolve(np.flatnonzero(open_[:, q]), queries[left[q]], ids, vectors, k)
        left = left[~done]
    # The lists of the remaining queries are read to their ends.
    for q in left:
        yield q, *_resolve(np.flatnonzero(ids != query_ids[q]), queries[q], ids, vectors, k)


def _resolve(some: np.ndarray, query: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    scores = vectors[some] @ query
    best = np.lexsort((ids[some], -scores))[:k]
    return some[best], scores[best]


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, ties to the smaller id.

    Both inputs have ``vec_id`` (long) and ``vector`` (array<long>, without
    nulls).  A query never finds its own id; vectors of another length are not
    compared.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    vectors = vectors.select("vec_id", "vector", F.size("vector").alias("width")).where("vec_id is not null and width > 0")
    queries = queries.select("vec_id", "vector", F.size("vector").alias("width")).where("vec_id is not null and width > 0")
    across, down = max(1, -(-vectors.count() // BLOCK_VECTORS)), max(1, -(-queries.count() // BLOCK_QUERIES))

    def spread(rows: DataFrame, own: str, parts: int, other: str, others: int, asks: bool) -> DataFrame:
        own_block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return rows.select("width", own_block, F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
                           F.lit(asks).alias("asks"), "vec_id", "vector").select("width", "a", "b", "asks", "vec_id", "vector")

    meeting = spread(vectors, "a", across, "b", down, False).union(spread(queries, "b", down, "a", across, True))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in key_groups(batches, ["width", "a", "b"]):
            ids, asks = int64s(block, "vec_id"), int64s(block, "asks")
            rows = block.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            if asks.all() or not asks.any():
                continue
            own, query_ids = ids[~asks], ids[asks]
            found = [(query_ids[q], own[at], scores) for q, at, scores in _top(query_ids, rows[asks], own, rows[~asks], k)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([q for q, _, _ in found], [len(a) for _, a, _ in found])),
                 *(pa.array(np.concatenate([f[i] for f in found])) for i in (1, 2))], ["query_id", "vec_id", "score"])

    best = (meeting.repartition(shuffle_width(vectors.sparkSession), "width", "a", "b").sortWithinPartitions("width", "a", "b")
            .mapInArrow(work, "query_id long, vec_id long, score long"))
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: every component times ``scale``, rounded down.

    Vectors that are null, or hold a null or a component that is no finite number, are left out.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def nearest_vectors_job(spark: SparkSession, folder: str, every: int = 50) -> DataFrame:
    """The five best matches of every vector whose id is divisible by ``every``, among all vectors."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"))
    return largest_products(vectors, vectors.where(F.col("vec_id") % every == 0))
