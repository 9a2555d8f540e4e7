"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are cut into shards, and a shard into blocks of neighbours with the
largest component in common.  A block keeps the largest and the smallest value
of every term (component) beside its forward index, the rows themselves.  For a
query, the terms' extremes sum up to a bound on any score in the block.  The
query visits the blocks from the highest bound down and stops as soon as the
next bound is below its k-th best score so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_ROWS = 16_384
BLOCK_ROWS = 128
QUERY_ROWS = 1_024
NO_SCORE = -np.iinfo(np.int64).max
_WIDTHS = (np.int16, np.int32, np.int64)


def _packed(ids: np.ndarray, rows: list[np.ndarray]) -> tuple:
    """(ids, number of terms, bytes of a value, matrix); short rows end in zeros."""
    matrix = np.zeros((len(rows), max(map(len, rows), default=0)), dtype=np.int64)
    for i, row in enumerate(rows):
        matrix[i, : len(row)] = row
    most = np.abs(matrix).max(initial=0)
    kind = next(t for t in _WIDTHS if most <= np.iinfo(t).max)
    return ids.tobytes(), matrix.shape[1], np.dtype(kind).itemsize, matrix.astype(kind).tobytes()


def _unpacked(ids: bytes, terms: int, width: int, matrix: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    kind = next(t for t in _WIDTHS if np.dtype(t).itemsize == width)
    return ids, np.frombuffer(matrix, kind).reshape(len(ids), terms).astype(np.int64)


def best_of_shard(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(scores, ids, blocks visited) of each query's k best rows, ties to smaller ids.

    Places that no row fills hold NO_SCORE.
    """
    none = NO_SCORE
    terms = max(queries.shape[1], rows.shape[1], 1)
    queries, rows = (np.pad(x, ((0, 0), (0, terms - x.shape[1]))) for x in (queries, rows))
    # doubles hold these integers exactly, and multiply much faster
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * terms
    kind = np.float64 if most < 2**53 else np.int64 if most < 2**63 else object
    queries, rows = queries.astype(kind), rows.astype(kind)

    lead = np.abs(rows).argmax(axis=1)
    order = np.lexsort((ids, rows[np.arange(len(rows)), lead] > 0, lead))
    blocks = [np.sort(order[i : i + BLOCK_ROWS]) for i in range(0, len(order), BLOCK_ROWS)]
    blocks = [b[np.argsort(ids[b], kind="stable")] for b in blocks]
    high, low = (np.array([f(rows[b], axis=0) for b in blocks]) for f in (np.max, np.min))
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")

    scores = np.full((len(queries), k), none, dtype=object if kind is object else np.int64)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    visited = np.zeros(len(queries), dtype=np.int64)
    alive = np.arange(len(queries))
    for step in range(len(blocks)):
        at = visits[alive, step]
        more = bounds[alive, at] >= scores[alive, -1]  # a tie may still have a smaller id
        alive, at = alive[more], at[more]
        if not len(alive):
            break
        visited[alive] += 1
        for block in np.unique(at):
            who, members = alive[at == block], blocks[block]
            got = queries[who] @ rows[members].T
            got = got if kind is object else got.astype(np.int64)
            got[query_ids[who, None] == ids[members]] = none
            top = np.argsort(-got, axis=1, kind="stable")[:, :k]  # members are in order of their ids
            both = np.hstack([scores[who], np.take_along_axis(got, top, axis=1)])
            names = np.hstack([found[who], ids[members][top]])
            best = np.lexsort((names, -both), axis=1)[:, :k]
            scores[who], found[who] = np.take_along_axis(both, best, axis=1), np.take_along_axis(names, best, axis=1)
    return scores, found, visited


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest inner products of each query.

    Both inputs hold (vec_id long, terms array<long>).  A row is never a result
    of the query with its own vec_id.  Ties go to the smaller vec_id; a query
    with fewer than k other rows gets them all.  Vectors of unequal length count
    as filled up with zeros.  Rows that repeat a vec_id and its terms count once;
    rows without a vec_id or terms take no part.
    """
    vectors, queries = (x.where("vec_id is not null and terms is not null").distinct() for x in (vectors, queries))
    shards = max(1, math.ceil(vectors.count() / SHARD_ROWS))
    groups = max(1, math.ceil(queries.count() / QUERY_ROWS))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        packed = _packed(group["vec_id"].to_numpy(np.int64), list(group["terms"]))
        return pd.DataFrame([(group["part"].iloc[0], *packed)], columns=["part", "ids", "terms", "width", "matrix"])

    def parts(rows: DataFrame, number: int) -> DataFrame:
        rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int"))
        return rows.groupBy("part").applyInPandas(pack, "part int, ids binary, terms int, width int, matrix binary")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                query_ids, wanted = _unpacked(row.q_ids, row.q_terms, row.q_width, row.q_matrix)
                ids, rows = _unpacked(row.ids, row.terms, row.width, row.matrix)
                scores, found, _ = best_of_shard(query_ids, wanted, ids, rows, k)
                out = pd.DataFrame(
                    {"query_id": np.repeat(query_ids, k), "vec_id": found.ravel(), "score": scores.ravel()}
                )
                yield out[out["score"] > NO_SCORE]

    # every group of queries meets every shard: the stated queries against all rows, in blocks
    asked = parts(queries, groups).select(
        *(F.col(c).alias(f"q_{c}") for c in ("ids", "terms", "width", "matrix")),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("part"),
    )
    pairs = asked.join(parts(vectors, shards), "part").repartition(shards * groups, "part", F.xxhash64("q_ids")).drop("part")
    near = pairs.mapInPandas(search, "query_id long, vec_id long, score long")
    best = F.slice(F.array_sort(F.collect_set(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    near = near.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
    return near.select("query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", (-F.col("col.s")).alias("score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 nearest vectors of every fiftieth one, by integer inner product.

    Components x become floor(256 * x).  Vectors that are missing or hold a
    missing or non-finite component take no part.
    """
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = vectors.where(F.coalesce(finite, F.lit(False))).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("terms")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors)
