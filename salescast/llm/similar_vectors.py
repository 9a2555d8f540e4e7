"""Groups of near-equal vectors behind learnt binary codes.

Iterative quantisation turns the principal axes of a sample until the signs of the
rotated components lose as little as possible; the signs are balanced bits whose
Hamming distance follows the angle.  A code is cut into substrings, one for each
table of a multi-index: vectors that agree in at least one substring meet in its
bucket and are compared there by their original components.  Pairs are counted where
they lie and never written out: a bucket returns each vector's number of links and
one way into its local group.

The substrings lengthen with the number of vectors, so buckets stay about the same
size.  The number of tables follows from partners made at the very threshold for the
sampled vectors: tables are added until the wanted share of them is found.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from salescast.llm.components import connected_components
from salescast.sources.storage import materialize

SAMPLE_ROWS = 10_000  # vectors that the rotations are learnt from
BUCKET_ROWS = 1_024  # vectors in a bucket of average size
BLOCK_ROWS = 2_048  # vectors of a crowded bucket that are compared at once
RECALL = 0.95  # share of the pairs at the threshold that the tables are to find
TURNS = 30


def learnt_rotation(sample: np.ndarray, rng: np.random.RandomState) -> tuple[np.ndarray, np.ndarray]:
    """(centre, projection) whose signs code a vector with little quantisation loss."""
    centre = sample.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(sample - centre, rowvar=False).reshape(sample.shape[1], -1))
    own = (sample - centre) @ axes
    rotation, _ = np.linalg.qr(rng.normal(size=(len(axes), len(axes))))
    for _ in range(TURNS):
        left, _, right = np.linalg.svd(np.where(own @ rotation > 0, 1.0, -1.0).T @ own)
        rotation = (left @ right).T
    return centre, axes @ rotation


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Codes:
    """Substrings of learnt codes: ``keys`` gives each unit vector's bucket in every table."""

    def __init__(self, sample: np.ndarray, rows: int, threshold: float, recall: float = RECALL):
        rng = np.random.RandomState(1)
        self.bits = min(31, max(1, math.ceil(math.log2(max(2, rows / BUCKET_ROWS)))))
        self.rotations, self.tables = [], 0
        side = rng.normal(size=sample.shape)
        side -= (side * sample).sum(axis=1, keepdims=True) * sample
        side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
        partners = threshold * sample + math.sqrt(max(0.0, 1 - threshold**2)) * side
        found = np.zeros(len(sample), dtype=bool)
        while found.mean() < recall:
            while self.bits * (self.tables + 1) > len(self.rotations) * sample.shape[1]:
                self.rotations.append(learnt_rotation(sample, rng))
            self.tables += 1
            found |= self.keys(sample)[:, -1] == self.keys(partners)[:, -1]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        signs = np.hstack([(vectors - centre) @ turn > 0 for centre, turn in self.rotations])
        signs = signs[:, : self.bits * self.tables].reshape(len(vectors), self.tables, self.bits)
        return (signs @ (1 << np.arange(self.bits))).astype(np.int32)


def local_groups(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member that each of ``size`` nodes can reach over the links (a, b)."""
    group = np.arange(size)
    while True:
        least = np.minimum(group[a], group[b])
        new = group.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def compared(rows: pd.DataFrame, kind: str, threshold: float) -> pd.DataFrame:
    """(vec_id, links, root) of the vectors in one bucket, or in two blocks of a crowded one.

    A link counts in the first table in which its ends share a bucket.
    """
    table, low, high = (int(rows[c].iloc[0]) for c in ("table", "low", "high"))
    rows = rows.sort_values("vec_id", ignore_index=True)
    ids, copies = rows["vec_id"].to_numpy(np.int64), rows["copies"].to_numpy(np.float64)
    vectors = _unit(np.frombuffer(b"".join(rows["vector"]), kind).reshape(len(rows), -1).astype(np.float64))
    keys = np.frombuffer(b"".join(rows["keys"]), np.int32).reshape(len(rows), -1)
    block = rows["block"].to_numpy()
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    near = vectors[left] @ vectors[right].T >= threshold
    near &= ids[left, None] != ids[right]
    left, right, near = left[near.any(axis=1)], right[near.any(axis=0)], near[near.any(axis=1)][:, near.any(axis=0)]
    for earlier in range(table):
        near &= keys[left, earlier, None] != keys[right, earlier]
    links = np.zeros(len(rows))
    links[left] += near @ copies[right]
    if low != high:
        links[right] += copies[left] @ near
    a, b = np.nonzero(near)
    root = local_groups(len(rows), left[a], right[b])
    out = pd.DataFrame({"vec_id": ids, "links": links.astype(np.int64), "root": ids[root]})
    return out[links > 0]


def similar_groups(spark: SparkSession, vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of each row of (vec_id, embedding).

    Vectors with a cosine of at least ``threshold`` are linked; ``n_links`` counts a
    vector's direct links, ``component_id`` is the smallest vec_id that links lead
    to, and ``kept`` marks that vector.  No pair below the threshold is linked; of
    those just above it about RECALL are found, of closer ones more.

    Missing and zero vectors and those with a missing or non-finite component link
    with nothing, nor do rows without a vec_id, whose component is null; all of them
    are kept.  Shorter vectors count as filled up with zeros.  Rows that repeat a
    vec_id with its vector are one vector, but each is returned.
    """
    kind = "f4" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "f8"
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = vectors.where(usable & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding", F.xxhash64("embedding").alias("h"), F.hash("embedding").alias("g")
    )

    # equal vectors are compared once; the smallest vec_id stands for its copies
    names = valid.groupBy("vec_id", "h", "g").agg(F.count("*").alias("times"))
    copied = names.groupBy("h", "g").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.sum("times").alias("rows")
    )
    copied = names.join(copied.where("rows > 1"), ["h", "g"]).select("vec_id", "h", "g", "first", "copies")
    copied = materialize(copied, spark, "equal-vectors")
    firsts = copied.where("vec_id = first").select("vec_id", "h", "g", "copies")
    single = valid.join(copied, ["vec_id", "h", "g"], "left_anti").withColumn("copies", F.lit(1).cast("long"))
    repeated = valid.join(firsts, ["vec_id", "h", "g"]).dropDuplicates(["vec_id", "h", "g"])
    standing = single.unionByName(repeated).drop("h", "g")

    rows, width = valid.agg(F.count("*"), F.max(F.size("embedding"))).first()
    nothing = vectors.select(
        F.col("vec_id").cast("long"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept")
    )
    if not rows:
        return nothing
    share = max(1, rows // SAMPLE_ROWS)
    sample = valid.where(F.pmod(F.xxhash64("vec_id"), F.lit(share)) == 0).limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]
    if not len(sample):
        sample = valid.limit(SAMPLE_ROWS).select("embedding").toPandas()["embedding"]

    def matrix(arrays: pd.Series) -> np.ndarray:
        out = np.zeros((len(arrays), width), dtype=kind)
        for i, array in enumerate(arrays):
            out[i, : len(array)] = array
        return out

    codes = Codes(_unit(matrix(sample).astype(np.float64)), rows, threshold)

    def code(batches):
        for batch in batches:
            if len(batch):
                own = matrix(batch["embedding"])
                keys = codes.keys(_unit(own.astype(np.float64)))
                yield pd.DataFrame(
                    {
                        "vec_id": batch["vec_id"],
                        "copies": batch["copies"],
                        "vector": [row.tobytes() for row in own],
                        "keys": [row.tobytes() for row in keys],
                        "bucket": list(keys),
                    }
                )

    coded = standing.mapInPandas(code, "vec_id long, copies long, vector binary, keys binary, bucket array<int>")
    coded = materialize(coded, spark, "vector-codes")
    crowded = coded.select(F.posexplode("bucket").alias("table", "key")).groupBy("table", "key").count()
    crowded = crowded.where(F.col("count") > BLOCK_ROWS).select(
        "table", "key", F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    crowded = materialize(crowded, spark, "crowded-buckets")
    placed = coded.select("vec_id", "copies", "vector", "keys", F.posexplode("bucket").alias("table", "key"))
    placed = placed.join(crowded, ["table", "key"], "left")
    # every block of a crowded bucket meets every other one and itself
    placed = placed.withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "blocks")
    near = placed.groupBy("table", "key", "low", "high").applyInPandas(
        lambda group: compared(group, kind, threshold), "vec_id long, links long, root long"
    )
    near = materialize(near, spark, "vector-links")

    components = connected_components(spark, near.where("vec_id <> root").select("vec_id", "root").distinct())
    links = near.groupBy("vec_id").agg(F.sum("links").alias("links"))
    links = links.join(components.withColumnRenamed("node", "vec_id"), "vec_id").withColumnRenamed("vec_id", "_first")
    same = copied.groupBy("vec_id").agg(F.min("first").alias("_first"), F.sum(F.col("copies") - 1).alias("_copies"))
    out = nothing.join(same, "vec_id", "left").withColumn("_first", F.coalesce("_first", "vec_id")).join(links, "_first", "left")
    out = out.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce("_copies", F.lit(0))).alias("n_links"),
        F.coalesce("component", "_first").alias("component_id"),
    )
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return similar_groups(spark, spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding"))
