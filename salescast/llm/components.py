"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.sources.storage import materialize


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours on the smallest node around: the larger ones of every
    node, or a node's smaller ones and itself."""
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    # here a is the centre and b its neighbour
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    hung = edges.join(least, "a")
    if larger:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return hung.where("a > b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links``, whose two columns hold longs.

    ``component`` is the smallest node that can be reached.  Links with nulls
    or from a node to itself say nothing and are left out.  Each round writes
    its links, about as many as there are nodes, to the shared working folder;
    the number of rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("a") != F.col("b"))
    )
    state = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    before = None
    while True:
        edges = materialize(_star(_star(edges, True), False), spark, "components")
        now = tuple(edges.agg(F.count("*"), state).first())
        if now == before or not now[0]:
            break
        before = now
    # every edge now leads from a node straight to its component's smallest
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
