"""Benchmark items inside documents, by size-partitioned MinHash containment.

A short test item inside a long document shares a tiny part of the document's
shingles, so sketches of a fixed size would miss it.  The sketches used here
hold every shingle whose hash falls below a limit.  Items are partitioned by
size, and the limit of a partition follows from its smallest item: large items
need a small part of their shingles to be found, short ones nearly all.  A
document is a candidate for the items that share a sketched hash with it;
candidates are verified by exact containment of the item's shingles.

Everything runs in DataFrame operations.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.operators.joins import bounded_rows
from salescast.sources.storage import materialize

MISS = 1e-6
BROADCAST_ROWS = 500_000  # of two or three longs each


def _of_words(text: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of the words of a lower-cased text, null for a missing one."""
    # bound as a lambda's variable, the words are split once and not for each shingle
    words = F.array_remove(F.split(F.lower(text), "[\\x20\\x09-\\x0D]+"), "")
    return F.when(text.isNotNull(), F.transform(F.array(words), result)[0])


def shingle_hashes(text: Column, *sizes: int) -> Column:
    """Distinct hashes of the word shingles of a lower-cased text, of each of ``sizes``.

    Null for a missing text; empty with fewer words than the smallest size.
    """
    def of(words: Column, size: int) -> Column:
        starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - (size - 1))).otherwise(
            F.array().cast("array<int>")
        )
        return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))

    return _of_words(text, lambda words: F.array_distinct(F.concat(*(of(words, size) for size in sizes))))


def sketch_share(shingles: int, containment: float, miss: float = MISS) -> float:
    """Share of all hashes to sketch so that an item of this many shingles, of
    which a document holds ``containment``, goes unseen with chance ``miss``."""
    return 1 - miss ** (1 / max(1, math.ceil(containment * shingles)))


def _small(df: DataFrame) -> DataFrame:
    """Broadcast a table of a few longs a row if its count allows it."""
    return F.broadcast(df) if bounded_rows(df, BROADCAST_ROWS) is not None else df


def contaminated_documents(
    spark: SparkSession, documents: DataFrame, items: DataFrame, percent: int = 80, size: int = 5, shortest: int = 1
) -> DataFrame:
    """(doc_id, item_id, item_shingles, shared, text_key) for each item found.

    An item is found when a document holds ``percent`` of its distinct shingles.
    An item with fewer words than ``size`` is one shingle of its own length; items
    with fewer than ``shortest`` words are left out, as are those without words.
    Missing texts hold nothing.  Repeated rows of an item
    count once, repeated documents are each reported.  ``text_key`` tells apart
    rows that share a doc_id.
    """
    items = items.select("item_id", "text", _of_words(F.col("text"), F.size).alias("words")).where(F.col("words") >= max(1, shortest))
    short = [r[0] for r in items.where(F.col("words") < size).select("words").distinct().collect()]  # fewer than ``size`` values
    whole = _of_words(F.col("text"), lambda words: F.array(F.xxhash64(words)))
    wanted = F.when(F.col("words") < size, whole).otherwise(shingle_hashes(F.col("text"), size))
    items = items.select("item_id", wanted.alias("wanted"))
    items = materialize(items.distinct().withColumn("item", F.monotonically_increasing_id()), spark, "items")

    # one partition of items for each power of two of their size
    partition = F.floor(F.log2(F.size("wanted"))).cast("int")
    sizes = [r[0] for r in items.select(partition.alias("p")).distinct().collect()]  # at most 31 values
    limits = {p: int(sketch_share(2**p, percent / 100) * 2**64) - 2**63 for p in sizes}
    limit = F.lit(None).cast("long")
    for p, most in limits.items():
        limit = F.when(partition == p, F.lit(min(most, 2**63 - 1))).otherwise(limit)
    sketches = items.select("item", F.explode("wanted").alias("hash"), limit.alias("most")).where("hash <= most")

    hashes = documents.select(
        F.xxhash64("text").alias("text_key"), F.explode(shingle_hashes(F.col("text"), size, *short)).alias("hash")
    ).where(F.col("hash") <= max([*limits.values(), -(2**63)]))
    candidates = hashes.join(_small(sketches.select("item", "hash")), "hash").select("text_key", "item").distinct()
    candidates = materialize(candidates, spark, "candidates")

    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    by_text = candidates.groupBy("text_key").agg(F.collect_list("item").alias("items"))
    held = texts.join(_small(by_text) if bounded_rows(candidates, BROADCAST_ROWS) is not None else by_text, "text_key")
    held = held.select("doc_id", "text_key", "items", shingle_hashes(F.col("text"), size, *short).alias("held"))
    found = held.select("doc_id", "text_key", "held", F.explode("items").alias("item")).join(items, "item")
    shared = F.size(F.array_intersect("wanted", "held"))
    found = found.select("doc_id", "item_id", F.size("wanted").alias("item_shingles"), shared.alias("shared"), "text_key")
    return found.where(100 * F.col("shared") >= percent * F.col("item_shingles"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, over all documents."""
    documents, items = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contaminated_documents(spark, documents, items)
