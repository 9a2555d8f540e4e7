"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are compared as sets of word shingles.

1. Texts with equal sets form one class, so a crowd of copies becomes one row.
2. A MinHash signature of each class is cut into bands; classes that share a
   band are candidates.  Their number of bands follows from the similarity
   asked for and from the chance of a miss that is allowed.
3. Every class is first paired with the leaders of its buckets only.  The
   signatures of a pair are compared batch by batch, and the pair is dropped
   as soon as the posterior chance that it is similar enough falls below the
   allowed miss.  The best survivor of a class is verified on the full sets.
4. Once these links are contracted, buckets that still hold several components
   are paired once more with their most central member.
5. Members that even then belong to different components are compared with each
   other in the same way, so that no link between different texts is lost.  Exact bounds keep most
   hopeless pairs from being made: shingles that no other member has cannot be
   shared, and the parities of two sets differ in no more bits than the sets do
   in shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.components import connected_components
from salescast.llm.words import mix, shingles
from salescast.sources.storage import materialize

ROWS_PER_BAND = 6
MISS = 1e-6
BATCH = 30
PARITY_WORDS = 8


def band_count(similarity: float, rows: int = ROWS_PER_BAND, miss: float = MISS) -> int:
    """Bands needed to let a pair of this similarity slip with chance ``miss``."""
    return math.ceil(math.log(miss) / math.log1p(-(similarity**rows)))


def least_matches(similarity: float, length: int, batch: int = BATCH, miss: float = MISS) -> list[tuple[int, int]]:
    """(compared, matches needed) after each batch of signature values.

    With a uniform prior, m matches of n leave a similarity of at least s the
    posterior chance P(Binomial(n + 1, s) <= m); below ``miss`` a pair is dropped.
    """
    needed = []
    for n in range(batch, length + 1, batch):
        chance, m = (1 - similarity) ** (n + 1), 0
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def signature(items: np.ndarray, length: int) -> np.ndarray:
    """MinHash values of a set of fingerprints, 16 bits each."""
    factors = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(length, 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(items), 2048):
        np.minimum(least, np.multiply.outer(factors, items[at : at + 2048]).min(axis=1), out=least)
    return mix(least).astype(np.uint16)


def parities(items: np.ndarray) -> np.ndarray:
    """Whether each of 512 slots gets an odd number of the fingerprints, as bits."""
    slots = mix(items) % np.uint64(64 * PARITY_WORDS)
    odd = np.bincount(slots.astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _set_key(items: np.ndarray) -> tuple[int, int]:
    """A 128-bit fingerprint of a set."""
    return (
        int(mix(items).sum(dtype=np.uint64).view(np.int64)),
        int(mix(items ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)),
    )


def _described(documents: DataFrame, length: int, size: int) -> DataFrame:
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                items = shingles(text, size)
                key = _set_key(items) if len(items) else (None, None)
                rows.append((len(items), *key, signature(items, length).tobytes() if len(items) else None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"], dtype=object)
            out.insert(0, "doc_id", batch["doc_id"].array)
            out.insert(1, "text_key", batch["text_key"].array)
            yield out

    # ids travel as text: pandas turns numbers beside missing ones into floats
    rows = documents.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInPandas(
        describe, "doc_id string, text_key long, n_shingles long, set_a long, set_b long, signature binary"
    ).withColumn("doc_id", F.col("doc_id").cast("long"))


def _sieve(pairs: DataFrame, classes: DataFrame, similarity: float, length: int) -> DataFrame:
    """Pairs (a, b) that survive the comparison of signatures, with their matches."""
    needed = least_matches(similarity, length)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            left, right = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, length) for c in ("sa", "sb"))
            alive, matches, done = np.arange(len(batch)), np.zeros(len(batch), dtype=np.int64), 0
            for n, least in needed:
                matches[alive] += (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
                alive, done = alive[matches[alive] >= least], n
            yield batch[["a", "b"]].iloc[alive].assign(matches=matches[alive])

    left = classes.select(F.col("node").alias("a"), F.col("signature").alias("sa"))
    right = classes.select(F.col("node").alias("b"), F.col("signature").alias("sb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb").mapInPandas(
        compare, "a long, b long, matches long"
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets reach the similarity."""

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            good = []
            for x, y in zip(batch["xa"], batch["xb"], strict=True):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[np.array(good, dtype=bool), ["a", "b"]]

    left = sets.select(F.col("node").alias("a"), F.col("items").alias("xa"))
    right = sets.select(F.col("node").alias("b"), F.col("items").alias("xb"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "xa", "xb").mapInPandas(verify, "a long, b long")


def _star_links(stars: DataFrame, classes: DataFrame, sets: DataFrame, percent: int, length: int) -> DataFrame:
    """For each b of the pairs (a, b), the one with the most equal signature values, if it is a link."""
    alike = _sieve(stars, classes, percent / 100, length)
    return _verified(alike.groupBy("b").agg(F.max_by("a", "matches").alias("a")), sets, percent)


def _placed(members: DataFrame, reached: DataFrame) -> DataFrame:
    """``members`` with their component, which is the node itself where no link leads to it."""
    return members.join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))


def _open_members(spark: SparkSession, placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Members of buckets with several components that may still find a link.

    ``common`` counts a member's shingles that another one has too, and
    ``before`` lists its earlier buckets.
    """
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    nodes = placed.join(mixed.where("low < high").select("bucket"), "bucket")
    nodes = nodes.groupBy("node", "n", "component").agg(F.sort_array(F.collect_set("bucket")).alias("buckets"))
    nodes = materialize(nodes.join(sets, "node"), spark, "open-sets")

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, items in zip(batch["node"], batch["items"], strict=True):
                yield pd.DataFrame({"node": node, "shingle": np.frombuffer(items, np.int64)})

    seen = nodes.select("node", "items").mapInPandas(single, "node long, shingle long")
    seen = seen.groupBy("shingle").agg(F.min("node").alias("node"), F.max("node").alias("last"))
    own = seen.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    nodes = nodes.join(own, "node", "left").withColumn("common", F.col("n") - F.coalesce("own", F.lit(0)))
    members = nodes.where(100 * F.col("common") >= percent * F.col("n")).select(
        "node", "n", "component", "common", "parity", "buckets", F.posexplode("buckets").alias("at", "bucket")
    )
    # a pair is made in the first bucket that it shares
    members = members.withColumn("before", F.expr("slice(buckets, 1, at)")).drop("buckets", "at")
    return materialize(members, spark, "open-bands")


def _central_stars(members: DataFrame) -> DataFrame:
    """(a, b): members beside the one of their bucket with the fewest shingles of its own.

    It is the closest to what a crowd of near copies was made from, so most of
    the crowd is linked with it.
    """
    centre = members.groupBy("bucket").agg(
        F.max(F.struct(F.expr("common / n"), F.col("node").alias("a"), F.col("component").alias("c"))).alias("centre")
    )
    stars = members.join(centre.select("bucket", "centre.a", "centre.c"), "bucket").where("component <> c")
    return stars.select("a", F.col("node").alias("b")).distinct()


def _across_components(members: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that share a bucket, lie in different components and may be similar enough.

    Two sets of n and m shingles are similar enough if they share at least
    percent / (100 + percent) of n + m, and so differ in few enough.
    """
    other = members.select("bucket", *(F.col(c).alias(f"{c}_b") for c in members.columns if c != "bucket"))
    both = F.col("n") + F.col("n_b")
    differing = sum(
        F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("parity_b")[i])) for i in range(PARITY_WORDS)
    )
    return (
        members.join(other, "bucket")
        .where(F.col("component") < F.col("component_b"))
        .where((100 + percent) * F.least("common", "common_b") >= percent * both)
        .where((100 + percent) * differing <= (100 - percent) * both)
        .where(~F.arrays_overlap("before", "before_b"))
        .select(F.col("node").alias("a"), F.col("node_b").alias("b"))
    )


def near_duplicate_groups(
    spark: SparkSession, documents: DataFrame, percent: int = 80, shingle_words: int = 5
) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_key) for each row of ``documents``.

    Documents are linked when their shingle sets overlap by ``percent`` of their
    union; ``component_id`` is the smallest doc_id that links lead to, and
    ``kept`` marks its document.  Texts that are missing or hold no word are
    linked with nothing.  Rows without a doc_id join the group of their text's
    copies, link nothing themselves, and keep a missing component where no copy
    has an id.  ``text_key`` tells apart rows that share a doc_id.
    """
    similarity = percent / 100
    bands = band_count(similarity)
    length = bands * ROWS_PER_BAND
    described = materialize(_described(documents, length, shingle_words), spark, "shingle-sets")
    classes = (
        described.where("set_a is not null")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    classes = materialize(classes, spark, "shingle-classes")

    # (node, bucket) for the buckets with several classes
    width = 2 * ROWS_PER_BAND
    banded = classes.where("id is not null").select(
        "node", "n", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("band"), "signature"
    )
    banded = banded.select(
        "node", "n", F.xxhash64("band", F.expr(f"substring(signature, band * {width} + 1, {width})")).alias("bucket")
    )
    leaders = banded.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("members"))
    shared = materialize(banded.join(leaders.where("members > 1"), "bucket"), spark, "shared-bands")

    # full sets of the candidates only
    wanted = classes.join(shared.select("node").distinct(), "node", "left_semi")
    sets = materialize(_full_sets(documents, wanted, shingle_words), spark, "candidate-sets")

    stars = shared.where("leader <> node").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(_star_links(stars, classes, sets, percent, length), spark, "star-links")
    placed = materialize(_placed(shared, connected_components(spark, links)), spark, "placed-bands")

    members = _open_members(spark, placed, sets, percent)
    central = _star_links(_central_stars(members), classes, sets, percent, length)
    links = materialize(links.unionByName(central), spark, "star-links")
    members = materialize(_placed(members.drop("component"), connected_components(spark, links)), spark, "open-bands")

    across = _across_components(members, percent)
    links = links.unionByName(_verified(_sieve(across, classes, similarity, length).select("a", "b"), sets, percent))
    reached = connected_components(spark, materialize(links, spark, "links"))

    members = classes.join(reached, "node", "left").select(
        "set_a", "set_b", "id", F.coalesce("component", "node").alias("component")
    )
    least = members.groupBy("component").agg(F.min("id").alias("component_id"))
    found = members.join(least, "component").select("set_a", "set_b", "component_id")
    component = F.when(F.col("set_a").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return described.join(found, ["set_a", "set_b"], "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
        "text_key",
    )


def _full_sets(documents: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, items, parity): the sorted shingle fingerprints of the wanted classes."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, node, a, b in batch[["text", "node", "set_a", "set_b"]].itertuples(index=False):
                items = shingles(text, size)
                if len(items) and _set_key(items) == (a, b):  # another text may have the same doc_id
                    rows.append((node, items.tobytes(), parities(items)))
            yield pd.DataFrame(rows, columns=["node", "items", "parity"]).drop_duplicates("node")

    wanted = wanted.select(F.col("id").alias("doc_id"), "node", "set_a", "set_b")
    texts = documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id")
    built = texts.mapInPandas(build, "node long, items binary, parity array<long>")
    return built.groupBy("node").agg(F.first("items").alias("items"), F.first("parity").alias("parity"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near copies among all documents: a document and its group's
    smallest doc_id, linked at a Jaccard similarity of 0.85 or more."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicate_groups(spark, documents, percent=85)
