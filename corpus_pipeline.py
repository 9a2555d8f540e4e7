"""From raw documents to packed token sequences, stage by stage.

Each stage is a function (spark, docs, base_dir) whose result is written as
Parquet and read again as the documents of the next one.  All stages but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.contamination import contaminated_documents
from salescast.llm.near_duplicates import near_duplicate_groups
from salescast.llm.packing import packed_sequences
from salescast.llm.repeated_lines import without_repeated_lines
from salescast.llm.toxicity import scorer, train
from salescast.sources.storage import materialize


def clean_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that a classifier trained on ``labels`` finds toxic."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    score = scorer(spark, train(spark, docs, labels))
    return docs.where(score("text") < 0.5)


def without_copied_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take later copies of repeated line runs out of the texts.

    Documents of which nothing but white space is left go; those that had no
    text before stay.
    """
    left = without_repeated_lines(spark, docs.select(F.struct("*").alias("row"), "doc_id", "text"))
    left = left.where("n_removed = 0 or text rlike '[^\\\\x20\\\\x09-\\\\x0D]'")
    columns = {c: F.col("row").getField(c) for c in docs.columns} | {"text": F.col("text")}
    if "n_chars" in columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("n_removed") > 0, n_chars).otherwise(columns["n_chars"])
    return left.select(*(c.alias(n) for n, c in columns.items()))


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest doc_id.

    Of rows with the same doc_id and text, or the same text and no doc_id, one stays.
    """
    groups = near_duplicate_groups(spark, docs)
    copies = groups.groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.first("kept").alias("kept"), F.count("*").alias("rows")
    )
    copies = copies.where("not kept or rows > 1 and _key <> xxhash64(cast(null as string))")
    copies = materialize(copies, spark, "copies")
    same = docs["doc_id"].eqNullSafe(copies["_id"]) & (F.xxhash64(docs["text"]) == copies["_key"])
    repeated = docs.join(copies.where("kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(copies, same, "left_anti").unionByName(repeated)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold an item of ``benchmark``.

    Items of fewer than five words are common speech, which clean documents hold too."""
    found = contaminated_documents(spark, docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"), shortest=5)
    found = found.select(F.col("text_key").alias("_key")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["_key"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids in sequences of 2048; TOKENIZER_DIR names the tokenizer's folder."""
    return packed_sequences(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", clean_documents),
    ("line_dedup", without_copied_lines),
    ("near_dedup", without_near_copies),
    ("decontamination", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed sequences."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, base_dir), spark, name)
    return STAGES[-1][1](spark, docs, base_dir)
