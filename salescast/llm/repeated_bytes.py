"""Removal of long byte strings that repeat across documents.

Each shard sorts its suffixes and keeps the Burrows-Wheeler transform as runs,
with the first document sampled where an interval starts; repetitive text makes
few runs.  Documents stream through the runs by backward search, and long
matches are marked (see ``repeats``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.repeats import of_documents, trimmed_texts
from salescast.llm.windows import RunLengthIndex
from salescast.llm.words import text_bytes

ANCHOR_BYTES = 20


def kept_bytes(text: str, gone: np.ndarray) -> bytes:
    """The bytes that are not gone."""
    return text_bytes(text)[~gone].tobytes()


def without_repeated_bytes(spark: SparkSession, documents: DataFrame, window: int = 50) -> DataFrame:
    """Each distinct text less every UTF-8 byte that a repeated string covers.

    A string of ``window`` bytes counts as repeated if it also starts in a
    document with a smaller doc_id; strings are judged on the input and never
    cross documents.  Missing texts count as empty; documents without a doc_id
    come last, and rows that share a doc_id take nothing from each other.  What
    is left may cut a character.  See ``repeats.trimmed_texts`` for the columns.
    """
    gram = min(ANCHOR_BYTES, window)
    return trimmed_texts(spark, documents, text_bytes, kept_bytes, RunLengthIndex, window, gram)


def deduplicated_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """For all documents, how many bytes repeated strings of 50 bytes or more
    take away, in how many spans, and a digest of the rest."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    trimmed = without_repeated_bytes(spark, documents).withColumn("kept", F.sha2("kept", 256))
    return of_documents(documents, trimmed, 50, F.sha2(F.lit("").cast("binary"), 256)).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.col("kept").alias("kept_sha256")
    )
