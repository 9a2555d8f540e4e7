"""Removal of long word passages that repeat across documents.

Shards of the corpus hold an FM-index each, whose ranks come from a wavelet
matrix over word numbers; documents stream through it by backward search, and
every stretch matched over a full window is reported (see ``repeats``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.repeats import of_documents, trimmed_texts
from salescast.llm.windows import WaveletIndex
from salescast.llm.words import text_bytes, word_bounds, word_fingerprints

ANCHOR_WORDS = 8


def words_of(text: str) -> np.ndarray:
    """A 64-bit fingerprint for each word."""
    return word_fingerprints(text_bytes(text))[0]


def kept_words(text: str, gone: np.ndarray) -> bytes:
    """The words that are not gone, joined by one space."""
    data = text_bytes(text)
    starts, ends = word_bounds(data)
    own, raw = ~gone, data.tobytes()
    return b" ".join([raw[a:b] for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)])


def without_repeated_passages(spark: SparkSession, documents: DataFrame, window: int = 50) -> DataFrame:
    """Each distinct text less every word that a repeated window covers.

    A window is ``window`` consecutive words; it counts as repeated if it also
    starts in a document with a smaller doc_id.  Windows are judged on the input.
    Texts that are missing, empty or shorter than a window lose nothing;
    documents without a doc_id come last, and rows that share a doc_id take
    nothing from each other.  See ``repeats.trimmed_texts`` for the columns.
    """
    gram = min(ANCHOR_WORDS, window)
    return trimmed_texts(spark, documents, words_of, kept_words, WaveletIndex, window, gram)


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For all documents, how many words repeated passages of 50 words or more
    take away, and a digest of the rest."""
    documents = spark.read.parquet(f"{base_dir}/documents.parquet")
    trimmed = without_repeated_passages(spark, documents).withColumn("kept", F.sha2("kept", 256))
    return of_documents(documents, trimmed, 50, F.sha2(F.lit("").cast("binary"), 256)).select(
        "doc_id", F.col("n").alias("n_words"), "n_removed", F.col("kept").alias("kept_sha256")
    )
