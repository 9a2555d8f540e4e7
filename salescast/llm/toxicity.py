"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios.

A text's features are the distinct character n-grams it holds, hashed into a
fixed number of buckets.  From labelled texts come the log ratios of how often
toxic and clean texts hold each n-gram.  A logistic regression is trained on the
n-grams that differ most between the two, each scaled by its ratio.  Training uses a
bounded sample of the labelled texts; scoring reads every text in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.words import byte_values, fold_case, prefix_sums, stretches, text_bytes
from salescast.sources.storage import materialize

GRAMS = (4, 5, 6)
BUCKETS = 1 << 20
FEATURES = 2048
TRAINING_ROWS = 20_000  # labelled texts to learn from, at most
TRAINING_PARTS = 8


def features(text: str | None) -> np.ndarray:
    """Buckets of the n-grams (of bytes, A-Z as a-z) of a text, with repeats."""
    data = fold_case(text_bytes(text))
    sums = prefix_sums(byte_values(data))
    found = [np.zeros(0, dtype=np.uint64)]
    for n in GRAMS:
        starts = np.arange(max(0, len(data) - n + 1))
        found.append(stretches(sums, starts, starts + n))
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int32)


@dataclass
class Classifier:
    """A weight for each bucket, zero for most, and the score without any."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text)
        found = np.unique(found[self.weights[found] != 0])
        return float(1 / (1 + np.exp(-(self.weights[found].sum(dtype=np.float64) + self.bias))))


def log_count_ratios(toxic: np.ndarray, clean: np.ndarray) -> np.ndarray:
    """Naive Bayes log ratios of smoothed feature counts in the two classes."""
    return np.log((toxic + 1) / (toxic.sum() + len(toxic))) - np.log((clean + 1) / (clean.sum() + len(clean)))


def differences(counts: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many standard errors apart the shares of texts with a feature are."""
    (clean, toxic), (n_clean, n_toxic) = counts + 0.5, texts + 1
    error = np.sqrt((counts.sum(axis=0) + 1) / (texts.sum() + 2) * (1 / n_clean + 1 / n_toxic))
    return (toxic / n_toxic - clean / n_clean) / error


def fit(rows: list[np.ndarray], scales: np.ndarray, labels: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> tuple:
    """(weights, bias) of a logistic regression on scaled binary features.

    ``rows`` lists the features that each text holds.  Plain gradient descent
    with adaptive steps (Adam), from zero, so equal inputs give equal models.
    """
    text = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    held = np.concatenate([np.zeros(0, dtype=np.int64), *rows]).astype(np.int64)
    values = scales[held]
    w, rate = np.zeros(len(scales) + 1), 0.05
    first, second = np.zeros_like(w), np.zeros_like(w)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    w[-1] = np.log(share / (1 - share))
    for step in range(1, steps + 1):
        z = np.bincount(text, values * w[held], minlength=len(rows)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / max(1, len(rows))
        slope = np.append(np.bincount(held, values * error[text], minlength=len(scales)) + penalty * w[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-9)
    return w[:-1] * scales, float(w[-1])


def train(spark: SparkSession, documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Classifier:
    """Learn from at most ``most`` of the rows of ``labels`` (doc_id, toxic).

    The rows are picked by a hash of their doc_id.  Rows without an id, a label
    of 0 or 1 or a document teach nothing; without any, nothing counts as toxic.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # ``most`` rows of two numbers
    texts = materialize(texts.select("text", "toxic").repartition(TRAINING_PARTS), spark, "labelled-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, texts = np.zeros((2, BUCKETS), dtype=np.int32), [0, 0]
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[toxic, np.unique(features(text))] += 1
                texts[toxic] += 1
        yield pd.DataFrame({"counts": [counts.tobytes()], "texts": [texts]})

    # one array of a fixed size for each of a fixed number of parts
    counts, texts_of = np.zeros((2, BUCKETS), dtype=np.int64), np.zeros(2, dtype=np.int64)
    for row in texts.coalesce(TRAINING_PARTS).mapInPandas(count, "counts binary, texts array<long>").toLocalIterator():
        counts += np.frombuffer(row["counts"], np.int32).reshape(2, BUCKETS)
        texts_of += row["texts"]
    if not counts.any():
        return Classifier(np.zeros(BUCKETS, dtype=np.float32), -50.0)
    ratios = log_count_ratios(counts[1], counts[0])
    strength = np.abs(differences(counts, texts_of))
    chosen = np.sort(np.argsort(-strength, kind="stable")[:FEATURES])
    place = np.full(BUCKETS, -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen))

    def held(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [place[np.unique(features(text))] for text in batch["text"]]
            yield pd.DataFrame({"toxic": batch["toxic"], "held": [x[x >= 0].astype(np.int16).tobytes() for x in found]})

    rows = texts.mapInPandas(held, "toxic int, held binary").collect()  # at most ``most`` rows
    rows.sort()
    weights = np.zeros(BUCKETS, dtype=np.float32)
    weights[chosen], bias = fit(
        [np.frombuffer(r["held"], np.int16) for r in rows], ratios[chosen], np.array([r["toxic"] for r in rows])
    )
    return Classifier(weights, bias)


def scorer(spark: SparkSession, classifier: Classifier) -> Callable[[str], Column]:
    """A function of a text column that gives its score, from 0 to 1.

    Higher is more toxic.  Missing and empty texts get the score of a text
    without any known n-gram.
    """
    shared = spark.sparkContext.broadcast(classifier)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype="float64")

    return score


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents, learnt from those whose crc32(doc_id) is no
    multiple of 5; the others are held out to measure the classifier."""
    documents, labels = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels"))
    remainder = F.crc32(F.col("doc_id").cast("string")) % 5
    classifier = train(spark, documents, labels.where(remainder != 0))
    scores = documents.select("doc_id", scorer(spark, classifier)("text").alias("score"))
    return scores.select(
        "doc_id",
        (remainder == 0).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )
