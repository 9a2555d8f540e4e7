"""Ranked lexical search by dense blocked multiplication.

Documents are read once and reduced to the counts of those terms that a query
item holds.  Items are then taken in tiles with a compact vocabulary of their
own, documents in tiles of impacts (what one occurrence in an item adds to a
score), and a matrix product of the two scores every document of the tile for
every item.  The products run in doubles: a tile's counts are bounded so that no
partial sum reaches 2^53, hence all scores are exact integers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.llm.words import byte_values, fold_case, prefix_sums, stretches
from salescast.sources.storage import materialize

TILE_ITEMS = 64
TILE_CELLS = 1 << 20  # documents times terms of one tile of impacts
PASS_TERMS = 500_000  # terms of the items that one pass over the documents looks for
CHUNK_BYTES = 1 << 21
MOST_IMPACT = 1_000_000  # the largest quotient of an impact, before its term's weight

_IN_TERM = np.arange(256) >= 128
_IN_TERM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """(first text's number, UTF-8 texts) in chunks of about CHUNK_BYTES."""
    first, size, chunk = 0, 0, []
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "surrogatepass")
        if chunk and size + len(data) > CHUNK_BYTES:
            yield first, chunk
            first, size, chunk = i, 0, []
        chunk.append(data)
        size += len(data) + 1
    if chunk:
        yield first, chunk


def text_terms(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, texts, text of each term, the term's fingerprint) by chunks.

    Terms are maximal runs of ASCII letters, digits and characters beyond ASCII;
    only A-Z are lower-cased.
    """
    for first, chunk in _chunks(texts):
        data = np.frombuffer(b"\n".join(chunk), dtype=np.uint8)
        inside = np.zeros(len(data) + 2, dtype=bool)
        inside[1:-1] = _IN_TERM[data]
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        terms = stretches(prefix_sums(byte_values(fold_case(data))), starts, ends)
        begins = np.cumsum([0] + [len(t) + 1 for t in chunk[:-1]])
        yield first, len(chunk), np.searchsorted(begins, starts, "right") - 1, terms


def _counted(owners: np.ndarray, terms: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets by owner, terms, counts) of the (owner, term number) pairs."""
    width = int(terms.max(initial=0)) + 1
    pairs, counts = np.unique(owners * width + terms, return_counts=True)
    return np.searchsorted(pairs // width, np.arange(number + 1)), pairs % width, counts


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms, counts) of the distinct items; arrays travel as bytes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, number, owners, prints in text_terms(list(batch["text"])):
                names, terms = np.unique(prints, return_inverse=True)
                at, terms, counts = _counted(owners, terms, number)
                cut = [slice(a, b) for a, b in zip(at[:-1], at[1:])]
                rows = batch.iloc[first : first + number]
                yield pd.DataFrame(
                    {
                        "item_id": rows["item_id"].to_numpy(),
                        "n": np.diff(at),
                        "terms": [names[terms[c]].tobytes() for c in cut],
                        "counts": [counts[c].astype(np.int64).tobytes() for c in cut],
                    }
                )

    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null").distinct()
    return items.mapInPandas(count, "item_id long, n long, terms binary, counts binary").where("n > 0")


def _document_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, named, n, terms, counts): all terms counted in n, those of the vocabulary one by one."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, number, owners, prints in text_terms(list(batch["text"])):
                terms = np.minimum(np.searchsorted(vocabulary, prints), len(vocabulary) - 1)
                known = vocabulary[terms] == prints
                at, terms, counts = _counted(owners[known], terms[known], number)
                terms, counts = terms.astype(np.int32), counts.astype(np.int32)
                cut = [slice(a, b) for a, b in zip(at[:-1], at[1:])]
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[first : first + number],
                        "named": batch["named"].iloc[first : first + number],
                        "n": np.bincount(owners, minlength=number),
                        "terms": [terms[c].tobytes() for c in cut],
                        "counts": [counts[c].tobytes() for c in cut],
                    }
                )

    # a missing id would turn the ids of its batch into doubles
    docs = docs.where("text is not null").select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"), F.col("doc_id").isNotNull().alias("named"), "text"
    )
    return docs.mapInPandas(count, "doc_id long, named boolean, n long, terms binary, counts binary").where("n > 0")


def _holders(counted: DataFrame, terms: int) -> np.ndarray:
    """The number of documents that hold each term of the vocabulary."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=terms)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"term": found, "docs": total[found]})

    sums = counted.select("terms").mapInPandas(add, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    sums, out = sums.toPandas(), np.zeros(terms, dtype=np.int64)
    out[sums["term"].to_numpy(np.int64)] = sums["docs"].to_numpy(np.int64)
    return out


def item_tiles(terms: list[np.ndarray], counts: list[np.ndarray], weights: np.ndarray) -> list[tuple]:
    """(first item, items, vocabulary, cells) of the tiles to multiply.

    Cells are (column, item, weighted count).  An item with so many repeats that
    a sum could reach 2^53 goes through several tiles, whose scores are added.
    """
    room = 2**52 // (MOST_IMPACT * max(1, int(weights.max(initial=1))))
    tiles = []
    for first in range(0, len(terms), TILE_ITEMS):
        layers = {}
        for i, (own, many) in enumerate(zip(terms[first : first + TILE_ITEMS], counts[first : first + TILE_ITEMS])):
            used = 0
            for term, count in zip(own.tolist(), many.tolist()):
                while count:
                    part = min(count, room - used % room)
                    layers.setdefault(used // room, []).append((term, i, part * int(weights[term])))
                    used, count = used + part, count - part
        for _, cells in sorted(layers.items()):
            names, columns, values = (np.array(x, dtype=np.int64) for x in zip(*cells))
            vocabulary, at = np.unique(names, return_inverse=True)
            tiles.append((first, min(TILE_ITEMS, len(terms) - first), vocabulary, (at, columns, values)))
    return tiles


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """The k best rows (item, -score, doc_id) of each item, equal scores by doc_id."""
    found = found[:, np.lexsort(found[::-1])]
    start = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - start < k]


def _scorer(tiles: list[tuple], items: int, terms: int, docs: int, length: int, k: int) -> Callable:
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.zeros((3, 0), dtype=np.int64)
        least = np.ones(items, dtype=np.int64)  # scores below this cannot be among the k best
        dense = []
        for first, number, vocabulary, (at, columns, values) in tiles:
            matrix = np.zeros((len(vocabulary), number))
            np.add.at(matrix, (at, columns), values)
            place = np.full(terms, -1, dtype=np.int64)
            place[vocabulary] = np.arange(len(vocabulary))
            dense.append((first, number, place, matrix))
        rows = max(1, TILE_CELLS // max((len(t[2]) for t in tiles), default=1))
        for batch in batches:
            for begin in range(0, len(batch), rows):
                part = batch.iloc[begin : begin + rows]
                ids = part["doc_id"].to_numpy(np.int64)
                owner = np.repeat(np.arange(len(part)), part["terms"].map(len).to_numpy() // 4)
                term = np.frombuffer(b"".join(part["terms"]), np.int32)
                count = np.frombuffer(b"".join(part["counts"]), np.int32).astype(np.int64)
                m = 25 + 75 * part["n"].to_numpy(np.int64) * docs // length
                impact = 1_000_000_000 * count // (1_000 * count + 8 * m[owner])
                scores = np.zeros((len(part), items), dtype=np.int64)
                for first, number, place, matrix in dense:
                    column = place[term]
                    held = column >= 0
                    tile = np.zeros((len(part), len(matrix)))
                    tile[owner[held], column[held]] = impact[held]
                    scores[:, first : first + number] += (tile @ matrix).astype(np.int64)
                who, item = np.nonzero(scores >= least)
                best = _best(np.hstack([best, [item, -scores[who, item], ids[who]]]), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=items) == k)
                last = np.searchsorted(best[0], full, "right") - 1
                least[full] = -best[1, last]
        yield pd.DataFrame({"item": best[0], "score": -best[1], "doc_id": best[2]})

    return score


def ranked(spark: SparkSession, items: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the k best documents of each item, best first.

    A term of df among N documents weighs floor(1000 ln((2N + 2) / (2df + 1))); its
    part in a score levels off with its occurrences and falls with the document's
    length.  Scores are exact integers above 0, ties go to the smaller doc_id.
    Items need (item_id, text), documents (doc_id, text).  Rows without text have
    no terms.  Documents without a doc_id count in the statistics but are not
    returned, items without an item_id are left out.  Items that repeat id and text
    count once; different texts under one item_id are ranked each by itself.
    Documents that repeat are ranked as often as they occur.
    """
    items = materialize(_item_terms(items), spark, "items")
    passes = math.ceil((items.agg(F.sum("n")).first()[0] or 0) / PASS_TERMS)
    results = []
    for number in range(passes):
        mine = items.where(F.pmod(F.xxhash64("item_id", "terms"), F.lit(passes)) == number).toPandas()
        if not len(mine):
            continue
        prints = [np.frombuffer(t, np.uint64) for t in mine["terms"]]
        vocabulary = np.unique(np.concatenate(prints))
        counted = materialize(_document_terms(docs, vocabulary), spark, "document-terms")
        total, length = counted.agg(F.count("*"), F.sum("n")).first()
        holders = _holders(counted, len(vocabulary))
        weights = np.array([math.floor(1_000 * math.log((2 * total + 2) / (2 * df + 1))) for df in holders.tolist()])
        counts = [np.frombuffer(c, np.int64) for c in mine["counts"]]
        tiles = item_tiles([np.searchsorted(vocabulary, p) for p in prints], counts, weights)
        score = _scorer(tiles, len(mine), len(vocabulary), total, length or 1, k)
        found = counted.where("named").mapInPandas(score, "item long, score long, doc_id long")
        # the best of some partitions each, then the best of all
        found = found.withColumn("share", F.spark_partition_id() % 64)
        for keys in (["item", "share"], ["item"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(
            pd.DataFrame({"item": np.arange(len(mine)), "item_id": mine["item_id"]}), "item long, item_id long"
        )
        results.append(found.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    out = results[0]
    for more in results[1:]:
        out = out.unionByName(more)
    return out


def documents_for_benchmark(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    items, docs = (spark.read.parquet(f"{base_dir}/{name}.parquet") for name in ("benchmark", "documents"))
    return ranked(spark, items, docs)
