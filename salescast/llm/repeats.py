"""Windows of symbols that also start in an earlier document.

The search is exact for all documents and grows with their total length:

1. Each text is cut into stretches of windows that share an anchor, a place
   chosen by the window's content alone (see ``anchors``).  Anchors held by one
   text only are dropped, and with them nearly all text that is not repeated.
2. The remaining stretches travel to the shard of their anchor, where all copies
   of a window meet.  A stretch that several texts of one partition share
   travels once.
3. A shard indexes those of its distinct stretches that have windows in common and
   streams them through backward search, which tells for every window the first
   document that holds it.

Exact copies of a text are found by their hash and never searched.  What the
symbols are and which index is used are up to the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescast.llm.anchors import anchored_stretches
from salescast.llm.windows import earliest_holders, with_common_windows
from salescast.llm.words import byte_values

SHARD_SYMBOLS = 1 << 20
NO_ID = 2**63 - 1


def text_columns() -> dict[str, Column]:
    """A 96-bit key of ``text`` (missing counts as empty) and the document's place."""
    text = F.coalesce("text", F.lit(""))
    return {
        "text": text,
        "text_key": F.xxhash64(text),
        "text_check": F.crc32(text),
        "place": F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)),
    }


def _reduced(anchors: np.ndarray, buckets: int) -> np.ndarray:
    """Anchors as (bucket, 32 more bits), the form in which they are counted."""
    return (anchors % np.uint64(buckets) << np.uint64(32)) | (anchors >> np.uint64(32))


def _anchored(values: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return anchored_stretches(byte_values(values) if values.dtype == np.uint8 else values, window, gram)


def _by_bucket(anchors: np.ndarray, owners: np.ndarray, known: np.ndarray, keys: np.ndarray, sure: bool) -> list[tuple]:
    """A row for each bucket: its anchors text by text, and each text's key and number of anchors."""
    if not len(anchors):
        return []
    bucket = (anchors >> np.uint64(32)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    bucket, anchors, owners, known = bucket[order], anchors[order].astype(np.uint32), owners[order], known[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    runs = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (owners[1:] != owners[:-1])))
    counts, texts = np.diff(np.append(runs, len(owners))).astype(np.uint32), keys[owners[runs]]
    rows = []
    for a, b in zip(cuts, np.append(cuts[1:], len(bucket))):
        own = slice(*np.searchsorted(runs, (a, b)))
        rows.append(
            (
                bucket[a],
                sure,
                anchors[a:b].tobytes(),
                texts[own, 0].tobytes(),
                texts[own, 1].astype(np.uint32).tobytes(),
                counts[own].tobytes(),
                np.packbits(known[a:b]).tobytes(),
            )
        )
    return rows


def _shared_anchors(texts: DataFrame, symbols: Callable, window: int, gram: int, buckets: int) -> DataFrame:
    """(text_key, text_check, anchor) for the anchors that several distinct texts hold."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates(["text_key", "text_check"])
            keys = np.stack([batch["text_key"].to_numpy(np.int64), batch["text_check"].to_numpy(np.int64)], axis=1)
            found = [np.unique(_reduced(_anchored(symbols(t), window, gram)[2], buckets)) for t in batch["text"]]
            anchors = np.concatenate([np.zeros(0, np.uint64), *found])
            owners = np.repeat(np.arange(len(batch)), [len(x) for x in found])
            order = np.argsort(anchors, kind="stable")
            again = np.append(False, anchors[order][1:] == anchors[order][:-1])[: len(anchors)]
            # what texts of this batch share is known; one of them tells the others
            repeated, known = np.zeros((2, len(anchors)), dtype=bool)
            repeated[order], known[order] = again, again | np.append(again[1:], False)[: len(anchors)]
            for rows, sure in ((~repeated, False), (known, True)):
                yield pd.DataFrame(
                    _by_bucket(anchors[rows], owners[rows], known[rows], keys, sure),
                    columns=["bucket", "sure", "anchors", "owners", "checks", "counts", "known"],
                )

    def match(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        anchors = np.frombuffer(b"".join(group["anchors"]), np.uint32)
        counts = np.frombuffer(b"".join(group["counts"]), np.uint32)
        owners = np.repeat(np.frombuffer(b"".join(group["owners"]), np.int64), counts)
        checks = np.repeat(np.frombuffer(b"".join(group["checks"]), np.uint32), counts)
        if not key[1]:
            sizes = group["anchors"].str.len() // 4
            known = [np.unpackbits(np.frombuffer(k, np.uint8), count=n) for k, n in zip(group["known"], sizes)]
            known = np.concatenate(known).astype(bool)
            order = np.argsort(anchors, kind="stable")
            anchors, owners, checks, known = anchors[order], owners[order], checks[order], known[order]
            again = np.append(False, anchors[1:] == anchors[:-1])
            shared = (again | np.append(again[1:], False)) & ~known
            anchors, owners, checks = anchors[shared], owners[shared], checks[shared]
        full = (np.int64(key[0]) << 32) | anchors.astype(np.int64)
        return pd.DataFrame({"text_key": owners, "text_check": checks.astype(np.int64), "anchor": full})

    packed = texts.select("text_key", "text_check", "text").mapInPandas(
        collect, "bucket long, sure boolean, anchors binary, owners binary, checks binary, counts binary, known binary"
    )
    return packed.groupBy("bucket", "sure").applyInPandas(match, "text_key long, text_check long, anchor long")


def earlier_windows(
    spark: SparkSession, documents: DataFrame, symbols: Callable, index: Callable, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """(texts, found) of ``documents`` (doc_id, text).

    ``symbols`` turns a text into an array of bytes or of 64-bit words, and
    ``index`` builds the rank structure of a shard.  Anchors are ``gram`` symbols.

    ``texts`` holds each distinct text once, with text_key, text_check and its
    first document's place.  ``found`` holds, for the texts with any, the runs of
    windows that also start in an earlier document: arrays of first windows
    and of numbers of windows (text_key, text_check, starts, counts).
    """
    kind = symbols("").dtype
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keyed = documents.select(*(c.alias(n) for n, c in text_columns().items()))
    texts = keyed.groupBy("text_key", "text_check").agg(F.min("place").alias("place"), F.first("text").alias("text"))
    shared = _shared_anchors(keyed, symbols, window, gram, buckets)
    shared = shared.groupBy("text_key", "text_check").agg(F.collect_set("anchor").alias("anchors"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values("place", kind="stable")
            seen: dict[bytes, int] = {}
            for at in range(0, len(batch), 512):
                rows, found, contents, known = batch.iloc[at : at + 512], [], [], []
                for place, text, anchors in zip(rows["place"].tolist(), rows["text"], rows["anchors"]):
                    values = symbols(text)
                    first, count, anchor = _anchored(values, window, gram)
                    wanted = np.isin(_reduced(anchor, buckets).astype(np.int64), anchors)
                    wanted = np.stack([first, count, anchor.astype(np.int64)])[:, wanted]
                    raw, starts = values.tobytes(), wanted[0] * values.itemsize
                    ends = starts + (wanted[1] + window - 1) * values.itemsize
                    own = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
                    # an earlier text of this batch may hold all of it
                    known += [seen.setdefault(content, place) < place for content in own]
                    contents += own
                    found.append(wanted)
                owner = np.repeat(np.arange(len(rows)), [x.shape[1] for x in found])
                (first, count, anchor), known = np.hstack(found), np.array(known, dtype=bool)
                out = rows[["text_key", "text_check", "place"]].iloc[owner].reset_index(drop=True)
                contents = [None if again else content for content, again in zip(contents, known.tolist())]
                yield out.assign(first=first, count=count, anchor=np.where(known, out["text_key"], anchor), content=contents)

    columns = "text_key long, text_check long, place long, first int, count int, anchor long"
    stretches = texts.join(shared, ["text_key", "text_check"]).select("text_key", "text_check", "place", "text", "anchors")
    stretches = stretches.mapInPandas(cut, f"{columns}, content binary")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _shards(batches):
            known = shard["content"].isna()
            yield shard.loc[known, ["text_key", "text_check", "first", "count"]]
            shard = shard[~known]
            if len(shard):
                yield _earlier_runs(shard, index, window, kind)

    found = stretches.repartition(buckets, "anchor").sortWithinPartitions("anchor")
    found = found.mapInPandas(search, "text_key long, text_check long, first int, count int")
    found = found.groupBy("text_key", "text_check").agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    return texts, found.select("text_key", "text_check", F.col("runs.first").alias("starts"), F.col("runs.count").alias("counts"))


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of their anchors, cut between anchors once there are enough."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch["content"].str.len().sum()
        if size >= SHARD_SYMBOLS:
            rows = pd.concat(held, ignore_index=True)
            open_anchor = rows["anchor"] == rows["anchor"].iloc[-1]
            if not open_anchor.all():
                yield rows[~open_anchor]
                held = [rows[open_anchor]]
                size = held[0]["content"].str.len().sum()
    if held:
        yield pd.concat(held, ignore_index=True)


def _earlier_runs(shard: pd.DataFrame, index: Callable, window: int, kind: np.dtype) -> pd.DataFrame:
    """Runs of windows of the shard's stretches that start in earlier documents."""
    which, contents = pd.factorize(shard["content"])
    place, first, count = (shard[c].to_numpy() for c in ("place", "first", "count"))
    least = np.full(len(contents), NO_ID)
    np.minimum.at(least, which, place)
    order = np.flatnonzero(with_common_windows(contents, window, kind))
    order = order[np.argsort(least[order], kind="stable")]
    holders, sizes = earliest_holders(index, [contents[i] for i in order], least[order], window, kind)

    # runs of earlier windows in each distinct stretch, in the order of the index
    earlier = holders < np.repeat(least[order], sizes)
    begin = np.cumsum(sizes) - sizes
    opens, closes = earlier.copy(), earlier.copy()
    opens[1:] &= ~earlier[:-1]
    opens[begin] = earlier[begin]
    closes[:-1] &= ~earlier[1:]
    closes[begin + sizes - 1] = earlier[begin + sizes - 1]
    opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
    owner = np.searchsorted(begin, opens, "right") - 1
    runs = np.bincount(owner, minlength=len(order) + 1)

    # a later copy of a stretch goes whole, the first one loses its runs; the last
    # number is for stretches without any
    number = np.full(len(contents), len(order))
    number[order] = np.arange(len(order))
    later, own = np.flatnonzero(place > least[which]), np.flatnonzero(place == least[which])
    many = runs[number[which[own]]]
    run = np.repeat((np.cumsum(runs) - runs)[number[which[own]]] - np.cumsum(many) + many, many) + np.arange(many.sum())
    own = np.repeat(own, many)
    out = shard[["text_key", "text_check"]].iloc[np.append(later, own)]
    return out.assign(
        first=np.append(first[later], first[own] + opens[run] - begin[owner[run]]),
        count=np.append(count[later], closes[run] - opens[run] + 1),
    )


def covered(length: int, starts: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``length`` symbols lie in one of the given runs of windows."""
    edges = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edges, np.asarray(starts, dtype=np.int64), 1)
    np.add.at(edges, np.asarray(starts, dtype=np.int64) + np.asarray(counts, dtype=np.int64) + window - 1, -1)
    return np.cumsum(edges[:-1]) > 0


def trimmed_texts(
    spark: SparkSession, documents: DataFrame, symbols: Callable, keep: Callable, index: Callable, window: int, gram: int
) -> DataFrame:
    """Each distinct text without what also starts in earlier documents.

    Columns: text_key, text_check, place, n (symbols), n_removed, n_spans and
    kept, the bytes that ``keep`` makes of a text and of which symbols are gone.
    They hold for the text's first document, whose doc_id is ``place``.
    """

    def trim(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 512):
                rows = []
                for key, check, place, text, starts, counts in batch.iloc[at : at + 512].itertuples(index=False):
                    n = len(symbols(text))
                    none = starts is None
                    gone = covered(n, [] if none else starts, [] if none else counts, window)
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    rows.append((key, check, place, n, int(gone.sum()), spans, keep(text, gone)))
                yield pd.DataFrame(
                    rows, columns=["text_key", "text_check", "place", "n", "n_removed", "n_spans", "kept"]
                )

    texts, found = earlier_windows(spark, documents, symbols, index, window, gram)
    texts = texts.join(found, ["text_key", "text_check"], "left")
    return texts.select("text_key", "text_check", "place", "text", "starts", "counts").mapInPandas(
        trim, "text_key long, text_check long, place long, n long, n_removed long, n_spans long, kept binary"
    )


def of_documents(documents: DataFrame, trimmed: DataFrame, window: int, nothing: Column) -> DataFrame:
    """``trimmed`` for each row of ``documents``, with its doc_id.

    In later copies of a text every window also starts in an earlier document,
    so nothing is left of them unless they are shorter than a window.  ``nothing``
    is the value of ``kept`` for an empty rest.
    """
    columns = text_columns()
    rows = documents.select("doc_id", *(columns[c].alias(c) for c in ("text_key", "text_check")), columns["place"].alias("own"))
    rows = rows.join(trimmed, ["text_key", "text_check"])
    copied = (F.col("own") > F.col("place")) & (F.col("n") >= window)
    return rows.select(
        "doc_id",
        "n",
        F.when(copied, F.col("n")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.col("n_spans")).cast("long").alias("n_spans"),
        F.when(copied, nothing).otherwise(F.col("kept")).alias("kept"),
    )
