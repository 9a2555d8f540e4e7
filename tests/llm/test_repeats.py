"""Repeated passages, byte strings and line runs against plain searches."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salescast.llm import repeated_bytes, repeated_lines, repeated_passages, repeats, windows
from tests.llm.texts import SCHEMA, WORD, documents, place


def _plain(rows, symbols, joined, window=50):
    """Rows (doc_id, n, removed, spans, digest) by looking up every window."""
    first = {}
    for doc, text, *_ in rows:
        units = symbols(text or "")
        for i in range(len(units) - window + 1):
            key = tuple(units[i : i + window])
            first[key] = min(first.get(key, place(doc)), place(doc))
    out = []
    for doc, text, *_ in rows:
        units = symbols(text or "")
        gone = [False] * len(units)
        for i in range(len(units) - window + 1):
            if first[tuple(units[i : i + window])] < place(doc):
                gone[i : i + window] = [True] * window
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        rest = joined([u for u, g in zip(units, gone) if not g])
        out.append((doc, len(units), sum(gone), spans, hashlib.sha256(rest).hexdigest()))
    return sorted(out, key=repr)


@pytest.mark.parametrize(
    ("trim", "symbols", "joined"),
    [
        (repeated_passages.without_repeated_passages, WORD.findall, lambda words: " ".join(words).encode()),
        (repeated_bytes.without_repeated_bytes, str.encode, bytes),
    ],
)
def test_removed_as_by_plain_search(spark, trim, symbols, joined):
    rows = documents()
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    kept = trim(spark, table).withColumn("kept", F.sha2("kept", 256))
    got = repeats.of_documents(table, kept, 50, F.sha2(F.lit("").cast("binary"), 256)).collect()
    assert sorted((tuple(r) for r in got), key=repr) == _plain(rows, symbols, joined)


def test_no_documents(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repeated_passages.without_repeated_passages(spark, empty).count() == 0
    assert repeated_lines.without_repeated_lines(spark, empty).count() == 0


@pytest.mark.parametrize("index", [windows.WaveletIndex, windows.RunLengthIndex])
def test_ranks_count_symbols(index):
    rng = np.random.RandomState(3)
    for symbols, size in ((1, 5), (3, 64), (40, 1_000)):
        text = np.repeat(rng.randint(0, symbols, size), rng.randint(1, 4, size))
        ends = rng.randint(0, len(text) + 1, 200)
        wanted = text[rng.randint(0, len(text), 200)]
        assert list(index(text).rank(wanted, ends)) == [int((text[:e] == s).sum()) for s, e in zip(wanted, ends)]


@pytest.mark.parametrize(("index", "kind"), [(windows.WaveletIndex, np.uint64), (windows.RunLengthIndex, np.uint8)])
def test_shard_indexes_and_searches_only_what_repeats(index, kind):
    sizes, searches = [], []

    class Counted(index):
        def __init__(self, transform):
            sizes.append(len(transform))
            super().__init__(transform)

        def rank(self, symbols, ends):
            searches.append(len(symbols))
            return super().rank(symbols, ends)

    # made-up symbols: 40 stretches of their own, two with 60 in common, one that
    # repeats itself for long and one that starts like it
    rng = np.random.RandomState(5)
    texts = [rng.randint(0, 200, 80) for _ in range(42)]
    texts[41][:60] = texts[40][20:]
    texts += [np.tile([7, 8], 2_000), np.append(np.tile([7, 8], 30), rng.randint(0, 200, 20))]

    def found(numbers):
        rows = [(i, 0, i, 0, len(texts[i]) - 49, texts[i].astype(kind).tobytes()) for i in numbers]
        shard = pd.DataFrame(rows, columns=["text_key", "text_check", "place", "first", "count", "content"])
        out = repeats._earlier_runs(shard, Counted, 50, np.dtype(kind))
        return sorted(out[["text_key", "first", "count"]].itertuples(index=False, name=None))

    assert found(range(40)) == [] and sizes == []
    assert found(range(44)) == [(41, 0, 11), (43, 0, 11)]
    assert sizes == [80 + 80 + 4_000 + 80 + 4] and len(searches) < 2 * 50


def test_line_runs(spark):
    marks = ["", "", "--", "", "", "}"]
    texts = [["Read on", *marks, "a"], ["b", "Read on", *marks[:4], "c"], [*marks, "a"], ["d", *marks[2:], "a"], marks, ["e", *marks[:2], "b"]]
    rows = documents() + [(1_000 + i, "\n".join(t), "n", "p", "s") for i, t in enumerate(texts)]
    got = repeated_lines.without_repeated_lines(spark, spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["doc_id", "text", "node", "place", "score", "n_lines", "n_removed"]
    # every run of lines and where it starts first
    first, texts = {}, {(place(d), t) for d, t, *_ in rows if t is not None}
    sizes = range(1, 1 + max(text.count("\n") + 1 for _, text in texts))
    for doc, text in texts:
        lines = text.split("\n")
        for key, at in ((tuple(lines[i : i + n]), i) for n in sizes for i in range(len(lines) - n + 1)):
            first[key] = min(first.get(key, (doc, at)), (doc, at))
    wanted = []
    for doc, text, *_ in rows:
        lines, gone = [] if text is None else text.split("\n"), set()
        for n in sizes:
            for i in range(len(lines) - n + 1):
                run = tuple(lines[i : i + n])
                if any(c.isalnum() for line in run for c in line) and first[run] < (place(doc), i):
                    gone.update(range(i, i + n))
        rest = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        wanted.append((doc, rest, len(lines), len(gone)))
    rows = got.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(wanted, key=repr)
