"""Ranked search against a plain count of terms."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from salescast.llm import ranked_search
from salescast.llm.ranked_search import item_tiles, ranked
from tests.llm.texts import SCHEMA, documents, sentence

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _plain(items, rows, k):
    docs = [(d, Counter(_terms(t))) for d, t, *_ in rows if _terms(t)]
    total, length, out = len(docs), sum(sum(c.values()) for _, c in docs), []
    holders = Counter(t for _, c in docs for t in c)
    for item, text in items:
        found = []
        for doc, counts in docs:
            m, score = 25 + 75 * sum(counts.values()) * total // length, 0
            for term, times in Counter(_terms(text)).items():
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                score += times * weight * (10**9 * counts[term] // (1000 * counts[term] + 8 * m))
            if doc is not None and score > 0:
                found.append((-score, doc))
        out += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(found)[:k])]
    return sorted(out)


def test_ranks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TILE_CELLS", 200)
    rng = random.Random(8)
    rows = documents()
    texts = [sentence(rng, 12), "A b é ß d4", "a a a a b, B!", "zz-yy", "nowhere-1 to.be.found", "", None, rows[3][1]]
    items = [(i * 7 - 3, t) for i, t in enumerate(texts)] + [(900 + i, sentence(rng, i % 9)) for i in range(150)]
    table = spark.createDataFrame([*items, items[0], (None, "a b")], "item_id long, text string")
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    wanted = _plain(items, rows, 4)
    assert sorted(map(tuple, ranked(spark, table, docs, k=4).collect())) == wanted
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 300)
    assert sorted(map(tuple, ranked(spark, table, docs, k=4).collect())) == wanted


def test_no_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked(spark, items.where("false"), docs).collect() == []
    assert ranked(spark, items, docs.where("false")).collect() == []


def test_sums_stay_exact():
    """An item with very many repeats is dealt over tiles that each stay below 2^53."""
    weights = np.array([20_000, 9_000])
    tiles = item_tiles([np.array([0, 1])], [np.array([10**6, 7])], weights)
    assert len(tiles) > 1
    assert all(sum(values) * ranked_search.MOST_IMPACT < 2**53 for *_, (_, _, values) in tiles)
    assert sum(values.sum() for *_, (_, _, values) in tiles) == 10**6 * 20_000 + 7 * 9_000
