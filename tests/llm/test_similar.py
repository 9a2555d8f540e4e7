"""Near copies, benchmark items and nearest vectors against plain comparisons."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from salescast.llm.components import connected_components
from salescast.llm.contamination import contaminated_documents
from salescast.llm.near_duplicates import band_count, least_matches, near_duplicate_groups
from salescast.llm.topk import best_of_shard, top_k
from tests.llm.texts import SCHEMA, WORD, documents, place, sentence


def _shingles(text, lower, whole=True):
    words = WORD.findall(lower(text or ""))
    if len(words) < 5:
        return {tuple(words)} if words and whole else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def _ascii_lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def test_near_copies(spark):
    rows = documents()
    got = near_duplicate_groups(spark, spark.createDataFrame(rows, SCHEMA).repartition(3), percent=85).collect()
    sets = [_shingles(t, _ascii_lower) for _, t, *_ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            ids = rows[i][0] is not None and rows[j][0] is not None
            if a and b and (a == b or ids and 100 * len(a & b) >= 85 * len(a | b)):
                group = [group[j] if g == group[i] else g for g in group]
    wanted = []
    for (doc, *_), items, g in zip(rows, sets, group):
        least = min(place(r[0]) for r, other in zip(rows, group) if other == g)
        least = doc if not items else None if least == place(None) else least
        wanted.append((doc, len(items), least, doc == least))
    assert sorted((tuple(r)[:4] for r in got), key=repr) == sorted(wanted, key=repr)


def test_one_row_of_equal_rows_stays(spark):
    rng = random.Random(3)
    a, b, c = (sentence(rng, 40) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (None, b), (None, b), (None, c), (3, None), (3, None)]
    table = spark.createDataFrame([(*r, "n", "p", "s") for r in rows], SCHEMA)
    left = corpus_pipeline.without_near_copies(spark, table, "").collect()
    wanted = [(1, a), (None, b), (None, c), (3, None), (3, None)]
    assert sorted(((r.doc_id, r.text) for r in left), key=repr) == sorted(wanted, key=repr)


def test_crowd_of_near_copies(spark):
    """Copies of one text with ever more words replaced: some chains of links, some strays."""
    rng = random.Random(3)
    words, rows = sentence(rng, 160).split(), []
    for i in range(90):
        copy = list(words)
        for at in rng.sample(range(len(words)), i % 6):
            copy[at] = f"new{rng.randint(0, 40)}"
        rows.append((i, " ".join(copy)))
    sets = [_shingles(t, _ascii_lower) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 2 < len(set(group)) < 60
    got = near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string"), percent=85)
    assert {r.doc_id: r.component_id for r in got.collect()} == dict(enumerate(group))


def test_rare_misses():
    assert (1 - 0.85**6) ** band_count(0.85) <= 1e-6
    needed = least_matches(0.8, 60, batch=20)
    assert [n for n, _ in needed] == [20, 40, 60]
    assert all(0 < m < 0.8 * n for n, m in needed)


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (None, 3), (7, None)]
    links += [(rng.randint(200, 260), rng.randint(200, 260)) for _ in range(40)]
    got = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "x long, y long")).collect()}
    least = {n: n for link in links if None not in link and link[0] != link[1] for n in link}
    for _ in least:
        for a, b in links:
            if a in least and b in least:
                least[a] = least[b] = min(least[a], least[b])
    assert got == least


def test_benchmark_items(spark):
    rng = random.Random(11)
    items = [(i, sentence(rng, n)) for i, n in enumerate((5, 9, 15, 38, 60, 200))]
    items += [(50, "too short"), (51, None), (52, "Zebra"), (53, " "), items[3]]
    rows = documents() + [(n, t, "n", "p", "s") for n, t in enumerate(("It is Too\nshort, zebra", "zebra too short", "too  SHORT"), 5_000)]
    for i, (_, text) in enumerate(items[:6]):
        words = text.split()
        rows += [
            (2_000 + i, f"{sentence(rng, 3_000)} {text.replace('a', 'A')} {sentence(rng, 20)}", "n", "p", "s"),
            (3_000 + i, f"{sentence(rng, 20)} {' '.join(words[: len(words) * 19 // 20])}", "n", "p", "s"),
            (4_000 + i, " ".join(words[: len(words) // 2]), "n", "p", "s"),
        ]
    table, wanted = spark.createDataFrame(rows, SCHEMA), []
    for doc, text, *_ in rows:
        for item, own in dict(items).items():
            a, b = _shingles(own, str.lower), _shingles(text, str.lower, False)
            n, words = len(next(iter(a), ())), WORD.findall((text or "").lower())
            b |= {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
            if a and 100 * len(a & b) >= 80 * len(a):
                wanted.append((doc, item, len(a), len(a & b)))
    got = contaminated_documents(spark, table, spark.createDataFrame(items, "item_id long, text string"))
    assert len(wanted) >= 10 and {(5_001, 50), (5_001, 52), (5_002, 50)} <= {w[:2] for w in wanted}
    assert sorted((tuple(r)[:4] for r in got.collect()), key=repr) == sorted(wanted, key=repr)
    longer = contaminated_documents(spark, table, spark.createDataFrame(items, "item_id long, text string"), shortest=2)
    assert {r.item_id for r in longer.collect()} == {w[1] for w in wanted} - {52}


def test_best_vectors(spark):
    rng = np.random.RandomState(2)
    rows = [(i, rng.randint(-3, 4, 6).tolist()) for i in range(90)]
    rows += [(200, [2**31, -5]), (201, []), (None, [1, 1]), (202, None), rows[4]]
    vectors = spark.createDataFrame(rows, "vec_id long, terms array<long>")
    got = top_k(vectors.where("vec_id % 20 = 0"), vectors, k=4).collect()
    own, wanted = {i: v for i, v in rows if i is not None and v is not None}, []
    for q in (i for i in own if i % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(own[q], v)), i) for i, v in own.items() if i != q)
        wanted += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:4])]
    assert sorted(map(tuple, got)) == sorted(wanted)


def test_blocks_are_pruned():
    rows = np.kron(np.eye(8, dtype=np.int64), np.ones((128, 1), dtype=np.int64)) * 100
    ids = np.arange(len(rows))
    scores, found, visited = best_of_shard(ids[:1], rows[:1], ids, rows, 3)
    assert scores.tolist() == [[10_000] * 3]
    assert found.tolist() == [[1, 2, 3]]
    assert visited.tolist() == [1]
