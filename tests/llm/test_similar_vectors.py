"""Groups of near-equal vectors against all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from salescast.llm import similar_vectors
from salescast.llm.similar_vectors import Codes, local_groups, similar_groups


def _plain(rows, threshold):
    """{vec_id: (n_links, component)} by comparing all pairs; vectors are padded with zeros."""
    own = {i: np.pad(np.array(v, dtype=float), (0, 12 - len(v))) for i, v in rows}
    ids = list(own)
    unit = np.array([v / np.linalg.norm(v) for v in own.values()])
    near = unit @ unit.T >= threshold
    np.fill_diagonal(near, False)
    group = local_groups(len(ids), *np.nonzero(near))
    least = {g: min(ids[j] for j in range(len(ids)) if group[j] == g) for g in set(group)}
    return {i: (int(n), least[g]) for i, n, g in zip(ids, near.sum(axis=1), group)}


@pytest.mark.parametrize("block", [2_048, 40])
def test_groups(spark, monkeypatch, block):
    monkeypatch.setattr(similar_vectors, "BLOCK_ROWS", block)
    rng = np.random.RandomState(5)
    vectors = [(i * 3 - 30, rng.normal(size=12)) for i in range(300)]
    for centre, number in ((0, 120), (1, 9), (2, 2)):  # a crowd, a few and a pair of near copies
        vectors += [(2_000 * (centre + 1) + i, vectors[centre][1] + rng.normal(size=12) * 0.02) for i in range(number)]
    vectors += [(9_000 + i, vectors[4][1] * 2**i) for i in range(3)] + [(9_100 + i, vectors[5][1]) for i in range(60)]
    vectors += [(9_500, np.ones(3))]
    usable = [(i, v.tolist()) for i, v in vectors]
    odd = [(20_000, None), (20_001, [0.0] * 12), (20_002, [1.0, None]), (20_003, [float("nan")]), (20_004, [float("inf"), 1.0]), (20_005, [])]
    table = spark.createDataFrame([*usable, *odd, usable[0], usable[-2], (None, usable[0][1])], "vec_id long, embedding array<double>")
    got = similar_groups(spark, table.repartition(4), threshold=0.97).collect()
    wanted = _plain(usable, 0.97) | {i: (0, i) for i, _ in odd}
    assert len(got) == len(usable) + len(odd) + 3
    assert {r.vec_id: (r.n_links, r.component_id) for r in got if r.vec_id is not None} == wanted
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert [tuple(r) for r in got if r.vec_id is None] == [(None, 0, None, True)]


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in similar_groups(spark, table).collect()] == [(1, 0, 1, True)]
    assert similar_groups(spark, table.where("false")).collect() == []


def test_pairs_at_the_threshold_are_found():
    """Recall against all pairs where every pair is as far apart as a link may be."""
    rng = np.random.RandomState(9)
    a = rng.normal(size=(4_000, 32)) + 0.5  # vectors that lean to one side
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * side / np.linalg.norm(side, axis=1, keepdims=True)
    codes = Codes(a[:2_000], 1_000_000, 0.9)
    met = (codes.keys(a[2_000:]) == codes.keys(b[2_000:])).any(axis=1)
    assert met.mean() >= 0.9
    buckets = np.unique(codes.keys(a), axis=0)
    assert len(buckets) > 3_900
