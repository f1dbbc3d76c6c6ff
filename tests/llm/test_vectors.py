"""Operators on vectors against plain versions. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spotwise.llm.hard_negatives import mine_hard_negatives, spanning_tree
from spotwise.llm.vector_dedup import link_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, node string, vector int"
NAN = float("nan")


def unit(x):
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def partners(rng, base, cosine):
    aside = rng.normal(size=base.shape)
    aside = unit(aside - (aside * base).sum(1, keepdims=True) * base)
    return cosine * base + np.sqrt(1 - cosine**2) * aside


@pytest.fixture(scope="module")
def rows():
    """Scattered vectors, close ones, a chain whose ends are not alike, equal ones under
    several ids, and vectors that cannot be compared."""
    rng = np.random.default_rng(3)
    base = unit(rng.normal(size=(60, 16)))
    close = partners(rng, np.repeat(base[:1], 40, axis=0), 0.97)
    chain = [np.r_[np.cos(a), np.sin(a), np.zeros(14)] for a in np.arange(0, 2, 0.4)]
    vectors = [v.tolist() for v in [*base, *close, *chain, *chain[:2], 7 * base[3]]]
    odd = [None, [], [0.0] * 16, [NAN, *[1.0] * 15], [None, *[1.0] * 15], [float("inf"), *[1.0] * 15], [1.0, 2.0]]
    return [(i, v, i % 3) for i, v in enumerate(vectors + odd)]


@pytest.fixture(scope="module")
def vectors(spark, rows):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3).cache()


def comparable(vector):
    return bool(vector) and len(vector) == 16 and all(x is not None and np.isfinite(x) for x in vector)


def test_links_of_all_rows(spark, vectors, rows):
    found = {r.vec_id: r for r in link_vectors(vectors).collect()}
    assert len(found) == len(rows)
    good = [i for i, v, _ in rows if comparable(v) and any(v)]
    near = unit(np.array([rows[i][1] for i in good], dtype=np.float32).astype(float))
    near = near @ near.T >= 0.9
    group = list(good)
    for _ in good:
        group = [min(g for g, n in zip(group, row, strict=True) if n) for row in near]
    for i, links, first in zip(good, near.sum(1) - 1, group, strict=True):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links, first, i == first)
    for i in set(found) - set(good):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert link_vectors(vectors.limit(0)).count() == 0


def test_links_at_the_limit_are_found(spark):
    rng = np.random.default_rng(4)
    base = unit(rng.normal(size=(6_000, 32)))
    pairs = np.concatenate([base, partners(rng, base, rng.uniform(0.901, 0.95, (6_000, 1)))])
    table = spark.createDataFrame([(i, v) for i, v in enumerate(pairs.tolist())], "vec_id bigint, embedding array<double>")
    found = np.array([r.n_links for r in link_vectors(table).sort("vec_id").collect()])
    true = np.concatenate([(pairs[i : i + 2_000] @ pairs.T >= 0.9).sum(1) - 1 for i in range(0, len(pairs), 2_000)])
    assert (found <= true).all() and found.sum() >= 0.98 * true.sum()


def test_equal_vectors_under_repeated_and_missing_ids(spark):
    table = spark.createDataFrame([(5, [1.0, 0.0]), (5, [1.0, 0.0]), (None, [1.0, 0.0]), (None, [0.0, 1.0])], "vec_id bigint, embedding array<double>")
    found = sorted((r.n_links, r.component_id or -1, r.vec_id or -1, r.kept) for r in link_vectors(table).collect())
    assert found == [(0, -1, -1, True), (2, 5, -1, False), (2, 5, 5, True), (2, 5, 5, True)]


def test_hard_negatives(spark, vectors, rows):
    rng = np.random.default_rng(5)
    more = [(1_000 + i, v, i % 4, "x", 1) for i, v in enumerate(unit(rng.normal(size=(6_000, 16)) + 0.3).tolist())]
    table = vectors.union(spark.createDataFrame([*more, (1_000, more[0][1], 9, "x", 1), (None, more[1][1], 1, "x", 1), (9_999, more[1][1], None, "x", 1)], SCHEMA))
    good = [(i, v, label) for i, v, label in [*rows, *(m[:3] for m in more)] if comparable(v)]
    ids, labels = np.array([i for i, _, _ in good]), np.array([label for _, _, label in good])
    points = np.floor(256 * np.array([v for _, v, _ in good], dtype=np.float32).astype(float)).astype(int)
    expected = set()
    for a in np.flatnonzero(ids % 50 == 0):
        scores = points @ points[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            rivals = [i for i in order if labels[i] != labels[a] and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            expected |= {(ids[a], ids[p], k, ids[i], scores[p], scores[i]) for k, i in enumerate(rivals[:5], 1)}
    found = mine_hard_negatives(table, F.col("id") % 50 == 0)
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 500
    assert mine_hard_negatives(vectors.limit(0), F.col("id") % 50 == 0).count() == 0


def test_spanning_tree_is_minimal():
    points = np.random.default_rng(6).normal(size=(40, 3))
    edges = list(spanning_tree(points))
    assert sorted(c for c, _, _ in edges) == list(range(40)) and edges[0][1] == -1
    # Joining the closest groups first gives the least total length.
    groups, total = list(range(40)), 0.0
    pairs = sorted((float(np.linalg.norm(points[a] - points[b])), a, b) for a in range(40) for b in range(a))
    for length, a, b in pairs:
        if groups[a] != groups[b]:
            total, groups = total + length, [groups[a] if g == groups[b] else g for g in groups]
    assert np.isclose(sum(length for _, _, length in edges), total)
