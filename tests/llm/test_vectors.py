"""Clusters and neighbours of vectors against brute force, on vectors made up for the tests."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from tessera.llm import centroids, nearest

SCHEMA = "vec_id long, embedding array<float>, id string, list int, distance string"  # own columns with clashing names
ODD = [None, [], [1.0], [None, 1.0, 1.0, 1.0], [math.nan, 1.0, 1.0, 1.0], [math.inf, 1.0, 1.0, 1.0]]


def _rows(spark, vectors, first=0):
    return spark.createDataFrame([(i, v, "x", 1, "y") for i, v in enumerate(vectors, first)], SCHEMA)


@pytest.mark.parametrize("dims,bits", [(2, 5), (3, 3), (5, 2)])
def test_curve_visits_every_cell_by_single_steps(dims, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    position = centroids.hilbert_positions(cells, bits)
    assert sorted(position.tolist()) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(position)], axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_far_centroids_only():
    rng = np.random.default_rng(2)
    for _ in range(200):
        centres = rng.integers(-50, 50, (16, 3))
        box = rng.integers(-50, 50, 3) + rng.integers(0, 12, (40, 3))
        kept = centroids.candidates(box.min(axis=0), box.max(axis=0), centres)
        nearest_ones = ((box[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        assert set(nearest_ones) <= set(kept) and len(kept) < 16


def _clusters(vectors, k, rounds, scale):
    points = {i: [math.floor(scale * float(np.float32(x))) for x in v] for i, v in vectors.items()}
    order = sorted(points, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())
    centres = [points[i] for i in order[:k]]
    for turn in range(rounds + 1):
        gaps = {i: [sum((a - b) ** 2 for a, b in zip(p, c)) for c in centres] for i, p in points.items()}
        own = {i: g.index(min(g)) for i, g in gaps.items()}
        for c in range(len(centres) if turn < rounds else 0):
            members = [points[i] for i in own if own[i] == c]
            if members:
                centres[c] = [sum(x) // len(members) for x in zip(*members)]
    return {i: (own[i], min(gaps[i]), centres[own[i]]) for i in points}


def test_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(5, 4)) * 8
    vectors = [*(groups[rng.integers(5, size=700)] + rng.normal(size=(700, 4))).tolist(), *[[1.0, -1.0, 0.5, 0.0]] * 300]
    found = centroids.cluster_vectors(_rows(spark, [*vectors, *ODD]), k=6, rounds=3, dims=4).collect()
    wanted = _clusters(dict(enumerate(vectors)), 6, 3, 64)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in found} == wanted and len(found) == 1000
    assert {r["inertia"] for r in found} == {sum(d for _, d, _ in wanted.values())}


def test_clusters_of_few_or_no_vectors(spark):
    assert centroids.cluster_vectors(_rows(spark, ODD), dims=4).count() == 0
    twice = _rows(spark, [[1.0, 2.0], [1.0, 2.0]]).union(_rows(spark, [[1.0, 2.0]]))
    assert [(r["cluster"], r["distance"]) for r in centroids.cluster_vectors(twice, dims=2).collect()] == [(0, 0)] * 3


def _best(vectors, query, k):
    data = {i: np.array(v, np.float32).astype(float) for i, v in vectors.items()}
    scores = {i: sum(float(a * b) for a, b in zip(v, data[query])) for i, v in data.items() if i != query}
    return [(i, scores[i]) for i in sorted(scores, key=lambda i: (-scores[i], i))[:k]]


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(5)
    sizes = rng.choice([0.1, 1.0, 3.0], (3000, 1))  # vectors of unequal length
    vectors = dict(enumerate((rng.normal(size=(3000, 24)) * sizes).tolist()))
    rows = nearest.nearest_vectors(_rows(spark, vectors.values()), "id % 20 = 0", k=10).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 20)) and all(len(f) == 10 for f in found.values())
    true = {q: _best(vectors, q, 10) for q in found}
    assert sum(len({i for i, _ in found[q]} & {i for i, _ in true[q]}) for q in found) >= 0.9 * 10 * len(found)
    scores = {q: dict(_best(vectors, q, 3000)) for q in list(found)[:20]}
    assert all(s == pytest.approx(scores[q][i], rel=1e-12) for q in scores for i, s in found[q])


def test_neighbours_in_small_and_odd_tables(spark):
    vectors = [[1.0, 0.0, 0.0, 0.0], [0.0] * 4, *[[0.5, 0.5, 0.0, 0.0]] * 3, *ODD]
    rows = nearest.nearest_vectors(_rows(spark, vectors).union(_rows(spark, vectors[:1])), "id < 3", k=20).collect()
    found = sorted((r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in rows)
    assert found == [(0, 1, 2, .5), (0, 2, 3, .5), (0, 3, 4, .5), (2, 1, 0, .5), (2, 2, 3, .5), (2, 3, 4, .5)]
    assert nearest.nearest_vectors(_rows(spark, ODD[:2]), "id = 0").count() == 0


def test_a_common_vector_fills_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    rows = nearest.nearest_vectors(_rows(spark, [[0.3, 0.4]] * 600 + [[-1.0, 0.2]]), "id % 20 = 0", k=3).collect()
    assert len(rows) == 31 * 3
    assert all(r["vec_id"] == [i for i in range(5) if i != r["query_id"]][r["rank"] - 1] for r in rows if r["query_id"] != 600)
