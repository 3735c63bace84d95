"""Metrics and cluster measures against brute-force versions on small rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from tessera.operators import clustering as C
from tessera.operators import metrics as M


def _brute_silhouette(points, labels):
    total = 0.0
    for i, (x, l) in enumerate(zip(points, labels)):
        d = lambda y: sum((a - b) ** 2 for a, b in zip(x, y))
        own = [d(y) for j, (y, m) in enumerate(zip(points, labels)) if m == l and j != i]
        if not own:
            continue
        a = sum(own) / len(own)
        b = min(sum(d(y) for y, m in zip(points, labels) if m == o) / labels.count(o)
                for o in set(labels) if o != l)
        total += 0.0 if a == b else (1 - a / b if a < b else b / a - 1)
    return total / len(points)


def test_silhouette_small_case(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0), (10.0, 1)], "x double, cluster int")
    got = C.silhouette(df, ["x"], "cluster").first()[0]
    assert got == pytest.approx(0.659218107, rel=1e-8)


def test_silhouette_matches_pairwise(spark):
    rng = random.Random(7)
    pts = [(rng.gauss(g * 3, 1), rng.gauss(-g, 1)) for g in range(3) for _ in range(15)]
    pts.append((50.0, 50.0))
    labels = [g for g in range(3) for _ in range(15)] + [3]
    df = spark.createDataFrame([(x, y, l) for (x, y), l in zip(pts, labels)], "x double, y double, cluster int")
    got = C.silhouette(df, ["x", "y"], "cluster").first()[0]
    assert got == pytest.approx(_brute_silhouette(pts, labels), rel=1e-9)


def test_silhouette_refuses_one_cluster(spark):
    df = spark.createDataFrame([(0.0, 0), (1.0, 0)], "x double, cluster int")
    with pytest.raises(ValueError):
        C.silhouette(df, ["x"], "cluster")


def test_assign_and_wssse(spark):
    rows = [(0.0 + i * 0.1, 0.0) for i in range(5)] + [(10.0 + i * 0.1, 1.0) for i in range(5)]
    df = spark.createDataFrame(rows, "x double, y double")
    model = C.fit_kmeans(df, ["x", "y"], 2)
    centres = C.centres_of(model)
    out = C.assign(df, model).collect()
    groups = {}
    for r in out:
        groups.setdefault(r["cluster"], set()).add(r["x"] >= 5)
    assert len(groups) == 2 and all(len(g) == 1 for g in groups.values())
    for r in out:
        d = [sum((a - b) ** 2 for a, b in zip((r["x"], r["y"]), c)) for c in centres]
        assert r["cluster"] == d.index(min(d))
    brute = sum(sum((a - b) ** 2 for a, b in zip((r["x"], r["y"]), centres[r["cluster"]])) for r in out)
    got = C.wssse(C.assign(df, model), ["x", "y"], "cluster", centres).first()[0]
    assert got == pytest.approx(brute, rel=1e-9)


def test_exact_auc_with_ties(spark):
    rows = [(0.9, 1), (0.9, 0), (0.5, 1), (0.2, 0), (0.2, 1), (0.1, 0)]
    pos = [s for s, l in rows if l == 1]
    neg = [s for s, l in rows if l == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p, n in itertools.product(pos, neg)) / (len(pos) * len(neg))
    df = spark.createDataFrame(rows, "score double, label int")
    assert M.roc_auc_value(df, "score", "label") == pytest.approx(brute)


def test_class_report_and_weighted_f1(spark):
    pairs = [(1, 1.0), (1, 0.0), (0, 0.0), (0, 0.0), (0, 1.0), (1, 1.0)]
    df = spark.createDataFrame(pairs, "label int, prediction double")
    rep = {r["label"]: r for r in M.class_report(df, "label", "prediction", beta=0.2).collect()}
    tp1, pred1, sup1 = 2, 3, 3
    p, r, b2 = tp1 / pred1, tp1 / sup1, 0.04
    assert rep[1]["precision"] == pytest.approx(p)
    assert rep[1]["f_beta"] == pytest.approx((1 + b2) * p * r / (b2 * p + r))
    f1 = {c: 2 * (2 / 3) * (2 / 3) / (4 / 3) for c in (0, 1)}
    assert M.weighted_f1(df, "label", "prediction").first()[0] == pytest.approx((f1[0] * 3 + f1[1] * 3) / 6)


def test_class_report_empty_prediction(spark):
    df = spark.createDataFrame([(1, 0.0), (0, 0.0)], "label int, prediction double")
    rep = {r["label"]: r for r in M.class_report(df, "label", "prediction").collect()}
    assert rep[1]["precision"] == 0.0 and rep[1]["f_beta"] == 0.0


def test_choose_k_prefers_interior_peak(spark):
    curve = [(2, 0.69, 10.0), (3, 0.55, 9.0), (4, 0.51, 8.0), (5, 0.54, 7.0), (6, 0.46, 8.5), (7, 0.40, 6.0)]
    df = spark.createDataFrame(curve, "k int, silhouette double, wssse double")
    assert C.choose_k(df).first()["k"] == 5
    flat = spark.createDataFrame([(2, 0.9, 1.0), (3, 0.5, 1.0), (4, 0.4, 1.0)], "k int, silhouette double, wssse double")
    assert C.choose_k(flat).first()["k"] == 2


def test_names_follow_first_id(spark):
    df = spark.createDataFrame([("b", 0), ("a", 1), ("c", 1), ("d", 0)], "c0 string, cluster int")
    mapping, named = C.name_by_first_id(df, "c0", "cluster")
    assert mapping == {1: "a", 0: "b"}
    assert dict((r["c0"], r["output"]) for r in named.collect()) == {"a": "a", "c": "a", "b": "b", "d": "b"}
    with pytest.raises(ValueError):
        C.name_by_first_id(df, "c0", "cluster", names=["x"])


# Silhouette and within-cluster cost of a recorded k-means sweep over k = 2..26
# on another numeric table; its best interior silhouette peak is k = 5.
RECORDED_SWEEP = [
    (2, 0.6940572525386035, 28185.10066417899), (3, 0.5572529662893303, 22008.574098344907),
    (4, 0.5154036406408425, 19589.86468894736), (5, 0.536897605039987, 13473.549285828007),
    (6, 0.45862879712123383, 17791.69495852098), (7, 0.44294578890199726, 11272.871057488925),
    (8, 0.4700434549925121, 9594.651247561376), (9, 0.48104040376786145, 9795.01234180191),
    (10, 0.43899273873641287, 8758.982152012879), (11, 0.48356969581835235, 8037.954395677206),
    (12, 0.45321197963830084, 7208.48416135576), (13, 0.4465922987243851, 6893.509580242627),
    (14, 0.43677026205635366, 7494.33415775696), (15, 0.42118423144421957, 7077.149179877458),
    (16, 0.4409772319229304, 5890.40624931232), (17, 0.4283320167722974, 5697.454372608206),
    (18, 0.4271385997735033, 5558.662488094609), (19, 0.43170236862463723, 5235.802158830529),
    (20, 0.4253866114981317, 5115.76280587939), (21, 0.4183847107105289, 4884.837024650021),
    (22, 0.4092837781562356, 4818.097487233052), (23, 0.4149247968725953, 4548.250816931673),
    (24, 0.3981139093903715, 4778.18214365885), (25, 0.39830519047512547, 4336.53584985353),
    (26, 0.40072040067884984, 4250.514566821123),
]


def test_choose_k_on_recorded_sweep(spark):
    df = spark.createDataFrame(RECORDED_SWEEP, "k int, silhouette double, wssse double")
    assert C.choose_k(df).first()["k"] == 5
    assert C.choose_k(df, "max").first()["k"] == 2


def test_a_sweep_gives_separate_fits_in_shared_passes(spark):
    rows = spark.range(3000).selectExpr("cast(id * 37 % 101 as double) a", "cast(pow(id % 89, 2) / 80 as double) b").coalesce(2).persist()
    ks, jobs = range(2, 8), lambda: len(spark.sparkContext.statusTracker().getJobIdsForGroup(None))
    before = jobs()
    models, table = C.sweep(rows, ["a", "b"], ks)
    used, before = jobs() - before, jobs()
    for r in table.collect():
        fit = C.fit_kmeans(rows, ["a", "b"], r["k"])
        assert np.array(C.centres_of(models[r["k"]])) == pytest.approx(np.array(C.centres_of(fit)))
        assigned = C.assign(rows, fit)
        assert r["silhouette"] == pytest.approx(C.silhouette_value(assigned, ["a", "b"], "cluster"))
        assert r["wssse"] == pytest.approx(C.wssse(assigned, ["a", "b"], "cluster", C.centres_of(fit)).first()[0])
    assert used < (jobs() - before) / 2
