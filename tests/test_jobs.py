"""The whole jobs: answers, the tables written beside them, and refusal to overwrite."""

from __future__ import annotations

import pytest

from tessera.plans import clustering, regression, store
from tessera.plans.inputs import clean_points


def test_cluster_job(spark, sf0001, scratch):
    out = f"{scratch}/clusters"
    answers = clustering.cluster_table(spark, sf0001, out_path=out)
    assert answers.columns == ["c0", "output"]
    assert answers.count() == clean_points(spark, sf0001).count()
    sweep = spark.read.parquet(f"{out}_sweep").orderBy("k").collect()
    assert [r["k"] for r in sweep] == list(range(2, 27))
    k = clustering.choose_k_num(spark, sf0001).first()["k"]
    letters = {r["output"] for r in answers.select("output").distinct().collect()}
    assert letters == {chr(ord("a") + i) for i in range(k)}
    first = answers.orderBy("c0").first()
    assert first["output"] == "a"
    with pytest.raises(Exception):
        clustering.cluster_table(spark, sf0001, out_path=out)


def test_existing_folder_is_refused_before_tuning(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(regression, "cv_scores", None)  # a call would fail otherwise
    with pytest.raises(FileExistsError):
        regression.regress_table(spark, sf0001, out_path=scratch)


def test_regression_tunes_each_family_once(spark, sf0001, scratch, monkeypatch):
    # Made-up grid scores stand in for the long search.
    calls = []

    def scores(train, family, parallelism=None):
        calls.append(family)
        points, fields = regression._family_grid(family)
        names = [f.name for f in fields]
        rows = [(*[p[n] for n in names], float(i + len(family))) for i, p in enumerate(points)]
        return spark.createDataFrame(rows, [*names, "mean_rmse"])

    monkeypatch.setattr(regression, "cv_scores", scores)
    monkeypatch.setattr(store, "work_root", lambda _: scratch)  # no other job may find these scores
    spark.conf.set("tessera.reuse", "false")
    try:
        answers = regression.regress_table(spark, sf0001, out_path=f"{scratch}/out")
    finally:
        spark.conf.unset("tessera.reuse")
    assert sorted(calls) == ["forest", "gbt", "linear"]
    board = {r["family"]: r for r in spark.read.parquet(f"{scratch}/out_leaderboard").collect()}
    assert answers.count() and [f for f, r in board.items() if r["chosen"]] == ["gbt"]
