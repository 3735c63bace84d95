"""Fitted models against closed forms and planted quality bounds."""

from __future__ import annotations

import numpy as np
import pytest

from pyspark.ml import PipelineModel

from tessera.operators import models, selection
from tessera.operators.models import categorical_preparation
from tessera.operators.prepare import with_folds
from tessera.plans import clustering, regression
from tessera.plans.inputs import training_side
from tessera.sources.tables import REGRESS_FEATURES


def test_least_squares_matches_numpy(spark, sf001):
    train = training_side(spark, sf001, "reg_train").toPandas()
    cols = [f"c{i}" for i in range(1, 8)]
    x = np.column_stack([np.ones(len(train))] + [train[c].astype(float) for c in cols])
    beta = np.linalg.lstsq(x, train["target"].astype(float), rcond=None)[0]
    got = {r["term"]: r["coefficient"] for r in regression.linear_regression_reg(spark, sf001).collect()}
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for c, b in zip(cols, beta[1:]):
        assert got[c] == pytest.approx(b, rel=1e-6, abs=1e-8)


def _folded(spark, root, feed, prepare):
    rows = with_folds(training_side(spark, root, feed))
    return prepare(rows).transform(rows).persist()


def test_trees_cut_at_a_depth_score_like_shallower_fits(spark, sf0001, scratch):
    data = _folded(spark, sf0001, "cat_train", lambda rows: categorical_preparation(rows, ["c1", "c2", "c3", "c5", "c9"]))
    data = data.select("features", data["label"].cast("double").alias("label"), "fold")
    for family in (models.decision_tree, models.forest_classifier):
        points = selection.grid(max_depth=[1, 3, 5], max_bins=[4, 8])
        found = selection.cross_validate_depths(data, lambda p: family(**p), points, selection.aucs_of,
                                                f"{scratch}/{family.__name__}", k=2)
        assert found == pytest.approx(selection.cross_validate(data, lambda p: family(**p), points, selection.auc_of, k=2), abs=1e-12)


def test_forests_cut_at_a_depth_score_like_shallower_fits(spark, sf0001, scratch):
    data = _folded(spark, sf0001, "reg_train", lambda rows: models.numeric_preparation(rows, REGRESS_FEATURES))
    points = selection.grid(max_depth=[2, 4, 7], max_bins=[4, 28])
    found = selection.cross_validate_depths(data, lambda p: models.forest_regressor(**p), points, selection.rmses_of, scratch + "/f", k=2)
    assert found == pytest.approx(
        selection.cross_validate(data, lambda p: models.forest_regressor(**p), points, selection.rmse_of, k=2), rel=1e-9)


def test_a_boosted_grid_needs_no_more_jobs_than_its_deepest_trees(spark, sf0001):
    """Every model of the grid grows in the same passes over the rows."""
    context, train = spark.sparkContext, training_side(spark, sf0001, "reg_train")
    context.setJobGroup("boosted grid", "all depths and bin counts")
    try:
        assert regression.cv_scores(train, "gbt").count() == 35
        jobs = context.statusTracker().getJobIdsForGroup("boosted grid")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert 70 <= len(jobs) <= 100  # ten trees of seven levels, and the preparation


def test_best_point_and_families_with_ties(spark):
    scores = spark.createDataFrame([(3, 8, 2.0), (3, 4, 1.0 + 1e-13), (5, 4, 1.0), (4, 4, 2.0)], "max_depth int, max_bins int, rmse double")
    order = ["max_depth", "max_bins"]
    assert tuple(selection.best_point(scores, "rmse", order, larger_is_better=False).first())[:2] == (3, 4)
    assert tuple(selection.best_point(scores, "rmse", order, larger_is_better=True).first())[:2] == (3, 8)
    board = selection.rank_families(spark.createDataFrame([("gbt", 2.0), ("forest", 2.0), ("linear", 1.0)], "family string, test_rmse double"))
    assert {r["family"]: r["rank"] for r in board.collect()} == {"linear": 1, "forest": 2, "gbt": 3}


def test_ensembles_quality(spark, sf001):
    for fn in (regression.gbt_regression_reg, regression.random_forest_regression_reg):
        pred = fn(spark, sf001).toPandas()
        assert (pred["prediction"] - pred["target"]).abs().median() <= 200


def test_kmeans_recovers_structure(spark, sf001):
    centres = clustering.kmeans_fit_num(spark, sf001).toPandas()
    assert len(centres) == 30 and centres.groupby("cluster").size().eq(6).all()
    k5 = clustering.wssse_num(spark, sf001).first()[0]
    sil = clustering.silhouette_num(spark, sf001).first()[0]
    assert k5 > 0 and -1 <= sil <= 1
    letters = clustering.cluster_letters(spark, sf001).toPandas()
    first = letters.sort_values("c0").iloc[0]
    assert first["output"] == "a" and set(letters["output"]) == set("abcde")


def test_feature_importances_are_shares(spark, sf0001):
    got = regression.feature_importances_reg(spark, sf0001).toPandas()
    assert set(got["family"]) == {"forest", "gbt"} and len(got) == 14
    assert (got["importance"] >= 0).all()
    for _, part in got.groupby("family"):
        assert part["importance"].sum() == pytest.approx(1.0)


@pytest.fixture()
def small_grids(monkeypatch):
    monkeypatch.setattr(regression, "TREE_DEPTHS", [3, 5])
    monkeypatch.setattr(regression, "TREE_BINS", [8])


def test_regression_job_and_rescoring(spark, sf0001, scratch, small_grids):
    out = f"{scratch}/estimates"
    answers = regression.regress_table(spark, sf0001, out_path=out)
    scoring_rows = spark.read.parquet(f"{sf0001}/reg_score.parquet").dropna()
    assert answers.count() == scoring_rows.count()
    board = {r["family"]: r for r in spark.read.parquet(f"{out}_leaderboard").collect()}
    chosen = [f for f in board if board[f]["chosen"]]
    assert set(board) == {"forest", "gbt", "linear"} and chosen == [min(board, key=lambda f: board[f]["mean_rmse"])]
    held_out = regression._train_test(spark, sf0001)[1]
    model = PipelineModel.load(regression.regressor_path(spark, sf0001))
    pred = model.transform(held_out).select("target", "prediction").toPandas()
    assert (pred["prediction"] - pred["target"]).abs().median() <= 150
    # Ids repeat, so rows are matched as sorted (id, prediction) pairs.
    again = sorted(map(tuple, regression.rescore_with_saved_model(spark, sf0001).collect()))
    first = sorted(map(tuple, answers.collect()))
    assert len(again) == len(first)
    for (id_a, p_a), (id_b, p_b) in zip(first, again):
        assert id_a == id_b and p_a == pytest.approx(p_b, rel=1e-9)
