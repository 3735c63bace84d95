"""Jobs on callers' own tables, the tree as rows, drift, and models on delivered lines."""

from __future__ import annotations

import statistics

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tessera.operators import drift
from tessera.plans import clustering, regression


@pytest.fixture()
def small_grids(monkeypatch):
    for name, values in (("TREE_DEPTHS", [3]), ("TREE_BINS", [8]), ("PENALTIES", [0.0])):
        monkeypatch.setattr(regression, name, values)


def test_drift_of_categories_and_integers(spark):
    known = spark.createDataFrame([("a", 1), ("a", 70_000), ("b", 3), ("B", -5)], "t string, n int")
    new = spark.createDataFrame([("a", 2), ("c", 200_000)], "t string, n int")
    assert drift.category_drift(known, new, ["t"]).collect() == [("t", 0.5, 0.5)]
    # Up to 3 there are 3/4 of the known and 1/2 of the new rows; up to 70,000 all and 1/2; below 2, 1/2 and none.
    assert drift.integer_drift(known, new, ["n"]).collect() == [("n", 0.5, 0.5)]
    assert drift.category_drift(known, new.limit(0), ["t"]).collect() == [("t", None, None)]


def test_segments_are_lettered_and_count_orders(spark, sf0001):
    rows = clustering.segment_customers(spark, sf0001).collect()
    letters = {r["output"] for r in rows}
    assert min(rows, key=lambda r: r["c_custkey"])["output"] == "a"
    assert letters == {chr(ord("a") + i) for i in range(len(letters))}
    orders = spark.read.parquet(f"{sf0001}/orders.parquet").groupBy("o_custkey").count().collect()
    counts = {r["o_custkey"]: r["count"] for r in orders}
    assert all(r["orders"] == counts.get(r["c_custkey"], 0) for r in rows)


def test_daily_error_matches_plain_python(spark, sf0001, small_grids):
    days = {r["business_day"]: r for r in regression.daily_model_error_reg(spark, sf0001).collect()}
    model = PipelineModel.load(regression.regressor_path(spark, sf0001))
    lines = model.transform(regression._delivered_rows(spark, sf0001)).select(
        F.split("file_name", "/")[1].alias("day"), (F.col("prediction") - F.col("target")).alias("e")).collect()
    errors: dict[str, list[float]] = {}
    for r in lines:
        errors.setdefault(r["day"], []).append(r["e"])
    assert {str(d) for d in days} == set(errors)
    for day, r in days.items():
        e = errors[str(day)]
        assert r["rows"] == len(e)
        assert r["median_abs_error"] == pytest.approx(statistics.median(map(abs, e)))
        assert r["mean_error"] == pytest.approx(statistics.fmean(e))
        assert r["rmse"] == pytest.approx(statistics.fmean(x * x for x in e) ** 0.5)


def test_refresh_promotes_the_model_with_the_smaller_error(spark, sf0001, scratch, small_grids):
    rows = {r["model"]: r for r in regression.refresh_regressor(spark, sf0001, f"{scratch}/new").collect()}
    current, refreshed = rows["current"], rows["refreshed"]
    assert current["test_rows"] == refreshed["test_rows"] and refreshed["train_rows"] > current["train_rows"]
    assert refreshed["promoted"] == (refreshed["test_rmse"] < current["test_rmse"])
    assert current["promoted"] != refreshed["promoted"]
    assert PipelineModel.load(f"{scratch}/new/model").stages
