"""Profiles and per-key reductions against brute force, including a hot key."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest

from tessera.operators import profile
from tessera.plans import profiling


def test_approx_distinct_within_five_percent(spark, sf001):
    got = {(r["table_name"], r["column_name"]): r["approx_distinct"]
           for r in profiling.approx_distinct_categories(spark, sf001).collect()}
    assert len(got) == 46
    for table in ("cat_train", "cat_score"):
        df = spark.read.parquet(f"{sf001}/{table}.parquet")
        for c in ["c0", "c3", "c12"]:
            exact = df.select(c).dropna().distinct().count()
            assert abs(got[(table, c)] - exact) <= 0.05 * exact


def test_duplicate_ids_with_hot_id(spark):
    # One id holds a third of the rows: copies plus a few variants.
    rows = [("hot", "a", 1)] * 300 + [("hot", "b", 2)] * 3 + [("hot", None, 3)] * 2
    rows += [(f"id{i}", "x", i) for i in range(600)] + [("id7", "x", 7)]
    df = spark.createDataFrame(rows, "c0 string, c1 string, c2 int").repartition(5)
    got = {r["c0"]: (r["rows"], r["distinct_rows"]) for r in profile.duplicate_ids(df, "t").collect()}
    counts = Counter(r[0] for r in rows)
    expected = {k: (n, len({r for r in rows if r[0] == k})) for k, n in counts.items() if n >= 2}
    assert got == expected


def test_constant_columns_ignore_incomplete_rows(spark):
    df = spark.createDataFrame([("1", "a", 1.0), ("2", "a", float("nan")), ("3", None, 5.0), ("4", "a", 1.0)],
                               "c0 string, c1 string, c2 double")
    got = {r["column_name"]: r["is_constant"] for r in profile.constant_columns(df, "t", ["c1", "c2"]).collect()}
    assert got == {"c1": True, "c2": True}
    inf = spark.createDataFrame([("1", float("inf")), ("2", float("-inf"))], "c0 string, c1 double")
    assert profile.constant_columns(inf, "t", ["c1"]).first()["is_constant"] is False


def test_null_profile_counts(spark):
    df = spark.createDataFrame([("a", 1.0), (None, float("nan")), ("?", float("inf")), (" ", None)],
                               "c0 string, c1 double")
    got = {r["column_name"]: r for r in profile.null_profile(df, "t").collect()}
    assert (got["c0"]["rows"], got["c0"]["nulls"], got["c0"]["nans"]) == (4, 1, 0)
    assert (got["c1"]["nulls"], got["c1"]["nans"], got["c1"]["infinities"]) == (1, 1, 1)


@pytest.mark.parametrize("rule,k", [("peak", 4), ("max", 2)])
def test_choose_k_rules(spark, rule, k):
    from tessera.operators.clustering import choose_k
    curve = spark.createDataFrame([(2, 0.9, 3.0), (3, 0.4, 2.0), (4, 0.6, 1.0), (5, 0.5, 0.5)],
                                  "k int, silhouette double, wssse double")
    assert choose_k(curve, rule).first()["k"] == k
