"""Splits, folds, cleaning and CSV round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators.prepare import drop_incomplete, spread, train_test, with_folds
from tessera.plans.inputs import complete_rows


def test_split_independent_of_partitioning(spark, sf001):
    rows = complete_rows(spark, sf001, "reg_train")
    a = sorted(r["c0"] for r in train_test(rows)[0].collect())
    b = sorted(r["c0"] for r in train_test(rows.repartition(7))[0].collect())
    assert a == b
    n, n_train = rows.count(), len(a)
    assert 0.75 < n_train / n < 0.85
    assert train_test(rows)[1].count() + n_train == n


def test_folds_share_ids(spark, sf001):
    folded = with_folds(complete_rows(spark, sf001, "cat_train"))
    per_id = folded.groupBy("c0").agg(F.count_distinct("fold").alias("k")).filter("k > 1").count()
    assert per_id == 0
    sizes = [r["count"] for r in folded.groupBy("fold").count().collect()]
    assert len(sizes) == 5 and min(sizes) > 0.15 * sum(sizes)


def test_drop_incomplete_is_idempotent(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/num_points.parquet")
    once = drop_incomplete(rows)
    assert drop_incomplete(once).count() == once.count()
    finite = drop_incomplete(rows, finite=True)
    assert finite.filter(F.abs("c1") == float("inf")).count() == 0


def test_vocabulary_has_no_size_limit(spark):
    from tessera.operators.features import collect_labels, fit_vocabulary
    rows = spark.range(250_000).selectExpr("concat('v', id) AS c").unionByName(spark.sql("SELECT 'v7' AS c"))
    labels = collect_labels(fit_vocabulary(rows, ["c"]), ["c"])[0]
    assert len(labels) == 250_000 and labels[0] == "v7" and labels[1:] == sorted(labels[1:])


def test_long_vocabularies_are_numbered_in_many_tasks(spark):
    from tessera.operators.numbering import text_ranges

    rows = spark.range(1_000_000).select(F.concat(F.lit("ct-train-"), "id").alias("value"))
    sizes = [r["count"] for r in rows.groupBy(text_ranges(rows, "value").alias("range")).count().collect()]
    assert len(sizes) == 256 and max(sizes) < 40_000


def test_encoding_with_rare_and_unseen_values(spark, monkeypatch):
    from tessera.operators import features

    monkeypatch.setattr(features, "FREQUENT_VALUES", 2)
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate("aaaabbbccde")], "value int, c string, d string")
    new = spark.createDataFrame([(1, "e", "x"), (2, "a", "y"), (3, "?", "x"), (4, None, "x")], "value int, c string, d string")
    vocab = features.fit_vocabulary(rows, ["c", "d"])
    found = features.encoded_values(new, "value", ["c", "d"], vocab, spare_slot=True).collect()
    assert {(r["value"], r["column_name"]): (r["position"], r["unseen"]) for r in found} == {
        (1, "c"): (4, False), (2, "c"): (0, False), (3, "c"): (5, True), (4, "c"): (5, True),
        (1, "d"): (6, False), (2, "d"): (7, True), (3, "d"): (6, False), (4, "d"): (6, False)}
    assert {r["width"] for r in found} == {8} and features.encoded_values(rows, "value", ["c"], vocab, spare_slot=False).count() == 11
    with pytest.raises(Exception, match="outside the vocabulary"):
        features.encoded_values(new, "value", ["c"], vocab, spare_slot=False).collect()


def test_spread_bounds_the_rows_of_a_partition(spark):
    rows = spark.range(0, 10_000, 1, 1)
    sizes = [r["count"] for r in spread(rows, most=500).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) <= 600
    assert spread(rows, most=10_000) is rows
