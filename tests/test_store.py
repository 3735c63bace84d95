"""Saved tables follow their inputs, survive interrupted saves and are never overwritten."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import clustering, store


def _builder(spark):
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "n int")

    return calls, build


def test_table_is_built_once_and_kept(spark, scratch):
    calls, build = _builder(spark)
    first = store.table_entry(spark, scratch, "numbers", build)
    assert store.table_entry(spark, scratch, "numbers", build) == first and calls == [1]
    spark.conf.set("tessera.reuse", "false")
    try:
        fresh = store.table(spark, scratch, "numbers", build).collect()
    finally:
        spark.conf.unset("tessera.reuse")
    assert len(calls) == 2 and fresh[0]["n"] == 2
    assert spark.read.parquet(first).first()["n"] == 1  # the earlier table is unchanged


def test_new_rows_and_settings_lead_to_a_new_table(spark, scratch):
    calls, build = _builder(spark)
    spark.range(3).write.parquet(f"{scratch}/reg_train.parquet")
    store.table(spark, scratch, "numbers", build, ("reg_train",))
    spark.range(3).write.mode("append").parquet(f"{scratch}/reg_train.parquet")
    store.table(spark, scratch, "numbers", build, ("reg_train",))
    store.table(spark, scratch, "numbers", build, ("reg_train",), settings=[7])
    store.table(spark, scratch, "numbers", build, ("reg_train",), settings=[7])
    assert len(calls) == 3


def test_interrupted_save_is_built_again_once(spark, scratch):
    calls, build = _builder(spark)
    folder = store.entry_path(spark, scratch, "tables", "numbers", (), None)
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{folder}/half")
    for _ in range(3):
        store.table(spark, scratch, "numbers", build)
    assert len(calls) == 1


def test_centres_follow_appended_rows(spark, sf0001, scratch):
    rows = spark.read.parquet(f"{sf0001}/num_points.parquet")
    rows.write.parquet(f"{scratch}/num_points.parquet")
    before = sorted(map(tuple, clustering.kmeans_fit_num(spark, scratch).collect()))
    rows.withColumn("c1", F.col("c1") + 1e4).write.mode("append").parquet(f"{scratch}/num_points.parquet")
    assert sorted(map(tuple, clustering.kmeans_fit_num(spark, scratch).collect())) != before


def test_stream_keeps_its_first_model(spark, scratch):
    assert store.pinned(spark, scratch, lambda: "first") == store.pinned(spark, scratch, lambda: "second") == "first"
