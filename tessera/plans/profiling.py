"""Input checks run before training: profiles, cleaning, splits and folds.

Each function reads the given tables from ``root`` and returns a DataFrame.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import fold_of, is_train
from tessera.operators import drift, profile
from tessera.operators.prepare import drop_incomplete, preview
from tessera.plans.inputs import complete_rows, training_side
from tessera.sources.tables import CAT_COLUMNS, FEEDS, FEED_SCHEMAS, NUM_COLUMNS, read_feed


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, NaNs and infinities of every column of the five typed inputs."""
    return _union([profile.null_profile(read_feed(spark, root, t), t) for t in FEEDS])


def constant_columns(spark: SparkSession, root: str) -> DataFrame:
    """Feature columns holding a single value over each table's complete rows."""
    frames = []
    for t in FEEDS:
        cols = CAT_COLUMNS if t.startswith("cat_") else NUM_COLUMNS
        frames.append(profile.constant_columns(read_feed(spark, root, t), t, cols))
    return _union(frames)


def duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids on two or more rows of a typed input, and how many distinct rows they hold."""
    return _union([profile.duplicate_ids(read_feed(spark, root, t), t) for t in FEEDS])


def approx_distinct_categories(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values per categorical column, to reject id-like columns."""
    cols = ["c0"] + CAT_COLUMNS
    return _union([profile.approx_distinct(read_feed(spark, root, t), t, cols)
                   for t in ("cat_train", "cat_score")])


def drop_incomplete_cat_train(spark: SparkSession, root: str) -> DataFrame:
    return complete_rows(spark, root, "cat_train")


def drop_incomplete_num_points(spark: SparkSession, root: str) -> DataFrame:
    """Null or NaN drops the row; infinities are values."""
    return drop_incomplete(read_feed(spark, root, "num_points"))


def drop_incomplete_reg_train(spark: SparkSession, root: str) -> DataFrame:
    return complete_rows(spark, root, "reg_train")


def drop_incomplete_reg_score(spark: SparkSession, root: str) -> DataFrame:
    return complete_rows(spark, root, "reg_score")


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    """First two complete regression training rows in id order (a top-2)."""
    cols = [f.name for f in FEED_SCHEMAS["reg_train"].fields]
    return preview(complete_rows(spark, root, "reg_train"), cols, 2)


def _split(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return complete_rows(spark, root, feed).select("c0", is_train("c0").alias("is_train"))


def train_test_split_cat(spark: SparkSession, root: str) -> DataFrame:
    return _split(spark, root, "cat_train")


def train_test_split_reg(spark: SparkSession, root: str) -> DataFrame:
    return _split(spark, root, "reg_train")


def kfold_assign_cat(spark: SparkSession, root: str) -> DataFrame:
    return training_side(spark, root, "cat_train").select("c0", fold_of("c0").alias("fold"))


def kfold_assign_reg(spark: SparkSession, root: str) -> DataFrame:
    return training_side(spark, root, "reg_train").select("c0", fold_of("c0").alias("fold"))


def class_balance_cat(spark: SparkSession, root: str) -> DataFrame:
    """Complete labelled rows per (side, label): checks the split before training."""
    rows = complete_rows(spark, root, "cat_train")
    side = F.when(is_train("c0"), F.lit("train")).otherwise(F.lit("test"))
    return (rows.groupBy(side.alias("side"), F.col("label"))
            .agg(F.count(F.lit(1)).alias("rows")))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """How far each feature of the scoring tables has moved from the training tables."""
    texts = drift.category_drift(complete_rows(spark, root, "cat_train"), complete_rows(spark, root, "cat_score"), CAT_COLUMNS)
    numbers = drift.integer_drift(complete_rows(spark, root, "reg_train"), complete_rows(spark, root, "reg_score"), NUM_COLUMNS)
    return _union([found.select(F.lit(table).alias("table_name"), "column_name", "distance", "new_share")
                   for table, found in (("cat_score", texts), ("reg_score", numbers))])
