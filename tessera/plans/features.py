"""Feature preparation reports: vocabularies, indicator positions, scaling.

These expose, row by row, exactly what the models see, so encodings can be
checked and compared between training and scoring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as feat
from tessera.plans.inputs import clean_points, complete_rows, work_root
from tessera.sources.tables import CAT_COLUMNS, CLASSIFY_FEATURES, CLUSTER_FEATURES, REGRESS_FEATURES


def string_index_cat(spark: SparkSession, root: str) -> DataFrame:
    """Per categorical column: each value's count and frequency rank (ties by code point)."""
    return feat.fit_vocabulary(complete_rows(spark, root, "cat_train"), CAT_COLUMNS)


def _vocabulary(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    """The training vocabulary, saved for the run because encoding reads it more than once."""
    work_root(spark)
    return feat.fit_vocabulary(complete_rows(spark, root, "cat_train"), cols).checkpoint()


def one_hot_cat(spark: SparkSession, root: str) -> DataFrame:
    """Per complete training row and column: the set slot of its own indicator block."""
    found = feat.encoded_values(complete_rows(spark, root, "cat_train"), "c0", CAT_COLUMNS,
                                _vocabulary(spark, root, CAT_COLUMNS), spare_slot=False)
    return found.select("c0", "column_name", "slot", F.col("block_width").alias("width"))


def encode_categoricals_cat(spark: SparkSession, root: str) -> DataFrame:
    """Positions in the joined indicator vector of the twenty classifier columns."""
    found = feat.encoded_values(complete_rows(spark, root, "cat_train"), "c0", CLASSIFY_FEATURES,
                                _vocabulary(spark, root, CLASSIFY_FEATURES), spare_slot=False)
    return found.select("c0", "column_name", "position", "width")


def apply_fitted_features_cat_score(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows encoded with the training vocabularies; unseen values take the
    spare last slot of their block instead of failing."""
    found = feat.encoded_values(complete_rows(spark, root, "cat_score"), "c0", CLASSIFY_FEATURES,
                                _vocabulary(spark, root, CLASSIFY_FEATURES), spare_slot=True)
    return found.select("c0", "column_name", "position", "unseen", "width")


def unseen_categories_cat_score(spark: SparkSession, root: str) -> DataFrame:
    """Scoring values missing from the training vocabulary, with their row counts.

    An anti-join of the scoring (column, value) counts against the training
    vocabulary; both sides are pre-aggregated, so the join moves one row per
    distinct value.
    """
    train = complete_rows(spark, root, "cat_train").select(*CAT_COLUMNS)
    vocab = (train.unpivot([], CAT_COLUMNS, "column_name", "value")
             .groupBy("column_name", "value").agg(F.lit(1).alias("seen")).drop("seen"))
    score = (complete_rows(spark, root, "cat_score").select(*CAT_COLUMNS)
             .unpivot([], CAT_COLUMNS, "column_name", "value")
             .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    return score.join(vocab, ["column_name", "value"], "left_anti").select("column_name", "value", "rows")


def assemble_features_num(spark: SparkSession, root: str) -> DataFrame:
    """The six clustering features of each clean row, in order, as ARRAY<DOUBLE>."""
    return clean_points(spark, root).select("c0", feat.feature_array(CLUSTER_FEATURES).alias("features"))


def scaler_stats_num(spark: SparkSession, root: str) -> DataFrame:
    return feat.scaler_stats(clean_points(spark, root), CLUSTER_FEATURES)


def scaler_stats_reg(spark: SparkSession, root: str) -> DataFrame:
    """Statistics over all complete training rows, both sides of the split."""
    return feat.scaler_stats(complete_rows(spark, root, "reg_train"), REGRESS_FEATURES)


def standard_scale_num(spark: SparkSession, root: str) -> DataFrame:
    rows = clean_points(spark, root)
    stats = feat.collect_stats(feat.scaler_stats(rows, CLUSTER_FEATURES))
    return feat.scaled_long(rows, "c0", stats, CLUSTER_FEATURES)


def apply_fitted_features_reg_score(spark: SparkSession, root: str) -> DataFrame:
    """Scoring rows standardized with training statistics, never refitted or clipped."""
    stats = feat.collect_stats(feat.scaler_stats(complete_rows(spark, root, "reg_train"), REGRESS_FEATURES))
    return feat.scaled_long(complete_rows(spark, root, "reg_score"), "c0", stats, REGRESS_FEATURES)
