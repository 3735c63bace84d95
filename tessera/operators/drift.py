"""How far the columns of new rows have moved from those a model learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Integers are accumulated in steps of this many values, so that no task orders a whole column.
STEP = 1 << 16


def value_counts(known: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``column_name``, ``value`` and how many ``known`` and ``new`` rows hold it."""
    sides = [rows.select(F.lit(is_new).alias("is_new"), *cols).unpivot(["is_new"], list(cols), "column_name", "value")
             for rows, is_new in ((known, False), (new, True))]
    return sides[0].unionByName(sides[1]).groupBy("column_name", "value").agg(
        F.count_if(~F.col("is_new")).alias("known"), F.count_if("is_new").alias("new"))


def category_drift(known: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: half the summed difference of the texts' shares, and the share of new rows with an unknown text."""
    counts = value_counts(known, new, cols)
    totals = counts.groupBy("column_name").agg(F.sum("known").alias("all_known"), F.sum("new").alias("all_new"))
    apart = F.abs(F.try_divide(F.col("known"), F.col("all_known")) - F.try_divide(F.col("new"), F.col("all_new")))
    return counts.join(totals, "column_name").groupBy("column_name").agg(
        (F.sum(apart) / 2).alias("distance"),
        F.try_divide(F.sum(F.when(F.col("known") == 0, F.col("new")).otherwise(0)), F.first("all_new")).alias("new_share"))


def integer_drift(known: DataFrame, new: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the greatest difference of the shares up to any value, and the share of new rows outside the known range."""
    counts = value_counts(known, new, cols).withColumn("step", F.floor(F.col("value") / STEP))
    totals = counts.groupBy("column_name").agg(
        F.sum("known").alias("all_known"), F.sum("new").alias("all_new"),
        F.min(F.when(F.col("known") > 0, F.col("value"))).alias("least"),
        F.max(F.when(F.col("known") > 0, F.col("value"))).alias("most"))
    before = Window.partitionBy("column_name").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    steps = counts.groupBy("column_name", "step").agg(F.sum("known").alias("k"), F.sum("new").alias("n")).select(
        "column_name", "step", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("k", "n")])
    upto = Window.partitionBy("column_name", "step").orderBy("value")
    rows = counts.join(steps, ["column_name", "step"]).join(totals, "column_name").withColumns({
        "k": F.col("k_before") + F.sum("known").over(upto), "n": F.col("n_before") + F.sum("new").over(upto)})
    outside = F.when((F.col("value") < F.col("least")) | (F.col("value") > F.col("most")), F.col("new")).otherwise(0)
    return rows.groupBy("column_name").agg(
        F.max(F.abs(F.try_divide(F.col("k"), F.col("all_known")) - F.try_divide(F.col("n"), F.col("all_new")))).alias("distance"),
        F.try_divide(F.sum(outside), F.first("all_new")).alias("new_share"))
