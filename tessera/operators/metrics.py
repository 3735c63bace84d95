"""Evaluation metrics as aggregations.

Metrics that only need counts (confusion matrix, RMSE) are one partial/final
aggregate.  The ROC AUC uses MLlib's distributed curve (a range-partitioned sort
with per-partition prefix sums), exact when it is not binned.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType


def roc_auc_value(df: DataFrame, score_col: str, label_col: str, num_bins: int = 0) -> float:
    """Area under the ROC curve of ``score_col`` (a double) against a 0/1 label.

    ``num_bins = 0`` gives the exact area: every distinct score is a threshold and
    tied scores get half credit.  A positive ``num_bins`` down-samples the curve
    to about that many thresholds.
    """
    data = df.select(F.col(score_col).cast("double").alias("score"),
                     F.col(label_col).cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=num_bins)
    return float(evaluator.evaluate(data))


def one_value(spark: SparkSession, name: str, value: float | None) -> DataFrame:
    return spark.createDataFrame([(value,)], StructType([StructField(name, DoubleType(), True)]))


def class_report(df: DataFrame, label_col: str, prediction_col: str, beta: float = 0.2,
                 classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Per class: support, precision, recall and F-beta, from one confusion count.

    precision = TP / predicted (0 when nothing is predicted as the class),
    recall = TP / support, F-beta = (1 + b^2) p r / (b^2 p + r), 0 when that
    denominator is 0.  Returns ``(label, support, precision, recall, f_beta)``.
    """
    pairs = df.select(F.col(label_col).cast("int").alias("l"), F.col(prediction_col).cast("int").alias("p"))
    counts = pairs.agg(*[
        agg for c in classes for agg in (
            F.count_if(F.col("l") == c).alias(f"support_{c}"),
            F.count_if(F.col("p") == c).alias(f"predicted_{c}"),
            F.count_if((F.col("l") == c) & (F.col("p") == c)).alias(f"tp_{c}"))
    ])
    b2 = beta * beta
    rows = []
    for c in classes:
        tp, sup, pred = F.col(f"tp_{c}"), F.col(f"support_{c}"), F.col(f"predicted_{c}")
        p = F.when(pred > 0, tp / pred).otherwise(F.lit(0.0))
        r = F.when(sup > 0, tp / sup).otherwise(F.lit(0.0))
        fb = F.when((F.lit(b2) * p + r) > 0, (1 + b2) * p * r / (F.lit(b2) * p + r)).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(c).alias("label"), sup.cast("long").alias("support"),
                             p.cast("double").alias("precision"), r.cast("double").alias("recall"),
                             fb.cast("double").alias("f_beta")))
    return counts.select(F.explode(F.array(*rows)).alias("e")).select("e.*")


def weighted_f1(df: DataFrame, label_col: str, prediction_col: str,
                classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Per-class F1 weighted by class support: one row ``weighted_f1``."""
    report = class_report(df, label_col, prediction_col, beta=1.0, classes=classes)
    return report.agg(
        (F.sum(F.col("f_beta") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def rmse(df: DataFrame, prediction_col: str, target_col: str) -> DataFrame:
    """Root mean squared error and the number of rows: ``(rmse, rows)``."""
    err = F.col(prediction_col).cast("double") - F.col(target_col).cast("double")
    return df.agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("rows"))
