"""Model selection: k-fold grid search, the winning point, and family ranking.

The grid search fits every (grid point, fold) pair as an independent Spark job
and submits them from a thread pool, so many small fits share the cluster
instead of running one after another.  Folds come from a column keyed on the
row id, so they do not depend on partitioning and rows sharing an id share a
fold.  Grid points that are known to give the same model share one fit.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import product
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tessera.operators.depths import score_depths
from tessera.operators.metrics import roc_auc_value
from tessera.operators.models import class_one_probability

Point = dict[str, Any]


def grid(**axes: Sequence[Any]) -> list[Point]:
    """Cartesian product of parameter values, first axis slowest."""
    names = list(axes)
    return [dict(zip(names, values)) for values in product(*[axes[n] for n in names])]


def rmses_of(pred: DataFrame, predictions: Sequence[str], target_col: str = "target") -> list[float]:
    """The error of each column of predictions, in one pass."""
    errors = [F.col(p) - F.col(target_col).cast("double") for p in predictions]
    return [float(v) for v in pred.agg(*[F.sqrt(F.avg(e * e)) for e in errors]).first()]


def rmse_of(pred: DataFrame, target_col: str = "target") -> float:
    return rmses_of(pred, ["prediction"], target_col)[0]


def auc_of(pred: DataFrame, label_col: str = "label") -> float:
    scored = pred.select(class_one_probability().alias("p1"), F.col(label_col))
    return roc_auc_value(scored, "p1", label_col, num_bins=0)


def aucs_of(pred: DataFrame, scores: Sequence[str], label_col: str = "label") -> list[float]:
    """The exact ROC AUC of each column of scores."""
    pred = pred.select(label_col, *scores).persist()
    try:
        return [roc_auc_value(pred, score, label_col, num_bins=0) for score in scores]
    finally:
        pred.unpersist()


def default_parallelism(spark: SparkSession) -> int:
    """Concurrent fits: twice the cores (small fits leave cores idle between their
    jobs), at least 4 and at most 32 so the driver is not flooded with jobs."""
    return max(4, min(32, 2 * spark.sparkContext.defaultParallelism))


def cross_validate(data: DataFrame, make_estimator: Callable[[Point], Estimator], points: Sequence[Point],
                   metric: Callable[[DataFrame], float], fold_col: str = "fold", k: int = 5,
                   parallelism: int | None = None, canonical: Callable[[Point], Point] | None = None) -> list[float]:
    """Mean over ``k`` folds of ``metric`` on each held-out fold, for every point.

    ``data`` should be persisted by the caller: every fit rereads it.
    ``canonical`` maps a point to a representative of the points that fit the same
    model; each representative is fitted once per fold.
    """
    parallelism = parallelism or default_parallelism(data.sparkSession)
    canon = canonical or (lambda p: p)
    keys = [tuple(sorted(canon(p).items())) for p in points]
    unique = list(dict.fromkeys(keys))

    def one(job: tuple[tuple, int]) -> float:
        key, fold = job
        model = make_estimator(dict(key)).fit(data.filter(F.col(fold_col) != fold))
        return metric(model.transform(data.filter(F.col(fold_col) == fold)))

    jobs = [(key, f) for key in unique for f in range(k)]
    with ThreadPoolExecutor(max(1, parallelism)) as pool:
        values = list(pool.map(one, jobs))
    per_key: dict[tuple, list[float]] = {}
    for (key, _), v in zip(jobs, values):
        per_key.setdefault(key, []).append(v)
    return [sum(per_key[key]) / k for key in keys]


def cross_validate_depths(data: DataFrame, make_estimator: Callable[[Point], Estimator], points: Sequence[Point],
                          metric: Callable[[DataFrame, list[str]], list[float]], folder: str, fold_col: str = "fold", k: int = 5,
                          parallelism: int | None = None, canonical: Callable[[Point], Point] | None = None) -> list[float]:
    """``cross_validate`` for single trees and forests: all values of ``max_depth`` share the deepest fit.

    ``metric`` measures several columns of answers on the held-out rows.  The fitted
    models are saved below ``folder``, a new folder.
    """
    canon = canonical or (lambda p: p)
    keys = [tuple(sorted((name, value) for name, value in canon(p).items() if name != "max_depth")) for p in points]
    depths = sorted({p["max_depth"] for p in points})

    def one(job: tuple[int, tuple, int]) -> list[float]:
        number, key, fold = job
        model = make_estimator({**dict(key), "max_depth": depths[-1]}).fit(data.filter(F.col(fold_col) != fold))
        scored = score_depths(model, data.filter(F.col(fold_col) == fold), depths, f"{folder}/{number}").drop("features")
        return metric(scored, [f"depth_{d}" for d in depths])

    jobs = [(i, *job) for i, job in enumerate(product(dict.fromkeys(keys), range(k)))]
    with ThreadPoolExecutor(max(1, parallelism or default_parallelism(data.sparkSession))) as pool:
        values = {job[1:]: found for job, found in zip(jobs, pool.map(one, jobs))}
    return [sum(values[key, fold][depths.index(p["max_depth"])] for fold in range(k)) / k for key, p in zip(keys, points)]


def scores_frame(spark: SparkSession, points: Sequence[Point], values: Sequence[float],
                 fields: Sequence[StructField], metric_field: StructField) -> DataFrame:
    """One row per grid point, in grid order, with its mean metric."""
    rows = [tuple(p[f.name] for f in fields) + (float(v),) for p, v in zip(points, values)]
    return spark.createDataFrame(rows, StructType(list(fields) + [metric_field]))


def significant(col: str, digits: int = 9) -> F.Column:
    """The value rounded to ``digits`` significant digits (for tie-breaking)."""
    return F.format_string(f"%.{digits - 1}e", F.col(col)).cast("double")


def best_point(scores: DataFrame, metric_col: str, order_cols: Sequence[str], larger_is_better: bool) -> DataFrame:
    """The winning grid point: best metric after rounding, ties to the earlier point."""
    rounded = significant(metric_col)
    first = rounded.desc() if larger_is_better else rounded.asc()
    return scores.orderBy(first, *[F.col(c).asc() for c in order_cols]).limit(1)


def rank_families(results: DataFrame, family_col: str = "family", metric_col: str = "test_rmse") -> DataFrame:
    """Rank model families by a held-out error: 1 for the least, ties alphabetical.

    ``results`` has one row per family (model-sized), so the unpartitioned window
    is cheap.
    """
    w = Window.orderBy(F.col(metric_col).asc(), F.col(family_col).asc())
    return results.withColumn("rank", F.row_number().over(w).cast("int"))
