"""Regression: boosted trees, random forest and elastic-net linear models.

Features are c1..c7, standardized with the training split's mean and sample
deviation inside each tuned pipeline.  Each family is tuned by mean 5-fold RMSE
on the training split (folds keyed on the id); the family with the lowest mean
fold RMSE, refit at its best point, scores new rows.  The held-out test split
only reports.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tessera.operators import metrics as M
from tessera.operators.boosting import cross_validate_boosting
from tessera.operators.models import forest_regressor, gbt_regressor, linear_regressor, numeric_preparation
from tessera.operators.numbering import number_rows
from tessera.operators.prepare import answers as project_answers
from tessera.operators.prepare import drop_incomplete, train_test, with_folds
from tessera.operators.penalties import cross_validate_penalties
from tessera.operators.selection import (best_point, cross_validate_depths, default_parallelism, grid, rank_families,
                                         rmses_of, scores_frame)
from tessera.plans import store
from tessera.plans.drops import latest_typed_lines
from tessera.plans.inputs import complete_rows, new_run_folder
from tessera.sources.csv_io import read_answers, write_csv
from tessera.sources.drops import business_day
from tessera.sources.tables import FEED_SCHEMAS, REGRESS_FEATURES

TREE_DEPTHS = [3, 4, 5, 6, 7]
TREE_BINS = [4, 8, 12, 16, 20, 24, 28]
PENALTIES = [0.0, 0.1, 0.3, 0.5, 0.7, 0.9, 1.0]
FAMILIES = ["forest", "gbt", "linear"]
ANSWER_SCHEMA = StructType([StructField("c0", StringType(), True), StructField("prediction", DoubleType(), True)])


def _train_test(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return train_test(complete_rows(spark, root, "reg_train"))


def _raw_pipeline(train: DataFrame, estimator) -> PipelineModel:
    prep = numeric_preparation(train, REGRESS_FEATURES, scale=False)
    return PipelineModel(stages=[prep, estimator.fit(prep.transform(train))])


def _scaled_pipeline(train: DataFrame, estimator, features: Sequence[str] = REGRESS_FEATURES) -> PipelineModel:
    prep = numeric_preparation(train, features, scale=True)
    return PipelineModel(stages=[prep, estimator.fit(prep.transform(train))])


def _predict(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(rows).select(*keep, F.col("prediction").cast("double"))


# -- single models ---------------------------------------------------------------

def least_squares(spark: SparkSession, root: str) -> PipelineModel:
    """Ordinary least squares with intercept on the training split, raw units."""
    return _raw_pipeline(_train_test(spark, root)[0], linear_regressor(0.0, 0.0))


def linear_regression_reg(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients in the features' own units: ``(term, coefficient)``."""
    lr = least_squares(spark, root).stages[-1]
    rows = [("intercept", float(lr.intercept))] + [
        (c, float(v)) for c, v in zip(REGRESS_FEATURES, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coefficient double")


def rmse_reg(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of the least-squares model, and the number of test rows."""
    test = _train_test(spark, root)[1]
    pred = _predict(least_squares(spark, root), test, ["target"])
    return M.rmse(pred, "prediction", "target").select("rmse", F.col("rows").alias("test_rows"))


def batch_score_reg(spark: SparkSession, root: str) -> DataFrame:
    """Every complete scoring row scored by the least-squares model (unclipped)."""
    return _predict(least_squares(spark, root), complete_rows(spark, root, "reg_score"), ["c0"])


def gbt_regression_reg(spark: SparkSession, root: str) -> DataFrame:
    """Ten boosted trees (depth 7, 28 bins) on the training split, predicting held-out rows."""
    train, test = _train_test(spark, root)
    return _predict(_raw_pipeline(train, gbt_regressor(7, 28)), test, ["c0", "target"])


def random_forest_regression_reg(spark: SparkSession, root: str) -> DataFrame:
    """Twenty bootstrap trees (depth 7, 28 bins) on the training split, predicting held-out rows."""
    train, test = _train_test(spark, root)
    return _predict(_raw_pipeline(train, forest_regressor(7, 28)), test, ["c0", "target"])


def elastic_net_reg(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the penalized linear model at every elastic-net grid point.

    Fitted on the training split; the penalty applies to standardized features and
    the coefficients are reported in the features' own units.  Points that give
    the same model share a fit, and fits run concurrently.  Returns
    ``(reg_param, elastic_net_param, term, coefficient)``.
    """
    train = _train_test(spark, root)[0]
    prep = numeric_preparation(train, REGRESS_FEATURES, scale=False)
    data = prep.transform(train).select("features", "target").persist()
    points = grid(reg_param=PENALTIES, elastic_net_param=PENALTIES)
    distinct = list(dict.fromkeys(tuple(sorted(_linear_l1(p).items())) for p in points))

    def fit(key: tuple) -> tuple[tuple, list[tuple[str, float]]]:
        q = dict(key)
        m = linear_regressor(q["reg_param"], q["elastic_net_param"]).fit(data)
        return key, [("intercept", float(m.intercept))] + [
            (c, float(v)) for c, v in zip(REGRESS_FEATURES, m.coefficients.toArray())]

    try:
        with ThreadPoolExecutor(default_parallelism(spark)) as pool:
            fitted = dict(pool.map(fit, distinct))
    finally:
        data.unpersist()
    rows = [(p["reg_param"], p["elastic_net_param"], term, value)
            for p in points for term, value in fitted[tuple(sorted(_linear_l1(p).items()))]]
    return spark.createDataFrame(
        rows, "reg_param double, elastic_net_param double, term string, coefficient double")


# -- tuning ----------------------------------------------------------------------

def _linear_l1(point: dict) -> dict:
    # With no penalty the L1 share has nothing to weigh: all such points are one model.
    return {"reg_param": point["reg_param"],
            "elastic_net_param": point["elastic_net_param"] if point["reg_param"] > 0 else 0.0}


def _family_grid(family: str) -> tuple[list[dict], list[StructField]]:
    if family == "linear":
        return (grid(reg_param=PENALTIES, elastic_net_param=PENALTIES),
                [StructField("reg_param", DoubleType()), StructField("elastic_net_param", DoubleType())])
    return (grid(max_depth=TREE_DEPTHS, max_bins=TREE_BINS),
            [StructField("max_depth", IntegerType()), StructField("max_bins", IntegerType())])


def _estimator(family: str, p: dict):
    if family == "gbt":
        return gbt_regressor(p["max_depth"], p["max_bins"])
    if family == "forest":
        return forest_regressor(p["max_depth"], p["max_bins"])
    q = _linear_l1(p)
    return linear_regressor(q["reg_param"], q["elastic_net_param"])


def cv_scores(train: DataFrame, family: str, parallelism: int | None = None, features: Sequence[str] = REGRESS_FEATURES,
              id_col: str = "c0", target: str = "target") -> DataFrame:
    """Mean 5-fold RMSE at every grid point of one family, on standardized features.

    The scaler is fitted once on ``train``; fold fits reuse the persisted
    standardized rows.  (Trees are invariant to the scaling and the linear
    model standardizes internally, so fitting it per fold would change nothing.)
    """
    spark = train.sparkSession
    folded = with_folds(train, id_col)
    prep = numeric_preparation(folded, features, scale=True)
    data = prep.transform(folded).select("features", F.col(target).alias("target"), "fold").persist()
    try:
        points, fields = _family_grid(family)
        if family == "linear":
            values = cross_validate_penalties(data, [(p["reg_param"], p["elastic_net_param"]) for p in points])
        elif family == "forest":
            values = cross_validate_depths(data, lambda p: _estimator(family, p), points, rmses_of,
                                           new_run_folder(spark, "cross_validation"), parallelism=parallelism)
        else:
            values = cross_validate_boosting(data, [(p["max_depth"], p["max_bins"]) for p in points])
    finally:
        data.unpersist()
    return scores_frame(spark, points, values, fields, StructField("mean_rmse", DoubleType()))


def family_scores(spark: SparkSession, root: str, family: str) -> DataFrame:
    return store.table(spark, root, f"cv_{family}",
                       lambda: cv_scores(_train_test(spark, root)[0], family), ("reg_train",),
                       (REGRESS_FEATURES, _family_grid(family)[0]))


def grid_search_cv_gbt(spark: SparkSession, root: str) -> DataFrame:
    return family_scores(spark, root, "gbt")


def grid_search_cv_forest(spark: SparkSession, root: str) -> DataFrame:
    return family_scores(spark, root, "forest")


def grid_search_cv_linear(spark: SparkSession, root: str) -> DataFrame:
    return family_scores(spark, root, "linear")


def _order_cols(family: str) -> list[str]:
    return ["reg_param", "elastic_net_param"] if family == "linear" else ["max_depth", "max_bins"]


def best_params(spark: SparkSession, root: str, family: str) -> DataFrame:
    return best_point(family_scores(spark, root, family), "mean_rmse", _order_cols(family), larger_is_better=False)


def best_params_gbt(spark: SparkSession, root: str) -> DataFrame:
    return best_params(spark, root, "gbt")


def best_params_linear(spark: SparkSession, root: str) -> DataFrame:
    return best_params(spark, root, "linear")


def _best(scores: DataFrame, family: str) -> dict:
    return best_point(scores, "mean_rmse", _order_cols(family), larger_is_better=False).collect()[0].asDict()


def tuned_model(spark: SparkSession, root: str, family: str, scores: DataFrame | None = None) -> PipelineModel:
    """A family refit at its best grid point on the training split."""
    scores = scores if scores is not None else family_scores(spark, root, family)
    return _scaled_pipeline(_train_test(spark, root)[0], _estimator(family, _best(scores, family)))


def held_out_rmse(test: DataFrame, models: dict[str, PipelineModel]) -> DataFrame:
    """``family`` and ``test_rmse`` of each model on the held-out rows."""
    test = test.persist()
    try:
        rows = [(family, M.rmse(_predict(model, test, ["target"]), "prediction", "target").first()["rmse"])
                for family, model in models.items()]
    finally:
        test.unpersist()
    return test.sparkSession.createDataFrame(rows, "family string, test_rmse double")


def _write_leaderboard(scores: dict[str, DataFrame], models: dict[str, PipelineModel], test: DataFrame, chosen: str,
                       path: str) -> None:
    """Each family's cross-validated and held-out error, and its grid scores, beside the answers in ``path``."""
    means = test.sparkSession.createDataFrame([(f, _best(scores[f], f)["mean_rmse"], f == chosen) for f in FAMILIES],
                                              "family string, mean_rmse double, chosen boolean")
    (means.join(held_out_rmse(test, models), "family").select("family", "mean_rmse", "test_rmse", "chosen")
     .write.mode("errorifexists").parquet(f"{path}_leaderboard"))
    for name, table in scores.items():
        table.write.mode("errorifexists").parquet(f"{path}_grid_{name}")


def leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Held-out RMSE of every tuned family, ranked (1 = least error).

    Reports only: the family that scores new rows is chosen by cross-validation.
    """
    return rank_families(held_out_rmse(_train_test(spark, root)[1], {f: tuned_model(spark, root, f) for f in FAMILIES}))


def compare_models_reg(spark: SparkSession, root: str) -> DataFrame:
    return leaderboard(spark, root)


def feature_importances_reg(spark: SparkSession, root: str) -> DataFrame:
    """How much each feature drives the tuned tree ensembles: ``(family, feature, importance)``.

    Each ensemble is refit at its best grid point on the training split;
    importances are MLlib's impurity-based ones, normalized to sum to 1 per
    family.  A feature no tree splits on gets 0.
    """
    rows = []
    for family in ("forest", "gbt"):
        importances = tuned_model(spark, root, family).stages[-1].featureImportances.toArray()
        rows += [(family, c, float(v)) for c, v in zip(REGRESS_FEATURES, importances)]
    return spark.createDataFrame(rows, "family string, feature string, importance double")


def chosen_family(scores: dict[str, DataFrame]) -> str:
    """The family with the lowest mean cross-validated RMSE (equal to 9 significant
    digits: alphabetical)."""
    return min((float(f"{_best(table, family)['mean_rmse']:.8e}"), family) for family, table in scores.items())[1]


def regressor_path(spark: SparkSession, root: str, scores: dict[str, DataFrame] | None = None) -> str:
    """Where the tuned regressor is saved (scaler with training statistics, and model);
    tuned first if there is none for these rows."""
    def build() -> PipelineModel:
        tables = scores or {f: family_scores(spark, root, f) for f in FAMILIES}
        family = chosen_family(tables)
        return tuned_model(spark, root, family, tables[family])

    return store.model_entry(spark, root, "regress_table", build, ("reg_train",),
                             (REGRESS_FEATURES, [_family_grid(f)[0] for f in FAMILIES]))


def regress_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The regression job: clean, tune three families, score and write the answers.

    Reads both inputs under their declared schemas, drops incomplete rows before
    training and before scoring, tunes each family once by 5-fold RMSE, predicts
    every complete scoring row with the chosen model and writes ``c0, prediction``
    as header-less CSV into a new folder (an existing folder is refused).  Beside
    the answers it writes each family's cross-validated and held-out RMSE
    (``<folder>_leaderboard``) and grid scores (``<folder>_grid_<family>``).
    Returns the answers as read back from that folder.
    """
    store.refuse_existing(spark, out_path)
    scores = {family: family_scores(spark, root, family) for family in FAMILIES}
    family = chosen_family(scores)
    model = PipelineModel.load(regressor_path(spark, root, scores))
    path = out_path or new_run_folder(spark, "regress_table")
    answers = project_answers(_predict(model, complete_rows(spark, root, "reg_score"), ["c0"]), "c0", "prediction")
    write_csv(answers, path)
    models = {f: model if f == family else tuned_model(spark, root, f, scores[f]) for f in FAMILIES}
    _write_leaderboard(scores, models, _train_test(spark, root)[1], family, path)
    return read_answers(spark, path, ANSWER_SCHEMA)


def regress(train: DataFrame, new: DataFrame, id_col: str, features: Sequence[str], target: str, out_path: str) -> DataFrame:
    """The regression job on the caller's own tables, whatever their columns are called.

    Incomplete rows are dropped from both.  The three families are tuned on the
    training side of ``train``; the one with the least cross-validated error predicts
    every row of ``new``.  ``out_path``, a new folder, gets the id and the prediction as
    header-less CSV.  Beside it are the fitted pipeline (``<folder>_model``), each
    family's errors (``<folder>_leaderboard``), its grid scores
    (``<folder>_grid_<family>``) and ``<folder>_scored``: the rows of ``new`` with
    ``prediction``, which is returned.
    """
    spark = train.sparkSession
    store.refuse_existing(spark, out_path)
    # Own names for the columns that are learned from, so that no name clashes.
    names = [f"x{i}" for i in range(len(features))]
    known = drop_incomplete(train.select(F.col(id_col).alias("id"), *[F.col(f).alias(n) for f, n in zip(features, names)],
                                         F.col(target).cast("double").alias("target")))
    side, test = train_test(known, "id")
    scores = {f: cv_scores(side, f, features=names, id_col="id") for f in FAMILIES}
    best = chosen_family(scores)
    models = {f: _scaled_pipeline(side.select(*names, "target"), _estimator(f, _best(scores[f], f)), names) for f in FAMILIES}
    models[best].write().save(f"{out_path}_model")
    rows = drop_incomplete(new, [id_col, *features])
    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(rows.columns)]
    scored = models[best].transform(rows.select(*kept, *[F.col(f).alias(n) for f, n in zip(features, names)]))
    (scored.select(*[F.col(f"kept_{i}").alias(c) for i, c in enumerate(rows.columns) if c != "prediction"],
                   F.col("prediction").cast("double")).write.mode("errorifexists").parquet(f"{out_path}_scored"))
    scored = spark.read.parquet(f"{out_path}_scored")
    write_csv(project_answers(scored, id_col, "prediction"), out_path)
    _write_leaderboard(scores, models, test, best, out_path)
    return scored


def regress_csv_files(spark: SparkSession, root: str) -> DataFrame:
    """The regression job from delivered files: learn from their labelled lines, answer the others."""
    scored = regress(_delivered_rows(spark, root), drop_incomplete(latest_typed_lines(spark, root, "reg_score")),
                     "c0", REGRESS_FEATURES, "target", new_run_folder(spark, "regress_files"))
    return scored.select("file_name", "line_no", "c0", "prediction")


def regress_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Errors of the tuned families and which one answered, as the regression job writes them."""
    path = new_run_folder(spark, "regress_table")
    regress_table(spark, root, path)
    return spark.read.parquet(f"{path}_leaderboard")


def rescore_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Score the scoring table with the saved scaler and model, refitting nothing."""
    model = PipelineModel.load(regressor_path(spark, root))
    return _predict(model, complete_rows(spark, root, "reg_score"), ["c0"])


def write_answers_csv(spark: SparkSession, root: str) -> DataFrame:
    """Round trip of an answer table through header-less CSV.

    The answers are the complete scoring rows with ``c1`` as the value; they are
    written into a new folder and read back under ``c0 STRING, prediction DOUBLE``.
    """
    answers = complete_rows(spark, root, "reg_score").select("c0", F.col("c1").cast("double").alias("prediction"))
    path = new_run_folder(spark, "answers")
    write_csv(answers, path)
    return read_answers(spark, path, ANSWER_SCHEMA)


def _delivered_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled rows of the delivered files that have every feature and a finite target."""
    return drop_incomplete(latest_typed_lines(spark, root, "reg_train"), FEED_SCHEMAS["reg_train"].names, finite=True)


def refresh_regressor(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """Retrain with the newly delivered labelled lines; promote the new model only if it errs less.

    The current model is the one that the regression job saved.  Both are measured
    on the held-out rows of the table and the deliveries together.  The better one
    is saved, with its scaling, in ``<folder>/model``, beside the returned report.
    """
    store.refuse_existing(spark, out_path)
    path = out_path or new_run_folder(spark, "refresh_regressor")
    names = FEED_SCHEMAS["reg_train"].names
    old = drop_incomplete(complete_rows(spark, root, "reg_train"), finite=True)
    old.unionByName(_delivered_rows(spark, root).select(names)).write.parquet(f"{path}/rows")
    train, test = train_test(spark.read.parquet(f"{path}/rows"))
    scores = {family: cv_scores(train, family) for family in FAMILIES}
    family = chosen_family(scores)
    models = {"current": PipelineModel.load(regressor_path(spark, root)),
              "refreshed": _scaled_pipeline(train, _estimator(family, _best(scores[family], family)))}
    rows = {"current": train_test(old)[0].count(), "refreshed": train.count()}
    errors = {name: M.rmse(_predict(model, test, ["target"]), "prediction", "target").first() for name, model in models.items()}
    # Without held-out rows there is no error to compare, and the current model stays.
    refreshed, current = errors["refreshed"]["rmse"], errors["current"]["rmse"]
    promoted = "refreshed" if refreshed is not None and refreshed < current else "current"
    models[promoted].write().save(f"{path}/model")
    report = [(name, rows[name], errors[name]["rows"], errors[name]["rmse"], name == promoted) for name in models]
    (spark.createDataFrame(report, "model string, train_rows long, test_rows long, test_rmse double, promoted boolean")
     .write.parquet(f"{path}/report"))
    return spark.read.parquet(f"{path}/report")


def daily_model_error_reg(spark: SparkSession, root: str) -> DataFrame:
    """The saved regressor's error on delivered labelled lines, by business day."""
    rows = _delivered_rows(spark, root).withColumn("business_day", business_day()).filter("business_day is not null")
    model = PipelineModel.load(regressor_path(spark, root))
    errors = _predict(model, rows, ["business_day", "target"]).select(
        "business_day", (F.col("prediction") - F.col("target")).alias("error")).withColumn("size", F.abs("error"))
    days = errors.groupBy("business_day").agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
                                              F.avg("error").alias("mean_error"))
    # The middle one or two of a day's errors; a day of any size is numbered in small steps.
    placed = number_rows(errors.select("business_day", "size"), ["business_day"], F.floor(F.col("size") * 16), [F.col("size")], "at")
    middle = (placed.join(days.select("business_day", "rows"), "business_day")
              .filter((F.col("at") * 2 >= F.col("rows") - 2) & (F.col("at") * 2 <= F.col("rows")))
              .groupBy("business_day").agg(F.avg("size").alias("median_abs_error")))
    return days.join(middle, "business_day")
