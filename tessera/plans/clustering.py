"""Clustering: standardized k-means, a silhouette-peak choice of k, letter names.

Clean rows have no null, NaN or infinite value in c0..c7 (c7 is checked but is
not a feature).  Features c1..c6 are standardized by their mean and sample
deviation over the clean rows.  The chosen model is kept as two small tables,
its scaling and cluster names, beside the saved k-means model, so later jobs
assign rows without refitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tessera.functions.checks import complete
from tessera.operators import clustering as C
from tessera.operators import features as feat
from tessera.operators.prepare import answers as project_answers
from tessera.operators.selection import default_parallelism
from tessera.plans import store
from tessera.plans.inputs import clean_points, new_run_folder
from tessera.sources.csv_io import read_answers, write_csv
from tessera.sources.tables import CLUSTER_FEATURES, NUM_COLUMNS, read_table

SWEEP_KS = list(range(2, 27))
FIT_K = 5
SCALED = [f"z_{c}" for c in CLUSTER_FEATURES]
ANSWER_SCHEMA = StructType([StructField("c0", StringType(), True), StructField("output", StringType(), True)])


def _scaling(rows: DataFrame) -> dict[str, tuple[float, float]]:
    return feat.collect_stats(feat.scaler_stats(rows, CLUSTER_FEATURES))


def with_scaled(rows: DataFrame, scaling: dict[str, tuple[float, float]]) -> DataFrame:
    """Append the standardized features ``z_c1..z_c6``."""
    return rows.withColumns({z: feat.scaled_column(c, *scaling[c]) for z, c in zip(SCALED, CLUSTER_FEATURES)})


def scaled_points(spark: SparkSession, root: str) -> DataFrame:
    rows = clean_points(spark, root)
    return with_scaled(rows, _scaling(rows))


def _fit_k5(spark: SparkSession, root: str) -> tuple[DataFrame, PipelineModel]:
    """Standardized clean rows and the five-centre model fitted on them.

    The model is saved once per dataset, so the centres, the assignment, its
    measures and its letters all come from the same fit.
    """
    points = scaled_points(spark, root)
    return points, store.model(
        spark, root, "kmeans_k5", lambda: C.fit_kmeans(points, SCALED, FIT_K), ("num_points",), (SCALED, FIT_K))


def kmeans_fit_num(spark: SparkSession, root: str) -> DataFrame:
    """Five k-means centres (seed 12345) in standardized units: ``(cluster, feature, value)``."""
    _, model = _fit_k5(spark, root)
    return C.centres_frame(spark, C.centres_of(model), CLUSTER_FEATURES)


def cluster_assign_num(spark: SparkSession, root: str) -> DataFrame:
    """Each clean row's nearest centre of the five-centre model: ``(c0, cluster)``."""
    points, model = _fit_k5(spark, root)
    return C.assign(points, model).select("c0", "cluster")


def silhouette_num(spark: SparkSession, root: str) -> DataFrame:
    points, model = _fit_k5(spark, root)
    return C.silhouette(C.assign(points, model), SCALED, "cluster")


def wssse_num(spark: SparkSession, root: str) -> DataFrame:
    points, model = _fit_k5(spark, root)
    return C.wssse(C.assign(points, model), SCALED, "cluster", C.centres_of(model))


def cluster_letters(spark: SparkSession, root: str) -> DataFrame:
    """Letters for the five-centre assignment, ordered by each cluster's smallest id."""
    points, model = _fit_k5(spark, root)
    assigned = C.assign(points, model).select("c0", "cluster")
    _, named = C.name_by_first_id(assigned, "c0", "cluster")
    return named.select("c0", "output")


_SWEEP_SCHEMA = StructType([StructField("k", IntegerType(), False),
                            StructField("silhouette", DoubleType(), True),
                            StructField("wssse", DoubleType(), True),
                            StructField("centres", ArrayType(ArrayType(DoubleType())), True),
                            StructField("model_path", StringType(), True)])


def _sweep_with_models(spark: SparkSession, root: str) -> DataFrame:
    """Run the sweep, save every fitted model, and list them with their measures."""
    points = scaled_points(spark, root).select("c0", *SCALED)
    models, table = C.sweep(points, SCALED, SWEEP_KS)
    folder = new_run_folder(spark, "kmeans_sweep")

    def save(r) -> tuple:
        path = f"{folder}/k{r['k']}"
        models[r["k"]].write().save(path)
        return r["k"], r["silhouette"], r["wssse"], C.centres_of(models[r["k"]]), path

    with ThreadPoolExecutor(default_parallelism(spark)) as pool:
        rows = list(pool.map(save, table.collect()))
    return spark.createDataFrame(rows, _SWEEP_SCHEMA)


def sweep_table(spark: SparkSession, root: str) -> DataFrame:
    """k = 2..26 with each model's silhouette, cost, centres and saved location
    (computed once per dataset)."""
    return store.table(spark, root, "kmeans_sweep", lambda: _sweep_with_models(spark, root),
                       ("num_points",), (SCALED, SWEEP_KS))


def kmeans_sweep_num(spark: SparkSession, root: str) -> DataFrame:
    return sweep_table(spark, root).select("k", "silhouette", "wssse").orderBy("k")


def choose_k_num(spark: SparkSession, root: str) -> DataFrame:
    return C.choose_k(kmeans_sweep_num(spark, root))


def _chosen_model(spark: SparkSession, root: str, sweep: DataFrame) -> DataFrame:
    """The chosen model as rows ``(kind, key, idx, value, name)``: the scaling, the
    saved model's location and the cluster names."""
    rows = clean_points(spark, root)
    scaling = _scaling(rows)
    k = C.choose_k(sweep.select("k", "silhouette", "wssse")).collect()[0]["k"]
    path = sweep.filter(F.col("k") == k).collect()[0]["model_path"]
    model = PipelineModel.load(path)
    assigned = C.assign(with_scaled(rows, scaling).select("c0", *SCALED), model).select("c0", "cluster")
    names, _ = C.name_by_first_id(assigned, "c0", "cluster")
    out = [("scale", c, i, [float(scaling[c][0]), float(scaling[c][1] or 0.0)], None)
           for i, c in enumerate(CLUSTER_FEATURES)]
    out += [("name", str(i), i, [], name) for i, name in sorted(names.items())]
    out += [("model", path, k, [], None)]
    return spark.createDataFrame(out, "kind string, key string, idx int, value array<double>, name string")


def cluster_path(spark: SparkSession, root: str, sweep: DataFrame | None = None) -> str:
    """Where the chosen model is described; chosen first if there is none for these rows."""
    return store.table_entry(
        spark, root, "cluster_model",
        lambda: _chosen_model(spark, root, sweep if sweep is not None else sweep_table(spark, root)),
        ("num_points",), (SCALED, SWEEP_KS))


def load_cluster_model(spark: SparkSession, path: str) -> tuple[dict[str, tuple[float, float]], PipelineModel,
                                                                dict[int, str]]:
    """Scaling, fitted model and cluster names of a saved choice."""
    rows = spark.read.parquet(path).collect()
    scaling = {r["key"]: (r["value"][0], r["value"][1]) for r in rows if r["kind"] == "scale"}
    names = {r["idx"]: r["name"] for r in rows if r["kind"] == "name"}
    model = PipelineModel.load([r["key"] for r in rows if r["kind"] == "model"][0])
    return scaling, model, names


def name_rows(rows: DataFrame, scaling: dict[str, tuple[float, float]], model: PipelineModel,
              names: dict[int, str]) -> DataFrame:
    """Append ``output``: the name of the nearest centre, using a saved model."""
    assigned = C.assign(with_scaled(rows, scaling), model, "__cluster")
    return C.with_names(assigned, "__cluster", names).drop("__cluster", *SCALED)


def cluster_table(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """The clustering job: clean, scale, sweep k, choose, name and write.

    Reads the clean rows under the declared schema, names every clean row's
    nearest centre of the chosen model and writes ``c0, output`` as header-less
    CSV into a new folder (an existing folder is refused), with the sweep table
    ``(k, silhouette, wssse)`` beside it in ``<folder>_sweep``.  Returns the
    answers read back from that folder.
    """
    store.refuse_existing(spark, out_path)
    sweep = sweep_table(spark, root)
    scaling, model, names = load_cluster_model(spark, cluster_path(spark, root, sweep))
    answers = project_answers(name_rows(clean_points(spark, root), scaling, model, names), "c0", "output")
    path = out_path or new_run_folder(spark, "cluster_table")
    write_csv(answers, path)
    sweep.select("k", "silhouette", "wssse").write.mode("errorifexists").parquet(f"{path}_sweep")
    return read_answers(spark, path, ANSWER_SCHEMA)


def cluster_profile_num(spark: SparkSession, root: str) -> DataFrame:
    """Size and raw means of c1..c7 of every named cluster."""
    scaling, model, names = load_cluster_model(spark, cluster_path(spark, root))
    named = name_rows(clean_points(spark, root), scaling, model, names)
    return named.groupBy("output").agg(F.count(F.lit(1)).alias("rows"),
                                       *[F.avg(c).alias(f"mean_{c}") for c in NUM_COLUMNS])


def cluster(rows: DataFrame, id_col: str, features: Sequence[str], out_path: str) -> DataFrame:
    """The clustering job on the caller's own table, whatever its columns are called.

    Rows with a null, NaN or infinite feature are dropped.  ``out_path``, a new
    folder, gets the id and the cluster's letter as header-less CSV; beside it are
    the sweep (``<folder>_sweep``), the chosen model (``<folder>_model``) and
    ``<folder>_named``: the rows with ``output``, which is returned.
    """
    spark = rows.sparkSession
    store.refuse_existing(spark, out_path)
    rows.filter(complete(rows, features, finite=True)).write.mode("errorifexists").parquet(f"{out_path}_rows")
    rows = spark.read.parquet(f"{out_path}_rows")
    scaling, scaled = feat.collect_stats(feat.scaler_stats(rows, features)), [f"__z_{c}" for c in features]
    points = rows.withColumns({z: feat.scaled_column(c, *scaling[c]) for z, c in zip(scaled, features)})
    models, sweep = C.sweep(points, scaled, SWEEP_KS)
    model = models[C.choose_k(sweep).first()["k"]]
    model.write().save(f"{out_path}_model")
    sweep.write.mode("errorifexists").parquet(f"{out_path}_sweep")
    _, named = C.name_by_first_id(C.assign(points, model, "__cluster"), id_col, "__cluster")
    named.select(*rows.columns, "output").write.mode("errorifexists").parquet(f"{out_path}_named")
    named = spark.read.parquet(f"{out_path}_named")
    write_csv(project_answers(named, id_col, "output"), out_path)
    return named


def segment_customers(spark: SparkSession, root: str) -> DataFrame:
    """Lettered customer segments by account balance, number of orders and money spent."""
    price = F.col("o_totalprice").cast("double")
    usable = price.isNotNull() & ~F.isnan(price) & (F.abs(price) != float("inf"))
    totals = (read_table(spark, root, "orders").groupBy(F.col("o_custkey").alias("c_custkey"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(F.when(usable, price)).alias("spent")))
    rows = (read_table(spark, root, "customer").select("c_custkey", F.col("c_acctbal").cast("double").alias("c_acctbal"))
            .join(totals, "c_custkey", "left").fillna(0, ["orders", "spent"]))
    named = cluster(rows, "c_custkey", ["c_acctbal", "orders", "spent"], new_run_folder(spark, "segment_customers"))
    return named.select("c_custkey", "orders", "spent", "output")
