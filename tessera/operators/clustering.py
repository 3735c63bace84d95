"""k-means fitting, assignment, cluster quality and stable cluster names.

Fitting, assignment and silhouette are MLlib's compiled, distributed code:
k-means iterations broadcast the centres and aggregate sums; the silhouette
uses per-cluster sums (k rows) instead of pairwise distances.  The
within-cluster cost is computed from the same per-cluster sums, so every
measure is one aggregate over the rows plus model-sized arithmetic.  A sweep over
many k moves all their centres in shared passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.common import _py2java
from pyspark.mllib.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from tessera.operators.selection import default_parallelism

LETTERS = [chr(ord("a") + i) for i in range(26)]
_VECTOR = "__features"
STARTED_ROWS = 100_000_000  # over all k-means starts that run at once


def _assembler(feature_cols: Sequence[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(feature_cols), outputCol=_VECTOR, handleInvalid="error")


def fit_kmeans(df: DataFrame, feature_cols: Sequence[str], k: int, seed: int = 12345,
               max_iter: int = 20, tol: float = 1e-4) -> PipelineModel:
    """MLlib k-means (k-means|| start, Euclidean) on the given numeric columns.

    Returns a pipeline (assembler and k-means model) that assigns raw rows.
    """
    assembler = _assembler(feature_cols)
    vectors = assembler.transform(df.select(*feature_cols)).persist()
    try:
        return PipelineModel(stages=[assembler, _kmeans(k, seed, max_iter, tol).fit(vectors)])
    finally:
        vectors.unpersist()


def _kmeans(k: int, seed: int, max_iter: int = 20, tol: float = 1e-4) -> KMeans:
    return KMeans(featuresCol=_VECTOR, k=k, seed=seed, maxIter=max_iter, tol=tol, distanceMeasure="euclidean")


def centres_of(model: PipelineModel | KMeansModel) -> list[list[float]]:
    km = model.stages[-1] if isinstance(model, PipelineModel) else model
    return [[float(v) for v in c] for c in km.clusterCenters()]


def centres_frame(spark: SparkSession, centres: Sequence[Sequence[float]], feature_names: Sequence[str]) -> DataFrame:
    """``(cluster, feature, value)`` for reporting the centres."""
    rows = [(i, f, float(v)) for i, c in enumerate(centres) for f, v in zip(feature_names, c)]
    schema = StructType([StructField("cluster", IntegerType(), False),
                         StructField("feature", StringType(), False),
                         StructField("value", DoubleType(), False)])
    return spark.createDataFrame(rows, schema)


def assign(df: DataFrame, model: PipelineModel, out_col: str = "cluster") -> DataFrame:
    """Append the number of the nearest centre (map-only; ties go to the lower number)."""
    cols = df.columns
    return model.transform(df).select(*cols, F.col("prediction").cast("int").alias(out_col))


def cluster_sums(df: DataFrame, feature_cols: Sequence[str], cluster_col: str) -> list:
    """Per cluster: count, coordinate sums and sum of squared norms (k rows)."""
    sq = None
    for c in feature_cols:
        sq = F.col(c) * F.col(c) if sq is None else sq + F.col(c) * F.col(c)
    return (df.groupBy(cluster_col)
            .agg(F.count(F.lit(1)).alias("n"), F.sum(sq).alias("q"),
                 *[F.sum(F.col(c)).alias(f"s__{c}") for c in feature_cols])
            .collect())


def wssse_value(sums: list, feature_cols: Sequence[str], cluster_col: str,
                centres: Sequence[Sequence[float]]) -> float:
    """Sum over rows of the squared distance to their cluster's centre, from the
    per-cluster sums: ``Q - 2 c.S + n |c|^2`` for every cluster."""
    total = 0.0
    for r in sums:
        c = centres[r[cluster_col]]
        total += (float(r["q"]) - 2.0 * sum(v * float(r[f"s__{f}"]) for v, f in zip(c, feature_cols))
                  + float(r["n"]) * sum(v * v for v in c))
    return total


def wssse(df: DataFrame, feature_cols: Sequence[str], cluster_col: str,
          centres: Sequence[Sequence[float]]) -> DataFrame:
    """Within-cluster sum of squared distances to the given centres: ``(wssse)``."""
    value = wssse_value(cluster_sums(df, feature_cols, cluster_col), feature_cols, cluster_col, centres)
    return _one(df.sparkSession, "wssse", value)


def silhouette_value(df: DataFrame, feature_cols: Sequence[str], cluster_col: str) -> float:
    """Mean silhouette under squared Euclidean distance.

    MLlib's evaluator uses the per-cluster sums: the mean squared distance from x
    to cluster C is ``x.x - 2 x.S/n + Q/n``, so there is no pairwise work; a
    point alone in its cluster scores 0.  A single cluster is an error.
    """
    clusters = df.select(cluster_col).distinct().limit(2).count()
    if clusters < 2:
        raise ValueError("silhouette needs at least two clusters")
    data = _assembler(feature_cols).transform(df.select(*feature_cols, F.col(cluster_col).cast("double")))
    evaluator = ClusteringEvaluator(featuresCol=_VECTOR, predictionCol=cluster_col, metricName="silhouette",
                                    distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(data))


def silhouette(df: DataFrame, feature_cols: Sequence[str], cluster_col: str) -> DataFrame:
    """Mean silhouette as a one-row frame ``(silhouette)``."""
    return _one(df.sparkSession, "silhouette", silhouette_value(df, feature_cols, cluster_col))


def _one(spark: SparkSession, name: str, value: float) -> DataFrame:
    return spark.createDataFrame([(float(value),)], StructType([StructField(name, DoubleType(), True)]))


def _starts(vectors: DataFrame, ks: Sequence[int], seed: int, together: int) -> dict[int, np.ndarray]:
    """The centres that MLlib's k-means begins with for each k; all starts read the same unpacked vectors."""
    spark = vectors.sparkSession
    learners = spark.sparkContext._jvm.org.apache.spark
    rows = learners.ml.util.DatasetUtils.columnToOldVector(vectors._jdf, _VECTOR)
    rows.persist(learners.storage.StorageLevel.MEMORY_AND_DISK())

    def start(k: int) -> np.ndarray:
        fitted = learners.mllib.clustering.KMeans().setK(k).setMaxIterations(0).setSeed(seed).run(rows)
        return np.array([list(c.toArray()) for c in fitted.clusterCenters()])

    try:
        rows.count()
        with ThreadPoolExecutor(together) as pool:
            return dict(zip(ks, pool.map(start, ks)))
    finally:
        rows.unpersist(False)


def _model(spark: SparkSession, k: int, seed: int, centres: np.ndarray) -> KMeansModel:
    """An MLlib model with the given centres."""
    learners = spark.sparkContext._jvm.org.apache.spark
    vectors = _py2java(spark.sparkContext, [Vectors.dense(c) for c in centres])
    fitted = learners.ml.clustering.KMeansModel(f"kmeans_{k}", learners.mllib.clustering.KMeansModel(vectors))
    return _kmeans(k, seed)._copyValues(KMeansModel(fitted))


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of each point (a column of ``x``); of equally near ones, the first."""
    return ((centres * centres).sum(axis=1)[:, None] - (2 * centres) @ x).argmin(axis=0)


def _summed(rows: DataFrame, measure: Callable[[np.ndarray], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """``measure`` gives an array for each k from some points, the columns of its argument; the sums of these arrays over all rows."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            for k, part in measure(x).items():
                sums[k] = sums.get(k, 0) + part
        yield pa.RecordBatch.from_pydict({"k": list(sums), "sums": [m.ravel() for m in sums.values()]},
                                         pa.schema([("k", pa.int32()), ("sums", pa.list_(pa.float64()))]))

    cells = (rows.mapInArrow(add_up, "k int, sums array<double>").select("k", F.posexplode("sums").alias("cell", "part"))
             .groupBy("k", "cell").agg(F.sum("part").alias("total")).groupBy("k").agg(F.sort_array(F.collect_list(F.struct("cell", "total"))).alias("cells")))
    return {r.k: np.array([c.total for c in r.cells]) for r in cells.collect()}  # a few numbers a centre


def _cluster_totals(rows: DataFrame, centres: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each k one row a centre, over the points nearest to it: their number, squared lengths and coordinates, added up."""
    def measure(x: np.ndarray) -> dict[int, np.ndarray]:
        columns, found = [None, (x * x).sum(axis=0), *x], {}
        for k, c in centres.items():
            nearest = _nearest(x, c)
            found[k] = np.column_stack([np.bincount(nearest, column, len(c)) for column in columns])
        return found

    return {k: total.reshape(len(centres[k]), -1) for k, total in _summed(rows, measure).items()}


def _silhouette_totals(rows: DataFrame, centres: dict[int, np.ndarray], totals: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """For each k the sum of all points' silhouettes, from the clusters' totals."""
    def measure(x: np.ndarray) -> dict[int, np.ndarray]:
        at, squares, found = np.arange(x.shape[1]), (x * x).sum(axis=0), {}
        for k, c in centres.items():
            used = totals[k][:, 0] > 0
            n, lengths, *sums = totals[k][used].T
            own = (np.cumsum(used) - 1)[_nearest(x, c)]
            apart = squares + (lengths / n)[:, None] - (2 * np.array(sums) / n).T @ x  # mean squared distance to each cluster
            inner = apart[own, at] * n[own] / np.maximum(n[own] - 1, 1)
            apart[own, at] = np.inf
            other = apart.min(axis=0)
            most = np.maximum(inner, other)
            found[k] = np.array([np.sum(np.where((n[own] > 1) & (most > 0), (other - inner) / np.where(most > 0, most, 1), 0.0))])
        return found

    return _summed(rows, measure)


def sweep(df: DataFrame, feature_cols: Sequence[str], ks: Sequence[int], seed: int = 12345, parallelism: int | None = None,
          max_iter: int = 20, tol: float = 1e-4) -> tuple[dict[int, PipelineModel], DataFrame]:
    """Fit k-means for every k and measure each model's silhouette and cost.

    The centres start as MLlib's do.  From then on one pass over the rows moves the
    centres of every k, so the sweep reads the rows about as often as a single fit.
    Returns the models per k and ``(k, silhouette, wssse)``.
    """
    spark = df.sparkSession
    assembler = _assembler(feature_cols)
    vectors = assembler.transform(df.select(*feature_cols)).persist()
    try:
        rows = vectors.select(*[F.col(c).cast("double") for c in feature_cols])
        # Each start keeps a number for every row.
        together = max(1, min(parallelism or default_parallelism(spark), STARTED_ROWS // max(1, vectors.count())))
        centres = _starts(vectors, ks, seed, together)
        moving = dict(centres)
        for _ in range(max_iter):
            for k, total in _cluster_totals(rows, moving).items():
                n = total[:, :1]
                centres[k] = np.where(n > 0, total[:, 2:] / np.maximum(n, 1), moving[k])
            moving = {k: centres[k] for k, old in moving.items() if ((centres[k] - old)**2).sum(axis=1).max() > tol * tol}
            if not moving:
                break
        totals = _cluster_totals(rows, centres)
        if any((total[:, 0] > 0).sum() < 2 for total in totals.values()):
            raise ValueError("silhouette needs at least two clusters")
        silhouettes = _silhouette_totals(rows, centres, totals)
    finally:
        vectors.unpersist()
    measures = []
    for k in ks:
        n, lengths, sums = totals[k][:, 0], totals[k][:, 1], totals[k][:, 2:]
        cost = np.sum(lengths - 2 * (centres[k] * sums).sum(axis=1) + n * (centres[k]**2).sum(axis=1))
        measures.append((k, float(silhouettes[k][0] / n.sum()), float(cost)))
    table = spark.createDataFrame(
        measures, StructType([StructField("k", IntegerType(), False), StructField("silhouette", DoubleType(), True),
                              StructField("wssse", DoubleType(), True)]))
    return {k: PipelineModel(stages=[assembler, _model(spark, k, seed, centres[k])]) for k in ks}, table


def choose_k(sweep_table: DataFrame, rule: str = "peak") -> DataFrame:
    """Pick k from a sweep ``(k, silhouette, wssse)``.

    ``rule="peak"``: the best strict interior silhouette peak, else the best k
    overall.  A peak is a k, other than the smallest and largest swept, whose
    silhouette exceeds both neighbours'.  ``rule="max"``: the best silhouette.
    Ties go to the smaller k.  The sweep has one row per k, so the unpartitioned
    window is over a model-sized table.
    """
    if rule not in ("peak", "max"):
        raise ValueError(f"unknown rule {rule!r}")
    w = Window.orderBy("k")
    peak = F.coalesce((F.col("silhouette") > F.lag("silhouette").over(w))
                      & (F.col("silhouette") > F.lead("silhouette").over(w)), F.lit(False))
    marked = sweep_table.withColumn("is_peak", peak if rule == "peak" else F.lit(False))
    return (marked.orderBy(F.col("is_peak").desc(), F.col("silhouette").desc(), F.col("k").asc())
            .limit(1).select("k", "silhouette", "wssse"))


def name_by_first_id(df: DataFrame, id_col: str, cluster_col: str,
                     names: Sequence[str] = LETTERS) -> tuple[dict[int, str], DataFrame]:
    """Name clusters in the order of their smallest id (texts in code-point order).

    Numbering by first id makes names independent of the arbitrary centre order
    of a fit.  Fails when there are more clusters than names.  Returns the mapping
    and ``df`` with ``output`` appended.
    """
    firsts = df.groupBy(cluster_col).agg(F.min(id_col).alias("first")).collect()
    ordered = sorted(firsts, key=lambda r: (r["first"] is None, "" if r["first"] is None else r["first"], r[cluster_col]))
    if len(ordered) > len(names):
        raise ValueError(f"{len(ordered)} clusters but only {len(names)} names")
    mapping = {r[cluster_col]: names[i] for i, r in enumerate(ordered)}
    return mapping, with_names(df, cluster_col, mapping)


def with_names(df: DataFrame, cluster_col: str, mapping: dict[int, str], out_col: str = "output") -> DataFrame:
    """Append the name of each row's cluster from a fixed mapping (a literal map, no UDF)."""
    pairs = []
    for k, v in sorted(mapping.items()):
        pairs += [F.lit(int(k)), F.lit(v)]
    return df.withColumn(out_col, F.create_map(*pairs)[F.col(cluster_col)])
