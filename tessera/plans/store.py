"""Saved models and tuning results in the shared work folder.

A training job saves what scoring needs (fitted preparation and model) and what
it learned along the way (cross-validation scores).  Scoring jobs, including the
streaming ones, load them and never refit.  Entries are keyed by the files of the
tables they were learned from, so new rows lead to a new model.

Reuse of saved entries is on by default; set the session option
``tessera.reuse`` to ``false`` to force recomputation (for example to time a job).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tessera.plans.inputs import work_root
from tessera.sources.tables import table_path


def _files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, length, modification time) of every file of an input table."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    found, files = [], fs.listFiles(hpath, True)
    while files.hasNext():
        status = files.next()
        found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return sorted(found)


def entry_path(spark: SparkSession, root: str, kind: str, name: str, inputs: tuple[str, ...], settings: object) -> str:
    """The folder of an entry's saves.  New rows in an input table, or other settings, lead to another folder."""
    state = repr((root.rstrip("/"), [_files(spark, table_path(root, t)) for t in inputs], settings))
    return f"{work_root(spark)}/tessera/{kind}/{hashlib.sha256(state.encode()).hexdigest()[:24]}/{name}"


def reuse_enabled(spark: SparkSession) -> bool:
    return spark.conf.get("tessera.reuse", "true").lower() != "false"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def finished(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completely written table or model."""
    return _exists(spark, f"{path}/_SUCCESS") or _exists(spark, f"{path}/_complete/_SUCCESS")


def _newest(spark: SparkSession, folder: str) -> str | None:
    """The last finished save in a folder; one that was interrupted does not count."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    saves = [(s.getModificationTime(), f"{folder}/{s.getPath().getName()}") for s in fs.listStatus(hpath)] if fs.exists(hpath) else []
    return next((path for _, path in sorted(saves, reverse=True) if finished(spark, path)), None)


def table_entry(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame],
                inputs: tuple[str, ...] = (), settings: object = None) -> str:
    """Where a small result table is saved; built first if there is none for these inputs."""
    folder = entry_path(spark, root, "tables", name, inputs, settings)
    path = _newest(spark, folder) if reuse_enabled(spark) else None
    if path is None:
        path = f"{folder}/{uuid.uuid4().hex}"
        build().write.mode("errorifexists").parquet(path)
    return path


def table(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame],
          inputs: tuple[str, ...] = (), settings: object = None) -> DataFrame:
    """A small result table saved once per state of its ``inputs`` and read back afterwards."""
    return spark.read.parquet(table_entry(spark, root, name, build, inputs, settings))


def model_entry(spark: SparkSession, root: str, name: str, build: Callable[[], PipelineModel],
                inputs: tuple[str, ...] = (), settings: object = None) -> str:
    """Where a fitted pipeline is saved; fitted first if there is none for these inputs."""
    folder = entry_path(spark, root, "models", name, inputs, settings)
    path = _newest(spark, folder) if reuse_enabled(spark) else None
    if path is None:
        path = f"{folder}/{uuid.uuid4().hex}"
        build().write().save(path)
        # A model is several folders written one after another; mark it complete
        # only once all of them are in place.
        spark.range(1).write.parquet(f"{path}/_complete")
    return path


def model(spark: SparkSession, root: str, name: str, build: Callable[[], PipelineModel],
          inputs: tuple[str, ...] = (), settings: object = None) -> PipelineModel:
    """A fitted pipeline saved once per state of its ``inputs`` and loaded afterwards."""
    return PipelineModel.load(model_entry(spark, root, name, build, inputs, settings))


def pinned(spark: SparkSession, state_dir: str, find: Callable[[], str]) -> str:
    """The saved entry that a stream began with; ``find`` names it at the first start."""
    note = f"{state_dir}/model"
    if not finished(spark, note):
        spark.createDataFrame([(find(),)], "path string").coalesce(1).write.mode("append").parquet(note)
    return spark.read.parquet(note).first()[0]


def refuse_existing(spark: SparkSession, path: str | None) -> None:
    """Fail before any work if an output folder is already there."""
    if path and _exists(spark, path):
        raise FileExistsError(path)
