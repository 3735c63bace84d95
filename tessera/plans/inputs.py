"""Clean inputs of the three jobs, and the shared work folder.

"Complete" follows each feed's cleaning rule: no null in any declared column and
no NaN in a floating column.  Clustering additionally refuses infinities
("clean" rows), because a standardized infinity would poison every mean.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.prepare import drop_incomplete, train_test
from tessera.sources.tables import read_feed


def complete_rows(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return drop_incomplete(read_feed(spark, root, feed))


def clean_points(spark: SparkSession, root: str) -> DataFrame:
    """num_points rows with no null, NaN or infinite value in c0..c7."""
    return drop_incomplete(read_feed(spark, root, "num_points"), finite=True)


def training_side(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return train_test(complete_rows(spark, root, feed))[0]


def work_root(spark: SparkSession) -> str:
    """The shared folder for saved models and intermediate tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``), which every
    executor can reach; a machine-local temporary folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        # A single-machine session: its own temporary folder is shared by every task.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tessera/{name}/{uuid.uuid4().hex}"
