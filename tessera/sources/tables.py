"""Declared schemas of the five input feeds and readers for their typed tables.

Each feed arrives as header-less CSV with a fixed, positional schema.  The typed
tables hold the same columns already parsed; ``csv_drops`` holds raw lines of
later deliveries (file_name, line_no, landed_at, line).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

ID_COL = "c0"
CAT_COLUMNS = [f"c{i}" for i in range(1, 23)]
NUM_COLUMNS = [f"c{i}" for i in range(1, 8)]


def _struct(fields: list[tuple[str, object]]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


FEED_SCHEMAS: dict[str, StructType] = {
    "cat_train": _struct([(ID_COL, StringType())] + [(c, StringType()) for c in CAT_COLUMNS]
                         + [("label", IntegerType())]),
    "cat_score": _struct([(ID_COL, StringType())] + [(c, StringType()) for c in CAT_COLUMNS]),
    "num_points": _struct([(ID_COL, StringType())] + [(c, DoubleType()) for c in NUM_COLUMNS]),
    "reg_train": _struct([(ID_COL, StringType())] + [(c, IntegerType()) for c in NUM_COLUMNS]
                         + [("target", DoubleType())]),
    "reg_score": _struct([(ID_COL, StringType())] + [(c, IntegerType()) for c in NUM_COLUMNS]),
}

FEEDS = list(FEED_SCHEMAS)

# Model inputs per job.  Classification uses c1..c21 without the constant c7
# (c22 is read and cleaned but is not a feature); clustering uses c1..c6 (c7 is
# read and checked but is not a feature); regression uses c1..c7.
CLASSIFY_FEATURES = [f"c{i}" for i in range(1, 22) if i != 7]
CLUSTER_FEATURES = [f"c{i}" for i in range(1, 7)]
REGRESS_FEATURES = list(NUM_COLUMNS)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` under the folder ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read a typed feed table, selecting its declared columns in declared order."""
    schema = FEED_SCHEMAS[feed]
    df = read_table(spark, root, feed)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
