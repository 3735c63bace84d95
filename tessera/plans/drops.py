"""Batch jobs over delivered CSV lines (``csv_drops``).

Parsing and validation are column expressions (no Python per row).  Choosing a
line's latest delivery is an aggregation keyed on (file_name, line_no); per-file
and per-delivery reports are aggregations on their keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.plans.inputs import new_run_folder
from tessera.sources import drops as D
from tessera.sources.tables import FEED_SCHEMAS, FEEDS, read_table

LEDGER_COLUMNS = ["file_name", "line_no", "landed_at", "feed", "status", "c0"]


def read_drops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "csv_drops").select(*D.DROP_COLUMNS)


def csv_scan(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return D.parse_feed_lines(read_drops(spark, root), feed)


def csv_scan_cat_train(spark: SparkSession, root: str) -> DataFrame:
    return csv_scan(spark, root, "cat_train")


def csv_scan_cat_score(spark: SparkSession, root: str) -> DataFrame:
    return csv_scan(spark, root, "cat_score")


def csv_scan_num_points(spark: SparkSession, root: str) -> DataFrame:
    return csv_scan(spark, root, "num_points")


def csv_scan_reg_train(spark: SparkSession, root: str) -> DataFrame:
    return csv_scan(spark, root, "reg_train")


def csv_scan_reg_score(spark: SparkSession, root: str) -> DataFrame:
    return csv_scan(spark, root, "reg_score")


def latest_delivery_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per file line, from the file's latest delivery."""
    return D.latest_delivery(read_drops(spark, root))


def latest_typed_lines(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """The valid lines of one feed from each file's latest delivery, typed."""
    lines = read_drops(spark, root).filter(D.feed_of() == feed)
    return D.typed_ok_lines(D.ledger(lines), feed)


def write_ingest(ledger: DataFrame, out_dir: str) -> None:
    """Write the ledger, one typed table per feed (ok lines) and the quarantine
    (bad lines with their reason) under ``out_dir``, a folder that must not exist.

    The ledger is written first and the other tables are derived from the written
    copy, so the latest-delivery aggregation runs once.
    """
    spark = ledger.sparkSession
    ledger.write.mode("errorifexists").parquet(f"{out_dir}/ledger")
    write_feed_tables(spark.read.parquet(f"{out_dir}/ledger"), out_dir)


def write_feed_tables(written: DataFrame, out_dir: str) -> None:
    """Write the typed ok lines of each feed, and then the quarantine, of a ledger that is already written."""
    for feed in FEEDS:
        D.typed_ok_lines(written, feed).write.mode("errorifexists").parquet(f"{out_dir}/feeds/{feed}")
    (written.filter(F.col("status") == "bad")
     .select("file_name", "line_no", "landed_at", "feed", "reason", "line")
     .write.mode("errorifexists").parquet(f"{out_dir}/quarantine"))


def ingest_csv_drops(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate every delivered line and keep one ledger row per file line.

    Writes the ledger, the typed ok lines of each feed and the quarantine into a
    new folder, and returns ``file_name, line_no, landed_at, feed, status, c0``.
    """
    target = out_dir or new_run_folder(spark, "ingest")
    write_ingest(D.ledger(read_drops(spark, root)), target)
    return spark.read.parquet(f"{target}/ledger").select(*LEDGER_COLUMNS)


def ingest_feed_tables(spark: SparkSession, root: str) -> DataFrame:
    """The typed tables that the ingest writes, one row per line and declared column."""
    folder, parts = new_run_folder(spark, "ingest"), []
    ingest_csv_drops(spark, root, folder)
    for feed in FEEDS:
        rows, values = spark.read.parquet(f"{folder}/feeds/{feed}"), []
        for field in FEED_SCHEMAS[feed].fields:
            kind = field.dataType.simpleString()
            values.append(F.struct(F.lit(field.name).alias("column_name"), *[
                (F.col(field.name) if kind == t else F.lit(None).cast(t)).alias(name)
                for name, t in (("text_value", "string"), ("int_value", "int"), ("double_value", "double"))]))
        parts.append(rows.select(F.lit(feed).alias("feed"), "file_name", "line_no", F.inline(F.array(*values))))
    return reduce(DataFrame.unionByName, parts)


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Latest-delivery lines that fail validation, with the first reason found."""
    ledger = D.ledger(read_drops(spark, root))
    return ledger.filter(F.col("status") == "bad").select("file_name", "line_no", "feed", "reason", "line")


def drop_delivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery (file_name, landed_at): lines by validation status, and whether
    it is a redelivery.  A line logged twice counts once."""
    rows = read_drops(spark, root).distinct()
    checked = D.with_validation(rows)
    per = checked.groupBy("file_name", "landed_at").agg(
        F.first("feed").alias("feed"),
        F.count_distinct("line_no").alias("lines"),
        *[F.count_if(F.col("status") == s).alias(f"{s}_lines") for s in ("ok", "bad", "header", "blank")])
    first = F.min("landed_at").over(Window.partitionBy("file_name"))
    return per.select("file_name", "landed_at", "feed", "lines", "ok_lines", "bad_lines", "header_lines",
                      "blank_lines", (F.col("landed_at") > first).alias("redelivery"))


def late_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose first delivery landed after their business day."""
    files = read_drops(spark, root).groupBy("file_name").agg(F.min("landed_at").alias("first_landed"))
    files = files.withColumn("business_day", D.business_day())
    days = F.datediff(F.to_date("first_landed"), F.col("business_day")).cast("int")
    return (files.filter(F.col("business_day").isNotNull())
            .select("file_name", "business_day", "first_landed", days.alias("days_late"))
            .filter(F.col("days_late") > 0))
