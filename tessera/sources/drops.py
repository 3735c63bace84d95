"""Delivered CSV lines: parsing under a feed's schema, validation, and the
latest-delivery ledger.

A drop row is ``(file_name, line_no, landed_at, line)``; ``file_name`` is
``FEED/YYYY-MM-DD/NAME.csv`` and the feed names the declared schema.  A file may
be delivered again (same lines, later ``landed_at``) and a line may be logged
twice.  The ledger keeps, for each (file_name, line_no), the row of the latest
delivery (ties: the greatest line text).  That choice is an aggregation
(``max`` of a struct), so it combines map-side and is safe under a hot file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tessera.functions import csv_text as T
from tessera.sources.tables import FEED_SCHEMAS

DROP_COLUMNS = ["file_name", "line_no", "landed_at", "line"]


def feed_of(file_name: Column | str = "file_name") -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.substring_index(c, "/", 1)


def business_day(file_name: Column | str = "file_name") -> Column:
    """The ``YYYY-MM-DD`` between the first and second slash, as a DATE (null if invalid)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.get(F.split(c, "/", -1), 1)
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def header_text(feed: str) -> str:
    return ",".join(f.name for f in FEED_SCHEMAS[feed].fields)


def parse_feed_lines(drops: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed parsed under its declared schema.

    Every delivery and repeat is kept; a blank line gives no row; a missing field
    is null and extra fields are ignored; a header line is parsed like any other.
    Returns ``file_name, line_no, landed_at`` and the declared columns.
    """
    schema = FEED_SCHEMAS[feed]
    rows = drops.filter(F.col("file_name").startswith(f"{feed}/"))
    cleaned = T.clean_line(F.col("line"))
    rows = rows.select("file_name", "line_no", "landed_at", cleaned.alias("__line"))
    rows = rows.filter(~T.is_blank(F.col("__line")))
    rows = rows.select("file_name", "line_no", "landed_at", T.split_fields(F.col("__line")).alias("__f"))
    return rows.select("file_name", "line_no", "landed_at", *typed_fields(F.col("__f"), schema))


def typed_fields(fields: Column, schema: StructType) -> list[Column]:
    return [T.parse_field(F.get(fields, i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]


def _feed_reason(feed: str, fields: Column) -> Column:
    """Why a non-blank line of a known feed is bad, or null when it is valid."""
    schema = FEED_SCHEMAS[feed]
    parses = F.lit(True)
    for i, f in enumerate(schema.fields):
        if not isinstance(f.dataType, StringType):
            parses = parses & T.field_parses(F.get(fields, i), f.dataType)
    return (F.when(F.size(fields) != len(schema.fields), F.lit("field_count"))
            .when(F.get(fields, 0) == F.lit(""), F.lit("empty_id"))
            .when(~parses, F.lit("unparsable")))


def with_validation(drops: DataFrame) -> DataFrame:
    """Append ``feed``, ``status`` (blank/header/ok/bad), ``reason`` (bad lines
    only), the split ``fields`` and ``c0`` (first field of an ok line).

    The finished row passes through a generator, so that a filter on it is not
    pushed below and every line is parsed once whatever the caller filters on.
    """
    cleaned = T.clean_line(F.col("line"))
    out = drops.withColumns({"feed": feed_of(), "__line": cleaned})
    out = out.withColumn("fields", T.split_fields(F.col("__line")))
    reason: Column | None = None
    header: Column | None = None
    for feed in FEED_SCHEMAS:
        is_feed = F.col("feed") == F.lit(feed)
        rs = _feed_reason(feed, F.col("fields"))
        reason = F.when(is_feed, rs) if reason is None else reason.when(is_feed, rs)
        hd = F.lit(header_text(feed))
        header = F.when(is_feed, hd) if header is None else header.when(is_feed, hd)
    out = out.withColumn("__reason", reason.otherwise(F.lit("unknown_feed")))
    status = (F.when(T.is_blank(F.col("__line")), F.lit("blank"))
              .when(F.col("__line") == header, F.lit("header"))
              .when(F.col("__reason").isNull(), F.lit("ok"))
              .otherwise(F.lit("bad")))
    out = out.withColumn("status", status)
    out = out.withColumns({
        "reason": F.when(F.col("status") == F.lit("bad"), F.col("__reason")),
        "c0": F.when(F.col("status") == F.lit("ok"), F.get(F.col("fields"), 0)),
    })
    out = out.drop("__line", "__reason")
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def latest_delivery(drops: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the greatest ``landed_at``, then the greatest line.

    A repeated logging of the same row collapses too.  Implemented as an
    aggregate of a struct maximum: partial aggregation on every task, so a file
    delivered many times never sends all its copies to one reducer as raw rows.
    """
    best = (drops.groupBy("file_name", "line_no")
            .agg(F.max(F.struct("landed_at", "line")).alias("__m")))
    return best.select("file_name", "line_no", "__m.landed_at", "__m.line")


def ledger(drops: DataFrame) -> DataFrame:
    """Latest-delivery rows with validation: ``file_name, line_no, landed_at, line,
    feed, status, reason, fields, c0``."""
    return with_validation(latest_delivery(drops.select(*DROP_COLUMNS)))


def typed_ok_lines(ledger_df: DataFrame, feed: str) -> DataFrame:
    """The ok lines of one feed, typed: ``file_name, line_no, landed_at`` and the
    declared columns."""
    schema = FEED_SCHEMAS[feed]
    rows = ledger_df.filter((F.col("feed") == feed) & (F.col("status") == "ok"))
    return rows.select("file_name", "line_no", "landed_at", *typed_fields(F.col("fields"), schema))
