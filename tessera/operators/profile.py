"""Input profiling: null/NaN/infinity counts, constant columns, repeated ids and
approximate cardinalities.

Each profile reads its table once: all per-column measures are computed in one
aggregate (partial aggregation on every task, one tiny final merge), and the
wide one-row result is turned into one row per column with ``unpivot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tessera.functions.checks import complete


def _floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def _long_form(wide: DataFrame, table_name: str, cols: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Turn ``{measure}__{col}`` columns of a one-row frame into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{m}__{c}").alias(m) for m in measures])
        for c in cols
    ]
    return (wide.select(F.explode(F.array(*structs)).alias("s"))
            .select(F.lit(table_name).alias("table_name"), "s.*"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, NaNs and infinities (the last two only for floating columns)."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in df.columns:
        col = F.col(c)
        aggs.append(F.count_if(col.isNull()).alias(f"nulls__{c}"))
        if _floating(df, c):
            aggs.append(F.count_if(F.isnan(col)).alias(f"nans__{c}"))
            aggs.append(F.count_if(col.isNotNull() & (F.abs(col) == F.lit(float("inf"))))
                        .alias(f"infinities__{c}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nans__{c}"))
            aggs.append(F.lit(0).cast("long").alias(f"infinities__{c}"))
    wide = df.agg(*aggs)
    out = _long_form(wide.withColumns({f"rows__{c}": F.col("rows") for c in df.columns}),
                     table_name, df.columns, ["rows", "nulls", "nans", "infinities"])
    return out.select("table_name", "column_name", *[F.col(m).cast("long").alias(m)
                                                     for m in ["rows", "nulls", "nans", "infinities"]])


def constant_columns(df: DataFrame, table_name: str, cols: Sequence[str]) -> DataFrame:
    """Per column of ``cols``: whether it holds exactly one distinct value over the
    complete rows (no null anywhere, no NaN in a floating column).

    ``min = max`` over non-null values is the same test as one distinct value and
    needs no distinct aggregation, so it stays a single partial/final aggregate.
    """
    rows = df.filter(complete(df))
    aggs = []
    for c in cols:
        aggs.append(F.coalesce(F.min(c) == F.max(c), F.lit(False)).alias(f"is_constant__{c}"))
    wide = rows.agg(*aggs)
    return _long_form(wide, table_name, cols, ["is_constant"])


def approx_distinct(df: DataFrame, table_name: str, cols: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column.

    One pass, one fixed-size sketch per column per task; ``rsd`` is the relative
    standard deviation of the estimate.  Rows are unpivoted and grouped by column
    so each sketch is its own aggregation buffer (one wide buffer holding every
    column's sketch is far slower to update and merge).
    """
    long = df.select(*[F.col(c).cast("string") for c in cols]).unpivot([], list(cols), "column_name", "value")
    return (long.groupBy("column_name")
            .agg(F.approx_count_distinct("value", rsd).alias("approx_distinct"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "approx_distinct"))


def duplicate_ids(df: DataFrame, table_name: str, id_col: str = "c0") -> DataFrame:
    """Ids held by two or more rows, with the number of distinct whole rows among them.

    Two aggregations: whole rows first (map-side combine collapses exact repeats, so
    a hot id made of copies never reaches one reducer as raw rows), then per id.
    Grouping compares nulls equal to nulls and NaN equal to NaN.
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_row.groupBy(id_col).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_id.filter(F.col("rows") >= 2)
            .select(F.lit(table_name).alias("table_name"), F.col(id_col).alias("c0"),
                    F.col("rows").cast("long"), F.col("distinct_rows").cast("long")))
