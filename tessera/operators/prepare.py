"""Cleaning, splitting and fold assignment.

All of these are narrow (map-only) transformations except ``preview``, which is a
top-k that Spark runs as a per-partition take-ordered plus one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.checks import complete
from tessera.functions.keys import fold_of, is_train


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None, *, finite: bool = False) -> DataFrame:
    """Rows with a value in every column of ``cols`` (all columns by default).

    Null is missing everywhere; NaN is missing in floating columns; with
    ``finite`` an infinity is missing too.  The filter is pushed into the scan
    where the source supports it; repeated rows are kept as often as they occur.
    """
    return df.filter(complete(df, cols, finite=finite))


def with_split(df: DataFrame, id_col: str = "c0", train_percent: int = 80,
               out_col: str = "is_train") -> DataFrame:
    """Append ``is_train`` from the id hash: repeatable, partition independent."""
    return df.withColumn(out_col, is_train(id_col, train_percent))


def train_test(df: DataFrame, id_col: str = "c0", train_percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test sides of a repeatable split keyed on the id."""
    flag = is_train(id_col, train_percent)
    return df.filter(flag), df.filter(~flag)


def with_folds(df: DataFrame, id_col: str = "c0", k: int = 5, out_col: str = "fold") -> DataFrame:
    """Append a cross-validation fold 0..k-1; rows sharing an id share a fold."""
    return df.withColumn(out_col, fold_of(id_col, k))


def preview(df: DataFrame, order_by: Sequence[str], n: int = 2) -> DataFrame:
    """First ``n`` rows in a total order of ``order_by`` (a top-k, never a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)


def answers(df: DataFrame, id_col: str, value_col: str, out_id: str = "c0", out_value: str | None = None) -> DataFrame:
    """The answer table: the id and one value per row, nothing else."""
    return df.select(F.col(id_col).alias(out_id), F.col(value_col).alias(out_value or value_col))


def spread(rows: DataFrame, most: int = 200_000) -> DataFrame:
    """The same rows in partitions of at most about ``most``, for learners that keep wide vectors of every row.

    A column of categories compresses so well that one file split can hold millions
    of rows.  Up to ``most`` rows in all stay where they are.
    """
    n = rows.count()
    return rows if n <= most else rows.repartition(max(-(-n // most), rows.sparkSession.sparkContext.defaultParallelism))
