"""Gapless row numbers within groups, without sending a group to one task.

A window over a whole group would put a source holding a third of all rows into
one task.  Here rows are numbered inside small ordered buckets, and every bucket
starts where the buckets before it end.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Ranges of texts to number separately; each costs a comparison in one expression.
RANGES = 256


def text_ranges(rows: DataFrame, text: str, ranges: int = RANGES) -> Column:
    """The number of the range that holds ``text``, such that ranges hold similar numbers of distinct rows.

    The cuts between ranges are the texts with the smallest hashes, a sample that
    rereading the rows does not change.  Long common beginnings do no harm.
    """
    sample = rows.filter(F.col(text).isNotNull()).orderBy(F.xxhash64(text), text).limit(ranges - 1).select(text)
    cuts = sorted({r[0] for r in sample.collect()})

    def search(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(F.col(text) < cuts[middle], search(first, middle)).otherwise(search(middle + 1, last))

    return search(0, len(cuts))


def number_rows(rows: DataFrame, groups: list[str], bucket: Column, order: list[Column], name: str) -> DataFrame:
    """``rows`` with ``name``: 0, 1, 2, ... within each group, ordered by bucket and then by ``order``.

    ``bucket`` must not decrease along ``order``.  A null group value is a group
    of its own.  Rows alike in ``order`` may take each other's number.
    """
    rows = rows.withColumn("_bucket", bucket)
    counts = rows.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*[F.col(g).alias(f"_{g}") for g in groups], F.col("_bucket").alias("_of"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups],
                  F.col("_bucket") == F.col("_of"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    return (rows.join(starts, same)
            .withColumn(name, F.col("_start") + F.row_number().over(within) - 1)
            .drop("_bucket", "_of", "_start", *[f"_{g}" for g in groups]))
