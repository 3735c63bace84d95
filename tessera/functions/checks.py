"""Row predicates used by cleaning and validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (DoubleType, FloatType))


def complete(df: DataFrame, cols: Iterable[str] | None = None, *, nan_is_missing: bool = True,
             finite: bool = False) -> Column:
    """True when every column in ``cols`` holds a value.

    A NaN in a floating column counts as missing unless ``nan_is_missing`` is off;
    with ``finite`` an infinity counts as missing too.
    """
    names = list(cols) if cols is not None else list(df.columns)
    cond = F.lit(True)
    for name in names:
        c = F.col(name)
        cond = cond & c.isNotNull()
        if _is_floating(df, name):
            if nan_is_missing or finite:
                cond = cond & ~F.isnan(c)
            if finite:
                cond = cond & (F.abs(c) != F.lit(float("inf")))
    return cond


def is_infinite(c: Column) -> Column:
    return c.isNotNull() & (F.abs(c) == F.lit(float("inf")))
