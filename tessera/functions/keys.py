"""Repeatable, partition-independent row assignment keyed on an id.

``randomSplit`` and per-partition samplers give different rows when the input is
partitioned differently.  Keying the split and the folds on a hash of the id makes
the assignment a pure function of the id, so it is the same on any cluster size,
on any reread of the input, and in any other engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Salt texts prepended to the id before hashing: one for the train/test split,
# another for the cross-validation folds, so the two assignments are independent.
SPLIT_SALT = "12345:"
FOLD_SALT = "fold:12345:"


def id_hash(id_col: Column | str, salt: str = SPLIT_SALT) -> Column:
    """Integer value (0 .. 2^32-1) of the first 8 hex digits of MD5(salt || id)."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(salt), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_train(id_col: Column | str, train_percent: int = 80, salt: str = SPLIT_SALT) -> Column:
    """True when the id falls on the training side of a ``train_percent`` split."""
    return F.pmod(id_hash(id_col, salt), F.lit(100)) < F.lit(train_percent)


def fold_of(id_col: Column | str, k: int = 5, salt: str = FOLD_SALT) -> Column:
    """Cross-validation fold 0..k-1; rows sharing an id share a fold."""
    return F.pmod(id_hash(id_col, salt), F.lit(k)).cast("int")
