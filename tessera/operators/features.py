"""Feature preparation: vocabularies, indicator positions, scaling statistics.

Learned state is model-sized (vocabularies, means, deviations) and is the only
thing that reaches the driver; every per-row step stays a map-only projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows, text_ranges

# The most frequent values of a column, which go to every task when rows are encoded.
FREQUENT_VALUES = 1_000


def fit_vocabulary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Vocabulary of every column in ``cols`` in one scan.

    Returns ``(column_name, value, idx, count)``: idx numbers a column's values
    0, 1, ... by count descending, ties by value in code-point order.  Nulls are
    not values.  The rows are unpivoted and counted with map-side combine, so the
    shuffle carries at most one row per distinct (column, value) per task.
    """
    long = df.select(*cols).unpivot([], list(cols), "column_name", "value")
    counts = (long.filter(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))
    # Rare values are many and may all begin alike: they are numbered range by range.
    counts = number_rows(counts, ["column_name"], F.struct(-F.col("count"), text_ranges(counts, "value")),
                         [F.desc("count"), F.asc("value")], "idx")
    return counts.select("column_name", "value", F.col("idx").cast("int"), F.col("count").cast("long"))


def collect_labels(vocab: DataFrame, cols: Sequence[str]) -> list[list[str]]:
    """Labels of each column in index order, for building an indexer model.

    The vocabulary is part of the fitted model, so it has to fit into the driver.
    """
    found = vocab.select("column_name", "value", "idx").toArrow().sort_by("idx")
    labels: dict[str, list[str]] = {c: [] for c in cols}
    for name, value in zip(found.column("column_name").to_pylist(), found.column("value").to_pylist()):
        labels[name].append(value)
    return [labels[c] for c in cols]


def indexers_from_labels(labels: Sequence[Sequence[str]], cols: Sequence[str], out_cols: Sequence[str],
                         unseen: str = "error") -> list[StringIndexerModel]:
    """Fitted indexers, one per column, that use exactly the given vocabularies.

    ``unseen``: ``error`` fails on a value outside the vocabulary, ``keep`` maps it
    to index ``len(vocabulary)`` (the spare slot), ``skip`` drops the row.  One
    model per column, because a multi-column model built from Python pads shorter
    vocabularies with nulls.
    """
    for c, lab in zip(cols, labels):
        if not lab:
            raise ValueError(f"column {c} has no values to learn a vocabulary from")
    return [StringIndexerModel.from_labels(list(lab), inputCol=c, outputCol=o, handleInvalid=unseen)
            for c, o, lab in zip(cols, out_cols, labels)]


def indexers_from_vocabulary(vocab: DataFrame, cols: Sequence[str], out_cols: Sequence[str],
                             unseen: str = "error") -> list[StringIndexerModel]:
    return indexers_from_labels(collect_labels(vocab, cols), cols, out_cols, unseen)


def encoded_values(df: DataFrame, id_col: str, cols: Sequence[str], vocab: DataFrame, *, spare_slot: bool) -> DataFrame:
    """One row per input row and column: where its value is set in one-hot blocks laid side by side.

    Returns ``(id, column_name, slot, position, unseen, block_width, width)``: the slot
    in the column's own block, and the position among all blocks, ``width`` wide in
    all.  With ``spare_slot`` each block has one more slot, at its end, for values
    outside the vocabulary and nulls; without, such a value is an error.

    Rows are joined with the vocabulary, which may be of any size.  Its frequent
    values, a bounded number a column, are broadcast, so only rows with rare values
    are shuffled and no key among them is hot.  ``vocab`` is read several times and
    should be saved.
    """
    # One row a column.
    sizes = {r["column_name"]: r["count"] for r in vocab.groupBy("column_name").count().collect()}
    widths = [sizes.get(c, 0) + int(spare_slot) for c in cols]
    blocks = F.create_map(*[x for i, c in enumerate(cols) for x in (
        F.lit(c), F.struct(F.lit(widths[i]).alias("width"), F.lit(sum(widths[:i])).alias("offset")))])
    long = df.select(F.col(id_col).alias("_id"), *cols).unpivot(["_id"], list(cols), "column_name", "value")
    keys, known = ["column_name", "value"], vocab.select("column_name", "value", "idx")
    tried = long.join(F.broadcast(known.filter(F.col("idx") < FREQUENT_VALUES)), keys, "left")
    rare = tried.filter("idx is null").drop("idx").join(known.filter(F.col("idx") >= FREQUENT_VALUES), keys, "left")
    rows = tried.filter("idx is not null").unionByName(rare).withColumn("_block", blocks[F.col("column_name")])
    spare = F.col("_block.width") - 1 if spare_slot else F.raise_error(
        F.concat(F.lit("a value outside the vocabulary of "), "column_name")).cast("int")
    slot = F.coalesce("idx", spare).cast("int")
    return rows.select(F.col("_id").alias(id_col), "column_name", slot.alias("slot"),
                       (F.col("_block.offset") + slot).cast("int").alias("position"), F.col("idx").isNull().alias("unseen"),
                       F.col("_block.width").cast("int").alias("block_width"), F.lit(sum(widths)).cast("int").alias("width"))


def scaler_stats(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Mean and sample standard deviation (divisor n - 1) of each column, one scan.

    Integer columns are averaged as doubles, so sums cannot overflow.
    Returns ``(feature, mean, std)``.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"mean__{c}"), F.stddev_samp(x).alias(f"std__{c}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"mean__{c}").alias("mean"),
                        F.col(f"std__{c}").alias("std")) for c in cols]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def collect_stats(stats: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["feature"]: (r["mean"], r["std"]) for r in stats.collect()}


def scaled_column(c: str, mean: float, std: float | None) -> F.Column:
    """``(x - mean) / std``, and 0.0 when the deviation is zero or undefined."""
    if std is None or std == 0.0 or std != std:
        return F.lit(0.0)
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(std)


def scale_columns(df: DataFrame, stats: dict[str, tuple[float, float]], cols: Sequence[str],
                  suffix: str = "") -> DataFrame:
    """Replace (or, with a suffix, add) standardized versions of ``cols``."""
    return df.withColumns({f"{c}{suffix}": scaled_column(c, *stats[c]) for c in cols})


def scaled_long(df: DataFrame, id_col: str, stats: dict[str, tuple[float, float]],
                cols: Sequence[str]) -> DataFrame:
    """``(id, feature, scaled)``, one row per input row and feature."""
    entries = [F.struct(F.lit(c).alias("feature"), scaled_column(c, *stats[c]).alias("scaled"))
               for c in cols]
    return df.select(F.col(id_col), F.explode(F.array(*entries)).alias("e")).select(id_col, "e.*")


def assemble(df: DataFrame, cols: Sequence[str], out_col: str = "features") -> DataFrame:
    """Append the columns, in order, as one vector of doubles."""
    return VectorAssembler(inputCols=list(cols), outputCol=out_col, handleInvalid="error").transform(df)


def feature_array(cols: Sequence[str]) -> F.Column:
    """The columns, in order, as ``ARRAY<DOUBLE>``."""
    return F.array(*[F.col(c).cast("double") for c in cols])
