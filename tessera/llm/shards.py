"""Shards that all hold the corpus's mixture of sources.

Proportional stratified interleaving: the rows of each source are shuffled by a
seeded hash and ranked; a row's rank divided by the size of its source is its
place in the interleaved order.  Cutting that order into equal runs gives every
shard the same share of every source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows

# Buckets per ordering: 2 ** BUCKET_BITS.  More buckets mean smaller sorts.
BUCKET_BITS = 10


def interleaved_shards(rows: DataFrame, n_shards: int, source: str = "source", seed: int = 42,
                       key: Column | None = None) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by at most one row.  ``key`` decides the shuffled order
    (default: all columns); rows with equal keys may swap places.  Rows without a
    source form a source of their own.  Rows' own columns named ``shard`` or
    ``slot`` are replaced.  An empty table stays empty.
    """
    keep = [c for c in rows.columns if c not in ("shard", "slot")]
    key = F.struct(*[F.col(c) for c in keep]) if key is None else key
    work = rows.select(F.struct(*[F.col(c) for c in keep]).alias("_row"), F.col(source).alias("_source"),
                       F.xxhash64(F.lit(seed), key).alias("_hash"), key.alias("_key"))
    # The leading bits of a signed hash grow with the hash.
    work = number_rows(work, ["_source"], F.shiftright("_hash", 64 - BUCKET_BITS),
                       [F.col("_hash"), F.col("_key")], "_rank")
    sizes = work.groupBy("_source").agg(F.count(F.lit(1)).alias("_size")).withColumnRenamed("_source", "_name")
    work = (work.join(sizes, F.col("_source").eqNullSafe(F.col("_name")))
            .withColumn("_place", (F.col("_rank") + F.lit(0.5)) / F.col("_size"))
            .withColumn("_all", F.lit(0)))
    work = number_rows(work, ["_all"], F.floor(F.col("_place") * (1 << BUCKET_BITS)),
                       [F.col("_place"), F.col("_hash"), F.col("_key")], "_position")
    total = rows.count()
    shard = F.expr(f"_position * {n_shards} div {max(1, total)}L")
    first = F.expr(f"(shard * {total}L + {n_shards - 1}) div {n_shards}")  # first position of the shard
    return (work.withColumn("shard", shard)
            .select("_row.*", F.col("shard").cast("int").alias("shard"),
                    (F.col("_position") - first).alias("slot")))
