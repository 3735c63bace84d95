"""SimHash fingerprints of documents, and the search for close ones.

Every word votes, with its length as weight, on the bits of its hashes; the
majority decides each bit.  Votes are counted two bits to a number, so one pass of
ordinary sums serves all 128 bits.

The search keeps several tables of the same fingerprints.  Each table puts other
blocks of bits in front; two fingerprints within the radius agree on the leading
blocks of at least one table.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HALF = 64  # a fingerprint is two 64-bit numbers, ``high`` and ``low``
BLANKS = r"[\x20\x09-\x0D]+"
PAIR = (1 << 32) | 1  # one bit in each half of a number


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` with ``high`` and ``low``, the fingerprint of each row's whole text.

    Rows with equal keys count as one text.  Letters compare without case.  A null
    text is empty; a text without words has fingerprint zero.
    """
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BLANKS)
    votes = texts.select(*keys, F.explode(words).alias("_word")).select(
        *keys, F.length("_word").cast("long").alias("_weight"),
        F.xxhash64("_word").alias("_h0"), F.xxhash64("_word", F.lit(1)).alias("_h1"))
    sums = [F.sum(F.shiftright(h, bit).bitwiseAND(F.lit(PAIR)) * F.col("_weight")).alias(f"{h}_{bit}")
            for h in ("_h0", "_h1") for bit in range(HALF // 2)]
    counted = votes.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *sums)
    return counted.select(*keys, _majority("_h0").alias("high"), _majority("_h1").alias("low"))


def _majority(votes: str) -> Column:
    """The bits that more than half of all weight voted for."""
    bits = F.lit(0).cast("long")
    for bit in range(HALF // 2):
        both = F.col(f"{votes}_{bit}")
        for at, count in ((bit, both.bitwiseAND(F.lit((1 << 32) - 1))), (bit + 32, F.shiftrightunsigned(both, 32))):
            one = (1 << at) - (1 << HALF if at == HALF - 1 else 0)
            bits = bits.bitwiseOR(F.when(count * 2 > F.col("_all"), F.lit(one)).otherwise(F.lit(0)).cast("long"))
    return bits


def distance(a: str, b: str) -> Column:
    """Differing bits of the fingerprints in the struct columns ``a`` and ``b``."""
    return sum((F.bit_count(F.col(f"{a}.{h}").bitwiseXOR(F.col(f"{b}.{h}"))) for h in ("high", "low")), F.lit(0))


def as_text(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def find_close(prints: DataFrame, queries: DataFrame, radius: int, blocks: int | None = None) -> DataFrame:
    """All distinct fingerprints within ``radius`` bits of each distinct query fingerprint.

    Returns ``query`` and ``match`` (structs of high and low) and ``bits``, the
    distance.  The fingerprint is cut into ``blocks`` blocks (default: radius + 2);
    there is one table for every choice of blocks - radius of them, with those
    blocks as its leading key.  Equal fingerprints are searched once.
    """
    blocks = blocks or radius + 2
    cuts = [2 * HALF * k // blocks for k in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        bits = sum(1 << b for k in chosen for b in range(cuts[k], cuts[k + 1]))
        masks.append((bits >> HALF, bits & ((1 << HALF) - 1)))
    signed = [[m - (1 << HALF) if m >> (HALF - 1) else m for m in pair] for pair in masks]
    tables = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.lit(h).cast("long").alias("h"),
                                          F.lit(l).cast("long").alias("l")) for i, (h, l) in enumerate(signed)]))

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.select("high", "low").distinct().select(F.struct("high", "low").alias(name), tables.alias("t"))
        return rows.select(name, F.col("t.table").alias("table"),
                           F.col(f"{name}.high").bitwiseAND(F.col("t.h")).alias("lead_high"),
                           F.col(f"{name}.low").bitwiseAND(F.col("t.l")).alias("lead_low"))

    pairs = keyed(queries, "query").join(keyed(prints, "match"), ["table", "lead_high", "lead_low"])
    return (pairs.withColumn("bits", distance("query", "match")).filter(F.col("bits") <= radius)
            .select("query", "match", "bits").distinct())


def with_next(docs: DataFrame, doc_id: str, text: str, range_rows: int = 2_000, most_ranges: int = 2_000) -> DataFrame:
    """``row``, ``id`` and ``text``, and those of the next row in descending order of ids, named ``next_*``.

    ``row`` numbers the rows in that order, with gaps.  Null ids come last, rows with
    equal ids are ordered by a hash of their text, and the last row is followed by the
    first.  Rows are cut at quantiles of the ids into at most ``most_ranges`` ranges of about
    equal size that are ordered side by side; only the edges of ranges are handed over.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key = F.coalesce("id", F.lit(-(1 << 63)))
    n = rows.count()
    ranges = min(most_ranges, n // range_rows + 1)
    cuts = (rows.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges)], 10 * ranges)).first()[0] or []
            if ranges > 1 else [])
    cuts = F.lit(np.array(cuts, np.int64))
    # An id that fills several ranges is spread over them by the hash.
    share = F.shiftrightunsigned("hash", 33) / F.lit(float(1 << 31))
    same = F.size(F.filter(cuts, lambda cut: cut == F.col("key")))
    rows = rows.withColumn("key", key).withColumn("hash", F.xxhash64("text")).withColumn(
        "range", (F.size(F.filter(cuts, lambda cut: cut > F.col("key"))) + F.floor(share * (same + 1))).cast("long"))
    within = Window.partitionBy("range").orderBy(F.desc("key"), share, "text")
    inside = rows.select("range", "id", "text", F.row_number().over(within).alias("place"),
                         F.lead(F.struct("id", "text")).over(within).alias("next"))
    row = lambda of, place: F.shiftleft(of, 32) + place
    # The last row of a range is followed by the first row of the next range that has any.
    firsts = inside.filter("place = 1").select(F.col("range").alias("of"), F.struct("range", "id", "text").alias("first"))
    around = Window.orderBy("of")  # at most ``most_ranges`` rows
    follow = firsts.select("of", F.coalesce(F.lead("first").over(around), F.first("first").over(around)).alias("first"))
    last = F.col("next").isNull()
    following = lambda c: F.when(last, F.col(f"first.{c}")).otherwise(F.col(f"next.{c}")).alias(f"next_{c}")
    return (inside.join(follow, F.col("range") == F.col("of"))
            .select(row("range", F.col("place")).alias("row"), "id", "text",
                    F.when(last, row("first.range", F.lit(1))).otherwise(row("range", F.col("place") + 1)).alias("next_row"),
                    following("id"), following("text")))
