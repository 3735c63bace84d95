"""Exact duplicates found by comparing recipes of content-defined chunks.

Every text is cut where its content says so.  Distinct chunks are gathered once
and checked: a chunk's 64-bit hash serves as its identifier only after no two
different chunks share it.  Documents are then equal when their ordered lists of
identifiers are equal, so long texts never move again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A chunk ends at the first of these marks after its least length, or at its most.
LEAST_CHUNK, MOST_CHUNK = 512, 8192
CUT_MARKS = r"[.,;:!?|]"
CHUNKS = rf"(?s).{{{LEAST_CHUNK},{MOST_CHUNK}}}?(?<={CUT_MARKS})|.{{1,{MOST_CHUNK}}}"
BLANKS = r"[\x20\x09-\x0D]+"


def without_blanks(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def chunks_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNKS), F.lit(0))


def clashing_chunks(texts: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Distinct chunks that share their hash with another chunk: ``hash``, ``chunk``, ``variant`` (0, 1, ...)."""
    distinct = (texts.select(F.explode(chunks_of(F.col("_text"))).alias("chunk"))
                .select(chunk_hash(F.col("chunk")).alias("hash"), "chunk").distinct())
    shared = distinct.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    return (distinct.join(shared, "hash").groupBy("hash").agg(F.sort_array(F.collect_list("chunk")).alias("chunks"))
            .select("hash", F.posexplode("chunks").alias("variant", "chunk")))


def duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                     chunk_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they agree without ASCII white space; a null text is
    empty.  Of equal texts the one with the most code points stays, then the
    smallest id (a null id counts as smallest).  Of wholly repeated rows one stays.
    Other columns are not read.
    """
    texts = docs.select(F.col(doc_id).alias("_id"), F.length(F.coalesce(F.col(text), F.lit(""))).alias("_chars"),
                        without_blanks(F.col(text)).alias("_text"))
    clashes = clashing_chunks(texts, chunk_hash)
    sha = F.sha2(F.col("_text").cast("binary"), 256).alias("text_sha256")
    if clashes.isEmpty():
        recipes = texts.select("_id", "_chars", sha,
                               F.transform(chunks_of(F.col("_text")), lambda c: chunk_hash(c)).alias("_recipe"))
    else:
        recipes = _recipes_with_variants(texts.select("*", sha), clashes, chunk_hash)
    best = F.min(F.struct((-F.col("_chars")).alias("less"), F.col("_id").alias("id")))
    groups = (recipes.groupBy("_recipe").agg(best.alias("_best"), F.count(F.lit(1)).alias("group_size"))
              .withColumnRenamed("_recipe", "_same"))
    # A repeated row has the id of the row that stays; one of them is enough.
    again = Window.partitionBy("_id", "text_sha256").orderBy(F.desc("_chars"))
    return (recipes.join(groups, F.col("_recipe") == F.col("_same"))
            .withColumn("_turn", F.row_number().over(again))
            .select(F.col("_id").alias(doc_id), F.col("_best.id").alias("keep_id"), "group_size",
                    (F.col("_id").eqNullSafe(F.col("_best.id")) & (F.col("_turn") == 1)).alias("kept"),
                    "text_sha256"))


def _recipes_with_variants(texts: DataFrame, clashes: DataFrame, chunk_hash: Callable[[Column], Column]) -> DataFrame:
    """Recipes whose identifiers also tell apart chunks with equal hashes.  Moves every chunk, so it is
    planned only when the check found such chunks."""
    rows = texts.withColumn("_row", F.monotonically_increasing_id())
    parts = (rows.select("_row", "_id", "_chars", "text_sha256",
                         F.posexplode_outer(chunks_of(F.col("_text"))).alias("_at", "chunk"))
             .withColumn("hash", chunk_hash(F.col("chunk"))))
    return (parts.join(clashes, ["hash", "chunk"], "left")
            .groupBy("_row", "_id", "_chars", "text_sha256")
            .agg(F.sort_array(F.collect_list(F.when(F.col("_at").isNotNull(), F.struct(
                "_at", "hash", F.coalesce("variant", F.lit(0)).alias("variant"))))).alias("_recipe"))
            .drop("_row"))
