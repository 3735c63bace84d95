"""Prepare a corpus for training: filter, deduplicate and pack the documents of one folder.

``run(spark, folder)`` applies the stages in order.  Each writes its result to the
shared work folder and the next one reads it from there, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, near_dedup, packing, quality, repeats
from tessera.llm.queries import read_documents, tokenizer_file
from tessera.plans.inputs import new_run_folder

# More languages than this are joined instead of sent to every task.
MOST_LANGUAGES = 10_000


def trusted_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents no more perplexing than trusted documents of their language."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    folder = new_run_folder(spark, "scored")  # scoring costs more than reading the texts again
    quality.score_unseen(docs, labels).write.parquet(folder)
    scored = spark.read.parquet(folder)
    limits = quality.thresholds(scored, labels).checkpoint()
    if limits.count() <= MOST_LANGUAGES:
        limits = F.broadcast(limits)
    return quality.judge(scored, limits).filter("kept").select(docs.columns)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return _keep(docs, exact_dedup.duplicate_groups(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints within three bits."""
    return _keep(docs, near_dedup.near_duplicates(docs, words=3, radius=3))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words they share; those with nothing left go."""
    cut = repeats.remove_repeats(docs, least=repeats.PASSAGE_BYTES, least_words=repeats.PASSAGE_WORDS, whole_characters=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept").cast("string")).otherwise(F.col("text"))
    return (cut.filter("n_removed < n_bytes or n_bytes = 0").withColumn("text", text)
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    return packing.pack(packing.cut_documents(docs, tokenizer_file(None, "word_bpe_49k.json"), end_id=1))


STAGES = [
    ("quality classifier", trusted_quality),
    ("exact dedup", without_exact_copies),
    ("SimHash near-dedup", without_near_copies),
    ("suffix-array dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; the packed pieces."""
    folder, docs = new_run_folder(spark, "corpus"), read_documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs


def _keep(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The documents whose id is kept; a wholly repeated row stays once."""
    kept = verdicts.filter("kept").select(F.col("doc_id").alias("_id")).distinct()
    again = Window.partitionBy("doc_id", F.xxhash64("text")).orderBy(F.lit(0))
    return (docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
            .withColumn("_turn", F.row_number().over(again)).filter("_turn = 1").select(docs.columns))
