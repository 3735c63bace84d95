"""Corpus-preparation jobs over the tables of one folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    byte_pairs, centroids, exact_dedup, fingerprints, lattice, near_dedup, nearest, packing, quality, repeats, shards, spellings,
)

N_SHARDS = 16


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def corpus_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put every document into one of 16 shards that all have the corpus's mixture of sources."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_documents(spark, root).select(
        "doc_id", "source", (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shards.interleaved_shards(rows, N_SHARDS, key=F.col("doc_id"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that are equal but for white space and mark the one of each group that stays."""
    return exact_dedup.duplicate_groups(read_documents(spark, root))


def byte_pair_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the byte-level vocabulary and decode it again; digests of both."""
    ranks = byte_pairs.read_ranks(tokenizer_file(tokenizers, "byte_bpe_50k.tiktoken"))
    tokens = byte_pairs.decode(byte_pairs.encode(read_documents(spark, root), ranks), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens; one row per piece of a document."""
    pieces = packing.cut_documents(read_documents(spark, root), tokenizer_file(tokenizers, "word_bpe_49k.json"), end_id=1)
    return packing.pack(pieces)


def tokenizer_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most three bits."""
    found = near_dedup.near_duplicates(read_documents(spark, root), words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs again anywhere in the corpus."""
    cut = repeats.remove_repeats(read_documents(spark, root).select("doc_id", "text"), least=400)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Two fingerprints for each document, of its text and (``edited``) of the text that ends like the next document.

    Its position, id, length and the edited text's digest go along as keys of the
    count, so that the texts are put in order only once.
    """
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    facts = ["row", "next_row", "id", "n_chars", "edited_sha256"]
    pairs = fingerprints.with_next(docs, "doc_id", "text").select(
        "row", "next_row", "id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "text",
        edited.alias("edited"))
    versions = pairs.select(*facts, F.explode(F.array(F.struct(F.lit(False).alias("edited"), "text"),
                                                      F.struct(F.lit(True).alias("edited"), F.col("edited").alias("text")))).alias("v"))
    return fingerprints.fingerprints(versions.select(*facts, "v.*"), [*facts, "edited"], "text")


def fingerprint_likeness(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last third comes from the next document.

    ``close_documents`` counts the other documents within three bits, for every
    twentieth id.
    """
    prints = edited_fingerprints(read_documents(spark, root)).checkpoint()
    own, other = prints.filter("not edited"), prints.filter("edited")

    def named(rows: DataFrame, name: str, key: str = "row") -> DataFrame:
        return rows.select(F.col("row").alias(key), F.struct("high", "low").alias(name))

    sizes = own.groupBy(F.struct("high", "low").alias("match")).agg(F.count(F.lit(1)).alias("n"))
    close = (fingerprints.find_close(own, own.filter("id % 20 = 0"), radius=3).join(sizes, "match")
             .groupBy("query").agg((F.sum("n") - 1).alias("n")).withColumnRenamed("query", "own"))
    rows = (own.select("row", "next_row", "id", "n_chars", "edited_sha256", F.struct("high", "low").alias("own"))
            .join(named(other, "edit"), "row").join(named(own, "next", "next_row"), "next_row")
            .join(close, "own", "left"))

    def likeness(a: str, b: str):
        return 1 - fingerprints.distance(a, b) / F.lit(2.0 * fingerprints.HALF)

    return rows.select(F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
                       fingerprints.as_text(F.col("own.high"), F.col("own.low")).alias("fingerprint"),
                       fingerprints.as_text(F.col("edit.high"), F.col("edit.low")).alias("edited_fingerprint"),
                       likeness("own", "edit").alias("near_edited"), likeness("own", "next").alias("near_next"),
                       F.when(F.col("id") % 20 == 0, F.col("n")).alias("close_documents"))


def subword_likelihood(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Score every document by a subword model learned from nine tenths of the documents."""
    docs = read_documents(spark, root).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    pieces = lattice.read_pieces(tokenizer_file(tokenizers, "piece_bpe_32k.model"))
    scored = lattice.score_documents(docs, docs.filter(~held_out), pieces)
    return scored.withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge every document by its perplexity under a model of trusted text."""
    docs, labels = read_documents(spark, root), spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    scored = quality.score_unseen(docs.select("doc_id", "lang", "text"), labels).drop("text").checkpoint()
    return quality.judge(scored, quality.thresholds(scored, labels)).drop("surprise")


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Group rare words with the frequent word one letter away that they probably stand for."""
    return spellings.spelling_groups(spellings.word_counts(read_documents(spark, root)))


def read_vectors(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster all vectors around 16 centroids; the digest of a centroid tells whether two runs agree."""
    found = centroids.cluster_vectors(read_vectors(spark, root), k=16, rounds=3)
    digest = F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Find the 20 nearest of all vectors for every twentieth id."""
    return nearest.nearest_vectors(read_vectors(spark, root), "id % 20 = 0", k=20)
