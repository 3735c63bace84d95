"""Quality filter: how surprising a text is to a model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over UTF-8 bytes.
Its counts are sharded by n-gram and joined level by level: every n-gram's
probability needs its context's back-off weight and the probability of the n-gram
one byte shorter.  Documents are rejected above a quantile of the perplexity of all
trusted documents of their language.  Text looks plainer to a model that learned from
it, so there are two models, and each scores only documents the other may learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import text_slices

ORDER = 5
# Each model learns from at most this many trusted documents.
TRAINING_DOCUMENTS = 4_000
# Share of trusted documents of a language that the threshold keeps.
KEPT_QUANTILE = 0.999
# A short text's surprise is averaged with this many bytes of its language's usual one.
PRIOR_BYTES = 200
ALPHABET = 256


def _grams(text: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` bytes that end at each position from ``order - 1`` on, as one number."""
    grams = np.zeros(max(0, len(text) - order + 1), np.int64)
    for k in range(order):
        grams = grams << 8 | text[k:k + len(grams)]
    return grams


def count_grams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """``gram`` (its bytes as one number) and ``n`` over texts in column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [np.frombuffer(t, np.uint8) for t in part.column("text").to_pylist() if t]
                grams, n = np.unique(np.concatenate([_grams(t, order) for t in texts] or [np.zeros(0, np.int64)]),
                                     return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return (texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def kneser_ney(counts: DataFrame, order: int = ORDER) -> DataFrame:
    """``level``, ``gram``, its log probability ``p`` and, as a context, its log back-off weight ``backoff``.

    The highest level uses counts, lower ones the number of different bytes seen
    before an n-gram.  Discounts for one, two and more occurrences come from each
    level's counts of counts.
    """
    levels = {order: counts}
    for level in range(order - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * level) - 1))
        levels[level] = levels[level + 1].groupBy(suffix.alias("gram")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    shorter, tables = None, []
    for level in range(1, order + 1):
        rows = levels[level]
        seen = {r.n: r.times for r in rows.filter("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("times")).collect()}
        n1, n2, n3, n4 = (seen.get(k, 0) or 1 for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = [min(max(d, 0.1), k) for k, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        discount = F.when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        rows = rows.select("gram", "n", F.shiftright("gram", 8).alias("context"), discount.alias("less"))
        contexts = rows.groupBy("context").agg(F.sum("n").alias("total"), (F.sum("less") / F.sum("n")).alias("weight"))
        rows = rows.join(contexts, "context")
        own = (F.col("n") - F.col("less")) / F.col("total")
        if shorter is None:
            found = rows.select("gram", (own + F.col("weight") / ALPHABET).alias("p"))
        else:
            rows = rows.withColumn("suffix", F.col("gram").bitwiseAND(F.lit((1 << 8 * (level - 1)) - 1)))
            found = (rows.join(shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("q")), "suffix")
                     .select("gram", (own + F.col("weight") * F.col("q")).alias("p")))
        shorter = found.checkpoint()
        tables.append(shorter.select(F.lit(level).alias("level"), "gram", F.log("p").alias("value"), F.lit(False).alias("context")))
        tables.append(contexts.select(F.lit(level - 1).alias("level"), F.col("context").alias("gram"),
                                      F.log("weight").alias("value"), F.lit(True).alias("context")))
    return reduce(DataFrame.unionByName, tables)


class Lookup:
    """Values of sorted keys, found through the leading bits of a hash."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys)).bit_length() + 2)
        hashes = self._hash(keys)
        order = np.argsort(hashes)
        self.keys, self.values = np.append(keys[order], -1), np.append(values[order], 0.0).astype(np.float32)
        self.starts = np.searchsorted(hashes[order], np.arange((1 << self.bits) + 1)).astype(np.int32)

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values (0 where there is none) and whether there is one."""
        slot = self._hash(keys)
        at, end = self.starts[slot], self.starts[slot + 1]
        found = (at < end) & (self.keys[at] == keys)
        values = np.where(found, self.values[at], np.float32(0))
        rest = np.flatnonzero(~found & (at + 1 < end))
        while len(rest):
            at[rest] += 1
            same = self.keys[at[rest]] == keys[rest]
            hit = rest[same]
            found[hit], values[hit] = True, self.values[at[hit]]
            rest = rest[~same]
            rest = rest[at[rest] + 1 < end[rest]]
        return values, found


class Model:
    """Scores texts with the table that ``kneser_ney`` made."""

    def __init__(self, table: pa.Table, order: int = ORDER):
        level, gram, value, context = (table.column(c).to_numpy() for c in ("level", "gram", "value", "context"))
        self.order = order
        self.p = {k: Lookup(gram[m], value[m]) for k in range(1, order + 1) if (m := (level == k) & ~context).any()}
        self.backoff = {k: Lookup(gram[m], value[m]) for k in range(order) if (m := (level == k) & context).any()}

    def surprise(self, text: np.ndarray) -> np.ndarray:
        """Minus the log probability of every byte after up to ``order - 1`` bytes before it."""
        found = np.zeros(len(text), np.float32)
        for level in range(1, min(self.order, len(text)) + 1):  # the first bytes have short contexts
            first = level == self.order
            rows = np.arange(level - 1, len(text)) if first else np.array([level - 1])
            grams = _grams(text if first else text[:level], level)
            for shorter in range(level, -1, -1):
                if not shorter:
                    found[rows] += np.log(ALPHABET)
                    break
                value, known = self.p[shorter](grams) if shorter in self.p else (np.zeros(len(grams)), np.zeros(len(grams), bool))
                if known.all():
                    found[rows] -= value
                    break
                found[rows[known]] -= value[known]
                rows, grams = rows[~known], grams[~known]
                if shorter - 1 in self.backoff:
                    found[rows] -= self.backoff[shorter - 1](grams >> 8)[0]
                grams = grams & ((1 << 8 * (shorter - 1)) - 1)
        return found


def _part(doc_id: str, parts: int) -> Column:
    """Which of the models scores a document."""
    return F.pmod(F.xxhash64(doc_id), F.lit(parts))


def trusted_sample(docs: DataFrame, labels: DataFrame, part: int, most: int = TRAINING_DOCUMENTS) -> DataFrame:
    """At most ``most`` documents labelled good and not toxic that model ``part`` of two does not
    score, chosen by a hash of their ids."""
    good = (labels.filter("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null")
            .filter(_part("doc_id", 2) != part).select("doc_id").distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return docs.join(F.broadcast(good), "doc_id", "left_semi")  # bounded by ``most`` ids


def train(texts: DataFrame, order: int = ORDER) -> Model:
    """The fitted model; its size is bounded by that of the training sample."""
    return Model(kneser_ney(count_grams(texts, order).checkpoint(), order).toArrow(), order)


def score_unseen(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` scored by models of trusted text that did not learn from the scored document."""
    return score(docs, *[train(trusted_sample(docs, labels, part)) for part in range(2)])


def score(docs: DataFrame, *models: Model, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``surprise`` (mean per byte, in nats) and ``bytes``.  A null or empty text has surprise 0.

    Of several models, a hash of the document's id chooses the one that scores it.
    """
    own = [c for c in docs.columns if c not in ("surprise", "bytes")]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.pandas_udf("surprise double, bytes long")
    def measure(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known = shared.value  # one copy for all tasks of a Python worker
        for texts, chosen in parts:
            rows = []
            for value, part in zip(texts, chosen):
                data = np.frombuffer((value or "").encode(), np.uint8)
                total = sum(float(known[part].surprise(data[at:at + (1 << 20)]).sum(dtype=np.float64))
                            for at in range(0, len(data), 1 << 20))
                rows.append((total / max(1, len(data)), len(data)))
            yield pd.DataFrame(rows, columns=["surprise", "bytes"])

    return docs.select(*own, measure(F.col(text), _part(doc_id, len(models))).alias("_m")).select(*own, "_m.*")


def thresholds(scored: DataFrame, labels: DataFrame, quantile: float = KEPT_QUANTILE,
               prior_bytes: int = PRIOR_BYTES) -> DataFrame:
    """Per ``lang``: ``usual``, the median surprise of its trusted documents, and ``limit``, the given
    quantile of their evened surprise.  All trusted documents count."""
    good = labels.filter("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id").distinct()
    trusted = scored.filter("bytes > 0").join(good, "doc_id", "left_semi").select("lang", "surprise", "bytes")
    usual = trusted.groupBy("lang").agg(F.percentile_approx("surprise", 0.5, 10_000).alias("usual"))
    evened = (trusted.join(usual.withColumnRenamed("lang", "_l"), F.col("lang").eqNullSafe(F.col("_l")))
              .withColumn("evened", evened_surprise(prior_bytes)))
    return evened.groupBy("lang").agg(F.first("usual").alias("usual"),
                                      F.percentile_approx("evened", quantile, 10_000).alias("limit"))


def evened_surprise(prior_bytes: int = PRIOR_BYTES):
    """The surprise drawn towards the language's usual one, the more the shorter the text."""
    return ((F.col("surprise") * F.col("bytes") + F.col("usual") * prior_bytes) / (F.col("bytes") + prior_bytes))


def judge(scored: DataFrame, limits: DataFrame, prior_bytes: int = PRIOR_BYTES) -> DataFrame:
    """``scored`` with ``perplexity`` (per byte, evened), ``limit`` and ``kept``.

    A text in a language without trusted documents is kept, and so is an empty text.
    """
    own = [c for c in scored.columns if c not in ("perplexity", "limit", "kept")]
    limits = limits.select(F.col("lang").alias("_l"), "usual", F.exp("limit").alias("_limit"))
    rows = scored.join(limits, F.col("lang").eqNullSafe(F.col("_l")), "left")
    perplexity = F.exp(F.coalesce(evened_surprise(prior_bytes), F.col("surprise")))
    return (rows.select(*own, perplexity.alias("perplexity"), F.col("_limit").alias("limit"))
            .withColumn("kept", F.coalesce((F.col("perplexity") <= F.col("limit")) | (F.col("bytes") == 0), F.lit(True))))
