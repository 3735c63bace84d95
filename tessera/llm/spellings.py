"""Spelling variants: frequent words and the rare words one letter away from them.

Words are looked up in a trie that is kept as a table of edges.  A frontier of
(word, letters left, node, edits) states is joined with that table level by level;
a state that ends a word after one edit names a neighbour.  Every word is entered
forwards and backwards, because one of the two halves holds no edit: the frontier
starts in the middle, where few words share a node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import text_slices

LETTERS = r"A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Odd factors of the prefix hashes, forwards and backwards.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_counts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shortest: int = 7, least: int = 2,
                slip_every: int = 31) -> DataFrame:
    """``word`` and ``n``: how often each run of letters occurs in all texts, A-Z in lower case.

    One occurrence in ``slip_every`` loses a letter, chosen by a hash of the
    document's id and the word, which makes typing errors of known origin; 0 turns
    this off.  Words under ``shortest`` letters or ``least`` occurrences are left
    out.  A null text has no words; a null id hashes as an empty one.
    """
    runs = F.regexp_extract_all(text, F.lit(f"([{LETTERS}]{{{shortest},}})"), F.lit(1))
    rows = docs.select(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    rows = rows.select("id", F.translate("run", CAPITALS, SMALL).alias("word"))
    if slip_every:
        rows = rows.withColumn("h", F.crc32(F.concat("id", F.lit(":"), "word").cast("binary")))
        at = (F.col("h") % F.length("word")).cast("int")
        slipped = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        rows = rows.withColumn("word", F.when(F.col("h") % slip_every == 0, slipped).otherwise(F.col("word")))
    return (rows.filter(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") >= least))


def _shared_start(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many letters each path shares with the one before or after it, whichever are more.

    The first and the last path have a neighbour elsewhere and count as shared whole.
    """
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(codes)) - starts[row]
    before = np.maximum(row - 1, 0)
    same = (place < lengths[before]) & (codes[np.minimum(starts[before] + place, len(codes) - 1)] == codes)
    # The added number ends the last path's part and is never its least.
    differs = np.append(np.where(same, lengths[row], place), lengths.max())
    shared = np.where(lengths > 0, np.minimum.reduceat(differs, starts), 0)
    shared[0] = lengths[0]
    return np.maximum(shared, np.append(shared[1:], lengths[-1]))


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of every prefix from a path's middle on that another path may share, and the letter after it (0: the end).

    The paths come in order, so whatever a path shares with any other it shares with a neighbour.
    """
    for batch in (part for whole in batches for part in text_slices(whole, "path") if len(part)):
        codes = np.frombuffer("".join(batch.column("path").to_pylist()).encode("utf-32-le"), "<u4").astype(np.uint64)
        lengths = pc.utf8_length(batch.column("path")).to_numpy(zero_copy_only=False).astype(np.int64)
        starts, entry = np.cumsum(lengths) - lengths, batch.column("entry").to_numpy()
        first = (lengths - 1) // 2
        counts = np.maximum(0, _shared_start(codes, starts, lengths) - first + 1)
        row = np.repeat(np.arange(len(lengths)), counts)
        at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + first[row]
        powers = np.array([np.cumprod(np.full(lengths.max() + 1, factor, np.uint64)) for factor in FACTORS])
        place = np.arange(len(codes)) - np.repeat(starts, lengths)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * powers[np.repeat(entry % 2, lengths), place])])
        after = np.append(codes, np.uint64(0))[starts[row] + at]
        after[at == lengths[row]] = 0
        nodes = (sums[starts[row] + at] - sums[starts[row]]).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(entry[row]), pa.array(at, pa.int32()), pa.array(nodes),
                                          pa.array(after.astype(np.int32))], ["entry", "at", "node", "after"])


def trie(words: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges of the words' trie, and the state each word starts from.

    Only prefixes that continue in different ways are nodes, so a word has few
    edges however long it is.  An edge has the ``label`` to match, and leads to a
    ``child`` or ends the word ``ends``.  The edges are cached by node, so that looking up
    states shuffles the states alone.
    """
    # The word with number id has entry 2 * id as it is and the next one backwards.
    paths = words.select(F.stack(F.lit(2), F.col("id") * 2, "word", F.col("id") * 2 + 1, F.reverse("word")).alias("entry", "path"))
    prefixes = (paths.orderBy(F.col("entry") % 2, "path")
                .mapInArrow(_prefixes, "entry long, at int, node long, after int"))
    forks = prefixes.groupBy("node").agg(F.min("after").alias("a"), F.max("after").alias("b")).filter("a <> b")
    stops = (prefixes.join(forks.select("node"), "node", "left_semi").groupBy("entry")
             .agg(F.sort_array(F.collect_list(F.struct("at", "node"))).alias("stops")))
    stops = stops.withColumn("id", F.shiftright("entry", 1))
    paths = stops.join(words.select("id", "word"), "id").select(
        "id", "stops", F.when(F.col("entry") % 2 == 1, F.reverse("word")).otherwise(F.col("word")).alias("word")).checkpoint()

    def edge(stop: Column, i: Column) -> Column:
        next_stop = F.get("stops", i + 1)
        return F.struct(stop["node"].alias("node"),
                        F.substring("word", stop["at"] + 1, F.coalesce(next_stop["at"], F.length("word")) - stop["at"]).alias("label"),
                        next_stop["node"].alias("child"), F.when(next_stop.isNull(), F.col("id")).alias("ends"))

    edges = paths.select(F.explode(F.transform("stops", edge)).alias("e")).select("e.*").distinct()
    middle = F.get(F.filter("stops", lambda s: s["at"] >= F.floor(F.length("word") / 2)), F.lit(0))
    states = paths.withColumn("from", middle).filter("from is not null").select(
        "id", F.substring("word", F.col("from.at") + 1, F.length("word")).alias("left"),
        F.col("from.node").alias("node"), F.lit(0).alias("edits"))
    edges = edges.repartition(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node").persist()
    edges.count()  # a cached table is known to be in order only once it is there
    return edges, states


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Match every state with the edges of its node, spending the edit on the first letter of a label.

    A letter is replaced only by a later one and never dropped: the neighbour
    finds such pairs from its side.
    """
    size = F.length("label")
    unused = (F.col("edits") == 0) & (size > 0) & (F.substring("label", 1, 1) != F.substring("left", 1, 1))

    def state(when: Column, matched: Column, edits: Column) -> Column:
        return F.when(when, F.struct(F.substring("left", matched + 1, F.length("left")).alias("left"), edits.alias("edits")))

    tail = F.substring("label", F.lit(2), size)
    options = F.array(
        state(F.substring("left", F.lit(1), size) == F.col("label"), size, F.col("edits")),
        state(unused & (F.col("left") != "") & (F.substring("label", 1, 1) > F.substring("left", 1, 1))
              & (F.substring("left", F.lit(2), size - 1) == tail), size, F.lit(1)),
        state(unused & (F.substring("left", F.lit(1), size - 1) == tail), size - 1, F.lit(1)))
    moved = states.join(edges, "node").select("id", "child", "ends", F.explode(options).alias("s"))
    return (moved.filter("s is not null and (ends is null or (s.left = '' and s.edits = 1))")
            .select("id", "s.left", F.col("child").alias("node"), "s.edits", "ends"))


def neighbours(words: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of ids of distinct words that differ by one letter more, less or replaced, once each.

    ``words`` has a unique long ``id`` and ``word``.
    """
    edges, states = trie(words)
    found = None
    while True:
        states = _advance(states, edges).checkpoint()
        ended = states.filter("ends is not null").select(F.col("id").alias("a"), F.col("ends").alias("b"))
        found = ended if found is None else found.unionByName(ended)
        states = states.filter("ends is null").drop("ends")
        if states.isEmpty():
            edges.unpersist()
            return found.distinct()


def spelling_groups(counts: DataFrame, times: int = 10) -> DataFrame:
    """For each ``word`` with its count ``n``: ``form``, ``root``, ``n_near`` and ``form_n``.

    ``form`` is the most frequent word one letter away (ties: the first in code-point
    order) if it occurs at least ``times`` as often, else null.  ``root`` follows
    forms to the last.  ``counts`` holds each word once; a null word is left out.
    """
    words = counts.filter("word is not null").select(F.monotonically_increasing_id().alias("id"), "word", "n").checkpoint()

    def named(side: str) -> DataFrame:
        return words.select(F.col("id").alias(side), F.struct("id", "word", "n").alias(f"of_{side}"))

    # Prefixes go by their hashes; the distance of the words themselves decides.
    pairs = (neighbours(words).join(named("a"), "a").join(named("b"), "b")
             .filter(F.levenshtein("of_a.word", "of_b.word", 1) == 1))
    both = pairs.select(F.explode(F.array(F.struct(F.col("of_a").alias("own"), F.col("of_b").alias("near")),
                                          F.struct(F.col("of_b").alias("own"), F.col("of_a").alias("near")))).alias("p"))
    best = both.groupBy(F.col("p.own.id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("p.near.n")).alias("order"), F.col("p.near.word").alias("word"))).alias("best"))
    frequent = -F.col("best.order") >= times * F.col("n")
    rows = words.join(best, "id", "left").select(
        "word", F.when(frequent, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(frequent, -F.col("best.order")).alias("form_n")).checkpoint()
    roots = _last_forms(rows.filter("form is not null").select("word", F.col("form").alias("root")))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow ``root`` until it has no form of its own; every round doubles the steps taken."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = forms.join(onward, "root", "left").checkpoint()
        forms = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            return forms
