"""Removal of long passages that occur more than once in a corpus.

Two steps find every repeated string of ``least`` bytes:

1. Each window of ``least`` bytes is represented by the smallest hash of the
   shorter grams in it, its anchor.  Equal windows have equal anchors, so
   neighbouring windows with one anchor form a segment, and only segments with a
   common anchor can share a window.  Segments that are equal as a whole are
   repeated; the others are compared as text.
2. Texts to compare are gathered in blocks by anchor.  A block's suffix array
   gives its Burrows-Wheeler transform.  Backward extension, breadth first, then
   settles the common prefixes of neighbouring suffixes by increasing length and
   stops at ``least``: what is still unsettled is a repeated window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_BYTES = 400
# Passages of over 50 words; in prose one in a hundred of 51 words is shorter than these bytes.
PASSAGE_WORDS, PASSAGE_BYTES = 51, 240
# Bytes of text compared in one task, and bytes with one anchor beyond which its
# windows are counted by their digests instead.
BLOCK_BYTES, MOST_ANCHOR_BYTES = 1 << 19, 1 << 20
# Texts are read in parts of at most this many bytes, overlapping by a window.
PART_BYTES = 4 << 20
# Documents are told apart roughly by so many buckets before their texts are shuffled.
BUCKETS = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
U64 = np.uint64


def gram_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes, by joining hashes of its power-of-two parts."""
    if len(text) < length:
        return np.zeros(0, U64)
    part, size, done, found = text.astype(U64) + U64(1), 1, 0, None
    while True:
        if length & size:
            # the part that ends where the parts already joined begin
            own = part[length - done - size:][:len(text) - length + 1]
            found = own if found is None else own * U64(pow(MULTIPLIER, done, 1 << 64)) + found
            done += size
        if done == length:
            break
        part = part[:-size] * U64(pow(MULTIPLIER, size, 1 << 64)) + part[size:]
        size *= 2
    found = found ^ (found >> U64(31))
    found *= U64(MULTIPLIER)
    return found ^ (found >> U64(29))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from running minima of blocks of that width."""
    n = len(values)
    blocks = np.concatenate([values, np.full(-n % width, 2**64 - 1, U64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def segments_of(text: bytes, least: int) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, windows, anchor, digest, twice) of the maximal runs of windows with one anchor.

    ``twice`` is 1 if the anchor occurs more than once in the segment, whose windows may then repeat each other.
    """
    gram = 1 << max(0, (least // 3).bit_length() - 1)
    for begin in range(0, max(0, len(text) - least + 1), PART_BYTES):
        part = text[begin:begin + PART_BYTES + least - 1]
        grams = gram_hashes(np.frombuffer(part, np.uint8), gram)
        anchors = sliding_minimum(grams, least - gram + 1)
        cuts = np.concatenate([[0], np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, [len(anchors)]])
        names = anchors[cuts[:-1]]
        cuts = cuts.tolist()
        for a, b, anchor in zip(cuts, cuts[1:], names):
            digest = xxhash.xxh3_64_intdigest(part[a:b + least - 1])
            twice = np.count_nonzero(grams[a:b + least - gram] == anchor) > 1
            yield begin + a, b - a, int(anchor.view(np.int64)), digest - (1 << 64) * (digest >> 63), int(twice)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their next ``depth`` symbols at least (cyclic)."""
    n, bits = len(text), int(text.max()).bit_length()
    position_bits = n.bit_length()
    size = 1 << (max(1, (63 - position_bits) // bits).bit_length() - 1)
    key = np.zeros(n, np.int64)
    for k in range(size):
        key = key << bits | np.roll(text, -k)
    bits *= size
    while True:
        if bits + position_bits <= 63:  # sorting numbers is much faster than sorting positions by them
            packed = np.sort(key << position_bits | np.arange(n))
            order, key = packed & ((1 << position_bits) - 1), packed >> position_bits
        else:
            order = np.argsort(key)
            key = key[order]
        new = np.concatenate([[0], key[1:] != key[:-1]])
        if size >= depth or new[1:].all():
            return order
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(new)
        key = rank << position_bits | np.roll(rank, -size)
        bits, size = 2 * position_bits, 2 * size


def long_prefixes(text: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """Whether suffix ``order[i]`` shares ``least`` symbols with ``order[i - 1]``.

    Works on the Burrows-Wheeler transform alone.  An interval of suffixes that
    start with one string is extended by every symbol that precedes it; the end of
    a new interval is where the common prefix has just the old string's length.
    """
    n = len(text)
    last = text[order - 1]  # the transform
    by_symbol = np.argsort(last, kind="stable")
    step = np.empty(n, np.int64)  # from a suffix to the one a symbol longer
    step[by_symbol] = np.arange(n)
    symbols, firsts = np.unique(last[by_symbol], return_index=True)
    places = np.split(by_symbol, firsts[1:])
    # Whether the same symbol precedes the suffix before or after in the interval is
    # read from the nearest equal symbols.
    before, after = np.full(n, -1), np.full(n, n)
    same = last[by_symbol[1:]] == last[by_symbol[:-1]]
    before[by_symbol[1:][same]] = by_symbol[:-1][same]
    after[by_symbol[:-1][same]] = by_symbol[1:][same]

    settled = np.zeros(n + 1, bool)
    settled[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        size = high - low
        one, few, many = size == 1, (size > 1) & (size <= 64), size > 64
        lows, highs = [step[low[one]]], [step[low[one]] + 1]
        if few.any():
            sizes, start, end = size[few], low[few], high[few]
            at = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            group = np.repeat(np.arange(len(sizes)), sizes)
            opens, closes = before[at] < start[group], after[at] >= end[group]
            # In order of (interval, symbol) the first and last places of a symbol pair up.
            a, b = at[opens], at[closes]
            a = a[np.argsort(group[opens] * 512 + last[a])]
            b = b[np.argsort(group[closes] * 512 + last[b])]
            lows.append(step[a])
            highs.append(step[b] + 1)
        if many.any():
            for first, place in zip(firsts, places):
                a, b = np.searchsorted(place, low[many]), np.searchsorted(place, high[many])
                lows.append(first + a[a < b])
                highs.append(first + b[a < b])
        low, high = np.concatenate(lows), np.concatenate(highs)
        fresh = ~settled[high]
        low, high = low[fresh], high[fresh]
        settled[high] = True
        if not len(low):
            break
    return ~settled[:n]


def repeated_windows(pieces: list[bytes], least: int) -> list[np.ndarray]:
    """For each piece, whether its window at each start occurs again in any of the pieces."""
    codes = np.zeros(256, np.int64)
    joined = b"".join(pieces)
    used = np.unique(np.frombuffer(joined, np.uint8))
    codes[used] = np.arange(2, len(used) + 2)
    sizes = np.array([len(p) for p in pieces])
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])
    text = np.ones(starts[-1] + 1, np.int64)  # 1 ends a piece, 0 the text
    inside = np.ones(len(text), bool)
    inside[starts[1:] - 1] = inside[-1] = False
    text[inside] = codes[np.frombuffer(joined, np.uint8)]
    text[-1] = 0
    order = suffix_array(text, least)
    alike = long_prefixes(text, order, least)
    again = np.zeros(len(text), bool)
    again[order] = alike | np.append(alike[1:], False)
    # A window that crosses the end of its piece is none.
    return [again[s:s + max(0, size - least + 1)] for s, size in zip(starts.tolist(), sizes.tolist())]


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _text_key(text: str) -> Column:
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def _bucket(doc_id: str = "_id", key: str = "_key") -> Column:
    return F.pmod(F.xxhash64(doc_id, key), F.lit(BUCKETS)).alias("_bucket")


def _buckets(named: DataFrame) -> DataFrame:
    """The buckets of the named documents, at most ``BUCKETS`` rows; texts in others need not be shuffled."""
    return F.broadcast(named.select(_bucket()).distinct())


def repeated_spans(docs: DataFrame, least: int = LEAST_BYTES, text: str = "text", doc_id: str = "doc_id",
                   block_bytes: int = BLOCK_BYTES, most_anchor_bytes: int = MOST_ANCHOR_BYTES) -> DataFrame:
    """Spans (``from``, ``until``, in bytes) that repeated strings cover, by ``_id`` and ``_key`` of the document.

    Spans may overlap.  ``_key`` is a hash of the text: rows that repeat an id are
    told apart by it, and wholly repeated rows are copies of each other.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("_id"), _text_key(text).alias("_key"),
                        F.coalesce(F.col(text), F.lit("")).cast("binary").alias("_text"))

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], []
            for row, value in enumerate(batch.column("_text")):
                own = list(segments_of(value.as_buffer().to_pybytes(), least))
                found += own
                rows += [row] * len(own)
            columns = np.array(found, np.int64).reshape(-1, 5).T
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("_id").take(rows), batch.column("_key").take(rows),
                                              *map(pa.array, columns)],
                                             ["_id", "_key", "start", "windows", "anchor", "digest", "twice"])

    segments = texts.mapInArrow(segment, f"_id {id_type}, _key long, start long, windows long, anchor long, "
                                         "digest long, twice long").checkpoint()
    # Where segments with one anchor differ, or one repeats its anchor, texts must be compared.
    shared = (segments.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"),
        ((F.min("digest") != F.max("digest")) | (F.max("twice") > 0)).alias("differ")).filter("n > 1 or differ").drop("n"))
    candidates = segments.join(shared, "anchor").checkpoint()
    kinds = candidates.groupBy("anchor", "digest", "windows", "differ").agg(
        F.count(F.lit(1)).alias("copies"), F.min(F.struct("_id", "_key", "start")).alias("at"))
    copied = (candidates.join(kinds.filter("copies > 1").select("anchor", "digest", "windows"),
                              ["anchor", "digest", "windows"])
              .select("_id", "_key", F.col("start").alias("from"),
                      (F.col("start") + F.col("windows") + (least - 1)).alias("until")))

    wanted = kinds.filter("differ").select(
        "anchor", "copies", "at.*", (F.col("windows") + (least - 1)).alias("length")).checkpoint()
    weights = wanted.groupBy("anchor").agg(F.sum("length").alias("bytes"))
    total = weights.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    heavy = weights.filter(F.col("bytes") > most_anchor_bytes).select("anchor").withColumn("heavy", F.lit(True))
    requests = (wanted.join(heavy, "anchor", "left").groupBy(F.col("_id").alias("_of"), F.col("_key").alias("_in"))
                .agg(F.collect_list(F.struct("anchor", "copies", "start", "length", "heavy")).alias("wanted")))
    pieces = (texts.withColumn("_bucket", _bucket()).join(_buckets(wanted), "_bucket", "left_semi").drop("_bucket")
              .join(requests, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_key") == F.col("_in")))
              .dropDuplicates(["_id", "_key"])
              .select("_id", "_key", "_text", F.explode("wanted").alias("w"))
              .select("_id", "_key", "w.*", F.expr("substring(_text, int(w.start + 1), int(w.length))").alias("piece")))
    light = pieces.filter("heavy is null").withColumn(
        "block", F.pmod(F.xxhash64("anchor"), F.lit(int(total) // block_bytes + 1)))
    schema = f"_id {id_type}, _key long, `from` long, until long"

    def compare(block: pa.Table) -> pa.Table:
        again = repeated_windows(block.column("piece").to_pylist(), least)
        rows, spans = [], []
        for row, (flags, copies, start) in enumerate(zip(again, block.column("copies").to_pylist(),
                                                         block.column("start").to_pylist())):
            if copies == 1:  # other segments are covered as a whole
                begins, ends = _runs(flags)
                rows += [row] * len(begins)
                spans += zip((begins + start).tolist(), (ends + (start + least - 1)).tolist())
        rows, columns = pa.array(rows, pa.int64()), np.array(spans, np.int64).reshape(-1, 2).T
        return pa.table([block.column("_id").take(rows), block.column("_key").take(rows), *map(pa.array, columns)],
                        ["_id", "_key", "from", "until"])

    compared = light.groupBy("block").applyInArrow(compare, schema)
    return copied.unionByName(compared).unionByName(
        _counted_windows(pieces.filter("heavy"), least, id_type))


def _counted_windows(pieces: DataFrame, least: int, id_type: str) -> DataFrame:
    """Spans of repeated windows among pieces whose anchor is too common for one task: every window
    is counted by a 128-bit digest."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (value, start) in enumerate(zip(batch.column("piece").to_pylist(), batch.column("start").to_pylist())):
                text = np.frombuffer(value, np.uint8)
                first, second = gram_hashes(text, least), gram_hashes(text ^ np.uint8(0x5A), least)
                rows = pa.array(np.full(len(first), row))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").take(rows), batch.column("_key").take(rows), batch.column("copies").take(rows),
                     pa.array(np.arange(start, start + len(first))), pa.array(first.view(np.int64)),
                     pa.array(second.view(np.int64))], ["_id", "_key", "copies", "from", "h1", "h2"])

    windows = pieces.select("_id", "_key", "copies", "start", "piece").mapInArrow(
        digest, f"_id {id_type}, _key long, copies long, `from` long, h1 long, h2 long")
    again = windows.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return (windows.filter("copies = 1").join(again, ["h1", "h2"])
            .select("_id", "_key", "from", (F.col("from") + least).alias("until")))


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES, text: str = "text", doc_id: str = "doc_id",
                   whole_characters: bool = False, least_words: int = 0, **limits: int) -> DataFrame:
    """``docs`` with ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte covered by a string of ``least`` bytes that also starts anywhere
    else in the corpus goes; matches never cross documents.  A null text is empty.
    With ``whole_characters`` a removed span is narrowed to whole characters, so
    that ``kept`` is valid UTF-8.  With ``least_words`` only stretches of so many
    whole words go, a stretch being text whose every string of ``least`` bytes
    repeats.  Own columns of these names are replaced.
    """
    spans = repeated_spans(docs, least, text, doc_id, **limits).checkpoint()
    merged = (spans.groupBy(F.col("_id").alias("_of"), F.col("_key").alias("_in"))
              .agg(F.collect_set(F.struct("from", "until")).alias("_spans")))
    added = {"kept": "binary", "n_bytes": "long", "n_removed": "long", "n_spans": "long"}
    own = [c for c in docs.columns if c not in added]
    rows = docs.select(F.struct(*own).alias("_row"), F.col(doc_id).alias("_id"), _text_key(text).alias("_key"))
    rows = rows.withColumn("_bucket", _bucket())
    cut_ones = rows.join(_buckets(spans), "_bucket", "left_semi").join(
        merged, F.col("_id").eqNullSafe(F.col("_of")) & (F.col("_key") == F.col("_in")), "left").select("_row", "_spans")
    whole_ones = rows.join(_buckets(spans), "_bucket", "left_anti").select(
        "_row", F.lit(None).cast(merged.schema["_spans"].dataType).alias("_spans"))
    rows = cut_ones.unionByName(whole_ones)

    @F.pandas_udf(", ".join(f"{k} {v}" for k, v in added.items()))
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([remaining(t.encode() if t else b"", s, least, whole_characters, least_words)
                             for t, s in zip(texts, spans)], columns=list(added))

    return rows.select("_row.*", cut(F.col(f"_row.{text}"), F.col("_spans")).alias("_cut")).select(*own, "_cut.*")


def _covered(spans: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs of positions that any of the spans covers."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, spans[0], 1)
    np.add.at(edges, spans[1], -1)
    return _runs(np.cumsum(edges)[:-1] > 0)


def _stretches(spans, least: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``least`` bytes that start side by side make one stretch."""
    begins, ends = _covered(np.array([(s["from"], s["until"] - least + 1) for s in spans], np.int64).T, size)
    return begins, ends + (least - 1)


def _whole_words(text: bytes, a: int, b: int) -> int:
    cut = sum(0 < at < len(text) and not text[at - 1:at].isspace() and not text[at:at + 1].isspace() for at in (a, b))
    return len(text[a:b].split()) - cut


def remaining(text: bytes, spans, least: int, whole_characters: bool, least_words: int = 0) -> tuple[bytes, int, int, int]:
    """What is left of a text without its spans, its size, and the number of removed bytes and runs."""
    if spans is None or not len(spans):
        return text, len(text), 0, 0
    begins, ends = _stretches(spans, least, len(text))
    stretches = np.array([(a, b) for a, b in zip(begins.tolist(), ends.tolist())
                          if not least_words or _whole_words(text, a, b) >= least_words], np.int64).reshape(-1, 2).T
    begins, ends = _covered(stretches, len(text))
    kept, at, removed = [], 0, 0
    for a, b in zip(begins.tolist(), ends.tolist()):
        if whole_characters:
            while a < b and text[a] & 0xC0 == 0x80:
                a += 1
            while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
                b -= 1
        kept.append(text[at:a])
        at, removed = b, removed + b - a
    return b"".join([*kept, text[at:]]), len(text), removed, len(begins)
