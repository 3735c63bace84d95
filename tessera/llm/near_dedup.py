"""Near duplicates by SimHash fingerprints and bit-sliced comparison.

Two fingerprints that differ in at most ``radius`` bits agree wholly in one of
``radius + 1`` blocks of bits, so only fingerprints that share a block are
compared.  A bucket of them is stored as vertical bit planes: one machine word
holds the same bit of 64 fingerprints, and a few logical operations update 64
distances at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components

BITS = 64
SHINGLE_WORDS, RADIUS, SEED = 3, 3, 42
# Fingerprints per bucket: aimed at, and split beyond.
BUCKET, MOST_IN_BUCKET = 1_024, 8_192
FULL = np.uint64(2**64 - 1)


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """Majority vote of the hashes of all word shingles, as a signed 64-bit number.

    Letters A-Z count as lower case.  A text of fewer words is one shingle; a
    text without words has fingerprint zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[words - 1:] if len(tokens) >= words else ends[-1:]
    joined, digest = b" ".join(tokens), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), last.tolist())), "<u8", len(last))
    votes = sum(np.unpackbits(hashes[at:at + 65_536].view(np.uint8), bitorder="little").reshape(-1, BITS)
                .sum(axis=0, dtype=np.int64) for at in range(0, len(hashes), 65_536))
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS) -> DataFrame:
    """The id of every document and ``fingerprint`` (a signed long) of its whole text; null counts as empty."""
    id_type = docs.schema[doc_id].dataType.simpleString()

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [simhash(t.as_buffer().to_pybytes() if t.is_valid else b"", words) for t in batch.column("_text")]
            yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(found, pa.int64())], ["_id", "fingerprint"])

    return (docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("binary").alias("_text"))
            .mapInArrow(hash_texts, f"_id {id_type}, fingerprint long").withColumnRenamed("_id", doc_id))


def within_radius(values: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions (i, j), j < i, whose values differ in at most ``radius`` bits, in parts."""
    n, width = len(values), radius.bit_length()
    bits = np.unpackbits(values.astype("<u8").view(np.uint8), bitorder="little").reshape(n, BITS)
    padded = np.zeros((BITS, -(-n // 64) * 64), np.uint8)
    padded[:, :n] = bits.T
    planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
    planes_used = np.flatnonzero(bits.min(axis=0) != bits.max(axis=0))  # the others never differ
    for first in range(0, n, 256):
        rows = np.arange(first, min(n, first + 256))
        words = -(-int(rows[-1] + 1) // 64)  # later positions have their own turn
        ahead = np.arange(words * 64)[None, :] >= rows[:, None]
        over = np.packbits(ahead, axis=1, bitorder="little").view("<u8")
        # Counters start so high that they overflow when a distance exceeds the radius.
        start = (1 << width) - 1 - radius
        counters = [np.full(over.shape, FULL if start >> k & 1 else 0, np.uint64) for k in range(width)]
        for turn, plane in enumerate(planes_used):
            carry = planes[plane, :words][None, :] ^ np.where(bits[rows, plane], FULL, np.uint64(0))[:, None]
            for counter in counters:
                carry, counter[:] = counter & carry, counter ^ carry
            over |= carry
            if turn % 8 == 7:
                alive = (over != FULL).any(axis=1)
                if not alive.all():  # abandon what has no partner left
                    rows, over, counters = rows[alive], over[alive], [c[alive] for c in counters]
                    if not len(rows):
                        break
        if len(rows):
            i, j = np.nonzero(np.unpackbits((~over).view(np.uint8), axis=1, bitorder="little"))
            if len(i):
                yield rows[i], j


def forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions the smallest position it is linked to through the pairs."""
    root = np.arange(n)
    for i, j in pairs:
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def _first_masks(radius: int, bits: int) -> dict[int, list[int]]:
    """The leading ``bits`` bits of each of ``radius + 1`` blocks, and the whole block each belongs to."""
    blocks = np.array_split(np.arange(BITS), radius + 1)
    return {sum(1 << int(b) for b in block[:bits]): [sum(1 << int(b) for b in block)] for block in blocks}


def _finer_masks(mask: int, radius: int) -> list[int]:
    """Masks that add to ``mask`` one of ``radius + 1`` blocks of the bits it leaves out."""
    free = [b for b in range(BITS) if not mask >> b & 1]
    return [mask | sum(1 << int(b) for b in block) for block in np.array_split(free, radius + 1) if len(block)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _keyed(values: DataFrame, masks: list[int]) -> DataFrame:
    keyed = values.withColumn("mask", F.explode(F.array(*[F.lit(_signed(m)).cast("long") for m in masks])))
    return keyed.withColumn("key", F.col("value").bitwiseAND(F.col("mask")))


def near_links(values: DataFrame, radius: int = RADIUS, bucket: int = BUCKET, most: int = MOST_IN_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``value`` within ``radius`` differing bits.

    Not every close pair is listed, but whatever close pairs connect is connected.
    A bucket with more than ``most`` values is split by further bits until it is
    small enough; no pair within the radius is lost by that.
    """
    n = values.count()
    block = BITS // (radius + 1)
    finer = _first_masks(radius, min(block, max(1, math.ceil(math.log2(max(2, n / bucket))))))
    buckets, rest = [], _keyed(values, list(finer))
    while True:
        large = rest.groupBy("mask", "key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > most).drop("n")
        large = large.checkpoint()
        if large.isEmpty():
            buckets.append(rest)
            break
        buckets.append(rest.join(large, ["mask", "key"], "left_anti"))
        masks = [r.mask & (2**64 - 1) for r in large.select("mask").distinct().collect()]  # a few per split
        finer = {m: finer[m] if finer.get(m, [m]) != [m] else _finer_masks(m, radius) for m in masks}
        large_rows = rest.join(large, ["mask", "key"], "left_semi")
        rest = None
        for mask, next_masks in finer.items():
            part = _keyed(large_rows.filter(F.col("mask") == _signed(mask)).select("value"), next_masks)
            rest = part if rest is None else rest.unionByName(part)
        rest = rest.distinct().checkpoint()
        finer = {}

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        found = np.sort(rows["value"].to_numpy())
        root = forest(len(found), within_radius(found, radius))
        linked = root != np.arange(len(found))
        return pd.DataFrame({"a": found[linked], "b": found[root[linked]]})

    links = None
    for part in buckets:
        part = part.groupBy("mask", "key").applyInPandas(compare, "a long, b long")
        links = part if links is None else links.unionByName(part)
    return links


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (signed long), ``component_id`` and ``kept``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest id reached.  One row of each component is
    kept: the one with that id, once if the row repeats.  Null ids count only
    where a component has no other.  Empty texts are alike.
    """
    prints = (fingerprints(docs, text, doc_id, words).withColumn("_row", F.monotonically_increasing_id())
              .checkpoint())  # the texts are hashed once
    values = prints.select(F.col("fingerprint").alias("value")).distinct().checkpoint()
    roots = connected_components(near_links(values, radius)).withColumnRenamed("node", "fingerprint")
    grouped = (prints.join(roots, "fingerprint", "left")
               .withColumn("root", F.coalesce("root", "fingerprint")))
    # One aggregate finds the row to keep, so a group of any size needs no order of its own.
    first = F.min(F.struct(F.col(doc_id).isNull().alias("no_id"), F.col(doc_id).alias("id"), "_row")).alias("first")
    return (grouped.join(grouped.groupBy("root").agg(first), "root")
            .select(doc_id, "fingerprint", F.col("first.id").alias("component_id"),
                    (F.col("_row") == F.col("first._row")).alias("kept")))
