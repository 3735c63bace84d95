"""Byte-level BPE encoding and decoding of documents of any length.

A long text is cut into overlapping chunks that are pre-tokenised in parallel.
Two neighbouring chunks are stitched at the first pre-token boundary that both
find in their overlap: pre-tokenising depends only on what follows, so from there
on both agree.  The stitched stretches are encoded, again in parallel, and their
ids joined in order.  Decoding concatenates the bytes of the ids.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.pieces import PieceTable
from tessera.llm.texts import text_slices

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS, OVERLAP_CHARS = 65_536, 1_024
# The pattern looks at most this many characters ahead, so a match that ends closer
# to the end of a chunk may be different in the whole text.
LOOK_AHEAD = 3
PRIVATE_USE = ""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a .tiktoken file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def later_characters() -> str:
    """Letters and numbers that ``regex`` knows from a newer Unicode than ``tiktoken``: to it they are neither."""
    single = {bytes([i]): i for i in range(256)}
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    encoding = tiktoken.Encoding("letters", pat_str=r"[\p{L}\p{N}]", mergeable_ranks=single, special_tokens={})
    known = set(bytes(encoding.encode_ordinary(every)).decode())
    return "".join(c for c in regex.findall(r"[\p{L}\p{N}]", every) if c not in known)


class PreTokenizer:
    """Splits text as tiktoken does."""

    def __init__(self, later: str):
        codes = np.array([ord(c) for c in later], np.int64)
        runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1) if later else []
        self.later = regex.compile("[" + "".join(f"{chr(r[0])}-{chr(r[-1])}" for r in runs) + "]") if later else None
        self.split = regex.compile(SPLIT_PATTERN)

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or not self.later or not self.later.search(text):
            return self.split.findall(text)
        spans = (m.span() for m in self.split.finditer(self.later.sub(PRIVATE_USE, text)))
        return [text[a:b] for a, b in spans]


def _boundaries(pre_tokens: list[str], start: int) -> np.ndarray:
    return start + np.cumsum([0, *map(len, pre_tokens)])


def stitch(chunks: list[tuple[int, str]], pre_tokenize: Callable[[str], list[str]],
           bounds: list[np.ndarray]) -> Iterator[str]:
    """Stretches of the whole text that begin and end at its true pre-token boundaries.

    ``chunks`` are (start, text) in order, each reaching into the next; ``bounds``
    are the boundaries found in each alone.  Where two chunks share no boundary in
    their overlap (one pre-token spans it), the second is pre-tokenised again as
    the continuation of the first.
    """
    start, text = chunks[0]
    found, begin = bounds[0], 0
    for (next_start, next_text), next_found in zip(chunks[1:], bounds[1:]):
        end = start + len(text)
        sure = found[(found >= next_start) & (found <= end - LOOK_AHEAD)]
        # White space at the end of a stretch would be split differently without what follows it.
        common = [p for p in sure[np.isin(sure, next_found)].tolist() if not text[p - 1 - start].isspace()]
        if common:
            yield text[begin - start:common[0] - start]
            begin, start, text, found = common[0], next_start, next_text, next_found
        else:
            text = text[begin - start:] + next_text[end - next_start:]
            start = begin
            found = _boundaries(pre_tokenize(text), start)
    yield text[begin - start:]


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", doc_id: str = "doc_id",
           chunk_chars: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """One row per document: its id and ``ids``, the token ids of its whole text.

    Special tokens are ordinary text.  A null or empty text has no ids.  Repeated
    rows and null ids are encoded like any other; other columns are not read.
    """
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((ranks, later_characters()))  # vocabulary-sized
    id_type = docs.schema[doc_id].dataType.simpleString()
    step = chunk_chars - overlap

    def encoder() -> tuple[PreTokenizer, PieceTable]:
        rank, later = shared.value
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=rank, special_tokens={})
        return PreTokenizer(later), PieceTable(lambda pieces: map(encoding.encode_ordinary, pieces))

    def encode_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pre_tokenize, table = encoder()
        for batch in batches:
            for part in text_slices(batch, "_text"):
                tokens = [pre_tokenize(t) for t in part.column("_text").to_pylist()]
                table.learn(list(dict.fromkeys(chain.from_iterable(tokens))))
                counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
                rows = np.fromiter(map(table.rows.__getitem__, chain.from_iterable(tokens)), np.int64, counts.sum())
                ids, lengths = table.ids(rows)
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32()))
                kept = [part.column(n) for n in part.schema.names if n != "_text"]
                yield pa.RecordBatch.from_arrays([*kept, column], [*(n for n in part.schema.names if n != "_text"), "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, whole in zip(batch.column("_row").to_pylist(), batch.column("_text").to_pylist()):
                for start in range(0, max(1, len(whole) - overlap), step):
                    yield pa.RecordBatch.from_pydict({"_row": pa.array([row], pa.int64()),
                                                      "_start": pa.array([start], pa.int64()),
                                                      "_text": pa.array([whole[start:start + chunk_chars]])})

    def pre_tokenize_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = PreTokenizer(shared.value[1])
        for batch in batches:
            found = [_boundaries(split(t), s) for s, t in zip(batch.column("_start").to_pylist(),
                                                              batch.column("_text").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))],
                                             [*batch.schema.names, "_found"])

    def stitch_document(key: tuple, chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.sort_values("_start")
        pieces = list(stitch(list(zip(chunks["_start"], chunks["_text"])), PreTokenizer(shared.value[1]),
                             [np.asarray(f) for f in chunks["_found"]]))
        return pd.DataFrame({"_row": key[0], "_start": range(len(pieces)), "_text": pieces})

    rows = docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    short = (rows.filter(F.length("_text") <= chunk_chars)
             .mapInArrow(encode_texts, f"_id {id_type}, ids array<int>"))
    long = rows.filter(F.length("_text") > chunk_chars).withColumn("_row", F.monotonically_increasing_id())
    n = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    pieces = (long.select("_row", "_text").mapInArrow(cut, "_row long, _start long, _text string")
              .repartition(int(n), "_row", "_start")
              .mapInArrow(pre_tokenize_chunks, "_row long, _start long, _text string, _found array<bigint>")
              .groupBy("_row").applyInPandas(stitch_document, "_row long, _start long, _text string"))
    joined = (pieces.repartition(int(n), "_row", "_start")
              .mapInArrow(encode_texts, "_row long, _start long, ids array<int>")
              .groupBy("_row").agg(F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_start", "ids"))),
                                                         lambda p: p["ids"])).alias("ids")))
    return (short.unionByName(long.select("_id", "_row").join(joined, "_row").select("_id", "ids"))
            .withColumnRenamed("_id", doc_id))


def decode(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``: the bytes of its ids, one after another.  Null ids give no bytes."""
    shared = tokens.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    kept = [f for f in tokens.schema.fields if f.name != "decoded"]

    def join_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            texts = (b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else b""
                     for row in batch.column(ids))
            columns = [batch.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())],
                                             [*(f.name for f in kept), "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return tokens.select(*[f.name for f in kept]).mapInArrow(join_bytes, f"{schema}, decoded binary")

