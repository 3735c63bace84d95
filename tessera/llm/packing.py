"""Best-fit decreasing packing of documents into windows of fixed length.

An overlong document is first cut into full windows.  Pieces are then placed from
longest to shortest, each into the open window with the least room that still
takes it.  Pieces of one length are alike, so the plan is made for whole length
classes at a time: it needs only the number of pieces per length, and the driver
never sees the pieces.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows
from tessera.llm.pieces import PieceTable
from tessera.llm.texts import text_slices

WINDOW = 2048
PLAIN_WORD = re.compile(r"([^\W\d_]+)([.,;:!?]*)")
PIECE_SCHEMA = "start long, length long, ids_crc32 long, doc_tokens long"


class OpenWindows:
    """Segment tree over remaining room: finds the tightest open window that still takes a piece."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()  # leaves 0..window
        self.count = [0] * (2 * self.size)
        self.runs: list[deque[tuple[int, int]]] = [deque() for _ in range(window + 1)]  # (first window, number)

    def add(self, room: int, first: int, number: int) -> None:
        self.runs[room].append((first, number))
        self._change(room, number)

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to ``most`` consecutive windows with this room: the first and how many."""
        first, number = self.runs[room].popleft()
        taken = min(number, most)
        if taken < number:
            self.runs[room].appendleft((first + taken, number - taken))
        self._change(room, -taken)
        return first, taken

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open window has."""
        node = length + self.size
        while not self.count[node]:
            while node & 1:  # a right child: nothing further right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.size

    def _change(self, room: int, by: int) -> None:
        node = room + self.size
        while node:
            self.count[node] += by
            node >>= 1


def plan_windows(pieces_by_length: dict[int, int], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing for whole length classes.

    Rows are (length, first, windows_from, offset, each): from its ``first``
    piece on, pieces of this length fill consecutive windows beginning with
    ``windows_from`` at ``offset``, ``each`` pieces side by side in a window.
    The number of rows depends on the window length, not on the data.
    """
    open_windows, plan, used = OpenWindows(window), [], 0
    for length in sorted(pieces_by_length, reverse=True):
        placed, total = 0, pieces_by_length[length]
        while placed < total:
            left = total - placed
            room = open_windows.tightest(length)
            each = min((room or window) // length, left)
            if room is None:
                room, first, number = window, used, left // each
                used += number
            else:
                first, number = open_windows.take(room, left // each)
            plan.append((length, placed, first, window - room, each))
            open_windows.add(room - each * length, first, number)
            placed += number * each
    return plan


def word_encoder(tokenizer) -> Callable[[list[str]], Iterator[Sequence[int]]]:
    """Encodes many words at once.

    Letters and the marks after them are separate pre-tokens, whose last token
    carries the word-end sign.  So the distinct ones are encoded as one text and
    cut at those signs, several times faster than word by word.  All other words
    are encoded alone, and so are those that the tokenizer's normalisation changes:
    it may split a letter into a letter and a mark.
    """
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    for token, number in tokenizer.get_vocab().items():
        ends[number] = token.endswith("</w>")

    def encode(words: list[str]) -> Iterator[Sequence[int]]:
        split = [m.groups() if (m := PLAIN_WORD.fullmatch(w)) and m[1].isalpha() and m[1].lower().isalpha()
                 and unicodedata.is_normalized("NFC", w) else None for w in words]
        parts = list(dict.fromkeys(part for pair in split if pair for part in pair if part))
        found: dict[str, list[int]] = {"": []}
        if parts:
            ids = np.array(tokenizer.encode_batch_fast([" ".join(parts)], add_special_tokens=False)[0].ids)
            cuts = [0, *(np.flatnonzero(ends[ids]) + 1).tolist()]
            if len(cuts) != len(parts) + 1:
                raise ValueError("this tokenizer does not end every word with its sign")
            ids = ids.tolist()
            found |= {part: ids[a:b] for part, a, b in zip(parts, cuts, cuts[1:])}
        alone = iter(tokenizer.encode_batch_fast([w for w, pair in zip(words, split) if not pair], add_special_tokens=False))
        return (found[pair[0]] + found[pair[1]] if pair else next(alone).ids for pair in split)

    return encode


class WordIds:
    """The ids of words, learned once in each Python worker and kept for its later tasks."""

    def __init__(self, vocabulary: str):
        self.vocabulary, self._table = vocabulary, None

    def table(self) -> PieceTable:
        if self._table is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer
            self._table = PieceTable(word_encoder(Tokenizer.from_str(self.vocabulary)))
        return self._table


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW, text: str = "text",
                  doc_id: str = "doc_id") -> DataFrame:
    """Pieces of at most ``window`` tokens: ``start`` and ``length`` in the document's ids, their
    CRC-32 as little-endian unsigned 32-bit numbers, and the document's number of ids.

    The tokenizer must drop white space, as then every word is encoded by itself,
    and mark word ends with ``</w>``.  A null text is empty and has the end's id alone.
    Repeated rows are cut each by itself; other columns are left out.
    """
    id_field = docs.schema[doc_id].dataType.simpleString()
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(WordIds(file.read()))  # vocabulary-sized

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value.table()
        for batch in batches:
            for part in text_slices(batch, "_text", 8 << 20):
                words = pc.ascii_split_whitespace(part.column("_text"))
                ends = words.offsets.to_numpy() - words.offsets[0].as_py()
                coded = words.flatten().dictionary_encode()
                distinct = coded.dictionary.to_pylist()
                table.learn(distinct)
                rows = np.fromiter(map(table.rows.__getitem__, distinct), np.int64, len(distinct))
                ids, counts = table.ids(rows[coded.indices.to_numpy()])
                ends = np.concatenate([[0], np.cumsum(counts)])[ends].tolist()
                ids = ids.astype("<u4")
                out: list[tuple] = []
                for row, (a, b) in enumerate(zip(ends, ends[1:])):
                    whole = np.append(ids[a:b], np.uint32(end_id))
                    out += [(row, at, len(whole[at:at + window]), zlib.crc32(whole[at:at + window].tobytes()), len(whole))
                            for at in range(0, len(whole), window)]
                columns = np.array(out, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays([part.column("_id").take(pa.array(columns[0])),
                                                  *map(pa.array, columns[1:])],
                                                 ["_id", "start", "length", "ids_crc32", "doc_tokens"])

    return (docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
            .mapInArrow(pieces, f"_id {id_field}, {PIECE_SCHEMA}").withColumnRenamed("_id", doc_id))


def pack(pieces: DataFrame, window: int = WINDOW, key: str = "doc_id") -> DataFrame:
    """``pieces`` (with ``length`` from 1 to ``window``) with their ``sequence_id`` and ``offset``.

    Sequences are gapless from offset 0 on.  Pieces of one length are
    interchangeable; ``key`` and ``start`` decide their order, so repeated rows
    may swap places.
    """
    pieces = pieces.checkpoint()  # counted first, then placed
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = np.array(plan_windows(counts, window), np.int64).reshape(-1, 5)
    place = plan[:, 0] * (1 << 44) + plan[:, 1]
    order = np.argsort(place)
    shared = pieces.sparkSession.sparkContext.broadcast((place[order], plan[order]))
    hashed = F.xxhash64(key, "start")
    numbered = number_rows(pieces.withColumn("_hash", hashed), ["length"], F.shiftright("_hash", 56),
                           [F.col("_hash"), F.col(key), F.col("start")], "_rank").drop("_hash")

    def place_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts, rows = shared.value
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("_rank").to_numpy()
            row = rows[np.searchsorted(starts, length * (1 << 44) + rank, "right") - 1].T
            after = rank - row[1]
            kept = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(row[2] + after // row[4]),
                 pa.array(row[3] + after % row[4] * length)], [*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place_pieces, f"{schema}, sequence_id long, offset long")
