"""Language-model scores from all ways to cut a text into subwords.

The pieces of an existing vocabulary get unigram probabilities from the training
texts.  A word's probability is the sum over every segmentation into pieces,
computed in log space by forward recursion; a text's is the product over its words
and one end mark.  Bytes are pieces too, so every word has a segmentation.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import text_slices

# Few pieces have more bytes; they are looked for only where a word goes on like one of them.
USUAL_LENGTH = 16
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SLOT_BITS = 20
END = ""  # the end mark among the words; no word is empty
# This many of the most frequent words are sent to every task; rarer ones are joined.
COMMON_WORDS = 200_000
# Longer words, such as whole texts in scripts without blanks, are scored one at a time.
LONG_WORD = 1_000
STRETCH = 1 << 16  # bytes of a long word whose pieces are held at once
SMOOTHING = 0.1


def read_pieces(path: str) -> list[bytes]:
    """The vocabulary of a sentencepiece model, most frequent first; a leading blank starts a word."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [model.id_to_piece(i).replace("▁", " ").encode() for i in range(len(model))
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    kept = [p for p in plain if b" " not in p[1:]]
    return list(dict.fromkeys([*kept, *(bytes([b]) for b in range(256))]))


def _log_add(a: float, b: float) -> float:
    low, high = (a, b) if a < b else (b, a)
    return high + math.log1p(math.exp(low - high))


class Lattice:
    """Log probabilities of words under unigram probabilities of pieces."""

    def __init__(self, pieces: list[bytes], log_p: np.ndarray):
        self.log_p, self.longest = log_p, max(map(len, pieces))
        self.hashes = np.array([self._hash(p) for p in pieces], np.uint64)
        # A slot holds a piece whose hash leads to it, and each piece the next one of its slot.
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.following = np.full(len(pieces), -1, np.int32)
        for piece, slot in enumerate((self.hashes >> np.uint64(64 - SLOT_BITS)).tolist()):
            self.following[piece], self.slots[slot] = self.slots[slot], piece
        self.begins_long = np.zeros(1 << SLOT_BITS, bool)
        for piece in pieces:
            if len(piece) > USUAL_LENGTH:
                self.begins_long[self._hash(piece[:USUAL_LENGTH]) >> (64 - SLOT_BITS)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        h = 0
        for byte in piece:
            h = (h + byte + 1) * int(MULTIPLIER) & (2**64 - 1)
        return h

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose hash is that of a piece, and the pieces."""
        piece = self.slots[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        rows = np.flatnonzero(piece >= 0)
        piece = piece[rows]
        while (other := np.flatnonzero((piece >= 0) & (self.hashes[piece] != hashes[rows]))).size:
            piece[other] = self.following[piece[other]]
        return rows[piece >= 0], piece[piece >= 0]

    def _arcs(self, text: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(from, to, words, pieces): the words that have a piece there, for all substrings by their start."""
        width = text.shape[1]
        columns = np.ascontiguousarray(text.T)
        for start in range(width):
            hashes = np.zeros(len(text), np.uint64)
            last = min(width, start + self.longest)
            usual = min(last, start + USUAL_LENGTH)
            for end in range(start + 1, usual + 1):
                hashes = (hashes + columns[end - 1]) * MULTIPLIER
                yield start, end, *self._find(hashes)
            if last > usual:
                words = np.flatnonzero(self.begins_long[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)])
                hashes = hashes[words]
                for end in range(usual + 1, last + 1 if words.size else 0):
                    hashes = (hashes + columns[end - 1][words]) * MULTIPLIER
                    rows, piece = self._find(hashes)
                    yield start, end, words[rows], piece

    def _batches(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Words of similar length as padded rows of bytes, with a blank in front; long words are left out."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        order = np.argsort(lengths, kind="stable")
        order = order[lengths[order] <= LONG_WORD + 1]
        at = 0
        while at < len(order):
            # up to 2 ** 20 cells, and no row more than twice as long as another
            longest = min(2 * lengths[order[at]], lengths[order[-1]])
            end = min(int(np.searchsorted(lengths[order], longest, "right")), at + max(1, (1 << 20) // int(longest)))
            rows = order[at:end]
            width = int(lengths[rows[-1]])
            joined = b"".join((b" " + words[r]).ljust(width, b"\0") for r in rows.tolist())
            yield rows, lengths[rows], np.frombuffer(joined, np.uint8).reshape(-1, width).astype(np.uint64) + np.uint64(1)
            at = end

    def _forward(self, text: np.ndarray, arcs: list | None = None) -> np.ndarray:
        ahead = np.full((text.shape[1] + 1, len(text)), -np.inf)
        ahead[0] = 0
        for start, end, rows, piece in self._arcs(text):
            ahead[end, rows] = np.logaddexp(ahead[end, rows], ahead[start, rows] + self.log_p[piece])
            if arcs is not None:
                arcs.append((start, end, rows, piece))
        return ahead

    def _pieces_from(self, word: bytes, begin: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(starts, ends, pieces) of all pieces that start in one stretch of a long word, by their start."""
        stop = min(len(word), begin + STRETCH)
        text = np.frombuffer(word[begin:stop + self.longest], np.uint8).astype(np.uint64) + np.uint64(1)
        hashes, found = np.zeros(stop - begin, np.uint64), []
        for length in range(1, min(self.longest, len(text)) + 1):
            hashes = hashes[:len(text) - length + 1]  # later starts have no room for so long a piece
            hashes = (hashes + text[length - 1:length - 1 + len(hashes)]) * MULTIPLIER
            starts, piece = self._find(hashes)
            found.append((starts + begin, starts + begin + length, piece))
        starts, ends, pieces = map(np.concatenate, zip(*found))
        order = np.argsort(starts, kind="stable")
        return starts[order], ends[order], pieces[order]

    def _forward_long(self, word: bytes) -> array:
        ahead = array("d", [-math.inf]) * (len(word) + 1)
        ahead[0] = 0.0
        for begin in range(0, len(word), STRETCH):
            starts, ends, pieces = self._pieces_from(word, begin)
            for start, end, log_p in zip(starts.tolist(), ends.tolist(), self.log_p[pieces].tolist()):
                ahead[end] = _log_add(ahead[end], ahead[start] + log_p)
        return ahead

    def _counts_long(self, word: bytes) -> np.ndarray:
        """``expected_counts`` of one long word."""
        counts, ahead = np.zeros(len(self.log_p)), np.frombuffer(self._forward_long(word))
        behind = array("d", [-math.inf]) * (len(word) + 1)
        behind[-1] = 0.0
        for begin in reversed(range(0, len(word), STRETCH)):
            starts, ends, pieces = self._pieces_from(word, begin)
            log_p = self.log_p[pieces]
            for start, end, step in zip(starts[::-1].tolist(), ends[::-1].tolist(), log_p[::-1].tolist()):
                behind[start] = _log_add(behind[start], step + behind[end])
            share = np.exp(ahead[starts] + log_p + np.frombuffer(behind)[ends] - ahead[-1])
            counts += np.bincount(pieces, share, len(counts))
        return counts

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """Natural logarithm of the probability of each word."""
        scores = np.zeros(len(words))
        for row, word in enumerate(words):
            if len(word) > LONG_WORD:
                scores[row] = self._forward_long(b" " + word)[-1]
        for rows, lengths, text in self._batches(words):
            scores[rows] = self._forward(text)[lengths, np.arange(len(rows))]
        return scores

    def expected_counts(self, words: list[bytes], weights: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all segmentations by their probability."""
        counts = np.zeros(len(self.log_p))
        for word, weight in zip(words, weights.tolist()):
            if len(word) > LONG_WORD:
                counts += weight * self._counts_long(b" " + word)
        for rows, lengths, text in self._batches(words):
            arcs: list = []
            ahead = self._forward(text, arcs)
            total = ahead[lengths, np.arange(len(rows))]
            behind = np.full(ahead.shape, -np.inf)
            behind[lengths, np.arange(len(rows))] = 0
            share, of = weights[rows], []
            for start, end, row, piece in reversed(arcs):
                step = self.log_p[piece] + behind[end, row]
                of.append(np.exp(ahead[start, row] + step - total[row]) * share[row])
                behind[start, row] = np.logaddexp(behind[start, row], step)
            if arcs:
                counts += np.bincount(np.concatenate([a[3] for a in reversed(arcs)]), np.concatenate(of), len(counts))
        return counts


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words with A-Z in lower case, and the row each is from."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    rows, words = pc.list_parent_indices(split), pc.list_flatten(split)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled), rows.filter(filled).to_numpy()


def count_words(texts: DataFrame, text: str) -> DataFrame:
    """``word`` and ``n`` over whole texts; the empty word stands for the end of each text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", 16 << 20):
                found = pc.value_counts(words_of(part.column("_text"))[0])
                yield pa.RecordBatch.from_arrays([found.field("values"), found.field("counts")], ["word", "n"])
            yield pa.RecordBatch.from_pydict({"word": [END], "n": pa.array([len(batch)], pa.int64())})

    return (texts.select(F.coalesce(F.col(text), F.lit("")).alias("_text")).mapInArrow(count, "word string, n long")
            .filter("n > 0").groupBy("word").agg(F.sum("n").alias("n")))


def least_common(counts: DataFrame, most: int) -> int:
    """An ``n`` that at most ``most`` words reach.

    Words of about equal frequency are taken or left together, so only a few thousand
    group sizes reach the driver.
    """
    groups = (counts.groupBy(F.floor(F.log2("n") * 64).alias("about"))
              .agg(F.count(F.lit(1)).alias("words"), F.min("n").alias("least")).collect())
    least, taken = 1 << 62, 0
    for group in sorted(groups, key=lambda g: -g.about):
        if taken + group.words > most:
            break
        least, taken = group.least, taken + group.words
    return least


def learn_pieces(counts: DataFrame, pieces: list[bytes], rounds: int = 3) -> tuple[np.ndarray, float]:
    """Natural log probabilities of the pieces and of the end mark, by expectation maximisation.

    The vocabulary's own order is the first guess (frequency falling with rank).
    Every round runs over all counted words; only one number per piece comes back.
    """
    ends = (counts.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first())[0]
    log_p = -np.log(np.arange(len(pieces)) + 10.0)
    log_p -= np.logaddexp.reduce(log_p)
    log_end = 0.0
    for _ in range(rounds):
        shared = counts.sparkSession.sparkContext.broadcast((pieces, log_p))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice, total = Lattice(*shared.value), np.zeros(len(shared.value[0]))
            for batch in batches:
                words = batch.column("word").cast(pa.binary()).to_pylist()
                total += lattice.expected_counts(words, batch.column("n").to_numpy().astype(float))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["piece", "n"])

        found = (counts.filter(F.col("word") != END).mapInArrow(expect, "piece long, n double")
                 .groupBy("piece").agg(F.sum("n").alias("n")).collect())
        used = np.full(len(pieces), SMOOTHING)
        for row in found:
            used[row.piece] += row.n
        whole = used.sum() + ends + SMOOTHING
        log_p, log_end = np.log(used / whole), float(np.log((ends + SMOOTHING) / whole))
    return log_p, log_end


def score_documents(docs: DataFrame, training: DataFrame, pieces: list[bytes], text: str = "text",
                    doc_id: str = "doc_id", common: int = COMMON_WORDS, rounds: int = 3) -> DataFrame:
    """One row per document: ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``score`` is the log10 probability of the whole text under the lattice model;
    ``base_score`` that of a smoothed unigram model of whole words, for comparison.
    Both learn from all of ``training``.  A null or empty text has only its end
    mark.  Repeated rows and null ids are scored like any other.
    """
    sc = docs.sparkSession.sparkContext
    id_type = docs.schema[doc_id].dataType.simpleString()
    counts = count_words(training, text).checkpoint()
    size = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("distinct")).first()
    log_p, log_end = learn_pieces(counts, pieces, rounds)
    short = F.octet_length("word") <= LONG_WORD
    is_sent = (F.col("word") == END) | (short & (F.col("n") >= least_common(counts.filter(short), common)))
    frequent = counts.filter(is_sent).collect()  # at most ``common`` short words and the end mark
    shared = sc.broadcast((pieces, log_p, [r.word for r in frequent], np.array([r.n for r in frequent], float)))
    whole = size.tokens + SMOOTHING * (size.distinct + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, log_p, known, known_n = shared.value
        lattice, known = Lattice(names, log_p), pa.array(known, pa.string())
        known_n = np.append(known_n, 0.0)
        for batch in batches:
            for part in text_slices(batch, "_text", 16 << 20):
                words, rows = words_of(part.column("_text"))
                words = words.dictionary_encode()
                distinct, codes = words.dictionary, words.indices.to_numpy()
                scores = lattice.word_scores(distinct.cast(pa.binary()).to_pylist())
                at = pc.fill_null(pc.index_in(distinct, known), len(known)).to_numpy()
                n, rare = known_n[at], at == len(known)
                base = np.where(rare, 0.0, np.log10((n + SMOOTHING) / whole))
                end_n = known_n[pc.fill_null(pc.index_in(pa.array([END]), known), len(known)).to_numpy()][0]
                of = len(part)
                is_rare = rare[codes]
                starts = np.searchsorted(rows[is_rare], np.arange(of + 1))
                rest = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), distinct.take(pa.array(codes[is_rare])))
                yield pa.RecordBatch.from_arrays(
                    [part.column("_id"), pa.array(np.bincount(rows, minlength=of) + 1),
                     pa.array(np.bincount(rows[~is_rare], minlength=of) + int(end_n > 0)),
                     pa.array(np.bincount(rows, base[codes], of) + np.log10((end_n + SMOOTHING) / whole)),
                     pa.array((np.bincount(rows, scores[codes], of) + log_end) / np.log(10)), rest],
                    ["_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    scored = (docs.select(F.col(doc_id).alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
              .mapInArrow(score, f"_id {id_type}, n_tokens long, n_known long, base_score double, score double, "
                                 "rare array<string>")
              .withColumn("_row", F.monotonically_increasing_id()).checkpoint())
    rest = scored.select("_row", F.explode("rare").alias("word"))
    if len(frequent) == size.distinct:  # every training word was sent: the rest are new
        rest = rest.withColumn("n", F.lit(None).cast("long"))
    else:
        rest = rest.join(counts.filter(~is_sent), "word", "left")
    n = F.coalesce("n", F.lit(0))
    rest = rest.groupBy("_row").agg(F.count("n").alias("more_known"),
                                    F.sum(F.log10((n + SMOOTHING) / F.lit(float(whole)))).alias("more_base"))
    return (scored.drop("rare").join(rest, "_row", "left")
            .select(F.col("_id").alias(doc_id), "n_tokens",
                    (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
                    F.lit(int(size.tokens)).cast("long").alias("train_tokens"),
                    (F.col("base_score") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"), "score"))
