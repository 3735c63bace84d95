"""Tokenisation, packing, sharding and scoring, on rows made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import byte_pairs, fingerprints, lattice, packing, quality, queries, quotations, shards
from tessera.llm.pieces import PieceTable

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "don't  stop\n\n\nnow'll 123abc...", "\n\n\nb", "日本語" * 40, "\U00031350x <|endoftext|>",
       "x" * 500, " " * 300 + "y", "a'l" * 60]


def test_bytes_round_trip_in_small_chunks(spark):
    ranks = byte_pairs.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(2)
    texts = ODD + ["".join(rng.choice(["ab", " ", "  ", "\n", "'s", "'ll", "12", "!", "é"]) for _ in range(200)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_pairs.decode(byte_pairs.encode(docs, ranks, chunk_chars=40, overlap=12), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["ids"] == whole.encode_ordinary(text) and bytes(row["decoded"]).decode() == text


def test_plan_is_best_fit_decreasing():
    rng = random.Random(4)
    for _ in range(60):
        sizes = Counter(rng.randint(1, 50) for _ in range(rng.randint(1, 120)))
        rooms = []  # piece by piece
        for length in sorted(sizes.elements(), reverse=True):
            fitting = [r for r in rooms if r >= length]
            room = min(fitting) if fitting else 50
            if fitting:
                rooms.remove(room)
            rooms.append(room - length)
        filled, placed = Counter(), Counter()
        plan = sorted(packing.plan_windows(dict(sizes), 50))
        for k, (length, first, window, offset, each) in enumerate(plan):
            end = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else sizes[length]
            for piece in range(end - first):
                filled[window + piece // each] += length
                placed[length] += 1
        assert placed == sizes and sorted(50 - f for f in filled.values()) == sorted(rooms)


def test_packed_pieces_fill_sequences_without_gaps(spark):
    docs = spark.createDataFrame([*enumerate(ODD), (3, ODD[3]), (None, "word " * 5_000)], "doc_id long, text string")
    pieces = packing.pack(packing.cut_documents(docs, f"{FOLDER}/word_bpe_49k.json", end_id=1)).toPandas()
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert (rows["offset"] == rows["length"].cumsum() - rows["length"]).all() and rows["length"].sum() <= 2048
    assert pieces.groupby("doc_id", dropna=False)["start"].count().sum() == len(ODD) + 1 + 3
    assert packing.pack(packing.cut_documents(docs.limit(0), f"{FOLDER}/word_bpe_49k.json", end_id=1)).count() == 0


def test_shards_have_the_mixture(spark):
    rows = spark.range(3_001).select(F.col("id").alias("doc_id"), F.lit(9).alias("shard"), F.when(
        F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 > 0, F.concat(F.lit("s"), F.col("id") % 7)).alias("source"))
    found = shards.interleaved_shards(rows, 8).toPandas()
    sizes = found.groupby("shard").size()
    assert len(found) == 3_001 and sizes.max() - sizes.min() <= 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    mixture = found.groupby(["source", "shard"], dropna=False).size().unstack()
    assert (mixture.max(axis=1) - mixture.min(axis=1)).max() <= 2
    assert shards.interleaved_shards(rows.limit(0), 8).count() == 0


def test_lattice_sums_all_segmentations():
    pieces = [b" a", b"b", b"ab", b" ab", b"a", b" ", b"ba"]
    p = np.array([.2, .1, .15, .05, .2, .1, .2])
    model = lattice.Lattice(pieces, np.log(p))

    def total(rest: bytes) -> float:
        return 1.0 if not rest else sum(q * total(rest[len(s):]) for s, q in zip(pieces, p) if rest.startswith(s))

    words = [b"ab", b"abab", b"b", b"abbaab" * 3]
    assert np.allclose(np.exp(model.word_scores(words)), [total(b" " + w) for w in words])
    used = model.expected_counts(words, np.ones(4))
    assert np.isclose((used * [len(s) for s in pieces]).sum(), sum(len(w) + 1 for w in words))


def test_long_words_score_like_short_ones(monkeypatch):
    pieces = lattice.read_pieces(f"{FOLDER}/piece_bpe_32k.model")
    log_p = -np.log(np.arange(len(pieces)) + 10.0)
    model, rng = lattice.Lattice(pieces, log_p), random.Random(5)
    words = ["".join(rng.choice(["the", "ing", "日本", "ü", "x", "и"]) for _ in range(n)).encode() for n in (1, 30, 200)]
    scores, counts = model.word_scores(words), model.expected_counts(words, np.array([1.0, 2.0, 3.0]))
    monkeypatch.setattr(lattice, "LONG_WORD", 0)  # every word goes the way of the long ones,
    monkeypatch.setattr(lattice, "STRETCH", 37)   # in many stretches
    assert np.allclose(model.word_scores(words), scores)
    assert np.allclose(model.expected_counts(words, np.array([1.0, 2.0, 3.0])), counts)


def test_long_pieces_count():
    pieces = lattice.read_pieces(f"{FOLDER}/piece_bpe_32k.model")
    long = [p for p in pieces if len(p) > 16]
    assert len(long) == 20
    letters = [bytes([b]) for b in range(256)]
    model = lattice.Lattice([*letters, *long], np.full(256 + len(long), -3.0))

    def total(rest: bytes) -> float:
        return 1.0 if not rest else np.exp(-3) * (total(rest[1:]) + sum(total(rest[len(s):]) for s in long if rest.startswith(s)))

    words = [p.strip() + end for p in long for end in (b"", b"x", long[0].strip())]
    assert np.allclose(model.word_scores(words), [np.log(total(b" " + w)) for w in words])


def test_scores_do_not_depend_on_which_words_are_sent(spark):
    texts = ["the cat sat", "The cat  ran", None, "", "a dog sat down", "x" * 3_000]
    docs = spark.createDataFrame([*enumerate(texts), (None, "the cat")], "doc_id long, text string")
    pieces = lattice.read_pieces(f"{FOLDER}/piece_bpe_32k.model")
    few, all_words = (sorted(map(str, lattice.score_documents(docs, docs.filter("doc_id < 3"), pieces, common=n)
                                 .withColumn("base_score", F.round("base_score", 9)).collect())) for n in (2, 1_000))
    assert few == all_words and len(few) == 7


def test_junk_is_more_surprising_than_held_out_text(spark):
    rng = random.Random(6)
    words = ["the", "house", "river", "stone", "walks", "under", "green", "light"]
    good = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(80)]
    rows = [(i, t, "en") for i, t in enumerate(good)] + [(100, "@@ ZX!! " * 40, "en"), (101, None, None), (102, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1, None) for i in range(80)], "doc_id long, quality int, toxic int")
    scored = quality.score(docs, quality.train(docs.filter("doc_id < 40")))
    verdicts = {r["doc_id"]: r["kept"] for r in quality.judge(scored, quality.thresholds(scored, labels)).collect()}
    assert not verdicts[100] and verdicts[101] and verdicts[102] and sum(verdicts[i] for i in range(40, 80)) >= 39


def test_clean_text_without_label_is_kept(spark, scratch):
    rng = random.Random(8)
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    text = lambda: " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(150))
    rows = [(i, text(), "en") for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = {r["doc_id"] for r in queries.quality_verdicts(spark, scratch).filter("kept").collect()}
    assert sum(i in kept for i in range(100, 200)) >= 94


def test_fingerprint_search_matches_brute_force(spark):
    rng = random.Random(7)
    base = [rng.getrandbits(128) for _ in range(20)]
    values = {b ^ sum(1 << rng.randrange(128) for _ in range(k)) for b in base for k in range(5)}
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame = spark.createDataFrame([(signed(v >> 64), signed(v & (2**64 - 1))) for v in values], "high long, low long")
    found = fingerprints.find_close(frame, frame, radius=3).count()
    assert found == sum((a ^ b).bit_count() <= 3 for a in values for b in values)


def test_next_row_of_repeated_null_and_distant_ids(spark):
    ids = [None, None, 10**15, *range(40), *[20] * 60]
    docs = spark.createDataFrame([(i, f"text {k}") for k, i in enumerate(ids)], "doc_id long, text string")
    for size in (7, 1_000):
        rows = fingerprints.with_next(docs, "doc_id", "text", range_rows=size).orderBy("row").collect()
        assert [r["id"] for r in rows] == sorted((i for i in ids if i is not None), reverse=True) + [None, None]
        assert [(r["next_row"], r["next_id"], r["next_text"]) for r in rows] == [
            (r["row"], r["id"], r["text"]) for r in [*rows[1:], rows[0]]]
        assert max(Counter(r["row"] >> 32 for r in rows).values()) <= 3 * size
    assert fingerprints.with_next(docs.limit(0), "doc_id", "text").count() == 0


def test_every_document_has_one_row_of_fingerprints(spark, scratch):
    rows = [(5, "one two three"), (5, "four five six"), (4, "seven"), (None, "eight"), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = queries.fingerprint_likeness(spark, scratch).collect()
    assert Counter((r["doc_id"], r["n_chars"]) for r in found) == Counter((i, len(t or "")) for i, t in rows)


def test_gathering_ids_takes_little_more_room_than_the_ids():
    table = PieceTable(lambda words: [[ord(c) for c in w] for w in words])
    table.learn(["abcd", "", "e"])
    rows = np.tile([0, 2, 1, 0], 300_000)
    tracemalloc.start()
    try:
        ids, counts = table.ids(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert bytes(ids[-9:].astype(np.uint8)) == b"abcdeabcd" and counts[:4].tolist() == [4, 1, 0, 4] and len(ids) == 2_700_000
    assert peak < 55_000_000
    assert [len(part) for part in table.ids(rows[:0])] == [0, 0]


def test_documents_are_put_in_order_once_for_both_fingerprints(spark, scratch):
    spark.range(9).selectExpr("id doc_id", "repeat('word ', id) text").write.parquet(f"{scratch}/documents.parquet")
    plan = queries.edited_fingerprints(queries.read_documents(spark, scratch))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2  # all texts, and the first of each range


def test_replies_follow_what_they_quote(spark):
    # Messages made up for the test.
    talk = [(1, 0, "u", "Shall we meet?\nAt noon?"), (1, 1, "a", "> Shall we meet?\nYes."), (1, 2, "b", "> At noon?\nNo, later."),
            (1, 3, "u", "On Monday, a wrote:\n>> Shall we meet?\n> Yes.\nGood."), (1, 4, "u", None), (2, None, None, "> gone\nhello")]
    rows = spark.createDataFrame([*talk, talk[1]], "conv_id long, turn long, role string, text string")
    found = {(r["conv_id"], r["turn"]): r for r in quotations.rebuild(rows).collect()}
    assert len(found) == 6 and found[1, 3]["text"] == "Good." and found[1, 3]["reply_to"] == 1 and found[1, 3]["depth"] == 2
    assert found[1, 2]["reply_to"] == 0 and found[2, None]["text"] == "hello" and found[2, None]["reply_to"] is None
    assert sorted(r["position"] for k, r in found.items() if k[0] == 1) == [0, 1, 2, 3, 4]
    assert quotations.rebuild(rows.limit(0)).count() == 0


def test_repeated_lines_do_not_hide_the_quoted_message(spark):
    # Messages made up for the test.
    signature = "Kind regards from the office at the end of the long road\nOpen from nine to five"
    quote = lambda text: "> " + text.replace("\n", "\n> ")
    first, second = f"Shall we?\n{signature}", f"Ok.\n{signature}"
    talk = {0: first, 1: second, 2: f"{quote(second)}\nFine.",
            3: "Ok.", 4: "Ok.", 5: "> Ok.\nGood.", 6: f"Bring a pen.\nAnd ink.\n{signature}", 7: f"Bye.\n{signature}",
            8: f"> Bring a pen.\n{quote(signature)}\nWhy?", 5_000: f"{quote(first)}\nLate."}
    rows = spark.createDataFrame([(None, turn, text) for turn, text in talk.items()], "conv_id long, turn long, text string")
    found = {r["turn"]: r["reply_to"] for r in quotations.rebuild(rows).collect()}
    assert found == {0: None, 1: None, 2: 1, 3: None, 4: None, 5: 4, 6: None, 7: None, 8: 6, 5_000: 0}


def test_packed_ids_of_every_letter(spark):
    """Letters that the tokenizer's normalisation splits are encoded like all others."""
    letters = [chr(c) for c in range(0x80, 0x20000) if chr(c).isalpha() and not 0x3400 <= c <= 0xD7FF]
    texts = [" ".join(f"a{c}b {c}." for c in letters[at:at + 500]) for at in range(0, len(letters), 500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    path = f"{FOLDER}/word_bpe_49k.json"
    whole = Tokenizer.from_file(path)
    found = packing.cut_documents(docs, path, end_id=1, window=1 << 20).collect()
    wanted = {i: np.array([*whole.encode(t, add_special_tokens=False).ids, 1], "<u4").tobytes() for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["ids_crc32"] for r in found} == {i: zlib.crc32(ids) for i, ids in wanted.items()}


def test_quality_without_trusted_text(spark):
    docs = spark.createDataFrame([(1, "en", "some text"), (2, "en", None)], "doc_id long, lang string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    scored = quality.score_unseen(docs, labels).checkpoint()
    assert [r["kept"] for r in quality.judge(scored, quality.thresholds(scored, labels)).collect()] == [True, True]
