"""Spelling groups against brute force, on words made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from tessera.llm import spellings

SCHEMA = "doc_id long, text string, word string, n int, id string"  # own columns with clashing names


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], SCHEMA)


def _one_letter_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and a[same + (len(a) == len(b)):] == b[same + 1:]


def _brute(counts, times=10):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if _one_letter_apart(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (best if best and counts[best] >= times * n else None, len(near))
    out = set()
    for word, (form, near) in rows.items():
        root = word
        while rows[root][0]:
            root = rows[root][0]
        out.add((word, form, root, counts[word], near, counts.get(form)))
    return out


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    counts = {"é" * 9: 3000, "é" * 10: 250, "é" * 11: 20, "a": 5, "b": 50, "ab": 500}  # a chain of forms; words under an edit's size
    for _ in range(40):
        word = "".join(rng.choice("abàÿ") for _ in range(rng.randint(6, 9)))
        counts[word] = rng.choice([300, 400])
        for _ in range(12):
            i, letter = rng.randrange(len(word)), rng.choice("abàÿ")
            counts.setdefault(rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]]),
                              rng.choice([2, 30, 40]))
    rows = spark.createDataFrame([*counts.items(), (None, 7)], "word string, n long")
    assert {tuple(r) for r in spellings.spelling_groups(rows).collect()} == _brute(counts)


def test_neighbours_that_meet_at_the_end_of_a_batch(spark):
    """Made-up words, read few at a time, so that many neighbours stand last in their batch."""
    rng = random.Random(2)
    counts = {"".join(rng.choice("ab") for _ in range(rng.randint(7, 10))): rng.choice([2, 30, 400]) for _ in range(250)}
    rows = spark.createDataFrame([*counts.items()], "word string, n long")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, "3")
    try:
        assert {tuple(r) for r in spellings.spelling_groups(rows).collect()} == _brute(counts)
    finally:
        spark.conf.set(size, usual)


def test_very_long_words_that_share_their_start(spark):
    long = "".join(random.Random(1).choice("abcdefgh") for _ in range(50_000))
    rows = spark.createDataFrame([(long, 100), (long[:30_000] + long[30_001:], 2), (long[:10] + "z" + long[10:], 3),
                                  ("a" * 3_000, 50), ("a" * 3_001, 2)], "word string, n long")
    found = {r["n"]: r for r in spellings.spelling_groups(rows).collect()}
    assert found[100]["n_near"] == 2 and found[3]["form_n"] == 100 and found[50]["n_near"] == 1


def test_counted_words(spark):
    texts = [None, "", "short Letters1letters LETTERS", "ÉLÉMENTS éléments", "Letters " * 200, "x" * 100_000, "x" * 100_000]
    wanted = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]+", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i}:{run}".encode())
            run = run[:h % len(run)] + run[h % len(run) + 1:] if h % 3 == 0 else run
            wanted[run] += len(run) >= 7
    found = {r["word"]: r["n"] for r in spellings.word_counts(_docs(spark, texts), slip_every=3).collect()}
    assert found == {w: n for w, n in wanted.items() if n >= 2}


def test_no_words(spark):
    assert spellings.spelling_groups(spellings.word_counts(_docs(spark, []))).count() == 0
    assert spellings.spelling_groups(_docs(spark, ["a"]).select(F.lit("lonely").alias("word"), F.lit(1).alias("n"))).count() == 1


def test_trie_edges_are_looked_up_where_they_lie(spark):
    edges, _ = spellings.trie(spark.createDataFrame([(0, "lantern"), (1, "lanterns"), (2, "lancers")], "id long, word string"))
    try:
        plan = edges.groupBy("node").count()._jdf.queryExecution().executedPlan().toString()
        assert "Exchange" not in plan.split("InMemoryRelation")[0] and edges.count() > 0
    finally:
        edges.unpersist()
