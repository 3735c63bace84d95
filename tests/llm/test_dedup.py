"""Deduplication and removal of repeats against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, near_dedup, repeats

SCHEMA = "doc_id long, text string, source string, kept string, shard int"  # own columns with clashing names


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], SCHEMA)


TEXTS = ["a b  c", "abc", "a\tbc", None, "", " ", "other text", "long, " * 5_000, "long," * 5_000, "é b", "éb"]


@pytest.mark.parametrize("weak_hash", [False, True])
def test_exact_groups(spark, weak_hash):
    # A hash that clashes for all chunks of one length must not join different texts.
    options = {"chunk_hash": lambda c: F.length(c).cast("long")} if weak_hash else {}
    found = {r["doc_id"]: r for r in exact_dedup.duplicate_groups(_docs(spark, [*TEXTS, "abd"]), **options).collect()}
    groups = [{0, 1, 2}, {3, 4, 5}, {6}, {7, 8}, {9, 10}, {11}]
    for group in groups:
        assert {i for i in found if found[i]["keep_id"] == found[min(group)]["keep_id"]} == group
        assert [i for i in group if found[i]["kept"]] == [found[min(group)]["keep_id"]]
        assert all(found[i]["group_size"] == len(group) for i in group)
    assert found[0]["kept"] and found[5]["kept"] and found[7]["kept"] and found[9]["kept"]


def test_exact_groups_keep_one_repeated_row(spark):
    rows = _docs(spark, ["same"]).union(_docs(spark, ["same"])).union(_docs(spark, []))
    assert [r["kept"] for r in exact_dedup.duplicate_groups(rows).collect()].count(True) == 1
    assert exact_dedup.duplicate_groups(_docs(spark, [])).count() == 0


def test_close_pairs_match_brute_force():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 40, np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40, np.uint64)) for _ in range(12))]))
    for radius in (1, 2, 3, 5):
        found = {(int(a), int(b)) for i, j in near_dedup.within_radius(values.view(np.int64), radius) for a, b in zip(i, j)}
        wanted = {(i, j) for i in range(len(values)) for j in range(i) if int(values[i] ^ values[j]).bit_count() <= radius}
        assert found == wanted


def test_near_links_when_buckets_are_split(spark):
    rng = random.Random(3)
    values = {0}
    while len(values) < 300:  # a crowd around zero and some strangers
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) if rng.random() < .8 else rng.getrandbits(64))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "value long")
    root = {v: v for v in signed}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in signed:
        for b in signed:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 3:
                root[max(find(a), find(b))] = min(find(a), find(b))
    links = near_dedup.near_links(frame, radius=3, bucket=16, most=40)
    found = {r["node"]: r["root"] for r in near_dedup.connected_components(links).collect()}
    assert all(found.get(v, v) == find(v) for v in signed)


def test_near_duplicates_of_odd_rows(spark):
    words = " ".join(f"word{i}" for i in range(400))
    rows = _docs(spark, [None, "", "one", words, words.upper(), words.replace("word7 ", "w ")])
    found = {r["doc_id"]: r for r in near_dedup.near_duplicates(rows.union(rows.limit(0))).collect()}
    assert found[0]["fingerprint"] == 0 and found[1]["component_id"] == 0 and not found[1]["kept"]
    assert found[4]["component_id"] == 3 and found[2]["kept"] and found[3]["kept"]
    assert near_dedup.near_duplicates(rows.limit(0)).count() == 0


def _brute(texts, least):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + least] for d in data for i in range(len(d) - least + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - least + 1):
            if seen[d[i:i + least]] > 1:
                gone[i:i + least] = True
        out.append((bytes(np.frombuffer(d, np.uint8)[~gone]), int(gone.sum())))
    return out


@pytest.mark.parametrize("limits", [{}, {"most_anchor_bytes": 60, "block_bytes": 500}])
def test_repeats_match_brute_force(spark, limits):
    rng = random.Random(5)
    passages = ["".join(rng.choice("abcdé \n") for _ in range(rng.randint(10, 60))) for _ in range(6)]
    texts = [None, "", "a" * 100, "xy" * 40, passages[0]]
    texts += ["".join(rng.choice([*passages, "".join(rng.choice("abcdefghij") for _ in range(25))])
                      for _ in range(rng.randint(1, 5))) for _ in range(60)]
    found = repeats.remove_repeats(_docs(spark, texts), least=20, **limits).orderBy("doc_id").collect()
    assert [(bytes(r["kept"]), r["n_removed"]) for r in found] == _brute(texts, 20)


def test_repeated_passages_by_words(spark):
    """Shared passages of 51 words go, those of 50 stay."""
    rng = random.Random(6)

    def word():
        return "".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6)))

    def own():
        return " ".join(f"{word()}{rng.randrange(10**6)}" for _ in range(20))

    passages = [" ".join(word() for _ in range(n)) for n in (51, 50, 90, 30, 51)]
    texts = [f"{own()} {p} {own()}" for p in passages for _ in range(3)] + [None, "", f"{passages[2]} {passages[2]}"]
    cut = repeats.remove_repeats(_docs(spark, texts), least=60, least_words=51, whole_characters=True).orderBy("doc_id")
    found = [bytes(r["kept"]).decode() for r in cut.collect()]
    for i, text in enumerate(texts[:15]):
        passage = passages[i // 3]
        assert (passage in found[i]) == (len(passage.split()) <= 50)
        assert text.startswith(found[i][:30]) and text.endswith(found[i][-30:])
    assert [t.strip() for t in found[15:]] == ["", "", ""]


def test_repeats_leave_whole_characters(spark):
    texts = ["é" + "b" * 30 + "éx", "à" + "b" * 30 + "ày"]
    for row in repeats.remove_repeats(_docs(spark, texts), least=20, whole_characters=True).collect():
        assert bytes(row["kept"]).decode() in ("ééx", "àày")
    assert repeats.remove_repeats(_docs(spark, []), least=20).count() == 0
