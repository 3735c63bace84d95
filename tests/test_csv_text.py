"""Parsing and validation of raw CSV lines, on small rows built here.

Every line, id and file name below is made up for the test.
"""

from __future__ import annotations

import datetime
import math
import re

from pyspark.sql import functions as F

from tessera.functions import csv_text
from tessera.sources import drops as D

T0 = datetime.datetime(2026, 1, 5, 8, 0)
T1 = datetime.datetime(2026, 1, 9, 8, 0)


def test_business_day(spark):
    df = spark.createDataFrame([("a/2026-02-30/x.csv",), ("a/2026-01-31/x.csv",), ("a/junk/x.csv",)], "file_name string")
    got = [r[0] for r in df.select(D.business_day()).collect()]
    assert got == [None, datetime.date(2026, 1, 31), None]
    assert df.select(D.feed_of()).first()[0] == "a"


def _split_left_to_right(line: str) -> list[str]:
    """Plain Python statement of the field rule, for comparison."""
    fields, current, inside = [], [], False
    for ch in line:
        if ch == '"':
            inside = not inside
            current.append(ch)
        elif ch == "," and not inside:
            fields.append("".join(current))
            current = []
        else:
            current.append(ch)
    fields.append("".join(current))
    return [f[1:-1] if len(f) >= 2 and f[0] == '"' and f[-1] == '"' else f for f in fields]


def test_split_matches_left_to_right_rule(spark):
    import random

    from pyspark.sql import functions as F

    from tessera.functions.csv_text import split_fields

    rng = random.Random(11)
    # Random made-up lines over a small alphabet rich in commas and quotes.
    lines = ["".join(rng.choice('ab,," ') for _ in range(rng.randint(0, 24))) for _ in range(400)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["f"]) for r in df.select("i", split_fields(F.col("line")).alias("f")).collect()}
    for i, s in enumerate(lines):
        assert got[i] == _split_left_to_right(s), s


def _int_rule(s: str):
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?[0-9]+", t) and -(2 ** 31) <= int(t) < 2 ** 31:
        return int(t)
    return None


def _double_rule(s: str):
    t = s.strip(" ")
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    if re.fullmatch(r"[+-]?NaN", t):
        return float("nan")
    if re.fullmatch(r"\+?Inf(inity)?", t):
        return float("inf")
    if re.fullmatch(r"-Inf(inity)?", t):
        return float("-inf")
    return None


def test_number_rules_match_plain_python(spark):
    import random

    from pyspark.sql import functions as F

    from tessera.functions.csv_text import parse_double, parse_int

    rng = random.Random(5)
    pieces = ["1", "0", "42", "9", ".", "e", "E", "+", "-", " ", "NaN", "Inf", "inity", "x", "2147483648", "1e400"]
    # Random made-up field texts built from number-like pieces.
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 4))) for _ in range(600)]
    texts += ["2147483647", "-2147483648", "2147483648", " 42 ", "12.5", "-0", "1e-400", "+.5", "5."]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, t string")
    rows = df.select("i", parse_int(F.col("t")).alias("n"), parse_double(F.col("t")).alias("d")).collect()
    for r in rows:
        text = texts[r["i"]]
        assert r["n"] == _int_rule(text), text
        want = _double_rule(text)
        if want is None or r["d"] is None:
            assert r["d"] is None and want is None, text
        elif math.isnan(want):
            assert math.isnan(r["d"]), text
        else:
            assert r["d"] == want, text


def test_split_keeps_unusual_text(spark):
    # Made-up lines: two carriage returns, a private-use mark, and a line separator inside quotes.
    lines = ["a,b\r\r", '"x,\ue000",\ue0001', '"p\u2028q",r', '"",""""']
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "i int, t string").orderBy("i")
    found = [r[0] for r in rows.select(csv_text.split_fields(csv_text.clean_line(F.col("t")))).collect()]
    assert found == [["a", "b\r"], ["x,\ue000", "\ue0001"], ["p\u2028q", "r"], ["", '""']]
