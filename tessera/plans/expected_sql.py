"""Plain SQL statements of what several reports and cleaning steps return.

They run on DuckDB (or any engine with the same functions) over the input tables
registered as views under their own names, and serve as independent statements
of the expected results in the tests.  Each constant is named for what it
computes; the DataFrame code in the sibling modules is what runs in production.
"""

from __future__ import annotations

CAT_COLS = [f"c{i}" for i in range(1, 23)]
NUM_COLS = [f"c{i}" for i in range(1, 8)]
CLASSIFY_COLS = [f"c{i}" for i in range(1, 22) if i != 7]
CLUSTER_COLS = [f"c{i}" for i in range(1, 7)]

TABLE_COLUMNS = {
    "cat_train": (["c0"] + CAT_COLS + ["label"], set()),
    "cat_score": (["c0"] + CAT_COLS, set()),
    "num_points": (["c0"] + NUM_COLS, set(NUM_COLS)),
    "reg_train": (["c0"] + NUM_COLS + ["target"], {"target"}),
    "reg_score": (["c0"] + NUM_COLS, set()),
}


def _nan(c: str) -> str:
    # Tested as "neither finite nor infinite": some stored NaN bit patterns are not
    # recognised by an equality or isnan test in every engine.
    return f"(NOT isfinite({c}) AND NOT isinf({c}))"


def _complete(table: str) -> str:
    cols, floating = TABLE_COLUMNS[table]
    conds = [f"{c} IS NOT NULL" for c in cols] + [f"NOT {_nan(c)}" for c in cols if c in floating]
    return " AND ".join(conds)


def _complete_rows(table: str) -> str:
    return f"SELECT * FROM {table} WHERE {_complete(table)}"


def _clean_points() -> str:
    return f"SELECT * FROM num_points WHERE {_complete('num_points')} AND " + " AND ".join(
        f"isfinite({c})" for c in NUM_COLS)


SPLIT_HASH = "CAST('0x' || substr(md5('12345:' || c0), 1, 8) AS BIGINT)"
FOLD_HASH = "CAST('0x' || substr(md5('fold:12345:' || c0), 1, 8) AS BIGINT)"

NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE {_nan(c)}) AS nans, count(*) FILTER (WHERE isinf({c})) AS infinities"
       if c in floating else "CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS infinities")
    + f" FROM {t}"
    for t, (cols, floating) in TABLE_COLUMNS.items() for c in cols)

CONSTANT_COLUMNS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, coalesce(min({c}) = max({c}), false) AS is_constant "
    f"FROM ({_complete_rows(t)})"
    for t in TABLE_COLUMNS for c in (CAT_COLS if t.startswith("cat_") else NUM_COLS))

DUPLICATE_IDS = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, c0, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows "
    f"FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY c0 HAVING sum(n) >= 2"
    for t in TABLE_COLUMNS)

COMPLETE_CAT_TRAIN = _complete_rows("cat_train")
COMPLETE_REG_TRAIN = _complete_rows("reg_train")
COMPLETE_REG_SCORE = _complete_rows("reg_score")
COMPLETE_NUM_POINTS = _complete_rows("num_points")

PREVIEW_REG_TRAIN = (f"{_complete_rows('reg_train')} ORDER BY c0, "
                     + ", ".join(NUM_COLS) + ", target LIMIT 2")

SPLIT_CAT = f"SELECT c0, {SPLIT_HASH} % 100 < 80 AS is_train FROM ({_complete_rows('cat_train')})"
SPLIT_REG = f"SELECT c0, {SPLIT_HASH} % 100 < 80 AS is_train FROM ({_complete_rows('reg_train')})"
FOLDS_CAT = (f"SELECT c0, CAST({FOLD_HASH} % 5 AS INTEGER) AS fold FROM ({_complete_rows('cat_train')}) "
             f"WHERE {SPLIT_HASH} % 100 < 80")
FOLDS_REG = (f"SELECT c0, CAST({FOLD_HASH} % 5 AS INTEGER) AS fold FROM ({_complete_rows('reg_train')}) "
             f"WHERE {SPLIT_HASH} % 100 < 80")

CLASS_BALANCE = (f"SELECT CASE WHEN {SPLIT_HASH} % 100 < 80 THEN 'train' ELSE 'test' END AS side, label, "
                 f"count(*) AS rows FROM ({_complete_rows('cat_train')}) GROUP BY ALL")


def _long(source: str, id_col: bool, cols: list[str]) -> str:
    keep = "c0, " if id_col else ""
    return (f"SELECT {keep}column_name, value FROM (UNPIVOT (SELECT {keep}{', '.join(cols)} FROM ({source})) "
            f"ON {', '.join(cols)} INTO NAME column_name VALUE value)")


def _vocabulary(cols: list[str]) -> str:
    return (f"SELECT column_name, value, CAST(row_number() OVER (PARTITION BY column_name "
            f"ORDER BY count(*) DESC, value) - 1 AS INTEGER) AS idx, count(*) AS count "
            f"FROM ({_long(_complete_rows('cat_train'), False, cols)}) GROUP BY column_name, value")


VOCABULARY_CAT = _vocabulary(CAT_COLS)

ONE_HOT_SLOTS = (
    f"WITH v AS ({_vocabulary(CAT_COLS)}), w AS (SELECT column_name, count(*) AS width FROM v GROUP BY 1) "
    f"SELECT r.c0, r.column_name, v.idx AS slot, CAST(w.width AS INTEGER) AS width "
    f"FROM ({_long(_complete_rows('cat_train'), True, CAT_COLS)}) r "
    f"JOIN v USING (column_name, value) JOIN w USING (column_name)")


def _blocks(spare: int) -> str:
    return (f"SELECT column_name, count(*) + {spare} AS width, "
            f"coalesce(sum(count(*) + {spare}) OVER (ORDER BY CAST(substr(column_name, 2) AS INTEGER) "
            f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS offset_, count(*) AS size "
            f"FROM v GROUP BY column_name")


ENCODED_POSITIONS = (
    f"WITH v AS ({_vocabulary(CLASSIFY_COLS)}), b AS ({_blocks(0)}) "
    f"SELECT r.c0, r.column_name, CAST(b.offset_ + v.idx AS INTEGER) AS position, "
    f"CAST((SELECT sum(width) FROM b) AS INTEGER) AS width "
    f"FROM ({_long(_complete_rows('cat_train'), True, CLASSIFY_COLS)}) r "
    f"JOIN v USING (column_name, value) JOIN b USING (column_name)")

SCORING_POSITIONS = (
    f"WITH v AS ({_vocabulary(CLASSIFY_COLS)}), b AS ({_blocks(1)}) "
    f"SELECT r.c0, r.column_name, CAST(b.offset_ + coalesce(v.idx, b.size) AS INTEGER) AS position, "
    f"v.idx IS NULL AS unseen, CAST((SELECT sum(width) FROM b) AS INTEGER) AS width "
    f"FROM ({_long(_complete_rows('cat_score'), True, CLASSIFY_COLS)}) r "
    f"LEFT JOIN v USING (column_name, value) JOIN b USING (column_name)")

UNSEEN_CATEGORIES = (
    f"SELECT column_name, value, count(*) AS rows FROM ({_long(_complete_rows('cat_score'), False, CAT_COLS)}) s "
    f"WHERE NOT EXISTS (SELECT 1 FROM ({_long(_complete_rows('cat_train'), False, CAT_COLS)}) t "
    f"WHERE t.column_name = s.column_name AND t.value = s.value) GROUP BY column_name, value")

ASSEMBLED_POINTS = f"SELECT c0, [{', '.join(CLUSTER_COLS)}] AS features FROM ({_clean_points()})"


def _stats(source: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS feature, avg(CAST({c} AS DOUBLE)) AS mean, stddev_samp(CAST({c} AS DOUBLE)) AS std "
        f"FROM ({source})" for c in cols)


SCALER_STATS_NUM = _stats(_clean_points(), CLUSTER_COLS)
SCALER_STATS_REG = _stats(_complete_rows("reg_train"), NUM_COLS)


def _scaled(rows: str, stats: str, cols: list[str]) -> str:
    return (f"WITH s AS ({stats}) SELECT r.c0, r.column_name AS feature, "
            f"CASE WHEN s.std = 0 THEN 0.0 ELSE (r.value - s.mean) / s.std END AS scaled "
            f"FROM (SELECT c0, column_name, CAST(value AS DOUBLE) AS value FROM "
            f"(UNPIVOT (SELECT c0, {', '.join(cols)} FROM ({rows})) ON {', '.join(cols)} "
            f"INTO NAME column_name VALUE value)) r JOIN s ON s.feature = r.column_name")


SCALED_POINTS = _scaled(_clean_points(), SCALER_STATS_NUM, CLUSTER_COLS)
SCALED_SCORING_ROWS = _scaled(_complete_rows("reg_score"), SCALER_STATS_REG, NUM_COLS)

LATEST_DELIVERY = ("SELECT file_name, line_no, landed_at, line FROM csv_drops QUALIFY row_number() OVER "
                   "(PARTITION BY file_name, line_no ORDER BY landed_at DESC, line DESC) = 1")

LATE_FILES = (
    "SELECT file_name, business_day, first_landed, "
    "CAST(date_diff('day', business_day, CAST(first_landed AS DATE)) AS INTEGER) AS days_late FROM "
    "(SELECT file_name, min(landed_at) AS first_landed, "
    "CAST(try_strptime(split_part(file_name, '/', 2), '%Y-%m-%d') AS DATE) AS business_day "
    "FROM csv_drops GROUP BY file_name) "
    "WHERE business_day IS NOT NULL AND date_diff('day', business_day, CAST(first_landed AS DATE)) > 0")

DAILY_LANDED = ("SELECT split_part(file_name, '/', 1) AS feed, CAST(landed_at AS DATE) AS landed_day, "
                "count(*) AS lines, count(DISTINCT file_name) AS files FROM csv_drops GROUP BY ALL")

ANSWER_ROUND_TRIP = f"SELECT c0, CAST(c1 AS DOUBLE) AS prediction FROM ({_complete_rows('reg_score')})"


# -- delivered CSV lines -------------------------------------------------------------

FEED_TYPES = {
    "cat_train": [("c0", "STRING")] + [(c, "STRING") for c in CAT_COLS] + [("label", "INT")],
    "cat_score": [("c0", "STRING")] + [(c, "STRING") for c in CAT_COLS],
    "num_points": [("c0", "STRING")] + [(c, "DOUBLE") for c in NUM_COLS],
    "reg_train": [("c0", "STRING")] + [(c, "INT") for c in NUM_COLS] + [("target", "DOUBLE")],
    "reg_score": [("c0", "STRING")] + [(c, "INT") for c in NUM_COLS],
}

CLEANED_LINE = "regexp_replace(regexp_replace(line, '^\\x{FEFF}', ''), '\\r$', '')"

# Commas inside double quotes are hidden (quote-separated pieces with an even
# 1-based index are inside quotes), the line is split on the rest, and each
# field loses one pair of wrapping quotes.
SPLIT_FIELDS = (
    "list_transform(string_split(array_to_string(list_transform(string_split(cl, '\"'), "
    "lambda s, i: CASE WHEN i % 2 = 0 THEN replace(s, ',', chr(57344)) ELSE s END), '\"'), ','), "
    "lambda f: regexp_replace(replace(f, chr(57344), ','), '^\"(.*)\"$', '\\1'))")

INT_TEXT = "[+-]?[0-9]+"
DOUBLE_TEXT = "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"


def _typed(field: str, kind: str) -> str:
    t = f"trim({field})"
    if kind == "INT":
        return f"CASE WHEN regexp_full_match({t}, '{INT_TEXT}') THEN TRY_CAST({t} AS INTEGER) END"
    if kind == "DOUBLE":
        return (f"CASE WHEN regexp_full_match({t}, '{DOUBLE_TEXT}') THEN TRY_CAST({t} AS DOUBLE) "
                f"WHEN regexp_full_match({t}, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE) "
                f"WHEN regexp_full_match({t}, '\\+?Inf(inity)?') THEN CAST('inf' AS DOUBLE) "
                f"WHEN regexp_full_match({t}, '-Inf(inity)?') THEN CAST('-inf' AS DOUBLE) END")
    return f"CASE WHEN {field} <> '' THEN {field} END"


def _split_lines(where: str) -> str:
    return (f"SELECT *, {SPLIT_FIELDS} AS fields FROM (SELECT file_name, line_no, landed_at, line, "
            f"{CLEANED_LINE} AS cl FROM csv_drops WHERE {where})")


def _scan(feed: str) -> str:
    cols = ", ".join(f"{_typed(f'fields[{i + 1}]', kind)} AS {name}"
                     for i, (name, kind) in enumerate(FEED_TYPES[feed]))
    return (f"SELECT file_name, line_no, landed_at, {cols} FROM "
            f"({_split_lines(f'starts_with(file_name, {chr(39)}{feed}/{chr(39)})')}) WHERE trim(cl) <> ''")


SCAN_CAT_TRAIN = _scan("cat_train")
SCAN_CAT_SCORE = _scan("cat_score")
SCAN_NUM_POINTS = _scan("num_points")
SCAN_REG_TRAIN = _scan("reg_train")
SCAN_REG_SCORE = _scan("reg_score")


def _reason(feed: str) -> str:
    types = FEED_TYPES[feed]
    parses = " AND ".join(f"(fields[{i + 1}] = '' OR ({_typed(f'fields[{i + 1}]', kind)}) IS NOT NULL)"
                          for i, (_, kind) in enumerate(types) if kind != "STRING") or "true"
    return (f"CASE WHEN len(fields) <> {len(types)} THEN 'field_count' WHEN fields[1] = '' THEN 'empty_id' "
            f"WHEN NOT ({parses}) THEN 'unparsable' END")


def _validated(source: str) -> str:
    reason = "CASE " + " ".join(f"WHEN feed = '{f}' THEN {_reason(f)}" for f in FEED_TYPES) + " ELSE 'unknown_feed' END"
    header = "CASE " + " ".join(f"WHEN feed = '{f}' THEN '{','.join(n for n, _ in t)}'"
                                for f, t in FEED_TYPES.items()) + " END"
    return (f"SELECT *, CASE WHEN status = 'bad' THEN reason END AS bad_reason FROM ("
            f"SELECT *, CASE WHEN trim(cl) = '' THEN 'blank' WHEN cl = ({header}) THEN 'header' "
            f"WHEN reason IS NULL THEN 'ok' ELSE 'bad' END AS status FROM ("
            f"SELECT *, {reason} AS reason FROM (SELECT *, split_part(file_name, '/', 1) AS feed FROM "
            f"({source}))))")


_LATEST = ("SELECT file_name, line_no, landed_at, line FROM csv_drops QUALIFY row_number() OVER "
           "(PARTITION BY file_name, line_no ORDER BY landed_at DESC, line DESC) = 1")


def _split_of(source: str) -> str:
    return (f"SELECT *, {SPLIT_FIELDS} AS fields FROM (SELECT file_name, line_no, landed_at, line, "
            f"{CLEANED_LINE} AS cl FROM ({source}))")


INGEST_LEDGER = (f"SELECT file_name, line_no, landed_at, feed, status, CASE WHEN status = 'ok' THEN fields[1] END AS c0 "
                 f"FROM ({_validated(_split_of(_LATEST))})")

QUARANTINE = (f"SELECT file_name, line_no, feed, bad_reason AS reason, line "
              f"FROM ({_validated(_split_of(_LATEST))}) WHERE status = 'bad'")

DELIVERY_REPORT = (
    "SELECT file_name, landed_at, first(feed) AS feed, count(DISTINCT line_no) AS lines, "
    "count(*) FILTER (WHERE status = 'ok') AS ok_lines, count(*) FILTER (WHERE status = 'bad') AS bad_lines, "
    "count(*) FILTER (WHERE status = 'header') AS header_lines, "
    "count(*) FILTER (WHERE status = 'blank') AS blank_lines, "
    "landed_at > min(min(landed_at)) OVER (PARTITION BY file_name) AS redelivery "
    f"FROM ({_validated(_split_of('SELECT DISTINCT file_name, line_no, landed_at, line FROM csv_drops'))}) "
    "GROUP BY file_name, landed_at")
