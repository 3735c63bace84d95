"""Conversations in reply order, rebuilt from what messages quote.

A message's lines are read with their quote level.  Every quoted passage is hashed in
a normal form and joined to the latest earlier message that wrote just that.  Where
only parts are quoted, single lines decide, first of all those that one message alone
wrote.  The message quoted at the lowest level is the one replied to.  Messages are then
ordered so that each follows the one it answers, and keep only their own lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows

MARKS = r"^(?:[ \t]*>)+"
# Lines like "On Monday, A wrote:" introduce a quotation; they are dropped before one.
INTRODUCTION = r"(?i)^\s*(on|am|le|el)\b.*\b(wrote|schrieb|écrit|escribió)\s*:\s*$"


def _lines(text: Column) -> Column:
    """Each line with its quote level and its text without quote marks."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line, at: F.struct(
        at.alias("at"), F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS + " ?", "").alias("line")))


def _normal(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), r"\s+", " "))


def _once(value: Column) -> Column:
    """The value, computed before expressions that use it for every element of an array."""
    return F.explode(F.array(value))


def _passages(rows: DataFrame) -> DataFrame:
    """``level``, ``whole``, ``hash`` and ``size`` of what each message writes (level 0) and quotes.

    ``whole`` is 2 for all lines of a level, 1 for lines that follow each other and 0
    for a single line.  Introductions and empty lines do not count.
    """
    introduces = lambda l: l["line"].rlike(INTRODUCTION) & F.coalesce(
        F.get(F.col("_lines"), l["at"] + 1)["level"] > l["level"], F.lit(False))
    said = F.filter(F.transform(F.filter("_lines", lambda l: ~introduces(l)), lambda l: F.struct(
        l["level"].alias("level"), _normal(l["line"]).alias("line"))), lambda l: l["line"] != "")
    starts = F.filter(F.transform("said", lambda l, at: F.struct(at.alias("at"), l["level"].alias("level"))),
                      lambda l: (l["at"] == 0) | (F.get("said", l["at"] - 1)["level"] != l["level"]))

    def passage(level: Column, whole: int, lines: Column) -> Column:
        text = F.array_join(F.transform(lines, lambda l: l["line"]), "\n")
        size = F.aggregate(lines, F.lit(0).cast("long"), lambda total, l: total + F.length(l["line"]))
        return F.struct(level.alias("level"), F.lit(whole).alias("whole"), F.xxhash64(text, F.lit(whole > 0)).alias("hash"),
                        size.alias("size"))

    lines = F.transform("said", lambda l: passage(l["level"], 0, F.array(l)))
    runs = F.transform("starts", lambda l, k: passage(l["level"], 1, F.slice(
        "said", l["at"] + 1, F.coalesce(F.get("starts", k + 1)["at"], F.size("said")) - l["at"])))
    levels = F.transform(F.array_distinct(F.transform("said", lambda l: l["level"])), lambda level: passage(
        level, 2, F.filter("said", lambda l: l["level"] == level)))
    keys = ["_conv", "_message", "_turn"]
    return (rows.select(*keys, _once(said).alias("said")).select(*keys, "said", _once(starts).alias("starts"))
            .select(*keys, F.explode(F.concat(lines, runs, levels)).alias("p")).select(*keys, "p.*")
            .filter("level > 0 or whole <> 1"))


def _writers(passages: DataFrame) -> DataFrame:
    """Per conversation, passage and turn: ``source``, the latest message of an earlier turn that wrote
    the passage, and ``writers``, how many did.

    Turns are searched in spans of 1,024 side by side; each span takes over what the ones before it found.
    """
    wrote = F.when(F.col("level") == 0, F.struct("_turn", "_message"))
    turns = (passages.groupBy("_conv", "hash", "_turn").agg(F.max(wrote).alias("last"), F.count(wrote).alias("n"))
             .withColumn("span", F.shiftright("_turn", 10)))
    within = Window.partitionBy("_conv", "hash", "span").orderBy("_turn").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("_conv", "hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = (turns.groupBy("_conv", "hash", "span").agg(F.max("last").alias("last"), F.sum("n").alias("n"))
             .select(F.col("_conv").alias("_c"), F.col("hash").alias("_h"), F.col("span").alias("_s"),
                     F.max("last").over(before).alias("older"), F.sum("n").over(before).alias("more")))
    found = turns.select("_conv", "hash", "_turn", "span", F.max("last").over(within).alias("near"),
                         F.sum("n").over(within).alias("n"))
    return (found.join(spans, F.col("_conv").eqNullSafe(F.col("_c")) & (F.col("hash") == F.col("_h")) & (F.col("span") == F.col("_s")))
            .select(F.col("_conv").alias("_c"), F.col("hash").alias("_h"), F.col("_turn").alias("_t"),
                    F.coalesce("near", "older").alias("source"),
                    (F.coalesce("n", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("writers"))
            .filter("source is not null"))


def link_replies(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """One row per distinct message: ``_message`` (its identity), the columns, ``own_text`` and ``_parent``.

    ``_parent`` is null where nothing that an earlier turn wrote is quoted.
    Repeated rows count once.  A null text is empty; a null turn comes first.
    """
    columns = messages.columns
    rows = (messages.distinct().withColumn("_message", F.xxhash64(*columns))
            .withColumn("_turn", F.coalesce(F.col(turn).cast("long"), F.lit(-(1 << 62))))
            .withColumn("_lines", _lines(F.col(text)))).checkpoint()
    passages = _passages(rows.withColumn("_conv", F.col(conversation))).checkpoint()
    quoted = (passages.filter("level > 0").groupBy("_conv", "_message", "_turn", "level", "whole", "hash")
              .agg(F.sum("size").alias("size")))
    matched = quoted.join(_writers(passages), F.col("_conv").eqNullSafe(F.col("_c")) & (F.col("hash") == F.col("_h"))
                          & (F.col("_turn") == F.col("_t")))
    # A line that several messages wrote says little about which of them is quoted.
    sure = F.when((F.col("whole") == 0) & (F.col("writers") == 1), F.col("size")).otherwise(0)
    weights = matched.groupBy("_message", "level", "source").agg(
        F.max(F.col("whole") == 2).alias("exact"), F.sum(sure).alias("sure"), F.sum("size").alias("size"))
    parents = weights.groupBy("_message").agg(F.max(F.struct(
        (-F.col("level")).alias("a"), "exact", "sure", "size", F.col("source._turn").alias("b"),
        F.col("source._message").alias("parent"))).alias("best")).select("_message", F.col("best.parent").alias("_parent"))
    quotes_next = lambda l, all_lines: F.coalesce(F.get(all_lines, l["at"] + 1)["level"] > 0, F.lit(False))
    own = F.filter("_lines", lambda l: (l["level"] == 0)
                   & ~(l["line"].rlike(INTRODUCTION) & quotes_next(l, F.col("_lines"))))
    own_text = F.regexp_replace(F.array_join(F.transform(own, lambda l: l["line"]), "\n"), r"^\s+|\s+$", "")
    return rows.join(parents, "_message", "left").withColumn("own_text", own_text).drop("_lines", "_turn")


def reply_order(linked: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """``linked`` with ``thread`` (the turn that began it), ``depth`` and ``position`` in the conversation.

    Threads follow each other by their first turn; within a thread a message comes
    after the one it answers.  Links are shortened by doubling, so long chains take few rounds.
    """
    jumps = linked.select("_message", F.col("_parent").alias("up"),
                          F.when(F.col("_parent").isNull(), 0).otherwise(1).cast("long").alias("depth"),
                          F.coalesce("_parent", "_message").alias("root")).checkpoint()
    while not jumps.filter("up is not null").isEmpty():
        above = jumps.select(F.col("_message").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"),
                             F.col("root").alias("top"))
        # Finished rows stay out of the join: they have no key and would all meet in one task.
        moved = (jumps.filter("up is not null").join(above, "up", "left")
                 .select("_message", F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
                         F.coalesce("top", "root").alias("root")))
        jumps = jumps.filter("up is null").unionByName(moved).checkpoint()
    turns = linked.select(F.col("_message").alias("root"), F.coalesce(turn, F.lit(-1)).alias("thread"))
    placed = linked.join(jumps.drop("up"), "_message").join(turns, "root")
    order = [F.col(c) for c in ("thread", "root", "depth", turn, "_message")]
    return number_rows(placed, [conversation], F.struct("thread", "root", "depth", F.floor(F.coalesce(turn, F.lit(-1)) / 1_000)),
                       order, "position").drop("root")


def rebuild(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """Messages without their quotations, in reply order: the columns, with ``text`` cleaned, then
    ``reply_to`` (the answered turn), ``thread``, ``depth`` and ``position``.

    Own columns with these names are replaced.
    """
    added = ["reply_to", "thread", "depth", "position"]
    columns = [c for c in messages.columns if c not in (*added, "own_text")]
    linked = link_replies(messages.select(*columns), conversation, turn, text).checkpoint()
    # A message without a parent meets itself, so that rows without a key do not gather in one task.
    answered = linked.select(F.col("_message").alias("_answered"), F.col(turn).alias("_turn"))
    placed = (reply_order(linked, conversation, turn).withColumn("_answered", F.coalesce("_parent", "_message"))
              .join(answered, "_answered", "left").withColumn("reply_to", F.when(F.col("_parent").isNotNull(), F.col("_turn"))))
    return placed.select(*[F.col("own_text").alias(text) if c == text else F.col(c) for c in columns], *added)
