"""Conversations rebuilt from messages that quote each other.

A line's quote level is the number of ``>`` before it.  Taken together, the lines of level 0
are what a message says itself, those of level 1 what it answers, those of level 2 what
that answered, and so on.  A message's texts from level 1 on, hashed, therefore name the
message it replies to, whose own levels from 0 on hash to the same value.  Mail programs and
people cut old quotes, so every leading run of levels has a hash of its own and the longest
run that agrees decides.  Most people quote only some lines of a message, so where no whole level
agrees, each quoted line is looked up among the lines of earlier messages.  Links and order are joins and aggregates; no message text leaves the
first scan except in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeops.llm.frames import stored
from lakeops.operators.relational import sort_with_position

_MARKS = r"^(?:[ \t]*>)+"
_HEADER = r"^(?:On|Am|Le|El) .{1,200}(?:wrote|schrieb|écrit|escribió)\s?:\s*$"


def _plain(text: Column) -> Column:
    """Wording without regard to capitals and white space."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _levels(text: Column) -> Column:
    """Lines as (level, text) without quote marks and without the headers that mail programs add."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), lambda x: ~F.regexp_replace(x, _MARKS + " ?", "").rlike(_HEADER))
    return F.transform(lines, lambda x: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(x, _MARKS + " ?", "").alias("line")))


def _said(levels: str, level: int | Column) -> Column:
    """All lines of one level, in order."""
    return F.array_join(F.transform(F.filter(levels, lambda x: x["level"] == level), lambda x: x["line"]), "\n")


def _lines(levels: str, level: int) -> Column:
    """Hashes of the different lines of one level that say something."""
    lines = F.transform(F.filter(levels, lambda x: x["level"] == level), lambda x: _plain(x["line"]))
    return F.array_distinct(F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.xxhash64(x)))


def _line_keys(parsed: DataFrame, lines: str, level: int) -> DataFrame:
    """(id, key) of every line in column ``lines``, which holds those of ``level``, alone and with what is quoted right below that level."""
    below = F.coalesce(F.get(F.filter("said", lambda x: x["level"] == level + 1), F.lit(0))["hash"], F.lit(0))
    rows = parsed.select("id", below.alias("below"), F.explode(lines).alias("line"))
    return rows.select("id", F.explode(F.array(F.xxhash64("line"), F.xxhash64("line", "below"))).alias("key"))


def _line_links(parsed: DataFrame, linked: DataFrame) -> DataFrame:
    """(id, parent) of messages not yet linked that quote single lines: the line that the fewest messages say decides.

    Each line stands for the earliest message that says it, so common lines like greetings give no more pairs than others.
    """
    says = _line_keys(parsed, "own_lines", 0).groupBy("key").agg(F.min("id").alias("parent"), F.count(F.lit(1)).alias("n"))
    asked = _line_keys(parsed.join(linked, "id", "left_anti"), "quoted_lines", 1)
    return (asked.join(says, "key").filter("parent < id").groupBy("id")
                 .agg(F.min(F.struct("n", "parent")).alias("best")).select("id", "best.parent"))


def _runs(said: Column, first: int) -> Column:
    """(rank, key) of every leading run of the levels from ``first`` on; longer runs rank higher.

    The run of all levels has a second key, for messages that end there too, which ranks above the first.
    """
    parts = F.transform(said, lambda x: F.concat_ws(":", x["level"] - first, x["hash"]))
    runs = F.transform(F.sequence(F.lit(1), F.size(said)), lambda n: F.struct(
        (2 * n).alias("rank"), F.sha2(F.array_join(F.slice(parts, 1, n), ","), 256).alias("key")))
    whole = F.struct((2 * F.size(said) + 1).alias("rank"), F.sha2(F.concat(F.array_join(parts, ","), F.lit(".")), 256).alias("key"))
    return F.concat(runs, F.array(whole))


def link_replies(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """Messages as reply-ordered conversations without their quotes.

    One row per message: ``conversation_id`` (its first message), ``position`` from 0 (a
    reply always follows what it answers), ``message_id``, ``parent_id`` (NULL for the
    first), ``depth`` and ``text``, what the message says itself.

    Ids are whole numbers that rise with time.  A message replies to the one with the quoted
    wording that shares most of the quotes below it, level by level; among equals, one without
    further quotes goes first, then the earliest.  If no message says just what is quoted, the quoted line that
the fewest messages hold leads to the earliest of them.  Only earlier messages count.  Rows that
    repeat an id are one message (the smallest text), rows without id are left out, and a NULL
    text says nothing.  Further columns are not returned.
    """
    rows = (messages.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
                    .filter("id IS NOT NULL").groupBy("id").agg(F.min("text").alias("text")))
    # The one-row generator keeps the parsed lines from being computed again for every use.
    parsed = rows.select("id", F.explode(F.array(_levels(F.col("text")))).alias("levels"))
    present = F.array_sort(F.array_distinct(F.transform("levels", lambda x: x["level"])))
    hashes = F.transform(present, lambda k: F.struct(k.alias("level"), F.xxhash64(_plain(_said("levels", k))).alias("hash")))
    parsed = parsed.select("id", _said("levels", 0).alias("text"), _lines("levels", 0).alias("own_lines"),
                           _lines("levels", 1).alias("quoted_lines"), F.explode(F.array(
        F.filter(hashes, lambda x: x["hash"] != F.xxhash64(F.lit(""))))).alias("said"))
    parsed = stored(parsed, "parsed-messages")

    speaking = parsed.filter(F.get("said", F.lit(0))["level"] == 0)
    originals = (speaking.select("id", F.explode(_runs(F.col("said"), 0)).alias("run"))
                         .groupBy("run.key").agg(F.min("id").alias("parent")))
    quoted = parsed.select("id", F.filter("said", lambda x: x["level"] > 0).alias("quoted"))
    asked = (quoted.filter(F.get("quoted", F.lit(0))["level"] == 1)
                   .select("id", F.explode(_runs(F.col("quoted"), 1)).alias("run")).select("id", "run.*"))
    links = (asked.join(originals, "key").filter("parent < id")
                  .groupBy("id").agg(F.min(F.struct(-F.col("rank"), "parent")).alias("best")).select("id", "best.parent"))
    links = stored(links, "whole-quotes")
    placed = _roots(links.union(_line_links(parsed, links)))
    threads = (parsed.select("id", "text").join(placed, "id", "left")
                     .select(F.coalesce("root", "id").alias("conversation_id"), F.col("id").alias("message_id"),
                             F.col("parent").alias("parent_id"), F.coalesce("depth", F.lit(0)).cast("int").alias("depth"), "text"))
    ordered = sort_with_position(threads, [F.col("conversation_id"), F.col("depth"), F.col("message_id")])
    begins = ordered.groupBy("conversation_id").agg(F.min("pos").alias("begin"))
    return ordered.join(begins, "conversation_id").select(
        "conversation_id", (F.col("pos") - F.col("begin")).alias("position"), "message_id", "parent_id", "depth", "text")


def _roots(links: DataFrame) -> DataFrame:
    """First message and depth of each reply, doubling the length of the known way up in every round.

    Replies whose first message is known are set aside, so that only long conversations take many rounds.
    """
    climbing = stored(links.select("id", "parent", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.lit(False).alias("ended")),
                      "reply-roots")
    placed = climbing.filter("ended")
    while True:
        up = placed.union(climbing).select(F.col("id").alias("root"), F.col("root").alias("above"), F.col("depth").alias("more"),
                                           F.col("ended").alias("above_ended"))
        ways = stored(climbing.join(up, "root", "left").select(
            "id", "parent", F.coalesce("above", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("above_ended", F.lit(True)).alias("ended")), "reply-roots")
        placed, climbing = placed.union(ways.filter("ended")), ways.filter("NOT ended")
        if climbing.isEmpty():
            return placed.drop("ended")
