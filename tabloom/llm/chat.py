"""Chat transcripts as training examples, by prefix-target expansion.

Each assistant turn becomes an example of its own: all turns before it are context, and
only the reply is trained on. A turn is written as

    <turn ROLE>
    TEXT</turn>

Inside roles and texts, ``<turn`` and ``</turn`` get a backslash after the ``<``, or one
more where some follow already. This can be undone exactly, so the text of a turn can
never end it or start another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPEN, _CLOSE = "<turn ", "</turn>\n"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def _escape_role(role: Column) -> Column:
    """A role must fit on its line: percent signs and line feeds are written in hex."""
    return escape_text(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape_text(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_replies(turns: DataFrame, key: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """(``key``, example, formatted, loss_start, loss_end), one row for each assistant turn.

    ``formatted`` ends with the reply; characters ``loss_start`` to ``loss_end`` (from 0,
    end excluded) are trained on. Turns after the last reply, or a conversation without
    one, give a last example with an empty loss span, so every turn is kept. Null roles and
    texts are written as empty. Turns are ordered by ``turn``, nulls first, then by role and
    text. Rows with a null key form one conversation. One conversation must fit in memory.
    """
    part = F.struct(
        F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(f"`{key}`").alias("key")).agg(F.sort_array(F.collect_list(part)).alias("turns"))
    written = whole.select("key", F.transform("turns", lambda t: F.struct(
        (t["role"] == "assistant").alias("reply"),
        F.concat(F.lit(_OPEN), _escape_role(t["role"]), F.lit(">\n")).alias("head"),
        escape_text(t["text"]).alias("body"))).alias("turns"))
    each = written.select("key", "turns", F.posexplode("turns").alias("at", "own")).filter(
        F.col("own.reply") | (F.col("at") == F.size("turns") - 1))
    context = F.array_join(F.transform(
        F.slice("turns", F.lit(1), F.col("at")),
        lambda t: F.concat(t["head"], t["body"], F.lit(_CLOSE))), "")
    start = F.length("context") + F.length("own.head")
    return each.withColumn("context", context).select(
        F.col("key").alias(key), F.col("at").alias("example"),
        F.concat("context", "own.head", "own.body", F.lit(_CLOSE)).alias("formatted"),
        start.cast("long").alias("loss_start"),
        (start + F.when(F.col("own.reply"), F.length("own.body")).otherwise(0)).cast("long").alias("loss_end"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: array<struct<role, text>>."""
    parts = F.filter(F.split(formatted, _OPEN), lambda _, i: i > 0)
    return F.transform(parts, lambda p: F.struct(
        _unescape_role(F.substring_index(p, ">\n", 1)).alias("role"),
        unescape_text(F.substring(p, F.length(F.substring_index(p, ">\n", 1)) + 3,
                                  F.length(p) - F.length(F.substring_index(p, ">\n", 1)) - 2
                                  - len(_CLOSE))).alias("text")))


def read_loss(formatted: Column, start: Column, end: Column) -> Column:
    """The original text under the loss span."""
    return unescape_text(F.substring(formatted, (start + 1).cast("int"), (end - start).cast("int")))
