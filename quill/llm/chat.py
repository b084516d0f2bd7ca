"""Chat formatting: event logs folded into final messages, then rendered.

A conversation is a log of events, each with a sequence number and the turn
that it concerns.  ``fold`` replays the log of every conversation into its final
messages, ``render`` writes them with a template that marks turns, and ``parse``
reads messages back.  Everything is built from DataFrame functions.

Template of a turn: ``### role:``, a line break, the text and ``</turn>`` with a
line break.  A backslash is put into every control string that stands in a role
or text, and before every backslash, so that control strings never occur inside
them and rendering can be undone exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HEAD, SEPARATOR, END = "### ", ":\n", "</turn>"

# Kinds of event: a whole message, a piece of streamed text to append, a new
# text for a message, and a new answer that discards all later turns.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"


def fold(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``turn``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``seq``, ``turn``, ``kind``, ``role`` and ``text``.  A
    message's text is that of its last whole text (message, edit or
    regenerate), followed by the deltas after it, in sequence; its role is the
    first that isn't null.  A regenerate event discards the earlier events of
    all later turns of its conversation.  Null texts count as empty, an unknown
    kind as a message, and equal sequence numbers are ordered by text.  Other
    columns are dropped.
    """
    log = events.select("conv_id", "seq", "turn", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    earlier_turns = Window.partitionBy("conv_id").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    restart = F.max(F.when(F.col("kind") == REGENERATE, F.col("seq"))).over(earlier_turns)
    log = log.withColumn("_restart", restart)
    live = F.col("_restart").isNull() | (F.col("seq") > F.col("_restart"))
    is_delta = F.coalesce(F.col("kind") == DELTA, F.lit(False))
    event = F.struct("seq", (~is_delta).alias("whole"), "text", "role")
    turns = log.where(live).groupBy("conv_id", "turn").agg(F.array_sort(F.collect_list(event)).alias("log"))
    last = F.expr("array_max(transform(log, (e, i) -> if(e.whole, i, 0)))")
    turns = turns.withColumn("_last", last)
    return turns.select(
        "conv_id",
        "turn",
        F.expr("get(filter(log.role, r -> r is not null), 0)").alias("role"),
        F.expr("array_join(slice(log.text, _last + 1, size(log)), '')").alias("text"),
    )


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (HEAD, SEPARATOR, END):
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + "\\" + mark[1:]))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame, learnt_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_mask``.

    ``loss_mask`` has an entry for every turn.  For a turn of ``learnt_role``, whose
    text a model is to be trained on, it tells where in the turn that text
    begins (from 0) and its length in characters; for other turns it is null.
    Messages are ordered by turn, null turns first; null roles and texts count
    as empty.
    """
    part = F.struct(
        "turn",
        F.concat(F.lit(HEAD), escape(F.coalesce("role", F.lit(""))), F.lit(SEPARATOR)).alias("head"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
        F.coalesce(F.col("role") == learnt_role, F.lit(False)).alias("learnt"),
    )
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    written = F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(f"{END}\n")))
    mask = F.transform(
        "parts",
        lambda p: F.when(
            p["learnt"], F.struct(F.length(p["head"]).alias("start"), F.length(p["body"]).alias("length"))
        ),
    )
    return turns.select(
        "conv_id", F.array_join(written, "").alias("formatted"), mask.alias("loss_mask")
    )


def _turns(formatted: Column) -> Column:
    parts = F.split(formatted, f"{END}\n")
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def parse(formatted: Column) -> Column:
    """The messages of a rendered conversation, as an array of role and text."""
    def message(turn: Column) -> Column:
        cut = F.locate(SEPARATOR, turn)
        return F.struct(
            unescape(F.substring(turn, F.lit(len(HEAD) + 1), cut - len(HEAD) - 1)).alias("role"),
            unescape(F.substring(turn, cut + len(SEPARATOR), F.length(turn))).alias("text"),
        )

    return F.transform(_turns(formatted), message)


def learnt_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped and joined without a separator."""

    def text(turn: Column, mask: Column) -> Column:
        found = unescape(F.substring(turn, mask["start"] + 1, mask["length"]))
        return F.when(mask.isNotNull(), found)

    return F.array_join(F.zip_with(_turns(formatted), loss_mask, text), "")
