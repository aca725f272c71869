"""Chat formatting: conversations as single training texts with a loss mask.

Turns are collected as structs, sorted, and merged where neighbours share a
role; the text is their concatenation.  Only Spark expressions run.

The template::

    <s>{role}[INST]{text}[/INST]{text}[/INST]{role}...</s>

is built from four control strings.  ``[INST]`` ends the role of a block,
``[/INST]`` ends each message of it, and ``[NEXT]`` stands between blocks.
Texts may hold such strings themselves; there a backslash goes in after the
first character, and one more if the text already has some, so unescaping
gives back every text exactly and no text can end its own turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, ROLE_END, MESSAGE_END, BLOCK_END = "<s>", "</s>", "[INST]", "[/INST]", "[NEXT]"
CONTROL_TAILS = r"s>|/s>|INST\]|/INST\]|NEXT\]"


def escape(text: Column) -> Column:
    """Make every control string in ``text`` ordinary text."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL_TAILS})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL_TAILS})", "$1$2$3")


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``(id, segments, formatted)``: one row per conversation.

    ``segments`` is an array of ``(text, loss)`` whose texts, joined, are
    ``formatted``; ``loss`` is true for the messages of ``trained_role``
    alone, without any control string.  Turns go by number, null first, then
    role and text.  Null roles and texts are empty ones, repeated rows are
    turns of their own, and rows with a null id form one conversation.  A
    conversation is one training text, so it has to fit a row.
    """
    ordered = turns.groupBy(F.col(id_col).alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col(turn_col).cast("long"), F.lit(-(1 << 63))).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text")))).alias("turns"))
    places = F.sequence(F.lit(1), F.size("turns"))
    heads = F.filter(places, lambda i: (i == 1) | (F.element_at("turns", i)["role"] != F.element_at(
        "turns", F.greatest(i - 1, F.lit(1)))["role"]))
    ordered = ordered.withColumn("heads", heads)
    blocks = F.transform("heads", lambda head, k: F.slice("turns", head, F.coalesce(
        F.get("heads", k + 1), F.size("turns") + 1) - head))

    def segment(text, loss):
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block_segments(block, k):
        role = F.element_at(block, 1)["role"]
        opening = F.concat(F.when(k == 0, F.lit(OPEN)).otherwise(F.lit(BLOCK_END)), escape(role), F.lit(ROLE_END))
        messages = F.transform(block, lambda t: F.array(
            segment(escape(t["text"]), role == trained_role), segment(F.lit(MESSAGE_END), F.lit(False))))
        return F.concat(F.array(segment(opening, F.lit(False))), F.flatten(messages))

    segments = F.concat(F.flatten(F.transform(blocks, block_segments)), F.array(segment(F.lit(CLOSE), F.lit(False))))
    return (ordered.select(F.col("id").alias(id_col), segments.alias("segments"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: Column) -> Column:
    """``array<struct<role, text>>``: the turns that a formatted text holds."""
    inner = F.substring(formatted, len(OPEN) + 1, F.length(formatted) - len(OPEN) - len(CLOSE))

    def turns_of(block):
        parts = F.split(block, r"\[INST\]", 2)
        role = unescape(F.element_at(parts, 1))
        messages = F.split(F.element_at(parts, 2), r"\[/INST\]", -1)
        return F.transform(F.slice(messages, F.lit(1), F.size(messages) - 1),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))
    return F.flatten(F.transform(F.split(inner, r"\[NEXT\]", -1), turns_of))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    trained = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(trained, lambda s: unescape(s["text"])), "")


def digest_formatted(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What can be read back from each formatted conversation, as counts and digests."""
    read = formatted.select(F.col(id_col), read_turns(F.col("formatted")).alias("turns"),
                            loss_text(F.col("segments")).alias("loss"), F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(id_col, F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
