"""Chat formatting: conversations as training text that parses back to the same turns.

A turn is written as

    <|im_start|>ROLE
    TEXT<|im_end|>

with a line break after it. Content that would confuse a reader of this format
is escaped. To decide, each turn is rendered as it stands and parsed again; only
if the parser doesn't recover exactly that turn are its strings escaped. The
parser always undoes escapes, so texts that merely look escaped are found by the
same comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Write a string without ``<|`` and line breaks, so that ``unescape`` restores it."""
    for plain, safe in (("~", "~0"), ("\n", "~1"), ("<|", "<~2|")):
        text = F.replace(text, F.lit(plain), F.lit(safe))
    return text


def unescape(text: Column) -> Column:
    """The string that was escaped. Strings without an escape stay."""
    for safe, plain in (("~2", ""), ("~1", "\n"), ("~0", "~")):
        text = F.replace(text, F.lit(safe), F.lit(plain))
    return text


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text, in order: an array of ``role, text``."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        body = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(F.substring_index(body, END, 1)).alias("text"))

    pieces = F.split(formatted, START.replace("|", "\\|"))
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), turn)


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id, segments, formatted``: one formatted text per conversation, with its loss mask.

    ``turns`` has ``conv_id, turn, role, text``. ``segments`` is an array of
    ``text, loss`` whose texts joined are ``formatted``; a model learns only from
    segments with ``loss``, which are the assistant's texts.

    Turns are in order of ``turn``. Rows that share a turn number, repeated rows
    included, all count, in order of role and text. A null turn number comes
    first, and null roles and texts are empty. A null ``conv_id`` is a
    conversation of its own. An empty table gives an empty result, and other
    columns aren't read. A conversation must fit one string, under 2 GB.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    plain = F.concat(F.lit(START), "role", F.lit("\n"), "text", F.lit(END + "\n"))
    recovered = parse_turns(plain) == F.array(F.struct("role", "text"))
    said = rows.withColumn("safe", recovered).select(
        "conv_id", F.struct(
            "turn", "role", "text",
            F.when(F.col("safe"), F.col("role")).otherwise(escape(F.col("role"))).alias("role_out"),
            F.when(F.col("safe"), F.col("text")).otherwise(escape(F.col("text"))).alias("text_out")).alias("said"))

    def segments(own: Column) -> Column:
        return F.array(
            F.struct(F.concat(F.lit(START), own["role_out"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
            F.struct(own["text_out"].alias("text"), (own["role"] == LEARNED_ROLE).alias("loss")),
            F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")))

    return (said.groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("said"))
            .select("conv_id", F.flatten(F.transform("said", segments)).alias("segments"))
            .select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted")))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from the text and its loss mask.

    Per conversation: ``n_turns``, ``turns_sha256`` (of role, line break, text,
    line break per turn), ``loss_chars`` and ``loss_sha256`` (of the unescaped
    text that a model learns from), ``formatted_chars``.
    """
    learned = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = chats.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
                        parse_turns(F.col("formatted")).alias("turns"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")
