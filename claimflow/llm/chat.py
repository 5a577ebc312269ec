"""Conversations as training text that parses back to exactly the turns it was made from.

A turn is written ``### role: text</turn>`` and a newline. Text may itself hold such
marks, so every turn is rendered as it stands, parsed again by the grammar below, and
compared with its source; if anything differs, its marks and backslashes are escaped
and it is compared again. Plain texts stay as they are.

Everything is a column expression, so rows never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, ROLE_END = "### ", "</turn>", ": "
TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put a backslash before each backslash, and inside whatever could be read as a turn's start or end."""
    for mark, escaped in (("\\", "\\\\"), ("##", "#\\#"), (CLOSE, "<\\/turn>")):
        text = F.replace(text, F.lit(mark), F.lit(escaped))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _escaped_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit(ROLE_END), F.lit(":\\ "))


def parse_turn(turn: Column) -> Column:
    """``struct(role, text)`` of one turn without its end mark; null where it breaks the grammar.

    A turn starts with the turn start. The role ends at the first colon and blank.
    Neither part holds the marks that start and end turns.
    """
    inner = F.substr(turn, F.lit(len(OPEN) + 1))
    role = F.substring_index(inner, ROLE_END, 1)
    text = F.substr(inner, F.length(role) + len(ROLE_END) + 1)
    valid = turn.startswith(OPEN) & inner.contains(ROLE_END) & ~inner.contains(OPEN.strip()) & ~inner.contains(CLOSE)
    return F.when(valid, F.struct(unescape(role).alias("role"), unescape(text).alias("text")))


def parse(formatted: Column) -> Column:
    """All turns of a formatted conversation, in order."""
    turns = F.split(formatted, CLOSE + "\n", -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), parse_turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id, turn, role, text`` rows.

    ``formatted`` is the text; ``loss_spans`` are the starts (from 0) and lengths, in
    characters, of the assistant's texts in it, escapes included. Turns are in order of
    ``turn``, null first; rows that share a turn are all kept, ordered by role and text. A
    null role or text counts as empty. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored. A conversation that does not parse back raises an error.
    """
    source = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    plain = F.concat(F.lit(OPEN), "role", F.lit(ROLE_END), "text")
    same = parse_turn(plain).eqNullSafe(F.struct("role", "text"))
    role = F.when(F.col("same"), F.col("role")).otherwise(_escaped_role(F.col("role")))
    parts = source.withColumn("same", same).select(
        "*", F.concat(F.lit(OPEN), role, F.lit(ROLE_END)).alias("head"),
        F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))).alias("body"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(CLOSE) + 1
    placed = parts.withColumn("at", F.coalesce(F.sum(size).over(before), F.lit(0)))
    turn = F.struct("at", F.concat("head", "body", F.lit(CLOSE + "\n")).alias("turn"), "role", "text",
                    (F.col("at") + F.length("head")).alias("start"), F.length("body").alias("length"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.withColumn("formatted", F.array_join("turns.turn", ""))
    kept = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    spoken = F.filter("turns", lambda t: t["role"] == TARGET_ROLE)
    return whole.select(
        "conv_id",
        F.when(parse(F.col("formatted")) == kept, F.col("formatted")).otherwise(
            F.raise_error(F.lit("a formatted conversation does not parse back"))).alias("formatted"),
        F.transform(spoken, lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))).alias("loss_spans"))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text: turns and text under the loss mask."""
    read = formatted.withColumn("turns", parse(F.col("formatted"))).withColumn("loss", F.array_join(F.transform(
        "loss_spans", lambda s: unescape(F.substr("formatted", (s["start"] + 1).cast("int"), s["length"]))), ""))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
