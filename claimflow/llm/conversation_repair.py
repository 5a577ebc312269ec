"""Repair the structure of conversations with the cheapest edits.

A conversation should be an optional system turn, then user and assistant turns in
alternation, ending with an assistant. Each turn can be kept, given another role or
deleted, and empty turns can be inserted. What the rest of a conversation costs depends on
little: one number for each of four states, and up to a constant only a few dozen such
vectors exist. So a table holds, for every vector and every block of four turns, the vector
before the block. One pass from the last turn to the first looks up a block at a time and
notes the vector behind it. A second pass, from the first turn on, expands each block again
and picks the edits, where several are cheapest the one whose letter comes first. Neither
pass keeps more than one block, however long a conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
RETYPE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: States: nothing said yet, after the system, after a user, after an assistant turn.
STATES = range(4)
_KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_NEXT = (2, 2, 3, 2)
_ROLE = {2: "user", 3: "assistant"}
_END = (0, 2 * INSERT, INSERT, 0)
_INITIALS = "sua?"
#: Symbols: 0 is no turn, 1 to 8 are an initial with or without a cut-off text, 9 has to go.
SYMBOLS, GONE = 10, 9


def _choices(symbol: int, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """Edits of one turn as letter, next state, and cost with all that follows."""
    found = [("D", state, DELETE + after[state])]
    if symbol != GONE:
        initial, cut_off = _INITIALS[(symbol - 1) // 2], CUT_OFF * ((symbol - 1) % 2)
        if (state, initial) in _KEPT:
            kept = _KEPT[state, initial]
            found.append(("K", kept, cut_off + after[kept]))
        found.append(("R", _NEXT[state], RETYPE + cut_off + after[_NEXT[state]]))
    return found


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """What is left to pay in each state before a turn, from what is left after it."""
    if symbol == 0:
        return after
    costs = [min(c for _, _, c in _choices(symbol, q, after)) for q in STATES]
    for _ in STATES:
        costs = [min(costs[q], INSERT + costs[_NEXT[q]]) for q in STATES]
    return tuple(costs)


class Tables:
    """All cost vectors, least cost zero, and the steps between them for single turns and for blocks."""

    def __init__(self):
        self.vectors, steps = [_END], []
        number = {_END: 0}
        for vector in self.vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                found = _before(symbol, vector)
                found = tuple(c - min(found) for c in found)
                if found not in number:
                    number[found] = len(self.vectors)
                    self.vectors.append(found)
                row.append(number[found])
            steps.append(row)
        self.step = steps
        one = np.array(steps)
        block = np.arange(len(one))[:, None]
        for _ in range(BLOCK):  # the turn put in front becomes the leading digit
            block = one[block].transpose(0, 2, 1).reshape(len(one), -1)
        self.block = block
        self.edits = [[[self._edit(s, q, v) for q in STATES] for s in range(SYMBOLS)] for v in self.vectors]

    def _edit(self, symbol: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
        """The letters of the cheapest edits up to and with a turn, the least in ASCII order, and the next state."""
        letters = ""
        while symbol:
            left = _before(symbol, after)
            turn = [(letter, to) for letter, to, cost in _choices(symbol, state, after) if cost == left[state]]
            if INSERT + left[_NEXT[state]] == left[state]:
                turn.append(("I", _NEXT[state]))
            letter, state = min(turn)
            letters += letter
            if letter != "I":
                break
        return letters, state


@cache
def tables() -> Tables:
    return Tables()


def _look_up_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For turns from last to first: on the first turn of each block, its symbols and the vector behind it."""
    t = tables()
    vector, code, previous = 0, 0, 1
    for batch in batches:
        codes, behind = [], []
        for at, symbol in zip(batch["at"].to_pylist(), batch["symbol"].to_pylist()):
            if previous == 1:
                vector, code = 0, 0
            place, previous = (at - 1) % BLOCK, at
            code += symbol * SYMBOLS ** (BLOCK - 1 - place)
            codes.append(None if place else code)
            behind.append(None if place else vector)
            if not place:
                vector, code = int(t.block[vector, code]), 0
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(codes, pa.int32()), pa.array(behind, pa.int32())],
                                         names=[*batch.schema.names, "code", "behind"])


def _edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For turns from first to last: the edits, in order, with what each leaves."""
    t = tables()
    state, after = 0, []
    for batch in batches:
        source, step, edit, role = [], [], [], []
        columns = (batch[c].to_pylist() for c in ("at", "symbol", "final", "code", "behind"))
        for row, (at, symbol, final, code, behind) in enumerate(zip(*columns)):
            if at == 1:
                state = 0
            if code is not None:
                after = [behind]
                for k in range(BLOCK - 1):
                    after.append(t.step[after[-1]][code // SYMBOLS ** k % SYMBOLS])
            letters, end = t.edits[after[BLOCK - 1 - (at - 1) % BLOCK]][symbol][state]
            if final:
                letters += "I" * (_END[end] // INSERT)
            for n, letter in enumerate(letters):
                state = {"D": state, "K": end}.get(letter, _NEXT[state])
                source.append(row)
                step.append(n)
                edit.append(letter)
                role.append(_ROLE[state] if letter in "IR" else None)
        found = batch.take(pa.array(source, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*(found[c] for c in ("conversation", "at")), pa.array(step, pa.int32()), pa.array(edit, pa.string()),
             pa.array(role, pa.string()), *(found[c] for c in ("turn", "role", "text", "fault", "illegal"))],
            names=["conversation", "at", "step", "edit", "new_role", "turn", "old_role", "old_text", "fault", "illegal"])


def _fault(text: Column, copies: Column) -> Column:
    said = F.rtrim(F.translate(text, "\t\n\x0b\x0c\r", "     "))
    return (F.when(said == "", "blank").when(copies > 1, "duplicate")
            .when(~F.substring(said, -1, 1).isin(".", "!", "?"), "truncated"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits of every conversation of ``rows (conv_id, turn, role, text)``, in the order ``at, step``.

    ``edit`` is K (keep), R (other role), D (delete) or I (insert); ``role`` and ``text`` are
    what stands there afterwards, null if deleted. ``at`` counts the conversation's turns
    from 1. On the edit of a turn itself, not on inserted ones, ``turn`` is its number,
    ``fault`` the first of blank, duplicate (role and text seen before) and truncated (no
    full stop, question or exclamation mark at the end) that it has, and ``illegal`` says
    whether its role can't follow the one before.

    Turns are taken by number, null first, then by role and text. Blank and duplicate turns
    always go. A null role or text counts as one blank, a null ``conv_id`` as a conversation
    of its own. Roles count by their first letter; a role that begins otherwise is never kept.
    """
    filled = rows.select(F.col("conv_id").alias("conversation"), F.col("turn").cast("bigint").alias("turn"),
                         F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    one = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    copies = F.row_number().over(Window.partitionBy("conversation", "role", "text").orderBy("turn"))
    initial = F.substring("role", 1, 1)
    kind = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    pair = F.concat(F.lag(initial).over(one), initial)
    turns = (filled.repartition("conversation").withColumn("fault", _fault(F.col("text"), copies)).select(
        "*", F.row_number().over(one).cast("bigint").alias("at"), F.lead(F.lit(1)).over(one).isNull().alias("final"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(
            1 + 2 * kind + F.coalesce(F.col("fault") == "truncated", F.lit(False)).cast("int")).cast("int").alias("symbol")))
    key = turns.schema["conversation"].dataType.simpleString()
    columns = (f"conversation {key}, turn bigint, role string, text string, fault string, at bigint, final boolean, "
               "illegal boolean, symbol int")
    planned = turns.sortWithinPartitions("conversation", F.desc("at")).mapInArrow(
        _look_up_blocks, f"{columns}, code int, behind int")
    edits = planned.sortWithinPartitions("conversation", "at").mapInArrow(
        _edit_turns, f"conversation {key}, at bigint, step int, edit string, new_role string, turn bigint, "
        "old_role string, old_text string, fault string, illegal boolean")
    own = F.col("edit") != "I"
    return edits.select(
        F.col("conversation").alias("conv_id"), "at", "step", "edit",
        F.when(F.col("edit") != "D", F.coalesce("new_role", "old_role")).alias("role"),
        F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("old_text")).alias("text"),
        *[F.when(own, F.col(c)).alias(c) for c in ("turn", "fault", "illegal")])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters and digest of each conversation, from its edits in order."""
    letters, text, begun = [], hashlib.sha256(), False
    for batch in batches:
        out = []
        columns = (batch[c].to_pylist() for c in ("conversation", "first", "final", "edit", "role", "text"))
        for conversation, first, final, edit, role, said in zip(*columns):
            if first:
                letters, text, begun = [], hashlib.sha256(), False
            letters.append(edit)
            if edit != "D":
                text.update((b"\n" if begun else b"") + f"{role}:{said}".encode())
                begun = True
            if final:
                out.append((conversation, "".join(letters), text.hexdigest()))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in out], batch.schema.field("conversation").type),
             *(pa.array([r[k] for r in out], pa.string()) for k in (1, 2))], names=["conv_id", "audit", "repaired_sha256"])


def repair_summary(edits: DataFrame) -> DataFrame:
    """One row per conversation: counts of its faults, the cost of its edits, their letters, and a digest of what is left.

    ``gaps`` are the turn numbers missing between the lowest and the highest. The digest is
    the SHA-256 of the repaired turns, each as ``role:text``, joined by newlines.
    """
    count = lambda c: F.count(F.when(c, 1))
    price = (F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", RETYPE).otherwise(0)
             + F.when((F.col("edit") != "D") & (F.col("fault") == "truncated"), CUT_OFF).otherwise(0))
    counts = edits.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *[count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        count(F.col("illegal")).alias("illegal"), F.sum(price).cast("bigint").alias("cost"))
    order = Window.partitionBy("conversation").orderBy("at", "step")
    rows = edits.select(F.col("conv_id").alias("conversation"), "at", "step", "edit", "role", "text")
    marked = rows.select("*", F.lag(F.lit(1)).over(order).isNull().alias("first"), F.lead(F.lit(1)).over(order).isNull().alias("final"))
    key = rows.schema["conversation"].dataType.simpleString()
    digests = marked.repartition("conversation").sortWithinPartitions("conversation", "at", "step").mapInArrow(
        _digest, f"conv_id {key}, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "of")
    return counts.join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
