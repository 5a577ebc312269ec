"""Remove passages that documents repeat, found by windows of consecutive lines and sentences.

Every ``window`` consecutive lines of every document are hashed, and so is, from and to
every sentence, the shortest run of whole sentences that holds ``words`` words. Of equal
windows the first, by document id and then by place in the text, stays; the sentences that
the later ones cover are removed, overlapping windows merged. A passage of at least
``window`` lines, or of whole sentences with at least ``words`` words together, is
therefore removed whole, wherever it begins and however it is broken into lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import hashing as H
from claimflow.session import Workspace

_IN_LINE = H.byte_class(lambda b: b != 0x0A)
_STOP = H.byte_class(lambda b: chr(b) in ".!?")
_WINDOWS = "id bigint, version bigint, hash_a bigint, hash_b bigint, first int, last int"


def _sentences(block: H.Block) -> H.Block:
    """The block with every blank that follows the end of a sentence turned into a newline."""
    data = block.data.copy()
    ends = np.zeros(len(data), bool)
    ends[1:] = _STOP[data[:-1]] & (data[1:] == 0x20)
    ends[block.offsets[:-1][block.offsets[:-1] < len(data)]] = False
    data[ends] = 0x0A
    return H.Block(block.first, data, block.offsets)


def _line_windows(block: H.Block, size: int, second: bool) -> tuple[np.ndarray, ...]:
    """Text, two hashes, first byte and end of every ``size`` consecutive lines; unless ``second``, both hashes are the first."""
    starts, ends, bounds = H.runs(block, _IN_LINE)
    lines = H.text_hashes(block.data, starts, ends)
    hash_a, ranges = H.grams(lines, bounds, size, 2)
    hash_b = H.grams(lines, bounds, size, 5)[0] if second else hash_a
    text = np.repeat(np.arange(len(block)), np.diff(ranges))
    at = np.arange(len(text)) - ranges[text] + bounds[text]
    # A shorter text has one gram, its whole sequence, but no window.
    whole = np.diff(bounds)[text] >= size
    text, at = text[whole], at[whole]
    return text, hash_a[whole], hash_b[whole], starts[at], ends[at + size - 1]


def _sentence_windows(block: H.Block, words: int, second: bool) -> tuple[np.ndarray, ...]:
    """The same of the shortest runs of sentences with ``words`` words, from and to every sentence."""
    starts, ends, bounds = H.runs(block, _IN_LINE)
    n, text = len(starts), np.repeat(np.arange(len(block)), np.diff(bounds))
    begun = np.append(H.runs(block, H.NOT_SPACE)[0], len(block.data))
    held = np.searchsorted(begun, np.append(starts, len(block.data)))  # words before each sentence
    stops = np.searchsorted(held, held[:-1] + words)
    firsts = np.searchsorted(held, held[1:] - words, "right") - 1
    onward, back = stops <= bounds[text + 1], firsts >= bounds[text]
    pairs = np.unique(np.append((np.arange(n) * (n + 1) + stops)[onward], (firsts * (n + 1) + np.arange(1, n + 1))[back]))
    firsts, stops = pairs // (n + 1), pairs % (n + 1)
    hashes = H.text_hashes(block.data, starts, ends)
    hash_a = H.span_hashes(hashes, firsts, stops)
    hash_b = H.span_hashes(H.mix(hashes ^ np.uint64(5)), firsts, stops) if second else hash_a
    return text[firsts], hash_a, hash_b, starts[firsts], ends[stops - 1]


def _found(batch: pa.RecordBatch, size: int, words: int, second: bool = True) -> Iterator[tuple[H.Block, H.Block, tuple[np.ndarray, ...]]]:
    for block in H.blocks(batch["text"]):
        split = _sentences(block)
        yield block, split, tuple(np.concatenate(c) for c in zip(_line_windows(block, size, second), _sentence_windows(split, words, second)))


def _hashes(size: int, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, (_, hash_a, _, _, _) in _found(batch, size, words, second=False):
                yield pa.RecordBatch.from_arrays([pa.array(H.signed(hash_a))], names=["hash"])
    return run


def _windows(size: int, words: int, repeated: np.ndarray):
    """The windows whose first hash may be in the bitmap ``repeated``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, split, found in _found(batch, size, words):
                again = H.among(repeated, found[1])
                text, hash_a, hash_b, begin, end = (c[again] for c in found)
                breaks = np.flatnonzero(split.data == 0x0A)
                before = np.searchsorted(breaks, block.offsets[:-1])[text]
                rows = pa.array(text + block.first)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(rows), batch["version"].take(rows),
                     pa.array(H.signed(hash_a)), pa.array(H.signed(hash_b)),
                     pa.array((np.searchsorted(breaks, begin) - before).astype(np.int32)),
                     pa.array((np.searchsorted(breaks, end) - before).astype(np.int32))],
                    names=["id", "version", "hash_a", "hash_b", "first", "last"])
    return run


def cut(text: str, covered: list[dict]) -> tuple[str, int]:
    """The text without the sentences in the ranges ``covered``, and how many lines that changes."""
    raw = text.encode()
    data = np.frombuffer(raw, np.uint8)
    breaks = np.flatnonzero(_sentences(H.Block(0, data, np.array([0, len(data)]))).data == 0x0A)
    line = np.append(0, np.cumsum(data[breaks] == 0x0A))
    gone = np.zeros(len(line), bool)
    for span in covered:
        gone[span["first"]:span["last"] + 1] = True
    starts, ends = np.append(0, breaks + 1).tolist(), np.append(breaks, len(data)).tolist()
    rest, at = [], None
    for i in np.flatnonzero(~gone).tolist():
        if at is not None:
            rest.append(b" " if line[i] == at else b"\n")
        rest.append(raw[starts[i]:ends[i]])
        at = line[i]
    return b"".join(rest).decode(), len(np.unique(line[gone]))


def _cut_all(texts: pa.Array, covered: pa.Array) -> pa.Array:
    found = [None if c is None else dict(zip(("text", "lines"), cut(t, c))) for t, c in zip(texts.to_pylist(), covered.to_pylist())]
    return pa.array(found, pa.struct([("text", pa.string()), ("lines", pa.int32())]))


def remove_repeated_lines(docs: DataFrame, window: int = 3, id_column: str = "doc_id", text_column: str = "text",
                          removed_column: str = "lines_removed", words: int = 50) -> DataFrame:
    """The documents with repeated passages removed, and how many lines each lost, whole or in part.

    Lines end at a newline, sentences also at a blank after a full stop, question or
    exclamation mark. Both are compared as they stand; empty lines are passed over when
    windows are formed, and go when the lines around them go. A document of fewer than
    ``window`` lines that aren't empty and fewer than ``words`` words stays as it is, as do
    null and empty texts. Where a text repeats itself, the sentences of a passage's first
    occurrence are never removed on account of that passage. Every removed sentence
    still stands in an earlier place. Rows equal in id and text count as the same
    document, so neither loses lines to the other. A null id comes before all others.
    All columns are kept; a column named like ``removed_column`` is replaced.
    """
    work = Workspace(docs.sparkSession, "repeated-lines")
    row = docs.select(F.struct("*").alias("row"), F.col(id_column).cast("bigint").alias("id"),
                      F.xxhash64(text_column).alias("version"), F.col(text_column).alias("text"))
    # Most windows occur once. Counting their hashes alone first keeps them from being written and shuffled whole.
    hashes = row.select("text").mapInArrow(_hashes(window, words), "hash bigint").groupBy("hash").count()
    again = H.slots(hashes.filter("count > 1").select("hash"))
    windows = work.save(row.select("id", "version", "text").mapInArrow(_windows(window, words, again), _WINDOWS), "windows")
    place = F.struct("id", "version", "first", "last")
    repeated = (windows.groupBy("hash_a", "hash_b").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("n"))
                .filter("n > 1").drop("n"))
    same = F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("version") == F.col("kept.version"))
    begin = F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first"))
    later = (windows.join(repeated, ["hash_a", "hash_b"])
             .filter(~(same & (F.col("first") == F.col("kept.first"))))
             .select("id", "version", begin.alias("first"), "last").filter("first <= last"))
    covered = later.groupBy("id", "version").agg(F.collect_set(F.struct("first", "last")).alias("covered"))
    # The list of covered passages grows with the corpus, so it is shuffled at every size and never broadcast.
    covered = work.finish(covered).select(F.col("id").alias("of_id"), F.col("version").alias("of_version"), "covered")

    # Texts that lose nothing go past the join, so only the others are shuffled.
    changed = H.slots(covered.select(F.xxhash64("of_id", "of_version")))
    row = row.withColumn("may_change", H.may_be_among(changed, F.xxhash64("id", "version")))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    joined = row.filter("may_change").join(covered.hint("merge"), same, "left").select("row", "text", "covered").union(
        row.filter("not may_change").select("row", "text", F.lit(None).cast(covered.schema["covered"].dataType)))
    found = F.arrow_udf(_cut_all, "text string, lines int")(F.when(F.col("covered").isNotNull(), F.col("text")), "covered")
    joined = joined.withColumn("rest", found)
    text = F.when(F.col("covered").isNull(), F.col("text")).otherwise(F.col("rest.text"))
    values = [text.alias(c) if c == text_column else F.col(f"row.`{c}`").alias(c)
              for c in docs.columns if c != removed_column]
    removed = F.when(F.col("covered").isNull(), 0).otherwise(F.col("rest.lines"))
    return joined.select(*values, removed.alias(removed_column))
