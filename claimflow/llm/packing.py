"""Pack documents into token sequences of a fixed length with little padding.

Shortest-pack-first histogram packing. Documents are cut into full sequences and a
rest. Only the histogram of piece lengths, which has one row per length however
many documents there are, is packed on the driver: lengths are placed longest
first, each into the packs with the most room, and what is tracked is how many
packs share a pattern of lengths, not single packs. The patterns are then joined
back to the pieces: the n-th piece of a length takes the n-th place for it.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm.tokens import token_ids
from claimflow.session import Workspace

SEQUENCE_TOKENS = 1024
BATCH_ROWS = 500  # texts whose ids a task holds at once
_PIECES = "id bigint, start bigint, length bigint, tokens bigint, ids binary, part int, nth bigint"


def _cut(folder: str, size: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, encoders = TaskContext.get().partitionId(), {}
        seen = np.zeros(size + 1, np.int64)
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            rows = defaultdict(list)
            for i, ids in enumerate(token_ids(folder, batch["text"], end, encoders)):
                for start in range(0, len(ids), size):
                    piece = ids[start:start + size]
                    rows["row"].append(i)
                    rows["start"].append(start)
                    rows["length"].append(len(piece))
                    rows["tokens"].append(len(ids))
                    rows["ids"].append(piece.tobytes())
                    rows["nth"].append(seen[len(piece)])
                    seen[len(piece)] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows["row"])), *(pa.array(rows[c], pa.int64()) for c in ("start", "length", "tokens")),
                     pa.array(rows["ids"], pa.binary()), pa.array([part] * len(rows["row"]), pa.int32()),
                     pa.array(rows["nth"], pa.int64())], names=["id", "start", "length", "tokens", "ids", "part", "nth"])
    return run


def token_pieces(work: Workspace, docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS,
                 end: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's ids, followed by ``end``, in pieces of at most ``size``.

    ``ids`` holds little-endian unsigned 32-bit values. ``part`` and ``nth`` number
    the pieces of each length. A null or empty text is the end mark alone. Ids may be
    null or repeat; each row is a document of its own.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    source = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return work.save(source.mapInArrow(_cut(folder, size, end), _PIECES), "pieces")


def pack_histogram(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each summing to ``size`` at most, and how many packs have each."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            widest = max((space for space, packs in room.items() if packs and space >= length), default=None)
            pattern, packs = room[widest].pop() if widest is not None else ((), left)
            used = min(left, packs)
            if packs > used:
                room[widest].append((pattern, packs - used))
            room[(size if widest is None else widest) - length].append(((*pattern, length), used))
            left -= used
    return [entry for packs in room.values() for entry in packs]


def _places(patterns: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For runs of pieces of one length: length, first and last rank, the first one's sequence, offset."""
    taken, sequence, rows = defaultdict(int), 0, []
    for pattern, packs in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken[length], taken[length] + packs - 1, sequence, offset))
            taken[length] += packs
            offset += length
        sequence += packs
    return rows


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that carry ``length``, ``part`` and ``nth``.

    Every sequence is filled from 0 without gaps. Other columns are kept.
    """
    spark = pieces.sparkSession
    per_part = pieces.groupBy("length", "part").count()
    counts = {r["length"]: r["n"] for r in per_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    places = spark.createDataFrame(_places(pack_histogram(counts, size)),
                                   "length bigint, low bigint, high bigint, first_sequence bigint, offset bigint")
    # Lengths times partitions: this grows with the corpus, so it is shuffled at every size and never broadcast.
    ranked = pieces.join(before.hint("merge"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("nth"))
    # The places depend on the sequence length alone, not on the number of documents.
    placed = ranked.join(F.broadcast(places), "length").filter("rank between low and high")
    return placed.withColumn("sequence_id", F.expr("first_sequence + rank - low")).select(
        *[c for c in pieces.columns if c not in ("part", "nth")], "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents' token pieces, with their ids and their place in the packed sequences.

    The pieces are written once, under the checkpoint folder; the result reads them from there
    and is not written a second time.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = token_pieces(work, docs, tokenizer_dir, size, id_column=id_column, text_column=text_column)
    return place_pieces(pieces, size).withColumnRenamed("id", id_column)
