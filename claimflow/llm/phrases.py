"""Phrases whose words stand together more often than by chance, counted over a dictionary of distinct chunks.

Every text is parsed into chunks that begin and end at certain pairs of words, chosen by
their hash alone. Neighbouring chunks share that pair. Equal passages therefore give equal
chunks wherever they stand, and each distinct chunk is kept once with its frequency. Words,
pairs and triples are then counted inside the chunks, weighted by it. A phrase that begins
in the pair two chunks share is left to the later one, so each occurrence counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.llm import hashing as H
from claimflow.session import Workspace

#: One pair of neighbouring words in so many begins a chunk.
CHUNK_WORDS = 32
#: A task adds up so many phrases before it passes on their counts.
HELD = 3_000_000
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = H.byte_class(lambda b: b in _BREAKS)
_WORD = H.byte_class(lambda b: b not in _BREAKS + b" \t")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chunks of each text; the last one of a text ends with a newline, which no other does."""
    for batch in batches:
        for block in H.blocks(batch["text"]):
            data = np.append(H.LOWER[block.data], np.uint8(0x0A))
            starts, ends, bounds = H.runs(block, _WORD)
            if not len(starts):
                continue
            words = H.text_hashes(data, starts, ends)
            text = np.repeat(np.arange(len(block)), np.diff(bounds))
            pair = H.mix(words[:-1] + H.mix(words[1:])) % np.uint64(CHUNK_WORDS) == 0
            begins = np.append(pair & (text[:-1] == text[1:]), False)
            begins[bounds[:-1][np.diff(bounds) > 0]] = True
            first = np.flatnonzero(begins)
            following = np.append(first[1:], len(starts))
            last = text[first] != np.append(text[following[:-1]], -1)
            size = ends[np.where(last, following - 1, np.minimum(following + 1, len(starts) - 1))] - starts[first]
            offsets = np.zeros(len(first) + 1, np.int64)
            np.cumsum(size + last, out=offsets[1:])
            at = np.arange(offsets[-1]) + np.repeat(starts[first] - offsets[:-1], size + last)
            held = data[np.minimum(at, len(data) - 1)]
            held[offsets[1:][last] - 1] = 0x0A
            chunks = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(held)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(text[first] + block.first)), chunks], names=["lang", "chunk"])


class _Words:
    """The words of a batch of chunks: a key each (of word and language), and which follow each other in a piece."""

    def __init__(self, block: H.Block, langs: np.ndarray, copies: np.ndarray):
        starts, ends, bounds = H.runs(block, _WORD)
        chunk = np.repeat(np.arange(len(block)), np.diff(bounds))
        self.chunk, self.starts, self.ends = chunk, starts, ends
        self.keys = H.mix(H.text_hashes(block.data, starts, ends) + H.mix(langs)[chunk])
        self.copies = copies[chunk]
        ended = block.data[block.offsets[1:] - 1] == 0x0A
        self.owned = ended[chunk] | (np.arange(len(starts)) < bounds[1:][chunk] - 2)
        broken = np.append(0, np.cumsum(_BREAK[block.data]))[starts]
        self.joined = np.append((chunk[1:] == chunk[:-1]) & (broken[1:] == broken[:-1]), False) if len(starts) else np.zeros(0, bool)


def _read(batch: pa.RecordBatch) -> Iterator[tuple[H.Block, _Words]]:
    langs = batch["lang"].dictionary_encode()
    names = H.blocks(langs.dictionary, 1 << 40)
    hashes = np.concatenate([H.text_hashes(b.data, b.offsets[:-1], b.offsets[1:]) for b in names])[langs.indices.to_numpy()]
    copies = batch["copies"].to_numpy()
    for block in H.blocks(batch["chunk"]):
        rows = slice(block.first, block.first + len(block))
        yield block, _Words(block, hashes[rows], copies[rows])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word and language, added up per batch."""
    for batch in batches:
        for block, words in _read(batch):
            keys, where, which = np.unique(words.keys[words.owned], return_index=True, return_inverse=True)
            if not len(keys):
                continue
            counts = np.bincount(which, words.copies[words.owned]).astype(np.int64)
            at = np.flatnonzero(words.owned)[where]
            raw = block.data.tobytes()
            text = [raw[a:b].decode() for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(H.signed(keys)), batch["lang"].take(pa.array(words.chunk[at] + block.first)), pa.array(text, pa.string()), pa.array(counts)],
                names=["key", "lang", "word", "f"])


def _add_up(size: int, found: list[np.ndarray]) -> pa.RecordBatch:
    """Distinct phrases, given as rows of word keys and a count, with the sum of their counts."""
    rows = np.concatenate(found, axis=1)
    order = np.argsort(rows[size], kind="stable")
    rows = rows[:, order]
    first = np.flatnonzero(np.append(True, rows[size, 1:] != rows[size, :-1]))
    counts = np.add.reduceat(rows[size + 1], first)
    return pa.RecordBatch.from_arrays([*(pa.array(H.signed(rows[k, first])) for k in range(size)), pa.array(H.signed(counts))],
                                      names=[*(f"w{k + 1}" for k in range(size)), "f"])


def _pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return H.mix(first * np.uint64(3) + H.mix(second))


def _count_phrases(size: int, frequent: np.ndarray) -> Callable:
    """Occurrences of pairs, or triples, of words whose parts are all in the bitmap ``frequent``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for _, words in _read(batch):
                keys, joined = words.keys, words.joined
                if size == 2:
                    known = H.among(frequent, keys)
                    at = np.flatnonzero(joined[:-1] & known[:-1] & known[1:] & words.owned[:-1])
                else:
                    known = joined[:-1] & H.among(frequent, _pair_keys(keys[:-1], keys[1:]))
                    at = np.flatnonzero(known[:-1] & known[1:] & words.owned[:-2])
                if not len(at):
                    continue
                parts = [keys[at + k] for k in range(size)]
                whole = _pair_keys(parts[0], parts[1]) if size == 2 else _pair_keys(_pair_keys(parts[0], parts[1]), parts[2])
                found.append(np.stack([*parts, whole, words.copies[at].astype(np.uint64)]))
                held += len(at)
                if held > HELD:
                    yield _add_up(size, found)
                    found, held = [], 0
        if found:
            yield _add_up(size, found)
    return run


def _pair_key_column(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        first, second = (batch[c].to_numpy().view(np.uint64) for c in ("w1", "w2"))
        yield pa.RecordBatch.from_arrays([pa.array(H.signed(_pair_keys(first, second)))], names=["key"])


def _score(a: str, left: str, right: str) -> str:
    """floor(1000000 * a * a / (left * right)) in exact decimals; each count may have 15 digits."""
    wide = [f"cast({c} as decimal(15,0))" for c in (a, left, right)]
    return f"(cast(1000000 as decimal(7,0)) * ({wide[0]} * {wide[0]})) div ({wide[1]} * {wide[2]})"


def mine_phrases(docs: DataFrame, least: int = 10, first: int = 2000, shadow_percent: int = 50) -> DataFrame:
    """Each language's ``first`` strongest phrases of two or three words that occur ``least`` times or more.

    A-Z are lower-cased. Phrases never cross punctuation or line ends; words end at blanks
    and tabs. ``a`` counts the phrase. Cut in two after one of its words, ``l`` and ``r``
    count its parts and ``score`` is a million times a * a / (l * r), rounded down, for the
    cut with the lowest score, the earliest of equals. A pair is left out if a triple that
    holds it occurs at least ``shadow_percent`` percent as often. ``n`` counts all words of
    the language. A null language is ``und``; null and empty texts have no words.
    """
    work = Workspace(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    chunks = texts.mapInArrow(_chunks, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count(F.lit(1)).alias("copies"))
    chunks = work.save(chunks, "chunks")
    counted = chunks.mapInArrow(_count_words, "key bigint, lang string, word string, f bigint").groupBy("key", "lang", "word").agg(
        F.sum("f").alias("f"))
    counted = work.save(counted, "words")
    words = counted.filter(F.col("f") >= least)
    totals = counted.groupBy("lang").agg(F.sum("f").alias("n"))

    def phrases(size: int, keys: DataFrame) -> DataFrame:
        names = [f"w{k + 1}" for k in range(size)]
        found = chunks.mapInArrow(_count_phrases(size, H.slots(keys)), ", ".join(f"{c} bigint" for c in [*names, "f"]))
        return work.save(found.groupBy(*names).agg(F.sum("f").alias("f")).filter(F.col("f") >= least), f"phrases-{size}")

    pairs = phrases(2, words.select("key"))
    triples = phrases(3, pairs.mapInArrow(_pair_key_column, "key bigint"))

    def named(df: DataFrame, k: int) -> DataFrame:
        side = words.select(F.col("key").alias(f"w{k}"), F.col("word").alias(f"t{k}"), F.col("f").alias(f"f{k}"), F.col("lang").alias(f"lang{k}"))
        return df.join(side, f"w{k}")

    inside = triples.select("w1", "w2", "f").union(triples.select("w2", "w3", "f")).groupBy("w1", "w2").agg(F.max("f").alias("longer"))
    free = pairs.join(inside, ["w1", "w2"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < shadow_percent * F.col("f")))
    two = named(named(free, 1), 2).selectExpr(
        "lang1 as lang", "concat_ws(' ', t1, t2) as phrase", "f as a", "f1 as l", "f2 as r", f"{_score('f', 'f1', 'f2')} as score")
    parts = triples.join(pairs.select("w1", "w2", F.col("f").alias("f12")), ["w1", "w2"]).join(
        pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("f").alias("f23")), ["w2", "w3"])
    three = named(named(named(parts, 1), 2), 3).selectExpr(
        "lang1 as lang", "concat_ws(' ', t1, t2, t3) as phrase", "f as a",
        f"least(struct({_score('f', 'f1', 'f23')} as score, 1 as k, f1 as l, f23 as r), "
        f"struct({_score('f', 'f12', 'f3')} as score, 2 as k, f12 as l, f3 as r)) as cut").selectExpr(
        "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.union(three).withColumn("rank", F.row_number().over(strongest)).filter(F.col("rank") <= first)
    return work.finish(ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
