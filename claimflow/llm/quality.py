"""Text quality without hand-made labels.

Simple labellers each look at one trait of a text and vote junk or fine, or don't vote.
How far each can be trusted is not assumed but estimated: expectation-maximisation finds
the accuracies and the share of junk that explain the votes on all documents together.
The documents' resulting junk probabilities then train a linear scorer over hashed runs
of character shapes and marks of repetition, which also judges texts on which few labellers vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import hashing as H

#: Traits, and the share from which each labeller votes junk. Below it the labeller doesn't vote.
JUNK_FROM = {
    "symbols": 0.03,       # signs that prose rarely has, per character
    "odd words": 0.25,     # words that aren't letters with at most one punctuation mark at the end
    "capitals": 0.3,       # upper-case letters per letter
    "exclamations": 0.02,  # exclamation marks per character
    "columns": 0.01,       # vertical bars per character
    "repeats": 0.3,        # runs of five words that stood earlier in the text
    "stutter": 0.1,        # words equal to the one before
}
#: Two more vote fine: on texts of plain words in lower case, and on texts that hardly repeat themselves.
LABELLERS = (*JUNK_FROM, "plain", "varied")
BUCKETS = 2048
#: Shares of repeated runs of five words, and of words equal to the one before, that the scorer tells apart.
REPEATS_FROM, STUTTER_FROM = (0.1, 0.2, 0.3, 0.5, 0.7, 0.9), (0.03, 0.1, 0.2, 0.4)
FEATURES = BUCKETS + len(REPEATS_FROM) + len(STUTTER_FROM)
_SYMBOL = H.byte_class(lambda b: chr(b) in "#$%&*+<=>@\\^_`{}~")
_MARK = H.byte_class(lambda b: chr(b) in ".,;:!?")
_UPPER = H.byte_class(lambda b: 65 <= b <= 90)
_LETTER = H.byte_class(lambda b: b >= 0x80 or 97 <= b | 32 <= 122)
_DIGIT = H.byte_class(lambda b: 48 <= b <= 57)
_SHAPE = np.array([65 if _UPPER[b] else 97 if _LETTER[b] else 48 if _DIGIT[b] else b for b in range(256)], np.uint32)


def _per_text(marked: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.append(0, np.cumsum(marked))
    return total[offsets[1:]] - total[offsets[:-1]]


def repetition(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shares of five-word runs that stood earlier in it, and of words equal to the one before."""
    again = np.append(False, words[1:] == words[:-1])[:len(words)]
    again[bounds[:-1][bounds[:-1] < len(words)]] = False
    grams, of = H.grams(words, bounds, 5)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(of))
    seen = np.ones(len(grams), bool)
    seen[np.unique(grams ^ H.mix(text.astype(np.uint64)), return_index=True)[1]] = False
    return _per_text(seen, of) / np.maximum(np.diff(of), 1), _per_text(again, bounds) / np.maximum(np.diff(bounds), 1)


def votes(block: H.Block) -> np.ndarray:
    """A row per text and a column per labeller: 1 for junk, -1 for fine, 0 for no vote."""
    data, size = block.data, np.maximum(np.diff(block.offsets), 1)
    starts, ends, bounds = H.runs(block, H.NOT_SPACE)
    words, count = H.run_hashes(data, starts, ends), np.maximum(np.diff(bounds), 1)
    letters = np.append(0, np.cumsum(_LETTER[data]))
    plain = letters[ends] - letters[starts] + _MARK[data[ends - 1]] == ends - starts
    traits = np.stack([
        _per_text(_SYMBOL[data], block.offsets) / size, 1 - _per_text(plain, bounds) / count,
        _per_text(_UPPER[data], block.offsets) / np.maximum(_per_text(_LETTER[data], block.offsets), 1),
        _per_text(data == 33, block.offsets) / size, _per_text(data == 124, block.offsets) / size,
        *repetition(words, bounds)], axis=1)
    junk = traits >= np.array(list(JUNK_FROM.values()))
    _, odd, capitals, _, _, repeats, stutter = traits.T
    fine = np.stack([(odd < 0.1) & (capitals < 0.2), (repeats < 0.1) & (stutter < 0.03)], axis=1)
    cast = np.concatenate([junk.astype(np.int8), -fine.astype(np.int8)], axis=1)
    cast[np.diff(bounds) == 0] = 0
    return cast


def shapes(block: H.Block) -> np.ndarray:
    """How often each hashed run of four character shapes occurs in each text, scaled to a length below 1.

    The shorter a text, the shorter its row, so that a few odd characters don't decide.
    """
    shape = np.concatenate([_SHAPE[block.data], np.zeros(3, np.uint32)])
    n = len(block.data)
    code = shape[:n] | shape[1:n + 1] << 8 | shape[2:n + 2] << 16 | shape[3:n + 3] << 24
    bucket = ((code * np.uint32(0x9E3779B1)) >> np.uint32(21)).astype(np.int64)
    text = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    counts = np.sqrt(np.bincount(text * BUCKETS + bucket, minlength=len(block) * BUCKETS).reshape(len(block), BUCKETS))
    return counts / np.sqrt(np.diff(block.offsets) + 100.0)[:, None]


def features(block: H.Block) -> np.ndarray:
    """The shapes of each text, and marks for how much it repeats itself, which shapes don't show."""
    starts, ends, bounds = H.runs(block, H.NOT_SPACE)
    repeats, stutter = repetition(H.run_hashes(block.data, starts, ends), bounds)
    marks = np.concatenate([repeats[:, None] >= REPEATS_FROM, stutter[:, None] >= STUTTER_FROM], axis=1)
    size = np.diff(block.offsets)
    return np.concatenate([shapes(block), marks * np.sqrt(size / (size + 100.0))[:, None] / 2], axis=1)


def _pattern(cast: np.ndarray) -> np.ndarray:
    return (cast.astype(np.int64) + 1) @ 3 ** np.arange(cast.shape[1])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(3 ** len(LABELLERS), np.int64)
    for batch in batches:
        for block in H.blocks(batch["text"]):
            total += np.bincount(_pattern(votes(block)), minlength=len(total))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["pattern", "n"])


def trust(counts: np.ndarray, steps: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Each vote pattern's probability of junk, and how often every labeller votes on fine and on junk texts.

    ``counts`` has an entry per pattern. Every labeller casts one kind of vote only, so the two
    rates are its accuracy: the more they differ, the more its vote weighs. A labeller that
    doesn't vote says nothing, because each kind of junk is seen by a few of them only.
    """
    cast = np.arange(len(counts))[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1
    junk = np.where((cast == 1).any(axis=1), 0.9, 0.1)  # to start with, any junk vote counts
    for _ in range(steps):
        weight = np.stack([(1 - junk) * counts, junk * counts])
        size = weight.sum(axis=1, keepdims=True)
        rates = (weight @ (cast != 0) + 0.5) / (size + 1)
        odds = (cast != 0) @ np.log(rates[1] / rates[0]) + np.log((size[1] + 1) / (size[0] + 1))
        junk = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return junk, rates


def _examples(junk: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in H.blocks(batch["text"]):
                values = features(block).astype(np.float16)
                yield pa.RecordBatch.from_arrays([pa.array(junk[_pattern(votes(block))]),
                                                  pa.array([v.tobytes() for v in values], pa.binary())], names=["junk", "features"])
    return run


def fit(values: np.ndarray, junk: np.ndarray, steps: int = 400, rate: float = 2.0, decay: float = 1e-6) -> np.ndarray:
    """Weights of a logistic scorer of the junk probabilities, by gradient steps with momentum.

    The last weight is the constant. It stays at the share of junk in the corpus, so that a
    text too short to show any trait is judged like the average one.
    """
    weights, pace = np.zeros(values.shape[1], np.float32), np.zeros(values.shape[1], np.float32)
    share = np.clip(junk.mean(), 1e-3, 0.5)
    constant = np.float32(np.log(share / (1 - share)))
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(values @ weights + constant, -30, 30)))
        pace = 0.95 * pace - rate * ((chance - junk).astype(np.float32) @ values / len(values) + decay * weights)
        weights += pace
    return np.append(weights, constant)


def _fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit the scorer on the drawn rows, in the task that they were sent to."""
    junk, values = [], []
    for batch in batches:
        junk.append(batch["junk"].to_numpy())
        values.append(np.frombuffer(b"".join(batch["features"].to_pylist()), np.float16).reshape(-1, FEATURES).astype(np.float32))
    if sum(map(len, junk)):
        yield pa.RecordBatch.from_arrays([pa.array([fit(np.concatenate(values), np.concatenate(junk)).tobytes()])], names=["weights"])


def draw(docs: DataFrame, share: float) -> DataFrame:
    """``doc_id, text`` of about this share of the rows, the same on every run.

    The hash covers id and text, so that a text which many documents hold is drawn as often
    as its share of the rows; rows equal in both count as one.
    """
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40))
    return docs.select("doc_id", "text").filter(place < int(share * (1 << 40))).distinct()


def learn(docs: DataFrame, fit_rows: int = 8_000) -> np.ndarray | None:
    """A scorer learned from all documents' votes and the features of about ``fit_rows`` of them.

    Null and blank texts are left out; without any other, there is no scorer.
    """
    texts = docs.select("doc_id", "text").filter(F.col("text").rlike(r"\S"))
    rows = texts.select("text").mapInArrow(_count, "pattern bigint, n bigint").groupBy("pattern").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(3 ** len(LABELLERS))
    for row in rows:  # one row per pattern of votes at most
        counts[row["pattern"]] = row["n"]
    if not counts.sum():
        return None
    junk, _ = trust(counts)
    drawn = draw(texts, min(1.0, fit_rows / counts.sum())).select("text")
    # The draw has a bounded size, so one task can hold it; the driver only gets the weights.
    examples = drawn.mapInArrow(_examples(junk), "junk double, features binary").repartition(1)
    found = examples.sortWithinPartitions("junk", "features").mapInArrow(_fit, "weights binary").first()
    return None if found is None else np.frombuffer(found["weights"], np.float32)


def _quality(block: H.Block, weights: np.ndarray | None) -> np.ndarray:
    junk = np.full(len(block), -30.0) if weights is None else features(block) @ weights[:-1] + weights[-1]
    junk[_per_text(H.NOT_SPACE[block.data], block.offsets) == 0] = 500
    return 1 / (1 + np.exp(np.clip(junk, -500, 500)))


def _score(weights: np.ndarray | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in H.blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(block.first, len(block)), pa.array(_quality(block, weights))],
                                                 names=["doc_id", "quality"])
    return run


def score(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """``doc_id, quality, accepted`` for every row; quality runs from 0 (junk) to 1, and 0.5 is accepted.

    Null, empty and blank texts have quality 0. Without a scorer all other texts are
    accepted. Ids may be null or repeat. Each row is judged by its whole text alone.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _score(weights), "doc_id bigint, quality double").withColumn("accepted", F.col("quality") >= 0.5)


def accepted(docs: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """The rows that ``score`` accepts, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in H.blocks(batch["text"]):
                yield batch.slice(block.first, len(block)).filter(pa.array(_quality(block, weights) >= 0.5))
    return docs.mapInArrow(run, docs.schema)
