"""Toxicity by a factorization machine over hashed terms.

Terms are words and their beginnings, which also catch inflected forms. Each term has a
weight and a short vector; a text's score adds the weights of its terms and the products
of their vectors for every pair of terms, so that a pair can count for more, or less, than
its two terms do alone. The pair sum is taken from sums and squares, in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import hashing as H
from claimflow.session import Workspace

BUCKETS = 1 << 20
#: Bytes of a word's beginning that are terms of their own, beside the whole word.
BEGINNINGS = (5, 6, 7, 9)
#: Chi-squared values up to this are likely among as many terms as a corpus has, by chance alone.
CHANCE = 20.0
_LETTER = H.byte_class(lambda b: b >= 0x80 or 97 <= b | 32 <= 122)


def terms(block: H.Block) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all terms of each text, repeats included, and the text each belongs to."""
    block.data = H.LOWER[block.data]
    starts, ends, bounds = H.runs(block, _LETTER)
    text = np.repeat(np.arange(len(block)), np.diff(bounds))
    found, owner = [H.run_hashes(block.data, starts, ends)], [text]
    for size in BEGINNINGS:
        longer = ends - starts > size
        found.append(H.run_hashes(block.data, starts[longer], starts[longer] + size) ^ np.uint64(size))
        owner.append(text[longer])
    return (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owner)


@dataclass
class Machine:
    """``place`` maps a bucket to its row of ``weights`` and ``vectors``, or to -1."""

    place: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def logits(self, features: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
        """Scores of ``texts`` texts from the distinct features that each holds."""
        out = np.full(texts, self.bias)
        np.add.at(out, text, self.weights[features])
        total, squares = np.zeros((texts, self.vectors.shape[1])), np.zeros(texts)
        np.add.at(total, text, self.vectors[features])
        np.add.at(squares, text, (self.vectors[features] ** 2).sum(axis=1))
        return out + ((total ** 2).sum(axis=1) - squares) / 2


def known_terms(block: H.Block, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (feature, text) pairs of the terms that ``place`` knows."""
    buckets, text = terms(block)
    feature = place[buckets]
    used = feature >= 0
    pairs = np.unique(text[used] * BUCKETS + feature[used])
    return pairs % BUCKETS, pairs // BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of either label hold each bucket."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        label = batch["label"].to_numpy()
        for block in H.blocks(batch["text"]):
            buckets, text = terms(block)
            pairs = np.unique(text * BUCKETS + buckets)
            np.add.at(counts, (label[block.first + pairs // BUCKETS], pairs % BUCKETS), 1)
    seen = np.flatnonzero(counts.sum(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), *(pa.array(c[seen]) for c in counts)],
                                     names=["bucket", "clean", "toxic"])


def _examples(place: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in H.blocks(batch["text"]):
                feature, text = known_terms(block, place)
                ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["label"].slice(block.first, len(block)), pa.ListArray.from_arrays(pa.array(ends), pa.array(feature))],
                    names=["label", "features"])
    return run


def fit(rows: list[tuple[int, np.ndarray]], place: np.ndarray, size: int, factors: int = 4, passes: int = 40,
        rate: float = 0.1, decay: float = 1e-5, seed: int = 7) -> Machine:
    """Minimise logistic loss by stochastic gradients with per-weight step sizes (Adagrad)."""
    random = np.random.default_rng(seed)
    model = Machine(place, np.zeros(size), random.normal(0, 0.01, (size, factors)), 0.0)
    labels = np.array([r[0] for r in rows], float)
    seen_w, seen_v = np.full(size, 1e-6), np.full((size, factors), 1e-6)
    for _ in range(passes):
        order = random.permutation(len(rows))
        for start in range(0, len(order), 256):
            batch = order[start:start + 256]
            sizes = [len(rows[i][1]) for i in batch]
            feature = np.concatenate([rows[i][1] for i in batch]).astype(np.int64)
            text = np.repeat(np.arange(len(batch)), sizes)
            error = 1 / (1 + np.exp(-np.clip(model.logits(feature, text, len(batch)), -30, 30))) - labels[batch]
            model.bias -= rate * error.mean()
            total = np.zeros((len(batch), factors))
            np.add.at(total, text, model.vectors[feature])
            touched, at = np.unique(feature, return_inverse=True)
            grad_w = np.bincount(at, error[text], len(touched)) + decay * model.weights[touched]
            grad_v = np.zeros((len(touched), factors))
            np.add.at(grad_v, at, error[text][:, None] * (total[text] - model.vectors[feature]))
            grad_v += decay * model.vectors[touched]
            seen_w[touched] += grad_w ** 2
            seen_v[touched] += grad_v ** 2
            model.weights[touched] -= rate * grad_w / np.sqrt(seen_w[touched])
            model.vectors[touched] -= rate * grad_v / np.sqrt(seen_v[touched])
    return model


def learn(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, features: int = 2048) -> Machine:
    """Fit the machine on about ``fit_rows`` ids of ``labels (doc_id, toxic)``, drawn by a hash of the id.

    The terms used are those whose presence differs most between the labels, by a chi-squared
    test on the same rows, beyond what chance explains. Rows with a null id or label are left
    out. An id counts once, however often it is labelled (toxic if any label says so) or
    repeated among the documents (the least text in order). The drawn labels are few by that
    bound, so they are broadcast, and their texts are written once. Without documents of both
    labels the machine knows no terms and gives every text the share of toxic labels, with
    one toxic and two clean ones added, so that nothing is called toxic without evidence.
    """
    usable = labels.select(F.col("doc_id").alias("of_id"), F.col("toxic").cast("int").alias("label")).filter(
        "of_id is not null and label in (0, 1)").groupBy("of_id").agg(F.max("label").alias("label"))
    share = fit_rows / max(usable.count(), fit_rows)
    drawn = usable.filter(F.pmod(F.xxhash64("of_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(drawn), F.col("doc_id") == F.col("of_id"))
    work = Workspace(docs.sparkSession, "toxicity")
    rows = work.save(texts.groupBy("of_id", "label").agg(F.min("text").alias("text")).select("label", "text"), "drawn")
    per_label = dict(rows.groupBy("label").count().collect())
    clean, toxic = per_label.get(0, 0), per_label.get(1, 0)
    if not clean or not toxic:
        work.discard()
        return Machine(np.full(BUCKETS, -1, np.int64), np.zeros(1), np.zeros((1, 1)), float(np.log((toxic + 1) / (clean + 2))))
    counts = rows.mapInArrow(_count, "bucket bigint, clean bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    expected = (F.col("clean") + F.col("toxic")) * toxic / (clean + toxic)
    gap = (F.abs(F.col("toxic") - expected) - 0.5) ** 2 / (expected * clean / (clean + toxic))
    best = counts.filter("clean + toxic > 2").filter(gap > CHANCE).orderBy(gap.desc(), "bucket").limit(features).select("bucket").toArrow()
    place = np.full(BUCKETS, -1, np.int64)
    place[best["bucket"].to_numpy()] = np.arange(best.num_rows)
    found = rows.mapInArrow(_examples(place), "label int, features array<bigint>").toArrow()
    work.discard()
    examples = sorted(((label, np.array(f, np.int64)) for label, f in zip(found["label"].to_pylist(), found["features"].to_pylist())),
                      key=lambda r: (r[0], r[1].tobytes()))  # the same order on every run
    return fit(examples, place, max(1, best.num_rows))


def _score(model: Machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in H.blocks(batch["text"]):
                logits = model.logits(*known_terms(block, model.place), len(block))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(block.first, len(block)), pa.array(1 / (1 + np.exp(-np.clip(logits, -500, 500))))],
                    names=["doc_id", "score"])
    return run


def score(docs: DataFrame, model: Machine) -> DataFrame:
    """``doc_id, score`` for every row, from 0 to 1, by its whole text alone.

    Null and empty texts get the score of a text without known terms. Ids may be null or repeat.
    """
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        _score(model), "doc_id bigint, score double")
