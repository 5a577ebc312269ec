"""The languages of a text, as a mixture whose shares sum to one.

Learning counts runs of four bytes per language over all labelled texts. To predict,
each word gets its likelihood under every language, and expectation-maximisation finds
the shares that explain the text's words best. More languages always explain a text a
little better, so a further one is accepted only if it raises the log-likelihood by more
than half the logarithm of the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm import hashing as H

BUCKETS = 1 << 16
STEPS = 8
UNKNOWN = "und"
_LETTER = H.byte_class(lambda b: b >= 0x80 or 97 <= b | 32 <= 122)
_FOLDED = np.where(_LETTER, H.LOWER, 32).astype(np.uint32)
_FOUND = "id bigint, lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def _grams(block: H.Block) -> np.ndarray:
    """The bucket of the four bytes from one before each place; other characters count as blanks."""
    text = np.concatenate([[32], _FOLDED[block.data], [32, 32]]).astype(np.uint32)
    size = len(block.data)
    code = text[:size] | text[1:size + 1] << 8 | text[2:size + 2] << 16 | text[3:size + 3] << 24
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(16)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        names = np.array(batch["lang"].to_pylist(), object)
        for name in dict.fromkeys(names):
            total = counts.setdefault(name, np.zeros(BUCKETS, np.int64))
            for block in H.blocks(batch["text"].filter(pa.array(names == name))):
                inside = _LETTER[block.data]
                total += np.bincount(_grams(block)[inside], minlength=BUCKETS)
    for name, total in counts.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(total[seen])],
                                         names=["lang", "bucket", "n"])


def learn(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of every bucket under each, from all ``(text, lang)`` rows.

    The counts are summed on the cluster; the table that reaches the driver has
    ``BUCKETS`` entries per language at most. Rows with a null text or language are left out.
    """
    rows = labelled.select("text", "lang").filter("text is not null and lang is not null").mapInArrow(
        _count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = sorted(set(rows["lang"].to_pylist()))
    counts = np.zeros((len(names), BUCKETS))
    if names:
        place = {n: i for i, n in enumerate(names)}
        which = np.array([place[n] for n in rows["lang"].to_pylist()])
        counts[which, rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    counts += 0.5
    return names, np.log(counts / counts.sum(axis=1, keepdims=True)).T.astype(np.float32)


def shares(words: np.ndarray, bounds: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mixture shares and log-likelihood of every text, each of which has words.

    ``words`` holds likelihoods, a row per word, scaled so that its largest is 1.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    counts = np.diff(bounds)[:, None]
    share = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        part = words * share[text]
        part /= part.sum(axis=1, keepdims=True) + 1e-30
        share = np.add.reduceat(part, bounds[:-1], axis=0) / counts
    fit = np.log((words * share[text]).sum(axis=1) + 1e-30)
    return share, np.add.reduceat(fit, bounds[:-1])


def mixtures(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Each text's shares over the languages that penalised likelihood selects."""
    everything, _ = shares(words, bounds, np.ones((len(bounds) - 1, words.shape[1])))
    order = np.argsort(-everything, axis=1, kind="stable")
    rank = np.empty_like(order)
    np.put_along_axis(rank, order, np.arange(order.shape[1])[None, :], axis=1)
    best, fit = shares(words, bounds, (rank < 1).astype(float))
    penalty = np.log(np.diff(bounds) + 1) / 2
    growing = np.arange(len(best))
    for n in range(2, words.shape[1] + 1):
        if not len(growing):
            break
        chosen = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in growing.tolist()])
        cut = np.append(0, np.cumsum(np.diff(bounds)[growing]))
        more, better = shares(words[chosen], cut, (rank[growing] < n).astype(float))
        gain = better - fit[growing] > penalty[growing]
        growing = growing[gain]
        best[growing], fit[growing] = more[gain], better[gain]
    return best


def _predict(names: list[str], table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            written = batch["has_letter"].to_numpy(zero_copy_only=False)
            for block in H.blocks(batch["text"]):
                starts, _, bounds = H.runs(block, _LETTER)
                here = np.flatnonzero(written[block.first:block.first + len(block)] & (np.diff(bounds) > 0))
                found = np.zeros((len(block), len(names)))
                if len(here) and names:
                    inside = _LETTER[block.data]
                    scores = table[_grams(block)] * inside[:, None]
                    scores = np.add.reduceat(scores, starts, axis=0)
                    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
                    full = np.flatnonzero(np.diff(bounds))
                    found[full] = mixtures(scores, np.append(bounds[:-1][full], bounds[-1]))
                    found[np.setdiff1d(full, here)] = 0
                top = found.argmax(axis=1) if names else np.zeros(len(block), int)
                best = found.max(axis=1, initial=0)
                yield pa.RecordBatch.from_arrays([
                    batch["id"].slice(block.first, len(block)),
                    pa.array([names[t] if b > 0 else UNKNOWN for t, b in zip(top, best)]), pa.array(np.minimum(best, 1.0)),
                    pa.array([[{"lang": names[j], "share": float(row[j])} for j in np.flatnonzero(row > 0)] for row in found],
                             pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                    names=["id", "lang_pred", "score", "languages"])
    return run


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], id_column: str = "doc_id") -> DataFrame:
    """Every text's main language, its share as ``score``, and all selected languages with theirs.

    A text that is null or has no letter is ``und`` with a score of 0, as is every text
    if no language was learned. Ids may be null or repeat; each row is predicted by its
    text alone. Ties go to the language that comes first in the alphabet.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return rows.mapInArrow(_predict(*model), _FOUND).withColumnRenamed("id", id_column)
