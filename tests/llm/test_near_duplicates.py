"""Near-duplicate groups against all pairs of small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from claimflow.llm import near_duplicates as N
from texts import ODD, documents, sentences


def brute(texts, size, percent):
    sets = []
    for t in texts:
        words = "".join(c.lower() if c.isascii() else c for c in t or "").translate({c: 32 for c in range(9, 14)}).split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((root[i], root[j]))
                root = [x if r == y else r for r in root]
    return {i: (len(s), root[i], root[i] == i) for i, s in enumerate(sets)}


def family(seed, copies, edits):
    """A text, copies of it, and copies of copies, each with a few words changed."""
    draw, out = random.Random(seed), [sentences(seed, 90)]
    for _ in range(copies):
        copy = list(draw.choice(out))
        for _ in range(draw.randrange(edits)):
            copy[draw.randrange(len(copy))] = f"new{draw.randrange(10**6)}"
        out.append(copy)
    return [" ".join(t) for t in out]


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    texts = ODD + family(1, 60, 6) + family(2, 8, 3) + ["a b c d"] * 5 + [" ".join(sentences(s, 40)) for s in range(9, 19)]
    random.Random(3).shuffle(texts)
    found = N.near_duplicates(documents(spark, texts), size, percent)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == brute(texts, size, percent)


def test_no_rows_null_ids_and_repeated_rows(spark):
    df = documents(spark, ["a b c d e f"] * 3, extra=False)
    assert N.near_duplicates(df.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (7, "a b c d e f")],
                                 "doc_id bigint, text string")
    found = sorted(map(tuple, N.near_duplicates(rows).collect()), key=str)
    assert found == sorted([(None, 2, None, True), (4, 2, 4, True), (4, 2, 4, True), (7, 2, 4, False)], key=str)


def test_the_likelihood_finds_the_similarity():
    draw = np.random.default_rng(1)
    shared, own = draw.integers(0, 2**63, 800).astype(np.uint64), draw.integers(0, 2**63, (2, 100)).astype(np.uint64)
    factors = N.H.constants(400, 3)
    a, b = (N.registers(np.array([(np.append(shared, o) * f).min() for f in factors]))[None] for o in own)
    assert N.reaches(a, b, np.array([900.0]), np.array([900.0]), 0.7)[0]
    assert not N.reaches(a, b, np.array([900.0]), np.array([900.0]), 0.9)[0]  # it is 0.8
