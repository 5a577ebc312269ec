"""Top-k search against all inner products."""

from __future__ import annotations

import math
import random

import pytest

from claimflow.llm import vector_search
from claimflow.llm.vector_search import top_k


@pytest.mark.parametrize("components", [vector_search.COMPONENTS, 24 * 20])
def test_results_equal_those_of_all_products(spark, monkeypatch, components):
    monkeypatch.setattr(vector_search, "COMPONENTS", components)  # the smaller one makes many shards and blocks
    draw = random.Random(4)
    rows = [(i, [draw.uniform(-1, 1) for _ in range(24)]) for i in range(600)]
    rows += [(1000 + i, list(rows[i % 7][1])) for i in range(60)]  # ties
    odd = [(2000, None), (2020, []), (2040, [None] * 24), (2060, [math.nan] * 24), (2080, [math.inf] + [0.0] * 23), (None, rows[0][1])]
    short, huge = [(2100, [0.9, 0.9])], [(2120, [1e14] + [0.5] * 23)]
    for more in (short, huge):
        table = spark.createDataFrame(rows + odd + more, "vec_id bigint, embedding array<double>").repartition(3)
        found = {(r[0], r[1]): (r[2], r[3]) for r in top_k(table, table.filter("vec_id % 20 = 0"), k=5).collect()}
        whole = {i: [math.floor(64 * x) for x in v] for i, v in rows + more}
        wanted = {}
        for q in (i for i in whole if i % 20 == 0):
            scores = sorted((-max(-2**63, min(2**63 - 1, sum(a * b for a, b in zip(whole[q], v)))), i) for i, v in whole.items() if i != q)
            wanted |= {(q, n): (i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
        assert found == wanted


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id bigint, embedding array<float>")
    assert [tuple(r) for r in top_k(table, table.filter("vec_id = 0")).collect()] == [(0, 1, 1, 64 * 128)]
    assert top_k(table.limit(0), table).count() == 0
