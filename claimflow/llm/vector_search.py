"""Exact top-k search by inner product with MaxScore pruning.

Every component is a query term, and every shard of the vectors keeps its values term
by term with the largest and smallest of each, which bound what a term can add to a
score. For a query, the terms with the widest bounds are essential: they are summed for
all vectors of the shard. The others are probed in turn, and only for vectors whose
score could still reach the k-th best one found so far. No vector is skipped unless its
bound proves it too low, so results are exact. The best of all shards are then merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEW_ROWS = 8192
COMPONENTS = 1 << 22  # of one side of a task: 32 MB as floats
SCALE = 64
_HITS = "query_id bigint, vec_id bigint, score bigint"
_EXACT = 2.0 ** 53


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole-number components, one row per vector; missing trailing ones are 0."""
    values = column.combine_chunks()
    lengths = np.diff(values.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = np.floor(SCALE * values.flatten().to_numpy())
    return out


def _whole(m: np.ndarray) -> np.ndarray:
    """Values beyond what a float adds exactly, as Python's unbounded integers."""
    return np.array([int(x) for x in m.ravel()], object).reshape(m.shape)


class Shard:
    """A shard's vectors, term by term, with the bounds of each term."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.terms = ids[order], np.ascontiguousarray(vectors[order].T)
        self.high, self.low = self.terms.max(axis=1), self.terms.min(axis=1)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best vectors but the query's own; ties go to smaller ids."""
        most, least = np.maximum(query * self.high, query * self.low), np.minimum(query * self.high, query * self.low)
        order = np.argsort(-(most - least).astype(float), kind="stable")
        left = np.append(np.cumsum(most[order][::-1])[::-1], 0)  # what the terms from here on can add at most
        first = np.flatnonzero(self.ids[:16 * k + 1] != query_id)
        floor = np.sort(query @ self.terms[:, first])[-k] if len(first) >= k else None
        spread = np.cumsum((most - least)[order])
        essential = int(np.searchsorted(spread.astype(float), float(spread[-1]) * 0.5)) + 1
        head = order[:essential]
        score = query[head] @ self.terms[head]
        alive = np.flatnonzero(self.ids != query_id)
        score = score[alive]
        step = 8
        for at in range(essential, len(order) + step, step):
            if floor is not None:
                near = score + left[min(at, len(order))] >= floor
                alive, score = alive[near], score[near]
            rest = order[at:at + step]
            if len(rest):
                score = score + query[rest] @ self.terms[np.ix_(rest, alive)]
        top = np.lexsort((alive, -score))[:k]
        return self.ids[alive[top]], score[top]


def _blocks(rows: DataFrame) -> int:
    """Into how many blocks to deal vectors.

    Each block of one side meets each of the other, so a vector travels once per block
    there: the fewer, the better. A block grows until every core has one, and no further
    than ``COMPONENTS`` allows for the widest vector.
    """
    count, width = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = max(1, min(COMPONENTS // width, max(FEW_ROWS, -(-count // cores))))
    return max(1, -(-count // size))


def _search(k: int):
    def run(key: tuple, vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if vectors.num_rows and queries.num_rows:
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (vectors, queries))
            data, asked = _matrix(vectors["vector"], width), _matrix(queries["vector"], width)
            if width and np.abs(data).max() * np.abs(asked).max() * width >= _EXACT:
                data, asked = _whole(data), _whole(asked)
            if width:
                shard = Shard(vectors["vec_id"].to_numpy(), data)
                for query_id, query in zip(queries["vec_id"].to_pylist(), asked):
                    ids, scores = shard.best(query_id, query, k)
                    found += [(query_id, int(i), max(-2 ** 63, min(2 ** 63 - 1, int(s)))) for i, s in zip(ids, scores)]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=["query_id", "vec_id", "score"])
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors of highest inner product for every query, but the query's own.

    Both tables hold ``vec_id`` and ``embedding``; each component x counts as
    floor(64 * x). Ties go to smaller ids. Rows with a null id, a null or empty vector, or
    a null or non-finite component take no part. Missing trailing components count as 0.
    Rows that repeat an id are candidates each. A score beyond a long is cut to its range.
    Shards and query blocks have a bounded number of components, so a task holds one of each
    however large the tables are and however wide the vectors.
    """
    def usable(df: DataFrame) -> DataFrame:
        value = F.col("embedding").cast("array<double>")
        finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
        return df.select(F.col("vec_id").cast("bigint").alias("vec_id"), value.alias("vector")).filter(
            F.col("vec_id").isNotNull() & (F.size(value) > 0) & finite)

    vectors, queries = usable(vectors), usable(queries)
    shards, sets = _blocks(vectors), _blocks(queries)

    def dealt(df: DataFrame, own: str, own_n: int, other: str, other_n: int) -> DataFrame:
        return df.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(own_n)).alias(own),
                         F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(other_n - 1).cast("bigint"))).alias(other))

    left = dealt(vectors, "shard", shards, "block", sets)
    right = dealt(queries, "block", sets, "shard", shards)
    hits = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(_search(k), _HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
