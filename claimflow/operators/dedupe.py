"""One whole row per key.

``keep_first`` ranks the rows of each key with ``row_number`` and keeps the
first. NULL key parts group together. Spark plans this with a partial
``WindowGroupLimit`` before the shuffle, so each map task already sends at most
one row per key, much as a map-side combine would. The order always ends in a
deterministic tie-break, so the survivor is the same on every run.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.schemas import FEEDS
from claimflow.session import Workspace


def ascending_text(cols: Iterable) -> list[Column]:
    """Sort expressions: each column as text, ascending, NULLs last."""
    out = []
    for c in cols:
        expr = F.col(c) if isinstance(c, str) else c
        out.append(expr.cast("string").asc_nulls_last())
    return out


def valid_first(flag: str = "is_valid") -> Column:
    return F.col(flag).desc_nulls_last()


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``."""
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def text_order(cols: Iterable[str]) -> Column:
    """One text that orders rows by ``cols`` as text, ascending, NULLs last, column by column.

    A value starts with ``a`` and ends with the smallest character, so that it comes before all
    that it begins; a NULL is ``b``. A value's own two smallest characters are written as two.
    A single text takes a fraction of the room of a struct with a field or two per column.
    """
    def part(c: str) -> Column:
        text = F.replace(F.replace(F.col(c).cast("string"), F.lit("\x01"), F.lit("\x01\x02")), F.lit("\x00"), F.lit("\x01\x01"))
        return F.coalesce(F.concat(F.lit("a"), text, F.lit("\x00")), F.lit("b"))
    return F.concat(*[part(c) for c in cols])


def count_and_first(df: DataFrame, key: Sequence[str], order_cols: Sequence[str],
                    keep: Sequence[str]) -> DataFrame:
    """Per key: its row count and the ``keep`` columns of its first row under ``order_cols``.

    One aggregation does both, with a partial aggregation before the shuffle,
    so a key repeated on a large share of all rows costs one row per map task.
    """
    first = F.min_by(F.struct(*keep), text_order(order_cols)).alias("_first")
    out = df.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"), first)
    return out.select(*key, "copies", *[F.col(f"_first.{c}").alias(c) for c in keep])


def dedupe_feed(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key of a lookup feed: the row whose other columns are smallest as text."""
    rest = [c for c in df.columns if c not in key]
    return keep_first(df, key, ascending_text(rest))


def counted_lookup(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One whole row per key, with ``copies``, the number of rows that shared the key."""
    rest = [c for c in df.columns if c not in key]
    return count_and_first(df, key, rest, rest)


def lookup_key_counts(work: Workspace, feeds: dict[str, DataFrame]) -> DataFrame:
    """Reduce every feed to one row per key, store the results, and report each key's row count.

    ``key_text`` joins the key parts by ``|``, NULL as empty.
    """
    out = None
    for name, df in feeds.items():
        f = FEEDS[name]
        stored = work.save(counted_lookup(df, f.key), f.table)
        key_text = F.concat_ws("|", *[F.coalesce(F.col(k), F.lit("")) for k in f.key])
        part = stored.select(F.lit(f.table).alias("feed"), key_text.alias("key_text"), "copies")
        out = part if out is None else out.unionByName(part)
    return out
