"""Column profiles of the feeds, to show in which delivery month a feed broke."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches of 2 ** 12 registers: a standard error of 1.6 % of the distinct count.
SKETCH_BITS = 12


def profile_feed(df: DataFrame, feed: str) -> DataFrame:
    """Rows, NULLs, padded and distinct values of every column, per ``MONTH_ID`` if the feed has one.

    One aggregation reads the feed once for all columns. Distinct counts are sketches,
    which merge across tasks however many values there are.
    """
    def measures(c: str) -> list:
        padded = F.col(c).startswith(" ") | F.col(c).endswith(" ")
        return [F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}:null"), F.count(F.when(padded, 1)).alias(f"{c}:padded"),
                F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)), F.lit(0)).alias(f"{c}:distinct")]

    month = F.col("MONTH_ID") if "MONTH_ID" in df.columns else F.lit(None).cast("string")
    totals = df.groupBy(month.alias("_month")).agg(F.count(F.lit(1)).alias("_rows"), *[m for c in df.columns for m in measures(c)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"),
                              F.col(f"{c}:null").alias("null_count"), F.col(f"{c}:padded").alias("padded_count"),
                              F.col(f"{c}:distinct").alias("distinct_count")) for c in df.columns])
    return totals.select(F.lit(feed).alias("feed"), F.col("_month").alias("month_id"), F.inline(rows))


def profile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile_feed(df, name) for name, df in feeds.items()])
