"""Feeds as DataFrames.

Feeds come either from a Parquet zone (one dataset per feed, named by its
table) or from delimited text (see ``claimflow.sources.delimited``). Both give
the same all-string columns in feed order, so everything downstream is
independent of the zone a run reads.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.schemas import CURATION_FEEDS, FEEDS, TERMINOLOGY_COLUMNS

PLAN_ORG_TYPE = "THIRD PARTY CLAIMS AGGREGATOR"
CONSUMER_TYPE = "MEMBER"


def table_path(root: str, table: str) -> str:
    """Where a table lives in a Parquet zone: ``root/table.parquet``."""
    return f"{root.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def read_feed(spark: SparkSession, root: str, name: str, partitions: int | None = None) -> DataFrame:
    """One feed from a Parquet zone, its columns in feed order.

    ``partitions`` asks for one round-robin shuffle, for a feed stored as a few large row groups.
    """
    f = FEEDS[name]
    df = read_table(spark, root, f.table).select(*f.columns)
    return df.repartition(partitions) if partitions else df


def check_files(spark: SparkSession, root: str, name: str, at_once: int = 16) -> None:
    """Fail when any of a feed's Parquet files has other columns than the feed.

    Each file's own footer is read, in a small Spark job per file, so a file that lacks a
    column is found even if others have it. No rows are read.
    """
    f = FEEDS[name]
    files = [unquote(path) for path in read_table(spark, root, f.table).inputFiles()]
    with ThreadPoolExecutor(at_once) as pool:
        for path, found in zip(files, pool.map(lambda p: spark.read.parquet(p).columns, files)):
            if tuple(found) != f.columns:
                wrong = sorted(set(found) ^ set(f.columns)) or "their order"
                raise ValueError(f"{path} differs from the layout of feed {name}: {wrong}")


def read_feeds(spark: SparkSession, root: str, names=CURATION_FEEDS) -> dict[str, DataFrame]:
    """The named feeds of a Parquet zone, keyed by feed name."""
    return {n: read_feed(spark, root, n) for n in names}


def read_terminology(spark: SparkSession, root: str, table: str = "code_terms") -> DataFrame:
    return read_table(spark, root, table).select(*TERMINOLOGY_COLUMNS)


def plan_feed(plans: DataFrame) -> DataFrame:
    """The plan feed with its fixed organisation type and an active status."""
    return plans.withColumns({"org_type": F.lit(PLAN_ORG_TYPE), "plan_status": F.lit(True)})


def patient_feed(patients: DataFrame) -> DataFrame:
    """The patient feed with its fixed consumer type and an active status."""
    return patients.withColumns({"consumer_type": F.lit(CONSUMER_TYPE), "consumer_status": F.lit(True)})


def claim_feed(claims: DataFrame, tenant: str) -> DataFrame:
    """The claim feed stamped with the tenant that delivered it."""
    return claims.withColumn("source_org_oid", F.lit(tenant))


DIMENSION_FEEDS = ("procedure", "diagnosis", "drug", "provider")


def dimension_counts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows and columns loaded per dimension feed, from the feed registry."""
    out = None
    for name in DIMENSION_FEEDS:
        df = feeds[name]
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("feed"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        out = part if out is None else out.unionByName(part)
    return out
