"""Curated tables and the error table.

A curated table keeps the valid staged rows and their clean columns only. It
is clustered by tenant and patient (provider: by NPI) and sorted within each
output file. Clustering uses a rebalance on those columns: under adaptive
execution Spark keeps a patient's rows in one file, coalesces small
partitions into files of the advisory size, and splits only a partition
that is oversized, such as that of one patient holding a large share of all
lines, so no single task receives a hot patient whole.

The error table holds every invalid staged row of every entity, with its
errors and the whole row as JSON. It is written once per run and partitioned
by tenant, batch and entity type. A rerun replaces all of its batch, types that no
longer have errors included, and nothing of other batches.

Curated tables keep each tenant's batches in folders of their own, too.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.ids import surrogate_id
from claimflow.operators.clustering import pack_text, unpack_text
from claimflow.operators.dedupe import keep_first
from claimflow.operators.entities import provider_id

TENANT_PATIENT = ("source_org_oid", "source_consumer_id")
CLINICAL_SORT = ("start_date", "code_system", "code")
CLAIM_SORT = ("claim_identifier", "service_number")

ORG_TYPE = "THIRD PARTY CLAIMS AGGREGATOR"

PATIENT_COLUMNS = ("id", "source_consumer_id", "source_org_oid", "type", "active", "dob", "gender", "batch_id")
PROCEDURE_COLUMNS = ("id", "source_consumer_id", "source_org_oid", "start_date", "to_date", "code",
                     "code_system", "revenue_code", "desc", "source_desc", "batch_id")
MODIFIER_COLUMNS = ("id", "source_org_oid", "source_consumer_id", "start_date", "to_date", "code",
                    "code_system", "mod", "batch_id", "date_created")
DIAGNOSIS_COLUMNS = ("id", "source_consumer_id", "source_org_oid", "start_date", "to_date", "code",
                     "code_system", "desc", "source_desc", "is_admitting", "batch_id")
DRUG_COLUMNS = ("id", "source_consumer_id", "source_org_oid", "start_date", "to_date", "code", "code_system",
                "desc", "source_desc", "strength", "form", "classification", "batch_id")
COST_COLUMNS = ("id", "source_consumer_id", "source_org_oid", "claim_identifier", "service_number",
                "paid_amount", "batch_id", "date_created")
CLAIM_COLUMNS = ("id", "source_consumer_id", "source_org_oid", "payer_name", "payer_id", "plan_name",
                 "plan_id", "claim_identifier", "service_number", "type", "sub_type", "start_date",
                 "end_date", "admission_date", "discharge_date", "units_of_service", "facility_type_cd",
                 "admission_source_cd", "admission_type_cd", "place_of_service", "batch_id")
PROVIDER_COLUMNS = ("id", "npi", "source_org_oid", "source_provider_id", "provider_type", "active", "batch_id")
PROVIDER_ROLE_COLUMNS = ("id", "npi", "claim_identifier", "service_number", "role", "batch_id")
ERROR_COLUMNS = ("batch_id", "type", "row_errors", "row_value", "date_created")

KEEP_NULLS = {"ignoreNullFields": "false"}

# Error table type of each staged entity; both diagnosis kinds are problems.
ERROR_TYPES = {
    "patient": "PATIENT", "procedure": "PROCEDURE", "problem": "PROBLEM",
    "admitting_diagnosis": "PROBLEM", "drug": "DRUG", "cost": "COST", "claim": "CLAIM",
    "practitioner": "PRACTITIONER",
}


def valid(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("is_valid"))


def invalid(staged: DataFrame) -> DataFrame:
    return staged.filter(~F.col("is_valid"))


def org_rows(spark: SparkSession, tenant: str, batch_id: str, run_date: dt.date) -> DataFrame:
    """The one row of the organisation table."""
    return spark.range(1).select(
        surrogate_id("org", F.lit(tenant)).alias("id"), F.lit(tenant).alias("source_org_oid"),
        F.lit(tenant).alias("name"), F.lit(ORG_TYPE).alias("type"), F.lit(True).alias("active"),
        F.lit(batch_id).alias("batch_id"), F.lit(run_date).cast("date").alias("date_created"))


def patient_rows(staged: DataFrame) -> DataFrame:
    return valid(staged).select(*PATIENT_COLUMNS)


def procedure_rows(staged: DataFrame) -> DataFrame:
    return valid(staged).select(*PROCEDURE_COLUMNS)


def procedure_modifier_rows(staged: DataFrame) -> DataFrame:
    """One row per modifier of each valid procedure, carrying the procedure's id."""
    return valid(staged).select(*[c for c in MODIFIER_COLUMNS if c != "mod"], F.explode("mod").alias("mod")) \
        .select(*MODIFIER_COLUMNS)


def diagnosis_rows(problems: DataFrame, admitting: DataFrame) -> DataFrame:
    """Bag union of valid line and admitting diagnoses."""
    return valid(problems).select(*DIAGNOSIS_COLUMNS).unionByName(valid(admitting).select(*DIAGNOSIS_COLUMNS))


def drug_rows(staged: DataFrame) -> DataFrame:
    return valid(staged).select(*DRUG_COLUMNS)


def cost_rows(staged: DataFrame) -> DataFrame:
    return valid(staged).select(*COST_COLUMNS)


def claim_rows(staged: DataFrame) -> DataFrame:
    return valid(staged).select(*CLAIM_COLUMNS)


def provider_rows(practitioners: DataFrame) -> DataFrame:
    """One provider per tenant and source provider id among valid practitioner rows.

    Taking the distinct id, NPI and type first is a hash aggregation with
    a map-side combine, so a provider on millions of lines costs one row per
    map task; the survivor of the small grouped result is then fixed by order.
    """
    grouped = valid(practitioners).select(
        "source_org_oid", "source_provider_id", "npi", "provider_type", "batch_id").distinct()
    one = keep_first(grouped, ("source_org_oid", "source_provider_id"),
                     (F.col("npi").asc_nulls_last(), F.col("provider_type").asc_nulls_last()))
    return one.select(provider_id().alias("id"), "npi", "source_org_oid", "source_provider_id",
                      "provider_type", F.lit(True).alias("active"), "batch_id")


def provider_role_rows(practitioners: DataFrame) -> DataFrame:
    """Distinct roles on claim service lines; diagnosis positions and repeats collapse.

    The id depends on tenant and source provider id alone, which are shorter to compare. Rows
    are compared as one text each, which takes less room in the shuffle.
    """
    keys = ("source_org_oid", "source_provider_id", *[c for c in PROVIDER_ROLE_COLUMNS if c != "id"])
    rows = valid(practitioners).select(pack_text(keys).alias("packed")).distinct().select(*unpack_text("packed", keys))
    return rows.withColumn("id", provider_id()).select(*PROVIDER_ROLE_COLUMNS)


def error_rows(staged: dict[str, DataFrame]) -> DataFrame:
    """One row per invalid staged row of every entity, errors and whole row as JSON."""
    out = None
    for entity, df in staged.items():
        part = invalid(df).select(
            "batch_id",
            F.lit(ERROR_TYPES[entity]).alias("type"),
            F.to_json("errors", KEEP_NULLS).alias("row_errors"),
            F.to_json(F.struct(*df.columns), KEEP_NULLS).alias("row_value"),
            "date_created")
        out = part if out is None else out.unionByName(part)
    return out


def cluster_and_sort(df: DataFrame, cluster=TENANT_PATIENT, sort=CLINICAL_SORT,
                     partitions: int | None = None) -> DataFrame:
    """Each cluster key in exactly one partition, rows ordered within it; no global order."""
    parts = (partitions,) if partitions else ()
    return df.repartition(*parts, *cluster).sortWithinPartitions(*cluster, *sort)


def write_clustered(df: DataFrame | None, path: str, cluster=TENANT_PATIENT, sort=(),
                    settled: DataFrame | None = None) -> None:
    """Overwrite ``path`` with ``df`` clustered by ``cluster`` and sorted within each file.

    Ids, 32 hex digits that do not compress, travel as the 16 bytes they stand for. ``settled``
    are further rows that lie clustered already; they are sorted and written without a shuffle.
    """
    parts = []
    if df is not None:
        moved = df.withColumn("id", F.unhex("id")).hint("rebalance", *cluster).sortWithinPartitions(*cluster, *sort)
        parts.append(moved.withColumn("id", F.lower(F.hex("id"))))
    if settled is not None:
        parts.append(settled.sortWithinPartitions(*cluster, *sort))
    write_plain(reduce(DataFrame.unionByName, parts), path)


def write_plain(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)


def batch_path(table: str, tenant: str, batch_id: str) -> str:
    """Where a curated table keeps one tenant's batch."""
    return f"{table.rstrip('/')}/{quote(tenant, safe='')}/{quote(batch_id, safe='')}"


def read_curated(spark: SparkSession, table: str, tenant: str | None = None, batch_id: str | None = None) -> DataFrame:
    """A curated table: all of it, or one tenant's batch."""
    path = batch_path(table, tenant, batch_id) if tenant and batch_id else table
    return spark.read.option("recursiveFileLookup", True).parquet(path)


def write_errors(errors: DataFrame, path: str, tenant: str, batch_id: str) -> None:
    """Write one tenant's batch of the error table, replacing all that an earlier run of it left.

    Each task holds rows of one entity, so they are written where they are: a file per task.
    """
    (errors.drop("batch_id").write.mode("overwrite").option("compression", "zstd")
           .option("partitionOverwriteMode", "static").partitionBy("type").parquet(_error_path(path, tenant, batch_id)))


def _error_path(path: str, tenant: str, batch_id: str) -> str:
    return f"{path.rstrip('/')}/{quote(tenant, safe='')}/batch_id={quote(batch_id, safe='')}"


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                partitions: int | None = None) -> None:
    """Append ``df`` to a relational table; existing rows are never replaced.

    Each partition opens one connection and inserts in batches, so
    ``partitions`` bounds how many connections the database sees at once.
    Use it for the error table or the valid patients (``patient_rows``).
    """
    rows = df.coalesce(partitions) if partitions else df
    rows.write.mode("append").jdbc(url, table, properties=properties or {})


def read_errors(spark: SparkSession, path: str, tenant: str, batch_id: str) -> DataFrame:
    """The errors of one tenant's batch."""
    schema = "row_errors string, row_value string, date_created date, type string"
    df = spark.read.schema(schema).parquet(_error_path(path, tenant, batch_id))
    return df.withColumn("batch_id", F.lit(batch_id)).select(*ERROR_COLUMNS)
