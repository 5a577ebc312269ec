"""Data checks that report counts rather than rows.

Each check is a single aggregation over the whole table, unpivoted into one
row per rule, so it costs one pass however many rules it carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns the claim feed declares required.
CLAIM_REQUIRED = ("MONTH_ID", "SVC_DT", "PATIENT_ID", "PAT_ZIP3", "CLAIM_ID", "SVC_NBR", "CLAIM_TYP_CD",
                  "SVC_FR_DT")

# Rules of the consumer table the curated patients load into.
CONSUMER_NOT_NULL = ("source_org_oid", "source_consumer_id", "type", "active", "gender", "dob",
                     "marital_status", "managing_org", "created_by", "updated_by")
CONSUMER_ENUMS = {
    "type": ("PATIENT", "MEMBER"),
    "gender": ("M", "F", "U"),
    "marital_status": ("SINGLE", "MARRIED", "WIDOWED_NOT_REMARRIED", "DIVORCED_NOT_REMARRIED",
                       "MARRIED_BUT_SEPARATED"),
}


def _unpivot(row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias(name_col), F.col(f"`{n}`").alias(value_col)) for n in names])
    return row.select(F.inline(pairs))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def required_nulls(df: DataFrame, columns) -> DataFrame:
    """Rows where each required column is NULL; empty or blank text is not NULL."""
    row = df.agg(*[_count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(row, list(columns), "column_name", "null_lines")


def present_counts(df: DataFrame, columns) -> DataFrame:
    """Per driving column: lines where it is present and its distinct values."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"{c}#lines"), F.count_distinct(c).alias(f"{c}#codes")]
    row = df.agg(*aggs)
    parts = F.array(*[F.struct(F.lit(c).alias("code_column"), F.col(f"`{c}#lines`").alias("lines"),
                               F.col(f"`{c}#codes`").alias("distinct_codes")) for c in columns])
    return row.select(F.inline(parts))


def consumer_rows(patients: DataFrame, params) -> DataFrame:
    """Curated patients in the consumer table's shape, defaults filled from the run."""
    run_time = F.lit(params.run_date).cast("timestamp")
    return patients.select(
        "id", "source_org_oid", "source_consumer_id", "type", "active", "gender", "dob",
        F.lit(params.tenant).alias("managing_org"), F.lit(params.batch_id).alias("created_by"),
        F.lit(params.batch_id).alias("updated_by"), F.lit(None).cast("string").alias("marital_status"),
        run_time.alias("created_at"), run_time.alias("updated_at"))


def check_consumer_rows(consumers: DataFrame) -> DataFrame:
    """Violations per not-null, enum and key rule of the consumer table."""
    names, aggs = [], []
    for c in CONSUMER_NOT_NULL:
        names.append(f"not_null:{c}")
        aggs.append(_count_if(F.col(c).isNull()).alias(names[-1]))
    for c, allowed in CONSUMER_ENUMS.items():
        names.append(f"enum:{c}")
        aggs.append(_count_if(F.col(c).isNotNull() & ~F.col(c).isin(*allowed)).alias(names[-1]))
    rules_row = consumers.agg(*aggs)
    repeated = (consumers.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
                .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
                .select(F.lit("unique:id").alias("rule"), "violations"))
    return _unpivot(rules_row, names, "rule", "violations").unionByName(repeated)
