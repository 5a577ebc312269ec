"""Hospital stays: a patient's overlapping admissions joined, readmissions marked, and how soon they happen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import rules

READMISSION_DAYS = 30


def hospital_stays(lines: DataFrame, tenant: str) -> DataFrame:
    """One row per patient and stay. Admissions that share a day, directly or through others, are one stay.

    A patient's lines are first reduced to one row per admission date, of which there are no
    more than days, so the ordered pass stays small for a patient with very many lines.
    """
    dated = lines.select(F.col("PATIENT_ID").alias("source_consumer_id"), "CLAIM_ID",
                         rules.parse_date("HOSP_ADMT_DT").alias("admitted"),
                         rules.parse_date("HOSP_DISCHG_DT").alias("discharged")).filter("discharged >= admitted")
    days = dated.groupBy("source_consumer_id", "admitted").agg(F.max("discharged").alias("discharged"))
    patient = Window.partitionBy("source_consumer_id").orderBy("admitted")
    until = F.max("discharged").over(patient.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(until.isNull() | (F.col("admitted") > until), F.col("admitted"))
    staying = days.withColumn("first", first).withColumn("admission_date", F.max("first").over(patient)).drop("first")
    claims = dated.select("source_consumer_id", "admitted", "CLAIM_ID").distinct().join(
        staying.select("source_consumer_id", "admitted", "admission_date"), ["source_consumer_id", "admitted"])
    counts = claims.groupBy("source_consumer_id", "admission_date").agg(F.count_distinct("CLAIM_ID").alias("claims"))
    stays = staying.groupBy("source_consumer_id", "admission_date").agg(F.max("discharged").alias("discharge_date"))
    previous = F.lag("discharge_date").over(Window.partitionBy("source_consumer_id").orderBy("admission_date"))
    return stays.withColumn("days_since_discharge", F.date_diff("admission_date", previous)).join(
        counts, ["source_consumer_id", "admission_date"]).select(
        F.lit(tenant).alias("source_org_oid"), "source_consumer_id", "admission_date", "discharge_date", "claims",
        "days_since_discharge", F.coalesce(F.col("days_since_discharge") <= READMISSION_DAYS, F.lit(False)).alias("readmission"))


def readmission_curve(stays: DataFrame, last_day: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """The chance of a readmission by days since discharge, for patients observed until ``last_day`` only.

    A stay without a readmission counts among those at risk for as long as it was observed
    (the product-limit estimate). Stays are added up per number of days first, so the ordered
    pass sees no more rows than there are days.
    """
    patient = Window.partitionBy("source_org_oid", "source_consumer_id").orderBy("admission_date")
    end = F.lit(last_day)
    followed = stays.withColumn("next", F.lead("admission_date").over(patient)).filter(F.col("discharge_date") < end)
    seen = F.coalesce(F.col("next") <= end, F.lit(False))
    counts = followed.select(F.date_diff(F.when(seen, F.col("next")).otherwise(end), "discharge_date").alias("days"), seen.alias("seen")).groupBy(
        "days").agg(F.count(F.lit(1)).alias("stays"), F.count_if("seen").alias("readmitted"))
    at_risk = counts.withColumn("at_risk", F.sum("stays").over(Window.orderBy(F.desc("days")))).filter("readmitted > 0")
    stayed_out = F.product(1 - F.col("readmitted") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "readmitted", (1 - stayed_out).alias("chance"))
