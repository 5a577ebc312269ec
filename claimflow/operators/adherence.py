"""How well patients keep taking their drugs: days covered by dispensed supplies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LAST_DAY = dt.date(2023, 12, 31)


def drug_adherence(drugs: DataFrame, products: DataFrame, supplies: DataFrame, last_day: dt.date = LAST_DAY) -> DataFrame:
    """One row per patient and drug class: the share of days covered from the first dispensing to ``last_day``.

    A supply that is dispensed before earlier ones are used up begins when they end. With P
    the days dispensed up to and with a date, supplies last until P plus the largest value of
    date minus the days dispensed before it, over this date and all earlier ones: a running
    sum and a running maximum, no loop. Dispensings are first added up per date, so
    the ordered pass sees no more rows than there are days. Drugs without a class or a
    usable number of days, and dispensings after ``last_day``, are left out.
    """
    classes = products.groupBy("NDC_CD").agg(F.min("USC_DESC").alias("drug_class")).filter("drug_class is not null")
    days = F.when(F.col("DAYS_SUPPLY_NBR").rlike(r"\A[0-9]{1,3}\z"), F.col("DAYS_SUPPLY_NBR").cast("int"))
    lasting = supplies.groupBy("NDC_CD").agg(F.max(days).alias("days")).filter("days > 0")
    key = ("source_org_oid", "source_consumer_id", "drug_class")
    given = (drugs.filter(F.col("start_date") <= F.lit(last_day)).withColumnRenamed("code", "NDC_CD")
             .join(classes, "NDC_CD").join(lasting, "NDC_CD")
             .groupBy(*key, "start_date").agg(F.sum("days").alias("days"), F.count(F.lit(1)).alias("dispensings")))
    ordered = Window.partitionBy(*key).orderBy("start_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = given.withColumn("total", F.sum("days").over(ordered)).withColumn("begin", F.unix_date("start_date"))
    until = total.withColumn("until", F.col("total") + F.max(F.col("begin") - F.col("total") + F.col("days")).over(ordered))
    end = F.unix_date(F.lit(last_day)) + 1
    covered = F.greatest(F.lit(0), F.least("until", end) - (F.col("until") - F.col("days")))
    return until.groupBy(*key).agg(
        F.min("start_date").alias("first_date"), F.sum("dispensings").alias("dispensings"),
        F.sum(covered).cast("int").alias("covered_days")).select(
        *key, "first_date", "dispensings", (F.date_diff(F.lit(last_day), "first_date") + 1).alias("period_days"), "covered_days",
        (F.col("covered_days") / (F.date_diff(F.lit(last_day), "first_date") + 1)).alias("adherence"))
