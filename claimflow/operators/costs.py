"""Charges that change between deliveries: the current cost table, restated lines, what each delivery brought, totals, outliers and what is still to come.

A service line is delivered again when its charge changes. The latest delivery month
holds; if that month has several charges, the smallest as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import rules
from claimflow.functions.ids import surrogate_id
from claimflow.operators.dedupe import keep_first
from claimflow.operators.entities import RunParams

COST_KEY = ("source_org_oid", "source_consumer_id", "claim_identifier", "service_number")
_LATEST = (F.desc, "month_id"), (F.asc, "paid_amount_raw")


def charged_lines(lines: DataFrame, tenant: str, *more: str) -> DataFrame:
    """Claim lines with a valid charge, under the cost table's names, and the columns in ``more``."""
    return lines.select(
        F.lit(tenant).alias("source_org_oid"), F.col("PATIENT_ID").alias("source_consumer_id"),
        F.col("CLAIM_ID").alias("claim_identifier"), F.col("SVC_NBR").alias("service_number"),
        F.col("MONTH_ID").alias("month_id"), F.col("SVC_CRGD_AMT").alias("paid_amount_raw"),
        rules.amount("SVC_CRGD_AMT").alias("paid_amount"), *more).filter(F.col("paid_amount").isNotNull())


def current_costs(charges: DataFrame, *ties: str) -> DataFrame:
    """The line that holds for each service line; ``ties`` order lines that agree in month and charge, NULLs last."""
    order = [way(c) for way, c in _LATEST] + [F.asc_nulls_last(c) for c in ties]
    return keep_first(charges, COST_KEY, order)


def merge_costs(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """The cost table after a delivery, from the stored table and the new lines alone.

    Merging is a choice of the latest row per service line, so deliveries may arrive in any
    order, and one that arrives twice changes nothing.
    """
    return current_costs(stored.unionByName(current_costs(delivered)))


def restated_lines(lines: DataFrame, params: RunParams) -> DataFrame:
    """The latest line of each claim, service line and diagnosis position whose charge changed in a later month.

    Lines are first reduced to their lowest and highest charge per month, so a key that is
    repeated very often is summed up before the shuffle.
    """
    key = (*COST_KEY, "diagnosis_position")
    charges = charged_lines(lines, params.tenant, F.col("DIAG_CD_POSN_NBR").alias("diagnosis_position"))
    months = charges.groupBy(*key, "month_id").agg(
        F.min("paid_amount_raw").alias("raw"), F.min("paid_amount").alias("low"), F.max("paid_amount").alias("high"))
    grouped = months.groupBy(*key).agg(
        F.max(F.struct("month_id", "raw")).alias("latest"), F.collect_list(F.struct("month_id", "low", "high")).alias("months"))
    paid = rules.amount(F.col("latest.raw"))
    changed = F.exists("months", lambda m: (m["month_id"] < F.col("latest.month_id"))
                       & ((m["low"] != F.col("paid_amount")) | (m["high"] != F.col("paid_amount"))))
    return grouped.withColumn("paid_amount", paid).filter(changed).select(
        surrogate_id("claim_restated", *key).alias("id"), *key, F.col("latest.month_id").alias("month_id"),
        F.col("latest.raw").alias("paid_amount_raw"), "paid_amount", F.lit(params.batch_id).alias("batch_id"),
        F.lit(params.run_date).cast("date").alias("date_created"))


def delivery_changes(lines: DataFrame) -> DataFrame:
    """What each delivery month brought: lines that are new, changed or merely repeated, one row per month.

    A record is a claim, service line and diagnosis position. The first month that delivers
    it makes it new, and late if its service date lies in an earlier month. In later months it
    is changed if its charge differs from that of the delivery before, where no valid charge
    also counts as a value. All other lines are repeated, so the three add up to ``lines``.
    ``charge_change`` adds up what changed records cost more than before, where both charges are valid.
    """
    key = ("PATIENT_ID", "CLAIM_ID", "SVC_NBR", "DIAG_CD_POSN_NBR")
    charge = F.when(rules.amount("SVC_CRGD_AMT").isNotNull(), F.col("SVC_CRGD_AMT"))
    months = lines.groupBy(*key, "MONTH_ID").agg(
        F.count(F.lit(1)).alias("lines"), F.min(charge).alias("raw"), F.min(rules.parse_date("SVC_DT")).alias("served"))
    record = Window.partitionBy(*key).orderBy("MONTH_ID")
    told = months.withColumn("paid", rules.amount("raw")).select(
        F.col("MONTH_ID").alias("month_id"), "lines", "paid", F.lag("paid").over(record).alias("before"),
        F.date_format("served", "yyyyMM").alias("served"), (F.row_number().over(record) == 1).alias("new"))
    changed = ~F.col("new") & ~F.col("paid").eqNullSafe(F.col("before"))
    more = F.sum(F.when(changed, F.col("paid") - F.col("before")))
    counts = told.groupBy("month_id").agg(
        F.sum("lines").alias("lines"), F.count_if("new").alias("new_lines"),
        F.count_if(F.col("new") & (F.col("served") < F.col("month_id"))).alias("late_lines"),
        F.count_if(changed).alias("changed_lines"), F.coalesce(more, F.lit(0)).cast("decimal(28,2)").alias("charge_change"))
    return counts.select("month_id", "lines", "new_lines", "late_lines", "changed_lines",
                         (F.col("lines") - F.col("new_lines") - F.col("changed_lines")).alias("repeated_lines"), "charge_change")


def _measures() -> list:
    return [F.count(F.lit(1)).alias("service_lines"), F.count_distinct("source_consumer_id").alias("patients"),
            F.sum("paid_amount").alias("charged")]


def payer_report(lines: DataFrame, plans: DataFrame, tenant: str) -> DataFrame:
    """Charges, service lines and patients per payer and service month, per payer, per month and in total."""
    costs = current_costs(charged_lines(lines, tenant, "PLAN_ID", "SVC_DT"), "PLAN_ID", "SVC_DT")
    payers = plans.groupBy("PLAN_ID").agg(F.min("IMS_PAYER_ID").alias("payer_id"))
    month = F.when(rules.parse_date("SVC_DT").isNotNull(), F.substring("SVC_DT", 1, 6))
    rows = costs.join(payers, "PLAN_ID", "left").withColumn("service_month", month)
    both = [F.col("payer_id"), F.col("service_month")]
    totals = rows.groupingSets([both, both[:1], both[1:]], *both).agg(F.grouping_id().alias("_level"), *_measures())
    names = F.element_at(F.array(*[F.lit(x) for x in ("payer_month", "payer", "month")]), (F.col("_level") + 1).cast("int"))
    # Aggregated without groups, so there is a total even where nothing was charged.
    total = rows.agg(*_measures()).select(F.lit("total").alias("level"), *[F.lit(None).cast("string").alias(c) for c in ("payer_id", "service_month")],
                                        "service_lines", "patients", "charged")
    return totals.select(names.alias("level"), "payer_id", "service_month", "service_lines", "patients", "charged").union(total).withColumn(
        "charged", F.col("charged").cast("decimal(28,2)"))


def charge_outliers(lines: DataFrame, tenant: str) -> DataFrame:
    """Service lines charged far above or below what their procedure usually costs in that year.

    A charge is far off when its distance from the nearer quartile, as a ratio, exceeds the
    ratio of the quartiles to the power of 1.5. Quartiles are exact: amounts are counted before they are put in
    order, so a frequent procedure costs one row per distinct amount.
    """
    costs = current_costs(charged_lines(lines, tenant, "PRC_CD", "SVC_DT"), "PRC_CD", "SVC_DT").filter("paid_amount > 0").select(
        *COST_KEY, F.col("PRC_CD").alias("procedure_code"), F.year(rules.parse_date("SVC_DT")).alias("service_year"), "paid_amount").filter(
        "procedure_code is not null and service_year is not null")
    group = ("procedure_code", "service_year")
    counts = costs.groupBy(*group, "paid_amount").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy("paid_amount"))
    ranked = counts.select(*group, "paid_amount", upto.alias("upto"), F.sum("n").over(Window.partitionBy(*group)).alias("total"))
    quartile = lambda k: F.min(F.when(4 * F.col("upto") >= k * F.col("total"), F.col("paid_amount")))
    usual = ranked.groupBy(*group).agg(quartile(1).alias("low_quartile"), quartile(3).alias("high_quartile"))
    paid, low, high = (F.col(c).cast("double") for c in ("paid_amount", "low_quartile", "high_quartile"))
    reach = F.pow(high / low, 1.5)
    side = F.when(paid > high * reach, "high").when(paid < low / reach, "low")
    return costs.join(usual, list(group)).withColumn("side", side).filter("side is not null").select(
        *COST_KEY, *group, "paid_amount", "low_quartile", "high_quartile", "side")


def still_to_come(lines: DataFrame, last_month: str = "202312") -> DataFrame:
    """Per service month, the charges delivered by ``last_month`` and an estimate of those that are still to come.

    Charges are added up per service month and delay in months. From months old enough to
    show it, a factor tells by how much charges grow from each delay to the next. A
    month's charges are multiplied by the factors of all delays ahead of it.
    """
    index = lambda c: F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 5, 2).cast("int")
    end = int(last_month[:4]) * 12 + int(last_month[4:])
    dated = lines.select("PATIENT_ID", "CLAIM_ID", "SVC_NBR", "MONTH_ID", "SVC_DT", "SVC_CRGD_AMT", rules.amount("SVC_CRGD_AMT").alias("paid")).filter(
        F.col("paid").isNotNull() & rules.parse_date("SVC_DT").isNotNull() & F.col("MONTH_ID").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])\z")
        & (F.col("MONTH_ID") >= F.substring("SVC_DT", 1, 6)) & (F.col("MONTH_ID") <= last_month))
    once = keep_first(dated, ("PATIENT_ID", "CLAIM_ID", "SVC_NBR"), [F.asc("MONTH_ID"), F.asc("SVC_DT"), F.asc("SVC_CRGD_AMT")])
    cells = once.groupBy(F.substring("SVC_DT", 1, 6).alias("service_month"), (index("MONTH_ID") - index("SVC_DT")).alias("delay")).agg(
        F.sum("paid").alias("paid")).withColumn("age", F.lit(end) - index("service_month"))
    # A cell counts for every delay from its own on that its month has already reached.
    grown = cells.filter(F.greatest(F.col("delay") - 1, F.lit(0)) < F.col("age")).select(
        "delay", "paid", F.explode(F.sequence(F.greatest(F.col("delay") - 1, F.lit(0)), F.col("age") - 1)).alias("at"))
    before = F.sum(F.when(F.col("delay") <= F.col("at"), F.col("paid")).otherwise(0)).cast("double")
    steps = grown.groupBy("at").agg(F.sum("paid").cast("double").alias("after"), before.alias("before")).select(
        "at", F.when(F.col("before") > 0, F.col("after") / F.nullif("before", F.lit(0.0))).otherwise(1.0).alias("growth"))
    factors = steps.select(F.explode(F.sequence(F.lit(0), "at")).alias("age"), "growth").groupBy("age").agg(F.product("growth").alias("factor"))
    months = cells.groupBy("service_month", "age").agg(F.sum("paid").cast("decimal(28,2)").alias("delivered"))
    return months.join(factors, "age", "left").withColumn("factor", F.coalesce("factor", F.lit(1.0))).select(
        "service_month", "age", "delivered", "factor", (F.col("delivered").cast("double") * (F.col("factor") - 1)).alias("still_to_come"))
