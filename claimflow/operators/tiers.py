"""Provider tiers: one row per provider and delivery month, and the tier in force on a claim line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.entities import RunParams, provider_id


def provider_tiers(tiers: DataFrame, params: RunParams) -> DataFrame:
    """The tiers each provider was given per month; the first in text order counts, several are a conflict."""
    grouped = tiers.groupBy(F.col("RENDERING_PROVIDER_ID").alias("source_provider_id"), F.col("MONTH_ID").alias("month_id")) \
        .agg(F.sort_array(F.collect_set("TIER_ID")).alias("tiers"))
    return grouped.withColumn("source_org_oid", F.lit(params.tenant)).select(
        provider_id().alias("id"), "source_org_oid", "source_provider_id", "month_id", F.get("tiers", F.lit(0)).alias("tier_id"),
        "tiers", (F.size("tiers") > 1).alias("is_conflicting"), F.lit(params.batch_id).alias("batch_id"))


def add_tier(claims: DataFrame, tiers: DataFrame) -> DataFrame:
    """Every claim line with the latest tier its rendering provider held by the line's month.

    Each tier holds until the provider's next month with one, so a line falls into one
    span at most and is never repeated.
    """
    following = Window.partitionBy("source_provider_id").orderBy("month_id")
    spans = tiers.filter(F.col("tier_id").isNotNull()).select(
        F.col("source_provider_id").alias("_provider"), F.col("month_id").alias("TIER_MONTH_ID"),
        F.col("tier_id").alias("TIER_ID"), F.lead("month_id").over(following).alias("_until"))
    holds = ((F.col("RENDERING_PROVIDER_ID") == F.col("_provider")) & (F.col("MONTH_ID") >= F.col("TIER_MONTH_ID"))
             & (F.col("_until").isNull() | (F.col("MONTH_ID") < F.col("_until"))))
    return claims.join(spans, holds, "left").drop("_provider", "_until")
