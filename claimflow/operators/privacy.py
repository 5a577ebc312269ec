"""Claims for research without identities.

Three things protect a patient: the id becomes a pseudonym that can't be computed without a
secret, all dates of a patient move by the same unknown number of days, and traits that too
few patients share are left out, the finest first.
"""

from __future__ import annotations

import hashlib
import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.ids import key_encoding
from claimflow.session import Workspace

PATIENT = ("source_org_oid", "source_consumer_id")
TRAITS = ("gender", "birth_decade", "zip3")
FEWEST = 11
MOST_DAYS = 365


def smallest_area(lines: DataFrame, tenant: str) -> DataFrame:
    """Each patient's area: the smallest on the claim lines, as text."""
    return lines.groupBy(F.lit(tenant).alias("source_org_oid"), F.col("PATIENT_ID").alias("source_consumer_id")).agg(
        F.min("PAT_ZIP3").alias("zip3"))


def shared_traits(people: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """Every combination of traits among ``people``, with what may be published of it in ``shown``.

    An area goes where fewer than ``fewest`` people share all three traits. Among people
    without an area, the decade goes where too few share it and the gender. Combinations that
    are still rare are missing from the result. People are counted per combination first, so
    the windows see combinations only: a few thousand for areas of three digits.
    """
    groups = people.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("people"))

    def enough(*traits: str) -> Column:
        return F.sum("people").over(Window.partitionBy(*traits)) >= fewest

    coarser = groups.withColumn("area", F.when(F.col("people") >= fewest, F.col("zip3")))
    coarser = coarser.withColumn("decade", F.when(F.col("area").isNotNull() | enough("gender", "birth_decade", "area"),
                                                  F.col("birth_decade")))
    return coarser.withColumn("kept", enough("gender", "decade", "area")).filter("kept").select(
        *TRAITS, F.struct("gender", F.col("decade").alias("birth_decade"), F.col("area").alias("zip3")).alias("shown"))


def pseudonyms(secret: bytes):
    """A function from a patient's key to a pseudonym and a number of days, both dependent on ``secret``.

    It runs in Python because Spark prints the constants of its own expressions in query
    plans, which end up in logs. A function's variables are not printed.
    """
    @F.pandas_udf("patient_key string, days int")
    def derive(keys: pd.Series) -> pd.DataFrame:
        digests = [hmac.new(secret, key.encode(), hashlib.sha256).digest() for key in keys]
        return pd.DataFrame({"patient_key": [d[:16].hex() for d in digests],
                             "days": [int.from_bytes(d[16:], "big") % MOST_DAYS + 1 for d in digests]})
    return derive


def research_extract(work: Workspace, claims: DataFrame, patients: DataFrame, areas: DataFrame, secret: bytes,
                     fewest: int = FEWEST) -> DataFrame:
    """Write the extract: one row per curated claim of a patient whose traits enough patients share.

    Only patients with claims count. Dates move into the past by 1 to 365 days, and NULL dates
    stay NULL. The rows come in no order that the source knows.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    kept = work.save(claims.select(*PATIENT, "type", "sub_type", "start_date", "end_date"), "claims")
    decade = (F.floor(F.year("dob") / 10) * 10).cast("int").alias("birth_decade")
    people = work.save(
        patients.join(kept.select(*PATIENT).distinct(), [*PATIENT], "left_semi").join(areas, [*PATIENT], "left")
                .select(*PATIENT, "gender", decade, "zip3"), "people")
    traits = shared_traits(people, fewest)
    same = [people[c].eqNullSafe(traits[c]) for c in TRAITS]
    named = people.join(traits, same).select(
        *PATIENT, "shown.*", pseudonyms(secret)(key_encoding("patient", *PATIENT)).alias("alias"))
    rows = kept.join(named, [*PATIENT]).select(
        F.col("alias.patient_key").alias("patient_key"), "type", "sub_type",
        F.date_sub("start_date", F.col("alias.days")).alias("start_date"),
        F.date_sub("end_date", F.col("alias.days")).alias("end_date"), *TRAITS)
    return work.finish(rows.hint("rebalance", "patient_key").sortWithinPartitions("patient_key", "start_date"))
