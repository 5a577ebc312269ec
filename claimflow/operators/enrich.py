"""Claim-line enrichment: patient, code, drug, provider and plan lookups.

Every lookup is reduced to one row per key before it is joined, so a repeated
key can never multiply claim lines, and every join after the patient filter is
a left join, so the line count is kept. No join carries a hint: the lookups of
fixed size fall under Spark's broadcast threshold, which it checks against
their measured size (and again at run time under adaptive execution); a
lookup that grows past it, such as a large provider feed, is joined by a
shuffle instead.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.dedupe import dedupe_feed
from claimflow.schemas import FEEDS

ROLES = ("RENDERING", "REFERRING")
# Provider attributes the claim entities read, under each role prefix.
PROVIDER_ATTRIBUTES = ("NPI", "PROVIDER_TYP_ID", "FIRST_NM", "LAST_NM")


def new_batch_id() -> str:
    """A fresh batch id, for runs that are not given one."""
    return uuid.uuid4().hex


def stamp_batch(df: DataFrame, tenant: str, batch_id: str | None, run_date: dt.date) -> DataFrame:
    """Add batch id (fresh when not given), tenant and run date to every row."""
    return df.withColumns({
        "batch_id": F.lit(batch_id if batch_id is not None else new_batch_id()),
        "source_org_oid": F.lit(tenant),
        "date_created": F.lit(run_date).cast("date"),
    })


def unique_lookup(df: DataFrame, feed_name: str) -> DataFrame:
    """A lookup feed reduced to one row per key."""
    return dedupe_feed(df, FEEDS[feed_name].key)


def modifier_role(modifiers: DataFrame, n: int) -> DataFrame:
    """The modifier lookup in position ``n``: ``PRCn_MODR_CD``, ``PRCn_MODR_DESC``."""
    return modifiers.select(F.col("PRC_MODR_CD").alias(f"PRC{n}_MODR_CD"),
                            F.col("PRC_MODR_DESC").alias(f"PRC{n}_MODR_DESC"))


def modifier_roles_long(modifiers: DataFrame) -> DataFrame:
    """All four modifier roles as rows: role, code, description."""
    out = None
    for n in range(1, 5):
        part = modifiers.select(F.lit(n).alias("role"), F.col("PRC_MODR_CD").alias("code"),
                                F.col("PRC_MODR_DESC").alias("description"))
        out = part if out is None else out.unionByName(part)
    return out


def provider_role(providers: DataFrame, role: str, columns=None) -> DataFrame:
    """Provider columns under a role prefix; ``PROVIDER_ID`` becomes ``<role>_PROVIDER_ID``."""
    columns = columns or providers.columns
    return providers.select(*[F.col(c).alias(f"{role}_{c}") for c in columns])


def provider_roles_long(providers: DataFrame) -> DataFrame:
    """Both provider roles as rows with role-free column names."""
    out = None
    for role in ROLES:
        part = providers.select(
            F.lit(role).alias("role"), F.col("PROVIDER_ID").alias("provider_id"),
            F.col("NPI").alias("npi"), F.col("PROVIDER_TYP_ID").alias("provider_type_raw"),
            F.col("FIRST_NM").alias("first_name"), F.col("LAST_NM").alias("last_name"),
            F.col("ORG_NM").alias("org_name"))
        out = part if out is None else out.unionByName(part)
    return out


def _left(lines: DataFrame, lookup: DataFrame, keys, flag: str | None) -> DataFrame:
    if flag is not None:
        lookup = lookup.withColumn(flag, F.lit(True))
    out = lines.join(lookup, on=list(keys), how="left")
    if flag is not None:
        out = out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return out


def known_patient_lines(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claim lines whose patient is in the patient feed, valid or not; orphans vanish.

    A semi join keeps each line once however often its patient repeats.
    """
    return claims.join(patients.select("PATIENT_ID"), on="PATIENT_ID", how="left_semi")


KNOWN_FLAG = "known_patient"


def flag_known_patient(claims: DataFrame, patients: DataFrame, flag: str = KNOWN_FLAG) -> DataFrame:
    """Every claim line with ``flag`` true when its patient is in the patient feed.

    The patient ids are made distinct first, so the left join keeps each line
    once; filtering on the flag gives the known lines, its negation the orphans.
    """
    ids = patients.select("PATIENT_ID").distinct().withColumn(flag, F.lit(True))
    return claims.join(ids, on="PATIENT_ID", how="left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphan_lines(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Claim lines whose patient is not in the patient feed."""
    return claims.join(patients.select("PATIENT_ID"), on="PATIENT_ID", how="left_anti")


def add_diagnosis(lines: DataFrame, diagnoses: DataFrame, flag: str | None = None) -> DataFrame:
    lookup = unique_lookup(diagnoses, "diagnosis").select("DIAG_CD", "DIAG_VERS_TYP_ID", "DIAG_SHORT_DESC")
    return _left(lines, lookup, ("DIAG_CD", "DIAG_VERS_TYP_ID"), flag)


def add_procedure(lines: DataFrame, procedures: DataFrame, flag: str | None = None) -> DataFrame:
    lookup = unique_lookup(procedures, "procedure").select(
        "PRC_CD", "PRC_VERS_TYP_ID", "PRC_SHORT_DESC", "PRC_TYP_CD")
    return _left(lines, lookup, ("PRC_CD", "PRC_VERS_TYP_ID"), flag)


def add_modifiers(lines: DataFrame, modifiers: DataFrame) -> DataFrame:
    lookup = unique_lookup(modifiers, "modifier")
    for n in range(1, 5):
        lines = _left(lines, modifier_role(lookup, n), (f"PRC{n}_MODR_CD",), None)
    return lines


def add_drug(lines: DataFrame, drugs: DataFrame, flag: str | None = None) -> DataFrame:
    lookup = unique_lookup(drugs, "drug").select(
        "NDC_CD", "MKTED_PROD_NM", "STRNT_DESC", "DOSAGE_FORM_NM", "USC_DESC")
    return _left(lines, lookup, ("NDC_CD",), flag)


def add_providers(lines: DataFrame, providers: DataFrame, attributes=PROVIDER_ATTRIBUTES,
                  flags: bool = False, roles=ROLES) -> DataFrame:
    lookup = unique_lookup(providers, "provider")
    for role in roles:
        role_lookup = provider_role(lookup, role, ("PROVIDER_ID",) + tuple(attributes))
        lines = _left(lines, role_lookup, (f"{role}_PROVIDER_ID",), f"{role}_matched" if flags else None)
    return lines


def add_plan(lines: DataFrame, plans: DataFrame, flag: str | None = None) -> DataFrame:
    lookup = unique_lookup(plans, "plan").select(
        "PLAN_ID", "IMS_PLN_ID", "IMS_PLN_NM", "IMS_PAYER_ID", "IMS_PAYER_NM")
    return _left(lines, lookup, ("PLAN_ID",), flag)


def enrich_claims(feeds: dict[str, DataFrame], tenant: str, batch_id: str | None,
                  run_date: dt.date) -> DataFrame:
    """Known patients' claim lines with every lookup attribute the entities read, stamped.

    The modifier descriptions are left out: no entity reads them.
    """
    lines = known_patient_lines(feeds["claim"], feeds["patient"])
    return _add_lookups(lines, feeds, tenant, batch_id, run_date)


def enrich_flagged_claims(feeds: dict[str, DataFrame], tenant: str, batch_id: str | None,
                          run_date: dt.date) -> DataFrame:
    """Every claim line enriched as in ``enrich_claims``, orphans included and flagged by ``KNOWN_FLAG``.

    A run writes this once: the entities read the known lines, and the
    orphan count comes from the same write instead of a second claim scan.
    """
    lines = flag_known_patient(feeds["claim"], feeds["patient"])
    return _add_lookups(lines, feeds, tenant, batch_id, run_date)


def _add_lookups(lines: DataFrame, feeds: dict[str, DataFrame], tenant: str, batch_id: str | None,
                 run_date: dt.date) -> DataFrame:
    lines = add_diagnosis(lines, feeds["diagnosis"])
    lines = add_procedure(lines, feeds["procedure"])
    lines = add_drug(lines, feeds["drug"])
    lines = add_providers(lines, feeds["provider"])
    lines = add_plan(lines, feeds["plan"])
    return stamp_batch(lines, tenant, batch_id, run_date)
