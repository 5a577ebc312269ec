"""Jobs over a Parquet zone of feeds, one per published query.

Each job takes a session and the folder holding the feed tables
(``<root>/<table>.parquet``) and returns a DataFrame. Jobs that publish a
table write it to a fresh folder under the session's checkpoint folder and
return what they read back. The demo run parameters are tenant ``DEMO``,
batch ``batch-0001`` and run date 2024-01-01, with no terminology table.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions import rules
from claimflow.functions.ids import surrogate_id
from claimflow.operators import enrich as J
from claimflow.operators import entities as E
from claimflow.operators import costs
from claimflow.operators import privacy
from claimflow.operators import patterns
from claimflow.operators import practitioners
from claimflow.operators import referrals
from claimflow.operators import mapping as M
from claimflow.operators import terminology as T
from claimflow.operators.adherence import drug_adherence as adherence
from claimflow.operators.dedupe import ascending_text, count_and_first, lookup_key_counts
from claimflow.operators.limits import first_rows
from claimflow.operators.profile import profile_feeds as feed_profiles
from claimflow.operators.stays import hospital_stays as stays
from claimflow.operators.stays import readmission_curve as readmissions
from claimflow.operators.tiers import add_tier, provider_tiers
from claimflow.plans import checks as C
from claimflow.plans import pipeline
from claimflow.plans import publish as P
from claimflow.session import Workspace, run_folder
from claimflow.sources import feeds as S
from claimflow.sources.delimited import header_report
from claimflow.schemas import CLAIM_COLUMNS, FEEDS

DEMO_RUN = E.RunParams(tenant="DEMO", batch_id="batch-0001", run_date=dt.date(2024, 1, 1))
LINE_KEY = ("CLAIM_ID", "SVC_NBR", "DIAG_CD_POSN_NBR")


def _feeds(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    return S.read_feeds(spark, root, names)


def _lines(spark: SparkSession, root: str, *lookups: str) -> DataFrame:
    """Known patients' claim lines with only the named lookups joined, stamped."""
    f = _feeds(spark, root, "claim", "patient", *lookups)
    lines = J.known_patient_lines(f["claim"], f["patient"])
    adders = {"diagnosis": J.add_diagnosis, "procedure": J.add_procedure, "drug": J.add_drug,
              "provider": J.add_providers, "plan": J.add_plan}
    for name in lookups:
        lines = adders[name](lines, f[name])
    return J.stamp_batch(lines, DEMO_RUN.tenant, DEMO_RUN.batch_id, DEMO_RUN.run_date)


def _distinct_rule(df: DataFrame, column: str, **outputs) -> DataFrame:
    """One row per distinct value of ``column`` (NULL once) with rule outputs."""
    raw = df.select(F.col(column).alias("raw")).distinct()
    return raw.select("raw", *[expr.alias(name) for name, expr in outputs.items()])


# Staged entities. The private builders return whole staged rows, which the
# curated jobs publish from; each staging job reports the columns below.

STAGED_PATIENT_COLUMNS = ("id", "source_org_oid", "source_consumer_id", "type", "active", "dob_raw", "dob",
                          "gender_raw", "gender", "is_valid", "errors", "batch_id", "date_created")
STAGED_PROCEDURE_COLUMNS = ("id", "source_org_oid", "source_consumer_id", "start_date_raw", "start_date",
                            "to_date_raw", "to_date", "code_raw", "code", "code_system_raw", "code_system",
                            "revenue_code_raw", "revenue_code", "desc", "source_desc", "mod", "is_valid", "errors",
                            "batch_id")
STAGED_DIAGNOSIS_COLUMNS = ("id", "source_org_oid", "source_consumer_id", "start_date_raw", "start_date",
                            "to_date_raw", "to_date", "code_raw", "code", "code_system_raw", "code_system", "desc",
                            "source_desc", "is_admitting", "is_valid", "errors", "batch_id")
STAGED_DRUG_COLUMNS = ("id", "source_org_oid", "source_consumer_id", "start_date_raw", "start_date", "to_date",
                       "code_raw", "code", "code_system", "desc", "source_desc", "strength", "form",
                       "classification", "is_valid", "errors", "batch_id")
STAGED_COST_COLUMNS = ("id", "source_org_oid", "source_consumer_id", "claim_identifier", "service_number",
                       "paid_amount_raw", "paid_amount", "is_valid", "errors", "batch_id", "date_created")
STAGED_CLAIM_COLUMNS = ("id", "source_org_oid", "source_consumer_id", "claim_identifier", "service_number",
                        "payer_id", "plan_id", "type", "sub_type", "start_date", "end_date", "admission_date",
                        "discharge_date", "facility_type_cd", "place_of_service", "is_valid", "has_warnings",
                        "batch_id")
STAGED_PRACTITIONER_COLUMNS = ("source_org_oid", "role", "source_provider_id", "npi", "provider_type_raw",
                               "provider_type", "claim_identifier", "service_number", "active", "is_valid",
                               "batch_id")


def _staged_patient(spark: SparkSession, root: str) -> DataFrame:
    return E.stage_patient(S.read_feed(spark, root, "patient"), DEMO_RUN)


def _staged_procedure(spark: SparkSession, root: str) -> DataFrame:
    return E.stage_procedure(_lines(spark, root, "procedure"), DEMO_RUN)


def _staged_problem(spark: SparkSession, root: str) -> DataFrame:
    return E.stage_problem(_lines(spark, root, "diagnosis"), DEMO_RUN)


def _staged_admitting_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return E.stage_admitting_diagnosis(_lines(spark, root), DEMO_RUN)


def _staged_drug(spark: SparkSession, root: str) -> DataFrame:
    return E.stage_drug(_lines(spark, root, "drug"), DEMO_RUN)


def _staged_cost(spark: SparkSession, root: str) -> DataFrame:
    return E.stage_cost(_lines(spark, root), DEMO_RUN)


def _staged_claim(spark: SparkSession, root: str) -> DataFrame:
    return E.stage_claim(_lines(spark, root, "plan"), DEMO_RUN)


def _staged_practitioner(spark: SparkSession, root: str) -> DataFrame:
    return E.stage_practitioner(_lines(spark, root, "provider"), DEMO_RUN)


def stage_patient(spark: SparkSession, root: str) -> DataFrame:
    return _staged_patient(spark, root).select(*STAGED_PATIENT_COLUMNS)


def stage_procedure(spark: SparkSession, root: str) -> DataFrame:
    return _staged_procedure(spark, root).select(*STAGED_PROCEDURE_COLUMNS)


def stage_problem(spark: SparkSession, root: str) -> DataFrame:
    return _staged_problem(spark, root).select(*STAGED_DIAGNOSIS_COLUMNS)


def stage_admitting_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _staged_admitting_diagnosis(spark, root).select(*STAGED_DIAGNOSIS_COLUMNS)


def stage_drug(spark: SparkSession, root: str) -> DataFrame:
    return _staged_drug(spark, root).select(*STAGED_DRUG_COLUMNS)


def stage_cost(spark: SparkSession, root: str) -> DataFrame:
    return _staged_cost(spark, root).select(*STAGED_COST_COLUMNS)


def stage_claim(spark: SparkSession, root: str) -> DataFrame:
    return _staged_claim(spark, root).select(*STAGED_CLAIM_COLUMNS)


def stage_practitioner(spark: SparkSession, root: str) -> DataFrame:
    return _staged_practitioner(spark, root).select(*STAGED_PRACTITIONER_COLUMNS)


def stage_practitioner_role(spark: SparkSession, root: str) -> DataFrame:
    return E.practitioner_roles(_staged_practitioner(spark, root))


def union_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    cols = ("id", "source_consumer_id", "start_date", "code_raw", "code_system", "is_admitting", "is_valid")
    return _staged_problem(spark, root).select(*cols).unionByName(
        _staged_admitting_diagnosis(spark, root).select(*cols))


# Published tables.

def _publish(spark: SparkSession, name: str, rows: DataFrame, cluster=P.TENANT_PATIENT, sort=()) -> DataFrame:
    path = run_folder(spark, name)
    P.write_clustered(rows, path, cluster=cluster, sort=sort)
    return spark.read.parquet(path).select(*rows.columns)


def curated_patient(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "curated_patient", P.patient_rows(_staged_patient(spark, root)))


def curated_procedure(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "curated_procedure", P.procedure_rows(_staged_procedure(spark, root)),
                    sort=P.CLINICAL_SORT)


def curated_procedure_modifier(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "curated_procedure_modifier",
                    P.procedure_modifier_rows(_staged_procedure(spark, root)), sort=P.CLINICAL_SORT)


def valid_diagnoses(spark: SparkSession, root: str) -> DataFrame:
    """Valid line and admitting diagnoses; only the former are described by the diagnosis lookup."""
    return P.diagnosis_rows(_staged_problem(spark, root), _staged_admitting_diagnosis(spark, root))


def curated_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "curated_diagnosis", valid_diagnoses(spark, root), sort=P.CLINICAL_SORT)


def curated_drug(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "curated_drug", P.drug_rows(_staged_drug(spark, root)), sort=P.CLINICAL_SORT)


def curated_cost(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "curated_cost", P.cost_rows(_staged_cost(spark, root)), sort=P.CLAIM_SORT)


CURATED_CLAIM_COLUMNS = ("id", "source_consumer_id", "source_org_oid", "claim_identifier", "service_number",
                         "payer_id", "plan_id", "type", "sub_type", "start_date", "end_date", "admission_date",
                         "discharge_date", "units_of_service", "facility_type_cd", "place_of_service", "batch_id")


def curated_claim(spark: SparkSession, root: str) -> DataFrame:
    curated = _publish(spark, "curated_claim", P.claim_rows(_staged_claim(spark, root)), sort=P.CLAIM_SORT)
    return curated.select(*CURATED_CLAIM_COLUMNS)


def curated_provider(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, "curated_provider", P.provider_rows(_staged_practitioner(spark, root)), cluster=("npi",))


def curated_provider_role(spark: SparkSession, root: str) -> DataFrame:
    path = run_folder(spark, "curated_provider_role")
    rows = P.provider_role_rows(_staged_practitioner(spark, root))
    P.write_plain(rows, path)
    return spark.read.parquet(path).select(*rows.columns)


def cluster_and_sort(spark: SparkSession, root: str) -> DataFrame:
    laid_out = P.cluster_and_sort(P.procedure_rows(_staged_procedure(spark, root)))
    return laid_out.select("id", "source_org_oid", "source_consumer_id", "start_date", "code_system", "code",
                           F.spark_partition_id().alias("part_id"))


def _staged_all(spark: SparkSession, root: str, run: str) -> dict[str, DataFrame]:
    """All eight staged entities over enriched lines written once to ``run``."""
    f = _feeds(spark, root, "claim", "patient", "diagnosis", "procedure", "drug", "provider", "plan")
    path = f"{run}/enriched"
    J.enrich_claims(f, DEMO_RUN.tenant, DEMO_RUN.batch_id, DEMO_RUN.run_date).write.mode("overwrite").parquet(path)
    return pipeline.stage_all(spark.read.parquet(path), f["patient"], DEMO_RUN)


def quarantine_errors(spark: SparkSession, root: str) -> DataFrame:
    run = run_folder(spark, "quarantine_errors")
    tenant, batch = DEMO_RUN.tenant, DEMO_RUN.batch_id
    P.write_errors(P.error_rows(_staged_all(spark, root, run)), f"{run}/error", tenant, batch)
    return P.read_errors(spark, f"{run}/error", tenant, batch)


def split_valid(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for entity, df in _staged_all(spark, root, run_folder(spark, "split_valid")).items():
        name = "stage_" + entity
        parts.append(df.agg(
            F.count(F.lit(1)).alias("staged"),
            F.count(F.when(F.col("is_valid"), 1)).alias("valid"),
            F.count(F.when(~F.col("is_valid"), 1)).alias("invalid"),
        ).select(F.lit(name).alias("entity"), "staged", "valid", "invalid"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curate_batch(spark: SparkSession, root: str) -> DataFrame:
    S.check_files(spark, root, "claim")
    out = run_folder(spark, "curate_batch")
    return pipeline.curate(spark, S.read_feeds(spark, root), DEMO_RUN, f"{out}/tables", f"{out}/work")


def curate_batch_resolved(spark: SparkSession, root: str) -> DataFrame:
    """The whole run with codes resolved against the terminology table; unknown codes are quarantined."""
    S.check_files(spark, root, "claim")
    out = run_folder(spark, "curate_batch_resolved")
    params = E.RunParams(tenant=DEMO_RUN.tenant, batch_id=DEMO_RUN.batch_id, run_date=DEMO_RUN.run_date,
                         terminology=S.read_terminology(spark, root))
    return pipeline.curate(spark, S.read_feeds(spark, root), params, f"{out}/tables", f"{out}/work")


def check_consumer_contract(spark: SparkSession, root: str) -> DataFrame:
    consumers = C.consumer_rows(P.patient_rows(_staged_patient(spark, root)), DEMO_RUN)
    return C.check_consumer_rows(consumers)


# Feeds, lookups and joins.

def feed_plan(spark: SparkSession, root: str) -> DataFrame:
    return S.plan_feed(S.read_feed(spark, root, "plan")).select(
        "PLAN_ID", "IMS_PLN_ID", "IMS_PLN_NM", "IMS_PAYER_ID", "IMS_PAYER_NM", "org_type", "plan_status")


def feed_patient(spark: SparkSession, root: str) -> DataFrame:
    return S.patient_feed(S.read_feed(spark, root, "patient"))


def feed_claim(spark: SparkSession, root: str) -> DataFrame:
    return S.claim_feed(S.read_feed(spark, root, "claim"), DEMO_RUN.tenant).select(
        *LINE_KEY, "PATIENT_ID", "PLAN_ID", "source_org_oid")


def feed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return S.dimension_counts(_feeds(spark, root, *S.DIMENSION_FEEDS))


def dedupe_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Each lookup reduced to one whole row per key and kept; what is returned is how many rows shared each key."""
    work = Workspace(spark, "dedupe_lookups")
    return lookup_key_counts(work, _feeds(spark, root, "patient", "plan", "procedure", "modifier", "diagnosis",
                                    "drug", "provider"))


def count_orphan_claims(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "patient")
    return J.orphan_lines(f["claim"], f["patient"]).groupBy("MONTH_ID").agg(
        F.count(F.lit(1)).alias("orphan_lines"), F.count_distinct("PATIENT_ID").alias("orphan_patients"))


def join_patient_claims(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "patient")
    return J.known_patient_lines(f["claim"], f["patient"]).select(*LINE_KEY, "PATIENT_ID", "MONTH_ID")


def join_diagnosis(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "diagnosis")
    return J.add_diagnosis(f["claim"], f["diagnosis"], flag="matched").select(
        *LINE_KEY, "DIAG_CD", "DIAG_VERS_TYP_ID", "matched", "DIAG_SHORT_DESC")


def join_procedure(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "procedure")
    return J.add_procedure(f["claim"], f["procedure"], flag="matched").select(
        *LINE_KEY, "PRC_CD", "PRC_VERS_TYP_ID", "matched", "PRC_TYP_CD", "PRC_SHORT_DESC")


def join_modifiers(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "modifier")
    return J.add_modifiers(f["claim"], f["modifier"]).select(
        *LINE_KEY, *[f"PRC{n}_MODR_DESC" for n in range(1, 5)])


def join_drug(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "drug")
    return J.add_drug(f["claim"], f["drug"], flag="matched").select(
        *LINE_KEY, "NDC_CD", "matched", "MKTED_PROD_NM", "STRNT_DESC", "DOSAGE_FORM_NM", "USC_DESC")


def join_providers(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "provider")
    out = J.add_providers(f["claim"], f["provider"], flags=True)
    cols = [*LINE_KEY]
    for role in J.ROLES:
        cols += [f"{role}_matched", f"{role}_NPI", f"{role}_PROVIDER_TYP_ID"]
    return out.select(*cols)


def join_plan(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "plan")
    return J.add_plan(f["claim"], f["plan"], flag="matched").select(
        *LINE_KEY, "PLAN_ID", "matched", "IMS_PLN_ID", "IMS_PLN_NM", "IMS_PAYER_ID", "IMS_PAYER_NM")


def enrich_claims(spark: SparkSession, root: str) -> DataFrame:
    """The enriched lines, written once for all entities of a run and read back."""
    f = _feeds(spark, root, "claim", "patient", "diagnosis", "procedure", "drug", "provider", "plan")
    lines = J.enrich_claims(f, DEMO_RUN.tenant, DEMO_RUN.batch_id, DEMO_RUN.run_date)
    return Workspace(spark, "enrich_claims").save(lines, "lines").select(
        *LINE_KEY, "PATIENT_ID", "PRC_TYP_CD", "RENDERING_NPI", "IMS_PAYER_ID", "batch_id", "source_org_oid")


def modifier_roles(spark: SparkSession, root: str) -> DataFrame:
    return J.modifier_roles_long(S.read_feed(spark, root, "modifier"))


def provider_roles(spark: SparkSession, root: str) -> DataFrame:
    return J.provider_roles_long(S.read_feed(spark, root, "provider"))


def distinct_referrals(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "patient", "provider")
    lines = J.add_providers(J.known_patient_lines(f["claim"], f["patient"]), f["provider"],
                            attributes=("LAST_NM",), roles=("REFERRING",))
    # The order is total, so range partitioning can split a provider who refers a large share of patients.
    return (lines.select("PATIENT_ID", "REFERRING_PROVIDER_ID", "REFERRING_LAST_NM").distinct()
                 .orderBy(F.col("REFERRING_PROVIDER_ID").asc_nulls_first(), F.col("PATIENT_ID").asc_nulls_first(),
                          F.col("REFERRING_LAST_NM").asc_nulls_first()))


def stamp_batch(spark: SparkSession, root: str) -> DataFrame:
    claims = S.read_feed(spark, root, "claim")
    return J.stamp_batch(claims, DEMO_RUN.tenant, DEMO_RUN.batch_id, DEMO_RUN.run_date).select(
        *LINE_KEY, "batch_id", "source_org_oid", "date_created")


def limit_claims(spark: SparkSession, root: str, n: int = 1_000_000) -> DataFrame:
    """The first ``n`` claim lines in a repeatable order: key first, then every column as text."""
    claims = S.read_feed(spark, root, "claim")
    order = ascending_text(LINE_KEY + tuple(c for c in CLAIM_COLUMNS if c not in LINE_KEY))
    first = first_rows(claims, order, n, f"{run_folder(spark, 'limit_claims')}/ranged")
    return first.select(*LINE_KEY, "PATIENT_ID", "SVC_CRGD_AMT")


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One survivor per claim line key with the key's row count, in one aggregation."""
    claims = S.read_feed(spark, root, "claim")
    rest = [c for c in CLAIM_COLUMNS if c not in LINE_KEY]
    return count_and_first(claims, LINE_KEY, rest, ("MONTH_ID", "SVC_CRGD_AMT", "PRC_CD"))


def lookup_codes(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "procedure")
    pairs = T.lookup_pairs(f["claim"], f["procedure"])
    resolved = T.resolve(pairs, F.col("code_system_raw"), F.col("code_raw"), "t_",
                         S.read_terminology(spark, root))
    return resolved.select("code_system_raw", "code_raw", F.col("t_code").alias("code"),
                           F.col("t_code_system").alias("code_system"), F.col("t_desc").alias("desc"),
                           (~F.col("t_found")).alias("error"))


def lookup_descriptions(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "procedure")
    pairs = T.lookup_pairs(f["claim"], f["procedure"])
    return T.describe(pairs, S.read_terminology(spark, root))


def header_contract(spark: SparkSession, root: str) -> DataFrame:
    return header_report(S.read_table(spark, root, "feed_lines"))


# Rules, one row per distinct raw value.

def validate_dates(spark: SparkSession, root: str) -> DataFrame:
    claims = S.read_feed(spark, root, "claim")
    raw = None
    for c in ("SVC_FR_DT", "SVC_TO_DT", "HOSP_ADMT_DT", "HOSP_DISCHG_DT"):
        part = claims.select(F.col(c).alias("raw"))
        raw = part if raw is None else raw.unionByName(part)
    return raw.distinct().select("raw", rules.parse_date("raw").alias("value"),
                                 rules.date_is_bad("raw").alias("bad"),
                                 (F.col("raw").isNull() | rules.date_is_bad("raw")).alias("null_error_if_required"))


def derive_birth_date(spark: SparkSession, root: str) -> DataFrame:
    dob = rules.birth_date("raw")
    return _distinct_rule(S.read_feed(spark, root, "patient"), "PAT_BRTH_YR_NBR", dob=dob, error=dob.isNull())


def validate_enum(spark: SparkSession, root: str) -> DataFrame:
    value = rules.enum_value("raw", rules.GENDER_CODES)
    return _distinct_rule(S.read_feed(spark, root, "patient"), "PAT_GENDER_CD", value=value, error=value.isNull())


def validate_amount(spark: SparkSession, root: str) -> DataFrame:
    value = rules.amount("raw")
    return _distinct_rule(S.read_feed(spark, root, "claim"), "SVC_CRGD_AMT", amount=value, error=value.isNull())


def decode_claim_type(spark: SparkSession, root: str) -> DataFrame:
    value = rules.claim_type("raw")
    return _distinct_rule(S.read_feed(spark, root, "claim"), "CLAIM_TYP_CD", type=value, error=value.isNull())


def decode_provider_type(spark: SparkSession, root: str) -> DataFrame:
    value = rules.provider_type("raw")
    return _distinct_rule(S.read_feed(spark, root, "provider"), "PROVIDER_TYP_ID", provider_type=value,
                          error=value.isNull())


def validate_facility_type(spark: SparkSession, root: str) -> DataFrame:
    return _distinct_rule(S.read_feed(spark, root, "claim"), "FCLT_TYP_CD", value=F.col("raw"),
                          error=~rules.facility_type_ok("raw"))


def validate_admission_codes(spark: SparkSession, root: str) -> DataFrame:
    pairs = S.read_feed(spark, root, "claim").select(
        F.col("ADMS_SRC_CD").alias("src_raw"), F.col("ADMS_TYP_CD").alias("typ_raw")).distinct()
    return pairs.select("src_raw", "typ_raw", rules.admission_source_value("src_raw").alias("src_value"),
                        F.col("typ_raw").alias("typ_value"),
                        (~rules.admission_source_ok("src_raw")).alias("src_error_strict"),
                        (~rules.admission_type_ok("typ_raw")).alias("typ_error_strict"))


def classify_care_setting(spark: SparkSession, root: str) -> DataFrame:
    claims = S.read_feed(spark, root, "claim")
    return claims.select("CLAIM_ID", F.col("HOSP_ADMT_DT").alias("admission_raw")).distinct().withColumn(
        "sub_type", rules.care_setting("admission_raw"))


def standardize_code_system(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "procedure")
    lines = f["claim"]
    procedures = J.add_procedure(lines.filter(F.col("PRC_CD").isNotNull()), f["procedure"]).select(
        F.lit("procedure").alias("kind"), F.col("PRC_VERS_TYP_ID").alias("version_raw"),
        F.col("PRC_TYP_CD").alias("type_raw"))
    diagnoses = lines.filter(F.col("DIAG_CD").isNotNull()).select(
        F.lit("diagnosis").alias("kind"), F.col("DIAG_VERS_TYP_ID").alias("version_raw"),
        F.lit(None).cast("string").alias("type_raw"))
    admitting = lines.filter(F.col("ADMS_DIAG_CD").isNotNull()).select(
        F.lit("diagnosis").alias("kind"), F.col("ADMS_DIAG_VERS_TYP_ID").alias("version_raw"),
        F.lit(None).cast("string").alias("type_raw"))
    out = procedures.unionByName(diagnoses).unionByName(admitting).distinct()
    system = rules.code_system("version_raw", "type_raw")
    return out.select("kind", "version_raw", "type_raw", system.alias("code_system"), system.isNull().alias("error"))


def validate_code_system(spark: SparkSession, root: str) -> DataFrame:
    terms = S.read_terminology(spark, root).select("code_system")
    extra = spark.createDataFrame([("NDC_CD",), (None,)], "code_system string")
    return terms.unionByName(extra).distinct().select(
        "code_system", rules.code_system_known("code_system").alias("known"))


def collect_errors(spark: SparkSession, root: str) -> DataFrame:
    cols = ("CLAIM_TYP_CD", "SVC_FR_DT", "FCLT_TYP_CD", "ADMS_SRC_CD", "ADMS_TYP_CD")
    raw = S.read_feed(spark, root, "claim").select(*cols).distinct()
    failing = F.array_compact(F.array(
        F.when(rules.claim_type("CLAIM_TYP_CD").isNull(), F.lit("CLAIM_TYP_CD")),
        F.when(F.col("SVC_FR_DT").isNull() | rules.date_is_bad("SVC_FR_DT"), F.lit("SVC_FR_DT")),
        F.when(~rules.facility_type_ok("FCLT_TYP_CD"), F.lit("FCLT_TYP_CD")),
    ))
    return raw.withColumn("error_columns", failing).withColumn("is_valid", F.size("error_columns") == 0)


def collect_warnings(spark: SparkSession, root: str) -> DataFrame:
    cols = ("SVC_TO_DT", "HOSP_ADMT_DT", "HOSP_DISCHG_DT")
    raw = S.read_feed(spark, root, "claim").select(*cols).distinct()
    warned = F.array_compact(F.array(*[F.when(rules.date_is_bad(c), F.lit(c)) for c in cols]))
    return raw.withColumn("warning_columns", warned).withColumn("has_warnings", F.size("warning_columns") > 0)


def validate_required(spark: SparkSession, root: str) -> DataFrame:
    return C.required_nulls(S.read_feed(spark, root, "claim"), C.CLAIM_REQUIRED)


def filter_present(spark: SparkSession, root: str) -> DataFrame:
    return C.present_counts(S.read_feed(spark, root, "claim"), ("PRC_CD", "DIAG_CD", "ADMS_DIAG_CD", "NDC_CD"))


def pack_modifiers(spark: SparkSession, root: str) -> DataFrame:
    cols = [f"PRC{n}_MODR_CD" for n in range(1, 5)]
    return S.read_feed(spark, root, "claim").select(*cols).distinct().withColumn("mod", rules.pack(*cols))


def explode_modifiers(spark: SparkSession, root: str) -> DataFrame:
    claims = S.read_feed(spark, root, "claim")
    packed = rules.pack(*[f"PRC{n}_MODR_CD" for n in range(1, 5)])
    return claims.select(*LINE_KEY, F.posexplode(packed).alias("position", "mod")).withColumn(
        "position", (F.col("position") + 1).cast("int"))


def serialize_rows(spark: SparkSession, root: str) -> DataFrame:
    patients = S.read_feed(spark, root, "patient")
    return patients.select("PATIENT_ID", F.to_json(F.struct(*patients.columns),
                                                   {"ignoreNullFields": "false"}).alias("row_json"))


def surrogate_ids(spark: SparkSession, root: str) -> DataFrame:
    keys = S.read_feed(spark, root, "claim").select("PATIENT_ID", "CLAIM_ID").distinct()
    tenant = F.lit(DEMO_RUN.tenant)
    return keys.select("PATIENT_ID", "CLAIM_ID",
                       surrogate_id("claim", tenant, "PATIENT_ID", "CLAIM_ID").alias("claim_row_id"),
                       surrogate_id("cost", tenant, "PATIENT_ID", "CLAIM_ID").alias("cost_row_id"))


def map_columns(spark: SparkSession, root: str) -> DataFrame:
    mapping = (("SVC_FR_DT", "start_date", "date"), ("SVC_CRGD_AMT", "paid_amount", "amount"),
               ("CLAIM_TYP_CD", "type", "claim_type"), ("PLACE_OF_SVC_NM", "place_of_service", "copy"))
    return M.map_columns(S.read_feed(spark, root, "claim"), mapping)



# Deliveries over time.

def curated_provider_tier(spark: SparkSession, root: str) -> DataFrame:
    """The tier of every rendering provider per delivery month, published as a table."""
    rows = provider_tiers(S.read_feed(spark, root, "provider_tier"), DEMO_RUN)
    path = run_folder(spark, "curated_provider_tier")
    P.write_plain(rows, path)
    return spark.read.parquet(path).select(*rows.columns)


def join_provider_tier(spark: SparkSession, root: str) -> DataFrame:
    """Every claim line with the tier its rendering provider held when it was delivered."""
    f = _feeds(spark, root, "claim", "provider_tier")
    return add_tier(f["claim"], provider_tiers(f["provider_tier"], DEMO_RUN)).select(
        *LINE_KEY, "MONTH_ID", "RENDERING_PROVIDER_ID", "TIER_MONTH_ID", "TIER_ID")


def hospital_stays(spark: SparkSession, root: str) -> DataFrame:
    """Known patients' stays in hospital, with readmissions within 30 days."""
    f = _feeds(spark, root, "claim", "patient")
    return stays(J.known_patient_lines(f["claim"], f["patient"]), DEMO_RUN.tenant)


def merge_cost_deliveries(spark: SparkSession, root: str, first_new_month: str = "202301") -> DataFrame:
    """The cost table of the earlier months is stored, then the later months are merged into it."""
    f = _feeds(spark, root, "claim", "patient")
    charges = costs.charged_lines(J.known_patient_lines(f["claim"], f["patient"]), DEMO_RUN.tenant)
    work = Workspace(spark, "merge_cost_deliveries")
    stored = work.save(costs.current_costs(charges.filter(F.col("month_id") < first_new_month)), "costs")
    merged = costs.merge_costs(stored, charges.filter(F.col("month_id") >= first_new_month))
    return work.finish(merged).select(*costs.COST_KEY, "month_id", "paid_amount")


def stage_claim_restated(spark: SparkSession, root: str) -> DataFrame:
    """Claim lines whose charge changed in a later delivery month, as they stand now."""
    f = _feeds(spark, root, "claim", "patient")
    return costs.restated_lines(J.known_patient_lines(f["claim"], f["patient"]), DEMO_RUN)


def delivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """How many claim lines of each delivery are new, late, changed or merely repeated."""
    return costs.delivery_changes(S.read_feed(spark, root, "claim"))


def payer_cost_report(spark: SparkSession, root: str) -> DataFrame:
    """Current charges per payer and service month, with subtotals."""
    f = _feeds(spark, root, "claim", "patient", "plan")
    return costs.payer_report(J.known_patient_lines(f["claim"], f["patient"]), f["plan"], DEMO_RUN.tenant)


def profile_feeds(spark: SparkSession, root: str) -> DataFrame:
    """NULL, padded and distinct values of every column of every feed, per delivery month."""
    return feed_profiles(_feeds(spark, root, *FEEDS))


# Analyses of patients, providers and charges.

def _known_lines(spark: SparkSession, root: str) -> DataFrame:
    f = _feeds(spark, root, "claim", "patient")
    return J.known_patient_lines(f["claim"], f["patient"])


def drug_adherence(spark: SparkSession, root: str) -> DataFrame:
    """The share of days covered by dispensed supplies, per patient and drug class."""
    return adherence(P.drug_rows(_staged_drug(spark, root)), S.read_feed(spark, root, "drug"), S.read_table(spark, root, "drug_supplies"))


def link_providers(spark: SparkSession, root: str) -> DataFrame:
    """The directory listings that mean the same practitioner, under one common id."""
    return practitioners.link_listings(Workspace(spark, "link_providers"), S.read_table(spark, root, "provider_listings"))


def referral_rank(spark: SparkSession, root: str) -> DataFrame:
    """How central each provider is in the network of referrals."""
    weights = referrals.referral_weights(_known_lines(spark, root), S.read_feed(spark, root, "provider"))
    return referrals.referral_rank(Workspace(spark, "referral_rank"), weights)


def charge_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Service lines charged far above or below what their procedure usually costs."""
    return costs.charge_outliers(_known_lines(spark, root), DEMO_RUN.tenant)


def codes_seen_together(spark: SparkSession, root: str) -> DataFrame:
    """Diagnoses that occur in the same patients more often than by chance."""
    rows = valid_diagnoses(spark, root).select(F.col("source_consumer_id").alias("patient"), patterns.code_name().alias("code"))
    return patterns.codes_together(Workspace(spark, "codes_seen_together"), rows)


def care_pathways(spark: SparkSession, root: str) -> DataFrame:
    """Procedures that many patients go through in the same order."""
    rows = P.procedure_rows(_staged_procedure(spark, root)).select(
        F.col("source_consumer_id").alias("patient"), patterns.code_name().alias("code"), F.col("start_date").alias("day"))
    return patterns.pathways(Workspace(spark, "care_pathways"), rows)


def claims_still_to_come(spark: SparkSession, root: str) -> DataFrame:
    """Charges not yet delivered, estimated per service month."""
    return costs.still_to_come(_known_lines(spark, root))


def readmission_curve(spark: SparkSession, root: str) -> DataFrame:
    """The chance of a readmission by days since discharge."""
    return readmissions(hospital_stays(spark, root))


def deidentify_claims(spark: SparkSession, root: str, secret: bytes | None = None) -> DataFrame:
    """The research extract of the curated claims; without a ``secret`` a fresh one is drawn and forgotten.

    Extracts made with one secret can be linked to each other, others can't.
    """
    patients, claims = P.patient_rows(_staged_patient(spark, root)), P.claim_rows(_staged_claim(spark, root))
    areas = privacy.smallest_area(S.read_feed(spark, root, "claim"), DEMO_RUN.tenant)
    return privacy.research_extract(Workspace(spark, "deidentify_claims"), claims, patients, areas,
                                    secret or secrets.token_bytes(32))
