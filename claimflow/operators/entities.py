"""Staged entities built from enriched claim lines and the patient feed.

Each builder is one plan: select the driving lines, validate every field in a
single projection (raw text kept beside each clean value, every failure
collected in rule order), keep one survivor per entity key (a valid row
first, then the smallest source values as text, NULLs last) and derive a
repeatable id from the key. No row leaves the JVM.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import rules
from claimflow.functions.ids import surrogate_id
from claimflow.operators.dedupe import keep_first, valid_first
from claimflow.operators.enrich import ROLES, stamp_batch
from claimflow.operators.terminology import resolve

STAMPS = ("source_org_oid", "batch_id", "date_created")
PATIENT_KEY = {"source_org_oid": "source_org_oid", "source_consumer_id": "PATIENT_ID"}
STATUS_COLUMNS = ("is_valid", "errors", "has_warnings", "warnings", "batch_id", "date_created")


@dataclass(frozen=True)
class RunParams:
    """What a curation run is for and how strict it is."""

    tenant: str
    batch_id: str | None
    run_date: dt.date
    terminology: DataFrame | None = None
    require_revenue_code: bool = True
    strict_admission_codes: bool = False
    mergeable: bool = False  # staged rows carry PRECEDENCE, so that those of several deliveries can be merged


def _validate(df: DataFrame, errors, warnings=()) -> DataFrame:
    return df.withColumns({
        "errors": rules.collect(*errors),
        "warnings": rules.collect(*warnings),
        "is_valid": rules.none_of(*errors),
        "has_warnings": ~rules.none_of(*warnings),
    })


PRECEDENCE = "precedence"
CLINICAL_KEY = ("source_org_oid", "source_consumer_id", "start_date", "code_raw", "code_system_raw")
CLAIM_KEY = (*PATIENT_KEY, "claim_identifier")
# The staged columns that identify a row of each entity, and make its id.
ENTITY_KEYS = {
    "patient": tuple(PATIENT_KEY), "procedure": CLINICAL_KEY, "problem": CLINICAL_KEY, "admitting_diagnosis": CLINICAL_KEY,
    "drug": CLINICAL_KEY, "cost": (*CLAIM_KEY, "service_number", "paid_amount"), "claim": CLAIM_KEY,
}


def entity_id(entity: str) -> Column:
    """The id of a staged row, made from its key."""
    return surrogate_id(entity, *ENTITY_KEYS[entity])


def _finish(lines: DataFrame, checked: Callable[[DataFrame], DataFrame], params: RunParams, entity: str,
            key: Sequence[str | Column], survivor, columns) -> DataFrame:
    """One row per key: a valid one first, then the smallest ``survivor`` values as text, NULLs last.

    ``checked`` adds the entity's columns to ``lines``, and ``key`` holds what makes each of its
    key columns there, in the order of ``ENTITY_KEYS``. Only source columns and the verdict are
    sorted and shuffled; what ``checked`` makes of them, the errors above all, is several times
    as wide and made again for the rows that stay.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in survivor]
    judged = checked(lines).select(*lines.columns, "is_valid")
    kept = keep_first(judged, key, [valid_first(), *[c.asc_nulls_last() for c in order]]).drop("is_valid")
    rank = [F.struct(*[c.alias(f"by_{i:02d}") for i, c in enumerate(order)]).alias(PRECEDENCE)] if params.mergeable else []
    return checked(kept).withColumn("id", entity_id(entity)).select("id", *columns, *STATUS_COLUMNS, *rank)


def merge_staged(staged: DataFrame) -> DataFrame:
    """The staged rows of all deliveries at once, from those that each delivery left (``mergeable``).

    The first of the firsts is the first of all, so lines that lost within their own delivery
    are not needed again. An id stands for its key.
    """
    ranks = [F.col(f"{PRECEDENCE}.{c}").asc_nulls_last() for c in staged.schema[PRECEDENCE].dataType.names]
    return keep_first(staged, ("id",), [valid_first(), *ranks]).drop(PRECEDENCE)


def stage_patient(patients: DataFrame, params: RunParams) -> DataFrame:
    """One row per tenant and patient id with birth date and gender validated."""
    rows = stamp_batch(patients, params.tenant, params.batch_id, params.run_date).select(
        *STAMPS, "PATIENT_ID", "PAT_BRTH_YR_NBR", "PAT_GENDER_CD")

    def checked(df: DataFrame) -> DataFrame:
        df = df.withColumns({
            "source_consumer_id": F.col("PATIENT_ID"),
            "type": F.lit("MEMBER"),
            "active": F.lit(True),
            "dob_raw": F.col("PAT_BRTH_YR_NBR"),
            "dob": rules.birth_date("PAT_BRTH_YR_NBR"),
            "gender_raw": F.col("PAT_GENDER_CD"),
            "gender": rules.enum_value("PAT_GENDER_CD", rules.GENDER_CODES),
        })
        return _validate(df, [
            rules.error_when(F.col("dob").isNull(), "PAT_BRTH_YR_NBR", "invalid_birth_year", F.col("dob_raw")),
            rules.error_when(F.col("gender").isNull(), "PAT_GENDER_CD", "not_in_enum", F.col("gender_raw")),
        ])

    return _finish(rows, checked, params, "patient", tuple(PATIENT_KEY.values()), ("PAT_BRTH_YR_NBR", "PAT_GENDER_CD"),
                   ("source_org_oid", "source_consumer_id", "type", "active", "dob_raw", "dob",
                    "gender_raw", "gender"))


def _service_dates(start_raw: str = "SVC_FR_DT", to_raw: str = "SVC_TO_DT") -> dict[str, Column]:
    return {
        "start_date_raw": F.col(start_raw),
        "start_date": rules.parse_date(start_raw),
        "to_date_raw": F.col(to_raw),
        "to_date": rules.parse_date(to_raw),
    }


def _date_errors(start_raw: str, to_raw: str, to_required: bool):
    """Errors of the two dates, read off the ``start_date`` and ``to_date`` already parsed."""
    return [rules.date_error(start_raw, start_raw, required=True, value="start_date"),
            rules.date_error(to_raw, to_raw, required=to_required, value="to_date")]


def _system_error(version_col: str) -> Column:
    return rules.error_when(F.col("code_system_std").isNull(), version_col, "unknown_code_system",
                            F.col(version_col))


def _code_error(code_col: str) -> Column:
    return rules.error_when(~F.col("t_found"), code_col, "unknown_code", F.col(code_col))


def _clinical_key(start_raw: str, code: str | Column, system: str | Column) -> tuple[str | Column, ...]:
    return (*PATIENT_KEY.values(), rules.parse_date(start_raw), code, system)


def stage_procedure(lines: DataFrame, params: RunParams) -> DataFrame:
    """Procedures of lines with a procedure code, with their modifiers packed."""
    terms = params.terminology
    modifiers = ("PRC1_MODR_CD", "PRC2_MODR_CD", "PRC3_MODR_CD", "PRC4_MODR_CD")
    system = rules.code_system("PRC_VERS_TYP_ID", "PRC_TYP_CD")
    rows = lines.filter(F.col("PRC_CD").isNotNull()).select(
        *STAMPS, "PATIENT_ID", "SVC_FR_DT", "SVC_TO_DT", "PRC_CD", "PRC_TYP_CD", "PRC_VERS_TYP_ID",
        "CLAIM_HOSP_REV_CD", "PRC_SHORT_DESC", *modifiers)
    if terms is not None:
        rows = resolve(rows, system, F.col("PRC_CD"), "t_", terms)
        rows = resolve(rows, F.lit("REV"), F.col("CLAIM_HOSP_REV_CD"), "r_", terms)

    def checked(df: DataFrame) -> DataFrame:
        df = df.withColumns({
            "source_consumer_id": F.col("PATIENT_ID"),
            **_service_dates(),
            "code_raw": F.col("PRC_CD"),
            "code_system_raw": F.col("PRC_TYP_CD"),
            "code_system_std": system,
            "revenue_code_raw": F.col("CLAIM_HOSP_REV_CD"),
            "source_desc": F.col("PRC_SHORT_DESC"),
            "mod": rules.pack(*modifiers),
        })
        if terms is None:
            df = resolve(df, F.col("code_system_std"), F.col("code_raw"), "t_", None).withColumns({
                "r_found": F.col("revenue_code_raw").isNotNull(), "r_code": F.col("revenue_code_raw")})
        df = df.withColumns({
            "code": F.col("t_code"), "code_system": F.col("t_code_system"), "desc": F.col("t_desc"),
            "revenue_code": F.col("r_code"),
        })
        revenue_problem = F.col("revenue_code_raw").isNull() if terms is None else ~F.col("r_found")
        if not params.require_revenue_code:
            revenue_problem = F.col("revenue_code_raw").isNotNull() & ~F.col("r_found")
        return _validate(df, [
            _system_error("PRC_VERS_TYP_ID"),
            *_date_errors("SVC_FR_DT", "SVC_TO_DT", to_required=False),
            _code_error("PRC_CD"),
            rules.error_when(revenue_problem, "CLAIM_HOSP_REV_CD", "required" if terms is None else "unknown_code",
                             F.col("revenue_code_raw")),
        ])

    survivor = ("SVC_FR_DT", "SVC_TO_DT", "PRC_VERS_TYP_ID", "CLAIM_HOSP_REV_CD", *modifiers)
    return _finish(rows, checked, params, "procedure", _clinical_key("SVC_FR_DT", "PRC_CD", "PRC_TYP_CD"), survivor, (
        "source_org_oid", "source_consumer_id", "start_date_raw", "start_date", "to_date_raw", "to_date",
        "code_raw", "code", "code_system_raw", "code_system", "revenue_code_raw", "revenue_code",
        "desc", "source_desc", "mod"))


DIAGNOSIS_COLUMNS = (
    "source_org_oid", "source_consumer_id", "start_date_raw", "start_date", "to_date_raw", "to_date",
    "code_raw", "code", "code_system_raw", "code_system", "desc", "source_desc", "is_admitting")


def _stage_diagnosis(lines: DataFrame, params: RunParams, entity: str, code_col: str, version_col: str,
                     start_col: str, to_col: str, to_required: bool, source_desc: str | None,
                     is_admitting: bool) -> DataFrame:
    terms = params.terminology
    described = (source_desc,) if source_desc else ()
    rows = lines.filter(F.col(code_col).isNotNull()).select(
        *STAMPS, "PATIENT_ID", start_col, to_col, code_col, version_col, *described)
    if terms is not None:
        rows = resolve(rows, rules.code_system(version_col), F.col(code_col), "t_", terms)

    def checked(df: DataFrame) -> DataFrame:
        df = df.withColumns({
            "source_consumer_id": F.col("PATIENT_ID"),
            **_service_dates(start_col, to_col),
            "code_raw": F.col(code_col),
            "code_system_raw": F.col(version_col),
            "code_system_std": rules.code_system(version_col),
            "source_desc": F.col(source_desc) if source_desc else F.lit(None).cast("string"),
            "is_admitting": F.lit(is_admitting),
        })
        if terms is None:
            df = resolve(df, F.col("code_system_std"), F.col("code_raw"), "t_", None)
        df = df.withColumns({"code": F.col("t_code"), "code_system": F.col("t_code_system"),
                             "desc": F.col("t_desc")})
        return _validate(df, [
            _system_error(version_col),
            *_date_errors(start_col, to_col, to_required=to_required),
            _code_error(code_col),
        ])

    return _finish(rows, checked, params, entity, _clinical_key(start_col, code_col, version_col), (start_col, to_col),
                   DIAGNOSIS_COLUMNS)


def stage_problem(lines: DataFrame, params: RunParams) -> DataFrame:
    """Diagnoses of lines with a diagnosis code, dated by the service dates."""
    return _stage_diagnosis(lines, params, "problem", "DIAG_CD", "DIAG_VERS_TYP_ID", "SVC_FR_DT", "SVC_TO_DT",
                            to_required=False, source_desc="DIAG_SHORT_DESC", is_admitting=False)


def stage_admitting_diagnosis(lines: DataFrame, params: RunParams) -> DataFrame:
    """Admitting diagnoses of admitted claims, dated by admission and discharge, both required."""
    return _stage_diagnosis(lines, params, "admitting_diagnosis", "ADMS_DIAG_CD", "ADMS_DIAG_VERS_TYP_ID",
                            "HOSP_ADMT_DT", "HOSP_DISCHG_DT", to_required=True,
                            source_desc=None, is_admitting=True)


def stage_drug(lines: DataFrame, params: RunParams) -> DataFrame:
    """Drugs of lines with an NDC code, with the drug lookup's product attributes."""
    terms = params.terminology
    rows = lines.filter(F.col("NDC_CD").isNotNull()).select(
        *STAMPS, "PATIENT_ID", "SVC_FR_DT", "SVC_TO_DT", "NDC_CD", "MKTED_PROD_NM", "STRNT_DESC", "DOSAGE_FORM_NM", "USC_DESC")
    if terms is not None:
        rows = resolve(rows, F.lit("NDC"), F.col("NDC_CD"), "t_", terms)

    def checked(df: DataFrame) -> DataFrame:
        df = df.withColumns({
            "source_consumer_id": F.col("PATIENT_ID"),
            **_service_dates(),
            "code_raw": F.col("NDC_CD"),
            "code_system_raw": F.lit("NDC"),
            "source_desc": F.col("MKTED_PROD_NM"),
            "strength_raw": F.col("STRNT_DESC"), "strength": F.col("STRNT_DESC"),
            "form_raw": F.col("DOSAGE_FORM_NM"), "form": F.col("DOSAGE_FORM_NM"),
            "classification_raw": F.col("USC_DESC"), "classification": F.col("USC_DESC"),
        })
        if terms is None:
            df = resolve(df, F.col("code_system_raw"), F.col("code_raw"), "t_", None)
        df = df.withColumns({"code": F.col("t_code"), "code_system": F.col("t_code_system"),
                             "desc": F.col("t_desc")})
        return _validate(df, [*_date_errors("SVC_FR_DT", "SVC_TO_DT", to_required=False), _code_error("NDC_CD")])

    return _finish(rows, checked, params, "drug", _clinical_key("SVC_FR_DT", "NDC_CD", F.lit("NDC")), ("SVC_FR_DT", "SVC_TO_DT"), (
        "source_org_oid", "source_consumer_id", "start_date_raw", "start_date", "to_date_raw", "to_date",
        "code_raw", "code", "code_system_raw", "code_system", "desc", "source_desc",
        "strength_raw", "strength", "form_raw", "form", "classification_raw", "classification"))


def stage_cost(lines: DataFrame, params: RunParams) -> DataFrame:
    """Charges per claim service line; restated charges stay separate rows."""
    rows = lines.select(*STAMPS, "PATIENT_ID", "CLAIM_ID", "SVC_NBR", "SVC_CRGD_AMT")

    def checked(df: DataFrame) -> DataFrame:
        df = df.withColumns({
            "source_consumer_id": F.col("PATIENT_ID"),
            "claim_identifier": F.col("CLAIM_ID"),
            "service_number": F.col("SVC_NBR"),
            "paid_amount_raw": F.col("SVC_CRGD_AMT"),
            "paid_amount": rules.amount("SVC_CRGD_AMT"),
        })
        return _validate(df, [rules.error_when(F.col("paid_amount").isNull(), "SVC_CRGD_AMT", "invalid_amount",
                                               F.col("paid_amount_raw"))])

    key = (*PATIENT_KEY.values(), "CLAIM_ID", "SVC_NBR", rules.amount("SVC_CRGD_AMT"))
    return _finish(rows, checked, params, "cost", key, ("SVC_CRGD_AMT",), (
        "source_org_oid", "source_consumer_id", "claim_identifier", "service_number",
        "paid_amount_raw", "paid_amount"))


CLAIM_SOURCE_ORDER = (
    "IMS_PAYER_NM", "IMS_PAYER_ID", "IMS_PLN_NM", "PLAN_ID", "SVC_NBR", "CLAIM_TYP_CD", "HOSP_ADMT_DT",
    "SVC_FR_DT", "SVC_TO_DT", "HOSP_DISCHG_DT", "UNIT_OF_SVC_AMT", "FCLT_TYP_CD", "ADMS_SRC_CD",
    "ADMS_TYP_CD", "PLACE_OF_SVC_NM",
)


def stage_claim(lines: DataFrame, params: RunParams) -> DataFrame:
    """One representative service line per claim; nothing is summed."""
    strict = params.strict_admission_codes
    rows = lines.select(*STAMPS, "PATIENT_ID", "CLAIM_ID", *CLAIM_SOURCE_ORDER)

    def checked(df: DataFrame) -> DataFrame:
        df = df.withColumns({
            "source_consumer_id": F.col("PATIENT_ID"),
            "payer_name": F.col("IMS_PAYER_NM"),
            "payer_id": F.col("IMS_PAYER_ID"),
            "plan_name": F.col("IMS_PLN_NM"),
            "plan_id": F.col("PLAN_ID"),
            "claim_identifier": F.col("CLAIM_ID"),
            "service_number": F.col("SVC_NBR"),
            "type_raw": F.col("CLAIM_TYP_CD"),
            "type": rules.claim_type("CLAIM_TYP_CD"),
            "sub_type_raw": F.col("HOSP_ADMT_DT"),
            "sub_type": rules.care_setting("HOSP_ADMT_DT"),
            "start_date_raw": F.col("SVC_FR_DT"),
            "start_date": rules.parse_date("SVC_FR_DT"),
            "end_date_raw": F.col("SVC_TO_DT"),
            "end_date": rules.parse_date("SVC_TO_DT"),
            "admission_date_raw": F.col("HOSP_ADMT_DT"),
            "admission_date": rules.parse_date("HOSP_ADMT_DT"),
            "discharge_date_raw": F.col("HOSP_DISCHG_DT"),
            "discharge_date": rules.parse_date("HOSP_DISCHG_DT"),
            "units_of_service_raw": F.col("UNIT_OF_SVC_AMT"),
            "units_of_service": F.col("UNIT_OF_SVC_AMT"),
            "facility_type_cd_raw": F.col("FCLT_TYP_CD"),
            "facility_type_cd": F.col("FCLT_TYP_CD"),
            "admission_source_cd_raw": F.col("ADMS_SRC_CD"),
            "admission_source_cd": rules.admission_source_value("ADMS_SRC_CD") if strict else F.col("ADMS_SRC_CD"),
            "admission_type_cd_raw": F.col("ADMS_TYP_CD"),
            "admission_type_cd": F.col("ADMS_TYP_CD"),
            "place_of_service_raw": F.col("PLACE_OF_SVC_NM"),
            "place_of_service": F.col("PLACE_OF_SVC_NM"),
        })
        never = F.lit(False)
        return _validate(df, [
            rules.error_when(F.col("type").isNull(), "CLAIM_TYP_CD", "unknown_claim_type", F.col("CLAIM_TYP_CD")),
            rules.date_error("SVC_FR_DT", "SVC_FR_DT", required=True, value="start_date"),
            rules.error_when(~rules.facility_type_ok("FCLT_TYP_CD"), "FCLT_TYP_CD", "unknown_facility_type",
                             F.col("FCLT_TYP_CD")),
            rules.error_when(~rules.admission_source_ok("ADMS_SRC_CD") if strict else never, "ADMS_SRC_CD",
                             "unknown_admission_source", F.col("ADMS_SRC_CD")),
            rules.error_when(~rules.admission_type_ok("ADMS_TYP_CD") if strict else never, "ADMS_TYP_CD",
                             "unknown_admission_type", F.col("ADMS_TYP_CD")),
        ], warnings=[
            rules.date_error(raw, raw, required=False, value=value)
            for raw, value in (("SVC_TO_DT", "end_date"), ("HOSP_ADMT_DT", "admission_date"),
                               ("HOSP_DISCHG_DT", "discharge_date"))
        ])

    survivor = (F.col("SVC_NBR").try_cast("bigint"), *CLAIM_SOURCE_ORDER)
    return _finish(rows, checked, params, "claim", (*PATIENT_KEY.values(), "CLAIM_ID"), survivor, (
        "source_org_oid", "source_consumer_id", "payer_name", "payer_id", "plan_name", "plan_id",
        "claim_identifier", "service_number", "type_raw", "type", "sub_type_raw", "sub_type",
        "start_date_raw", "start_date", "end_date_raw", "end_date", "admission_date_raw", "admission_date",
        "discharge_date_raw", "discharge_date", "units_of_service_raw", "units_of_service",
        "facility_type_cd_raw", "facility_type_cd", "admission_source_cd_raw", "admission_source_cd",
        "admission_type_cd_raw", "admission_type_cd", "place_of_service_raw", "place_of_service"))


def provider_id(tenant_col="source_org_oid", provider_col="source_provider_id") -> Column:
    """The published provider id: a function of tenant and source provider id only."""
    return surrogate_id("provider", tenant_col, provider_col)


def stage_practitioner(lines: DataFrame, params: RunParams) -> DataFrame:
    """Zero to two rows per enriched line, one per provider role present; not de-duplicated."""
    roles = F.array(*[
        F.struct(
            F.lit(role).alias("role"),
            F.col(f"{role}_PROVIDER_ID").alias("source_provider_id"),
            F.col(f"{role}_NPI").alias("npi"),
            F.col(f"{role}_FIRST_NM").alias("first_name"),
            F.col(f"{role}_LAST_NM").alias("last_name"),
            F.col(f"{role}_PROVIDER_TYP_ID").alias("provider_type_raw"),
        ) for role in ROLES])
    df = (lines.select("source_org_oid", "CLAIM_ID", "SVC_NBR", "batch_id", "date_created",
                       F.inline(roles))
               .filter(F.col("source_provider_id").isNotNull())
               .withColumns({
                   "provider_type": rules.provider_type("provider_type_raw"),
                   "claim_identifier": F.col("CLAIM_ID"),
                   "service_number": F.col("SVC_NBR"),
                   "active": F.lit(True),
               }))
    df = _validate(df, [rules.error_when(F.col("provider_type").isNull(), "PROVIDER_TYP_ID",
                                         "unknown_provider_type", F.col("provider_type_raw"))])
    return df.select(provider_id().alias("id"), "source_org_oid", "role", "source_provider_id", "npi",
                     "first_name", "last_name", "provider_type_raw", "provider_type", "claim_identifier",
                     "service_number", "active", *STATUS_COLUMNS)


def practitioner_roles(practitioners: DataFrame) -> DataFrame:
    """The role projection of staged practitioner rows, valid or not, repeats kept."""
    return practitioners.select("npi", "source_provider_id", "claim_identifier", "role", "date_created")
