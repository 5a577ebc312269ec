"""DuckDB SQL stating what each job returns, for testing the Spark plans.

Every statement runs over the feed tables registered as views under their
table names and uses the demo run parameters: tenant ``DEMO``, batch
``batch-0001``, run date 2024-01-01, no terminology table. The statements are
written independently of the Spark code; only the rules they state are shared.
"""

from __future__ import annotations

from claimflow.schemas import (CLAIM_COLUMNS, DIAGNOSIS_COLUMNS, DRUG_COLUMNS, MODIFIER_COLUMNS,
                               PATIENT_COLUMNS, PLAN_COLUMNS, PROCEDURE_COLUMNS, PROVIDER_COLUMNS)

TENANT, BATCH, RUN_DATE = "'DEMO'", "'batch-0001'", "DATE '2024-01-01'"


def _date(x: str) -> str:
    """yyyyMMdd text to a date: exactly eight digits, a real calendar day, year 0001 or later."""
    iso = f"TRY_CAST(substr({x}, 1, 4) || '-' || substr({x}, 5, 2) || '-' || substr({x}, 7, 2) AS DATE)"
    return (f"(CASE WHEN regexp_full_match({x}, '[0-9]{{8}}') AND {iso} >= DATE '0001-01-01' "
            f"THEN {iso} END)")


def _bad_date(x: str) -> str:
    return f"({x} IS NOT NULL AND {_date(x)} IS NULL)"


def _amount(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match({x}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({x} AS DECIMAL(18,2)) END)")


def _system(version: str, typ: str | None = None) -> str:
    proc = "" if typ is None else (f" WHEN {version} = '-1' AND {typ} = 'C' THEN 'CPT'"
                                   f" WHEN {version} = '-1' AND {typ} = 'H' THEN 'HCPCS'")
    return f"(CASE WHEN {version} = '2' THEN 'ICD10' WHEN {version} = '1' THEN 'ICD9'{proc} END)"


def _claim_type(x: str) -> str:
    return f"(CASE WHEN {x} = 'I' THEN 'INSTITUTIONAL' WHEN {x} = 'P' THEN 'PROFESSIONAL' END)"


def _provider_type(x: str) -> str:
    return (f"(CASE WHEN {x} IN ('1', 'PROFESSIONAL') THEN 'PROFESSIONAL' "
            f"WHEN {x} IN ('2', 'ORGANIZATION') THEN 'ORGANIZATION' END)")


def _facility_ok(x: str) -> str:
    return f"coalesce(regexp_full_match(trim({x}), '[1234578][0-9]?'), false)"


def _id(entity: str, *parts: str) -> str:
    enc = " || ".join(
        f"coalesce(CAST(length(CAST({p} AS VARCHAR)) AS VARCHAR) || ':' || CAST({p} AS VARCHAR), '~')"
        for p in parts)
    return f"substr(sha256('{len(entity)}:{entity}' || {enc}), 1, 32)"


def _asc(cols) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)


def _unique(table: str, key, columns) -> str:
    """One row per key of a lookup: the row whose other columns, as text, are smallest."""
    rest = [c for c in columns if c not in key]
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} "
            f"ORDER BY {_asc(rest)}) AS rn FROM {table}) WHERE rn = 1)")


PROCEDURES = _unique("procedure_codes", ("PRC_CD", "PRC_VERS_TYP_ID"), PROCEDURE_COLUMNS)
DIAGNOSES = _unique("diagnosis_codes", ("DIAG_CD", "DIAG_VERS_TYP_ID"), DIAGNOSIS_COLUMNS)
DRUGS = _unique("drug_products", ("NDC_CD",), DRUG_COLUMNS)
PROVIDERS = _unique("providers", ("PROVIDER_ID",), PROVIDER_COLUMNS)
PLANS = _unique("health_plans", ("PLAN_ID",), PLAN_COLUMNS)
MODIFIERS = _unique("procedure_modifiers", ("PRC_MODR_CD",), MODIFIER_COLUMNS)
KNOWN = "(SELECT * FROM claim_lines c WHERE c.PATIENT_ID IN (SELECT PATIENT_ID FROM patients))"


def _first(body: str, key, order) -> str:
    return (f"(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY {', '.join(key)} "
            f"ORDER BY is_valid DESC, {order}) AS rn FROM ({body})) WHERE rn = 1)")


CLINICAL_KEY = ("source_org_oid", "source_consumer_id", "start_date", "code_raw", "code_system_raw")

STAGED_PATIENT = _first(f"""
    SELECT *, (dob IS NOT NULL AND gender IS NOT NULL) AS is_valid FROM (
      SELECT {TENANT} AS source_org_oid, PATIENT_ID AS source_consumer_id, 'MEMBER' AS type, true AS active,
             PAT_BRTH_YR_NBR AS dob_raw,
             CASE WHEN regexp_full_match(PAT_BRTH_YR_NBR, '[0-9]{{4}}') THEN {_date("(PAT_BRTH_YR_NBR || '0101')")} END
               AS dob,
             PAT_GENDER_CD AS gender_raw,
             CASE WHEN PAT_GENDER_CD IN ('M', 'F', 'U') THEN PAT_GENDER_CD END AS gender
      FROM patients)""", ("source_org_oid", "source_consumer_id"), _asc(("dob_raw", "gender_raw")))

STAGED_PROCEDURE = _first(f"""
    SELECT *, (code_system_std IS NOT NULL AND SVC_FR_DT IS NOT NULL AND NOT {_bad_date("SVC_FR_DT")}
               AND NOT {_bad_date("SVC_TO_DT")} AND CLAIM_HOSP_REV_CD IS NOT NULL) AS is_valid
    FROM (
      SELECT l.*, {TENANT} AS source_org_oid, l.PATIENT_ID AS source_consumer_id,
             {_date("l.SVC_FR_DT")} AS start_date, {_date("l.SVC_TO_DT")} AS to_date,
             l.PRC_CD AS code_raw, p.PRC_TYP_CD AS code_system_raw, p.PRC_SHORT_DESC AS source_desc,
             {_system("l.PRC_VERS_TYP_ID", "p.PRC_TYP_CD")} AS code_system_std
      FROM {KNOWN} l LEFT JOIN {PROCEDURES} p USING (PRC_CD, PRC_VERS_TYP_ID)
      WHERE l.PRC_CD IS NOT NULL)""",
    CLINICAL_KEY, _asc(("SVC_FR_DT", "SVC_TO_DT", "PRC_VERS_TYP_ID", "CLAIM_HOSP_REV_CD", "PRC1_MODR_CD",
                        "PRC2_MODR_CD", "PRC3_MODR_CD", "PRC4_MODR_CD")))


def _staged_diagnosis(code: str, version: str, start: str, end: str, end_required: bool, desc: str) -> str:
    end_ok = f"{end} IS NOT NULL AND NOT {_bad_date(end)}" if end_required else f"NOT {_bad_date(end)}"
    return _first(f"""
    SELECT *, (code_system_std IS NOT NULL AND {start} IS NOT NULL AND NOT {_bad_date(start)} AND {end_ok}) AS is_valid
    FROM (
      SELECT l.*, {TENANT} AS source_org_oid, l.PATIENT_ID AS source_consumer_id,
             {_date("l." + start)} AS start_date, {_date("l." + end)} AS to_date,
             l.{code} AS code_raw, l.{version} AS code_system_raw, {desc} AS source_desc,
             {_system("l." + version)} AS code_system_std
      FROM {KNOWN} l LEFT JOIN {DIAGNOSES} d USING (DIAG_CD, DIAG_VERS_TYP_ID)
      WHERE l.{code} IS NOT NULL)""", CLINICAL_KEY, _asc((start, end)))


STAGED_PROBLEM = _staged_diagnosis("DIAG_CD", "DIAG_VERS_TYP_ID", "SVC_FR_DT", "SVC_TO_DT", False, "d.DIAG_SHORT_DESC")
STAGED_ADMITTING = _staged_diagnosis("ADMS_DIAG_CD", "ADMS_DIAG_VERS_TYP_ID", "HOSP_ADMT_DT", "HOSP_DISCHG_DT", True,
                                     "CAST(NULL AS VARCHAR)")

STAGED_DRUG = _first(f"""
    SELECT *, (SVC_FR_DT IS NOT NULL AND NOT {_bad_date("SVC_FR_DT")} AND NOT {_bad_date("SVC_TO_DT")}) AS is_valid
    FROM (
      SELECT l.*, {TENANT} AS source_org_oid, l.PATIENT_ID AS source_consumer_id,
             {_date("l.SVC_FR_DT")} AS start_date, {_date("l.SVC_TO_DT")} AS to_date,
             l.NDC_CD AS code_raw, 'NDC' AS code_system_raw, d.MKTED_PROD_NM AS source_desc,
             d.STRNT_DESC AS strength, d.DOSAGE_FORM_NM AS form, d.USC_DESC AS classification
      FROM {KNOWN} l LEFT JOIN {DRUGS} d USING (NDC_CD)
      WHERE l.NDC_CD IS NOT NULL)""", CLINICAL_KEY, _asc(("SVC_FR_DT", "SVC_TO_DT")))

COST_KEY = ("source_org_oid", "source_consumer_id", "claim_identifier", "service_number", "paid_amount")
STAGED_COST = _first(f"""
    SELECT *, paid_amount IS NOT NULL AS is_valid FROM (
      SELECT {TENANT} AS source_org_oid, PATIENT_ID AS source_consumer_id, CLAIM_ID AS claim_identifier,
             SVC_NBR AS service_number, SVC_CRGD_AMT AS paid_amount_raw, {_amount("SVC_CRGD_AMT")} AS paid_amount
      FROM {KNOWN})""", COST_KEY, _asc(("paid_amount_raw",)))

CLAIM_ORDER = ("IMS_PAYER_NM", "IMS_PAYER_ID", "IMS_PLN_NM", "PLAN_ID", "SVC_NBR", "CLAIM_TYP_CD", "HOSP_ADMT_DT",
               "SVC_FR_DT", "SVC_TO_DT", "HOSP_DISCHG_DT", "UNIT_OF_SVC_AMT", "FCLT_TYP_CD", "ADMS_SRC_CD",
               "ADMS_TYP_CD", "PLACE_OF_SVC_NM")
STAGED_CLAIM = _first(f"""
    SELECT *, ({_claim_type("CLAIM_TYP_CD")} IS NOT NULL AND SVC_FR_DT IS NOT NULL AND NOT {_bad_date("SVC_FR_DT")}
               AND {_facility_ok("FCLT_TYP_CD")}) AS is_valid
    FROM (
      SELECT l.*, {TENANT} AS source_org_oid, l.PATIENT_ID AS source_consumer_id, l.CLAIM_ID AS claim_identifier,
             p.IMS_PAYER_NM, p.IMS_PAYER_ID, p.IMS_PLN_NM
      FROM {KNOWN} l LEFT JOIN {PLANS} p USING (PLAN_ID))""",
    ("source_org_oid", "source_consumer_id", "claim_identifier"),
    "TRY_CAST(SVC_NBR AS BIGINT) ASC NULLS LAST, " + _asc(CLAIM_ORDER))

PRACTITIONERS = f"""(
    SELECT r.*, p.NPI AS npi, p.PROVIDER_TYP_ID AS provider_type_raw,
           {_provider_type("p.PROVIDER_TYP_ID")} AS provider_type
    FROM (SELECT 'RENDERING' AS role, RENDERING_PROVIDER_ID AS source_provider_id, CLAIM_ID, SVC_NBR
          FROM {KNOWN} WHERE RENDERING_PROVIDER_ID IS NOT NULL
          UNION ALL
          SELECT 'REFERRING', REFERRING_PROVIDER_ID, CLAIM_ID, SVC_NBR
          FROM {KNOWN} WHERE REFERRING_PROVIDER_ID IS NOT NULL) r
    LEFT JOIN {PROVIDERS} p ON p.PROVIDER_ID = r.source_provider_id)"""

PROVIDER_ID = _id("provider", TENANT, "source_provider_id")

CURATED_PATIENT = f"""
SELECT {_id("patient", "source_org_oid", "source_consumer_id")} AS id, source_consumer_id, source_org_oid, type,
       active, dob, gender, {BATCH} AS batch_id
FROM {STAGED_PATIENT} WHERE is_valid"""

CURATED_PROCEDURE = f"""
SELECT {_id("procedure", *CLINICAL_KEY)} AS id, source_consumer_id, source_org_oid, start_date, to_date,
       code_raw AS code, code_system_std AS code_system, CLAIM_HOSP_REV_CD AS revenue_code, 'UNKNOWN' AS "desc",
       source_desc, {BATCH} AS batch_id
FROM {STAGED_PROCEDURE} WHERE is_valid"""

CURATED_PROCEDURE_MODIFIER = f"""
SELECT {_id("procedure", *CLINICAL_KEY)} AS id, source_org_oid, source_consumer_id, start_date, to_date,
       code_raw AS code, code_system_std AS code_system, m.mod, {BATCH} AS batch_id, {RUN_DATE} AS date_created
FROM {STAGED_PROCEDURE} s,
     (SELECT 1 AS pos, s.PRC1_MODR_CD AS mod UNION ALL SELECT 2, s.PRC2_MODR_CD
      UNION ALL SELECT 3, s.PRC3_MODR_CD UNION ALL SELECT 4, s.PRC4_MODR_CD) m
WHERE s.is_valid AND m.mod IS NOT NULL"""


def _curated_diagnosis(staged: str, entity: str, admitting: str) -> str:
    return f"""
SELECT {_id(entity, *CLINICAL_KEY)} AS id, source_consumer_id, source_org_oid, start_date, to_date,
       code_raw AS code, code_system_std AS code_system, 'UNKNOWN' AS "desc", source_desc,
       {admitting} AS is_admitting, {BATCH} AS batch_id
FROM {staged} WHERE is_valid"""


CURATED_DIAGNOSIS = (_curated_diagnosis(STAGED_PROBLEM, "problem", "false") + "\nUNION ALL"
                     + _curated_diagnosis(STAGED_ADMITTING, "admitting_diagnosis", "true"))

CURATED_DRUG = f"""
SELECT {_id("drug", *CLINICAL_KEY)} AS id, source_consumer_id, source_org_oid, start_date, to_date,
       code_raw AS code, 'NDC' AS code_system, 'UNKNOWN' AS "desc", source_desc, strength, form, classification,
       {BATCH} AS batch_id
FROM {STAGED_DRUG} WHERE is_valid"""

CURATED_COST = f"""
SELECT {_id("cost", *COST_KEY)} AS id, source_consumer_id, source_org_oid, claim_identifier, service_number,
       paid_amount, {BATCH} AS batch_id, {RUN_DATE} AS date_created
FROM {STAGED_COST} WHERE is_valid"""

CURATED_CLAIM = f"""
SELECT {_id("claim", "source_org_oid", "source_consumer_id", "claim_identifier")} AS id, source_consumer_id,
       source_org_oid, claim_identifier, SVC_NBR AS service_number, IMS_PAYER_ID AS payer_id,
       PLAN_ID AS plan_id, {_claim_type("CLAIM_TYP_CD")} AS type,
       CASE WHEN HOSP_ADMT_DT IS NOT NULL THEN 'INPATIENT' ELSE 'OUTPATIENT' END AS sub_type,
       {_date("SVC_FR_DT")} AS start_date, {_date("SVC_TO_DT")} AS end_date,
       {_date("HOSP_ADMT_DT")} AS admission_date, {_date("HOSP_DISCHG_DT")} AS discharge_date,
       UNIT_OF_SVC_AMT AS units_of_service, FCLT_TYP_CD AS facility_type_cd, PLACE_OF_SVC_NM AS place_of_service,
       {BATCH} AS batch_id
FROM {STAGED_CLAIM} WHERE is_valid"""

CURATED_PROVIDER = f"""
SELECT DISTINCT {PROVIDER_ID} AS id, npi, {TENANT} AS source_org_oid, source_provider_id, provider_type,
       true AS active, {BATCH} AS batch_id
FROM {PRACTITIONERS} WHERE provider_type IS NOT NULL"""

CURATED_PROVIDER_ROLE = f"""
SELECT DISTINCT {PROVIDER_ID} AS id, npi, CLAIM_ID AS claim_identifier, SVC_NBR AS service_number, role,
       {BATCH} AS batch_id
FROM {PRACTITIONERS} WHERE provider_type IS NOT NULL"""

STAGE_PRACTITIONER_ROLE = f"""
SELECT npi, source_provider_id, CLAIM_ID AS claim_identifier, role, {RUN_DATE} AS date_created
FROM {PRACTITIONERS}"""

SPLIT_VALID = f"""
SELECT 'stage_patient' AS entity, count(*) AS staged, count(*) FILTER (is_valid) AS valid,
       count(*) FILTER (NOT is_valid) AS invalid FROM {STAGED_PATIENT}
UNION ALL SELECT 'stage_procedure', count(*), count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid) FROM {STAGED_PROCEDURE}
UNION ALL SELECT 'stage_problem', count(*), count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid) FROM {STAGED_PROBLEM}
UNION ALL SELECT 'stage_admitting_diagnosis', count(*), count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid) FROM {STAGED_ADMITTING}
UNION ALL SELECT 'stage_drug', count(*), count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid) FROM {STAGED_DRUG}
UNION ALL SELECT 'stage_cost', count(*), count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid) FROM {STAGED_COST}
UNION ALL SELECT 'stage_claim', count(*), count(*) FILTER (is_valid), count(*) FILTER (NOT is_valid) FROM {STAGED_CLAIM}
UNION ALL SELECT 'stage_practitioner', count(*), count(*) FILTER (provider_type IS NOT NULL),
       count(*) FILTER (provider_type IS NULL) FROM {PRACTITIONERS}"""

DECODE_CLAIM_TYPE = f"""
SELECT raw, {_claim_type("raw")} AS type, {_claim_type("raw")} IS NULL AS error
FROM (SELECT DISTINCT CLAIM_TYP_CD AS raw FROM claim_lines)"""

DECODE_PROVIDER_TYPE = f"""
SELECT raw, {_provider_type("raw")} AS provider_type, {_provider_type("raw")} IS NULL AS error
FROM (SELECT DISTINCT PROVIDER_TYP_ID AS raw FROM providers)"""

VALIDATE_ENUM = """
SELECT raw, CASE WHEN raw IN ('M', 'F', 'U') THEN raw END AS value, coalesce(raw NOT IN ('M', 'F', 'U'), true) AS error
FROM (SELECT DISTINCT PAT_GENDER_CD AS raw FROM patients)"""

_DOB = f"CASE WHEN regexp_full_match(raw, '[0-9]{{4}}') THEN {_date("(raw || '0101')")} END"
DERIVE_BIRTH_DATE = f"""
SELECT raw, {_DOB} AS dob, ({_DOB}) IS NULL AS error
FROM (SELECT DISTINCT PAT_BRTH_YR_NBR AS raw FROM patients)"""

VALIDATE_AMOUNT = f"""
SELECT raw, {_amount("raw")} AS amount, {_amount("raw")} IS NULL AS error
FROM (SELECT DISTINCT SVC_CRGD_AMT AS raw FROM claim_lines)"""

VALIDATE_FACILITY_TYPE = f"""
SELECT raw, raw AS value, NOT {_facility_ok("raw")} AS error
FROM (SELECT DISTINCT FCLT_TYP_CD AS raw FROM claim_lines)"""

VALIDATE_DATES = f"""
SELECT raw, {_date("raw")} AS value, {_bad_date("raw")} AS bad, (raw IS NULL OR {_bad_date("raw")}) AS null_error_if_required
FROM (SELECT SVC_FR_DT AS raw FROM claim_lines UNION SELECT SVC_TO_DT FROM claim_lines
      UNION SELECT HOSP_ADMT_DT FROM claim_lines UNION SELECT HOSP_DISCHG_DT FROM claim_lines)"""

VALIDATE_ADMISSION_CODES = """
SELECT src_raw, typ_raw, CASE WHEN src_raw = '0' THEN '9' ELSE src_raw END AS src_value, typ_raw AS typ_value,
       NOT (src_raw IS NULL OR regexp_full_match(src_raw, '[0-9A-F]')) AS src_error_strict,
       NOT (typ_raw IS NULL OR regexp_full_match(typ_raw, '[0-9]')) AS typ_error_strict
FROM (SELECT DISTINCT ADMS_SRC_CD AS src_raw, ADMS_TYP_CD AS typ_raw FROM claim_lines)"""

CLASSIFY_CARE_SETTING = """
SELECT CLAIM_ID, admission_raw, CASE WHEN admission_raw IS NOT NULL THEN 'INPATIENT' ELSE 'OUTPATIENT' END AS sub_type
FROM (SELECT DISTINCT CLAIM_ID, HOSP_ADMT_DT AS admission_raw FROM claim_lines)"""

STANDARDIZE_CODE_SYSTEM = f"""
SELECT kind, version_raw, type_raw, {_system("version_raw", "type_raw")} AS code_system,
       {_system("version_raw", "type_raw")} IS NULL AS error
FROM (SELECT DISTINCT 'procedure' AS kind, c.PRC_VERS_TYP_ID AS version_raw, p.PRC_TYP_CD AS type_raw
      FROM claim_lines c LEFT JOIN {PROCEDURES} p USING (PRC_CD, PRC_VERS_TYP_ID) WHERE c.PRC_CD IS NOT NULL
      UNION SELECT 'diagnosis', DIAG_VERS_TYP_ID, CAST(NULL AS VARCHAR) FROM claim_lines WHERE DIAG_CD IS NOT NULL
      UNION SELECT 'diagnosis', ADMS_DIAG_VERS_TYP_ID, CAST(NULL AS VARCHAR) FROM claim_lines
      WHERE ADMS_DIAG_CD IS NOT NULL)"""

VALIDATE_CODE_SYSTEM = """
SELECT code_system, coalesce(code_system IN ('ICD10', 'ICD9', 'CPT', 'HCPCS', 'NDC', 'REV'), false) AS known
FROM (SELECT code_system FROM code_terms UNION SELECT 'NDC_CD' UNION SELECT CAST(NULL AS VARCHAR))"""

COLLECT_ERRORS = f"""
SELECT *, len(error_columns) = 0 AS is_valid FROM (
  SELECT CLAIM_TYP_CD, SVC_FR_DT, FCLT_TYP_CD, ADMS_SRC_CD, ADMS_TYP_CD,
         list_filter([CASE WHEN {_claim_type("CLAIM_TYP_CD")} IS NULL THEN 'CLAIM_TYP_CD' END,
                      CASE WHEN SVC_FR_DT IS NULL OR {_bad_date("SVC_FR_DT")} THEN 'SVC_FR_DT' END,
                      CASE WHEN NOT {_facility_ok("FCLT_TYP_CD")} THEN 'FCLT_TYP_CD' END], lambda x: x IS NOT NULL)
           AS error_columns
  FROM (SELECT DISTINCT CLAIM_TYP_CD, SVC_FR_DT, FCLT_TYP_CD, ADMS_SRC_CD, ADMS_TYP_CD FROM claim_lines))"""

COLLECT_WARNINGS = f"""
SELECT *, len(warning_columns) > 0 AS has_warnings FROM (
  SELECT SVC_TO_DT, HOSP_ADMT_DT, HOSP_DISCHG_DT,
         list_filter([CASE WHEN {_bad_date("SVC_TO_DT")} THEN 'SVC_TO_DT' END,
                      CASE WHEN {_bad_date("HOSP_ADMT_DT")} THEN 'HOSP_ADMT_DT' END,
                      CASE WHEN {_bad_date("HOSP_DISCHG_DT")} THEN 'HOSP_DISCHG_DT' END], lambda x: x IS NOT NULL)
           AS warning_columns
  FROM (SELECT DISTINCT SVC_TO_DT, HOSP_ADMT_DT, HOSP_DISCHG_DT FROM claim_lines))"""

VALIDATE_REQUIRED = "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS null_lines FROM claim_lines"
    for c in ("MONTH_ID", "SVC_DT", "PATIENT_ID", "PAT_ZIP3", "CLAIM_ID", "SVC_NBR", "CLAIM_TYP_CD", "SVC_FR_DT"))

FILTER_PRESENT = "\nUNION ALL ".join(
    f"SELECT '{c}' AS code_column, count({c}) AS lines, count(DISTINCT {c}) AS distinct_codes FROM claim_lines"
    for c in ("PRC_CD", "DIAG_CD", "ADMS_DIAG_CD", "NDC_CD"))

COUNT_ORPHAN_CLAIMS = """
SELECT MONTH_ID, count(*) AS orphan_lines, count(DISTINCT PATIENT_ID) AS orphan_patients
FROM claim_lines c WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.PATIENT_ID = c.PATIENT_ID)
GROUP BY MONTH_ID"""

DEDUPE_LOOKUPS = "\nUNION ALL ".join(
    f"SELECT '{t}' AS feed, concat_ws('|', {', '.join(f'coalesce({k}, {chr(39)}{chr(39)})' for k in key)}) AS key_text, "
    f"count(*) AS copies FROM {t} GROUP BY {', '.join(key)}"
    for t, key in (("patients", ("PATIENT_ID",)), ("health_plans", ("PLAN_ID",)),
                   ("procedure_codes", ("PRC_CD", "PRC_VERS_TYP_ID")), ("procedure_modifiers", ("PRC_MODR_CD",)),
                   ("diagnosis_codes", ("DIAG_CD", "DIAG_VERS_TYP_ID")), ("drug_products", ("NDC_CD",)),
                   ("providers", ("PROVIDER_ID",))))

LINE_KEY = "c.CLAIM_ID, c.SVC_NBR, c.DIAG_CD_POSN_NBR"

JOIN_PATIENT_CLAIMS = f"SELECT CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR, PATIENT_ID, MONTH_ID FROM {KNOWN}"

JOIN_DIAGNOSIS = f"""
SELECT {LINE_KEY}, c.DIAG_CD, c.DIAG_VERS_TYP_ID, d.DIAG_CD IS NOT NULL AS matched, d.DIAG_SHORT_DESC
FROM claim_lines c LEFT JOIN {DIAGNOSES} d ON d.DIAG_CD = c.DIAG_CD AND d.DIAG_VERS_TYP_ID = c.DIAG_VERS_TYP_ID"""

JOIN_PROCEDURE = f"""
SELECT {LINE_KEY}, c.PRC_CD, c.PRC_VERS_TYP_ID, p.PRC_CD IS NOT NULL AS matched, p.PRC_TYP_CD, p.PRC_SHORT_DESC
FROM claim_lines c LEFT JOIN {PROCEDURES} p ON p.PRC_CD = c.PRC_CD AND p.PRC_VERS_TYP_ID = c.PRC_VERS_TYP_ID"""

JOIN_DRUG = f"""
SELECT {LINE_KEY}, c.NDC_CD, d.NDC_CD IS NOT NULL AS matched, d.MKTED_PROD_NM, d.STRNT_DESC, d.DOSAGE_FORM_NM,
       d.USC_DESC
FROM claim_lines c LEFT JOIN {DRUGS} d ON d.NDC_CD = c.NDC_CD"""

JOIN_PLAN = f"""
SELECT {LINE_KEY}, c.PLAN_ID, p.PLAN_ID IS NOT NULL AS matched, p.IMS_PLN_ID, p.IMS_PLN_NM, p.IMS_PAYER_ID,
       p.IMS_PAYER_NM
FROM claim_lines c LEFT JOIN {PLANS} p ON p.PLAN_ID = c.PLAN_ID"""

JOIN_MODIFIERS = f"""
SELECT {LINE_KEY},
       m1.PRC_MODR_DESC AS PRC1_MODR_DESC, m2.PRC_MODR_DESC AS PRC2_MODR_DESC,
       m3.PRC_MODR_DESC AS PRC3_MODR_DESC, m4.PRC_MODR_DESC AS PRC4_MODR_DESC
FROM claim_lines c
LEFT JOIN {MODIFIERS} m1 ON m1.PRC_MODR_CD = c.PRC1_MODR_CD LEFT JOIN {MODIFIERS} m2 ON m2.PRC_MODR_CD = c.PRC2_MODR_CD
LEFT JOIN {MODIFIERS} m3 ON m3.PRC_MODR_CD = c.PRC3_MODR_CD LEFT JOIN {MODIFIERS} m4 ON m4.PRC_MODR_CD = c.PRC4_MODR_CD"""

JOIN_PROVIDERS = f"""
SELECT {LINE_KEY},
       r.PROVIDER_ID IS NOT NULL AS RENDERING_matched, r.NPI AS RENDERING_NPI,
       r.PROVIDER_TYP_ID AS RENDERING_PROVIDER_TYP_ID,
       f.PROVIDER_ID IS NOT NULL AS REFERRING_matched, f.NPI AS REFERRING_NPI,
       f.PROVIDER_TYP_ID AS REFERRING_PROVIDER_TYP_ID
FROM claim_lines c LEFT JOIN {PROVIDERS} r ON r.PROVIDER_ID = c.RENDERING_PROVIDER_ID
LEFT JOIN {PROVIDERS} f ON f.PROVIDER_ID = c.REFERRING_PROVIDER_ID"""

DISTINCT_REFERRALS = f"""
SELECT DISTINCT c.PATIENT_ID, c.REFERRING_PROVIDER_ID, f.LAST_NM AS REFERRING_LAST_NM
FROM {KNOWN} c LEFT JOIN {PROVIDERS} f ON f.PROVIDER_ID = c.REFERRING_PROVIDER_ID
ORDER BY c.REFERRING_PROVIDER_ID ASC NULLS FIRST"""

FEED_PLAN = f"""SELECT {', '.join(PLAN_COLUMNS[:5])}, 'THIRD PARTY CLAIMS AGGREGATOR' AS org_type, true AS plan_status
FROM health_plans"""

FEED_PATIENT = f"""SELECT {', '.join(PATIENT_COLUMNS)}, 'MEMBER' AS consumer_type, true AS consumer_status FROM patients"""

FEED_CLAIM = (f"SELECT CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR, PATIENT_ID, PLAN_ID, {TENANT} AS source_org_oid "
              "FROM claim_lines")

FEED_DIMENSIONS = """
SELECT 'procedure' AS feed, count(*) AS row_count, 4 AS column_count FROM procedure_codes
UNION ALL SELECT 'diagnosis', count(*), 3 FROM diagnosis_codes
UNION ALL SELECT 'drug', count(*), 6 FROM drug_products
UNION ALL SELECT 'provider', count(*), 15 FROM providers"""

STAMP_BATCH = f"""SELECT CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR, {BATCH} AS batch_id, {TENANT} AS source_org_oid,
       {RUN_DATE} AS date_created FROM claim_lines"""

MODIFIER_ROLES = """SELECT r.role, m.PRC_MODR_CD AS code, m.PRC_MODR_DESC AS description
FROM procedure_modifiers m, (SELECT unnest([1, 2, 3, 4]) AS role) r"""

PROVIDER_ROLES = """SELECT r.role, PROVIDER_ID AS provider_id, NPI AS npi, PROVIDER_TYP_ID AS provider_type_raw,
       FIRST_NM AS first_name, LAST_NM AS last_name, ORG_NM AS org_name
FROM providers, (SELECT unnest(['RENDERING', 'REFERRING']) AS role) r"""

PACK_MODIFIERS = """
SELECT *, list_filter([PRC1_MODR_CD, PRC2_MODR_CD, PRC3_MODR_CD, PRC4_MODR_CD], lambda x: x IS NOT NULL) AS mod
FROM (SELECT DISTINCT PRC1_MODR_CD, PRC2_MODR_CD, PRC3_MODR_CD, PRC4_MODR_CD FROM claim_lines)"""

EXPLODE_MODIFIERS = """
SELECT CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR, CAST(row_number() OVER (PARTITION BY rid ORDER BY slot) AS INTEGER) AS position, mod
FROM (SELECT CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR, rid, generate_subscripts(mods, 1) AS slot, unnest(mods) AS mod
      FROM (SELECT *, row_number() OVER () AS rid,
                   [PRC1_MODR_CD, PRC2_MODR_CD, PRC3_MODR_CD, PRC4_MODR_CD] AS mods FROM claim_lines))
WHERE mod IS NOT NULL"""

SURROGATE_ID = f"""
SELECT PATIENT_ID, CLAIM_ID, {_id("claim", TENANT, "PATIENT_ID", "CLAIM_ID")} AS claim_row_id,
       {_id("cost", TENANT, "PATIENT_ID", "CLAIM_ID")} AS cost_row_id
FROM (SELECT DISTINCT PATIENT_ID, CLAIM_ID FROM claim_lines)"""

MAP_COLUMNS = f"""
SELECT SVC_FR_DT AS start_date_raw, {_date("SVC_FR_DT")} AS start_date, SVC_CRGD_AMT AS paid_amount_raw,
       {_amount("SVC_CRGD_AMT")} AS paid_amount, CLAIM_TYP_CD AS type_raw, {_claim_type("CLAIM_TYP_CD")} AS type,
       PLACE_OF_SVC_NM AS place_of_service_raw, PLACE_OF_SVC_NM AS place_of_service
FROM claim_lines"""

_REST = [c for c in CLAIM_COLUMNS if c not in ("CLAIM_ID", "SVC_NBR", "DIAG_CD_POSN_NBR")]
DEDUPE_BY_KEY = f"""
SELECT CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR, copies, MONTH_ID, SVC_CRGD_AMT, PRC_CD FROM (
  SELECT *, count(*) OVER (PARTITION BY CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR) AS copies,
         row_number() OVER (PARTITION BY CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR ORDER BY {_asc(_REST)}) AS rn
  FROM claim_lines) WHERE rn = 1"""

LIMIT_CLAIMS = f"""
SELECT CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR, PATIENT_ID, SVC_CRGD_AMT FROM (
  SELECT * FROM claim_lines
  ORDER BY {_asc(("CLAIM_ID", "SVC_NBR", "DIAG_CD_POSN_NBR") + tuple(_REST))} LIMIT 1000000)"""

HEADER_CONTRACT = f"""
SELECT file_name, fields = {[*CLAIM_COLUMNS]!r} AS header_ok, CAST(len(fields) AS INTEGER) AS n_fields,
       CASE WHEN fields <> {[*CLAIM_COLUMNS]!r} THEN CAST(list_filter(range(1, greatest(len(fields), {len(CLAIM_COLUMNS)}) + 1),
            lambda i: fields[i] IS DISTINCT FROM ({[*CLAIM_COLUMNS]!r})[i])[1] AS INTEGER) END AS first_mismatch
FROM (SELECT file_name, string_split(regexp_replace(line, '\\r$', ''), '|') AS fields
      FROM feed_lines WHERE line_number = 1)"""

CHECK_CONSUMER_CONTRACT = f"""
WITH c AS (SELECT *, {TENANT} AS managing_org, {BATCH} AS created_by, {BATCH} AS updated_by,
                  CAST(NULL AS VARCHAR) AS marital_status FROM ({CURATED_PATIENT}))
""" + "\nUNION ALL ".join(
    [f"SELECT 'not_null:{c}' AS rule, count(*) FILTER ({c} IS NULL) AS violations FROM c"
     for c in ("source_org_oid", "source_consumer_id", "type", "active", "gender", "dob", "marital_status",
               "managing_org", "created_by", "updated_by")]
    + [f"SELECT 'enum:{c}', count(*) FILTER ({c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(v) for v in vals)})) FROM c"
       for c, vals in (("type", ("PATIENT", "MEMBER")), ("gender", ("M", "F", "U")),
                       ("marital_status", ("SINGLE", "MARRIED", "WIDOWED_NOT_REMARRIED", "DIVORCED_NOT_REMARRIED",
                                           "MARRIED_BUT_SEPARATED")))]
    + ["SELECT 'unique:id', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM c GROUP BY id HAVING count(*) > 1)"])

# Query name -> statement.
ENRICH_CLAIMS = f"""
SELECT l.CLAIM_ID, l.SVC_NBR, l.DIAG_CD_POSN_NBR, l.PATIENT_ID, p.PRC_TYP_CD, r.NPI AS RENDERING_NPI,
       pl.IMS_PAYER_ID, {BATCH} AS batch_id, {TENANT} AS source_org_oid
FROM {KNOWN} l
LEFT JOIN {PROCEDURES} p ON p.PRC_CD = l.PRC_CD AND p.PRC_VERS_TYP_ID = l.PRC_VERS_TYP_ID
LEFT JOIN {PROVIDERS} r ON r.PROVIDER_ID = l.RENDERING_PROVIDER_ID
LEFT JOIN {PLANS} pl ON pl.PLAN_ID = l.PLAN_ID"""

# Distinct (system, code) pairs every claim line asks the terminology for.
CODE_PAIRS = f"""(
    SELECT DISTINCT * FROM (
      SELECT {_system("c.PRC_VERS_TYP_ID", "p.PRC_TYP_CD")} AS code_system_raw, c.PRC_CD AS code_raw
      FROM claim_lines c LEFT JOIN {PROCEDURES} p ON p.PRC_CD = c.PRC_CD AND p.PRC_VERS_TYP_ID = c.PRC_VERS_TYP_ID
      WHERE c.PRC_CD IS NOT NULL
      UNION ALL SELECT {_system("DIAG_VERS_TYP_ID")}, DIAG_CD FROM claim_lines WHERE DIAG_CD IS NOT NULL
      UNION ALL SELECT 'NDC', NDC_CD FROM claim_lines WHERE NDC_CD IS NOT NULL
      UNION ALL SELECT 'REV', CLAIM_HOSP_REV_CD FROM claim_lines WHERE CLAIM_HOSP_REV_CD IS NOT NULL))"""

# One term per (system, code): a present description first, then the smallest.
TERMS = """(
    SELECT code_system, code, "desc" FROM (
      SELECT *, row_number() OVER (PARTITION BY code_system, code ORDER BY "desc" ASC NULLS LAST) AS rn
      FROM code_terms) WHERE rn = 1)"""

LOOKUP_CODES = f"""
SELECT q.code_system_raw, q.code_raw, CASE WHEN t.code IS NOT NULL THEN q.code_raw END AS code,
       CASE WHEN t.code IS NOT NULL THEN q.code_system_raw END AS code_system, t."desc" AS "desc",
       t.code IS NULL AS error
FROM {CODE_PAIRS} q LEFT JOIN {TERMS} t ON t.code_system = q.code_system_raw AND t.code = q.code_raw"""

LOOKUP_DESCRIPTIONS = f"""
SELECT q.code_system_raw, q.code_raw, t."desc" AS "desc", t."desc" IS NULL AS warning
FROM {CODE_PAIRS} q LEFT JOIN {TERMS} t ON t.code_system = q.code_system_raw AND t.code = q.code_raw"""

UNION_DIAGNOSES = f"""
SELECT {_id("problem", *CLINICAL_KEY)} AS id, source_consumer_id, start_date, code_raw,
       code_system_std AS code_system, false AS is_admitting, is_valid
FROM {STAGED_PROBLEM}
UNION ALL
SELECT {_id("admitting_diagnosis", *CLINICAL_KEY)} AS id, source_consumer_id, start_date, code_raw,
       code_system_std AS code_system, true AS is_admitting, is_valid
FROM {STAGED_ADMITTING}"""

def _err(cond: str, column: str, rule: str, value: str) -> str:
    return (f"CASE WHEN {cond} THEN {{'column': '{column}', 'rule': '{rule}', "
            f"'value': CAST({value} AS VARCHAR)}} END")


def _errors(*items: str) -> str:
    """The failures in rule order, NULLs dropped; an empty list when none failed."""
    return f"list_filter([{', '.join(items)}], lambda e: e IS NOT NULL)"


def _date_err(raw: str, required: bool) -> str:
    bad = _err(_bad_date(raw), raw, "invalid_date", raw)
    if not required:
        return bad
    return f"coalesce({_err(f'{raw} IS NULL', raw, 'required', 'NULL')}, {bad})"


STAGE_PATIENT = f"""
SELECT {_id("patient", "source_org_oid", "source_consumer_id")} AS id, source_org_oid, source_consumer_id, type,
       active, dob_raw, dob, gender_raw, gender, is_valid,
       {_errors(_err("dob IS NULL", "PAT_BRTH_YR_NBR", "invalid_birth_year", "dob_raw"),
                _err("gender IS NULL", "PAT_GENDER_CD", "not_in_enum", "gender_raw"))} AS errors,
       {BATCH} AS batch_id, {RUN_DATE} AS date_created
FROM {STAGED_PATIENT}"""

STAGE_PROCEDURE = f"""
SELECT {_id("procedure", *CLINICAL_KEY)} AS id, source_org_oid, source_consumer_id,
       SVC_FR_DT AS start_date_raw, start_date, SVC_TO_DT AS to_date_raw, to_date, code_raw,
       CASE WHEN code_system_std IS NOT NULL THEN code_raw END AS code, code_system_raw,
       code_system_std AS code_system, CLAIM_HOSP_REV_CD AS revenue_code_raw, CLAIM_HOSP_REV_CD AS revenue_code,
       CASE WHEN code_system_std IS NOT NULL THEN 'UNKNOWN' END AS "desc", source_desc,
       list_filter([PRC1_MODR_CD, PRC2_MODR_CD, PRC3_MODR_CD, PRC4_MODR_CD], lambda m: m IS NOT NULL) AS mod, is_valid,
       {_errors(_err("code_system_std IS NULL", "PRC_VERS_TYP_ID", "unknown_code_system", "PRC_VERS_TYP_ID"),
                _date_err("SVC_FR_DT", True), _date_err("SVC_TO_DT", False),
                _err("code_system_std IS NULL", "PRC_CD", "unknown_code", "PRC_CD"),
                _err("CLAIM_HOSP_REV_CD IS NULL", "CLAIM_HOSP_REV_CD", "required", "CLAIM_HOSP_REV_CD"))} AS errors,
       {BATCH} AS batch_id
FROM {STAGED_PROCEDURE}"""


def _stage_diagnosis(staged: str, entity: str, code: str, version: str, start: str, end: str,
                     end_required: bool, admitting: str) -> str:
    return f"""
SELECT {_id(entity, *CLINICAL_KEY)} AS id, source_org_oid, source_consumer_id, {start} AS start_date_raw,
       start_date, {end} AS to_date_raw, to_date, code_raw,
       CASE WHEN code_system_std IS NOT NULL THEN code_raw END AS code, code_system_raw,
       code_system_std AS code_system, CASE WHEN code_system_std IS NOT NULL THEN 'UNKNOWN' END AS "desc",
       source_desc, {admitting} AS is_admitting, is_valid,
       {_errors(_err("code_system_std IS NULL", version, "unknown_code_system", version),
                _date_err(start, True), _date_err(end, end_required),
                _err("code_system_std IS NULL", code, "unknown_code", code))} AS errors,
       {BATCH} AS batch_id
FROM {staged}"""


STAGE_PROBLEM = _stage_diagnosis(STAGED_PROBLEM, "problem", "DIAG_CD", "DIAG_VERS_TYP_ID", "SVC_FR_DT",
                                 "SVC_TO_DT", False, "false")
STAGE_ADMITTING_DIAGNOSIS = _stage_diagnosis(STAGED_ADMITTING, "admitting_diagnosis", "ADMS_DIAG_CD",
                                             "ADMS_DIAG_VERS_TYP_ID", "HOSP_ADMT_DT", "HOSP_DISCHG_DT", True, "true")

STAGE_DRUG = f"""
SELECT {_id("drug", *CLINICAL_KEY)} AS id, source_org_oid, source_consumer_id, SVC_FR_DT AS start_date_raw,
       start_date, to_date, code_raw, code_raw AS code, 'NDC' AS code_system, 'UNKNOWN' AS "desc", source_desc,
       strength, form, classification, is_valid,
       {_errors(_date_err("SVC_FR_DT", True), _date_err("SVC_TO_DT", False))} AS errors, {BATCH} AS batch_id
FROM {STAGED_DRUG}"""

STAGE_COST = f"""
SELECT {_id("cost", *COST_KEY)} AS id, source_org_oid, source_consumer_id, claim_identifier, service_number,
       paid_amount_raw, paid_amount, is_valid,
       {_errors(_err("paid_amount IS NULL", "SVC_CRGD_AMT", "invalid_amount", "paid_amount_raw"))} AS errors,
       {BATCH} AS batch_id, {RUN_DATE} AS date_created
FROM {STAGED_COST}"""

STAGE_CLAIM = f"""
SELECT {_id("claim", "source_org_oid", "source_consumer_id", "claim_identifier")} AS id, source_org_oid,
       source_consumer_id, claim_identifier, SVC_NBR AS service_number, IMS_PAYER_ID AS payer_id,
       PLAN_ID AS plan_id, {_claim_type("CLAIM_TYP_CD")} AS type,
       CASE WHEN HOSP_ADMT_DT IS NOT NULL THEN 'INPATIENT' ELSE 'OUTPATIENT' END AS sub_type,
       {_date("SVC_FR_DT")} AS start_date, {_date("SVC_TO_DT")} AS end_date,
       {_date("HOSP_ADMT_DT")} AS admission_date, {_date("HOSP_DISCHG_DT")} AS discharge_date,
       FCLT_TYP_CD AS facility_type_cd, PLACE_OF_SVC_NM AS place_of_service, is_valid,
       ({_bad_date("SVC_TO_DT")} OR {_bad_date("HOSP_ADMT_DT")} OR {_bad_date("HOSP_DISCHG_DT")}) AS has_warnings,
       {BATCH} AS batch_id
FROM {STAGED_CLAIM}"""

STAGE_PRACTITIONER = f"""
SELECT {TENANT} AS source_org_oid, role, source_provider_id, npi, provider_type_raw, provider_type,
       CLAIM_ID AS claim_identifier, SVC_NBR AS service_number, true AS active,
       provider_type IS NOT NULL AS is_valid, {BATCH} AS batch_id
FROM {PRACTITIONERS}"""

# Statements whose results hold error lists (lists of structs); compared by the
# tests only, as not every comparison of results handles nested values.
ERROR_LIST_QUERIES = {
    "stage_patient": STAGE_PATIENT,
    "stage_procedure": STAGE_PROCEDURE,
    "stage_problem": STAGE_PROBLEM,
    "stage_admitting_diagnosis": STAGE_ADMITTING_DIAGNOSIS,
    "stage_drug": STAGE_DRUG,
    "stage_cost": STAGE_COST,
}

CURATED_PROVIDER_TIER = f"""
SELECT {_id('provider', TENANT, 'RENDERING_PROVIDER_ID')} AS id, {TENANT} AS source_org_oid,
       RENDERING_PROVIDER_ID AS source_provider_id, MONTH_ID AS month_id, tiers[1] AS tier_id, tiers,
       len(tiers) > 1 AS is_conflicting, {BATCH} AS batch_id
FROM (SELECT RENDERING_PROVIDER_ID, MONTH_ID,
             coalesce(list_sort(list(DISTINCT TIER_ID) FILTER (TIER_ID IS NOT NULL)), []) AS tiers
      FROM provider_tiers GROUP BY ALL)"""

JOIN_PROVIDER_TIER = """
WITH t AS (SELECT RENDERING_PROVIDER_ID AS p, MONTH_ID AS m, min(TIER_ID) AS tier FROM provider_tiers
           WHERE TIER_ID IS NOT NULL GROUP BY ALL)
SELECT CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR, MONTH_ID, RENDERING_PROVIDER_ID,
       t.m AS TIER_MONTH_ID, t.tier AS TIER_ID
FROM claim_lines c ASOF LEFT JOIN t ON c.RENDERING_PROVIDER_ID = t.p AND c.MONTH_ID >= t.m"""

_CHARGED = f"""known AS (SELECT * FROM claim_lines WHERE PATIENT_ID IN (SELECT PATIENT_ID FROM patients)),
charged AS (SELECT *, {_amount('SVC_CRGD_AMT')} AS paid FROM known WHERE {_amount('SVC_CRGD_AMT')} IS NOT NULL),
current AS (SELECT * FROM charged QUALIFY row_number() OVER (PARTITION BY PATIENT_ID, CLAIM_ID, SVC_NBR
    ORDER BY MONTH_ID DESC, SVC_CRGD_AMT, PLAN_ID NULLS LAST, SVC_DT NULLS LAST) = 1)"""

MERGE_COST_DELIVERIES = f"""
WITH {_CHARGED}
SELECT {TENANT} AS source_org_oid, PATIENT_ID AS source_consumer_id, CLAIM_ID AS claim_identifier,
       SVC_NBR AS service_number, MONTH_ID AS month_id, paid AS paid_amount FROM current"""

STAGE_CLAIM_RESTATED = f"""
WITH {_CHARGED},
latest AS (SELECT * FROM charged QUALIFY row_number() OVER (
    PARTITION BY PATIENT_ID, CLAIM_ID, SVC_NBR, DIAG_CD_POSN_NBR ORDER BY MONTH_ID DESC, SVC_CRGD_AMT) = 1)
SELECT {_id('claim_restated', TENANT, 'PATIENT_ID', 'CLAIM_ID', 'SVC_NBR', 'DIAG_CD_POSN_NBR')} AS id,
       {TENANT} AS source_org_oid, PATIENT_ID AS source_consumer_id, CLAIM_ID AS claim_identifier,
       SVC_NBR AS service_number, DIAG_CD_POSN_NBR AS diagnosis_position, MONTH_ID AS month_id,
       SVC_CRGD_AMT AS paid_amount_raw, paid AS paid_amount, {BATCH} AS batch_id, {RUN_DATE} AS date_created
FROM latest l WHERE EXISTS (
    SELECT 1 FROM charged e WHERE e.PATIENT_ID = l.PATIENT_ID AND e.CLAIM_ID = l.CLAIM_ID AND e.SVC_NBR = l.SVC_NBR
      AND e.DIAG_CD_POSN_NBR IS NOT DISTINCT FROM l.DIAG_CD_POSN_NBR AND e.MONTH_ID < l.MONTH_ID AND e.paid <> l.paid)"""

DELIVERY_CHANGES = f"""
WITH months AS (
  SELECT PATIENT_ID AS p, CLAIM_ID AS c, SVC_NBR AS s, coalesce(DIAG_CD_POSN_NBR, '-') AS d, MONTH_ID AS m, count(*) AS n,
         arg_min({_amount('SVC_CRGD_AMT')}, SVC_CRGD_AMT) FILTER ({_amount('SVC_CRGD_AMT')} IS NOT NULL) AS paid,
         strftime(min({_date('SVC_DT')}), '%Y%m') AS served
  FROM claim_lines GROUP BY ALL),
told AS (SELECT a.*, b.m IS NULL AS fresh, b.m IS NOT NULL AND a.paid IS DISTINCT FROM b.paid AS changed, a.paid - b.paid AS more
         FROM months a ASOF LEFT JOIN months b ON a.p = b.p AND a.c = b.c AND a.s = b.s AND a.d = b.d AND a.m > b.m)
SELECT m AS month_id, CAST(sum(n) AS BIGINT) AS lines, count(*) FILTER (fresh) AS new_lines,
       count(*) FILTER (fresh AND served < m) AS late_lines, count(*) FILTER (changed) AS changed_lines,
       CAST(sum(n - (fresh OR changed)::INT) AS BIGINT) AS repeated_lines,
       CAST(coalesce(sum(more) FILTER (changed), 0) AS DECIMAL(28,2)) AS charge_change
FROM told GROUP BY m"""

PAYER_COST_REPORT = f"""
WITH {_CHARGED},
payers AS (SELECT PLAN_ID, min(IMS_PAYER_ID) AS payer_id FROM health_plans GROUP BY 1),
lines AS (SELECT c.PATIENT_ID, c.paid, p.payer_id, CASE WHEN {_date('SVC_DT')} IS NOT NULL THEN substr(SVC_DT, 1, 6) END AS service_month
          FROM current c LEFT JOIN payers p USING (PLAN_ID))
SELECT CASE grouping(payer_id, service_month) WHEN 0 THEN 'payer_month' WHEN 1 THEN 'payer' WHEN 2 THEN 'month'
       ELSE 'total' END AS level, payer_id, service_month, count(*) AS service_lines,
       count(DISTINCT PATIENT_ID) AS patients, CAST(sum(paid) AS DECIMAL(28,2)) AS charged
FROM lines GROUP BY GROUPING SETS ((payer_id, service_month), (payer_id), (service_month), ())"""

HOSPITAL_STAYS = f"""
WITH lines AS (SELECT PATIENT_ID AS p, CLAIM_ID AS c, {_date('HOSP_ADMT_DT')} AS a, {_date('HOSP_DISCHG_DT')} AS d
               FROM claim_lines WHERE PATIENT_ID IN (SELECT PATIENT_ID FROM patients)),
marked AS (SELECT *, coalesce(a > max(d) OVER (PARTITION BY p ORDER BY a, d, c ROWS BETWEEN UNBOUNDED PRECEDING
               AND 1 PRECEDING), true) AS opens FROM (SELECT DISTINCT * FROM lines WHERE d >= a)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY p ORDER BY a, d, c ROWS UNBOUNDED PRECEDING) AS stay FROM marked),
stays AS (SELECT p, stay, min(a) AS a, max(d) AS d, count(DISTINCT c) AS claims FROM numbered GROUP BY 1, 2),
gaps AS (SELECT *, a - lag(d) OVER (PARTITION BY p ORDER BY a) AS gap FROM stays)
SELECT {TENANT} AS source_org_oid, p AS source_consumer_id, a AS admission_date, d AS discharge_date, claims,
       CAST(gap AS INT) AS days_since_discharge, coalesce(gap <= 30, false) AS readmission FROM gaps"""

READMISSION_CURVE = f"""
WITH stays AS ({HOSPITAL_STAYS}),
times AS (SELECT discharge_date AS d, lead(admission_date) OVER (PARTITION BY source_consumer_id ORDER BY admission_date) AS n FROM stays),
followed AS (SELECT least(coalesce(n, DATE '2023-12-31'), DATE '2023-12-31') - d AS days, coalesce(n <= DATE '2023-12-31', false) AS seen
             FROM times WHERE d < DATE '2023-12-31'),
counts AS (SELECT days, (SELECT count(*) FROM followed f WHERE f.days >= c.days) AS at_risk, count(*) AS readmitted
           FROM followed c WHERE seen GROUP BY days)
SELECT CAST(days AS INT) AS days, at_risk, readmitted,
       1 - (SELECT product(1 - p.readmitted / p.at_risk) FROM counts p WHERE p.days <= c.days) AS chance FROM counts c"""

CHARGE_OUTLIERS = f"""
WITH {_CHARGED},
lines AS (SELECT *, year({_date('SVC_DT')}) AS y FROM charged QUALIFY row_number() OVER (PARTITION BY PATIENT_ID, CLAIM_ID, SVC_NBR
    ORDER BY MONTH_ID DESC, SVC_CRGD_AMT, PRC_CD NULLS LAST, SVC_DT NULLS LAST) = 1),
placed AS (SELECT *, cume_dist() OVER (PARTITION BY PRC_CD, y ORDER BY paid) AS part FROM lines
           WHERE paid > 0 AND PRC_CD IS NOT NULL AND y IS NOT NULL),
usual AS (SELECT PRC_CD, y, min(paid) FILTER (part >= 0.25) AS low, min(paid) FILTER (part >= 0.75) AS high FROM placed GROUP BY ALL)
SELECT {TENANT} AS source_org_oid, PATIENT_ID AS source_consumer_id, CLAIM_ID AS claim_identifier, SVC_NBR AS service_number,
       PRC_CD AS procedure_code, CAST(y AS INT) AS service_year, paid AS paid_amount, low AS low_quartile, high AS high_quartile,
       CASE WHEN paid > high THEN 'high' ELSE 'low' END AS side
FROM placed JOIN usual USING (PRC_CD, y)
WHERE paid > high * pow(high / low, 1.5) OR paid < low / pow(high / low, 1.5)"""

_MONTH = "(CAST(substr({0}, 1, 4) AS INT) * 12 + CAST(substr({0}, 5, 2) AS INT))"
CLAIMS_STILL_TO_COME = f"""
WITH {_CHARGED},
lines AS (SELECT *, {_MONTH.format('SVC_DT')} AS m, {_MONTH.format('MONTH_ID')} AS delivered_in FROM charged
          WHERE {_date('SVC_DT')} IS NOT NULL AND regexp_full_match(MONTH_ID, '[0-9]{{4}}(0[1-9]|1[0-2])')
            AND MONTH_ID BETWEEN substr(SVC_DT, 1, 6) AND '202312'
          QUALIFY row_number() OVER (PARTITION BY PATIENT_ID, CLAIM_ID, SVC_NBR ORDER BY MONTH_ID, SVC_DT, SVC_CRGD_AMT) = 1),
months AS (SELECT substr(SVC_DT, 1, 6) AS service_month, m, 2023 * 12 + 12 - m AS age, sum(paid) AS delivered FROM lines GROUP BY ALL),
grid AS (SELECT m, d, coalesce((SELECT sum(paid) FROM lines l WHERE l.m = months.m AND delivered_in - l.m <= d), 0) AS c
         FROM months, range((SELECT max(age) + 1 FROM months)) r(d)),
steps AS (SELECT a.d, CASE WHEN sum(a.c) > 0 THEN CAST(sum(b.c) AS DOUBLE) / CAST(sum(a.c) AS DOUBLE) ELSE 1 END AS f
          FROM grid a JOIN grid b ON a.m = b.m AND b.d = a.d + 1 WHERE a.m + a.d + 1 <= 2023 * 12 + 12 GROUP BY a.d),
final AS (SELECT *, coalesce((SELECT product(f) FROM steps WHERE d >= age), 1) AS factor FROM months)
SELECT service_month, age, CAST(delivered AS DECIMAL(28,2)) AS delivered, factor, CAST(delivered AS DOUBLE) * (factor - 1) AS still_to_come
FROM final"""

QUERIES = {
    "readmission_curve": READMISSION_CURVE,
    "charge_outliers": CHARGE_OUTLIERS,
    "claims_still_to_come": CLAIMS_STILL_TO_COME,
    "curated_provider_tier": CURATED_PROVIDER_TIER,
    "join_provider_tier": JOIN_PROVIDER_TIER,
    "merge_cost_deliveries": MERGE_COST_DELIVERIES,
    "stage_claim_restated": STAGE_CLAIM_RESTATED,
    "delivery_changes": DELIVERY_CHANGES,
    "payer_cost_report": PAYER_COST_REPORT,
    "hospital_stays": HOSPITAL_STAYS,
    "stage_claim": STAGE_CLAIM,
    "stage_practitioner": STAGE_PRACTITIONER,
    "enrich_claims": ENRICH_CLAIMS,
    "lookup_codes": LOOKUP_CODES,
    "lookup_descriptions": LOOKUP_DESCRIPTIONS,
    "union_diagnoses": UNION_DIAGNOSES,
    "curated_patient": CURATED_PATIENT,
    "curated_procedure": CURATED_PROCEDURE,
    "curated_procedure_modifier": CURATED_PROCEDURE_MODIFIER,
    "curated_diagnosis": CURATED_DIAGNOSIS,
    "curated_drug": CURATED_DRUG,
    "curated_cost": CURATED_COST,
    "curated_claim": CURATED_CLAIM,
    "curated_provider": CURATED_PROVIDER,
    "curated_provider_role": CURATED_PROVIDER_ROLE,
    "stage_practitioner_role": STAGE_PRACTITIONER_ROLE,
    "split_valid": SPLIT_VALID,
    "check_consumer_contract": CHECK_CONSUMER_CONTRACT,
    "decode_claim_type": DECODE_CLAIM_TYPE,
    "decode_provider_type": DECODE_PROVIDER_TYPE,
    "validate_enum": VALIDATE_ENUM,
    "derive_birth_date": DERIVE_BIRTH_DATE,
    "validate_amount": VALIDATE_AMOUNT,
    "validate_facility_type": VALIDATE_FACILITY_TYPE,
    "validate_dates": VALIDATE_DATES,
    "validate_admission_codes": VALIDATE_ADMISSION_CODES,
    "classify_care_setting": CLASSIFY_CARE_SETTING,
    "standardize_code_system": STANDARDIZE_CODE_SYSTEM,
    "validate_code_system": VALIDATE_CODE_SYSTEM,
    "collect_errors": COLLECT_ERRORS,
    "collect_warnings": COLLECT_WARNINGS,
    "validate_required": VALIDATE_REQUIRED,
    "filter_present": FILTER_PRESENT,
    "count_orphan_claims": COUNT_ORPHAN_CLAIMS,
    "dedupe_lookups": DEDUPE_LOOKUPS,
    "join_patient_claims": JOIN_PATIENT_CLAIMS,
    "join_diagnosis": JOIN_DIAGNOSIS,
    "join_procedure": JOIN_PROCEDURE,
    "join_drug": JOIN_DRUG,
    "join_plan": JOIN_PLAN,
    "join_modifiers": JOIN_MODIFIERS,
    "join_providers": JOIN_PROVIDERS,
    "distinct_referrals": DISTINCT_REFERRALS,
    "feed_plan": FEED_PLAN,
    "feed_patient": FEED_PATIENT,
    "feed_claim": FEED_CLAIM,
    "feed_dimensions": FEED_DIMENSIONS,
    "stamp_batch": STAMP_BATCH,
    "modifier_roles": MODIFIER_ROLES,
    "provider_roles": PROVIDER_ROLES,
    "pack_modifiers": PACK_MODIFIERS,
    "explode_modifiers": EXPLODE_MODIFIERS,
    "surrogate_id": SURROGATE_ID,
    "map_columns": MAP_COLUMNS,
    "dedupe_by_key": DEDUPE_BY_KEY,
    "limit_claims": LIMIT_CLAIMS,
    "header_contract": HEADER_CONTRACT,
}
