"""Feed layouts of the claims vendor.

Every feed is delimited text whose columns are bound by position and kept as
strings, so identifiers and codes keep their leading zeros. The registry maps
a feed's short name to its landed table name and its ordered columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

# Column names of each vendor feed, in file order.
CLAIM_COLUMNS = (
    "MONTH_ID", "SVC_DT", "PATIENT_ID", "PAT_ZIP3", "CLAIM_ID", "SVC_NBR",
    "DIAG_CD_POSN_NBR", "CLAIM_TYP_CD", "RENDERING_PROVIDER_ID",
    "REFERRING_PROVIDER_ID", "PLACE_OF_SVC_NM", "PLAN_ID", "PAY_TYP_DESC",
    "DIAG_CD", "DIAG_VERS_TYP_ID", "PRC_CD", "PRC_VERS_TYP_ID", "PRC1_MODR_CD",
    "PRC2_MODR_CD", "PRC3_MODR_CD", "PRC4_MODR_CD", "NDC_CD", "SVC_CRGD_AMT",
    "UNIT_OF_SVC_AMT", "HOSP_ADMT_DT", "HOSP_DISCHG_DT", "SVC_FR_DT",
    "SVC_TO_DT", "CLAIM_HOSP_REV_CD", "FCLT_TYP_CD", "ADMS_SRC_CD",
    "ADMS_TYP_CD", "ADMS_DIAG_CD", "ADMS_DIAG_VERS_TYP_ID",
)
PATIENT_COLUMNS = ("PATIENT_ID", "PAT_BRTH_YR_NBR", "PAT_GENDER_CD")
PLAN_COLUMNS = (
    "PLAN_ID", "IMS_PLN_ID", "IMS_PLN_NM", "IMS_PAYER_ID", "IMS_PAYER_NM",
    "PLANTRACK_ID", "MODEL_TYP_CD", "MODEL_TYP_NM", "IMS_PBM_ADJUDICATING_ID",
    "IMS_PBM_ADJUDICATING_NM",
)
PROCEDURE_COLUMNS = ("PRC_CD", "PRC_VERS_TYP_ID", "PRC_SHORT_DESC", "PRC_TYP_CD")
MODIFIER_COLUMNS = ("PRC_MODR_CD", "PRC_MODR_DESC")
DIAGNOSIS_COLUMNS = ("DIAG_CD", "DIAG_VERS_TYP_ID", "DIAG_SHORT_DESC")
DRUG_COLUMNS = (
    "NDC_CD", "MKTED_PROD_NM", "STRNT_DESC", "DOSAGE_FORM_NM", "USC_CD", "USC_DESC",
)
PROVIDER_COLUMNS = (
    "PROVIDER_ID", "PROVIDER_TYP_ID", "ORG_NM", "IMS_RXER_ID", "LAST_NM",
    "FIRST_NM", "ADDR_LINE1_TXT", "ADDR_LINE2_TXT", "CITY_NM", "ST_CD", "ZIP",
    "PRI_SPCL_CD", "PRI_SPCL_DESC", "ME_NBR", "NPI",
)
PROVIDER_TIER_COLUMNS = ("MONTH_ID", "RENDERING_PROVIDER_ID", "TIER_ID")


def string_schema(columns) -> StructType:
    """An all-string, nullable schema over the given column names."""
    return StructType([StructField(c, StringType(), True) for c in columns])


@dataclass(frozen=True)
class Feed:
    name: str
    table: str
    columns: tuple
    key: tuple

    @property
    def schema(self) -> StructType:
        return string_schema(self.columns)


FEEDS = {
    f.name: f
    for f in (
        Feed("claim", "claim_lines", CLAIM_COLUMNS, ("CLAIM_ID", "SVC_NBR", "DIAG_CD_POSN_NBR")),
        Feed("patient", "patients", PATIENT_COLUMNS, ("PATIENT_ID",)),
        Feed("plan", "health_plans", PLAN_COLUMNS, ("PLAN_ID",)),
        Feed("procedure", "procedure_codes", PROCEDURE_COLUMNS, ("PRC_CD", "PRC_VERS_TYP_ID")),
        Feed("modifier", "procedure_modifiers", MODIFIER_COLUMNS, ("PRC_MODR_CD",)),
        Feed("diagnosis", "diagnosis_codes", DIAGNOSIS_COLUMNS, ("DIAG_CD", "DIAG_VERS_TYP_ID")),
        Feed("drug", "drug_products", DRUG_COLUMNS, ("NDC_CD",)),
        Feed("provider", "providers", PROVIDER_COLUMNS, ("PROVIDER_ID",)),
        Feed("provider_tier", "provider_tiers", PROVIDER_TIER_COLUMNS,
             ("MONTH_ID", "RENDERING_PROVIDER_ID")),
    )
}

# The eight feeds a curation run reads; the tier feed is landed but never joined.
CURATION_FEEDS = ("claim", "patient", "plan", "procedure", "modifier", "diagnosis", "drug", "provider")

TERMINOLOGY_COLUMNS = ("code_system", "code", "desc")


def feed(name: str) -> Feed:
    """Look a feed up by name; unknown names raise ``KeyError`` with the known ones."""
    try:
        return FEEDS[name]
    except KeyError:
        raise KeyError(f"unknown feed {name!r}; known feeds: {sorted(FEEDS)}") from None
