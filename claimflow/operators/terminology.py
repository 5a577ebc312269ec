"""Code resolution against a terminology table of ``(code_system, code, desc)``.

With a table, a (system, code) pair resolves when the table has it exactly
(no trimming or case folding); a miss, or a NULL system, is an error. Without
one, any pair with a system passes and is described as ``UNKNOWN``. The table
is reduced to one row per pair first (a non-NULL description preferred), so
the join never multiplies rows; Spark broadcasts it when its measured size is
under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions import rules
from claimflow.operators.dedupe import keep_first
from claimflow.operators.enrich import add_procedure

UNKNOWN_DESC = "UNKNOWN"


def unique_terms(terms: DataFrame) -> DataFrame:
    """One row per (code_system, code), a non-NULL description first, then the smallest."""
    return keep_first(terms.select("code_system", "code", "desc"), ("code_system", "code"),
                      (F.col("desc").asc_nulls_last(),))


def resolve(df: DataFrame, system: Column, code: Column, prefix: str,
            terms: DataFrame | None) -> DataFrame:
    """Add ``<prefix>code``, ``<prefix>code_system``, ``<prefix>desc`` and ``<prefix>found``.

    ``found`` is false when the pair does not resolve; the three values are then NULL.
    """
    if terms is None:
        found = system.isNotNull() & code.isNotNull()
        return df.withColumns({
            f"{prefix}found": found,
            f"{prefix}code": F.when(found, code),
            f"{prefix}code_system": F.when(found, system),
            f"{prefix}desc": F.when(found, F.lit(UNKNOWN_DESC)),
        })
    sys_col, code_col = f"{prefix}q_system", f"{prefix}q_code"
    lookup = unique_terms(terms).select(
        F.col("code_system").alias(f"{prefix}t_system"), F.col("code").alias(f"{prefix}t_code"),
        F.col("desc").alias(f"{prefix}t_desc"), F.lit(True).alias(f"{prefix}t_hit"))
    probe = df.withColumns({sys_col: system, code_col: code})
    joined = probe.join(
        lookup,
        on=(F.col(sys_col) == F.col(f"{prefix}t_system")) & (F.col(code_col) == F.col(f"{prefix}t_code")),
        how="left")
    found = F.coalesce(F.col(f"{prefix}t_hit"), F.lit(False))
    return joined.withColumns({
        f"{prefix}found": found,
        f"{prefix}code": F.when(found, F.col(code_col)),
        f"{prefix}code_system": F.when(found, F.col(sys_col)),
        f"{prefix}desc": F.when(found, F.col(f"{prefix}t_desc")),
    }).drop(sys_col, code_col, f"{prefix}t_system", f"{prefix}t_code", f"{prefix}t_desc", f"{prefix}t_hit")


def lookup_pairs(claims: DataFrame, procedures: DataFrame) -> DataFrame:
    """Distinct (code_system_raw, code_raw) pairs a claim feed asks the terminology for.

    Procedures and diagnoses use their standard system, drugs ``NDC`` and
    revenue codes ``REV``. Only procedure codes need the procedure lookup, for their type.
    """
    parts = [
        add_procedure(claims.filter(F.col("PRC_CD").isNotNull()), procedures).select(
            rules.code_system("PRC_VERS_TYP_ID", "PRC_TYP_CD").alias("code_system_raw"),
            F.col("PRC_CD").alias("code_raw")),
        claims.filter(F.col("DIAG_CD").isNotNull()).select(
            rules.code_system("DIAG_VERS_TYP_ID").alias("code_system_raw"), F.col("DIAG_CD").alias("code_raw")),
        claims.filter(F.col("NDC_CD").isNotNull()).select(
            F.lit("NDC").alias("code_system_raw"), F.col("NDC_CD").alias("code_raw")),
        claims.filter(F.col("CLAIM_HOSP_REV_CD").isNotNull()).select(
            F.lit("REV").alias("code_system_raw"), F.col("CLAIM_HOSP_REV_CD").alias("code_raw")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def describe(pairs: DataFrame, terms: DataFrame) -> DataFrame:
    """Standard description per pair; a pair without one is a warning, never an error."""
    lookup = unique_terms(terms).select(
        F.col("code_system").alias("_t_system"), F.col("code").alias("_t_code"), F.col("desc").alias("_t_desc"))
    joined = pairs.join(
        lookup,
        on=(F.col("code_system_raw") == F.col("_t_system")) & (F.col("code_raw") == F.col("_t_code")),
        how="left")
    return joined.select("code_system_raw", "code_raw", F.col("_t_desc").alias("desc"),
                         F.col("_t_desc").isNull().alias("warning"))
