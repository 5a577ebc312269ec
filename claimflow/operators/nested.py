"""Nested claim tables: a claim struct with an array of line structs.

Tables of this shape are combined by name and flattened to one row per line
with ``inline``, a generator that runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def flatten_claims(*tables: DataFrame) -> DataFrame:
    """Union nested claim tables by name, then one row per element of ``lines``."""
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.select(F.col("claim.claim_id").alias("claim_id"), F.col("claim.patient_id").alias("patient_id"),
                        F.inline("lines"))
