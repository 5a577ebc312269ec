"""Source-to-model column mapping.

A mapping is a list of ``(source, target, rule)`` entries. Each entry emits
``<target>_raw`` (the source text unchanged) and ``<target>`` (the value the
rule makes of it, NULL when the text fails), all in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import rules

RULES = {
    "date": rules.parse_date,
    "amount": rules.amount,
    "claim_type": rules.claim_type,
    "provider_type": rules.provider_type,
    "birth_year": rules.birth_date,
    "gender": lambda c: rules.enum_value(c, rules.GENDER_CODES),
    "copy": lambda c: F.col(c) if isinstance(c, str) else c,
}


def map_columns(df: DataFrame, mapping) -> DataFrame:
    """Apply a mapping; unknown rule names raise before any data is read."""
    cols = []
    for source, target, rule in mapping:
        if rule not in RULES:
            raise KeyError(f"unknown mapping rule {rule!r}; known rules: {sorted(RULES)}")
        cols += [F.col(source).alias(f"{target}_raw"), RULES[rule](source).alias(target)]
    return df.select(*cols)
