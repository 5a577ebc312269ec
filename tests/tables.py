"""Helpers of the tests: where the tables are, DuckDB over them, and comparison of rows as bags."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
from pyspark.sql import Row

TABLES = ("claim_lines", "patients", "providers", "provider_tiers", "feed_lines", "health_plans",
          "procedure_codes", "procedure_modifiers", "diagnosis_codes", "drug_products", "drug_supplies", "provider_listings", "code_terms")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if isinstance(v, float):
        return float(f"{v:.9g}") if abs(v) > 1e-6 else 0.0
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_bag(spark_rows, duck_rows):
    left, right = bag(spark_rows), bag(duck_rows)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(f"spark-only {sum((left - right).values())}: {only_left}\n"
                             f"duckdb-only {sum((right - left).values())}: {only_right}")
