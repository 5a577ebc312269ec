"""Delimited files, header checks, landing and incremental landing, as round trips.

Every file here is written by the test itself; the rows are made up and only
imitate a vendor's pipe-delimited claim files.
"""

from __future__ import annotations

import gzip
import json
import os
import time

import pytest

from claimflow import jobs
from claimflow.operators.nested import flatten_claims
from claimflow.operators.mapping import map_columns
from claimflow.schemas import CLAIM_COLUMNS, CURATION_FEEDS, FEEDS, string_schema
from claimflow.sources import feeds as S

HEADER = "|".join(CLAIM_COLUMNS)


def claim_line(claim_id: str, svc: str = "1", **values) -> str:
    row = {c: "" for c in CLAIM_COLUMNS}
    row.update(MONTH_ID="202001", SVC_DT="20200105", PATIENT_ID="P1", CLAIM_ID=claim_id, SVC_NBR=svc,
               DIAG_CD_POSN_NBR="1", **values)
    return "|".join(row[c] for c in CLAIM_COLUMNS)


def write_text(path, lines, compress=False, newline="\n"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = "".join(line + newline for line in lines).encode("utf-8")
    if compress:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_parquet_files_of_another_layout_fail_before_a_run(spark, tmp_path):
    rows = spark.createDataFrame([("P1", "1980", "M")], string_schema(("PATIENT_ID", "PAT_BRTH_YR_NBR", "PAT_GENDER_CD")))
    path = str(tmp_path / "patients.parquet")
    rows.write.parquet(path)
    S.check_files(spark, str(tmp_path), "patient")
    rows.withColumnRenamed("PAT_GENDER_CD", "GENDER").write.mode("append").parquet(path)
    with pytest.raises(ValueError, match="GENDER"):
        S.check_files(spark, str(tmp_path), "patient")


def test_one_file_without_a_column_stops_the_run_before_any_write(spark, sf0001, tmp_path, monkeypatch):
    for name in CURATION_FEEDS:
        S.read_feed(spark, sf0001, name).coalesce(1).write.parquet(S.table_path(str(tmp_path), FEEDS[name].table))
    path = S.table_path(str(tmp_path), "claim_lines")
    spark.read.parquet(path).limit(5).drop("NDC_CD").coalesce(1).write.mode("append").parquet(path)
    out = tmp_path / "out"
    monkeypatch.setattr(jobs, "run_folder", lambda *_: str(out))
    with pytest.raises(ValueError, match="NDC_CD"):
        jobs.curate_batch(spark, str(tmp_path))
    assert not out.exists()


def test_flatten_nested_claims(spark):
    schema = "claim struct<claim_id:string, patient_id:string>, lines array<struct<svc_nbr:string, prc_cd:string>>"
    a = spark.createDataFrame([(("C1", "P1"), [("1", "X"), ("2", None)]), (("C2", "P1"), [])], schema)
    b = spark.createDataFrame([(("C3", "P2"), [("1", "Y")])], schema)
    got = sorted(tuple(r) for r in flatten_claims(a, b).collect())
    assert got == [("C1", "P1", "1", "X"), ("C1", "P1", "2", None), ("C3", "P2", "1", "Y")]


def test_map_columns_emits_raw_and_clean_pairs(spark):
    df = spark.createDataFrame([("20200101", "1,5"), ("bad", "2.50")], string_schema(("d", "a")))
    out = map_columns(df, [("d", "start_date", "date"), ("a", "paid_amount", "amount")])
    assert out.columns == ["start_date_raw", "start_date", "paid_amount_raw", "paid_amount"]
    with pytest.raises(KeyError):
        map_columns(df, [("d", "x", "no_such_rule")])
