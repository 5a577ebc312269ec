"""Physical plans: every job stays in the JVM, never pairs all rows, and prunes its scans."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import re

import pytest

from claimflow import jobs
from claimflow.operators import enrich as J
from claimflow.sources import feeds as S

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = ("stage_patient", "stage_procedure", "stage_problem", "stage_admitting_diagnosis", "stage_drug",
        "stage_cost", "stage_claim", "stage_practitioner", "enrich_claims", "union_diagnoses",
        "count_orphan_claims", "dedupe_lookups", "distinct_referrals", "lookup_codes", "header_contract",
        "validate_dates", "check_consumer_contract")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_and_no_cartesian_product(spark, sf0001, name):
    text = plan_text(getattr(jobs, name)(spark, sf0001))
    for node in PYTHON_NODES:
        assert node not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def claim_read_schema(text: str) -> list[str]:
    schemas = [m.group(1) for m in re.finditer(r"ReadSchema: struct<([^>]*)>", text)
               if "CLAIM_ID" in m.group(1)]
    assert schemas, "no claim scan in plan"
    return [f.split(":")[0] for f in schemas[0].split(",")]


def test_cost_reads_only_the_claim_columns_it_needs(spark, sf0001):
    cols = claim_read_schema(plan_text(jobs.stage_cost(spark, sf0001)))
    assert set(cols) == {"PATIENT_ID", "CLAIM_ID", "SVC_NBR", "SVC_CRGD_AMT"}


def test_driving_code_filter_reaches_the_scan(spark, sf0001):
    text = plan_text(jobs.stage_drug(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(NDC_CD\)", text)


def test_small_lookups_are_broadcast_by_measured_size(spark, sf0001):
    feeds = S.read_feeds(spark, sf0001)
    text = plan_text(J.enrich_claims(feeds, "T1", "b-1", dt.date(2024, 1, 1)))
    assert text.count("BroadcastHashJoin") >= 4


@pytest.mark.parametrize("name,joins", [("lookup_codes", 2), ("lookup_descriptions", 2), ("standardize_code_system", 1),
                                        ("distinct_referrals", 2)])
def test_lookups_are_joined_only_where_they_are_read(spark, sf0001, name, joins):
    text = plan_text(getattr(jobs, name)(spark, sf0001)).split("\n\n")[0]
    assert len(re.findall(r"(?:BroadcastHash|SortMerge|ShuffledHash)Join", text)) == joins


def test_dedupe_limits_rows_before_the_shuffle(spark, sf0001):
    text = plan_text(jobs.stage_procedure(spark, sf0001))
    assert "WindowGroupLimit" in text


def test_the_diagnosis_lookup_describes_line_diagnoses_only(spark, sf0001):
    text = plan_text(jobs.valid_diagnoses(spark, sf0001))
    assert len(re.findall(r"ReadSchema: struct<[^>]*DIAG_SHORT_DESC", text)) == 1
