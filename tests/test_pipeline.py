"""Invariants of a whole curation run over the odd tables.

The odd tables are a small copy of the feeds with NULLs, repeated rows and
repeated keys, so every de-duplication and error path is exercised.
"""

from __future__ import annotations

import re
import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from claimflow import jobs
from claimflow.operators import costs
from claimflow.operators import entities as E
from claimflow.operators import enrich as J
from claimflow.operators.dedupe import ascending_text, count_and_first, text_order
from claimflow.operators.limits import first_rows
from claimflow.plans import publish as P
from claimflow.sources import feeds as S
from tables import bag, data_dir

RUN = E.RunParams(tenant="T1", batch_id="b-1", run_date=dt.date(2024, 2, 1))


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


@pytest.fixture(scope="module")
def feeds(spark, odd):
    return S.read_feeds(spark, odd)


def test_lookups_keep_the_line_count(feeds):
    known = J.known_patient_lines(feeds["claim"], feeds["patient"])
    assert J.enrich_claims(feeds, RUN.tenant, RUN.batch_id, RUN.run_date).count() == known.count()
    assert J.add_modifiers(known, feeds["modifier"]).count() == known.count()


def test_repeated_patients_do_not_multiply_lines(feeds):
    doubled = feeds["patient"].unionByName(feeds["patient"])
    assert J.known_patient_lines(feeds["claim"], doubled).count() == \
        J.known_patient_lines(feeds["claim"], feeds["patient"]).count()


def error_table(spark, *kinds, batch="b-1"):
    """Made-up error rows, one per kind, whose failed value is NULL."""
    staged = spark.createDataFrame([(batch, False, [("C", "required", None)], RUN.run_date)], """batch_id string,
        is_valid boolean, errors array<struct<column: string, rule: string, value: string>>, date_created date""")
    return P.error_rows({k: staged for k in kinds})


def test_a_rerun_replaces_its_whole_batch_and_no_other(spark, tmp_path):
    path = str(tmp_path)
    P.write_errors(error_table(spark, "patient", "cost"), path, "T1", "b-1")
    P.write_errors(error_table(spark, "patient", batch="b-2"), path, "T1", "b-2")
    P.write_errors(error_table(spark, "patient"), path, "T2", "b-1")
    P.write_errors(error_table(spark, "cost"), path, "T1", "b-1")  # the patients have been corrected
    found = {(t, b): [r["type"] for r in P.read_errors(spark, path, t, b).collect()]
             for t, b in (("T1", "b-1"), ("T1", "b-2"), ("T2", "b-1"))}
    assert found == {("T1", "b-1"): ["COST"], ("T1", "b-2"): ["PATIENT"], ("T2", "b-1"): ["PATIENT"]}
    P.write_errors(error_table(spark, "cost").limit(0), path, "T1", "b-1")
    assert P.read_errors(spark, path, "T1", "b-1").count() == 0


def test_error_objects_keep_a_null_value(spark):
    row = error_table(spark, "cost").first()
    assert json.loads(row["row_errors"]) == [{"column": "C", "rule": "required", "value": None}]


def test_terminology_table_resolves_codes_and_misses_are_errors(spark, odd, feeds):
    terms = S.read_terminology(spark, odd)
    params = E.RunParams(tenant="T1", batch_id="b-1", run_date=RUN.run_date, terminology=terms)
    lines = J.enrich_claims(feeds, params.tenant, params.batch_id, params.run_date)
    drugs = E.stage_drug(lines, params)
    known = drugs.join(terms.filter(F.col("code_system") == "NDC").select(F.col("code").alias("code_raw")),
                       "code_raw", "left_semi").select("code_raw").distinct().count()
    resolved = drugs.filter(F.col("code").isNotNull()).select("code_raw").distinct().count()
    assert resolved == known
    missing = drugs.filter(F.col("code").isNull()).select(F.expr("exists(errors, e -> e.rule = 'unknown_code')"))
    assert all(r[0] for r in missing.collect())


@pytest.mark.parametrize("n", [1, 7, 50, 199, 200, 1000])
def test_first_rows_equal_a_full_sort(spark, tmp_path, n):
    # Made-up rows: repeated keys, exact repeats and NULLs in the order columns.
    rows = [(f"k{i % 37:02d}", None if i % 11 == 0 else str(i % 5), str(i)) for i in range(190)]
    rows += [("k00", None, "0")] * 10
    df = spark.createDataFrame(rows, "a string, b string, c string").repartition(6)
    order = ascending_text(("a", "b", "c"))
    want = sorted(rows, key=lambda r: (r[0], r[1] is None, r[1] or "", r[2]))[:n]
    got = first_rows(df, order, n, str(tmp_path / "ranged"), partitions=5).collect()
    assert bag(got) == bag(want)


def test_count_and_first_orders_text_with_nulls_last(spark):
    # Made-up rows: one key repeated with NULLs and ties in the order columns.
    rows = [("k", None, "b", "r1"), ("k", "a", None, "r2"), ("k", "a", "c", "r3"), ("k", "a", "c", "r3"),
            ("j", None, None, "r4"), (None, "z", "z", "r5"), (None, "y", "z", "r6")]
    df = spark.createDataFrame(rows, "key string, o1 string, o2 string, v string").repartition(3)
    got = {r["key"]: (r["copies"], r["v"]) for r in count_and_first(df, ("key",), ("o1", "o2"), ("v",)).collect()}
    assert got == {"k": (4, "r3"), "j": (1, "r4"), None: (2, "r6")}


def test_first_text_is_chosen_column_by_column_whatever_its_characters(spark):
    # Made-up rows: values that begin one another, hold control characters or look like separators.
    values = [None, "", "a", "ab", "b", "\x00", "\x00a", "\x01", "\x01\x01", "\x02", "a\x00", "a\x01", "\U0010ffff"]
    rows = [(a, b) for a in values for b in values]
    df = spark.createDataFrame(rows, "a string, b string")
    found = [tuple(r) for r in df.coalesce(1).sortWithinPartitions(text_order(("a", "b"))).collect()]
    assert found == sorted(rows, key=lambda r: [(v is None, (v or "").encode()) for v in r])


def shuffled_columns(df, capsys):
    """The most columns that a hash exchange of the plan is given."""
    df.explain("formatted")
    nodes = re.findall(r"\) Exchange\nInput \[(\d+)\].*\nArguments: hashpartitioning", capsys.readouterr().out)
    return max(map(int, nodes))


@pytest.mark.parametrize("stage, most", [("stage_procedure", 14), ("stage_problem", 8), ("stage_cost", 6), ("stage_claim", 19)])
def test_only_source_columns_are_shuffled_to_find_a_key_s_row(spark, odd, capsys, stage, most):
    assert shuffled_columns(getattr(jobs, f"_staged_{stage[6:]}")(spark, odd), capsys) <= most


def test_errors_are_written_without_a_shuffle_of_their_own(spark, tmp_path, monkeypatch):
    hints = []
    monkeypatch.setattr(type(spark.range(1)), "hint", lambda df, *a: hints.append(a) or df)
    P.write_errors(error_table(spark, "patient", "cost"), str(tmp_path / "error"), "T1", "b-1")
    assert not hints


def test_clustered_procedures_sit_together_in_order(spark, odd):
    rows = [r.asDict() for r in jobs.cluster_and_sort(spark, odd).collect()]
    parts = {}
    for r in rows:
        parts.setdefault((r["source_org_oid"], r["source_consumer_id"]), set()).add(r["part_id"])
    assert rows and all(len(p) == 1 for p in parts.values())
    assert {r["id"] for r in rows} == {r["id"] for r in jobs.curated_procedure(spark, odd).select("id").collect()}
    order = [(r["part_id"], r["source_consumer_id"], str(r["start_date"]), r["code_system"], r["code"]) for r in rows]
    assert order == sorted(order)


def test_serialized_patients_read_back(spark, odd, feeds):
    back = jobs.serialize_rows(spark, odd).select(F.from_json("row_json", feeds["patient"].schema).alias("r")).select("r.*")
    assert bag(back.collect()) == bag(feeds["patient"].collect())


def test_profiles_match_exact_counts(spark, odd, feeds):
    got = {(r["feed"], r["month_id"], r["column_name"]): r for r in jobs.profile_feeds(spark, odd).collect()}
    rows = [r.asDict() for r in feeds["provider"].collect()]
    for c in feeds["provider"].columns:
        values = [r[c] for r in rows]
        found, exact = got["provider", None, c], len({v for v in values if v is not None})
        assert (found["row_count"], found["null_count"]) == (len(rows), values.count(None))
        assert found["padded_count"] == sum(v is not None and v != v.strip(" ") for v in values)
        assert abs(found["distinct_count"] - exact) <= max(2, exact / 10)
    months = feeds["claim"].groupBy("MONTH_ID").count().collect()
    assert {k[1]: r["row_count"] for k, r in got.items() if k[0] == "claim"} == {r[0]: r[1] for r in months}


def test_deliveries_merge_in_any_order_and_twice(spark, odd, feeds):
    charges = costs.charged_lines(feeds["claim"], "T1")
    early, late = charges.filter("month_id < '202201'"), charges.filter("month_id >= '202201'")
    forward = costs.merge_costs(costs.current_costs(early), late)
    backward = costs.merge_costs(costs.merge_costs(costs.current_costs(late), early), late)
    assert bag(forward.collect()) == bag(backward.collect())
