"""Edge cases of every field rule, evaluated by Spark on small hand-built columns.

The raw values below are made up for the tests; they imitate the dirt vendor
feeds carry (dashed dates, padded codes, signs, separators, non-ASCII digits).
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimflow.functions import rules
from claimflow.functions.ids import surrogate_id


def apply(spark, values, rule, *extra_cols):
    """Evaluate ``rule(raw)`` for each raw text, in input order."""
    schema = "n int, raw string" + "".join(f", {c} string" for c in extra_cols)
    rows = [(i, *(v if isinstance(v, tuple) else (v,))) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.orderBy("n").select(rule).collect()]


def test_dates_parse_exactly_eight_digits(spark):
    values = ["20200131", "20200229", "20210229", "20210230", "20211301", "2021-03-04", "2020111",
              " 20200101", "20200101 ", "20200101\n", "00000101", "00010101", None, "", "abcdefgh", "202001011"]
    got = apply(spark, values, rules.parse_date("raw"))
    assert got == [dt.date(2020, 1, 31), dt.date(2020, 2, 29), None, None, None, None, None,
                   None, None, None, None, dt.date(1, 1, 1), None, None, None, None]


def test_bad_date_is_error_but_null_only_when_required(spark):
    values = ["20200101", "2020-01-01", None]
    bad = apply(spark, values, rules.date_is_bad("raw"))
    assert bad == [False, True, False]
    required = apply(spark, values, rules.date_error("raw", "SVC_FR_DT", required=True).getField("rule"))
    optional = apply(spark, values, rules.date_error("raw", "SVC_TO_DT", required=False).getField("rule"))
    assert required == [None, "invalid_date", "required"]
    assert optional == [None, "invalid_date", None]


def test_birth_year_becomes_first_of_january(spark):
    values = ["1980", "0000", "0001", "80", " 1980", "1980 ", None, "19x0", "20000"]
    got = apply(spark, values, rules.birth_date("raw"))
    assert got == [dt.date(1980, 1, 1), None, dt.date(1, 1, 1), None, None, None, None, None, None]


def test_gender_enum_is_case_sensitive_and_null_fails(spark):
    values = ["M", "F", "U", "m", "X", "M ", None]
    got = apply(spark, values, rules.enum_value("raw", rules.GENDER_CODES))
    assert got == ["M", "F", "U", None, None, None, None]


def test_amount_accepts_plain_ascii_digits_only(spark):
    values = ["12", "12.5", "12.345", "12.355", ".5", "5.", "0", "-1", "+1", "1e3", "1,234.00", " 5", "5 ",
              "N/A", "1.5.0", "½", "١٢", None, "", ".",
              "9999999999999999.99", "99999999999999999", "123456789012345678901234"]
    got = apply(spark, values, rules.amount("raw"))
    assert got == [Decimal("12.00"), Decimal("12.50"), Decimal("12.35"), Decimal("12.36"), Decimal("0.50"),
                   Decimal("5.00"), Decimal("0.00"), None, None, None, None, None, None,
                   None, None, None, None, None, None, None,
                   Decimal("9999999999999999.99"), None, None]


def test_claim_type_decodes_i_and_p_only(spark):
    got = apply(spark, ["I", "P", "i", "p", " I", "X", None], rules.claim_type("raw"))
    assert got == ["INSTITUTIONAL", "PROFESSIONAL", None, None, None, None, None]


def test_provider_type_decodes_ids_and_names(spark):
    got = apply(spark, ["1", "2", "PROFESSIONAL", "ORGANIZATION", "3", "0", "professional", None],
                rules.provider_type("raw"))
    assert got == ["PROFESSIONAL", "ORGANIZATION", "PROFESSIONAL", "ORGANIZATION", None, None, None, None]


def test_facility_type_after_trimming(spark):
    values = ["1", " 1", "7", "8", "11", "86", "6", "9", "99", "111", "0", None, "", "1a"]
    got = apply(spark, values, rules.facility_type_ok("raw"))
    assert got == [True, True, True, True, True, True, False, False, False, False, False, False, False, False]


def test_admission_codes_strict_lists(spark):
    sources = apply(spark, ["0", "9", "A", "F", "G", "a", "10", None], rules.admission_source_ok("raw"))
    assert sources == [True, True, True, True, False, False, False, True]
    mapped = apply(spark, ["0", "5", None], rules.admission_source_value("raw"))
    assert mapped == ["9", "5", None]
    types = apply(spark, ["0", "9", "A", "10", None], rules.admission_type_ok("raw"))
    assert types == [True, True, False, False, True]


def test_code_system_from_version_and_type(spark):
    pairs = [("2", "I"), ("1", "I"), ("-1", "C"), ("-1", "H"), ("-1", "I"), ("-1", None), ("10", "C"),
             ("0", None), (None, "C"), ("2", None)]
    got = apply(spark, pairs, rules.code_system("raw", "typ"), "typ")
    assert got == ["ICD10", "ICD9", "CPT", "HCPCS", None, None, None, None, None, "ICD10"]
    diagnosis = apply(spark, ["2", "1", "-1", None], rules.code_system("raw"))
    assert diagnosis == ["ICD10", "ICD9", None, None]


def test_code_system_known(spark):
    got = apply(spark, ["ICD10", "ICD9", "CPT", "HCPCS", "NDC", "REV", "NDC_CD", "icd10", None],
                rules.code_system_known("raw"))
    assert got == [True] * 6 + [False] * 3


def test_care_setting_from_raw_admission_date(spark):
    got = apply(spark, ["20200101", "bad", None], rules.care_setting("raw"))
    assert got == ["INPATIENT", "INPATIENT", "OUTPATIENT"]


def test_pack_keeps_order_and_repeats_and_drops_nulls(spark):
    df = spark.createDataFrame([("a", None, "a", "b"), (None, None, None, None), ("x", "y", None, "z")],
                               "m1 string, m2 string, m3 string, m4 string")
    got = [r[0] for r in df.select(rules.pack("m1", "m2", "m3", "m4")).collect()]
    assert sorted(got, key=len) == [[], ["a", "a", "b"], ["x", "y", "z"]]


def test_collect_keeps_rule_order_and_empty_means_valid(spark):
    df = spark.createDataFrame([("bad", None), ("20200101", "M")], "d string, g string")
    errors = rules.collect(
        rules.date_error("d", "SVC_FR_DT", required=True),
        rules.error_when(rules.enum_value("g", rules.GENDER_CODES).isNull(), "PAT_GENDER_CD", "not_in_enum",
                         F.col("g")),
    )
    got = {r["d"]: [(e["column"], e["rule"], e["value"]) for e in r["e"]]
           for r in df.select("d", errors.alias("e")).collect()}
    assert got == {"bad": [("SVC_FR_DT", "invalid_date", "bad"), ("PAT_GENDER_CD", "not_in_enum", None)],
                   "20200101": []}


@pytest.mark.parametrize("parts", [[("a", "bc"), ("ab", "c")], [("a", None), (None, "a")], [("", None), (None, "")]])
def test_surrogate_ids_tell_apart_keys_that_concatenate_alike(spark, parts):
    df = spark.createDataFrame(parts, "x string, y string")
    ids = [r[0] for r in df.select(surrogate_id("e", "x", "y")).collect()]
    assert len(set(ids)) == 2 and all(len(i) == 32 for i in ids)


def test_surrogate_ids_differ_across_entities_and_repeat_across_runs(spark):
    df = spark.createDataFrame([("k",)], "x string")
    first = df.select(surrogate_id("problem", "x"), surrogate_id("admitting_diagnosis", "x")).first()
    again = df.repartition(3).select(surrogate_id("problem", "x")).first()
    assert first[0] != first[1] and first[0] == again[0]


def test_error_lists_hold_what_failed_in_order_and_are_compiled(spark, capsys):
    rows = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None), (None, None)], "x string, y string")
    problems = [rules.error_when(F.col(c).isNull(), c, "required", F.lit(c * 2)) for c in ("y", "x")]
    checked = rows.select(rules.collect(*problems).alias("errors"), rules.none_of(*problems).alias("none"), rules.pack("y", "x").alias("packed"))
    got = checked.collect()
    assert [[(e["column"], e["value"]) for e in r["errors"]] for r in got] == [[], [("x", "xx")], [("y", "yy")], [("y", "yy"), ("x", "xx")]]
    assert [r["none"] for r in got] == [True, False, False, False]
    assert [r["packed"] for r in got] == [["b", "a"], ["b"], ["a"], []]
    assert checked.schema["errors"].dataType == rules.ERRORS_TYPE
    spark.range(4).select(F.when(F.col("id") > 1, F.col("id").cast("string")).alias("x")).select(
        rules.pack("x"), rules.collect(rules.error_when(F.col("x").isNull(), "x", "required", F.col("x")))).explain()
    assert "*(1) Project" in capsys.readouterr().out
