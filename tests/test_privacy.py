"""The research extract, against a plain recount over made-up patients."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from claimflow.operators import privacy
from claimflow.session import Workspace

SECRET = b"made up for this test"
KEY = "source_org_oid string, source_consumer_id string, "


@pytest.fixture(scope="module")
def source():
    draw = random.Random(4)
    patients = [("T", f"P{i}", dt.date(draw.choice([1931, 1950, 1959, 1960, 1988]), 1, 1), draw.choice("MMMFFFFU")) for i in range(400)]
    areas = [("T", p[1], draw.choice(["100", "100", "100", "200", "300", None])) for p in patients if draw.random() < 0.95]
    claims = []
    for _, patient, *_ in patients[:350]:
        for _ in range(draw.randrange(4)):
            start = dt.date(2023, 1, 1) + dt.timedelta(draw.randrange(300))
            claims.append(("T", patient, draw.choice(["I", "P"]), "OUTPATIENT", start, draw.choice([None, start + dt.timedelta(3)])))
    claims += [("T", "nobody", "I", "INPATIENT", dt.date(2023, 1, 1), None)] * 20
    return patients, areas, claims


def extract(spark, source, secret=SECRET):
    patients, areas, claims = source
    return privacy.research_extract(
        Workspace(spark, "extract"), spark.createDataFrame(claims, KEY + "type string, sub_type string, start_date date, end_date date"),
        spark.createDataFrame(patients, KEY + "dob date, gender string"), spark.createDataFrame(areas, KEY + "zip3 string"), secret)


def published_traits(source):
    """What may be published of each patient, by counting patients one step after another."""
    patients, areas, claims = source
    area, with_claims = {p: a for _, p, a in areas}, {c[1] for c in claims}
    traits = {p: (g, dob.year // 10 * 10, area.get(p)) for _, p, dob, g in patients if p in with_claims}
    many = Counter(traits.values())
    traits = {p: t if many[t] >= 11 else (t[0], t[1], None) for p, t in traits.items()}
    many = Counter(traits.values())
    traits = {p: t if t[2] or many[t] >= 11 else (t[0], None, None) for p, t in traits.items()}
    many = Counter(traits.values())
    return {p: t for p, t in traits.items() if t[1] or t[2] or many[t] >= 11}


def test_rare_traits_are_left_out_step_by_step(spark, source):
    rows = extract(spark, source).collect()
    shown = published_traits(source)
    expected = Counter((c[2], c[3], c[5] is None, shown[c[1]]) for c in source[2] if c[1] in shown)
    assert Counter((r["type"], r["sub_type"], r["end_date"] is None, (r["gender"], r["birth_decade"], r["zip3"])) for r in rows) == expected
    assert {None} < {r["birth_decade"] for r in rows} and {None} < {r["zip3"] for r in rows}
    people = defaultdict(set)
    for r in rows:
        people[r["gender"], r["birth_decade"], r["zip3"]].add(r["patient_key"])
    assert min(len(keys) for keys in people.values()) >= 11


def gaps(dates):
    return tuple((d - min(dates)).days for d in sorted(dates))


def test_a_patients_dates_move_together_by_a_number_of_days_that_the_secret_sets(spark, source):
    by_patient, moved = defaultdict(list), defaultdict(list)
    shown = published_traits(source)
    for _, patient, _, _, start, _ in source[2]:
        if patient in shown:
            by_patient[patient].append(start)
    rows, other = extract(spark, source).collect(), extract(spark, source, b"another made-up secret").collect()
    for r in rows:
        moved[r["patient_key"]].append(r["start_date"])
    assert Counter(map(gaps, moved.values())) == Counter(map(gaps, by_patient.values()))
    assert not {r["patient_key"] for r in rows} & {r["patient_key"] for r in other}
    assert Counter(r["start_date"] for r in rows) != Counter(r["start_date"] for r in other)


def test_the_secret_stays_out_of_the_plan(spark):
    named = spark.range(3).select(privacy.pseudonyms(SECRET)(privacy.key_encoding("patient", "id")))
    plan = named._jdf.queryExecution().toString()
    assert SECRET.decode() not in plan and SECRET.hex() not in plan.lower()
    assert all(1 <= r[0]["days"] <= 365 for r in named.collect())


def test_without_patients_or_without_a_secret(spark, source):
    none = [("T", "nobody", "I", "INPATIENT", dt.date(2023, 1, 1), None)]
    assert extract(spark, (source[0], source[1], none)).count() == 0
    with pytest.raises(ValueError):
        extract(spark, source, b"")
