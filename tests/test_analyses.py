"""Analyses of patients, providers and charges, against plain loops over small made-up tables."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np

from claimflow.operators import costs, patterns, practitioners, referrals
from claimflow.operators.adherence import drug_adherence
from claimflow.operators.stays import hospital_stays
from claimflow.schemas import CLAIM_COLUMNS, string_schema
from claimflow.session import Workspace

DAY = dt.date(2023, 11, 1)
LAST = dt.date(2023, 12, 31)


def test_supplies_that_overlap_are_used_one_after_the_other(spark):
    draw = random.Random(1)
    days = {"A1": 30, "A2": 7, "B1": 14}
    rows = sorted({("T", f"P{draw.randrange(4)}", DAY + dt.timedelta(draw.randrange(70)), draw.choice(["A1", "A2", "B1", "N1", "N2"])) for _ in range(90)})
    drugs = spark.createDataFrame(rows, "source_org_oid string, source_consumer_id string, start_date date, code string")
    products = spark.createDataFrame([("A1", "a"), ("A1", "z"), ("A2", "a"), ("B1", "b"), ("N1", "n"), ("N2", None)], "NDC_CD string, USC_DESC string")
    supplies = spark.createDataFrame([("A1", "30"), ("A1", "9"), ("A2", "7"), ("B1", "014"), ("B1", " 90"), ("N1", "0"), ("N1", "x"), ("N2", "5")],
                                     "NDC_CD string, DAYS_SUPPLY_NBR string")
    given = defaultdict(list)
    for _, patient, start, code in rows:
        if code in days and start <= LAST:
            given[patient, code[0].lower()].append((start, days[code]))
    expected = {}
    for key, supplies_ in given.items():
        covered, free = set(), min(s for s, _ in supplies_)
        for start, n in sorted(supplies_):
            begin = max(start, free)
            covered |= {begin + dt.timedelta(k) for k in range(n)}
            free = begin + dt.timedelta(n)
        first = min(s for s, _ in supplies_)
        expected[key] = (first, len(supplies_), (LAST - first).days + 1, len([d for d in covered if d <= LAST]))
    found = drug_adherence(drugs, products, supplies).collect()
    assert {(r["source_consumer_id"], r["drug_class"]): (r["first_date"], r["dispensings"], r["period_days"], r["covered_days"]) for r in found} == expected
    assert all(r["adherence"] == r["covered_days"] / r["period_days"] and 0 < r["adherence"] <= 1 for r in found)


def alike(a: str, b: str) -> bool:
    if a == b:
        return True
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_listings_of_one_practitioner_get_one_id(spark):
    draw = random.Random(2)
    last, first = ["Meyer", "Meier", " MEYERS", "Mayer ", "Méyer", "O", "", None, "Okafor"], ["Ann", "Anna", "ann", "An", "Jo", None, " "]
    numbers = ["1000000001", "1000000002", "0000000000", "123456789", None, None, None, None]
    rows = [(str(draw.randrange(70)), draw.choice(last), draw.choice(first), draw.choice(["1", "2", "3", "4", None]), draw.choice(numbers)) for _ in range(90)]
    group = {r[0]: {r[0]} for r in rows}

    def name(x):
        return (x or "").strip(" ").lower()

    for a, b in itertools.combinations(rows, 2):
        number = a[4] == b[4] and a[4] in numbers[:2]
        names = [name(x) for x in (a[1], b[1], a[2], b[2])]
        if number or (a[3] and a[3] == b[3] and all(names) and alike(*names[:2]) and alike(*names[2:])):
            both = group[a[0]] | group[b[0]]
            for i in both:
                group[i] = both
    df = spark.createDataFrame(rows, "LISTING_ID string, LAST_NM string, FIRST_NM string, ZIP string, NPI string")
    found = practitioners.link_listings(Workspace(spark, "listings"), df).collect()
    assert {r["listing_id"]: (r["practitioner_id"], r["listings"]) for r in found} == {i: (min(g), len(g)) for i, g in group.items()}
    assert len(found) == len(group)


def test_variants_of_names_are_not_broadcast(spark, capsys):
    people = spark.createDataFrame([("1", "z", "meyer", "ann"), ("2", "z", "meier", "anna")], "person string, zip string, last string, first string")
    practitioners.alike_names(people).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_ranks_solve_their_equations(spark):
    draw = random.Random(3)
    lines = [(f"q{draw.randrange(12)}", f"q{draw.randrange(20)}", f"P{draw.randrange(9)}") for _ in range(150)] + [("q1", "unknown", "P1"), (None, "q1", "P1")]
    df = spark.createDataFrame(lines * 2, "REFERRING_PROVIDER_ID string, RENDERING_PROVIDER_ID string, PATIENT_ID string")
    providers = spark.createDataFrame([(f"q{i}",) for i in range(25)] * 2, "PROVIDER_ID string")
    found = {r["provider_id"]: r for r in referrals.referral_rank(Workspace(spark, "rank"), referrals.referral_weights(df, providers)).collect()}
    weight = Counter((a, b) for a, b, _ in set(lines) if a and b != "unknown" and a != b)
    names = sorted({p for pair in weight for p in pair})
    n = len(names)
    matrix = np.zeros((n, n))
    for (a, b), w in weight.items():
        matrix[names.index(b), names.index(a)] = w
    out = matrix.sum(axis=0)
    passed = np.where(out > 0, matrix / np.maximum(out, 1), 1 / n)
    exact = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15))
    assert sorted(found) == names
    for i, p in enumerate(names):
        assert (found[p]["patients_in"], found[p]["patients_out"]) == (matrix[i].sum(), out[i])
        assert abs(found[p]["rank"] / exact[i] - 1) < 1e-6
    assert referrals.referral_rank(Workspace(spark, "rank"), referrals.referral_weights(df.limit(0), providers)).count() == 0


def events() -> list:
    draw = random.Random(4)
    usual = [[draw.choice("abcdefgh") for _ in range(4)] for _ in range(3)]
    rows = [(p, c, DAY + dt.timedelta(d)) for p in range(80) for d, c in enumerate(draw.choice(usual) + draw.choices("abcdefgh", k=draw.randrange(4)))]
    rows += [(99, f"rare{i}", DAY + dt.timedelta(i % 40)) for i in range(2000)] + [(99, c, DAY) for c in "abcdefgh"]
    return rows + rows[:100]


def test_codes_together_equal_those_of_all_sets(spark):
    held = defaultdict(set)
    for p, c, _ in events():
        held[p].add(c)
    total, counts = len(held), Counter()
    for codes in held.values():
        for size in (1, 2, 3):
            counts.update(itertools.combinations(sorted(c for c in codes if len(c) == 1), size))
    expected = {}
    for codes, n in counts.items():
        lift = n / total / np.prod([counts[c,] / total for c in codes])
        if len(codes) > 1 and n >= 10 and 100 * n >= total and lift > 1:
            expected[(*codes, None)[:3]] = (n, round(lift, 9))
    df = spark.createDataFrame(events(), "patient int, code string, day date").select("patient", "code")
    found = patterns.codes_together(Workspace(spark, "codes"), df).collect()
    assert {tuple(r[:3]): (r["patients"], round(r["lift"], 9)) for r in found} == expected and len(expected) > 5


def test_pathways_equal_those_of_all_sequences(spark):
    days = defaultdict(list)
    for p, c, d in set(events()):
        if len(c) == 1:
            days[p].append((d, c))
    counts = Counter()
    for happened in days.values():
        followed = set()
        for size in (2, 3):
            for part in itertools.combinations(sorted(happened), size):
                if all(a[0] < b[0] for a, b in zip(part, part[1:])):
                    followed.add(tuple(c for _, c in part))
        counts.update(followed)
    expected = {(*steps, None)[:3]: n for steps, n in counts.items() if n >= 10}
    found = patterns.pathways(Workspace(spark, "paths"), spark.createDataFrame(events(), "patient int, code string, day date")).collect()
    assert {tuple(r[:3]): r["patients"] for r in found} == expected and len(expected) > 20
    assert all(r["share"] == r["patients"] / 81 for r in found)


def claim_lines(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(r.get(c) for c in CLAIM_COLUMNS) for r in rows], string_schema(CLAIM_COLUMNS))


def test_payer_report_has_a_total_without_any_charge(spark):
    plans = spark.createDataFrame([("L1", "Y1")], "PLAN_ID string, IMS_PAYER_ID string")
    line = dict(PATIENT_ID="P1", CLAIM_ID="C1", SVC_NBR="1", MONTH_ID="202301", SVC_DT="20230105", PLAN_ID="L1")
    report = lambda rows: {tuple(r) for r in costs.payer_report(claim_lines(spark, rows), plans, "T").collect()}
    assert report([]) == report([line | {"SVC_CRGD_AMT": "N/A"}]) == {("total", None, None, 0, 0, None)}
    paid = Decimal("2.50")
    assert report([line | {"SVC_CRGD_AMT": "9"}, line | {"SVC_CRGD_AMT": "2.5", "MONTH_ID": "202302"}]) == {
        ("total", None, None, 1, 1, paid), ("payer", "Y1", None, 1, 1, paid), ("month", None, "202301", 1, 1, paid), ("payer_month", "Y1", "202301", 1, 1, paid)}


def test_stays_join_through_others_but_not_on_adjacent_days(spark):
    days = [("C1", "20230101", "20230103"), ("C2", "20230103", "20230110"), ("C2", "20230103", "20230110"), ("C3", "20230105", "20230106"),
            ("C4", "20230111", "20230111"), ("C5", "20230301", "20230302"), ("C6", "20230401", "20230301"), ("C7", "20230230", "20230301")]
    rows = claim_lines(spark, [dict(PATIENT_ID="P1", CLAIM_ID=c, HOSP_ADMT_DT=a, HOSP_DISCHG_DT=b) for c, a, b in days])
    found = sorted(tuple(r)[2:] for r in hospital_stays(rows, "T").collect())
    day = lambda m, d: dt.date(2023, m, d)
    assert found == [(day(1, 1), day(1, 10), 3, None, False), (day(1, 11), day(1, 11), 1, 1, True), (day(3, 1), day(3, 2), 1, 49, False)]
