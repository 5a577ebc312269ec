"""Tiers, restated charges, what deliveries brought and payer totals, against plain loops over small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from claimflow.operators import costs, tiers
from claimflow.operators.entities import RunParams
from test_analyses import claim_lines

RUN = RunParams(tenant="T", batch_id="b", run_date=dt.date(2024, 1, 1))
MONTHS = ["202301", "202302", "202303", "202304"]


def delivered(seed: int, n: int = 400) -> list[dict]:
    draw = random.Random(seed)
    return [{"PATIENT_ID": (p := f"P{draw.randrange(6)}"), "CLAIM_ID": f"{p}-{draw.randrange(6)}", "SVC_NBR": draw.choice("12"),
             "DIAG_CD_POSN_NBR": draw.choice(["1", "2", None]), "MONTH_ID": draw.choice(MONTHS),
             "SVC_CRGD_AMT": draw.choice(["10", "10.00", "9", "250.5", "x", None]), "PLAN_ID": draw.choice(["A", "B", "C", None]),
             "SVC_DT": draw.choice(["20230105", "20230131", "20230210", "20231399"])} for _ in range(n)]


def valid(line: dict) -> bool:
    return line["SVC_CRGD_AMT"] not in ("x", None)


def test_restated_lines_are_those_whose_earlier_charges_differ(spark):
    lines = delivered(1, 150)
    by_key = defaultdict(list)
    for line in filter(valid, lines):
        by_key[line["PATIENT_ID"], line["CLAIM_ID"], line["SVC_NBR"], line["DIAG_CD_POSN_NBR"]].append((line["MONTH_ID"], line["SVC_CRGD_AMT"]))
    expected = {}
    for key, charges in by_key.items():
        last = max(month for month, _ in charges)
        raw = min(charge for month, charge in charges if month == last)
        if any(Decimal(charge) != Decimal(raw) for month, charge in charges if month < last):
            expected[key] = (last, raw)
    found = costs.restated_lines(claim_lines(spark, lines), RUN).collect()
    keys = ("source_consumer_id", "claim_identifier", "service_number", "diagnosis_position")
    assert {tuple(r[k] for k in keys): (r["month_id"], r["paid_amount_raw"]) for r in found} == expected
    assert 0 < len(found) == len(expected) < len(by_key)


def test_each_delivery_tells_what_is_new_changed_or_repeated(spark):
    lines = delivered(3, 200)
    records = defaultdict(lambda: defaultdict(list))
    for line in lines:
        records[line["PATIENT_ID"], line["CLAIM_ID"], line["SVC_NBR"], line["DIAG_CD_POSN_NBR"]][line["MONTH_ID"]].append(line)
    expected = {m: Counter(lines=sum(line["MONTH_ID"] == m for line in lines)) for m in MONTHS}
    for months in records.values():
        before = "new"
        for month, rows in sorted(months.items()):
            raw = min((r["SVC_CRGD_AMT"] for r in rows if valid(r)), default=None)
            paid = None if raw is None else Decimal(raw)
            served = min((r["SVC_DT"][:6] for r in rows if r["SVC_DT"] != "20231399"), default=month)
            count = expected[month]
            if before == "new":
                count.update(new=1, late=served < month)
            elif paid != before:
                count.update(changed=1, more=0 if None in (paid, before) else paid - before)
            before = paid
    found = costs.delivery_changes(claim_lines(spark, lines)).collect()
    assert {r["month_id"]: tuple(r)[1:] for r in found} == {
        m: (c["lines"], c["new"], c["late"], c["changed"], c["lines"] - c["new"] - c["changed"], c["more"]) for m, c in expected.items()}
    assert all(sum(r[c] for r in found) for c in ("late_lines", "changed_lines", "repeated_lines"))
    assert costs.delivery_changes(claim_lines(spark, lines).limit(0)).count() == 0


def test_payer_totals_count_each_service_line_once(spark):
    current = {}
    last = "~"  # NULLs come last
    for line in filter(valid, delivered(2)):
        order = (-int(line["MONTH_ID"]), line["SVC_CRGD_AMT"], line["PLAN_ID"] or last, line["SVC_DT"])
        key = line["PATIENT_ID"], line["CLAIM_ID"], line["SVC_NBR"]
        current[key] = min(current.get(key, (order, line)), (order, line), key=lambda c: c[0])
    payers = {"A": "1", "B": "1", "C": "2"}
    groups = defaultdict(list)
    for (patient, *_), (_, line) in current.items():
        payer, month = payers.get(line["PLAN_ID"]), None if line["SVC_DT"] == "20231399" else line["SVC_DT"][:6]
        for group in (("payer_month", payer, month), ("payer", payer, None), ("month", None, month), ("total", None, None)):
            groups[group].append((patient, Decimal(line["SVC_CRGD_AMT"])))
    plans = spark.createDataFrame(list(payers.items()) + [("A", "3")], "PLAN_ID string, IMS_PAYER_ID string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in costs.payer_report(claim_lines(spark, delivered(2)), plans, "T").collect()}
    assert found == {g: (len(c), len({p for p, _ in c}), sum(x for _, x in c)) for g, c in groups.items()}


def test_a_line_has_the_latest_tier_held_by_its_month(spark):
    given = [("202301", "X", "2"), ("202303", "X", "1"), ("202303", "X", "3"), ("202303", "X", "3"), ("202302", "Y", None), ("202303", "Y", "4")]
    table = tiers.provider_tiers(spark.createDataFrame(given, "MONTH_ID string, RENDERING_PROVIDER_ID string, TIER_ID string"), RUN)
    held = {(r["source_provider_id"], r["month_id"]): (r["tier_id"], r["tiers"], r["is_conflicting"]) for r in table.collect()}
    assert held == {("X", "202301"): ("2", ["2"], False), ("X", "202303"): ("1", ["1", "3"], True),
                    ("Y", "202302"): (None, [], False), ("Y", "202303"): ("4", ["4"], False)}
    lines = [{"CLAIM_ID": f"{p}{m}", "MONTH_ID": m, "RENDERING_PROVIDER_ID": p} for m in MONTHS for p in ("X", "Y", "Z", None)]
    found = {r["CLAIM_ID"]: r["TIER_ID"] for r in tiers.add_tier(claim_lines(spark, lines + lines[:1]), table).collect()}
    expected = {line["CLAIM_ID"]: None for line in lines}
    expected |= {"X202301": "2", "X202302": "2", "X202303": "1", "X202304": "1", "Y202303": "4", "Y202304": "4"}
    assert found == expected
    assert tiers.add_tier(claim_lines(spark, lines + lines[:1]), table).count() == len(lines) + 1
