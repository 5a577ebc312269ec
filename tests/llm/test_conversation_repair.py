"""Repairs of made-up conversations, against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import re
from functools import cache

from claimflow.llm.conversation_repair import repair_conversations, repair_summary

LEGAL = re.compile("(s?(ua)+)?")


def cheapest(symbols: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Least cost, then least letters, trying every edit of every turn. ``symbols`` are initial and fault."""
    @cache
    def rest(i: int, last: str) -> tuple[int, str]:
        found = []
        if i == len(symbols):
            if last in ("", "a"):
                found.append((0, ""))
        else:
            initial, fault = symbols[i]
            found.append(step(3, "D", i + 1, last))
            if fault not in ("blank", "duplicate"):
                for role in {initial, "u", "a"}:
                    if allowed(last, role):
                        found.append(step((role != initial) * 2 + (fault == "truncated"), "R" if role != initial else "K", i + 1, role))
        return min(found, default=(10 ** 6, ""))

    def step(cost, letter, i, last):
        after = min([rest(i, last), *inserted(i, last)])
        return cost + after[0], letter + after[1]

    def inserted(i, last):
        for n in (1, 2):
            now = last
            for _ in range(n):
                now = "a" if now == "u" else "u"
            left = rest(i, now)
            yield 2 * n + left[0], "I" * n + left[1]

    def allowed(last, role):
        return last + role in ("s", "u", "su", "ua", "au")

    return min([rest(0, ""), *inserted(0, "")])


def faults(turns):
    seen, found = set(), []
    for role, text in turns:
        said = text.strip("\t\n\x0b\x0c\r ")
        found.append("blank" if not said else "duplicate" if (role, text) in seen else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def test_edits_are_the_cheapest_of_all(spark):
    kinds = [("system", "Hi."), ("user", "cut off"), ("user", "One."), ("assistant", "Two!"), ("assistant", " \n"), ("tool", "x?")]
    made = [list(c) for n in range(1, 5) for c in itertools.product(kinds, repeat=n)]
    made += [[kinds[(i * i + i // 3) % 6] for i in range(start, start + 40)] for start in range(5)]
    made = [[(role, f"{i} {text}" if text.strip() and (i + len(c)) % 3 else text) for i, (role, text) in enumerate(c)] for c in made]
    rows = [(k, i, role, text) for k, c in enumerate(made) for i, (role, text) in enumerate(c)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    edits = repair_conversations(df)
    found = {r["conv_id"]: r for r in repair_summary(edits).collect()}
    assert len(found) == len(made)
    for k, c in enumerate(made):
        wrong = faults(c)
        cost, letters = cheapest([(role[0], f) for (role, _), f in zip(c, wrong)])
        assert (found[k]["cost"], found[k]["audit"]) == (cost, letters), c
        assert [found[k][f] for f in ("blank", "duplicate", "truncated")] == [wrong.count(f) for f in ("blank", "duplicate", "truncated")]
        assert found[k]["illegal"] == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(c, c[1:]))
    left = {}
    for r in sorted(edits.filter("edit != 'D'").collect(), key=lambda r: (r["conv_id"], r["at"], r["step"])):
        left.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    for k in found:
        turns = left.get(k, [])
        assert LEGAL.fullmatch("".join(role[0] for role, _ in turns))
        assert found[k]["repaired_sha256"] == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in turns).encode()).hexdigest()


def test_odd_turns(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (None, 7, "assistant", "Yes."), (1, 2, "user", "x" * 200_000 + "."),
            (1, 2, "user", "x" * 200_000 + "."), (1, 3, "assistant", "No.")]
    df = spark.createDataFrame([(*r, "extra") for r in rows], "conv_id bigint, turn int, role string, text string, edit string")
    found = {r["conv_id"]: (r["gaps"], r["blank"], r["duplicate"], r["cost"], r["audit"]) for r in repair_summary(repair_conversations(df)).collect()}
    assert found == {None: (3, 1, 0, 3, "DKK"), 1: (0, 0, 1, 3, "KDK")}
    assert repair_summary(repair_conversations(df.limit(0))).count() == 0
