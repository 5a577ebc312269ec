"""Phrases and their scores, against plain counting over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from claimflow.llm.phrases import mine_phrases
from texts import ODD


def expected(rows, least, first, percent):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i:i + size])] += 1
    out = {}
    for lang, f in counts.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least:
                continue
            if len(phrase) == 2 and any(len(p) == 3 and phrase in (p[:2], p[1:]) and n >= least and 100 * n >= percent * a for p, n in f.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:first], 1):
            out[lang, rank] = (phrase.decode(), -a, left, right, totals[lang], -score)
    return out


def found(df, **more):
    return {(r["lang"], r["rank"]): (r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in mine_phrases(df, **more).collect()}


def test_phrases_equal_those_of_plain_counting(spark):
    draw = random.Random(3)
    words = ["the", "Of", "new", "york", "CITY", "é", "über", "a\x00b", "de", "en"] + [f"w{i}" for i in range(30)]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " \r\n "]
    rows = [(draw.choice(["en", "de", None]), "".join(draw.choice(words[:draw.choice((4, 9, 39))]) + draw.choice(marks) for _ in range(draw.randrange(1, 200))))
            for _ in range(300)]
    rows += [rows[0]] * 40 + [("en", t) for t in ODD] + [("en", "New York City. " * 50)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, copies int").repartition(4)
    for first in (2000, 7):
        assert found(df, first=first) == expected(rows, 10, first, 50)


def test_tables_without_phrases(spark):
    df = spark.createDataFrame([("en", None), ("en", ""), ("en", "one two")], "lang string, text string")
    assert found(df) == {} and found(df.limit(0)) == {}
