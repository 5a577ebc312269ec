"""Repeated passages and benchmark passages, against plain loops over small made-up texts."""

from __future__ import annotations

import random
import re

from claimflow.llm.contamination import contamination
from claimflow.llm.near_duplicates import near_duplicates
from claimflow.llm.repeated_lines import remove_repeated_lines
from texts import ODD, documents, sentences

PASSAGE = ["first line", "second line", "third line", "fourth line"]


def test_only_the_first_of_a_passage_stays(spark):
    texts = ["\n".join(["own a", *PASSAGE, "own b"]), "\n".join(["x", "", *PASSAGE[:2], "", *PASSAGE[2:], "y"]),
             "\n".join(PASSAGE[:2]), "\n".join(PASSAGE), "\n".join(["z"] * 7), "\n".join(["z"] * 3)]
    found = {r["doc_id"]: (r["text"], r["lines_removed"], r["words"]) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: (texts[0], 0, 0), 1: ("x\n\ny", 5, 1), 2: (texts[2], 0, 2), 3: ("", 4, 3), 4: ("z\nz\nz", 4, 4), 5: ("", 3, 5)}


def test_a_repeated_paragraph_goes_from_within_lines(spark):
    said = [" ".join(sentences(s, 12)) + "." for s in range(9)]
    paragraph = " ".join(said[:5])
    texts = ["Mine. " + paragraph + " Yours.\nlast", "Other start! " + paragraph + " Other end.\nnext", paragraph,
             "\n".join([said[8] + " " + said[0], " ".join(said[1:5]) + " More?"]), " ".join(said[:4]), "Mr. J. R. X. Mr. J. R. X."]
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: (texts[0], 0), 1: ("Other start! Other end.\nnext", 1), 2: ("", 1), 3: (said[8] + "\nMore?", 2),
                     4: (texts[4], 0), 5: (texts[5], 0)}


def test_odd_rows_keep_their_texts(spark):
    df = documents(spark, ODD)
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(df).collect()} == dict(enumerate(ODD))
    assert remove_repeated_lines(df.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc"), (1, "other")], "doc_id bigint, text string")
    found = sorted(map(tuple, remove_repeated_lines(twice).collect()), key=str)
    assert found == sorted([(None, "a\nb\nc", 0), (1, "", 3), (1, "", 3), (1, "other", 0)], key=str)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_hits_equal_those_of_all_windows(spark):
    items = [" ".join(sentences(1, 30)), " ".join(sentences(2, 10)), "rare pair", "É", None, "", "...", " ".join(sentences(1, 30))]
    a, b = sentences(1, 30), sentences(2, 10)
    texts = [" ".join(sentences(5, 20) + a[3:18] + sentences(6, 5)), " ".join(a[:9] + ["gap"] + a[9:18]), ", ".join(b).upper(),
             "a rare-Pair, rare", "x É y", " ".join(a + b + a), *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    wanted, windows = {}, {}
    for i, t in enumerate(items):
        w = words(t)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(str(i))
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        wanted[i] = (len(w), len(hit), sorted(found))
    got = contamination(documents(spark, texts), benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == wanted
    assert all(r["n_hit"] == 0 for r in contamination(documents(spark, texts), benchmark.limit(0)).collect())


def repeated_windows(texts: list) -> dict:
    """Each text's sentences after removal, by a plain loop over both kinds of windows."""
    seen, out = {}, {}
    for i, text in enumerate(texts):
        lines, sentences_, line_of = (text or "").split("\n"), [], []
        for n, line in enumerate(lines):
            parts = re.split("(?<=[.!?]) ", line)
            sentences_ += parts
            line_of += [n] * len(parts)
        gone, full = set(), [n for n, line in enumerate(lines) if line]
        spans = [(("lines", *(lines[n] for n in full[k:k + 3])), line_of.index(full[k]), len(line_of) - 1 - line_of[::-1].index(full[k + 2]))
                 for k in range(len(full) - 2)]
        held = [n for n, s in enumerate(sentences_) if s]
        count = [len(sentences_[n].split()) for n in held]
        runs = set()
        for k in range(len(held)):
            runs |= {next(((k, e) for e in range(k, len(held)) if sum(count[k:e + 1]) >= 50), None),
                     next(((b, k) for b in range(k, -1, -1) if sum(count[b:k + 1]) >= 50), None)}
        spans += [(("words", *(sentences_[n] for n in held[b:e + 1])), held[b], held[e]) for b, e in runs - {None}]
        for key, first, last in sorted(spans, key=lambda s: s[1:]):
            if key not in seen:
                seen[key] = (i, last)
            else:
                of, until = seen[key]
                gone |= set(range(max(first, until + 1) if of == i else first, last + 1))
        rest, at = "", None
        for n, sentence in enumerate(sentences_):
            if n not in gone:
                rest += ("" if at is None else " " if line_of[n] == at else "\n") + sentence
                at = line_of[n]
        out[i] = rest
    return out


def test_removal_equals_that_of_a_plain_loop(spark):
    draw = random.Random(5)
    said = [" ".join(sentences(s, 4 + s % 17)) + ".!?"[s % 3] for s in range(60)]
    texts = []
    for _ in range(60):
        start, parts = draw.randrange(40), []
        for s in [*said[start:start + draw.randrange(3, 20)], *draw.sample(said, 4)]:
            parts += [s, draw.choice([" ", " ", "\n", "\n\n"])]
        texts.append("".join(parts[:-1]))
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert found == repeated_windows(texts)


def regular(length: int, flipped: bool) -> str:
    """A Thue-Morse string, on which hashes modulo a power of two collide."""
    return "".join("ab"[(i.bit_count() + flipped) % 2] for i in range(length))


def test_regular_texts_stay_apart(spark):
    texts = [regular(n, f) for n in (1024, 2048, 4096, 8192) for f in (False, True)]
    lines = ["\n".join([t, t[::-1] + "c", t + "d"]) for t in texts]
    assert {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, lines)).collect()} == dict(enumerate(lines))
    found = near_duplicates(documents(spark, texts), shingle_words=3, similarity_percent=85).collect()
    assert all(r["doc_id"] == r["component_id"] for r in found)
