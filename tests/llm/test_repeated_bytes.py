"""Repeated strings of bytes, against a plain loop over all of them in small made-up texts."""

from __future__ import annotations

from claimflow.llm import repeated_bytes
from claimflow.llm.repeated_bytes import remove_repeated_bytes
from texts import ODD, documents, sentences


def expected(texts: list, length: int) -> dict:
    seen, out = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            part = raw[at:at + length]
            if part in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(part)
        runs = sum(1 for k, g in enumerate(gone) if g and (k == 0 or not gone[k - 1]))
        out[i] = (bytes(b for b, g in zip(raw, gone) if not g), sum(gone), runs)
    return out


def found(df, **more) -> dict:
    return {r["doc_id"]: (bytes(r["kept"]), sum(s["stop"] - s["first"] for s in r["removed"]), len(r["removed"]))
            for r in remove_repeated_bytes(df, **more).collect()}


def made_up() -> list:
    passage, other = " ".join(sentences(1, 60)), " ".join(sentences(2, 25)) + " é"
    texts = [f"{' '.join(sentences(100 + i, 20))} {passage if i % 3 else other}{' '.join(sentences(200 + i, i))}" for i in range(40)]
    texts += [passage[30:200], other[7:], texts[3], texts[3], passage + passage, "ab" * 300, "x" * 99, "x" * 100, "x" * 101, "é" * 70]
    return texts + [None, *ODD[:7], "x" * 3000, "word " * 900]


def test_removed_bytes_equal_those_of_a_plain_loop(spark):
    texts = made_up()
    assert found(documents(spark, texts)) == expected(texts, 100)


def test_frequent_passages_are_dealt_alone(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "FREQUENT", 3)
    monkeypatch.setattr(repeated_bytes, "BUCKET_BYTES", 5000)
    texts = made_up()
    assert found(documents(spark, texts)) == expected(texts, 100)


def test_odd_rows(spark):
    text = "y" * 40 + "z" * 80
    df = spark.createDataFrame([(None, text, 1), (1, text, 2), (1, text, 3), (1, "short", 4)], "doc_id bigint, text string, kept int")
    rows = sorted((r["doc_id"] or 0, bytes(r["kept"])) for r in remove_repeated_bytes(df).collect())
    assert rows == [(0, text.encode()), (1, b""), (1, b""), (1, b"short")]
    assert remove_repeated_bytes(df.limit(0)).count() == 0
