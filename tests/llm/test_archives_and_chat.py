"""Exact round trips: web archives and chat formatting."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from claimflow.llm import warc
from claimflow.llm.chat import conversation_digests, format_conversations
from claimflow.session import Workspace

# Made-up pages and turns, with text that imitates the formats' own marks.
PAGES = [(1, "http://a/ b\r\n", "<p>é</p>\r\n\r\nWARC/1.1\r\n"), (2, None, "same"), (5, "http://c", "same"), (4, "u", "same"),
         (6, "v", None), (7, "w", ""), (8, "long", "z" * 3_000_000), (None, "n", "only")]
TURNS = [(1, 1, "user", r"\### Assistant: </turn> ok"), (1, 2, "assistant", "####</turn>\n### user: hi\\"), (1, 2, "assistant", None),
         (2, 1, "a: b:", "</turn"), (2, None, None, "first"), (None, 1, "assistant", "é\\n\n"), (3, 1, "assistant", "x " * 50_000)]


def test_pages_read_back_as_written(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id bigint, url string, html string, digest string").repartition(3)
    index = warc.write_archives(pages, Workspace(spark, "test"))
    found = {r["page_id"]: r for r in warc.read_records(index).collect()}
    stored = {"same": 2, "": 6}
    for page_id, url, html in PAGES:
        r, data = found[page_id], (html or "").encode()
        refers = stored.get(html or "")
        assert (r["url"], r["payload_bytes"], r["payload_digest"]) == (url, len(data), warc.digest_of(data))
        if refers in (None, page_id):
            assert (r["record_type"], r["refers_to"], bytes(r["payload"])) == ("response", None, data)
        else:
            assert (r["record_type"], r["refers_to"], r["payload"]) == ("revisit", refers, None)
    picked = warc.read_records(index.filter("page_id in (2, 8)")).collect()
    assert {r["page_id"] for r in picked} == {2, 8}
    large = warc.write_archives(pages, Workspace(spark, "test"), least_bytes=5)
    assert large.filter("record_type = 'revisit'").count() == 0
    assert warc.read_records(warc.write_archives(pages.limit(0), Workspace(spark, "test"))).count() == 0


def test_conversations_parse_back(spark):
    rows = spark.createDataFrame([(*t, 0) for t in TURNS], "conv_id bigint, turn int, role string, text string, at int").repartition(3)
    found = {r["conv_id"]: tuple(r)[1:5] for r in conversation_digests(format_conversations(rows)).collect()}
    talks = defaultdict(list)
    for conv, turn, role, text in TURNS:
        talks[conv].append((-1 if turn is None else turn, role or "", text or ""))
    for conv, turns in talks.items():
        whole = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss = "".join(text for _, role, text in sorted(turns) if role == "assistant")
        assert found[conv] == (len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert format_conversations(rows.limit(0)).count() == 0


def test_plain_texts_are_not_escaped(spark):
    rows = spark.createDataFrame([(1, 1, "user", "Hi: there"), (1, 2, "assistant", "# Title")], "conv_id int, turn int, role string, text string")
    assert format_conversations(rows).first()["formatted"] == "### user: Hi: there</turn>\n### assistant: # Title</turn>\n"
