"""Held-out accuracy of the learned models on the test tables, and odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.llm import language, quality, queries, toxicity
from claimflow.sources.feeds import read_table
from tables import data_dir
from texts import ODD, documents


@pytest.fixture(scope="module")
def zone():
    return data_dir("sf0.1")


def test_language_of_held_out_documents(spark, zone):
    truth = read_table(spark, zone, "documents").select("doc_id", "lang")
    rows = queries.document_languages(spark, zone).filter("held_out").join(truth, "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_a_mixed_text_has_both_languages(spark):
    en, fr = "the house is on the hill and it was old ", "la maison est sur la colline et elle est vieille "
    model = language.learn(spark.createDataFrame([(en * 20, "en"), (fr * 20, "fr"), ("x", None), (None, "de")], "text string, lang string"))
    rows = language.identify(documents(spark, [en, fr * 3 + en * 2, "123 ...", *ODD]), model).orderBy("doc_id").collect()
    assert [x["lang"] for x in rows[0]["languages"]] == ["en"]
    assert rows[1]["lang_pred"] == "fr" and 0.5 < rows[1]["score"] < 0.75
    assert [(r["lang_pred"], r["score"]) for r in rows[2:5]] == [("und", 0.0)] * 3
    nothing = language.learn(spark.createDataFrame([], "text string, lang string"))
    assert {r["lang_pred"] for r in language.identify(documents(spark, ODD), nothing).collect()} == {"und"}


def test_toxicity_of_held_out_documents(spark, zone):
    labels = read_table(spark, zone, "labels").select("doc_id", "toxic")
    rows = queries.toxic_documents(spark, zone).filter("held_out").join(labels, "doc_id")
    counts = {(r[0], r[1]): r[2] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert counts[1, 1] > 0.9 * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[0, 0] > 0.98 * (counts[0, 0] + counts.get((0, 1), 0))


def test_pairs_of_terms_count_for_more_than_their_sum():
    np = toxicity.np
    # Made-up examples: only both terms together are positive.
    rows = [(int(a and b), np.array([i for i, x in enumerate((a, b)) if x], np.int64)) for a in (0, 1) for b in (0, 1)] * 200
    model = toxicity.fit(rows, np.zeros(0, np.int64), 2, passes=60)
    scores = model.logits(np.array([0, 1, 0, 1]), np.array([0, 1, 2, 2]), 4)
    assert scores[2] > 0 > max(scores[0], scores[1], scores[3])


def test_quality_rejects_junk_and_keeps_the_rest(spark, zone):
    labels = read_table(spark, zone, "labels").select("doc_id", F.col("quality").alias("good"))
    rows = queries.document_quality(spark, zone).join(labels, "doc_id")
    counts = {(r[0], r[1]): r[2] for r in rows.groupBy("good", "accepted").count().collect()}
    assert counts[1, True] > 0.98 * (counts[1, True] + counts.get((1, False), 0))
    assert counts[0, False] > 0.9 * (counts[0, False] + counts.get((0, True), 0))


def test_quality_rejects_a_text_that_only_repeats_a_sentence(spark, zone):
    docs = read_table(spark, zone, "documents")
    good = read_table(spark, zone, "labels").filter("quality = 1").select("doc_id")
    texts = [r["text"] for r in docs.join(good, "doc_id").filter("n_chars > 1000").orderBy("doc_id").limit(50).collect()]
    said = [t.replace("\n", " ")[:150].rsplit(" ", 1)[0] + ". " for t in texts]
    model = quality.learn(docs)
    found = {r["doc_id"]: r["accepted"] for r in quality.score(documents(spark, [*said, *(s * 100 for s in said)]), model).collect()}
    assert sum(found[i] for i in range(50)) > 45 and not any(found[i] for i in range(50, 100))


def test_copies_of_a_text_are_drawn_by_their_share(spark):
    rows = [(i, "the same") for i in range(3000)] + [(None, "no id")] * 3000
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    drawn = [r["text"] for r in quality.draw(docs, 0.1).collect()]
    assert 200 < drawn.count("the same") < 400 and drawn.count("no id") <= 1
    assert quality.draw(docs, 1.0).count() == 3001


def test_odd_rows_get_a_score(spark):
    docs = documents(spark, ODD)
    assert quality.learn(docs.limit(0)) is None 
    for model in (None, quality.learn(docs)):
        found = {r["doc_id"]: r["accepted"] for r in quality.score(docs, model).collect()}
        assert len(found) == len(ODD) and not any(found[i] for i in (0, 1, 2, 6))


def test_nothing_is_toxic_without_evidence(spark):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(20)] + [(30, None)], "doc_id bigint, text string")
    for labels in ([], [(i, 0) for i in range(10)], [(None, 1), (3, None), (99, 1)]):
        model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert all(r["score"] < 0.5 for r in toxicity.score(docs, model).collect())


def test_an_id_labelled_very_often_counts_once(spark):
    texts = [(i, ("you awful fool " if i % 2 else "a fine day ") + f"t{i}") for i in range(60)]
    docs = spark.createDataFrame(texts + [texts[1]] * 50, "doc_id bigint, text string")
    once = spark.range(60).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    often = once.union(spark.range(100_000).selectExpr("1L as doc_id", "1 as toxic"))
    a, b = (sorted(map(tuple, toxicity.score(docs, toxicity.learn(docs, labels)).collect())) for labels in (once, often))
    assert a == b and all((score >= 0.5) == (i % 2 == 1) for i, score in a)


def plain_mixture(words: list[list[float]]) -> list[float]:
    """One text's language shares, word by word."""
    def fitted(allowed):
        share = [1 / len(allowed) if j in allowed else 0.0 for j in range(len(words[0]))]
        for _ in range(language.STEPS):
            parts = [[w * s for w, s in zip(word, share)] for word in words]
            share = [sum(p[j] / sum(p) for p in parts) / len(words) for j in range(len(share))]
        return share, sum(math.log(sum(w * s for w, s in zip(word, share))) for word in words)

    everything, _ = fitted(range(len(words[0])))
    order = sorted(range(len(everything)), key=lambda j: -everything[j])
    best, fit = fitted(order[:1])
    for n in range(2, len(order) + 1):
        more, better = fitted(order[:n])
        if better - fit <= math.log(len(words) + 1) / 2:
            break
        best, fit = more, better
    return best


def test_language_shares_equal_those_of_a_plain_loop():
    draw = np.random.default_rng(6)
    texts = []
    for n in range(1, 60):
        words = draw.uniform(0.01, 0.5, (n, 4))
        words[np.arange(n), draw.choice(4, n, p=[0.6, 0.3, 0.1, 0])] = 1
        texts.append(words)
    found = language.mixtures(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    assert np.allclose(found, [plain_mixture(t.tolist()) for t in texts], atol=1e-9)
    assert {1, 2} <= set((found > 0).sum(axis=1).tolist())
