"""Made-up texts for the corpus tests."""

from __future__ import annotations

import random

ODD = [None, "", "  \n\t ", "one", "One  TWO", "é", "\n\n", "x" * 300_000, "word " * 20_000, "<|endoftext|> a  b"]


def sentences(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


def documents(spark, texts: list, extra: bool = True):
    """Rows of ``doc_id, text`` and columns whose names operators might use themselves."""
    rows = [(i, t, "x", i) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, id string, words bigint")
    return df.repartition(3) if extra else df.select("doc_id", "text")
