"""Packed sequences hold exactly the tokens of the documents."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from claimflow.llm.packing import pack_documents, pack_histogram
from texts import ODD, documents, sentences


def test_every_token_lies_in_exactly_one_piece(spark):
    texts = ODD + [" ".join(sentences(s, 7 * s, 10**6)) + "'s it" for s in range(60)]
    texts += ["a" + blank * 1_100_000 + "b" for blank in " \n"]
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in pack_documents(documents(spark, texts)).collect():
        pieces[r["doc_id"]][r["start"]] = np.frombuffer(r["ids"], "<u4").tolist()
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        ids = [x for start in sorted(pieces[i]) for x in pieces[i][start]]
        assert ids == [*exact.encode(text or "", add_special_tokens=False).ids, 0]
    for places in sequences.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 1024
    assert pack_documents(documents(spark, texts).limit(0)).count() == 0


def test_the_histogram_is_packed_whole_and_tight():
    counts = {length: 1 + length * 7919 % 500 for length in range(1, 1025)}
    patterns = pack_histogram(counts)
    placed = defaultdict(int)
    for pattern, packs in patterns:
        assert sum(pattern) <= 1024
        for length in pattern:
            placed[length] += packs
    assert placed == counts
    assert sum(k * n for k, n in counts.items()) / 1024 / sum(p for _, p in patterns) > 0.99
