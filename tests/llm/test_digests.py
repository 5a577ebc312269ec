"""The checksums that the corpus queries report, against those of the texts themselves."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import numpy as np
from tokenizers import Tokenizer

from claimflow.llm import queries
from texts import ODD, documents, sentences


def test_checksums_of_packed_pieces(spark, tmp_path):
    texts = ODD + [" ".join(sentences(s, 90 * s, 10**6)) for s in range(12)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    exact = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*exact.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for t in texts]
    found = queries.packed_documents(spark, str(tmp_path)).collect()
    assert sum(r["length"] for r in found) == sum(map(len, ids))
    for r in found:
        piece = ids[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert (r["ids_crc32"], r["doc_tokens"]) == (zlib.crc32(piece.tobytes()), len(ids[r["doc_id"]]))


def test_digest_of_the_items_found_in_a_document(spark, tmp_path):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    def held(item, text):
        size = min(10, len(item))
        inside = {tuple(text[i:i + size]) for i in range(len(text) - size + 1)}
        return bool(item) and any(tuple(item[i:i + size]) in inside for i in range(len(item) - size + 1))

    items = {f"item-{n}": " ".join(sentences(n, 14)) for n in (2, 10, 9)} | {"short": "Two words", "none": "?!", "null": None}
    whole = list(items.values())
    texts = ODD + [f"w1 {whole[0]}, {whole[1]} {whole[2]}", f"{whole[1]} TWO  words", " ".join(whole[0].split()[:9]), whole[2]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r["doc_id"]: (r["n_items"], r["items_sha256"]) for r in queries.contaminated_documents(spark, str(tmp_path)).collect()}
    wanted = {}
    for i, text in enumerate(texts):
        names = sorted(name for name, item in items.items() if held(words(item), words(text)))
        wanted[i] = (len(names), hashlib.sha256(",".join(names).encode()).hexdigest())
    assert found == wanted and {0, 1, 2, 3} <= {n for n, _ in found.values()}
