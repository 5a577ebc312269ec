"""Token ids of whole texts by a byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

#: How the vocabulary splits text into words before it merges bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
NAME = "byte_bpe_50k"


def load(folder: str, name: str = NAME) -> tiktoken.Encoding:
    """The encoder of ``<folder>/<name>.tiktoken``; the end-of-text mark is the id after its last."""
    with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(name, pat_str=WORDS, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def encode(folder: str, text: str, encoders: dict) -> list[int]:
    """The ids of one text.

    tiktoken is several times faster, but gives up on some texts, such as those with a million
    blanks in a row. The tokenizers library encodes these, to the ids of the same vocabulary.
    """
    if folder not in encoders:
        encoders[folder] = load(folder)
    try:
        return encoders[folder].encode(text, allowed_special="all")
    except ValueError:
        path = os.path.join(folder, f"{NAME}.json")
        if path not in encoders:
            encoders[path] = Tokenizer.from_file(path)
        return encoders[path].encode(text, add_special_tokens=False).ids


def token_ids(folder: str, texts: pa.Array, end: int, encoders: dict) -> Iterator[np.ndarray]:
    """Each text's ids, followed by ``end``; null counts as empty. ``encoders`` keeps what was loaded."""
    for text in texts:
        yield np.array([*encode(folder, text.as_py() or "", encoders), end], "<u4")
