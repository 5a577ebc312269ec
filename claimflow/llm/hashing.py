"""Hashes of words, lines and other byte runs, computed for blocks of texts at once.

Texts arrive as Arrow string columns. A block joins neighbouring texts into one
byte array, so that numpy handles thousands of words per call instead of one.
A run's hash is a polynomial over its bytes, read off prefix sums, so it costs the same
for runs of any length. ``run_hashes`` counts modulo 2**64, which is fast and good enough
for features. Some very regular texts of a thousand bytes and more collide there, so what
has to tell texts apart uses ``text_hashes``, which counts modulo a prime with two bases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit multipliers, the same on every machine."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 32)) | np.uint64(1)


_CODES = constants(256, 1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def byte_class(member) -> np.ndarray:
    """A lookup table over the 256 byte values from a predicate."""
    return np.array([bool(member(b)) for b in range(256)])


#: Bytes that are not ASCII white space.
NOT_SPACE = byte_class(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)


class _Powers:
    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES)
            steps = np.full(size, _BASE, np.uint64)
            back = np.full(size, _INVERSE, np.uint64)
            steps[0] = back[0] = 1
            cls.up, cls.down = np.multiply.accumulate(steps), np.multiply.accumulate(back)
        return cls.up, cls.down


@dataclass
class Block:
    """Neighbouring texts: their bytes, and where each begins and ends in them."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Blocks of whole texts of about ``size`` bytes together; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, raw = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Block(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def runs(block: Block, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of member bytes, and each text's range of runs.

    A run never crosses texts; the runs of text ``i`` are ``bounds[i]:bounds[i + 1]``.
    """
    size, inside = len(block.data), member[block.data]
    if not size:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(block) + 1, np.int64)
    begins = block.offsets[:-1]
    before, after = np.empty(size, bool), np.empty(size, bool)
    before[0], before[1:] = False, inside[:-1]
    after[-1], after[:-1] = False, inside[1:]
    before[begins[begins < size]] = False
    after[block.offsets[1:] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def run_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every run."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def rolling_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """``run_hashes`` of the ``size`` bytes at every place."""
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * up[:len(data)], out=sums[1:])
    out = sums[size:] - sums[:-size]
    out *= down[:len(out)]
    return mix(out)


PRIME = (1 << 31) - 1
_SHIFT = np.uint64(31)


def _fold(x: np.ndarray) -> np.ndarray:
    """The same value modulo the prime, below 2**32 for products of two reduced values."""
    return (x & np.uint64(PRIME)) + (x >> _SHIFT)


class _PrimePowers:
    """Powers of the two bases and of their inverses, modulo the prime, extended as needed."""

    bases = (1_103_515_245, 747_796_405)
    tables: list[np.ndarray] = []

    @classmethod
    def upto(cls, n: int) -> list[np.ndarray]:
        if not cls.tables or len(cls.tables[0]) < n:
            cls.tables = [cls._powers(b, max(n, BLOCK_BYTES)) for base in cls.bases for b in (base, pow(base, -1, PRIME))]
        return cls.tables

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        out = np.ones(1, np.uint64)
        while len(out) < n:
            out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
        return out[:n]


def _span_hashes(codes: tuple[np.ndarray, np.ndarray], firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hashes of ranges of a sequence whose items have a code below 2**31 for either base."""
    n = len(codes[0])
    tables, parts = _PrimePowers.upto(n + 1), []
    for code, up, down in zip(codes, tables[::2], tables[1::2]):
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_fold(code * up[:n]), out=sums[1:])
        parts.append((sums[stops] - sums[firsts]) % np.uint64(PRIME) * down[firsts] % np.uint64(PRIME))
    return mix((parts[0] << _SHIFT | parts[1]) + (stops - firsts).astype(np.uint64) * np.uint64(_BASE))


_PRIME_CODES = [constants(256, seed) >> np.uint64(34) | np.uint64(1) for seed in (11, 12)]


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``data[start:end]`` for every run, safe for regular texts."""
    return _span_hashes(tuple(codes[data] for codes in _PRIME_CODES), starts, ends)


def span_hashes(hashes: np.ndarray, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the sequence ``hashes[first:stop]`` for every range, likewise safe."""
    return _span_hashes((_fold(hashes) % np.uint64(PRIME), _fold(mix(hashes)) % np.uint64(PRIME)), firsts, stops)


SLOT_BITS = 27


def slots(hashes: DataFrame) -> np.ndarray:
    """A set of 64-bit hashes (one column) as a bitmap of 16 MB, however many there are.

    Hashes are found by their leading bits, so others may pass as members, the more the
    fuller it is. It serves to leave out early what a later exact step would drop anyway.
    """
    slot = F.shiftrightunsigned(F.col(hashes.columns[0]), 64 - SLOT_BITS)
    words = hashes.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (slot % 64).cast("int"))).alias("bits")).toArrow()
    out = np.zeros(1 << SLOT_BITS - 6, np.uint64)
    out[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return out


def among(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be a member of the set that ``slots`` made."""
    slot = hashes >> np.uint64(64 - SLOT_BITS)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)


def grams(hashes: np.ndarray, bounds: np.ndarray, n: int, seed: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` consecutive items of each text, and each text's range of them.

    A text with fewer items, but not none, has one gram: its whole sequence.
    """
    counts = np.diff(bounds)
    made = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    out = np.zeros(len(made) + 1, np.int64)
    np.cumsum(made, out=out[1:])
    text = np.repeat(np.arange(len(made)), made)
    at = np.arange(out[-1]) - out[text] + bounds[text]
    left = bounds[text + 1] - at
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for k, factor in enumerate(constants(n, seed)):
        part = padded[at + k] * factor
        if k:
            part[left <= k] = 0
        total += part
    return mix(total), out


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)


def may_be_among(bitmap: np.ndarray, hashes: Column) -> Column:
    """``among`` for a column of hashes."""
    return F.arrow_udf(lambda keys: pa.array(among(bitmap, keys.to_numpy().view(np.uint64))), "boolean")(hashes)
