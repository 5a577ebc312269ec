"""Remove every byte that lies in a string of 100 bytes which also starts earlier in the corpus.

The suffixes of all texts are sorted in buckets, one bucket at a time, by their first 100
bytes. A suffix belongs to the bucket of the smallest hash among the short strings in these
bytes. That choice rests on content alone, so equal suffixes meet wherever they stand, and
a run of neighbouring suffixes with the same smallest hash travels as a single piece of
text instead of one record per byte. The number of buckets grows with the corpus, so the
size of a bucket does not.

Three things keep frequent passages from filling a bucket. Of equal pieces in a batch of
documents only the first travels; the others are repeats already. Hashes found very often in
a sample have the suffixes around them spread over all buckets, by the hash of their 100
bytes. And repeats are reported as spans, not byte by byte.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm import hashing as H
from claimflow.session import Workspace

#: Bytes of the short strings that choose the bucket.
SHORT = 20
#: Bytes of text whose suffixes make up a bucket.
BUCKET_BYTES = 2 << 20
#: Documents sampled to find frequent hashes, and how often these occur there. Both only affect the balance of the buckets.
SAMPLED, FREQUENT = 20_000, 20
#: A piece holds no more suffixes than this, however regular a text is.
PIECE = 1 << 15
_TEXT, _ALONE, _COPY = 0, 1, 2
_CODEC = pa.Codec("zstd", compression_level=3)
_PLACES = np.dtype([("id", "<i8"), ("version", "<i4"), ("start", "<i4"), ("size", "<i4"), ("key", "<u8"), ("itself", "?")])


def _least(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every string of ``length`` bytes the smallest hash of the short strings in it, and whether it begins with that one."""
    hashes = H.rolling_hashes(data, SHORT)
    width, count = length - SHORT + 1, len(data) - length + 1
    rows = np.full(-(-len(hashes) // width) * width, np.uint64(2 ** 64 - 1))
    rows[:len(hashes)] = hashes
    rows = rows.reshape(-1, width)
    onward = np.minimum.accumulate(rows, axis=1).ravel()
    back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:count], onward[width - 1:width - 1 + count])
    return least, hashes[:count] == least


def _pieces(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with the same smallest hash: text, first byte in the batch, number of suffixes, hash.

    The last value says whether suffixes of one piece may be equal. Then the smallest hash stands in
    the piece twice, so a suffix other than the last begins with it.
    """
    found, base = [], 0
    for block in H.blocks(texts):
        if len(block.data) >= length:
            least, leading = _least(block.data, length)
            at = np.arange(len(least))
            text = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:len(least)]
            whole = at + length <= block.offsets[text + 1]
            new = np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1])) | ((at - block.offsets[text]) % PIECE == 0)
            first = np.flatnonzero(new & whole)
            stop = np.minimum(np.append(np.flatnonzero(new), len(least))[np.cumsum(new)[first]], block.offsets[text[first] + 1] - length + 1)
            inner = np.append(0, np.cumsum(leading))
            found.append((text[first] + block.first, first + base, stop - first, least[first], inner[stop - 1] > inner[first]))
        base += len(block.data)
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, bool))
    return tuple(np.concatenate(x) for x in zip(*found))


def _spread(firsts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All integers of the ranges that begin at ``firsts``, in order."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts - (ends - sizes), sizes)


def _hashes_of_pieces(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(H.signed(_pieces(batch["text"], length)[3]))], names=["hash"])


def _deal(length: int, buckets: int, frequent: np.ndarray) -> Callable:
    """The pieces of each batch, packed per bucket: text, suffixes dealt alone, and copies of earlier pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, first, size, least, itself = _pieces(batch["text"], length)
            if not len(text):
                continue
            whole = next(H.blocks(batch["text"], 1 << 60))
            ids, versions = batch["id"].to_numpy(), batch["version"].to_numpy()
            rank = np.empty(len(ids), np.int64)
            rank[np.lexsort((versions, ids))] = np.arange(len(ids))
            order = np.lexsort((first, rank[text]))
            kind = np.full(len(text), _COPY)
            kind[order[np.unique(_hashes(whole.data, first, size, length, True)[order], return_index=True)[1]]] = _TEXT
            kind[(kind == _TEXT) & np.isin(least, frequent)] = _ALONE
            places = np.empty(len(text), _PLACES)
            places["id"], places["version"], places["start"] = ids[text], versions[text], first - whole.offsets[text]
            places["size"], places["key"], places["itself"] = size, least, itself
            alone = kind == _ALONE
            suffixes = np.repeat(places[alone], size[alone])
            suffixes["start"], suffixes["size"] = _spread(places["start"][alone], size[alone]), 1
            suffixes["key"] = _hashes(whole.data, first[alone], size[alone], length)
            dealt = {_TEXT: (places[kind == _TEXT], first[kind == _TEXT]), _ALONE: (suffixes, None), _COPY: (places[kind == _COPY], None)}
            dealt[_COPY][0]["key"] = H.mix(dealt[_COPY][0]["id"].astype(np.uint64))
            for kind, (rows, where) in dealt.items():
                bucket = (H.mix(rows["key"]) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.append(True, np.diff(bucket[order]))) if len(order) else []
                for a, b in zip(cuts, [*cuts[1:], len(order)]):
                    own = order[a:b]
                    held = b"" if where is None else _pack(whole.data[_spread(where[own], rows["size"][own] + length - 1)])
                    yield pa.RecordBatch.from_pylist([{"bucket": int(bucket[own[0]]), "kind": kind, "n": len(own),
                                                       "places": _pack_places(rows[own], kind), "held": held}], schema=_DEALT)
    return run


_DEALT = pa.schema([("bucket", pa.int32()), ("kind", pa.int32()), ("n", pa.int32()), ("places", pa.binary()), ("held", pa.binary())])


def _hashes(data: np.ndarray, first: np.ndarray, size: np.ndarray, length: int, whole: bool = False) -> np.ndarray:
    """A hash of ``length`` bytes for every suffix of the pieces, which begin in order, or one for each whole piece.

    Hashing takes many times the memory of the bytes, so it goes through a megabyte at a time.
    """
    found = [np.zeros(0, np.uint64)]
    cuts = np.flatnonzero(np.diff(first >> 20, prepend=-1))
    for i, j in zip(cuts, [*cuts[1:], len(first)]):
        begin, n = first[i:j] - first[i], size[i:j]
        part = data[first[i]:first[i] + (begin + n).max() + length - 1]
        at, stop = (begin, begin + n + length - 1) if whole else (at := _spread(begin, n), at + length)
        found.append(H.text_hashes(part, at, stop))
    return np.concatenate(found)


def _pack(data: np.ndarray) -> bytes:
    raw = data.tobytes()
    return len(raw).to_bytes(8, "little") + _CODEC.compress(raw, asbytes=True)


def _unpack(held: bytes) -> np.ndarray:
    return np.frombuffer(_CODEC.decompress(held[8:], int.from_bytes(held[:8], "little"), asbytes=True), np.uint8)


def _pack_places(rows: np.ndarray, kind: int) -> bytes:
    """Column by column and byte by byte, ids as differences, which compresses better."""
    ids = np.diff(rows["id"], prepend=np.int64(0))
    # Half a hash tells the pieces of a bucket apart well enough to leave most of them out.
    keys = rows["key"] if kind == _ALONE else rows["key"] >> np.uint64(32)
    columns = [ids, *(rows[c] for c in _PLACES.names[1:-2]), keys, rows["itself"]]
    return _pack(np.concatenate([np.ascontiguousarray(c).view(np.uint8).reshape(len(rows), -1).T.ravel() for c in columns]))


def _unpack_places(held: bytes, n: int) -> np.ndarray:
    raw, out, at = _unpack(held), np.empty(n, _PLACES), 0
    for c in _PLACES.names:
        size = n * _PLACES[c].itemsize
        out[c] = np.ascontiguousarray(raw[at:at + size].reshape(-1, n).T).view(_PLACES[c]).ravel()
        at += size
    out["id"] = np.cumsum(out["id"])
    return out


def _later(hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes, given in order of place, occurred before."""
    again = np.ones(len(hashes), bool)
    again[np.unique(hashes, return_index=True)[1]] = False
    return again


def _sort_bucket(length: int) -> Callable:
    """Spans of a bucket's suffixes whose first ``length`` bytes also start earlier."""
    def run(bucket: pa.Table) -> pa.Table:
        found = {kind: [] for kind in (_TEXT, _ALONE, _COPY)}
        texts = []
        for row in bucket.to_pylist():
            found[row["kind"]].append(_unpack_places(row["places"], row["n"]))
            if row["kind"] == _TEXT:
                texts.append(_unpack(row["held"]))
        found = {kind: np.concatenate(rows) if rows else np.empty(0, _PLACES) for kind, rows in found.items()}
        rows = found[_TEXT]
        spans = [(found[_COPY], found[_COPY]["start"], found[_COPY]["size"])]
        alone = found[_ALONE][np.lexsort([found[_ALONE][c] for c in ("start", "version", "id")])]
        alone = alone[_later(alone["key"])]
        spans.append((alone, alone["start"], alone["size"]))
        if len(rows):
            data, sizes = np.concatenate(texts), rows["size"] + length - 1
            begin = np.cumsum(sizes) - sizes
            _, which, often = np.unique(rows["key"], return_inverse=True, return_counts=True)
            # A hash that occurs in one piece only has no equal suffixes, unless the piece repeats itself.
            order = np.lexsort([rows[c] for c in ("start", "version", "id")])
            order = order[((often[which] > 1) | rows["itself"])[order]]
            rows, sizes, data = rows[order], sizes[order], data[_spread(begin[order], sizes[order])]
            again = _later(_hashes(data, np.cumsum(sizes) - sizes, rows["size"], length))
            piece = np.repeat(np.arange(len(rows)), rows["size"])
            edge = np.append(True, piece[1:] != piece[:-1]) if len(piece) else np.zeros(0, bool)
            begins = np.flatnonzero(again & (edge | ~np.append(False, again[:-1])[:len(again)]))
            ends = np.flatnonzero(again & np.append((edge | ~again)[1:], True)[:len(again)]) + 1
            offset = begins - (np.cumsum(rows["size"]) - rows["size"])[piece[begins]]
            spans.append((rows[piece[begins]], rows["start"][piece[begins]] + offset, ends - begins))
        return pa.table({
            "id": np.concatenate([r["id"] for r, _, _ in spans]), "version": np.concatenate([r["version"] for r, _, _ in spans]),
            "first": np.concatenate([a for _, a, _ in spans]).astype(np.int32),
            "stop": np.concatenate([a + n + length - 1 for _, a, n in spans]).astype(np.int32)})
    return run


def merged(spans: list[dict]) -> list[tuple[int, int]]:
    """Overlapping and touching spans joined, in order."""
    out: list[tuple[int, int]] = []
    for first, stop in sorted((s["first"], s["stop"]) for s in spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((first, stop))
    return out


def _cut(texts: pa.Array, covered: pa.Array) -> pa.Array:
    out = []
    for text, spans in zip(texts, covered):
        raw, gone, rest, at = text.as_py().encode(), merged(spans.as_py() or []), [], 0
        for first, stop in gone:
            rest.append(raw[at:first])
            at = stop
        out.append({"kept": b"".join([*rest, raw[at:]]), "removed": [{"first": a, "stop": b} for a, b in gone]})
    return pa.array(out, pa.struct([("kept", pa.binary()), ("removed", pa.list_(pa.struct([("first", pa.int32()), ("stop", pa.int32())])))]))


def _key(id_column: str, text_column: str) -> list[Column]:
    """The document's order, null before all others, and what tells texts with one id apart."""
    return [F.coalesce(F.col(id_column).cast("bigint"), F.lit(-(2 ** 63))).alias("id"), F.hash(text_column).alias("version")]


def remove_repeated_bytes(docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with ``kept``, their remaining bytes, and ``removed``, the spans of bytes taken out.

    A byte goes if any string of ``length`` bytes that holds it also starts earlier: in a
    document with a smaller id, or in the same one further ahead. Texts are judged as given, as UTF-8,
    and strings never cross documents. A text shorter than ``length`` keeps all its bytes; a null
    text has none. Null ids come first. Rows with one id are ordered by a hash of their texts,
    and rows equal in id and text count as one document. All columns are kept; those
    named ``kept`` and ``removed`` are replaced.
    """
    work = Workspace(docs.sparkSession, "repeated-bytes")
    texts = docs.select(*_key(id_column, text_column), F.coalesce(text_column, F.lit("")).alias("text"))
    count, size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    share = int(1_000_000 * min(1.0, SAMPLED / max(1, count)))
    sample = texts.filter(F.pmod(F.xxhash64("id", "version"), F.lit(1_000_000)) < share)
    frequent = sample.mapInArrow(lambda batches: _hashes_of_pieces(batches, length), "hash bigint").groupBy("hash").count().filter(
        F.col("count") >= FREQUENT).select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    buckets = 1 + (size or 0) // BUCKET_BYTES
    spans = texts.mapInArrow(_deal(length, buckets, frequent), "bucket int, kind int, n int, places binary, held binary").groupBy(
        "bucket").applyInArrow(_sort_bucket(length), "id bigint, version int, first int, stop int")
    spans = work.save(spans, "spans")
    covered = work.save(spans.groupBy("id", "version").agg(F.collect_list(F.struct("first", "stop")).alias("spans")), "covered")

    changed = H.slots(covered.select(F.xxhash64("id", "version")))
    rows = docs.select(F.struct("*").alias("row"), *_key(id_column, text_column), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = rows.withColumn("may_change", H.may_be_among(changed, F.xxhash64("id", "version")))
    cut = F.arrow_udf(_cut, "kept binary, removed array<struct<first int, stop int>>")
    found = rows.filter("may_change").join(covered.hint("merge"), ["id", "version"], "left").select("row", cut("text", "spans").alias("cut"))
    whole = rows.filter("not may_change").select("row", F.struct(
        F.col("text").cast("binary").alias("kept"), F.array().cast("array<struct<first int, stop int>>").alias("removed")).alias("cut"))
    kept = [F.col(f"row.`{c}`").alias(c) for c in docs.columns if c not in ("kept", "removed")]
    return found.union(whole).select(*kept, "cut.kept", "cut.removed")
