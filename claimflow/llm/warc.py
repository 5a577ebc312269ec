"""Web pages as WARC archives with an index, and selected records read back by byte ranges.

Each task writes its pages to an archive of its own, every record compressed by itself,
and returns one index row per record: file, offset, length, URL and payload digest. The index is a table that Spark
commits, so a task that is lost and run again leaves an archive that no row names,
never a record twice. Readers start from the index: they sort the wanted records by
place, join neighbours into one byte range, and fetch only those ranges.

Of pages with equal payloads, that with the smallest id is stored in full; the others
are revisit records, which hold the HTTP header and name the stored one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.session import Workspace

INDEX = ("page_id bigint, url string, file string, offset bigint, length bigint, payload_digest string, "
         "record_type string, refers_to bigint")
RECORDS = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")
REVISIT_PROFILE = "http://netpreservefoundation.org/warc/1.1/revisit/identical-payload-digest"
GAP_BYTES, RANGE_BYTES, TASK_BYTES = 1 << 16, 1 << 23, 1 << 25


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", uri))


def digest_of(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}>"


def _number(name: str | None) -> int | None:
    text = (name or "").strip("<>").rpartition(":")[2]
    return int(text) if text else None


def _headers(lines: dict[str, object]) -> bytes:
    return "".join(f"{k}: {v}\r\n" for k, v in lines.items() if v is not None).encode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One record: a response with its payload, or a revisit with the HTTP header alone."""
    block = b"HTTP/1.1 200 OK\r\n" + _headers(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}) + b"\r\n"
    if refers_to is None:
        block += payload
    target = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    head = _headers({
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _name(page_id),
        "WARC-Date": date, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": None if refers_to is None else _name(refers_to),
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)})
    return b"WARC/1.1\r\n" + head + b"\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The headers, HTTP headers and payload of one record."""
    def fields(text: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    head, _, rest = data.partition(b"\r\n\r\n")
    headers = fields(head)
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, fields(http), payload


def _write(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, store, out, offset = TaskContext.get(), None, None, 0
        uri = f"{folder}/pages-{task.partitionId():05d}-{task.taskAttemptId()}-{uuid.uuid4().hex[:8]}.warc.gz"
        try:
            for batch in batches:
                if out is None:
                    store, path = _open(uri)
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(path, compression=None)
                rows = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = (html or "").encode()
                    digest = digest_of(payload)
                    data = gzip.compress(record(page_id, url, payload, digest, refers_to, date), 3, mtime=0)
                    out.write(data)
                    rows.append((page_id, url, uri, offset, len(data), digest,
                                 "response" if refers_to is None else "revisit", refers_to))
                    offset += len(data)
                if rows:
                    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                     names=[x.split()[0] for x in INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()
    return run


def write_archives(pages: DataFrame, work: Workspace, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page of ``pages (page_id, url, html)`` and return the committed index.

    Pages with equal payloads of at least ``least_bytes`` share one stored copy. A null
    html is an empty payload; a null url leaves out the target header. Rows that repeat
    the smallest page id of their payload are all stored in full. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", html.alias("html"),
                         F.sha1(html.cast("binary")).alias("digest"))
    shared = (named.filter(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1 and stored is not null"))
    shared = work.save(shared.drop("n"), "shared-payloads")
    planned = named.join(shared, "digest", "left").select(
        "page_id", "url", "html", F.expr("if(page_id = stored, null, stored)").alias("refers_to"))
    return work.save(planned.mapInArrow(_write(f"{work.root}-archives", date), INDEX), "index")


def _read(with_payload: bool):
    def fetch(group: list[dict], files: dict) -> Iterator[tuple]:
        uri, start = group[0]["file"], group[0]["offset"]
        if uri not in files:
            for opened in files.values():
                opened.close()
            files.clear()
            store, path = _open(uri)
            files[uri] = store.open_input_file(path)
        data = files[uri].read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
        for row in group:
            at = row["offset"] - start
            headers, http, payload = parse(gzip.decompress(data[at:at + row["length"]]))
            kind, digest = headers["WARC-Type"], headers["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind == "response" and digest_of(payload) != digest:
                raise ValueError(f"damaged record at {row['offset']} of {uri}")
            yield (_number(headers["WARC-Record-ID"]), row["url"], kind, _number(headers.get("WARC-Refers-To")),
                   int(http["Content-Length"]), digest, payload if with_payload and kind == "response" else None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict = {}
        types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())

        def batch_of(group):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*fetch(group, files)), types)],
                                              names=[x.split()[0] for x in RECORDS.split(", ")])
        group: list[dict] = []
        for batch in batches:
            for row in batch.to_pylist():
                if group and (row["file"] != group[0]["file"]
                              or row["offset"] > group[-1]["offset"] + group[-1]["length"] + GAP_BYTES
                              or row["offset"] + row["length"] - group[0]["offset"] > RANGE_BYTES):
                    yield batch_of(group)
                    group = []
                group.append(row)
        if group:
            yield batch_of(group)
    return run


def read_records(selected: DataFrame, with_payload: bool = True) -> DataFrame:
    """Fetch the records that the index rows ``selected`` name, and check each payload's digest.

    ``payload_bytes`` is the full payload's size for revisits too. A revisit has no
    payload of its own: it stands in the record of page ``refers_to``.
    """
    total = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(selected.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    placed = selected.select("file", "offset", "length", "url").repartitionByRange(tasks, "file", "offset")
    return placed.sortWithinPartitions("file", "offset").mapInArrow(_read(with_payload), RECORDS)
