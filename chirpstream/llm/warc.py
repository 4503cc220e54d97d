"""Write web pages as WARC archives and read them back.

Records are sorted by page, each is compressed by itself, and a file ends once it has reached a
size.  Pages whose payload another page repeats are stored once: the page with the largest id is
the response, the others are revisits that refer to it.  Headers and digests are made anew from the
payload, so writing the same pages again gives the same bytes.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chirpstream.llm.shards import ShardFiles, read_manifest, read_shards, write_shards
from chirpstream.llm.storage import open_folder
from chirpstream.llm.text import in_slices

#: Equal payloads of at least this many bytes are stored once.
MIN_SHARED_BYTES = 1000
ROLL_BYTES = 256 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The pages carry no time of capture; archives need one.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

READ_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string"
)


def _record_id(page_id: int | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}').urn}>"


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = UNKNOWN_DATE) -> bytes:
    """One compressed record; a revisit keeps the HTTP header, which states the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url or "", safe="%/:?#[]@!$&'()*+,;=~")),
        ("WARC-Payload-Digest", _digest(payload)),
        ("WARC-Block-Digest", _digest(block)),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
        ("Page-ID", "" if page_id is None else str(page_id)),
    ]
    if refers_to is not None:
        headers += [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", _record_id(refers_to)), ("Refers-To-Page-ID", str(refers_to))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def _writer(roll_bytes: int, date: str):
    def write(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
        files = ShardFiles(folder, ".warc.gz", roll_bytes)
        # The notes on a page's repeated payloads come just before the page itself.
        noted, originals = None, {}
        for batch in in_slices(batches):
            for row in batch.to_pylist():
                page_id = row["page_id"]
                if page_id != noted:
                    noted, originals = page_id, {}
                if row["refers_to"] is not None:
                    originals[row["digest"]] = row["refers_to"]
                    continue
                payload = (row["html"] or "").encode()
                refers_to = originals.get(hashlib.sha1(payload).hexdigest()) if originals else None
                files.write(record(page_id, row["url"], payload, refers_to, date), records=1, items=len(payload))
        yield files.manifest()

    return write


def write_archive(pages: DataFrame, folder: str, roll_bytes: int = ROLL_BYTES, date: str = UNKNOWN_DATE) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new folder and return its manifest.

    A null html is an empty payload, a null url an empty one.  Rows that repeat a page id and a
    payload are all stored in the way that page is; pages without an id are always responses.
    """
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.sha1(F.coalesce("html", F.lit(""))).alias("digest"), F.octet_length("html").alias("size")
    ).where(f"size >= {MIN_SHARED_BYTES} AND page_id IS NOT NULL")
    shared = payloads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")).where("first < refers_to")
    notes = payloads.join(shared, "digest").where("page_id < refers_to").select("page_id", "refers_to", "digest").distinct()
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html").unionByName(notes, allowMissingColumns=True)
    order = ["page_id", F.col("refers_to").isNull(), "url"]
    return write_shards(records, "page_id", order, folder, _writer(roll_bytes, date))


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def parse(stream) -> Iterator[dict]:
    """The records of an uncompressed archive stream as rows of ``READ_SCHEMA``.

    Digests are checked against the content, so a damaged archive raises an error.
    """
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:40]!r}")
        head = _headers(stream)
        block = stream.read(int(head["content-length"]))
        if _digest(block) != head["warc-block-digest"]:
            raise ValueError(f"damaged record {head['warc-record-id']}")
        http, _, payload = block.partition(b"\r\n\r\n")
        revisit = head["warc-type"] == "revisit"
        length = next(int(x.partition(b":")[2]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        stated = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
        yield {
            "page_id": int(head["page-id"]) if head["page-id"] else None,
            "url": head["warc-target-uri"],
            "record_type": head["warc-type"],
            "refers_to": int(head["refers-to-page-id"]) if revisit else None,
            "payload_bytes": length if revisit else len(payload),
            "payload_digest": stated if revisit else hashlib.sha1(payload).hexdigest(),
            "html": None if revisit else payload.decode(),
        }


def read_archive(spark: SparkSession, folder: str, with_html: bool = True) -> DataFrame:
    """The records of an archive folder; revisits have no html of their own."""
    schema = READ_SCHEMA if with_html else READ_SCHEMA.removesuffix(", html string")
    names = [part.split()[0] for part in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string()}
    arrow = pa.schema([(part.split()[0], types[part.split()[1]]) for part in schema.split(", ")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch["name"].to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, size = [], 0
                    for found in parse(stream):
                        rows.append({key: found[key] for key in names})
                        size += len(found["html"] or "") if with_html else 100
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, arrow)

    return read_shards(read_manifest(spark, folder), read, schema)
