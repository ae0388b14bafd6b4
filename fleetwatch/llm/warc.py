"""Web archives (WARC 1.1): write captures as request, response or revisit, and metadata records; read and reassemble them.

Each record is one line of Spark's text writer, whose line separator is the record separator of the
format, so files are written, committed and retried like any other Spark output.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwatch.config import materialize, scratch_path

CRLF = "\r\n"
SEPARATOR = CRLF * 2
#: Records in one file, so that a file can be read in one task.
FILE_RECORDS = 6000
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "payload_bytes long, payload_digest string, fields map<string,string>, payload binary"
)
_HEADER = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")


def _octets(*parts) -> Column:
    return F.concat(*[(F.lit(p) if isinstance(p, str) else p).cast("binary") for p in parts])


def _record(kind: str | Column, fields: list[tuple[str, Column]], block: Column) -> Column:
    """One record; a field whose value is null is left out."""
    lines = [F.when(v.isNotNull(), F.concat(F.lit(f"{name}: "), v.cast("string"), F.lit(CRLF))) for name, v in fields]
    head = F.concat(F.lit(f"WARC/1.1{CRLF}WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind, F.lit(CRLF),
                    *[F.coalesce(x, F.lit("")) for x in lines])
    return _octets(head, "Content-Length: ", F.octet_length(block).cast("string"), SEPARATOR, block)


def write_captures(pages: DataFrame, path: str, key_col: str, url_col: str, body_col: str, least_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> None:
    """Write three records for each page to ``path``: request, response or revisit, and metadata.

    Of pages with equal bodies of at least ``least_bytes`` bytes, the one with the smallest key is a
    response and the others are revisits without a body. Smaller bodies are always responses. A null
    body is empty; a null key loses to any other; rows with equal keys and bodies get equal types.
    """
    base = pages.select(
        F.col(key_col).cast("long").alias("key"), F.regexp_replace(F.col(url_col), r"[\r\n]+", "%0A").alias("url"),
        F.coalesce(F.col(body_col), F.lit("")).cast("binary").alias("body"),
    )
    digests = base.where(F.octet_length("body") >= least_bytes).select(F.sha1("body").alias("sha"), "key")
    firsts = digests.groupBy("sha").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
    # Only repeated bodies are joined by; written first, so that Spark knows the size and broadcasts it only if small.
    firsts = materialize(firsts.select("sha", "first"), "repeated-bodies")
    marked = base.withColumn("sha", F.sha1("body")).join(firsts, "sha", "left")
    revisit = F.col("first").isNotNull() & ~F.col("key").eqNullSafe(F.col("first")) & (F.octet_length("body") >= least_bytes)

    name = lambda key, part: F.concat(F.lit(f"<urn:capture:{part}:"), F.coalesce(key.cast("string"), F.lit("none")), F.lit(">"))
    digest = F.concat(F.lit("sha1:"), _base32(F.unhex("sha")))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("body").cast("string"), F.lit(SEPARATOR))
    when, own = F.lit(date), name(F.col("key"), "response")
    host = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.lit(""))
    target = F.coalesce(F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^#]*)", 1), F.lit(""))
    records = marked.select(F.array(
        _record("request", [
            ("WARC-Record-ID", name(F.col("key"), "request")), ("WARC-Date", when), ("WARC-Target-URI", F.col("url")),
            ("WARC-Concurrent-To", own), ("Content-Type", F.lit("application/http; msgtype=request")),
        ], _octets("GET ", F.when(target == "", "/").otherwise(target), f" HTTP/1.1{CRLF}Host: ", host, SEPARATOR)),
        _record(F.when(revisit, "revisit").otherwise("response"), [
            ("WARC-Record-ID", own), ("WARC-Date", when), ("WARC-Target-URI", F.col("url")), ("WARC-Payload-Digest", digest),
            ("WARC-Refers-To", F.when(revisit, name(F.col("first"), "response"))),
            ("WARC-Profile", F.when(revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ], F.when(revisit, _octets(http)).otherwise(_octets(http, F.col("body")))),
        _record("metadata", [
            ("WARC-Record-ID", name(F.col("key"), "metadata")), ("WARC-Date", when), ("WARC-Concurrent-To", own),
            ("Content-Type", F.lit("application/warc-fields")),
        ], _octets("payload-bytes: ", F.octet_length("body").cast("string"), CRLF)),
    ).alias("records"))
    lines = records.select(F.explode("records").alias("record")).select(F.col("record").cast("string").alias("value"))
    lines.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _base32(digest: Column) -> Column:
    """RFC 4648 text of 20 bytes."""
    digits = F.concat(*[
        F.lpad(F.conv(F.hex(F.substring(digest, i, 5)), 16, 32), 8, "0") for i in (1, 6, 11, 16)
    ])
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], memoryview]]:
    """(header fields in lower case, block) of each record of one archive file, by the stated lengths."""
    at, view = 0, memoryview(data)
    while (at := data.find(b"WARC/1.", at)) >= 0:
        body = data.find(b"\r\n\r\n", at) + 4
        if body < 4:
            return
        fields = {k.decode().strip().lower(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(data, data.find(b"\r\n", at), body)}
        end = body + int(fields.get("content-length", 0))
        yield fields, view[body:end]
        at = end


def _payload(fields: dict[str, str], block: memoryview) -> memoryview:
    """The block without its HTTP header."""
    if not fields.get("content-type", "").startswith("application/http"):
        return block
    start = 0
    while (at := bytes(block[start : start + 4096]).find(b"\r\n\r\n")) < 0:
        start += 4093
        if start >= len(block):
            return block[len(block) :]
    return block[start + at + 4 :]


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, gzipped or not.

    ``payload_digest`` is the stored one for revisits and is worked out from the bytes read for all
    others. Without ``payloads``, the bytes stay in the task that reads them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data, rows = content.as_py(), []
                while data[:2] == b"\x1f\x8b":
                    data = _gunzip(data)
                for fields, block in parse_records(data):
                    kind = fields.get("warc-type")
                    body = _payload(fields, block)
                    digest = fields.get("warc-payload-digest", "").rpartition(":")[2]
                    if kind != "revisit":
                        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                    extra = {}
                    if fields.get("content-type") == "application/warc-fields":
                        extra = {k.decode(): v.decode("utf-8", "replace") for k, v in _HEADER.findall(bytes(block))}
                    rows.append((fields.get("warc-record-id"), kind, fields.get("warc-concurrent-to"), fields.get("warc-refers-to"),
                                 fields.get("warc-target-uri"), len(body), digest, list(extra.items()), bytes(body) if payloads else None))
                    if len(rows) == 1000:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(read, RECORD_SCHEMA)


def _gunzip(data: bytes) -> bytes:
    parts = []
    while data:
        unzip = zlib.decompressobj(31)
        parts.append(unzip.decompress(data))
        data = unzip.unused_data
    return b"".join(parts)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(zip(*rows), kinds)], names=names)


def assemble(records: DataFrame) -> DataFrame:
    """One nested row for each capture: its response or revisit, its request, and its metadata fields.

    Requests and metadata name their response in WARC-Concurrent-To. Where several do, the one with
    the smallest record id is taken; a response without them keeps nulls.
    """
    replies = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", F.struct("record_type", "refers_to", "target_uri", "payload_bytes", "payload_digest", "payload").alias("response")
    )
    others = records.where(F.col("record_type").isin("request", "metadata")).groupBy(F.col("concurrent_to").alias("record_id")).agg(
        F.min(F.when(F.col("record_type") == "request", F.struct("record_id", "target_uri"))).alias("request"),
        F.min_by("fields", F.when(F.col("record_type") == "metadata", F.col("record_id"))).alias("metadata"),
    )
    return replies.join(others, "record_id", "left")


def archive_round_trip(pages: DataFrame, key_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                       least_bytes: int = 0, path: str | None = None) -> DataFrame:
    """Write ``pages`` as archives, read them back and describe each capture.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the full payload, ``record_type``
    (response or revisit), ``refers_to`` (the page whose response a revisit repeats) and ``url``.
    """
    spark = pages.sparkSession
    path = path or scratch_path(spark, "warc")
    write_captures(pages, path, key_col, url_col, body_col, least_bytes)
    captures = assemble(read_records(spark, path, payloads=False))
    key = lambda c: F.regexp_extract(c, r":(-?\d+)>$", 1)
    number = lambda c: F.when(key(c) != "", key(c).cast("long"))
    return captures.select(
        number(F.col("record_id")).alias("page_id"),
        F.col("metadata")["payload-bytes"].cast("long").alias("payload_bytes"),
        "response.payload_digest", "response.record_type",
        number(F.col("response.refers_to")).alias("refers_to"), F.col("response.target_uri").alias("url"),
    )
