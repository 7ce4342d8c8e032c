"""Web captures in WARC files: writing them, and assembling them from their records again.

A capture is three records: the request, the response (or a revisit, when an
equal payload is already archived) and metadata. The request and the metadata
name the response in WARC-Concurrent-To, wherever in the archive they stand.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PAGES_PER_FILE = 2_000
GZIP = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, http_length long, fields map<string,string>, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32."""
    digest = F.sha1(data)
    # 5 hex digits are 20 bits, which are 4 base32 digits.
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*lines: str | Column) -> Column:
    """Header lines; those that are null are left out."""
    return F.concat_ws("\r\n", *(F.lit(x) if isinstance(x, str) else x for x in lines), F.lit(""))


def _field(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def _urn(kind: str, digest: Column) -> Column:
    """A record id that a retried task makes again."""
    x = F.md5(F.concat(F.lit(kind), digest))
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *(F.substring(x, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12)))), F.lit(">"))


def write_captures(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC/1.1 files into the new folder ``path``.

    The payload is the html in UTF-8; null counts as empty. Of pages with equal
    payloads of at least ``least_bytes``, the one with the largest page_id is a
    response and the others are revisits that refer to it, without the payload.
    Rows that are equal in page_id and html are one capture.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    clean = F.regexp_replace(F.coalesce(F.col("url"), F.lit("")), r"[\x00-\x20]", "")
    rows = pages.select("page_id", clean.alias("url"), html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("bytes"))
    own = _urn("response", F.concat_ws("|", F.coalesce(F.col("page_id").cast("string"), F.lit("")), "digest"))
    last = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("page_id"), F.count("*").alias("n")).where("n > 1")
    last = last.select("digest", own.alias("response"))
    rows = rows.withColumn("id", own).join(last, "digest", "left").withColumn("revisit", F.coalesce(F.col("response") != F.col("id"), F.lit(False)))

    def record(kind: Column, id_: Column, mime: str, block: Column, *more: Column, end: str = "\r\n\r\n") -> Column:
        head = _lines("WARC/1.1", _field("WARC-Type", kind), _field("WARC-Record-ID", id_), f"WARC-Date: {date}", _field("WARC-Target-URI", F.col("url")), *more, f"Content-Type: {mime}", _field("Content-Length", F.octet_length(block).cast("string")))
        return F.concat(head, F.lit("\r\n"), block, F.lit(end))

    host = F.coalesce(F.parse_url(F.when(F.col("url").rlike(r"^https?://[\w.:-]+(/[\w/.-]*)?$"), F.col("url")), F.lit("HOST")), F.lit(""))
    target = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    target = F.when(target.startswith("/"), target).otherwise(F.concat(F.lit("/"), target))
    request = F.concat(_lines(F.concat(F.lit("GET "), target, F.lit(" HTTP/1.1")), _field("Host", host)), F.lit("\r\n"))
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", _field("Content-Length", F.col("bytes").cast("string"))), F.lit("\r\n"))
    together = _field("WARC-Concurrent-To", F.col("id"))
    text = F.concat(
        record(F.lit("request"), _urn("request", F.col("id")), "application/http; msgtype=request", request, together),
        record(
            F.when(F.col("revisit"), "revisit").otherwise("response"), F.col("id"), "application/http; msgtype=response",
            F.when(F.col("revisit"), http).otherwise(F.concat(http, "html")),
            _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
            F.when(F.col("revisit"), _field("WARC-Refers-To", F.col("response"))),
            F.when(F.col("revisit"), F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        ),
        record(F.lit("metadata"), _urn("metadata", F.col("id")), "application/warc-fields", _lines(_field("page-id", F.col("page_id").cast("string"))), together, end="\r\n\r"),
    )
    # The writer ends each row with the newline that the last record lacks.
    writer = rows.select(text.alias("text")).write.option("compression", "gzip").option("lineSep", "\n")
    writer.option("maxRecordsPerFile", PAGES_PER_FILE).text(path)


def _headers(data: memoryview | bytes) -> dict[str, str]:
    lines = bytes(data).decode("utf-8", "replace").split("\r\n")
    return {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}


def unpacked(data: bytes) -> bytes:
    """The content of a gzipped file, with one member for the file or one a record; other data as it is.

    A damaged member gives what can be read of it, and the next one is looked for.
    """
    parts = []
    while data.startswith(GZIP):
        member = zlib.decompressobj(31)
        try:
            for at in range(0, len(data), 1 << 16):
                parts.append(member.decompress(data[at : at + (1 << 16)]))
                if member.eof:
                    data = member.unused_data + data[at + (1 << 16) :]
                    break
            else:
                break
        except zlib.error:
            data = data[data.find(GZIP, 1) :] if data.find(GZIP, 1) > 0 else b""
            parts.append(b"\n")
    return b"".join(parts) if parts else data


def _complete(data: bytes, after: int) -> bool:
    """Whether a record can end at ``after``: blank lines and another record follow, or nothing."""
    return 0 <= after <= len(data) and (after == len(data) or data[after : after + 4] == b"\r\n\r\n"[: len(data) - after])


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of one WARC file, by their Content-Length.

    After a damaged record, whose length is missing or doesn't lead to the next
    record, reading goes on at the next line that starts one.
    """
    at = 0 if data.startswith(b"WARC/") else data.find(b"\nWARC/") + 1 or -1
    while 0 <= at < len(data):
        end = data.find(b"\r\n\r\n", at)
        if end < 0:
            return
        head = _headers(data[at:end])
        length = head.get("content-length", "")
        after = end + 4 + int(length) if length.isdigit() else -1
        if not _complete(data, after):
            at = data.find(b"\nWARC/", at) + 1 or -1
            continue
        block = data[end + 4 : end + 4 + int(length)]
        kind, http, fields, payload = head.get("warc-type"), {}, {}, None
        if kind in ("response", "revisit", "request"):
            top, _, payload = block.partition(b"\r\n\r\n")
            http = _headers(top)
        elif kind == "metadata":
            fields = _headers(block)
        size = http.get("content-length", "")
        yield {
            "record_id": head.get("warc-record-id"), "record_type": kind, "concurrent_to": head.get("warc-concurrent-to"), "refers_to": head.get("warc-refers-to"),
            "target_uri": head.get("warc-target-uri"), "date": head.get("warc-date"), "payload_digest": head.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "http_length": int(size) if size.isdigit() else None, "fields": fields, "payload": payload if kind == "response" else None,
        }
        at = data.find(b"WARC/", after)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"http_length": pa.int64(), "fields": pa.map_(pa.string(), pa.string()), "payload": pa.binary()}
    names = [x.split()[0] for x in RECORD.split(", ")]

    def batch(rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([list(r[n].items()) if n == "fields" else r[n] for r in rows], kinds.get(n, pa.string())) for n in names], names)

    for files in batches:
        for content in files["content"]:
            rows, size = [], 0
            for row in parse_records(unpacked(content.as_py())):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size > 8 << 20 or len(rows) >= 3_000:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the WARC files in the folder ``path``."""
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_parse, RECORD)


def assemble(records: DataFrame) -> DataFrame:
    """Put the records of each capture together.

    Returns one nested row per response or revisit: ``capture`` (that record),
    ``request`` and ``metadata`` (the records concurrent to it; null where the
    archive has none, and one of them where it has several).
    """
    nest = F.struct("record_id", "date", "fields")
    main = records.where("record_type in ('response', 'revisit')")
    main = main.select("record_id", F.struct(*(c for c in records.columns if c not in ("concurrent_to", "fields"))).alias("capture"))
    for kind in ("request", "metadata"):
        # A map can't be compared, so the record with the least id stands for several.
        part = records.where((F.col("record_type") == kind) & F.col("concurrent_to").isNotNull())
        part = part.groupBy(F.col("concurrent_to").alias("record_id")).agg(F.min_by(nest, "record_id").alias(kind))
        main = main.join(part, "record_id", "left")
    return main.drop("record_id")
