"""Web archives: writing pages as WARC records, and reading records back with their segments joined.

A response holds the page in chunked transfer framing. A long block is cut into segments: a first
record, then continuation records that name it as their origin. A page whose payload another page
already holds is written as a revisit without a payload. A reader groups the segments by origin, orders
them by number, checks the total length and takes the framing off.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aquaspark.session import new_output_dir

#: Longest block of one record; a longer one goes on in continuation records.
SEGMENT_BYTES = 32_768
CHUNK_BYTES = 8192
#: Records of about so many bytes are passed on together.
WRITTEN_BYTES = 8_000_000
#: Equal payloads of at least so many bytes are stored once.
REVISIT_BYTES = 1000
_END = "\r\n\r\n"
_BASE32_SHA1 = re.compile("sha1:[A-Za-z2-7]{32}")
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def chunked(payload: bytes, chunk_bytes: int = CHUNK_BYTES) -> bytes:
    parts = [payload[i:i + chunk_bytes] for i in range(0, len(payload), chunk_bytes)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload without its framing; ValueError if the framing is broken or incomplete."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        n, at = int(body[at:end].partition(b";")[0], 16), end + 2
        if not n:
            return b"".join(parts)
        if body[at + n:at + n + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[at:at + n])
        at += n + 2


def record(headers: dict[str, object], block: bytes) -> bytes:
    """One record without the two line breaks that end it. Line breaks in header values become blanks."""
    lines = [f"{k}: {' '.join(str(v).split())}" for k, v in (headers | {"Content-Length": len(block)}).items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block


def page_records(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                 segment_bytes: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page: a revisit, or a response in as many segments as it needs."""
    origin = f"<urn:uuid:{uuid.uuid4()}>"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    same = {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": url or "about:blank", "WARC-Payload-Digest": digest, "X-Page-ID": page_id}
    if refers_to is not None:
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": origin, "WARC-Profile": _SAME, "X-Refers-To-Page-ID": refers_to, **same},
                     b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield record({"WARC-Type": "response", "WARC-Record-ID": origin, "WARC-Segment-Number": 1 if len(parts) > 1 else None, **same}, parts[0])
    for n, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if n == len(parts) else {}
        yield record({"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Segment-Origin-ID": origin,
                      "WARC-Segment-Number": n, "WARC-Date": same["WARC-Date"], "WARC-Target-URI": same["WARC-Target-URI"], **last}, part)


def write_archive(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write ``page_id``, ``url`` and ``html`` as gzipped WARC files, one for each task.

    A null ``html`` is an empty payload. Of equal payloads of at least ``revisit_bytes``, the page with the largest
    id keeps it; of rows that share this id too, every one keeps it.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    # Short payloads get keys of their own, so that they spread over all tasks.
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn(
        "digest", F.when(F.octet_length("payload") >= revisit_bytes, F.sha1("payload")).otherwise(F.concat_ws(":", F.lit("short"), "page_id", "url")))
    holders = rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(
        F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting, size = [], 0
            for page_id, url, payload, holder in zip(batch["page_id"], batch["url"], batch["payload"], batch["holder"], strict=True):
                page_id, holder = (None if pd.isna(x) else int(x) for x in (page_id, holder))
                waiting.extend(page_records(page_id, url, bytes(payload), None if holder == page_id else holder, segment_bytes))
                size += len(payload)
                if size > WRITTEN_BYTES:
                    yield pd.DataFrame({"record": waiting})
                    waiting, size = [], 0
            yield pd.DataFrame({"record": waiting})

    (rows.join(holders, "digest", "left").select("page_id", "url", "payload", "holder").mapInPandas(write, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", _END).option("compression", "gzip").text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers by lower-case name, block)`` of every record of an unpacked WARC file."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        if at > len(content):
            raise ValueError("the file ends within a record")
        yield headers, content[end + 4:at]


_RECORD = ("page_id long, record_type string, refers_to long, digest string, origin string, segment int, total long, block binary")
_PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The pages of gzipped WARC files: payload, its length and SHA-1, record type, and for a revisit the
    page that holds the payload.

    Only pages in several segments are shuffled. A missing segment, a wrong total length, broken framing or
    another SHA-1 than the record's ends the job with ValueError. Archives from elsewhere can be read as well: records of other types, such as
    ``warcinfo`` and ``request``, are skipped, page numbers are null, and what a revisit doesn't say of its payload is null too.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import gzip

        number = lambda text: None if text is None else int(text)
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for h, block in parse_records(gzip.decompress(content)):
                    if h["warc-type"] not in ("response", "revisit", "continuation"):
                        continue
                    rows.append((number(h.get("x-page-id")), h["warc-type"], number(h.get("x-refers-to-page-id")), h.get("warc-payload-digest"),
                                 h.get("warc-segment-origin-id", h["warc-record-id"]), number(h.get("warc-segment-number")),
                                 number(h.get("warc-segment-total-length")), block))
                    if len(rows) == 500:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                yield pd.DataFrame(rows, columns=names)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples():
                if pd.notna(r.total) and r.total != len(r.block) or r.segments != r.last:
                    raise ValueError(f"segments of {r.origin} are missing")
                block = bytes(r.block)
                http, _, body = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
                fields = {k.strip().lower(): v.strip().lower() for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")[1:])}
                digest = base64.b32decode(r.digest[5:].upper()).hex() if isinstance(r.digest, str) and _BASE32_SHA1.fullmatch(r.digest) else None
                if r.record_type == "revisit":
                    size = fields.get(b"content-length")
                    out.append((r.page_id, size and int(size), digest, "revisit", r.refers_to, None))
                    continue
                payload = unchunked(body) if fields.get(b"transfer-encoding") == b"chunked" else body
                own = hashlib.sha1(payload).hexdigest()
                if own != (digest or own):
                    raise ValueError(f"the payload of {r.origin} has another digest")
                out.append((r.page_id, len(payload), own, "response", None, payload))
            yield pd.DataFrame(out, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])

    names = [c.split()[0] for c in _RECORD.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInPandas(parse, _RECORD)
    whole = records.where("segment is null").withColumns({"segments": F.lit(1), "last": F.lit(1)}).drop("segment")
    ordered = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = records.where("segment is not null").groupBy("origin").agg(
        *[F.max(c).alias(c) for c in ("page_id", "refers_to", "digest")], F.max(F.when(F.col("segment") == 1, F.col("record_type"))).alias("record_type"),
        F.coalesce(F.max("total"), F.lit(-1)).alias("total"), F.count(F.lit(1)).cast("int").alias("segments"), F.max("segment").alias("last"), ordered.alias("parts"),
    ).withColumn("block", F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["block"]))).drop("parts")
    return whole.unionByName(joined).mapInPandas(decode, _PAGE)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write the pages as an archive in the cluster's shared folder and read them back, without payloads."""
    path = new_output_dir(pages.sparkSession, "warc")
    write_archive(pages, path)
    return read_archive(pages.sparkSession, path).drop("payload")
