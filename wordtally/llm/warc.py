"""WARC archives: write pages as records and read records back whole.

A page is an HTTP response in chunked transfer framing.  Blocks longer than a
segment are cut: the first part keeps the record's type, the others are
continuation records that name it.  Reading groups continuation records by
the record they continue, orders them by segment number, checks the total
length and undoes the chunked framing.  Pages whose payload another record
already holds are written as revisits of it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordtally.session import materialize, new_work_dir, ship_by_value
from wordtally.sources.tables import read_table

ship_by_value(__name__)

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
ARCHIVE_RECORDS = 4096
BATCH_BYTES = 8 << 20
RECORD_END = "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_FIELDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
                 "origin_id string, segment int, total_length long, block binary")


def digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a chunked body; extensions after a chunk's size are skipped."""
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        if len(body) < line + 4 + size:
            raise ValueError("a chunk is cut short")
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size


def record(fields: dict[str, object], block: bytes) -> bytes:
    """One WARC record without the two line breaks that end it."""
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str,
                 segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a response in segments, or a revisit without payload."""
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url) if url else None
    shared = {"WARC-Date": date, "WARC-Target-URI": uri, "Content-Type": "application/http; msgtype=response"}
    first = shared | {"WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        block = f"{head}Content-Length: {len(payload)}\r\n\r\n".encode()
        yield record({"WARC-Type": "revisit", "WARC-Record-ID": record_id} | first
                     | {"WARC-Refers-To": refers_to, "WARC-Profile": PROFILE}, block)
        return
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    starts = range(0, len(block), segment_bytes)
    for number, start in enumerate(starts, 1):
        fields = {"WARC-Type": "response", "WARC-Record-ID": record_id} | first
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"{record_id[:-1]}:{number}>"} | shared
            fields["WARC-Segment-Origin-ID"] = record_id
        if len(starts) > 1:
            fields["WARC-Segment-Number"] = number
            if number == len(starts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield record(fields, block[start:start + segment_bytes])


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every row of ``pages`` to gzip-compressed WARC files in the new folder ``path``.

    Among equal payloads of at least ``least_revisit_bytes`` the row with the
    smallest id is the response and the others revisit it; of repeated rows
    exactly one is the response.  A null text is an empty payload; a null id
    comes after all others.  The list of revisits is written first, so its
    size is known when it meets the pages and a short list moves to them.
    """
    rows = materialize(pages.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("sort"),
        F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
        .withColumn("digest", F.sha1("payload")).withColumn("size", F.length("payload").cast("long")), "pages-to-archive")
    rank = F.struct(F.col("sort").isNull().alias("no_id"), "sort", "row", "id")
    light = rows.select("row", "digest", rank.alias("rank")).where(F.col("size") >= least_revisit_bytes)
    firsts = light.groupBy("digest").agg(F.min("rank").alias("first"))
    revisits = materialize(light.join(firsts, "digest").where(F.col("rank.row") != F.col("first.row")).select(
        "row", F.concat(F.lit("<urn:page:"), F.coalesce("first.id", F.lit("")), F.lit(":"), "first.row", F.lit(">")).alias("refers_to")),
        "revisits")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for row, name, url, payload, refers_to in zip(*(batch.column(c) for c in range(5))):
                record_id = f"<urn:page:{name.as_py() or ''}:{row}>"
                for data in page_records(record_id, url.as_py(), payload.as_py(), refers_to.as_py(), date, segment_bytes):
                    found.append(data)
                    size += len(data)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])
                    found, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["value"])

    (rows.join(revisits, "row", "left").select("row", "id", "url", "payload", "refers_to")
     .mapInArrow(build, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path))


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, compressed or not, in the order of ``RECORD_FIELDS``."""
    stream = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    with io.BufferedReader(stream, 1 << 16) as file:
        while line := file.readline():
            if not line.startswith(b"WARC/"):
                continue  # the blank lines between records
            fields = {}
            while (line := file.readline().strip()):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            found = fields.get("warc-payload-digest")
            yield (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"),
                   fields.get("warc-refers-to"), found and found.partition(":")[2], fields.get("warc-segment-origin-id"),
                   number and int(number), total and int(total), file.read(int(fields["content-length"])))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, segments apart (see ``RECORD_FIELDS``)."""
    schema = spark.createDataFrame([], RECORD_FIELDS).schema
    names = schema.names

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()]

        def batch_of(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for row in parse_records(content.as_py()):
                    rows.append(row)
                    size += len(row[-1]) + 500
                    if size > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)


def open_response(blocks: list[bytes], total: int | None) -> tuple[bytes | None, int | None, str | None]:
    """``(payload, payload_bytes, problem)`` of a record's segments in order."""
    block = b"".join(blocks)
    if total is not None and total != len(block):
        return None, None, f"{len(block)} of {total} bytes found"
    head, _, body = block.partition(b"\r\n\r\n")
    fields = dict(re.findall(rb"(?m)^([^:\r\n]+):[ \t]*([^\r\n]*)", head.lower()))
    try:
        if b"chunked" in fields.get(b"transfer-encoding", b""):
            body = unchunked(body)
        size = int(fields.get(b"content-length", len(body)))
    except ValueError as error:
        return None, None, str(error)
    return body, size, None


def read_pages(records: DataFrame) -> DataFrame:
    """``(record_id, record_type, target_uri, refers_to, payload_digest, payload_bytes, payload, problem)``.

    One row per response or revisit, continuation records joined to the
    record they continue.  ``problem`` says why a record could not be read
    whole; its payload is null then.  A revisit has no payload of its own, and
    its size and digest are those of the payload it refers to.
    """
    pages = records.where("record_type IN ('response', 'revisit', 'continuation')")
    part = F.struct(F.coalesce("segment", F.lit(1)).alias("segment"), "block", "total_length", "record_type",
                    "target_uri", "refers_to", "payload_digest")
    single = pages.where("segment IS NULL").select("record_id", F.array(part).alias("parts"))
    joined = (pages.where("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("record_id"))
              .agg(F.array_sort(F.collect_list(part)).alias("parts")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, parts in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = parts.as_py()
                first, last = parts[0], parts[-1]
                payload, size, problem = open_response([p["block"] for p in parts], last["total_length"])
                if [p["segment"] for p in parts] != list(range(1, len(parts) + 1)) or (
                        len(parts) > 1 and last["total_length"] is None):
                    payload, size, problem = None, None, "a segment is missing"
                whole = first["record_type"] == "response" and payload is not None
                found = digest(payload) if whole else first["payload_digest"]
                if whole and first["payload_digest"] and found != first["payload_digest"]:
                    problem = "the payload does not match its digest"
                rows.append((name, first["record_type"], first["target_uri"], first["refers_to"], found, size,
                             payload if whole else None, problem))
            kinds = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], [
                "record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload", "problem"])

    return single.unionByName(joined).mapInArrow(read, "record_id string, record_type string, target_uri string, "
                                                 "refers_to string, payload_digest string, payload_bytes long, "
                                                 "payload binary, problem string")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold: one row per page, read back from the files."""
    path = new_work_dir(spark, "archives") + "/warc"
    write_archives(read_table(spark, data_dir, "pages"), path)
    number = r"<urn:page:(-?\d+):"
    found = read_pages(read_records(spark, path))
    return found.select(
        F.expr(f"try_cast(regexp_extract(record_id, r'{number}', 1) AS bigint)").alias("page_id"), "payload_bytes",
        "payload_digest", "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, r'{number}', 1) AS bigint)").alias("refers_to"), "problem")
