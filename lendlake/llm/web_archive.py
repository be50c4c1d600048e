"""Web archives (WARC 1.1) written and read with Spark's own file formats.

A payload is stored as an HTTP response in chunked transfer framing.  A response longer than a segment
is split: its first part is the response record, the others are continuation records that name it as
their origin, and the last one tells the total length.  The reader groups segments by origin, orders them by number,
checks number and length, and takes the framing off; it never needs them in one file or in order.

Archives are gzip files of records.  Spark reads each as a stream, cut where a record seems to start; the reader trusts
only the length that a record states and joins what was cut inside of one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.session import run_folder

END, START = b"\r\n\r\n", b"WARC/1."
SEGMENT_BYTES, CHUNK_BYTES = 32_768, 8_192
BATCH_ROWS, BATCH_BYTES = 10_000, 1 << 23
RESPONSE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + END
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"
SEGMENTS = "origin string, number int, total bigint, block binary, page_id bigint, url string, payload_digest string"


ARROW = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}


def batch_of(rows: list[dict], schema: str) -> pa.RecordBatch:
    """Rows as a batch of the columns that ``schema`` declares; absent ones are null."""
    columns = [x.split() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], ARROW[kind]) for c, kind in columns], [c for c, _ in columns])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def framed(payload: bytes) -> bytes:
    """``payload`` as an HTTP response in chunked transfer framing."""
    chunks = (payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES))
    return RESPONSE + b"".join(b"%x\r\n%b\r\n" % (len(x), x) for x in chunks) + b"0" + END


def unframed(block: bytes) -> bytes:
    """The payload of an HTTP response, with or without chunked transfer framing."""
    head, _, body = block.partition(END)
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\s*$", head):
        return body
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 2 + size
        if body[at : at + 2] != b"\r\n":
            raise ValueError("a chunk is not as long as it says")
        at += 2


def record(kind: str, fields: dict[str, object], block: bytes = b"") -> bytes:
    given = {"WARC-Type": kind, **fields, "Content-Length": len(block)}
    return b"WARC/1.1\r\n" + "\r\n".join(f"{k}: {v}" for k, v in given.items() if v is not None).encode() + END + block


def records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit, a response, or a response and its continuations."""
    payload = page["payload"]
    name = lambda: f"<urn:uuid:{uuid.uuid4()}>"
    url = page["url"] and re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", page["url"])
    fields = {"WARC-Record-ID": name(), "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Page-ID": page["page_id"]}
    if page["refers_to"] is not None:
        yield record("revisit", fields | {"WARC-Profile": SAME_PAYLOAD, "Refers-To-Page-ID": page["refers_to"], "Payload-Length": len(payload)})
        return
    block = framed(payload)
    http = {"Content-Type": "application/http; msgtype=response"}
    parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    yield record("response", fields | http | ({"WARC-Segment-Number": 1} if len(parts) > 1 else {}), parts[0])
    for number, part in enumerate(parts[1:], 2):
        last = {"WARC-Segment-Total-Length": len(block)} if number == len(parts) else {}
        own = {"WARC-Record-ID": name(), "WARC-Date": date, "WARC-Segment-Origin-ID": fields["WARC-Record-ID"], "WARC-Segment-Number": number}
        yield record("continuation", own | last, part)


def write_archives(pages: DataFrame, path: str, revisit_from: int = 0, date: str = "1970-01-01T00:00:00Z", segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write every row of ``pages`` (page_id, url, payload) to archives below ``path``.

    Of equal payloads of at least ``revisit_from`` bytes, that of the smallest page_id is stored and the others refer to it; pages
    without an id are stored unless a page with one has their payload.  A null payload is empty.  Control characters and
    blanks in an url are percent-encoded."""
    spark = pages.sparkSession
    rows = pages.select("page_id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("same", F.sha2("payload", 256))
    found = rows.where(F.octet_length("payload") >= revisit_from).groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    copies = run_folder(spark, "equal-payloads")
    found.where("n > 1").drop("n").write.parquet(copies)  # read again, so that Spark knows its size before it picks the join
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    joined = rows.join(spark.read.parquet(copies), "same", "left").select("page_id", "url", "payload", refers_to)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [x for page in batch.to_pylist() for x in records(page, date, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["record"])

    made = joined.mapInArrow(run, "record binary").select(F.col("record").cast("string"))
    made.write.options(lineSep=END.decode(), compression="gzip").text(path)


def parsed(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields (names in lower case) and block of every record of a stream that was cut at ``END + START``."""
    rest = bytearray()
    for piece in pieces:
        if rest:  # the cut was inside a block
            rest += END + START + piece
        else:
            rest += piece if piece.startswith(START) else START + piece
        while rest:
            head = rest.find(END)
            lines = [] if head < 0 else bytes(rest[:head]).decode("utf-8", "replace").split("\r\n")[1:]
            fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
            end = head + len(END) + int(fields.get("content-length", 0))
            if head < 0 or end > len(rest):
                break
            yield fields, bytes(rest[head + len(END) : end])
            rest = bytearray(bytes(rest[end:]).lstrip(b"\r\n"))
    if rest:
        raise ValueError("the archive ends inside a record")


def number(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def checked(payload: bytes, stated: str | None) -> bytes:
    if stated is not None and digest(payload) != stated:
        raise ValueError(f"payload of digest {digest(payload)} is recorded as {stated}")
    return payload


def described(fields: dict[str, str]) -> dict:
    stated = fields.get("warc-payload-digest")
    return {"page_id": number(fields, "page-id"), "url": fields.get("warc-target-uri"), "payload_digest": stated and stated.removeprefix("sha1:")}


def whole_record(fields: dict[str, str], block: bytes) -> dict | None:
    """A revisit, or a response that is not segmented."""
    known, kind = described(fields), fields.get("warc-type")
    if kind == "revisit":
        return known | {"record_type": kind, "refers_to": number(fields, "refers-to-page-id"), "payload_bytes": number(fields, "payload-length")}
    if kind != "response" or "warc-segment-number" in fields:
        return None
    payload = checked(unframed(block), known["payload_digest"])
    return known | {"record_type": kind, "payload_bytes": len(payload), "payload_digest": digest(payload), "payload": payload}


def segment(fields: dict[str, str], block: bytes) -> dict | None:
    if "warc-segment-number" not in fields:
        return None
    origin = fields.get("warc-segment-origin-id", fields["warc-record-id"])
    return described(fields) | {"origin": origin, "number": number(fields, "warc-segment-number"), "total": number(fields, "warc-segment-total-length"), "block": block}


def reassembled(row: dict) -> dict:
    """The response whose segments are in ``row``; raises if one lacks or the length is not the recorded one."""
    parts = row["segments"]
    block = b"".join(x["block"] for x in parts)
    if [x["number"] for x in parts] != list(range(1, len(parts) + 1)) or len(block) != row["total"]:
        raise ValueError(f"{row['origin']} lacks a segment")
    payload = checked(unframed(block), row["payload_digest"])
    known = {k: row[k] for k in ("page_id", "url")}
    return known | {"record_type": "response", "payload_bytes": len(payload), "payload_digest": digest(payload), "payload": payload}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every response and revisit in the archives below ``path``; a revisit has no payload of its own.

    Only segments are shuffled.  Other kinds of records are passed over; damaged ones stop the job."""
    pieces = spark.read.option("lineSep", (END + START).decode()).text(path).select(F.col("value").cast("binary"))

    def read(make: Callable[[dict[str, str], bytes], dict | None], schema: str) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for fields, block in parsed(x.as_py() for batch in batches for x in batch.column(0)):
                row = make(fields, block)
                if row is not None:
                    rows.append(row)
                    size += len(block)
                if size > BATCH_BYTES or len(rows) > BATCH_ROWS:
                    yield batch_of(rows, schema)
                    rows, size = [], 0
            yield batch_of(rows, schema)

        return pieces.mapInArrow(run, schema)

    first = lambda c: F.min_by(c, "number").alias(c)  # what the first segment says of the page
    grouped = read(segment, SEGMENTS).groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("segments"), F.max("total").alias("total"), *map(first, ("page_id", "url", "payload_digest")))

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch_of([reassembled(row) for row in batch.to_pylist()], RECORDS)

    return read(whole_record, RECORDS).union(grouped.mapInArrow(assemble, RECORDS))
