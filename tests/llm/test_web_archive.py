"""Web archives: exact round trips, segments, damage.  All pages are made up for the tests."""

import base64
import gzip
import hashlib
import os
import random

import pytest

from lendlake.llm import jobs, web_archive

CUT = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nhello"


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def round_trip(spark, path, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, payload binary, record string, same int")
    web_archive.write_archives(pages.repartition(3), str(path / "w"), **options)
    return {r.page_id: r for r in web_archive.read_archives(spark, str(path / "w")).collect()}


def test_payloads_come_back_whole(spark, tmp_path):
    dice = random.Random(3)
    payloads = [None, b"", b"\r\n", CUT.encode() * 30, CUT.encode() * 9000, dice.randbytes(300_000), b"0\r\n\r\n" * 5000, "é€𝄞".encode(), b"\xff\xfe\r", b"x" * 32_640]
    rows = [(i, f"http://a/{i} \r\nX: y", x, "r", i) for i, x in enumerate(payloads)]
    found = round_trip(spark, tmp_path, rows)
    for i, x in enumerate(payloads[2:], 2):
        r = found[i]
        assert (bytes(r.payload), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) == (x, len(x), sha1(x), "response", None)
        assert r.url == f"http://a/{i}%20%0D%0AX:%20y"
    assert (found[0].record_type, bytes(found[0].payload)) == ("response", b"") and (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 0, 0)


def test_equal_payloads_are_stored_once(spark, tmp_path):
    rows = [(9, None, b"same", None, 1), (4, None, b"same", None, 1), (None, None, b"same", None, 1), (5, None, b"ab", None, 1), (6, None, b"ab", None, 1)]
    found = round_trip(spark, tmp_path, rows, revisit_from=3)
    assert {k: (r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for k, r in found.items()} == {
        4: ("response", None, 4, sha1(b"same")), 9: ("revisit", 4, 4, sha1(b"same")), None: ("revisit", 4, 4, sha1(b"same")),
        5: ("response", None, 2, sha1(b"ab")), 6: ("response", None, 2, sha1(b"ab"))}
    assert round_trip(spark, tmp_path / "empty", []) == {}


def archive(path, *records):
    os.makedirs(path)
    (path / "a.warc.gz").write_bytes(b"".join(gzip.compress(x + b"\r\n\r\n") for x in records))
    return str(path)


def test_foreign_archives_and_damage(spark, tmp_path):
    page = dict(page_id=1, url="u", payload=b"abc" * 50, refers_to=None)
    parts = list(web_archive.records(page, "d", 100))
    info, plain = web_archive.record("warcinfo", {}, b"a: b"), web_archive.record("response", {"Page-ID": 2}, b"HTTP/1.1 200 OK\r\n\r\nbody")
    read = lambda name, *rows: {r.page_id: bytes(r.payload) for r in web_archive.read_archives(spark, archive(tmp_path / name, *rows)).collect()}
    assert len(parts) > 2 and read("mixed", info, *reversed(parts), plain) == {1: b"abc" * 50, 2: b"body"}
    for name, rows in {"lacking": parts[:1] + parts[2:], "unfinished": parts[:-1], "short": [plain[:-6]], "changed": [x.replace(b"abcabc", b"abcabd") for x in parts]}.items():
        with pytest.raises(Exception, match="lacks a segment|inside a record|is recorded as"):
            read(name, *rows)


def test_archived_pages_match_their_table(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "html").collect()
    payloads = {r.page_id: (r.html or "").encode() for r in pages}
    first = {}
    for i in sorted(payloads):
        first.setdefault(payloads[i], i)
    want = {(i, len(x), sha1(x), "response" if first[x] == i else "revisit", None if first[x] == i else first[x]) for i, x in payloads.items()}
    assert {tuple(r) for r in jobs.archive_pages(spark, odd).collect()} == want and len(want) == len(pages)
