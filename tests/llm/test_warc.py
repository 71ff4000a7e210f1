"""Archives of made-up pages."""

import base64
import gzip
import hashlib

from carbonstar.llm import warc


def test_records_come_back_and_repeats_are_revisits(spark, tmp_path):
    rows = [(5, "http://a/\r\nWARC-Type: x", "same"), (2, None, "same"), (9, "u", "same"), (3, "u", None), (4, "u", ""), (7, "ü", "é\r\n\r\n" * 50_000), (None, "u", "same"), (8, "u", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.archive_pages(pages, str(tmp_path / "a"))
    back = {r["record_id"]: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(back) == len(rows)
    for page, _, html in rows:
        data = (html or "").encode()
        r = back[f"<urn:page:{'null' if page is None else page}>"]
        assert r["payload_bytes"] == len(data)
        assert r["payload_digest"] == "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = {5: 2, 9: 2, 4: 3}.get(page)
        assert r["refers_to"] == (f"<urn:page:{first}>" if first else None)
        assert bytes(r["payload"]) == (b"" if first else data)


def test_small_payloads_are_never_revisits(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    warc.archive_pages(pages, str(tmp_path / "b"), least_bytes=3)
    types = dict(warc.read_archives(spark, str(tmp_path / "b")).select("record_id", "record_type").collect())
    assert [types[f"<urn:page:{i}>"] for i in range(1, 5)] == ["response", "response", "response", "revisit"]


def test_header_predicates_reach_the_scan_and_foreign_archives_are_read(spark, tmp_path):
    parts = []
    for i in range(40):
        body = b"payload %d" % i
        kind = "metadata" if i % 2 else "resource"
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{i}>\r\nContent-Type: text/plain\r\nContent-Length: {len(body)}\r\n\r\n"
        parts.append(head.encode() + body + b"\r\n\r\n")
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    (tmp_path / "notes.txt").write_text("not an archive")
    some = warc.read_archives(spark, str(tmp_path), record_type=["metadata"], record_id=["<urn:1>", "<urn:2>", "<urn:3>"])
    assert sorted(bytes(r["payload"]) for r in some.collect()) == [b"payload 1", b"payload 1", b"payload 3", b"payload 3"]
    assert warc.read_archives(spark, str(tmp_path), payloads=False).count() == 80


def test_no_pages(spark, tmp_path):
    warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "c"))
    assert warc.read_archives(spark, str(tmp_path / "c")).count() == 0


def test_headers_of_any_length(spark, tmp_path):
    urls = {1: "data:text/plain," + "".join(hashlib.sha256(b"%d" % i).hexdigest() for i in range(3000)), 2: "http://a/" + "b" * 16_384, 3: "u"}
    pages = spark.createDataFrame([(i, url, f"page {i}") for i, url in urls.items()], "page_id long, url string, html string")
    warc.archive_pages(pages, str(tmp_path / "d"))
    for file in (tmp_path / "d").glob("*.warc.gz"):
        (tmp_path / f"{file.stem}").write_bytes(gzip.decompress(file.read_bytes()))
    for folder in (tmp_path / "d", tmp_path):
        found = warc.read_archives(spark, str(folder)).select("record_id", "target_uri", "payload").collect()
        assert {(r[0], r[1], bytes(r[2])) for r in found} == {(f"<urn:page:{i}>", url, b"page %d" % i) for i, url in urls.items()}
