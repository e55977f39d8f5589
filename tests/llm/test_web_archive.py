import glob
import gzip
import hashlib
import os

import pytest

from revlens.llm import queries, web_archive
from revlens.llm.scratch import scratch_path


def expected(pages):
    first = {}
    for page_id, _, html in pages:
        if page_id is not None:
            first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = []
    for page_id, _, html in pages:
        data = (html or "").encode()
        again = len(data) >= 100 and first.get(html) is not None and first[html] != page_id
        out.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response", first[html] if again else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1", "odd"])
def test_round_trip_of_all_pages(spark, data_root, size):
    folder = os.path.join(data_root, size)
    pages = [tuple(r) for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html").collect()]
    assert sorted((tuple(r) for r in queries.archived_pages(spark, folder).collect()), key=str) == expected(pages)


def test_odd_pages_and_look_up_by_byte_range(spark, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_CAPTURES", 3)
    long_page = "<p>é\r\n\r\n" * 20_000
    pages = [(1, "http://a.example.org/x?q=1", long_page), (2, "http://b.example.org/", long_page), (2, "http://b.example.org/", long_page), (3, None, None),
             (None, "http://a.example.org/x?q=1", "short"), (4, "not a url\r\nX: y", ""), (5, "http://[bad", "z" * 100), (6, "http://c.example.org", "z" * 100)]
    pages += [(i, "http://hot.example.org/", f"page {i}") for i in range(10, 20)]
    frame = spark.createDataFrame([(*p, "kept") for p in pages], "page_id long, url string, html string, digest string")
    root = scratch_path(spark, "archive")
    web_archive.write_archives(frame, f"{root}/warc")
    web_archive.build_index(spark, f"{root}/warc", f"{root}/index")
    got = web_archive.indexed_captures(spark, f"{root}/index").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected(pages)
    assert {c["payload"] for c in web_archive.look_up(spark, f"{root}/index", "http://A.example.org/x?q=1")} == {long_page.encode(), b"short"}
    assert sorted(c["payload"] for c in web_archive.look_up(spark, f"{root}/index", "http://hot.example.org/")) == [f"page {i}".encode() for i in range(10, 20)]
    assert web_archive.look_up(spark, f"{root}/index", "http://nobody.example.org/") == []
    archive = max(glob.glob(f"{root.removeprefix('file://')}/warc/part-*"), key=os.path.getsize)
    assert gzip.open(archive).read().startswith(b"WARC/1.1\r\n")


def test_no_pages(spark):
    root = scratch_path(spark, "archive")
    web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{root}/warc")
    web_archive.build_index(spark, f"{root}/warc", f"{root}/index")
    assert web_archive.indexed_captures(spark, f"{root}/index").count() == 0
