"""Archives and their index: an exact round trip. All pages are made up."""

from __future__ import annotations

import hashlib

from retailscope.llm import warc
from retailscope.session import work_path

LONG = "<p>same text</p>" * 10


def test_round_trip(spark):
    rows = [(5, "https://A.example.org/x", LONG), (3, "http://b.example.com/?q=\r\n1", LONG), (9, None, LONG),
            (1, "no scheme", None), (2, "https://a.example.org/x", ""), (4, "https://\u00e9.org/\u4e2d#f", "short"),
            (6, "", "short")]
    rows += [(i, "https://one.example.org/", f"<p>{i}</p>" * 50) for i in range(100, 140)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, key string")
    archive = warc.write_archive(spark, pages, work_path(spark, "warc-test"), block_captures=4)
    found = {r.page_id: r for r in warc.lookup(archive, pages).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), found[page_id]
        revisit = html == LONG and page_id != 3
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 3) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)


def test_missing_captures_and_empty_archive(spark):
    pages = spark.createDataFrame([(1, "https://m.org/", "x")], "page_id long, url string, html string")
    archive = warc.write_archive(spark, pages, work_path(spark, "warc-test"))
    other = spark.createDataFrame([(1, "https://a.org/"), (1, "https://z.org/"), (2, "https://m.org/")],
                                  "page_id long, url string")
    assert warc.lookup(archive, other).count() == 0
    empty = warc.write_archive(spark, pages.limit(0), work_path(spark, "warc-test"))
    assert warc.lookup(empty, pages).count() == 0


def test_url_keys(spark):
    urls = spark.createDataFrame([("https://M.a.org/B?c",), ("x y",), (None,)], "url string")
    assert [r[0] for r in urls.select(warc.url_key(urls.url)).collect()] == ["org,a,m)/B?c", "x y", ""]
