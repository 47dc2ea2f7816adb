"""Address verdicts and derived records of made-up web pages."""

import gzip
import json
import time
from pathlib import Path

import pytest

from cellcast.llm.components import connected_components
from cellcast.llm.url_filter import judge_urls
from cellcast.llm.warc import derived_records, digest, plain_text, write_records

SCHEMA = "page_id long, url string, html string, host int, block string"
RULES = [("block", "bad.org", "/"), ("allow", "ok.bad.org", "/"), ("block", "net", "/x/")]


def test_blocks_reach_aliases(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    rows = [
        (1, "http://bad.org/a", "", 0, ""),
        (2, "https://copy.io/a?utm_source=x", canonical("http://bad.org/a"), 0, ""),
        (3, "http://far.io/", '<meta http-equiv="refresh" content="0; url=https://copy.io/a">', 0, ""),
        (4, "http://ok.bad.org/a", canonical("http://bad.org/a"), 0, ""),
        (5, "http://free.io/a", canonical("/b"), 0, ""),
        (6, "HTTP://Sub.NET/x/1?q#f", None, 0, ""),
        (7, None, canonical("http://bad.org/a"), 0, ""),
        (8, "no address", "", 0, ""),
        (9, "http://moved.io/1", "", 0, ""),
    ]
    pages = spark.createDataFrame(rows, SCHEMA)
    redirects = spark.createDataFrame([("http://moved.io/1", "http://far.io"), (None, "http://x.io")], "url string, target string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, redirects=redirects).collect()}
    assert got == {
        1: ("bad.org", "/a", "bad.org/", "block"), 2: ("copy.io", "/a", None, "block"), 3: ("far.io", "/", None, "block"),
        4: ("ok.bad.org", "/a", "ok.bad.org/", "allow"), 5: ("free.io", "/a", None, "allow"), 6: ("sub.net", "/x/1", "net/x/", "block"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("moved.io", "/1", None, "block")}
    assert judge_urls(pages.where("page_id < 0"), RULES).count() == 0


def test_blocks_of_addresses_that_are_no_pages(spark):
    canonical = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([(1, "http://copy.io/a", canonical("http://bad.org/a"), 0, ""), (2, "http://copy.io/b", canonical("http://ok.bad.org/b"), 0, ""),
                                   (3, "http://copy.io/c", "", 0, "")], SCHEMA)
    redirects = spark.createDataFrame([("http://x.net/x/1", "http://copy.io/c")], "url string, target string")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, RULES, redirects=redirects).collect()}
    assert got == {1: (None, "block"), 2: (None, "allow"), 3: (None, "block")}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 10 for i in range(10, 61)} | {i: 100 for i in range(100, 150)}


def test_derived_records(spark, tmp_path):
    html = "<html lang='en'><head><title>A &amp; B</title></head><body><p>One <b>two</b></p><script>x()</script><a href='/c'>é</a></body></html>"
    pages = spark.createDataFrame([(1, "http://a.io/", html, 0, "x"), (2, None, None, 0, None)], SCHEMA)
    records = derived_records(pages)
    got = {(r.page_id, r.record_type): r for r in records.collect()}
    assert len(got) == 4
    text, meta = got[1, "conversion"], got[1, "metadata"]
    assert text.block == "One two\né"
    assert text.refers_to == meta.refers_to and text.source_digest == digest(html.encode())
    said = json.loads(meta.block)
    assert (said["title"], said["language"], said["links"]) == ("A & B", "en", [{"tag": "a", "url": "/c"}])
    assert got[2, "conversion"].block == ""

    write_records(records, str(tmp_path / "out"))
    data = b"".join(gzip.decompress(p.read_bytes()) for p in sorted(Path(tmp_path / "out").glob("*.gz")))
    blocks = []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        assert head.startswith(b"WARC/1.0\r\n")
        size = next(int(x.split(b": ")[1]) for x in head.split(b"\r\n") if x.startswith(b"Content-Length"))
        blocks.append(data[:size].decode())
        assert data[size:size + 4] == b"\r\n\r\n"
        data = data[size + 4:]
    assert sorted(blocks) == sorted(r.block for r in got.values())


@pytest.mark.parametrize("part", ["<script ", "<!-- ", "<a ", "<a href='", "<head>", "<title>", "<html ", "<div ", "&#9"])
def test_malformed_pages_take_linear_time(spark, part):
    pages = spark.createDataFrame([(1, "http://a.io/", part * (1_000_000 // len(part)), 0, "x")], SCHEMA)
    start = time.monotonic()
    assert derived_records(pages).count() == 2
    assert time.monotonic() - start < 20


def test_unclosed_and_odd_parts_of_pages(spark):
    assert plain_text("a<!-- b <script>c</script> d") == "a<!-- b d"
    assert plain_text("a<script>b<!-- </script>c --> d<p") == "a c --> d<p"
    assert plain_text(f"&#{'9' * 5000}; &#{'0' * 5000}65;") == "\ufffd A"
    pages = spark.createDataFrame([(1, "http://a.io/", "<a name=x><a href=/y><a href=/z", 0, "x")] * 2, SCHEMA)
    meta = [json.loads(r.block) for r in derived_records(pages).where("record_type = 'metadata'").collect()]
    assert [m["links"] for m in meta] == [[{"tag": "a", "url": "/y"}]] * 2
    assert derived_records(pages.where("page_id < 0")).count() == 0
