"""WARC round trip and dated URL lists."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib

import pytest

from keelson.llm import url_filter, warc


def test_archive_round_trip(spark, tmp_dir):
    long, short = "<p>größe</p>" * 200, "<p>x</p>"
    pages = [(1, "http://a.example/", long), (2, "http://b.example/\r\nX: y", long), (3, None, long), (4, "u", short), (5, "u", short),
             (6, "u", None), (7, "u", ""), (8, "u", "\r\n\r\n" + long), (9, "u", "a" * (17 << 20))]
    got = {r.page_id: r for r in warc.archive_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_dir}/a", "2026-01-01T00:00:00Z").collect()}
    for key, _, html in pages:
        raw = (html or "").encode()
        assert (got[key].payload_bytes, got[key].payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (got[key].record_type, got[key].refers_to) == (("revisit", 3) if key in (1, 2) else ("response", None))
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archive_pages(none, f"{tmp_dir}/b", "2026-01-01T00:00:00Z").count() == 0


def test_archives_are_bounded_by_bytes(spark, tmp_dir):
    # Hexadecimal digests hardly compress, so records stay about as different in size as the pages.
    noise = lambda i, n: "".join(hashlib.sha256(f"{i} {j}".encode()).hexdigest() for j in range(n))
    html = {i: noise(i, 1 + 40 * (i % 7)) for i in range(60)} | {60: noise(60, 2000)}
    pages = spark.createDataFrame([(i, "u", t) for i, t in html.items()], "page_id long, url string, html string")
    warc.write_archives(warc.find_revisits(pages).coalesce(1), f"{tmp_dir}/a", "2026-01-01T00:00:00Z", archive_bytes=30_000)
    files = spark.read.format("binaryFile").load(f"{tmp_dir}/a").select("length", "content").collect()
    assert len(files) > 5
    assert all(f.length <= 30_000 or len(list(warc.inflate_members(memoryview(f.content)))) == 1 for f in files)
    assert sum(f.length > 30_000 for f in files) == 1
    got = warc.read_archives(spark, f"{tmp_dir}/a").select("record_id", "payload").collect()
    assert {r.record_id: bytes(r.payload).decode() for r in got} == {f"urn:page:{i}": t for i, t in html.items()}
    assert len(got) == len(html)


def test_revisits_keep_columns_with_working_names(spark):
    pages = spark.createDataFrame([(1, "x" * 2000, "a", 5), (2, "x" * 2000, "b", 6)], "page_id long, html string, payload_digest string, stored_page int")
    got = {tuple(r) for r in warc.find_revisits(pages).select(*pages.columns, "refers_to").collect()}
    assert got == {(1, "x" * 2000, "a", 5, 2), (2, "x" * 2000, "b", 6, None)}


def test_damaged_archives_are_errors():
    record = warc.make_record("1", "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert list(warc.inflate_members(memoryview(record * 2), step=7)) == [gzip.decompress(record)] * 2
    with pytest.raises(ValueError):
        list(warc.inflate_members(memoryview(record[:-9])))
    # Deliberately corrupted for the test.
    with pytest.raises(ValueError):
        warc.read_record(gzip.decompress(record).replace(b"payload", b"pAyload"))


def test_lists_as_of_the_fetch_date(spark):
    d = dt.date
    entries = spark.createDataFrame(
        [("spam", "Example.com", "add", d(2024, 1, 10)), ("spam", "example.com", "remove", d(2024, 2, 1)), ("spam", "example.com", "add", d(2024, 3, 1)),
         ("bad", "news.example.org/forum/", "add", d(2024, 1, 1)), ("bad", "same.example", "add", d(2024, 1, 1)),
         ("bad", "same.example", "remove", d(2024, 1, 1)), (None, "x.example", "add", d(2024, 1, 1)), ("bad", None, "add", None)],
        "list_name string, pattern string, action string, effective_on date")
    cases = [("https://user@www.EXAMPLE.com:8080/a?b=c", d(2024, 1, 10), ["spam"]), ("http://example.com", d(2024, 1, 9), []),
             ("http://example.com", d(2024, 2, 1), []), ("http://example.com./", d(2025, 1, 1), ["spam"]), ("http://notexample.com/", d(2024, 1, 15), []),
             ("http://news.example.org/forum/7", d(2024, 5, 1), ["bad"]), ("http://news.example.org/forums", d(2024, 5, 1), []),
             ("http://same.example/", d(2024, 5, 1), []), (None, d(2024, 5, 1), []), ("http://example.com", None, []), ("not a url", d(2024, 5, 1), []),
             ("http://" + "a." * 3000 + "example.com/" + "b/" * 3000, d(2024, 1, 20), ["spam"])]
    captures = spark.createDataFrame([(u, day, i) for i, (u, day, _) in enumerate(cases)] * 2, "url string, fetched_on date, seen_url int")
    got = url_filter.filter_urls(captures, entries).collect()
    assert len(got) == 2 * len(cases)
    assert all(r.blocked_by == cases[r.seen_url][2] and r.blocked == bool(r.blocked_by) for r in got)
    assert url_filter.filter_urls(captures, entries.limit(0)).where("blocked").isEmpty()
