"""URL verdicts and WARC archives of small made-up pages."""

import hashlib
import io
import time
from collections import defaultdict

import pytest
import zstandard
from pyspark.sql import functions as F

from tests.llm.conftest import clashing, prose
from walletyield.llm import jobs, url_filter, warc

URLS = {
    "https://A.org/x": ("a.org", "/x", "org/", "allow"),
    "http://www.Example.org/es/1?a=/b": ("www.example.org", "/es/1", "example.org/es/", "block"),
    "http://example.org/en/17#top": ("example.org", "/en/17", "example.org/en/1", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://b.com/fr/": ("b.com", "/fr/", "com/fr/", "allow"),
    "http://b.com/de/://c.org/": ("b.com", "/de/://c.org/", "com/de/", "block"),
    "http://b.com?x=/fr/": ("b.com", "", None, "allow"),
    "b.com/fr/": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"), "://": ("", "", None, "allow"),
    "http://ÄB.com:80/\n/x": ("Äb.com:80", "/\n/x", None, "allow"),
}


def test_rules(spark):
    pages = clashing(spark.createDataFrame([(k, u) for k, u in enumerate(URLS)] * 2, "page_id long, url string"), "host", "rate")
    outcomes = spark.createDataFrame([], "url string, good boolean")
    got = url_filter.filter_urls(pages, outcomes).collect()
    assert len(got) == 2 * len(URLS)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == list(URLS.values())[r.page_id]


def test_reputation_needs_evidence_and_borrows_it(spark):
    rates = {"bad.net": (40, 1), "fine.net": (40, 39), "one.net": (1, 0), "a.worse.de": (60, 2), "b.worse.de": (2, 0), "c.good.de": (60, 58)}
    rows = [(f"http://{host}/{k}", k < good) for host, (n, good) in rates.items() for k in range(n)] + [("http://bad.net/", None)]
    outcomes = spark.createDataFrame(rows, "url string, good boolean")
    pages = spark.createDataFrame([(k, f"http://{h}/") for k, h in enumerate([*rates, "new.net"])], "page_id long, url string")
    got = {r.host: r for r in url_filter.filter_urls(pages, outcomes).collect()}
    assert {h for h, r in got.items() if r.verdict == "block"} >= {"bad.net", "a.worse.de"}
    assert all(got[h].verdict == "allow" for h in ("fine.net", "one.net", "c.good.de", "new.net"))
    assert 0 < got["b.worse.de"].host_rate < got["one.net"].host_rate


def test_pages_are_judged_by_all_visible_text(spark):
    """Made-up pages: scripts without blanks between words, and text outside of closed paragraphs."""
    text = prose(5, 90)
    good = [
        f"<p>{text}</p>", f"<div>{text}</div>", f"<P>{text}</P>", f"<p>{text}", f"<body>{text}", f"<p>{'文' * 300}</p>", f"<p>{'ภาษาไทย' * 50}</p>",
        f"<p>{'&#20013;' * 300}</p>", f"<nav>menu</nav><script>1</script><div>{text}</div><style>a</style>",
    ]
    bad = [
        "", "<p>short</p>", f"<script>{text}</script>", f"<STYLE>{text}</STYLE >", f"<nav><a href='/'>{text}</a></nav>", f"<!-- <p>{text}</p> -->",
        f"<script>{text}", f"<a title='{text}'>x</a>", "<p>" + "&nbsp;" * 300, "<p>" + "1 2 " * 300,
    ]
    rows = spark.createDataFrame([(str(k), html) for k, html in enumerate(good + bad)], "url string, html string")
    got = {int(r.url): r.good for r in jobs.page_outcomes(rows).collect()}
    assert [got[k] for k in range(len(got))] == [True] * len(good) + [False] * len(bad)


def test_long_pages_of_unclosed_tags_are_read_in_linear_time(spark):
    tags = ["<a ", "<nav>", "<nav x", "</nav", "<!-- ", "<script>", "<nav><b>"]
    pages = [(t, "word " + t * (1_000_000 // len(t))) for t in tags] + [("two", "<nav>a</nav>b<nav>c<nav><p>d</p></NAV >e")]
    begin = time.monotonic()
    found = spark.createDataFrame(pages, "url string, html string").select("url", jobs.visible_text(F.col("html")).alias("text")).collect()
    assert time.monotonic() - begin < 60
    assert all("word" in r.text for r in found if r.url != "two")
    assert [r.text.split() for r in found if r.url == "two"] == [["b", "c", "e"]]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(k, f"http://a.org/{k}\n x", f"<p>{prose(k % 30, 80)}</p>") for k in range(60)]
    rows += [(70, None, None), (71, "u", ""), (72, "u", "x" * 99), (73, "u", "x" * 99), (None, "u", rows[4][2]), (4, "u", rows[4][2])]
    rows += [(4, "u", rows[4][2]), (None, "v", "ü" * 200_000), (75, "v", "\r\n\r\nWARC/1.1\r\n\r\n" * 20)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def test_round_trip(spark, pages):
    folder, listing = warc.write_archives(spark, clashing(pages, "digest", "copy", "payload"))
    got = warc.read_archives(folder, listing).collect()
    groups = defaultdict(list)
    for r in pages.collect():
        groups[(r.html or "").encode()].append(r.page_id)
    back = defaultdict(list)
    for r in got:
        back[r.payload_digest].append(r)
    assert len(got) == pages.count()
    for payload, ids in groups.items():
        rows = back[hashlib.sha256(payload).hexdigest()]
        assert sorted(map(str, ids)) == sorted(str(r.page_id) for r in rows)
        first = min((i for i in ids if i is not None), default=None)
        for r in rows:
            assert r.payload_bytes == len(payload)
            assert (r.payload == payload) if r.record_type == "response" else (r.payload is None and r.refers_to == first)
        responses = [r.page_id for r in rows if r.record_type == "response"]
        assert responses == [first] if len(payload) >= 100 else len(responses) == len(ids)


def test_archive_has_a_dictionary_and_a_frame_for_each_record(spark, pages):
    folder, listing = warc.write_archives(spark, pages)
    for name, records in listing.collect():
        with open(f"{folder}/{name}".removeprefix("file:"), "rb") as file:
            data = file.read()
        assert int.from_bytes(data[:4], "little") == warc.DICTIONARY_FRAME
        assert data.count(warc.ZSTD_FRAME) >= records
        with pytest.raises(ValueError):
            list(warc.read_records(io.BytesIO(data[:-3])))


def test_damaged_records_are_refused():
    page = b"<p>text</p>"
    good = warc.record("response", 5, "http://a.org/", page, hashlib.sha256(page).hexdigest(), None, "2024-01-01T00:00:00Z")
    assert warc.parse_record(good)["payload"] == page
    for bad in (good[:-1], good.replace(b"text", b"tixt"), good.replace(b"WARC/1.1", b"WARC/0.9"), good[4:]):
        with pytest.raises(ValueError):
            warc.parse_record(bad)
    packed = zstandard.ZstdCompressor().compress(good)
    assert list(warc.read_records(io.BytesIO(packed * 3))) == [good] * 3  # without a dictionary


def test_no_pages(spark, pages):
    assert warc.read_archives(*warc.write_archives(spark, pages.limit(0))).count() == 0
    assert url_filter.filter_urls(pages.limit(0), pages.select("url", F.lit(True).alias("good"))).count() == 0


def test_registered_domains(spark):
    """By a table of suffixes where it has one, else by the labels that countries register under."""
    names = ["a.b.example.com", "www.site.com.cn:8080", "site.gov.uk", "gov.uk", "localhost", "", "x.y.city.example.jp", "me.blogs.example"]
    hosts = spark.createDataFrame([(n,) for n in names], "host string")
    suffixes = spark.createDataFrame([("com",), ("example.jp",), ("city.example.jp",), ("blogs.example",)], "suffix string")

    def levels(*table):
        return {r.host: (r.domain, r.suffix) for r in url_filter.with_levels(hosts, *table).collect()}

    usual = {
        "a.b.example.com": ("example.com", "com"), "www.site.com.cn:8080": ("site.com.cn", "com.cn"), "site.gov.uk": ("site.gov.uk", "gov.uk"),
        "gov.uk": ("gov.uk", "gov.uk"), "localhost": ("localhost", "localhost"), "": ("", ""),
        "x.y.city.example.jp": ("example.jp", "jp"), "me.blogs.example": ("blogs.example", "example"),
    }
    assert levels() == usual
    listed = {"x.y.city.example.jp": ("y.city.example.jp", "city.example.jp"), "me.blogs.example": ("me.blogs.example", "blogs.example")}
    assert levels(suffixes) == usual | listed
