from plain import fold
from tabsift.llm import url_filter

ENTRIES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("COM/fr/", "allow"),
           ("com/de/", "block"), ("shop.example.net", "block"), ("example.net/a/b", "allow"), ("net/x", "allow"), ("net/x", "block")]
URLS = [None, "", "no scheme", "http://", "https://Example.ORG/es/1?x=/en/1", "http://a.example.org/en/12/3", "http://a.example.org/en/2#top",
        "http://notexample.org/es/", "http://example.org", "http://example.org?q", "http://b.com/de/", "http://b.com/de", "http://b.com/fr/x://y.org/",
        "http://com/fr/", "http://x.shop.example.net", "http://shop.example.net/a/b/c", "http://example.net/a/bc", "http://net/xyz",
        "http://example.org./es/", "http://é.org/ü", "http://a.com/\nde/", "http://b.com/de/" + "long/" * 20_000]


def judge(url):
    rest = (url or "").partition("://")[2]
    host = fold(min((rest.split(c)[0] for c in "/?#"), key=len))
    path = rest[len(host):].split("?")[0].split("#")[0]
    fits = []
    for entry, verdict in ENTRIES:
        own, slash, start = entry.partition("/")
        if (host == fold(own) or host.endswith("." + fold(own))) and path.startswith(slash + start):
            fits.append((len(entry), len(own), fold(own) + slash + start, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_verdicts_equal_a_test_of_every_entry(spark, monkeypatch):
    pages = spark.createDataFrame([(i, u, "their own") for i, u in enumerate(URLS * 2)], "page_id int, url string, Path string")
    expected = {i: judge(u) for i, u in enumerate(URLS * 2)}
    for chars in (url_filter.BLOCK_CHARS, 20):  # in one block, and in several
        monkeypatch.setattr(url_filter, "BLOCK_CHARS", chars)
        judged = url_filter.judge_urls(pages, ENTRIES)
        assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
        assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged.collect()} == expected


def test_no_pages_and_no_entries(spark):
    pages = spark.createDataFrame([("http://a.org/",)], "url string")
    assert url_filter.judge_urls(pages, [], default="block").first().verdict == "block"
    assert url_filter.judge_urls(pages.limit(0), ENTRIES).count() == 0
