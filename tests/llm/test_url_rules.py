"""URL verdicts against a plain search of all rules."""

from __future__ import annotations

from collections import Counter

import pytest

from wordtally.llm import queries, url_rules

RULES = [*queries.URL_RULES, ("b.example.org", "/es/", "allow"), ("shop.test", "", "block"), ("shop.test", "", "allow")]
WORDS = ["casino"]
URLS = [
    None,
    "",
    "no scheme.org/es/",
    "http://",
    "https://ORG/",
    "https://org",
    "https://example.org/es/1?x=/en/",
    "https://b.example.org/es/1",
    "http://notexample.org/es/1",
    "http://www.EXAMPLE.org/en/123#top",
    "http://www.example.org/EN/123",
    "http://a.com/fr/1",
    "http://a.com/de/1",
    "http://big-casino.com/de",
    "http://big-casino.com/fr/",
    "http://casinos.net/",
    "http://x.shop.test",
    "http://x.shop.test?u=http://org/",
    "http://a.com:80/de/",
    "http://a..com/de/\n/x",
    "x\ny://é.com/de/",
    "http://" + "a." * 3000 + "com/de/" + "b" * 100_000,
]


def plain_verdict(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1].split("?")[0].split("#")[0]
        host, slash, path = rest.partition("/")
        host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fits = [
        (len(h + p), len(h), v == "block", h + p, v)
        for h, p, v in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    if fits:
        return host, path, *max(fits)[3:]
    return host, path, None, "block" if set(WORDS) & set(host.replace("-", ".").split(".")) else "allow"


@pytest.mark.parametrize("broadcast", [100_000, 0])
def test_matches_a_plain_search(spark, monkeypatch, broadcast):
    monkeypatch.setattr(url_rules, "BROADCAST_RULES", broadcast)
    rows = [(i, u, "clash", "clash") for i, u in enumerate(URLS)] + [(0, URLS[6], "", ""), (None, URLS[6], "", ""), (None, URLS[6], "", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, row string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = Counter(tuple(r) for r in url_rules.url_verdicts(pages, rules, WORDS).collect())
    assert got == Counter((r[0], *plain_verdict(r[1])) for r in rows)
    assert url_rules.url_verdicts(pages.limit(0), rules).count() == 0


def test_no_rules_allow_everything(spark):
    pages = spark.createDataFrame([(1, "http://a.com/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.url_verdicts(pages, rules).collect()] == [(1, "a.com", "/", None, "allow")]


def test_stored_pages(spark, data_root):
    """All pages of the odd tables, with the registered rules."""
    got = queries.page_verdicts(spark, f"{data_root}/odd")
    assert got.columns == ["page_id", "host", "path", "rule", "verdict"]
    rules = {h + p: v for h, p, v in queries.URL_RULES}
    rows = got.collect()
    assert len(rows) == spark.read.parquet(f"{data_root}/odd/pages.parquet").count()
    assert all(r.verdict == rules[r.rule] for r in rows if r.rule)
