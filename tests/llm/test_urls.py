"""URL rules against a plain loop over all rules."""

from __future__ import annotations

import itertools

from meterflow.llm.urls import judge_urls

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
    ("a.example.org", "/fr/deep/er", "block"),
    ("example.com", "", "allow"),
]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(url: str | None) -> tuple[str, str]:
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    path = rest[end:]
    return rest[:end].translate(LOWER), path[: min((path.find(c) for c in "?#" if c in path), default=len(path))]


def judged(url: str | None, rules) -> tuple:
    host, path = split(url)
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_matches_a_plain_loop(spark):
    hosts = ["net", "Example.NET", "a.b.example.net", "badexample.net", "example.com", "x.example.com", "a.example.org", "org", "ÉX.org", "", "net:80", ".net"]
    paths = ["", "/", "/en", "/en/", "/en/x/y?z=/de/", "/de/#a", "/fr/deep/error", "/fr/deep//er", "?q=://x/", "#/en/", "/EN/", "/de/\n/x"]
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)]
    urls += [None, "", "no scheme", "://", "a://b://example.net/en/", "x\ny://example.net/en/", "https://example.com/de/" + "a/" * 20_000]
    pages = [(i, u, "x", "y") for i, u in enumerate(urls)] + [(0, urls[0], "x", "y"), (None, urls[1], None, None)]
    table = spark.createDataFrame(pages, "page_id long, url string, host string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = [(r.page_id, r.host, r.path, r.rule, r.verdict) for r in judge_urls(table, rules).collect()]
    assert sorted(found, key=str) == sorted(((p[0], *judged(p[1], RULES)) for p in pages), key=str)


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "https://example.net/")], "page_id long, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert judge_urls(pages.where("false"), rules).count() == 0
    assert judge_urls(pages, rules.where("false")).first()["verdict"] == "allow"
