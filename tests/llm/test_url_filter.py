"""URL verdicts against a plain search through all rules; all URLs are made up."""

from __future__ import annotations

import itertools
import re

from cobuy.llm.url_filter import judge_urls, site_rules, unwanted_rules

SITES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block")]
RULES = "pattern string, verdict string, rank int"
URLS = [
    "http://" + "".join(parts)
    for parts in itertools.product(["", "www.", "m.ads-x."], ["example.org", "EXAMPLE.com", "org", "myorg", "a.net:80"], ["", "/", "/es/1", "/en/12", "/en/2", "/fr/", "/de/x?y=/z#top", "?q=/es/"])
]


def plain_verdict(url, sites):
    found = re.search(r"://([^/?#]*)([^?#]*)", url)
    host, path = found.groups() if found else ("", "")
    host = host.lower()
    fitting = []
    for rule, verdict in sites:
        site, slash, rest = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith(slash + rest):
            fitting.append((len(rule), rule, verdict))
    return (host, path, *max(fitting, default=(0, None, None))[1:])


def test_sites_equal_a_plain_search(spark):
    rows = [(i, u) for i, u in enumerate(URLS + ["", "org/", "x://", "://org/\n/es/", "a://b.org/://c.com/de/"])]
    found = judge_urls(spark.createDataFrame(rows, "path int, url string"), spark.createDataFrame(site_rules(*SITES), RULES)).collect()
    got = {r.row.path: (r.host, r.path, r.decision and r.decision.pattern[2:], r.decision and r.decision.verdict) for r in found}
    assert got == {i: plain_verdict(u, SITES) for i, u in rows}


def test_patterns(spark):
    cases = {
        "http://m.adult-x.example.net/en/1": "||adult-",
        "http://good.net/ads/1": "/ads/",
        "http://adults.net/": None,
        "http://x.net/roads/": None,
        "http://pixel.net/a.gif?track=1": "^track=*1",
        "http://Free*.net/(a+b)": "/(a+b)",
        "http://x.net/anyprefix99": "prefix99",
        "http://end.net/shop": "/shop^",
        "http://end.net/shopping": None,
    }
    extra = [(p, "block", 0) for p in ("^track=*1", "/(a+b)", "prefix99", "/shop^", "", None)] * 2
    pages = spark.createDataFrame([(u, i) for i, u in enumerate(cases)], "url string, word int")
    found = judge_urls(pages, spark.createDataFrame(unwanted_rules() + extra, RULES)).collect()
    assert {r.row.url: r.decision and r.decision.pattern for r in found} == cases


def test_rank_length_and_block_decide_and_odd_rows_stay(spark):
    rules = spark.createDataFrame([("||a.net/", "block", 0), ("||a.net/x/", "allow", 0), ("*t/x/", "block", 1), ("||b.net/", "allow", 0), ("||b.net/", "block", 0)], RULES)
    urls = ["http://a.net/", "http://a.net/x/", "http://b.net/", None, None, "b.net/", ""]
    pages = spark.createDataFrame([(u,) for u in urls * 2], "url string")
    found = [(r.row.url, r.host, r.decision and r.decision.verdict) for r in judge_urls(pages, rules).collect()]
    expected = [("http://a.net/", "a.net", "block"), ("http://a.net/x/", "a.net", "block"), ("http://b.net/", "b.net", "block"), (None, "", None), (None, "", None), ("b.net/", "", None), ("", "", None)]
    assert sorted(found, key=str) == sorted(expected * 2, key=str)
    assert judge_urls(pages, rules.limit(0)).where("decision IS NOT NULL").count() == 0
    assert judge_urls(pages.limit(0), rules).count() == 0
