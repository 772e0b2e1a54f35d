"""Address rules: splitting, nesting, subdomains and precedence, against trying every rule."""

import itertools

from quoteflow.llm.url_rules import RuleTrie, judge_urls, split_url

RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/fr/x", "block"), ("com", "block"), ("a.com/", "allow")]


def plain(url):
    host, path = split_url(url)
    fits = []
    for rule, verdict in RULES:
        rule_host, slash, rest = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rest):
            fits.append((rule_host.count("."), len(slash + rest), rule, verdict))
    return max(fits)[2:] if fits else (None, "allow")


def test_every_rule_tried(spark):
    hosts = ("org", "example.org", "EXAMPLE.org", "b.example.org", "xexample.org", "com", "a.com", "b.a.com", "net", "")
    paths = ("", "/", "/es", "/es/", "/en/1", "/en/123?x=/es/", "/en/2", "/fr/", "/fr/xy#z", "/fr//x", "?a", "#/fr/")
    urls = [f"https://{h}{p}" for h, p in itertools.product(hosts, paths)] + [None, "", "org/es/", "http://"]
    rows = [(i, u, "clash") for i, u in enumerate([*urls, *urls])]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, host string"), RULES).collect()
    assert {r["page_id"]: (r["rule"], r["verdict"]) for r in got} == {i: plain(u) for i, u, _ in rows}


def test_split():
    assert split_url("HTTP://Ex.Org/A/b?c#d") == ("ex.org", "/A/b")
    assert split_url("http://a?b/c") == ("a", "")
    assert split_url("no address") == split_url(None) == ("", "")


def test_later_rule_counts():
    assert RuleTrie([("a.org/", "allow"), ("a.org/", "block")]).match("a.org", "/") == ("a.org/", "block")
