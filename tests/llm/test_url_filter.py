"""URL rules and decisions carried over redirects, on made-up pages."""

from __future__ import annotations

from hexpulse.llm import url_filter

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "bad.com", ""), ("allow", "good.com", "/")]


def test_rules_and_aliases(spark):
    refresh = """<meta http-equiv="refresh" content="0; url='{}'">"""
    canonical = '<LINK rel=canonical href="{}">'
    pages = [
        (1, "http://a.Example.org/es/1?x", None), (2, "https://example.org/en", ""), (3, "http://notexample.org/es/", ""),
        (4, "http://one.net/", refresh.format("http://two.net/p")), (5, "http://two.net/p", canonical.format("https://bad.com/x")),
        (6, "http://three.net/d/e", canonical.format("f")), (7, "http://three.net/d/f#top", refresh.format("//good.com/")),
        (8, "http://four.net/", refresh.format("http://three.net/d/e") + canonical.format("http://bad.com/")),
        (9, None, None), (10, "no scheme/es/", None), (11, "http://else.net", canonical.format("/")), (5, "http://two.net/p", None),
        (None, "http://bad.com", ""),
    ]
    df = spark.createDataFrame([(*p, "clash", "clash") for p in pages], "page_id long, url string, html string, node string, host string")
    found = url_filter.judge_urls(df, url_filter.page_links(df), RULES).collect()
    assert len(found) == len(pages)
    verdict = {r.page_id: (r.rule, r.verdict) for r in found}
    assert verdict == {
        1: ("example.org/es/", "block"), 2: ("org/", "allow"), 3: ("org/", "allow"), 4: (None, "block"), 5: (None, "block"),
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "allow"), 11: (None, "allow"),
        None: ("bad.com", "block")}
    places = {r.page_id: (r.host, r.path) for r in found}
    assert places[1] == ("a.example.org", "/es/1") and places[9] == places[10] == ("", "") and places[11] == ("else.net", "")
    assert url_filter.judge_urls(df.limit(0), url_filter.page_links(df.limit(0)), RULES).collect() == []


def test_dot_segments_of_targets_are_resolved(spark):
    targets = {"../x": "http://a.net/x", "./x?q=../y": "http://a.net/d/x?q=../y", "../../../x/.": "http://a.net/x/", "/b/c/..": "http://a.net/b/",
               "..x/.y": "http://a.net/d/..x/.y"}
    pages = [(i, "http://a.net/d/e", f'<link rel="canonical" href="{t}">') for i, t in enumerate(targets)]
    found = url_filter.page_links(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert sorted(r.target for r in found) == sorted(targets.values())
