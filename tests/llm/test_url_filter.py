"""Test URL filter rules, aliases and their precedence. All sites and pages are synthetic."""

import re
from itertools import product
from urllib.parse import urldefrag, urljoin

import pytest

from ordertide.llm.queries import URL_RULES, url_verdicts
from ordertide.llm.url_filter import filter_urls
from ordertide.llm.urls import resolve_url
from tests.builders import read_rows, values
from tests.llm.corpora import with_conflicting_columns

PAGES = "page_id long, url string, html string"
RULES = "host string, path string, verdict string"


def reference_url_verdict(url: str | None) -> tuple:
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].encode().lower().decode(), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for domain, prefix, verdict in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_html(canonical_url: str) -> str:
    return f'<html><head><LINK href="{canonical_url}" rel=canonical></head><body></body></html>'


def test_edge_case_urls_use_longest_matching_rule(spark):
    urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http:///en/",
            "http://com",
            "http://com/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x",
            "http://a.www.example.com/en/",
            "http://example.com/EN/",
        ),
        *(
            "http://notexample.com/en/",
            "http://example.com:80/en/",
            "http://example.com?/en/",
        ),
        *(
            "http://É.net/fr/#x",
            "x?y=http://a.net/es/1\n2",
            f"http://{'a.' * 9_000}net/es/",
        ),
    ]
    rows = [*enumerate(urls), (7, urls[7]), (None, urls[8])]
    pages_df = spark.createDataFrame([(*row, None) for row in rows], PAGES)
    rules_df = spark.createDataFrame(
        [*URL_RULES, (None, "/", "block"), ("org", "/", None)], RULES
    )

    result_df = filter_urls(
        with_conflicting_columns(pages_df, "host", "verdict", "rule"),
        with_conflicting_columns(rules_df, "url"),
    )

    alias_rules = {"http://com": "com/"}
    expected = [
        (page_id, *reference_url_verdict(url), alias_rules.get(url))
        for page_id, url in rows
    ]
    assert sorted(values(result_df), key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("is_large", [False, True])
def test_block_rules_propagate_to_aliases_unless_allowed(request, spark, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    blocked_url = "http://bad.test/"
    meta_refresh = "<meta content='0; URL=../a?utm_id=1' http-equiv=Refresh>"
    cases = [
        (
            "http://mirror.test/a",
            make_canonical_html(f"{blocked_url}1"),
            "block",
            "bad.test/",
        ),
        ("https://mirror.test/x/b", meta_refresh, "block", "bad.test/"),
        ("http://short.test/c", None, "block", "bad.test/"),
        ("http://target.test/d?b=2&a=1", "", "block", "bad.test/"),
        (
            f"{blocked_url}2",
            make_canonical_html("//target.test/d?a=1&amp;b=2"),
            "block",
            None,
        ),
        ("http://good.test/e", make_canonical_html(f"{blocked_url}3"), "allow", None),
        (f"{blocked_url}3", "", "block", None),
        (
            "http://mirror.test/f",
            make_canonical_html(f"{blocked_url}3"),
            "allow",
            "good.test",
        ),
        (
            "http://clean.test/g",
            f"<!-- {make_canonical_html(blocked_url)} -->",
            "allow",
            None,
        ),
        (
            "http://clean.test/h",
            f"<script>'{make_canonical_html(blocked_url)}'</script>",
            "allow",
            None,
        ),
        (
            "http://clean.test/i",
            f"<body>{'x' * 10**6}{make_canonical_html(blocked_url)}",
            "allow",
            None,
        ),
        (None, make_canonical_html(blocked_url), "allow", None),
    ]
    pages_df = spark.createDataFrame(
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)], PAGES
    )
    rules = [
        ("bad.test", "/", "block"),
        ("GOOD.test", None, "allow"),
        ("good.test", "", "block"),
    ]
    redirect_chain = [
        ("http://short.test/c", "/hop"),
        ("http://short.test/hop", "http://mirror.test/x/b"),
    ]
    redirects_df = spark.createDataFrame(
        [*redirect_chain, (None, blocked_url)], "url string, target string"
    )

    result_df = filter_urls(pages_df, spark.createDataFrame(rules, RULES), redirects_df)

    expected = [(page_id, *case[2:]) for page_id, case in enumerate(cases)]
    assert values(result_df, "page_id", "verdict", "alias_rule") == expected


def test_resolve_url_matches_browser_resolution(spark):
    base_urls = ["http://a.test/b/c/d?q=1#f", "http://a.test/b/", "https://a.test"]
    normalized_bases = dict(zip(base_urls, [*base_urls[:2], "https://a.test/"]))
    links = "g ./g g/ /g //g.test/h ?y g?y#s #s . .. ../.. ../../../g /./g g/../h ftp://x/".split()
    pairs_df = spark.createDataFrame(
        list(product(base_urls, links)), "base string, link string"
    )
    for base, link, url in pairs_df.select(
        "*", resolve_url(pairs_df.base, pairs_df.link)
    ).collect():
        assert url == urldefrag(urljoin(normalized_bases[base], link)).url


def test_sample_page_verdicts_match_reference(spark, shop_data):
    expected = [
        (row["page_id"], *reference_url_verdict(row["url"]))
        for row in read_rows(shop_data, "pages")
    ]
    assert values(url_verdicts(spark, shop_data).drop("alias_rule")) == sorted(expected)
