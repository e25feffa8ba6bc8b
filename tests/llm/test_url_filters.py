"""Tests for URL filtering. All hosts and pages are synthetic."""

import re
from urllib.parse import urljoin

from pyspark.sql.functions import col

from crewmart.llm.queries import URL_RULES, read_table, url_verdicts
from crewmart.llm.url_filters import filter_urls, create_url_rules
from crewmart.llm.urls import declared_targets, resolve, url_address
from tests.llm.corpora import ASCII_LOWER, collect_and_verify, make_corpus_df

PAGES_SCHEMA = "url string, html string"


def reference_url_rule(url: str | None) -> tuple[str, str, str | None, str | None]:
    """Return the URL's host, path, longest matching rule and that rule's verdict."""
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].translate(ASCII_LOWER), match[2]) if match else ("", "")
    matching_rules = [
        (domain + prefix, verdict)
        for verdict, domain, prefix in URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def make_canonical_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head>'


def evaluate_column_function(spark, function, *columns: list) -> list:
    column_names = [f"c{i}" for i in range(len(columns))]
    df = make_corpus_df(
        spark, list(zip(*columns)), ", ".join(f"{name} string" for name in column_names)
    )
    return [
        value for (value,) in df.select(function(*map(col, column_names))).collect()
    ]


def test_verdicts_propagate_to_aliases(spark, either_size, without_python):
    canonical_chain = [
        (f"http://hop{n}.org/", make_canonical_html(f"//hop{n + 1}.org"), "block")
        for n in range(6)
    ]
    cases = [
        *canonical_chain,
        (
            "http://hop6.org/index.html",
            "<META content=\"0; URL='http://far.net/x'\" http-equiv=Refresh>",
            "block",
        ),
        ("https://www.hop3.org/?utm_source=feed#top", None, "block"),
        ("http://hop3.org/?page=2", "", "allow"),
        ("http://moved.org/a", None, "block"),
        ("http://bad.net/pointer", make_canonical_html("http://named.org/"), "block"),
        ("http://named.org/", None, "block"),
        ("http://worse.net/both", make_canonical_html("http://shared.org/"), "block"),
        ("http://good.org/fr/both", make_canonical_html("http://shared.org/"), "allow"),
        ("http://shared.org/", None, "allow"),
        ("http://ring.org/a", make_canonical_html("b"), "allow"),
        ("http://ring.org/b", make_canonical_html("a") + "x" * 300_000, "allow"),
        (
            "http://quiet.org/",
            f"<!-- {make_canonical_html('http://far.net/x')} -->",
            "allow",
        ),
        ("http://A.Example.NET/en/1", None, "allow"),
        ("http://example.net/EN/1", None, "block"),
        ("http://notexample.com/de/1", None, "allow"),
        *[("http://example.com/de/1?to=http://a.org/fr/", None, "block")] * 2,
        ("http://me@port.net:443/x", None, "block"),
        ("http://bare.net", None, "block"),
        ("example.com/de/", make_canonical_html("http://far.net/x"), "allow"),
        ("", None, "allow"),
        (None, make_canonical_html("http://far.net/x"), "allow"),
    ]
    redirects = [
        ("http://moved.org/a", "http://gone.org/"),
        ("http://gone.org", "http://x.example.com/de/"),
        (None, None),
    ]
    pages = [case[:2] for case in cases]
    redirects_df = make_corpus_df(spark, redirects, "source string, target string")
    results = collect_and_verify(
        filter_urls(
            make_corpus_df(spark, pages, PAGES_SCHEMA),
            create_url_rules(spark, URL_RULES),
            redirects_df,
        ),
        pages,
    )
    assert {row.url: row.verdict for row in results} == {
        url: verdict for url, _, verdict in cases
    }
    assert all(
        (row.host, row.path, row.rule) == reference_url_rule(row.url)[:3]
        for row in results
    )
    aliases_by_url = {row.url: (row.alias_class, row.alias_rule) for row in results}
    assert aliases_by_url["http://hop0.org/"] == ("far.net/x", "net/")
    assert aliases_by_url["http://shared.org/"] == ("good.org/fr/both", "org/fr/")
    assert aliases_by_url[None] == (None, None)


def test_duplicate_overlapping_and_null_rules(spark):
    rules = [
        ("block", "a.org", "/"),
        ("allow", "org", "/ab"),
        (None, "B.org", None),
        ("block", None, "/"),
    ] * 2
    pages = [
        ("http://a.org/ab", "x"),
        ("http://a.org/a", "x"),
        ("http://b.org", "x"),
        ("http://c.org/", "x"),
    ]
    results = sorted(
        collect_and_verify(
            filter_urls(
                make_corpus_df(spark, pages, PAGES_SCHEMA),
                create_url_rules(spark, rules),
            ),
            pages,
        )
    )
    expected = [
        ("a.org/", "block"),
        ("org/ab", "allow"),
        ("b.org", "block"),
        (None, "allow"),
    ]
    assert [(row.rule, row.verdict) for row in results] == expected


def test_empty_tables(spark):
    assert (
        filter_urls(
            make_corpus_df(spark, [], PAGES_SCHEMA), create_url_rules(spark, URL_RULES)
        ).collect()
        == []
    )
    assert (
        filter_urls(
            make_corpus_df(spark, [("http://a.net/", "")], PAGES_SCHEMA),
            create_url_rules(spark, []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_url_resolution_matches_urljoin(spark):
    references = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g",
        "?y",
        "g?y#s",
        "#s",
        ".",
        "..",
        "../g",
        "../../../g",
        "https://o/p",
    ]
    pairs = [
        (base, reference)
        for base in ("http://a/b/c/d?q", "http://a")
        for reference in references
    ]
    assert evaluate_column_function(spark, resolve, *zip(*pairs)) == [
        urljoin(*pair) for pair in pairs
    ]


def test_normalizes_urls(spark):
    urls = [
        "HTTPS://Me@A.org.:443/x/?utm_id=1&b=2&gclid=3#c",
        "http://a.org:81",
        "http:///x",
        None,
    ]
    assert evaluate_column_function(spark, url_address, urls) == [
        "a.org/x?b=2",
        "a.org:81/",
        None,
        None,
    ]


def test_extracts_canonical_and_meta_refresh_targets(spark):
    html = """<LINK href='/a?x=1&amp;y=2' rel='Canonical other'><link rel=stylesheet href=s.css><link rel=canonical>
        <script>s = '<link rel=canonical href=no>'</script><meta http-equiv="refresh" content="30">
        <meta http-equiv="refresh" content="5;url=/b"><!-- <link rel=canonical href=no>"""
    assert evaluate_column_function(spark, declared_targets, [html]) == [
        ["/a?x=1&y=2", "/b"]
    ]


def test_job_applies_rules_to_every_page(spark, folders):
    urls_by_page_id = dict(
        read_table(spark, folders["sf0.1"], "pages").select("page_id", "url").collect()
    )
    rows = url_verdicts(spark, folders["sf0.1"]).collect()
    assert len(rows) == len(urls_by_page_id)
    for row in rows:
        assert (
            row.host,
            row.path,
            row.rule,
            row.rule and row.verdict,
        ) == reference_url_rule(urls_by_page_id[row.page_id])
