"""Tests for URL rule matching and block propagation to aliases. All URLs and pages are synthetic."""

import random
import re

from pyspark.sql import functions as F

from survey_lake.llm import queries
from survey_lake.llm.url_filter import extract_alias_links, classify_pages
from tests.compare import assert_same_rows, sorted_column_values, records
from tests.llm.corpus import ascii_lower, read_exported_rows

RULE_SCHEMA = "host string, path string, verdict string"


def make_pages_df(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    pages_df = spark.createDataFrame(
        rows_with_ids, "page_id long, url string, html string"
    )
    return pages_df.withColumns(
        {
            name: F.lit("clash")
            for name in ("host", "path", "rule", "verdict", "address")
        }
    )


def expected_rule_match(page_id, url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (domain + path_prefix, verdict)
        for domain, path_prefix, verdict in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    rule, verdict = max(
        matching_rules, key=lambda match: len(match[0]), default=(None, "allow")
    )
    return {
        "page_id": page_id,
        "host": host,
        "path": path,
        "rule": rule,
        "verdict": verdict,
        "blocked_by": None,
    }


def canonical(href):
    return f'<head><LINK href="{href}" rel="Canonical"></head>'


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "http://org",
        "http://org/",
        "x://A.Example.ORG/es/1?q#f",
    ]
    urls += [
        "http://example.org/ES/",
        "http://notexample.org/es/",
        "http://example.org:80/es/",
    ]
    urls += [
        "http://example.org/en/1",
        "http://example.org/en/2",
        "http://example.org/es/" + "long/" * 100_000,
    ]
    urls += [
        "http://a.com/de/",
        "http://a.com/de/",
        "http://a.com/de",
        "http://a.com?x=/de/",
        "http://É.com/de/\n",
    ]
    urls += [
        "http://a.com/fr/http://b.org/",
        "http://..com/de/",
        "http://" + "a." * 3000 + "com/de/",
    ]
    rules_df = spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    classified_df = classify_pages(
        make_pages_df(spark, [(url, None) for url in urls]), rules_df
    )
    assert_same_rows(
        classified_df, [expected_rule_match(*page) for page in enumerate(urls)]
    )


def test_ties_resolve_to_allow_and_invalid_rules_are_ignored(spark):
    rules = [
        ("a.test", "/", "block"),
        ("A.test", "/", "allow"),
        ("b.test", None, "block"),
    ]
    rules += [(None, "/", "block"), ("c.test", "/", None)]
    pages_df = make_pages_df(spark, [(f"http://{host}.test/", "") for host in "abc"])
    classified_df = classify_pages(
        pages_df.union(pages_df), spark.createDataFrame(rules, RULE_SCHEMA)
    ).orderBy("page_id")
    assert [row["verdict"] for row in records(classified_df)] == ["allow"] * 2 + [
        "block"
    ] * 2 + ["allow"] * 2


def test_extracts_alias_links_from_html(spark):
    html_samples = [
        canonical("../up?a=1&amp;b=2"),
        "<meta content='0; URL=//other.test/x' http-equiv=refresh>",
        f"<!-- {canonical('/no')} --><script>'{canonical('/no')}'</script><link rel=stylesheet href=/no>",
        canonical("http://[broken")
        + '<meta http-equiv="refresh" content="30"><link rel=canonical>',
    ]
    links_df = extract_alias_links(
        make_pages_df(
            spark, [("https://a.test/in/here/", html) for html in html_samples]
        )
    )
    assert sorted_column_values(links_df, "target") == [
        "https://a.test/in/up?a=1&b=2",
        "https://other.test/x",
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark):
    rows = [
        ("http://mirror.test/1", canonical("https://BAD.test/page#top")),
        ("http://good.test/1", canonical("http://mirror.test/1")),
        ("http://beyond.test/", canonical("http://good.test/1")),
        ("http://hop.test/40", None),
        ("http://mirror.test/2", canonical("http://good.test/2")),
        ("http://mirror.test/1?other", canonical("")),
    ]
    redirects = [
        (f"http://hop.test/{hop + 1}", f"http://hop.test/{hop}") for hop in range(40)
    ]
    redirects += [("http://bad.test/page", "http://hop.test/0"), (None, "x")]
    redirects_df = spark.createDataFrame(redirects, "source string, target string")
    rules_df = spark.createDataFrame(
        [("bad.test", "/", "block"), ("good.test", "/", "allow")], RULE_SCHEMA
    )
    actual = records(
        classify_pages(make_pages_df(spark, rows), rules_df, redirects_df).orderBy(
            "page_id"
        )
    )
    assert [row["verdict"] for row in actual] == [
        "block",
        "allow",
        "block",
        "block",
        "allow",
        "allow",
    ]
    assert {row["blocked_by"] for row in actual if row["verdict"] == "block"} == {
        "bad.test/page"
    }


def test_block_propagation_matches_union_find_reference(spark):
    rng = random.Random(1)
    urls = [
        f"http://{rng.choices(['bad', 'good', 'plain'], [1, 2, 17])[0]}.test/{index}"
        for index in range(500)
    ]
    canonical_urls = dict(zip(rng.sample(urls[:400], 150), rng.choices(urls, k=150)))
    redirects = [tuple(rng.choices(urls, k=2)) for _ in range(100)]
    parents = {}

    def find_root(url):
        return find_root(parents[url]) if url in parents else url

    for source, target in [*canonical_urls.items(), *redirects]:
        if find_root(source) != find_root(target):
            parents[find_root(source)] = find_root(target)
    blocked_roots = {find_root(url) for url in urls if "bad" in url}
    expected = [
        "block" if find_root(url) in blocked_roots and "good" not in url else "allow"
        for url in urls[:400]
    ]
    assert 50 < expected.count("block") < 350

    pages_df = make_pages_df(
        spark,
        [
            (url, canonical(canonical_urls[url]) if url in canonical_urls else None)
            for url in urls[:400]
        ],
    )
    rules_df = spark.createDataFrame(
        [("bad.test", "/", "block"), ("good.test", "/", "allow")], RULE_SCHEMA
    )
    classified_df = classify_pages(
        pages_df,
        rules_df,
        spark.createDataFrame(redirects, "source string, target string"),
    )
    assert [
        row["verdict"] for row in records(classified_df.orderBy("page_id"))
    ] == expected


def test_extracts_link_at_end_of_large_page(spark):
    html = "<p>filler <!-- note --><a href=/x>text</a></p>" * 50_000 + canonical("/end")
    assert sorted_column_values(
        extract_alias_links(make_pages_df(spark, [("https://a.test/", html)])), "target"
    ) == ["https://a.test/end"]


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_pages(
            make_pages_df(spark, []), spark.createDataFrame([], RULE_SCHEMA)
        ).count()
        == 0
    )


def test_page_verdicts_query_matches_reference(spark, small):
    expected = [
        expected_rule_match(page["page_id"], page["url"])
        for page in read_exported_rows(small, "pages")
    ]
    assert_same_rows(queries.page_verdicts(spark, small), expected)
