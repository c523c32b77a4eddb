"""Tests for URL rule matching and verdict propagation to aliases. All URLs are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tableferry.execution import create_local_df
from tableferry.llm import queries, queries_sql
from tableferry.llm.url_filter import RULE_SCHEMA, filter_urls
from tableferry.llm.urls import extract_alias_urls
from tests.llm import models
from tests.llm.support import with_clashing_columns
from tests.support import (
    assert_same_rows,
    evaluate_column_function,
    run_sql,
    collect_sorted_tuples,
)


def canonical_link_html(href):
    return f'<head><link rel="canonical" href="{href}"></head>'


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_df(
            spark, rows, "page_id bigint, url string, html string"
        ).coalesce(2)
    )


@pytest.fixture
def rules(spark):
    edge_case_rules = [
        ("block", "Tie.test", None),
        ("allow", "tie.test", ""),
        (None, "org", "/"),
        ("block", None, "/"),
    ]
    return create_local_df(
        spark, [*queries.URL_RULES, *queries.URL_RULES, *edge_case_rules], RULE_SCHEMA
    ).coalesce(1)


def test_longest_matching_rule_takes_precedence(spark, rules):
    cases = {
        "https://A.Example.NET/en/X?y=/#z": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com?to=http://a.net/": ("example.com", "", None, "allow"),
        "http://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://tie.test/a": ("tie.test", "/a", "tie.test", "allow"),
        "file:///etc": ("", "/etc", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    rows += [rows[1], (None, "x://net/", "<link " * 100_000)]
    columns = ("page_id", "host", "path", "rule", "verdict")
    expected = [
        dict(zip(columns, (page_id, *cases[url]), strict=True))
        for page_id, url, _ in rows
    ]
    assert_same_rows(
        filter_urls(make_pages_df(spark, rows), rules).drop("alias_rule"), expected
    )


def test_block_propagates_to_aliases_unless_allow_rule_applies(spark, rules):
    rows = [
        (1, "http://a.test/1", canonical_link_html("https://never-crawled.net/x")),
        (2, "http://a.test/2", '<meta http-equiv="Refresh" content="0; URL=1">'),
        (3, "https://A.test/2#part", None),
        (4, "http://short.test/4", ""),
        (5, "http://example.net/en/5", canonical_link_html("http://b.net/6")),
        (6, "http://b.net/6", canonical_link_html("http://example.net/en/5")),
        (7, "http://c.test/7", canonical_link_html("//b.net/6")),
        (8, "http://a.test/2?other", canonical_link_html("http://a.test/2?other")),
        (9, "http://bare.net?q", None),
    ]
    redirects = [
        ("http://short.test/4", "http://hop.test/"),
        ("http://hop.test/", "http://a.test/2"),
    ]
    redirects.append((None, "http://x.net/"))
    result_df = filter_urls(
        make_pages_df(spark, rows),
        rules,
        create_local_df(spark, redirects, "url string, target string"),
    )
    assert collect_sorted_tuples(
        result_df.select("page_id", "verdict", "alias_rule")
    ) == [
        *((page_id, "block", "net/") for page_id in (1, 2, 3, 4)),
        (5, "allow", None),
        (6, "block", None),
        (7, "allow", "example.net/en/"),
        (8, "allow", None),
        (9, "block", "net/"),
    ]


def test_random_links_and_redirects_match_connected_components_reference(spark, rules):
    rng = random.Random(0)
    site_rules = {
        "a.test/": None,
        "b.net/": ("block", "net/"),
        "c.org/fr/": ("allow", "org/fr/"),
    }
    direct_rules = {
        f"http://{site}{page_id}": site_rules[site]
        for page_id, site in enumerate(rng.choices(list(site_rules), [12, 3, 1], k=400))
    }
    urls = list(direct_rules)
    links = {url: rng.choice(urls) for url in rng.sample(urls[:300], 70)}
    redirects = [tuple(rng.sample(urls, 2)) for _ in range(70)] + [
        (url, urls[-1]) for url in urls[:60]
    ]
    roots = models.smallest_reachable([*links.items(), *redirects])

    def get_expected_verdict(url):
        alias_rules = [
            direct_rules[other]
            for other in urls
            if direct_rules[other] and roots.get(other, other) == roots.get(url, url)
        ]
        return (
            (direct_rules[url][0], None)
            if direct_rules[url]
            else min(alias_rules, default=("allow", None))
        )

    pages = [
        (page_id, url, canonical_link_html(links[url]) if url in links else None)
        for page_id, url in enumerate(urls[:300])
    ]
    expected = [(page_id, *get_expected_verdict(url)) for page_id, url, _ in pages]
    assert {rule for _, _, rule in expected} == {None, "net/", "org/fr/"}
    result_df = filter_urls(
        make_pages_df(spark, pages),
        rules,
        create_local_df(spark, redirects, "url string, target string"),
    )
    assert (
        collect_sorted_tuples(result_df.select("page_id", "verdict", "alias_rule"))
        == expected
    )


def test_extracts_and_resolves_alias_urls(spark):
    cases = {
        canonical_link_html("../up/./x?a=1&amp;b=2#f"): ["://s.test/a/up/x?a=1&b=2"],
        canonical_link_html(".."): ["://s.test/a/"],
        canonical_link_html("?page=2"): ["://s.test/a/b/c?page=2"],
        "<LINK HREF=/root REL=canonical>": ["://s.test/root"],
        "<meta content=\"5;url='//T.test/'\" http-equiv=refresh>": ["://t.test/"],
        f"<!-- {canonical_link_html('/no')} --><script>'{canonical_link_html('/no')}'</script>": [],
        '<link rel="stylesheet" href="/no"><meta http-equiv="refresh" content="30">': [],
        canonical_link_html("mailto:nobody@s.test"): [],
    }
    actual = evaluate_column_function(
        spark,
        lambda html: extract_alias_urls(lit("http://s.test/a/b/c?q"), html),
        list(cases),
    )
    assert actual == list(cases.values())


def test_empty_tables(spark, rules):
    assert filter_urls(make_pages_df(spark, []), rules).isEmpty()
    assert (
        filter_urls(
            make_pages_df(spark, [(1, "http://a.net/", "")]), rules.limit(0)
        ).first()["verdict"]
        == "allow"
    )


def test_url_filter_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.url_filter(spark, sample_dir)
    assert_same_rows(
        result_df.drop("alias_rule"),
        run_sql(queries_sql.OWN_URL_VERDICTS_SQL, sample_dir),
    )
