"""Check URL rules against hand-written cases and SQL, and trust propagation against its exact solution. Hosts are fictitious."""

import numpy as np
import pytest

from loadtally.llm.url_filter import (
    EXAMPLE_RULES,
    URL_RULES_SQL,
    extract_host_links,
    classify_urls,
    propagate_trust,
    query_url_filter,
    create_rules_df,
)
from loadtally.sources.readers import create_dataframe
from tests.compare import assert_matches_sql, to_sorted_rows
from tests.llm.odd_rows import with_conflicting_columns

EDGES_SCHEMA = "src string, dst string, weight double"
SEEDS_SCHEMA = "host string, trust double, distrust double"


def pages(spark, rows):
    rows_with_ids = [(page_id, *row) for page_id, row in enumerate(rows)]
    return with_conflicting_columns(
        create_dataframe(
            spark, rows_with_ids, "page_id bigint, url string, html string"
        )
    )


def test_longest_matching_rule_takes_precedence(spark, as_if_huge):
    expected = {
        "https://WWW.Example.ORG/es/1?x=/y#z": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://a.org?u=http://b.com/de/": ("a.org", "", None, "allow"),
        "ftp://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
        "http://É.com:80/de/": ("É.com:80", "/de/", None, "allow"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
        f"http://{'a.' * 5000}com/fr/": (
            "a." * 5000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        **dict.fromkeys(["example.org/es/", "", None], ("", "", None, "allow")),
    }
    rules = [*EXAMPLE_RULES, ("tie.test", "/", "allow"), ("TIE.test", "/", "block")]
    rules += [(None, "", "block"), ("com", "", None)]
    pages_df = pages(spark, [(url, None) for url in expected])
    classified_rows = (
        classify_urls(pages_df.union(pages_df), create_rules_df(spark, rules))
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:5] for row in classified_rows] == [
        expected_row for expected_row in expected.values() for _ in range(2)
    ]


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = (
        """<A class="x" HREF = 'HTTPS://B.test/x'><a href=//c.test?q><a href="/local"><a href="http://a.test">
        <img src="http://d.test"><a data-href="http://e.test"><a href="http://b.test">"""
        + "<p>text</p>" * 50_000
    )
    links_df = extract_host_links(pages(spark, [("http://a.test", html), (None, html)]))
    assert to_sorted_rows(links_df) == [("a.test", "b.test"), ("a.test", "c.test")]


def test_host_linking_to_blocked_host_is_blocked_unless_trusted(spark):
    links = dict(
        bad="victim",
        victim="",
        shill="bad",
        fan="shill",
        good="press",
        press="bad",
        alone="",
    )
    pages_df = pages(
        spark,
        [
            (f"http://{host}/", f'<a href="http://{target}">')
            for host, target in links.items()
        ],
    )
    classified_df = classify_urls(
        pages_df,
        create_rules_df(spark, [("bad", "/", "block"), ("good", "/", "allow")]),
    )
    assert {
        row.host for row in classified_df.filter("verdict = 'block'").collect()
    } == {"bad", "shill", "fan"}


def test_domain_with_many_blocked_subdomains_is_blocked(spark):
    blocked_hosts = ["a.farm.test", "b.farm.test", "c.farm.test", "10.1.1.1"]
    hosts = [*blocked_hosts, "farm.test", "d.farm.test", "other.test", "11.1.1.1"]
    pages_df = pages(spark, [(f"http://{host}/", None) for host in hosts])
    unmatched_df = classify_urls(
        pages_df,
        create_rules_df(spark, [(host, "/", "block") for host in blocked_hosts]),
    ).filter("rule IS NULL")
    assert {
        row.host: (row.verdict, row.distrust > 0) for row in unmatched_df.collect()
    } == {
        "farm.test": ("block", True),
        "d.farm.test": ("allow", True),
        "other.test": ("allow", False),
        "11.1.1.1": ("allow", False),
    }


def test_trust_scores_match_personalized_pagerank(spark):
    rng = np.random.default_rng(0)
    edges = (rng.random((30, 30)) < 0.1) & ~np.eye(30, dtype=bool)
    seeds = rng.random((30, 2)).round()
    links_df = create_dataframe(
        spark, [(*pair, 1.0) for pair in np.argwhere(edges).astype(str)], EDGES_SCHEMA
    )
    seeds_df = create_dataframe(
        spark, [(str(n), *pair) for n, pair in enumerate(seeds)], SEEDS_SCHEMA
    )
    actual = np.zeros((30, 2))
    for host, *scores in propagate_trust(
        links_df, seeds_df, damping=0.5, tolerance=1e-3
    ).collect():
        actual[int(host)] = scores
    for direction, adjacency in enumerate([edges, edges.T]):
        transition_matrix = adjacency / np.maximum(
            adjacency.sum(axis=1, keepdims=True), 1
        )
        expected = np.linalg.solve(
            np.eye(30) - 0.5 * transition_matrix.T, seeds[:, direction]
        )
        assert np.abs(actual[:, direction] - expected).sum() == pytest.approx(
            0, abs=1e-3 * seeds[:, direction].sum()
        )


def test_handles_empty_pages_and_empty_rules(spark):
    assert classify_urls(
        pages(spark, []), create_rules_df(spark, EXAMPLE_RULES)
    ).isEmpty()
    assert (
        classify_urls(
            pages(spark, [("http://a.test/", "")]), create_rules_df(spark, [])
        )
        .first()
        .verdict
        == "allow"
    )


def test_sample_rule_results_match_sql(spark, sample_dir):
    result_df = query_url_filter(spark, sample_dir).select(
        "page_id", "host", "path", "rule"
    )
    assert_matches_sql(result_df, sample_dir, URL_RULES_SQL)
