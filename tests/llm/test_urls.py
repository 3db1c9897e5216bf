"""Tests for URL rules, link extraction and trust propagation against Python and NumPy references. All sites are fictional."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatch.llm import host_edges, link_graph, queries, sql, urls
from kilowatch.llm.link_graph import PropagationSettings, propagate_trust
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, assert_passed_through, run_sql


def make_pages(spark, rows: list[tuple]):
    pages_df = spark.createDataFrame(rows, "url string, html string")
    return pages_df.select(
        "*",
        *[
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMNS, "site", "source", "host"]
        ],
    )


def make_html_links(*hosts: str) -> str:
    return "".join(f'<a href="https://{host}/">see</a>' for host in hosts)


def personalized_pagerank(
    weights: np.ndarray, seeds: np.ndarray, damping: float
) -> np.ndarray:
    """Return the stationary distribution of a random walk with restart at the seeds. Dangling nodes always restart."""
    restart = seeds / seeds.sum()
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1e-300), restart
    )
    return np.linalg.solve(
        np.eye(len(seeds)) - damping * transition_matrix.T, (1 - damping) * restart
    )


@pytest.mark.parametrize(
    ("session", "edges_per_lot"), [("spark", 1000), ("hostile_spark", 3)]
)
def test_scores_match_personalized_pagerank_on_forward_and_reversed_graphs(
    request, session, edges_per_lot
):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    n_hosts = 50
    edges = [
        (rng.randrange(40), rng.randrange(n_hosts), float(rng.randint(1, 5)))
        for _ in range(120)
    ]
    edges += (
        [(0, target, 1.0) for target in range(30)]
        + [(source, 1, 2.0) for source in range(30)]
        + edges[:10]
    )
    weights = np.zeros((n_hosts, n_hosts))
    for source, target, weight in edges:
        weights[source, target] += weight * (source != target)
    invalid_edges = [
        (None, 1, 1.0),
        (2, None, 1.0),
        (2, 3, None),
        (2, 3, -1.0),
        (2, 3, 0.0),
        (2, 3, float("nan")),
        (2, 3, float("inf")),
    ]
    seeds = [
        (0, True),
        (5, True),
        (5, True),
        (1, False),
        (5, False),
        (None, True),
        (7, None),
    ]
    scores_df = propagate_trust(
        spark.createDataFrame(
            edges + invalid_edges, "source long, target long, weight double"
        ).withColumn("host", F.lit("mine")),
        spark.createDataFrame(seeds, "host long, trusted boolean"),
        PropagationSettings(damping=0.4, tolerance=1e-4, edges_per_lot=edges_per_lot),
    )
    actual = np.zeros((2, n_hosts))
    for host, *host_scores in collect_rows(scores_df):
        actual[:, host] = host_scores
    for scores, adjacency, seed_hosts in [
        (actual[0], weights, [0, 5]),
        (actual[1], weights.T, [1, 5]),
    ]:
        assert (
            np.abs(
                scores / scores.sum()
                - personalized_pagerank(
                    adjacency, np.isin(np.arange(n_hosts), seed_hosts), 0.4
                )
            ).sum()
            < 2e-4
        )


def test_propagation_step_does_not_shuffle_edges(hostile_spark, capsys, monkeypatch):
    original_step = link_graph._passed_on
    monkeypatch.setattr(
        link_graph,
        "_passed_on",
        lambda *dfs: original_step(*dfs).explain() or original_step(*dfs),
    )
    edges_df = hostile_spark.createDataFrame(
        [("a", "b", 1)], "source string, target string, weight long"
    )
    propagate_trust(
        edges_df,
        hostile_spark.createDataFrame([("b", True)], "host string, trusted boolean"),
    )
    plan = capsys.readouterr().out
    assert plan.count("InMemoryTableScan") == 2 and not re.search(
        r"ENSURE_REQUIREMENTS.*\n(.*Filter.*\n)?.*InMemoryTableScan", plan
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?a=/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "a://É.com/de/\nx://b.org/": ("É.com", "/de/\nx://b.org/", "com/de/", "block"),
        "http://telecom/de/": ("telecom", "/de/", None, "allow"),
        "http://big-casino.com/fr/": ("big-casino.com", "/fr/", "com/fr/", "allow"),
        "http://me@big-casino.com.:8080/"
        + "x"
        * 100_000: ("me@big-casino.com.:8080", "/" + "x" * 100_000, None, "block"),
        "http://roads.net/": ("roads.net", "/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result = urls.filter_urls(
        make_pages(spark, [(url, None) for url in cases] * 2),
        urls.UrlPolicy(queries.URL_RULES),
    )
    assert_same_rows(
        result.select("url", "host", "path", "rule", "verdict"),
        [(url, *expected) for url, expected in cases.items()] * 2,
    )
    assert_passed_through(result)


def test_block_takes_precedence_for_equal_length_rules(spark):
    rules = [urls.Rule("allow", "a.net", "/"), urls.Rule("block", "net", "/xy")]
    assert (
        spark.range(1)
        .select(urls.match_longest_rule(rules, F.lit("a.net"), F.lit("/xyz")))
        .first()[0]
        .verdict
        == "block"
    )


def test_extracts_edges_only_from_followable_external_links(spark):
    html = """<A class=x HREF = 'HTTP://One.net:80/a'>1</A> <a href=//two.net>2</a> <a href="https://one.net/again">
        <a href="/local//x"> <a href="https://home.net/self"> <a href="mailto:x@three.net"> <a data-href="//four.net">
        <a rel="noopener nofollow" href="//five.net"> <a href="//six.net" rel=ugc> <!-- <a href="//seven.net"> -->
        <script>write('<a href="//eight.net">')</script> <link href="//nine.net"> <a rel="me" href="//ten.net/nofollow">"""
    rows = [
        ("http://home.net/", html + "<a " * 100_000 + "<!--" * 100_000),
        (None, make_html_links("one.net")),
        ("http://home.net/", ""),
    ]
    assert_same_rows(
        host_edges.extract_host_edges(make_pages(spark, rows)),
        [("home.net", target, 1) for target in ("one.net", "two.net", "ten.net")],
    )


def test_extracts_edges_from_redirects_and_non_anchor_links(spark):
    html = """<META HTTP-EQUIV="Refresh" content="0;URL='https://refresh.net/a'"> <frame name=all src="//frame.net">
        <link href="http://canonical.net/a" rel=canonical> <base href="https://base.net/"> <area href="//map.net">
        <meta property="og:url" content="url=//other.net"> <link rel="stylesheet" href="//other.net/canonical">
        <iframe src="//other.net"></iframe> <img src="//other.net"> <article href="//other.net"> <area rel=nofollow href="//other.net">"""
    result = host_edges.extract_host_edges(
        make_pages(spark, [("http://home.net/", html)])
    ).select("target")
    assert_same_rows(
        result,
        [(f"{name}.net",) for name in ("refresh", "frame", "canonical", "base", "map")],
    )


def test_links_host_to_nearest_known_parent_domain(hostile_spark):
    deep_subdomain = "x." * 50_000 + "site.net"
    hosts = [
        "net",
        "site.net",
        "www.site.net",
        "a.b.site.net",
        "c.www.site.net",
        "website.net",
        "a.lone.org",
        "b.lone.org",
        deep_subdomain,
        "",
        None,
    ]
    result = host_edges.build_parent_domain_edges(
        hostile_spark.createDataFrame([(host,) for host in hosts], "host string"), 2.0
    )
    expected_parents = {
        "www.site.net": "site.net",
        "a.b.site.net": "site.net",
        "c.www.site.net": "www.site.net",
        deep_subdomain: "site.net",
    }
    assert_same_rows(result, [(*edge, 2.0) for edge in expected_parents.items()])


def test_distrust_propagates_to_subdomains_but_not_parent_domains(spark):
    html_by_host = {
        "www.listed.net": "",
        "fan.net": make_html_links("shop.listed.net"),
        "casino.blogs.net": "",
        "blogs.net": "",
        "baking.blogs.net": "",
    }
    seeds_df = spark.createDataFrame(
        [("listed.net", False), (None, False)], "host string, trusted boolean"
    )
    result = urls.filter_urls(
        make_pages(
            spark, [(f"http://{host}/", html) for host, html in html_by_host.items()]
        ),
        seeds=seeds_df,
    )
    expected_blocked = [
        ("www.listed.net", 0.85 / 2),
        ("fan.net", 0.85**2 / 2),
        ("casino.blogs.net", 1.0),
    ]
    assert_same_rows(
        result.filter("verdict = 'block' OR distrust > 0").select(
            "host", "distrust", "verdict"
        ),
        [(*row, "block") for row in expected_blocked],
    )


def test_blocks_hosts_linking_to_distrusted_hosts_unless_trust_outweighs_distrust(
    spark,
):
    html_by_host = {
        "library.org": make_html_links("paper.net"),
        "archive.org": make_html_links("paper.net"),
        "paper.net": make_html_links("lucky-casino.net"),
        "doorway.net": make_html_links("lucky-casino.net"),
        "feeder.net": make_html_links("doorway.net"),
        "lucky-casino.net": make_html_links("victim.net"),
        "victim.net": "",
        "reseller.net": make_html_links("listed.net"),
    }
    seeds_df = spark.createDataFrame(
        [("LISTED.net", False)], "host string, trusted boolean"
    )
    result = urls.filter_urls(
        make_pages(
            spark, [(f"http://{host}/", html) for host, html in html_by_host.items()]
        ),
        urls.UrlPolicy(queries.URL_RULES),
        seeds_df,
    )
    blocked_hosts = {row.host for row in result.filter("verdict = 'block'").collect()}
    assert blocked_hosts == {
        "lucky-casino.net",
        "doorway.net",
        "feeder.net",
        "reseller.net",
    }


def test_empty_input_returns_no_rows(spark):
    assert urls.filter_urls(
        make_pages(spark, []), urls.UrlPolicy(blocked_words=())
    ).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    columns, expected = run_sql(sql.URL_RULE_VERDICTS, sample_dir)
    result = queries.url_verdicts(spark, sample_dir).withColumn(
        "rule_verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    )
    assert_same_rows(result.select(*columns), expected)
    assert {row.verdict for row in result.filter("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
