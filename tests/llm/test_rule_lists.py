"""Tests for matching URLs to large rule lists, checked against brute force. All sites and lists are fictional."""

import random

import pytest
from pyspark.sql import functions as F

from kilowatch.llm import urls
from kilowatch.llm.rule_lists import RULE_SCHEMA, RuleList, read_rule_list
from tests.compare import assert_same_rows

INTERNAL_COLUMNS = ["row", "stem", "reach", "count", "domain", "prefix", "a.b"]


def find_best_rule(rules: list[tuple], host: str, path: str) -> tuple:
    matches = [
        (
            len(domain + prefix),
            verdict == "block",
            len(domain),
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return max(matches)[3:] if matches else (None, None)


@pytest.mark.parametrize("session", ["spark", "hostile_spark"])
def test_joins_select_longest_matching_rule(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)

    def generate_host_and_path(max_labels: int) -> tuple[str, str]:
        labels = rng.choices(
            ["a", "ab", "b", "é", "net", ""], k=rng.randint(1, max_labels)
        )
        return ".".join(labels), "".join(
            rng.choices("//xé😀", k=rng.randint(0, max_labels + 1))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ] + [("allow", "both.org", "/"), ("block", "both.org", "/")]
    edge_case_rules = [
        ("block", "Capital.ORG", None),
        ("block", None, "/"),
        ("maybe", "org", ""),
        (None, "org", ""),
    ]
    url_rows = [generate_host_and_path(4) for _ in range(2000)] + [
        ("ab.net", f"/x{i}") for i in range(1000)
    ]
    url_rows += [
        ("both.org", "/"),
        ("capital.org", None),
        ("capital.org", None),
        (None, None),
        ("a." * 50_000 + "both.org", "/" * 100_000),
    ]

    urls_df = spark.createDataFrame(url_rows, "host string, path string").withColumns(
        dict.fromkeys([*INTERNAL_COLUMNS, "rule"], F.lit("mine"))
    )
    matched_df = RuleList(
        spark.createDataFrame(rules * 2 + edge_case_rules, RULE_SCHEMA).withColumn(
            "domain", F.lit("mine")
        )
    ).match(urls_df)
    valid_rules = [rule for rule in rules if rule[1]] + [("block", "capital.org", "")]
    expected = [
        (
            host,
            path,
            *["mine"] * len(INTERNAL_COLUMNS),
            *find_best_rule(valid_rules, host or "", path or ""),
        )
        for host, path in url_rows
    ]
    assert {row[-1] for row in expected} == {"allow", "block", None}
    assert_same_rows(matched_df.select("*", "rule.*").drop("rule"), expected)


def test_handles_empty_rule_list_and_empty_input(spark):
    empty_rules = RuleList(spark.createDataFrame([], RULE_SCHEMA))
    urls_df = spark.sql("SELECT 'a.net' AS host, '/' AS path")
    assert_same_rows(empty_rules.match(urls_df), [("a.net", "/", None)])
    assert empty_rules.match(urls_df.limit(0)).isEmpty()


def test_parses_common_blocklist_formats(spark, tmp_path):
    lines = [
        "# hosts",
        "! title",
        "",
        " One.net ",
        "0.0.0.0\ttwo.net # ads",
        "0.0.0.0 #",
        "*.three.net",
        "https://four.net/Ads/",
        "five.net/watch?v=1",
    ]
    (tmp_path / "list.txt").write_text("\r\n".join(lines))
    expected = [
        ("one.net", ""),
        ("two.net", ""),
        ("three.net", ""),
        ("four.net", "/Ads/"),
    ]
    assert_same_rows(
        read_rule_list(spark, str(tmp_path), "block"),
        [("block", *rule) for rule in expected],
    )


def test_rule_list_combines_with_policy_rules_and_seeds_propagation(spark):
    blocklist_df = spark.createDataFrame(
        [("block", "bad.net", ""), ("block", "mixed.net", "/ads/")], RULE_SCHEMA
    )
    cases = [
        ("http://www.bad.net/x", "", "bad.net", "block"),
        ("http://www.bad.net/help/x", "", "bad.net/help/", "allow"),
        ("http://mixed.net/ads/1", "", "mixed.net/ads/", "block"),
        ("http://doorway.net/", '<a href="//cdn.bad.net/">', None, "block"),
        ("http://reader.net/", '<a href="//mixed.net/">', None, "allow"),
    ]
    pages_df = spark.createDataFrame(
        [case[:2] for case in cases], "url string, html string"
    )
    result = urls.filter_urls(
        pages_df,
        urls.UrlPolicy([urls.Rule("allow", "bad.net", "/help/")]),
        rule_list=blocklist_df,
    )
    assert_same_rows(result.select("url", "html", "rule", "verdict"), cases)
