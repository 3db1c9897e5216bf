"""URL filtering for web pages, using explicit allow/block rules first and host reputation as a fallback.

Pages are scanned twice: once for links, which are pre-aggregated per host pair before any shuffle,
and once for URLs only. This module uses only native Spark expressions.
"""

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from string import ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm.addresses import (
    ascii_lower,
    extract_host,
    extract_path,
    normalize_host,
)
from kilowatch.llm.documents import unwrap, wrap
from kilowatch.llm.host_edges import extract_host_edges, build_parent_domain_edges
from kilowatch.llm.link_graph import PropagationSettings, propagate_trust
from kilowatch.llm.rule_lists import ALLOW, BLOCK, RULE_SCHEMA, RuleList
from kilowatch.operators.joins import lookup
from kilowatch.workspace import materialize

# Hostname tokens, delimited by dots or hyphens, that indicate advertising, adult content, gambling or spam.
BLOCKED_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or set(self.host) & set(ascii_uppercase)
        ):
            raise ValueError(f"A rule must {ALLOW} or {BLOCK} a host in lower case")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlPolicy:
    """Rules and reputation thresholds for URL filtering.

    A host is blocked if its distrust is at least ``min_distrust`` and makes up at least
    ``min_distrust_share`` of its combined trust and distrust.

    Scores are in units of one seed: a host that is the only one linking to a blocked seed gets 0.85 from it.
    The edge from a subdomain to its parent counts as ``parent_weight`` linking pages; 0 uses page links only.
    """

    rules: Sequence[Rule] = ()
    blocked_words: Sequence[str] = BLOCKED_WORDS
    min_distrust: float = 0.05
    min_distrust_share: float = 0.5
    propagation: PropagationSettings = PropagationSettings()
    parent_weight: float = 1.0


def match_longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Ties prefer block rules, then the longer host."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, -len(rule.host)),
    )
    matches = [
        F.when(
            ((host == rule.host) | host.endswith("." + rule.host))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(*matches, F.lit(None).cast("struct<name string, verdict string>"))


def filter_urls(
    pages: DataFrame,
    policy: UrlPolicy = UrlPolicy(),
    seeds: DataFrame | None = None,
    url_col: str = "url",
    html_col: str = "html",
    rule_list: DataFrame | None = None,
) -> DataFrame:
    """Add each page's ``host``, ``path``, ``rule`` and ``verdict``, and its host's ``trust`` and ``distrust``.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the host's scores
    are used. Any host, whether it has pages or is only referenced, becomes a seed if a rule matches its
    root path or, failing that, its name contains a blocked word. ``seeds`` can supply any number of
    additional ``host`` and ``trusted`` rows. A rule covering only part of a host does not make it a seed.
    A blocked seed stays blocked regardless of its trust, and a seed labelled only as trusted stays allowed.

    The policy's rules compile to a single expression, which scales to hundreds of rules. Pass larger
    sets as ``rule_list``, in the schema `RuleList` expects; both sources then have equal precedence.

    A null URL, or one without ``://``, has an empty host and path and is allowed. A page without
    HTML has no links. Rows are not deduplicated: each copy gets a verdict and contributes its links.
    """
    url = quoted_col(url_col).cast("string")
    match_rules = _build_rule_matcher(policy.rules, rule_list)
    links = materialize(
        extract_host_edges(pages, url_col, html_col)
        .groupBy("source", "target")
        .agg(F.sum("weight").alias("weight"))
    )
    page_counts = materialize(
        pages.groupBy(normalize_host(extract_host(url)).alias("site")).count()
    )
    explicit_seeds = (
        []
        if seeds is None
        else [
            seeds.select(
                normalize_host(ascii_lower(F.col("host"))).alias("host"), "trusted"
            )
        ]
    )
    hostnames = reduce(
        DataFrame.union,
        [df.select("host") for df in explicit_seeds],
        page_counts.select("site").union(links.select("target")),
    )
    hosts = materialize(hostnames.toDF("host").dropna().distinct())
    edges = links.union(build_parent_domain_edges(hosts, policy.parent_weight))
    all_seeds = reduce(
        DataFrame.union,
        explicit_seeds,
        _label_seed_hosts(hosts, match_rules, policy.blocked_words),
    )
    all_seeds = materialize(
        all_seeds.filter(F.col("trusted").isNotNull() & (F.col("host") != ""))
    )

    distrust = F.col("distrust")
    is_distrusted = (distrust >= policy.min_distrust) & (
        distrust >= policy.min_distrust_share * (distrust + F.col("trust"))
    )
    scores = propagate_trust(edges, all_seeds, policy.propagation).join(
        all_seeds.groupBy("host").agg(F.bool_and("trusted").alias("trusted")),
        "host",
        "left",
    )
    reputation = materialize(
        scores.select(
            F.col("host").alias("site"),
            "trust",
            distrust,
            F.coalesce(~F.col("trusted"), is_distrusted).alias("blocked"),
        )
    )

    urls = wrap(pages, extract_host(url).alias("host"), extract_path(url).alias("path"))
    urls_with_rules = match_rules(urls).withColumn(
        "site", normalize_host(F.col("host"))
    )
    return unwrap(
        lookup(urls_with_rules, reputation, "site", "left", page_counts),
        {
            "host": F.col("host"),
            "path": F.col("path"),
            "rule": F.col("rule.name"),
            "verdict": F.coalesce(
                "rule.verdict", F.when(F.col("blocked"), BLOCK).otherwise(ALLOW)
            ),
            "trust": F.coalesce("trust", F.lit(0.0)),
            "distrust": F.coalesce(distrust, F.lit(0.0)),
        },
    )


def _build_rule_matcher(
    rules: Sequence[Rule], rule_list: DataFrame | None
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds the longest matching ``rule`` to a DataFrame with ``host`` and ``path``."""
    if rule_list is None:
        return lambda urls: urls.withColumn(
            "rule", match_longest_rule(rules, F.col("host"), F.col("path"))
        )
    policy_rules = rule_list.sparkSession.createDataFrame(
        list(map(astuple, rules)), RULE_SCHEMA
    )
    return RuleList(policy_rules.union(rule_list.select(policy_rules.columns))).match


def _label_seed_hosts(
    hosts: DataFrame,
    match_rules: Callable[[DataFrame], DataFrame],
    blocked_words: Sequence[str],
) -> DataFrame:
    root_urls = match_rules(hosts.withColumn("path", F.lit("/")))
    has_blocked_word = F.arrays_overlap(
        F.split("host", "[.-]"), F.lit(list(blocked_words)).cast("array<string>")
    )
    return root_urls.select(
        "host",
        F.coalesce(
            F.col("rule.verdict") == ALLOW, F.when(has_blocked_word, False)
        ).alias("trusted"),
    )
