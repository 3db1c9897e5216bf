"""Match URLs against allowlists and blocklists of any size using equi-joins.

A rule matches a URL if its host is a suffix of the URL's host and its path is a prefix of the
URL's path. Distinct hosts are first joined on their suffixes to find the path lengths of applicable
rules. Each URL's path is truncated to the longest of those, giving its *stem*, and each distinct stem
looks up one prefix per length. Most rules cover a whole host, whose pages then share one stem, and a
host with a million rules needs only as many lookups per stem as there are distinct path lengths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatch.llm.addresses import ascii_lower, extract_host, extract_path
from kilowatch.operators.joins import lookup
from kilowatch.workspace import stage

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
# An entry may be prefixed with a hosts-file sinkhole address, a scheme, or a subdomain wildcard.
_ENTRY_PATTERN = r"^\s*+(?:(?:0\.0\.0\.0|127\.0\.0\.1|::1?)\s++)?+(?:[A-Za-z]++://)?+(?:\*?\.)?+([^\s#!][^\s#]*+)"


def read_rule_list(spark: SparkSession, path: str, verdict: str) -> DataFrame:
    """Read rules from text files with one entry per line, such as ``example.org``, ``example.org/ads/`` or ``0.0.0.0 example.org``.

    Blank lines, lines starting with ``!``, and anything after a ``#`` are ignored. An entry without
    a path covers every path on its host. Entries with a query string are skipped, since a rule on
    the path alone would match more URLs than intended.
    """
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"A list must {ALLOW} or {BLOCK}, not {verdict!r}")
    url = F.concat(F.lit("://"), F.regexp_extract("value", _ENTRY_PATTERN, 1))
    entries = spark.read.text(path).filter(
        ~url.contains("?") & (extract_host(url) != "")
    )
    return entries.select(
        F.lit(verdict).alias("verdict"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )


class RuleList:
    """Rules with ``verdict``, ``host`` and ``path`` columns, staged for matching.

    Hosts are ASCII-lowercased, and a null path is treated as empty. Rows without a host or with a verdict other
    than allow or block are ignored, as are extra columns. If a rule has both verdicts, block takes precedence.
    """

    def __init__(self, rules: DataFrame) -> None:
        valid_rules = rules.filter(
            F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
        )
        key_cols = [
            ascii_lower(F.col("host")).alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        ]
        self._rules = stage(
            valid_rules.groupBy(*key_cols).agg(
                F.bool_or(F.col("verdict") == BLOCK).alias("blocks")
            )
        )
        self._lengths = stage(
            self._rules.groupBy("domain").agg(
                F.collect_set(F.length("prefix")).alias("lengths")
            )
        )
        self._most_labels = (
            self._lengths.agg(
                F.max(F.regexp_count("domain", F.lit(r"\.")) + 1)
            ).first()[0]
            or 1
        )

    def match(self, urls: DataFrame) -> DataFrame:
        """Add ``rule``: the ``name`` and ``verdict`` of the longest rule matching each ``host`` and ``path``, or null.

        Ties prefer block rules, then the longer host. A null host or path is treated as empty.
        """
        url_cols = [
            F.coalesce(name, F.lit("")).alias(name) for name in ("host", "path")
        ]
        rows = urls.drop("rule").select(F.struct("*").alias("row"), *url_cols)
        host_counts = stage(rows.groupBy("host").count())
        matched_hosts = stage(self._ruled_hosts(host_counts))
        stem = F.left("path", F.coalesce("reach", F.lit(0))).alias("stem")
        with_stems = lookup(
            rows, matched_hosts.select("host", "reach"), "host", "left", host_counts
        ).select("row", "host", stem)
        stem_counts = stage(with_stems.groupBy("host", "stem").count())
        best_matches = stage(
            self._winners(lookup(stem_counts.drop("count"), matched_hosts, "host"))
        )
        return lookup(
            with_stems, best_matches, ["host", "stem"], "left", stem_counts
        ).select("row.*", "rule")

    def _ruled_hosts(self, hosts: DataFrame) -> DataFrame:
        """Return hosts that have rules, with their matching ``domains`` and maximum rule path length (``reach``)."""
        label_counts = F.sequence(
            F.lit(1),
            F.least(F.regexp_count("host", F.lit(r"\.")) + 1, F.lit(self._most_labels)),
        )
        suffixes = hosts.select(
            "host", F.explode(label_counts).alias("labels")
        ).selectExpr("host", "substring_index(host, '.', -labels) AS domain")
        return (
            lookup(suffixes, self._lengths, "domain")
            .groupBy("host")
            .agg(
                F.collect_list(F.struct("domain", "lengths")).alias("domains"),
                F.max(F.array_max("lengths")).alias("reach"),
            )
        )

    def _winners(self, stems: DataFrame) -> DataFrame:
        prefix_lengths = stems.select("host", "stem", F.inline("domains")).withColumn(
            "length", F.explode("lengths")
        )
        candidates = prefix_lengths.filter(F.col("length") <= F.length("stem")).select(
            "host", "stem", "domain", F.left("stem", "length").alias("prefix")
        )
        name = F.concat("domain", "prefix")
        verdict = F.when(F.col("blocks"), BLOCK).otherwise(ALLOW)
        rule = F.struct(name.alias("name"), verdict.alias("verdict"))
        priority = F.struct(F.length(name), "blocks", F.length("domain"))
        return (
            lookup(candidates, self._rules, ["domain", "prefix"])
            .groupBy("host", "stem")
            .agg(F.max_by(rule, priority).alias("rule"))
        )
