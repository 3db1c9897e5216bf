"""Host graph edges built from page links and subdomain relationships.

Both edge types have the columns ``source``, ``target`` and ``weight``, and are computed with Spark expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import quoted_col
from kilowatch.llm.addresses import ascii_lower, extract_host, normalize_host
from kilowatch.operators.joins import lookup

# Also match comments and scripts, so that tags inside them are skipped.
_TAG_PATTERN = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:a|area|base|frame|link|meta)\s[^<>]*+))"
_REL_PATTERN = r"""(?i)\srel\s*+=\s*+(?:"[^"]*?|'[^']*?)?\b(?:{})\b"""
_DISOWNED = _REL_PATTERN.format("nofollow|sponsored|ugc")
_CANONICAL = _REL_PATTERN.format("canonical")
_REFRESH_PATTERN = r"""(?i)\shttp-equiv\s*+=\s*+["']?+refresh\b"""
_ABSOLUTE_URL_PATTERN = r"""\s*+=\s*+["']?+\s*+(?:https?:)?//([^/?#\\"'\s]++)"""
# Maximum length of a DNS name, in characters.
_MAX_HOSTNAME_LENGTH = 253


def extract_host_edges(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return an edge of weight 1 for each page and each distinct external host it links to.

    Doorway pages often have no anchors, so meta refreshes, frames, canonical URLs and base URLs count
    as links alongside anchors and image maps. Comments, scripts, iframes, stylesheets and links
    marked nofollow, sponsored or ugc are ignored.
    """
    tags = F.filter(
        F.regexp_extract_all(quoted_col(html_col), F.lit(_TAG_PATTERN), 1),
        lambda tag: tag.contains("//"),
    )
    targets = F.explode(
        F.array_distinct(F.transform(tags, _extract_target_host))
    ).alias("target")
    links = pages.filter(quoted_col(html_col).contains("//")).select(
        normalize_host(extract_host(quoted_col(url_col))).alias("source"),
        targets,
        F.lit(1).alias("weight"),
    )
    return links.filter(
        (F.col("source") != "")
        & (F.col("target") != "")
        & (F.col("source") != F.col("target"))
    )


def build_parent_domain_edges(hosts: DataFrame, weight: float = 1.0) -> DataFrame:
    """Return an edge from each distinct ``host`` to its nearest parent domain in ``hosts``.

    Distrust then propagates from a site to its subdomains and the hosts linking to them, but not from one
    bad tenant to its platform or sibling subdomains. Top-level domains are never used as parents.
    """
    n_labels = F.size(F.split(F.right("host", F.lit(_MAX_HOSTNAME_LENGTH + 1)), r"\."))
    parent_domains = F.transform(
        F.sequence(F.lit(2), n_labels - 1),
        lambda count: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -count
        ),
    )
    candidates = hosts.select(
        F.col("host").alias("source"),
        F.explode(F.when(n_labels > 2, parent_domains)).alias("host"),
    )
    nearest_parent = F.max_by("host", F.length("host")).alias("target")
    return (
        lookup(candidates, hosts.select("host"), "host", "semi")
        .groupBy("source")
        .agg(nearest_parent, F.lit(weight).alias("weight"))
    )


def _extract_target_host(tag: Column) -> Column:
    def extract_attribute_host(attribute: str) -> Column:
        return F.regexp_extract(tag, f"(?i){attribute}{_ABSOLUTE_URL_PATTERN}", 1)

    host = (
        F.when(
            tag.ilike("meta%"),
            F.when(tag.rlike(_REFRESH_PATTERN), extract_attribute_host(r"\burl")),
        )
        .when(
            tag.ilike("link%"),
            F.when(tag.rlike(_CANONICAL), extract_attribute_host(r"\shref")),
        )
        .when(tag.ilike("frame%"), extract_attribute_host(r"\ssrc"))
        .when(~tag.rlike(_DISOWNED), extract_attribute_host(r"\shref"))
    )
    return normalize_host(ascii_lower(host))
