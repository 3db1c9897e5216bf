"""Keep the supplier dictionary in sync with the supplier name spellings used in the feeds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatch.functions.names import normalize_name
from kilowatch.operators.components import connected_components
from kilowatch.operators.conform import with_short_name
from kilowatch.operators.fuzzy import find_fuzzy_matches
from kilowatch.operators.joins import lookup
from kilowatch.operators.ranking import max_per_group
from kilowatch.operators.tariffs import (
    DROP_KEY,
    build_drop_sequence,
    get_latest_drop_dates,
)
from kilowatch.workspace import materialize


def filter_unmapped_rows(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the rows whose ``proveedor`` is null or has no exact match in the dictionary."""
    return lookup(
        df, aliases.select(F.col("full_name").alias("proveedor")), "proveedor", "anti"
    )


def _count_spellings(lines: DataFrame) -> DataFrame:
    return (
        lines.dropna(subset="proveedor")
        .groupBy("proveedor")
        .agg(F.count("*").alias("line_count"))
    )


def find_unmapped_suppliers(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the spellings that default to Unknown, with their overall and current usage."""
    usage_counts = materialize(lines.groupBy("proveedor", *DROP_KEY).count())
    latest_drops = get_latest_drop_dates(usage_counts).toDF("feed", "newest_drop")
    return (
        lookup(filter_unmapped_rows(usage_counts, aliases), latest_drops, "feed")
        .groupBy("proveedor")
        .agg(
            F.sum("count").alias("line_count"),
            F.count_distinct("feed").alias("feed_count"),
            F.min("drop_date").alias("first_drop"),
            F.max("drop_date").alias("last_drop"),
            F.sum(
                F.when(
                    F.col("drop_date") == F.col("newest_drop"), F.col("count")
                ).otherwise(0)
            ).alias("current_lines"),
        )
    )


def find_frequent_suppliers(
    lines: DataFrame, aliases: DataFrame, one_in: int = 1000
) -> DataFrame:
    """Return the spellings that account for at least ``1 / one_in`` of the lines with a non-null supplier.

    Partial aggregation reduces the lines to per-spelling counts before the shuffle, so exact counts
    are about as cheap as an approximate sketch.
    """
    counts = materialize(
        _count_spellings(lines).withColumnRenamed("line_count", "estimated_lines")
    )
    counts_with_total = counts.withColumn(
        "total_lines", counts.agg(F.sum("estimated_lines")).scalar()
    )
    frequent = counts_with_total.filter(
        F.col("estimated_lines") * one_in >= F.col("total_lines")
    )
    return with_short_name(frequent, aliases, "proveedor", "sply_nm")


def suggest_aliases(
    lines: DataFrame, aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Suggest the nearest dictionary entry within ``max_distance`` edits for each unmapped spelling.

    Case, accents, spaces and punctuation are ignored. Ties are broken by full name, ascending.
    """
    unmapped = materialize(
        filter_unmapped_rows(_count_spellings(lines), aliases).withColumn(
            "probe", normalize_name("proveedor")
        )
    )
    entries = materialize(
        aliases.groupBy(normalize_name("full_name").alias("entry"))
        .agg(F.min(F.struct("full_name", "short_name")).alias("alias"))
        .filter(F.col("entry") != "")
    )
    probes = unmapped.select("probe").filter(F.col("probe") != "").distinct()
    matches = lookup(
        find_fuzzy_matches(probes, entries.select("entry"), max_distance),
        entries,
        "entry",
    )
    best_matches = materialize(
        matches.groupBy("probe").agg(
            F.min(F.struct("distance", "alias")).alias("nearest")
        )
    )
    return lookup(unmapped, best_matches, "probe", "left").select(
        "proveedor", "nearest.alias.*", "nearest.distance", "line_count"
    )


def apply_reviews(aliases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each spelling with its code before and after its latest review; null means no entry."""
    latest_reviews = max_per_group(
        reviews, ["spelling"], ["reviewed_on", "review_id", "short_name"]
    )
    decisions = latest_reviews.select(
        F.col("spelling").alias("full_name"),
        "review_id",
        F.col("short_name").alias("decision"),
    )
    merged = aliases.join(decisions, "full_name", "full").select(
        "full_name",
        F.col("short_name").alias("old_short_name"),
        F.when(F.col("review_id").isNull(), F.col("short_name"))
        .otherwise(F.col("decision"))
        .alias("new_short_name"),
    )
    old_code = F.col("old_short_name")
    new_code = F.col("new_short_name")
    action = (
        F.when(old_code.eqNullSafe(new_code), "unchanged")
        .when(old_code.isNull(), "inserted")
        .when(new_code.isNull(), "deleted")
    )
    return merged.withColumn("action", action.otherwise("updated"))


def build_merged_dictionary(changes: DataFrame) -> DataFrame:
    """Build the updated dictionary from the output of `apply_reviews`."""
    return changes.select(
        "full_name", F.col("new_short_name").alias("short_name")
    ).dropna()


def with_affected_lines(changes: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``affected_lines``, the number of archived lines that each `apply_reviews` change would remap."""
    counts = _count_spellings(lines).toDF("full_name", "line_count")
    affected_count = F.when(F.col("action") != "unchanged", F.col("line_count"))
    return changes.join(counts, "full_name", "left").select(
        *changes.columns, F.coalesce(affected_count, F.lit(0)).alias("affected_lines")
    )


def cluster_spellings(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Cluster spellings into connected components, linking those that are one edit apart or share a code.

    Spellings with the same normalized name share a node, and entries with the same code link to a
    single hub node, so neither kind of group needs pairwise edges.
    """
    observed = lines.select(F.col("proveedor").alias("spelling")).dropna().distinct()
    normalized = observed.join(
        aliases.toDF("spelling", "short_name"), "spelling", "full"
    ).withColumn("folded", normalize_name("spelling"))
    # Spellings without letters or digits skip fuzzy matching. A leading space avoids collisions with normalized names.
    node = F.when(F.col("folded") != "", F.col("folded")).otherwise(
        F.concat(F.lit(" "), "spelling")
    )
    spellings = materialize(normalized.withColumn("node", node))

    names = spellings.select("folded").filter(F.col("folded") != "").distinct()
    entries = spellings.dropna(subset="short_name")
    hubs = entries.groupBy("short_name").agg(F.min("node").alias("hub"))
    edges = (
        find_fuzzy_matches(names, names, 1)
        .select("probe", "entry")
        .union(lookup(entries, hubs, "short_name").select("node", "hub"))
    )

    components = lookup(
        spellings, connected_components(edges.toDF("a", "b")), "node", "left"
    )
    members = materialize(
        components.select(
            "spelling", "short_name", F.coalesce("root", "node").alias("root")
        )
    )
    clusters = members.groupBy("root").agg(
        F.min("spelling").alias("cluster"),
        F.count("*").alias("cluster_size"),
        F.min("short_name").alias("short_name"),
    )
    return lookup(members.drop("short_name"), clusters, "root").drop("root")


def trace_renames(lines: DataFrame) -> DataFrame:
    """Map each spelling in a feed to its supplier's current name.

    A rename is inferred when exactly one spelling is removed and exactly one is added between
    consecutive drops. Chains and cycles of renames resolve to a single supplier.
    """
    drop_suppliers = materialize(lines.select(*DROP_KEY, "proveedor").distinct())
    named_suppliers = drop_suppliers.dropna(subset="proveedor")
    window = Window.partitionBy("feed", "proveedor").orderBy("drop_date")
    is_removed = ~F.lead("drop_date").over(window).eqNullSafe(F.col("next_drop"))
    is_added = ~F.lag("drop_date").over(window).eqNullSafe(F.col("previous_drop"))
    transitions = lookup(
        named_suppliers, build_drop_sequence(drop_suppliers).drop("count"), DROP_KEY
    ).select(
        "feed",
        F.struct("feed", "proveedor").alias("node"),
        F.array(
            F.when(is_removed, F.col("next_drop")), F.when(is_added, F.col("drop_date"))
        ).alias("steps"),
    )
    changes = transitions.select(
        "feed", "node", F.posexplode("steps").alias("appears", "step")
    ).dropna(subset="step")
    renames = (
        changes.groupBy("feed", "step")
        .agg(
            F.min("node").alias("a"),
            F.max("node").alias("b"),
            F.count("*").alias("changes"),
            F.sum("appears").alias("new"),
        )
        .filter((F.col("changes") == 2) & (F.col("new") == 1))
    )

    spellings = named_suppliers.groupBy(
        F.struct("feed", "proveedor").alias("node")
    ).agg(F.max("drop_date").alias("last_drop"))
    components = spellings.join(connected_components(renames), "node", "left")
    # A feed has at most one rename per drop, which bounds the size of each window partition.
    component_window = Window.partitionBy(F.coalesce("root", "node"))
    latest_spelling = F.min(
        F.struct((-F.unix_date("last_drop")).alias("age"), "node.proveedor")
    ).over(component_window)
    return components.select(
        "node.*",
        "last_drop",
        latest_spelling["proveedor"].alias("current_name"),
        F.count("*").over(component_window).alias("group_size"),
    )
