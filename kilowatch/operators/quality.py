"""Line-level data quality rules, profiling and deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.columns import with_columns_once, matching_labels
from kilowatch.functions.dates import parse_us_date
from kilowatch.functions.names import country_code
from kilowatch.functions.numbers import is_price
from kilowatch.operators.conform import with_short_name
from kilowatch.operators.grouping import within_groups
from kilowatch.operators.joins import fits_broadcast, bloom_prefilter, lookup
from kilowatch.operators.ranking import aggregate_by, top_n_per_group
from kilowatch.operators.tariffs import DROP_KEY, with_prices, with_validity
from kilowatch.profile import PRICE_COLUMNS, TARIFF_COLUMNS, TARIFF_KEY
from kilowatch.workspace import materialize


def with_rule_violations(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``reasons``, the sorted names of all the rules that a line violates."""
    enriched = with_validity(_with_known_supplier(lines, aliases))
    rules = {
        "bad_report_date": parse_us_date("fecha_de_reporte").isNull(),
        "bad_start": F.col("start_date").isNull(),
        "bad_end": F.col("end_date").isNull(),
        "end_before_start": F.col("end_date") < F.col("start_date"),
        "unknown_country": country_code("pais").isNull(),
        "unknown_supplier": ~F.col("_known"),
        "bad_price": F.greatest(*[~is_price(name) for name in PRICE_COLUMNS]),
        "no_price": F.coalesce(*PRICE_COLUMNS).isNull(),
    }
    return with_columns_once(enriched, {"reasons": matching_labels(rules)}).select(
        *lines.columns, "reasons"
    )


def _with_known_supplier(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``_known``, which is true if the dictionary has a code for the line's supplier.

    A dictionary too large to broadcast is joined to the distinct spellings instead of the lines. Bloom filters
    then limit the lookup to lines whose spelling may not have exactly one code, and the entries that could match.
    """

    def with_known_flag(df: DataFrame, alias_entries: DataFrame) -> DataFrame:
        mapped = with_short_name(
            df, alias_entries, "proveedor", "_code", default=None, hashed=True
        )
        return mapped.withColumn("_known", F.col("_code").isNotNull()).drop("_code")

    if fits_broadcast(aliases):
        return with_known_flag(lines, aliases)
    spellings = with_known_flag(
        materialize(lines.select("proveedor").distinct()), aliases
    )
    match_status = spellings.groupBy("proveedor").agg(
        (F.bool_and("_known") & (F.count("*") == 1)).alias("has_one_code")
    )
    unresolved = materialize(
        match_status.filter(~F.col("has_one_code")).select("proveedor")
    )
    candidate_lines, resolved_lines = (
        bloom_prefilter(lines, unresolved, ["proveedor"], how)
        for how in ("semi", "anti")
    )
    candidate_aliases = bloom_prefilter(
        aliases, unresolved.toDF("full_name"), ["full_name"]
    )
    return with_known_flag(candidate_lines, candidate_aliases).unionByName(
        resolved_lines.withColumn("_known", F.lit(True))
    )


def deduplicate(lines: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``line_id`` and ``arrived_at``, keeping the earliest arrival.

    ``copies`` is the number of occurrences. The drop date is part of the deduplication key, so a line
    repeated in a later drop is not a duplicate.
    """
    dedup_keys = [
        name for name in lines.columns if name not in ("line_id", "arrived_at")
    ]
    first_arrival = F.min(F.struct("arrived_at", "line_id")).alias("first")
    copy_count = F.count("*").alias("copies")
    partition_keys = [name for name in DROP_KEY if name in dedup_keys] or dedup_keys
    deduplicated = within_groups(
        lines,
        partition_keys,
        lambda df: aggregate_by(df, dedup_keys, first_arrival, copy_count),
    )
    return deduplicated.select("*", "first.*").select(*lines.columns, "copies")


def find_conflicting_prices(lines: DataFrame) -> DataFrame:
    """Return the tariffs with numerically different prices for the same drop and start date."""
    group_keys = [*TARIFF_KEY, "drop_date", "start_date"]
    dated_lines = with_columns_once(
        lines, {"start_date": parse_us_date("inicio_tarifa")}
    ).dropna(subset="start_date")
    variants = with_prices(dated_lines).groupBy(*group_keys, *PRICE_COLUMNS).count()
    return (
        variants.groupBy(*group_keys)
        .agg(
            F.count("*").alias("variants"),
            F.sum("count").alias("line_count"),
            F.min("precio_kwh").alias("min_kwh"),
            F.max("precio_kwh").alias("max_kwh"),
        )
        .filter(F.col("variants") > 1)
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Compute the null count, distinct count, maximum length and mode per feed and tariff column."""
    value_counts = (
        lines.unpivot("feed", list(TARIFF_COLUMNS), "column_name", "value")
        .groupBy("feed", "column_name", "value")
        .count()
    )
    is_not_null = F.col("value").isNotNull()
    most_frequent = F.min(
        F.when(is_not_null, F.struct((-F.col("count")).alias("rarity"), "value"))
    )
    return aggregate_by(
        value_counts,
        ["feed", "column_name"],
        F.sum("count").alias("line_count"),
        F.sum(F.when(is_not_null, 0).otherwise(F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
    )


def find_country_mismatches(lines: DataFrame) -> DataFrame:
    """Return each feed's country names that are unmapped or do not match the country code in the feed name."""
    country_counts = materialize(
        lines.groupBy("feed", "pais").agg(
            F.count("*").alias("line_count"), F.max("drop_date").alias("last_drop")
        )
    )
    feed_totals = country_counts.groupBy("feed").agg(
        F.sum("line_count").alias("feed_lines")
    )
    code = country_code("pais")
    problem = F.when(code.isNull(), "unmapped").when(
        code != F.upper(F.substring("feed", 1, 2)), "other_country"
    )
    return (
        lookup(country_counts, feed_totals, "feed")
        .select(
            "feed",
            "pais",
            code.alias("ctry_cd"),
            problem.alias("problem"),
            "line_count",
            (F.col("line_count") / F.col("feed_lines")).alias("feed_share"),
            "last_drop",
        )
        .dropna(subset="problem")
    )


def sample_per_feed(
    lines: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` lines per feed, uniformly and without replacement.

    Sampling uses a seeded hash of the line id, so it is deterministic regardless of row order or retries.
    """
    line_ids = materialize(lines.select("feed", "line_id"))
    sampled = top_n_per_group(
        line_ids,
        ["feed"],
        [F.xxhash64(F.lit(seed), "line_id"), "line_id"],
        sample_size,
        "draw",
    )
    return sampled.join(
        line_ids.groupBy("feed").agg(F.count("*").alias("feed_lines")), "feed"
    ).select("feed", "draw", "line_id", "feed_lines")
