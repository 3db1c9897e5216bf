"""Test the generic operators against plain Python results, including skewed keys and nulls."""

import random
import statistics
from datetime import date
from itertools import product

import duckdb
import pytest
from pyspark.sql import functions as F

from kilowatch.operators import conform, freshness
from kilowatch.operators.bands import find_band_discontinuities, compute_monthly_bills
from kilowatch.operators.components import connected_components
from kilowatch.operators.fuzzy import generate_candidate_pairs, find_fuzzy_matches
from kilowatch.operators.joins import (
    fits_broadcast,
    bloom_prefilter,
    lookup,
    salted_join,
)
from kilowatch.operators.ranking import compute_median_bounds, top_n_per_group
from kilowatch.profile import DEFAULT_SUPPLIERS, STANDARD_END
from kilowatch.sources.tables import load_aliases
from tests.compare import assert_same_rows, collect_rows


def skewed(spark):
    """Build a skewed DataFrame where a third of the rows have key 0 and some keys are null."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 != 1, F.col("id") % 500)
    return spark.range(6000, numPartitions=12).select(
        key.cast("long").alias("key"), "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join_with_and_without_broadcast(
    spark, hostile_spark, how
):
    for session in (spark, hostile_spark):
        df = skewed(session)
        lookup_df = session.range(0, 400, 2).select(
            F.col("id").alias("key"), (-F.col("id")).alias("value")
        )
        assert fits_broadcast(lookup_df) == (session is spark)
        joined = lookup(df, lookup_df, "key", how)
        assert_same_rows(
            joined, collect_rows(df.join(lookup_df, "key", how).select(*joined.columns))
        )


@pytest.mark.parametrize("how", ["inner", "semi"])
def test_lookup_matches_join_keys_of_narrower_type(hostile_spark, how):
    df = skewed(hostile_spark)
    lookup_df = hostile_spark.range(9).select(F.col("id").cast("int").alias("key"))
    assert_same_rows(
        lookup(df, lookup_df, "key", how), collect_rows(df.filter(F.col("key") < 9))
    )


def test_bloom_prefilter_drops_unmatched_rows(spark):
    filtered = bloom_prefilter(
        spark.range(200_000), spark.range(0, 200_000, 20), ["id"]
    )
    matches, false_positives = filtered.agg(
        F.count_if(F.col("id") % 20 == 0), F.count_if(F.col("id") % 20 != 0)
    ).first()
    assert matches == 10_000 and false_positives < 100


def test_table_above_threshold_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    df = session.range(10).select("id", F.repeat(F.lit("x"), 2000).alias("text"))
    assert fits_broadcast(df.select("id")) and not fits_broadcast(df)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    joined = salted_join(skewed(session), session.range(500).toDF("key"), ["key"])
    assert (
        joined.filter(F.col("key") * F.col("id") == 0)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        >= 4
    )


def test_top_n_per_group_matches_full_sort(spark):
    rows = collect_rows(skewed(spark))
    groups = {
        key: sorted(id for row_key, id in rows if row_key == key) for key, _ in rows
    }
    expected = [
        (key, id, rank)
        for key, ids in groups.items()
        for rank, id in enumerate(ids[:3], 1)
    ]
    assert_same_rows(
        top_n_per_group(skewed(spark), ["key"], ["id"], 3, "rank"), expected
    )


def test_median_bounds_are_exact(spark):
    rng = random.Random(2)
    groups = {
        "wide": [rng.randrange(10**15) for _ in range(500)],
        "dense": [10**10 + rng.randrange(-3, 3) for _ in range(501)],
        "ends": [0, 10**15 - 1],
        "single": [7],
    }
    df = spark.createDataFrame(
        [(name, value) for name, values in groups.items() for value in values],
        "name string, value long",
    )
    expected = [
        (name, statistics.median_low(values), statistics.median_high(values))
        for name, values in groups.items()
    ]
    assert_same_rows(compute_median_bounds(df, ["name"], "value", 15), expected)


@pytest.mark.parametrize("limit", [1, 2])
def test_fuzzy_match_finds_all_pairs_within_edit_distance(spark, limit):
    rng = random.Random(3)

    def mutate(name: str) -> str:
        pos = rng.randrange(len(name))
        return name[:pos] + rng.choice(["", "A", "BA"]) + name[pos + 1 :] or "A"

    base_names = [
        "".join(rng.choices("AB", k=length))
        for length in (1, 3, 9, 39, 40, 41, 95, 96, 97, 200)
    ]
    names = sorted(
        {
            name
            for base_name in base_names
            for _ in range(8)
            for name in (mutate(base_name), mutate(mutate(base_name)))
        }
    )
    distances = duckdb.execute(
        "SELECT a, b, levenshtein(a, b) FROM (SELECT unnest(?) AS a, unnest(?) AS b)",
        list(map(list, zip(*product(names, names)))),
    )
    names_df = spark.createDataFrame([(name,) for name in names], "name string")
    assert_same_rows(
        find_fuzzy_matches(names_df, names_df, limit),
        [pair for pair in distances.fetchall() if pair[2] <= limit],
    )


COMMON_PREFIX = "EMPRESA MUNICIPAL DE GENERACION TRANSMISION Y DISTRIBUCION DE ENERGIA ELECTRICA DEL DEPARTAMENTO DE "


def test_candidate_pairs_scale_linearly_for_long_names_with_common_prefix(spark):
    def count_candidates(name_count: int) -> int:
        names_df = spark.range(name_count).select(
            F.concat(
                F.lit(COMMON_PREFIX),
                F.left(F.sha1(F.col("id").cast("string")), F.lit(14)),
            )
        )
        return generate_candidate_pairs(names_df, names_df, 2).distinct().count()

    assert (
        count_candidates(2_000) < 1.1 * 2_000
        and count_candidates(20_000) < 1.1 * 20_000
    )


def test_fuzzy_match_finds_all_pairs_in_skewed_bucket(hostile_spark):
    rng = random.Random(5)

    def mutate(name: str) -> str:
        pos = rng.randrange(len(name))
        return name[:pos] + rng.choice(["", "X", "YX"]) + name[pos + 1 :]

    base_names = [
        COMMON_PREFIX
        + "".join(rng.choices("ABC", k=rng.randint(0, 6)))
        + rng.choice(["", " SA"])
        for _ in range(150)
    ]
    names = sorted(
        {
            *base_names,
            *map(mutate, base_names[:40]),
            *(mutate(mutate(base_name)) for base_name in base_names[:20]),
        }
    )
    distances = duckdb.execute(
        "SELECT a, b, levenshtein(a, b) FROM (SELECT unnest(?) AS a, unnest(?) AS b)",
        list(map(list, zip(*product(names, names)))),
    )
    names_df = hostile_spark.createDataFrame([(name,) for name in names], "name string")
    assert_same_rows(
        find_fuzzy_matches(names_df, names_df, 2),
        [pair for pair in distances.fetchall() if pair[2] <= 2],
    )


def test_connected_components_handles_long_chains_cycles_and_stars(spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        (100, 101),
        (101, 102),
        (102, 100),
        (300, 300),
        *[(299, leaf) for leaf in range(200, 240)],
    ]
    expected = [
        *[(node, 0) for node in range(1, 60)],
        (101, 100),
        (102, 100),
        *[(node, 200) for node in (*range(201, 240), 299)],
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_union_by_name_is_case_insensitive(spark):
    union = conform.union_by_name(
        [
            spark.createDataFrame([(1, 2)], "a int, b int"),
            spark.createDataFrame([(3, 4)], "c int, A int"),
        ]
    )
    assert union.columns == ["a", "b", "c"]
    assert_same_rows(union, [(1, 2, None), (4, None, 3)])


def test_column_renames_do_not_chain(spark):
    df = spark.createDataFrame([(1, 2)], "A int, b int")
    assert conform.rename_columns(df, {"a": "b", "b": "c", "absent": "d"}).columns == [
        "b",
        "c",
    ]


def make_raw_lines(spark, rows):
    lines = spark.createDataFrame(
        rows, "pais string, proveedor string, fin_tarifa string"
    )
    return lines.withColumns(
        dict.fromkeys(
            ["sply_nm", "ctry_cd", "inicio_tarifa", "fecha_de_reporte"], F.lit("x")
        )
    )


def test_standardize_preserves_extra_columns_and_appends_short_name(spark):
    df = conform.standardize(
        make_raw_lines(spark, [(None, name, None) for name in DEFAULT_SUPPLIERS]),
        load_aliases(spark),
    )
    assert df.columns == [
        "CTRY_CD",
        "SPLY_NM_FULL",
        "INV_PBL_RT_END",
        "CTRY_CD_as_sent",
        "INV_PBL_RT_START",
        "RPRT_DT",
        "SPLY_NM",
    ]
    assert dict(collect_rows(df.select("SPLY_NM_FULL", "SPLY_NM"))) == DEFAULT_SUPPLIERS


def test_tariff_expires_on_end_date_and_null_end_date_never_expires(spark):
    df = conform.standardize(
        make_raw_lines(
            spark,
            [
                ("Bolivia", "COMPAÑIA ELECTRICA SUCRE S A", "03/30/2024"),
                ("Salvador", "CAESS S A DE C V", "3/31/2024"),
                ("El Salvador", "ENEE", "04/01/2024"),
                ("bolivia", "COMPANIA ELECTRICA SUCRE S A", "1/1/2024"),
                ("BO", None, None),
                ("Colombia", "CODENSA S.A", "2024-01-31"),
            ],
        ),
        load_aliases(spark),
    )
    as_of = date(2024, 3, 31)
    earlier_as_of = date(2023, 12, 31)
    expired = freshness.filter_expired(df, STANDARD_END, as_of).select(
        "CTRY_CD", "SPLY_NM"
    )
    assert_same_rows(expired, [("BO", "CESSA"), ("SV", "CAESS"), (None, "Unknown")])
    assert_same_rows(
        freshness.verdict(df, STANDARD_END, as_of), [(as_of, 200, 6, 3, 2)]
    )
    assert_same_rows(
        freshness.verdict(df, STANDARD_END, earlier_as_of),
        [(earlier_as_of, 204, 6, 0, 2)],
    )


def test_normalize_dates_is_idempotent(spark):
    raw_dates = spark.createDataFrame(
        [("2024-01-05 10:00",), ("1/5/2024",), ("N/A",), (" ",)], "fin_tarifa string"
    )
    normalized_twice = conform.normalize_dates(
        conform.normalize_dates(raw_dates, strict=True), strict=True
    )
    assert_same_rows(normalized_twice, [("01/05/2024", [])] * 2 + [(None, [])] * 2)


def test_normalize_dates_raises_on_invalid_date_in_strict_mode(spark):
    with pytest.raises(Exception, match="Not a date in fin_tarifa"):
        conform.normalize_dates(
            spark.createDataFrame([("junk",)], "fin_tarifa string"), strict=True
        ).collect()


def test_monthly_bill_sums_bands_and_has_no_total_for_invalid_bands(spark):
    energy_bands = [("0-50", "0.10"), ("51-100", "0,20"), (">100", "1")]
    bands_by_category = {
        "sound": energy_bands,
        "gap": energy_bands[::2],
        "twice": [*energy_bands, ("Todo", "5")],
        "prose": [("0 a 250", "1")],
    }
    rows = [
        (name, "Energía", band, price, None)
        for name, bands in bands_by_category.items()
        for band, price in bands
    ]
    rows += [
        ("sound", "Cargo Fijo", None, None, "7"),
        ("sound", "Energía Punta", "Todo", "9", None),
    ]
    rows += [
        (name, "Energía", band, price, None)
        for name in ("stepped", "vague")
        for band, price in energy_bands
    ]
    rows += [
        ("stepped", "Cargo Fijo", "0-100", None, "5"),
        ("stepped", "Cargo Fijo", ">100", None, "50"),
    ]
    rows += [("vague", "Cargo Fijo", "alto", None, "5")]
    schema = "categoria string, tipo_de_cargo string, consumo string, precio_kwh string, tarifa_cargo string"
    lines = spark.createDataFrame(rows, schema).withColumns(
        {
            "line_id": F.monotonically_increasing_id(),
            "drop_date": F.lit(date(2024, 1, 1)),
            **dict.fromkeys(["feed", "proveedor"], F.lit("x")),
            **dict.fromkeys(["inicio_tarifa", "fin_tarifa"], F.lit("1/1/2024")),
        }
    )
    bills = compute_monthly_bills(lines, date(2024, 1, 1), [40, 120]).dropna(
        subset="total"
    )
    assert_same_rows(
        bills.select("categoria", "kwh", F.col("total").cast("int")),
        [
            ("sound", 40, 11),
            ("sound", 120, 42),
            ("gap", 40, 4),
            ("stepped", 40, 9),
            ("stepped", 120, 85),
        ],
    )
    assert_same_rows(
        find_band_discontinuities(lines).select(
            "categoria", "limit_kwh", "bands_ending", "bands_starting"
        ),
        [("gap", 50, 1, 0), ("gap", 100, 0, 1), ("twice", 0, 0, 2)],
    )
