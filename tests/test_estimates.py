"""Compare approximation, sampling and repair queries with exact results. Data corruption is synthetic."""

import math
import random
import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from kilowatch.operators import quality
from kilowatch.plans import prices
from kilowatch.profile import COUNTRY_CODES
from tests.archives import write_archive
from tests.compare import assert_same_rows, connect, collect_rows


@pytest.fixture(params=["odd_dir", "sample_dir"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_month(archive: str, *columns: str) -> dict[date, list[tuple]]:
    rows_by_month = defaultdict(list)
    for drop_date, *values in (
        connect(archive)
        .table("rate_lines")
        .select("drop_date", *columns)
        .order("drop_date")
        .fetchall()
    ):
        rows_by_month[drop_date.replace(day=1)].append(tuple(values))
    return rows_by_month


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, archive):
    prices_by_group = defaultdict(list)
    for month, rows in group_by_month(archive, "pais", "precio_kwh").items():
        for country, raw_price in rows:
            if country in COUNTRY_CODES and re.fullmatch(
                r" *[0-9]{1,9}([.,][0-9]{1,6})? *", raw_price or ""
            ):
                prices_by_group[COUNTRY_CODES[country], month].append(
                    Decimal(raw_price.replace(",", "."))
                )

    result = collect_rows(prices.approx_price_quantiles(spark, archive))
    assert_same_rows(
        [row[:3] for row in result],
        [(*key, len(values)) for key, values in prices_by_group.items()],
    )
    for country, month, count, *quantiles in result:
        sorted_prices = sorted(prices_by_group[country, month])
        tolerance = count / 100 + 1
        for probability, price in zip((0.05, 0.5, 0.95), quantiles):
            min_rank = bisect_left(sorted_prices, price) + 1
            max_rank = bisect_right(sorted_prices, price)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_sample_is_uniform_and_independent_of_order_and_partitioning(spark):
    df = spark.range(20_000).select(
        F.col("id").alias("line_id"),
        F.floor(F.col("id") / 100).cast("string").alias("feed"),
    )
    sampled_rows = quality.sample_per_feed(df).collect()
    assert_same_rows(
        quality.sample_per_feed(df.orderBy(F.desc("line_id")).repartition(3)),
        sampled_rows,
    )
    assert abs(
        sum(row.line_id % 100 < 50 for row in sampled_rows) - 1000
    ) < 5 * math.sqrt(2000 / 4)
