"""Tests for column expressions on malformed source values. All values are synthetic."""

import unicodedata
from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kilowatch.functions import dates, names, numbers, paths
from kilowatch.profile import NamingConvention
from tests.brute_force import parse_us_date

JANUARY_5 = date(2024, 1, 5)
batch_settings = settings(
    max_examples=4, deadline=None, derandomize=True, database=None
)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = spark.createDataFrame([(list(values),)], f"values array<{data_type}>").select(
        F.explode("values").alias("value")
    )
    return [row[0] for row in df.select(column_fn("value")).collect()]


def assert_maps(spark, column_fn, expected: dict) -> None:
    assert dict(zip(expected, apply(spark, column_fn, expected))) == expected


def test_parse_us_date_allows_padding_and_trailing_text_but_rejects_other_formats(
    spark,
):
    valid = [
        "01/05/2024",
        "1/5/2024",
        "01/05/2024 10:30",
        "01/05/2024x",
        " \t1/5/2024",
        "1/5/2024\nnote",
    ]
    invalid = [
        "13/01/2024",
        "00/05/2024",
        "02/30/2024",
        "02/29/2023",
        "2024-01-05",
        "n/a",
        "",
        None,
        "01/05/24",
        "01/05/20245",
        "01/ 05/2024",
        "001/005/2024",
        "1/5/0000",
        "\n1/5/2024",
    ]
    edge_cases = {
        "02/29/2024": date(2024, 2, 29),
        "12/31/9999": date.max,
        "1/1/0001": date.min,
        "10/10/1582": date(1582, 10, 10),
    }
    assert_maps(
        spark,
        dates.parse_us_date,
        dict.fromkeys(valid, JANUARY_5) | dict.fromkeys(invalid) | edge_cases,
    )


@batch_settings
@given(
    st.lists(
        st.from_regex(
            r"[ \t]?[0-3]?[0-9]/[0-3]?[0-9]/[0-9]{3,5}[ x/]?", fullmatch=True
        ),
        min_size=100,
    )
)
def test_parse_us_date_matches_python_reference(spark, date_strings):
    assert apply(spark, dates.parse_us_date, date_strings) == list(
        map(parse_us_date, date_strings)
    )


@batch_settings
@given(st.lists(st.dates(), min_size=100))
def test_date_formatting_round_trips(spark, input_dates):
    assert (
        apply(
            spark,
            lambda column: dates.parse_us_date(dates.format_date(column)),
            input_dates,
            "date",
        )
        == input_dates
    )


def test_coerce_date_accepts_iso_and_month_first_formats(spark):
    valid = ["2024-01-05", " 2024-01-05 10:00:00", "1/5/2024", "01/05/2024 "]
    invalid = ["13/04/2024", "45296", "2024-1-5", "1/5/24", "1/5/2024x", "junk", None]
    assert_maps(
        spark,
        dates.coerce_date,
        dict.fromkeys(valid, JANUARY_5) | dict.fromkeys(invalid),
    )


def test_day_first_parsing_is_opt_in(spark):
    expected = {
        "13/04/2024": date(2024, 4, 13),
        "5/1/2024": JANUARY_5,
        "2024-01-05": JANUARY_5,
        "04/13/2024": None,
    }
    assert_maps(
        spark, lambda column: dates.coerce_date(column, day_first=True), expected
    )


def test_as_of_date_defaults_to_today():
    assert dates.resolve_as_of(JANUARY_5) == JANUARY_5
    assert abs((dates.resolve_as_of() - date.today()).days) <= 1


def test_parse_price_returns_exact_decimal_or_null(spark):
    valid = {
        "0,15": "0.15",
        " 0.150 ": "0.15",
        "0": "0",
        "999999999.999999": "999999999.999999",
    }
    invalid = [
        "-0.15",
        "$ 1",
        "1,000.5",
        "N/A",
        "1.",
        ".5",
        "1e3",
        "1\n",
        "1234567890",
        "0.1234567",
        "",
        None,
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_maps(spark, numbers.parse_price, expected)


def test_parses_bounds_of_closed_open_ended_and_invalid_bands(spark):
    expected = {
        "0-50": (0, 50),
        " >500 ": (500, None),
        "9-1": (9, 1),
        "Todo": (None, None),
        "1-2-3": (None, None),
    }
    assert_maps(
        spark,
        lambda column: F.struct(
            numbers.parse_band_lower_bound(column),
            numbers.parse_band_upper_bound(column),
        ),
        expected,
    )


def test_country_code_requires_exact_match(spark):
    expected = {
        "Bolivia": "BO",
        "El Salvador": "SV",
        "Salvador": "SV",
        "bolivia": None,
        "BO": None,
        "Honduras ": None,
        None: None,
    }
    assert_maps(spark, names.country_code, expected)


def test_normalize_name_ignores_case_accents_and_punctuation(spark):
    name = "Compañía Eléctrica, S.A. 2"
    expected = {
        name: "COMPANIAELECTRICASA2",
        unicodedata.normalize("NFD", name): "COMPANIAELECTRICASA2",
        "ß…": "",
    }
    assert_maps(spark, names.normalize_name, expected)


def test_parses_date_from_filename_suffix_or_first_digits_in_path(spark):
    march_1 = date(2024, 3, 1)
    expected = {
        "rates_bo/rate_bo_20240301.xlsx": (march_1, march_1),
        "rates_bo/rate_bo_20240301": (march_1, march_1),
        "rates_bo/rate_bo_20240301_v2.xlsx": (None, march_1),
        "rates_bo/20230101/rate_bo_20240301.xlsx": (march_1, date(2023, 1, 1)),
        "rates_bo/rate_bo_20241301.csv": (None, None),
    }
    assert_maps(
        spark,
        lambda path: F.struct(
            paths.parse_filename_date(path), paths.parse_date_digits(path)
        ),
        expected,
    )


def test_sibling_folder_matches_feed_by_prefix_but_not_exactly(spark):
    expected = {
        "rates_bo/x": ("bo", "bo"),
        "rates_bo_old/x": ("bo", "bo_old"),
        "Rates_bo/x": (None, None),
    }
    assert_maps(
        spark,
        lambda path: F.struct(
            paths.feed_from_folder_prefix(path), paths.feed_from_exact_folder(path)
        ),
        expected,
    )


def test_custom_prefixes_are_matched_literally(spark):
    naming = NamingConvention("t.+_", "list_")
    assert_maps(
        spark,
        lambda path: paths.feed_from_folder_prefix(path, naming),
        {"t.+_bo/x": "bo", "tab_bo/x": None},
    )


def test_csv_path_replaces_only_final_xlsx_extension(spark):
    assert_maps(
        spark,
        paths.csv_path,
        {"a.xlsx/b.xlsx": "a.xlsx/b.csv", "b.XLSX": None, "b.csv": None},
    )


def test_custom_date_formats_are_opt_in(spark):
    expected_date = date(2024, 1, 5)
    expected = {
        "2024/01/05": expected_date,
        " 2024-01-05T10:00:00": expected_date,
        "1/5/2024": expected_date,
        "2024/13/05": None,
        "5.1.2024": None,
    }
    assert_maps(
        spark,
        lambda column: dates.coerce_date(
            column, formats=["yyyy/MM/dd", "yyyy-MM-dd'T'HH:mm:ss"]
        ),
        expected,
    )
    assert_maps(spark, dates.coerce_date, {"2024/01/05": None})


def test_custom_date_formats_take_precedence_in_listed_order(spark):
    formats = ["dd/MM/yyyy", "yyyy/dd/MM", "yyyy/MM/dd"]
    expected = {
        "05/01/2024": date(2024, 1, 5),
        "2024/05/01": date(2024, 1, 5),
        "2024/01/25": date(2024, 1, 25),
        "01/01/0000": None,
        None: None,
    }
    assert_maps(
        spark,
        lambda column: dates.coerce_date(column, formats=formats),
        expected | {"01/25/2024": date(2024, 1, 25)},
    )
    assert_maps(
        spark,
        lambda column: dates.parse_date_with_formats(column, F.lit(formats)),
        expected | {"01/25/2024": None},
    )
