"""Tests for the column expressions, using synthetic edge-case values."""

from __future__ import annotations

import csv
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, expr, transform

from beatledger.functions import (
    ages,
    cases,
    codes,
    dates,
    geo,
    numbers,
    records,
    text,
    tuples,
)
from beatledger.sources.tables import create_local_df
from tests import brute_force
from tests.comparing import collect_tuples
from tests.made_up import EDGE_CASE_DATES


@pytest.fixture
def apply(spark):
    """Return a helper that loads values into column ``v`` and evaluates an expression for each row."""

    def evaluate(expression, values, data_type="string"):
        df = create_local_df(spark, [(value,) for value in values], f"v {data_type}")
        return [row[0] for row in collect_tuples(df.select(expression.alias("result")))]

    return evaluate


def test_age_bands_change_at_18_25_and_65(apply):
    values = [-1, 0, 17, 18, 24, 25, 64, 65, None]
    expected = (
        3 * ["Children < 18"]
        + 2 * ["Young Adults: 18-24"]
        + 2 * ["Adults: 25-64"]
        + 2 * ["Elderly > 65"]
    )
    assert apply(ages.STANDARD_BANDS.column("v"), values, "int") == expected
    assert list(map(ages.STANDARD_BANDS.classifier(), values)) == expected


def test_missing_ages_can_have_their_own_band(apply):
    bands = ages.AgeBands(((17, "minor"),), oldest="adult", missing="unknown")
    assert apply(bands.column("v"), [17, 18, None], "int") == [
        "minor",
        "adult",
        "unknown",
    ]


def test_only_exact_open_statuses_are_unsolved(apply):
    assert (
        apply(cases.is_solved("v"), ["IC", "CC", "AA", "ic", "IC ", "", None])
        == [False] * 2 + [True] * 5
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_report_time_accepts_only_valid_timestamps(apply, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    years = (0, 1900, 1996, 2000, 2015, 2024, 2100)
    days = (0, 1, 28, 29, 30, 31, 32)
    values = [
        f"{m:02d}/{d:02d}/{y:04d} 01:02:03 PM"
        for y in years
        for m in range(14)
        for d in days
    ]
    values += [
        f"03/08/2020 {h:02d}:59:{s} {am_pm}"
        for h in range(14)
        for s in (59, 60)
        for am_pm in ("AM", "pm", "XM")
    ]
    values += EDGE_CASE_DATES
    expected = list(map(brute_force.report_time, values))
    assert apply(dates.parse_report_time("v"), values) == expected
    assert apply(dates.report_year("v"), values) == [
        timestamp and timestamp.year for timestamp in expected
    ]


def test_year_is_extracted_from_invalid_dates(apply):
    values = [
        "02/30/2015 12:00:00 AM",
        "3/4/2015",
        "1/2/15/7",
        "1/2 /2015",
        "1/2/x",
        "1/2/99999999999",
        "",
        None,
    ]
    assert apply(dates.year_from_text("v"), values) == [
        2015,
        2015,
        15,
        None,
        None,
        None,
        None,
        None,
    ]


def test_day_is_86400_seconds_across_dst_transition(apply):
    start = expr("TIMESTAMP_NTZ '2020-03-07 02:30:00'")
    values = ["2020-03-08 02:30:00", "2020-03-07 02:29:59.5"]
    assert apply(
        dates.whole_seconds_between(start, col("v").cast("timestamp_ntz")), values
    ) == [86_400, -1]
    assert apply(start + dates.days_interval(1), ["any"]) == [
        datetime(2020, 3, 8, 2, 30)
    ]


def test_parse_number_is_strict(apply):
    values = [
        " 7 ",
        "+007",
        "-2147483649",
        "3.",
        "-.5e1",
        "1e999",
        "1d",
        "0x1p3",
        "NaN",
        "\t7",
        "7\n",
        "٧",
        "",
        None,
    ]
    assert apply(numbers.parse_number("v", "int"), values) == [7, 7] + [None] * 12
    assert (
        apply(numbers.parse_number("v", "bigint"), values)
        == [7, 7, -2147483649] + [None] * 11
    )
    assert (
        apply(numbers.parse_number("v", "double"), values)
        == [7, 7, -2147483649, 3, -5] + [None] * 9
    )


def test_parse_dollar_amount(apply):
    values = ["$60,000", " $1,234,567.50 ", "---", "$250,000+", "$", None]
    assert apply(numbers.parse_dollar_amount("v"), values) == [
        60_000,
        1_234_567.5,
        None,
        None,
        None,
        None,
    ]


def test_keywords_match_substrings_case_insensitively(apply):
    values = ["Handgun", "WEAPON", "begun", "knife", None]
    assert apply(text.contains_any_keyword("v", ["gun", "Weapon"]), values) == [
        True,
        True,
        True,
        False,
        False,
    ]
    assert apply(text.contains_any_keyword("v", []), values) == [False] * 5


def test_codes_match_as_whole_tokens(apply):
    matching = ["0100 0200", "x,0101", "é0100", "7", "01"]
    non_matching = ["10100", "100", "0100_0200", "010", "0a0", "", None]
    target_codes = ["0100", "0101", "01", "7", "0.0", ""]
    assert (
        apply(codes.has_any_token("v", target_codes), matching + non_matching)
        == [True] * 5 + [False] * 7
    )
    assert apply(codes.has_any_token("v", []), matching) == [False] * 5


def test_token_sets_ignore_order_duplicates_and_separators(apply):
    assert apply(codes.token_set("v"), ["b;a, b\ta_1", "-", None]) == [
        ("a", "a_1", "b"),
        (),
        (),
    ]


def test_great_circle_distances(spark):
    endpoints = [
        (0, 0, 0, 1),
        (0, 0, 0, 180),
        (10, 179.5, 10, -179.5),
        (34.1, -118.3, 34.1, -118.3),
        (-118, 34, -62, -146),
    ]
    df = create_local_df(
        spark, [*endpoints, (None, 0, 0, 1)], "a double, b double, c double, d double"
    )
    *actual, null_distance = (
        row[0] for row in df.select(geo.haversine_km(*"abcd")).collect()
    )
    assert actual == pytest.approx(
        [brute_force.distance_km(*row) for row in endpoints], abs=1e-3
    )
    assert actual[:2] == pytest.approx([111.194927, 20015.086796])
    assert null_distance is None


def test_valid_coordinates_are_finite_and_not_both_zero(spark):
    positions = [
        (1, 2),
        (0, 2),
        (0, 0),
        (-0.0, 0),
        (None, 2),
        (math.nan, 2),
        (1, -math.inf),
    ]
    actual = (
        create_local_df(spark, positions, "lat double, lon double")
        .select(geo.has_valid_coordinates())
        .collect()
    )
    assert [row[0] for row in actual] == [True, True] + [False] * 5


def test_split_record_matches_csv_module(apply):
    lines = [
        "a,b",
        ",",
        ' a ,"b,c",""',
        '"say ""hi""",\\,😀',
        '""""',
        '"' + 'x""' * 50_000 + '"' + ",y" * 50_000,
    ]
    actual = apply(transform(records.split_record("v"), records.unquote), lines)
    assert actual == [tuple(fields) for fields in csv.reader(lines)]


def test_split_record_returns_null_for_malformed_quotes(apply):
    assert (
        apply(records.split_record("v"), ['"a', 'a"b', '"a"b', '"a" ,b', ' "a"', '"""'])
        == [None] * 6
    )


def test_format_row_as_tuple_matches_python_repr(spark):
    strings = [
        "plain",
        "Tinker's Rise",
        'a "b"',
        "both ' and \"",
        "back\\slash\t\n",
        "Peñosa",
        "",
        None,
    ]
    doubles = [
        0.25,
        24000.0,
        -0.0,
        0.0005,
        1.5e-7,
        12345678.0,
        12345678.125,
        1e16,
        math.nan,
        -math.inf,
        None,
    ]
    rows = [
        (index, strings[index % len(strings)], number, index % 2 == 0)
        for index, number in enumerate(doubles)
    ]
    df = create_local_df(spark, rows, "a int, b string, c double, d boolean")
    assert [
        row[0] for row in df.select(tuples.format_row_as_tuple(df.schema)).collect()
    ] == list(map(repr, rows))
