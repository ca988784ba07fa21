"""Tests for row-level operators, checked against hand-computed values. Malformed inputs are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from fairweather import CORRECTED, ORIGINAL
from fairweather.functions.expressions import literal
from fairweather.operators import columns
from fairweather.operators.coordinates import add_distance, convert_dms, validate_dms
from tests.odd_rows import INVALID_NUMBERS
from tests.support import assert_rows_equal, create_df, collect_rows


def texts(spark, values):
    return create_df(
        spark, "text string, copy string", [(value, value) for value in values]
    )


def test_cast_measures_accepts_only_plain_decimal_strings(spark):
    expected = {
        "+045.5": 45.5,
        "  -3.0 ": -3.0,
        "5.": 5.0,
        ".5": 0.5,
        None: None,
    } | dict.fromkeys(INVALID_NUMBERS)
    assert_rows_equal(
        columns.cast_measures(texts(spark, expected), ["copy"]), list(expected.items())
    )


def test_sentinel_values_become_null_in_string_and_numeric_columns(spark):
    readings_df = create_df(spark, "a string, b int", [(" 999.90", 99), ("99.9", 7)])
    assert_rows_equal(
        columns.cast_measures(readings_df, ["a", "b"], {"a": 999.9, "b": 99.0}),
        [(None, None), (99.9, 7.0)],
    )


def test_converts_fahrenheit_to_celsius(spark):
    fahrenheit_df = create_df(spark, "t double", [(32,), (212,), (-40,), (None,)])
    assert_rows_equal(
        columns.to_celsius(fahrenheit_df, ["t"]), [(0.0,), (100.0,), (-40.0,), (None,)]
    )


def test_year_and_month_are_extracted_without_normalization(spark):
    split_df = columns.add_period_key(
        columns.split_year_month(
            texts(spark, ["2018-01-31", "2014-1-3", "2018"]), "text"
        )
    )
    expected = [
        ("2018", "01", "2018-01"),
        ("2014", "1", "2014-1"),
        ("2018", None, None),
    ]
    assert_rows_equal(split_df.drop("text", "copy"), expected)
    dates_df = create_df(spark, "day date", [(date(2018, 2, 3),)])
    assert_rows_equal(
        columns.split_year_month(dates_df, "day").drop("day"), [("2018", "02")]
    )


@pytest.mark.parametrize(
    ("rules", "corsica"), [(ORIGINAL, ""), (CORRECTED, "Corse-du-Sud")]
)
def test_parse_area_label_extracts_name(spark, rules, corsica):
    expected = {
        "01 - Ain": "Ain",
        "971 - Guadeloupe": "Guadeloupe",
        "01 - A - B": "A - B",
        "01 - Ain -  - ": "Ain",
        "2A - Corse-du-Sud": corsica,
    } | dict.fromkeys(
        ["Bretagne", "01-Ain", "01 - ", " 01 - Ain", "2147483648 - Ain", None], ""
    )
    assert_rows_equal(
        columns.parse_area_label(texts(spark, expected), "copy", rules.lettered_codes),
        list(expected.items()),
    )


def test_area_name_round_trips_with_spaced_separator(spark):
    areas_df = create_df(
        spark, "code string, name string", [("07", "A - B"), (None, "C")]
    )
    labelled_df = columns.build_area_label(areas_df, "code", "name", " - ")
    assert_rows_equal(labelled_df.select("area_label"), [("07 - A - B",), (None,)])
    assert_rows_equal(
        columns.parse_area_label(labelled_df, "area_label").select("area_label"),
        [("A - B",), ("",)],
    )


@pytest.mark.parametrize(
    ("match", "kept"),
    [
        ("exact", [", FR"]),
        ("suffix", [", FR", "X, FR"]),
        ("contains", [", FR", "X, FR", "X, FRONTERA, SP"]),
    ],
)
def test_filter_text_match_modes(spark, match, kept):
    names_df = texts(spark, [", FR", "X, FR", "X, FRONTERA, SP", "x, fr", None])
    assert_rows_equal(
        columns.filter_text(names_df, "text", ", FR", match),
        [(name, name) for name in kept],
    )


@pytest.mark.parametrize(("rules", "marked_w"), [(ORIGINAL, 2.25), (CORRECTED, -2.25)])
def test_convert_dms_parses_coordinates_leniently(spark, rules, marked_w):
    expected = [
        ("10° 30′ 00″ S, 2° 15′ 00″ O", -10.5, -2.25),
        ("10° 30′ 00″ N, 2° 15′ 00″ W", 10.5, marked_w),
        ("46° 05′ 58″ N; 5° 20′ 56″ E", 46.09944, 5.34889),
        ("100° 90′ 00″ n, 2° 15′ 00″ o", -101.5, 2.25),
        ("junk", None, None),
        (None, None, None),
    ]
    converted_df = convert_dms(
        texts(spark, [row[0] for row in expected]), "copy", rules.west_letters
    )
    assert_rows_equal(columns.drop_column_at(converted_df, 1), expected)


def test_validate_dms_flags_invalid_coordinates(spark):
    expected = [
        ("90° 00′ 00″ S, 180° 00′ 00″ W", -90.0, -180.0, "ok"),
        ("90° 00′ 00.01″ N, 1° 00′ 00″ E", None, None, "out_of_range"),
        ("1° 00′ 00″ N, 1° 60′ 00″ E", None, None, "out_of_range"),
        ("1° 00′ 00″ E, 1° 00′ 00″ N", None, None, "malformed"),
        ("", None, None, "missing"),
    ]
    assert_rows_equal(
        validate_dms(texts(spark, [row[0] for row in expected]), "copy").drop("copy"),
        expected,
    )


def test_distance_is_symmetric(spark):
    endpoints_df = create_df(
        spark, "zero double, lon double", [(0, 0), (0, 1), (0, 180), (0, None)]
    )
    distances_df = add_distance(endpoints_df, ("zero", "zero"), ("zero", "lon"), "out")
    distances_df = add_distance(distances_df, ("zero", "lon"), ("zero", "zero"), "back")
    expected = [(0.0, True), (110_946.25, True), (19_970_325.38, True), (None, True)]
    assert_rows_equal(
        distances_df.selectExpr("round(out, 2)", "out <=> back"), expected
    )


def test_sql_literal_preserves_special_characters(spark):
    text = 'it\'s \\ "quoted" ${spark.app.name}\n'
    assert collect_rows(spark.sql(f"SELECT {literal(text)}")) == [(text,)]


def test_require_columns_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="input lacks required columns: a, b"):
        columns.require_columns(texts(spark, []), ["a", "TEXT", "b"], "input")


@pytest.mark.parametrize(
    "change", [{"first_year": 2020}, {"last_month": 13}, {"mask_markers": True}]
)
def test_invalid_rules_are_rejected(change):
    with pytest.raises(ValueError):
        replace(ORIGINAL, **change)
