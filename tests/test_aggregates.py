"""Tests for aggregation and reshaping operators, checked against plain Python."""

import itertools
import random
import statistics
from datetime import datetime, timedelta

import pytest

from fairweather import Rules
from fairweather.operators.aggregate import (
    aggregate_by_spec,
    exact_median,
    add_row_number,
    sum_by_category,
)
from fairweather.operators.columns import cast_measures
from fairweather.operators.months import (
    pivot_months,
    select_month_columns,
    unpivot_months,
)
from fairweather.operators.versions import build_version_history
from fairweather.plans.hotels import join_series, pivot_nights_by_month
from tests.support import assert_rows_equal, create_df

TWO_MONTHS = Rules(first_year=2018, last_year=2018, last_month=2)
WIDE_SCHEMA = "idbank string, m2018_01 string, m2018_02 string"


def test_min_and_max_compare_strings_lexicographically(spark):
    daily_df = create_df(
        spark,
        "station string, mean double, total double, high string, low string",
        [
            ("a", 1, None, "99.0", "-1.0"),
            ("a", None, None, "100.4", "-5.0"),
            ("a", 4, None, None, None),
        ],
    )
    spec = {"mean": "avg", "total": "sum", "high": "max", "low": "min"}
    assert_rows_equal(
        aggregate_by_spec(daily_df, ["station"], spec),
        [("a", 2.5, None, "99.0", "-1.0")],
    )
    numeric_df = cast_measures(daily_df, ["high", "low"])
    assert_rows_equal(
        aggregate_by_spec(numeric_df, ["station"], spec),
        [("a", 2.5, None, 100.4, -5.0)],
    )


def test_sum_by_category_matches_categories_exactly(spark):
    df = create_df(
        spark,
        "key int, kind string, n int",
        [(1, "a", 1), (1, "a", 2), (1, "A", 4), (2, None, 8)],
    )
    sums_df = sum_by_category(df, ["key"], "kind", "n", {"a": "first", "b": "second"})
    assert_rows_equal(sums_df, [(1, 3, None), (2, None, None)])


def test_median_of_odd_and_even_counts(spark):
    rng = random.Random(2)
    groups = {key: [rng.randrange(-3, 4) for _ in range(key)] for key in range(1, 30)}
    df = create_df(
        spark,
        "key int, x int",
        [(key, x) for key, values in groups.items() for x in [*values, None]],
    )
    expected = [
        (key, key, float(statistics.median(values)), max(values))
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_median(df, ["key"], "x"), expected)


def test_unpivot_and_pivot_round_trip(spark):
    wide_df = create_df(spark, WIDE_SCHEMA, [("1", "5", None), (None, " 6", "(s)")])
    long_df = unpivot_months(wide_df, ["idbank"], "cell")
    assert long_df.count() == 4
    assert_rows_equal(
        pivot_months(long_df, ["idbank"], "cell", TWO_MONTHS.months), wide_df
    )


def test_missing_month_column_raises(spark):
    with pytest.raises(ValueError, match="m2018_03"):
        select_month_columns(
            create_df(spark, WIDE_SCHEMA, []), ["idbank"], ["2018-02", "2018-03"]
        )


def test_sums_with_duplicate_join_keys_match_plain_join(spark):
    rng = random.Random(3)
    ids = ["001", "001", "1", "002", None]
    cells = ["1", " 20 ", "0.5", "(s)", None]
    series_df = create_df(
        spark,
        "idbank string, departement string, residence string",
        [
            (rng.choice(ids), rng.choice("AB"), rng.choice(["France", None]))
            for _ in range(30)
        ],
    )
    values_df = create_df(
        spark,
        WIDE_SCHEMA,
        [(rng.choice(ids), rng.choice(cells), "(nd)") for _ in range(30)],
    )
    month_columns = ["m2018_01", "m2018_02"]
    joined_df = cast_measures(
        join_series(series_df, values_df, TWO_MONTHS), month_columns
    )
    expected = aggregate_by_spec(
        joined_df, ["departement", "residence"], dict.fromkeys(month_columns, "sum")
    )
    assert_rows_equal(pivot_nights_by_month(series_df, values_df, TWO_MONTHS), expected)


def test_versions_span_hour_boundaries(spark):
    rng = random.Random(4)
    events, expected = [], []
    for key in range(40):
        times = sorted(
            datetime(2020, 3, 28, 22) + timedelta(minutes=m)
            for m in rng.sample(range(400), key + 1)
        )
        rows = [(key, time, rng.choice([1, 1, 1, 2, None])) for time in times]
        changes = [
            next(run) for _, run in itertools.groupby(rows, key=lambda row: row[2])
        ]
        end_times = [row[1] for row in changes[1:]] + [None]
        expected += [
            (*row, version, row[1], end)
            for version, (row, end) in enumerate(zip(changes, end_times), 1)
        ]
        events += rows
    assert_rows_equal(
        build_version_history(
            create_df(spark, "key int, at timestamp_ntz, x int", events),
            ["key"],
            "at",
            "x",
        ),
        expected,
    )


def test_row_numbers_are_consecutive_per_key_across_buckets(spark):
    rows = [(key, index * 7) for key in ("a", None) for index in range(20)]
    numbered_df = add_row_number(
        create_df(spark, "key string, place bigint", rows),
        "key",
        "place",
        "rank",
        stretch=30,
    )
    assert_rows_equal(
        numbered_df, [(key, position, position // 7 + 1) for key, position in rows]
    )
