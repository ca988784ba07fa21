"""Tests for lookup joins, substring joins and joining hotel nights to weather."""

import random

import pytest

from fairweather import CORRECTED, ORIGINAL
from fairweather.operators.joins import join_summary, lookup_join, substring_join
from fairweather.plans.tourism import add_nights
from tests.support import assert_rows_equal, create_df, physical_plan, session_settings


def test_lookup_join_uses_last_match_without_duplicating_rows(spark):
    names_df = create_df(
        spark, "`Département` string", [("A",), ("A",), ("B",), ("C",), (None,)]
    )
    codes_df = create_df(
        spark,
        "`Département` string, `Nº` string, place int",
        [
            ("A", "02", 2),
            ("A", "01", 1),
            ("B", "03", 3),
            ("B", None, 4),
            (None, "04", 5),
        ],
    )
    expected = [("A", "02"), ("A", "02"), ("B", ""), ("C", ""), (None, "")]
    assert_rows_equal(
        lookup_join(names_df, codes_df, "Département", "Nº", "place", default=""),
        expected,
    )


def test_substring_join_matches_brute_force(spark):
    rng = random.Random(1)
    substrings, texts = (
        ["".join(rng.choices("aA.%é🌧 ", k=rng.randrange(size))) for _ in range(80)]
        for size in (4, 12)
    )
    joined_df = substring_join(
        create_df(spark, "part string", zip([*substrings, None])),
        create_df(spark, "whole string", zip([*texts, None])),
        "part",
        "whole",
    )
    assert_rows_equal(
        joined_df,
        list(
            {
                (substring, text)
                for substring in substrings
                for text in texts
                if substring in text
            }
        ),
    )


@pytest.mark.parametrize(
    ("rules", "loire", "unknown"), [(ORIGINAL, 1100.0, 0.0), (CORRECTED, 100.0, None)]
)
def test_add_nights_preserves_weather_rows(spark, rules, loire, unknown):
    nights_df = create_df(
        spark,
        "departement string, residence string, ref_month string, nights double",
        [
            ("Loire", "France", "2018-01", 100),
            ("Loire", "FRANCE", "2018-01", 7),
            ("Loire-Atlantique", "France", "2018-01", 1000),
            (None, "France", "2018-01", 5),
        ],
    )
    expected = [
        ("Loire", "2018-01", loire),
        ("Loire", "2018-01", loire),
        ("Loire-Atlantique", "2018-01", 1000.0),
        ("Loire", "2018-1", unknown),
        ("Loire", None, unknown),
        (None, "2018-01", unknown),
    ]
    weather_df = create_df(
        spark, "departement string, ref_month string", [row[:2] for row in expected]
    )
    assert_rows_equal(
        add_nights(weather_df, nights_df, rules),
        [(*row, unknown, unknown) for row in expected],
    )


def test_join_summary_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, -1, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = join_summary(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.toArrow()) == 60_000
        assert "skew=true" in physical_plan(joined_df)
