"""Joins and correlations between monthly weather and hotel nights."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import calendar_month, month_index
from fairweather.functions.expressions import literal, named_columns
from fairweather.functions.numbers import guard_bivariate_stat
from fairweather.measures import MEASURE_NAMES
from fairweather.operators.columns import add_period_key, derive_columns
from fairweather.operators.joins import enrich_by_period, substring_join
from fairweather.plans.daily import read_clean_months
from fairweather.plans.hotels import (
    NIGHT_COLUMNS,
    hotel_series_catalog,
    read_clean_nights,
    read_nights,
    pivot_by_residence,
    get_total_nights,
)
from fairweather.plans.monthly import (
    department_monthly_weather,
    read_reports,
    summarise_weather,
)
from fairweather.plans.places import department_centres, read_departments
from fairweather.rules import CORRECTED, ORIGINAL, Rules
from fairweather.sources.scratch import materialize

DEPARTMENT_PERIOD_KEY = ["departement", "ref_month"]

_CORRELATION = guard_bivariate_stat(
    "x", "y", "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
)
_SLOPE = guard_bivariate_stat("x", "y", "try_divide(covar_pop(x, y), var_pop(x))")


def match_department_names(
    weather_names: DataFrame, hotel_names: DataFrame
) -> DataFrame:
    """Return the pairs of ``departement`` values where ``hotel_name`` contains ``weather_name``."""
    substrings = weather_names.selectExpr("departement AS weather_name")
    return substring_join(
        substrings,
        hotel_names.selectExpr("departement AS hotel_name"),
        "weather_name",
        "hotel_name",
    )


def add_nights(
    weather: DataFrame,
    nights: DataFrame,
    rules: Rules,
    matches: DataFrame | None = None,
) -> DataFrame:
    """Join the three hotel-night columns on ``departement`` and ``ref_month``, preserving the row count.

    When the rules match names by substring, ``matches`` can supply a ``match_department_names`` result computed
    from a cheaper source than the two input tables.
    """
    if rules.name_match == "exact":
        matches = None
    elif matches is None:
        matches = match_department_names(weather, nights)
    fill_value = 0.0 if rules.fill_unknown else None
    return enrich_by_period(
        weather,
        pivot_by_residence(nights),
        "departement",
        "ref_month",
        matches,
        fill_value,
    )


def summarise_matched_nights(weather: DataFrame, nights: DataFrame) -> DataFrame:
    """List each weather department with its matching hotel departments and the total nights for each match."""
    weather_names = materialize(weather.select("departement").dropna().distinct())
    totals = materialize(
        nights.groupBy("departement").agg(
            *named_columns(
                nights_all="sum(nights) FILTER (WHERE residence = 'Ensemble')"
            )
        )
    )
    matches = match_department_names(weather_names, totals).join(
        totals.toDF("hotel_name", "nights_all"), "hotel_name"
    )
    return (
        weather_names.toDF("weather_name")
        .join(matches, "weather_name", "left")
        .select(
            "weather_name",
            "hotel_name",
            *named_columns(same_name="weather_name <=> hotel_name"),
            "nights_all",
        )
        .fillna(0.0, ["nights_all"])
    )


def compare_results(original: DataFrame, clean: DataFrame) -> DataFrame:
    """Compare two versions of the main result, counting the values that differ beyond a tolerance of 1e-6."""
    value_columns = [*MEASURE_NAMES, *NIGHT_COLUMNS]
    struct_expr = f"struct({', '.join(value_columns)})"
    before = (
        add_period_key(original)
        .select(*DEPARTMENT_PERIOD_KEY, *named_columns(a=struct_expr))
        .dropna(subset=DEPARTMENT_PERIOD_KEY)
    )
    after = clean.select(*DEPARTMENT_PERIOD_KEY, *named_columns(b=struct_expr))
    change_count_expr = " + ".join(
        f"int(coalesce(abs(a.{name} - b.{name}) > 1e-6 * greatest(1, abs(a.{name}), abs(b.{name})),"
        f" NOT a.{name} <=> b.{name}))"
        for name in value_columns
    )
    return before.join(after, DEPARTMENT_PERIOD_KEY, "full").select(
        *DEPARTMENT_PERIOD_KEY,
        *named_columns(
            found_in="CASE WHEN a IS NULL THEN 'clean' WHEN b IS NULL THEN 'original' ELSE 'both' END",
            temp_original="a.temp_mean",
            temp_clean="b.temp_mean",
            nights_original="a.nights_all",
            nights_clean="b.nights_all",
            changed_values=f"IF(a IS NULL OR b IS NULL, NULL, {change_count_expr})",
        ),
    )


def compute_coverage(
    centres: DataFrame, weather: DataFrame, nights: DataFrame, rules: Rules = CORRECTED
) -> DataFrame:
    """Report monthly weather and hotel data coverage for every department that has a centre or hotel nights."""
    combined = (
        centres.where("departement <> ''")
        .selectExpr("departement", "true AS known_name")
        .unionByName(
            weather.select(*DEPARTMENT_PERIOD_KEY, "stations"), allowMissingColumns=True
        )
        .unionByName(
            nights.selectExpr(
                *DEPARTMENT_PERIOD_KEY, "residence = 'Ensemble' AS total"
            ),
            allowMissingColumns=True,
        )
    )
    # Both collections hold at most one entry per month.
    departments = combined.groupBy("departement").agg(
        *named_columns(
            known_name="count(known_name) > 0",
            weather_months="map_from_entries(collect_list(IF(stations > 0, struct(ref_month, stations), NULL)))",
            night_months="collect_list(IF(total, ref_month, NULL))",
        )
    )
    department_months = derive_columns(
        departments,
        ref_month=f"explode(array({', '.join(map(literal, rules.months))}))",
    ).select(
        *DEPARTMENT_PERIOD_KEY,
        "known_name",
        *named_columns(
            stations="coalesce(try_element_at(weather_months, ref_month), 0)",
            has_nights="array_contains(night_months, ref_month)",
        ),
    )
    status_expr = "IF(stations > 0, IF(has_nights, 'both', 'weather_only'), IF(has_nights, 'nights_only', 'neither'))"
    return derive_columns(department_months, status=status_expr)


def correlate_weather_nights(weather_nights: DataFrame) -> DataFrame:
    """Compute the correlation and regression slope per department, weather measure and hotel-night column."""
    pairs = weather_nights.unpivot(
        ["departement", *NIGHT_COLUMNS], MEASURE_NAMES, "measure", "reading"
    ).unpivot(
        ["departement", "measure", "reading"], NIGHT_COLUMNS, "nights_column", "nights"
    )
    return (
        derive_columns(
            pairs,
            x="IF(nights IS NULL, NULL, reading)",
            y="IF(reading IS NULL, NULL, nights)",
        )
        .groupBy("departement", "measure", "nights_column")
        .agg(
            *named_columns(
                months="int(count(x))", correlation=_CORRELATION, slope=_SLOPE
            )
        )
    )


def _add_monthly_normal(df: DataFrame, column: str) -> DataFrame:
    """Add ``normal``, the mean of ``column`` per department and calendar month.

    Null values and calendar months with fewer than two years of data are dropped.
    """
    month_window = f"OVER (PARTITION BY departement, {calendar_month('ref_month')})"
    non_null = df.where(f"{column} IS NOT NULL")
    return derive_columns(
        non_null,
        month_no=month_index("ref_month"),
        normal=f"avg({column}) {month_window}",
        years=f"count(*) {month_window}",
    ).where("years >= 2")


def compute_lagged_correlations(
    weather: DataFrame, nights: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Correlate temperature anomalies with hotel-night anomalies 0 to ``max_lag`` months later."""
    temp_anomalies = derive_columns(
        _add_monthly_normal(weather, "temp_mean"),
        lag_months=f"explode(sequence(0, {max_lag}))",
    ).selectExpr(
        "departement",
        "lag_months",
        "month_no + lag_months AS month_no",
        "temp_mean - normal AS x",
    )
    night_anomalies = (
        _add_monthly_normal(get_total_nights(nights), "nights_all")
        .where("normal > 0")
        .selectExpr("departement", "month_no", "nights_all / normal - 1 AS y")
    )
    return (
        temp_anomalies.join(night_anomalies, ["departement", "month_no"])
        .groupBy("departement", "lag_months")
        .agg(*named_columns(pairs="int(count(*))", correlation=_CORRELATION))
    )


def aggregate_by_temperature_band(
    weather_nights: DataFrame, band_width: int = 5
) -> DataFrame:
    """Aggregate hotel nights into temperature bands of ``band_width`` degrees Celsius.

    Nights are reported as totals and as an index normalised so that each department's monthly mean is 1.
    """
    banded = derive_columns(
        weather_nights.dropna(subset=["temp_mean", "nights_fr", "nights_foreign"]),
        band_from=f"int(floor(round(temp_mean, 6) / {band_width}) * {band_width})",
        index_fr="try_divide(nights_fr, avg(nights_fr) OVER (PARTITION BY departement))",
        index_foreign="try_divide(nights_foreign, avg(nights_foreign) OVER (PARTITION BY departement))",
    )
    return banded.groupBy("band_from").agg(
        *named_columns(
            months="count(*)",
            departments="count(DISTINCT departement)",
            nights_fr="sum(nights_fr)",
            nights_foreign="sum(nights_foreign)",
            index_fr="avg(index_fr)",
            index_foreign="avg(index_foreign)",
        )
    )


def department_weather_tourism(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Build the main result in a single plan: monthly weather joined to domestic, foreign and total hotel nights."""
    departments = read_departments(spark, data_dir, rules)
    weather = add_period_key(
        summarise_weather(read_reports(spark, data_dir, rules), departments, rules)
    )
    # The lookup and catalog contain every possible name, so the reports and series values are scanned only once.
    matches = match_department_names(
        departments.names, hotel_series_catalog(spark, data_dir, rules)
    )
    return add_nights(
        weather, read_nights(spark, data_dir, rules), rules, matches
    ).drop("ref_month")


def corrected_weather_tourism(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main result with the corrected rules, without deduplicating the raw reports."""
    return department_weather_tourism(spark, data_dir, CORRECTED)


def read_clean_tourism(
    spark: SparkSession, data_dir: str, rules: Rules = CORRECTED
) -> DataFrame:
    """Read the source tables and join each department's cleaned monthly weather to its hotel nights."""
    return add_nights(
        read_clean_months(spark, data_dir, rules),
        read_clean_nights(spark, data_dir, rules),
        rules,
    )


def department_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hotel departments that match each weather department by substring, to expose misattributed nights."""
    return summarise_matched_nights(
        department_monthly_weather(spark, data_dir), read_nights(spark, data_dir)
    )


def original_versus_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where and how much the clean result differs from the original one, for users about to switch."""
    return compare_results(
        department_weather_tourism(spark, data_dir), read_clean_tourism(spark, data_dir)
    )


def weather_tourism_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which department months lack weather, hotel nights or both. The main result hides these gaps."""
    centres = department_centres(spark, data_dir)
    return compute_coverage(
        centres, read_clean_months(spark, data_dir), read_clean_nights(spark, data_dir)
    )


def weather_nights_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each weather measure with domestic, foreign and total hotel nights per department."""
    return correlate_weather_nights(read_clean_tourism(spark, data_dir))


def weather_nights_lag_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lagged correlations between temperature and hotel nights, with seasonality removed from both."""
    return compute_lagged_correlations(
        read_clean_months(spark, data_dir), read_clean_nights(spark, data_dir)
    )


def nights_by_temperature_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise domestic and foreign hotel nights by temperature band."""
    return aggregate_by_temperature_band(read_clean_tourism(spark, data_dir))
