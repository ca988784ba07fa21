"""Climate statistics computed from cleaned daily station data.

Cleaning leaves at most one row per station and date, so every per-station window is bounded by the number of dates.
"""

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import calendar_month, month_index, year_of_month
from fairweather.functions.expressions import named_columns
from fairweather.operators.aggregate import aggregate_by_spec, top_per_key
from fairweather.operators.columns import derive_columns
from fairweather.operators.tiles import nearest_by_tiles
from fairweather.plans.daily import (
    STATION_DAY_KEY,
    aggregate_by_month,
    filter_located_french_days,
    aggregate_monthly_temperatures,
    read_clean_days,
    read_french_days,
    tag_daily_weather,
)
from fairweather.plans.places import filter_usable_centres, department_centres
from fairweather.rules import CORRECTED, Rules

# Daily expression for each indicator. Precipitation is in inches; 0.04 in is about 1 mm.
_INDICATORS = {
    "frost_share": "int(temp_min < 0)",
    "hot_share": "int(temp_max >= 30)",
    "wet_share": "int(prcp >= 0.04)",
    "rain_mm_per_day": "prcp * 25.4",
}


def interpolate_at_centres(
    days: DataFrame, centres: DataFrame, count: int = 5, rules: Rules = CORRECTED
) -> DataFrame:
    """Interpolate monthly temperature at each department's first centre.

    The ``count`` nearest stations are weighted by inverse squared distance.
    """
    sources = aggregate_monthly_temperatures(
        filter_located_french_days(days), ["station", "lat", "lon"], min_days=1
    ).select(
        "station",
        "ref_month",
        "temp_mean",
        *named_columns(
            site_lat="lat", site_lon="lon", month_no=month_index("ref_month")
        ),
    )
    all_months_expr = (
        f"explode(sequence({rules.first_year * 12}, {rules.last_year * 12 + 11}))"
    )
    targets = top_per_key(
        filter_usable_centres(centres), ["departement"], "centre_no"
    ).select(
        "departement",
        *named_columns(lat="site_lat", lon="site_lon", month_no=all_months_expr),
    )
    nearest = nearest_by_tiles(
        targets,
        sources,
        ["departement", "month_no"],
        ["station", "site_lat", "site_lon"],
        count,
        within="month_no",
    )
    return (
        derive_columns(nearest, weight="pow(greatest(distance_m, 1000), -2)")
        .groupBy("departement", "month_no", "ref_month")
        .agg(
            *named_columns(
                temp_mean="sum(temp_mean * weight) / sum(weight)",
                sources="int(count(*))",
                nearest_m="min(distance_m)",
            )
        )
        .drop("month_no")
    )


def compute_temperature_anomalies(days: DataFrame) -> DataFrame:
    """Compute each station-month's deviation from the station's mean temperature for that calendar month."""
    calendar_month_window = (
        f"OVER (PARTITION BY station, {calendar_month('ref_month')})"
    )
    months = derive_columns(
        aggregate_monthly_temperatures(days, ["station"]),
        years=f"int(count(*) {calendar_month_window})",
        normal=f"avg(temp_mean) {calendar_month_window}",
    )
    return derive_columns(months, anomaly="IF(years > 1, temp_mean - normal, NULL)")


def compute_warming_trends(department_days: DataFrame) -> DataFrame:
    """Fit a linear temperature trend per department, centring the data within each station and calendar month."""
    calendar_month_window = (
        f"OVER (PARTITION BY departement, station, {calendar_month('ref_month')})"
    )
    year = year_of_month("ref_month")
    centred = derive_columns(
        aggregate_monthly_temperatures(department_days, ["departement", "station"]),
        years=f"count(*) {calendar_month_window}",
        x=f"{year} - avg({year}) {calendar_month_window}",
        y=f"temp_mean - avg(temp_mean) {calendar_month_window}",
    )
    return (
        centred.where("years > 1")
        .groupBy("departement")
        .agg(
            *named_columns(
                stations="count(DISTINCT station)",
                points="count(*)",
                degrees_per_decade="10 * sum(x * y) / sum(x * x)",
            )
        )
    )


def find_heat_waves(
    department_days: DataFrame, threshold: float = 28, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days when a department's mean high reaches ``threshold`` (Celsius)."""
    daily_highs = department_days.groupBy("departement", "obs_date").agg(
        *named_columns(high="avg(temp_max)")
    )
    # Gaps and islands: date minus row number is constant across consecutive dates, so it identifies the run.
    run_id_expr = "unix_date(obs_date) - row_number() OVER (PARTITION BY departement ORDER BY obs_date)"
    return (
        derive_columns(
            daily_highs.where(f"round(high, 6) >= {threshold}"), run=run_id_expr
        )
        .groupBy("departement", "run")
        .agg(
            *named_columns(
                first_date="min(obs_date)",
                last_date="max(obs_date)",
                days="int(count(*))",
                peak_high="max(high)",
                mean_high="avg(high)",
            )
        )
        .where(f"days >= {min_days}")
        .drop("run")
    )


def compute_weather_indicators(department_days: DataFrame) -> DataFrame:
    """Compute the indicators per department and month, averaging first per station and then across stations."""
    avg_spec = dict.fromkeys(_INDICATORS, "avg")
    station_months = aggregate_by_month(
        derive_columns(department_days, **_INDICATORS),
        ["departement", "station"],
        avg_spec,
    )
    return aggregate_by_spec(station_months, ["departement", "ref_month"], avg_spec)


def fill_gaps(days: DataFrame, max_gap: int = 7) -> DataFrame:
    """Return the observed daily temperatures, filling gaps of up to ``max_gap`` days by linear interpolation."""
    station_window = "OVER (PARTITION BY station ORDER BY obs_date)"
    observed = derive_columns(
        days.where("temp_mean IS NOT NULL"),
        span=f"datediff(lead(obs_date) {station_window}, obs_date)",
        rise=f"lead(temp_mean) {station_window} - temp_mean",
    )
    exploded = derive_columns(
        observed, step=f"explode(sequence(0, IF(span - 1 <= {max_gap}, span - 1, 0)))"
    )
    return exploded.select(
        "station",
        *named_columns(
            obs_date="date_add(obs_date, step)",
            temp_mean="IF(step = 0, temp_mean, temp_mean + rise * step / span)",
            filled="step > 0",
        ),
    )


def compute_rolling_weather(days: DataFrame) -> DataFrame:
    """Compute mean temperature over the trailing 7 calendar days and total rainfall over 30, including the current day."""

    def trailing_window(num_days: int) -> str:
        return f"OVER (PARTITION BY station ORDER BY day_no RANGE BETWEEN {num_days - 1} PRECEDING AND CURRENT ROW)"

    return derive_columns(days, day_no="unix_date(obs_date)").select(
        *STATION_DAY_KEY,
        *named_columns(
            temp_7d=f"avg(temp_mean) {trailing_window(7)}",
            temp_days=f"int(count(temp_mean) {trailing_window(7)})",
            prcp_30d=f"sum(prcp) {trailing_window(30)}",
            prcp_days=f"int(count(prcp) {trailing_window(30)})",
        ),
    )


def find_weather_extremes(department_days: DataFrame, count: int = 10) -> DataFrame:
    """Return the most extreme readings per department and measure, breaking ties by earliest date, then lowest station ID."""
    readings = department_days.unpivot(
        ["departement", *STATION_DAY_KEY],
        ["temp_max", "temp_min", "prcp", "gust"],
        "measure",
        "reading",
    ).where("reading IS NOT NULL")
    rank_order = "IF(measure = 'temp_min', reading, -reading), obs_date, station"
    records = top_per_key(
        readings, ["departement", "measure"], rank_order, count, rank="record_rank"
    )
    return records.select(
        "departement", "measure", "record_rank", *STATION_DAY_KEY, "reading"
    )


def compute_monthly_percentiles(
    department_days: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th percentiles per department and calendar month.

    The relative rank error is at most ``1 / accuracy``.
    """
    keys = ["departement", "calendar_month"]
    agg_exprs = {
        name: f"struct(count({name}) AS n, percentile_approx({name}, array(0.05, 0.5, 0.95), {accuracy}) AS p)"
        for name in ("temp_max", "temp_min", "prcp", "wdsp")
    }
    return (
        derive_columns(department_days, calendar_month="month(obs_date)")
        .groupBy(*keys)
        .agg(*named_columns(**agg_exprs))
        .unpivot(keys, list(agg_exprs), "measure", "usual")
        .where("usual.n > 0")
        .select(
            *keys,
            "measure",
            *named_columns(
                readings="usual.n", p05="usual.p[0]", p50="usual.p[1]", p95="usual.p[2]"
            ),
        )
    )


def interpolate_department_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly temperature at every department's centre, including departments without a station."""
    return interpolate_at_centres(
        read_french_days(spark, data_dir),
        department_centres(spark, data_dir, CORRECTED),
    )


def station_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station-month's temperature anomaly relative to the station's normal."""
    return compute_temperature_anomalies(read_clean_days(spark, data_dir))


def department_warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's warming trend, controlling for seasonality and for stations opening or closing."""
    return compute_warming_trends(tag_daily_weather(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs of three or more days reaching 28 degrees Celsius, the events most likely to affect tourism."""
    return find_heat_waves(tag_daily_weather(spark, data_dir))


def monthly_weather_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares of frost, hot and wet days, and mean daily rainfall, which does not grow with station count."""
    return compute_weather_indicators(tag_daily_weather(spark, data_dir))


def fill_daily_temperature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill daily temperature gaps of up to a week, so that missing days do not bias monthly means."""
    return fill_gaps(read_clean_days(spark, data_dir))


def rolling_station_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 7-day mean temperature and 30-day total rainfall for each station-day."""
    return compute_rolling_weather(read_clean_days(spark, data_dir))


def department_weather_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's ten hottest, coldest, wettest and windiest station-days."""
    return find_weather_extremes(tag_daily_weather(spark, data_dir))


def approx_weather_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of daily weather for each department and calendar month."""
    return compute_monthly_percentiles(tag_daily_weather(spark, data_dir))
