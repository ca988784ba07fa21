"""Data quality checks for the weather reports."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import literal, named_columns
from fairweather.functions.numbers import number
from fairweather.measures import MISSING_SENTINELS
from fairweather.operators.aggregate import aggregate_by_spec, exact_median
from fairweather.operators.columns import derive_columns
from fairweather.operators.coordinates import add_distance
from fairweather.operators.joins import join_summary
from fairweather.plans.daily import (
    STATION_DAY_KEY,
    filter_dated_reports,
    read_clean_days,
    tag_daily_weather,
)
from fairweather.rules import ORIGINAL, Rules
from fairweather.sources.scratch import materialize
from fairweather.sources.tables import read_table

# A theta sketch retains 2^14 hashes: it is exact up to that cardinality, with a standard error of 0.8% above it.
_SKETCH_BITS = 14


def profile_measures(reports: DataFrame) -> DataFrame:
    """Count null, malformed, sentinel and valid values per measure and year folder, and compare raw and valid means."""
    unpivoted = reports.selectExpr(
        "folder_year",
        f"posexplode(array({', '.join(MISSING_SENTINELS)})) AS (measure_no, text)",
    )
    # Measures have low cardinality, so grouping by raw string first minimises parsing.
    value_counts = derive_columns(
        unpivoted.groupBy("folder_year", "measure_no", "text").agg(
            *named_columns(fields="count(*)")
        ),
        measure=f"array({', '.join(map(literal, MISSING_SENTINELS))})[measure_no]",
        marker=f"array({', '.join(map(literal, MISSING_SENTINELS.values()))})[measure_no]",
        value=number("text"),
    )
    return (
        derive_columns(value_counts, good="nullif(value, marker)")
        .groupBy("folder_year", "measure")
        .agg(
            *named_columns(
                null_fields="sum(IF(text IS NULL, fields, 0))",
                junk_fields="sum(IF(text IS NOT NULL AND value IS NULL, fields, 0))",
                marker_fields="sum(IF(value = marker, fields, 0))",
                good_fields="sum(IF(good IS NULL, 0, fields))",
                raw_mean="sum(value * fields) / sum(IF(value IS NULL, NULL, fields))",
                good_mean="sum(good * fields) / sum(IF(good IS NULL, NULL, fields))",
                good_min="min(good)",
                good_max="max(good)",
            )
        )
    )


def audit_deliveries(reports: DataFrame) -> DataFrame:
    """Compute row, report and day counts, delivery lag and out-of-order arrivals per station.

    A report is out of order if it arrived after a report for a later observation date.
    """
    deliveries = filter_dated_reports(reports).select(
        *STATION_DAY_KEY, "received_at", "report_id"
    )
    distinct_reports = materialize(
        deliveries.groupBy(*deliveries.columns).agg(*named_columns(copies="count(*)"))
    )
    # Aggregate to station days first, so window partition size is bounded by the date range, not the report count.
    station_days = derive_columns(
        distinct_reports.groupBy(*STATION_DAY_KEY).agg(
            *named_columns(day_rows="sum(copies)", first_received="min(received_at)")
        ),
        stored_rows="sum(day_rows) OVER (PARTITION BY station)",
        days="count(*) OVER (PARTITION BY station)",
        overtaken_at="min(first_received) OVER (PARTITION BY station ORDER BY obs_date DESC"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    delivery_counts = (
        join_summary(distinct_reports, station_days, STATION_DAY_KEY)
        .groupBy("station", "stored_rows", "days")
        .agg(*named_columns(out_of_order="count_if(received_at > overtaken_at)"))
    )
    lag_stats = exact_median(
        derive_columns(distinct_reports, lag="datediff(received_at, obs_date)"),
        ["station"],
        "lag",
    )
    return delivery_counts.join(lag_stats, "station").selectExpr(
        "station",
        "stored_rows",
        "n AS reports",
        "days",
        "median AS median_lag",
        "greatest AS max_lag",
        "out_of_order",
    )


def build_position_history(station_days: DataFrame) -> DataFrame:
    """Return one row per run of station days at the same coordinates, with the distance from the previous position."""
    date_window = "OVER (PARTITION BY station ORDER BY obs_date)"
    with_change_flag = derive_columns(
        station_days.where("lat IS NOT NULL"),
        arrives=f"NOT (lat <=> lag(lat) {date_window} AND lon <=> lag(lon) {date_window})",
    )
    position_runs = (
        derive_columns(
            with_change_flag, stay_no=f"int(count_if(arrives) {date_window})"
        )
        .groupBy("station", "stay_no", "lat", "lon")
        .agg(
            *named_columns(
                first_date="min(obs_date)",
                last_date="max(obs_date)",
                days="int(count(*))",
            )
        )
    )
    run_window = "OVER (PARTITION BY station ORDER BY stay_no)"
    with_previous = derive_columns(
        position_runs,
        from_lat=f"lag(lat) {run_window}",
        from_lon=f"lag(lon) {run_window}",
    )
    return add_distance(
        with_previous, ("from_lat", "from_lon"), ("lat", "lon"), "moved_m"
    ).drop("from_lat", "from_lon")


def reconcile_stations(
    stations: DataFrame, reports: DataFrame, rules: Rules = ORIGINAL
) -> DataFrame:
    """Full outer join the station list and reports by station id, flagging unmatched ids and country conflicts."""
    listed = stations.groupBy("station").agg(
        *named_columns(
            listings="count(*)",
            listed_french=f"bool_or(country = {literal(rules.country)})",
        )
    )
    reporting = reports.groupBy("station").agg(
        *named_columns(
            stored_rows="count(*)",
            named_french=f"bool_or(contains(station_name, {literal(rules.country_suffix)}))",
        )
    )
    status_expr = """
        CASE WHEN listings = 0 THEN 'unlisted'
             WHEN stored_rows = 0 THEN 'silent'
             WHEN listed_french <> named_french THEN 'country_conflict'
             ELSE 'ok' END"""
    joined = (
        listed.join(reporting, "station", "full")
        .where("station <> ''")
        .fillna(0)
        .fillna(False)
    )
    return joined.select(
        "station",
        "listings",
        "stored_rows",
        "listed_french",
        "named_french",
        *named_columns(status=status_expr),
    )


def find_temperature_outliers(
    tagged_station_days: DataFrame, tolerance: float = 8.1, min_peers: int = 3
) -> DataFrame:
    """Find days whose mean is outside their min/max range or over ``tolerance`` °C from the department median."""
    peer_keys = ["departement", "obs_date"]
    out_of_range_expr = "coalesce(temp_mean > temp_max OR temp_mean < temp_min, false)"
    readings = materialize(
        tagged_station_days.where("temp_mean IS NOT NULL").select(
            *STATION_DAY_KEY,
            "departement",
            "temp_mean",
            *named_columns(outside_extremes=out_of_range_expr),
        )
    )
    medians = exact_median(readings, peer_keys, "temp_mean").select(
        *peer_keys,
        *named_columns(peers="n", peer_median=f"IF(n >= {min_peers}, median, NULL)"),
    )
    exceeds_tolerance_expr = (
        f"coalesce(abs(temp_mean - peer_median) > {literal(tolerance)}, false)"
    )
    return (
        derive_columns(
            join_summary(readings, materialize(medians), peer_keys),
            far_from_peers=exceeds_tolerance_expr,
        )
        .where("far_from_peers OR outside_extremes")
        .select(
            *STATION_DAY_KEY,
            "departement",
            "temp_mean",
            "peers",
            "peer_median",
            "far_from_peers",
            "outside_extremes",
        )
    )


def estimate_network_size(reports: DataFrame) -> DataFrame:
    """Estimate distinct stations and station days per year folder and overall, using fixed-size theta sketches."""
    yearly_sketches = (
        reports.dropna(subset=STATION_DAY_KEY)
        .groupBy("folder_year")
        .agg(
            *named_columns(
                stored_rows="count(*)",
                stations=f"theta_sketch_agg(xxhash64(station), {_SKETCH_BITS})",
                station_days=f"theta_sketch_agg(xxhash64(station, obs_date), {_SKETCH_BITS})",
            )
        )
    )
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS}))"
        for name in ("stations", "station_days")
    }
    totals = yearly_sketches.rollup("folder_year").agg(
        *named_columns(stored_rows="sum(stored_rows)", **estimate_exprs)
    )
    # Spark's rollup omits the grand total row on empty input.
    with_grand_total = totals.union(reports.sparkSession.sql("SELECT NULL, 0, 0, 0"))
    return aggregate_by_spec(
        with_grand_total, ["folder_year"], dict.fromkeys(totals.columns[1:], "sum")
    )


def measure_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much missing-value sentinels and malformed values distort each measure's raw mean."""
    return profile_measures(read_table(spark, data_dir, "daily_weather"))


def station_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each station for excessive, duplicate, late or out-of-order reports."""
    return audit_deliveries(read_table(spark, data_dir, "daily_weather"))


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's position history, since a relocation splits its monthly aggregates."""
    return build_position_history(read_clean_days(spark, data_dir))


def station_list_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stations that are unlisted, have no reports, or match only one of the jobs' two country filters."""
    stations = read_table(spark, data_dir, "weather_stations")
    return reconcile_stations(stations, read_table(spark, data_dir, "daily_weather"))


def suspect_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily temperatures inconsistent with the day's min/max or with other stations in the department."""
    return find_temperature_outliers(tag_daily_weather(spark, data_dir))


def approx_network_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of stations and station days per year folder and for the whole archive."""
    return estimate_network_size(read_table(spark, data_dir, "daily_weather"))
