"""Extreme weather that monthly aggregates do not capture: heavy rain events and multi-year return levels."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import named_columns
from fairweather.operators.columns import derive_columns
from fairweather.operators.joins import join_summary
from fairweather.operators.proximity import group_by_proximity
from fairweather.plans.daily import STATION_DAY_KEY, read_clean_days
from fairweather.sources.scratch import materialize

HEAVY_RAIN_INCHES = 0.4
STORM_RADIUS_M = 100_000

# An event is identified by its first date and its lowest station ID on that date.
EVENT_KEY = ["first_date", "first_station"]

EXTREME_MEASURES = ("temp_max", "prcp", "mxspd")
RETURN_PERIOD_YEARS = (10, 50)

_SERIES_KEY = ["station", "measure"]


def cluster_heavy_rain_days(
    days: DataFrame,
    min_inches: float = HEAVY_RAIN_INCHES,
    radius_m: float = STORM_RADIUS_M,
) -> DataFrame:
    """Cluster the rows from ``assign_day_departments`` with at least ``min_inches`` of rain, adding their ``EVENT_KEY``.

    Two station-days are linked if their dates are equal or consecutive and their distance, rounded to the millimetre,
    is at most ``radius_m``. Each connected component is one event. Station pairs are never enumerated, however many
    stations a storm covers.
    """
    heavy_rain_days = days.where(f"prcp >= {min_inches}").select(
        *STATION_DAY_KEY, "departement", "depnum", "lat", "lon", "prcp"
    )
    clustered = group_by_proximity(
        materialize(heavy_rain_days),
        radius_m,
        "group",
        period="unix_date(obs_date)",
        decimals=3,
    )
    event_keys = clustered.groupBy("group").agg(
        *named_columns(
            first="min(struct(obs_date AS first_date, station AS first_station))"
        )
    )
    return join_summary(clustered, event_keys, ["group"]).select(
        *heavy_rain_days.columns, "first.*"
    )


def summarise_events(heavy_rain_days: DataFrame) -> DataFrame:
    """Summarise the duration, extent and peak rainfall of each event from ``cluster_heavy_rain_days``."""
    return heavy_rain_days.groupBy(*EVENT_KEY).agg(
        *named_columns(
            last_date="max(obs_date)",
            station_days="count(*)",
            stations="count(DISTINCT station)",
            departments="count(DISTINCT departement)",
            peak_prcp="max(prcp)",
        )
    )


def peaks_over_threshold(days: DataFrame, percent: int = 95) -> DataFrame:
    """Return the peak of each run of consecutive dates on which a station's measure exceeds its ``threshold``.

    The threshold is the series' nearest-rank percentile at ``percent``, and ``days`` counts all its non-null readings.
    Each station's data is bounded by the number of dates, so it is shuffled once, as one array per measure, and only
    the upper tail is exploded back into rows.
    """
    array_aggs = {
        name: f"sort_array(collect_list(IF({name} IS NULL, NULL, struct({name} AS value, obs_date))))"
        for name in EXTREME_MEASURES
    }
    stack_args = ", ".join(f"'{name}', {name}" for name in EXTREME_MEASURES)
    station_arrays = days.groupBy("station").agg(*named_columns(**array_aggs))
    series = station_arrays.selectExpr(
        "station", f"stack({len(EXTREME_MEASURES)}, {stack_args}) AS (measure, rising)"
    )
    threshold_rank = f"greatest(1, int(ceil({percent} * size(rising) / 100)))"
    with_threshold = derive_columns(
        series,
        days="size(rising)",
        threshold=f"get(rising, {threshold_rank} - 1).value",
    )
    upper_tail = with_threshold.selectExpr(
        *_SERIES_KEY,
        "days",
        "threshold",
        f"inline(slice(rising, {threshold_rank} + 1, days))",
    )
    run_id_expr = "unix_date(obs_date) - row_number() OVER (PARTITION BY station, measure ORDER BY obs_date)"
    exceedances = derive_columns(upper_tail.where("value > threshold"), run=run_id_expr)
    return (
        exceedances.groupBy(*_SERIES_KEY, "days", "threshold", "run")
        .agg(*named_columns(peak="max(value)"))
        .drop("run")
    )


def estimate_return_levels(peaks: DataFrame, min_peaks: int = 10) -> DataFrame:
    """Estimate the return levels at ``RETURN_PERIOD_YEARS`` for each series from ``peaks_over_threshold``.

    Fits a generalised Pareto distribution by L-moments (Hosking and Wallis, 1987). The second L-moment, half the mean
    absolute difference between pairs of peaks, is computed as a weighted sum of the sorted peaks. Series with fewer
    than ``min_peaks`` peaks are dropped, and series whose peaks are all equal yield nulls.
    """
    rank_expr = "row_number() OVER (PARTITION BY station, measure ORDER BY peak)"
    ranked = derive_columns(peaks, excess="peak - threshold", rank=rank_expr)
    l_scale_expr = "(2 * sum(rank * excess) - (count(*) + 1) * sum(excess)) / (count(*) * (count(*) - 1))"
    moments = ranked.groupBy(*_SERIES_KEY, "days", "threshold").agg(
        *named_columns(
            peaks="int(count(*))",
            mean="avg(excess)",
            spread=f"IF(min(peak) < max(peak), {l_scale_expr}, NULL)",
        )
    )
    with_shape = derive_columns(
        moments.where(f"peaks >= {min_peaks}"), shape="2 - try_divide(mean, spread)"
    )
    level_exprs = {
        f"level_{years}y": _return_level_expr(f"ln({365.25 * years}D * peaks / days)")
        for years in RETURN_PERIOD_YEARS
    }
    return derive_columns(
        derive_columns(with_shape, scale="mean * (1 - shape)"), **level_exprs
    ).drop("mean", "spread")


def _return_level_expr(log_expected_peaks: str) -> str:
    """Build the return level expression from the log of the expected number of peaks in the return period.

    Uses the exponential limit of the distribution when the shape is close to 0.
    """
    return f"threshold + scale * IF(abs(shape) < 1e-8, {log_expected_peaks}, expm1(shape * {log_expected_peaks}) / shape)"


def weather_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's 10- and 50-year return levels for maximum temperature, daily rainfall and wind speed."""
    return estimate_return_levels(
        peaks_over_threshold(read_clean_days(spark, data_dir))
    )
