"""Detect and correct breakpoints in station temperatures by pairwise comparison (after Menne and Williams, 2009).

Neighbouring stations have similar weather, so their difference series is stable unless one relocates or changes its
sensor. A level shift in that series is attributed to a station only if it appears against most of its neighbours. Each
iteration corrects the most significant breakpoint per station, which reduces noise in the next iteration's comparisons.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import month_index
from fairweather.functions.expressions import named_columns
from fairweather.operators.aggregate import top_per_key
from fairweather.operators.columns import derive_columns
from fairweather.operators.tiles import nearest_by_tiles
from fairweather.plans.daily import aggregate_monthly_temperatures, read_clean_days
from fairweather.sources.scratch import IterationMaterializer, materialize, materialized

_STATION_MONTH = ["station", "month_no"]
_EDGE_MONTHS = 3


@dataclass(frozen=True)
class BreakpointTest:
    """Criteria for classifying a level shift as a breakpoint.

    Attributes:
        neighbours, max_distance_m: Number of nearest stations to compare with each month, and their maximum distance.
        min_neighbours: Minimum number of comparisons needed to attribute a shift to a station.
        window_months, min_months: Window length and minimum number of observed months on each side. A shift is the
            mean difference after a month minus that before it. Each side needs enough months to cover most seasons.
        min_step, min_score: Minimum absolute median shift in degrees Celsius, and minimum absolute median t statistic.
    """

    neighbours: int = 7
    max_distance_m: float = 500_000
    min_neighbours: int = 3
    window_months: int = 24
    min_months: int = 9
    min_step: float = 0.5
    min_score: float = 4.0


def station_series(days: DataFrame) -> DataFrame:
    """Return monthly temperatures per station, with the station's last known coordinates in each month."""
    position_exprs = {
        name: f"max_by({name}, IF(lat IS NULL, NULL, obs_date))"
        for name in ("lat", "lon")
    }
    return aggregate_monthly_temperatures(days, ["station"], **position_exprs).drop(
        "days"
    )


def homogenise(
    station_months: DataFrame, criteria: BreakpointTest = BreakpointTest()
) -> DataFrame:
    """Adjust each series to the level of its latest segment, iterating until no new breakpoints are found.

    Iterations after the first process only the stations whose comparisons changed, and materialize only breakpoints.

    Returns every station month with its ``temp_mean``, the ``jump`` starting in that month (otherwise null), the
    cumulative ``adjustment`` for later breakpoints, and the ``homogenised`` temperature. Series that cannot be compared
    are left unchanged.
    """
    series = materialize(
        derive_columns(station_months, month_no=month_index("ref_month"))
    )
    links = materialize(_neighbour_links(series, criteria))
    materializer = IterationMaterializer()
    pending_links = links
    breakpoints = series.selectExpr(
        *_STATION_MONTH, "0D AS jump", "true AS is_new"
    ).limit(0)
    while True:
        with materialized(
            series.sparkSession,
            _select_breakpoints(
                _estimate_shifts(series, breakpoints, pending_links, criteria), criteria
            ),
        ) as new_breakpoints:
            if new_breakpoints.isEmpty():
                break
            breakpoints = materializer.store(
                derive_columns(breakpoints, is_new="false").union(
                    derive_columns(new_breakpoints, is_new="true")
                )
            )
        pending_links = _get_affected_links(
            links, breakpoints.where("is_new").select("station")
        )
    adjusted = derive_columns(
        _apply_adjustments(series, breakpoints), homogenised="temp_mean + adjustment"
    )
    return adjusted.select(
        "station", "ref_month", "temp_mean", "jump", "adjustment", "homogenised"
    )


def _apply_adjustments(series: DataFrame, breakpoints: DataFrame) -> DataFrame:
    """Append the ``jump`` starting in each month and the cumulative ``adjustment`` for all later breakpoints."""
    station_breakpoints = breakpoints.groupBy("station").agg(
        *named_columns(jumps="sort_array(collect_list(struct(month_no, jump)))")
    )
    adjustment_expr = "aggregate(jumps, 0D, (total, each) -> total + IF(each.month_no > month_no, each.jump, 0))"
    jump_expr = "get(filter(jumps, each -> each.month_no = month_no), 0).jump"
    return derive_columns(
        series.join(station_breakpoints, "station", "left"),
        jump=jump_expr,
        adjustment=f"coalesce({adjustment_expr}, 0)",
    )


def _get_affected_links(links: DataFrame, adjusted_stations: DataFrame) -> DataFrame:
    """Return all links of the adjusted stations and of those compared with them. Other estimates are unaffected."""
    dependent_stations = links.join(
        adjusted_stations.toDF("neighbour"), "neighbour", "left_semi"
    ).select("station")
    return links.join(
        adjusted_stations.union(dependent_stations).distinct(), "station", "left_semi"
    )


def _neighbour_links(series: DataFrame, criteria: BreakpointTest) -> DataFrame:
    """Find the nearest neighbours per station and month, among stations with enough history to detect a shift."""
    geolocated = derive_columns(
        series.where("lat IS NOT NULL"), months="count(*) OVER (PARTITION BY station)"
    )
    points = geolocated.where(f"months >= {2 * criteria.min_months}").select(
        *_STATION_MONTH, "lat", "lon"
    )
    sites = points.toDF("neighbour", "month_no", "site_lat", "site_lon")
    nearest = nearest_by_tiles(
        points,
        sites,
        _STATION_MONTH,
        ["neighbour"],
        criteria.neighbours + 1,
        within="month_no",
    )
    within_range = nearest.where(
        f"neighbour <> station AND distance_m <= {criteria.max_distance_m}"
    )
    return within_range.select(*_STATION_MONTH, "neighbour")


def _estimate_shifts(
    series: DataFrame,
    breakpoints: DataFrame,
    links: DataFrame,
    criteria: BreakpointTest,
) -> DataFrame:
    """Estimate the level shift relative to neighbours for each station month that has no breakpoint yet.

    ``step`` and ``score`` use the ``pairs`` with enough history; ``edge`` uses only the adjacent months.
    The series are small on disk, so without the merge hints Spark would collect and broadcast them twice per iteration.
    """
    series = _apply_adjustments(series, breakpoints)
    station_temps = series.selectExpr(
        *_STATION_MONTH, "jump", "temp_mean + adjustment AS own"
    )
    neighbour_temps = series.selectExpr(
        "station AS neighbour", "month_no", "temp_mean + adjustment AS theirs"
    )
    paired_temps = links.join(
        neighbour_temps.hint("merge"), ["neighbour", "month_no"]
    ).join(station_temps.hint("merge"), _STATION_MONTH)

    def build_window_exprs(
        prefix: str, aggregate: str, window_months: int
    ) -> dict[str, str]:
        base_expr = f"{aggregate}(own - theirs) OVER (PARTITION BY station, neighbour ORDER BY month_no RANGE BETWEEN"
        return {
            f"{prefix}_before": f"{base_expr} {window_months} PRECEDING AND 1 PRECEDING)",
            f"{prefix}_after": f"{base_expr} CURRENT ROW AND {window_months - 1} FOLLOWING)",
        }

    window_stats = derive_columns(
        paired_temps,
        **build_window_exprs("n", "count", criteria.window_months),
        **build_window_exprs("mean", "avg", criteria.window_months),
        **build_window_exprs("variance", "variance", criteria.window_months),
        **build_window_exprs("just", "avg", _EDGE_MONTHS),
    )
    min_months_filter = (
        f"FILTER (WHERE least(n_before, n_after) >= {criteria.min_months})"
    )
    standard_error = (
        "sqrt(try_divide(variance_before, n_before) + variance_after / n_after + 1e-6)"
    )
    aggregations = named_columns(
        pairs=f"count(*) {min_months_filter}",
        step=f"median(mean_after - mean_before) {min_months_filter}",
        score=f"abs(median((mean_after - mean_before) / {standard_error}) {min_months_filter})",
        edge="median(just_after - just_before)",
    )
    return (
        window_stats.where("jump IS NULL").groupBy(*_STATION_MONTH).agg(*aggregations)
    )


def _select_breakpoints(shifts: DataFrame, criteria: BreakpointTest) -> DataFrame:
    """Select at most one new breakpoint per station. Each month can have only one, so the iteration terminates.

    When the set of neighbours changes over time, the long windows locate a breakpoint only approximately, so it is
    assigned to the nearby month with the sharpest short-window shift (``edge``).
    """
    radius = 2 * _EDGE_MONTHS
    search_window = f"OVER (PARTITION BY station ORDER BY month_no RANGE BETWEEN {radius} PRECEDING AND {radius} FOLLOWING)"
    sharpest_month = f"IF(step > 0, max_by(month_no, edge) {search_window}, min_by(month_no, edge) {search_window})"
    candidates = derive_columns(shifts, sharpest=sharpest_month).where(
        f"pairs >= {criteria.min_neighbours} AND abs(step) >= {criteria.min_step} AND score >= {criteria.min_score}"
    )
    top_candidates = top_per_key(candidates, ["station"], "score DESC, month_no")
    return top_candidates.selectExpr(
        "station", "coalesce(sharpest, month_no) AS month_no", "step"
    )


def homogenise_station_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly station temperatures adjusted for breakpoints caused by relocations and sensor changes."""
    return homogenise(station_series(read_clean_days(spark, data_dir)))
