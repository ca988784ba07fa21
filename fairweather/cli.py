"""The command line: ``python -m fairweather --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from fairweather.jobs import export, merges, publish, refresh
from fairweather.jobs.files import format_coordinate_files
from fairweather.jobs.ingest import summarise_load, load_tables
from fairweather.jobs.runner import run_jobs
from fairweather.models import (
    effects,
    homogenise,
    nights,
    offsets,
    rain,
    seasonal,
    surface,
    zones,
)
from fairweather.plans import (
    climate,
    daily,
    delivery,
    extremes,
    hotels,
    monthly,
    places,
    quality,
    series,
    stations,
    tourism,
)
from fairweather.rules import CORRECTED, ORIGINAL
from fairweather.session import build_session
from fairweather.sources.csv_layouts import LINE_BREAK_MODES
from fairweather.sources.tables import stream_table
from fairweather.streaming.hotels import HotelNightsStream
from fairweather.streaming.outages import OutageStream
from fairweather.streaming.weather import MonthlyWeatherStream, WeatherTourismStream


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


# Functions of (spark, data_dir) that only compute.
QUERIES = _index_by_name(
    places.department_centres,
    places.nearest_centroid_accuracy,
    stations.french_stations,
    stations.station_departments,
    stations.station_departments_by_commune,
    stations.station_centroid_distances,
    stations.commune_nearest_station,
    stations.station_neighbours,
    stations.colocated_station_groups,
    monthly.french_daily_reports,
    monthly.station_monthly_weather,
    monthly.department_monthly_weather,
    monthly.label_monthly_weather,
    daily.tag_daily_weather,
    daily.country_monthly_weather,
    delivery.weather_file_audit,
    quality.measure_completeness,
    quality.station_delivery_audit,
    quality.station_position_history,
    quality.station_list_reconcile,
    quality.suspect_temperatures,
    quality.approx_network_size,
    climate.interpolate_department_temperature,
    climate.station_temperature_anomalies,
    climate.department_warming_trends,
    climate.heat_waves,
    climate.monthly_weather_indicators,
    climate.fill_daily_temperature_gaps,
    climate.rolling_station_weather,
    climate.department_weather_records,
    climate.approx_weather_quantiles,
    extremes.weather_return_levels,
    series.unpivot_series,
    series.series_seasonal_adjustment,
    series.series_join_audit,
    hotels.hotel_series_catalog,
    hotels.hotel_series_exclusions,
    hotels.department_hotel_nights,
    hotels.nights_by_indicator,
    hotels.nights_by_residence,
    hotels.residence_total_check,
    hotels.nights_year_over_year,
    hotels.nights_like_for_like,
    hotels.nights_yearly_ranking,
    hotels.hotel_nights_vintages,
    tourism.department_weather_tourism,
    tourism.corrected_weather_tourism,
    tourism.department_name_matches,
    tourism.original_versus_clean,
    tourism.weather_tourism_coverage,
    tourism.weather_nights_correlation,
    tourism.weather_nights_lag_response,
    tourism.nights_by_temperature_band,
    effects.weather_effect_on_nights,
    offsets.station_temperature_offsets,
    zones.station_climate_zones,
    homogenise.homogenise_station_temperatures,
    surface.commune_climate_surface,
    seasonal.series_forecast,
    seasonal.impute_series_gaps,
    seasonal.similar_season_series,
)

# Functions of (spark, data_dir, out_dir) that write tables, files or models of their own.
PUBLISHERS = _index_by_name(
    publish.weather_tourism,
    publish.daily_weather_clean,
    publish.monthly_weather_clean,
    publish.hotel_nights_clean,
    publish.weather_tourism_clean,
    publish.heavy_rain_events,
    publish.convert_commune_coords,
    publish.read_weather_files,
    publish.series_revision_history,
    publish.series_catalog_repair,
    merges.daily_weather_upsert,
    export.daily_weather_export,
    merges.series_revision_merge,
    refresh.monthly_weather_refresh,
    rain.rain_day_classifier,
    nights.nights_from_weather_model,
)

STREAMS = {
    "monthly_weather": MonthlyWeatherStream,
    "weather_tourism": WeatherTourismStream,
    "station_outages": OutageStream,
    "hotel_nights": HotelNightsStream,
}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the five jobs from the source files to their CSV outputs."""
    scope = {
        "first_year": args.first_year,
        "last_year": args.last_year,
        "country": args.country,
    }
    rules = replace(CORRECTED if args.corrected else ORIGINAL, **scope)
    reading = {"line_breaks": args.line_breaks, "quarantine": args.quarantine}
    run_jobs(spark, args.input_root, args.output_root, rules, args.resume, **reading)


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert a folder of raw coordinate files to decimal degrees, file by file."""
    reading = {"line_breaks": args.line_breaks, "quarantine": args.quarantine}
    format_coordinate_files(
        spark,
        args.folder,
        args.target,
        CORRECTED if args.corrected else ORIGINAL,
        **reading,
    )


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the source files as Parquet tables, and show how many records arrived and how many lines were damaged."""
    load_tables(
        spark,
        args.input_root,
        args.data_dir,
        args.years,
        args.delivery,
        line_breaks=args.line_breaks,
    )
    summarise_load(spark, args.data_dir).select(
        "source", "loaded", "quarantined"
    ).distinct().show()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a result from the tables, and write it as Parquet or show its first rows."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish or update a stored result from the tables."""
    PUBLISHERS[args.name](spark, args.data_dir, args.out_dir)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a stored result current with the Parquet files that arrive in a folder."""
    job = STREAMS[args.name].from_tables(
        spark, args.data_dir, args.out_dir, args.buckets
    )
    arrivals = stream_table(spark, args.inbox, job.follows, args.files_per_batch)
    if args.every:
        job.start(arrivals, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(arrivals)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="fairweather", description="Station weather beside hotel nights."
    )
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *paths: str, choices: dict | None = None
    ) -> argparse.ArgumentParser:
        listing = (
            f"{name}\n    {inspect.getdoc(item).splitlines()[0]}"
            for name, item in (choices or {}).items()
        )
        sub = commands.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            epilog="\n".join(listing),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(command=command)
        if choices:
            sub.add_argument(
                "name",
                choices=choices,
                metavar="name",
                help="one of those listed below",
            )
        for path in paths:
            sub.add_argument(path)
        return sub

    running = add(run, "input_root", "output_root")
    loading = add(load, "input_root", "data_dir")
    converting = add(convert, "folder", "target")
    for sub, default in ((running, None), (loading, "never"), (converting, "trusted")):
        sub.add_argument(
            "--line-breaks",
            choices=LINE_BREAK_MODES,
            default=default,
            help="whether quoted fields hold any",
        )
    for sub in (running, converting):
        sub.add_argument(
            "--corrected",
            action="store_true",
            help="use the corrected rules instead of the original",
        )
        sub.add_argument(
            "--quarantine",
            help="a folder for damaged lines, which otherwise fail their job",
        )
    running.add_argument("--first-year", type=int, default=ORIGINAL.first_year)
    running.add_argument("--last-year", type=int, default=ORIGINAL.last_year)
    running.add_argument("--country", default=ORIGINAL.country)
    running.add_argument(
        "--resume",
        action="store_true",
        help="keep current outputs, replace partial or stale ones",
    )
    loading.add_argument(
        "--years", type=int, nargs="+", help="the year folders to load, if not all"
    )
    loading.add_argument(
        "--delivery",
        help="year folders of a later delivery, to be loaded as weather_lines",
    )
    add(query, "data_dir", choices=QUERIES).add_argument(
        "--out", help="a new folder for the result"
    )
    add(build, "data_dir", "out_dir", choices=PUBLISHERS)
    streaming = add(stream, "data_dir", "inbox", "out_dir", choices=STREAMS)
    streaming.add_argument(
        "--every", help="keep running, with a batch every so often, such as '5 minutes'"
    )
    streaming.add_argument("--files-per-batch", type=int)
    streaming.add_argument(
        "--buckets",
        type=int,
        default=refresh.BUCKETS,
        help="slices per month of a new store",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fairweather").setLevel(logging.INFO)
    args.command(build_session(), args)
