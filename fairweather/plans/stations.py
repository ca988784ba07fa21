"""Department assignment and proximity searches for the weather station list."""

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import named_columns
from fairweather.functions.geo import is_valid_coordinate
from fairweather.functions.numbers import number
from fairweather.operators.aggregate import top_per_key
from fairweather.operators.columns import cast_measures, derive_columns, filter_text
from fairweather.operators.joins import join_summary
from fairweather.operators.nearest import NearestSites
from fairweather.operators.proximity import group_by_proximity
from fairweather.operators.tiles import nearest_by_tiles
from fairweather.plans.places import (
    DepartmentLookup,
    filter_usable_centres,
    department_centres,
    filter_located_communes,
    read_departments,
)
from fairweather.rules import CORRECTED, ORIGINAL, Rules
from fairweather.sources.tables import read_table

_SITE_COLUMN_RENAMES = {"lat": "site_lat", "lon": "site_lon"}


def assign_station_departments(
    stations: DataFrame, departments: DepartmentLookup, rules: Rules = ORIGINAL
) -> DataFrame:
    """Filter station listings to the configured country and append ``departement`` and ``depnum``."""
    domestic = filter_text(stations, "country", rules.country)
    with_coords = derive_columns(domestic, _lat=number("lat"), _lon=number("lon"))
    return departments.tag(with_coords, ("_lat", "_lon")).drop("_lat", "_lon")


def filter_located_stations(stations: DataFrame) -> DataFrame:
    """Return ``entry_id``, ``station`` and numeric ``lat`` and ``lon`` for listings with valid coordinates."""
    listings = stations.select("entry_id", "station", "lat", "lon")
    return cast_measures(listings, ["lat", "lon"]).where(
        is_valid_coordinate("lat", "lon")
    )


def find_two_nearest_departments(stations: DataFrame, centres: DataFrame) -> DataFrame:
    """Find each listing's nearest department centre and the nearest centre with a different department name."""
    sites = filter_usable_centres(centres).drop("depnum")
    # Fetch one more centre than any single department has, so the candidates include a second department.
    max_centres_per_name = (
        sites.groupBy("departement")
        .count()
        .selectExpr("coalesce(max(count), 0)")
        .first()[0]
    )
    ranked = NearestSites(sites, ["centre_no"], max_centres_per_name + 1).join(
        filter_located_stations(stations)
    )
    candidates = ranked.groupBy("entry_id", "station").agg(
        *named_columns(
            centres="sort_array(collect_list(struct(site_rank, departement, distance_m)))"
        )
    )
    second_nearest_expr = "get(filter(centres, centre -> centre.departement <> centres[0].departement), 0)"
    return derive_columns(
        candidates, nearest="centres[0]", other=second_nearest_expr
    ).selectExpr(
        "entry_id",
        "station",
        "nearest.departement",
        "nearest.distance_m",
        "other.departement AS second_departement",
        "other.distance_m AS second_distance_m",
    )


def find_nearest_stations(communes: DataFrame, stations: DataFrame) -> DataFrame:
    """Find the nearest listing for each commune with valid coordinates, breaking ties by lowest ``entry_id``."""
    located_communes = filter_located_communes(communes).select(
        "record_no", "commune_code", "lat", "lon"
    )
    sites = filter_located_stations(stations).withColumnsRenamed(_SITE_COLUMN_RENAMES)
    if sites.isEmpty():
        nearest = derive_columns(
            located_communes,
            entry_id="bigint(NULL)",
            station="string(NULL)",
            distance_m="double(NULL)",
        )
    else:
        nearest = nearest_by_tiles(located_communes, sites, ["record_no"], ["entry_id"])
    return nearest.select(
        "record_no", "commune_code", "entry_id", "station", "distance_m"
    )


def find_nearest_neighbours(stations: DataFrame, count: int = 5) -> DataFrame:
    """Find each station's ``count`` nearest neighbours, using the coordinates of its latest valid listing."""
    listings = filter_located_stations(stations).where("station <> ''")
    latest = top_per_key(listings, ["station"], "entry_id DESC").drop("entry_id")
    sites = latest.withColumnsRenamed({"station": "neighbour", **_SITE_COLUMN_RENAMES})
    neighbours = nearest_by_tiles(
        latest, sites, ["station"], ["neighbour"], count + 1
    ).where("neighbour <> station")
    ranked = top_per_key(
        neighbours, ["station"], "site_rank", count, rank="neighbour_rank"
    )
    return ranked.select("station", "neighbour_rank", "neighbour", "distance_m")


def group_colocated_stations(
    stations: DataFrame, max_distance_m: float = 150
) -> DataFrame:
    """Group listings into connected components, linking those within ``max_distance_m`` of each other.

    Listings at the placeholder coordinates (0, 0) are excluded.
    """
    grouped = group_by_proximity(
        filter_located_stations(stations).where("lat <> 0 OR lon <> 0"),
        max_distance_m,
        "site",
    )
    site_summary = grouped.groupBy("site").agg(
        *named_columns(
            site_id="min(entry_id)",
            site_entries="count(*)",
            site_stations="count(DISTINCT station)",
        )
    )
    return join_summary(grouped, site_summary, ["site"]).drop("lat", "lon", "site")


def assign_departments_by_vote(
    stations: DataFrame, communes: DataFrame, k: int = 5
) -> DataFrame:
    """Assign each listing the most common ``dep_num`` among its ``k`` nearest communes, breaking ties by distance."""
    valid_communes = (
        filter_located_communes(communes)
        .where("dep_num <> ''")
        .select("record_no", "dep_num", "lat", "lon")
    )
    nearest = nearest_by_tiles(
        filter_located_stations(stations),
        valid_communes.withColumnsRenamed(_SITE_COLUMN_RENAMES),
        ["entry_id"],
        ["record_no"],
        k,
    )
    vote_counts = nearest.groupBy("entry_id", "station", "lat", "lon", "dep_num").agg(
        *named_columns(
            votes="count(*)", nearest_m="min(distance_m)", best_rank="min(site_rank)"
        )
    )
    return top_per_key(vote_counts, ["entry_id"], "votes DESC, best_rank").drop(
        "best_rank"
    )


def french_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the French station listings, before department assignment."""
    return filter_text(
        read_table(spark, data_dir, "weather_stations"), "country", ORIGINAL.country
    )


def station_departments(
    spark: SparkSession, data_dir: str, rules: Rules = ORIGINAL
) -> DataFrame:
    """Return each French listing with the name and code of the nearest department."""
    stations = read_table(spark, data_dir, "weather_stations")
    return assign_station_departments(
        stations, read_departments(spark, data_dir, rules), rules
    )


def station_departments_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each French station a department by a k-nearest-neighbour vote over communes.

    This follows department borders more closely than nearest-centre assignment.
    """
    assigned = assign_departments_by_vote(
        french_stations(spark, data_dir), read_table(spark, data_dir, "commune_coords")
    )
    comparison = (
        read_departments(spark, data_dir, CORRECTED)
        .tag(assigned)
        .drop("lat", "lon", "departement")
    )
    return derive_columns(comparison, agrees="dep_num <=> depnum").withColumnRenamed(
        "depnum", "centre_num"
    )


def station_centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distances to the two nearest departments to help identify remote and borderline assignments."""
    return find_two_nearest_departments(
        read_table(spark, data_dir, "weather_stations"),
        department_centres(spark, data_dir),
    )


def commune_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest weather station for each commune."""
    communes = read_table(spark, data_dir, "commune_coords")
    return find_nearest_stations(
        communes, read_table(spark, data_dir, "weather_stations")
    )


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five nearest neighbours, for cross-checking and imputing readings."""
    return find_nearest_neighbours(read_table(spark, data_dir, "weather_stations"))


def colocated_station_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listing to its physical site, so that a site with several ids is counted once."""
    return group_colocated_stations(read_table(spark, data_dir, "weather_stations"))
