"""Small synthetic input tables and the expected output of each query, calculated by hand from its definition.

Unless an example overrides them, there are two departments at longitude 2° E: South at 45° N and North at 50° N.
The default report is French, is located at South's centroid and has 50.0 for every measure (10 °C for temperatures).
"""

import math
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from fairweather import CORRECTED
from fairweather.jobs import publish
from fairweather.operators.months import month_column
from fairweather.plans import (
    climate,
    daily,
    delivery,
    hotels,
    monthly,
    places,
    quality,
    series,
    stations,
    tourism,
)
from fairweather.plans.extremes import weather_return_levels
from fairweather.sources.tables import TABLE_SCHEMAS
from tests.odd_rows import HEADER, make_weather_line, report, make_revision
from tests.support import assert_rows_equal

METRES_PER_DEGREE = 6356752 * math.pi / 180
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(lat: int, **fields: str | None) -> dict:
    return {"dms": f"{lat}° 00′ 00″ N, 2° 00′ 00″ E"} | fields


CENTRES = [
    {"dms": "second header"},
    at(45, dep_num="01", departement="South"),
    at(50, dep_num="02", departement="North"),
]


class Example:
    """A query test case. ``expected`` is the result after filtering by ``where`` and selecting ``columns``."""

    def __init__(
        self,
        query: Callable | None,
        expected: list,
        columns: str = "*",
        where: str = "true",
        **tables: list,
    ):
        self.query = query
        self.expected = expected
        self.columns = columns.split()
        self.where = where
        self.tables = {"department_coords": CENTRES} | tables

    def write(self, data_dir: Path) -> str:
        for table_name in TABLE_SCHEMAS:
            write_rows(
                data_dir / f"{table_name}.parquet",
                table_name,
                self.tables.get(table_name, []),
            )
        return str(data_dir)

    def check(self, result_df: DataFrame) -> None:
        assert_rows_equal(
            result_df.where(self.where).select(*self.columns), self.expected
        )


def write_rows(
    path: Path, table_name: str, rows: list[dict], first_id: int = 1
) -> None:
    """Write source table rows to a Parquet file, assigning sequential ids to rows that do not specify one."""
    columns = TABLE_SCHEMAS[table_name] | dict.fromkeys(
        map(month_column, CORRECTED.months * (table_name == "series_values")), "string"
    )
    id_column = next(iter(columns))
    rows_with_ids = [
        {id_column: row_id} | row if columns[id_column] == "bigint" else row
        for row_id, row in enumerate(rows, first_id)
    ]
    pq.write_table(
        pa.Table.from_pylist(
            rows_with_ids,
            pa.schema({name: _ARROW_TYPES[columns[name]] for name in columns}),
        ),
        path,
    )


def fahrenheit(celsius: float) -> str:
    return f"{celsius * 1.8 + 32:.2f}"


def days(
    station: str, start_date: str, count: int, celsius: float = 10, **fields: str | None
) -> list[dict]:
    dates = (
        str(date.fromisoformat(start_date) + timedelta(offset))
        for offset in range(count)
    )
    return [
        report(station, day, **{"temp_mean": fahrenheit(celsius)} | fields)
        for day in dates
    ]


def listing(
    station: str | None, lat: float | str, lon: float = 2, country: str | None = "FR"
) -> dict:
    return {"station": station, "lat": str(lat), "lon": str(lon), "country": country}


def label(
    idbank: str | None,
    zone: str = "01 - South",
    residence: str | None = "Ensemble",
    **fields: str,
) -> dict:
    defaults = {"periodicite": "Mensuelle", "indicateur": "Nombre de nuitées"}
    return (
        defaults | {"idbank": idbank, "zone_geo": zone, "residence": residence} | fields
    )


def figures(idbank: str | None, monthly_values: dict[str, object]) -> dict:
    return {"idbank": idbank} | {
        month_column(month): str(value) for month, value in monthly_values.items()
    }


def nights(*series_specs: tuple[str, str | None, dict]) -> dict[str, list]:
    """Build the ``series_catalog`` and ``series_values`` tables from (zone, residence, monthly values) tuples."""
    return {
        "series_catalog": [
            label(str(i), zone, residence)
            for i, (zone, residence, _) in enumerate(series_specs)
        ],
        "series_values": [
            figures(str(i), monthly_values)
            for i, (*_, monthly_values) in enumerate(series_specs)
        ],
    }


SOUTH, NORTH = "01 - South", "02 - North"
JUNE = [date(2015, 6, day) for day in range(1, 31)]

# Two reports for the same station and date, a second day with missing-value sentinels, and a non-French station
# whose name contains ", FR".
_JUNE_REPORTS = [
    report("a", temp_mean="32.0", temp_max="99.0", prcp="1"),
    report("a", temp_mean="50.0", temp_max="104.0", prcp="2"),
    report("a", "2015-06-02", temp_mean="68.0", temp_max="9999.9", prcp="99.99"),
    report(
        "b", temp_mean="86.0", temp_max="86.0", prcp="4", station_name="X, FRONTERA, SP"
    ),
]
_JUNE_NIGHTS = nights(
    (SOUTH, "Ensemble", {"2015-06": 100, "2015-12": 7}),
    (SOUTH, "Ensemble", {"2015-06": "(s)"}),
    (SOUTH, "France", {"2015-06": 60}),
    ("03 - Far-South", "Ensemble", {"2015-06": 20}),
    ("2A - Isle", "france", {"2015-06": 5}),
    ("Region", "Ensemble", {"2015-06": 9000}),
)

_MAIN_EXAMPLES = {
    "french reports keep repeats and markers": Example(
        monthly.french_daily_reports,
        [(1, "06", 0), (2, "06", 10), (3, "06", 20), (4, "06", 30)],
        "report_id mo temp_mean",
        daily_weather=[
            *_JUNE_REPORTS,
            report(station_name="x, fr"),
            report(folder_year=2020),
        ],
    ),
    "station months compare text": Example(
        monthly.station_monthly_weather,
        [("45.0", "06", 41, 3, "99.0"), ("45", "6", 50, 50, "50.0")],
        "latitude mo temp_mean prcp temp_max",
        daily_weather=[*_JUNE_REPORTS[:2], report("a", "2015-6-3", latitude="45")],
    ),
    "stations weigh the same in a department month": Example(
        monthly.department_monthly_weather,
        [("South", "01", 20, 106.99), (None, "", 10, 50)],
        "departement depnum temp_mean prcp",
        daily_weather=[*_JUNE_REPORTS, report(latitude="45,0")],
    ),
    "labels are joined as they are": Example(
        monthly.label_monthly_weather,
        [("01-South", "2014-1"), (None, None)],
        "area_label ref_month",
        daily_weather=[
            report(obs_date="2014-1-05"),
            report(obs_date="2014", latitude=None),
        ],
    ),
    "the last received report makes the clean day": Example(
        publish.daily_weather_clean,
        [
            ("a", JUNE[0], True, 45, 40, 2),
            ("a", JUNE[1], True, 45, None, 3),
            ("b", JUNE[0], False, None, 10, 5),
        ],
        "station obs_date french lat temp_max report_id",
        daily_weather=[
            *_JUNE_REPORTS,
            report(
                "b",
                received_at=datetime(2016, 1, 1),
                station_name=None,
                longitude="181",
            ),
        ],
    ),
    "a station that moves changes department": Example(
        daily.tag_daily_weather,
        [(JUNE[0], "South", "01"), (JUNE[1], "North", "02")],
        "obs_date departement depnum",
        daily_weather=[
            report(latitude="47.4"),
            report(obs_date="2015-06-02", latitude="47.6"),
            _JUNE_REPORTS[3],
        ],
    ),
    "clean months count each day once": Example(
        publish.monthly_weather_clean,
        [("South", "2015-06", 1, 2, 15, 2, 40)],
        "departement ref_month stations days temp_mean prcp temp_max",
        daily_weather=_JUNE_REPORTS,
    ),
    "the country ends the name": Example(
        daily.country_monthly_weather,
        [("FR", 1, 2, 15), ("SP", 1, 1, 30), (None, 1, 1, 10)],
        "country stations days temp_mean",
        daily_weather=[*_JUNE_REPORTS, report(station_name="X, FR ")],
    ),
    "only departments with whole-number codes are hotel series": Example(
        hotels.hotel_series_catalog,
        [("0", "South"), ("1", "South"), ("2", "South"), ("3", "Far-South")],
        "idbank departement",
        **_JUNE_NIGHTS,
    ),
    "nights by department": Example(
        hotels.department_hotel_nights,
        [
            ("South", "Ensemble", 100, None),
            ("South", "France", 60, None),
            ("Far-South", "Ensemble", 20, None),
        ],
        "departement residence m2015_06 m2015_07",
        **_JUNE_NIGHTS,
    ),
    "nights by indicator": Example(
        hotels.nights_by_indicator,
        [("South", 160), ("Far-South", 20)],
        "departement m2015_06",
        **_JUNE_NIGHTS,
    ),
    "unknown nights are zero and there is no December": Example(
        hotels.nights_by_residence,
        [("South", "2015-06", 60, 0, 100), ("Far-South", "2015-06", 0, 0, 20)],
        where="ref_month IN ('2015-06', '2015-12')",
        **_JUNE_NIGHTS,
    ),
    "clean nights have December and lettered codes": Example(
        publish.hotel_nights_clean,
        [
            ("South", "2015-06", 100, 1, 1),
            ("South", "2015-12", 7, 1, 1),
            ("Isle", "2015-06", 5, 1, 0),
        ],
        "departement ref_month nights cells missing_cells",
        "residence <> 'France' AND departement <> 'Far-South'",
        **_JUNE_NIGHTS,
    ),
    "what keeps a series out": Example(
        hotels.hotel_series_exclusions,
        [("residence", "france", 1, "4"), ("zone_geo", "Region", 1, "5")],
        **_JUNE_NIGHTS,
    ),
    **{
        name: Example(
            query,
            [expected_row],
            "temp_mean nights_fr nights_foreign nights_all",
            daily_weather=_JUNE_REPORTS,
            **_JUNE_NIGHTS,
        )
        for name, query, expected_row in [
            (
                "a name collects the names that contain it",
                publish.weather_tourism,
                (20, 60, 0, 120),
            ),
            (
                "corrected rules still count repeats",
                tourism.corrected_weather_tourism,
                (10, 60, None, 100),
            ),
            ("the clean result", publish.weather_tourism_clean, (15, 60, None, 100)),
        ]
    },
    "substring matches run one way": Example(
        tourism.department_name_matches,
        [
            ("South", "South", True, 100),
            ("South", "Far-South", False, 20),
            ("North", None, False, 0),
        ],
        daily_weather=[report(), report(latitude="50")],
        **_JUNE_NIGHTS,
    ),
    "two night columns change, and an unpadded month is only in the original": Example(
        tourism.original_versus_clean,
        [
            ("South", "2015-06", "both", 10, 10, 120, 100, 2),
            ("South", "2015-6", "original", 10, None, 0, None, None),
        ],
        daily_weather=[report(), report(obs_date="2015-6-1")],
        **_JUNE_NIGHTS,
    ),
    "coverage": Example(
        tourism.weather_tourism_coverage,
        [
            ("South", "2015-06", True, 1, True, "both"),
            ("North", "2015-06", True, 1, False, "weather_only"),
            ("Far-South", "2015-06", False, 0, True, "nights_only"),
            ("Isle", "2015-06", False, 0, False, "neither"),
        ],
        where="ref_month = '2015-06'",
        daily_weather=[report("a"), report("b", latitude="50")],
        **_JUNE_NIGHTS,
    ),
}

_PLACE_EXAMPLES = {
    "only exactly FR is French": Example(
        stations.french_stations,
        [(1,)],
        "entry_id",
        weather_stations=[
            listing("a", 45, country=country) for country in ("FR", "fr", "FR ", None)
        ],
    ),
    "a name takes the code of its last record": Example(
        stations.station_departments,
        [("a", "South", "99"), ("b", None, "")],
        "station departement depnum",
        department_coords=[*CENTRES, {"dep_num": "99", "departement": "South"}],
        weather_stations=[listing("a", 46), listing("b", "46,0")],
    ),
    "the second centre has another name": Example(
        stations.station_centroid_distances,
        [(1, "a", "South", METRES_PER_DEGREE, "North", 4 * METRES_PER_DEGREE)],
        department_coords=[*CENTRES, at(44, departement="South")],
        weather_stations=[listing("a", 46), listing("b", 91)],
    ),
    "the earlier of two equally near stations wins": Example(
        stations.commune_nearest_station,
        [(1, "c", 2, "b", METRES_PER_DEGREE)],
        commune_coords=[at(46, commune_code="c"), {"dms": "junk"}],
        weather_stations=[listing("a", 48), listing("b", 47), listing("c", 45)],
    ),
    "neighbours across the date line, by the last listing": Example(
        stations.station_neighbours,
        [("a", 1, "b", 2 * METRES_PER_DEGREE), ("a", 2, "c", 3 * METRES_PER_DEGREE)],
        where="station = 'a'",
        weather_stations=[
            listing("a", 9, 9),
            listing("a", 0, 179),
            listing("b", 0, -179),
            listing("c", 0, 176),
        ],
    ),
    "hops of 144 metres chain and one of 155 does not": Example(
        stations.colocated_station_groups,
        [(1, "a", 1, 3, 1), (2, None, 1, 3, 1), (3, "a", 1, 3, 1), (4, "a", 4, 1, 1)],
        weather_stations=[
            *map(listing, ["a", None, "a", "a"], [45, 45.0013, 45.0026, 45.004]),
            listing("z", 0, 0),
        ],
    ),
    "communes outvote the nearest centre": Example(
        stations.station_departments_by_commune,
        [("02", 2, METRES_PER_DEGREE, "01", False)],
        "dep_num votes nearest_m centre_num agrees",
        commune_coords=[
            at(46, dep_num="01"),
            at(47, dep_num="02"),
            at(48, dep_num="02"),
        ],
        weather_stations=[listing("a", 46)],
    ),
    "a quarter of a department's places lie nearer to another centre": Example(
        places.nearest_centroid_accuracy,
        [("01", "01", 3, 0.75, True), ("01", "02", 1, 0.25, False)],
        commune_coords=[*(at(lat, dep_num="01") for lat in (45, 45, 47, 48)), at(45)],
    ),
    "commune positions": Example(
        publish.convert_commune_coords,
        [
            (-10.5, -0.01, "ok"),
            (None, None, "missing"),
            (None, None, "malformed"),
            (None, None, "out_of_range"),
        ],
        "lat lon status",
        commune_coords=[
            {"dms": "10° 30′ 00″ S; 0° 00′ 36″ W"},
            {"dms": ""},
            {"dms": "10° N, 2° E"},
            at(91),
        ],
    ),
}

_DELIVERY = [
    *(
        {"file_path": "2015/a.csv", "line_text": line}
        for line in (
            HEADER,
            make_weather_line("a", temp="x"),
            "",
            make_weather_line(name='"cut'),
        )
    ),
    {
        "file_path": "2015/b.csv",
        "line_text": HEADER.replace("STATION,DATE", "date,station"),
    },
    {"file_path": "2015/b.csv", "line_text": make_weather_line("2015-06-09", "b")},
    {"file_path": "2015/c.csv", "line_text": "STATION,DATE"},
    {"file_path": "2020/d.csv", "line_text": HEADER},
]

_QUALITY_EXAMPLES = {
    "delivered files": Example(
        delivery.weather_file_audit,
        [
            ("2015/a.csv", "accepted", 3, 1, 2, False),
            ("2015/b.csv", "accepted", 1, 1, 0, True),
            ("2015/c.csv", "bad_header", 0, None, None, None),
            ("2020/d.csv", "out_of_range", 0, None, None, None),
        ],
        weather_lines=_DELIVERY,
    ),
    "delivered fields bind by name": Example(
        publish.read_weather_files,
        [(2, "a", "2015-06-01", None), (6, "b", "2015-06-09", 50)],
        "line_id station obs_date temp_mean",
        weather_lines=_DELIVERY,
    ),
    "each field is null, junk, a marker or good": Example(
        quality.measure_completeness,
        [(2015, "prcp", 1, 2, 1, 2, 34.33, 1.5, 1, 2)],
        where="measure = 'prcp'",
        daily_weather=[
            report(prcp=raw_value)
            for raw_value in (None, "", "1,5", " 99.99", "1", "2")
        ],
    ),
    "a repeat, a correction and a report that was overtaken": Example(
        quality.station_delivery_audit,
        [("a", 5, 4, 3, 1.5, 9, 1)],
        daily_weather=[
            report("a", "2015-06-01", datetime(2015, 6, 3)),
            *[report("a", "2015-06-02", datetime(2015, 6, 3), report_id=77)] * 2,
            report("a", "2015-06-01", datetime(2015, 6, 10)),
            report("a", "2015-06-12", datetime(2015, 6, 11)),
        ],
    ),
    "a return is a new stay and a respelling is not": Example(
        quality.station_position_history,
        [
            (1, 45, JUNE[0], JUNE[1], 2, None),
            (2, 46, JUNE[3], JUNE[3], 1, METRES_PER_DEGREE),
            (3, 45, JUNE[4], JUNE[4], 1, METRES_PER_DEGREE),
        ],
        "stay_no lat first_date last_date days moved_m",
        daily_weather=[
            report("a", str(day), latitude=lat)
            for day, lat in zip(JUNE, ["45", "+045.0", None, "46", "45"])
        ],
    ),
    "the list against the reports": Example(
        quality.station_list_reconcile,
        [
            ("a", 2, 1, True, True, "ok"),
            ("b", 1, 1, False, True, "country_conflict"),
            ("c", 1, 0, False, False, "silent"),
            ("d", 0, 1, False, False, "unlisted"),
        ],
        weather_stations=[
            listing(station, 1, 1, country)
            for station, country in zip("aabc", ["FR", "SP", "fr", None])
        ],
        daily_weather=[report("a"), report("b"), report("d", station_name=None)],
    ),
    "nine degrees from the median is far and eight is not": Example(
        quality.suspect_temperatures,
        [("d", 20, 4, 11, True, False), ("e", 11, 1, None, False, True)],
        "station temp_mean peers peer_median far_from_peers outside_extremes",
        daily_weather=[
            *(
                days(station, "2015-06-01", 1, celsius, temp_max=None, temp_min=None)[0]
                for station, celsius in zip("abcd", [3, 10, 12, 20])
            ),
            *days("e", "2015-06-02", 1, 11),
        ],
    ),
    "a day in two folders counts once overall": Example(
        quality.approx_network_size,
        [(2015, 3, 2, 2), (2016, 1, 1, 1), (None, 4, 2, 2)],
        daily_weather=[
            report("a"),
            report("a"),
            report("b"),
            report("a", folder_year=2016),
        ],
    ),
    "no report still gives the overall row": Example(
        quality.approx_network_size, [(None, 0, 0, 0)], daily_weather=[report(None)]
    ),
    "what the join does to each id": Example(
        series.series_join_audit,
        [
            (None, 1, 1, 0, "null_id"),
            ("007", 1, 0, 0, "no_values"),
            ("7", 0, 1, 0, "lost_zeros"),
            ("70", 0, 1, 0, "no_catalog"),
            ("1", 1, 1, 1, "ok"),
            ("2", 2, 2, 4, "multiplied"),
        ],
        series_catalog=list(map(label, [None, "007", "1", "2", "2"])),
        series_values=[
            {"idbank": idbank} for idbank in (None, "7", "70", "1", "2", "2")
        ],
    ),
    "a gap of half a night is still right": Example(
        hotels.residence_total_check,
        [
            ("2015-01", 0.5, "ok"),
            ("2015-02", -1, "mismatch"),
            ("2015-03", 1, "missing_cells"),
            ("2015-04", None, "incomplete"),
        ],
        "ref_month gap status",
        **nights(
            (SOUTH, "France", {"2015-01": 6, "2015-02": 6, "2015-03": 6, "2015-04": 6}),
            (SOUTH, "Étranger", {"2015-01": 4, "2015-02": 4, "2015-03": 4}),
            (SOUTH, "Étranger", {"2015-01": 0, "2015-02": 0, "2015-03": "(s)"}),
            (SOUTH, "Ensemble", {"2015-01": 10.5, "2015-02": 9, "2015-03": 11}),
        ),
    ),
    "labels are mended by their words and the longest name wins": Example(
        publish.series_catalog_repair,
        [
            ("1", "Mensuelle", SOUTH, "Étranger", "01", 3, True, False),
            ("2", "Mensuelle", "01 - South-Isle", None, "01", 1, True, True),
            ("2", "Mensuelle", "01 - Southern", "Elsewhere", None, 1, False, True),
        ],
        "idbank periodicite zone_geo residence dep_num source_rows repaired conflict",
        department_coords=[
            CENTRES[0],
            {"dep_num": "01", "departement": "South-Isle"},
            *CENTRES[1:],
        ],
        series_catalog=[
            label("1", SOUTH, "Étranger"),
            label("1", "01-SÔUTH", "ETRANGER ", periodicite="mensuelle"),
            label("1", "01 - South - hotels", "Étranger"),
            label("2", "01 south isle", None),
            label("2", "01 - Southern", "Elsewhere"),
            label(""),
        ],
    ),
}

# 300 days with a baseline of 0. Precipitation has ten peaks of 1 to 10 inches: the 10-inch peak ends a two-day run,
# and only a missing date separates the 1- and 2-inch peaks. Wind speed has ten equal peaks; max temperature has nine.
_RAIN_INCHES_BY_DAY = {
    0: 1,
    2: 2,
    **{10 * inches: inches for inches in range(3, 11)},
    99: 4,
}
_PEAK_REPORTS = [
    report(
        "a",
        str(date(2015, 1, 1) + timedelta(offset)),
        prcp=str(_RAIN_INCHES_BY_DAY.get(offset, 0)),
        mxspd="7" if offset % 30 == 5 else "0",
        temp_max="90" if offset % 30 == 5 < offset else "32",
    )
    for offset in range(301)
    if offset != 1
]

_CLIMATE_EXAMPLES = {
    "a storm moves north over New Year, and a station that jumps does not carry it": Example(
        publish.heavy_rain_events,
        [
            (date(2015, 12, 31), "B", date(2016, 1, 2), 4, 3, 2, 2),
            (date(2015, 12, 31), "far", date(2015, 12, 31), 1, 1, 1, 1),
            (date(2016, 1, 3), "c", date(2016, 1, 3), 1, 1, 1, 1),
            (date(2016, 1, 4), "a", date(2016, 1, 4), 1, 1, 1, 1),
        ],
        daily_weather=[
            report(
                station,
                day,
                latitude=f"{47 + offset_km * 1000 / METRES_PER_DEGREE:.12f}",
                prcp=inches,
            )
            for station, day, offset_km, inches in [
                ("a", "2015-12-31", 0, "0.4"),
                ("B", "2015-12-31", 0, "1"),
                ("far", "2015-12-31", -100.000002, "1"),
                ("c", "2016-01-01", 100.0000004, "2"),
                ("c", "2016-01-02", 100, "1"),
                ("c", "2016-01-03", 300, "1"),
                ("a", "2016-01-03", 0, "0.39"),
                ("B", "2016-01-03", 0, "99.99"),
                ("a", "2016-01-04", 0, "1"),
            ]
        ],
    ),
    "peaks of 1 to 10 have the mean 5.5 and the spread 11/6": Example(
        weather_return_levels,
        [
            ("a", "prcp", 300, 0, 10, -1, 11, 11 - 11 / 121.75, 11 - 11 / 608.75),
            ("a", "mxspd", 300, 0, 10, None, None, None, None),
        ],
        daily_weather=_PEAK_REPORTS,
    ),
    "exactly 28 degrees for three days over New Year": Example(
        climate.heat_waves,
        [("South", date(2015, 12, 30), date(2016, 1, 1), 3, 28, 28)],
        daily_weather=[
            *days("a", "2015-12-29", 1, temp_max="82.3"),
            *days("a", "2015-12-30", 3, temp_max="82.4"),
            *days("a", "2016-01-03", 2, temp_max="95"),
        ],
    ),
    "86 degrees Fahrenheit is hot and 32 is no frost": Example(
        climate.monthly_weather_indicators,
        [("South", "2015-06", 0.5, 0.75, 0.5, 0.508)],
        daily_weather=[
            report("a", "2015-06-01", temp_min="32.0", temp_max="86.0", prcp="0.04"),
            report("a", "2015-06-02", temp_min="32.0", temp_max="85.9", prcp="0"),
            report("b", temp_min="31.9", temp_max="90", prcp="99.99"),
        ],
    ),
    "a gap of seven days is filled and one of eight is not": Example(
        climate.fill_daily_temperature_gaps,
        [
            *((JUNE[offset], offset, 0 < offset < 8) for offset in range(9)),
            (JUNE[17], 30, False),
        ],
        "obs_date temp_mean filled",
        daily_weather=[
            *days("a", "2015-06-01", 1, 0),
            *days("a", "2015-06-09", 1, 8),
            *days("a", "2015-06-18", 1, 30),
        ],
    ),
    "trailing spans count dates, not rows": Example(
        climate.rolling_station_weather,
        [
            (JUNE[0], 0, 1, 50, 1),
            (JUNE[6], 5, 2, 100, 2),
            (JUNE[7], 15, 2, 150, 3),
            (date(2015, 7, 1), None, 0, 100, 2),
        ],
        "obs_date temp_7d temp_days prcp_30d prcp_days",
        daily_weather=[
            *(
                days("a", day, 1, celsius)[0]
                for day, celsius in [
                    ("2015-06-01", 0),
                    ("2015-06-07", 10),
                    ("2015-06-08", 20),
                ]
            ),
            report("a", "2015-07-01", temp_mean=None, prcp=None),
        ],
    ),
    "a month needs ten days and an anomaly two years": Example(
        climate.station_temperature_anomalies,
        [
            ("a", "2015-06", 10, 10, 2, 12, -2),
            ("a", "2016-06", 30, 14, 2, 12, 2),
            ("a", "2016-07", 10, 14, 1, 14, None),
        ],
        daily_weather=[
            *days("a", "2015-06-01", 10),
            *days("a", "2016-06-01", 40, 14),
            *days("a", "2017-06-01", 9, 30),
        ],
    ),
    "a warm station that opens late is no warming": Example(
        climate.department_warming_trends,
        [("South", 1, 2, 5)],
        daily_weather=[
            *days("a", "2015-06-01", 10),
            *days("a", "2017-06-01", 10, 11),
            *days("b", "2017-06-01", 10, 30),
        ],
    ),
    "weights fall with the square of the distance": Example(
        climate.interpolate_department_temperature,
        [
            ("South", "2015-06", 15, 2, METRES_PER_DEGREE),
            ("North", "2015-06", 26, 2, 3 * METRES_PER_DEGREE),
        ],
        daily_weather=[
            *days("a", "2015-06-01", 1, 10, latitude="46"),
            *days("b", "2015-06-01", 2, 35, latitude="47"),
        ],
    ),
    "the earlier day and then the smaller station win a tie": Example(
        climate.department_weather_records,
        [
            (1, "c", JUNE[20], 0),
            (2, "a", JUNE[0], 10),
            (3, "b", JUNE[0], 10),
            (10, "b", JUNE[7], 10),
        ],
        "record_rank station obs_date reading",
        "measure = 'temp_min' AND record_rank NOT BETWEEN 4 AND 9",
        daily_weather=[
            *days("b", "2015-06-01", 12),
            report("a"),
            report("c", "2015-06-21", temp_min="32"),
        ],
    ),
}

_THREE_JUNES = [
    days("a", f"{year}-06-01", 1, celsius)[0]
    for year, celsius in [(2015, -0.5), (2016, 0), (2017, 0.5)]
]
_REVISIONS = [
    make_revision("7", datetime(2017, 1, 1), "0"),
    make_revision("8", datetime(2017, 1, 1), "0"),
    make_revision("8.0", datetime(2017, 5, 1), "0"),
    make_revision("9", datetime(2019, 1, 1), "0"),
    make_revision("(s)", datetime(2018, 12, 31, 23), "0"),
]

_TOURISM_EXAMPLES = {
    "half a degree below zero lies in the band from -5": Example(
        tourism.nights_by_temperature_band,
        [(-5, 1, 1, 10, 0, 0.5, None), (0, 2, 1, 50, 0, 1.25, None)],
        daily_weather=_THREE_JUNES,
        **nights(
            (SOUTH, "France", {"2015-06": 10, "2016-06": 20, "2017-06": 30}),
            (SOUTH, "Étranger", {"2015-06": 0, "2016-06": 0, "2017-06": 0}),
        ),
    ),
    "a correlation needs three months that vary": Example(
        tourism.weather_nights_correlation,
        [
            ("nights_fr", 3, 0.5, 10),
            ("nights_foreign", 3, None, None),
            ("nights_all", 2, None, None),
        ],
        "nights_column months correlation slope",
        "measure = 'temp_mean'",
        daily_weather=_THREE_JUNES,
        **nights(
            (SOUTH, "France", {"2015-06": 10, "2016-06": 30, "2017-06": 20}),
            (SOUTH, "Étranger", {"2015-06": 5, "2016-06": 5, "2017-06": 5}),
            (SOUTH, "Ensemble", {"2015-06": 1, "2016-06": 2}),
        ),
    ),
    "warm Junes are followed by quiet Julys": Example(
        tourism.weather_nights_lag_response,
        [("South", 1, 3, -1), ("South", 3, 2, None)],
        daily_weather=_THREE_JUNES,
        **nights(
            (
                SOUTH,
                "Ensemble",
                {
                    "2015-06": 9,
                    "2015-07": 3,
                    "2016-07": 2,
                    "2017-07": 1,
                    "2015-09": 1,
                    "2016-09": 2,
                },
            ),
        ),
    ),
    "a missing month is neither skipped nor zero": Example(
        hotels.nights_year_over_year,
        [
            ("2010-12", None, None, 66),
            ("2011-01", 0, None, 78),
            ("2011-03", 2, 6, None),
        ],
        "ref_month previous_nights growth nights_12m",
        "ref_month >= '2010-12'",
        **nights(
            (
                SOUTH,
                None,
                {
                    month: i
                    for i, month in enumerate(CORRECTED.months[:15])
                    if month != "2011-02"
                },
            )
        ),
    ),
    "a series that ends is no decline": Example(
        hotels.nights_like_for_like,
        [("South", "France", "2016-06", 1, 11, 10, 0.1)],
        **nights(
            (SOUTH, "France", {"2015-06": 10, "2016-06": 11}),
            (SOUTH, "France", {"2015-06": 90}),
        ),
    ),
    "equal totals share a rank": Example(
        hotels.nights_yearly_ranking,
        [
            ("South", 2015, 3, 1, 4, 0.25, 1),
            ("North", 2015, None, None, 4, None, 1),
            ("North", 2016, None, None, 1, None, 1),
            ("South", None, 3, 1, 4, 0.25, 2),
            ("North", None, None, None, 5, None, 1),
            (None, 2015, 3, 1, 8, 0.25, None),
            (None, 2016, None, None, 1, None, None),
            (None, None, 3, 1, 9, 0.25, None),
        ],
        **nights(
            (SOUTH, "France", {"2015-06": 3}),
            (SOUTH, "Étranger", {"2015-12": 1}),
            (SOUTH, "Ensemble", {"2015-06": 3, "2015-12": 1}),
            (NORTH, "Ensemble", {"2015-01": 4, "2016-01": 1}),
        ),
    ),
    "a trend needs thirteen months": Example(
        series.series_seasonal_adjustment,
        [
            ("a", "2010-06", 12, None, None, None),
            ("a", "2010-07", 36, 15, 2.4, 15),
            ("a", "2011-07", 24, None, 2.4, 10),
        ],
        where="ref_month IN ('2010-06', '2010-07', '2011-07')",
        series_values=[
            figures(
                "a",
                dict.fromkeys(CORRECTED.months[:13], 12)
                | {"2010-01": 36, "2010-07": 36, "2011-07": 24},
            ),
        ],
    ),
    "the greatest number counts and a flag is not empty": Example(
        series.unpivot_series,
        [
            ("a", "2010-01", 10, "number"),
            ("a", "2010-02", None, "flagged"),
            ("a", "2010-03", None, "empty"),
        ],
        where="ref_month < '2010-04'",
        series_values=[
            figures("a", {"2010-01": 9, "2010-03": " "}),
            figures("a", {"2010-01": 10, "2010-02": "3 (p)"}),
        ],
    ),
    "a version lasts until the figure changes": Example(
        publish.series_revision_history,
        [
            (1, 2, 8, datetime(2018, 12, 31, 23)),
            (2, 5, None, datetime(2019, 1, 1)),
            (3, 4, 9, None),
        ],
        "version_no revision_id amount valid_to",
        series_revisions=_REVISIONS,
    ),
    "a withdrawn figure is absent from its vintage": Example(
        hotels.hotel_nights_vintages,
        [
            (2015, 5, 1, 0, None),
            (2016, 5, 1, 0, 5),
            (2017, 8, 1, 1, 5),
            (2019, 9, 1, 1, None),
            (2020, 9, 1, 1, 9),
        ],
        "vintage nights cells revised_cells previous_nights",
        series_revisions=_REVISIONS,
        **nights((SOUTH, None, {"2015-06": 5})),
    ),
}

EXAMPLES = (
    _MAIN_EXAMPLES
    | _PLACE_EXAMPLES
    | _QUALITY_EXAMPLES
    | _CLIMATE_EXAMPLES
    | _TOURISM_EXAMPLES
)
