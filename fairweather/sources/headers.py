"""Mappings between CSV headers and internal column names."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame

from fairweather.measures import MEASURES
from fairweather.operators.columns import require_columns
from fairweather.operators.months import month_column, list_months

_MEASURE_HEADERS = {measure.name: measure.header for measure in MEASURES}

# Column name to header, for each file's required columns. Sources are listed first, then outputs.
RAW_CENTRES = {"dep_num": "Nº", "departement": "Département"}
STATIONS = {"country": "country", "lat": "lat", "lon": "lon"}
DAILY_WEATHER = {
    "station": "STATION",
    "obs_date": "DATE",
    "latitude": "LATITUDE",
    "longitude": "LONGITUDE",
    "station_name": "NAME",
    **_MEASURE_HEADERS,
}
SERIES_CATALOG = {
    "idbank": "idBank",
    "periodicite": "Périodicité",
    "indicateur": "Indicateur",
    "zone_geo": "Zone géographique",
    "residence": "Pays de résidence des touristes",
}
SERIES_VALUES = {"idbank": "idBank"}

# Header to column name, for the optional columns of the two series files.
SERIES_NOTES = {"Libellé": "libelle", "Période": "periode"}

POSITION = {"lat": "Lat", "lon": "Long"}
CENTRES = {**RAW_CENTRES, **POSITION}
TAGGED_STATIONS = {**STATIONS, "departement": "departement", "depnum": "depNum"}
WEATHER_KEYS = {"departement": "DEPARTEMENT", "year": "YEAR", "mo": "MO"}
MONTHLY_WEATHER = {**WEATHER_KEYS, "depnum": "DEPNUM", **_MEASURE_HEADERS}
HOTEL_NIGHTS = {"departement": "departement", "residence": "residence"}
NIGHTS = {
    "nights_fr": "NIGHTS_FR",
    "nights_foreign": "NIGHTS_FOREIGN",
    "nights_all": "NIGHTS_ALL",
}
WEATHER_TOURISM = {**MONTHLY_WEATHER, **NIGHTS}


def from_headers(df: DataFrame, headers: Mapping[str, str], source: str) -> DataFrame:
    """Validate required headers, ignoring order and case, and rename them and any month headers to internal names."""
    header_to_column = {header.lower(): name for name, header in headers.items()}

    def to_column_name(header: str) -> str:
        return (
            month_column(header)
            if re.fullmatch(r"\d{4}-\d\d", header)
            else header_to_column.get(header.lower(), header)
        )

    return require_columns(df, headers.values(), source).toDF(
        *map(to_column_name, df.columns)
    )


def to_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Rename internal columns to their CSV headers. The inverse of ``from_headers``."""
    column_to_header = {
        **headers,
        **{month_column(month): month for month in list_months(df)},
    }
    return df.toDF(*(column_to_header.get(name, name) for name in df.columns))
