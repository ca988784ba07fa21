"""Synthetic edge-case rows to append to the sample tables. Many are deliberately malformed."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fairweather.measures import MEASURE_NAMES

HEADER = "STATION,DATE,LATITUDE,LONGITUDE,NAME,TEMP,DEWP,SLP,VISIB,WDSP,MXSPD,GUST,MAX,MIN,PRCP,SNDP"
INVALID_NUMBERS = [
    "",
    " ",
    "1e3",
    "NaN",
    "Infinity",
    "5f",
    "0x10",
    "\t5",
    "5\n",
    "1 2",
    "+-1",
    ".",
    "1.2.3",
    "٣",
]
EDGE_CASE_NUMBERS = [
    "5.",
    ".5",
    "+045.5",
    "  -3.0 ",
    "-0.0",
    " 9999.90",
    "+999.9",
    "099.99",
]

_FIRST_ID = 10**9


def report(
    station="odd", obs_date="2015-06-01", received_at=datetime(2015, 7, 1), **fields
):
    defaults = dict.fromkeys(MEASURE_NAMES, "50.0") | {
        "latitude": "45.0",
        "longitude": "2.0",
        "station_name": "ODD, FR",
    }
    return (
        {
            "station": station,
            "obs_date": obs_date,
            "received_at": received_at,
            "folder_year": 2015,
        }
        | defaults
        | fields
    )


def make_weather_line(
    station="odd", obs_date="2015-06-01", name='"ODD, FR"', temp="50.0"
):
    return f"{station},{obs_date},45.0,2.0,{name},{temp}" + ",50.0" * 10


def make_revision(cell, published_at, idbank="odd", ref_month="2015-06"):
    return {
        "idbank": idbank,
        "ref_month": ref_month,
        "cell": cell,
        "published_at": published_at,
    }


def _days(start_date, count):
    return [str(start_date + timedelta(offset)) for offset in range(count)]


def _make_series(idbank, zone_geo, residence="Ensemble"):
    labels = {"periodicite": "Mensuelle", "indicateur": "Nombre de nuitées"}
    return {"idbank": idbank, "zone_geo": zone_geo, "residence": residence} | labels


def _make_file_rows(path, *lines):
    return [{"file_path": path, "line_text": text} for text in lines]


_POSITIONS = [
    "",
    "90° 00′ 00″ N, 180° 00′ 00″ W",
    "90° 00′ 01″ N, 0° 00′ 00″ O",
    "10° 59′ 60″ S, 1° 00′ 00″ E",
    "17° 00′ 00″ S; 179° 59′ 59.9″ E",
    "1.° .5′ 0″ n, 2° 0′ 0″ o",
    "45° 00′ 00″ N, 2° 00′ 00″ E\n",
    "45°  00′ 00″ N, 2° 00′ 00″ E",
    "-45° 00′ 00″ N, 2° 00′ 00″ E",
]
_REMARKS = ["", " ", "a\r\nb", "a\rb", "a\\", '\\"', '""', "#;,", "\n"]
_LABELS = [
    *(f"{code} - A.%" for code in ("01", "2A", "2C", "9999999999", "")),
    *("+1 - xA.%", "1 - Ab%", "1 - A - - ", "1 -  - A"),
]
_NOON = datetime(2016, 1, 1, 12)

EDGE_CASE_ROWS = {
    "department_coords": [
        *(
            {"dep_num": "0", "departement": f"Odd {n}", "dms": dms}
            for n, dms in enumerate(_POSITIONS)
        ),
        {"dep_num": "x", "departement": "", "dms": "45° 00′ 00″ N, 2° 00′ 00″ E"},
        {"dep_num": "y", "departement": "A.%", "dms": "45° 00′ 01″ N, 2° 00′ 00″ E"},
        {"dep_num": None, "departement": "A.%", "dms": None},
    ],
    "commune_coords": [
        *({"dep_num": "", "dms": dms} for dms in _POSITIONS),
        *(
            {
                "commune": text,
                "remark": text,
                "dep_num": "y",
                "dms": "45° 0′ 0″ N, 2° 0′ 0″ E",
            }
            for text in _REMARKS
        ),
    ],
    "weather_stations": [
        *(
            {"station": "", "country": "FR", "lat": text, "lon": "2"}
            for text in INVALID_NUMBERS + EDGE_CASE_NUMBERS
        ),
        *(
            {"station": f"crowd {n % 9}", "country": "FR", "lat": "45.0", "lon": "2.0"}
            for n in range(12)
        ),
        *(
            {"station": f"pole {lon}", "lat": "90", "lon": lon}
            for lon in ("0", "90", "-180")
        ),
        *(
            {"station": f"date line {lon}", "lat": "-17", "lon": lon}
            for lon in ("179.9995", "-179.9995", "180")
        ),
        *(
            {"station": f"chain {n}", "lat": f"{10 + n * 0.00135:.5f}", "lon": "10"}
            for n in range(12)
        ),
        {"station": "off the chain", "lat": "9.99864", "lon": "10"},
    ],
    "daily_weather": [
        *(
            report("junk", day, **dict.fromkeys([*MEASURE_NAMES, "latitude"], text))
            for day, text in zip(
                _days(date(2015, 3, 1), 31), INVALID_NUMBERS + EDGE_CASE_NUMBERS
            )
        ),
        *(
            report(obs_date=text)
            for text in (
                "",
                "-",
                "2015-02-29",
                "2016-02-29",
                "2015-06-01 ",
                "2015-06-01\n",
            )
        ),
        *(
            report(obs_date=text)
            for text in (
                "0000-01-01",
                "1500-01-01",
                "2009-12-31",
                "2019-12-31",
                "2020-01-01",
            )
        ),
        report(station=""),
        report(temp_mean="1.0"),
        report(temp_mean="50.0"),
        report("moves", latitude="-20.0", longitude="57.0"),
        report("moves", received_at=datetime(2019, 1, 1)),
        report("emigrates", latitude="-11.0", longitude="46.0"),
        report(
            "emigrates",
            received_at=datetime(2019, 5, 1),
            station_name="ODD, FRONTERA, SP",
        ),
        report("equator", "2015-06-01", latitude="0.0"),
        report("equator", "2015-06-02", latitude="-0.0"),
        *(
            report("hot", day, temp_max="82.4", prcp="0.04")
            for day in _days(date(2015, 12, 30), 4)
        ),
        *(
            report("gaps", day)
            for day in ("2015-12-20", "2015-12-27", "2016-01-04", "2016-01-13")
        ),
    ],
    "weather_lines": [
        *_make_file_rows(
            "2015/fields.csv",
            HEADER,
            "",
            ",",
            make_weather_line(),
            make_weather_line() + ",",
            make_weather_line("new", temp='" 1.5 "'),
            "," * 15,
        ),
        *_make_file_rows(
            "2015/quotes.csv",
            HEADER,
            *(
                make_weather_line("q", name=n)
                for n in ('""', '"a""b"', 'a"b', '"a"b', ' "a"', '"a')
            ),
        ),
        *_make_file_rows("2015/only_header.csv", HEADER.lower()),
        *_make_file_rows(
            "2015/twice.csv", HEADER + ",temp", make_weather_line() + ",1"
        ),
        *_make_file_rows("2015/unclosed.csv", HEADER + ',"', make_weather_line()),
        *_make_file_rows("2015/blank.csv", "", make_weather_line()),
        *_make_file_rows("20155/year.csv", HEADER, make_weather_line()),
    ],
    "series_catalog": [
        *(_make_series("odd", label) for label in _LABELS),
        _make_series("odd", "01 - A.%"),
        _make_series("odd", "01 - A.%", None),
        _make_series("blank", "01 - Blank"),
        _make_series(None, "01 - A.%"),
        _make_series("000", "01 - Zeros"),
    ],
    "series_values": [
        *(
            {"idbank": "odd", "m2015_06": text, "m2015_12": "0"}
            for text in INVALID_NUMBERS + EDGE_CASE_NUMBERS
        ),
        {"idbank": "blank", "m2015_06": "  ", "m2015_07": "\t"},
        {"idbank": None, "m2015_06": "7"},
        {"idbank": "", "m2015_06": "-7"},
    ],
    "series_revisions": [
        *(
            make_revision(cell, _NOON + timedelta(minutes=20 * step))
            for step, cell in enumerate(
                [
                    "1",
                    "1.0",
                    "2",
                    "2",
                    "2",
                    "2",
                    "2",
                    "(s)",
                    None,
                    "3",
                    "2",
                    "3",
                    "3",
                    "4",
                ]
            )
        ),
        make_revision("5", _NOON, ref_month="2015-12"),
        make_revision(None, _NOON, ref_month="2015-12"),
        make_revision("6", _NOON - timedelta(days=1), ref_month="2015-12"),
        *(
            make_revision("7", _NOON, ref_month=text)
            for text in ("2015-13", "2015-00", "2015-1", "2015-06\n", "0001-01")
        ),
    ],
}


def write_tables(output_dir: Path, sample_dir: str) -> str:
    """Copy the sample tables and append the edge-case rows, generating ids if the first column is an integer."""
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(f"{sample_dir}/{name}.parquet")
        first_field = sample.schema[0]
        if pa.types.is_integer(first_field.type):
            rows = [
                {first_field.name: row_id} | row
                for row_id, row in enumerate(rows, _FIRST_ID)
            ]
        extended = pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)])
        pq.write_table(extended, output_dir / f"{name}.parquet")
    return str(output_dir)
