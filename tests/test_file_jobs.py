"""End-to-end tests for the five file jobs, using one year of synthetic data with hand-computed results."""

import csv
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from fairweather import CORRECTED, ORIGINAL, cli
from fairweather.jobs import files, ingest
from fairweather.jobs.runner import run_jobs
from fairweather.plans.quality import station_delivery_audit
from fairweather.plans.tourism import department_weather_tourism
from tests.support import (
    assert_rows_equal,
    physical_plan,
    session_settings,
    stop_before_commit,
)

ORIGINAL_2018, CORRECTED_2018 = (
    replace(rules, first_year=2018, last_year=2018) for rules in (ORIGINAL, CORRECTED)
)
ONLY_2018 = ["--first-year", "2018", "--last-year", "2018"]

SOURCES = {
    "coords.csv": """\
Nº;Département;Extra;DMS;Note
this;record;is;always;skipped
01;Ain;a;46° 05′ 58″ N, 5° 20′ 56″ E;n1
42;Loire;b;45° 45′ 00″ N, 4° 09′ 00″ E;n2
44;Loire-Atlantique;c;47° 21′ 00″ N, 1° 42′ 00″ O;with, comma
2A;Corse-du-Sud;d;41° 51′ 00″ N, 9° 00′ 00″ E;n4
""",
    "stations.csv": """\
station,country,lat,lon
S1,FR,45.5,4.3
S2,FR,46.0,4.0
S3,FR,41.9,8.8
S4,FR,,
S5,SP,40.4,-3.7
""",
    "2018/daily.csv": """\
STATION,DATE,LATITUDE,LONGITUDE,NAME,TEMP,DEWP,SLP,VISIB,WDSP,SNDP,PRCP,MAX,GUST,MXSPD,MIN
S1,2018-01-01,45.5,4.3,"ALPHA, FR",32.0,23.0,1010.0,6.0,4.0,1.0,0.25,41.0,20.0,10.0,23.0
S1,2018-01-02,45.5,4.3,"ALPHA, FR",50.0,41.0,1020.0,8.0,6.0,3.0,0.50,59.0,30.0,12.0,32.0
S2,2018-01-01,46.0,4.0,"BETA, FR",59.0,50.0,1005.0,9.0,7.0,4.0,1.00,68.0,999.9,9.0,50.0
S1,2018-12-01,45.5,4.3,"ALPHA, FR",41.0,32.0,1000.0,5.0,3.0,2.0,0.00,50.0,15.0,8.0,32.0
S3,2018-07-01,41.9,8.8,"GAMMA, FR",77.0,59.0,1015.0,10.0,5.0,0.0,0.00,95.0,18.0,11.0,68.0
S3,2018-07-02,41.9,8.8,"GAMMA, FR",95.0,59.0,1015.0,10.0,5.0,0.0,0.00,104.0,18.0,11.0,77.0
S5,2018-01-01,40.4,-3.7,"DELTA, SP",50.0,41.0,1018.0,9.0,2.0,0.0,0.00,59.0,10.0,5.0,41.0
""",
    "caract.csv": """\
idBank;Périodicité;Indicateur;Zone géographique;Pays de résidence des touristes
001;Mensuelle;Nombre de nuitées A;42 - Loire;France
002;Mensuelle;Nombre de nuitées B;42 - Loire;France
003;Mensuelle;Nombre de nuitées A;42 - Loire;Étranger
004;Mensuelle;Nombre de nuitées A;42 - Loire;Ensemble
005;Mensuelle;Nombre de nuitées A;44 - Loire-Atlantique;France
006;Mensuelle;Nombre de nuitées A;2A - Corse-du-Sud;France
007;Mensuelle;Nombre de nuitées A;Bretagne;France
008;Annuelle;Nombre de nuitées A;42 - Loire;France
009;Mensuelle;Taux d'occupation;42 - Loire;France
""",
    "valeurs_mensuelles.csv": f"""\
Libellé;idBank;Période;{";".join(CORRECTED_2018.months)}
l;001;p;100;;;;;;200;;;;;300
l;002;p;10;;;;;;(s);;;;;30
l;003;p;5;;;;;;;;;;;7
l;004;p;120;;;;;;210;;;;;340
l;005;p;1000;;;;;;2000;;;;;3000
l;006;p;50;;;;;;500;;;;;5
l;007;p;9;;;;;;9;;;;;9
l;008;p;9;;;;;;9;;;;;9
l;009;p;9;;;;;;9;;;;;9
l;010;p;9;;;;;;9;;;;;9
""",
}

RESULT_HEADER = (
    "DEPARTEMENT DEPNUM YEAR MO TEMP DEWP SLP VISIB WDSP SNDP PRCP MAX GUST MXSPD MIN"
    " NIGHTS_FR NIGHTS_FOREIGN NIGHTS_ALL"
)
ORIGINAL_RESULT = [
    (
        "Loire",
        "42",
        "2018",
        "01",
        10,
        5,
        1010,
        8,
        6,
        3,
        1.75,
        20,
        999.9,
        9,
        -5,
        1110,
        5,
        120,
    ),
    ("Loire", "42", "2018", "12", 5, 0, 1000, 5, 3, 2, 0, 10, 15, 8, 0, 0, 0, 0),
    (
        "Corse-du-Sud",
        "2A",
        "2018",
        "07",
        30,
        15,
        1015,
        10,
        5,
        0,
        0,
        35,
        18,
        11,
        20,
        0,
        0,
        0,
    ),
]
CORRECTED_RESULT = [
    (
        "Loire",
        "42",
        "2018",
        "01",
        10,
        5,
        1010,
        8,
        6,
        3,
        1.75,
        20,
        30,
        12,
        -5,
        110,
        5,
        120,
    ),
    ("Loire", "42", "2018", "12", 5, 0, 1000, 5, 3, 2, 0, 10, 15, 8, 0, 330, 7, 340),
    (
        "Corse-du-Sud",
        "2A",
        "2018",
        "07",
        30,
        15,
        1015,
        10,
        5,
        0,
        0,
        40,
        18,
        11,
        20,
        500,
        None,
        None,
    ),
]


def write_sources(root):
    (root / "2018").mkdir(parents=True)
    for name, text in SOURCES.items():
        (root / name).write_text(text, "utf-8")
    return root


def only_file(directory):
    [file] = Path(directory).rglob("*.csv")
    return file


def read_csv_rows(directory):
    with only_file(directory).open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def assert_result(directory, expected):
    header, *rows = read_csv_rows(directory)
    assert header == RESULT_HEADER.split()
    assert_rows_equal(
        [
            (*row[:4], *(float(cell) if cell else None for cell in row[4:]))
            for row in rows
        ],
        expected,
    )


@pytest.fixture(scope="module")
def sources(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("sources"))


@pytest.fixture(scope="module")
def outputs(spark, sources, tmp_path_factory):
    results = run_jobs(
        spark, str(sources), str(tmp_path_factory.mktemp("outputs")), ORIGINAL_2018
    )
    return {job: result.path for job, result in results.items()}


def test_format_centroids_output(outputs):
    assert only_file(outputs["format_centroids"]).read_bytes().decode() == (
        "Nº,Département,Extra,Note,Lat,Long\r\n"
        "01,Ain,a,n1,46.09944,5.34889\r\n"
        "42,Loire,b,n2,45.75,4.15\r\n"
        '44,Loire-Atlantique,c,"with, comma",47.35,-1.7\r\n'
        "2A,Corse-du-Sud,d,n4,41.85,9.0\r\n"
    )


def test_assign_stations_output(outputs):
    header, *rows = read_csv_rows(outputs["assign_stations"])
    assert header == ["station", "country", "lat", "lon", "departement", "depNum"]
    assert sorted(rows) == [
        ["S1", "FR", "45.5", "4.3", "Loire", "42"],
        ["S2", "FR", "46.0", "4.0", "Loire", "42"],
        ["S3", "FR", "41.9", "8.8", "Corse-du-Sud", "2A"],
        ["S4", "FR", "", "", "", ""],
    ]


def test_hotel_nights_output_excludes_december_and_corsica(outputs):
    header, *rows = read_csv_rows(outputs["hotel_nights"])
    assert header == [
        "departement",
        "residence",
        *(f"2018-{month:02d}" for month in range(1, 12)),
    ]
    assert sorted((*row[:3], row[8]) for row in rows) == [
        ("Loire", "Ensemble", "120.0", "210.0"),
        ("Loire", "France", "110.0", "200.0"),
        ("Loire", "Étranger", "5.0", ""),
        ("Loire-Atlantique", "France", "1000.0", "2000.0"),
    ]


def test_weather_tourism_output_with_original_rules(outputs):
    assert_result(outputs["weather_tourism"], ORIGINAL_RESULT)


def test_cli_run_with_corrected_rules(spark, sources, tmp_path):
    cli.main(
        [
            "run",
            str(sources),
            str(tmp_path),
            "--corrected",
            "--line-breaks",
            "never",
            *ONLY_2018,
        ]
    )
    assert_result(f"{tmp_path}/weather_tourism", CORRECTED_RESULT)


def test_query_on_loaded_tables_matches_file_jobs(spark, sources, tmp_path):
    cli.main(["load", str(sources), str(tmp_path), "--delivery", str(sources)])
    assert_rows_equal(
        department_weather_tourism(spark, str(tmp_path), ORIGINAL_2018), ORIGINAL_RESULT
    )
    cli.main(
        ["query", "weather_file_audit", str(tmp_path), "--out", f"{tmp_path}/audit"]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/audit"),
        [("2018/daily.csv", "accepted", 7, 7, 0, True)],
    )


def test_load_quarantines_malformed_lines_and_assigns_duplicates_same_id(
    spark, tmp_path
):
    input_dir = write_sources(tmp_path / "in")
    tables_dir = str(tmp_path / "tables")
    header, first, *_ = SOURCES["2018/daily.csv"].splitlines()
    # Add a duplicate, a deliberately truncated line and a correction.
    (input_dir / "2018/daily.csv").write_text(
        "\n".join([header, first, first, first[:28], first.replace("32.0", "7")])
    )
    ingest.load_tables(spark, str(input_dir), tables_dir, tables=["daily_weather"])
    summary = ingest.summarise_load(spark, tables_dir, ["daily_weather"])
    assert_rows_equal(
        summary.where("field = 'temp_mean'"),
        [("daily_weather", "temp_mean", 3, 1, 3, 9)],
    )
    assert_rows_equal(
        station_delivery_audit(spark, tables_dir).select(
            "stored_rows", "reports", "days"
        ),
        [(3, 2, 1)],
    )
    assert (
        spark.read.parquet(f"{tables_dir}/daily_weather.parquet")
        .orderBy("report_id")
        .tail(1)[0]
        .temp_mean
        == "7"
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_duplicate_detection_runs_separately_from_report_write(
    spark, tmp_path, broadcast_limit
):
    header, first, *_ = csv.reader(SOURCES["2018/daily.csv"].splitlines())
    report = dict(zip(header, first))
    null_temp = report | {"TEMP": "", "DEWP": "5"}
    null_dewp = report | {"TEMP": "5", "DEWP": ""}
    (tmp_path / "2018").mkdir()
    with (tmp_path / "2018/daily.csv").open("w", newline="") as file:
        csv.writer(file).writerows(
            [header, *(row.values() for row in [null_temp, null_dewp] * 300 + [report])]
        )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        reports = ingest.read_source_table(
            spark, str(tmp_path), "daily_weather", quarantine=f"{tmp_path}/aside"
        )
        assert "Aggregate" not in physical_plan(reports)
        id_counts = reports.groupBy("report_id", "temp_mean").count()
        assert_rows_equal(
            id_counts, [(599, None, 300), (600, "5", 300), (601, report["TEMP"], 1)]
        )


def test_daily_files_can_have_different_column_orders(spark, outputs, tmp_path):
    header, *rows = csv.reader(SOURCES["2018/daily.csv"].splitlines())
    (tmp_path / "2018").mkdir()
    for name, step, file_rows in (("a", 1, rows[::2]), ("b", -1, rows[1::2])):
        with (tmp_path / f"2018/{name}.csv").open("w", newline="") as file:
            csv.writer(file).writerows(row[::step] for row in [header, *file_rows])
    path = files.monthly_weather(
        spark,
        str(tmp_path),
        outputs["format_centroids"],
        f"{tmp_path}/out",
        ORIGINAL_2018,
    )
    assert sorted(read_csv_rows(path)) == sorted(
        read_csv_rows(outputs["monthly_weather"])
    )


def test_duplicate_header_does_not_drop_departments(spark, outputs, tmp_path):
    header, _, *departments = SOURCES["coords.csv"].splitlines()
    (tmp_path / "coords.csv").write_text(
        "\n".join([header, header, *departments]), "utf-8"
    )
    path = files.format_centroids(spark, f"{tmp_path}/coords.csv", f"{tmp_path}/out")
    assert read_csv_rows(path) == read_csv_rows(outputs["format_centroids"])


def test_stations_between_two_truncated_lines_are_not_dropped(spark, outputs, tmp_path):
    # Deliberately truncate one line in its last field and a later one right after an opening quote.
    stations = [f"S{n},FR,46.0,4.0" for n in range(101)]
    lines = [
        "station,country,lat,lon",
        stations[0],
        'X,FR,46.0,"4',
        *stations[1:],
        'Y,FR,"',
    ]
    (tmp_path / "stations.csv").write_text("\n".join(lines))

    def run_assign_stations(target: str, **options: str) -> list[list[str]]:
        paths = (
            f"{tmp_path}/stations.csv",
            outputs["format_centroids"],
            f"{tmp_path}/{target}",
        )
        return read_csv_rows(files.assign_stations(spark, *paths, **options))[1:]

    with pytest.raises(
        Exception, match="records themselves in .*stations.csv. Set line_breaks"
    ):
        run_assign_stations("by default")
    assert (
        len(
            run_assign_stations(
                "by line", line_breaks="never", quarantine=f"{tmp_path}/aside"
            )
        )
        == 101
    )
    ingest.load_tables(
        spark, str(tmp_path), f"{tmp_path}/tables", tables=["weather_stations"]
    )
    summary = ingest.summarise_load(spark, f"{tmp_path}/tables", ["weather_stations"])
    assert_rows_equal(summary.select("loaded", "quarantined").distinct(), [(101, 2)])


def test_hotel_nights_parses_multiline_title_without_python_udfs(
    spark, sources, outputs, tmp_path
):
    values = SOURCES["valeurs_mensuelles.csv"].replace(
        "l;001", '"Nuitées\ndans l\'hôtellerie";001'
    )
    (tmp_path / "values.csv").write_text(
        values + "l;999;p;9;;;;;;9;;;;;9\n" * 200, "utf-8"
    )
    plans = []
    write_spy = property(
        lambda df: plans.append(physical_plan(df)) or DataFrameWriter(df)
    )
    with (
        session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}),
        mock.patch.object(type(spark.range(0)), "write", write_spy),
    ):
        paths = f"{sources}/caract.csv", f"{tmp_path}/values.csv", f"{tmp_path}/out"
        path = files.hotel_nights(spark, *paths, ORIGINAL_2018)
    assert sorted(read_csv_rows(path)) == sorted(read_csv_rows(outputs["hotel_nights"]))
    assert plans and not any(
        node in plan for plan in plans for node in ("Python", "Arrow")
    )


def test_malformed_foreign_report_is_detected_without_being_parsed(
    spark, outputs, tmp_path
):
    # The last line is deliberately truncated.
    (write_sources(tmp_path) / "2018/daily.csv").write_text(
        SOURCES["2018/daily.csv"] + 'S5,2018-01-02,40,-3,"DELTA'
    )
    inputs = str(tmp_path), outputs["format_centroids"]
    with pytest.raises(Exception, match="Damaged line .*DELTA"):
        files.monthly_weather(spark, *inputs, f"{tmp_path}/strict", ORIGINAL_2018)
    path = files.monthly_weather(
        spark, *inputs, f"{tmp_path}/out", ORIGINAL_2018, quarantine=f"{tmp_path}/aside"
    )
    assert sorted(read_csv_rows(path)) == sorted(
        read_csv_rows(outputs["monthly_weather"])
    )
    assert spark.read.parquet(f"{tmp_path}/aside").count() == 1


def test_coordinate_files_are_converted_one_to_one_and_overwritten(spark, tmp_path):
    input_dir = tmp_path / "raw"
    output_dir = tmp_path / "out"
    header = ["code", "name", "dep", "dms", "remark"]
    position = "46° 30′ 00″ N, 1° 15′ 00″ O"
    # Synthetic remarks, one of which has an embedded line that looks like a record.
    remarks = [" padded ", 'say "hi", twice', "a\n1;2;3;4;5\nb", "back\\", "x\r\ny", ""]
    records = [[f"{n:05d}", "é", "01", position, remarks[n % 6]] for n in range(300)]
    note_row = ["a\nnote"] * 5
    contents = {
        "large one.csv": [header, *records, header],
        "note.csv": [note_row, records[0]],
        "lone.csv": records[:1],
    }
    input_dir.mkdir()
    for name, rows in contents.items():
        with (input_dir / name).open("w", newline="", encoding="utf-8") as file:
            csv.writer(file, delimiter=";").writerows([header, *rows])

    def read_output_files() -> dict[str, list[list[str]]]:
        texts = {
            file.name: file.read_bytes().decode() for file in output_dir.glob("[!._]*")
        }
        assert all(
            text.startswith("code,name,dep,remark,Lat,Long\r\n")
            for text in texts.values()
        )
        return {
            name: list(csv.reader(text.splitlines(True)))[1:]
            for name, text in texts.items()
        }

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        cli.main(["convert", str(input_dir), str(output_dir)])
    converted = [[*row[:3], row[4], "46.5", "-1.25"] for row in records]
    repeated_header = ["code", "name", "dep", "remark", "", ""]
    assert read_output_files() == {
        "large one.csv": [*converted, repeated_header],
        "note.csv": converted[:1],
        "lone.csv": [],
    }
    actual = files.read_coordinate_files(spark, str(output_dir)).where(
        "file_name = 'large one.csv' AND lat = 46.5"
    )
    expected = [(n, row[0], row[4] or None) for n, row in enumerate(records, 1)]
    assert_rows_equal(actual.select("record_pos", "code", "remark"), expected)

    subset_dir = tmp_path / "fewer"
    subset_dir.mkdir()
    (subset_dir / "lone.csv").write_bytes((input_dir / "note.csv").read_bytes())
    files.format_coordinate_files(spark, str(subset_dir), str(output_dir))
    assert read_output_files() == {
        "large one.csv": [],
        "note.csv": [],
        "lone.csv": converted[:1],
    }
    with pytest.raises(FileExistsError, match="holds lone.csv"):
        files.format_coordinate_files(spark, str(subset_dir), str(subset_dir))


def test_assign_stations_can_write_part_files(spark, sources, outputs, tmp_path):
    stations_path = f"{sources}/stations.csv"
    centroids_path = outputs["format_centroids"]
    path = files.assign_stations(
        spark, stations_path, centroids_path, f"{tmp_path}/out", single_file=False
    )
    assert_rows_equal(
        *(
            spark.read.csv(directory, header=True)
            for directory in (path, outputs["assign_stations"])
        )
    )


def test_monthly_weather_filters_by_configured_country(
    spark, sources, outputs, tmp_path
):
    spain_rules = replace(ORIGINAL_2018, country="SP")
    path = files.monthly_weather(
        spark, str(sources), outputs["format_centroids"], f"{tmp_path}/out", spain_rules
    )
    assert [row[:5] for row in read_csv_rows(path)[1:]] == [
        ["Loire-Atlantique", "44", "2018", "01", "10.0"]
    ]


def test_format_centroids_overwrites_own_output_but_other_jobs_raise(
    spark, sources, tmp_path
):
    target = f"{tmp_path}/centres"
    (tmp_path / "fewer.csv").write_text(
        "\n".join(SOURCES["coords.csv"].splitlines()[:3]), "utf-8"
    )
    for source in (f"{sources}/coords.csv", f"{tmp_path}/fewer.csv"):
        assert files.format_centroids(spark, source, target) == target
    assert_rows_equal(
        spark.read.csv(target, header=True),
        [("01", "Ain", "a", "n1", "46.09944", "5.34889")],
    )
    with pytest.raises(FileExistsError, match="holds centres"):
        files.format_centroids(spark, f"{sources}/coords.csv", str(tmp_path))
    with pytest.raises(FileExistsError):
        files.assign_stations(spark, f"{sources}/stations.csv", target, str(tmp_path))


def test_missing_inputs_fail_before_any_write(spark, sources, tmp_path):
    with pytest.raises(FileNotFoundError, match="2019"):
        run_jobs(
            spark, str(sources), str(tmp_path), replace(ORIGINAL_2018, last_year=2019)
        )
    assert not list(tmp_path.iterdir())


def test_error_names_missing_column(spark, sources, tmp_path):
    with pytest.raises(ValueError, match="lacks required columns: Périodicité"):
        files.hotel_nights(
            spark, *[f"{sources}/valeurs_mensuelles.csv"] * 2, f"{tmp_path}/out"
        )


def test_interrupted_run_resumes_and_reruns_only_stale_jobs(spark, tmp_path):
    input_dir = write_sources(tmp_path / "in")
    output_dir = tmp_path / "out"

    def get_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in output_dir.rglob("*")
            if file.is_file()
        }

    def resume():
        results = run_jobs(
            spark, str(input_dir), str(output_dir), ORIGINAL_2018, resume=True
        )
        assert_result(results["weather_tourism"].path, ORIGINAL_RESULT)
        return [job for job, result in results.items() if not result.reused]

    with stop_before_commit("hotel_nights"):
        run_jobs(spark, str(input_dir), str(output_dir), ORIGINAL_2018)
    with pytest.raises(FileNotFoundError, match="has finished"):
        files.weather_tourism(
            spark,
            f"{output_dir}/monthly_weather",
            f"{output_dir}/hotel_nights",
            f"{tmp_path}/early",
        )

    committed_mtimes = {
        file: mtime
        for file, mtime in get_mtimes().items()
        if file.parent.name != "hotel_nights"
    }
    assert resume() == ["hotel_nights", "weather_tourism"]
    resumed_mtimes = get_mtimes()
    assert committed_mtimes.items() <= resumed_mtimes.items()
    assert resume() == [] and get_mtimes() == resumed_mtimes

    (input_dir / "stations.csv").write_text(SOURCES["stations.csv"] + "S6,FR,46,5\n")
    assert resume() == ["assign_stations"]

    (input_dir / "2018/daily.csv").write_text(
        SOURCES["2018/daily.csv"].replace("DELTA", "SIGMA")
    )
    assert resume() == ["monthly_weather", "weather_tourism"]

    (input_dir / "coords.csv").write_text(
        SOURCES["coords.csv"].replace("46° 05′", "46° 06′"), "utf-8"
    )
    assert resume() == [
        "format_centroids",
        "assign_stations",
        "monthly_weather",
        "weather_tourism",
    ]
    assert get_mtimes().keys() == resumed_mtimes.keys()


def test_rebuild_replaces_stale_row_without_duplicating_quarantined_lines(
    spark, tmp_path
):
    input_dir = write_sources(tmp_path / "in")
    # Both runs read this deliberately truncated line.
    (input_dir / "2018/daily.csv").write_text(
        SOURCES["2018/daily.csv"] + "S1,2018-02\n"
    )

    def run() -> str:
        options = {"resume": True, "quarantine": f"{tmp_path}/aside"}
        return run_jobs(
            spark, str(input_dir), f"{tmp_path}/out", ORIGINAL_2018, **options
        )["weather_tourism"].path

    assert_result(run(), ORIGINAL_RESULT)
    # Moving Corsica's centroid far to the west reassigns its station to Ain.
    (input_dir / "coords.csv").write_text(
        SOURCES["coords.csv"].replace("9° 00′ 00″ E", "9° 00′ 00″ O"), "utf-8"
    )
    assert_result(run(), [*ORIGINAL_RESULT[:2], ("Ain", "01", *ORIGINAL_RESULT[2][2:])])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/aside/monthly_weather").select("line_text"),
        [("S1,2018-02",)],
    )
