"""Parse and validate delivered daily weather files from their raw lines.

Headers vary between files, and Spark's CSV reader cannot handle this schema drift. Instead, field positions are derived
from each file's header and joined to that file's lines.
"""

import string

from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.expressions import literal, named_columns, is_in
from fairweather.functions.text import split_csv_line, is_well_quoted, unescape_quotes
from fairweather.measures import MEASURE_NAMES
from fairweather.operators.columns import (
    cast_measures,
    derive_columns,
    derive_without_inlining,
)
from fairweather.operators.joins import join_summary
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.headers import DAILY_WEATHER
from fairweather.sources.scratch import materialize
from fairweather.sources.tables import read_table

# The required headers, in canonical order.
CANONICAL_COLUMNS = "STATION DATE LATITUDE LONGITUDE NAME TEMP DEWP SLP VISIB WDSP MXSPD GUST MAX MIN PRCP SNDP".split()


def detect_file_layouts(lines: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Return one row per file with its ``status``, ``header_id``, ``width`` and the ``positions`` of ``CANONICAL_COLUMNS``."""
    first_lines = lines.groupBy("file_path").agg(
        *named_columns(header_id="min(line_id)", header="min_by(line_text, line_id)")
    )
    uppercase_header = (
        f"translate(header, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    headers = derive_without_inlining(
        first_lines, "names", split_csv_line(uppercase_header)
    )
    required_columns = f"array({', '.join(map(literal, CANONICAL_COLUMNS))})"
    has_each_column_once = f"forall({required_columns}, wanted -> size(filter(names, name -> name = wanted)) = 1)"
    status_expr = f"""
        CASE WHEN NOT {is_in("left(file_path, 5)", [f"{year}/" for year in rules.years])} THEN 'out_of_range'
             WHEN {is_well_quoted("header")} AND {has_each_column_once} THEN 'accepted'
             ELSE 'bad_header' END"""
    positions_expr = f"transform({required_columns}, wanted -> int(array_position(names, wanted)) - 1)"
    return headers.select(
        "file_path",
        "header_id",
        *named_columns(
            status=status_expr, width="size(names)", positions=positions_expr
        ),
    )


def validate_lines(lines: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Add the file layout, parsed ``fields`` and a rejection ``reason`` (null if valid) to each line."""
    with_layout = join_summary(
        lines, materialize(detect_file_layouts(lines, rules)), ["file_path"]
    )
    reason_expr = f"""
        CASE WHEN status <> 'accepted' THEN status
             WHEN line_text = '' THEN 'empty_line'
             WHEN NOT {is_well_quoted("line_text")} THEN 'bad_quoting'
             WHEN size(fields) <> width THEN 'wrong_field_count' END"""
    return derive_columns(
        derive_without_inlining(with_layout, "fields", split_csv_line("line_text")),
        reason=reason_expr,
    )


def parse_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Parse valid data lines into reports. Empty fields become null; missing-value sentinels and units are unchanged."""
    field_exprs = {
        name: f"get(fields, positions[{CANONICAL_COLUMNS.index(header)}])"
        for name, header in DAILY_WEATHER.items()
    }
    string_exprs = {
        name: f"nullif({unescape_quotes(name)}, '')"
        for name in ("station", "obs_date", "station_name")
    }
    valid_rows = validated_lines.where("reason IS NULL AND line_id > header_id").select(
        "line_id", "file_path", *named_columns(**field_exprs)
    )
    return cast_measures(
        derive_columns(valid_rows, **string_exprs),
        ["latitude", "longitude", *MEASURE_NAMES],
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return invalid lines and all lines of rejected files, including headers, so they can be fixed and resubmitted."""
    return validated_lines.where("reason IS NOT NULL").select(
        "line_id", "file_path", "line_text", "reason"
    )


def audit_files(validated_lines: DataFrame) -> DataFrame:
    """Count the lines in each file. ``good_lines``, ``bad_lines`` and ``reordered`` are null for rejected files."""
    file_counts = validated_lines.groupBy(
        "file_path",
        "status",
        *named_columns(reordered="positions <> sort_array(positions)"),
    ).agg(*named_columns(data_lines="count(*) - 1", bad_lines="count(reason)"))
    metrics = {
        "good_lines": "data_lines - bad_lines",
        "bad_lines": "bad_lines",
        "reordered": "reordered",
    }
    accepted_metrics = {
        name: f"IF(status = 'accepted', {expr}, NULL)" for name, expr in metrics.items()
    }
    return file_counts.select(
        "file_path", "status", "data_lines", *named_columns(**accepted_metrics)
    )


def weather_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's load status, whether its columns were reordered, and its rejected line count."""
    return audit_files(validate_lines(read_table(spark, data_dir, "weather_lines")))
