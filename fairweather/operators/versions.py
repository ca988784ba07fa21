"""Build a version history with validity intervals (SCD Type 2) from a log of values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fairweather.functions.expressions import named_columns
from fairweather.operators.columns import derive_columns


def build_version_history(
    log: DataFrame, keys: Sequence[str], time_column: str, value_column: str
) -> DataFrame:
    """Keep the rows that change a key's value, and add ``version_no``, ``valid_from`` and ``valid_to``.

    ``log`` must have at most one row per non-null key and time. No window spans all rows of a key: changes are detected
    within each hour, then one row per hour propagates the value, version count and next change time across hours.
    """
    hour_keys = [*keys, "_hour"]
    hour_window = f"PARTITION BY {', '.join(hour_keys)} ORDER BY {time_column}"
    over_full_hour = (
        f"OVER ({hour_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    flagged = derive_columns(
        derive_columns(
            log, _hour=f"unix_date(date({time_column})) * 24 + hour({time_column})"
        ),
        _repeats=f"row_number() OVER ({hour_window}) > 1 AND {value_column} <=> lag({value_column}) OVER ({hour_window})",
    )
    candidates = derive_columns(
        flagged.where("NOT _repeats"),
        _place=f"row_number() OVER ({hour_window})",
        _rows=f"count(*) {over_full_hour}",
        _closing=f"last({value_column}) {over_full_hour}",
        _next=f"lead({time_column}) OVER ({hour_window})",
    )

    # Only the first row of each hour can still be a duplicate of the previous value.
    key_window = f"PARTITION BY {', '.join(keys)} ORDER BY _hour"
    first_rows = derive_columns(
        candidates.where("_place = 1"),
        _changes=f"row_number() OVER ({key_window}) = 1 OR NOT {value_column} <=> lag(_closing) OVER ({key_window})",
    )
    hourly_summary = first_rows.select(
        *hour_keys,
        "_changes",
        *named_columns(
            _last_version=f"sum(_rows - int(NOT _changes)) OVER ({key_window})",
            _next_change=f"min(IF(_changes, {time_column}, _next))"
            f" OVER ({key_window} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        ),
    )
    version_columns = named_columns(
        version_no="int(_last_version - _rows + _place)",
        valid_from=time_column,
        valid_to="coalesce(_next, _next_change)",
    )
    return (
        candidates.join(hourly_summary, hour_keys)
        .where("_place > 1 OR _changes")
        .select(*log.columns, *version_columns)
    )
