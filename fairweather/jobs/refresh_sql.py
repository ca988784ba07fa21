"""DuckDB SQL equivalent of the monthly weather refresh, as a full recomputation."""

from fairweather.plans.daily_sql import (
    CLEAN_MONTHS,
    NUMERIC_FIELDS,
    REF_MONTH,
    DEDUPLICATED_REPORTS,
    clean_reports_sql,
)
from fairweather.plans.places_sql import with_department_sql

_INITIAL_LATEST_REPORTS = clean_reports_sql(
    f"SELECT * REPLACE ({NUMERIC_FIELDS}) FROM daily_weather WHERE year(received_at) < 2019",
    "received_at DESC, report_id DESC",
)


def _late_days_sql(latest_reports_sql: str) -> str:
    return f"""
    SELECT departement, {REF_MONTH}, count(*) FILTER (year(received_at) >= 2019) AS late_days
    FROM ({with_department_sql(latest_reports_sql, "'O', 'W'")}) WHERE french GROUP BY ALL"""


REFRESHED_MONTHS = f"""
    SELECT months.*, early.late_days IS NULL AS is_new, whole.late_days
    FROM ({CLEAN_MONTHS}) months
    JOIN ({_late_days_sql(DEDUPLICATED_REPORTS)}) whole USING (departement, ref_month)
    LEFT JOIN ({_late_days_sql(_INITIAL_LATEST_REPORTS)}) early USING (departement, ref_month)"""
