"""DuckDB SQL equivalent of the daily table's export manifest."""

from fairweather.jobs.merges_sql import MERGED_DAYS
from fairweather.plans.daily_sql import REF_MONTH
from fairweather.plans.monthly_sql import MEASURES

EXPORT_MANIFEST = f"""
    SELECT {REF_MONTH}, count(*) AS days, count(DISTINCT station) AS stations,
           sum(list_count([{MEASURES}]))::BIGINT AS readings, avg(temp_mean) AS temp_mean,
           count(*) FILTER (outcome <> 'inserted') AS previous_days,
           bool_or(outcome IN ('inserted', 'updated')) AS rewritten
    FROM ({MERGED_DAYS}) GROUP BY ALL"""
