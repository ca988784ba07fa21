"""DuckDB SQL equivalent of the daily weather upsert."""

from fairweather.plans.daily_sql import CLEAN_DAYS, clean_reports_sql
from fairweather.plans.delivery_sql import DELIVERED_REPORTS
from fairweather.plans.monthly_sql import MEASURES

_DAY = f"station, obs_date, struct_pack(french, lat, lon, {MEASURES}) AS day"

MERGED_DAYS = f"""
    SELECT station, obs_date, unnest(coalesce(c.day, s.day)),
           CASE WHEN c.station IS NULL THEN 'kept' WHEN s.station IS NULL THEN 'inserted'
                WHEN c.day IS NOT DISTINCT FROM s.day THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM (SELECT {_DAY} FROM ({CLEAN_DAYS})) s
    FULL JOIN (SELECT {_DAY} FROM ({clean_reports_sql(DELIVERED_REPORTS, "line_id DESC")})) c USING (station, obs_date)"""
