"""DuckDB SQL equivalent of the station reporting sessions, computed in one batch over all reports."""

from fairweather.plans.daily_sql import dated_reports_sql

REPORTING_STRETCHES = f"""
    SELECT station, min(obs_date) AS first_date, max(obs_date) AS last_date, count(*)::INT AS days,
           (max(step) FILTER (step > 7) - 1)::INT AS outage_days
    FROM (
        SELECT *, count(*) FILTER (step > 7) OVER (PARTITION BY station ORDER BY obs_date) AS stretch
        FROM (SELECT station, obs_date, obs_date - lag(obs_date) OVER (PARTITION BY station ORDER BY obs_date) AS step
              FROM ({dated_reports_sql("FROM daily_weather")}) GROUP BY station, obs_date))
    GROUP BY station, stretch"""
