"""DuckDB SQL equivalent of the revised hotel night totals, computed in one batch over all revisions."""

from fairweather.plans.hotels_sql import CLEAN_HOTEL_SERIES
from fairweather.plans.series_sql import REVISED_FIGURES

REVISED_NIGHTS = f"""
    SELECT departement, residence, ref_month, sum(amount) AS nights, count(*) AS cells
    FROM ({REVISED_FIGURES}) JOIN ({CLEAN_HOTEL_SERIES}) USING (idbank)
    GROUP BY ALL"""
