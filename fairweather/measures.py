"""Definitions of the eleven measures in a daily weather report."""

from typing import NamedTuple


class Measure(NamedTuple):
    name: str
    header: str
    summary: str
    marker: float
    fahrenheit: bool = False

    @property
    def is_extreme(self) -> bool:
        return self.summary in ("max", "min")


# Column name, CSV header, monthly aggregate function, and missing-value sentinel.
MEASURES = (
    Measure("temp_mean", "TEMP", "avg", 9999.9, fahrenheit=True),
    Measure("dewp", "DEWP", "avg", 9999.9, fahrenheit=True),
    Measure("slp", "SLP", "avg", 9999.9),
    Measure("visib", "VISIB", "avg", 999.9),
    Measure("wdsp", "WDSP", "avg", 999.9),
    Measure("sndp", "SNDP", "avg", 999.9),
    Measure("prcp", "PRCP", "sum", 99.99),
    Measure("temp_max", "MAX", "max", 9999.9, fahrenheit=True),
    Measure("gust", "GUST", "max", 999.9),
    Measure("mxspd", "MXSPD", "max", 999.9),
    Measure("temp_min", "MIN", "min", 9999.9, fahrenheit=True),
)

MEASURE_NAMES = [measure.name for measure in MEASURES]
TEMPERATURES = [measure.name for measure in MEASURES if measure.fahrenheit]
MISSING_SENTINELS = {measure.name: measure.marker for measure in MEASURES}
MONTHLY_AGGREGATIONS = {measure.name: measure.summary for measure in MEASURES}
