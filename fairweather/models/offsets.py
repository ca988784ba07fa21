"""Estimate each station's temperature offset relative to its network.

Monthly temperatures are fitted by least squares as a level per month plus an offset per station (two-way fixed
effects). Given the levels, each offset is a mean residual, so the offsets can be eliminated. This leaves one equation
per month regardless of the number of stations, and the system is solved exactly without iterating.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fairweather.functions.dates import month_index
from fairweather.functions.expressions import literal, named_columns
from fairweather.operators.arrays import as_matrix, sum_over_rows
from fairweather.operators.columns import derive_columns
from fairweather.plans.daily import aggregate_monthly_temperatures, read_clean_days
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.scratch import materialize


def fit_offsets(station_months: DataFrame, rules: Rules = CORRECTED) -> DataFrame:
    """Compute ``months``, ``network`` and ``offset_c`` per station from ``station``, ``ref_month`` and ``temp_mean``.

    A network is a connected component of stations linked by overlapping months. It is identified by its smallest
    station id, and its offsets are centred on zero.
    """
    num_months = 12 * len(rules.years)
    month_no = f"{month_index('ref_month')} - {rules.first_year * 12}"
    observations = materialize(
        station_months.select("station", "temp_mean", *named_columns(month_no=month_no))
    )
    station_arrays = (
        observations.groupBy("station")
        .agg(
            *named_columns(
                known="map_from_entries(collect_list(struct(month_no, temp_mean)))"
            )
        )
        .select(
            *named_columns(
                record=f"transform(sequence(0, {num_months - 1}), month -> try_element_at(known, month))"
            )
        )
    )
    levels, networks = _solve_levels(
        sum_over_rows(
            station_arrays, _build_normal_equations, (num_months, num_months + 1)
        )
    )

    level_expr, network_expr = (
        f"array({', '.join(map(literal, values.tolist()))})[month_no]"
        for values in (levels, networks)
    )
    station_offsets = observations.groupBy(
        "station", *named_columns(network_no=network_expr)
    ).agg(
        *named_columns(months="int(count(*))", offset=f"avg(temp_mean - {level_expr})")
    )
    # Safe to broadcast: there are at most as many networks as months.
    network_stats = station_offsets.groupBy("network_no").agg(
        *named_columns(network="min(station)", mean_offset="avg(offset)")
    )
    centred = derive_columns(
        station_offsets.join(F.broadcast(network_stats), "network_no"),
        offset_c="offset - mean_offset",
    )
    return centred.select("station", "months", "network", "offset_c")


def _build_normal_equations(stations: pa.RecordBatch) -> np.ndarray:
    """Return this batch's contribution to the normal equations for the levels, with the right-hand side column last."""
    temperatures = as_matrix(stations, "record")
    observed = np.isfinite(temperatures).astype(float)
    coefficients = (
        np.diag(observed.sum(axis=0))
        - (observed / observed.sum(axis=1, keepdims=True)).T @ observed
    )
    deviations = temperatures - np.nanmean(temperatures, axis=1, keepdims=True)
    return np.column_stack([coefficients, np.nansum(deviations, axis=0)])


def _solve_levels(equations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each month's level and the index of its network's first month, whose level is fixed at zero."""
    coefficients = equations[:, :-1]
    rhs = equations[:, -1]
    months = np.arange(len(equations))
    reachable = (coefficients != 0) | (months[:, None] == months)
    for _ in range(len(months).bit_length()):
        reachable = reachable @ reachable
    networks = reachable.argmax(axis=1)
    return np.linalg.solve(coefficients + np.diag(networks == months), rhs), networks


def station_temperature_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each French station's offset, so that openings and closures are not mistaken for climate trends."""
    return fit_offsets(
        aggregate_monthly_temperatures(
            read_clean_days(spark, data_dir).where("french"), ["station"]
        )
    )
