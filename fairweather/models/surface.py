"""Spatial interpolation of monthly temperature and rainfall by fixed rank kriging (after Cressie and Johannesson, 2008).

The model is linear in its features: an intercept, radial basis functions (RBFs) centred on knots at three resolutions,
slopes across the coarsest RBFs, and elevation. Each coefficient has a seasonal component: a constant plus an annual
harmonic. Regional features also have a monthly anomaly, so the north can have a cold March while the south does not.
Spark aggregates the feature cross products per month and cross-validation fold of stations. These sufficient statistics
are enough to select the smoothing that best predicts held-out stations and to estimate the prediction error.
"""

import itertools
import logging
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fairweather.functions.dates import month_at_index, month_index
from fairweather.functions.expressions import named_columns
from fairweather.functions.numbers import number
from fairweather.operators.arrays import (
    append_batch_columns,
    as_list_array,
    as_matrix,
    as_numpy,
)
from fairweather.operators.columns import derive_columns, require_columns
from fairweather.operators.sphere import unit_vectors
from fairweather.plans.daily import (
    aggregate_by_month,
    filter_located_french_days,
    read_french_days,
)
from fairweather.plans.places import filter_located_communes
from fairweather.rules import CORRECTED, Rules
from fairweather.sources.scratch import materialize
from fairweather.sources.tables import read_table

log = logging.getLogger(__name__)

# Maps each target column to its standard error column.
TARGETS = {"temp_mean": "temp_sd", "rain_mm_per_day": "rain_sd"}

# Knot grid spacings, in degrees. All but the finest resolution have monthly anomalies.
KNOT_SPACINGS = (24.0, 6.0, 1.5)

# The cross products collected to the driver grow quadratically with the knot count. Larger areas need wider spacings.
MAX_KNOTS = 300

# A slope feature with coefficient 1 rises by this much over the bandwidth of its RBF.
_STEEPNESS = 4
_CV_FOLDS = 5
_LASTING_SMOOTHINGS = 10.0 ** np.arange(-3, 4)
_MONTHLY_SMOOTHINGS = 10.0 ** np.arange(-4, 3, 2)


@dataclass(frozen=True)
class Basis:
    """The spatial and seasonal basis functions. Knots are sorted by descending spacing."""

    knots: np.ndarray
    spacings: np.ndarray
    elevation_mean: float
    elevation_sd: float
    months: int

    @property
    def waves(self) -> np.ndarray:
        angles = np.arange(self.months) * np.pi / 6
        return np.column_stack([np.ones(self.months), np.cos(angles), np.sin(angles)])

    @property
    def slopes(self) -> int:
        """The number of slope features: one per Cartesian axis for each of the coarsest RBFs."""
        return 3 * np.count_nonzero(self.spacings == self.spacings.max(initial=0))

    @property
    def terms(self) -> int:
        return self.slopes + len(self.knots) + 2

    @property
    def regional(self) -> int:
        """The number of leading features that have a monthly anomaly."""
        return (
            1
            + self.slopes
            + np.count_nonzero(self.spacings > self.spacings.min(initial=np.inf))
        )

    def local_terms(self, locations: pa.RecordBatch) -> np.ndarray:
        """Build the design matrix: intercept, slopes, RBFs, then standardised elevation (zero where missing)."""
        vectors = unit_vectors(as_numpy(locations, "lat"), as_numpy(locations, "lon"))
        elevation_z = (
            as_numpy(locations, "elevation") - self.elevation_mean
        ) / self.elevation_sd
        bandwidths = np.radians(self.spacings)
        coarsest = slice(self.slopes // 3)
        rbfs = np.exp((vectors @ self.knots.T - 1) / bandwidths**2)
        slopes = (vectors[:, None] - self.knots[coarsest]) * (
            _STEEPNESS * rbfs / bandwidths
        )[:, coarsest, None]
        return np.column_stack(
            [
                np.ones(len(locations)),
                slopes.reshape(len(locations), -1),
                rbfs,
                np.nan_to_num(elevation_z),
            ]
        )

    def penalty(self, smoothing: float, base: float) -> np.ndarray:
        """Return the ridge penalty per feature. Finer RBFs are expected to have smaller coefficients."""
        rbf_weights = (self.spacings.max(initial=0) / self.spacings) ** 2
        return np.array(
            [base, *[smoothing] * self.slopes, *(smoothing * rbf_weights), 1]
        )


class SurfaceFit(NamedTuple):
    """The fit for one target: in month m, features x predict ``x @ effects[m]`` with variance ``noise + x @ covariances[m] @ x``."""

    effects: np.ndarray
    covariances: np.ndarray
    noise: float
    held_out_error: float


class _NormalEquations:
    """Penalised normal equations built from monthly cross products, with the monthly anomalies eliminated."""

    def __init__(
        self, products: np.ndarray, basis: Basis, monthly_smoothing: float
    ) -> None:
        self.basis = basis
        self.waves = basis.waves
        regional = slice(basis.regional)
        monthly_penalty = np.diag(basis.penalty(monthly_smoothing, base=1)[regional])
        self.own = np.zeros((basis.months, basis.terms, basis.terms))
        self.own[:, regional, regional] = _pseudo_inverse(
            products[:, regional, regional] + monthly_penalty
        )
        self.anomalies = self.own[:, :, regional] @ products[:, regional]
        reduced = (
            products[:, :-1] - products[:, :-1, regional] @ self.anomalies[:, regional]
        )
        gram_blocks = np.einsum(
            "ma,mb,mij->aibj", self.waves, self.waves, reduced[:, :, :-1], optimize=True
        )
        self.right = (self.waves.T @ reduced[:, :, -1]).ravel()
        self.left = gram_blocks.reshape(len(self.right), -1)

    def solve(self, smoothing: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the seasonal and anomaly components of each month's coefficients."""
        seasonal = self.waves @ np.linalg.solve(
            self._penalised(smoothing), self.right
        ).reshape(-1, self.basis.terms)
        return seasonal, self.anomalies[:, :, -1] - np.einsum(
            "mij,mj->mi", self.anomalies[:, :, :-1], seasonal
        )

    def covariances(self, smoothing: float) -> np.ndarray:
        """Return the covariance matrix of each month's coefficients, assuming unit noise variance."""
        num_terms = self.basis.terms
        inverse = _pseudo_inverse(self._penalised(smoothing)).reshape(
            -1, num_terms, self.waves.shape[1], num_terms
        )
        seasonal_cov = np.einsum(
            "ma,mb,aibj->mij", self.waves, self.waves, inverse, optimize=True
        )
        residual_operator = np.eye(num_terms) - self.anomalies[:, :, :-1]
        return (
            residual_operator @ seasonal_cov @ residual_operator.swapaxes(1, 2)
            + self.own
        )

    def _penalised(self, smoothing: float) -> np.ndarray:
        """Return the left-hand side with the ridge penalty added. The intercept is almost unpenalised."""
        return self.left + np.diag(
            np.tile(self.basis.penalty(smoothing, base=1e-3), self.waves.shape[1])
        )


def _pseudo_inverse(matrices: np.ndarray) -> np.ndarray:
    # Avoid np.linalg.inv: its threaded factorisation deadlocks in some OpenBLAS builds once the JVM has been forked.
    return np.linalg.pinv(matrices, hermitian=True)


@dataclass(frozen=True)
class ClimateSurface:
    """A fitted climate surface. The model size is independent of the number of stations."""

    basis: Basis
    fits: dict[str, SurfaceFit]
    first_year: int

    @classmethod
    def fit(
        cls,
        station_months: DataFrame,
        rules: Rules = CORRECTED,
        area: DataFrame | None = None,
        spacings: tuple[float, ...] = KNOT_SPACINGS,
    ) -> Self:
        """Fit the surface to rows of ``station``, ``lat``, ``lon``, ``elevation``, ``ref_month`` and the ``TARGETS``.

        Each station's nearest grid point becomes a knot, however few observations the station has. If ``area`` gives
        the prediction locations, a knot must also be the nearest grid point to one of them.
        """
        month_no = f"{month_index('ref_month')} - {rules.first_year * 12}"
        fold = f"pmod(xxhash64(station), {_CV_FOLDS})"
        points = materialize(
            derive_columns(station_months, month_no=month_no, fold=fold).drop(
                "station", "ref_month"
            )
        )
        basis = _choose_basis(points, area or points, spacings, 12 * len(rules.years))
        fits = {
            target: _cross_validate(folds, basis)
            for target, folds in zip(TARGETS, _cross_products(points, basis))
        }
        for target, fit in fits.items():
            log.info(
                "Root mean squared error of %s at unseen stations: %.2f",
                target,
                fit.held_out_error,
            )
        return cls(basis, fits, rules.first_year)

    def predict(self, locations: DataFrame) -> DataFrame:
        """Predict one row per location (``lat``, ``lon``, ``elevation``) and month. Targets with no observations are null.

        A missing elevation is imputed with the training mean, and a month with no observations gets a zero anomaly.
        Both increase the standard error.
        """
        columns = [name for pair in TARGETS.items() for name in pair]

        def predict_batch(batch: pa.RecordBatch) -> list[pa.Array]:
            return [
                as_list_array(matrix)
                for fit in self.fits.values()
                for matrix in _predict(batch, self.basis, fit)
            ]

        with_arrays = append_batch_columns(
            locations,
            predict_batch,
            ", ".join(f"{name} array<double>" for name in columns),
        )
        exprs = {"ref_month": month_at_index(f"{self.first_year * 12} + i")} | {
            name: f"{name}[i]" for name in columns
        }
        exploded = derive_columns(
            with_arrays, i=f"explode(sequence(0, {self.basis.months - 1}))"
        )
        predictions = exploded.select(*locations.columns, *named_columns(**exprs))
        return derive_columns(
            predictions, rain_mm_per_day="IF(rain_mm_per_day < 0, 0, rain_mm_per_day)"
        )


def _choose_basis(
    points: DataFrame, area: DataFrame, spacings: tuple[float, ...], num_months: int
) -> Basis:
    def snap_to_grid(locations: DataFrame) -> DataFrame:
        exploded = derive_columns(
            locations,
            spacing=f"explode(array({', '.join(f'double({step})' for step in spacings)}))",
        )
        return exploded.select(
            "spacing",
            *named_columns(
                row="bigint(rint(lat / spacing))", column="bigint(rint(lon / spacing))"
            ),
        )

    grid_points = (
        snap_to_grid(points)
        .intersect(snap_to_grid(area))
        .limit(MAX_KNOTS + 1)
        .toArrow()
    )
    if len(grid_points) > MAX_KNOTS:
        raise ValueError(
            f"The area needs more than {MAX_KNOTS} knots; choose wider spacings than {spacings}"
        )
    knots = grid_points.sort_by(
        [(name, "descending") for name in grid_points.column_names]
    )
    spacing, row, column = (as_numpy(knots, name) for name in grid_points.column_names)
    mean, sd = points.selectExpr(
        "coalesce(avg(elevation), 0)", "greatest(stddev_pop(elevation), 1)"
    ).first()
    return Basis(
        unit_vectors(row * spacing, column * spacing), spacing, mean, sd, num_months
    )


def _cross_products(points: DataFrame, basis: Basis) -> np.ndarray:
    """Compute the Gram matrix of the features per target, fold and month, with the target appended as the last column."""

    def accumulate_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(TARGETS), basis.terms + 1, basis.terms + 1))
        for batch in batches:
            features = basis.local_terms(batch)
            for total, values in zip(
                totals, (as_numpy(batch, target) for target in TARGETS)
            ):
                augmented = np.column_stack([features, values])[np.isfinite(values)]
                total += augmented.T @ augmented
        yield batch.select(["fold", "month_no"])[:1].append_column(
            "sums", as_list_array(totals.reshape(1, -1))
        )

    group_sums = points.groupBy("fold", "month_no").applyInArrow(
        accumulate_products, "fold bigint, month_no int, sums array<double>"
    )
    products = np.zeros(
        (_CV_FOLDS, basis.months, len(TARGETS), basis.terms + 1, basis.terms + 1)
    )
    for result_batch in filter(len, group_sums.toArrow().to_batches()):
        sums = as_matrix(result_batch, "sums").reshape(-1, *products.shape[2:])
        products[as_numpy(result_batch, "fold"), as_numpy(result_batch, "month_no")] = (
            sums
        )
    return np.moveaxis(products, 2, 0)


def _cross_validate(folds: np.ndarray, basis: Basis) -> SurfaceFit:
    total = folds.sum(axis=0)
    is_observed = total[:, 0, 0] > 0
    num_rows = total[:, 0, 0].sum()
    if not num_rows:
        return SurfaceFit(
            np.full((basis.months, basis.terms), np.nan),
            total[:, :-1, :-1],
            np.nan,
            np.nan,
        )

    squared_errors = dict.fromkeys(
        itertools.product(_LASTING_SMOOTHINGS, _MONTHLY_SMOOTHINGS), 0.0
    )
    for fold, monthly_smoothing in itertools.product(folds, _MONTHLY_SMOOTHINGS):
        train_equations = _NormalEquations(total - fold, basis, monthly_smoothing)
        for smoothing in _LASTING_SMOOTHINGS:
            weights = np.column_stack(
                [sum(train_equations.solve(smoothing)), -np.ones(basis.months)]
            )
            squared_errors[smoothing, monthly_smoothing] += max(
                0, (weights[:, None] @ fold @ weights[:, :, None]).sum()
            )
    best_params = smoothing, monthly_smoothing = min(
        squared_errors, key=squared_errors.get
    )
    equations = _NormalEquations(total, basis, monthly_smoothing)
    (seasonal, anomalies), covariances = equations.solve(
        smoothing
    ), equations.covariances(smoothing)
    # Calibrate the noise so that the mean predictive variance at the stations equals the held-out mean squared error.
    noise_variance = squared_errors[best_params] / (
        num_rows + (covariances * total[:, :-1, :-1]).sum()
    )
    covariances *= noise_variance
    # Assume that anomalies vary as much in unobserved months as they did in observed ones.
    anomaly_cov = anomalies[is_observed].T @ anomalies[is_observed] / is_observed.sum()
    covariances[~is_observed] += (
        anomaly_cov - noise_variance * equations.own[~is_observed]
    )
    return SurfaceFit(
        seasonal + anomalies,
        covariances,
        noise_variance,
        (squared_errors[best_params] / num_rows) ** 0.5,
    )


def _predict(
    locations: pa.RecordBatch, basis: Basis, fit: SurfaceFit
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted means and standard errors per location and month."""
    features = basis.local_terms(locations)
    model_variance = np.column_stack(
        [
            (features @ covariance * features).sum(axis=1)
            for covariance in fit.covariances
        ]
    )
    elevation_variance = (
        np.isnan(as_numpy(locations, "elevation"))[:, None] * fit.effects[:, -1] ** 2
    )
    return features @ fit.effects.T, np.sqrt(
        fit.noise + model_variance + elevation_variance
    )


def compute_station_climate(days: DataFrame, min_days: int = 10) -> DataFrame:
    """Compute the ``TARGETS`` per French station, position and month. Targets with fewer than ``min_days`` values are null."""
    located_days = filter_located_french_days(
        require_columns(days, ["elevation"], "daily_weather")
    )
    daily_exprs = {"temp_mean": "temp_mean", "rain_mm_per_day": "prcp * 25.4"}
    mean_exprs = {
        name: f"IF(count({expr}) >= {min_days}, avg({expr}), NULL)"
        for name, expr in daily_exprs.items()
    }
    return aggregate_by_month(
        derive_columns(located_days, metres=number("elevation")),
        ["station", "lat", "lon"],
        {},
        elevation="avg(metres) FILTER (WHERE metres BETWEEN -500 AND 9000)",
        **mean_exprs,
    )


def commune_climate_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict mean temperature and daily rainfall, with standard errors, per month for every commune with valid coordinates."""
    communes = filter_located_communes(read_table(spark, data_dir, "commune_coords"))
    locations = materialize(
        communes.selectExpr(
            "record_no", "commune_code", "lat", "lon", "double(NULL) AS elevation"
        )
    )
    surface = ClimateSurface.fit(
        compute_station_climate(read_french_days(spark, data_dir)), area=locations
    )
    return surface.predict(locations).drop("lat", "lon", "elevation")
