"""Validate estimates and models against exact solutions, synthetic ground truth and holdout data."""

import bisect
import json
from datetime import date
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrameWriter, Observation

from fairweather import Rules
from fairweather.functions.expressions import named_columns
from fairweather.models import effects, nights, rain, seasonal, zones
from fairweather.models.homogenise import (
    homogenise,
    homogenise_station_temperatures,
    station_series,
)
from fairweather.models.offsets import fit_offsets, station_temperature_offsets
from fairweather.models.surface import TARGETS, ClimateSurface, commune_climate_surface
from fairweather.operators.columns import derive_columns
from fairweather.operators.months import month_column
from fairweather.plans.climate import approx_weather_quantiles
from fairweather.plans.climate_sql import (
    MONTHLY_WEATHER_INDICATORS,
    SORTED_READINGS,
    STATION_TEMPERATURE_ANOMALIES,
)
from fairweather.plans.daily import read_clean_days
from fairweather.plans.daily_sql import CLEAN_DAYS, CLEAN_MONTHS, REF_MONTH
from fairweather.plans.hotels_sql import CLEAN_HOTEL_SERIES, CLEAN_NIGHTS
from fairweather.plans.places_sql import COMMUNE_POSITIONS
from fairweather.plans.quality import approx_network_size, estimate_network_size
from fairweather.plans.quality_sql import EXACT_NETWORK_SIZE
from fairweather.plans.series_sql import CELLS, LONG_FIGURES, SEASON_PROFILES
from fairweather.plans.tourism_sql import CLEAN_WEATHER_TOURISM
from fairweather.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    data_dir,
    create_df,
    physical_plan,
    collect_rows,
    query_duckdb,
)


def month_name(index):
    return f"{2010 + index // 12}-{index % 12 + 1:02d}"


@pytest.fixture(scope="module")
def figures(tables):
    """Return the series values pivoted to one row per series and one column per month."""
    long_pdf = pd.DataFrame(
        query_duckdb(tables, LONG_FIGURES),
        columns=["idbank", "ref_month", "amount", "state"],
    )
    return long_pdf.pivot(index="idbank", columns="ref_month", values="amount")


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    groups = {row[:3]: row[3] for row in query_duckdb(tables, SORTED_READINGS)}
    estimates = collect_rows(approx_weather_quantiles(spark, tables))
    assert_rows_equal(
        [row[:4] for row in estimates],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for *key, count, p05, p50, p95 in estimates:
        assert p05 <= p50 <= p95
        for quantile, value in ((0.05, p05), (0.5, p50), (0.95, p95)):
            first = bisect.bisect_left(groups[*key], value) + 1
            last = bisect.bisect_right(groups[*key], value)
            assert first <= last and first - (
                0.01 * count + 1
            ) <= quantile * count <= last + (0.01 * count + 1)


def test_approx_network_size_is_within_tolerance_and_ignores_duplicates(spark, tables):
    estimates = {
        row[0]: row[1:] for row in collect_rows(approx_network_size(spark, tables))
    }
    exact = {row[0]: row[1:] for row in query_duckdb(tables, EXACT_NETWORK_SIZE)}
    assert estimates.keys() == exact.keys()
    for folder, (stored_rows, *counts) in estimates.items():
        assert stored_rows == exact[folder][0] and counts == pytest.approx(
            exact[folder][1:], rel=0.03
        )
    reports = read_table(spark, tables, "daily_weather")
    with_duplicates = estimate_network_size(reports.union(reports).repartition(5)).drop(
        "stored_rows"
    )
    assert_rows_equal(
        with_duplicates, [(folder, *row[1:]) for folder, row in estimates.items()]
    )


def dense_offsets(points):
    """Compute the least-squares station offsets for one network using a dense design matrix."""
    pdf = pd.DataFrame(points, columns=["station", "month", "y"])
    stations = pd.get_dummies(pdf.station, dtype=float)
    design = np.hstack([stations, pd.get_dummies(pdf.month, dtype=float)])
    offsets = np.linalg.lstsq(design, pdf.y)[0][: stations.shape[1]]
    first = stations.columns[0]
    return [
        (name, int(stations[name].sum()), first, x)
        for name, x in zip(stations, offsets - offsets.mean())
    ]


def test_offsets_match_dense_solution_for_chained_and_disconnected_networks(spark):
    rng = np.random.default_rng(1)
    chain = [
        (f"chain {n:02d}", month_name(n + step), rng.normal(n, 3))
        for n in range(90)
        for step in (0, 1)
    ]
    pair = [
        (name, month_name(month), rng.normal())
        for name in "ab"
        for month in (100, 101, 102)
    ]
    networks = [chain, pair, [("alone", "2019-12", 5.0)]]
    points = create_df(
        spark, "station string, ref_month string, temp_mean double", sum(networks, [])
    )
    assert_rows_equal(fit_offsets(points), sum(map(dense_offsets, networks), []))


def test_offsets_match_dense_solution_for_sample_stations(spark, tables):
    points_sql = f"""SELECT station, {REF_MONTH}, avg(temp_mean) FROM ({CLEAN_DAYS}) WHERE french
                 GROUP BY ALL HAVING count(temp_mean) >= 10"""
    assert_rows_equal(
        station_temperature_offsets(spark, tables),
        dense_offsets(query_duckdb(tables, points_sql)),
    )


def test_climate_zones_converge_to_compact_clusters(spark, tables):
    result = zones.station_climate_zones(spark, tables)
    features_sql = f"""SELECT station, avg(temp_mean), avg(temp_max - temp_min), avg(wdsp) FROM ({CLEAN_DAYS})
                   WHERE temp_mean + temp_max + temp_min + wdsp IS NOT NULL GROUP BY ALL HAVING count(*) >= 30"""
    assert_rows_equal(result.drop("zone"), query_duckdb(tables, features_sql))
    stations = result.toPandas().set_index("zone")[zones.FEATURES]
    scaled = (stations - stations.mean()) / stations.std(ddof=0)
    centroids = scaled.groupby("zone").mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == scaled.index).all() and sq_distances.min(
        axis=1
    ).sum() <= 0.6 * scaled.size


@pytest.mark.parametrize(
    "temperatures", [[], [1, 1], [1, 1, 2], [*[0] * 20, 0.001, 0.002, 1, 900]]
)
def test_assigns_one_zone_per_distinct_point_when_fewer_points_than_zones(
    spark, temperatures
):
    schema = "temp_mean double, daily_range double, wdsp double"
    result = zones.assign_zones(
        create_df(spark, schema, [(t, 0.1, 0.1) for t in temperatures])
    )
    pairs = set(collect_rows(result.select("temp_mean", "zone")))
    assert len(pairs) == len({zone for _, zone in pairs}) == len(set(temperatures))


def test_assign_zones_warns_on_poor_clustering(spark):
    points = np.random.default_rng(0).normal(size=(40, 3)).tolist()
    stations = create_df(
        spark, "temp_mean double, daily_range double, wdsp double", points
    )
    with (
        mock.patch.object(zones, "_MAX_STARTS", 1),
        pytest.warns(UserWarning, match="no clear zones"),
    ):
        zones.assign_zones(stations, zones=2)


def test_weather_effects_match_regression_on_all_joined_rows(spark, tables):
    sql = f"""
        SELECT departement, residence, idbank, ref_month, temp_mean, rain_mm_per_day, ref_month[:4]::INT, ln(amount)
        FROM (FROM ({CELLS}) WHERE amount > 0) JOIN ({CLEAN_HOTEL_SERIES}) USING (idbank)
        JOIN ({CLEAN_MONTHS}) USING (departement, ref_month)
        JOIN ({MONTHLY_WEATHER_INDICATORS}) USING (departement, ref_month)
        WHERE residence IN ('France', 'Étranger', 'Ensemble')"""
    variables, expected = [*effects.TERMS, "y"], []
    pdf = pd.DataFrame(
        query_duckdb(tables, sql),
        columns=["name", "residence", "idbank", "month", *variables],
    )
    for key, group in pdf.dropna().groupby(["name", "residence"]):
        seasons = group.groupby(["idbank", group.month.str[5:]])
        centred = (group[variables] - seasons[variables].transform("mean"))[
            seasons.y.transform("size") > 1
        ]
        x, months = centred[effects.TERMS], group.month[centred.index]
        if months.nunique() >= 24:
            slopes, xtx_inv = np.linalg.lstsq(x, centred.y)[0], np.linalg.pinv(x.T @ x)
            scores = (
                x.mul(centred.y - x @ slopes, axis=0).groupby(months).sum().to_numpy()
            )
            std_errs = np.sqrt(np.diag(xtx_inv @ scores.T @ scores @ xtx_inv))
            expected += [
                (*key, term, len(x), len(scores), *fit)
                for term, *fit in zip(effects.TERMS, slopes, std_errs)
            ]
    assert expected
    assert_rows_equal(effects.weather_effect_on_nights(spark, tables), expected)


def test_rain_model_outperforms_base_rate_and_can_be_loaded(spark, tables, tmp_path):
    result = rain.rain_day_classifier(spark, tables, str(tmp_path))
    scored_sql = f"SELECT station, obs_date, prcp > 0 FROM ({CLEAN_DAYS}) WHERE year(obs_date) >= 2018 OR prcp IS NULL"
    assert_rows_equal(result.drop("rain_probability"), query_duckdb(tables, scored_sql))
    days = result.toPandas()
    assert days.rain_probability.between(0, 1).all()
    [(base_rate,)] = query_duckdb(
        tables,
        f"SELECT avg((prcp > 0)::INT) FROM ({CLEAN_DAYS}) WHERE year(obs_date) < 2018",
    )
    labels = days.rained.dropna().astype(float)
    assert ((days.rain_probability - labels) ** 2).mean() <= 0.5 * (
        (base_rate - labels) ** 2
    ).mean()

    model = PipelineModel.load(f"{tmp_path}/rain_day_classifier")
    input_schema = ", ".join(f"{name} double" for name in rain.INPUT_COLUMNS)
    null_features = create_df(
        spark, f"obs_date date, {input_schema}", [{"obs_date": date(2020, 1, 1)}]
    )
    assert 0 < rain.predict_rain(model, null_features).first().rain_probability < 1


def test_rain_model_predicts_after_session_uses_observation(spark):
    spark.range(1).observe(Observation(), *named_columns(rows="count(*)")).collect()
    input_schema = ", ".join(f"{name} double" for name in rain.INPUT_COLUMNS)
    rows = [
        {"obs_date": date(2015, 6, day), "rained": day < 5, "slp": 1000.0 + 3 * day}
        for day in range(1, 9)
    ]
    days = create_df(
        spark, f"obs_date date, rained boolean, {input_schema}", rows
    ).repartition(1)
    predictions = rain.predict_rain(rain.fit_rain_model(days), days)
    assert (
        collect_rows(predictions.selectExpr("rained = (rain_probability > 0.5)"))
        == [(True,)] * 8
    )


def test_nights_model_outperforms_department_mean_baseline(spark, tables, tmp_path):
    rows = collect_rows(nights.nights_from_weather_model(spark, tables, str(tmp_path)))
    train_sql = (
        f"FROM ({CLEAN_NIGHTS}) WHERE residence = 'Ensemble' AND ref_month < '2018'"
    )
    means = dict(
        query_duckdb(
            tables, f"SELECT departement, avg(nights) {train_sql} GROUP BY ALL"
        )
    )
    test_sql = f"""SELECT departement, ref_month, nights_all FROM ({CLEAN_WEATHER_TOURISM})
                 WHERE ref_month >= '2018' AND temp_mean + nights_all IS NOT NULL"""
    assert_rows_equal(
        [row[:3] for row in rows],
        [row for row in query_duckdb(tables, test_sql) if row[0] in means],
    )
    errors = [abs(predicted - actual) for *_, actual, predicted in rows]
    assert sum(errors) <= 0.6 * sum(
        abs(means[department] - actual) for department, _, actual, _ in rows
    )
    model_dir = tmp_path / "nights_from_weather_model"
    metrics = json.loads((model_dir / "test_error.json").read_text())
    assert metrics["mean_absolute_error"] == pytest.approx(np.mean(errors))


def test_nights_model_recovers_synthetic_weather_effect_without_target_leakage(
    spark, tmp_path
):
    temperatures = np.random.default_rng(2).normal(0, 2, (4, 120))
    expected = (
        1000 * (2 + np.cos(np.arange(120) * np.pi / 6)) * np.exp(0.04 * temperatures)
    )
    keys = [(dept, month) for dept in range(4) for month in range(120)]
    weather = create_df(
        spark,
        "departement string, ref_month string, temp_mean double, prcp double, days bigint, wdsp double",
        [
            (str(dept), month_name(month), temperatures[dept, month], None, 30, 5)
            for dept, month in keys
        ],
    )
    hotel_nights = create_df(
        spark,
        "departement string, ref_month string, residence string, nights double",
        [
            (
                str(dept),
                month_name(month),
                "Ensemble",
                expected[dept, month] * (month < 96),
            )
            for dept, month in keys
        ],
    )
    result = nights.backtest_nights(weather, hotel_nights, f"{tmp_path}/model")
    predicted = np.reshape([row[-1] for row in sorted(collect_rows(result))], (4, 24))
    assert np.abs(predicted / expected[:, 96:] - 1).mean() < 0.02


def test_forecast_outperforms_seasonal_naive_baseline_without_lookahead(
    spark, tables, figures
):
    result = seasonal.series_forecast(spark, tables)
    last_year = figures.loc[:, "2018-01":"2018-12"]
    eligible_ids = figures.index[
        (figures.loc[:, :"2018-12"].count(axis=1) >= 24) & (last_year.count(axis=1) > 0)
    ]
    actuals = figures.loc[eligible_ids, "2019-01":"2019-12"]
    wide = result.toPandas().pivot(index="idbank", columns="ref_month")
    pd.testing.assert_frame_equal(wide.amount, actuals)
    assert (wide.forecast >= 0).all(axis=None)
    baseline = last_year.T.fillna(last_year.mean(axis=1)).T.loc[eligible_ids].to_numpy()
    assert np.nanmedian(abs(wide.forecast - actuals)) <= np.nanmedian(
        abs(baseline - actuals)
    )

    history = read_table(spark, tables, "series_values").drop(
        *map(month_column, figures.loc[:, "2019-01":])
    )
    assert_rows_equal(
        seasonal.forecast_year(history, 2019).drop("amount"), result.drop("amount")
    )


def test_gap_imputation_outperforms_mean_baseline_without_holdout_leakage(
    spark, tables, figures
):
    result = seasonal.impute_series_gaps(spark, tables)
    train = figures.assign(**dict.fromkeys(seasonal.HOLDOUT_MONTHS, np.nan)).dropna(
        thresh=24
    )
    is_gap = (
        train.isna() & train.ffill(axis=1).notna() & train.bfill(axis=1).notna()
    ).stack()
    estimates = result.toPandas().set_index(["idbank", "ref_month"]).sort_index()
    assert (
        list(estimates.index) == list(is_gap.index[is_gap])
        and (estimates.estimate >= 0).all()
    )
    np.testing.assert_array_equal(
        estimates.amount, [figures.at[key] for key in estimates.index]
    )
    baseline_error = (
        estimates.amount.sub(train.mean(axis=1), level="idbank").abs().sum()
    )
    assert (estimates.amount - estimates.estimate).abs().sum() <= 0.3 * baseline_error

    overrides = dict.fromkeys(map(month_column, seasonal.HOLDOUT_MONTHS), "'-1'")
    corrupted = derive_columns(read_table(spark, tables, "series_values"), **overrides)
    assert_rows_equal(
        seasonal.impute_gaps(corrupted, seasonal.HOLDOUT_MONTHS).drop("amount"),
        result.drop("amount"),
    )


def test_fit_series_handles_zero_negative_and_sparse_series():
    closed_in_winter = np.tile([0, 0, 0, 1, 2, 4, 8, 8, 4, 1, 0, 0.0], 4)
    expected = np.array(
        [closed_in_winter, closed_in_winter - 5, np.zeros(48), np.full(48, 7.0)]
    )
    amounts = expected.copy()
    amounts[:, 36:] = amounts[3, ::2] = np.nan
    np.testing.assert_allclose(seasonal.fit_series(amounts), expected, atol=0.05)


def test_similar_series_match_brute_force_nearest_neighbours(spark, tables):
    profiles = {
        idbank: np.array(profile)
        for idbank, profile in query_duckdb(tables, SEASON_PROFILES)
    }
    expected = []
    for idbank, vector in profiles.items():
        peers = sorted(
            (np.linalg.norm(vector - profiles[peer]).round(12), peer)
            for peer in profiles
            if peer != idbank
        )
        expected += [
            (idbank, rank, peer, distance)
            for rank, (distance, peer) in enumerate(peers[:5], 1)
        ]
    assert_rows_equal(seasonal.similar_season_series(spark, tables), expected)


def test_homogenise_attributes_injected_breakpoints_to_correct_station(spark):
    rng = np.random.default_rng(3)
    months = np.arange(120)
    regional_signal = (
        8 * np.cos(months * np.pi / 6) + rng.normal(0, 2, 120) + 3 * (months >= 60)
    )
    expected = (
        regional_signal + rng.normal(10, 3, (12, 1)) + rng.normal(0, 0.2, (12, 120))
    )
    jumps = {(0, 30): 2.0, (0, 80): -1.5, (5, 50): 1.2}
    measured = expected.copy()
    for (station, month), size in jumps.items():
        measured[station, :month] -= size
    rows = [
        (n, month_name(month), measured[n, month], 45 + n / 20, 2)
        for n in range(12)
        for month in range(120)
    ]
    isolated_rows = [
        (12, month_name(month), 9.0 * (month > 60), -45, 2) for month in range(120)
    ]
    schema = "station int, ref_month string, temp_mean double, lat double, lon double"
    result = homogenise(
        create_df(
            spark, schema, [*rows, *isolated_rows, (13, "2010-01", 1, None, None)]
        )
    ).toPandas()

    result = result.set_index(["station", "ref_month"]).sort_index()
    expected_jumps = {
        (station, month_name(month)): size for (station, month), size in jumps.items()
    }
    assert result.jump.dropna().to_dict() == pytest.approx(expected_jumps, abs=0.2)
    np.testing.assert_allclose(result.homogenised.loc[:11], expected.ravel(), atol=0.3)
    assert len(result.loc[12:]) == 121 and (result.adjustment.loc[12:] == 0).all()


def test_homogenise_detects_sensor_change_in_sparse_sample_network(spark):
    series = station_series(read_clean_days(spark, data_dir("sf0.1")).where("french"))
    target_station = (
        series.groupBy("station")
        .count()
        .orderBy(["count", "station"], ascending=False)
        .first()
        .station
    )
    shift_expr = f"temp_mean + IF(station = '{target_station}' AND ref_month >= '2015-03', 1.5, 0)"
    jumps = (
        homogenise(derive_columns(series, temp_mean=shift_expr))
        .select("station", "ref_month", "jump")
        .dropna()
    )
    assert collect_rows(jumps) == [
        (target_station, "2015-03", pytest.approx(1.5, abs=0.3))
    ]


def test_homogenise_does_not_broadcast_monthly_series(spark):
    rows = [
        (n, month_name(month), 10.0, 45 + n / 20, 2)
        for n in range(4)
        for month in range(20)
    ]
    series = create_df(
        spark,
        "station int, ref_month string, temp_mean double, lat double, lon double",
        rows,
    )
    plans = []
    write_spy = property(
        lambda df: plans.append(physical_plan(df, "simple")) or DataFrameWriter(df)
    )
    with mock.patch.object(type(series), "write", write_spy):
        homogenise(series)
    joins = [
        line
        for plan in plans
        if "percentile" in plan
        for line in plan.splitlines()
        if "Join [" in line
    ]
    assert ["SortMergeJoin" in line for line in joins if "month_no" in line] == [
        True,
        True,
    ]


def test_homogenise_preserves_every_station_month(spark, tables):
    homogenised = homogenise_station_temperatures(spark, tables)
    result = homogenised.selectExpr("station", "ref_month", "homogenised - adjustment")
    expected_sql = (
        f"SELECT station, ref_month, temp_mean FROM ({STATION_TEMPERATURE_ANOMALIES})"
    )
    assert_rows_equal(result, query_duckdb(tables, expected_sql))


def test_surface_predicts_holdout_locations_with_calibrated_uncertainty(spark):
    rng = np.random.default_rng(4)
    places = rng.uniform([43, -3, 0], [50, 7, 1000], (400, 3))
    lat, lon, elevation = places.T[:, :, None]
    seasonality = np.cos(np.arange(23) * np.pi / 6)
    temperatures = (
        50
        - 0.8 * lat
        + 2 * np.sin(lon)
        - (7 + lon / 3) * seasonality
        - 0.0065 * elevation
    )
    temperatures += rng.normal(0, 2, 23) + rng.normal(0, 0.5, (400, 23))
    rainfall = 3 - lon / 5 + seasonality / 2 + rng.normal(0, 0.3, (400, 23))
    position_schema = "lat double, lon double, elevation double"
    train = create_df(
        spark,
        f"station int, {position_schema}, ref_month string, temp_mean double, rain_mm_per_day double",
        [
            (n, *places[n], month_name(m), temperatures[n, m], rainfall[n, m])
            for n in range(300)
            for m in range(23)
        ],
    )
    out_of_region = (400, 30, 20, 500)
    null_elevation = (401, 46, 2, None)
    holdout = [
        *((n, *places[n]) for n in range(300, 400)),
        out_of_region,
        null_elevation,
    ]
    surface = ClimateSurface.fit(train, Rules(last_year=2011))
    result = surface.predict(
        create_df(spark, f"place int, {position_schema}", holdout)
    ).toPandas()

    unobserved_month = result[(result.ref_month == "2011-12") & (result.place < 400)]
    assert unobserved_month.temp_mean.mean() == pytest.approx(
        temperatures[300:, [0, 10, 11, 12, 22]].mean(), abs=2
    )
    assert unobserved_month.temp_sd.between(1.5, 3).all()
    wide = result[result.ref_month < "2011-12"].pivot(
        index="place", columns="ref_month"
    )
    for (target_col, sd_col), actuals, noise_sd in zip(
        TARGETS.items(), (temperatures, rainfall), (0.5, 0.3)
    ):
        errors = wide[target_col].to_numpy()[:100] - actuals[300:]
        assert np.sqrt(np.mean(errors**2)) < 1.15 * noise_sd
        assert 0.92 < np.mean(abs(errors) < 1.96 * wide[sd_col].to_numpy()[:100]) < 0.98
    assert wide.temp_sd.loc[400].min() > 2 * wide.temp_sd.loc[:399].max(axis=None)
    assert wide.temp_sd.loc[401].mean() == pytest.approx(
        np.hypot(0.5, 0.0065 * elevation.std()), rel=0.1
    )


def test_surface_learns_regional_anomalies_and_retains_knots_in_sparse_regions(spark):
    rng = np.random.default_rng(5)
    places = np.vstack([[-21, 55.5], rng.uniform([42, -5], [52, 10], (399, 2))])
    actuals = (
        12
        + (places[:, :1].clip(42) - 47) * rng.normal(0, 0.7, 24)
        + rng.normal(0, 0.1, (400, 24))
    )
    position_schema = "lat double, lon double, elevation double"
    train = create_df(
        spark,
        f"station int, {position_schema}, ref_month string, temp_mean double, rain_mm_per_day double",
        [
            (n, *places[n], 0, month_name(m), actuals[n, m], None)
            for n in range(300)
            for m in range(24 if n else 1)
        ],
    )
    surface = ClimateSurface.fit(train, Rules(last_year=2011))
    assert (
        (surface.basis.spacings == 1.5).sum()
        == len(np.unique(np.rint(places[:300] / 1.5), axis=0))
        > 64
    )
    holdout = create_df(
        spark,
        f"place int, {position_schema}",
        [(n, *places[n], 0) for n in range(300, 400)],
    )
    predicted = (
        surface.predict(holdout)
        .toPandas()
        .pivot(index="place", columns="ref_month")
        .temp_mean
    )
    assert np.sqrt(np.mean((predicted.to_numpy() - actuals[300:]) ** 2)) < 0.125
    with pytest.raises(ValueError, match="wider spacings"):
        ClimateSurface.fit(train, Rules(last_year=2011), spacings=(1, 0.1))


def test_surface_covers_every_commune_and_month(spark, tables):
    result = commune_climate_surface(spark, tables).where(
        "temp_mean BETWEEN -20 AND 45 AND rain_mm_per_day BETWEEN 0 AND 20 AND temp_sd > 0 AND rain_sd > 0"
    )
    expected_sql = (
        f"SELECT record_no, 120 FROM ({COMMUNE_POSITIONS}) WHERE status = 'ok'"
    )
    assert_rows_equal(
        result.groupBy("record_no").count(), query_duckdb(tables, expected_sql)
    )
