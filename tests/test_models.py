"""Tests that evaluate the models on held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.models import airflow, energy, forecast, gears, outliers, risk, styles
from sensorlake.plans import predictions
from sensorlake.schema import READING_COLUMNS, UPLOAD_SCHEMA
from sensorlake.sources.tables import read_history, read_uploads
from tests.support import assert_rows, make_drive, make_df, upload, values, query_views

LINE_KEY_COLUMNS = ("file_name", "line_no")


def query_upload_line_keys(condition, data_dir):
    return sorted(
        query_views(
            f"SELECT file_name, line_no FROM uploads WHERE {condition}", data_dir
        )
    )


def relative_absolute_error(actual, predicted, mean):
    return (actual - predicted).abs().mean() / (actual - mean).abs().mean()


def with_null_columns(df, columns):
    return df.withColumns({name: F.lit(None).cast("double") for name in columns})


def test_energy_model_outperforms_mean_baseline(spark, fleet_dir):
    result = predictions.energy_model(spark, fleet_dir).toPandas()
    [(mean,)] = query_views(
        "SELECT avg(energy_consumption) FROM history WHERE speed_kmh >= 0", fleet_dir
    )
    assert relative_absolute_error(result.actual, result.predicted, mean) < 0.5


def test_energy_predictions_are_complete_and_have_no_target_leakage(spark, any_dir):
    history_df = read_history(spark, any_dir)
    uploads_df = read_uploads(spark, any_dir)
    result = values(
        energy.predict_energy(history_df, uploads_df), *LINE_KEY_COLUMNS, "predicted"
    )
    assert [row[:2] for row in result] == query_upload_line_keys(
        "speed_kmh >= 0", any_dir
    )
    assert all(math.isfinite(row[2]) for row in result)
    masked_result_df = energy.predict_energy(
        history_df.repartition(5), with_null_columns(uploads_df, ["energy_consumption"])
    )
    assert values(masked_result_df, *LINE_KEY_COLUMNS, "predicted") == result


def test_air_flow_model_outperforms_mean_baseline(spark, fleet_dir):
    result = predictions.maf_imputation(spark, fleet_dir).toPandas()
    [(mean,)] = query_views(
        "SELECT avg(maf_g_sec) FROM history WHERE engine_rpm > 0 AND maf_g_sec >= 0",
        fleet_dir,
    )
    assert relative_absolute_error(result.measured, result.predicted, mean) < 0.6


def test_air_flow_imputation_is_complete_and_ignores_fuel_readings(spark, any_dir):
    history_df = read_history(spark, any_dir)
    uploads_df = read_uploads(spark, any_dir)
    result = values(airflow.impute_air_flow(history_df, uploads_df))
    assert [row[:2] for row in result] == query_upload_line_keys(
        "engine_rpm > 0", any_dir
    )
    for *_, measured, predicted, imputed in result:
        assert 0 <= predicted < math.inf
        assert imputed == (predicted if measured is None else measured) >= 0
    masked_df = with_null_columns(
        uploads_df, ["maf_g_sec", "fuel_rate_l_hr", "energy_consumption"]
    )
    assert_rows(
        values(
            airflow.impute_air_flow(history_df, masked_df),
            *LINE_KEY_COLUMNS,
            "predicted",
        ),
        [(*row[:2], row[3]) for row in result],
    )


def test_predictions_are_robust_to_outlier_training_labels(spark, fleet_dir):
    history_df = read_history(spark, fleet_dir)
    uploads_df = read_uploads(spark, fleet_dir)
    # Inject synthetic sentinel labels into copies of about one in thirty rows.
    sentinel = F.when(F.col("trip") % 2 == 0, 65_535.0).otherwise(1e300)
    sampled_df = history_df.where(F.hash("timestamp_ms") % 30 == 0)
    corrupted_df = history_df.union(
        sampled_df.withColumns({"energy_consumption": sentinel, "maf_g_sec": sentinel})
    )
    energy_pdf = energy.predict_energy(corrupted_df, uploads_df).toPandas()
    assert (
        relative_absolute_error(
            energy_pdf.actual, energy_pdf.predicted, energy_pdf.actual.mean()
        )
        < 0.2
    )
    air_flow_pdf = airflow.impute_air_flow(corrupted_df, uploads_df).toPandas()
    assert (
        relative_absolute_error(
            air_flow_pdf.measured, air_flow_pdf.predicted, air_flow_pdf.measured.mean()
        )
        < 0.3
    )


def test_outlier_scores_match_squared_mahalanobis_distance(spark, fleet_dir):
    feature_columns = "speed_kmh, engine_rpm, maf_g_sec"
    where_clause = "WHERE engine_rpm > 0 AND speed_kmh >= 0 AND maf_g_sec >= 0"
    train_features = np.array(
        query_views(f"SELECT {feature_columns} FROM history {where_clause}", fleet_dir)
    )
    upload_rows = query_views(
        f"SELECT file_name, line_no, veh_id, {feature_columns} FROM uploads {where_clause}",
        fleet_dir,
    )
    deviations = np.array([row[3:] for row in upload_rows]) - train_features.mean(
        axis=0
    )
    scores = (
        deviations @ np.linalg.inv(np.cov(train_features.T, bias=True)) * deviations
    ).sum(axis=1)
    expected = [
        (*row[:3], score) for row, score in zip(upload_rows, scores) if score > 16.27
    ]
    assert expected
    assert_rows(values(predictions.engine_outliers(spark, fleet_dir)), expected)


@pytest.mark.parametrize("air_flow", [0.1, [0.1, 0.7, 0.3, 0.9, 0.2], math.nan])
def test_returns_no_outliers_when_covariance_is_not_invertible(spark, air_flow):
    rpms = [900, 800, 990, 700, 5]
    history_df = make_df(
        spark,
        make_drive(speed_kmh=[1, 7, 3, 9, 2], engine_rpm=rpms, maf_g_sec=air_flow),
    )
    extreme_rows = upload(
        make_drive(speed_kmh=[200.0], engine_rpm=9000.0, maf_g_sec=500.0), 1
    )
    assert outliers.engine_outliers(
        history_df, make_df(spark, extreme_rows, UPLOAD_SCHEMA)
    ).isEmpty()


def test_driving_styles_use_expected_features_and_form_compact_clusters(spark, any_dir):
    features_sql = """
        SELECT veh_id, trip, avg(speed_kmh), avg((speed_kmh = 0)::INT), avg((speed_kmh > 80)::INT),
            count(*) FILTER (engine_rpm > 3500 AND speed_kmh > 0) / count(*)
        FROM history WHERE speed_kmh BETWEEN 0 AND 250 AND veh_id + trip IS NOT NULL
        GROUP BY ALL HAVING count(*) >= 20"""
    result = values(predictions.driving_style_clusters(spark, any_dir))
    assert_rows([row[:-1] for row in result], query_views(features_sql, any_dir))

    points, labels = np.array([row[2:-1] for row in result]), np.array(
        [row[-1] for row in result]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_identical_drives_are_assigned_to_same_cluster(spark):
    rows = [
        row for trip in range(3) for row in make_drive(trip=trip, speed_kmh=[30.1] * 20)
    ]
    assert (
        values(styles.driving_style_clusters(make_df(spark, rows)), "style_no")
        == [(0,)] * 3
    )


def test_risk_model_meets_minimum_auc(spark, data_root):
    result = predictions.speeding_risk_model(spark, str(data_root / "sf0.1")).toPandas()
    margins = np.subtract.outer(
        *(result.risk[result.sped == label].to_numpy() for label in (True, False))
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.75


def test_risk_model_scores_all_new_drives_without_using_their_readings(spark, any_dir):
    new_drives_sql = """
        SELECT veh_id, trip, count(*) FILTER (speed_kmh > 80) > 0
        FROM uploads ANTI JOIN history USING (veh_id, trip)
        WHERE veh_id + trip IS NOT NULL GROUP BY ALL"""
    history_df = read_history(spark, any_dir)
    uploads_df = read_uploads(spark, any_dir)
    result = values(risk.speeding_risk(history_df, uploads_df))
    assert [row[:3] for row in result] == sorted(query_views(new_drives_sql, any_dir))
    assert all(0 <= row[3] <= 1 for row in result)
    masked_df = with_null_columns(
        uploads_df, [name for name in READING_COLUMNS if "speed_limit" not in name]
    )
    masked_risks = [row[3] for row in values(risk.speeding_risk(history_df, masked_df))]
    assert masked_risks == pytest.approx([row[3] for row in result], abs=1e-4)


def test_risk_is_near_zero_without_speeding_in_history(spark):
    history_df = make_df(
        spark,
        make_drive(trip=1, speed_kmh=[30.0]) + make_drive(trip=2, speed_kmh=[40.0]),
    )
    uploads_df = make_df(
        spark, upload(make_drive(veh_id=9, speed_kmh=[90.0]), 1), UPLOAD_SCHEMA
    )
    assert_rows(values(risk.speeding_risk(history_df, uploads_df)), [(9, 1, True, 0.0)])


def make_drive_with_gear_ratios(veh_id, ratios, rng):
    sampled_ratios = [rng.choice(ratios) for _ in range(600)]
    rpms = [rng.uniform(1500, 3400) for _ in sampled_ratios]
    speeds = [float(round(rpm / ratio)) for rpm, ratio in zip(rpms, sampled_ratios)]
    return make_drive(veh_id, speed_kmh=speeds, engine_rpm=rpms)


def test_estimates_gear_ratios_per_vehicle(spark):
    rng = random.Random(3)
    ratios_by_vehicle = {1: [120.0, 70.0, 48.0, 36.0, 29.0], 2: [90.0, 55.0, 33.0]}
    cvt_rows = make_drive_with_gear_ratios(
        3, [25 * 1.005**step for step in range(300)], rng
    )
    invalid_rows = make_drive(
        1, speed_kmh=[math.nan, 255.0, -1.0, 0.0] * 20, engine_rpm=2500.0
    )
    rows = [
        row
        for veh_id, ratios in ratios_by_vehicle.items()
        for row in make_drive_with_gear_ratios(veh_id, ratios, rng)
    ]
    estimates = values(
        gears.estimate_gear_ratios(make_df(spark, rows + cvt_rows + invalid_rows))
    )
    assert [row[:3] for row in estimates] == [
        (veh_id, gear, pytest.approx(ratio, rel=0.01))
        for veh_id, ratios in ratios_by_vehicle.items()
        for gear, ratio in enumerate(ratios, start=1)
    ]


def test_labels_high_rpm_as_late_shift_only_below_top_gear(spark, either_plan):
    test_rows = make_drive(
        trip=2, speed_kmh=[40, 60, 140, 90], engine_rpm=[2800, 4200, 4200, 4200]
    )
    rows = (
        make_drive_with_gear_ratios(
            1, [120.0, 70.0, 54.0, 39.0, 30.0], random.Random(4)
        )
        + test_rows
    )
    labelled_df = gears.label_gears(make_df(spark, rows))
    assert labelled_df.count() == len(rows)
    assert values(
        labelled_df.where("trip = 2"), "timestamp_ms", "gear", "shifting"
    ) == [
        (0, 2, "normal"),
        (1000, 2, "late_shift"),
        (2000, 5, "necessary"),
        (3000, None, "out_of_gear"),
    ]


def test_labels_high_rpm_as_top_gear_unknown_when_gears_are_missing(spark):
    rng, rows = random.Random(5), []
    for veh_id, ratios in enumerate(([120.0, 70.0, 30.0], [160.0, 110.0, 80.0, 60.0])):
        rows += make_drive_with_gear_ratios(veh_id, ratios, rng)
        rows += make_drive(
            veh_id, trip=2, speed_kmh=[4200 / ratios[-1]], engine_rpm=4200
        )
    labelled_df = gears.label_gears(make_df(spark, rows)).where("trip = 2")
    assert values(labelled_df, "shifting") == [("top_gear_unknown",)] * 2


def make_drive_with_fuel_usage(veh_id, litres_by_day):
    air_flows = [litres * 14.7 * 740 for litres in litres_by_day.values()]
    return make_drive(
        veh_id, day_num=[day + 0.5 for day in litres_by_day], maf_g_sec=air_flows
    )


def test_forecast_captures_weekly_seasonality(spark):
    workdays = [day for day in range(70) if day % 7 < 5]
    rows = make_drive_with_fuel_usage(
        1, dict.fromkeys(workdays, 2.0)
    ) + make_drive_with_fuel_usage(2, dict.fromkeys(workdays[25:], 6.0))
    ev_rows = make_drive(3, day_num=[69.5, math.nan], maf_g_sec=None)
    result = forecast.forecast_fuel_demand(make_df(spark, rows + ev_rows))
    assert_rows(
        values(result, "veh_id", "day_no", "days_ahead", "forecast_l"),
        [
            (veh_id, 69 + days_ahead, days_ahead, litres if days_ahead <= 5 else 0.0)
            for veh_id, litres in ((1, 2.0), (2, 6.0), (3, 0.0))
            for days_ahead in range(1, 8)
        ],
    )


def test_forecast_starts_after_last_day_even_with_few_active_vehicles(spark):
    rows = [
        row
        for veh_id in range(100)
        for row in make_drive_with_fuel_usage(veh_id, {5: 1.0})
    ]
    litres_by_day = dict.fromkeys(range(6, 46), 1.0)
    rows += [
        row
        for veh_id in range(4)
        for row in make_drive_with_fuel_usage(veh_id, litres_by_day)
    ]
    result = forecast.forecast_fuel_demand(make_df(spark, rows))
    assert values(result.select("day_no").distinct()) == [
        (day,) for day in range(46, 53)
    ]


def test_forecast_training_includes_oldest_weeks(spark):
    def predict_driving_probabilities(early_usage):
        rows = make_drive_with_fuel_usage(
            1, dict.fromkeys(range(0, 140, 3), 1.0)
        ) + make_drive_with_fuel_usage(2, early_usage)
        result = forecast.forecast_fuel_demand(make_df(spark, rows))
        return [
            probability
            for (probability,) in values(result.where("veh_id = 1"), "driving_chance")
        ]

    # Both histories give the same features in later weeks; only the early sequence of days differs.
    regular, irregular = (
        dict.fromkeys(days, 1.0) for days in ((0, 1, 8, 16, 23), (0, 1, 9, 15, 23))
    )
    assert predict_driving_probabilities(regular) != pytest.approx(
        predict_driving_probabilities(irregular), abs=1e-3
    )


def test_future_dated_row_does_not_shift_explicit_forecast_week(spark):
    fleet_rows = [
        row
        for veh_id in range(30)
        for row in make_drive_with_fuel_usage(veh_id, {8: 1.0, 9: 1.0})
    ]
    result = forecast.forecast_fuel_demand(
        make_df(spark, fleet_rows + make_drive_with_fuel_usage(0, {400: 1.0})), 9
    )
    assert values(result.select("day_no").distinct()) == [
        (day,) for day in range(10, 17)
    ]


def test_forecast_outperforms_previous_week_and_zero_baselines(spark, data_root):
    backtest_pdf = predictions.fuel_forecast_backtest(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    errors = backtest_pdf[["forecast_l", "likely_l", "week_before_l"]].sub(
        backtest_pdf.actual_l, axis=0
    )
    mae = errors.abs().mean()
    rmse = (errors**2).mean() ** 0.5
    assert mae.likely_l < 0.95 * mae.week_before_l
    assert rmse.forecast_l < 0.95 * rmse.week_before_l
    assert mae.likely_l < backtest_pdf.actual_l.mean()
    assert rmse.forecast_l < (backtest_pdf.actual_l**2).mean() ** 0.5
    assert backtest_pdf.forecast_l.sum() == pytest.approx(
        backtest_pdf.actual_l.sum(), rel=0.1
    )


def test_backtest_excludes_holdout_week_from_training(spark):
    rows = make_drive_with_fuel_usage(
        1, dict.fromkeys(range(14), 1.0) | dict.fromkeys(range(14, 21), 5.0)
    )
    backtest_df = forecast.backtest_fuel_forecast(make_df(spark, rows))
    assert_rows(values(backtest_df), [(1, 7.0, 7.0, 35.0, 7.0)])
