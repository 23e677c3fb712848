"""Tests of fitted values against NumPy references and of trained models on held-out data."""

import logging
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from skyledger.catalog import QUERIES
from skyledger.functions.times import MINUTE
from skyledger.models import calibration, climate, conditions, faults, forecasts, gaps
from skyledger.schemas import SENSOR_READING_SCHEMA, WEATHER_RECORD_SCHEMA
from skyledger.sources.datasets import read_table
from tests.awkward import write_tables
from tests.comparing import run_sql, fetch_sql_rows
from tests.helpers import row_multiset, create_df
from tests.learnable import generate_training_tables


@pytest.fixture(scope="module", params=["built", "large"])
def learning_dir(request, tmp_path_factory) -> str:
    if request.param == "large":
        return request.getfixturevalue("large_dir")
    return write_tables(
        tmp_path_factory.mktemp("learnable"), generate_training_tables(seed=2)
    )


def assert_close(actual_df, expected: dict) -> None:
    rows = actual_df.collect()
    assert sorted(row[0] for row in rows) == sorted(expected)
    for key, *values in rows:
        assert values == pytest.approx(list(expected[key]), abs=1e-7)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def split_next_day_cases(
    daily_table: str, measure: str, data_dir: str
) -> tuple[pd.DataFrame, pd.DataFrame]:
    pairs_sql = f"""
        SELECT today.day, yesterday.{measure} AS previous, today.{measure} AS actual
        FROM {daily_table} today JOIN {daily_table} yesterday
            ON today.station_id = yesterday.station_id AND today.day = yesterday.day + 1
    """
    samples_pdf = run_sql(pairs_sql, data_dir).to_pandas()
    is_test = samples_pdf.day >= forecasts.TEST_FROM
    return samples_pdf[~is_test], samples_pdf[is_test]


def test_clipped_baselines(spark, data_dir):
    series_sql = """
        SELECT sensor_id, list(temp_celsius) FROM sensor_readings
        WHERE sensor_id IS NOT NULL AND temp_celsius IS NOT NULL GROUP BY ALL
    """
    expected = {}
    for sensor_id, values in fetch_sql_rows(series_sql, data_dir):
        inliers, iterations = np.array(values), 0
        while (
            is_outlier := abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        counts = len(inliers), len(values) - len(inliers), iterations
        expected[sensor_id] = (
            *counts,
            inliers.mean(),
            inliers.std(),
            inliers.min(),
            inliers.max(),
        )
    assert_close(calibration.sensor_clipped_baseline(spark, data_dir), expected)


def test_network_bias(spark, data_dir):
    colocated_means_sql = """
        FROM @hourly_sensor_means QUALIFY count(*) OVER (PARTITION BY location, hour_start) > 1
    """
    hourly_pdf = run_sql(colocated_means_sql, data_dir).to_pandas().assign(bias=0.0)
    group_keys = [hourly_pdf.location, hourly_pdf.hour_start]
    for _ in range(10):
        reference_temp = (
            (hourly_pdf.celsius - hourly_pdf.bias).groupby(group_keys).transform("mean")
        )
        hourly_pdf["bias"] = (
            (hourly_pdf.celsius - reference_temp)
            .groupby(hourly_pdf.sensor_id)
            .transform("mean")
        )
    expected = {
        sensor_id: (len(group), group.bias.iloc[0])
        for sensor_id, group in hourly_pdf.groupby("sensor_id")
    }
    assert_close(calibration.sensor_network_bias(spark, data_dir), expected)


def test_seasonal_model(spark, data_dir):
    series_sql = """
        SELECT station_id, list([day - DATE '1970-01-01', max_temp]) FROM @daily_maxima
        GROUP BY ALL HAVING count(*) >= 180
    """
    expected = {}
    for station_id, points in fetch_sql_rows(series_sql, data_dir):
        days, values = np.array(points).T
        angle = 2 * np.pi * days / 365.25
        design_matrix = np.column_stack(
            [np.ones(len(days)), np.cos(angle), np.sin(angle)]
        )
        coefficients = np.linalg.lstsq(design_matrix, values)[0]
        expected[station_id] = (
            len(days),
            *coefficients,
            rmse(design_matrix @ coefficients - values),
        )
    assert_close(climate.station_seasonal_model(spark, data_dir), expected)


def test_temperature_forecast_beats_previous_day_linear_baseline(
    spark, learning_dir, caplog
):
    train_pdf, test_pdf = split_next_day_cases(
        "@daily_maxima", "max_temp", learning_dir
    )
    baseline = np.polynomial.Polynomial.fit(train_pdf.previous, train_pdf.actual, 1)
    with caplog.at_level(logging.INFO, "skyledger"):
        scored_pdf = forecasts.station_temperature_forecast(
            spark, learning_dir
        ).toPandas()
    assert sorted(
        zip(scored_pdf.day, scored_pdf.previous, scored_pdf.actual)
    ) == sorted(map(tuple, test_pdf.values))
    assert rmse(scored_pdf.predicted - scored_pdf.actual) < rmse(
        baseline(test_pdf.previous) - test_pdf.actual
    )
    assert "baseline" in caplog.text


def test_rain_forecast_is_no_worse_than_markov_baseline(spark, learning_dir):
    train_pdf, test_pdf = split_next_day_cases(
        "@daily_precipitation", "precipitation_mm", learning_dir
    )
    rain_probs = (train_pdf.actual >= 1).groupby(train_pdf.previous >= 1).mean()
    scored_pdf = forecasts.station_rain_forecast(spark, learning_dir).toPandas()
    expected_samples = zip(test_pdf.day, test_pdf.previous >= 1, test_pdf.actual >= 1)
    assert sorted(zip(scored_pdf.day, scored_pdf.was_wet, scored_pdf.wet)) == sorted(
        expected_samples
    )
    assert scored_pdf.probability.between(0, 1).all()
    assert rmse(scored_pdf.probability - scored_pdf.wet) <= rmse(
        scored_pdf.was_wet.map(rain_probs) - scored_pdf.wet
    )


def test_temperature_forecast_does_not_leak_same_day_or_future_data(
    spark, sample_dir, tmp_path
):
    reports_df = read_table(spark, sample_dir, "station_data")
    day = date(2025, 3, 1)
    should_perturb = (F.to_date("date") >= day) & F.col("max_temp").between(-9, 45)
    perturbed_df = reports_df.withColumn(
        "max_temp", F.when(should_perturb, 0.0).otherwise(F.col("max_temp"))
    )

    def predict_temperatures(df, model_name: str) -> dict:
        scored_df = forecasts.forecast_temperature(df, str(tmp_path / model_name))
        return dict(
            scored_df.where(F.col("day") == day)
            .select("station_id", "predicted")
            .collect()
        )

    original = predict_temperatures(reports_df, "original")
    assert original
    assert predict_temperatures(perturbed_df, "altered") == pytest.approx(original)
    assert PipelineModel.load(str(tmp_path / "original")).stages[-1].numFeatures > 1


def test_rain_forecast_does_not_leak_same_day_or_future_data(
    spark, sample_dir, tmp_path
):
    reports_df = read_table(spark, sample_dir, "station_data")
    day = date(2025, 3, 1)
    rain = F.col("precipitation_mm")
    should_perturb = (F.to_date("date") >= day) & rain.between(0, 20)
    perturbed_df = reports_df.withColumn(
        "precipitation_mm", F.when(should_perturb, 20 - rain).otherwise(rain)
    )

    def predict_probabilities(df, model_name: str) -> dict:
        scored_df = forecasts.forecast_rain(df, str(tmp_path / model_name))
        return dict(
            scored_df.where(F.col("day") == day)
            .select("station_id", "probability")
            .collect()
        )

    original = predict_probabilities(reports_df, "original")
    assert original
    assert predict_probabilities(perturbed_df, "altered") == pytest.approx(original)


def test_stddev_is_numerically_stable_for_large_values(spark):
    readings = [("Sensor_1", 1e8 + step / 10) for step in range(3)]
    schema = "sensor_id string, temp_celsius double"
    baselines_df = calibration.compute_clipped_baselines(
        create_df(spark, readings, schema)
    )
    assert baselines_df.first().std_temp == pytest.approx((0.02 / 3) ** 0.5)


def test_condition_classifier_learns_rare_label_among_hundreds(spark, tmp_path):
    train_time = datetime(2025, 6, 1)
    test_time = datetime(2025, 6, 14)
    samples = [(15, f"sky {i}", train_time) for i in range(200)] * 4
    samples += [(95, "rare fog", time) for time in [train_time] * 3 + [test_time] * 500]
    rows = [
        (None, "Town", 0.0, 0.0, 290.0, humidity, 1000, 3.0, *rest)
        for humidity, *rest in samples
    ]
    scored_df = conditions.classify_conditions(
        create_df(spark, rows, WEATHER_RECORD_SCHEMA), f"{tmp_path}/model"
    )
    assert row_multiset(scored_df.select("predicted")) == {("rare fog",): 500}


def test_condition_classifier_is_no_worse_than_humidity_baseline(
    spark, learning_dir, tmp_path
):
    valid_records_sql = """
        SELECT humidity, loaded_time,
            nullif(lower(trim(weather_description, ' ')), '') AS actual
        FROM weather_history
        WHERE temperature BETWEEN 180 AND 340 AND humidity BETWEEN 1 AND 100
            AND loaded_time IS NOT NULL AND pressure IS NOT NULL AND wind_speed IS NOT NULL
    """
    records_pdf = run_sql(valid_records_sql, learning_dir).to_pandas()
    train_pdf = records_pdf[
        (records_pdf.loaded_time < conditions.TEST_START) & records_pdf.actual.notna()
    ]
    mode_by_bucket = train_pdf.actual.groupby(train_pdf.humidity // 10).agg(
        lambda labels: labels.mode()[0]
    )

    history_df = read_table(spark, learning_dir, "weather_history")
    model_dir = str(tmp_path / "model")
    scored_pdf = conditions.classify_conditions(history_df, model_dir).toPandas()
    assert len(scored_pdf) == len(records_pdf) - len(train_pdf)
    assert set(scored_pdf.predicted) <= set(train_pdf.actual)
    test_pdf = scored_pdf.dropna(subset="actual")
    baseline_predictions = (test_pdf.humidity // 10).map(mode_by_bucket)
    assert (test_pdf.predicted == test_pdf.actual).mean() >= (
        baseline_predictions == test_pdf.actual
    ).mean()
    loaded_model = conditions.ConditionModel.load(spark, model_dir)
    assert loaded_model.transform(history_df.dropna()).first().predicted


def test_climate_profiles(spark, data_dir):
    means_sql = """
        SELECT station_id, avg(min_temp), avg(max_temp), avg(avg_humidity), avg(precipitation_mm)
        FROM (
            FROM @ranked_reports
            WHERE station_id IS NOT NULL AND day IS NOT NULL
                AND min_temp BETWEEN -10 AND 45 AND max_temp BETWEEN -10 AND 45
                AND avg_humidity BETWEEN 0 AND 100 AND precipitation_mm BETWEEN 0 AND 20
            QUALIFY precedence = min(precedence) OVER (PARTITION BY station_id, day)
        )
        GROUP BY ALL HAVING count(*) >= 30
    """
    profiles_df = climate.build_climate_profiles(
        read_table(spark, data_dir, "station_data")
    )
    assert_close(
        profiles_df, {row[0]: row[1:] for row in fetch_sql_rows(means_sql, data_dir)}
    )


def test_climate_clusters_are_compact_and_reproducible_from_saved_model(
    spark, learning_dir, tmp_path
):
    profiles_df = climate.build_climate_profiles(
        read_table(spark, learning_dir, "station_data")
    )
    clustered_df = climate.cluster_climates(profiles_df, str(tmp_path / "model"))
    clustered_pdf = clustered_df.toPandas().sort_values(["mean_min_temp", "station_id"])
    means = clustered_pdf.filter(like="mean_").to_numpy()
    points = (means - means.mean(axis=0)) / means.std(axis=0)
    labels = clustered_pdf.cluster.to_numpy()
    assert set(labels) == set(range(5))

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    nearest_cluster = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.98
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 5)
    )
    assert ((points - centroids[labels]) ** 2).sum() < baseline_inertia

    model = PipelineModel.load(str(tmp_path / "model"))
    assert row_multiset(
        climate.assign_climates(clustered_df.drop("cluster"), model)
    ) == row_multiset(clustered_df)


def test_gap_filling_beats_linear_interpolation_on_held_out_days(spark, learning_dir):
    reports_df = read_table(spark, learning_dir, "station_data")
    imputed = gaps.fill_gaps(
        reports_df.where("dayofmonth(date) NOT BETWEEN 10 AND 15")
    ).toArrow()
    errors_sql = """
        WITH kept AS (FROM @daily_maxima WHERE dayofmonth(day) NOT BETWEEN 10 AND 15)
        SELECT dayofmonth(day) AS withheld_on, found.max_temp - truth.max_temp AS estimated,
            a.max_temp + (b.max_temp - a.max_temp) * (found.day - a.at) / (b.at - a.at)
                - truth.max_temp AS straight
        FROM found JOIN @daily_maxima truth USING (station_id, day)
        ASOF JOIN kept a(id, "at", max_temp) ON a.id = found.station_id AND a.at < found.day
        ASOF JOIN kept b(id, "at", max_temp) ON b.id = found.station_id AND b.at > found.day
    """
    errors_pdf = run_sql(errors_sql, learning_dir, found=imputed).to_pandas()
    assert len(errors_pdf) > 5000
    assert errors_pdf.withheld_on.between(10, 15).all()
    assert errors_pdf.estimated.notna().all()
    assert rmse(errors_pdf.estimated) < rmse(errors_pdf.straight)


def test_sensors_with_injected_faults_rank_highest_for_repair(spark):
    rng = np.random.default_rng(9)
    steps = np.arange(300)
    times = [datetime(2025, 6, 1) + 10 * MINUTE * step for step in steps.tolist()]
    true_temps = 20 + 5 * np.sin(steps / 23)
    injected_faults = {
        "temperature_bias": lambda values: values + 4,
        "stuck_share": lambda values: np.repeat(values[::6], 6),
        "failed_share": lambda values: np.where(steps % 7 == 0, -999, values),
    }
    sensor_transforms = {f"sound_{i}": np.copy for i in range(20)} | injected_faults
    readings = [
        (sensor_id, "Town", time, celsius, 50.0, 300.0)
        for sensor_id, transform in sensor_transforms.items()
        for time, celsius in zip(
            times, transform(true_temps + rng.normal(0, 0.2, len(steps)))
        )
    ]
    history = [
        (None, "town", 0.0, 0.0, celsius + 273.15, 50, 1000, 1.0, None, time)
        for time, celsius in zip(times, true_temps)
    ]
    ranked = faults.rank_for_repair(
        create_df(spark, readings, SENSOR_READING_SCHEMA),
        create_df(spark, history, WEATHER_RECORD_SCHEMA),
    ).collect()
    assert sorted(row.rank for row in ranked) == list(
        range(1, len(sensor_transforms) + 1)
    )
    assert {row.sensor_id for row in ranked if row.rank <= len(injected_faults)} == set(
        injected_faults
    )
    assert {row.sensor_id: row.main_symptom for row in ranked if row.needs_repair} == {
        name: name for name in injected_faults
    }


@pytest.mark.parametrize(
    "name",
    [
        "station_temperature_forecast",
        "station_rain_forecast",
        "weather_condition_classifier",
        "station_climate_clusters",
        "sensor_fault_detector",
    ],
)
def test_models_handle_small_or_empty_training_data(
    spark, awkward_dir, empty_dir, name
):
    small_df = QUERIES[name](spark, awkward_dir)
    empty_df = QUERIES[name](spark, empty_dir)
    assert small_df.dtypes == empty_df.dtypes
    assert small_df.collect()
    assert not empty_df.collect()
