"""Detect faulty sensors by scoring their deviation from fleet-wide baselines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.sensors import (
    VALID_RANGES,
    MEASURES,
    has_invalid_timestamp,
    build_time_series,
)
from skyledger.functions.measures import (
    GAUGE_LEVEL,
    KELVIN,
    MEASURED_HUMIDITY,
    PERCENT,
    SENSOR_CELSIUS,
    to_celsius,
)
from skyledger.functions.text import normalize_text
from skyledger.functions.times import HOUR, floor_time
from skyledger.operators.filters import all_not_null
from skyledger.operators.sequences import sum_steps, with_rank
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize

# Minimum z-score scale per metric, so a very uniform fleet does not inflate small deviations.
FAULT_METRICS = {
    "failed_share": 0.005,
    "missing_share": 0.01,
    "clock_share": 0.005,
    "stuck_share": 0.02,
    "jump_share": 0.005,
    "gauge_drop_share": 0.005,
    "temperature_bias": 0.25,
    "temperature_scatter": 0.25,
    "humidity_bias": 1.0,
}
REPAIR_SCORE_THRESHOLD = 5.0

# Fault-free pseudo-counts that shrink the metrics towards zero for sensors with little data.
_PRIOR_READINGS = 50
_PRIOR_HOURS = 6
_JUMP_THRESHOLD_CELSIUS = 8


def compute_fault_metrics(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute :data:`FAULT_METRICS` for each sensor.

    Metrics that depend on the weather feed are null if it does not cover the sensor's city.
    """
    identified_readings = readings.where(all_not_null("sensor_id"))
    return (
        _reading_fault_metrics(identified_readings, history)
        .join(_step_fault_metrics(identified_readings), "sensor_id", "left")
        .select("sensor_id", "readings", *FAULT_METRICS)
    )


def fit_metric_baselines(metrics: DataFrame) -> dict[str, tuple[float, float]]:
    """Return each metric's median and IQR-based scale, which are robust to faulty sensors."""
    quartiles = metrics.agg(
        *[F.percentile_approx(name, [0.25, 0.5, 0.75]) for name in FAULT_METRICS]
    )
    baselines = {}
    for (name, min_scale), values in zip(FAULT_METRICS.items(), quartiles.first()):
        q1, median, q3 = values or (0.0, 0.0, 0.0)
        baselines[name] = (median, max((q3 - q1) / 1.349, min_scale))
    return baselines


def rank_for_repair(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Rank all sensors by ``fault_score``, the L2 norm of their positive robust z-scores."""
    metrics = materialize(compute_fault_metrics(readings, history))
    z_scores = {
        name: F.greatest((F.col(name) - median) / scale, F.lit(0.0))
        for name, (median, scale) in fit_metric_baselines(metrics).items()
    }
    score = F.sqrt(sum(z * z for z in z_scores.values()))
    worst_metric = F.greatest(
        *[
            F.struct(z_scores[name].alias("units"), F.lit(name).alias("name"))
            for name in z_scores
        ]
    )
    scored = metrics.withColumns(
        {"fault_score": score, "main_symptom": F.when(score > 0, worst_metric["name"])}
    )
    return with_rank(scored, "rank", [F.desc("fault_score"), "sensor_id"]).select(
        "rank",
        "sensor_id",
        "fault_score",
        (F.col("fault_score") >= REPAIR_SCORE_THRESHOLD).alias("needs_repair"),
        "main_symptom",
        "readings",
        *FAULT_METRICS,
    )


def sensor_fault_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sensors by repair priority and report each one's most anomalous metric."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return rank_for_repair(readings, read_table(spark, data_dir, "weather_history"))


def _reading_fault_metrics(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Compute error-code, null and invalid-timestamp rates, and deviations from the city feed."""
    is_in_range = F.least(
        *[bounds.holds(name) for name, bounds in VALID_RANGES.items()]
    )
    sensor_hourly = readings.groupBy(
        "sensor_id", *_location_hour_keys("location", "timestamp")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(~is_in_range).alias("failed"),
        F.count_if(~all_not_null(*MEASURES)).alias("missing"),
        F.count_if(has_invalid_timestamp()).alias("clock"),
        F.avg(SENSOR_CELSIUS.keep("temp_celsius")).alias("celsius"),
        F.avg(PERCENT.keep("humidity_percent")).alias("humidity"),
    )
    feed_hourly = history.groupBy(*_location_hour_keys("city", "loaded_time")).agg(
        to_celsius(F.avg(KELVIN.keep("temperature"))).alias("feed_celsius"),
        F.avg(MEASURED_HUMIDITY.keep("humidity")).alias("feed_humidity"),
    )

    def apply_shrinkage(statistic: Column, diff: Column) -> Column:
        return statistic * F.count(diff) / (F.count(diff) + _PRIOR_HOURS)

    temp_diff = F.expr("celsius - feed_celsius")
    humidity_diff = F.expr("humidity - feed_humidity")
    return (
        sensor_hourly.join(feed_hourly, ["place", "hour"], "left")
        .groupBy("sensor_id")
        .agg(
            F.sum("rows").alias("readings"),
            *[
                (F.sum(name) / (F.sum("rows") + _PRIOR_READINGS)).alias(f"{name}_share")
                for name in ("failed", "missing", "clock")
            ],
            apply_shrinkage(F.abs(F.avg(temp_diff)), temp_diff).alias(
                "temperature_bias"
            ),
            apply_shrinkage(F.stddev_pop(temp_diff), temp_diff).alias(
                "temperature_scatter"
            ),
            apply_shrinkage(F.abs(F.avg(humidity_diff)), humidity_diff).alias(
                "humidity_bias"
            ),
        )
    )


def _step_fault_metrics(readings: DataFrame) -> DataFrame:
    """Compute rates of stuck temperatures, jumps and gauge drops between consecutive readings."""
    ranges = {"temp_celsius": SENSOR_CELSIUS, "rain_mm": GAUGE_LEVEL}
    cleaned = readings.withColumns(
        {name: bounds.keep(name) for name, bounds in ranges.items()}
    )
    temp_change = F.abs(F.col("temp_celsius") - F.col("previous_temp_celsius"))
    is_within_hour = F.col("timestamp") - F.col("previous_timestamp") <= F.lit(HOUR)
    checks = {
        "stuck_share": temp_change == 0,
        "jump_share": (temp_change > _JUMP_THRESHOLD_CELSIUS) & is_within_hour,
        "gauge_drop_share": F.col("rain_mm") < F.col("previous_rain_mm"),
    }
    flags = {name: check.cast("int") for name, check in checks.items()}
    counts = sum_steps(
        build_time_series(cleaned, list(ranges)), ["sensor_id"], "timestamp", flags
    )
    denominator = F.col("points") + _PRIOR_READINGS
    return counts.select(
        "sensor_id", *[(F.col(name) / denominator).alias(name) for name in checks]
    )


def _location_hour_keys(location_col: str, time_col: str) -> list[Column]:
    return [
        normalize_text(F.col(location_col)).alias("place"),
        floor_time(F.col(time_col), HOUR).alias("hour"),
    ]
