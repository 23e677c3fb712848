"""Sensor baselines, bias relative to peer sensors, and calibration against the weather feed."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.weather import compute_hourly_temperatures
from skyledger.functions.measures import SENSOR_CELSIUS, to_celsius
from skyledger.functions.times import HOUR, floor_time
from skyledger.operators.filters import all_not_null
from skyledger.operators.skew import make_skew_aware_join
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize, materialized

_LOCATION_HOUR_KEY = ["location", "hour_start"]
# Prevents rounding errors from flagging the values of a constant series as outliers.
_CLIP_MARGIN = 1e-6


def compute_clipped_baselines(readings: DataFrame, sigmas: float = 3) -> DataFrame:
    """Compute per-sensor temperature statistics, sigma clipping until no outliers remain.

    Iterates over counts per distinct value and excludes sensors once they converge. A hot sensor's
    values are never shuffled into a single task.
    """
    value_counts = (
        readings.where(all_not_null("sensor_id", "temp_celsius"))
        .groupBy("sensor_id", F.col("temp_celsius").alias("value"))
        .agg(F.count("*").alias("copies"))
    )

    def is_inlier(name: str) -> Column:
        return (
            F.abs(F.col(name) - F.col("mean_temp"))
            <= sigmas * F.col("std_temp") + _CLIP_MARGIN
        )

    has_converged = is_inlier("low_temp") & is_inlier("high_temp")
    with ExitStack() as stack:
        values = stack.enter_context(materialized(value_counts))
        stats, converged = _weighted_statistics(values, F.sum, "copies"), []
        while True:
            converged.append(
                stats.where(has_converged).withColumn("rounds", F.lit(len(converged)))
            )
            unconverged = stats.where(~has_converged)
            if unconverged.isEmpty():
                break
            inliers = make_skew_aware_join(values, ["sensor_id"])(unconverged).where(
                is_inlier("value")
            )
            clipped = stack.enter_context(
                materialized(inliers.select(*values.columns, "total"))
            )
            values, stats = clipped.drop("total"), _weighted_statistics(
                clipped, F.max, "total"
            )

    dropped = (F.col("total") - F.col("kept")).alias("dropped")
    return reduce(DataFrame.union, converged).select(
        "sensor_id",
        "kept",
        dropped,
        "rounds",
        "mean_temp",
        "std_temp",
        "low_temp",
        "high_temp",
    )


def estimate_network_bias(readings: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each sensor's bias relative to co-located sensors using alternating means.

    Each observation is modeled as a location-hour effect plus a sensor bias, and the two are
    re-estimated in turn. A location-hour effect changes only with the mean bias of its peer group
    (the ``crew`` column), the sensors reporting in that hour. Hours with the same peer group are
    therefore pre-aggregated, so the iterations run on a much smaller table.
    """
    peer_group_key = ["location", "crew"]

    def compute_sensor_biases(with_peer_bias: DataFrame) -> DataFrame:
        bias = F.expr("sum(excess + hours * crew_bias) / sum(hours) AS bias")
        return with_peer_bias.groupBy("sensor_id").agg(
            F.sum("hours").alias("observations"), bias
        )

    with ExitStack() as stack:
        hourly = stack.enter_context(materialized(_hourly_means(readings)))
        peer_stats = stack.enter_context(materialized(_peer_group_stats(hourly)))
        join_on_sensor = make_skew_aware_join(peer_stats, ["sensor_id"])
        join_on_peer_group = make_skew_aware_join(peer_stats, peer_group_key)
        biases = compute_sensor_biases(peer_stats.withColumn("crew_bias", F.lit(0.0)))
        for _ in range(iterations - 1):
            peer_groups = join_on_sensor(
                stack.enter_context(materialized(biases))
            ).groupBy(*peer_group_key)
            biases = compute_sensor_biases(
                join_on_peer_group(peer_groups.agg(F.avg("bias").alias("crew_bias")))
            )
        return materialize(biases)


def calibrate(
    readings: DataFrame,
    history: DataFrame,
    min_pairs: int = 12,
    min_stddev: float = 0.1,
) -> DataFrame:
    """Fit a least-squares line from each sensor's hourly means to those of its city's feed."""
    feed = compute_hourly_temperatures(history).select(
        F.col("city").alias("location"),
        "hour_start",
        to_celsius(F.col("mean_temperature")).alias("feed"),
    )
    slope = F.regr_slope("feed", "celsius")
    residual_variance = F.var_pop("feed") - slope * F.covar_pop("feed", "celsius")
    return (
        make_skew_aware_join(materialize(_hourly_means(readings)), _LOCATION_HOUR_KEY)(
            feed
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("pairs"),
            slope.alias("slope"),
            F.regr_intercept("feed", "celsius").alias("intercept"),
            F.sqrt(F.greatest(residual_variance, F.lit(0.0))).alias("rmse"),
            F.stddev_pop("celsius").alias("spread"),
        )
        .where((F.col("pairs") >= min_pairs) & (F.col("spread") > min_stddev))
        .drop("spread")
    )


def sensor_clipped_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's baseline temperature range, excluding spikes and error codes."""
    return compute_clipped_baselines(read_table(spark, data_dir, "sensor_readings"))


def sensor_network_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's temperature bias, estimated from sensor readings only."""
    return estimate_network_bias(read_table(spark, data_dir, "sensor_readings"))


def sensor_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear correction that maps each sensor's temperatures to the weather feed's."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return calibrate(readings, read_table(spark, data_dir, "weather_history"))


def _hourly_means(readings: DataFrame) -> DataFrame:
    is_valid = all_not_null(
        "sensor_id", "location", "timestamp"
    ) & SENSOR_CELSIUS.holds("temp_celsius")
    return (
        readings.where(is_valid)
        .groupBy(
            "sensor_id",
            "location",
            floor_time(F.col("timestamp"), HOUR).alias("hour_start"),
        )
        .agg(F.avg("temp_celsius").alias("celsius"))
    )


def _peer_group_stats(hourly: DataFrame) -> DataFrame:
    """Count hours and sum deviations from the hourly group mean, per sensor and peer group."""
    location_hours = hourly.groupBy(*_LOCATION_HOUR_KEY).agg(
        F.count("*").alias("sensors"),
        F.avg("celsius").alias("plain_level"),
        F.bit_xor(F.xxhash64("sensor_id")).alias("crew"),
    )
    return (
        make_skew_aware_join(hourly, _LOCATION_HOUR_KEY)(
            location_hours.where("sensors > 1")
        )
        .groupBy("sensor_id", "location", "crew")
        .agg(
            F.count("*").alias("hours"), F.expr("sum(celsius - plain_level) AS excess")
        )
    )


def _weighted_statistics(
    values: DataFrame, total_agg: Callable[[str], Column], total_col: str
) -> DataFrame:
    """Compute frequency-weighted statistics for each sensor.

    Spark's variance is numerically stable for large values but does not support weights. It is
    therefore computed over values with the same frequency, and those few groups are then pooled.
    """
    partial_stats = values.groupBy("sensor_id", "copies").agg(
        total_agg(total_col).alias("total"),
        F.sum("copies").alias("kept"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    weight = F.col("kept")
    sensor_window = Window.partitionBy("sensor_id")
    mean = F.sum(weight * F.col("mean")).over(sensor_window) / F.sum(weight).over(
        sensor_window
    )
    variance = F.sum(weight * F.expr("variance + pow(mean - mean_temp, 2)")) / F.sum(
        weight
    )
    # The stddev cannot exceed half the range; capping it removes rounding noise for equal values.
    stddev = F.least(F.sqrt(variance), (F.max("high") - F.min("low")) / 2)
    return materialize(
        partial_stats.withColumn("mean_temp", mean)
        .groupBy("sensor_id")
        .agg(
            total_agg("total").alias("total"),
            F.sum(weight).alias("kept"),
            F.max("mean_temp").alias("mean_temp"),
            stddev.alias("std_temp"),
            F.min("low").alias("low_temp"),
            F.max("high").alias("high_temp"),
        )
    )
