"""Approximate queries that use small, mergeable sketches to avoid shuffling every key."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.sensors import MEASURES
from skyledger.feeds.stations import get_daily_values
from skyledger.functions.measures import STATION_MIN_CELSIUS
from skyledger.functions.times import (
    DAY,
    HOUR,
    WEEK,
    floor_time,
    timestamp_ntz_literal,
    truncate_to_month,
)
from skyledger.operators.cosine import find_similar_pairs
from skyledger.operators.filters import all_not_null
from skyledger.sources.datasets import create_scratch_table, read_table

# 2^14 registers give a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14
_PERCENTILES = {"p01": 0.01, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of a quantile over n values is at most n / accuracy.
_QUANTILE_ACCURACY = 1000
# The error of a frequent-items sketch with m counters is at most 3.5 / m of the row count.
_COUNTERS_PER_SHARE = 20


def build_hourly_sketches(readings: DataFrame) -> DataFrame:
    """Return the reading count and a HyperLogLog sketch of sensor ids for each hour."""
    # Hash the ids first because the sketch ignores empty strings.
    sensor_sketch = F.hll_sketch_agg(F.xxhash64("sensor_id"), _HLL_REGISTER_BITS)
    return (
        readings.where(all_not_null("sensor_id", "timestamp"))
        .groupBy(floor_time(F.col("timestamp"), HOUR).alias("hour_start"))
        .agg(F.count("*").alias("readings"), sensor_sketch.alias("sketch"))
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Merge hourly sketches to estimate distinct sensors per hour, day, week and overall."""
    hour = F.col("hour_start")
    period_starts = {
        "hour": hour,
        "day": floor_time(hour, DAY),
        "week": floor_time(hour, WEEK),
        "all": timestamp_ntz_literal(None),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(["readings", "sketch"], list(period_starts), "level", "period_start")
        .groupBy("level", "period_start")
        .agg(
            F.sum("readings").alias("readings"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("sensors"),
        )
    )


def estimate_measure_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles of each measure, per location and overall."""

    def summarize_measure(measure: str) -> Column:
        estimates = F.percentile_approx(
            measure, list(_PERCENTILES.values()), _QUANTILE_ACCURACY
        )
        fields = [
            estimates[index].alias(name) for index, name in enumerate(_PERCENTILES)
        ]
        return F.struct(
            F.lit(measure).alias("measure"), F.count(measure).alias("n"), *fields
        )

    level = F.when(F.grouping("location") == 1, "all").otherwise("location")
    return (
        readings.rollup("location")
        .agg(
            level.alias("level"),
            F.array(*map(summarize_measure, MEASURES)).alias("summaries"),
        )
        .select("level", "location", F.inline("summaries"))
        .where("n > 0")
    )


def find_heavy_hitters(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Find all sensors with at least ``share`` of a day's readings and none below ``share / 2``."""
    threshold = 0.75 * share
    top_k = math.ceil(2 / share)
    num_counters = math.ceil(_COUNTERS_PER_SHARE / share)
    return (
        readings.where(all_not_null("sensor_id", "timestamp"))
        .groupBy(F.col("timestamp").cast("date").alias("day"))
        .agg(
            F.expr(f"approx_top_k(sensor_id, {top_k}, {num_counters})").alias(
                "busiest"
            ),
            F.count("*").alias("day_readings"),
        )
        .select(
            "day", F.inline("busiest").alias("sensor_id", "readings"), "day_readings"
        )
        .where(F.col("readings") >= threshold * F.col("day_readings"))
    )


def compute_temperature_departures(reports: DataFrame) -> DataFrame:
    """Return each station's daily minimum, its ``monthly_mean`` and the ``departure`` from it."""
    month_window = Window.partitionBy("station_id", truncate_to_month(F.col("day")))
    return (
        get_daily_values(reports, "min_temp", STATION_MIN_CELSIUS)
        .repartition("station_id")
        .withColumn("monthly_mean", F.avg("min_temp").over(month_window))
        .withColumn("departure", F.col("min_temp") - F.col("monthly_mean"))
    )


def find_similar_stations(
    departures: DataFrame, threshold: float = 0.6, min_days: int = 30
) -> DataFrame:
    """Find station pairs whose departures have a cosine similarity of at least ``threshold``.

    The search is approximate and may miss a few pairs.
    """
    entry = F.struct(F.unix_date("day").alias("position"), "departure")
    series = departures.groupBy("station_id").agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.sqrt(F.sum(F.col("departure") ** 2)).alias("length"),
    )
    vectors = series.where(
        (F.size("entries") >= min_days) & (F.col("length") >= 0.001)
    ).select(
        F.col("station_id").alias("id"),
        F.col("entries.position").alias("positions"),
        F.transform("entries.departure", lambda value: value / F.col("length")).alias(
            "values"
        ),
    )
    return find_similar_pairs(vectors, threshold).toDF(
        "station_a", "station_b", "similarity"
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches to a scratch table and estimate active sensor counts from them."""
    sketch_table = create_scratch_table(spark, "hourly_sensor_sketches")
    sketch_table.append(
        build_hourly_sketches(read_table(spark, data_dir, "sensor_readings"))
    )
    return estimate_active_sensors(sketch_table.read())


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the sensor measures for setting alert thresholds."""
    return estimate_measure_quantiles(read_table(spark, data_dir, "sensor_readings"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sensors that account for a large share of each day's readings."""
    return find_heavy_hitters(read_table(spark, data_dir, "sensor_readings"))


def approx_similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair stations by temperature correlation, since they have no coordinates."""
    return find_similar_stations(
        compute_temperature_departures(read_table(spark, data_dir, "station_data"))
    )
