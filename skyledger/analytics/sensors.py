"""Sensor reports: daily summaries, resampling, rainfall, weather joins and location history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skyledger.feeds.sensors import build_time_series
from skyledger.functions.measures import GAUGE_LEVEL, KELVIN, PERCENT, SENSOR_CELSIUS
from skyledger.functions.text import normalize_text, normalize_text_or_null
from skyledger.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    ZONE_OFFSET,
    to_local_date,
    to_slot_index,
    slot_start,
    count_whole_units,
)
from skyledger.operators.asof import join_as_of
from skyledger.operators.filters import all_not_null
from skyledger.operators.joins import join_null_safe
from skyledger.operators.medians import count_values, find_middle_values
from skyledger.operators.runs import collapse_runs
from skyledger.operators.sequences import with_lookback_columns, sum_steps
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize

_BINS_PER_DEGREE = 2


def summarize_locations(
    readings: DataFrame, offset: timedelta = ZONE_OFFSET
) -> DataFrame:
    """Summarize distinct readings per location and local day, with the exact median temperature.

    A single pass over the deduplicated readings builds a temperature histogram from which all
    measures are derived. Duplicates don't affect the distinct sensor count, so it is computed
    directly from the input.
    """
    group_cols = {
        "place": normalize_text(F.col("location")),
        "day": to_local_date(F.col("timestamp"), offset),
    }
    timestamped = readings.where(all_not_null("timestamp"))
    keys = list(group_cols)
    celsius = SENSOR_CELSIUS.keep("temp_celsius")
    humidity = PERCENT.keep("humidity_percent")
    histogram = materialize(
        count_values(
            timestamped.distinct().withColumns({**group_cols, "celsius": celsius}),
            keys,
            "celsius",
            F.count("*").alias("rows"),
            F.sum(humidity).alias("humidity_sum"),
            F.count(humidity).alias("humidity_count"),
        )
    )
    summary = histogram.groupBy(*keys).agg(
        F.sum("rows").alias("readings"),
        F.min("celsius").alias("min_temp"),
        F.max("celsius").alias("max_temp"),
        F.try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
            "mean_humidity"
        ),
    )
    sensor_counts = (
        timestamped.withColumns(group_cols)
        .groupBy(*keys)
        .agg(F.count_distinct("sensor_id").alias("sensors"))
    )
    temp_bin = F.floor(F.col("celsius") * _BINS_PER_DEGREE)
    for stats in (
        sensor_counts,
        find_middle_values(histogram, keys, "celsius", temp_bin),
    ):
        summary = join_null_safe(summary, stats, keys, "left")
    median = ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias("median_temp")
    return summary.select(
        *keys, "readings", "sensors", "min_temp", median, "max_temp", "mean_humidity"
    )


def resample(
    readings: DataFrame, step: timedelta = 15 * MINUTE, max_gap: timedelta = HOUR
) -> DataFrame:
    """Resample each sensor's temperature to ``step``, interpolating gaps up to ``max_gap``."""
    points = build_time_series(
        readings.where(SENSOR_CELSIUS.holds("temp_celsius")), ["temp_celsius"]
    )
    end = F.col("timestamp")
    end_value = F.col("temp_celsius")

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "start": F.lag(end).over(window),
            "start_value": F.lag(end_value).over(window),
        }

    start = F.col("start")
    start_value = F.col("start_value")
    # Each point emits the grid times in (start, end]. After a long gap, only `end` can qualify.
    lower_bound = F.when(end - start <= F.lit(max_gap), start).otherwise(
        end - F.lit(MICROSECOND)
    )
    first_slot = to_slot_index(lower_bound, step) + 1
    last_slot = to_slot_index(end, step)

    grid_time = slot_start(F.col("slot"), step)
    fraction = count_whole_units(grid_time - start, MICROSECOND) / count_whole_units(
        end - start, MICROSECOND
    )
    interpolated = start_value + (end_value - start_value) * fraction
    return (
        with_lookback_columns(
            points, ["sensor_id"], "timestamp", max_gap, build_lag_columns
        )
        .where(first_slot <= last_slot)
        .withColumn("slot", F.explode(F.sequence(first_slot, last_slot)))
        .select(
            "sensor_id",
            grid_time.alias("grid_time"),
            F.when(grid_time < end, interpolated)
            .otherwise(end_value)
            .alias("temp_celsius"),
            (grid_time < end).alias("interpolated"),
        )
    )


def compute_daily_rainfall(
    readings: DataFrame, offset: timedelta = ZONE_OFFSET
) -> DataFrame:
    """Sum each rain gauge's level increases per local day. A decrease means it was emptied."""
    levels = build_time_series(
        readings.where(GAUGE_LEVEL.holds("rain_mm")), ["rain_mm"]
    )
    levels_with_day = levels.withColumn(
        "day", to_local_date(F.col("timestamp"), offset)
    )
    delta = F.col("rain_mm") - F.col("previous_rain_mm")
    increments = {
        "rainfall_mm": F.greatest(delta, F.lit(0.0)),
        "emptied": (delta < 0).cast("int"),
    }
    return sum_steps(
        levels_with_day, ["sensor_id"], "timestamp", increments, periods=["day"]
    )


def enrich_with_weather(
    readings: DataFrame, history: DataFrame, tolerance: timedelta = HOUR
) -> DataFrame:
    """As-of join each reading to its city's latest valid weather record within ``tolerance``."""
    valid_reports = history.where(
        all_not_null("city", "loaded_time") & KELVIN.holds("temperature")
    )
    weather = valid_reports.select(
        normalize_text(F.col("city")).alias("place"),
        F.col("loaded_time").alias("weather_time"),
        "temperature",
        "pressure",
        "wind_speed",
    )
    reading_cols = ["sensor_id", "location", "timestamp", "temp_celsius"]
    keyed_readings = readings.select(
        *reading_cols, normalize_text(F.col("location")).alias("place")
    )
    joined = join_as_of(
        keyed_readings, weather, ["place"], "timestamp", "weather_time", tolerance
    )
    return joined.select(*reading_cols, "match.*")


def stays(readings: DataFrame) -> DataFrame:
    """Build each sensor's location history as ``valid_from``/``valid_to`` intervals."""
    normalized = readings.withColumn("place", normalize_text_or_null(F.col("location")))
    points = (
        normalized.where(all_not_null("sensor_id", "timestamp"))
        .groupBy("timestamp", "sensor_id")
        .agg(F.min("place").alias("place"))
        .where(all_not_null("place"))
    )
    return collapse_runs(points, ["sensor_id"], "timestamp", "place").select(
        "sensor_id",
        F.col("started_at").alias("valid_from"),
        F.col("next_started_at").alias("valid_to"),
        "place",
        "points",
    )


def sensor_location_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sensor readings per location and day in the platform's time zone."""
    return summarize_locations(read_table(spark, data_dir, "sensor_readings"))


def sensor_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular sensor temperatures to a common 15-minute grid."""
    return resample(read_table(spark, data_dir, "sensor_readings"))


def sensor_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rainfall per sensor from the gauge levels."""
    return compute_daily_rainfall(read_table(spark, data_dir, "sensor_readings"))


def sensor_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each sensor reading with its city's weather as of the reading's timestamp."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return enrich_with_weather(readings, read_table(spark, data_dir, "weather_history"))


def sensor_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location history of each sensor."""
    return stays(read_table(spark, data_dir, "sensor_readings"))
