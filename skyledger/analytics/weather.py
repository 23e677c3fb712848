"""Reports on the stored weather records of each city."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import (
    KELVIN,
    MEASURED_HUMIDITY,
    apparent_celsius,
    dew_point,
    to_celsius,
)
from skyledger.functions.text import normalize_text_or_null
from skyledger.functions.times import HOUR, ZONE_OFFSET, to_local_date, shift
from skyledger.operators.asof import join_as_of
from skyledger.operators.filters import all_not_null
from skyledger.operators.runs import collapse_runs
from skyledger.sources.datasets import read_table


def summarize_daily_weather(
    history: DataFrame, offset: timedelta = ZONE_OFFSET
) -> DataFrame:
    """Summarize deduplicated weather records per city and local day.

    The prevailing condition is the most frequent description. Counts and measures are
    pre-aggregated by description, so no task holds a day's descriptions in memory.
    """
    kelvin = KELVIN.keep("temperature")
    condition_stats = (
        _filter_with_city_and_time(history)
        .distinct()
        .groupBy(
            "city",
            to_local_date(F.col("loaded_time"), offset).alias("day"),
            normalize_text_or_null(F.col("weather_description")).alias("sky"),
        )
        .agg(
            F.count("*").alias("rows"),
            F.min(kelvin).alias("lowest"),
            F.max(kelvin).alias("highest"),
            F.sum(kelvin).alias("kelvin_sum"),
            F.count(kelvin).alias("kelvin_count"),
            F.sum("pressure").alias("pressure_sum"),
            F.count("pressure").alias("pressure_count"),
            F.max("wind_speed").alias("wind_speed"),
        )
    )
    frequency_sort_key = F.when(all_not_null("sky"), F.struct(-F.col("rows"), "sky"))
    return condition_stats.groupBy("city", "day").agg(
        F.sum("rows").alias("records"),
        F.min("lowest").alias("min_temperature"),
        F.try_divide(F.sum("kelvin_sum"), F.sum("kelvin_count")).alias(
            "mean_temperature"
        ),
        F.max("highest").alias("max_temperature"),
        F.try_divide(F.sum("pressure_sum"), F.sum("pressure_count")).alias(
            "mean_pressure"
        ),
        F.max("wind_speed").alias("max_wind_speed"),
        F.min(frequency_sort_key)["sky"].alias("prevailing"),
    )


def find_condition_spells(history: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Find runs of the same condition per city, with the next condition if within ``max_gap``."""
    points = (
        _filter_with_city_and_time(history)
        .groupBy("loaded_time", "city")
        .agg(F.min(normalize_text_or_null(F.col("weather_description"))).alias("sky"))
        .where(all_not_null("sky"))
    )
    spells = collapse_runs(points, ["city"], "loaded_time", "sky", max_gap=max_gap)
    within_max_gap = F.col("next_started_at") - F.col("ended_at") <= F.lit(max_gap)
    next_condition = F.when(within_max_gap, F.col("next_state")).alias("next_sky")
    return spells.select(
        "city", "started_at", "ended_at", "sky", "points", next_condition
    )


def compute_pressure_tendency(
    history: DataFrame, period: timedelta = 3 * HOUR, tolerance: timedelta = HOUR
) -> DataFrame:
    """Compute the pressure change since the city's latest record at least ``period`` earlier."""
    records = (
        _filter_with_city_and_time(history)
        .where(all_not_null("pressure"))
        .select("city", "loaded_time", "pressure")
    )
    with_lookup_time = records.withColumn(
        "look_at", shift(F.col("loaded_time"), -period)
    )
    return (
        join_as_of(
            with_lookup_time, records, ["city"], "look_at", "loaded_time", tolerance
        )
        .groupBy("city", "loaded_time")
        .agg(
            F.max("pressure").alias("pressure"),
            F.max("match.loaded_time").alias("earlier_time"),
            F.max("match.pressure").alias("earlier_pressure"),
        )
        .withColumn(
            "change_hpa", F.col("pressure").cast("long") - F.col("earlier_pressure")
        )
    )


def compute_derived_measures(history: DataFrame) -> DataFrame:
    """Derive Celsius temperature, dew point and apparent temperature where inputs are valid."""
    celsius = to_celsius(KELVIN.keep("temperature"))
    humidity = MEASURED_HUMIDITY.keep("humidity")
    wind_speed = F.when(F.col("wind_speed") >= 0, F.col("wind_speed"))
    return history.select(
        "city",
        "loaded_time",
        celsius.alias("celsius"),
        dew_point(celsius, humidity).alias("dew_point"),
        apparent_celsius(celsius, humidity, wind_speed).alias("apparent_celsius"),
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's daily weather and prevailing condition in the platform's time zone."""
    return summarize_daily_weather(read_table(spark, data_dir, "weather_history"))


def weather_condition_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse the weather history into runs of the same condition."""
    return find_condition_spells(read_table(spark, data_dir, "weather_history"))


def weather_pressure_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three-hour pressure change per observation, a common storm indicator."""
    return compute_pressure_tendency(read_table(spark, data_dir, "weather_history"))


def weather_derived_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the stored kelvin readings to Celsius, dew point and apparent temperature."""
    return compute_derived_measures(read_table(spark, data_dir, "weather_history"))


def _filter_with_city_and_time(history: DataFrame) -> DataFrame:
    return history.where(all_not_null("city", "loaded_time"))
