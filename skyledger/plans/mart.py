"""Data mart of daily temperature and humidity from all three feeds."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.stations import get_daily_reports
from skyledger.functions.measures import (
    KELVIN,
    PERCENT,
    SENSOR_CELSIUS,
    STATION_CELSIUS,
    to_celsius,
)
from skyledger.operators.filters import all_not_null
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.merging import merge_into
from skyledger.sources.parquet import ParquetTable, by_month


def daily_observations(
    history: DataFrame, reports: DataFrame, readings: DataFrame
) -> DataFrame:
    """Aggregate in-range values to one row per feed, site and day, in Celsius and percent."""
    kelvin = KELVIN.keep("temperature")
    celsius = SENSOR_CELSIUS.keep("temp_celsius")
    feeds = {
        "weather": _aggregate_daily_samples(
            history, "city", "loaded_time", to_celsius(kelvin), "humidity"
        ),
        "sensor": _aggregate_daily_samples(
            readings, "sensor_id", "timestamp", celsius, "humidity_percent"
        ),
        "station": _aggregate_daily_reports(reports),
    }
    tagged_dfs = [
        df.select(F.lit(name).alias("source"), "*") for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def overwrite_days(mart: ParquetTable, observations: DataFrame) -> None:
    """Overwrite the mart's rows for each day present in ``observations``."""

    def replace_days(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(
            updates.select("day").distinct(), "day", "left_anti"
        ).unionByName(updates)

    merge_into(mart, observations, replace_days)


def daily_observations_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the weather history, the station reports and the sensor readings."""
    table_names = ("weather_history", "station_data", "sensor_readings")
    mart = create_scratch_table(spark, "daily_observations", by_month("day"))
    overwrite_days(
        mart,
        daily_observations(
            *[read_table(spark, data_dir, name) for name in table_names]
        ),
    )
    return mart.read()


def _aggregate_daily_samples(
    samples: DataFrame, site_col: str, time_col: str, celsius: Column, humidity_col: str
) -> DataFrame:
    return (
        samples.where(all_not_null(site_col, time_col))
        .groupBy(
            F.col(site_col).alias("site"), F.col(time_col).cast("date").alias("day")
        )
        .agg(
            F.count("*").alias("input_rows"),
            F.min(celsius).alias("min_celsius"),
            F.max(celsius).alias("max_celsius"),
            F.avg(PERCENT.keep(humidity_col)).alias("mean_humidity"),
        )
    )


def _aggregate_daily_reports(reports: DataFrame) -> DataFrame:
    return get_daily_reports(reports, input_rows=F.count("*")).select(
        F.col("station_id").alias("site"),
        "day",
        "input_rows",
        STATION_CELSIUS.keep("min_temp").alias("min_celsius"),
        STATION_CELSIUS.keep("max_temp").alias("max_celsius"),
        PERCENT.keep("avg_humidity").alias("mean_humidity"),
    )
