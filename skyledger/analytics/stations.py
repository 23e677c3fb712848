"""Climate analytics over the daily station reports.

Every query first reduces the reports to one row per station and calendar day. That leaves at most
366 rows per station per year, so window partitions by station stay small.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.stations import get_daily_reports, get_daily_values
from skyledger.functions.measures import (
    STATION_CELSIUS,
    STATION_MAX_CELSIUS,
    STATION_MIN_CELSIUS,
    STATION_PRECIPITATION,
    WET_DAY_MM,
)
from skyledger.functions.times import truncate_to_month
from skyledger.operators.filters import all_not_null
from skyledger.sources.datasets import read_table

_DAYS_IN_LEAP_YEAR = 366


def build_climate_rollup(reports: DataFrame) -> DataFrame:
    """Roll up temperature and precipitation by station-month, station-year, station and network."""
    precipitation = F.when(F.col("precipitation_mm") >= 0, F.col("precipitation_mm"))
    max_temp = STATION_CELSIUS.keep("max_temp")
    monthly_stats = (
        get_daily_reports(reports)
        .groupBy(
            "station_id", F.year("day").alias("year"), F.month("day").alias("month")
        )
        .agg(
            F.count("*").alias("days"),
            F.min(STATION_CELSIUS.keep("min_temp")).alias("lowest"),
            F.max(max_temp).alias("highest"),
            F.sum(max_temp).alias("warmest_sum"),
            F.count(max_temp).alias("warmest_count"),
            F.sum(precipitation).alias("rain"),
            F.count_if(precipitation >= WET_DAY_MM).alias("wet_days"),
        )
    )
    level = F.lit(["month", "year", "station", "network"])[F.bit_count(F.grouping_id())]
    rolled_up = monthly_stats.rollup("station_id", "year", "month").agg(
        level.alias("level"),
        F.sum("days").alias("days"),
        F.min("lowest").alias("lowest_temp"),
        F.max("highest").alias("highest_temp"),
        F.try_divide(F.sum("warmest_sum"), F.sum("warmest_count")).alias(
            "mean_max_temp"
        ),
        F.sum("rain").alias("total_precipitation"),
        F.sum("wet_days").alias("wet_days"),
    )
    return rolled_up.select("level", *rolled_up.drop("level").columns)


def compute_temperature_anomalies(
    reports: DataFrame, radius_days: int = 7, min_samples: int = 5
) -> DataFrame:
    """Compare each daily maximum with the station's seasonal normal.

    The normal is the mean across all years within ``radius_days`` of the same day of year. Days
    near the year boundary are duplicated at the opposite end so that the window wraps around.
    """
    day_of_year = F.dayofyear("day")
    wrapped_days = F.array(
        day_of_year, day_of_year - _DAYS_IN_LEAP_YEAR, day_of_year + _DAYS_IN_LEAP_YEAR
    )
    padded = (
        get_daily_values(reports, "max_temp", STATION_MAX_CELSIUS)
        .select("*", F.posexplode(wrapped_days).alias("copy", "place"))
        .where(
            F.col("place").between(1 - radius_days, _DAYS_IN_LEAP_YEAR + radius_days)
        )
    )
    seasonal_window = (
        Window.partitionBy("station_id")
        .orderBy("place")
        .rangeBetween(-radius_days, radius_days)
    )
    seasonal_stats = padded.select(
        "*",
        F.collect_list("max_temp").over(seasonal_window).alias("sample"),
        F.avg("max_temp").over(seasonal_window).alias("mean"),
    )
    colder_samples = F.filter("sample", lambda value: value < F.col("max_temp"))
    normal = F.when(F.size("sample") >= min_samples, F.col("mean"))
    return seasonal_stats.where("copy = 0").select(
        "station_id",
        "day",
        "max_temp",
        F.size("sample").cast("long").alias("sample_days"),
        F.size(colder_samples).cast("long").alias("colder_days"),
        normal.alias("normal"),
        (F.col("max_temp") - normal).alias("anomaly"),
    )


def find_heat_waves(
    reports: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of consecutive days whose maximum exceeds the station's own ``percentile``."""
    station_window = Window.partitionBy("station_id")
    temp_rank = F.row_number().over(station_window.orderBy("max_temp"))
    meets_percentile = temp_rank * 100 >= F.count("*").over(station_window) * percentile
    # Gaps and islands: the date minus its row number is constant across consecutive days.
    run_id = F.date_sub("day", F.row_number().over(station_window.orderBy("day")))
    return (
        get_daily_values(reports, "max_temp", STATION_MAX_CELSIUS)
        .withColumn("top_value", F.when(meets_percentile, F.col("max_temp")))
        .withColumn("threshold", F.min("top_value").over(station_window))
        .where("max_temp > threshold")
        .withColumn("run", run_id)
        .groupBy("station_id", "run")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").cast("int").alias("days"),
            F.max("max_temp").alias("peak_temp"),
            F.max("threshold").alias("threshold"),
        )
        .where(F.col("days") >= min_days)
        .drop("run")
    )


def find_wettest_periods(reports: DataFrame, window_days: int = 5) -> DataFrame:
    """Find the wettest rolling window per station and year, skipping windows with missing days."""
    rolling_window = (
        Window.partitionBy("station_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - window_days, 0)
    )
    wettest = F.min(F.struct(-F.round("total", 6), "day", "total"))
    return (
        get_daily_values(reports, "precipitation_mm", STATION_PRECIPITATION)
        .select(
            "*",
            F.sum("precipitation_mm").over(rolling_window).alias("total"),
            F.count("*").over(rolling_window).alias("reported"),
        )
        .where(F.col("reported") == window_days)
        .groupBy("station_id", F.year("day").alias("year"))
        .agg(
            F.count("*").alias("periods"),
            wettest["day"].alias("last_day"),
            wettest["total"].alias("total_mm"),
        )
    )


def find_daily_extremes(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` hottest, coldest and wettest stations for each day.

    Spark applies the rank limit in each task before the shuffle, so no single task has to rank all
    of a day's stations.
    """

    def build_entry(category: str, reading: Column, sign: int) -> Column:
        sort_key = (sign * reading).alias("order")
        return F.struct(
            F.lit(category).alias("category"), reading.alias("reading"), sort_key
        )

    precipitation = F.when(
        F.col("precipitation_mm") > 0, STATION_PRECIPITATION.keep("precipitation_mm")
    )
    entries = F.array(
        build_entry("hottest", STATION_MAX_CELSIUS.keep("max_temp"), -1),
        build_entry("coldest", STATION_MIN_CELSIUS.keep("min_temp"), 1),
        build_entry("wettest", precipitation, -1),
    )
    rank_window = Window.partitionBy("day", "category").orderBy("order", "station_id")
    return (
        get_daily_reports(reports)
        .select("day", "station_id", F.inline(entries))
        .where(all_not_null("reading"))
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top_n)
        .select("day", "category", "position", "station_id", "reading")
    )


def compute_degree_days(reports: DataFrame, base_celsius: float = 18) -> DataFrame:
    """Compute heating and cooling degree days per station and month.

    Only days with a valid minimum and maximum temperature are counted. ``complete`` is true when
    every day of the month qualifies.
    """
    min_temp = F.col("min_temp")
    max_temp = F.col("max_temp")
    in_range = STATION_MIN_CELSIUS.holds("min_temp") & STATION_MAX_CELSIUS.holds(
        "max_temp"
    )
    degrees_above_base = (min_temp + max_temp) / 2 - base_celsius
    return (
        get_daily_reports(reports)
        .where(in_range & (min_temp <= max_temp))
        .groupBy("station_id", truncate_to_month(F.col("day")).alias("month"))
        .agg(
            F.count("*").alias("days"),
            F.sum(F.greatest(-degrees_above_base, F.lit(0))).alias(
                "heating_degree_days"
            ),
            F.sum(F.greatest(degrees_above_base, F.lit(0))).alias(
                "cooling_degree_days"
            ),
            F.count_if(min_temp < 0).alias("frost_days"),
        )
        .withColumn("complete", F.col("days") == F.dayofmonth(F.last_day("month")))
    )


def station_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly heating and cooling degree days, a proxy for weather-driven energy use."""
    return compute_degree_days(read_table(spark, data_dir, "station_data"))


def station_climate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the current station reports at four rollup levels in one table."""
    return build_climate_rollup(read_table(spark, data_dir, "station_data"))


def station_temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each daily maximum's deviation from the station's seasonal normal."""
    return compute_temperature_anomalies(read_table(spark, data_dir, "station_data"))


def station_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days that were unusually hot for their station."""
    return find_heat_waves(read_table(spark, data_dir, "station_data"))


def station_wettest_five_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the wettest five-day period per station and year, a standard index of flood risk."""
    return find_wettest_periods(read_table(spark, data_dir, "station_data"))


def station_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest, coldest and wettest stations for each day."""
    return find_daily_extremes(read_table(spark, data_dir, "station_data"))
