"""Data quality reports across all feeds: column profiles, device inventory and freshness."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StructField

from skyledger.feeds import sensors, stations
from skyledger.functions.text import normalize_id
from skyledger.functions.times import DAY, HOUR, SECOND, count_whole_units
from skyledger.operators.filters import all_not_null
from skyledger.schemas import DOUBLE, INT, TEXT, TIME, record
from skyledger.sources.datasets import read_table
from skyledger.workspace import create_small_df

_PROFILED_COLUMN_SCHEMA = record(number=INT, table_name=TEXT, column_name=TEXT)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return null count, exact distinct count and range per numeric, timestamp and string column.

    Columns of the same type are unpivoted and counted by value together. Each column is read once,
    and the grouping key stays narrow: just a column index and a value.
    """
    columns = [(table, field) for table, df in tables.items() for field in df.schema]

    def unpivot_columns(table: str, value_type: DataType) -> DataFrame | None:
        indexed_columns = [
            (F.lit(index), F.col(field.name).cast(value_type))
            for index, (source_table, field) in enumerate(columns)
            if source_table == table and _value_type(field) == value_type
        ]
        if not indexed_columns:
            return None
        stack_expr = F.stack(
            F.lit(len(indexed_columns)), *chain.from_iterable(indexed_columns)
        )
        return tables[table].select(stack_expr.alias("number", "value"))

    range_aggs_by_type = {
        DOUBLE: {"min_number": F.min("value"), "max_number": F.max("value")},
        TIME: {"min_time": F.min("value"), "max_time": F.max("value")},
        TEXT: {"max_length": F.max(F.length("value")).cast("long")},
    }
    profiles = [
        _profile_values(reduce(DataFrame.union, unpivoted_dfs), range_aggs)
        for value_type, range_aggs in range_aggs_by_type.items()
        if (
            unpivoted_dfs := list(
                filter(None, (unpivot_columns(table, value_type) for table in tables))
            )
        )
    ]
    stats = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), profiles)
    column_lookup = [
        (index, table, field.name) for index, (table, field) in enumerate(columns)
    ]
    report = create_small_df(
        stats.sparkSession, column_lookup, _PROFILED_COLUMN_SCHEMA
    ).join(stats, "number", "left")
    return report.drop("number").fillna(
        0, ["row_count", "null_count", "distinct_count"]
    )


def build_device_inventory(
    df: DataFrame, kind: str, id_column: str, time_column: str, id_prefix: str
) -> DataFrame:
    """Summarize a feed's devices by normalized ID, grouping unparseable IDs under null."""
    raw_id_stats = df.groupBy(id_column).agg(
        F.count("*").alias("rows"),
        F.min(time_column).alias("first"),
        F.max(time_column).alias("last"),
    )
    return raw_id_stats.groupBy(
        F.lit(kind).alias("kind"),
        normalize_id(F.col(id_column), id_prefix).alias("device_id"),
    ).agg(
        F.sum("rows").alias("row_count"),
        F.count(id_column).alias("spellings"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def compute_site_freshness(
    df: DataFrame,
    source: str,
    site_column: str,
    time_column: str,
    stale_threshold: timedelta,
) -> DataFrame:
    """Return each site's last-seen time and staleness relative to the feed's latest timestamp."""
    sites = (
        df.where(all_not_null(site_column, time_column))
        .groupBy(F.lit(source).alias("source"), F.col(site_column).alias("site"))
        .agg(F.max(time_column).alias("last_seen"))
    )
    latest_time = sites.agg(F.max("last_seen")).scalar()
    with_lag = sites.withColumn(
        "silent_seconds", count_whole_units(latest_time - F.col("last_seen"), SECOND)
    )
    return with_lag.withColumn(
        "stale", F.col("silent_seconds") > stale_threshold // SECOND
    )


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the three typed source tables as a pre-load check."""
    table_names = ("weather_history", "station_data", "sensor_readings")
    return profile_columns(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def device_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all stations and sensors, treating spelling variants of an ID as one device."""
    reports = read_table(spark, data_dir, "station_data")
    readings = read_table(spark, data_dir, "sensor_readings")
    return build_device_inventory(
        reports, "station", "station_id", "date", stations.ID_PREFIX
    ).union(
        build_device_inventory(
            readings, "sensor", "sensor_id", "timestamp", sensors.ID_PREFIX
        )
    )


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each city, station and sensor, flagging stale ones."""
    feeds = {
        "weather_history": ("weather", "city", "loaded_time", HOUR),
        "station_data": ("station", "station_id", "loaded_time", 2 * DAY),
        "sensor_readings": ("sensor", "sensor_id", "timestamp", HOUR),
    }
    freshness_dfs = [
        compute_site_freshness(read_table(spark, data_dir, name), *args)
        for name, args in feeds.items()
    ]
    return reduce(DataFrame.union, freshness_dfs)


def _profile_values(
    unpivoted_df: DataFrame, range_aggs: Mapping[str, Column]
) -> DataFrame:
    return (
        unpivoted_df.groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(~all_not_null("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            *[agg_expr.alias(name) for name, agg_expr in range_aggs.items()],
        )
    )


def _value_type(field: StructField) -> DataType:
    return DOUBLE if isinstance(field.dataType, NumericType) else field.dataType
