"""Data quality checks for the weather topic: quarantine, schema drift and delivery lag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.weather import decode_messages, parse_messages
from skyledger.functions.documents import (
    is_json_object,
    deduplicate_members,
    extract_member_types,
    decode_utf8,
)
from skyledger.functions.times import HOUR, MICROSECOND, floor_time, count_whole_units
from skyledger.operators.filters import all_not_null
from skyledger.operators.medians import count_values, find_middle_values
from skyledger.operators.sequences import with_running_max_by_offset
from skyledger.schemas import LOG_POSITION_SCHEMA, WEATHER_EVENT_SCHEMA
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.tables import Table
from skyledger.workspace import materialize

_LAG_BANDS_PER_DOUBLING = 64


def validate_messages(messages: DataFrame) -> DataFrame:
    """Parse messages and add the first failed check as ``reason``, or null if valid."""
    reason = (
        F.when(_size() == 0, "empty")
        .when(F.col("document").isNull(), "not_object")
        .when(F.col("mistyped"), "bad_type")
        .when(F.coalesce(F.trim("document.city"), F.lit("")) == "", "no_city")
        .when(F.col("loaded_time").isNull(), "bad_time")
    )
    return parse_messages(messages).withColumn("reason", reason)


def quarantine_messages(messages: DataFrame, clean: Table, quarantine: Table) -> None:
    """Append decoded valid messages to ``clean`` and raw invalid messages to ``quarantine``."""
    is_invalid = all_not_null("reason")
    validated = materialize(
        validate_messages(messages).withColumn(
            "value", F.when(is_invalid, F.col("value"))
        )
    )
    position_cols = LOG_POSITION_SCHEMA.names
    quarantine.append(
        validated.where(is_invalid).select(
            *position_cols, "msg_time", "value", "reason"
        )
    )
    clean.append(
        validated.where(~is_invalid).select(*position_cols, "document.*", "loaded_time")
    )


def profile_message_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level fields by name and JSON type: count, first/last seen and declared flag."""
    text = F.col("text")
    members = F.when(is_json_object(text), extract_member_types(text))
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    observed_schemas = (
        messages.select(
            decode_utf8(F.col("value")).alias("text"),
            F.col("msg_time").alias("first_seen"),
            F.col("msg_time").alias("last_seen"),
        )
        .groupBy(members.alias("members"))
        .agg(F.count("*").alias("messages"), *time_range_aggs)
    )
    return (
        observed_schemas.select("*", F.inline(deduplicate_members(F.col("members"))))
        .groupBy(F.col("name").alias("field_name"), "json_type")
        .agg(F.sum("messages").alias("messages"), *time_range_aggs)
        .withColumn("declared", F.col("field_name").isin(WEATHER_EVENT_SCHEMA.names))
    )


def build_lag_report(messages: DataFrame) -> DataFrame:
    """Compute message volume, offset gaps and delivery lag per partition and hour."""
    keys = ["msg_partition", "hour_start"]
    lag = F.col("lag_us")
    message_metrics = materialize(
        decode_messages(messages, keep=messages.columns).select(
            *LOG_POSITION_SCHEMA.names,
            floor_time(F.col("msg_time"), HOUR).alias("hour_start"),
            _size().alias("size_bytes"),
            count_whole_units(
                F.col("msg_time") - F.col("loaded_time"), MICROSECOND
            ).alias("lag_us"),
        )
    )
    offset_gap = F.zeroifnull(F.col("msg_offset") - F.col("offset_before") - 1)
    hourly_stats = (
        with_running_max_by_offset(
            message_metrics, "offset_before", F.col("msg_offset")
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.sum("size_bytes").alias("total_bytes"),
            F.sum(offset_gap).alias("missing_offsets"),
            F.count(lag).alias("timed"),
            F.max(lag).alias("max_lag_us"),
        )
    )
    lag_band = F.floor(F.signum(lag) * F.log2(F.abs(lag) + 1) * _LAG_BANDS_PER_DOUBLING)
    medians = find_middle_values(
        count_values(message_metrics, keys, "lag_us"), keys, "lag_us", lag_band
    )
    return hourly_stats.join(medians, keys, "left").select(
        *keys,
        "messages",
        "total_bytes",
        "missing_offsets",
        "timed",
        F.col("lower_middle").alias("median_lag_us"),
        "max_lag_us",
    )


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the topic into clean and quarantine tables, and return the rejected messages."""
    quarantine = create_scratch_table(spark, "message_quarantine")
    messages = read_table(spark, data_dir, "weather_messages")
    quarantine_messages(
        messages, create_scratch_table(spark, "clean_messages"), quarantine
    )
    return quarantine.read().select(
        *LOG_POSITION_SCHEMA.names, "reason", _size().alias("size_bytes")
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types sent by producers to detect schema drift."""
    return profile_message_fields(read_table(spark, data_dir, "weather_messages"))


def topic_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume and delivery lag for each partition of the weather topic."""
    return build_lag_report(read_table(spark, data_dir, "weather_messages"))


def _size() -> Column:
    return F.zeroifnull(F.length("value")).cast("long")
