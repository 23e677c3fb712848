"""Validate, normalize and deduplicate sensor readings into an analysis-ready table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.sensors import ID_PREFIX, VALID_RANGES, has_invalid_timestamp
from skyledger.functions.text import normalize_text_or_null, normalize_id
from skyledger.functions.times import SECOND, floor_time
from skyledger.operators.filters import all_not_null
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.tables import Table


def clean_readings(readings: DataFrame, target: Table, quarantine: Table) -> None:
    """Overwrite ``target`` with one row per device and second, and ``quarantine`` with invalid rows.

    A reading is invalid if its ID cannot be parsed or its timestamp is invalid. Error codes become
    null. Deduplication keeps the maximum in-range value of each measure per device and second;
    ``copies`` counts the merged readings, and ``disputed`` flags conflicting in-range values.
    """
    device_id = normalize_id(F.col("sensor_id"), ID_PREFIX)
    reason = F.when(device_id.isNull(), "bad_id").when(
        has_invalid_timestamp(), "no_clock"
    )
    flagged_df = readings.withColumn("reason", reason)
    quarantine.replace(flagged_df.where(all_not_null("reason")))

    measures = {
        name: valid_range.keep(name) for name, valid_range in VALID_RANGES.items()
    }
    conflict_flags = [F.min(value) != F.max(value) for value in measures.values()]
    truncated_time = floor_time(F.col("timestamp"), SECOND)
    target.replace(
        flagged_df.where(~all_not_null("reason"))
        .groupBy(truncated_time.alias("timestamp"), device_id.alias("device_id"))
        .agg(
            F.min(normalize_text_or_null(F.col("location"))).alias("place"),
            *[F.max(value).alias(name) for name, value in measures.items()],
            F.count("*").alias("copies"),
            F.greatest(F.lit(False), *conflict_flags).alias("disputed"),
        )
    )


def sensor_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return deduplicated readings with normalized IDs and error codes set to null."""
    target = create_scratch_table(spark, "clean_readings")
    quarantine = create_scratch_table(spark, "reading_quarantine")
    clean_readings(read_table(spark, data_dir, "sensor_readings"), target, quarantine)
    return target.read()
