"""Idempotent sensor load that deduplicates by key instead of by file, so files can be resent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.sensors import MEASURES, parse_landed_files
from skyledger.functions.times import SECOND, floor_time
from skyledger.operators.filters import prune_to_incoming_days, all_not_null
from skyledger.operators.latest import greatest_per_key
from skyledger.schemas import SENSOR_READING_SCHEMA
from skyledger.sources.datasets import copy_table, create_scratch_table, read_table
from skyledger.sources.tables import Table
from skyledger.workspace import materialize

_MERGE_KEY = ["sensor_id", "timestamp"]


def merge_new_readings(
    incoming: DataFrame, target: Table, quarantine: Table
) -> DataFrame:
    """Insert and return the readings whose key (sensor and second) is not yet in the target.

    ``quarantine`` is overwritten with the incoming rows that have a null sensor ID or timestamp.
    The comparison uses only the target rows from days that occur in the incoming readings.
    """
    incoming = materialize(incoming)
    quarantine.replace(incoming.where(~all_not_null(*_MERGE_KEY)))
    valid_readings = incoming.where(all_not_null(*_MERGE_KEY))
    existing_keys = (
        prune_to_incoming_days(target.read(), valid_readings, "timestamp")
        .select("sensor_id", floor_time(F.col("timestamp"), SECOND).alias("timestamp"))
        .distinct()
    )
    deduplicated = greatest_per_key(
        valid_readings, _MERGE_KEY, [*MEASURES, "location"], copies=F.count("*")
    )
    new_readings = deduplicated.join(existing_keys, _MERGE_KEY, "left_anti")
    inserted = materialize(new_readings.select(*SENSOR_READING_SCHEMA.names, "copies"))
    target.append(inserted.drop("copies"))
    return inserted


def sensor_merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed files into a copy of the stored readings and return the new rows."""
    return merge_new_readings(
        parse_landed_files(read_table(spark, data_dir, "sensor_files")),
        copy_table(spark, data_dir, "sensor_readings"),
        create_scratch_table(spark, "sensor_quarantine"),
    )
