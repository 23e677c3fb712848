"""Maintenance jobs for the stored weather history: backfill, compaction and retention."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.weather import decode_valid_records
from skyledger.functions.times import HOUR, floor_time, timestamp_ntz_literal
from skyledger.operators.filters import prune_to_incoming_days, all_not_null
from skyledger.operators.joins import join_null_safe
from skyledger.operators.runs import build_agg_columns
from skyledger.schemas import TEXT, WEATHER_RECORD_SCHEMA, record
from skyledger.sources.datasets import copy_table, create_scratch_table, read_table
from skyledger.sources.parquet import ParquetTable, by_day
from skyledger.sources.tables import Table
from skyledger.workspace import materialize

log = logging.getLogger(__name__)

COMPACTED_FILE_DAY_SCHEMA = record(file=TEXT, day=TEXT)

_RECORD_KEY = ["city", "loaded_time"]
_SEND_ORDER = ["msg_time", "msg_partition", "msg_offset"]
_AVERAGED_COLUMNS = ["temperature", "humidity", "pressure"]
# Summaries store sums and counts so that late-arriving records can still be merged into an hour.
_SUMMARY_AGGREGATIONS = {
    "records": F.sum,
    "min_temperature": F.min,
    "max_temperature": F.max,
    "max_wind_speed": F.max,
    **{
        f"{name}_{suffix}": F.sum
        for name in _AVERAGED_COLUMNS
        for suffix in ("sum", "count")
    },
}


def backfill_history(
    messages: DataFrame, history: Table, downsampled_before: datetime | None = None
) -> DataFrame:
    """Append and return the earliest-sent record for each city and time missing from the history.

    Records before ``downsampled_before`` are skipped because hourly summaries already cover them.
    """
    value_columns = [
        name for name in WEATHER_RECORD_SCHEMA.names if name not in _RECORD_KEY
    ]
    replayed = materialize(
        _drop_records_before(
            decode_valid_records(messages, keep=_SEND_ORDER), downsampled_before
        )
        .groupBy(*_RECORD_KEY)
        .agg(
            F.min(F.struct(*_SEND_ORDER, *value_columns)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select(*_RECORD_KEY, "first.*", "copies")
    )
    existing_keys = (
        prune_to_incoming_days(history.read(), replayed, "loaded_time")
        .select(*_RECORD_KEY)
        .distinct()
    )
    missing = materialize(
        replayed.join(existing_keys, _RECORD_KEY, "left_anti").drop(*_SEND_ORDER)
    )
    inserted = missing.select(*WEATHER_RECORD_SCHEMA.names)
    history.append(inserted)

    valid_message_count = replayed.agg(F.sum("copies")).first()[0] or 0
    inserted_count, new_message_count = missing.agg(
        F.count("*"), F.zeroifnull(F.sum("copies"))
    ).first()
    log.info(
        "Replay: %d messages unusable or too old, %d stored already, %d added, %d repeats of those",
        messages.count() - valid_message_count,
        valid_message_count - new_message_count,
        inserted_count,
        new_message_count - inserted_count,
    )
    return inserted


def compact_days(records: DataFrame, target: ParquetTable) -> None:
    """Rewrite whole daily partitions as a few large files, leaving other partitions untouched.

    The new files replace the old ones only after each day's row count has been validated.
    """

    def count_rows_by_day(df: DataFrame) -> dict:
        return dict(df.groupBy(by_day("loaded_time").label()).count().collect())

    def validate_row_counts(written: DataFrame) -> None:
        if count_rows_by_day(written) != count_rows_by_day(records):
            raise RuntimeError(
                "Compaction changed the row counts; the old layout stays"
            )

    target.replace_partitions(records, check=validate_row_counts)


def compact_into_history(
    records: DataFrame,
    history: ParquetTable,
    compaction_log: Table,
    downsampled_before: datetime | None,
) -> None:
    """Idempotently compact the records from the streaming output files into the history.

    Rows that exist only in the history, such as backfilled ones, are preserved. Downsampled rows are
    not reinserted, but late-arriving rows for downsampled days are included: ``compaction_log``
    tracks the (file, day) pairs that were already processed.
    """
    lineage_columns = {
        "file": F.col("_metadata.file_name"),
        "day": by_day("loaded_time").label(),
    }
    with_lineage = records.withColumns(lineage_columns)
    new_file_days = materialize(
        with_lineage.select(*lineage_columns).subtract(compaction_log.read())
    )
    late = with_lineage.where(
        F.col("loaded_time") < timestamp_ntz_literal(downsampled_before)
    ).join(new_file_days, list(lineage_columns))
    incoming = _drop_records_before(records, downsampled_before).unionByName(
        late.drop(*lineage_columns)
    )
    existing = history.read(history.partitions_of(incoming))
    compact_days(incoming.unionByName(existing.exceptAll(incoming)), history)
    compaction_log.append(new_file_days)


def describe_days(compacted: DataFrame) -> DataFrame:
    """Return row counts, city count, time range and file count per day of a compacted history."""
    day = F.col("loaded_time").cast("date").alias("day")
    daily_stats = (
        compacted.groupBy(*compacted.columns)
        .count()
        .groupBy(day)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            F.count_distinct("city").alias("cities"),
            F.min("loaded_time").alias("first_time"),
            F.max("loaded_time").alias("last_time"),
        )
    )
    file_counts = (
        compacted.select(day, F.input_file_name().alias("file"))
        .groupBy("day")
        .agg(F.count_distinct("file").alias("files"))
    )
    return join_null_safe(daily_stats, file_counts, ["day"])


def downsample_history(
    history: ParquetTable,
    hourly: ParquetTable,
    quarantine: ParquetTable,
    cutoff: datetime,
) -> None:
    """Roll up the records before ``cutoff`` into hourly summaries and delete them from the history.

    Records with a null city or time move to ``quarantine`` exactly once, even if compaction
    reinserts them. The history is updated last, and only partitions with deleted rows are rewritten.
    The run number does not advance until then, so a retry overwrites the output of an interrupted
    attempt, even if the cutoff or the history has changed in between.
    """
    load = history.next_load("retention")

    def read_committed_runs(table: ParquetTable) -> DataFrame:
        return table.read().where(F.col("run") < load.number)

    def write_run_output(table: ParquetTable, df: DataFrame) -> None:
        run_output = df.withColumn("run", F.lit(load.number))
        if table.holds(load):
            table.replace(read_committed_runs(table).unionByName(run_output))
        else:
            table.append(run_output, load)

    records = history.read()
    has_valid_key = all_not_null(*_RECORD_KEY)
    is_retained = has_valid_key & (
        F.col("loaded_time") >= timestamp_ntz_literal(cutoff)
    )
    expired = _to_summaries(records.where(has_valid_key & ~is_retained))
    write_run_output(
        hourly,
        _merge_summaries(
            expired.withColumn("period_start", floor_time(F.col("period_start"), HOUR))
        ),
    )
    invalid_records = records.where(~has_valid_key)
    if quarantine.version:
        invalid_records = invalid_records.exceptAll(
            read_committed_runs(quarantine).drop("run")
        )
    write_run_output(quarantine, invalid_records)
    history.revise(records.where(~is_retained), lambda df: df.where(is_retained), load)


def union_history_tiers(recent: DataFrame, hourly: DataFrame) -> DataFrame:
    """Union recent raw records and hourly summaries of older ones under a common schema."""
    raw = _to_summaries(recent).withColumn("tier", F.lit("raw"))
    combined = raw.unionByName(
        _merge_summaries(hourly).withColumn("tier", F.lit("hourly"))
    )

    def mean(name: str):
        return F.try_divide(f"{name}_sum", f"{name}_count").alias(f"mean_{name}")

    return combined.select(
        "city",
        "tier",
        "period_start",
        "records",
        "min_temperature",
        mean("temperature"),
        "max_temperature",
        mean("humidity"),
        mean("pressure"),
        "max_wind_speed",
    )


def weather_replay_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover from a lost checkpoint by replaying the full topic to backfill a copy of the history."""
    history = copy_table(spark, data_dir, "weather_history")
    return backfill_history(read_table(spark, data_dir, "weather_messages"), history)


def weather_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the history into daily partitions and return statistics for each day."""
    compacted = create_scratch_table(spark, "weather_by_day", by_day("loaded_time"))
    compact_days(read_table(spark, data_dir, "weather_history"), compacted)
    return describe_days(compacted.read())


def weather_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 6, 13)
) -> DataFrame:
    """Downsample a copy of the history before ``cutoff`` and return the raw and hourly tiers."""
    history = copy_table(spark, data_dir, "weather_history")
    hourly = create_scratch_table(spark, "weather_hourly")
    downsample_history(
        history, hourly, create_scratch_table(spark, "weather_quarantine"), cutoff
    )
    return union_history_tiers(history.read(), hourly.read())


def _drop_records_before(records: DataFrame, cutoff: datetime | None) -> DataFrame:
    loaded_time = F.col("loaded_time")
    return (
        records.where(
            loaded_time.isNull() | (loaded_time >= timestamp_ntz_literal(cutoff))
        )
        if cutoff
        else records
    )


def _to_summaries(records: DataFrame) -> DataFrame:
    return records.select(
        "city",
        F.col("loaded_time").alias("period_start"),
        F.lit(1).cast("long").alias("records"),
        F.col("temperature").alias("min_temperature"),
        F.col("temperature").alias("max_temperature"),
        F.col("wind_speed").alias("max_wind_speed"),
        *[
            F.col(name).cast("double").alias(f"{name}_sum")
            for name in _AVERAGED_COLUMNS
        ],
        *[
            all_not_null(name).cast("long").alias(f"{name}_count")
            for name in _AVERAGED_COLUMNS
        ],
    )


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("city", "period_start").agg(
        *build_agg_columns(_SUMMARY_AGGREGATIONS)
    )
