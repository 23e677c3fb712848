"""Streaming ingestion of the weather topic: plain append, deduplication and late-data routing."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.weather import decode_messages, decode_valid_records
from skyledger.functions.times import MINUTE, SECOND, count_whole_units
from skyledger.operators.joins import join_null_safe
from skyledger.operators.sequences import with_running_max_by_offset
from skyledger.schemas import LOG_POSITION_SCHEMA, TIME, WEATHER_RECORD_SCHEMA, record
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.parquet import ParquetTable, by_day
from skyledger.sources.tables import LoadId, Table
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.replay import feed_by_offset, feed_by_time, replay
from skyledger.streaming.running import StreamOptions, append_to_folder, for_each_batch
from skyledger.workspace import cached, new_scratch_path

log = logging.getLogger(__name__)

# One row per topic partition, holding the max offset and event time across all earlier batches.
_PROGRESS_SCHEMA = record(LOG_POSITION_SCHEMA, loaded_time=TIME)


def store_messages(
    topic: Topic, folder: str, options: StreamOptions, with_position: bool = False
) -> StreamingQuery:
    """Append one typed record per message to a Parquet folder, exactly once across restarts.

    ``with_position`` also stores each message's partition and offset.
    """
    messages = topic.watch(options.start, options.checkpoint)
    records = decode_messages(
        messages, keep=LOG_POSITION_SCHEMA.names if with_position else ()
    )
    return append_to_folder(records, folder, options)


def store_deduplicated(
    messages: DataFrame, stored: ParquetTable, options: StreamOptions
) -> StreamingQuery:
    """Append records to a table partitioned by ``loaded_time`` day, skipping duplicates.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would need unbounded state. A
    duplicate has the same day as its original, so each batch only checks the partitions it touches.
    """

    def append_new_records(batch: DataFrame, load: LoadId) -> None:
        if stored.version == 0:
            stored.append(batch.distinct(), load)
            return
        with cached(batch.distinct()) as incoming:
            existing = stored.read(stored.partitions_of(incoming))
            # The semi-join lets a small batch filter the stored partitions without shuffling them.
            duplicates = join_null_safe(
                existing, incoming, incoming.columns, "left_semi"
            )
            stored.append(
                join_null_safe(incoming, duplicates, incoming.columns, "left_anti"),
                load,
            )

    return for_each_batch(decode_valid_records(messages), append_new_records, options)


def route_late_records(
    messages: DataFrame,
    main: Table,
    late_table: Table,
    options: StreamOptions,
    allowed_lateness: timedelta = 10 * MINUTE,
) -> StreamingQuery:
    """Write records exceeding ``allowed_lateness`` to ``late_table`` and the rest to ``main``.

    Lateness is measured against the max event time at lower offsets in the same partition. Unlike
    a watermark, which only advances between batches, this is independent of batch boundaries. Only
    the partition, offset and event time columns are sorted.
    """
    progress = ParquetTable(
        messages.sparkSession, f"{options.checkpoint}/newest", _PROGRESS_SCHEMA
    )
    position_cols = LOG_POSITION_SCHEMA.names
    lateness = F.col("newest_before") - F.col("loaded_time")

    def route_batch(batch: DataFrame, load: LoadId) -> None:
        event_times = batch.select(*_PROGRESS_SCHEMA.names).union(progress.read())
        late = (
            with_running_max_by_offset(
                event_times, "newest_before", F.col("loaded_time")
            )
            .where(lateness > F.lit(allowed_lateness))
            .select(
                *position_cols,
                "newest_before",
                count_whole_units(lateness, SECOND).alias("late_seconds"),
            )
        )
        new_progress = event_times.groupBy("msg_partition").agg(
            F.max("msg_offset"), F.max("loaded_time")
        )
        with cached(batch), cached(late):
            log.info("Batch %d has %d late messages", load.number, late.count())
            late_table.append(batch.join(late, position_cols), load)
            main.append(batch.join(late, position_cols, "left_anti"), load)
            progress.replace(new_progress.toDF(*_PROGRESS_SCHEMA.names), load)

    return for_each_batch(
        decode_messages(messages, keep=position_cols), route_batch, options
    )


def weather_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic to a Parquet folder, with restarts, and return the stored records."""
    feed = feed_by_time(read_table(spark, data_dir, "weather_messages"), "msg_time")
    topic = FolderTopic(spark, feed.folder)
    folder = new_scratch_path(spark, "weather_records")
    resume_options = replay(
        lambda options: store_messages(topic, folder, options), feed
    )
    store_messages(topic, folder, resume_options).awaitTermination()
    return spark.read.schema(WEATHER_RECORD_SCHEMA).parquet(folder)


def stream_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the deduplicated weather records."""
    feed = feed_by_time(read_table(spark, data_dir, "weather_messages"), "msg_time")
    stored = create_scratch_table(spark, "distinct_records", by_day("loaded_time"))
    replay(lambda options: store_deduplicated(feed.stream(), stored, options), feed)
    return stored.read()


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the messages that exceeded the allowed lateness."""
    feed = feed_by_offset(read_table(spark, data_dir, "weather_messages"))
    main = create_scratch_table(spark, "timely_records")
    late_table = create_scratch_table(spark, "late_records")
    replay(
        lambda options: route_late_records(feed.stream(), main, late_table, options),
        feed,
    )
    return late_table.read().select(
        *LOG_POSITION_SCHEMA.names,
        "city",
        "loaded_time",
        "newest_before",
        "late_seconds",
    )
