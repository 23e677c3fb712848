"""End-to-end live pipeline: publish API responses, store records and track the latest per city."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.weather import decode_messages, encode_events, flatten_responses
from skyledger.operators.joins import join_null_safe
from skyledger.schemas import WEATHER_RECORD_SCHEMA
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.tables import LoadId
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.dashboard import upsert_latest_records
from skyledger.streaming.ingest import store_messages
from skyledger.streaming.replay import feed_by_time, replay
from skyledger.streaming.running import (
    StreamingQueryGroup,
    StreamOptions,
    for_each_batch,
)
from skyledger.workspace import new_scratch_path


def publish_continuously(
    responses: DataFrame, topic: Topic, options: StreamOptions
) -> StreamingQuery:
    """Publish each valid response as a JSON message as soon as it lands."""
    return for_each_batch(
        encode_events(flatten_responses(responses)), topic.publish, options
    )


def maintain_latest_records(
    topic: Topic, newest: ParquetTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain a table with the latest record for each city.

    Offsets depend on the publisher's batch boundaries, so ties are broken by column values instead.
    """

    def upsert_batch(records: DataFrame, load: LoadId) -> None:
        upsert_latest_records(
            newest, records, ["temperature", "latitude", "longitude"], load
        )

    messages = topic.watch(options.start, options.checkpoint)
    return for_each_batch(decode_messages(messages), upsert_batch, options)


def start_live_pipeline(
    responses: DataFrame,
    topic: Topic,
    records_folder: str,
    newest: ParquetTable,
    options: StreamOptions,
) -> StreamingQueryGroup:
    """Start the publisher and its two consumers, each with its own checkpoint.

    The consumers start from the earliest offset so they cannot miss the first messages. In a
    one-off run (no trigger interval), they start only after the publisher has finished.
    """
    publisher_query = publish_continuously(
        responses, topic, options.for_part("publisher")
    )
    if options.interval is None:
        publisher_query.awaitTermination()
    consumer_options = replace(options, start="earliest")
    store_query = store_messages(
        topic, records_folder, consumer_options.for_part("store")
    )
    view_query = maintain_latest_records(
        topic, newest, consumer_options.for_part("view")
    )
    return StreamingQueryGroup([publisher_query, store_query, view_query])


def reconcile_cities(
    messages: DataFrame, stored: DataFrame, newest: DataFrame
) -> DataFrame:
    """Return published and stored counts, the stored time range and the latest values per city."""
    published_counts = (
        decode_messages(messages).groupBy("city").agg(F.count("*").alias("published"))
    )
    stored_stats = stored.groupBy("city").agg(
        F.count("*").alias("stored"),
        F.min("loaded_time").alias("first_time"),
        F.max("loaded_time").alias("last_time"),
    )
    latest_values = newest.select(
        "city",
        "temperature",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
    )
    city_stats = join_null_safe(
        published_counts, stored_stats, ["city"], "left"
    ).fillna({"stored": 0})
    return join_null_safe(city_stats, latest_values, ["city"], "left")


def weather_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed responses through the live pipeline and reconcile its outputs per city."""
    feed = feed_by_time(read_table(spark, data_dir, "api_responses"), "fetched_at")
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    folder = new_scratch_path(spark, "weather_records")
    newest = create_scratch_table(spark, "newest_records")
    replay(
        lambda options: start_live_pipeline(
            feed.stream(), topic, folder, newest, options
        ),
        feed,
    )
    stored = spark.read.schema(WEATHER_RECORD_SCHEMA).parquet(folder)
    return reconcile_cities(topic.read(), stored, newest.read())
