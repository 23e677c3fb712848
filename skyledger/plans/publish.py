"""Publish landed weather API responses as messages."""

import logging
from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyledger.feeds.weather import (
    HTTP_OK,
    decode_messages,
    encode_events,
    flatten_responses,
    to_timestamped_documents,
)
from skyledger.schemas import API_RESPONSE_SCHEMA, WEATHER_EVENT_SCHEMA
from skyledger.sources.datasets import read_table
from skyledger.sources.folders import watch_parquet_folder
from skyledger.sources.tables import LoadId
from skyledger.sources.topics import FolderTopic, Topic
from skyledger.streaming.running import for_each_batch, backfill_options
from skyledger.workspace import cached, new_scratch_path

log = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """Counts of published and rejected responses. Timeouts have status ``None``."""

    published: int
    rejected_by_status: dict[int | None, int]


def publish_responses(
    responses: DataFrame, topic: Topic, load_id: LoadId | None = None
) -> PublishReport:
    """Publish one JSON message per valid response and count rejected responses by status.

    Response bodies are parsed only once; the per-status counts scan just the status column.
    """
    with cached(encode_events(flatten_responses(responses))) as messages:
        topic.publish(messages, load_id)
        published = messages.count()
    rejected = dict(responses.groupBy("status_code").count().collect())
    rejected[HTTP_OK] = rejected.get(HTTP_OK, 0) - published
    report = PublishReport(
        published, {status: n for status, n in rejected.items() if n}
    )
    log.info("Published %d messages; rejected by status: %s", *report)
    return report


def publish_new_responses(
    spark: SparkSession, responses_folder: str, topic: Topic, checkpoint: str
) -> PublishReport:
    """Publish the responses that have landed since the last call with this checkpoint."""
    reports: list[PublishReport] = []
    for_each_batch(
        watch_parquet_folder(spark, responses_folder, API_RESPONSE_SCHEMA),
        lambda responses, load_id: reports.append(
            publish_responses(responses, topic, load_id)
        ),
        backfill_options(checkpoint),
    ).awaitTermination()
    rejected = sum(
        (Counter(report.rejected_by_status) for report in reports), Counter()
    )
    return PublishReport(sum(report.published for report in reports), dict(rejected))


def weather_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed responses to a new topic and return the decoded messages."""
    topic = FolderTopic(spark, new_scratch_path(spark, "topic"))
    publish_responses(read_table(spark, data_dir, "api_responses"), topic)
    return decode_messages(topic.read()).select(*WEATHER_EVENT_SCHEMA.names)


def api_document_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful responses as nested documents with an ingestion timestamp."""
    return to_timestamped_documents(read_table(spark, data_dir, "api_responses"))
