"""Tests for weather publishing and maintenance of the history table and data mart."""

import json
from collections import Counter
from datetime import date, datetime
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from skyledger.feeds.weather import (
    decode_messages,
    flatten_responses,
    to_timestamped_documents,
)
from skyledger.plans import weather_maintenance as maintenance
from skyledger.plans.mart import overwrite_days
from skyledger.plans.publish import publish_responses
from skyledger.quality.messages import quarantine_messages
from skyledger.quality.redrive import redrive_messages
from skyledger.quality.responses import find_rejected_responses
from skyledger.schemas import API_RESPONSE_SCHEMA, MESSAGE_SCHEMA, WEATHER_EVENT_SCHEMA
from skyledger.sources.datasets import copy_table, create_scratch_table, read_table
from skyledger.sources.parquet import by_day, by_month
from skyledger.sources.tables import LoadId
from skyledger.sources.topics import FolderTopic, KafkaTopic, from_kafka_records
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import (
    row_multiset,
    create_df,
    messages,
    outage,
    encode_weather_message,
)


def test_every_response_is_published_or_reported_as_rejected(
    spark, awkward_dir, tmp_path
):
    responses_df = read_table(spark, awkward_dir, "api_responses")
    topic = FolderTopic(spark, str(tmp_path))
    report = publish_responses(responses_df, topic)
    published = topic.read().collect()
    assert len(published) == report.published > 0
    assert all(
        list(json.loads(message.value)) == WEATHER_EVENT_SCHEMA.names
        for message in published
    )
    rejected_counts = Counter(
        row.status_code for row in find_rejected_responses(responses_df).collect()
    )
    assert report.rejected_by_status == rejected_counts
    assert report.published + rejected_counts.total() == responses_df.count()


def test_malformed_weather_element_is_nulled_without_affecting_others(spark):
    bodies = [
        '{"weather":[{"description":"x"},5]}',
        '{"weather":[5,{"description":"y"}],"name":"A"}',
    ]
    rows = [(i, datetime(2025, 6, 1), None, 200, body) for i, body in enumerate(bodies)]
    responses_df = create_df(spark, rows, API_RESPONSE_SCHEMA)
    documents = to_timestamped_documents(responses_df).orderBy("response_id").collect()
    assert [row.document.weather for row in documents] == [
        [("x",), None],
        [None, ("y",)],
    ]
    events_df = flatten_responses(responses_df).select("city", "weather_description")
    assert set(row_multiset(events_df)) == {(None, "x"), ("A", None)}


def test_decode_parses_timestamps_without_seconds(spark):
    timestamps = ["2025-06-10T22:43Z", "2025-06-10T22:43", "2025-06-11T04:13+05:30"]
    decoded_df = decode_messages(
        messages(spark, [encode_weather_message("Town", ts) for ts in timestamps])
    )
    assert row_multiset(decoded_df.select("loaded_time")) == {
        (datetime(2025, 6, 10, 22, 43),): 3
    }


def test_redrive_repairs_format_errors_and_is_idempotent(spark):
    # Synthetic messages, each deliberately malformed.
    ts = "2025-06-10T22:43:00Z"
    cases = {
        encode_weather_message('["A"]', ts, humidity="40.5", pressure=-1012.5): (
            None,
            '["A"]',
            41,
            -1013,
        ),
        encode_weather_message("B", ts, temperature="2.9e2", PRESSURE=1e3): (
            None,
            "B",
            None,
            1000,
        ),
        encode_weather_message("C", ts).replace(b"city", b"City"): (
            None,
            "C",
            None,
            None,
        ),
        encode_weather_message("D", ts, CITY="D").replace(b"city", b"City"): (
            "no_city",
            None,
            None,
            None,
        ),
        encode_weather_message(None, ts, City="E"): ("no_city", None, None, None),
        encode_weather_message("F", ts, humidity=" 40"): ("bad_type", None, None, None),
        encode_weather_message("G", ts, pressure=3e9): ("bad_type", None, None, None),
        encode_weather_message("H", "soon", humidity=4.0): (
            "bad_time",
            None,
            None,
            None,
        ),
        b"[]": ("not_object", None, None, None),
        b"": ("empty", None, None, None),
    }
    clean = create_scratch_table(spark, "clean")
    quarantine = create_scratch_table(spark, "quarantine")
    quarantine_messages(messages(spark, cases), clean, quarantine)
    with outage(quarantine, "replace"):
        redrive_messages(quarantine, clean)
    results_df = redrive_messages(quarantine, clean).orderBy("msg_offset")
    actual = results_df.select(
        "remaining_reason", "city", "humidity", "pressure"
    ).collect()
    assert actual == list(cases.values())
    assert (
        redrive_messages(quarantine, clean).count() == len(cases) - clean.count() == 7
    )
    assert {row.value for row in quarantine.read().collect()} == set(list(cases)[3:])


def test_retention_does_not_rewrite_recent_partitions(spark, sample_dir):
    history = create_scratch_table(spark, "history", by_day("loaded_time"))
    history.append(read_table(spark, sample_dir, "weather_history").dropna())
    recent_files = history.read(
        [day for day in history.partitions() if day >= "2025-06-10"]
    ).inputFiles()
    output_tables = create_scratch_table(spark, "hourly"), create_scratch_table(
        spark, "quarantine"
    )
    maintenance.downsample_history(history, *output_tables, datetime(2025, 6, 10))
    assert set(history.read().inputFiles()) == set(recent_files)


def test_folder_topic_assigns_unique_offsets_and_skips_duplicate_loads(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    for batch_id in (0, 0, 1):
        topic.publish(
            messages(spark, [bytes([batch_id])] * 2).coalesce(1),
            LoadId("job", batch_id),
        )
    published = topic.read().orderBy("msg_offset").collect()
    assert [message.value[0] for message in published] == [0, 0, 1, 1]
    assert len({message.msg_offset for message in published}) == 4


def test_kafka_topic_passes_options_to_connector(spark):
    session = MagicMock()
    reader = session.readStream.format.return_value
    reader.options.return_value = reader
    KafkaTopic(session, "host:9092", "weather", {"minPartitions": "64"}).watch(
        "latest", "unused"
    )
    session.readStream.format.assert_called_once_with("kafka")
    assert {
        k: v for call in reader.options.call_args_list for k, v in call.kwargs.items()
    } == {
        "kafka.bootstrap.servers": "host:9092",
        "minPartitions": "64",
        "subscribe": "weather",
        "startingOffsets": "latest",
    }


def test_kafka_records_convert_to_messages_with_utc_timestamps(spark):
    records_df = spark.sql(
        "SELECT 3 AS partition, 7L AS offset, timestamp_seconds(60) AS timestamp, X'7B' AS value"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    assert row_multiset(messages_df) == {(3, 7, datetime(1970, 1, 1, 0, 1), b"{"): 1}


def test_quarantine_preserves_raw_payloads_and_drops_no_messages(spark, awkward_dir):
    messages_df = read_table(spark, awkward_dir, "weather_messages")
    clean = create_scratch_table(spark, "clean")
    quarantine = create_scratch_table(spark, "quarantine")
    quarantine_messages(messages_df, clean, quarantine)
    invalid_df = messages_df.join(
        clean.read(), ["msg_partition", "msg_offset"], "left_anti"
    )
    assert row_multiset(quarantine.read().drop("reason")) == row_multiset(invalid_df)
    assert clean.count() + quarantine.count() == messages_df.count()


def test_backfill_is_idempotent(spark, awkward_dir):
    history = copy_table(spark, awkward_dir, "weather_history")
    messages_df = read_table(spark, awkward_dir, "weather_messages")
    initial_rows = row_multiset(history.read())
    inserted_rows = row_multiset(maintenance.backfill_history(messages_df, history))
    assert inserted_rows
    assert maintenance.backfill_history(messages_df, history).isEmpty()
    assert row_multiset(history.read()) == initial_rows + inserted_rows


def test_compaction_reports_daily_stats(spark, data_dir):
    expected_sql = """
        SELECT loaded_time::DATE AS day, count(*) AS row_count,
            count(DISTINCT weather_history) AS distinct_rows, count(DISTINCT city) AS cities,
            min(loaded_time) AS first_time, max(loaded_time) AS last_time, 1::BIGINT AS files
        FROM weather_history
        GROUP BY ALL
    """
    stats_df = maintenance.weather_compaction(spark, data_dir)
    assert_same_rows(stats_df.toArrow(), run_sql(expected_sql, data_dir))


def test_compaction_preserves_rows_and_aborts_on_data_loss(
    spark, awkward_dir, monkeypatch
):
    history_df = read_table(spark, awkward_dir, "weather_history")
    table = create_scratch_table(spark, "by_day", by_day("loaded_time"))
    maintenance.compact_days(history_df, table)
    maintenance.compact_days(table.read([date(2025, 3, 9)]), table)

    original_write = table._write
    monkeypatch.setattr(table, "_write", lambda df: original_write(df.distinct()))
    with pytest.raises(RuntimeError, match="old layout stays"):
        maintenance.compact_days(table.read(), table)
    assert row_multiset(table.read()) == row_multiset(history_df)


def test_retention_rerun_after_failure_does_not_double_count(spark, awkward_dir):
    history = copy_table(spark, awkward_dir, "weather_history")
    hourly = create_scratch_table(spark, "hourly")
    quarantine = create_scratch_table(spark, "quarantine")
    initial_count = history.count()
    cutoff = datetime(2025, 3, 9, 10, 30)
    with outage(history, "revise"):
        maintenance.downsample_history(history, hourly, quarantine, cutoff)
    assert history.count() == initial_count
    for rerun_cutoff in (datetime(2025, 3, 9, 12), cutoff, datetime(2025, 6, 13)):
        maintenance.downsample_history(history, hourly, quarantine, rerun_cutoff)
        tiers_df = maintenance.union_history_tiers(history.read(), hourly.read())
        assert (
            tiers_df.agg(F.sum("records")).first()[0] + quarantine.count()
            == initial_count
        )
    assert set(
        row_multiset(
            tiers_df.where("tier = 'hourly'").select("city", "period_start")
        ).values()
    ) == {1}


def test_mart_rerun_overwrites_only_days_in_input(spark):
    schema = "site string, day date"
    mart = create_scratch_table(spark, "mart", by_month("day"))
    day1, day2 = date(2025, 6, 1), date(2025, 6, 2)
    overwrite_days(
        mart, create_df(spark, [("a", day1), ("a", day2), ("gone", day2)], schema)
    )
    overwrite_days(mart, create_df(spark, [("a", day2), ("new", day2)], schema))
    assert row_multiset(mart.read()) == Counter(
        [("a", day1), ("a", day2), ("new", day2)]
    )
