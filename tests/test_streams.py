"""Test that streaming results are independent of batching, input order and restarts."""

import time
from datetime import datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.catalog import QUERIES
from skyledger.definitions import get_query_sql
from skyledger.feeds.sensors import HEADER
from skyledger.functions.times import DAY, HOUR, MINUTE
from skyledger.schemas import STATION_REPORT_SCHEMA
from skyledger.sources.merging import MergeOnReadTable
from skyledger.sources.parquet import ParquetTable, by_day
from skyledger.sources.tables import LoadId
from skyledger.sources.topics import FolderTopic
from skyledger.streaming import alerts, dashboard, ingest, live, presence, summaries
from skyledger.streaming.arrivals import LandingRelay
from skyledger.streaming.replay import ReplayFeed
from skyledger.streaming.running import StreamOptions, for_each_batch, backfill_options
from skyledger.workspace import cached, new_scratch_path
from tests.awkward import write_tables
from tests.comparing import assert_same_rows, run_sql, fetch_sql_rows
from tests.helpers import (
    SimulatedFailure,
    row_multiset,
    create_df,
    messages,
    run_ahead,
    encode_weather_message,
)


def scrambled_feed(rows: DataFrame, time_column: str) -> ReplayFeed:
    """Hash rows into two batches that each span the full time range, with an empty one between."""
    bucket = F.pmod(F.xxhash64(*rows.columns), F.lit(2))
    return ReplayFeed([rows.where(bucket == 0), rows.limit(0), rows.where(bucket == 1)])


def replay_with_restarts(start_job, *feeds: ReplayFeed) -> StreamOptions:
    options = backfill_options(new_scratch_path(feeds[0].spark, "checkpoint"))
    for batch_index in range(len(feeds[0].instalments)):
        for feed in feeds:
            feed.deliver(batch_index)
        for attempt in count():
            try:
                start_job(options).awaitTermination()
                break
            except StreamingQueryException as error:
                if "planned outage" not in str(error):
                    raise
        assert attempt > 0
    return options


@pytest.fixture(scope="module")
def rough_results(request):
    """Run the queries, failing each batch once after its writes so it is replayed on restart."""
    original_foreach_batch = DataStreamWriter.foreachBatch
    failed_batches = set()

    def foreach_batch_with_failure(writer: DataStreamWriter, process_batch):
        def process_and_fail_once(batch_df: DataFrame, batch_id: int) -> None:
            process_batch(batch_df, batch_id)
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if (query_id, batch_id) not in failed_batches:
                failed_batches.add((query_id, batch_id))
                raise SimulatedFailure("planned outage")

        return original_foreach_batch(writer, process_and_fail_once)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            DataStreamWriter, "foreachBatch", foreach_batch_with_failure
        )
        for module in (alerts, dashboard, ingest, live, presence, summaries):
            monkeypatch.setattr(module, "feed_by_time", scrambled_feed)
            monkeypatch.setattr(module, "replay", replay_with_restarts)
        with run_ahead(request, QUERIES) as futures:
            for future in futures.values():
                future.exception()
    return futures


@pytest.mark.parametrize("folder", ["awkward_dir"])
@pytest.mark.parametrize(
    "name",
    [
        "stream_wind_alerts",
        "weather_end_to_end",
        "stream_late_messages",
        "stream_sensor_weather_join",
        "stream_station_monthly",
        "stream_api_health",
        "stream_baseline_deviation",
        "stream_message_dedup",
        "stream_sensor_sessions",
        "stream_weather_windows",
        "weather_dashboard_view",
    ],
)
def test_out_of_order_data_and_replayed_batches_do_not_affect_results(
    request, rough_results, name, folder
):
    expected = run_sql(get_query_sql(QUERIES[name]), request.getfixturevalue(folder))
    assert_same_rows(rough_results[name, folder].result(), expected)


def test_starting_offset_applies_only_to_first_run(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    output_dir = f"{tmp_path}/records"
    options = StreamOptions(f"{tmp_path}/checkpoint", interval=None, start="latest")
    for city in ("before the start", "while stopped", None):
        if city:
            topic.publish(
                messages(spark, [encode_weather_message(city, "2025-06-01T00:00:00Z")])
            )
        ingest.store_messages(topic, output_dir, options).awaitTermination()
    assert row_multiset(spark.read.parquet(output_dir).select("city")) == {
        ("while stopped",): 1
    }


def test_store_messages_writes_no_duplicates_after_mid_batch_failure(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    output_dir = f"{tmp_path}/records"
    options = backfill_options(f"{tmp_path}/checkpoint")
    topic.publish(
        messages(spark, [encode_weather_message("Town", "2025-06-01T00:00:00Z")] * 2)
    )
    # Delete these to simulate a crash just before the checkpoint commit, then the sink commit.
    commit_files = ["checkpoint/commits/0", "records/_spark_metadata/0"]
    for missing_count in range(3):
        for commit_file in commit_files[:missing_count]:
            (tmp_path / commit_file).unlink()
        ingest.store_messages(topic, output_dir, options).awaitTermination()
        assert spark.read.parquet(output_dir).count() == 2


DAILY_TIMES = [datetime(2025, 6, 1, 12) + day * DAY for day in range(30)]
LATE_TIMES = [DAILY_TIMES[-1] + MINUTE, datetime(2000, 1, 1)]


def count_replaced_files(
    table, start_query, tmp_path, initial_df: DataFrame, late_df: DataFrame
) -> int:
    """Process two batches and return how many of the table's files the second one replaces."""
    feed = ReplayFeed([initial_df, late_df])
    file_snapshots = []
    for batch_index in range(2):
        feed.deliver(batch_index)
        start_query(
            feed.stream(), backfill_options(f"{tmp_path}/checkpoint")
        ).awaitTermination()
        file_snapshots.append(set(table.read().inputFiles()))
    return len(file_snapshots[0] - file_snapshots[1])


def test_batch_rewrites_only_day_partitions_of_affected_sessions(spark, tmp_path):
    table = presence.session_table(spark, f"{tmp_path}/table")

    def create_readings(times: list[datetime]) -> DataFrame:
        schema = "sensor_id string, timestamp timestamp_ntz, temp_celsius double"
        return create_df(spark, [("Sensor_1", time, 1.0) for time in times], schema)

    def start_query(stream_df: DataFrame, options: StreamOptions):
        return presence.maintain_sessions(stream_df, table, options)

    assert (
        count_replaced_files(
            table,
            start_query,
            tmp_path,
            create_readings(DAILY_TIMES),
            create_readings(LATE_TIMES),
        )
        == 1
    )
    assert row_multiset(table.read().select("readings")) == {(1,): 30, (2,): 1}


@pytest.mark.parametrize(
    ("open_table", "maintain", "replaced"),
    [
        # The high-wind message from 2000 opens an alert that merges with the first stored day's.
        (alerts.alert_table, alerts.maintain_wind_alerts, 2),
        (summaries.window_table, summaries.maintain_windows, 0),
    ],
)
def test_late_messages_do_not_rewrite_other_day_partitions(
    spark, tmp_path, open_table, maintain, replaced
):
    table = open_table(spark, f"{tmp_path}/table")

    def encode_wind_messages(times: list[datetime], speed: int) -> list[bytes]:
        return [
            encode_weather_message("Town", time.isoformat(), wind_speed=speed)
            for time in times
        ]

    def start_query(stream_df: DataFrame, options: StreamOptions):
        return maintain(stream_df, table, options)

    initial_df = messages(
        spark,
        encode_wind_messages(DAILY_TIMES, 20)
        + encode_wind_messages([time + HOUR for time in DAILY_TIMES], 0),
    )
    late_df = messages(spark, encode_wind_messages(LATE_TIMES, 30))
    assert (
        count_replaced_files(table, start_query, tmp_path, initial_df, late_df)
        == replaced
    )


def test_correction_lowers_monthly_total_without_rewriting_other_stations(
    spark, tmp_path
):
    table = summaries.monthly_table(spark, f"{tmp_path}/table")

    def create_reports(
        station_ids: str, precipitation: float, loaded_time: datetime
    ) -> DataFrame:
        rows = [
            (station_id, DAILY_TIMES[0], 1.0, 9.0, 50.0, precipitation, loaded_time)
            for station_id in station_ids
        ]
        return create_df(spark, rows, STATION_REPORT_SCHEMA)

    def start_query(stream_df: DataFrame, options: StreamOptions):
        return summaries.maintain_monthly_totals(stream_df, table, options)

    initial_df = create_reports("ab", 9.0, DAILY_TIMES[1])
    late_df = create_reports("a", 2.0, DAILY_TIMES[9])
    assert count_replaced_files(table, start_query, tmp_path, initial_df, late_df) == 0
    assert dict(table.read()["station_id", "total_precipitation"].collect()) == {
        "a": 2.0,
        "b": 9.0,
    }
    assert table.parts.count() == 3


def test_partial_totals_are_compacted_after_many_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("skyledger.sources.merging.APPENDS_PER_COMPACTION", 3)
    partials_table = ParquetTable(spark, str(tmp_path), None, by_day("time"))
    table = MergeOnReadTable(
        partials_table, lambda df: df.groupBy("time").agg(F.sum("calls").alias("calls"))
    )
    single_call_df = create_df(
        spark, [(DAILY_TIMES[0], 1)], "time timestamp_ntz, calls long"
    )
    for batch_id in (0, 1, 2, 2, 3):
        table.add(single_call_df, LoadId("job", batch_id))
    assert (table.read().first().calls, table.parts.count()) == (4, 2)


def test_partition_count_adapts_to_batch_size_without_affecting_caller_session(
    spark, tmp_path
):
    feed = ReplayFeed([spark.range(9)])
    partition_counts = []
    feed.deliver(0)

    def record_partition_count(batch_df: DataFrame, _) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            partition_counts.append(
                len(row_multiset(distinct_df.select(F.spark_partition_id())))
            )

    for_each_batch(
        feed.stream(), record_partition_count, backfill_options(str(tmp_path))
    ).awaitTermination()
    record_partition_count(spark.read.parquet(f"{feed.folder}/0"), None)
    assert partition_counts == [1, 3]


def test_closed_hourly_windows_include_all_on_time_messages(spark, data_dir):
    hourly_sql = """
        SELECT city, date_trunc('hour', loaded_time) AS hour_start,
            count(*) FILTER (loaded_time > newest_so_far - INTERVAL 2 HOURS), count(*),
            max(wind_speed), hour_start + INTERVAL 3 HOURS < max(max(loaded_time)) OVER ()
        FROM (
            SELECT *, max(loaded_time) OVER (ORDER BY msg_time) AS newest_so_far
            FROM @usable_messages
        )
        GROUP BY city, hour_start
    """
    rows = summaries.stream_hourly_append(spark, data_dir).collect()
    rows_by_window = {(row.city, row.hour_start): row for row in rows}
    assert len(rows_by_window) == len(rows)
    for (
        city,
        hour_start,
        on_time_count,
        total_count,
        max_wind_speed,
        is_closed,
    ) in fetch_sql_rows(hourly_sql, data_dir):
        if is_closed or (city, hour_start) in rows_by_window:
            *_, actual_count, wind_speed = rows_by_window.pop(
                (city, hour_start), (0, None)
            )
            assert on_time_count <= actual_count <= total_count
            assert actual_count < total_count or wind_speed == max_wind_speed
    assert not rows_by_window


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("stream_weather_windows", 12),
        ("stream_message_dedup", 3),
        ("stream_wind_alerts", 1),
    ],
)
def test_streams_handle_extreme_timestamps(spark, tmp_path, name, rows):
    times = [
        "0001-01-01T00:00:00Z",
        "2025-06-01T00:00:00Z",
        "9999-12-31T23:59:59-05:00",
    ]
    messages_df = messages(
        spark, [encode_weather_message("Town", time, wind_speed=20) for time in times]
    )
    data_dir = write_tables(tmp_path, {"weather_messages": messages_df.collect()})
    assert QUERIES[name](spark, data_dir).count() == rows


def test_inactivity_alarm_fires_on_processing_time_and_clears_on_new_data(
    spark, tmp_path
):
    landing = tmp_path / "landing"
    output_dir = f"{tmp_path}/alarms"
    landing.mkdir()
    arrivals = LandingRelay(spark, str(landing), f"{tmp_path}/arrivals")
    options = StreamOptions(f"{tmp_path}/checkpoint", "200 milliseconds")

    def land_file_and_await_event(name: str, event_filter: str) -> None:
        (tmp_path / name).write_text(f"{HEADER}\nSensor_1,Town,,1,2,3\n")
        (tmp_path / name).rename(landing / name)
        arrivals.relay(interval=None)
        deadline = time.monotonic() + 120
        while (
            not spark.read.schema(presence.ALARM_EVENT_SCHEMA)
            .parquet(output_dir)
            .where(event_filter)
            .count()
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)

    query = presence.monitor_inactivity(
        arrivals.stream(), output_dir, options, timedelta(seconds=1)
    )
    try:
        land_file_and_await_event(
            "first.csv", "sensor_id = 'Sensor_1' AND event = 'raised'"
        )
        land_file_and_await_event(
            "second.csv", "sensor_id = 'Sensor_1' AND event = 'cleared'"
        )
    finally:
        query.stop()
