"""Sensor presence tracking: sessionization of readings and inactivity alarms."""

from collections.abc import Iterator
from datetime import timedelta
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skyledger.feeds.sensors import (
    is_data_line,
    split_lines,
    filter_loadable_files,
    sensor_of,
)
from skyledger.functions.times import (
    DAY,
    MICROSECOND,
    MINUTE,
    from_epoch_micros,
    to_slot_index,
    to_epoch_micros,
    to_instant,
)
from skyledger.operators.filters import all_not_null, prune_intervals_to_days
from skyledger.operators.runs import merge_intervals
from skyledger.schemas import LONG, TEXT, TIME, record
from skyledger.sources.datasets import read_table
from skyledger.sources.parquet import ParquetTable, by_day
from skyledger.sources.tables import LoadId
from skyledger.streaming.replay import feed_by_time, replay
from skyledger.streaming.running import StreamOptions, append_to_folder, for_each_batch
from skyledger.workspace import cached, new_scratch_path

SESSION_SCHEMA = record(
    sensor_id=TEXT, started_at=TIME, ended_at=TIME, readings=LONG, blank_readings=LONG
)
ALARM_EVENT_SCHEMA = record(
    sensor_id=TEXT, event=TEXT, last_arrival=TIME, event_time=TIME
)


def session_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the target table for :func:`maintain_sessions`."""
    return ParquetTable(spark, folder, SESSION_SCHEMA, by_day("ended_at"))


def maintain_sessions(
    readings: DataFrame,
    sessions: ParquetTable,
    options: StreamOptions,
    max_gap: timedelta = 30 * MINUTE,
) -> StreamingQuery:
    """Incrementally sessionize each sensor's readings. A late reading may merge two sessions.

    Spark's ``session_window`` needs a watermark, which drops late rows, and sorts all readings of a
    sensor in one task. Instead, each batch is reduced to intervals and merged with stored sessions
    within ``max_gap``. Only the end-date partitions of those sessions are rewritten.
    """

    def merge_sessions(intervals: DataFrame) -> DataFrame:
        aggregations = {"readings": F.sum, "blank_readings": F.sum}
        return merge_intervals(intervals, ["sensor_id"], max_gap, aggregations)

    def find_affected_sessions(new_sessions: DataFrame) -> DataFrame:
        start = F.col("started_at") - F.lit(max_gap)
        end = F.col("ended_at") + F.lit(max_gap)
        days = new_sessions.select(
            F.explode(F.sequence(to_slot_index(start, DAY), to_slot_index(end, DAY)))
        )
        padded_intervals = new_sessions.select("sensor_id", start, end).toDF(
            "sensor", "first", "last"
        )
        overlaps = F.expr(
            "sensor_id = sensor AND ended_at >= first AND started_at <= last"
        )
        candidates = prune_intervals_to_days(
            sessions.read(), days, "started_at", "ended_at"
        )
        return candidates.join(padded_intervals, overlaps, "left_semi")

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        with cached(merge_sessions(batch)) as new_sessions:
            days = (
                sessions.partitions_of(find_affected_sessions(new_sessions))
                if sessions.version
                else []
            )
            merged = (
                merge_sessions(sessions.read(days).unionByName(new_sessions))
                if days
                else new_sessions
            )
            sessions.rewrite(days, merged, load)

    point_intervals = readings.where(all_not_null("sensor_id", "timestamp")).select(
        "sensor_id",
        F.col("timestamp").alias("started_at"),
        F.col("timestamp").alias("ended_at"),
        F.lit(1).alias("readings"),
        F.col("temp_celsius").isNull().cast("int").alias("blank_readings"),
    )
    return for_each_batch(point_intervals, process_batch, options)


def monitor_inactivity(
    files: DataFrame,
    folder: str,
    options: StreamOptions,
    inactivity_timeout: timedelta = 10 * MINUTE,
    clock: Literal["wall", "landing"] = "wall",
) -> StreamingQuery:
    """Emit ``raised`` when a sensor becomes inactive and ``cleared`` when it reappears.

    A sensor is inactive once it has not appeared in any file for ``inactivity_timeout``. The
    ``wall`` clock uses processing time, so timeouts fire even when no data arrives. The ``landing``
    clock, for backfills, uses landing time as event time. With either clock, gaps entirely within
    a backlog are reported retroactively. The state is one timestamp and one flag per sensor.
    """
    lines = F.filter(split_lines(F.col("content")), is_data_line)
    sensor_ids = F.transform(lines, sensor_of)
    # Deduplicate to one arrival per file and sensor, so a high-volume sensor is not a hot key.
    arrivals = filter_loadable_files(files).select(
        F.explode(F.array_compact(F.array_distinct(sensor_ids))).alias("sensor_id"),
        to_epoch_micros(F.col("landed_at")).alias("micros"),
        to_instant(F.col("landed_at")).alias("instant"),
    )
    timeout_conf = GroupStateTimeout.ProcessingTimeTimeout
    if clock == "landing":
        arrivals = arrivals.withWatermark("instant", "0 seconds")
        timeout_conf = GroupStateTimeout.EventTimeTimeout
    events = arrivals.groupBy("sensor_id").applyInPandasWithState(
        _make_inactivity_tracker(
            inactivity_timeout // MICROSECOND, on_wall_clock=clock == "wall"
        ),
        record(sensor_id=TEXT, event=TEXT, last_arrival=LONG, event_time=LONG),
        "last_arrival long, alarmed boolean",
        "append",
        timeout_conf,
    )
    time_cols = {
        name: from_epoch_micros(F.col(name)) for name in ("last_arrival", "event_time")
    }
    return append_to_folder(events.withColumns(time_cols), folder, options)


def pair_alarm_events(events: DataFrame) -> DataFrame:
    """Return one row per alarm with ``raised_at`` and ``cleared_at`` (null while active)."""
    time_cols = [
        F.max(F.when(F.col("event") == event, F.col("event_time"))).alias(f"{event}_at")
        for event in ("raised", "cleared")
    ]
    return events.groupBy("sensor_id", "last_arrival").agg(*time_cols)


def stream_sensor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the readings and return each sensor's sessions. Gaps between them are outages."""
    readings = read_table(spark, data_dir, "sensor_readings")
    feed = feed_by_time(
        readings.select("sensor_id", "timestamp", "temp_celsius"), "timestamp"
    )
    sessions = session_table(spark, new_scratch_path(spark, "sensor_sessions"))
    replay(lambda options: maintain_sessions(feed.stream(), sessions, options), feed)
    return sessions.read()


def stream_silent_sensor_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files and return the alarms raised after ten minutes of inactivity."""
    feed = feed_by_time(read_table(spark, data_dir, "sensor_files"), "landed_at")
    folder = new_scratch_path(spark, "alarm_events")
    replay(
        lambda options: monitor_inactivity(
            feed.stream(), folder, options, clock="landing"
        ),
        feed,
    )
    return pair_alarm_events(spark.read.schema(ALARM_EVENT_SCHEMA).parquet(folder))


def _make_inactivity_tracker(timeout_micros: int, on_wall_clock: bool):
    columns = ALARM_EVENT_SCHEMA.names

    def update_state(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState):
        last_arrival, alarm_active = state.getOption or (None, False)
        if state.hasTimedOut:
            now_micros = state.getCurrentProcessingTimeMs() * 1000
            events = [
                (
                    "raised",
                    last_arrival,
                    now_micros if on_wall_clock else last_arrival + timeout_micros,
                )
            ]
            state.update((last_arrival, True))
        else:
            events = []
            arrivals = np.unique(
                np.concatenate([batch["micros"].unique() for batch in batches])
            )
            for arrival in arrivals.tolist():
                if (
                    last_arrival is not None
                    and not alarm_active
                    and arrival - last_arrival > timeout_micros
                ):
                    events.append(
                        ("raised", last_arrival, last_arrival + timeout_micros)
                    )
                    alarm_active = True
                if alarm_active:
                    events.append(("cleared", last_arrival, arrival))
                last_arrival = (
                    arrival if last_arrival is None else max(last_arrival, arrival)
                )
                alarm_active = False
            state.update((last_arrival, False))
            if on_wall_clock:
                state.setTimeoutDuration(timeout_micros // 1000)
            else:
                deadline_ms = (last_arrival + timeout_micros) // 1000
                state.setTimeoutTimestamp(
                    max(deadline_ms, state.getCurrentWatermarkMs())
                )
        if events:
            yield pd.DataFrame([(*key, *event) for event in events], columns=columns)

    return update_state
