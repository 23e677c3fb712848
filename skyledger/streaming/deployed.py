"""Streaming jobs that derive tables from the live feeds, configured from deployment settings."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.sensors import parse_landed_files
from skyledger.schemas import API_RESPONSE_SCHEMA, STATION_REPORT_SCHEMA
from skyledger.settings import Settings
from skyledger.sources.folders import watch_parquet_folder
from skyledger.sources.parquet import ParquetTable, Partitioning, by_day
from skyledger.streaming import alerts, ingest, presence, summaries
from skyledger.streaming.arrivals import LandingRelay
from skyledger.streaming.running import (
    DEFAULT_INTERVAL,
    StreamingQueryGroup,
    StreamOptions,
)
from skyledger.workspace import materialize


@dataclass(frozen=True)
class _JobContext:
    """Sources, checkpoint and output location for a named streaming job."""

    settings: Settings
    name: str

    @property
    def options(self) -> StreamOptions:
        return self.settings.stream(self.name)

    @property
    def folder(self) -> str:
        return self.settings.view_folder(self.name)

    @property
    def place(self) -> tuple[SparkSession, str]:
        return self.settings.spark, self.folder

    def table(
        self, partitioning: Partitioning | None = None, suffix: str = ""
    ) -> ParquetTable:
        return ParquetTable(
            self.settings.spark, self.folder + suffix, partitioning=partitioning
        )

    def messages(self) -> DataFrame:
        return self.settings.topic().watch(self.options.start, self.options.checkpoint)

    def on_files(
        self,
        start_query: Callable[[DataFrame, StreamOptions], StreamingQuery],
        default_interval: str = DEFAULT_INTERVAL,
    ) -> StreamingQueryGroup:
        """Start a streaming query over the landed files, along with the relay that feeds it."""
        options = self.settings.stream(self.name, default_interval)
        landing_folder = self.settings.text("LANDING_DIR")
        state_folder = f"{options.checkpoint}/arrivals"
        landing_relay = LandingRelay(self.settings.spark, landing_folder, state_folder)
        return StreamingQueryGroup(
            [
                landing_relay.relay(options.interval),
                start_query(landing_relay.stream(), options),
            ]
        )


def _start_distinct_records(job: _JobContext) -> StreamingQuery:
    return ingest.store_deduplicated(
        job.messages(), job.table(by_day("loaded_time")), job.options
    )


def _start_timely_records(job: _JobContext) -> StreamingQuery:
    return ingest.route_late_records(
        job.messages(), job.table(), job.table(suffix="_late"), job.options
    )


def _start_closed_hours(job: _JobContext) -> StreamingQuery:
    return summaries.append_closed_hours(job.messages(), job.folder, job.options)


def _start_weather_windows(job: _JobContext) -> StreamingQuery:
    table = summaries.window_table(*job.place)
    return summaries.maintain_windows(job.messages(), table, job.options)


def _start_wind_alerts(job: _JobContext) -> StreamingQuery:
    table = alerts.alert_table(*job.place)
    return alerts.maintain_wind_alerts(job.messages(), table, job.options)


def _start_deviations(job: _JobContext) -> StreamingQuery:
    baselines = materialize(
        alerts.compute_hourly_baselines(job.settings.history().read())
    )
    return alerts.flag_deviations(job.messages(), baselines, job.table(), job.options)


def _start_sensor_comparison(job: _JobContext) -> StreamingQueryGroup:
    def start_query(files: DataFrame, options: StreamOptions) -> StreamingQuery:
        table = summaries.comparison_table(*job.place)
        return summaries.maintain_comparison(
            parse_landed_files(files), job.messages(), table, options
        )

    return job.on_files(start_query)


def _start_sensor_sessions(job: _JobContext) -> StreamingQueryGroup:
    def start_query(files: DataFrame, options: StreamOptions) -> StreamingQuery:
        table = presence.session_table(*job.place)
        return presence.maintain_sessions(parse_landed_files(files), table, options)

    return job.on_files(start_query)


def _start_sensor_alarms(job: _JobContext) -> StreamingQueryGroup:
    """Start the sensor inactivity monitor.

    Processing-time timeouts need a long-running query, so one-off runs use landing times instead.
    """

    def start_query(files: DataFrame, options: StreamOptions) -> StreamingQuery:
        clock = "wall" if options.interval else "landing"
        return presence.monitor_inactivity(files, job.folder, options, clock=clock)

    return job.on_files(start_query, default_interval="10 seconds")


def _start_service_health(job: _JobContext) -> StreamingQuery:
    folder = job.settings.text("RESPONSES_DIR")
    responses = watch_parquet_folder(job.settings.spark, folder, API_RESPONSE_SCHEMA)
    table = summaries.health_table(*job.place)
    return summaries.maintain_service_health(responses, table, job.options)


def _start_station_months(job: _JobContext) -> StreamingQuery:
    folder = job.settings.text("REPORTS_DIR")
    table = summaries.monthly_table(*job.place)
    reports = watch_parquet_folder(job.settings.spark, folder, STATION_REPORT_SCHEMA)
    return summaries.maintain_monthly_totals(reports, table, job.options)


STREAMS: dict[str, Callable[[_JobContext], StreamingQuery | StreamingQueryGroup]] = {
    "distinct_records": _start_distinct_records,
    "timely_records": _start_timely_records,
    "closed_hours": _start_closed_hours,
    "weather_windows": _start_weather_windows,
    "wind_alerts": _start_wind_alerts,
    "deviations": _start_deviations,
    "sensor_comparison": _start_sensor_comparison,
    "sensor_sessions": _start_sensor_sessions,
    "sensor_alarms": _start_sensor_alarms,
    "service_health": _start_service_health,
    "station_months": _start_station_months,
}
_MERGE_ON_READ_VIEWS = {
    "weather_windows": summaries.window_table,
    "sensor_comparison": summaries.comparison_table,
    "service_health": summaries.health_table,
    "station_months": summaries.monthly_table,
}
_APPEND_ONLY_VIEWS = {"closed_hours", "sensor_alarms"}


def start_stream(settings: Settings, name: str) -> StreamingQuery | StreamingQueryGroup:
    """Start a job from :data:`STREAMS`, writing to the ``name`` subfolder of the view folder."""
    return STREAMS[name](_JobContext(settings, name))


def read_view(settings: Settings, name: str) -> DataFrame:
    """Read the current rows of a table in the view folder, merging any partial aggregates."""
    spark, folder = _JobContext(settings, name).place
    if name in _MERGE_ON_READ_VIEWS:
        return _MERGE_ON_READ_VIEWS[name](spark, folder).read()
    return (
        spark.read.parquet(folder)
        if name in _APPEND_ONLY_VIEWS
        else ParquetTable(spark, folder).read()
    )
