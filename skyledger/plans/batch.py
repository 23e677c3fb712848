"""Batch entry point that loads station and sensor data into relational and warehouse targets."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import ZONE_OFFSET
from skyledger.plans.landing import utc_now
from skyledger.plans.marks import HighWaterMark
from skyledger.plans.sensor_load import SensorLoad
from skyledger.plans.station_load import StationLoad
from skyledger.schemas import (
    WATERMARK_SCHEMA,
    LONG,
    SENSOR_READING_SCHEMA,
    STATION_REPORT_SCHEMA,
    TEXT,
    TIME,
    record,
)
from skyledger.sources.outbox import Journal
from skyledger.sources.tables import TableStore
from skyledger.workspace import create_small_df

AUDIT_SCHEMA = record(
    target=TEXT, rows_before=LONG, rows_appended=LONG, rows_after=LONG, mark_after=TIME
)


@dataclass(frozen=True)
class BatchSettings:
    """Connections and folders for a batch run. All folders must be on shared storage."""

    relational: TableStore
    warehouse: TableStore
    landing_folder: str
    archive_folder: str
    state_folder: str
    zone_offset: timedelta = ZONE_OFFSET
    clock: Callable[[], datetime] = utc_now

    def sensor_load(self, spark: SparkSession) -> SensorLoad:
        """Create the sensor load, whose manifest can be queried between runs."""
        folders = (
            self.landing_folder,
            self.archive_folder,
            f"{self.state_folder}/sensors",
        )
        return SensorLoad(spark, *folders, self.clock)


def run_batch(spark: SparkSession, settings: BatchSettings) -> DataFrame:
    """Load new station reports and sensor files into all four targets and return the audit report.

    The high-water mark advances and files are archived only after every target has been written.
    If the run fails before then, calling this again resumes it, and the audit covers both attempts.
    """
    relational = settings.relational
    warehouse = settings.warehouse
    state_folder = settings.state_folder
    tracker = relational.table("load_time_tracker", WATERMARK_SCHEMA)
    watermark = HighWaterMark(spark, tracker, settings.zone_offset)
    source = relational.table("station_data", STATION_REPORT_SCHEMA)
    station_load = StationLoad(spark, source, watermark, f"{state_folder}/stations")
    sensor_load = settings.sensor_load(spark)
    targets = {
        name: (load, store.table(name, schema))
        for name, load, store, schema in [
            ("final_station", station_load, relational, STATION_REPORT_SCHEMA),
            ("final_sensor", sensor_load, relational, SENSOR_READING_SCHEMA),
            ("weather_station_data", station_load, warehouse, STATION_REPORT_SCHEMA),
            ("sensor_data", sensor_load, warehouse, SENSOR_READING_SCHEMA),
        ]
    }

    def count_target_rows() -> dict[str, int]:
        return {name: table.count() for name, (_, table) in targets.items()}

    journal = Journal(spark, f"{state_folder}/runs")
    (run,) = journal.unfinished() or [journal.open(sizes=count_target_rows())]
    for load in (station_load, sensor_load):
        load.stage()
        load.report()
    for load, table in targets.values():
        load.deliver(table)
    station_load.finish()
    sensor_load.finish()

    before = run.notes["sizes"]
    after = count_target_rows()
    watermarks = {station_load: watermark.read()}
    journal.finish(run)
    audit_rows = [
        (
            name,
            before[name],
            after[name] - before[name],
            after[name],
            watermarks.get(load),
        )
        for name, (load, _) in targets.items()
    ]
    return create_small_df(spark, audit_rows, AUDIT_SCHEMA)
