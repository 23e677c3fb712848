"""Incremental load of station reports from the relational source."""

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.stations import get_latest_reports
from skyledger.functions.times import timestamp_ntz_literal, shift
from skyledger.plans.marks import HighWaterMark
from skyledger.plans.staged import StagedLoad
from skyledger.schemas import STATION_REPORT_SCHEMA
from skyledger.sources.datasets import copy_table, new_database
from skyledger.sources.outbox import JournalEntry
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.tables import Table
from skyledger.workspace import new_scratch_path


class StationRun(NamedTuple):
    """Run log entry with the row counts and resulting watermark of one load."""

    extracted: int
    appended: int
    mark_after: datetime | None


class StationLoad(StagedLoad):
    """Loads the latest report per station and date after the watermark, then advances it.

    The new watermark is the maximum load time in the snapshot, so rows that arrive in the source
    during a run are left for the next one.
    """

    subject = "station"

    def __init__(
        self,
        spark: SparkSession,
        source: Table,
        watermark: HighWaterMark,
        state_folder: str,
    ):
        super().__init__(spark, state_folder)
        self._source = source
        self._mark = watermark

    def stage(self) -> None:
        if not self._outbox.unfinished():
            extracted = self._source.read_after("loaded_time", self._mark.cutoff())
            self._outbox.stage(
                get_latest_reports(extracted, versions=F.count("*")),
                F.zeroifnull(F.sum("versions")).alias("extracted"),
                F.max("loaded_time").cast("string").alias("newest"),
            )

    def run(self, targets: Sequence[Table]) -> StationRun:
        """Run one incremental load into ``targets`` and return its run log entry."""
        self.stage()
        (entry,) = self._outbox.unfinished()
        appended_count = self.complete(targets)
        return StationRun(entry.notes["extracted"], appended_count, self._mark.read())

    def _conclude(self, entry: JournalEntry) -> None:
        if max_loaded_time := entry.notes["newest"]:
            self._mark.advance(datetime.fromisoformat(max_loaded_time), entry.load)


def extract_reports(source: Table, watermark: HighWaterMark) -> DataFrame:
    """Read rows after the watermark, subtract its offset from their load times and add ``cutoff``."""
    cutoff = watermark.cutoff()
    return source.read_after("loaded_time", cutoff).withColumns(
        {
            "loaded_time": shift(F.col("loaded_time"), -watermark.offset),
            "cutoff": timestamp_ntz_literal(cutoff),
        }
    )


def station_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load new reports into fresh relational and warehouse tables and return the warehouse rows."""
    source = copy_table(spark, data_dir, "station_data")
    watermark = HighWaterMark(spark, copy_table(spark, data_dir, "load_time_tracker"))
    load = StationLoad(
        spark, source, watermark, new_scratch_path(spark, "station_load")
    )
    warehouse = ParquetTable(
        spark, new_scratch_path(spark, "weather_station_data"), STATION_REPORT_SCHEMA
    )
    with new_database(spark) as database:
        load.run([database.table("final_station", STATION_REPORT_SCHEMA), warehouse])
    return warehouse.read()
