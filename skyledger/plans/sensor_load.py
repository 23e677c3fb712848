"""Batch and continuous ingestion of sensor CSV files from the landing folder."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.sensors import parse_chunks
from skyledger.operators.filters import all_not_null
from skyledger.plans.landing import IGNORED, LandingFileTracker, utc_now
from skyledger.plans.sensor_archive import Archive
from skyledger.schemas import SENSOR_READING_SCHEMA
from skyledger.sources.files import LISTED_FILE_SCHEMA
from skyledger.sources.outbox import JournalEntry
from skyledger.sources.tables import Table
from skyledger.streaming.running import run_periodically


class SensorLoad(LandingFileTracker):
    """Loads each landed line exactly once, then archives each file up to the offset it read.

    CSV files without the expected header are rejected but still archived. A failed backup is
    retried on the next run without reloading the file.
    """

    subject = "sensor"

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        archive_folder: str,
        state_folder: str,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(spark, landing_folder, state_folder, clock)
        self.archive = Archive(spark, archive_folder)

    def run(self, targets: Sequence[Table]) -> int:
        """Load all pending lines and return the row count."""
        self.stage()
        return self.complete(targets)

    def follow(self, targets: Sequence[Table], interval: str | None) -> StreamingQuery:
        """Start a streaming query that loads files as they arrive."""
        return run_periodically(self._spark, lambda: self.run(targets), interval)

    def finish(self) -> None:
        super().finish()
        files_to_archive = self.known_files().where(
            (F.col("state") != IGNORED) & ~F.col("is_cleared")
        )
        self.archive.back_up(files_to_archive, self._landing_folder, self._clock())

    def manifest(self) -> DataFrame:
        """Return each landed file's status and whether a retention policy may delete it.

        ``clearable`` applies only to the file version with that ``listed_bytes`` and ``modified_ns``.
        """
        file_status = self.known_files().join(
            self.archive.manifest.read(), LISTED_FILE_SCHEMA.names, "left"
        )
        return file_status.drop("edges", "size_bytes").withColumn(
            "clearable", all_not_null("archive_key")
        )

    def _rows_of(self, chunks: DataFrame) -> DataFrame:
        return parse_chunks(chunks)

    def _conclude(self, entry: JournalEntry) -> None:
        row_counts = (
            self._outbox.rows(entry)
            .groupBy(F.col("source_file").alias("file_name"))
            .count()
        )
        files = self._files_of(entry).join(row_counts, "file_name", "left")
        total_rows = F.col("loaded_rows") + F.zeroifnull("count")
        self._known.add(files.withColumn("loaded_rows", total_rows), entry.load)


def summarize_loaded_files(readings: DataFrame) -> DataFrame:
    """Return the row count, complete row count, sensor count and time range per source file."""
    return readings.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count("*").alias("row_count"),
        F.count_if(all_not_null(*SENSOR_READING_SCHEMA.names)).alias("complete_rows"),
        F.count_distinct("sensor_id").alias("sensors"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
