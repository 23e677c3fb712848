"""Streaming source for the landing folder, using the same rules as the batch load."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.sensors import HEADER
from skyledger.plans.landing import LandingFileTracker
from skyledger.schemas import LANDED_FILE_SCHEMA
from skyledger.sources.files import landing_time
from skyledger.sources.filesystem import Location
from skyledger.sources.folders import watch_parquet_folder
from skyledger.sources.outbox import JournalEntry
from skyledger.streaming.running import run_periodically


class LandingRelay(LandingFileTracker):
    """Copies each landed line exactly once to a Parquet folder that can be read as a stream."""

    subject = "arrival"

    def __init__(self, spark: SparkSession, landing_folder: str, state_folder: str):
        super().__init__(spark, landing_folder, state_folder)
        self._relayed = Location(spark, f"{state_folder}/relayed")

    def stream(self) -> DataFrame:
        """Stream :data:`skyledger.schemas.LANDED_FILE_SCHEMA` rows (header plus new lines)."""
        return watch_parquet_folder(self._spark, self._relayed.path, LANDED_FILE_SCHEMA)

    def relay(self, interval: str | None) -> StreamingQuery:
        """Relay pending lines periodically. Without an interval, run once and block until done."""

        def relay_pending() -> None:
            self.stage()
            self.finish()

        query = run_periodically(self._spark, relay_pending, interval)
        if interval is None:
            query.awaitTermination()
        return query

    def _rows_of(self, chunks: DataFrame) -> DataFrame:
        content = F.concat(F.lit(f"{HEADER}\n"), "content").alias("content")
        return chunks.select("file_name", landing_time(), content).hint("rebalance")

    def _conclude(self, entry: JournalEntry) -> None:
        batch_dir = self._relayed / str(entry.load.number)
        if not batch_dir.exists():
            staging_dir = self._relayed / f"_draft-{uuid.uuid4().hex}"
            self._outbox.rows(entry).write.parquet(staging_dir.path)
            staging_dir.rename_to(batch_dir)
        super()._conclude(entry)
