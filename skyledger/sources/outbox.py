"""Write-ahead journal and outbox for exactly-once processing across job restarts."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.filesystem import Location, SequentialLog, writer_id
from skyledger.sources.tables import LoadId


@dataclass(frozen=True)
class JournalEntry:
    """A unit of work: the load ID passed to sinks and the metadata recorded when it was opened."""

    load: LoadId
    notes: dict


class Journal:
    """A write-ahead log in a shared directory. Entries are opened and finished in order."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self._spark = spark
        self._folder = state_dir
        self._writer = writer_id(spark, state_dir)
        self._opened = SequentialLog(Location(spark, f"{state_dir}/opened"))
        self._finished = SequentialLog(Location(spark, f"{state_dir}/finished"))

    def opened(self) -> int:
        """Return the total number of entries opened, including finished ones."""
        return len(self._opened)

    def open(self, **metadata) -> JournalEntry:
        load_number = self.opened()
        self._opened.write(load_number, metadata)
        return JournalEntry(LoadId(self._writer, load_number), metadata)

    def unfinished(self) -> list[JournalEntry]:
        """Return the entries left open by an interrupted run, oldest first."""
        load_numbers = range(len(self._finished), self.opened())
        return [
            JournalEntry(LoadId(self._writer, n), self._opened.read(n))
            for n in load_numbers
        ]

    def finish(self, entry: JournalEntry) -> None:
        self._finished.write(entry.load.number, {})


class Outbox(Journal):
    """A journal that stores a DataFrame snapshot with each entry.

    Spark has no transactions across sinks. Each load is therefore snapshotted once, and every sink
    receives the same snapshot under the same load ID, even after a restart.
    """

    def __init__(self, spark: SparkSession, state_dir: str):
        super().__init__(spark, state_dir)
        self._own_snapshots: dict[LoadId, list[Location]] = {}

    def stage(
        self, df: DataFrame, *metrics: Column, attachment: DataFrame | None = None
    ) -> JournalEntry:
        """Snapshot ``df`` and the optional ``attachment``, then open a journal entry.

        The entry's metadata includes the row count (``size``) and ``metrics`` observed on ``df``.
        """
        observation, snapshots = Observation(), []

        def write_snapshot(snapshot_df: DataFrame) -> tuple[str, dict]:
            snapshot_id = uuid.uuid4().hex
            snapshots.append(
                Location(self._spark, f"{self._folder}/rows/{snapshot_id}")
            )
            snapshot_df.write.parquet(snapshots[-1].path)
            return snapshot_id, snapshot_df.schema.jsonValue()

        snapshot_id, schema_json = write_snapshot(
            df.observe(observation, F.count("*").alias("size"), *metrics)
        )
        attachment_info = None if attachment is None else write_snapshot(attachment)
        entry = self.open(
            rows=snapshot_id,
            schema=schema_json,
            attachment=attachment_info,
            **observation.get,
        )
        self._own_snapshots[entry.load] = snapshots
        return entry

    def finish(self, entry: JournalEntry) -> None:
        """Mark the entry as finished and delete its snapshots if the current run wrote them."""
        super().finish(entry)
        for snapshot in self._own_snapshots.pop(entry.load, ()):
            snapshot.remove()

    def rows(self, entry: JournalEntry) -> DataFrame:
        return self._read(entry.notes["rows"], entry.notes["schema"])

    def attachment(self, entry: JournalEntry) -> DataFrame:
        return self._read(*entry.notes["attachment"])

    def _read(self, snapshot_id: str, schema_json: dict) -> DataFrame:
        reader = self._spark.read.schema(StructType.fromJson(schema_json))
        return reader.parquet(f"{self._folder}/rows/{snapshot_id}")
