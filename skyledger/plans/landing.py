"""Ingest each line in a landing folder exactly once, even if files grow or names are reused."""

import logging
from abc import abstractmethod
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from skyledger.feeds.sensors import SUFFIX, has_header
from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators.filters import all_not_null
from skyledger.plans.staged import StagedLoad
from skyledger.schemas import LONG, TEXT, TIME, record
from skyledger.session import shuffle_partitions
from skyledger.sources.files import (
    LISTED_FILE_SCHEMA,
    list_files,
    probe_files,
    read_file_splits,
)
from skyledger.sources.merging import MergeOnReadTable
from skyledger.sources.outbox import JournalEntry
from skyledger.sources.parquet import ParquetTable
from skyledger.workspace import materialized

log = logging.getLogger(__name__)

BATCH_BYTES_PER_TASK = 128 << 20
LOADED = "loaded"
SET_ASIDE = "set_aside"
IGNORED = "ignored"

_FILE_VERSION_SCHEMA = record(
    LISTED_FILE_SCHEMA,
    edges=TEXT,
    state=TEXT,
    loaded_at=TIME,
    loaded_rows=LONG,
    is_cleared=BooleanType(),
)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class LandingFileTracker(StagedLoad):
    """Detects new data in a landing folder by joining its listing with a table of known files.

    Files are identified by name, size and modification time. A changed file that still starts with
    the previously read bytes is treated as appended to, and only its new lines are read; otherwise
    it is treated as a new file. Producers must append whole lines. Landed files are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_folder: str,
        state_folder: str,
        clock: Callable[[], datetime] = utc_now,
    ):
        super().__init__(spark, state_folder)
        self._spark = spark
        self._landing_folder = landing_folder
        versions = ParquetTable(
            spark, f"{state_folder}/files", record(_FILE_VERSION_SCHEMA, load=LONG)
        )
        self._known = MergeOnReadTable(versions, _get_latest_versions)
        self._clock = clock

    @abstractmethod
    def _rows_of(self, splits: DataFrame) -> DataFrame:
        """Build the rows to stage from new file splits (the listing columns plus ``content``)."""

    def known_files(self) -> DataFrame:
        """Return the latest version of each file recorded by a completed load."""
        return self._known.read().drop("load")

    def stage(self) -> None:
        """Stage the new lines, splitting a large backlog into snapshots of bounded size."""
        with materialized(self._changes()) as changes:
            new_bytes, headerless_count, error_count, sample_error = changes.agg(
                F.sum(F.col("listed_bytes") - F.col("first_byte")),
                F.count_if((F.col("state") == SET_ASIDE) & ~F.col("is_cleared")),
                F.count("error"),
                F.min("error"),
            ).first()
            if headerless_count:
                log.warning(
                    "Set aside %d sensor files without the header", headerless_count
                )
            if error_count:
                log.warning(
                    "%d files cannot be read and keep waiting: %s",
                    error_count,
                    sample_error,
                )
            num_batches = (new_bytes or 0) // (
                BATCH_BYTES_PER_TASK * shuffle_partitions(self._spark)
            ) + 1
            readable_files = changes.where(~all_not_null("error"))
            batch_expr = F.pmod(F.xxhash64("file_name"), num_batches)
            for (batch_id,) in readable_files.select(batch_expr).distinct().collect():
                files = readable_files.where(batch_expr == batch_id)
                byte_ranges = files.select(*LISTED_FILE_SCHEMA.names, "first_byte")
                batch_df = self._rows_of(
                    read_file_splits(byte_ranges, self._landing_folder)
                )
                self._outbox.stage(
                    batch_df, attachment=files.select(*_FILE_VERSION_SCHEMA.names)
                )

    def note_cleared(self) -> None:
        """Record which files have been removed from the folder. Every run also does this.

        Call this after clearing the folder if a file with the same name and leading lines may land
        before the next run, since it would otherwise be indistinguishable from the old file.
        """
        self.stage()

    def _conclude(self, entry: JournalEntry) -> None:
        self._known.add(self._files_of(entry), entry.load)

    def _files_of(self, entry: JournalEntry) -> DataFrame:
        load_number = F.lit(entry.load.number).cast(LONG)
        return self._outbox.attachment(entry).withColumn("load", load_number)

    def _changes(self) -> DataFrame:
        """Return the next version and read offset of each new, modified or removed file."""
        versions = self._known.parts.read()
        for entry in self._outbox.unfinished():
            versions = versions.unionByName(self._files_of(entry))
        known_struct = F.struct(*_FILE_VERSION_SCHEMA.names).alias("known")
        known_df = _get_latest_versions(versions).select("file_name", known_struct)
        joined_df = list_files(self._spark, self._landing_folder).join(
            known_df, "file_name", "full"
        )
        was_present = F.col("known.is_cleared").eqNullSafe(False)
        is_unmodified = F.expr(
            "(listed_bytes, modified_ns) = (known.listed_bytes, known.modified_ns)"
        )
        has_changed = F.when(was_present, ~is_unmodified).otherwise(
            all_not_null("listed_bytes")
        )
        changed_df = joined_df.where(has_changed).withColumn(
            "known_bytes", F.col("known.listed_bytes")
        )

        state = (
            F.when(~F.col("file_name").endswith(SUFFIX), IGNORED)
            .when(has_header(F.col("head")), LOADED)
            .when(all_not_null("head"), SET_ASIDE)
        )
        is_append = (F.col("known.state") == LOADED) & F.expr(
            "known_edges = known.edges"
        )
        # A file that reappears unmodified was only unavailable, e.g. because of an unmounted folder.
        is_append &= was_present | is_unmodified
        new_version = F.struct(
            *LISTED_FILE_SCHEMA.names,
            "edges",
            state.alias("state"),
            F.when(state == LOADED, timestamp_ntz_literal(self._clock())).alias(
                "loaded_at"
            ),
            F.when(is_append, F.col("known.loaded_rows"))
            .otherwise(0)
            .alias("loaded_rows"),
            F.lit(False).alias("is_cleared"),
        )
        tombstone = F.col("known").withField("is_cleared", F.lit(True))
        first_byte = F.when(is_append, F.col("known_bytes")).otherwise(0)
        return probe_files(changed_df, self._landing_folder).select(
            F.inline(
                F.array(
                    F.when(all_not_null("listed_bytes"), new_version).otherwise(
                        tombstone
                    )
                )
            ),
            F.when(state == LOADED, first_byte).alias("first_byte"),
            "error",
        )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest = F.max_by(F.struct(*_FILE_VERSION_SCHEMA.names, "load"), "load").alias(
        "last"
    )
    return versions.groupBy("file_name").agg(latest).select("last.*")
