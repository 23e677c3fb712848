"""Back up landed sensor files byte for byte, and restore a target table from the archive."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.sensors import SUFFIX, has_header, parse_chunks
from skyledger.functions.times import format_stamp, timestamp_ntz_literal, parse_stamp
from skyledger.operators.filters import all_not_null
from skyledger.schemas import LONG, TEXT, record
from skyledger.sources.files import (
    LISTED_FILE_SCHEMA,
    copy_files,
    fingerprint_files,
    list_files,
    probe_files,
    read_file_splits,
)
from skyledger.sources.outbox import JournalEntry, Outbox
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.tables import Table
from skyledger.workspace import materialize, materialized

log = logging.getLogger(__name__)

# An archive key is this prefix, the run time as yyyyMMdd_HHmmss, an underscore and the file name.
KEY_PREFIX = "sensor_backup/"
_TIMESTAMP_LENGTH = len("yyyyMMdd_HHmmss")
_MANIFEST_SCHEMA = record(
    LISTED_FILE_SCHEMA, archive_key=TEXT, size_bytes=LONG, sha256=TEXT
)


def archive_key(run_time: Column, file_name: Column) -> Column:
    """Build an archive key from the run time and file name."""
    return F.concat(F.lit(KEY_PREFIX), format_stamp(run_time), F.lit("_"), file_name)


class Archive:
    """Backups of landed files. A file is pending until ``manifest`` lists its verified copy."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = ParquetTable(spark, f"{folder}/manifest", _MANIFEST_SCHEMA)
        self._folder = folder
        self._runs = Outbox(spark, f"{folder}/runs")

    def back_up(
        self, listing: DataFrame, landing_folder: str, run_time: datetime
    ) -> None:
        """Resume any interrupted run, then copy the pending CSV files in ``listing``."""
        self._finish_runs(landing_folder)
        pending_files = self._waiting(listing, run_time)
        if not pending_files.isEmpty():
            self._runs.stage(pending_files)
            self._finish_runs(landing_folder)

    def back_up_with_report(
        self, listing: DataFrame, landing_folder: str, run_time: datetime
    ) -> DataFrame:
        """Run a backup, or resume an interrupted one, and return its files with any ``error``."""
        (run,) = self._runs.unfinished() or [
            self._runs.stage(self._waiting(listing, run_time))
        ]
        copy_results = materialize(self._copy(run, landing_folder))
        self._record(run, copy_results)
        return copy_results

    def _waiting(self, listing: DataFrame, run_time: datetime) -> DataFrame:
        """Return the pending files with their archive keys.

        A file already archived in the same second is deferred to avoid overwriting that copy.
        """
        file_name = F.col("file_name")
        manifest_df = self.manifest.read()
        key = F.when(
            file_name.endswith(SUFFIX),
            archive_key(timestamp_ntz_literal(run_time), file_name),
        )
        return (
            listing.join(manifest_df, LISTED_FILE_SCHEMA.names, "left_anti")
            .select(*LISTED_FILE_SCHEMA.names, key.alias("archive_key"))
            .join(manifest_df, ["file_name", "archive_key"], "left_anti")
        )

    def _finish_runs(self, landing_folder: str) -> None:
        for run in self._runs.unfinished():
            with materialized(self._copy(run, landing_folder)) as copy_results:
                self._record(run, copy_results)

    def _copy(self, run: JournalEntry, landing_folder: str) -> DataFrame:
        return copy_files(
            self._runs.rows(run), landing_folder, self._folder, "archive_key"
        )

    def _record(self, run: JournalEntry, copy_results: DataFrame) -> None:
        self.manifest.append(
            copy_results.where(all_not_null("archive_key", "sha256")), run.load
        )
        self._runs.finish(run)
        error_count, sample_error = copy_results.agg(
            F.count("error"), F.min("error")
        ).first()
        if error_count:
            log.warning(
                "%d files could not be archived and keep waiting: %s",
                error_count,
                sample_error,
            )


def archive_files(
    spark: SparkSession, landing_folder: str, archive_folder: str, run_time: datetime
) -> DataFrame:
    """Copy each pending CSV file into the archive and return the outcome for every pending file.

    The outcome is ``archived``, ``left`` for other file types, or ``failed``. Failed or modified
    files are picked up by the next run. The landing folder is not modified.
    """
    listing = list_files(spark, landing_folder)
    copy_results = Archive(spark, archive_folder).back_up_with_report(
        listing, landing_folder, run_time
    )
    outcome = (
        F.when(all_not_null("error"), "failed")
        .when(all_not_null("archive_key"), "archived")
        .otherwise("left")
    )
    key = F.when(~all_not_null("error"), F.col("archive_key")).alias("archive_key")
    return copy_results.select(
        "file_name", outcome.alias("outcome"), key, "size_bytes", "sha256"
    )


def restore_readings(
    spark: SparkSession,
    archive_folder: str,
    as_of: datetime,
    target: Table,
    skip_copies: bool = True,
) -> DataFrame:
    """Restore ``target`` from the files archived up to ``as_of`` and return one row per file.

    If a file was archived again after an append, only the new lines of the later copy are read.
    ``skip_copies`` deduplicates files by content: only the one with the lowest key is restored, and
    its duplicates reference it in ``copy_of``. A non-empty target is never overwritten from an
    archive that is empty or has missing files.
    """
    folder = f"{archive_folder}/{KEY_PREFIX}".rstrip("/")
    files = _list_archived_files(spark, folder, as_of)
    manifest_df = Archive(spark, archive_folder).manifest.read()
    archived_at = parse_stamp(
        F.substring("archive_key", len(KEY_PREFIX) + 1, _TIMESTAMP_LENGTH)
    )
    missing_files = manifest_df.where(archived_at <= timestamp_ntz_literal(as_of)).join(
        files, "archive_key", "left_anti"
    )
    if target.holds_rows() and (files.isEmpty() or not missing_files.isEmpty()):
        raise FileNotFoundError(
            f"{folder} lacks files up to {as_of}; the target stays as it is"
        )

    dedup_key = "sha256" if skip_copies else "archive_key"
    originals = files.groupBy(dedup_key).agg(F.min("archive_key").alias("original"))
    files = files.join(originals, dedup_key)
    files_to_restore = files.where(
        F.expr("archive_key = original") & has_header(F.col("head"))
    )
    splits = read_file_splits(
        files_to_restore.select(*LISTED_FILE_SCHEMA.names, "first_byte"), folder
    )
    readings = materialize(parse_chunks(splits))
    target.replace(
        readings.withColumn("source_file", _strip_timestamp_prefix("source_file"))
    )

    restored_counts = readings.groupBy(F.col("source_file").alias("file_name")).count()
    return files.join(restored_counts, "file_name", "left").select(
        "archive_key",
        "archived_at",
        _strip_timestamp_prefix("file_name").alias("file_name"),
        F.nullif("original", "archive_key").alias("copy_of"),
        F.zeroifnull("count").alias("restored_rows"),
    )


def _list_archived_files(
    spark: SparkSession, folder: str, as_of: datetime
) -> DataFrame:
    """List files archived up to ``as_of``, with checksums and the ``first_byte`` of new data."""

    def require_readable(files: DataFrame) -> DataFrame:
        files = materialize(files)
        if read_error := files.agg(F.min("error")).first()[0]:
            raise OSError(f"The archive cannot be read in full: {read_error}")
        return files.drop("error")

    listing = (
        list_files(spark, folder)
        .withColumn(
            "archived_at", parse_stamp(F.substring("file_name", 1, _TIMESTAMP_LENGTH))
        )
        .where(F.col("archived_at") <= timestamp_ntz_literal(as_of))
        .withColumn("archive_key", F.concat(F.lit(KEY_PREFIX), "file_name"))
    )
    version_window = Window.partitionBy(_strip_timestamp_prefix("file_name")).orderBy(
        "file_name"
    )
    versions = listing.withColumn(
        "known_bytes", F.lag("listed_bytes").over(version_window)
    )
    probed_df = require_readable(
        probe_files(require_readable(fingerprint_files(versions, folder)), folder)
    )
    prev_has_header = F.lag(has_header(F.col("head"))).over(version_window)
    is_append = prev_has_header & (
        F.col("known_edges") == F.lag("edges").over(version_window)
    )
    return probed_df.withColumn(
        "first_byte", F.when(is_append, F.col("known_bytes")).otherwise(0)
    )


def _strip_timestamp_prefix(col_name: str) -> Column:
    return F.substr(F.col(col_name), F.lit(_TIMESTAMP_LENGTH + 2))
