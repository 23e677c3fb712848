"""List, read, copy and checksum files by name, with the file I/O running on executors.

Spark's file sources treat names as glob patterns, skip names starting with a dot or underscore and
reject colons. Here file names are plain column values, so every file is covered exactly once.
"""

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from skyledger.functions.times import from_epoch_micros
from skyledger.schemas import LONG, TEXT, record
from skyledger.sources.filesystem import Location

LISTED_FILE_SCHEMA = record(file_name=TEXT, listed_bytes=LONG, modified_ns=LONG)
PIECE_BYTES = 1 << 20

_FINGERPRINT_SCHEMA = record(size_bytes=LONG, sha256=TEXT, error=TEXT)
_PROBE_SCHEMA = record(head=BinaryType(), edges=TEXT, known_edges=TEXT, error=TEXT)
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 32
_CHUNK_BYTES = 1 << 20
_EDGE_BYTES = 1 << 16
_HEAD_BYTES = 128


class Folder:
    """A directory handle usable on executors. Its path is resolved the way Spark resolves it."""

    def __init__(self, spark: SparkSession, directory: str):
        uri = Location(spark, directory).uri().replace("s3a://", "s3://", 1)
        self.file_system, self.path = fs.FileSystem.from_uri(uri)

    def entries(self) -> Iterator[tuple[str, int, int]]:
        """Yield each file's name, size and mtime. Locally mounted directories are listed lazily."""
        if not isinstance(self.file_system, fs.LocalFileSystem):
            infos = self.file_system.get_file_info(
                fs.FileSelector(self.path, allow_not_found=True)
            )
            yield from ((f.base_name, f.size, f.mtime_ns) for f in infos if f.is_file)
        elif os.path.isdir(self.path):
            with os.scandir(self.path) as dir_entries:
                for entry in filter(lambda entry: entry.is_file(), dir_entries):
                    # Escape non-UTF-8 names so the file is unreadable instead of failing the job.
                    name = entry.name.encode(errors="backslashreplace").decode()
                    with suppress(FileNotFoundError):
                        yield name, entry.stat().st_size, entry.stat().st_mtime_ns

    def open(self, name: str) -> pa.NativeFile:
        return self.file_system.open_input_file(f"{self.path}/{name}")

    def chunks(self, name: str, size: int) -> Iterator[bytes]:
        """Yield the first ``size`` bytes of a file in chunks."""
        with self.open(name) as file:
            for start in range(0, size, _CHUNK_BYTES):
                yield _read_exactly(file, start, min(start + _CHUNK_BYTES, size))

    def write(self, name: str, chunks: Iterator[bytes]) -> None:
        """Write a file atomically via a temporary file."""
        path = f"{self.path}/{name}"
        parent = path.rpartition("/")[0]
        temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
        self.file_system.create_dir(parent)
        try:
            with self.file_system.open_output_stream(
                temp_path, compression=None
            ) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            self.file_system.move(temp_path, path)
        except OSError:
            with suppress(OSError):
                self.file_system.delete_file(temp_path)
            raise


def list_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the files in a directory non-recursively, including empty and hidden files.

    A task lists the directory each time the DataFrame is evaluated, which keeps file names out of
    the query plan. The functions below take this listing and read each file up to its listed size.
    """
    source = Folder(spark, source_dir)

    def list_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(source.entries(), _NAMES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), to_arrow_schema(LISTED_FILE_SCHEMA))

    return spark.range(1, numPartitions=1).mapInArrow(list_batches, LISTED_FILE_SCHEMA)


def probe_files(files_df: DataFrame, source_dir: str) -> DataFrame:
    """Add each file's leading bytes (``head``) and two hashes, or ``error`` if the read fails.

    ``edges`` hashes the head and tail of the file, and ``known_edges`` does the same for its first
    ``known_bytes`` bytes. A change counts as append-only if ``known_edges`` matches the previous
    ``edges``. A row with a null size represents a deleted file and gets nulls.
    """
    source = Folder(files_df.sparkSession, source_dir)

    def probe_file(row: dict) -> dict:
        size = row["listed_bytes"]
        known_size = row["known_bytes"]
        if size is None:
            return {}
        with source.open(row["file_name"]) as file:
            return {
                "head": _read_exactly(file, 0, min(size, _HEAD_BYTES)),
                "edges": _hash_head_and_tail(file, size),
                "known_edges": (
                    _hash_head_and_tail(file, known_size)
                    if known_size and known_size <= size
                    else None
                ),
            }

    probed_df = _map_files(
        files_df, _capture_errors(probe_file), _PROBE_SCHEMA, "file_name"
    )
    return probed_df.withColumn("head", F.col("head").cast("string"))


def read_file_splits(files_df: DataFrame, source_dir: str) -> DataFrame:
    """Read each file from ``first_byte`` in splits, with one row of complete lines per split.

    Splits of a large file are read in parallel. A line belongs to the split in which it starts.
    """
    source = Folder(files_df.sparkSession, source_dir)
    split_bytes = PIECE_BYTES

    def read_split(row: dict) -> dict:
        with source.open(row["file_name"]) as file:
            bounds = row["piece"], row["piece"] + split_bytes
            start, stop = (
                _find_line_start(file, offset, row["listed_bytes"]) for offset in bounds
            )
            return {"content": _read_exactly(file, start, stop)}

    offsets = F.sequence("first_byte", F.col("listed_bytes") - 1, F.lit(split_bytes))
    splits_df = files_df.where("first_byte < listed_bytes").withColumn(
        "piece", F.explode(offsets)
    )
    content_df = _map_files(
        splits_df, read_split, record(content=BinaryType()), "file_name", "piece"
    )
    return content_df.withColumn("content", F.col("content").cast("string")).drop(
        "piece"
    )


def read_whole_files(files_df: DataFrame, source_dir: str) -> DataFrame:
    """Read small text files into rows matching :data:`skyledger.schemas.LANDED_FILE_SCHEMA`."""
    source = Folder(files_df.sparkSession, source_dir)

    def read_file(row: dict) -> dict:
        return {
            "content": b"".join(source.chunks(row["file_name"], row["listed_bytes"]))
        }

    content_df = _map_files(
        files_df, read_file, record(content=BinaryType()), "file_name"
    )
    return content_df.select(
        "file_name", landing_time(), F.col("content").cast("string")
    )


def landing_time() -> Column:
    """Return a listed file's modification time as ``landed_at``."""
    return from_epoch_micros(F.expr("modified_ns div 1000")).alias("landed_at")


def fingerprint_files(files_df: DataFrame, source_dir: str) -> DataFrame:
    """Add ``size_bytes`` and ``sha256`` for each listed file, or ``error`` if the read fails."""
    no_target_df = files_df.withColumn("_target", F.lit(None).cast("string"))
    return copy_files(no_target_df, source_dir, source_dir, "_target").drop("_target")


def copy_files(
    files_df: DataFrame, source_dir: str, target_dir: str, target_name_col: str
) -> DataFrame:
    """Copy each listed file to the name in ``target_name_col`` and checksum the copy.

    Files with a null target name are only checksummed. Failures are recorded in ``error`` and do
    not affect other files. Copies are atomic, so tasks are safe to retry.
    """
    source, target = (
        Folder(files_df.sparkSession, path) for path in (source_dir, target_dir)
    )

    def copy_file(row: dict) -> dict:
        size = row["listed_bytes"]
        target_name = row[target_name_col]
        chunks = source.chunks(row["file_name"], size)
        if target_name is not None:
            target.write(target_name, chunks)
            chunks = target.chunks(target_name, size)
        digest = hashlib.sha256()
        for chunk in chunks:
            digest.update(chunk)
        return {"size_bytes": size, "sha256": digest.hexdigest()}

    return _map_files(
        files_df, _capture_errors(copy_file), _FINGERPRINT_SCHEMA, "file_name"
    )


def _map_files(
    files_df: DataFrame,
    handler: Callable[[dict], dict],
    result_schema: StructType,
    *partition_cols: str,
) -> DataFrame:
    output_schema = record(files_df.schema, result_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_BATCH):
                file_batch = batch.slice(offset, _FILES_PER_BATCH)
                results = [handler(row) for row in file_batch.to_pylist()]
                columns = pa.RecordBatch.from_pylist(
                    results, to_arrow_schema(result_schema)
                ).columns
                yield pa.record_batch(file_batch.columns + columns, output_schema.names)

    num_partitions = files_df.sparkSession.sparkContext.defaultParallelism
    return files_df.repartition(num_partitions, *partition_cols).mapInArrow(
        process_batches, output_schema
    )


def _capture_errors(handler: Callable[[dict], dict]) -> Callable[[dict], dict]:
    def wrapper(row: dict) -> dict:
        try:
            return handler(row)
        except OSError as error:
            return {"error": str(error)}

    return wrapper


def _read_exactly(file: pa.NativeFile, start: int, stop: int) -> bytes:
    content = file.read_at(stop - start, start)
    if len(content) < stop - start:
        raise OSError("A file has shrunk since it was listed")
    return content


def _hash_head_and_tail(file: pa.NativeFile, size: int) -> str:
    sample_size = min(size, _EDGE_BYTES)
    head_and_tail = _read_exactly(file, 0, sample_size) + _read_exactly(
        file, size - sample_size, size
    )
    return hashlib.sha256(head_and_tail).hexdigest()


def _find_line_start(file: pa.NativeFile, offset: int, size: int) -> int:
    """Return the start of the first line at or after ``offset``, or ``size`` if there is none."""
    if offset == 0:
        return 0
    for start in range(offset - 1, size, _EDGE_BYTES):
        newline_index = _read_exactly(file, start, min(start + _EDGE_BYTES, size)).find(
            b"\n"
        )
        if newline_index >= 0:
            return start + newline_index + 1
    return size
