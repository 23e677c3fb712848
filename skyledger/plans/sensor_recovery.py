"""Recovery of sensor files that the load rejected because of a reordered or missing header."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.sensors import (
    HEADER,
    MEASURES,
    SUFFIX,
    has_header,
    is_data_line,
    split_lines,
)
from skyledger.functions.text import parse_decimal
from skyledger.functions.times import parse_offset_time
from skyledger.operators.filters import all_not_null
from skyledger.plans.staged import StagedLoad
from skyledger.schemas import LONG, SENSOR_READING_SCHEMA, TEXT, record
from skyledger.sources.datasets import read_table
from skyledger.sources.outbox import JournalEntry
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.tables import Table
from skyledger.workspace import materialized, new_scratch_path

log = logging.getLogger(__name__)

RECOVERED_READING_SCHEMA = record(
    record(file_name=TEXT, line_no=LONG, layout=TEXT), SENSOR_READING_SCHEMA
)

_ATTEMPTED_FILE_SCHEMA = record(file_name=TEXT, sha256=TEXT, layout=TEXT)
_CSV_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*),'
_UPPERCASE_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class _RecoveryLoad(StagedLoad):
    subject = "recovered sensor"

    def __init__(self, files: DataFrame, state_folder: str):
        super().__init__(files.sparkSession, state_folder)
        self.tried = ParquetTable(
            files.sparkSession, f"{state_folder}/tried", _ATTEMPTED_FILE_SCHEMA
        )
        self._files = files

    def stage(self) -> None:
        if self._outbox.unfinished():
            return
        pending_files = (
            self._files.where(
                F.col("file_name").endswith(SUFFIX) & ~has_header(F.col("content"))
            )
            .withColumn("sha256", F.sha2("content", 256))
            .join(self.tried.read(), ["file_name", "sha256"], "left_anti")
        )
        with materialized(_with_layouts(pending_files)) as files:
            if unparseable_count := files.where(~all_not_null("layout")).count():
                log.warning("%d set-aside files stay unreadable", unparseable_count)
            self._outbox.stage(
                _parse_readings(files),
                attachment=files.select(*_ATTEMPTED_FILE_SCHEMA.names),
            )

    def _conclude(self, entry: JournalEntry) -> None:
        self.tried.append(self._outbox.attachment(entry), entry.load)


def recover_rejected_files(
    files: DataFrame, targets: Sequence[Table], state_folder: str
) -> DataFrame:
    """Append readings from files (one per row) without the expected header, once per file.

    Returns all files attempted so far with their ``layout``: ``named`` if the first line names each
    column exactly once, ``headerless`` if it is a data row, and null if the file cannot be parsed.
    """
    recovery = _RecoveryLoad(files, state_folder)
    recovery.stage()
    recovery.complete(targets)
    return recovery.tried.read()


def sensor_set_aside_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and return the readings from landed files with a reordered or missing header."""
    target = ParquetTable(
        spark, new_scratch_path(spark, "recovered_readings"), RECOVERED_READING_SCHEMA
    )
    files = read_table(spark, data_dir, "sensor_files")
    recover_rejected_files(files, [target], new_scratch_path(spark, "recovery"))
    return target.read()


def _cells(line: Column) -> Column:
    """Split a CSV line into an array, since a fixed schema cannot handle a variable cell count."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        text = F.when(cell.like('"%"'), unescaped).otherwise(cell)
        return F.when(text != "", text)

    return F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN)),
        unquote,
    )


def _with_layouts(files: DataFrame) -> DataFrame:
    """Add ``layout``, ``first_line`` and ``places`` (1-based positions of the expected columns)."""
    cells = F.col("cells")
    expected_names = F.lit(HEADER.lower().split(","))
    names = F.transform(
        cells,
        lambda cell: F.translate(
            F.trim(cell), _UPPERCASE_LETTERS, _UPPERCASE_LETTERS.lower()
        ),
    )
    is_header = F.forall(
        expected_names, lambda name: F.size(F.filter(names, lambda n: n == name)) == 1
    )
    has_timestamp = parse_offset_time(F.get(cells, 2)).isNotNull()
    is_data_row = (F.size(cells) == F.size(expected_names)) & has_timestamp
    positions = F.transform(
        expected_names,
        lambda name, i: F.when(is_header, F.array_position(names, name)).otherwise(
            i + 1
        ),
    )
    return (
        files.withColumn("content", F.regexp_replace("content", r"^\uFEFF", ""))
        .withColumn("first_line", split_lines(F.col("content"), 2)[0])
        .withColumn("cells", _cells(F.col("first_line")))
        .withColumn(
            "layout", F.when(is_header, "named").when(is_data_row, "headerless")
        )
        .withColumn("places", positions.cast("array<int>"))
    )


def _parse_readings(files: DataFrame) -> DataFrame:
    lines = F.posexplode(split_lines(F.col("content"))).alias("index", "line")
    cells_by_name = {
        name: F.try_element_at("cells", F.col("places")[column_index])
        for column_index, name in enumerate(SENSOR_READING_SCHEMA.names)
    }
    return (
        files.where(all_not_null("layout"))
        .select("file_name", "layout", "first_line", "places", lines)
        .where(
            is_data_line(F.col("line"))
            & F.expr("layout != 'named' OR line != first_line")
        )
        .withColumn("cells", _cells(F.col("line")))
        .select(
            "file_name",
            (F.col("index") + 1).cast("long"),
            "layout",
            cells_by_name["sensor_id"],
            cells_by_name["location"],
            parse_offset_time(cells_by_name["timestamp"]),
            *[parse_decimal(cells_by_name[name]) for name in MEASURES],
        )
        .toDF(*RECOVERED_READING_SCHEMA.names)
    )
