"""Sensor feed: CSV formatting and parsing, and per-sensor time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import GAUGE_LEVEL, PERCENT, SENSOR_CELSIUS
from skyledger.functions.text import parse_decimal
from skyledger.functions.times import ZONE_OFFSET, format_offset_time, parse_offset_time
from skyledger.operators.filters import all_not_null
from skyledger.schemas import SENSOR_READING_SCHEMA, TEXT, record

# The producer's file format: extension, header, ID prefix and decimal places per measure.
SUFFIX = ".csv"
HEADER = "Sensor_id,location,timestamp,temp_celsius,humidity_percent,rain_mm"
ID_PREFIX = "Sensor_"
DECIMALS = {"temp_celsius": 1, "humidity_percent": 2, "rain_mm": 2}

MEASURES = tuple(DECIMALS)
VALID_RANGES = {
    "temp_celsius": SENSOR_CELSIUS,
    "humidity_percent": PERCENT,
    "rain_mm": GAUGE_LEVEL,
}
RAW_CSV_SCHEMA = record(**dict.fromkeys(SENSOR_READING_SCHEMA.names, TEXT))
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_LINE_END = r"\r?\n"
_LINES_PER_CHUNK = 1024
# A sensor's clock resets to this year after a power loss.
_CLOCK_RESET_YEAR = 2000


def format_csv_fields(
    readings: DataFrame, offset: timedelta = ZONE_OFFSET
) -> DataFrame:
    """Convert readings to the producer's CSV format, using the header's column names."""
    return readings.select(
        "sensor_id",
        "location",
        format_offset_time(F.col("timestamp"), offset),
        *[F.round(name, decimals) for name, decimals in DECIMALS.items()],
    ).toDF(*HEADER.split(","))


def is_data_line(line: Column) -> Column:
    """Return whether a line is neither empty nor the header, which producers sometimes repeat."""
    return ~line.isin("", HEADER)


def split_csv_fields(line: Column) -> Column:
    """Parse the first six fields as strings; ``ragged`` is null iff there are exactly six."""
    options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "ragged"}
    return F.from_csv(line, record(RAW_CSV_SCHEMA, ragged=TEXT).toDDL(), options)


def sensor_of(line: Column) -> Column:
    """Extract the sensor ID from the first field, using the CSV parser only if it is quoted."""
    unquoted_id = F.nullif(F.substring_index(line, ",", 1), F.lit(""))
    return F.when(line.startswith('"'), split_csv_fields(line)["sensor_id"]).otherwise(
        unquoted_id
    )


def with_csv_fields(lines: DataFrame) -> DataFrame:
    """Add the :func:`split_csv_fields` columns, using a generator so filters do not re-parse."""
    parsed = lines.withColumn("_cells", split_csv_fields(F.col("line")))
    return parsed.select(*lines.columns, F.inline(F.array("_cells")))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into a reading with its ``source_file``. Invalid fields become null."""
    return with_csv_fields(lines.where(is_data_line(F.col("line")))).select(
        "sensor_id",
        "location",
        parse_offset_time(F.col("timestamp")).alias("timestamp"),
        *[parse_decimal(F.col(name)).alias(name) for name in MEASURES],
        F.col("file_name").alias("source_file"),
    )


def parse_chunks(chunks: DataFrame) -> DataFrame:
    """Parse readings from chunks whose ``content`` holds complete lines from ``file_name``."""
    lines = F.explode(split_lines(F.col("content"))).alias("line")
    return parse_lines(chunks.select("file_name", lines))


def has_header(content: Column) -> Column:
    """Return whether a file's first line equals the header. Needs only the first 100 bytes."""
    starts_with_header = content.startswith(f"{HEADER}\n") | content.startswith(
        f"{HEADER}\r\n"
    )
    return starts_with_header | (content == HEADER)


def filter_loadable_files(files: DataFrame) -> DataFrame:
    """Filter a DataFrame of files to the CSV files that start with the expected header."""
    return files.where(
        F.col("file_name").endswith(SUFFIX) & has_header(F.col("content"))
    )


def split_lines(content: Column, limit: int = -1) -> Column:
    """Split file content into lines without line terminators."""
    return F.split(content, _LINE_END, limit)


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode loadable files into rows of ``file_name``, 1-based ``line_no`` and ``line``.

    Lines are repartitioned in chunks so that a very large file is not parsed by a single task.
    """
    lines = filter_loadable_files(files).select(
        "file_name", F.posexplode(split_lines(F.col("content"))).alias("index", "line")
    )
    return lines.repartition(
        "file_name", F.floor(F.col("index") / _LINES_PER_CHUNK)
    ).select("file_name", (F.col("index") + 1).cast("long").alias("line_no"), "line")


def parse_landed_files(files: DataFrame) -> DataFrame:
    """Parse readings from a DataFrame with one row per file."""
    return parse_lines(explode_file_lines(files))


def has_invalid_timestamp() -> Column:
    """Return whether a reading's timestamp is null or indicates a clock reset."""
    return F.coalesce(F.year("timestamp") <= _CLOCK_RESET_YEAR, F.lit(True))


def build_time_series(readings: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate to one row per sensor and timestamp, taking the maximum of each measure.

    Duplicates are combined before the shuffle, so a time bucket has at most one row per timestamp.
    """
    valid = readings.where(all_not_null("sensor_id", "timestamp"))
    return valid.groupBy("sensor_id", "timestamp").agg(
        *[F.max(m).alias(m) for m in measures]
    )
