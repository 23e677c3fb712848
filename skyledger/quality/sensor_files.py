"""Check landed sensor files for problems that a fixed-schema loader would silently ignore."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.sensors import (
    RAW_CSV_SCHEMA,
    HEADER,
    MEASURES,
    SUFFIX,
    explode_file_lines,
    has_header,
    is_data_line,
    split_lines,
    with_csv_fields,
)
from skyledger.functions.text import is_integer, parse_decimal
from skyledger.functions.times import parse_offset_time
from skyledger.operators.filters import all_not_null
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.workspace import materialize

# One bit flag per cell type, so the types in a column can be combined with a bitwise OR.
_INTEGER = 1
_DOUBLE = 2
_TIMESTAMP = 4
_STRING = 8


def find_invalid_lines(files: DataFrame) -> DataFrame:
    """Return each invalid line with its file name, line number and first failed check.

    A file with an invalid header is reported once, at line 1.
    """
    content = F.col("content")
    invalid_headers = files.where(
        F.col("file_name").endswith(SUFFIX) & (content != "") & ~has_header(content)
    ).select(
        "file_name",
        F.lit(1).cast("long").alias("line_no"),
        split_lines(content, limit=2)[0].alias("line"),
        F.lit("bad_header").alias("reason"),
    )
    bad_numbers = [
        all_not_null(name) & parse_decimal(F.col(name)).isNull() for name in MEASURES
    ]
    bad_timestamp = (
        all_not_null("timestamp") & parse_offset_time(F.col("timestamp")).isNull()
    )
    reason = (
        F.when(all_not_null("ragged"), "cell_count")
        .when(bad_timestamp, "bad_timestamp")
        .when(F.greatest(*bad_numbers), "bad_number")
    )
    validated = _parse_data_cells(files).select(
        "file_name", "line_no", "line", reason.alias("reason")
    )
    return validated.where(all_not_null("reason")).unionByName(invalid_headers)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer each column's narrowest type, per file and across all files (null ``file_name``)."""
    per_file = (
        _parse_data_cells(files)
        .groupBy("file_name")
        .agg(
            F.array(
                *[
                    F.struct(
                        F.lit(header_name).alias("column_name"),
                        F.bit_or(_infer_cell_type(F.col(name))).alias("kinds"),
                        F.count(name).alias("filled"),
                    )
                    for header_name, name in zip(
                        HEADER.split(","), RAW_CSV_SCHEMA.names
                    )
                ]
            ).alias("columns")
        )
    )
    type_mask = F.bit_or("kinds")
    inferred_type = (
        F.when(type_mask == _INTEGER, "integer")
        .when(type_mask.isin(_DOUBLE, _INTEGER | _DOUBLE), "double")
        .when(type_mask == _TIMESTAMP, "timestamp")
        .otherwise("string")
    )
    return (
        per_file.select("file_name", F.inline("columns"))
        .groupingSets(
            [["file_name", "column_name"], ["column_name"]], "file_name", "column_name"
        )
        .agg(
            inferred_type.alias("inferred_type"), F.sum("filled").alias("filled_cells")
        )
    )


def describe_files(files: DataFrame) -> DataFrame:
    """Report whether each file is loadable and which earlier file it duplicates, if any.

    Files are compared by digest to avoid shuffling their contents.
    """
    content = F.col("content")
    load_status = (
        F.when(~F.col("file_name").endswith(SUFFIX), "other_type")
        .when(content == "", "empty")
        .when(~has_header(content), "other_header")
        .otherwise("loadable")
    )
    data_line_count = F.when(
        load_status == "loadable", F.size(F.filter(split_lines(content), is_data_line))
    )
    file_stats = materialize(
        files.select(
            "file_name",
            "landed_at",
            F.octet_length(content).cast("long").alias("size_bytes"),
            load_status.alias("verdict"),
            F.zeroifnull(data_line_count).cast("long").alias("data_lines"),
            F.sha2(content, 256).alias("digest"),
        )
    )
    originals = (
        file_stats.where("data_lines > 0")
        .groupBy("digest", "data_lines")
        .agg(F.min(F.struct("landed_at", "file_name"))["file_name"].alias("original"))
    )
    return file_stats.join(originals, ["digest", "data_lines"], "left").select(
        *file_stats.drop("digest").columns,
        F.nullif("original", "file_name").alias("copy_of")
    )


def sensor_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which landed files a load would ingest, skip or double-count."""
    return describe_files(read_table(spark, data_dir, "sensor_files"))


def sensor_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines from the landed files and return them."""
    quarantine = create_scratch_table(spark, "sensor_line_quarantine")
    quarantine.append(find_invalid_lines(read_table(spark, data_dir, "sensor_files")))
    return quarantine.read()


def sensor_csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types to find landed files that widen numeric columns to strings."""
    return infer_column_types(read_table(spark, data_dir, "sensor_files"))


def _parse_data_cells(files: DataFrame) -> DataFrame:
    return with_csv_fields(explode_file_lines(files).where(is_data_line(F.col("line"))))


def _infer_cell_type(cell: Column) -> Column:
    return (
        F.when(cell.isNull(), 0)
        .when(is_integer(cell), _INTEGER)
        .when(parse_decimal(cell).isNotNull(), _DOUBLE)
        .when(parse_offset_time(cell).isNotNull(), _TIMESTAMP)
        .otherwise(_STRING)
    )
