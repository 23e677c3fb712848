"""Producer-side helpers that append station reports and sensor readings to the sources."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger.feeds.sensors import (
    RAW_CSV_SCHEMA,
    CSV_DIALECT,
    MEASURES,
    SUFFIX,
    format_csv_fields,
)
from skyledger.feeds.stations import normalize_reports
from skyledger.functions.times import ZONE_OFFSET, timestamp_ntz_literal
from skyledger.plans.marks import HighWaterMark
from skyledger.sources.tables import Table

_NO_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def append_station_delivery(
    reports: DataFrame, source: Table, watermark: HighWaterMark
) -> None:
    """Advance the watermark to the source's latest load time, then append the normalized reports.

    ``date_text`` and ``mark_before`` are also populated if the source schema includes them.
    """
    watermark.advance(source.greatest("loaded_time"))
    source.append(
        normalize_reports(reports).withColumn(
            "mark_before", timestamp_ntz_literal(watermark.read())
        )
    )


def append_sensor_delivery(
    readings: DataFrame, landing_folder: str, offset: timedelta = ZONE_OFFSET
) -> None:
    """Write readings to the landing folder as new CSV files, each with one header row.

    Existing files are never appended to, so a load only needs to read each file once.
    """
    writer = format_csv_fields(readings, offset).write.mode("append")
    writer.options(header=True, **CSV_DIALECT, **_NO_SUCCESS_MARKER).csv(landing_folder)


def read_sensor_deliveries(spark: SparkSession, landing_folder: str) -> DataFrame:
    """Read the files written by :func:`append_sensor_delivery`, leaving timestamps unparsed."""
    reader = spark.read.schema(RAW_CSV_SCHEMA).options(
        header=True,
        multiLine=True,
        enforceSchema=False,
        pathGlobFilter=f"*{SUFFIX}",
        **CSV_DIALECT,
    )
    raw_df = reader.csv(landing_folder).withColumnRenamed("timestamp", "timestamp_text")
    return raw_df.withColumns({name: raw_df[name].cast("double") for name in MEASURES})
