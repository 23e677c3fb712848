"""Station feed: daily reports, where later reports supersede earlier ones."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.measures import Range
from skyledger.functions.times import SECOND, floor_time
from skyledger.operators.filters import all_not_null
from skyledger.operators.latest import greatest_per_key
from skyledger.schemas import STATION_REPORT_SCHEMA

ID_PREFIX = "S"
REPORT_KEY = ("station_id", "date")
MEASURES = ("min_temp", "max_temp", "avg_humidity", "precipitation_mm")
# Deduplication keeps the most recently loaded report; the measures are only tie-breakers.
DEDUP_ORDER = ("loaded_time", *MEASURES)
# Decimal places of each measure in the source table.
_DECIMALS = {"min_temp": 1, "max_temp": 1, "avg_humidity": 2, "precipitation_mm": 2}


def normalize_reports(reports: DataFrame) -> DataFrame:
    """Normalize to the source format: rounded measures, midnight dates, whole-second load times."""
    day = F.col("date").cast("date")
    return reports.withColumns(
        {
            "date": day.cast("timestamp_ntz"),
            **{name: F.round(name, decimals) for name, decimals in _DECIMALS.items()},
            "loaded_time": floor_time(F.col("loaded_time"), SECOND),
            "date_text": day.cast("string"),
        }
    )


def get_latest_reports(reports: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest report per station and date (null keys included), plus ``aggregates``."""
    latest = greatest_per_key(reports, REPORT_KEY, DEDUP_ORDER, **aggregates)
    return latest.select(*STATION_REPORT_SCHEMA.names, *aggregates)


def filter_dated_reports(reports: DataFrame) -> DataFrame:
    """Keep reports with a non-null station and date, and add the calendar ``day`` column."""
    return reports.where(all_not_null(*REPORT_KEY)).withColumn(
        "day", F.col("date").cast("date")
    )


def get_daily_reports(reports: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest report per station and calendar day, plus ``aggregates``."""
    return greatest_per_key(
        filter_dated_reports(reports), ["station_id", "day"], DEDUP_ORDER, **aggregates
    )


def get_daily_values(
    reports: DataFrame, measure: str, valid_range: Range, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the latest in-range value of ``measure`` per station and ``day``.

    A station has at most one row per day regardless of how often it reports, so windows
    partitioned by station are safe on the result. The ``carry`` columns come from the same report.
    """
    valid = filter_dated_reports(reports).where(valid_range.holds(measure))
    latest = greatest_per_key(
        valid, ["station_id", "day"], ["loaded_time", measure, *carry]
    )
    return latest.drop("loaded_time")
