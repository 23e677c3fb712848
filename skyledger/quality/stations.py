"""Data quality checks for the station source: invalid values, missing days and late arrivals."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.stations import ID_PREFIX, MEASURES, filter_dated_reports
from skyledger.functions.measures import (
    STATION_HUMIDITY,
    STATION_MAX_CELSIUS,
    STATION_MIN_CELSIUS,
    STATION_PRECIPITATION,
    Range,
)
from skyledger.functions.times import truncate_to_month
from skyledger.operators.filters import all_not_null
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.tables import Table

log = logging.getLogger(__name__)

SOURCE_LIMITS = {
    "min_temp": STATION_MIN_CELSIUS,
    "max_temp": STATION_MAX_CELSIUS,
    "avg_humidity": STATION_HUMIDITY,
    "precipitation_mm": STATION_PRECIPITATION,
}


def build_validation_rules(limits: Mapping[str, Range]) -> dict[str, Column]:
    """Map each rule name to a predicate that is true when a report violates the rule."""
    is_valid_id = F.col("station_id").rlike(rf"^{ID_PREFIX}\d+\z")
    out_of_range = [~limit.holds(name) for name, limit in limits.items()]
    return {
        "bad_id": ~F.coalesce(is_valid_id, F.lit(False)),
        "no_time": ~all_not_null("date", "loaded_time"),
        "future_date": F.col("date") > F.col("loaded_time"),
        "no_measure": ~all_not_null(*MEASURES),
        "out_of_range": F.greatest(F.lit(False), *out_of_range),
        "temp_order": F.col("max_temp") < F.col("min_temp"),
    }


def validate_reports(
    reports: DataFrame,
    clean: Table,
    quarantine: Table,
    limits: Mapping[str, Range] = SOURCE_LIMITS,
) -> dict[str, int]:
    """Append valid reports to ``clean`` and invalid ones, with their ``faults``, to ``quarantine``.

    Returns the number of violations per rule.
    """
    rules = build_validation_rules(limits)
    violations = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in rules.items()]
    )
    quarantine.append(
        reports.withColumn("faults", violations).where(F.col("faults") != "")
    )
    clean.append(reports.where(violations == ""))
    counts = reports.agg(
        *[F.count_if(is_violated).alias(name) for name, is_violated in rules.items()]
    )
    counts_by_rule = counts.first().asDict()
    log.info("Station reports that break each rule: %s", counts_by_rule)
    return counts_by_rule


def missing_days(reports: DataFrame) -> DataFrame:
    """Return the missing date ranges between consecutive reported days for each station."""
    reported_days = filter_dated_reports(reports).select("station_id", "day").distinct()
    next_day = F.lead("day").over(Window.partitionBy("station_id").orderBy("day"))
    return reported_days.select(
        "station_id",
        F.date_add("day", 1).alias("first_missing"),
        F.date_sub(next_day, 1).alias("last_missing"),
        (F.datediff(next_day, "day") - 1).alias("missing_days"),
    ).where("missing_days > 0")


def compute_arrival_delay(reports: DataFrame) -> DataFrame:
    """Compute monthly statistics on the days until a report's first arrival and last correction.

    Delays are whole days, so exact percentiles can be computed from a small histogram per month.
    """
    arrivals = (
        filter_dated_reports(reports)
        .where(all_not_null("loaded_time"))
        .groupBy("station_id", "day")
        .agg(
            F.min("loaded_time").alias("earliest"), F.max("loaded_time").alias("latest")
        )
    )

    def days_until(time_col: str) -> Column:
        return F.datediff(F.col(time_col).cast("date"), "day")

    histogram = arrivals.groupBy(
        truncate_to_month(F.col("day")).alias("month"),
        days_until("earliest").alias("delay"),
    ).agg(
        F.count("*").alias("reports"),
        F.count_if(F.col("earliest") != F.col("latest")).alias("resent"),
        F.max(days_until("latest")).alias("settling"),
    )
    month_window = Window.partitionBy("month")

    def compute_delay_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("reached") * 100 >= F.col("total") * percent, F.col("delay"))
        )

    return (
        histogram.withColumn(
            "reached", F.sum("reports").over(month_window.orderBy("delay"))
        )
        .withColumn("total", F.sum("reports").over(month_window))
        .groupBy("month")
        .agg(
            F.sum("reports").alias("reports"),
            F.sum("resent").alias("resent"),
            compute_delay_percentile(50).alias("median_delay"),
            compute_delay_percentile(95).alias("p95_delay"),
            F.max("delay").alias("max_delay"),
            F.max("settling").alias("max_settling"),
        )
    )


def station_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the source against format and range rules and return the quarantined reports."""
    quarantine = create_scratch_table(spark, "station_quarantine")
    reports = read_table(spark, data_dir, "station_data")
    validate_reports(
        reports, create_scratch_table(spark, "clean_station_data"), quarantine
    )
    return quarantine.read()


def station_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing date ranges for each station."""
    return missing_days(read_table(spark, data_dir, "station_data"))


def station_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival and correction delays to help size the lookback window for reloads."""
    return compute_arrival_delay(read_table(spark, data_dir, "station_data"))
