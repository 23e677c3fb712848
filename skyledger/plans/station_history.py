"""Revision history (SCD Type 2) of station reports, with a validity interval per version."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.stations import MEASURES, DEDUP_ORDER, REPORT_KEY
from skyledger.functions.times import to_slot_index
from skyledger.operators.filters import all_not_null
from skyledger.operators.latest import greatest_per_key
from skyledger.operators.runs import collapse_runs
from skyledger.operators.sequences import block_width, with_running_aggregate
from skyledger.operators.skew import apply_by_group_size
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.workspace import materialize


def build_revision_history(reports: DataFrame) -> DataFrame:
    """Return the numbered versions of each report with their validity intervals.

    Nearly all reports are sent only a few times, so a single window computes their versions. Skewed
    keys with too many rows for one task use a slower path that partitions them into time blocks.
    """
    valid_reports = reports.where(all_not_null(*REPORT_KEY, "loaded_time"))
    versions = apply_by_group_size(
        valid_reports,
        REPORT_KEY,
        ordinary=_versions_in_one_window,
        crowded=_versions_in_blocks,
    )
    version = F.col("version").cast("int")
    return versions.select(*REPORT_KEY, version, "values.*", "valid_from", "valid_to")


def station_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the revision history for point-in-time queries on station reports."""
    history = create_scratch_table(spark, "station_history")
    history.replace(build_revision_history(read_table(spark, data_dir, "station_data")))
    return history.read()


def _versions_in_one_window(reports: DataFrame) -> DataFrame:
    report_window = Window.partitionBy(*REPORT_KEY).orderBy(*DEDUP_ORDER)
    return (
        reports.withColumn("values", F.struct(*MEASURES))
        .withColumn("next_time", F.lead("loaded_time").over(report_window))
        .where("next_time IS DISTINCT FROM loaded_time")
        .withColumn("former_values", F.lag("values").over(report_window))
        .where("former_values IS DISTINCT FROM values")
        .select(
            *REPORT_KEY,
            "values",
            F.col("loaded_time").alias("valid_from"),
            F.lead("loaded_time").over(report_window).alias("valid_to"),
            F.row_number().over(report_window).alias("version"),
        )
    )


def _versions_in_blocks(reports: DataFrame) -> DataFrame:
    deduplicated = greatest_per_key(reports, [*REPORT_KEY, "loaded_time"], MEASURES)
    with_values = deduplicated.withColumn("values", F.struct(*MEASURES))
    intervals = collapse_runs(with_values, REPORT_KEY, "loaded_time", "values").select(
        *REPORT_KEY,
        "values",
        F.col("started_at").alias("valid_from"),
        F.col("next_started_at").alias("valid_to"),
    )
    return with_running_aggregate(
        materialize(intervals),
        "version",
        F.lit(1),
        keys=REPORT_KEY,
        order=["valid_from"],
        block=to_slot_index(F.col("valid_from"), block_width(intervals)),
        combine=F.sum,
        inclusive=True,
    )
