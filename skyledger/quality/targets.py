"""Reconcile the two station targets with each other and with the load history."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.stations import REPORT_KEY
from skyledger.functions.times import (
    DAY,
    ZONE_OFFSET,
    timestamp_ntz_literal,
    shift,
    to_slot_index,
)
from skyledger.operators.joins import broadcast_if_small
from skyledger.schemas import STATION_REPORT_SCHEMA
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize


def reconcile_targets(final: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Return each station and date for which the targets differ in values or row counts."""
    final_count = F.col("in_final")
    warehouse_count = F.col("in_warehouse")
    row_counts = (
        _union_tagged(final=final, warehouse=warehouse)
        .groupBy(*STATION_REPORT_SCHEMA.names)
        .agg(
            F.count_if(F.col("side") == "final").alias("in_final"),
            F.count_if(F.col("side") == "warehouse").alias("in_warehouse"),
        )
    )
    finding = (
        F.when(F.sum(warehouse_count) == 0, "only_final")
        .when(F.sum(final_count) == 0, "only_warehouse")
        .when(F.min(F.least(final_count, warehouse_count)) == 0, "values_differ")
        .otherwise("copies_differ")
    )
    matched_count = F.sum(F.least(final_count, warehouse_count))
    return (
        row_counts.groupBy(*REPORT_KEY)
        .agg(
            finding.alias("finding"),
            F.sum(final_count).alias("final_rows"),
            F.sum(warehouse_count).alias("warehouse_rows"),
            (F.sum(final_count) - matched_count).alias("surplus_final"),
            (F.sum(warehouse_count) - matched_count).alias("surplus_warehouse"),
        )
        .where("surplus_final + surplus_warehouse > 0")
    )


def audit_loads(
    tracker: DataFrame,
    source: DataFrame,
    final: DataFrame,
    warehouse: DataFrame,
    offset: timedelta = ZONE_OFFSET,
) -> DataFrame:
    """Compare each past load's expected row count with the actual count in each target.

    Loads are exploded by the days they span, so rows can be matched with an equi-join on the day.
    The tracker has one row per load regardless of data volume, so an unpartitioned window is safe.
    """
    cutoffs = tracker.select(shift(F.col("last_loaded_time"), -offset).alias("cutoff"))
    loads = materialize(
        cutoffs.dropna()
        .distinct()
        .withColumn("previous_cutoff", F.lag("cutoff").over(Window.orderBy("cutoff")))
    )
    min_cutoff, max_cutoff = loads.agg(F.min("cutoff"), F.max("cutoff")).first()
    days = F.sequence(
        to_slot_index(F.coalesce("previous_cutoff", "cutoff"), DAY),
        to_slot_index(F.col("cutoff"), DAY),
    )
    rows_with_load = (
        _union_tagged(source=source, final=final, warehouse=warehouse)
        .where(F.col("loaded_time") <= timestamp_ntz_literal(max_cutoff))
        .withColumn(
            "day",
            to_slot_index(
                F.greatest("loaded_time", timestamp_ntz_literal(min_cutoff)), DAY
            ),
        )
        .join(broadcast_if_small(loads.withColumn("day", F.explode(days))), "day")
        .where(
            "loaded_time <= cutoff AND coalesce(loaded_time > previous_cutoff, true)"
        )
    )

    def count_rows(side: str):
        return F.count_if(F.col("side") == side).alias(f"{side}_rows")

    source_key = F.when(F.col("side") == "source", F.struct(*REPORT_KEY))
    counts = rows_with_load.groupBy("cutoff").agg(
        count_rows("source"),
        F.count_distinct(source_key).alias("expected_rows"),
        count_rows("final"),
        count_rows("warehouse"),
    )
    counts_match = F.expr(
        "final_rows = expected_rows AND warehouse_rows = expected_rows"
    )
    return (
        loads.join(counts, "cutoff", "left")
        .fillna(0)
        .withColumn("balanced", counts_match)
    )


def station_target_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between the relational and warehouse station targets."""
    table_names = ("final_station", "weather_station_data")
    return reconcile_targets(
        *[read_table(spark, data_dir, name) for name in table_names]
    )


def station_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each past load was written to both targets exactly once."""
    table_names = (
        "load_time_tracker",
        "station_data",
        "final_station",
        "weather_station_data",
    )
    return audit_loads(*[read_table(spark, data_dir, name) for name in table_names])


def _union_tagged(**dfs: DataFrame) -> DataFrame:
    tagged = [df.withColumn("side", F.lit(side)) for side, df in dfs.items()]
    return reduce(DataFrame.unionByName, tagged)
