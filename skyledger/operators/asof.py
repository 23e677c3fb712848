"""As-of join that finds the latest record at or before a timestamp without a range join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import to_slot_index
from skyledger.operators.filters import all_not_null
from skyledger.operators.sequences import (
    block_width,
    with_range_partition_id,
    replicate_to_later_blocks,
    with_running_aggregate,
)
from skyledger.operators.skew import apply_by_group_size
from skyledger.workspace import materialize

_AS_OF_ORDER = ["_time", "_probe"]


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Match each left row to the latest right row at most ``tolerance`` before it.

    The right row's non-key columns are added as the struct ``match``. Timestamp ties are broken by
    the greatest value, column by column. Null keys and timestamps never match. Both sides are
    unioned, shuffled once by key and period, and forward-filled with the latest right row. Groups
    too large for one task are range-partitioned first.
    """
    width = block_width(left, tolerance)
    left_events = left.withColumns(
        {
            "_time": F.col(left_time),
            "_period": to_slot_index(F.col(left_time), width),
            "_probe": F.lit(True),
        }
    )
    right_events = replicate_to_later_blocks(
        right.where(all_not_null(*keys)), right_time, tolerance, width
    ).select(
        *keys,
        F.col("_block").alias("_period"),
        F.col(right_time).alias("_time"),
        F.struct(right_time, *right.drop(right_time, *keys).columns).alias("_fact"),
        F.lit(False).alias("_probe"),
    )
    partition_cols = ["_period", *keys]
    filled = apply_by_group_size(
        left_events.unionByName(right_events, allowMissingColumns=True),
        partition_cols,
        ordinary=lambda events: _forward_fill_single_window(events, partition_cols),
        crowded=lambda events: _forward_fill_across_ranges(events, partition_cols),
    )
    is_within_tolerance = F.col("_time") - F.col("_latest")[right_time] <= F.lit(
        tolerance
    )
    match = F.when(is_within_tolerance, F.col("_latest"))
    return filled.where("_probe").select(*left.columns, match.alias("match"))


def _forward_fill_single_window(
    events: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    ordered_window = Window.partitionBy(*partition_cols).orderBy(*_AS_OF_ORDER)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return events.withColumn("_latest", F.max("_fact").over(running_window))


def _forward_fill_across_ranges(
    events: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Forward-fill skewed groups across range partitions.

    The sort key includes the source partition ID so that even exact duplicates can be split up.
    """
    tagged = events.withColumn("_origin", F.spark_partition_id())
    partitioned = materialize(
        with_range_partition_id(
            tagged, "_range", [*partition_cols, *_AS_OF_ORDER, "_origin"]
        )
    )
    filled = with_running_aggregate(
        partitioned,
        "_latest",
        F.col("_fact"),
        keys=partition_cols,
        order=_AS_OF_ORDER,
        block=F.col("_range"),
    )
    return filled.drop("_origin", "_range")
