"""Window calculations over ordered data that avoid sorting an entire key in one task.

A plain window sends all rows of a key to one task. These operators split the ordered rows into
blocks and partition windows by block and key. Each block gets the history it needs either as a few
replicated rows or as one summary row per earlier block.

Windows list the block before the key. Spark sorts fastest when the first column's eight-byte prefix
determines the order, and IDs such as ``Sensor_1042`` share a common prefix.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import HOUR, WEEK, shift, to_slot_index, to_epoch_micros
from skyledger.session import shuffle_partitions
from skyledger.workspace import materialize

# monotonically_increasing_id stores the row number in this many low bits, below the partition ID.
ROW_NUMBER_BITS = 33
_OFFSET_BLOCK_BITS = 12
_MAX_BLOCK_WIDTH = 6 * HOUR


def block_width(df: DataFrame, lookback: timedelta = timedelta(0)) -> timedelta:
    """Return a block duration short enough to spread one week of one key across all tasks.

    Blocks therefore shrink as the cluster grows. They are always at least twice as wide as
    ``lookback``, so at most half of the rows need to be replicated.
    """
    return max(
        min(WEEK / shuffle_partitions(df.sparkSession), _MAX_BLOCK_WIDTH), 2 * lookback
    )


def with_range_partition_id(
    df: DataFrame, output_col: str, order: Sequence[str]
) -> DataFrame:
    """Split rows by ``order`` into ranges of roughly equal size and add the partition ID.

    Range boundaries are sampled, so materialize the result before reading it more than once.
    """
    return df.repartitionByRange(*order).withColumn(output_col, F.spark_partition_id())


def with_blocks(
    points: DataFrame, keys: Sequence[str], time_col: str, tie_break: Sequence[str] = ()
) -> DataFrame:
    """Add ``_block``, an index that is non-decreasing over each key's ordered points.

    Points that need a ``tie_break`` may all share one timestamp, so time blocks cannot split them.
    They are range-partitioned on the full sort key instead, at the cost of an extra shuffle.
    """
    if tie_break:
        return with_range_partition_id(points, "_block", [*keys, time_col, *tie_break])
    return points.withColumn(
        "_block", to_slot_index(F.col(time_col), block_width(points))
    )


def replicate_to_later_blocks(
    df: DataFrame, time_col: str, lookback: timedelta, width: timedelta
) -> DataFrame:
    """Emit each row for its ``_block`` and, with ``_lent`` > 0, later ones within ``lookback``."""
    blocks = F.sequence(
        to_slot_index(F.col(time_col), width),
        to_slot_index(shift(F.col(time_col), lookback), width),
    )
    return df.select("*", F.posexplode(blocks).alias("_lent", "_block"))


def with_lookback_columns(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    lookback: timedelta,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add ``build_columns(window)``, using a per-key window ordered by epoch microseconds.

    The window is only guaranteed complete within ``lookback``; older points may or may not appear.
    """
    new_cols = build_columns(Window.partitionBy("_block", *keys).orderBy("_micros"))
    return (
        replicate_to_later_blocks(
            points, time_col, lookback, block_width(points, lookback)
        )
        .repartition("_block", *keys)
        .withColumn("_micros", to_epoch_micros(F.col(time_col)))
        .withColumns(new_cols)
        .where("_lent = 0")
        .select(*points.columns, *new_cols)
    )


def sum_steps(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    steps: Mapping[str, Column],
    periods: Sequence[str] = (),
) -> DataFrame:
    """Count the ``points`` and sum each expression in ``steps`` per key and period.

    A step expression compares a point's columns with the preceding point's, exposed as
    ``previous_<column>``, regardless of the time gap. Null steps count as 0. Periods, such as days,
    must not overlap in time.
    """
    block_keys = ["_block", *keys, *periods]
    value_cols = points.drop(*block_keys).columns
    block_window = Window.partitionBy(*block_keys).orderBy(time_col)
    block_summaries = (
        with_blocks(points, keys, time_col)
        .repartition(*block_keys)
        .withColumns(
            {f"previous_{name}": F.lag(name).over(block_window) for name in value_cols}
        )
        .groupBy(*block_keys)
        .agg(
            F.count("*").alias("points"),
            *[F.sum(step).alias(name) for name, step in steps.items()],
            *[F.max_by(name, time_col).alias(f"_last_{name}") for name in value_cols],
            *[F.min_by(name, time_col).alias(name) for name in value_cols],
        )
    )
    # Each summary holds its block's first point, whose step from the previous block is still missing.
    key_window = Window.partitionBy(*keys).orderBy(time_col)
    lag_cols = {
        f"previous_{name}": F.lag(f"_last_{name}").over(key_window)
        for name in value_cols
    }
    totals = [
        F.sum(F.zeroifnull(name) + F.zeroifnull(steps[name])).alias(name)
        for name in steps
    ]
    per_period = block_summaries.withColumns(lag_cols).groupBy(*keys, *periods)
    return per_period.agg(F.sum("points").alias("points"), *totals)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    combine: Callable[[str], Column] = F.max,
    inclusive: bool = False,
) -> DataFrame:
    """Add a running aggregate of ``value`` over each key's preceding rows, null if there are none.

    ``block`` must be non-decreasing in ``order``, and ``combine`` must support re-aggregation, as
    ``max``, ``min`` and ``sum`` do. Set ``inclusive`` to include the current row.
    """
    blocked_df = df.withColumns({"_block": block, "_value": value, "_own": F.lit(True)})
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover_df = (
        blocked_df.groupBy(*keys, "_block")
        .agg(combine("_value").alias("_value"))
        .withColumns(
            {"_value": combine("_value").over(preceding_blocks), "_own": F.lit(False)}
        )
    )
    running_window = (
        Window.partitionBy("_block", *keys)
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    return (
        blocked_df.unionByName(carryover_df, allowMissingColumns=True)
        .repartition("_block", *keys)
        .withColumn(output_col, combine("_value").over(running_window))
        .where("_own")
        .select(*df.columns, output_col)
    )


def with_running_max_by_offset(
    messages: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add the maximum ``value`` over earlier messages in the same topic partition."""
    return with_running_aggregate(
        messages,
        output_col,
        value,
        keys=["msg_partition"],
        order=["msg_offset"],
        block=F.shiftright("msg_offset", _OFFSET_BLOCK_BITS),
    )


def with_rank(
    df: DataFrame, output_col: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add a global 1-based row number for a total order, using a parallel range sort."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", ROW_NUMBER_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    row_index = F.col("_id") % (1 << ROW_NUMBER_BITS)
    return sorted_df.withColumn(
        output_col, F.get(F.lit(list(offsets)), partition_id) + row_index
    ).drop("_id")
