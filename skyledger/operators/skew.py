"""Handle data skew by processing hot keys separately from the remaining keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.joins import join_null_safe
from skyledger.session import shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]

# Groups below this row count are cheap to join in one task, regardless of their share of the input.
LEAST_CROWD_TO_JOIN = 100_000


def crowded_groups(
    rows: DataFrame, keys: Sequence[str], least_rows: int = 1
) -> DataFrame:
    """Return the hot keys: those with more rows than an average shuffle partition.

    Keys with fewer than ``least_rows`` rows are excluded. There are always fewer hot keys than
    shuffle partitions, so the result is small enough to embed in the query plan, without scratch
    storage, and to mark for broadcast.
    """
    spark = rows.sparkSession
    key_counts = rows.groupBy(*keys).count()
    rows_per_partition = key_counts.agg(F.sum("count")).scalar() / shuffle_partitions(
        spark
    )
    is_hot_key = (F.col("count") > rows_per_partition) & (F.col("count") >= least_rows)
    hot_keys = key_counts.where(is_hot_key).select(*keys)
    return F.broadcast(spark.createDataFrame(hot_keys.toArrow(), hot_keys.schema))


def apply_by_group_size(
    rows: DataFrame, keys: Sequence[str], *, ordinary: Transform, crowded: Transform
) -> DataFrame:
    """Apply ``crowded`` to hot keys and the equivalent but cheaper ``ordinary`` to the rest."""
    hot_keys = crowded_groups(rows, keys)
    if hot_keys.isEmpty():
        return ordinary(rows)
    return ordinary(join_null_safe(rows, hot_keys, keys, "left_anti")).unionByName(
        crowded(join_null_safe(rows, hot_keys, keys, "left_semi"))
    )


def make_skew_aware_join(rows: DataFrame, keys: Sequence[str]) -> Transform:
    """Return a function that joins ``rows`` to a summary table with at most one row per key.

    Hot keys use a broadcast join to avoid shuffling their rows; the broadcast has fewer rows than
    there are shuffle partitions. Hot keys are detected once, so the function can be reused in a
    loop. ``rows`` is read more than once and should be materialized or cached.
    """
    join_keys = list(keys)
    hot_keys = crowded_groups(rows, keys, LEAST_CROWD_TO_JOIN)
    if hot_keys.isEmpty():
        return lambda summary: rows.join(summary, join_keys)

    def join_summary(summary: DataFrame) -> DataFrame:
        hot_df = rows.join(
            F.broadcast(summary.join(hot_keys, join_keys, "left_semi")), join_keys
        )
        return (
            rows.join(hot_keys, join_keys, "left_anti")
            .join(summary, join_keys)
            .unionByName(hot_df)
        )

    return join_summary
