"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import join_null_safe


def count_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's value counts as ``copies`` (0 for null), plus any ``extra_aggs``."""
    return df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("copies"), *extra_aggs
    )


def find_middle_values(
    counts: DataFrame, keys: Sequence[str], value_col: str, bucket: Column
) -> DataFrame:
    """Find each group's ``lower_middle`` and ``upper_middle`` from :func:`count_values` output.

    Spark's exact ``percentile`` holds all of a group's values in one task's memory. This instead
    builds a histogram over ``bucket``, a coarse expression that must be non-decreasing in the
    value. The histogram identifies the buckets containing the median, and only their distinct
    values are sorted. Nulls are ignored.
    """
    bucketed = counts.select(*keys, value_col, "copies", bucket.alias("_band"))
    group_window = Window.partitionBy(*keys)
    group_size = F.sum("_size").over(group_window)
    median_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum("copies").alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_band"))
                - F.col("_size"),
                "_lower": F.shiftright(group_size + 1, 1),
                "_upper": F.shiftright(group_size, 1) + 1,
            }
        )
        .where("_before < _upper AND _before + _size >= _lower")
    )
    bucket_window = Window.partitionBy(*keys, "_band").orderBy(value_col)
    return (
        join_null_safe(bucketed, median_buckets, [*keys, "_band"])
        .withColumn("_reached", F.col("_before") + F.sum("copies").over(bucket_window))
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.expr("_reached >= _lower"), F.col(value_col))).alias(
                "lower_middle"
            ),
            F.min(F.when(F.expr("_reached >= _upper"), F.col(value_col))).alias(
                "upper_middle"
            ),
        )
    )
