"""Deterministic deduplication to one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the greatest row per key, comparing the ``order`` columns in turn with nulls lowest.

    The result contains the keys, the order columns and the aggregates in ``totals``. Partial
    aggregation reduces a hot key to one row per task before the shuffle. Also supports streaming
    DataFrames.
    """
    extra_aggs = [expr.alias(name) for name, expr in totals.items()]
    # This aggregate sorts by its keys. The last is usually a timestamp, which sorts faster than IDs.
    deduplicated = rows.groupBy(*reversed(keys)).agg(
        F.max(F.struct(*order)).alias("_kept"), *extra_aggs
    )
    return deduplicated.select(*keys, "_kept.*", *totals)
