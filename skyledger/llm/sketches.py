"""Mergeable quantile sketches as DataFrames, based on DDSketch (Masson, Rim and Lee, 2019).

A sketch counts non-negative values in logarithmically spaced buckets. Merging sums the counts, so
the result is independent of partitioning and row order. Quantile estimates have a relative error of
at most ``RELATIVE_ERROR``. Covering twelve orders of magnitude takes about 1,400 buckets.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
MIN_INDEXABLE_VALUE = 1e-6

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build one sketch per key as ``bucket`` and ``count`` rows. Near-zero values count as zero."""
    scaled = F.greatest(F.col(value_col) / MIN_INDEXABLE_VALUE, F.lit(1.0))
    bucket = F.ceil(F.log(scaled) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.where(F.col(value_col).isNotNull()).groupBy(*keys, bucket).count()


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across batches or sources."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the total ``count`` and estimated quantiles for each key of the merged sketches.

    ``probabilities`` maps output column names to quantile probabilities between 0 and 1.
    """
    key_window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(key_window.orderBy("bucket")) / F.sum("count").over(
        key_window
    )
    bucket_center = (
        MIN_INDEXABLE_VALUE
        * 2
        / (1 + _BUCKET_GROWTH_FACTOR)
        * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), F.col("bucket"))
    )
    estimate = F.when(F.col("bucket") > 0, bucket_center).otherwise(0.0)
    quantiles = [
        F.min(F.when(F.col("reached") >= p, estimate)).alias(name)
        for name, p in probabilities.items()
    ]
    with_cdf = sketches.withColumn("reached", cdf)
    return with_cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)
