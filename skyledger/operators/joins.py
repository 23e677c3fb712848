"""Join helpers for nullable, skewed and low-cardinality keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.session import shuffle_partitions

ROWS_PER_SALT_BUCKET = 256
MAX_LOOKUP_ROWS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has at most ``MAX_LOOKUP_ROWS`` rows.

    Intended for low-cardinality join keys, where a shuffle would leave most tasks idle. Triggers a
    count. Larger tables are returned unchanged and use a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_LOOKUP_ROWS else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_salted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Perform a many-to-many inner join, salting hot keys to distribute them across tasks.

    Adaptive query execution detects skew from input size, so it misses keys with small inputs but
    high fan-out. Instead, each key's left rows are counted and hashed on ``spread_by`` into salt
    buckets of about ``rows_per_slice`` rows, and its right rows are replicated to every bucket.
    """
    hot_keys = (
        left.groupBy(*keys)
        .agg(F.ceil(F.count("*") / rows_per_slice).alias("_slices"))
        .where("_slices > 1")
    )
    num_buckets = F.coalesce("_slices", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_count = df.join(hot_keys, list(keys), "left")
        return with_bucket_count.withColumn("_slice", salt).drop("_slices")

    salted = add_salt(left, F.pmod(F.xxhash64(spread_by), num_buckets))
    replicated = add_salt(right, F.explode(F.sequence(F.lit(0), num_buckets - 1)))
    return (
        repartition_for_fanout(salted, *keys, "_slice")
        .join(replicated, [*keys, "_slice"])
        .drop("_slice")
    )


def repartition_for_fanout(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count to prevent AQE coalescing."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)
