"""Checkpoint intermediate results of long jobs to shared storage so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.filesystem import Location
from skyledger.workspace import new_scratch_path

SaveFn = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to Parquet. The files are kept, as the returned DataFrame reads them."""
    return _save(df, new_scratch_path(df.sparkSession, "result"))


@contextmanager
def saved_steps(spark: SparkSession) -> Iterator[SaveFn]:
    """Yield a function that checkpoints DataFrames to temporary files, deleted on exit."""
    checkpoint_dir = new_scratch_path(spark, "steps")
    step_ids = count()
    try:
        yield lambda df: _save(df, f"{checkpoint_dir}/{next(step_ids)}")
    finally:
        Location(spark, checkpoint_dir).remove()


def _save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    Shuffle file cleanup is enabled for the write, since nothing reads those files afterwards.
    """
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
