"""Replay stored rows through a streaming job to rebuild its tables from history.

Rows are delivered in batches. The job stops after each batch and restarts from its checkpoint,
as it would when run on a schedule.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.folders import watch_parquet_folder
from skyledger.streaming.running import (
    StreamingQueryGroup,
    StreamOptions,
    backfill_options,
)
from skyledger.workspace import materialize, new_scratch_path


class ReplayFeed:
    """A folder-backed streaming source that delivers the given batches one at a time."""

    def __init__(self, batches: Sequence[DataFrame]):
        self.spark = batches[0].sparkSession
        self.folder = new_scratch_path(self.spark, "feed")
        self.instalments = batches

    def stream(self) -> DataFrame:
        return watch_parquet_folder(self.spark, self.folder, self.instalments[0].schema)

    def deliver(self, batch_index: int) -> None:
        self.instalments[batch_index].write.parquet(f"{self.folder}/{batch_index}")


def feed_by_time(df: DataFrame, time_col: str) -> ReplayFeed:
    """Build a two-batch feed split at the approximate median time, with nulls in the second."""
    median_time = df.agg(F.percentile_approx(time_col, 0.5, 100)).first()[0]
    in_first_half = F.coalesce(
        F.col(time_col) <= timestamp_ntz_literal(median_time), F.lit(False)
    )
    return ReplayFeed([df.where(in_first_half), df.where(~in_first_half)])


def feed_by_offset(messages: DataFrame) -> ReplayFeed:
    """Build a two-batch feed split at the midpoint of each partition's offset range."""
    midpoint = F.min("msg_offset") / 2 + F.max("msg_offset") / 2
    midpoints = materialize(
        messages.groupBy("msg_partition").agg(midpoint.alias("middle"))
    )
    joined = messages.join(broadcast_if_small(midpoints), "msg_partition")
    in_first_half = F.col("msg_offset") <= F.col("middle")
    return ReplayFeed(
        [
            joined.where(condition).select(*messages.columns)
            for condition in (in_first_half, ~in_first_half)
        ]
    )


def replay(
    start_job: Callable[[StreamOptions], StreamingQuery | StreamingQueryGroup],
    *feeds: ReplayFeed,
) -> StreamOptions:
    """Run a job once per feed batch and return the options needed to resume it."""
    options = backfill_options(new_scratch_path(feeds[0].spark, "checkpoint"))
    for batch_index in range(len(feeds[0].instalments)):
        for feed in feeds:
            feed.deliver(batch_index)
        start_job(options).awaitTermination()
    return options
