"""Helpers for starting streaming queries: triggers, checkpoints and idempotent sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.filesystem import writer_id
from skyledger.sources.tables import LoadId
from skyledger.sources.topics import StartPosition
from skyledger.workspace import new_scratch_path

DEFAULT_INTERVAL = "5 minutes"
# Lets AQE coalesce cached plans. Without it, a small cached micro-batch still runs one task per
# shuffle partition. It is set on the streaming query's cloned session.
_ADAPT_CACHED_PLANS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


@dataclass(frozen=True)
class StreamOptions:
    """Streaming query options. With no ``interval``, the query processes available data and stops."""

    checkpoint: str
    interval: str | None = DEFAULT_INTERVAL
    start: StartPosition = "latest"

    def for_part(self, name: str) -> "StreamOptions":
        """Return a copy with its own checkpoint subdirectory, for one of several queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")


@dataclass(frozen=True)
class StreamingQueryGroup:
    """Related streaming queries that are awaited and stopped together."""

    queries: Sequence[StreamingQuery]

    def awaitTermination(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def backfill_options(checkpoint: str) -> StreamOptions:
    """Return options that process all available data from the earliest offset and then stop."""
    return StreamOptions(checkpoint, interval=None, start="earliest")


def append_to_folder(
    stream_df: DataFrame, folder: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a Parquet directory. The sink's metadata log ensures exactly-once output."""
    writer = (
        stream_df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", folder)
    )
    return _start(writer, options)


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, LoadId], object],
    options: StreamOptions,
) -> StreamingQuery:
    """Call ``batch_fn`` with each micro-batch and its load ID, which is stable across restarts."""
    stream_writer_id = writer_id(stream_df.sparkSession, options.checkpoint)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.sparkSession.conf.set(_ADAPT_CACHED_PLANS, True)
        batch_fn(batch_df, LoadId(stream_writer_id, batch_id))

    return _start(stream_df.writeStream.foreachBatch(process_batch), options)


def run_periodically(
    spark: SparkSession, job: Callable[[], object], interval: str | None
) -> StreamingQuery:
    """Run a job that tracks its own progress on every trigger, or once if there is no interval."""
    rate_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    options = StreamOptions(new_scratch_path(spark, "ticks"), interval)
    return _start(
        rate_df.writeStream.foreachBatch(lambda batch_df, batch_id: job()), options
    )


def _start(writer: DataStreamWriter, options: StreamOptions) -> StreamingQuery:
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )
