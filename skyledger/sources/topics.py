"""Message topics. Both implementations return :data:`skyledger.schemas.MESSAGE_SCHEMA` rows."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import from_instant
from skyledger.operators.sequences import ROW_NUMBER_BITS
from skyledger.schemas import MESSAGE_SCHEMA
from skyledger.sources.filesystem import Location, SequentialLog
from skyledger.sources.folders import read_parquet_folder, watch_parquet_folder
from skyledger.sources.tables import LoadId

StartPosition = Literal["earliest", "latest"]


class Topic(Protocol):
    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def watch(self, start: StartPosition, checkpoint: str) -> DataFrame:
        """Read the topic as a stream. ``start`` only applies to a new checkpoint."""

    def publish(self, messages: DataFrame, load: LoadId | None = None) -> None:
        """Publish the binary ``value`` column of each row as a message."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's connector is at-least-once, so retries may produce duplicates."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        reader = self.spark.read.format("kafka").options(
            **self.connection, subscribe=self.name
        )
        return from_kafka_records(reader.load())

    def watch(self, start: StartPosition, checkpoint: str) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.connection)
        return from_kafka_records(
            reader.options(subscribe=self.name, startingOffsets=start).load()
        )

    def publish(self, messages: DataFrame, load: LoadId | None = None) -> None:
        writer = messages.select("value").write.format("kafka").mode("append")
        writer.options(**self.connection, topic=self.name).save()

    @property
    def connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        from_instant(F.col("timestamp")).alias("msg_time"),
        "value",
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a shared Parquet folder, for replays and deployments without a broker."""

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        return read_parquet_folder(self.spark, self.folder, MESSAGE_SCHEMA)

    def watch(self, start: StartPosition, checkpoint: str) -> DataFrame:
        skip_offsets = Location(
            self.spark, f"{checkpoint}/start.json"
        ).read_or_create_json(self._last_offsets if start == "latest" else list)
        messages = watch_parquet_folder(self.spark, self.folder, MESSAGE_SCHEMA)
        if not skip_offsets:
            return messages
        skip_offset_map = F.create_map(
            *[F.lit(n).cast("long") for pair in skip_offsets for n in pair]
        )
        is_new = F.col("msg_offset") > skip_offset_map[F.col("msg_partition")]
        return messages.where(F.coalesce(is_new, F.lit(True)))

    def publish(self, messages: DataFrame, load: LoadId | None = None) -> None:
        """Write one topic partition per task, with offsets above those of all earlier calls."""
        root = Location(self.spark, self.folder)
        segment = root / (f"{load.writer}-{load.number}" if load else uuid.uuid4().hex)
        if segment.exists():
            return
        segment_log = SequentialLog(root / "_segments")
        segment_index = len(segment_log)
        segment_log.write(segment_index, segment.path)
        row_number = F.monotonically_increasing_id() % (1 << ROW_NUMBER_BITS)
        staging_dir = root / f"_draft-{segment_index}"
        messages.select(
            F.spark_partition_id().cast("long").alias("msg_partition"),
            (row_number + (segment_index << ROW_NUMBER_BITS)).alias("msg_offset"),
            from_instant(F.current_timestamp()).alias("msg_time"),
            "value",
        ).write.parquet(staging_dir.path)
        staging_dir.rename_to(segment)

    def _last_offsets(self) -> list:
        """Return a (partition, max offset) pair for each topic partition."""
        return self.read().groupBy("msg_partition").agg(F.max("msg_offset")).collect()
