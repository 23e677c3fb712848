"""High-water mark tracking for the incremental station load."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import ZONE_OFFSET, timestamp_ntz_literal
from skyledger.sources.tables import LoadId, Table

_WATERMARK_COLUMN = "last_loaded_time"


@dataclass(frozen=True)
class HighWaterMark:
    """Stores one watermark per load in a tracker table, as source time plus ``offset``."""

    spark: SparkSession
    tracker: Table
    offset: timedelta = ZONE_OFFSET

    def read(self) -> datetime | None:
        """Return the highest watermark, or ``None`` before the first load."""
        return self.tracker.greatest(_WATERMARK_COLUMN)

    def cutoff(self) -> datetime | None:
        """Return the watermark in source time, as a plain value to allow predicate pushdown."""
        watermark = self.read()
        return watermark and watermark - self.offset

    def past_cutoffs(self) -> list[datetime]:
        """Return the distinct cutoffs recorded by previous loads."""
        watermarks = (
            self.tracker.read().select(_WATERMARK_COLUMN).dropna().distinct().collect()
        )
        return [watermark - self.offset for (watermark,) in watermarks]

    def advance(
        self, loaded_time: datetime | None, load_id: LoadId | None = None
    ) -> None:
        """Record that all rows up to ``loaded_time`` are loaded; ``None`` is a no-op."""
        if loaded_time is not None:
            self.tracker.append(self._row(loaded_time), load_id)

    def reset(self, loaded_time: datetime | None) -> None:
        """Set the watermark to ``loaded_time``, even if that moves it backwards."""
        watermark = timestamp_ntz_literal(loaded_time and loaded_time + self.offset)
        earlier_df = self.tracker.read().where(F.col(_WATERMARK_COLUMN) < watermark)
        self.tracker.replace(
            earlier_df.union(self._row(loaded_time)) if loaded_time else earlier_df
        )

    def _row(self, loaded_time: datetime) -> DataFrame:
        watermark = timestamp_ntz_literal(loaded_time + self.offset).alias(
            _WATERMARK_COLUMN
        )
        return self.spark.range(1, numPartitions=1).select(watermark)
