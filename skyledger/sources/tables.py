"""Storage-agnostic table interfaces used by the jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.times import timestamp_ntz_literal


class LoadId(NamedTuple):
    """An idempotency key that lets a table skip a write replayed after a job restart."""

    writer: str
    number: int


class Table(ABC):
    """A table that is created on first write and supports one writer at a time."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows, returning an empty DataFrame if the table does not exist yet."""

    @abstractmethod
    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df`` atomically, skipping the write if ``load_id`` is already committed."""

    @abstractmethod
    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""

    def revise(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Overwrite the existing rows with the result of applying ``transform`` to them.

        ``transform`` must only modify rows corresponding to ``affected_df``. Time-partitioned
        tables transform and rewrite only the partitions containing those rows.
        """
        self.replace(transform(self.read()))

    def read_within(
        self, column: str, intervals: Sequence[tuple[datetime, datetime]]
    ) -> DataFrame:
        """Read rows where ``column`` is in any of the disjoint intervals (bounds inclusive)."""
        predicate_template = (
            f"`{column}` BETWEEN TIMESTAMP_NTZ '{{}}' AND TIMESTAMP_NTZ '{{}}'"
        )
        return self.read().where(
            " OR ".join(predicate_template.format(*interval) for interval in intervals)
            or "false"
        )

    def read_after(self, column: str, cutoff: datetime | None) -> DataFrame:
        """Read rows where ``column`` is strictly after ``cutoff``, or all rows if it is None."""
        df = self.read()
        return (
            df
            if cutoff is None
            else df.where(F.col(column) > timestamp_ntz_literal(cutoff))
        )

    def greatest(self, column: str) -> datetime | None:
        """Return the maximum timestamp in ``column``."""
        return self.read().agg(F.max(column)).first()[0]

    def count(self) -> int:
        return self.read().count()

    def holds_rows(self) -> bool:
        return self.count() > 0


class TableStore(Protocol):
    """A database, warehouse or directory that provides tables by name."""

    def table(self, name: str, schema: StructType) -> Table: ...
