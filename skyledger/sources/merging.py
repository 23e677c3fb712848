"""Incremental merges into partitioned Parquet tables, with cost scaling with the change size."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyledger.sources.parquet import ParquetTable, Partition
from skyledger.sources.tables import LoadId
from skyledger.workspace import cached

APPENDS_PER_COMPACTION = 64


def merge_into(
    table: ParquetTable,
    updates_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

    ``updates_df`` must already be in merged form, since it is written as is to a new table.
    """
    if table.version == 0:
        table.append(updates_df)
        return
    with cached(updates_df):
        table.revise(updates_df, lambda existing_df: merge_fn(existing_df, updates_df))


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table of partial aggregates that are appended on write and merged on read.

    ``fold`` must accept its own output and must not move rows between partitions. A late-arriving
    row then adds just one small file, and a partition is compacted only after many appends.
    """

    parts: ParquetTable
    fold: Callable[[DataFrame], DataFrame]

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        return self.fold(self.parts.read(partitions))

    def add(self, df: DataFrame, load_id: LoadId) -> None:
        self.parts.append(self.fold(df), load_id)
        if partitions_to_compact := self.parts.partitions(
            least_writes=APPENDS_PER_COMPACTION
        ):
            self.parts.rewrite(partitions_to_compact, self.read(partitions_to_compact))
