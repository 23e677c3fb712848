"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory under ``data`` and is committed by a new numbered manifest under
``_versions``, so a job that fails mid-write leaves the previous version readable.
Files are immutable. A long-running job deletes the directories it wrote itself once they have been
unreferenced for a grace period (one hour by default); nothing else is ever deleted.
"""

import time
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.times import HOUR, truncate_to_month
from skyledger.sources.filesystem import Location, SequentialLog
from skyledger.sources.tables import LoadId, Table

_UNPARTITIONED = ""
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A day, or the first day of a month. Strings can also represent years outside Python's date range.
Partition = date | str | None


@dataclass(frozen=True)
class Partitioning:
    """A daily or monthly partition spec on a column, stored as ``name=<date>`` directories."""

    name: str
    column: str
    monthly: bool

    def label(self) -> Column:
        """Return each row's partition value as a string."""
        time_col = F.col(self.column)
        return (
            truncate_to_month(time_col) if self.monthly else time_col.cast("date")
        ).cast("string")


def by_day(column: str) -> Partitioning:
    return Partitioning("day", column, monthly=False)


def by_month(column: str) -> Partitioning:
    return Partitioning("in_month", column, monthly=True)


# Partition specs for the tables that receive late corrections.
TABLE_PARTITIONING = {
    "final_station": by_month("date"),
    "weather_station_data": by_month("date"),
    "weather_history": by_day("loaded_time"),
}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


class ParquetTable(Table):
    """A versioned table in a directory. If no schema is declared, the first write defines it."""

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        schema: StructType | None = None,
        partitioning: Partitioning | None = None,
        grace: timedelta = HOUR,
    ):
        self._spark = spark
        self._root = Location(spark, table_dir)
        self._versions = SequentialLog(self._root / "_versions")
        self._schema = schema
        self._partitioning = partitioning
        self._grace = grace
        self._own_folders: set[str] = set()
        self._superseded_at: dict[str, float] = {}

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return len(self._versions)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read a snapshot of all or selected partitions. Later writes do not affect the result."""
        manifest = self._state()
        if manifest["schema"] is None:
            raise FileNotFoundError(f"No table has been written to {self._root.path}")
        keys = (
            manifest["folders"]
            if partitions is None
            else {_partition_key(value) for value in partitions}
        )
        paths = [path for key in keys for path in manifest["folders"].get(key, [])]
        return self._scan(paths, StructType.fromJson(manifest["schema"]))

    def holds_rows(self) -> bool:
        return self.version > 0 and not self.read().isEmpty()

    def partitions(self, least_writes: int = 1) -> list[Partition]:
        """List partitions with at least ``least_writes`` writes. Unpartitioned data is ``""``."""
        partition_paths = self._state()["folders"]
        keys = [
            key for key in partition_paths if len(partition_paths[key]) >= least_writes
        ]
        return [None if key == _NULL_PARTITION else key for key in sorted(keys)]

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values (calendar days or months) in ``df``."""
        return [
            row[0] for row in df.select(self._partitioning.label()).distinct().collect()
        ]

    def next_load(self, writer_id: str) -> LoadId:
        """Return the writer's next uncommitted load ID."""
        return LoadId(writer_id, self._state()["loads"].get(writer_id, -1) + 1)

    def holds(self, load_id: LoadId | None) -> bool:
        """Return whether the load has already been committed."""
        return load_id is not None and load_id < self.next_load(load_id.writer)

    def adopt(self, path: str) -> "ParquetTable":
        """Initialize as a shallow clone of existing Parquet data, which is never modified."""
        self._commit(self._state(), {_UNPARTITIONED: [path]}, self._schema, None)
        return self

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        self.rewrite((), df, load_id)

    def replace(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        self._change(df, load_id, lambda old, new: new)

    def rewrite(
        self,
        partitions: Collection[Partition],
        df: DataFrame,
        load_id: LoadId | None = None,
    ) -> None:
        """Atomically drop ``partitions`` and append ``df``, whose rows may be in any partition."""
        dropped_keys = {_partition_key(value) for value in partitions}

        def merge_paths(old: dict, new: dict) -> dict:
            retained = {
                key: paths for key, paths in old.items() if key not in dropped_keys
            }
            return {
                key: retained.get(key, []) + new.get(key, []) for key in retained | new
            }

        self._change(df, load_id, merge_paths)

    def revise(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        load_id: LoadId | None = None,
    ) -> None:
        """Apply ``transform`` to the affected partitions and overwrite them.

        Shallow-cloned data is not yet partitioned, so its first update rewrites the whole table.
        """
        if self._partitioning is None or _UNPARTITIONED in self._state()["folders"]:
            self.replace(transform(self.read()), load_id)
        else:
            affected_partitions = self.partitions_of(affected_df)
            self.rewrite(
                affected_partitions, transform(self.read(affected_partitions)), load_id
            )

    def replace_partitions(
        self,
        df: DataFrame,
        load_id: LoadId | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        ``check`` validates the written rows before the commit and may raise to abort it.
        """
        self._change(df, load_id, lambda old, new: old | new, check)

    def superseded_folders(self) -> list[str]:
        """List data directories not referenced by the current version, for retention cleanup.

        The result includes in-progress writes, so the retention policy must be age-based.
        """
        data_dir = self._root / "data"
        return sorted(
            f"{data_dir.path}/{name}"
            for name in _find_unreferenced_folders(data_dir.names(), self._state())
        )

    def _change(
        self, df: DataFrame, load_id: LoadId | None, merge_paths: Callable, check=None
    ) -> None:
        """Write ``df`` and commit ``merge_paths(old, new)``, where both map partitions to paths."""
        if self.holds(load_id):
            return
        manifest = self._state()
        if manifest["schema"] is not None:
            df = df.select(*StructType.fromJson(manifest["schema"]).names)
        written_paths = self._write(df)
        if check:
            check(
                self._scan(
                    [path for paths in written_paths.values() for path in paths],
                    df.schema,
                )
            )
        self._commit(
            manifest,
            merge_paths(manifest["folders"], written_paths),
            df.schema,
            load_id,
        )

    def _write(self, df: DataFrame) -> dict[str, list[str]]:
        write_id = uuid.uuid4().hex
        self._own_folders.add(write_id)
        output_dir = self._root / f"data/{write_id}"
        if self._partitioning is None:
            df.write.parquet(output_dir.path)
            return {_UNPARTITIONED: [output_dir.path]}
        partition_col = self._partitioning.name
        # Rebalance so small partitions get one file and large ones get evenly sized files.
        rebalanced_df = df.withColumn(partition_col, self._partitioning.label()).hint(
            "rebalance", partition_col
        )
        rebalanced_df.write.partitionBy(partition_col).parquet(output_dir.path)
        return {
            subdir.removeprefix(f"{partition_col}="): [f"{output_dir.path}/{subdir}"]
            for subdir in output_dir.names()
            if subdir.startswith(f"{partition_col}=")
        }

    def _scan(self, paths: list[str], schema: StructType) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)

    def _state(self) -> dict:
        if version := self.version:
            return self._versions.read(version - 1)
        schema_json = self._schema and self._schema.jsonValue()
        return {"version": 0, "schema": schema_json, "folders": {}, "loads": {}}

    def _commit(
        self,
        manifest: dict,
        partition_paths: dict,
        schema: StructType,
        load_id: LoadId | None,
    ) -> None:
        new_manifest = {
            "version": manifest["version"] + 1,
            "schema": manifest["schema"] or schema.jsonValue(),
            "folders": partition_paths,
            "loads": manifest["loads"]
            | ({load_id.writer: load_id.number} if load_id else {}),
        }
        self._versions.write(manifest["version"], new_manifest)
        self._expire_own_folders(new_manifest)

    def _expire_own_folders(self, manifest: dict) -> None:
        """Delete unreferenced directories written by this instance after the grace period.

        The grace period lets readers of an earlier version finish.
        """
        now = time.monotonic()
        for name in _find_unreferenced_folders(self._own_folders, manifest):
            if (
                now - self._superseded_at.setdefault(name, now)
                >= self._grace.total_seconds()
            ):
                (self._root / f"data/{name}").remove()
                self._own_folders.remove(name)
                del self._superseded_at[name]


@dataclass(frozen=True)
class ParquetStore:
    """A table store with one subdirectory per Parquet table."""

    spark: SparkSession
    folder: str

    def table(self, name: str, schema: StructType | None = None) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.folder}/{name}", schema, TABLE_PARTITIONING.get(name)
        )


def _find_unreferenced_folders(dir_names: Collection[str], manifest: dict) -> set[str]:
    referenced_paths = [
        path for paths in manifest["folders"].values() for path in paths
    ]
    return set(dir_names) - {
        segment for path in referenced_paths for segment in path.split("/")
    }


def _partition_key(partition: Partition) -> str:
    return _NULL_PARTITION if partition is None else str(partition)
