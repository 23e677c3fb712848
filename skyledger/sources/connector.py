"""Warehouse tables accessed through a Spark connector or catalog."""

from abc import abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.sources.filesystem import Location
from skyledger.sources.parquet import empty_dataframe
from skyledger.sources.tables import LoadId, Table
from skyledger.workspace import materialize


@dataclass(frozen=True)
class ConnectorStore:
    """A warehouse whose connector commits each write atomically, as bulk loaders do.

    ``receipts`` is a shared directory for load commit markers. For connectors that commit
    per task, use :class:`~skyledger.sources.jdbc.JdbcStore` instead.
    """

    spark: SparkSession
    format: str
    receipts: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_option: str = "dbtable"

    def table(self, name: str, schema: StructType) -> "ConnectorTable":
        return ConnectorTable(self, name, schema)


@dataclass(frozen=True)
class CatalogStore:
    """A store in an existing catalog namespace. New tables use the session's default format."""

    spark: SparkSession
    namespace: str
    receipts: str

    def table(self, name: str, schema: StructType) -> "CatalogTable":
        return CatalogTable(self, f"{self.namespace}.{name}", schema)


class _WarehouseTable(Table):
    """A table that cannot write a load's data and commit marker in one transaction."""

    def __init__(
        self, store: ConnectorStore | CatalogStore, name: str, schema: StructType
    ):
        self._store = store
        self._name = name
        self._schema = schema

    @abstractmethod
    def _load(self) -> DataFrame: ...

    @abstractmethod
    def _save(self, writer: DataFrameWriter) -> None: ...

    def read(self) -> DataFrame:
        # Connectors have no common existence check, but all create a missing table on write.
        self._write(empty_dataframe(self._store.spark, self._schema), "ignore")
        return self._load().select(
            *[
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
        )

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        """Append ``df``, idempotently if ``load_id`` is given.

        The row count is recorded before the write, so a retry can tell whether it committed.
        """
        if load_id is None:
            self._write(df, "append")
            return
        marker_prefix = (
            f"{self._store.receipts}/{self._name}/{load_id.writer}-{load_id.number}"
        )
        commit_marker = Location(self._store.spark, f"{marker_prefix}.done.json")
        if commit_marker.exists():
            return
        row_count = self.count()
        initial_count = Location(
            self._store.spark, f"{marker_prefix}.size.json"
        ).read_or_create_json(lambda: row_count)
        if row_count == initial_count:
            self._write(df, "append")
        elif row_count != initial_count + df.count():
            raise RuntimeError(
                f"{self._name} holds part of load {load_id.number} or was edited"
            )
        commit_marker.create_json(True)

    def replace(self, df: DataFrame) -> None:
        self._write(materialize(df), "overwrite")

    def _write(self, df: DataFrame, mode: str) -> None:
        self._save(df.select(*self._schema.names).write.mode(mode))


class ConnectorTable(_WarehouseTable):
    """A table in a :class:`ConnectorStore`."""

    def _load(self) -> DataFrame:
        return (
            self._store.spark.read.format(self._store.format)
            .options(**self._options())
            .load()
        )

    def _save(self, writer: DataFrameWriter) -> None:
        writer.format(self._store.format).options(**self._options()).save()

    def _options(self) -> dict[str, str]:
        return {**self._store.options, self._store.table_option: self._name}


class CatalogTable(_WarehouseTable):
    """A table in a :class:`CatalogStore`."""

    def _load(self) -> DataFrame:
        return self._store.spark.table(self._name)

    def _save(self, writer: DataFrameWriter) -> None:
        writer.saveAsTable(self._name)
