"""Tables in a relational database, read and written in parallel over JDBC.

Timestamps are transferred as strings. JDBC timestamps are instants, which each machine would
shift according to its local time zone.
"""

import logging
import uuid
from calendar import monthrange
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.times import truncate_to_month
from skyledger.schemas import TIME
from skyledger.sources.parquet import TABLE_PARTITIONING, empty_dataframe
from skyledger.sources.tables import LoadId, Table

log = logging.getLogger(__name__)

RECEIPTS_TABLE = "load_receipts"
_STAGING_ATTEMPTS = 3
# Push down only the time ranges: databases have their own case and whitespace rules for strings.
_READ_OPTIONS = {"fetchsize": "10000", "pushDownPredicate": "false"}
# SQLSTATE codes for "table not found" in Derby, MySQL/MariaDB and PostgreSQL.
_TABLE_NOT_FOUND_SQL_STATES = {"42X05", "42S02", "42P01"}


@dataclass(frozen=True)
class JdbcStore:
    """A database defined by a JDBC URL and connection properties, such as user and password."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def table(self, name: str, schema: StructType) -> "JdbcTable":
        return JdbcTable(self, name, schema)

    def execute(self, *statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with self._statement() as statement:
            for sql in statements:
                statement.execute(sql)

    def first_row(self, query: str) -> list[str | None]:
        """Return the first row of a small query as strings, or an empty list if there is none."""
        with self._statement() as statement:
            result = statement.executeQuery(query)
            num_columns = result.getMetaData().getColumnCount()
            return (
                [result.getString(i + 1) for i in range(num_columns)]
                if result.next()
                else []
            )

    def has_table(self, name: str) -> bool:
        try:
            self.first_row(f"SELECT 1 FROM {name} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _TABLE_NOT_FOUND_SQL_STATES:
                return False
            raise
        return True

    def quote(self, column: str) -> str:
        return f"`{column}`" if self._is_mysql else f'"{column}"'

    def text_to_time(self, expression: str) -> str:
        if self._is_mysql:
            return f"CAST({expression} AS DATETIME(6))"
        return f"CAST(CAST({expression} AS VARCHAR(32)) AS TIMESTAMP)"

    @property
    def _is_mysql(self) -> bool:
        return self.url.startswith(("jdbc:mysql:", "jdbc:mariadb:"))

    @contextmanager
    def _statement(self) -> Iterator:
        jvm = self.spark._jvm
        if driver_class := self.properties.get("driver"):
            # Register the driver so DriverManager can find it when loaded via --jars or --packages.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class JdbcTable(Table):
    """A table in a :class:`JdbcStore` with atomic writes.

    Spark commits JDBC writes per task, so a failure could leave a partial write. Rows are
    therefore written to a staging table first. A single transaction then inserts them into the
    target table and records the load ID, if any.
    """

    def __init__(self, store: JdbcStore, name: str, schema: StructType):
        self._store = store
        self._name = name
        self._schema = schema
        self._times = [column.name for column in schema if column.dataType == TIME]

    def read(self) -> DataFrame:
        return self.read_after(self._times[-1] if self._times else None, None)

    def read_after(self, column: str | None, cutoff: datetime | None) -> DataFrame:
        """Push the cutoff down to the database and read one range of ``column`` per connection."""
        if not self._store.has_table(self._name):
            return self._read_where([])
        return self._read_where(self._ranges(column, cutoff) if column else ["1 = 1"])

    def read_within(
        self, column: str, intervals: Sequence[tuple[datetime, datetime]]
    ) -> DataFrame:
        return self._read_where(
            [self._between(column, *interval) for interval in intervals]
        )

    def revise(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform``, rewriting only the affected months if partitioning is configured."""
        if (partitioning := TABLE_PARTITIONING.get(self._name)) is None:
            super().revise(affected_df, transform)
            return

        def build_month_predicate(month_start: datetime | None) -> str:
            if month_start is None:
                return f"{self._store.quote(partitioning.column)} IS NULL"
            last_day = month_start.replace(
                day=monthrange(month_start.year, month_start.month)[1]
            )
            month_end = datetime.combine(last_day, datetime.max.time())
            return self._between(partitioning.column, month_start, month_end)

        months = (
            affected_df.select(truncate_to_month(F.col(partitioning.column)).cast(TIME))
            .distinct()
            .collect()
        )
        predicates = [build_month_predicate(month_start) for (month_start,) in months]
        delete_statements = [
            f"DELETE FROM {self._name} WHERE {predicate}" for predicate in predicates
        ]
        self._publish(transform(self._read_where(predicates)), *delete_statements)

    def greatest(self, column: str) -> datetime | None:
        max_value = self._aggregate(f"MAX({self._store.quote(column)})")
        return max_value and datetime.fromisoformat(max_value)

    def count(self) -> int:
        return int(self._aggregate("COUNT(*)") or 0)

    def append(self, df: DataFrame, load_id: LoadId | None = None) -> None:
        if load_id is None:
            self._publish(df)
        elif not self._holds(load_id):
            receipt_values = f"'{self._name}', '{load_id.writer}', {load_id.number}"
            self._publish(df, f"INSERT INTO {RECEIPTS_TABLE} VALUES ({receipt_values})")

    def replace(self, df: DataFrame) -> None:
        self._publish(df, f"DELETE FROM {self._name}")

    def _read_where(self, predicates: list[str]) -> DataFrame:
        """Read rows matching any of the mutually exclusive predicates, using one task for each."""
        store = self._store
        if not predicates or not store.has_table(self._name):
            return empty_dataframe(store.spark, self._schema)
        custom_schema = ", ".join(f"`{name}` STRING" for name in self._times)
        properties = {
            **_READ_OPTIONS,
            **store.properties,
            "customSchema": custom_schema,
        }
        df = store.spark.read.jdbc(
            store.url, self._name, predicates=predicates, properties=properties
        )
        return df.select(
            *[F.col(c.name).cast(c.dataType).alias(c.name) for c in self._schema]
        )

    def _between(self, column: str, start: datetime, end: datetime) -> str:
        return f"{self._store.quote(column)} BETWEEN '{start}' AND '{end}'"

    def _aggregate(self, expression: str) -> str | None:
        if not self._store.has_table(self._name):
            return None
        return self._store.first_row(f"SELECT {expression} FROM {self._name}")[0]

    def _ranges(self, column: str, cutoff: datetime | None) -> list[str]:
        """Build disjoint range predicates covering the rows after ``cutoff`` (all rows if None)."""
        time_col = self._store.quote(column)
        base_predicate = (
            f"{time_col} IS NOT NULL" if cutoff is None else f"{time_col} > '{cutoff}'"
        )
        bounds = self._store.first_row(
            f"SELECT MIN({time_col}), MAX({time_col}) FROM {self._name} WHERE {base_predicate}"
        )
        split_points = []
        if all(bounds):
            low, high = map(datetime.fromisoformat, bounds)
            num_partitions = self._store.connections
            split_points = sorted(
                {
                    low + (high - low) * i // num_partitions
                    for i in range(1, num_partitions)
                }
            )
        lower_bounds = [
            base_predicate,
            *(f"{time_col} > '{point}'" for point in split_points),
        ]
        upper_bounds = [
            *(f" AND {time_col} <= '{point}'" for point in split_points),
            "",
        ]
        predicates = [lower + upper for lower, upper in zip(lower_bounds, upper_bounds)]
        return predicates if cutoff else [*predicates, f"{time_col} IS NULL"]

    def _holds(self, load_id: LoadId) -> bool:
        if not self._store.has_table(RECEIPTS_TABLE):
            self._store.execute(
                f"CREATE TABLE {RECEIPTS_TABLE} (target_table VARCHAR(128), writer VARCHAR(64),"
                " load_number BIGINT, PRIMARY KEY (target_table, writer, load_number))"
            )
        return bool(
            self._store.first_row(
                f"SELECT 1 FROM {RECEIPTS_TABLE} WHERE target_table = '{self._name}'"
                f" AND writer = '{load_id.writer}' AND load_number = {load_id.number}"
            )
        )

    def _publish(self, df: DataFrame, *pre_insert_statements: str) -> None:
        store = self._store
        if not store.has_table(self._name):
            self._write(
                empty_dataframe(store.spark, self._schema), self._name, "append"
            )
        columns = {name: store.quote(name) for name in self._schema.names}
        select_exprs = columns | {
            name: store.text_to_time(columns[name]) for name in self._times
        }
        with self._staged(df) as staging_table:
            store.execute(
                *pre_insert_statements,
                f"INSERT INTO {self._name} ({', '.join(columns.values())})"
                f" SELECT {', '.join(select_exprs.values())} FROM {staging_table}",
            )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a new staging table, yield its name and drop it on exit.

        If an executor is lost just after committing, Spark retries the task and writes duplicate
        rows. A row count check detects this and triggers a retry of the whole staging write.
        """
        staging_table = f"{self._name}_{uuid.uuid4().hex[:12]}"
        staging_df = df.select(*self._schema.names).withColumns(
            {name: F.col(name).cast("string") for name in self._times}
        )
        try:
            for _ in range(_STAGING_ATTEMPTS):
                expected_count = df.count()
                self._write(staging_df, staging_table, "overwrite")
                staged_count = self._store.table(staging_table, self._schema).count()
                if staged_count == expected_count:
                    yield staging_table
                    return
                log.warning(
                    "Staged %d rows for %s instead of %d",
                    staged_count,
                    self._name,
                    expected_count,
                )
            raise RuntimeError(
                f"Could not stage exactly {expected_count} rows for {self._name}"
            )
        finally:
            if self._store.has_table(staging_table):
                self._store.execute(f"DROP TABLE {staging_table}")

    def _write(self, df: DataFrame, table_name: str, mode: str) -> None:
        store = self._store
        write_options = {"batchsize": "10000", "numPartitions": str(store.connections)}
        df.write.jdbc(
            store.url, table_name, mode, {**write_options, **store.properties}
        )
