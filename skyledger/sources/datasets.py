"""Access to a data directory of platform tables exported as ``<name>.parquet``.

Jobs treat the data directory as read-only. They write to new tables in the shared workspace,
which are initialized as copies when the job needs existing data.
"""

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import TABLE_SCHEMAS
from skyledger.session import is_single_process
from skyledger.sources.jdbc import JdbcStore
from skyledger.sources.parquet import (
    TABLE_PARTITIONING,
    ParquetStore,
    ParquetTable,
    Partitioning,
)
from skyledger.sources.tables import TableStore
from skyledger.workspace import new_scratch_path

log = logging.getLogger(__name__)

DATABASE_SETTING = "spark.skyledger.scratchDatabase"
# A scratch database does not need to survive a crash, so disk syncs are disabled.
_EMBEDDED_TUNING = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.system.durability": "test",
    "derby.storage.pageSize": "32768",
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.logSwitchInterval": "67108864",
    "derby.storage.checkpointInterval": "134217728",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def write_table(df: DataFrame, data_dir: str, table_name: str) -> None:
    """Export a table to the data directory, failing if it already exists."""
    df.select(*TABLE_SCHEMAS[table_name].names).write.parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def copy_table(spark: SparkSession, data_dir: str, table_name: str) -> ParquetTable:
    """Create a writable shallow clone of a table without copying its data files."""
    table = ParquetTable(
        spark,
        new_scratch_path(spark, table_name),
        TABLE_SCHEMAS[table_name],
        TABLE_PARTITIONING.get(table_name),
    )
    return table.adopt(f"{data_dir}/{table_name}.parquet")


def create_scratch_table(
    spark: SparkSession, table_name: str, partitioning: Partitioning | None = None
) -> ParquetTable:
    """Create an empty table in the shared workspace."""
    return ParquetTable(
        spark, new_scratch_path(spark, table_name), partitioning=partitioning
    )


@contextmanager
def new_database(spark: SparkSession) -> Iterator[TableStore]:
    """Yield an empty scratch database for a run on a data directory and close it on exit.

    ``spark.skyledger.scratchDatabase`` selects the backend: ``embedded`` for Spark's bundled Derby,
    ``parquet`` for Parquet tables, or a JDBC URL in which ``{run}`` is replaced with a unique ID.
    Embedded Derby is visible to a single process, so it is the default only for local sessions.
    """
    scratch_dir = new_scratch_path(spark, "relational")
    is_local = is_single_process(spark) and urlparse(scratch_dir).scheme in ("", "file")
    backend = spark.conf.get(DATABASE_SETTING, "embedded" if is_local else "parquet")
    if backend == "embedded":
        with _embedded_database(spark, urlparse(scratch_dir).path) as database:
            yield database
    elif backend == "parquet":
        log.warning(
            "Parquet tables stand in for a database; %s can name one", DATABASE_SETTING
        )
        yield ParquetStore(spark, scratch_dir)
    elif backend.startswith("jdbc:") and "{run}" in backend:
        yield JdbcStore(spark, backend.replace("{run}", uuid.uuid4().hex))
    else:
        raise ValueError(
            f"{DATABASE_SETTING} must be embedded, parquet or a JDBC URL with {{run}}"
        )


@contextmanager
def _embedded_database(spark: SparkSession, path: str) -> Iterator[JdbcStore]:
    url = f"jdbc:derby:{path}"
    for key, value in _EMBEDDED_TUNING.items():
        spark._jvm.System.setProperty(key, value)
    try:
        yield JdbcStore(spark, f"{url};create=true")
    finally:
        # Derby throws an exception even on a clean shutdown.
        with suppress(Py4JJavaError):
            JdbcStore(spark, f"{url};shutdown=true").execute()
