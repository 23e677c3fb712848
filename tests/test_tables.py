"""Tests for the common table contract and backend-specific behavior."""

import uuid
from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.schemas import DOUBLE, TEXT, TIME, record
from skyledger.sources.connector import CatalogStore, ConnectorStore
from skyledger.sources.datasets import DATABASE_SETTING, new_database
from skyledger.sources.filesystem import ConcurrentWriteError, Location, SequentialLog
from skyledger.sources.jdbc import JdbcTable
from skyledger.sources.parquet import ParquetStore, ParquetTable, by_day
from skyledger.sources.tables import LoadId
from tests.helpers import row_multiset, create_df

SCHEMA = record(name=TEXT, amount=DOUBLE, seen=TIME)
CUTOFF = datetime(2025, 3, 9, 2, 30)
ROWS = [
    ('O\'Neil, "Ö" 😀 ', 0.1, CUTOFF),
    ("long" * 100, -1e300, CUTOFF + timedelta(microseconds=1)),
    ("", None, datetime(2025, 6, 1)),
    ("", None, datetime(2025, 6, 1)),
    (None, 2.0, None),
]


@pytest.fixture(scope="module")
def database(spark):
    with new_database(spark) as store:
        yield store


@pytest.fixture
def rows(spark):
    return create_df(spark, ROWS, SCHEMA)


@pytest.fixture(params=["parquet", "jdbc", "connector", "catalog"])
def table(request, spark, database, tmp_path):
    stores = {
        "parquet": ParquetStore(spark, str(tmp_path)),
        "jdbc": database,
        "connector": ConnectorStore(
            spark, "orc", f"{tmp_path}/receipts", table_option="path"
        ),
        "catalog": CatalogStore(spark, "default", f"{tmp_path}/receipts"),
    }
    table_name = (
        f"{tmp_path}/table" if request.param == "connector" else f"t{uuid.uuid4().hex}"
    )
    return stores[request.param].table(table_name, SCHEMA)


def test_table_is_empty_before_first_write(table):
    assert (table.read().collect(), table.count(), table.greatest("seen")) == (
        [],
        0,
        None,
    )


def test_round_trip_preserves_values_and_types(table, rows):
    table.append(rows)
    assert table.read().dtypes == rows.dtypes
    assert (
        row_multiset(table.read())
        == row_multiset(table.read_after("seen", None))
        == Counter(ROWS)
    )
    assert row_multiset(table.read_after("seen", CUTOFF)) == Counter(ROWS[1:4])
    assert table.greatest("seen") == datetime(2025, 6, 1)


def test_append_is_idempotent_per_load_id(table, rows):
    for load_id in (
        LoadId("job", 0),
        LoadId("job", 0),
        LoadId("job", 1),
        LoadId("other", 0),
        LoadId("job", 0),
    ):
        table.append(rows, load_id)
    assert table.count() == 3 * len(ROWS)


def test_replace_accepts_query_on_same_table(table, rows):
    table.append(rows)
    table.replace(table.read().where("name = ''"))
    assert row_multiset(table.read()) == Counter(ROWS[2:4])


@pytest.mark.parametrize("write", ["append", "replace"])
def test_task_failure_during_write_preserves_existing_data(spark, table, rows, write):
    table.append(rows)
    failing_df = spark.range(0, 9, numPartitions=3).selectExpr(
        "IF(id < 8, 'new', raise_error('planned outage')) AS name",
        "0D AS amount",
        "CAST(NULL AS TIMESTAMP_NTZ) AS seen",
    )
    with pytest.raises(Exception, match="planned outage"):
        getattr(table, write)(failing_df)
    assert row_multiset(table.read()) == Counter(ROWS)


@pytest.mark.parametrize("table", ["connector", "catalog"], indirect=True)
def test_warehouse_append_is_idempotent_when_commit_marker_is_missing(
    table, rows, monkeypatch
):
    original_create_json = Location.create_json

    def skip_commit_markers(location: Location, content) -> None:
        if not location.path.endswith(".done.json"):
            original_create_json(location, content)

    monkeypatch.setattr(Location, "create_json", skip_commit_markers)
    table.append(rows, LoadId("job", 0))
    table.append(rows, LoadId("job", 0))
    assert table.count() == len(ROWS)
    table.append(rows.limit(1))
    with pytest.raises(RuntimeError, match="was edited"):
        table.append(rows, LoadId("job", 0))


@pytest.mark.parametrize("table", ["jdbc"], indirect=True)
def test_jdbc_read_is_partitioned_and_uses_predicate_pushdown(table, rows, capsys):
    table.append(rows)
    incremental_df = table.read_after("seen", CUTOFF)
    incremental_df.explain()
    plan = capsys.readouterr().out
    assert "numPartitions=8" in plan
    assert "Filter " not in plan


@pytest.mark.parametrize("table", ["jdbc"], indirect=True)
def test_task_retry_does_not_duplicate_rows_in_target(table, rows, monkeypatch):
    table.append(rows.limit(0))
    original_write = JdbcTable._write
    duplicate_counts = [2, 0]

    def write_with_one_retry(self, staged_df, name, mode):
        original_write(
            self, staged_df.union(staged_df.limit(duplicate_counts.pop(0))), name, mode
        )

    monkeypatch.setattr(JdbcTable, "_write", write_with_one_retry)
    table.append(rows, LoadId("job", 0))
    assert not duplicate_counts
    assert row_multiset(table.read()) == Counter(ROWS)


def test_store_repr_omits_credentials(spark, database):
    # Dummy password for testing.
    warehouse = ConnectorStore(spark, "jdbc", "receipts", {"password": "hunter2"})
    assert "hunter2" not in repr(warehouse)
    assert database.url not in repr(database)


def test_partition_overwrite_preserves_files_in_other_partitions(spark, rows, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, by_day("seen"))
    table.append(rows)
    assert table.partitions() == [str(CUTOFF.date()), "2025-06-01", None]
    other_partition_files = set(table.read([CUTOFF.date(), None]).inputFiles())
    table.replace_partitions(rows.where("name = ''").distinct())
    assert row_multiset(table.read()) == Counter(set(ROWS))
    assert other_partition_files < set(table.read().inputFiles())


def test_extreme_dates_get_separate_partitions(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), SCHEMA, by_day("seen"))
    extreme_rows = [
        ("a", 0.0, datetime(year, 5, 5)) for year in (2, 1000, 2100, 2150, 9999)
    ]
    table.append(create_df(spark, extreme_rows, SCHEMA))
    table.replace_partitions(table.read([date(2150, 5, 5)]))
    assert len(table.partitions()) == len(extreme_rows)
    assert row_multiset(table.read().select(F.year("seen"))) == Counter(
        (row[2].year,) for row in extreme_rows
    )


def test_read_within_uses_inclusive_bounds(table, rows):
    assert table.read_within("seen", [(CUTOFF, CUTOFF)]).isEmpty()
    table.append(rows)
    ranges = [
        (CUTOFF - timedelta(days=1), CUTOFF),
        (datetime(2025, 6, 1), datetime(2025, 6, 2)),
    ]
    expected = [
        row
        for row in ROWS
        if row[2] and any(start <= row[2] <= end for start, end in ranges)
    ]
    assert row_multiset(table.read_within("seen", ranges)) == Counter(expected)
    assert table.read_within("seen", []).isEmpty()


def test_config_selects_scratch_database_backend(spark, tmp_path):
    session = spark.newSession()
    custom_url = f"jdbc:derby:{tmp_path}/{{run}}"
    table_types = {
        "parquet": ParquetTable,
        "embedded": JdbcTable,
        custom_url: JdbcTable,
    }
    for backend, expected_type in table_types.items():
        session.conf.set(DATABASE_SETTING, backend)
        with new_database(session) as store:
            assert isinstance(store.table("any", SCHEMA), expected_type)


def test_job_deletes_only_its_own_superseded_directories(spark, rows, tmp_path):
    ParquetTable(spark, str(tmp_path)).append(rows)
    previous_job_dirs = [str(path) for path in (tmp_path / "data").iterdir()]
    table = ParquetTable(spark, str(tmp_path), grace=timedelta(0))
    for _ in range(3):
        table.replace(rows)
    assert table.superseded_folders() == previous_job_dirs
    assert row_multiset(table.read()) == Counter(ROWS)


def test_snapshot_remains_readable_during_grace_period(spark, rows, tmp_path):
    table = ParquetTable(spark, str(tmp_path))
    table.append(rows)
    snapshot_df = table.read()
    table.replace(rows.limit(1))
    assert row_multiset(snapshot_df) == Counter(ROWS)


def test_log_entry_cannot_be_overwritten(spark, tmp_path):
    for sequence_number in range(11):
        log = SequentialLog(Location(spark, str(tmp_path)))
        assert len(log) == sequence_number
        log.write(sequence_number, {"number": sequence_number})
    with pytest.raises(ConcurrentWriteError):
        log.write(3, {})
    assert log.read(3) == {"number": 3}
