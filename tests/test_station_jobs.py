"""Idempotency and failure recovery tests for the station load and its maintenance jobs."""

from collections import Counter
from datetime import datetime

import pytest

from skyledger.definitions import get_query_sql
from skyledger.functions.times import DAY, HOUR, MINUTE, SECOND, ZONE_OFFSET
from skyledger.plans import station_maintenance as maintenance
from skyledger.plans.deliveries import append_station_delivery
from skyledger.plans.marks import HighWaterMark
from skyledger.plans.station_history import station_revision_history
from skyledger.plans.station_load import StationLoad, extract_reports
from skyledger.quality.stations import validate_reports
from skyledger.schemas import WATERMARK_SCHEMA, STATION_REPORT_SCHEMA
from skyledger.sources.datasets import new_database
from skyledger.sources.parquet import ParquetStore
from tests.awkward import write_tables
from tests.comparing import assert_same_rows, run_sql
from tests.helpers import row_multiset, create_df, outage

CUTOFF = datetime(2025, 3, 9, 2, 30)


def report(
    station_id: str | None, loaded_time: datetime | None, min_temp: float = 1.0
) -> tuple:
    return station_id, datetime(2025, 3, 1), min_temp, 9.0, 50.0, 0.0, loaded_time


SKIPPED_REPORTS = [
    report("S1", CUTOFF),
    report("S2", None),
    report("S4", CUTOFF - 2 * DAY),
]
SUPERSEDED_REPORTS = [report("S3", CUTOFF + SECOND, 5.0)]
NEW_REPORTS = [report("S3", CUTOFF + HOUR), report(None, CUTOFF + SECOND)]


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path))


@pytest.fixture
def source(spark, store):
    table = store.table("source", STATION_REPORT_SCHEMA)
    table.append(
        create_df(
            spark,
            SKIPPED_REPORTS + SUPERSEDED_REPORTS + NEW_REPORTS,
            STATION_REPORT_SCHEMA,
        )
    )
    return table


@pytest.fixture
def target(store):
    return store.table("target", STATION_REPORT_SCHEMA)


@pytest.fixture
def mark(spark, store):
    watermark = HighWaterMark(spark, store.table("tracker", WATERMARK_SCHEMA))
    watermark.advance(CUTOFF)
    return watermark


@pytest.fixture
def start_load(spark, source, mark, tmp_path):
    """Return a StationLoad factory. Each call simulates a restart with the same persisted state."""
    return lambda: StationLoad(spark, source, mark, f"{tmp_path}/state")


def test_load_is_idempotent(start_load, target, tmp_path):
    new_watermark = CUTOFF + HOUR + ZONE_OFFSET
    assert start_load().run([target]) == (3, 2, new_watermark)
    assert start_load().run([target]) == (0, 0, new_watermark)
    assert row_multiset(target.read()) == Counter(NEW_REPORTS)
    assert not list((tmp_path / "state/outbox/rows").iterdir())


@pytest.mark.parametrize("after", [False, True])
@pytest.mark.parametrize("stopped_at", ["relational", "warehouse", "tracker"])
def test_restart_loads_exactly_once(
    spark, start_load, source, target, mark, stopped_at, after
):
    with new_database(spark) as database:
        relational_table = database.table("final_station", STATION_REPORT_SCHEMA)
        tables = {
            "relational": relational_table,
            "warehouse": target,
            "tracker": mark.tracker,
        }
        with outage(tables[stopped_at], "append", after=after):
            start_load().run([relational_table, target])
        assert (mark.cutoff() > CUTOFF) == (stopped_at == "tracker" and after)

        reports_during_outage = [report("S3", CUTOFF + DAY, 7.0)]
        source.append(create_df(spark, reports_during_outage, STATION_REPORT_SCHEMA))
        for expected in (NEW_REPORTS, NEW_REPORTS + reports_during_outage):
            start_load().run([relational_table, target])
            assert (
                row_multiset(relational_table.read())
                == row_multiset(target.read())
                == Counter(expected)
            )
        assert mark.tracker.count() == 3


def test_extract_shifts_load_times_without_advancing_watermark(source, mark):
    expected = [
        (*row[:-1], row[-1] - ZONE_OFFSET, CUTOFF)
        for row in SUPERSEDED_REPORTS + NEW_REPORTS
    ]
    assert row_multiset(extract_reports(source, mark)) == Counter(expected)
    assert mark.cutoff() == CUTOFF


def test_delivery_is_normalized_and_newer_than_watermark(spark, source, mark):
    inserted_at = datetime(2025, 4, 2, 1, 2, 3, 900_000)
    raw_row = ("S9", datetime(2025, 4, 1, 13), 1.26, 2.04, 50.126, None, inserted_at)
    append_station_delivery(
        create_df(spark, [raw_row], STATION_REPORT_SCHEMA), source, mark
    )
    normalized_row = (
        "S9",
        datetime(2025, 4, 1),
        1.3,
        2.0,
        50.13,
        None,
        datetime(2025, 4, 2, 1, 2, 3),
    )
    assert row_multiset(source.read_after("loaded_time", mark.cutoff())) == {
        normalized_row: 1
    }


def test_reload_can_move_watermark_backwards(source, target, mark):
    mark.advance(CUTOFF + 9 * DAY)
    for _ in range(2):
        maintenance.reload_target(source, target, mark)
        assert row_multiset(target.read()) == Counter(SKIPPED_REPORTS + NEW_REPORTS)
        assert mark.cutoff() == CUTOFF + HOUR


def test_upsert_is_retryable_after_failed_watermark_update(spark, source, target, mark):
    target.append(
        create_df(
            spark, SUPERSEDED_REPORTS * 2 + SKIPPED_REPORTS, STATION_REPORT_SCHEMA
        )
    )
    with outage(mark.tracker, "append"):
        maintenance.upsert_reports(source, target, mark)
    retry_df = maintenance.upsert_reports(source, target, mark)
    assert row_multiset(retry_df.select("action")) == {("kept",): 5}
    assert row_multiset(target.read()) == Counter(SKIPPED_REPORTS + NEW_REPORTS)
    assert mark.cutoff() == CUTOFF + HOUR


@pytest.mark.parametrize(
    "remedy", [maintenance.upsert_reports, maintenance.repair_target]
)
def test_single_row_update_rewrites_only_its_month_partition(
    spark, store, mark, remedy
):
    monthly_reports = [
        ("S1", datetime(2024, month, 9), *SKIPPED_REPORTS[0][2:])
        for month in range(1, 13)
    ]
    corrected_report = (
        *monthly_reports[0][:2],
        -5.0,
        *monthly_reports[0][3:-1],
        CUTOFF + SECOND,
    )
    source = store.table("corrected", STATION_REPORT_SCHEMA)
    source.append(
        create_df(spark, [*monthly_reports, corrected_report], STATION_REPORT_SCHEMA)
    )
    with new_database(spark) as database:
        parquet_table = store.table("final_station", STATION_REPORT_SCHEMA)
        relational_table = database.table("final_station", STATION_REPORT_SCHEMA)
        parquet_table.append(create_df(spark, monthly_reports, STATION_REPORT_SCHEMA))
        relational_table.append(parquet_table.read())
        original_files = set(parquet_table.read().inputFiles())
        for target in (parquet_table, relational_table):
            mark.reset(CUTOFF + SECOND * (remedy is maintenance.repair_target))
            remedy(source, target, mark)
            assert row_multiset(target.read()) == Counter(
                [corrected_report, *monthly_reports[1:]]
            )
    assert len(original_files & set(parquet_table.read().inputFiles())) == 11


def test_overlap_backfill_is_idempotent(source, target):
    cutoffs = [CUTOFF + 2 * HOUR, CUTOFF + SECOND]
    backfilled_df = maintenance.backfill_overlaps(source, target, cutoffs, DAY)
    earliest_cutoff_rows = [
        (*row, CUTOFF + SECOND)
        for row in (SKIPPED_REPORTS[0], *SUPERSEDED_REPORTS, NEW_REPORTS[1])
    ]
    assert row_multiset(backfilled_df) == Counter(
        [*earliest_cutoff_rows, (*NEW_REPORTS[0], CUTOFF + 2 * HOUR)]
    )
    assert maintenance.backfill_overlaps(source, target, cutoffs, DAY).isEmpty()
    assert target.count() == 4


def test_catch_up_respects_lookback_window(source, target, mark):
    for overlap, expected in [
        (HOUR, SKIPPED_REPORTS[:1]),
        (None, SKIPPED_REPORTS[1:]),
        (None, []),
    ]:
        skipped_df = maintenance.catch_up_skipped(source, target, mark, overlap)
        assert row_multiset(skipped_df.drop("reason")) == Counter(expected)
    assert row_multiset(target.read()) == Counter(SKIPPED_REPORTS)
    assert mark.cutoff() == CUTOFF


def test_repair_is_idempotent(spark, source, target, mark):
    target.append(
        create_df(
            spark, SKIPPED_REPORTS[:1] * 2 + NEW_REPORTS[:1], STATION_REPORT_SCHEMA
        )
    )
    changes_df = maintenance.repair_target(source, target, mark).select(
        "station_id", "action"
    )
    assert dict(changes_df.collect()) == {
        "S1": "collapse",
        "S3": "delete",
        "S4": "insert",
    }
    assert row_multiset(target.read()) == Counter(
        [SKIPPED_REPORTS[0], SKIPPED_REPORTS[2]]
    )
    version = target.version
    assert maintenance.repair_target(source, target, mark).isEmpty()
    assert (target.version, mark.cutoff()) == (version, CUTOFF)


def test_validation_preserves_all_reports_and_counts_violations(source, store):
    clean = store.table("clean")
    quarantine = store.table("quarantine")
    violation_counts = validate_reports(source.read(), clean, quarantine)
    assert +Counter(violation_counts) == {"bad_id": 1, "no_time": 1}
    assert row_multiset(clean.read()) + row_multiset(
        quarantine.read().drop("faults")
    ) == row_multiset(source.read())


def test_revision_history_handles_skewed_report_key(spark, tmp_path):
    revisions = [
        report("S1", CUTOFF + 20 * MINUTE * (n // 2), n // 45 % 3 or None)
        for n in range(600)
    ]
    data_dir = write_tables(
        tmp_path, {"station_data": revisions + SUPERSEDED_REPORTS + NEW_REPORTS}
    )
    expected = run_sql(get_query_sql(station_revision_history), data_dir)
    assert_same_rows(station_revision_history(spark, data_dir).toArrow(), expected)
