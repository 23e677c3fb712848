"""Tests for delivering, loading, archiving and restoring sensor files, using synthetic data."""

import hashlib
import os
import time
from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest

from skyledger.feeds.sensors import HEADER, parse_landed_files
from skyledger.functions.times import DAY
from skyledger.plans.deliveries import append_sensor_delivery, read_sensor_deliveries
from skyledger.plans.sensor_archive import archive_files, restore_readings
from skyledger.plans.sensor_cleaning import clean_readings
from skyledger.plans.sensor_load import SensorLoad, summarize_loaded_files
from skyledger.plans.sensor_merge import merge_new_readings
from skyledger.plans.sensor_recovery import recover_rejected_files
from skyledger.schemas import (
    LANDED_FILE_SCHEMA,
    LOADED_READING_SCHEMA,
    SENSOR_READING_SCHEMA,
)
from skyledger.sources.datasets import read_table
from skyledger.sources.files import list_files, read_whole_files
from skyledger.sources.parquet import ParquetStore
from skyledger.streaming.arrivals import LandingRelay
from skyledger.streaming.running import for_each_batch, backfill_options
from tests.helpers import row_multiset, create_df, outage

RUN_TIME = datetime(2025, 6, 22, 3)
BACKUP_KEY_PREFIX = "sensor_backup/20250622_030000_"
CSV_LINE = "Sensor_1,Town,2025-06-08 12:00:00+05:30,20.5,50,300"
READING = ("Sensor_1", "Town", datetime(2025, 6, 8, 6, 30), 20.5, 50.0, 300.0)


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def archive(tmp_path) -> Path:
    return tmp_path / "archive"


@pytest.fixture
def store(spark, tmp_path):
    return ParquetStore(spark, f"{tmp_path}/tables")


@pytest.fixture
def targets(store):
    return [store.table(name, LOADED_READING_SCHEMA) for name in ("first", "second")]


@pytest.fixture
def start_load(spark, landing, archive, tmp_path):
    """Return a SensorLoad factory. Each call simulates a restart with the same persisted state."""
    folders = str(landing), str(archive), f"{tmp_path}/state"
    return lambda: SensorLoad(spark, *folders, clock=lambda: RUN_TIME)


def write_landing_file(folder: Path, name: str, *lines: str, end: str = "\n") -> None:
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes("".join(line + end for line in lines).encode())


def test_each_file_is_loaded_and_archived_once(start_load, landing, archive, targets):
    assert start_load().run(targets) == 0
    write_landing_file(
        landing, "a +%20ö.csv", HEADER, CSV_LINE, "", HEADER, CSV_LINE, end="\r\n"
    )
    write_landing_file(landing, "headless.csv", CSV_LINE, HEADER)
    write_landing_file(landing, "b.CSV", HEADER, CSV_LINE)
    write_landing_file(landing, "empty.csv")
    assert start_load().run(targets) == 2
    write_landing_file(landing, "later.csv", HEADER, CSV_LINE)
    start_load().follow(targets, interval=None).awaitTermination()
    load = start_load()
    assert load.run(targets) == 0

    expected = {(*READING, "a +%20ö.csv"): 2, (*READING, "later.csv"): 1}
    assert (
        row_multiset(targets[0].read()) == row_multiset(targets[1].read()) == expected
    )
    assert set(
        row_multiset(
            load.manifest().select("file_name", "state", "loaded_rows", "clearable")
        )
    ) == {
        ("a +%20ö.csv", "loaded", 2, True),
        ("later.csv", "loaded", 1, True),
        ("headless.csv", "set_aside", 0, True),
        ("empty.csv", "set_aside", 0, True),
        ("b.CSV", "ignored", 0, False),
    }
    for file in landing.glob("*.csv"):
        assert (
            archive / f"{BACKUP_KEY_PREFIX}{file.name}"
        ).read_bytes() == file.read_bytes()
    summary_df = summarize_loaded_files(targets[0].read()).select(
        "file_name", "row_count"
    )
    assert dict(summary_df.collect()) == {"a +%20ö.csv": 2, "later.csv": 1}


@pytest.mark.parametrize("stopped_at", ["second target", "known files", "archive"])
@pytest.mark.parametrize("following", [False, True])
def test_restart_loads_exactly_once(
    start_load, landing, targets, stopped_at, following
):
    def run_load(load: SensorLoad) -> None:
        if following:
            load.follow(targets, interval=None).awaitTermination()
        else:
            load.run(targets)

    write_landing_file(landing, "a.csv", HEADER, CSV_LINE)
    load = start_load()
    tables = {"known files": load._known.parts, "archive": load.archive.manifest}
    with outage(tables.get(stopped_at, targets[1]), "append", after=True):
        run_load(load)
    write_landing_file(landing, "b.csv", HEADER, CSV_LINE)
    run_load(start_load())
    for table in targets:
        assert row_multiset(table.read().select("source_file")) == {
            ("a.csv",): 1,
            ("b.csv",): 1,
        }
    assert row_multiset(load.archive.manifest.read().select("file_name")) == {
        ("a.csv",): 1,
        ("b.csv",): 1,
    }


@pytest.mark.parametrize("way", ["run", "follow", "restore", "stream"])
def test_file_names_with_special_characters_load_exactly_once(
    spark, start_load, landing, archive, targets, tmp_path, way
):
    names = [
        "a.csv",
        "d[1].csv",
        "d{2}.csv",
        "*.csv",
        "_b.csv",
        ".c.csv",
        "s_13:40.csv",
    ]
    for name in names:
        write_landing_file(landing, name, HEADER, CSV_LINE, CSV_LINE)
    write_landing_file(landing, "marked.csv", f"\N{BYTE ORDER MARK}{HEADER}", CSV_LINE)
    target = targets[0]
    if way == "run":
        start_load().run([target])
    elif way == "follow":
        start_load().follow([target], interval=None).awaitTermination()
    elif way == "restore":
        start_load().run([])
        restore_readings(spark, str(archive), RUN_TIME, target, skip_copies=False)
    else:
        arrivals = LandingRelay(spark, str(landing), f"{tmp_path}/arrivals")
        arrivals.relay(interval=None)
        readings_df = parse_landed_files(arrivals.stream())
        options = backfill_options(f"{tmp_path}/stream")
        for_each_batch(readings_df, target.append, options).awaitTermination()
    parsed_df = parse_landed_files(
        read_whole_files(list_files(spark, str(landing)), str(landing))
    )
    assert (
        row_multiset(target.read())
        == row_multiset(parsed_df)
        == {(*READING, name): 2 for name in names}
    )


def test_appended_or_recreated_file_loads_each_line_once(
    spark, landing, archive, targets, tmp_path
):
    def write_and_load(day: int, *sensor_ids: str) -> SensorLoad:
        write_landing_file(
            landing,
            "fixed.csv",
            HEADER,
            *(CSV_LINE.replace("Sensor_1", sensor_id) for sensor_id in sensor_ids),
        )
        folders = str(landing), str(archive), f"{tmp_path}/state"
        load = SensorLoad(spark, *folders, clock=lambda: RUN_TIME + day * DAY)
        load.run(targets[:1])
        return load

    write_and_load(0, "a")
    assert write_and_load(1, "a", "a", "b").manifest().first().loaded_rows == 3
    load = write_and_load(2, "c", "d", "e", "f")
    (landing / "fixed.csv").unlink()
    load.note_cleared()
    write_and_load(3, "c", "d", "e", "f")
    assert Counter(row.sensor_id for row in targets[0].read().collect()) == Counter(
        "aabcdefcdef"
    )
    restore_readings(spark, str(archive), RUN_TIME + 2 * DAY, targets[1])
    assert Counter(row.sensor_id for row in targets[1].read().collect()) == Counter(
        "aabcdef"
    )


def test_follow_loads_new_files_as_they_arrive(start_load, landing, targets):
    load = start_load()
    query = load.follow(targets[:1], "200 milliseconds")
    deadline = time.monotonic() + 120
    try:
        for file_count, name in enumerate(["a.csv", "b.csv"], start=1):
            write_landing_file(landing, f"{name}.tmp", HEADER, CSV_LINE)
            (landing / f"{name}.tmp").rename(landing / name)
            while load.archive.manifest.count() < file_count:
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        query.stop()
    assert row_multiset(targets[0].read()) == {
        (*READING, "a.csv"): 1,
        (*READING, "b.csv"): 1,
    }


def test_failed_backup_is_retried_without_reloading(
    start_load, landing, archive, targets
):
    write_landing_file(landing, "a.csv", HEADER, CSV_LINE)
    conflicting_dir = archive / f"{BACKUP_KEY_PREFIX}a.csv"
    conflicting_dir.mkdir(parents=True)
    assert start_load().run(targets) == 1
    assert not start_load().manifest().first().clearable
    conflicting_dir.rmdir()
    assert start_load().run(targets) == 0
    assert start_load().manifest().first().clearable


def test_unreadable_file_is_logged_and_skipped(start_load, landing, targets, caplog):
    for name in ("a.csv", os.fsdecode(b"\xff.csv")):
        write_landing_file(landing, name, HEADER, CSV_LINE)
    assert start_load().run(targets) == 1
    assert "1 files cannot be read" in caplog.text


def test_temporarily_missing_folder_is_not_reloaded(
    start_load, landing, targets, tmp_path
):
    write_landing_file(landing, "a.csv", HEADER, CSV_LINE)
    assert start_load().run(targets) == 1
    for old_path, new_path in [
        (landing, tmp_path / "away"),
        (tmp_path / "away", landing),
    ]:
        old_path.rename(new_path)
        assert start_load().run(targets) == 0


@pytest.mark.parametrize("archived", [[], ["a.csv", "b.csv"]])
def test_restore_preserves_target_when_archive_or_file_is_missing(
    spark, landing, archive, targets, archived
):
    for name in archived:
        write_landing_file(landing, name, HEADER)
    archive_files(spark, str(landing), str(archive), RUN_TIME)
    (archive / f"{BACKUP_KEY_PREFIX}a.csv").unlink(missing_ok=True)
    targets[0].append(create_df(spark, [(*READING, "a.csv")], LOADED_READING_SCHEMA))
    with pytest.raises(FileNotFoundError, match="stays as it is"):
        restore_readings(spark, str(archive), RUN_TIME, targets[0])
    assert targets[0].count() == 1


def test_rejected_files_are_recovered_once(spark, store, tmp_path):
    reordered_header = (
        ' RAIN_MM ,note,"location",timestamp,sensor_id,humidity_percent,temp_celsius'
    )
    line = '300,"a, b",Town,2025-06-08 12:00:00+05:30,Sensor_1,50,20.5'
    contents = {
        "named.csv": f"{reordered_header}\r\n{line}\r\n{reordered_header}\r\n{HEADER}",
        "marked.csv": f"\N{BYTE ORDER MARK}{HEADER}\n{CSV_LINE}",
        "headerless.csv": f"{CSV_LINE}\n\n{CSV_LINE}\n",
        "twice.csv": f"{HEADER},location\n{CSV_LINE}",
        "sound.csv": f"{HEADER}\n{CSV_LINE}",
    }
    files_df = create_df(
        spark,
        [(name, RUN_TIME, text) for name, text in contents.items()],
        LANDED_FILE_SCHEMA,
    )
    target = store.table("target", SENSOR_READING_SCHEMA)
    for _ in range(2):
        attempts_df = recover_rejected_files(files_df, [target], f"{tmp_path}/state")
    assert row_multiset(target.read()) == {READING: 4}
    assert row_multiset(attempts_df.where("layout IS NULL").select("file_name")) == {
        ("twice.csv",): 1
    }


@pytest.mark.parametrize("piece_bytes", [len(HEADER) + 1, 4096])
def test_large_file_is_split_and_validated_by_first_line(
    start_load, landing, targets, monkeypatch, piece_bytes
):
    monkeypatch.setattr("skyledger.sources.files.PIECE_BYTES", piece_bytes)
    write_landing_file(landing, "large.csv", HEADER, *[CSV_LINE] * 500)
    write_landing_file(landing, "headless.csv", CSV_LINE, *[HEADER] * 500)
    assert start_load().run(targets) == 500
    assert row_multiset(targets[0].read()) == {(*READING, "large.csv"): 500}


def test_multi_batch_backlog_is_fully_loaded(start_load, landing, targets, monkeypatch):
    monkeypatch.setattr("skyledger.plans.landing.BATCH_BYTES_PER_TASK", 1)
    for name in ("a.csv", "b.csv"):
        write_landing_file(landing, name, HEADER, CSV_LINE)
    assert start_load().run(targets) == targets[0].count() == targets[0].version == 2


def test_archive_failure_is_retried_on_next_run(spark, landing, archive):
    def run_archive(run_time: datetime) -> dict:
        manifest_df = archive_files(spark, str(landing), str(archive), run_time)
        return {row.file_name: row[1:] for row in manifest_df.collect()}

    write_landing_file(landing, "a.csv", HEADER, CSV_LINE, end="\r\n")
    write_landing_file(landing, "blocked.csv", HEADER)
    write_landing_file(landing, "notes.log")
    (archive / f"{BACKUP_KEY_PREFIX}blocked.csv" / "in the way").mkdir(parents=True)

    first_run = run_archive(RUN_TIME)
    content = (landing / "a.csv").read_bytes()
    digest = hashlib.sha256(content).hexdigest()
    assert first_run["a.csv"] == (
        "archived",
        f"{BACKUP_KEY_PREFIX}a.csv",
        len(content),
        digest,
    )
    assert (archive / f"{BACKUP_KEY_PREFIX}a.csv").read_bytes() == content
    assert (first_run["blocked.csv"][:2], first_run["notes.log"][:2]) == (
        ("failed", None),
        ("left", None),
    )
    second_run = {
        name: outcome[0] for name, outcome in run_archive(RUN_TIME + DAY).items()
    }
    assert second_run == {"blocked.csv": "archived", "notes.log": "left"}


def test_restore_skips_duplicates_and_files_after_cutoff(
    spark, landing, archive, targets
):
    for day, (name, line_count) in enumerate(
        [("a.csv", 1), ("copy.csv", 1), ("late.csv", 2)]
    ):
        write_landing_file(landing, name, HEADER, *[CSV_LINE] * line_count)
        archive_files(spark, str(landing), str(archive), RUN_TIME + day * DAY)
    assert row_multiset(
        restore_readings(spark, str(archive), RUN_TIME + DAY, targets[0])
    ) == {
        (f"{BACKUP_KEY_PREFIX}a.csv", RUN_TIME, "a.csv", None, 1): 1,
        (
            "sensor_backup/20250623_030000_copy.csv",
            RUN_TIME + DAY,
            "copy.csv",
            f"{BACKUP_KEY_PREFIX}a.csv",
            0,
        ): 1,
    }
    assert row_multiset(targets[0].read()) == {(*READING, "a.csv"): 1}


def test_deliveries_round_trip_through_load(spark, start_load, landing, targets):
    edge_case_reading = (" sensor_2 ", 'Cale, "Quay" \\ 丘', None, None, 50.13, -1.0)
    for reading in (READING, edge_case_reading):
        append_sensor_delivery(
            create_df(spark, [reading], SENSOR_READING_SCHEMA), str(landing)
        )
    assert all(path.read_text().count(HEADER) == 1 for path in landing.glob("*.csv"))
    written_df = read_sensor_deliveries(spark, str(landing)).select("timestamp_text")
    assert row_multiset(written_df) == {("2025-06-08 12:00:00+05:30",): 1, (None,): 1}
    start_load().run(targets)
    assert row_multiset(targets[0].read().drop("source_file")) == Counter(
        [READING, edge_case_reading]
    )


def test_merge_is_idempotent(spark, store):
    target = store.table("target", SENSOR_READING_SCHEMA)
    quarantine = store.table("quarantine")
    existing_row = (
        *READING[:2],
        READING[2].replace(microsecond=700_000),
        1.0,
        None,
        None,
    )
    target.append(create_df(spark, [existing_row], SENSOR_READING_SCHEMA))
    new_row = ("Sensor_2", *READING[1:])
    null_id_row = (None, *READING[1:])
    incoming_df = create_df(
        spark, [READING, new_row, new_row, null_id_row], SENSOR_READING_SCHEMA
    )
    assert row_multiset(merge_new_readings(incoming_df, target, quarantine)) == {
        (*new_row, 2): 1
    }
    assert merge_new_readings(incoming_df, target, quarantine).isEmpty()
    assert row_multiset(target.read()) == Counter([existing_row, new_row])
    assert row_multiset(quarantine.read()) == {null_id_row: 1}


def test_cleaning_accounts_for_every_reading(spark, awkward_dir, store):
    readings_df = read_table(spark, awkward_dir, "sensor_readings")
    clean = store.table("clean")
    quarantine = store.table("quarantine")
    clean_readings(readings_df, clean, quarantine)
    (merged_count,) = clean.read().selectExpr("sum(copies)").first()
    assert merged_count + quarantine.count() == readings_df.count()
