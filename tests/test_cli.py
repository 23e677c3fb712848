"""End-to-end CLI tests on deployments configured by environment variables. All input is synthetic."""

import json
from datetime import datetime

import pytest

from skyledger import cli
from skyledger.catalog import QUERIES
from skyledger.functions.times import DAY, MINUTE, ZONE_OFFSET
from skyledger.plans.batch import run_batch
from skyledger.schemas import (
    API_RESPONSE_SCHEMA,
    SENSOR_READING_SCHEMA,
    STATION_REPORT_SCHEMA,
    TABLE_SCHEMAS,
)
from skyledger.settings import ENV_PREFIX, Settings, SettingsError
from skyledger.sources.connector import CatalogStore, ConnectorStore
from skyledger.sources.datasets import new_database, read_table
from skyledger.sources.parquet import ParquetStore, ParquetTable
from skyledger.sources.topics import KafkaTopic
from skyledger.streaming.deployed import STREAMS, read_view, start_stream
from tests.helpers import (
    row_multiset,
    create_df,
    messages,
    outage,
    encode_weather_message,
)

NOON = datetime(2025, 6, 8, 12)
FOLDERS = "STATE VIEW RECORDS HISTORY RESPONSES REPORTS LANDING ARCHIVE".split()


def make_settings(spark, **values: str) -> Settings:
    return Settings(spark, {ENV_PREFIX + name: value for name, value in values.items()})


def run(settings: Settings, *args: str) -> None:
    cli.run(cli.build_parser().parse_args(args), settings)


@pytest.fixture
def settings(spark, tmp_path):
    """Yield settings for a deployment with a few API responses, one station report and one sensor reading."""
    body = json.dumps({"name": "Town", "main": {"temp": 290.0}, "wind": {"speed": 20}})
    times = [*(NOON + MINUTE * step for step in range(5)), NOON + DAY]
    responses = [
        (response_id, time, "town", 200, body) for response_id, time in enumerate(times)
    ]
    create_df(spark, responses, API_RESPONSE_SCHEMA).write.parquet(
        f"{tmp_path}/responses"
    )
    report = ("S1", NOON, 1.0, 9.0, 50.0, 0.0, NOON)
    create_df(spark, [report], STATION_REPORT_SCHEMA).write.parquet(
        f"{tmp_path}/reports"
    )
    reading = ("Sensor_1", "Town", NOON, 20.0, 50.0, 300.0)
    create_df(spark, [reading], SENSOR_READING_SCHEMA).write.parquet(
        f"{tmp_path}/readings"
    )

    with new_database(spark) as database:
        deployment_settings = make_settings(
            spark,
            RELATIONAL=database.url,
            WAREHOUSE=f"{tmp_path}/warehouse",
            TOPIC=f"{tmp_path}/topic",
            TRIGGER_INTERVAL="once",
            START_POSITION="earliest",
            TEMPERATURE_UNIT="K",
            **{f"{name}_DIR": f"{tmp_path}/{name.lower()}" for name in FOLDERS},
        )
        run(deployment_settings, "deliver-sensors", f"{tmp_path}/readings")
        yield deployment_settings


def test_batch_pipeline_recovers_from_outage_and_exports(spark, settings, tmp_path):
    run(settings, "deliver-stations", settings.text("REPORTS_DIR"))
    with outage(ParquetTable, "append"):
        run(settings, "batch")
    assert row_multiset(run_batch(spark, settings.batch())) == {
        ("final_station", 0, 1, 1, NOON + ZONE_OFFSET): 1,
        ("weather_station_data", 0, 1, 1, NOON + ZONE_OFFSET): 1,
        ("final_sensor", 0, 1, 1, None): 1,
        ("sensor_data", 0, 1, 1, None): 1,
    }

    settings.store("RELATIONAL").execute(
        "DROP TABLE final_sensor", "DELETE FROM final_station"
    )
    run(settings, "restore", "relational")
    run(settings, "mend-stations", "repair", "relational")
    for command in ("follow-sensors", "recover-sensors", "archive", "manifest"):
        run(settings, command)
    audit_df = run_batch(spark, settings.batch())
    assert row_multiset(audit_df.select("rows_before", "rows_appended")) == {(1, 0): 4}

    run(settings, "export", f"{tmp_path}/export")
    row_counts = {
        name: len(row_multiset(read_table(spark, f"{tmp_path}/export", name)))
        for name in TABLE_SCHEMAS
    }
    unpublished_counts = {
        "api_responses": 6,
        "weather_messages": 0,
        "weather_history": 0,
    }
    assert row_counts == dict.fromkeys(TABLE_SCHEMAS, 1) | unpublished_counts | {
        "api_archive": 0
    }


@pytest.mark.parametrize("store", ["relational", "warehouse"])
@pytest.mark.parametrize("remedy", ["upsert", "reload"])
def test_both_targets_load_after_recovery_advances_high_water_mark(
    spark, settings, remedy, store
):
    run(settings, "deliver-stations", settings.text("REPORTS_DIR"))
    run(settings, "mend-stations", remedy, store)
    assert row_multiset(run_batch(spark, settings.batch()).select("rows_after")) == {
        (1,): 4
    }


def test_weather_pipeline_from_responses_to_downsampled_history(spark, settings):
    for command in ("publish", "publish", "ingest", "dashboard", "compact", "backfill"):
        run(settings, command)
    assert settings.topic().read().count() == 6
    assert row_multiset(
        read_view(settings, "dashboard").select("city", "temperature_label")
    ) == {("Town", "290.0 K"): 1}
    assert settings.history().count() == 6
    run(settings, "thin", "2025-06-09")
    run(settings, "compact", "--since", "2025-06-09T18:00")
    assert row_multiset(settings.history().read().select("loaded_time")) == {
        (NOON + DAY,): 1
    }


def test_repeated_compaction_and_downsampling_count_each_record_once(spark, settings):
    run(settings, "publish")
    settings.topic().publish(messages(spark, [b"no record"]))
    history_store = ParquetStore(spark, settings.text("HISTORY_DIR"))
    for late_messages in (
        [],
        [],
        [encode_weather_message("Late", "2025-06-08T09:00Z")],
    ):
        settings.topic().publish(messages(spark, late_messages))
        for command in (
            ["ingest"],
            ["compact"],
            ["backfill"],
            ["thin", "2025-06-08T12:02"],
        ):
            run(settings, *command)
        assert sum(
            row.records for row in history_store.table("hourly").read().collect()
        ) == 2 + len(late_messages)
        assert (
            settings.history().count(),
            history_store.table("quarantine").count(),
        ) == (4, 1)


def test_derived_streams_run_alongside_live_pipeline(spark, settings):
    run(settings, "publish")
    run(settings, "live")
    run(settings, "compact")
    for stream in [start_stream(settings, name) for name in STREAMS]:
        stream.awaitTermination()
    run(settings, "stream", "distinct_records")
    run(settings, "show", "service_health")
    expected_counts = {
        "newest": 1,
        "distinct_records": 6,
        "timely_records": 6,
        "weather_windows": 8,
        "wind_alerts": 1,
        "deviations": 0,
        "sensor_comparison": 2,
        "sensor_sessions": 1,
        "service_health": 2,
        "station_months": 1,
    }
    assert {
        name: read_view(settings, name).count() for name in expected_counts
    } == expected_counts
    assert (
        spark.read.parquet(settings.view_folder("closed_hours")).first().messages == 5
    )


def test_query_command_writes_full_result(spark, awkward_dir, tmp_path):
    output_path = f"{tmp_path}/result"
    run(
        make_settings(spark),
        "query",
        "device_registry",
        awkward_dir,
        "--output",
        output_path,
    )
    assert row_multiset(spark.read.parquet(output_path)) == row_multiset(
        QUERIES["device_registry"](spark, awkward_dir)
    )


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in QUERIES.items()
    )


def test_uri_scheme_selects_store_and_topic_type(spark):
    settings = make_settings(
        spark,
        STATE_DIR="state",
        RELATIONAL="catalog:lake.weather",
        WAREHOUSE="connector:bulk",
        WAREHOUSE_OPTIONS='{"port": 1}',
        TOPIC="kafka://one:9092,two:9092/weather",
        ZONE_OFFSET="-03:30",
    )
    assert settings.store("RELATIONAL") == CatalogStore(
        spark, "lake.weather", "state/relational_receipts"
    )
    assert settings.store("WAREHOUSE") == ConnectorStore(
        spark, "bulk", "state/warehouse_receipts", {"port": "1"}
    )
    assert settings.topic() == KafkaTopic(spark, "one:9092,two:9092", "weather")
    assert settings.zone_offset() == -210 * MINUTE
    options = settings.stream("ingest")
    assert (options.interval, options.start) == ("5 minutes", "latest")


@pytest.mark.parametrize(
    ("values", "complaint"),
    [
        ({}, "TOPIC is not set"),
        ({"TOPIC": "kafka://host"}, "must look like"),
        (
            {"TOPIC": "kafka://host/weather", "TOPIC_OPTIONS": "password=x"},
            "a JSON object$",
        ),
    ],
)
def test_invalid_setting_raises_descriptive_error(spark, values, complaint):
    with pytest.raises(SettingsError, match=complaint):
        make_settings(spark, **values).topic()
