"""The command line: ``python -m skyledger <command>``."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from skyledger.catalog import QUERIES
from skyledger.functions.times import DAY, floor_time, timestamp_ntz_literal
from skyledger.plans.batch import run_batch
from skyledger.plans.deliveries import append_sensor_delivery, append_station_delivery
from skyledger.plans.landing import SET_ASIDE, utc_now
from skyledger.plans.marks import HighWaterMark
from skyledger.plans.publish import publish_new_responses
from skyledger.plans.sensor_archive import archive_files, restore_readings
from skyledger.plans.sensor_recovery import recover_rejected_files
from skyledger.plans.station_load import StationLoad
from skyledger.plans.station_maintenance import (
    catch_up_skipped,
    reload_target,
    repair_target,
    upsert_reports,
)
from skyledger.plans.weather_maintenance import (
    COMPACTED_FILE_DAY_SCHEMA,
    compact_into_history,
    backfill_history,
    downsample_history,
)
from skyledger.schemas import (
    API_RESPONSE_SCHEMA,
    WATERMARK_SCHEMA,
    SENSOR_READING_SCHEMA,
    STATION_REPORT_SCHEMA,
    TIME,
    WEATHER_RECORD_SCHEMA,
    record,
)
from skyledger.session import build_session
from skyledger.settings import Settings, SettingsError
from skyledger.sources.datasets import write_table
from skyledger.sources.files import LISTED_FILE_SCHEMA, list_files, read_whole_files
from skyledger.sources.folders import read_parquet_folder, watch_parquet_folder
from skyledger.sources.parquet import ParquetStore, ParquetTable, empty_dataframe
from skyledger.sources.tables import Table
from skyledger.streaming.dashboard import maintain_view
from skyledger.streaming.deployed import STREAMS, read_view, start_stream
from skyledger.streaming.ingest import store_messages
from skyledger.streaming.live import start_live_pipeline
from skyledger.workspace import create_small_df

_STATION_TARGETS = {"relational": "final_station", "warehouse": "weather_station_data"}
_SENSOR_TARGETS = {"relational": "final_sensor", "warehouse": "sensor_data"}
_WATERMARK_ADVANCING_REPAIRS = {"reload": reload_target, "upsert": upsert_reports}
_REPAIR_STRATEGIES = {
    **_WATERMARK_ADVANCING_REPAIRS,
    "catch-up": catch_up_skipped,
    "catch-up-day": partial(catch_up_skipped, overlap=DAY),
    "repair": repair_target,
}
_RETENTION_SCHEMA = record(thinned_before=TIME)


def publish(settings: Settings) -> None:
    """Publish the service responses that have landed since the last run."""
    # The progress is that of the live path's publisher, so the two can take turns.
    checkpoint = settings.stream("live").for_part("publisher").checkpoint
    folder = settings.text("RESPONSES_DIR")
    publish_new_responses(settings.spark, folder, settings.topic(), checkpoint)


def ingest(settings: Settings) -> None:
    """Stream the topic into a Parquet folder."""
    folder = settings.text("RECORDS_DIR")
    store_messages(
        settings.topic(), folder, settings.stream("ingest")
    ).awaitTermination()


def dashboard(settings: Settings) -> None:
    """Keep the dashboard's view of each city's newest weather."""
    options = settings.stream("dashboard", default_interval="3 seconds")
    messages = settings.topic().watch(options.start, options.checkpoint)
    view = ParquetTable(settings.spark, settings.view_folder("dashboard"))
    unit = settings.text("TEMPERATURE_UNIT", "°C")
    maintain_view(messages, view, options, unit).awaitTermination()


def live(settings: Settings) -> None:
    """Run the publisher, the store and the newest-record view together."""
    spark = settings.spark
    topic = settings.topic()
    folder = settings.text("RECORDS_DIR")
    responses = watch_parquet_folder(
        spark, settings.text("RESPONSES_DIR"), API_RESPONSE_SCHEMA
    )
    newest = ParquetTable(spark, settings.view_folder("newest"))
    start_live_pipeline(
        responses, topic, folder, newest, settings.stream("live")
    ).awaitTermination()


def stream(settings: Settings, name: str) -> None:
    """Keep one of the tables that are derived from the live feeds."""
    start_stream(settings, name).awaitTermination()


def show(settings: Settings, name: str) -> None:
    """Show the first rows of a table that a stream keeps."""
    _print(read_view(settings, name))


def compact(settings: Settings, since: datetime | None) -> None:
    """Rewrite the stream's small files into the history table, whole days at a time."""
    records = settings.spark.read.schema(WEATHER_RECORD_SCHEMA).parquet(
        settings.text("RECORDS_DIR")
    )
    if since:
        records = records.where(
            records["loaded_time"] >= floor_time(timestamp_ntz_literal(since), DAY)
        )
    absorbed = _get_history_store(settings).table("absorbed", COMPACTED_FILE_DAY_SCHEMA)
    compact_into_history(
        records, settings.history(), absorbed, _get_downsampling_cutoff(settings)
    )


def backfill(settings: Settings) -> None:
    """Replay the whole topic and add the records that the history table lacks."""
    backfill_history(
        settings.topic().read(), settings.history(), _get_downsampling_cutoff(settings)
    )


def thin(settings: Settings, before: datetime) -> None:
    """Reduce the history table's old records to hourly summaries."""
    beside = _get_history_store(settings)
    boundary = create_small_df(settings.spark, [(before,)], _RETENTION_SCHEMA)
    beside.table("retention", _RETENTION_SCHEMA).append(boundary)
    downsample_history(
        settings.history(), beside.table("hourly"), beside.table("quarantine"), before
    )


def deliver_stations(settings: Settings, path: str) -> None:
    """Append a Parquet delivery of station reports to the relational source."""
    relational = settings.store("RELATIONAL")
    # Not the loads' tracker: a second delivery before the next load would hide the first from it.
    tracker = relational.table("delivery_tracker", WATERMARK_SCHEMA)
    append_station_delivery(
        settings.spark.read.schema(STATION_REPORT_SCHEMA).parquet(path),
        relational.table("station_data", STATION_REPORT_SCHEMA),
        HighWaterMark(settings.spark, tracker, settings.zone_offset()),
    )


def deliver_sensors(settings: Settings, path: str) -> None:
    """Add a Parquet delivery of sensor readings to the landing folder as CSV."""
    readings = settings.spark.read.schema(SENSOR_READING_SCHEMA).parquet(path)
    append_sensor_delivery(
        readings, settings.text("LANDING_DIR"), settings.zone_offset()
    )


def batch(settings: Settings) -> None:
    """Load new station reports and sensor files into all four targets."""
    _print(run_batch(settings.spark, settings.batch()))


def follow_sensors(settings: Settings) -> None:
    """Keep loading sensor files as they land, in place of the batch run's sensor load."""
    load = settings.batch().sensor_load(settings.spark)
    load.follow(
        _get_sensor_targets(settings), settings.stream("batch").interval
    ).awaitTermination()


def manifest(settings: Settings, output: str | None) -> None:
    """List what became of each landed file, and whether it may be cleared."""
    _write_or_show(settings.batch().sensor_load(settings.spark).manifest(), output)


def recover_sensors(settings: Settings) -> None:
    """Load the files that were set aside for a reordered or missing header."""
    known = settings.batch().sensor_load(settings.spark).known_files()
    listing = known.where(f"state = '{SET_ASIDE}' AND NOT is_cleared").select(
        *LISTED_FILE_SCHEMA.names
    )
    files = read_whole_files(listing, settings.text("LANDING_DIR"))
    recover_rejected_files(
        files, _get_sensor_targets(settings), settings.state_folder("recovery")
    )


def archive(settings: Settings) -> None:
    """Back up the landed CSV files byte for byte."""
    folders = settings.text("LANDING_DIR"), settings.text("ARCHIVE_DIR")
    _print(
        archive_files(settings.spark, *folders, utc_now()).groupBy("outcome").count()
    )


def restore(
    settings: Settings, store: str, as_of: datetime | None, skip_copies: bool
) -> None:
    """Rebuild a sensor target from the backed-up files."""
    folder = settings.text("ARCHIVE_DIR")
    target = _get_sensor_target(settings, store)
    files = restore_readings(
        settings.spark, folder, as_of or utc_now(), target, skip_copies
    )
    _print(files.selectExpr("count(*) AS files", "sum(restored_rows) AS restored_rows"))


def mend_stations(settings: Settings, remedy: str, store: str) -> None:
    """Bring a station target back in line with the source, after finishing any stopped load."""
    spark = settings.spark
    relational = settings.store("RELATIONAL")
    source = relational.table("station_data", STATION_REPORT_SCHEMA)
    tracker = relational.table("load_time_tracker", WATERMARK_SCHEMA)
    mark = HighWaterMark(spark, tracker, settings.zone_offset())
    targets = {
        name: settings.store(name.upper()).table(table, STATION_REPORT_SCHEMA)
        for name, table in _STATION_TARGETS.items()
    }
    stopped = StationLoad(spark, source, mark, settings.state_folder("batch/stations"))
    stopped.complete(list(targets.values()))
    target = targets.pop(store)
    if remedy in _WATERMARK_ADVANCING_REPAIRS:
        _REPAIR_STRATEGIES[remedy](
            source, target, mark, siblings=list(targets.values())
        )
    else:
        _REPAIR_STRATEGIES[remedy](source, target, mark)


def export(settings: Settings, data_dir: str) -> None:
    """Copy the platform's tables into a new data folder, on which the queries run."""
    spark = settings.spark
    relational = settings.store("RELATIONAL")
    warehoused = settings.store("WAREHOUSE").table(
        "weather_station_data", STATION_REPORT_SCHEMA
    )
    landing = settings.text("LANDING_DIR")
    tables = {
        "api_responses": read_parquet_folder(
            spark, settings.text("RESPONSES_DIR"), API_RESPONSE_SCHEMA
        ),
        "api_archive": empty_dataframe(spark, API_RESPONSE_SCHEMA),
        "weather_messages": settings.topic().read(),
        "weather_history": settings.history().read(),
        "station_data": relational.table("station_data", STATION_REPORT_SCHEMA).read(),
        "load_time_tracker": relational.table(
            "load_time_tracker", WATERMARK_SCHEMA
        ).read(),
        "final_station": relational.table(
            "final_station", STATION_REPORT_SCHEMA
        ).read(),
        "weather_station_data": warehoused.read(),
        "sensor_files": read_whole_files(list_files(spark, landing), landing),
        "sensor_readings": _get_sensor_target(settings, "warehouse").read(),
    }
    for name, rows in tables.items():
        write_table(rows, data_dir, name)


def query(settings: Settings, name: str, data_dir: str, output: str | None) -> None:
    """Run a query on a data folder; show the first rows or write all to a new Parquet folder."""
    _write_or_show(QUERIES[name](settings.spark, data_dir), output)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        return subparser

    for command in (publish, ingest, dashboard, live, backfill):
        add(command)
    for command in (batch, follow_sensors, recover_sensors, archive):
        add(command)
    add(manifest).add_argument("--output")
    add(export).add_argument("data_dir")
    add(stream).add_argument("name", choices=STREAMS)
    add(show).add_argument("name", choices=["dashboard", "newest", *STREAMS])
    add(compact).add_argument(
        "--since", type=datetime.fromisoformat, help="default is all days"
    )
    add(thin).add_argument("before", type=datetime.fromisoformat, help="UTC")
    for command in (deliver_stations, deliver_sensors):
        add(command).add_argument("path")

    restoring = add(restore)
    restoring.add_argument("store", choices=_SENSOR_TARGETS)
    restoring.add_argument(
        "--as-of", type=datetime.fromisoformat, help="UTC; default is now"
    )
    restoring.add_argument(
        "--skip-copies", action="store_true", help="take identical files once"
    )

    mending = add(mend_stations)
    mending.add_argument("remedy", choices=_REPAIR_STRATEGIES)
    mending.add_argument("store", choices=_STATION_TARGETS)

    querying = add(query)
    querying.add_argument("name", choices=QUERIES, metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument("--output")
    querying.formatter_class = argparse.RawDescriptionHelpFormatter
    querying.epilog = "\n".join(
        f"{name}\n    {job.__doc__}" for name, job in QUERIES.items()
    )
    return parser


def run(arguments: argparse.Namespace, settings: Settings) -> None:
    """Carry out a parsed command."""
    values = dict(vars(arguments))
    values.pop("command")(settings, **values)


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    with build_session(f"skyledger {arguments.command.__name__}") as spark:
        try:
            run(arguments, Settings(spark, os.environ))
        except SettingsError as error:
            parser.error(str(error))


def _get_sensor_target(settings: Settings, store: str) -> Table:
    return settings.store(store.upper()).table(
        _SENSOR_TARGETS[store], SENSOR_READING_SCHEMA
    )


def _get_sensor_targets(settings: Settings) -> list[Table]:
    return [_get_sensor_target(settings, store) for store in _SENSOR_TARGETS]


def _get_history_store(settings: Settings) -> ParquetStore:
    return ParquetStore(settings.spark, settings.text("HISTORY_DIR"))


def _get_downsampling_cutoff(settings: Settings) -> datetime | None:
    return (
        _get_history_store(settings)
        .table("retention", _RETENTION_SCHEMA)
        .greatest("thinned_before")
    )


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        _print(result)


def _print(result: DataFrame) -> None:
    result.show(truncate=40)
