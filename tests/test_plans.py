"""Tests of physical plan properties that matter at scale but do not show in results on small inputs."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.analytics.geography import expand_by_hour
from skyledger.analytics.sensors import enrich_with_weather, resample
from skyledger.catalog import QUERIES
from skyledger.feeds.sensors import parse_landed_files
from skyledger.feeds.weather import decode_valid_records
from skyledger.operators.joins import MAX_LOOKUP_ROWS, broadcast_if_small
from skyledger.operators.runs import collapse_runs
from skyledger.operators.sequences import with_blocks
from skyledger.plans.marks import HighWaterMark
from skyledger.plans.station_load import extract_reports
from skyledger.quality.responses import find_service_outages
from skyledger.sources.datasets import copy_table, read_table
from tests.helpers import max_partition_fraction


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("weather_derived_measures", 1, 0),
        ("api_document_stamp", 1, 0),
        ("approx_heavy_senders", 1, 1),
        ("sensor_resample", 1, 2),
        ("sensor_spike_scores", 1, 2),
        ("weather_pressure_tendency", 2, 2),
        ("sensor_weather_asof", 2, 1),
        ("station_heat_waves", 1, 2),
        ("station_gap_fill", 1, 2),
        ("sensor_rainfall", 1, 3),
        ("sensor_stuck_runs", 1, 3),
    ],
)
def test_queries_use_expected_scan_and_shuffle_counts(
    spark, sample_dir, plan_of, name, scans, shuffles
):
    operators = re.findall(
        r"^\(\d+\) (\w+)", plan_of(QUERIES[name](spark, sample_dir)), re.MULTILINE
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (scans, shuffles)
    assert not [op for op in operators if re.search("Join|Product|Python|Pandas", op)]


@pytest.mark.parametrize(("totals", "sorts"), [(None, 2), ({"id": F.sum}, 4)])
def test_collapse_runs_uses_expected_sorts_and_no_aggregate_operator(
    spark, plan_of, totals, sorts
):
    points_df = spark.range(100).selectExpr(
        "id",
        "id % 3 AS key",
        "TIMESTAMP_NTZ '2025-06-01' + INTERVAL 1 MINUTE * id AS time",
        "id % 7 AS state",
    )
    runs_df = collapse_runs(points_df, ["key"], "time", "state", totals=totals)
    operators = re.findall(r"^\(\d+\) (\w+)", plan_of(runs_df), re.MULTILINE)
    assert [op for op in operators if re.search("Sort|Aggregate", op)] == [
        "Sort"
    ] * sorts


def test_high_water_mark_filter_is_pushed_down(spark, sample_dir, plan_of):
    high_water_mark = HighWaterMark(
        spark, copy_table(spark, sample_dir, "load_time_tracker")
    )
    reports_df = extract_reports(
        copy_table(spark, sample_dir, "station_data"), high_water_mark
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(loaded_time", plan_of(reports_df))


def test_outage_query_prunes_body_column(spark, sample_dir, plan_of):
    assert "body" not in plan_of(QUERIES["api_outages"](spark, sample_dir))


def test_filters_do_not_duplicate_parsing(spark, sample_dir, plan_of):
    records_df = decode_valid_records(read_table(spark, sample_dir, "weather_messages"))
    assert plan_of(records_df.where("pressure > 0")).count("from_json(StructField") == 1
    readings_df = parse_landed_files(read_table(spark, sample_dir, "sensor_files"))
    assert (
        plan_of(readings_df.where("location > '' AND rain_mm > 0")).count("from_csv(")
        == 1
    )


def test_lookup_is_broadcast_only_within_row_limit(spark, many_tasks, plan_of):
    for row_count in (MAX_LOOKUP_ROWS, MAX_LOOKUP_ROWS + 1):
        joined_df = spark.range(9).join(
            broadcast_if_small(spark.range(row_count)), "id"
        )
        assert ("Broadcast" in plan_of(joined_df)) == (row_count == MAX_LOOKUP_ROWS)


def test_resample_avoids_skew_for_single_sensor(spark, many_tasks):
    readings_df = spark.range(20_000).selectExpr(
        "'Sensor_1' AS sensor_id",
        "TIMESTAMP_NTZ '2025-06-01' + INTERVAL 1 MINUTE * id AS timestamp",
        "20D AS temp_celsius",
    )
    assert max_partition_fraction(resample(readings_df)) < 0.15


def test_weather_enrichment_avoids_skew_for_duplicate_readings(
    spark, many_tasks, awkward_dir
):
    readings_df = spark.range(0, 3200, numPartitions=32).selectExpr(
        "'Sensor_1' AS sensor_id",
        "'Aldmere' AS location",
        "TIMESTAMP_NTZ '2025-03-09 12:00:00' AS timestamp",
        "20D AS temp_celsius",
    )
    history_df = read_table(spark, awkward_dir, "weather_history")
    assert max_partition_fraction(enrich_with_weather(readings_df, history_df)) < 0.2


def test_expand_by_hour_avoids_skew_for_site_with_many_neighbours(spark, many_tasks):
    pairs_df = spark.range(8000, numPartitions=1).selectExpr("id AS site", "0 AS other")
    hourly_df = spark.range(5).selectExpr("0 AS other", "id AS hour_start")
    assert max_partition_fraction(expand_by_hour(pairs_df, hourly_df)) < 0.2


def test_tied_timestamps_span_partitions_without_splitting_outages(spark, many_tasks):
    responses_df = spark.range(3200).selectExpr(
        "id AS response_id",
        "'Town' AS requested_city",
        "TIMESTAMP_NTZ '2025-06-01' AS fetched_at",
        "IF(id % 1000 = 0, 200, 500) AS status_code",
    )
    blocks_df = with_blocks(
        responses_df, ["requested_city"], "fetched_at", ["response_id"]
    )
    assert max_partition_fraction(blocks_df.repartition("_block")) < 0.2
    outages_df = find_service_outages(responses_df).select(
        "first_response_id", "failures"
    )
    assert dict(outages_df.collect()) == {1: 999, 1001: 999, 2001: 999, 3001: 199}
