"""Data quality checks for weather API responses and polling."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.weather import HTTP_OK, has_weather_fields, parse_responses
from skyledger.functions.documents import is_json_string
from skyledger.functions.geometry import great_circle_distance_km, to_cartesian
from skyledger.functions.measures import LATITUDE, LONGITUDE
from skyledger.functions.text import normalize_text
from skyledger.functions.times import HOUR, SECOND, floor_time, count_whole_units
from skyledger.operators.filters import all_not_null
from skyledger.operators.runs import collapse_runs, build_agg_columns
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.workspace import materialize


def find_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return exactly the responses the publisher skips, unchanged except for a ``reason`` column."""
    reason = (
        F.when(~all_not_null("status_code"), "timeout")
        .when(F.col("status_code") != HTTP_OK, "error_status")
        .when(~all_not_null("document"), "not_object")
        .when(~has_weather_fields(), "no_weather")
    )
    validated = parse_responses(responses).select(
        *responses.columns, reason.alias("reason")
    )
    return validated.where(all_not_null("reason"))


def find_service_outages(responses: DataFrame) -> DataFrame:
    """Return each run of consecutive failed responses per city, with its recovery time."""
    calls = responses.select(
        "requested_city",
        "fetched_at",
        "response_id",
        (~F.col("status_code").eqNullSafe(HTTP_OK)).alias("failed"),
        F.struct("fetched_at", "response_id", "status_code").alias("first"),
        F.col("status_code").isNull().cast("long").alias("timeouts"),
    )
    runs = collapse_runs(
        calls,
        ["requested_city"],
        "fetched_at",
        "failed",
        totals={"first": F.min, "timeouts": F.sum},
        tie_break=["response_id"],
        keep=F.col("failed"),
    )
    return runs.select(
        F.col("first.response_id").alias("first_response_id"),
        "requested_city",
        "started_at",
        F.col("first.status_code").alias("first_status"),
        F.col("points").alias("failures"),
        "timeouts",
        F.col("next_started_at").alias("recovered_at"),
    )


def find_polling_gaps(history: DataFrame, max_gap: timedelta = HOUR) -> DataFrame:
    """Return gaps longer than ``max_gap`` between consecutive stored records for a city.

    Such a gap cannot fit inside a time bucket of width ``max_gap``, so only each bucket's first
    and last timestamps are sorted.
    """
    buckets = (
        history.where(all_not_null("city", "loaded_time"))
        .groupBy("city", floor_time(F.col("loaded_time"), max_gap))
        .agg(
            F.min("loaded_time").alias("first"),
            F.max("loaded_time").alias("last_before"),
        )
    )
    first_after = F.lead("first").over(Window.partitionBy("city").orderBy("first"))
    gap = F.col("first_after") - F.col("last_before")
    return (
        buckets.select("city", "last_before", first_after.alias("first_after"))
        .where(gap > F.lit(max_gap))
        .withColumn("gap_seconds", count_whole_units(gap, SECOND))
    )


def find_city_mismatches(responses: DataFrame, max_shift_km: float = 50) -> DataFrame:
    """Summarize all responses for cities that ever resolved to another name or a distant position.

    Distance is measured from the first position returned for the requested name. Responses are
    pre-aggregated by distinct position to keep a high-volume city's raw rows out of the join.
    """
    has_valid_coords = LATITUDE.holds("document.coord.lat") & LONGITUDE.holds(
        "document.coord.lon"
    )
    position_stats = materialize(
        parse_responses(responses.where(all_not_null("requested_city")))
        .where(
            F.when(all_not_null("document.name"), is_json_string(F.col("body"), "name"))
        )
        .groupBy(
            normalize_text(F.col("requested_city")).alias("requested"),
            normalize_text(F.col("document.name")).alias("answered"),
            F.when(has_valid_coords, F.col("document.coord")).alias("position"),
        )
        .agg(F.count("*"), F.min("fetched_at"), F.max("fetched_at"))
        .toDF(
            "requested", "answered", "position", "responses", "first_seen", "last_seen"
        )
    )
    first_position = F.min(F.struct("first_seen", "position"))["position"].alias("home")
    reference_positions = (
        position_stats.where(all_not_null("position"))
        .groupBy("requested")
        .agg(first_position)
    )
    vectors = [
        to_cartesian(F.col(name)["lat"], F.col(name)["lon"])
        for name in ("home", "position")
    ]
    finding = (
        F.when(F.col("requested") != F.col("answered"), "other_name")
        .when(F.col("shift_km") > max_shift_km, "moved")
        .otherwise("as_requested")
    )
    name_pairs = (
        position_stats.join(reference_positions, "requested", "left")
        .groupBy("requested", "answered")
        .agg(
            *build_agg_columns(
                {"responses": F.sum, "first_seen": F.min, "last_seen": F.max}
            ),
            F.max(
                F.when(all_not_null("position"), great_circle_distance_km(*vectors))
            ).alias("shift_km"),
        )
        .withColumn("finding", finding)
    )
    return name_pairs.join(
        name_pairs.where("finding != 'as_requested'"), "requested", "left_semi"
    )


def weather_requested_city_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requested names that the weather API resolves to a different or inconsistent city."""
    archived, landed = (
        read_table(spark, data_dir, n) for n in ("api_archive", "api_responses")
    )
    return find_city_mismatches(archived.union(landed))


def api_response_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine responses that produce no message and return them with the rejection reason."""
    quarantine = create_scratch_table(spark, "response_quarantine")
    quarantine.append(
        find_rejected_responses(read_table(spark, data_dir, "api_responses"))
    )
    return quarantine.read().drop("body")


def api_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather API outages and recovery times per city."""
    return find_service_outages(read_table(spark, data_dir, "api_responses"))


def weather_polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gaps of over an hour in each city's stored history as backfill candidates."""
    return find_polling_gaps(read_table(spark, data_dir, "weather_history"))
