"""Streaming aggregations over the weather feed, weather API responses and station reports.

Only the hourly summary may drop late rows, so it is the only query with a watermark. The others
accept arbitrarily late data, which would make Spark's state store grow without bound. Instead, each
micro-batch appends its aggregates to a table, and they are merged on read.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.sensors import parse_landed_files
from skyledger.feeds.stations import DEDUP_ORDER, filter_dated_reports
from skyledger.feeds.weather import HTTP_OK, decode_valid_records
from skyledger.functions.measures import (
    KELVIN,
    SENSOR_CELSIUS,
    STATION_MAX_CELSIUS,
    to_celsius,
)
from skyledger.functions.text import normalize_text
from skyledger.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    from_instant,
    truncate_to_month,
    shift,
    to_instant,
)
from skyledger.operators.filters import all_not_null
from skyledger.operators.latest import greatest_per_key
from skyledger.operators.runs import build_agg_columns
from skyledger.schemas import DOUBLE, LONG, TEXT, TIME, record
from skyledger.sources.datasets import read_table
from skyledger.sources.merging import MergeOnReadTable
from skyledger.sources.parquet import ParquetTable, by_day, by_month
from skyledger.sources.tables import LoadId
from skyledger.streaming.replay import feed_by_time, replay
from skyledger.streaming.running import StreamOptions, append_to_folder, for_each_batch
from skyledger.workspace import new_scratch_path

CLOSED_HOUR_SCHEMA = record(
    city=TEXT, hour_start=TIME, messages=LONG, max_wind_speed=DOUBLE
)
_HTTP_TOO_MANY_REQUESTS = 429
_WINDOW_AGGREGATIONS = {
    "messages": F.sum,
    "min_temperature": F.min,
    "max_temperature": F.max,
    "temperature_sum": F.sum,
    "temperature_count": F.sum,
    "max_wind_speed": F.max,
}
_COMPARISON_AGGREGATIONS = dict.fromkeys(
    ["readings", "celsius_sum", "messages", "kelvin_sum"], F.sum
)


def append_closed_hours(
    messages: DataFrame,
    folder: str,
    options: StreamOptions,
    watermark_delay: str = "2 hours",
) -> StreamingQuery:
    """Append each city's hourly summary once, when the watermark passes the end of the hour."""
    hourly_df = (
        decode_valid_records(messages)
        .withColumn("event_time", to_instant(F.col("loaded_time")))
        .withWatermark("event_time", watermark_delay)
        .groupBy("city", F.window("event_time", "1 hour"))
        .agg(
            F.count("*").alias("messages"), F.max("wind_speed").alias("max_wind_speed")
        )
        .withColumn("hour_start", from_instant(F.col("window.start")))
    )
    return append_to_folder(
        hourly_df.select(*CLOSED_HOUR_SCHEMA.names), folder, options
    )


def window_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table written by :func:`maintain_windows`."""

    def aggregate_by_window(rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy("city", "window_start", "window_end")
        totals_df = grouped.agg(*build_agg_columns(_WINDOW_AGGREGATIONS))
        mean = F.try_divide("temperature_sum", "temperature_count")
        return totals_df.withColumn("mean_temperature", mean)

    return MergeOnReadTable(
        ParquetTable(spark, folder, None, by_day("window_start")), aggregate_by_window
    )


def maintain_windows(
    messages: DataFrame,
    windows: MergeOnReadTable,
    options: StreamOptions,
    length: timedelta = HOUR,
    slide: timedelta = 15 * MINUTE,
) -> StreamingQuery:
    """Maintain sliding-window statistics per city.

    Messages are pre-aggregated into one pane per slide interval, so only the pane aggregates are
    exploded into overlapping windows.
    """
    kelvin = KELVIN.keep("temperature")
    metrics_df = decode_valid_records(messages).select(
        "city",
        floor_time(F.col("loaded_time"), slide).alias("pane"),
        F.lit(1).alias("messages"),
        *[
            kelvin.alias(name)
            for name in ("min_temperature", "max_temperature", "temperature_sum")
        ],
        kelvin.isNotNull().cast("int").alias("temperature_count"),
        F.col("wind_speed").alias("max_wind_speed"),
    )

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        panes_df = batch_df.groupBy("city", "pane").agg(
            *build_agg_columns(_WINDOW_AGGREGATIONS)
        )
        window_starts = [
            F.col("pane") - F.lit(slide * i) for i in range(length // slide)
        ]
        windowed_df = panes_df.withColumn(
            "window_start", F.explode(F.array(*window_starts))
        )
        windows.add(
            windowed_df.withColumn("window_end", shift(F.col("window_start"), length)),
            load,
        )

    return for_each_batch(metrics_df, process_batch, options)


def comparison_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table written by :func:`maintain_comparison`."""

    def aggregate_by_window(rows: DataFrame) -> DataFrame:
        totals_df = rows.groupBy("place", "window_start").agg(
            *build_agg_columns(_COMPARISON_AGGREGATIONS)
        )
        return totals_df.withColumns(
            {
                "sensor_celsius": F.try_divide("celsius_sum", "readings"),
                "feed_celsius": to_celsius(F.try_divide("kelvin_sum", "messages")),
            }
        )

    return MergeOnReadTable(
        ParquetTable(spark, folder, None, by_day("window_start")), aggregate_by_window
    )


def maintain_comparison(
    readings: DataFrame,
    messages: DataFrame,
    target_table: MergeOnReadTable,
    options: StreamOptions,
    length: timedelta = 30 * MINUTE,
) -> StreamingQuery:
    """Maintain a comparison of sensor and weather feed temperatures per place and window.

    Both streams contribute to the same aggregates, so arrival order does not matter and no
    stream-stream join is needed.
    """

    def grouping_keys(place_col: str, time_col: str) -> list[Column]:
        window_start = floor_time(F.col(time_col), length)
        return [
            normalize_text(F.col(place_col)).alias("place"),
            window_start.alias("window_start"),
        ]

    sensor_df = readings.where(
        all_not_null("location", "timestamp") & SENSOR_CELSIUS.holds("temp_celsius")
    )
    weather_df = decode_valid_records(messages).where(KELVIN.holds("temperature"))
    combined_df = sensor_df.select(
        *grouping_keys("location", "timestamp"),
        F.col("temp_celsius").alias("celsius_sum"),
    ).unionByName(
        weather_df.select(
            *grouping_keys("city", "loaded_time"),
            F.col("temperature").alias("kelvin_sum"),
        ),
        allowMissingColumns=True,
    )
    is_reading = all_not_null("celsius_sum").cast("int")
    metrics_df = combined_df.withColumns(
        {"readings": is_reading, "messages": 1 - is_reading}
    )
    return for_each_batch(metrics_df, target_table.add, options)


def health_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table written by :func:`maintain_service_health`."""
    base_table = ParquetTable(spark, folder, None, by_day("window_start"))
    return _latest_by_batch(base_table, ["window_start"])


def maintain_service_health(
    responses: DataFrame,
    target_table: MergeOnReadTable,
    options: StreamOptions,
    length: timedelta = 5 * MINUTE,
) -> StreamingQuery:
    """Maintain the weather API's error rates per window.

    Distinct city counts are not additive across batches, so a state table in the checkpoint
    directory stores counts per status and failing city. Affected windows are recomputed from it.
    """

    def aggregate_by_outcome(rows: DataFrame) -> DataFrame:
        grouped = rows.groupBy("window_start", "status_code", "failing_city")
        return grouped.agg(F.sum("calls").alias("calls"))

    spark = responses.sparkSession
    folder = f"{options.checkpoint}/counts"
    counts = MergeOnReadTable(
        ParquetTable(spark, folder, None, by_day("window_start")), aggregate_by_outcome
    )
    is_failure = ~F.col("status_code").eqNullSafe(HTTP_OK)
    calls_df = responses.select(
        floor_time(F.col("fetched_at"), length).alias("window_start"),
        "status_code",
        F.when(is_failure, F.col("requested_city")).alias("failing_city"),
        F.lit(1).alias("calls"),
    )

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        counts.add(batch_df, load)
        partitions = counts.parts.partitions_of(batch_df)
        windows_df = batch_df.select("window_start").distinct()
        affected_df = counts.read(partitions).join(
            windows_df, "window_start", "left_semi"
        )
        target_table.add(
            _with_batch_id(_compute_service_health(affected_df), load), load
        )

    return for_each_batch(calls_df, process_batch, options)


def monthly_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table written by :func:`maintain_monthly_totals`."""
    base_table = ParquetTable(spark, folder, None, by_month("month"))
    return _latest_by_batch(base_table, ["station_id", "month"])


def maintain_monthly_totals(
    reports: DataFrame, monthly: MergeOnReadTable, options: StreamOptions
) -> StreamingQuery:
    """Upsert the latest report per station and day into a state table and update monthly totals.

    The state table is stored in the checkpoint directory. A correction can lower a total or a
    maximum, so each affected station-month is recomputed from its latest reports.
    """
    state_table = MergeOnReadTable(
        ParquetTable(
            reports.sparkSession, f"{options.checkpoint}/days", None, by_month("day")
        ),
        lambda rows: greatest_per_key(rows, ["station_id", "day"], DEDUP_ORDER),
    )
    month = truncate_to_month(F.col("day")).alias("month")

    def process_batch(batch_df: DataFrame, load: LoadId) -> None:
        state_table.add(batch_df, load)
        stored_df = state_table.parts.read(
            state_table.parts.partitions_of(batch_df)
        ).select("*", month)
        affected_df = stored_df.join(
            batch_df.select("station_id", month).distinct(), ["station_id", "month"]
        )
        monthly.add(
            _with_batch_id(
                _compute_monthly_totals(state_table.fold(affected_df)), load
            ),
            load,
        )

    return for_each_batch(filter_dated_reports(reports), process_batch, options)


def stream_hourly_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the finalized hourly summaries."""
    feed = feed_by_time(read_table(spark, data_dir, "weather_messages"), "msg_time")
    folder = new_scratch_path(spark, "closed_hours")
    replay(lambda options: append_closed_hours(feed.stream(), folder, options), feed)
    return spark.read.schema(CLOSED_HOUR_SCHEMA).parquet(folder)


def stream_weather_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return each city's rolling one-hour statistics."""
    feed = feed_by_time(read_table(spark, data_dir, "weather_messages"), "msg_time")
    target_table = window_table(spark, new_scratch_path(spark, "weather_windows"))
    replay(lambda options: maintain_windows(feed.stream(), target_table, options), feed)
    temperature_cols = ["min_temperature", "mean_temperature", "max_temperature"]
    return target_table.read().select(
        "city",
        "window_start",
        "window_end",
        "messages",
        *temperature_cols,
        "max_wind_speed",
    )


def stream_sensor_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the sensor files and the topic, and compare their temperatures per half hour."""
    sensor_feed = feed_by_time(read_table(spark, data_dir, "sensor_files"), "landed_at")
    weather_feed = feed_by_time(
        read_table(spark, data_dir, "weather_messages"), "msg_time"
    )
    target_table = comparison_table(
        spark, new_scratch_path(spark, "temperature_comparison")
    )

    def start_query(options: StreamOptions) -> StreamingQuery:
        readings_df = parse_landed_files(sensor_feed.stream())
        return maintain_comparison(
            readings_df, weather_feed.stream(), target_table, options
        )

    replay(start_query, sensor_feed, weather_feed)
    return target_table.read().where("readings > 0").drop("celsius_sum", "kelvin_sum")


def stream_api_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed API responses and return service health metrics in five-minute windows."""
    feed = feed_by_time(
        read_table(spark, data_dir, "api_responses").drop("body"), "fetched_at"
    )
    target_table = health_table(spark, new_scratch_path(spark, "service_health"))
    replay(
        lambda options: maintain_service_health(feed.stream(), target_table, options),
        feed,
    )
    return target_table.read().drop("batch")


def stream_station_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the station reports in load order and return the monthly totals."""
    feed = feed_by_time(read_table(spark, data_dir, "station_data"), "loaded_time")
    target_table = monthly_table(spark, new_scratch_path(spark, "monthly_totals"))
    replay(
        lambda options: maintain_monthly_totals(feed.stream(), target_table, options),
        feed,
    )
    return target_table.read().drop("batch")


def _with_batch_id(rows: DataFrame, load: LoadId) -> DataFrame:
    return rows.withColumn("batch", F.lit(load.number).cast("long"))


def _latest_by_batch(base_table: ParquetTable, keys: list[str]) -> MergeOnReadTable:
    """Return a merge-on-read table that keeps the row from the latest batch for each key."""

    def get_latest_records(rows: DataFrame) -> DataFrame:
        return greatest_per_key(
            rows, keys, ["batch", *rows.drop("batch", *keys).columns]
        )

    return MergeOnReadTable(base_table, get_latest_records)


def _compute_service_health(counts: DataFrame) -> DataFrame:
    status = F.col("status_code")
    conditions = {
        "succeeded": status == HTTP_OK,
        "throttled": status == _HTTP_TOO_MANY_REQUESTS,
        "server_errors": status.between(500, 599),
        "timeouts": status.isNull(),
    }
    call_counts = {
        name: F.sum(F.when(cond, F.col("calls")).otherwise(0))
        for name, cond in conditions.items()
    }
    total = F.sum("calls")
    return counts.groupBy("window_start").agg(
        total.alias("responses"),
        *[count.alias(name) for name, count in call_counts.items()],
        (total - sum(call_counts.values())).alias("other_errors"),
        ((total - call_counts["succeeded"]) / total).alias("failure_share"),
        F.count_distinct("failing_city").alias("failing_cities"),
    )


def _compute_monthly_totals(latest_reports: DataFrame) -> DataFrame:
    valid_precipitation = F.when(
        F.col("precipitation_mm") >= 0, F.col("precipitation_mm")
    )
    return latest_reports.groupBy(
        "station_id", truncate_to_month(F.col("day")).alias("month")
    ).agg(
        F.count("*").alias("days"),
        F.sum(valid_precipitation).alias("total_precipitation"),
        F.max(STATION_MAX_CELSIUS.keep("max_temp")).alias("highest_temp"),
    )
