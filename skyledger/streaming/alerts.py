"""High-wind alerts and temperature anomaly detection for the live weather feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.weather import decode_valid_records
from skyledger.functions.measures import KELVIN
from skyledger.operators.filters import all_not_null
from skyledger.operators.joins import MAX_LOOKUP_ROWS
from skyledger.operators.runs import collapse_runs
from skyledger.operators.skew import make_skew_aware_join
from skyledger.schemas import DOUBLE, LOG_POSITION_SCHEMA, LONG, TEXT, TIME, record
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.merging import MergeOnReadTable
from skyledger.sources.parquet import ParquetTable, by_day, by_month
from skyledger.sources.tables import LoadId, Table
from skyledger.streaming.replay import feed_by_time, replay
from skyledger.streaming.running import StreamOptions, for_each_batch
from skyledger.workspace import cached, materialize, new_scratch_path

WIND_ALERT_SCHEMA = record(
    city=TEXT, opened_at=TIME, closed_at=TIME, points=LONG, peak_wind_speed=DOUBLE
)
# Alerts open at OPENING_SPEED and close below CLOSING_SPEED; the hysteresis prevents flapping.
OPENING_SPEED, CLOSING_SPEED = 14, 10


def wind_alerts(readings: DataFrame) -> DataFrame:
    """Compute high-wind alerts per city, using the maximum wind speed at each timestamp.

    Calm points (below ``CLOSING_SPEED``) split the readings into windy runs. If a run reaches
    ``OPENING_SPEED``, an alert lasts from that point to the end of the run.
    """
    speed = F.col("wind_speed")
    runs = collapse_runs(
        _aggregate_wind_points(readings).withColumn("windy", speed >= CLOSING_SPEED),
        ["city"],
        "loaded_time",
        "windy",
        totals={"wind_speed": F.max},
        trigger=speed >= OPENING_SPEED,
        keep=all_not_null("triggered_at"),
    )
    alerts = runs.select(
        "city", "triggered_at", "next_started_at", "triggered_points", speed
    )
    return alerts.toDF(*WIND_ALERT_SCHEMA.names)


def alert_table(spark: SparkSession, folder: str) -> ParquetTable:
    """Return the target table for :func:`maintain_wind_alerts`."""
    return ParquetTable(spark, folder, WIND_ALERT_SCHEMA, by_day("opened_at"))


def maintain_wind_alerts(
    messages: DataFrame, alerts: ParquetTable, options: StreamOptions
) -> StreamingQuery:
    """Incrementally update the alert table, including corrections from late-arriving messages.

    A late calm point can split an old alert, so all points are stored by day in the checkpoint
    folder, along with each city's first and last calm point per day. Since no alert spans a calm
    point, each batch recomputes only the ranges between the calm points surrounding its days, and
    rewrites only the partitions whose alerts have changed.
    """
    spark = messages.sparkSession
    folder = options.checkpoint
    points = ParquetTable(spark, f"{folder}/points", partitioning=by_day("loaded_time"))
    partial_calm_bounds = ParquetTable(
        spark, f"{folder}/calms", partitioning=by_month("day")
    )
    calm_bounds = MergeOnReadTable(partial_calm_bounds, _get_daily_calm_bounds)

    def recompute_alerts(ranges: DataFrame, load: LoadId) -> None:
        def filter_by_ranges(
            rows: DataFrame, time_col: str, how: str = "left_semi"
        ) -> DataFrame:
            in_range = f"""city = site AND date({time_col}) = day
                AND (after IS NULL OR {time_col} > after) AND (until IS NULL OR {time_col} <= until)"""
            return rows.join(
                ranges.withColumnRenamed("city", "site"), F.expr(in_range), how
            )

        days = points.partitions_of(ranges.withColumnRenamed("day", "loaded_time"))
        existing = filter_by_ranges(alerts.read(days), "opened_at")
        with cached(
            wind_alerts(filter_by_ranges(points.read(days), "loaded_time"))
        ) as recomputed:
            changed_days = alerts.partitions_of(existing.subtract(recomputed))
            retained = filter_by_ranges(
                alerts.read(changed_days), "opened_at", "left_anti"
            )
            unchanged = alerts.read(set(days) - set(changed_days))
            alerts.rewrite(
                changed_days, retained.unionByName(recomputed.subtract(unchanged)), load
            )

    def process_batch(batch: DataFrame, load: LoadId) -> None:
        calm_time = F.when(F.col("wind_speed") < CLOSING_SPEED, F.col("loaded_time"))
        daily_cols = {
            "day": F.to_date("loaded_time"),
            "first_calm": calm_time,
            "last_calm": calm_time,
        }
        with cached(_aggregate_wind_points(batch)) as new_points:
            points.append(new_points, load)
            calm_bounds.add(new_points.withColumns(daily_cols), load)
            with cached(
                _get_recompute_ranges(
                    new_points.withColumns(daily_cols), calm_bounds.read()
                )
            ) as ranges:
                recompute_alerts(ranges, load)

    readings = decode_valid_records(messages).where(all_not_null("wind_speed"))
    return for_each_batch(
        readings.select("city", "loaded_time", "wind_speed"), process_batch, options
    )


def compute_hourly_baselines(history: DataFrame, min_records: int = 5) -> DataFrame:
    """Compute the historical temperature range per city and hour of day."""
    return (
        history.where(all_not_null("city", "loaded_time") & KELVIN.holds("temperature"))
        .groupBy("city", F.hour("loaded_time").alias("hour"))
        .agg(
            F.count("*").alias("baseline_records"),
            F.min("temperature").alias("baseline_low"),
            F.max("temperature").alias("baseline_high"),
        )
        .where(F.col("baseline_records") >= min_records)
    )


def flag_deviations(
    messages: DataFrame, baselines: DataFrame, target: Table, options: StreamOptions
) -> StreamingQuery:
    """Append messages whose temperature is outside the baseline range to ``target``.

    The join runs per micro-batch. If there are too many baseline rows to broadcast, only those
    for the batch's hot keys are broadcast, and the remaining messages use a shuffle join.
    """
    record_cols = [*LOG_POSITION_SCHEMA.names, "city", "loaded_time", "temperature"]
    join_keys = ["city", "hour"]
    direction = (
        F.when(F.expr("temperature < baseline_low"), "below")
        .otherwise("above")
        .alias("side")
    )
    can_broadcast = baselines.count() <= MAX_LOOKUP_ROWS

    def select_deviations(joined: DataFrame) -> DataFrame:
        deviations = joined.where(
            "temperature NOT BETWEEN baseline_low AND baseline_high"
        )
        return deviations.select(
            *record_cols, "baseline_records", "baseline_low", "baseline_high", direction
        )

    def append_deviations(batch: DataFrame, load: LoadId) -> None:
        with_hour = batch.withColumn("hour", F.hour("loaded_time"))
        if can_broadcast:
            target.append(
                select_deviations(with_hour.join(F.broadcast(baselines), join_keys)),
                load,
            )
        else:
            with cached(with_hour):
                target.append(
                    select_deviations(
                        make_skew_aware_join(with_hour, join_keys)(baselines)
                    ),
                    load,
                )

    return for_each_batch(
        decode_valid_records(messages, keep=LOG_POSITION_SCHEMA.names).select(
            *record_cols
        ),
        append_deviations,
        options,
    )


def stream_wind_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return all high-wind alerts, including open ones."""
    feed = feed_by_time(read_table(spark, data_dir, "weather_messages"), "msg_time")
    alerts = alert_table(spark, new_scratch_path(spark, "wind_alerts"))
    replay(lambda options: maintain_wind_alerts(feed.stream(), alerts, options), feed)
    return alerts.read()


def stream_baseline_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the temperatures outside their historical baseline range."""
    baselines = materialize(
        compute_hourly_baselines(read_table(spark, data_dir, "weather_history"))
    )
    feed = feed_by_time(read_table(spark, data_dir, "weather_messages"), "msg_time")
    deviations = create_scratch_table(spark, "deviations")
    replay(
        lambda options: flag_deviations(feed.stream(), baselines, deviations, options),
        feed,
    )
    return deviations.read()


def _aggregate_wind_points(readings: DataFrame) -> DataFrame:
    return readings.groupBy("city", "loaded_time").agg(
        F.max("wind_speed").alias("wind_speed")
    )


def _get_daily_calm_bounds(rows: DataFrame) -> DataFrame:
    bounds = F.min("first_calm").alias("first_calm"), F.max("last_calm").alias(
        "last_calm"
    )
    return rows.groupBy("city", "day").agg(*bounds)


def _get_recompute_ranges(new_points: DataFrame, calm_bounds: DataFrame) -> DataFrame:
    """Return the time ranges to recompute per city, with one row per range and day.

    A range runs from the last calm point before a day with new data (``after``, exclusive) to the
    first calm point after that day (``until``, inclusive).
    """
    asc_window = Window.partitionBy("city").orderBy("day")
    desc_window = Window.partitionBy("city").orderBy(F.desc("day"))
    daily_ranges = calm_bounds.select(
        "city",
        "day",
        F.max("last_calm")
        .over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("after"),
        F.min("first_calm")
        .over(desc_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("until"),
    )
    ranges = daily_ranges.join(
        new_points.select("city", "day").distinct(), ["city", "day"]
    ).drop("day")
    return (
        ranges.distinct()
        .join(calm_bounds.select("city", "day"), "city")
        .where(
            "(after IS NULL OR day >= date(after)) AND (until IS NULL OR day <= date(until))"
        )
    )
