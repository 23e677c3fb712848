"""Live dashboard view of the latest weather per city, formatted for display."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.feeds.weather import decode_valid_records
from skyledger.functions.text import plain_decimal, format_with_unit
from skyledger.operators.latest import greatest_per_key
from skyledger.schemas import LOG_POSITION_SCHEMA
from skyledger.sources.datasets import create_scratch_table, read_table
from skyledger.sources.parquet import ParquetTable
from skyledger.sources.tables import LoadId
from skyledger.streaming.replay import feed_by_time, replay
from skyledger.streaming.running import StreamOptions, for_each_batch


def upsert_latest_records(
    newest: ParquetTable, records: DataFrame, tie_break: Sequence[str], load: LoadId
) -> None:
    """Upsert ``records`` into ``newest``, keeping each city's latest record by event time.

    Readers need the whole table after every batch anyway, so it is the stream's only state.
    """
    order_cols = ["loaded_time", *tie_break]
    value_cols = records.drop("city", *order_cols).columns
    candidates = records.unionByName(newest.read()) if newest.version else records
    newest.replace(
        greatest_per_key(candidates, ["city"], [*order_cols, *value_cols]), load
    )


def format_latest_records(newest: DataFrame, temperature_unit: str) -> DataFrame:
    """Format records with unit labels and map coordinates, and flag the most recent overall."""
    sort_key = F.struct("loaded_time", *LOG_POSITION_SCHEMA.names)
    temperature = plain_decimal(F.col("temperature"))
    return newest.select(
        "city",
        format_with_unit(temperature, temperature_unit).alias("temperature_label"),
        format_with_unit(F.col("humidity"), "%").alias("humidity_label"),
        format_with_unit(F.col("pressure"), "hPa").alias("pressure_label"),
        format_with_unit(plain_decimal(F.col("wind_speed")), "m/s").alias(
            "wind_speed_label"
        ),
        "weather_description",
        F.col("location_timestamp").alias("last_updated"),
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        (sort_key == newest.agg(F.max(sort_key)).scalar()).alias("is_newest"),
    )


def maintain_view(
    messages: DataFrame,
    view: ParquetTable,
    options: StreamOptions,
    temperature_unit: str = "°C",
) -> StreamingQuery:
    """Refresh ``view`` after each batch. Values get unit labels but are not converted."""
    newest = ParquetTable(messages.sparkSession, f"{options.checkpoint}/newest")

    def refresh_view(records: DataFrame, load: LoadId) -> None:
        upsert_latest_records(newest, records, LOG_POSITION_SCHEMA.names, load)
        view.replace(format_latest_records(newest.read(), temperature_unit), load)

    return for_each_batch(
        decode_valid_records(messages, keep=LOG_POSITION_SCHEMA.names),
        refresh_view,
        options,
    )


def weather_dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic and return the final dashboard view."""
    feed = feed_by_time(read_table(spark, data_dir, "weather_messages"), "msg_time")
    view = create_scratch_table(spark, "dashboard")
    replay(lambda options: maintain_view(feed.stream(), view, options), feed)
    return view.read()
