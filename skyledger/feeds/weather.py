"""Weather feed: API responses, messages and decoded weather records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skyledger.functions.documents import (
    to_json_bytes,
    decode_utf8,
    with_parsed_document,
)
from skyledger.functions.measures import KELVIN, LATITUDE, LONGITUDE
from skyledger.functions.times import HOUR, floor_time, format_iso_time, parse_iso_time
from skyledger.operators.filters import all_not_null
from skyledger.operators.latest import greatest_per_key
from skyledger.schemas import (
    API_DOCUMENT_SCHEMA,
    TEXT,
    WEATHER_EVENT_SCHEMA,
    WEATHER_RECORD_SCHEMA,
    record,
)

HTTP_OK = 200
# Maps each weather field of a message to its path in the API document.
_WEATHER_FIELDS = {
    "city": "document.name",
    "latitude": "document.coord.lat",
    "longitude": "document.coord.lon",
    "temperature": "document.main.temp",
    "humidity": "document.main.humidity",
    "pressure": "document.main.pressure",
    "wind_speed": "document.wind.speed",
    "weather_description": "get(document.weather, 0).description",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response body into a ``document`` column, which is null for failed requests.

    Elements of ``weather`` are parsed individually, so a non-object element becomes null without
    affecting the others.
    """
    body = F.when(F.col("status_code") == HTTP_OK, F.col("body"))
    types = {field.name: field.dataType for field in API_DOCUMENT_SCHEMA}
    parsed = with_parsed_document(
        responses, body, record(**types | {"weather": ArrayType(TEXT)})
    )
    conditions = F.transform(
        "document.weather",
        lambda text: F.when(
            text.startswith("{"), F.from_json(text, types["weather"].elementType)
        ),
    )
    document = F.col("document").withField("weather", conditions)
    # Use a generator so the elements are parsed once rather than for every downstream filter.
    return parsed.withColumn("document", F.explode(F.array(document)))


def has_weather_fields() -> Column:
    """Return whether a response's ``document`` has any non-null weather field."""
    return F.expr(
        " OR ".join(f"{path} IS NOT NULL" for path in _WEATHER_FIELDS.values())
    )


def to_timestamped_documents(responses: DataFrame) -> DataFrame:
    """Parse successful responses into documents with the fetch time as ``ingestion_time``."""
    successful = responses.where(F.col("status_code") == HTTP_OK)
    has_content = " OR ".join(
        f"document.{name} IS NOT NULL" for name in API_DOCUMENT_SCHEMA.names
    )
    timestamped = F.col("document").withField(
        "ingestion_time", format_iso_time(F.col("fetched_at"))
    )
    return (
        parse_responses(successful)
        .where(has_content)
        .select("response_id", timestamped.alias("document"))
    )


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Flatten each successful response with at least one weather field into a weather event."""
    documents = to_timestamped_documents(responses).where(has_weather_fields())
    return documents.select(
        F.col("document.ingestion_time").alias("location_timestamp"),
        *[F.expr(path).alias(name) for name, path in _WEATHER_FIELDS.items()],
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Serialize each weather event as JSON in the binary message ``value``."""
    return events.select(
        to_json_bytes(F.struct(*WEATHER_EVENT_SCHEMA.names)).alias("value")
    )


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse messages, adding the ``document``, ``mistyped`` and ``loaded_time`` columns."""
    parsed = with_parsed_document(
        messages, decode_utf8(F.col("value")), WEATHER_EVENT_SCHEMA
    )
    loaded_time = parse_iso_time(F.col("document.location_timestamp"))
    # Use a generator so the timestamp is parsed once rather than for every downstream filter.
    return parsed.withColumn("loaded_time", F.explode(F.array(loaded_time)))


def decode_messages(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode each message into a weather record, preceded by the message columns in ``keep``.

    Unparseable values become null, so a malformed message cannot fail a job. ``loaded_time`` is
    the producer's ingestion time in UTC. Supports both streaming and batch DataFrames.
    """
    decoded = parse_messages(messages).select(*keep, "document.*", "loaded_time")
    return decoded.select(*keep, *WEATHER_RECORD_SCHEMA.names)


def decode_valid_records(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode messages and keep records with a non-null city and timestamp."""
    return decode_messages(messages, keep).where(all_not_null("city", "loaded_time"))


def filter_geolocated_records(history: DataFrame) -> DataFrame:
    """Keep records with a non-null timestamp and valid coordinates."""
    return history.where(
        all_not_null("loaded_time")
        & LATITUDE.holds("latitude")
        & LONGITUDE.holds("longitude")
    )


def get_latest_city_positions(history: DataFrame) -> DataFrame:
    """Return the latest valid coordinates for each city."""
    records = filter_geolocated_records(history).where(all_not_null("city"))
    latest = greatest_per_key(
        records, ["city"], ["loaded_time", "latitude", "longitude"]
    )
    return latest.drop("loaded_time")


def compute_hourly_temperatures(history: DataFrame) -> DataFrame:
    """Compute ``mean_temperature`` in kelvin per city and ``hour_start`` from in-range values."""
    return (
        history.where(all_not_null("city", "loaded_time") & KELVIN.holds("temperature"))
        .groupBy("city", floor_time(F.col("loaded_time"), HOUR).alias("hour_start"))
        .agg(F.avg("temperature").alias("mean_temperature"))
    )
