"""Schema definitions. Timestamps use TIMESTAMP_NTZ, so the host time zone does not affect them."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampNTZType()


def record(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases`` followed by ``fields`` as nullable fields."""
    inherited = [field for base in bases for field in base]
    return StructType(
        inherited + [StructField(name, dtype) for name, dtype in fields.items()]
    )


API_RESPONSE_SCHEMA = record(
    response_id=LONG, fetched_at=TIME, requested_city=TEXT, status_code=INT, body=TEXT
)
API_DOCUMENT_SCHEMA = record(
    name=TEXT,
    coord=record(lat=DOUBLE, lon=DOUBLE),
    main=record(temp=DOUBLE, humidity=INT, pressure=INT),
    wind=record(speed=DOUBLE),
    weather=ArrayType(record(description=TEXT)),
)

LOG_POSITION_SCHEMA = record(msg_partition=LONG, msg_offset=LONG)
MESSAGE_SCHEMA = record(LOG_POSITION_SCHEMA, msg_time=TIME, value=BinaryType())
WEATHER_EVENT_SCHEMA = record(
    location_timestamp=TEXT,
    city=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    temperature=DOUBLE,
    humidity=INT,
    pressure=INT,
    wind_speed=DOUBLE,
    weather_description=TEXT,
)
WEATHER_RECORD_SCHEMA = record(WEATHER_EVENT_SCHEMA, loaded_time=TIME)

STATION_REPORT_SCHEMA = record(
    station_id=TEXT,
    date=TIME,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    avg_humidity=DOUBLE,
    precipitation_mm=DOUBLE,
    loaded_time=TIME,
)
WATERMARK_SCHEMA = record(last_loaded_time=TIME)

LANDED_FILE_SCHEMA = record(file_name=TEXT, landed_at=TIME, content=TEXT)
SENSOR_READING_SCHEMA = record(
    sensor_id=TEXT,
    location=TEXT,
    timestamp=TIME,
    temp_celsius=DOUBLE,
    humidity_percent=DOUBLE,
    rain_mm=DOUBLE,
)
LOADED_READING_SCHEMA = record(SENSOR_READING_SCHEMA, source_file=TEXT)

TABLE_SCHEMAS = {
    "api_responses": API_RESPONSE_SCHEMA,
    "api_archive": API_RESPONSE_SCHEMA,
    "weather_messages": MESSAGE_SCHEMA,
    "weather_history": WEATHER_RECORD_SCHEMA,
    "station_data": STATION_REPORT_SCHEMA,
    "load_time_tracker": WATERMARK_SCHEMA,
    "final_station": STATION_REPORT_SCHEMA,
    "weather_station_data": STATION_REPORT_SCHEMA,
    "sensor_files": LANDED_FILE_SCHEMA,
    "sensor_readings": SENSOR_READING_SCHEMA,
}
