"""Unit tests for column expressions and feed formats. All malformed input is synthetic."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from skyledger.feeds.sensors import HEADER, parse_lines
from skyledger.feeds.weather import decode_messages, encode_events
from skyledger.functions import text, times
from skyledger.functions.documents import deduplicate_members, extract_member_types
from skyledger.functions.geometry import great_circle_distance_km, to_cartesian
from skyledger.schemas import DOUBLE, TEXT, TIME, WEATHER_EVENT_SCHEMA
from tests.helpers import row_multiset, evaluate, create_df, messages

# This local time falls in the daylight saving gap of the test session's time zone.
DST_GAP_TIME = datetime(2025, 3, 9, 2, 30, 5, 120000)


def test_iso_timestamps_are_parsed_to_utc(spark):
    expected = {
        "2025-03-09T02:30:05.12Z": DST_GAP_TIME,
        "2025-03-09T02:30:05.120000": DST_GAP_TIME,
        "2025-03-09T08:00:05.120+05:30": DST_GAP_TIME,
        "2025-03-08T21:30:05.12-0500": DST_GAP_TIME,
        "2025-02-30T00:00:00Z": None,
        "2025-03-09T25:00:00Z": None,
        "2025-03-09": None,
        "2025-03-09T02:30:05Z\n": None,
        "now": None,
        None: None,
    }
    assert evaluate(spark, times.parse_iso_time, TEXT, expected) == expected


@pytest.mark.parametrize(
    ("write", "written", "read", "read_back"),
    [
        (
            times.format_iso_time,
            "2025-03-09T02:30:05.120000Z",
            times.parse_iso_time,
            120000,
        ),
        (
            times.format_offset_time,
            "2025-03-09 08:00:05+05:30",
            times.parse_offset_time,
            0,
        ),
        (times.format_stamp, "20250309_023005", times.parse_stamp, 0),
    ],
)
def test_timestamp_formats_round_trip(spark, write, written, read, read_back):
    assert evaluate(spark, write, TIME, [DST_GAP_TIME, None]) == {
        DST_GAP_TIME: written,
        None: None,
    }
    assert evaluate(spark, read, TEXT, [written])[written] == DST_GAP_TIME.replace(
        microsecond=read_back
    )


def test_formats_negative_utc_offset(spark):
    offset = -timedelta(hours=3, minutes=30)
    formatted = evaluate(
        spark, lambda time: times.format_offset_time(time, offset), TIME, [DST_GAP_TIME]
    )
    assert formatted[DST_GAP_TIME] == "2025-03-08 23:00:05-03:30"


@pytest.mark.parametrize(
    ("width", "time", "start"),
    [
        (times.HOUR, DST_GAP_TIME, datetime(2025, 3, 9, 2)),
        (times.WEEK, DST_GAP_TIME, datetime(2025, 3, 3)),
        (
            times.SECOND,
            datetime(1969, 12, 31, 23, 59, 59, 5),
            datetime(1969, 12, 31, 23, 59, 59),
        ),
    ],
)
def test_floor_time_rounds_down(spark, width, time, start):
    floored = evaluate(
        spark, lambda value: times.floor_time(value, width), TIME, [time]
    )
    assert floored == {time: start}


def test_parse_decimal_accepts_only_decimal_numbers(spark):
    invalid_inputs = ["NaN", "Infinity", "1d", "0x10", " 5", "12 mm", ".", ""]
    expected = {"7": 7.0, "-.5": -0.5, "+1.": 1.0, "1e2": 100.0} | dict.fromkeys(
        invalid_inputs
    )
    assert evaluate(spark, text.parse_decimal, TEXT, expected) == expected


def test_decimals_are_formatted_without_exponent(spark):
    expected = {
        290.0: "290.0",
        4.25: "4.25",
        1e7: "10000000.0",
        -1.5e-4: "-0.00015",
        None: None,
    }
    assert evaluate(spark, text.plain_decimal, DOUBLE, expected) == expected


def test_id_variants_normalize_to_canonical_id(spark):
    expected = {
        " s007 ": "S007",
        "007": "S007",
        "S": None,
        "S7a": None,
        "S٧": None,
        None: None,
    }
    assert (
        evaluate(spark, lambda raw: text.normalize_id(raw, "S"), TEXT, expected)
        == expected
    )


def test_distance_across_antimeridian(spark):
    east, west = (
        to_cartesian(F.lit(0.0), F.lit(longitude)) for longitude in (179.5, -179.5)
    )
    assert spark.range(1).select(great_circle_distance_km(east, west)).first()[
        0
    ] == pytest.approx(111.19493)


def test_only_well_formed_json_objects_are_decoded(spark):
    expected = {
        b'{"city": "A", "pressure": 1012}': ("A", 1012),
        b' {"city": "}", "extra": {"a": []},\n"pressure": 1} ': ("}", 1),
        b'{"city": "A", "pressure": 1012.0}': ("A", None),
        b'{"city": "A", "pressure": "1012"}': ("A", None),
        b'{"pressure": 2147483648, "city": "A"}': ("A", None),
        b'{"pressure": {"a": 1}, "city": "A"}': ("A", None),
        b'{"city": 17, "Pressure": 3}': ("17", None),
        b'{"city": "A", "pressure": 10': (None, None),
        b'{"city": "A"}{"city": "B"}': (None, None),
        b'{"city": "A"}, "pressure": {}': (None, None),
        b'{"city": "A"}, {"city": "B"}': (None, None),
        b'{"city": "A"}]': (None, None),
        b'{"city": "A", "extra": [1': (None, None),
        b'[{"city": "A"}]': (None, None),
        b"{'city': 'A'}": (None, None),
        b'{"city": "A", "temperature": NaN}': (None, None),
        b'{"city": "\xff"}': (None, None),
        b"": (None, None),
        None: (None, None),
    }
    decoded = decode_messages(messages(spark, expected), keep=["value"]).collect()
    assert {row.value: (row.city, row.pressure) for row in decoded} == expected


def test_event_encoding_preserves_null_fields(spark):
    events_df = create_df(
        spark,
        [("t", 'Ö "q"', 1.5, None, None, 3, None, None, None)],
        WEATHER_EVENT_SCHEMA,
    )
    encoded_df = encode_events(events_df)
    assert b'"wind_speed":null' in encoded_df.first().value
    assert row_multiset(
        decode_messages(encoded_df).drop("loaded_time")
    ) == row_multiset(events_df)


def test_member_types_are_inferred_from_json_syntax(spark):
    document = r'{"a": 1, "b": 1.0, "c": "1", "d": null, "e": [{"x": "\""}], "a": true}'
    actual = evaluate(
        spark,
        lambda doc: deduplicate_members(extract_member_types(doc)),
        TEXT,
        [document],
    )
    expected = {
        "a": "boolean",
        "b": "decimal",
        "c": "string",
        "d": "null",
        "e": "array",
    }
    assert sorted(map(tuple, actual[document])) == sorted(expected.items())


def test_malformed_csv_field_does_not_affect_other_fields(spark):
    local_noon_utc = datetime(2025, 6, 8, 6, 30)
    expected = {
        ' a ,"b, ""c""",2025-06-08 12:00:00+05:30,1,2,3': (
            " a ",
            'b, "c"',
            local_noon_utc,
            1,
            2,
            3,
        ),
        "#a,b\\,2025-06-31 12:00:00+05:30,ERR,,3,extra": (
            "#a",
            "b\\",
            None,
            None,
            None,
            3,
        ),
        '"",b': (None, "b", None, None, None, None),
        " ": (" ", None, None, None, None, None),
    }
    input_rows = [("f", line) for line in (*expected, "", HEADER)]
    readings_df = parse_lines(
        create_df(spark, input_rows, "file_name string, line string")
    )
    assert [tuple(row)[:-1] for row in readings_df.collect()] == list(expected.values())
