"""A small edge-case dataset with ties, nulls, boundary values and malformed input.

All data is synthetic. Values are drawn from small pools so that duplicates and ties are common.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.feeds.sensors import HEADER
from skyledger.schemas import TABLE_SCHEMAS

# Pairs across the antimeridian, a co-located pair, a pair across the pole, and an isolated point.
POSITIONS = {
    "Aldmere": (10.0, 179.7),
    " aldmere ": (10.0, 179.7),
    "Brock, Upper": (10.2, -179.8),
    'Cale "Quay"': (10.9, -179.5),
    "Öv Ярь": (9.5, 180.0),
    "丘": (89.8, 10.0),
    "😀": (89.9, -170.0),
    "": (-0.5, -0.5),
}
CITIES = ["Aldmere"] * 5 + [*POSITIONS, None]
WEATHER_DESCRIPTIONS = [
    "light rain",
    " Light Rain ",
    "RAIN",
    "clear sky",
    "clear sky",
    "mist",
    "",
    " ",
    None,
]
KELVIN_TEMPERATURES = [285.0, 290.25, 291.5]
WIND_SPEEDS = [9.99, 10.0, 12.0, 13.99, 14.0]
STATIONS = ["S1"] * 6 + ["S2", "S2", "S007", "s2", " S2 ", "2", "S", "", None]
SENSORS = ["Sensor_1"] * 6 + [
    "Sensor_2",
    "Sensor_2",
    "SENSOR_2",
    " 2 ",
    "Sensor_x",
    "",
    None,
]
# In America/New_York, the test session's time zone, clocks jump from 02:00 to 03:00 on this day.
DST_START_DAY = datetime(2025, 3, 9)
CUTOFF = datetime(2025, 1, 5, 19, 30)
MALFORMED_JSON = [
    "",
    " ",
    "null",
    "17",
    "[]",
    "{}",
    "{'city': 'x'}",
    "not json",
    '{"city": "x"} more',
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    reports = generator.some(generator.report, 700)
    events = generator.some(generator.event, 900)
    readings = generator.some(generator.reading, 1500)
    watermarks = [
        CUTOFF + timedelta(days=-days_back, minutes=330)
        for days_back in (0, 0, 0.25, 3, 9, 400)
    ]
    return {
        "api_responses": [generator.response(i) for i in range(400)],
        "weather_messages": generator.messages(events[300:]),
        "weather_history": [
            (*event.values(), timestamp) for event, timestamp in events[:600]
        ],
        "station_data": reports,
        "load_time_tracker": [(watermark,) for watermark in (*watermarks, None)],
        "final_station": generator.choices(reports, k=200),
        "weather_station_data": generator.choices(reports, k=200),
        "sensor_files": generator.files(readings[1100:]),
        "sensor_readings": readings[:1200],
        "api_archive": [generator.response(i) for i in range(100)],
    }


class _EdgeCaseGenerator(random.Random):
    def some(self, row_factory, count: int) -> list:
        rows = [row_factory() for _ in range(count)]
        rows += self.choices(rows, k=count // 10)
        self.shuffle(rows)
        return rows

    def rarely(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.08 else default

    def time(self) -> datetime:
        start = self.rarely(
            DST_START_DAY, datetime(2025, 6, 12, 22), datetime(2000, 1, 1)
        )
        offset = self.rarely(
            timedelta(0), timedelta(microseconds=1), timedelta(microseconds=-1)
        )
        return start + timedelta(minutes=5 * self.randrange(260)) + offset

    def event(self) -> tuple[dict, datetime | None]:
        city, timestamp = self.choice(CITIES), self.time()
        latitude, longitude = POSITIONS.get(city, (10.0, 178.0))
        local_time = (timestamp + timedelta(minutes=330)).isoformat() + "+05:30"
        event = {
            "location_timestamp": self.rarely(
                timestamp.isoformat() + "Z",
                timestamp.isoformat(),
                local_time,
                "2025-02-30T00:00:00Z",
                "",
                None,
            ),
            "city": city,
            "latitude": self.rarely(latitude, None, 999.0),
            "longitude": self.rarely(longitude, None, -181.0),
            "temperature": self.rarely(
                self.choice(KELVIN_TEMPERATURES), None, 180.0, 340.0, 21.0
            ),
            "humidity": self.rarely(self.choice([40, 80]), None, 0, 1, 100, 255),
            "pressure": self.rarely(
                self.choice([1000, 1010]), None, 2**31 - 1, -(2**31)
            ),
            "wind_speed": self.rarely(self.choice(WIND_SPEEDS), None, -1.0, 30.0),
            "weather_description": self.choice(WEATHER_DESCRIPTIONS),
        }
        return event, self.rarely(timestamp, None)

    def messages(self, events: list) -> list[tuple]:
        offsets = {0: 2**32 - 100, 1: 0, 5: 65_500}
        rows = []
        for event, timestamp in events:
            overrides = self.rarely(
                {}, {"pressure": 1012.0}, {"temperature": "290"}, {"City": [1, {}]}
            )
            ensure_ascii = self.random() < 0.5
            text = json.dumps(
                event | overrides,
                ensure_ascii=ensure_ascii,
                indent=self.rarely(None, 1),
            )
            value = self.rarely(
                text, text[:-9], f"[{text}]", text + text, *MALFORMED_JSON
            ).encode()
            partition = self.choice([0, 0, 1, 5])
            offsets[partition] += self.rarely(1, 3, 200_000)
            sent_at = self.choice(
                [timestamp or self.time(), datetime(2025, 6, self.randint(16, 20))]
            )
            value = self.rarely(value, value, None, b'{"city": "\xff"}')
            rows.append((partition, offsets[partition], sent_at, value))
        return rows

    def response(self, response_id: int) -> tuple:
        event, _ = self.event()
        payload = {
            "name": event["city"],
            "coord": {"lat": event["latitude"], "lon": event["longitude"]},
            "main": {
                "temp": self.rarely(event["temperature"], "290.5", "NaN"),
                "humidity": self.rarely(event["humidity"], 2**31),
                "pressure": self.rarely(event["pressure"], 1012.5),
            },
            "wind": self.rarely({"speed": event["wind_speed"]}, None, {}),
            "weather": self.rarely(
                [{"description": self.choice(WEATHER_DESCRIPTIONS)}, {"id": 1}], []
            ),
        }
        text = json.dumps(
            self.rarely(payload, {"weather": []}, {"ingestion_time": "then"})
        )
        body = self.rarely(text, text[:-1], text[:60], None, *MALFORMED_JSON)
        status = self.choice([200] * 5 + [429, 500, 599, 404, None])
        return response_id, self.time(), self.choice(CITIES), status, body

    def report(self) -> tuple:
        day = datetime(self.rarely(2024, 2023), 12, 15) + timedelta(
            days=self.randrange(40)
        )
        loaded_time = day + timedelta(
            days=self.choice([1, 1, 2, 9, -2]), hours=19, minutes=30
        )
        boundary_times = [
            CUTOFF + timedelta(microseconds=offset) for offset in (-1, 0, 1)
        ]
        max_temp = 30.0 + day.day if day.day <= 3 else self.choice([10.0, 12.25])
        return (
            self.choice(STATIONS),
            self.rarely(day, None, day + timedelta(hours=6)),
            self.rarely(self.choice([1.0, 2.05]), None, -10.0, 30.0, -99.9),
            self.rarely(max_temp, None, -9.0, 99.9),
            self.rarely(50.0, None, 30.0, 90.005, 140.0),
            self.rarely(self.choice([0.0, 0.1, 0.2, 1.0]), None, 20.0, -1.0),
            self.rarely(
                loaded_time, None, DST_START_DAY + timedelta(hours=2.5), *boundary_times
            ),
        )

    def reading(self) -> tuple:
        timestamp = self.time()
        return (
            self.choice(SENSORS),
            self.choice(CITIES),
            self.rarely(timestamp, None),
            self.rarely(
                15.0 + timestamp.hour // 3 * 0.75, None, -10.0, 60.0, -999.0, 20.123456
            ),
            self.rarely(50.5, None, 0.0, 100.0, 655.35),
            self.rarely(self.choice([300.0, 300.25, 410.5]), None, 200.0, 2000.0, -1.0),
        )

    def line(self, reading: tuple) -> str:
        sensor_id, location, timestamp, *measurements = reading
        local_time = (
            timestamp
            and f"{timestamp + timedelta(minutes=330):%Y-%m-%d %H:%M:%S}+05:30"
        )
        local_time = self.rarely(
            local_time, "2025-02-30 00:00:00+05:30", "2025-03-09 01:00:00-01:30", "soon"
        )
        values = [
            self.rarely(value, "ERR", "12 mm", "NaN", "1e1", "7", " 5")
            for value in measurements
        ]
        fields = [
            "" if value is None else str(value)
            for value in (sensor_id, location, local_time, *values)
        ]
        quoted = [
            '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field
            for field in fields
        ]
        return self.rarely(
            ",".join(self.rarely(quoted, quoted[:3], [*quoted, "x"])), "", HEADER
        )

    def files(self, readings: list[tuple]) -> list[tuple]:
        contents = [
            "",
            HEADER,
            f"{HEADER}\r\n",
            "\n",
            f"{HEADER} \nSensor_1,x,,1,2,3\n",
        ]
        for start in range(0, len(readings), 12):
            newline = self.choice(["\n", "\r\n"])
            header = self.rarely(HEADER, HEADER.lower())
            lines = [header, *map(self.line, readings[start : start + 12])]
            contents.append(newline.join(lines) + self.choice([newline, ""]))
        contents += self.choices(contents, k=6)
        suffixes = [" (1).csv", "+5%20ö.csv", ".CSV", ".csv.tmp"]
        edge_case_names = {
            15: "d[1].csv",
            16: "d{2}.csv",
            17: "_b.csv",
            18: ".c.csv",
            19: "s_13:40.csv",
        }
        contents.append(f"\N{BYTE ORDER MARK}{contents[5]}")
        return [
            (
                edge_case_names.get(index)
                or f"part{index}{suffixes[index % 10] if index % 10 < 4 < index else '.csv'}",
                datetime(2025, 6, self.choice([17, 19, 20]), 0, 5 * self.randrange(8)),
                content,
            )
            for index, content in enumerate(contents)
        ]
