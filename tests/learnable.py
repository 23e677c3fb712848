"""Synthetic training data with known patterns for the models to learn, mixed with edge-case rows."""

import math
import random
from collections.abc import Iterator
from datetime import datetime

from skyledger.functions.times import DAY, MINUTE
from tests.awkward import generate_edge_case_tables


def generate_training_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = generate_edge_case_tables(seed)
    for i in range(40):
        tables["station_data"] += _generate_station_series(
            rng, f"S{100 + i}", climate=i % 5
        )
    tables["weather_history"] += [
        _generate_labelled_record(rng, step) for step in range(4000)
    ]
    return tables


def _generate_station_series(
    rng: random.Random, station_id: str, climate: int
) -> Iterator[tuple]:
    """Yield daily reports with annual seasonality, AR(1) anomalies and autocorrelated wet days."""
    anomaly, is_wet = 0.0, False
    for step in range(700):
        day = datetime(2023, 6, 1) + DAY * step
        anomaly = 0.5 * anomaly + rng.gauss(0, 2)
        is_wet = rng.random() < 0.05 + 0.1 * climate + 0.3 * is_wet
        max_temp = (
            14 + 3 * climate + 8 * math.cos(2 * math.pi * step / 365.25) + anomaly
        )
        humidity = 40.0 + 10 * (2 * climate % 5) + rng.gauss(0, 3)
        yield station_id, day, max_temp - 8, max_temp, humidity, 5.0 * is_wet, day + DAY


def _generate_labelled_record(rng: random.Random, step: int) -> tuple:
    """Generate a weather record whose description is determined by humidity and pressure."""
    humidity = rng.randint(30, 100)
    pressure = rng.randint(990, 1030)
    description = (
        "clear sky" if humidity < 65 else "light rain" if pressure < 1010 else "mist"
    )
    timestamp = datetime(2025, 6, 11) + MINUTE * step
    return (
        None,
        "Town",
        0.0,
        0.0,
        290.0,
        humidity,
        pressure,
        3.0,
        description,
        timestamp,
    )
