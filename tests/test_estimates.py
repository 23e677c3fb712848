"""Tests that approximate queries match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from skyledger.analytics import estimates
from skyledger.operators.cosine import find_similar_pairs
from tests.comparing import run_sql, fetch_sql_rows
from tests.helpers import create_df

TIMESTAMPED_READINGS_SQL = (
    "(FROM sensor_readings WHERE sensor_id IS NOT NULL AND timestamp IS NOT NULL)"
)


@pytest.fixture(params=["large", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_active_sensors(spark, data_dir):
    period_counts_sql = f"""
        SELECT level, if(level = 'all', NULL, date_trunc(nullif(level, 'all'), timestamp)),
            count(*), count(DISTINCT sensor_id)
        FROM {TIMESTAMPED_READINGS_SQL}, unnest(['hour', 'day', 'week', 'all']) AS levels(level)
        GROUP BY ALL
    """
    exact = {row[:2]: row[2:] for row in fetch_sql_rows(period_counts_sql, data_dir)}
    actual = estimates.approx_active_sensors(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        reading_count, sensor_count = exact[row.level, row.period_start]
        assert row.readings == reading_count
        assert row.sensors == pytest.approx(sensor_count, rel=0.05)


def test_quantiles(spark, data_dir):
    sorted_values_sql = """
        SELECT if(grouping(location) = 1, 'all', 'location'), location, measure,
            list(value ORDER BY value)
        FROM sensor_readings
        UNPIVOT (value FOR measure IN (temp_celsius, humidity_percent, rain_mm))
        GROUP BY measure, ROLLUP (location)
    """
    exact = {row[:3]: row[3] for row in fetch_sql_rows(sorted_values_sql, data_dir)}
    actual = estimates.approx_sensor_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        values = exact[row.level, row.location, row.measure]
        assert row.n == len(values)
        assert row.p01 <= row.p50 <= row.p95 <= row.p99
        rank_tolerance = 0.005 * row.n + 1
        for quantile, estimate in zip((0.01, 0.5, 0.95, 0.99), row[4:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * row.n
                <= max_rank + rank_tolerance
            )


def test_heavy_hitters(spark, data_dir):
    daily_counts_sql = f"""
        SELECT timestamp::DATE AS day, sensor_id, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM {TIMESTAMPED_READINGS_SQL}
        GROUP BY day, sensor_id
    """
    actual = {
        row[:2]: row[2:]
        for row in estimates.approx_heavy_senders(spark, data_dir).collect()
    }
    for day, sensor_id, reading_count, expected_total in fetch_sql_rows(
        daily_counts_sql, data_dir
    ):
        if (day, sensor_id) in actual:
            estimate, actual_total = actual.pop((day, sensor_id))
            assert actual_total == expected_total
            assert (
                abs(estimate - reading_count) <= 0.005 * actual_total <= reading_count
            )
        else:
            assert reading_count * 100 < expected_total
    assert not actual


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    readings_df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
        " AS sensor_id",
        "TIMESTAMP_NTZ '2025-06-01 12:00:00' AS timestamp",
    )
    (heavy_hitter,) = estimates.find_heavy_hitters(readings_df).collect()
    assert heavy_hitter.sensor_id == "heavy"
    assert heavy_hitter.readings == pytest.approx(2000, abs=1000)


def assert_high_pair_recall(actual_pairs: list, ids: list, vectors: np.ndarray) -> None:
    similarities = vectors @ vectors.T
    similar_indices = np.argwhere(similarities >= 0.6)
    exact = {
        (ids[a], ids[b]): similarities[a, b]
        for a, b in similar_indices
        if ids[a] < ids[b]
    }
    assert (
        len({row[:2] for row in actual_pairs}) == len(actual_pairs) >= 0.95 * len(exact)
    )
    for a, b, similarity in actual_pairs:
        assert similarity == pytest.approx(exact[a, b], abs=1e-9)


def test_similar_stations(spark, data_dir):
    anomalies_sql = """
        SELECT station_id, day,
            value - avg(value) OVER (PARTITION BY station_id, date_trunc('month', day)) AS departure
        FROM (
            SELECT station_id, date::DATE AS day,
                first(min_temp ORDER BY loaded_time DESC, min_temp DESC) AS value
            FROM station_data
            WHERE station_id IS NOT NULL AND date IS NOT NULL AND min_temp BETWEEN -10 AND 30
            GROUP BY ALL
        )
        QUALIFY count(*) OVER (PARTITION BY station_id) >= 30
    """
    anomalies_pdf = run_sql(anomalies_sql, data_dir).to_pandas()
    pivoted_pdf = anomalies_pdf.pivot(
        index="station_id", columns="day", values="departure"
    ).fillna(0)
    vectors = pivoted_pdf.to_numpy(float)
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 0.001)
    actual = estimates.approx_similar_stations(spark, data_dir).collect()
    assert_high_pair_recall(actual, list(pivoted_pdf.index), vectors)


def test_similar_pairs_near_threshold_and_with_duplicates(spark):
    rng = np.random.default_rng(8)
    vectors = np.repeat(rng.normal(size=(60, 200)), 5, axis=0)
    vectors += rng.normal(scale=0.78, size=vectors.shape)
    vectors = np.concatenate([vectors, vectors[:3], vectors[:3]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [
        (vector_id, list(range(-100, 100)), vector)
        for vector_id, vector in enumerate(vectors)
    ]
    vectors_df = create_df(
        spark, rows, "id int, positions array<int>, values array<double>"
    )
    assert_high_pair_recall(
        find_similar_pairs(vectors_df, 0.6).collect(), list(range(len(rows))), vectors
    )
