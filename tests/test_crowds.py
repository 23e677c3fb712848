"""Tests that joins on skewed keys keep partitions balanced without changing the results."""

import pytest

from skyledger.catalog import QUERIES
from skyledger.operators import skew
from skyledger.streaming import alerts
from tests.comparing import assert_same_rows
from tests.helpers import row_multiset, max_partition_fraction


def test_skew_aware_join_distributes_hot_key_across_partitions(
    spark, many_tasks, monkeypatch
):
    monkeypatch.setattr(skew, "LEAST_CROWD_TO_JOIN", 2)
    skewed_df = spark.range(0, 6400, numPartitions=32).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id % 2 AS value"
    )
    summary_df = spark.range(5000).selectExpr("id AS key", "-id AS total")
    plain_df = skewed_df.join(summary_df, "key")
    balanced_df = skew.make_skew_aware_join(skewed_df, ["key"])(summary_df)
    assert row_multiset(balanced_df) == row_multiset(plain_df)
    assert (
        max_partition_fraction(balanced_df)
        < 0.05
        < 0.5
        < max_partition_fraction(plain_df)
    )


@pytest.mark.parametrize(
    "name",
    [
        "sensor_clipped_baseline",
        "sensor_network_bias",
        "sensor_calibration",
        "stream_baseline_deviation",
    ],
)
def test_skew_handling_preserves_query_results(spark, sample_dir, monkeypatch, name):
    expected = QUERIES[name](spark, sample_dir).toArrow()
    hot_key_counts = []
    find_hot_keys = skew.crowded_groups

    def find_hot_keys_spy(*args):
        hot_keys_df = find_hot_keys(*args)
        hot_key_counts.append(hot_keys_df.count())
        return hot_keys_df

    monkeypatch.setattr(skew, "crowded_groups", find_hot_keys_spy)
    monkeypatch.setattr(skew, "shuffle_partitions", lambda spark: 4000)
    monkeypatch.setattr(skew, "LEAST_CROWD_TO_JOIN", 2)
    monkeypatch.setattr(alerts, "MAX_LOOKUP_ROWS", 0)
    assert_same_rows(QUERIES[name](spark, sample_dir).toArrow(), expected)
    assert len(expected) and any(hot_key_counts)
