"""Test block-partitioned operators against plain Python loops over each full series."""

import random
import statistics
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, HOUR, MICROSECOND, MINUTE, to_slot_index
from skyledger.operators.asof import join_as_of
from skyledger.operators.filters import prune_to_incoming_days
from skyledger.operators.joins import join_salted
from skyledger.operators.medians import count_values, find_middle_values
from skyledger.operators.runs import collapse_runs, merge_intervals
from skyledger.operators.sequences import (
    with_lookback_columns,
    sum_steps,
    with_rank,
    with_running_aggregate,
)
from skyledger.operators.skew import apply_by_group_size
from skyledger.quality.sensors import find_stuck_runs
from tests.helpers import row_multiset, create_df

START = datetime(2025, 3, 8)
POINT_SCHEMA = "key string, time timestamp_ntz, value int"


@pytest.fixture(scope="module")
def series() -> dict[str | None, list[tuple[datetime, int]]]:
    """Generate runs and gaps both shorter and longer than a block, often ending on its boundary."""
    rng, points_by_key = random.Random(3), {}
    specs = [("busy", 900, 0.3), ("calm", 300, 0.02), (None, 50, 1), ("", 1, 0)]
    for key, size, change_probability in specs:
        time, value, points_by_key[key] = START, 0, []
        for _ in range(size):
            time += MINUTE * rng.choices([10, 20, 60, 70, 2000], [60, 30, 5, 4, 1])[0]
            value = rng.randrange(6) if rng.random() < change_probability else value
            points_by_key[key].append((time, value))
    return points_by_key


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [(key, *point) for key, key_points in series.items() for point in key_points]
    return create_df(spark, random.Random(4).sample(rows, len(rows)), POINT_SCHEMA)


def cut(key_points: list, is_same_run) -> list[list]:
    run_ids = accumulate(
        (not is_same_run(*pair) for pair in pairwise(key_points)), initial=0
    )
    return [
        [point for _, point in run]
        for _, run in groupby(zip(run_ids, key_points), lambda p: p[0])
    ]


@pytest.mark.parametrize(("max_gap", "least"), [(None, 1), (HOUR, 1), (None, 7)])
def test_collapse_runs_matches_reference(series, points, max_gap, least):
    def is_same_run(a, b) -> bool:
        return (a[1] > 1) == (b[1] > 1) and b[0] - a[0] <= (max_gap or timedelta.max)

    expected = Counter()
    for key, key_points in series.items():
        for run, next_run in pairwise([*cut(key_points, is_same_run), None]):
            trigger_index = next(
                (i for i, point in enumerate(run) if point[1] == 5), None
            )
            trigger_fields = (
                (None, None)
                if trigger_index is None
                else (run[trigger_index][0], len(run) - trigger_index)
            )
            next_run_fields = (
                (next_run[0][0], next_run[0][1] > 1) if next_run else (None, None)
            )
            if len(run) >= least:
                total = sum(value for _, value in run)
                expected[
                    key,
                    run[0][0],
                    run[-1][0],
                    len(run),
                    total,
                    *trigger_fields,
                    *next_run_fields,
                ] += 1

    runs_df = collapse_runs(
        points.withColumn("high", F.col("value") > 1),
        ["key"],
        "time",
        "high",
        totals={"value": F.sum},
        max_gap=max_gap,
        trigger=F.col("value") == 5,
        keep=F.col("points") >= least,
    )
    assert row_multiset(runs_df.drop("high")) == expected


def test_runs_without_totals_treat_null_as_a_state(series, points):
    expected = Counter()
    for key, key_points in series.items():
        nullable_points = [(time, value or None) for time, value in key_points]
        for run, next_run in pairwise(
            [*cut(nullable_points, lambda a, b: a[1] == b[1]), [(None, None)]]
        ):
            expected[key, run[0][1], run[0][0], run[-1][0], len(run), *next_run[0]] += 1
    nullable_df = points.withColumn("value", F.nullifzero("value"))
    assert (
        row_multiset(collapse_runs(nullable_df, ["key"], "time", "value")) == expected
    )


def test_run_starts_at_first_non_null_timestamp(spark):
    times = [None, None, START, START + HOUR]
    df = create_df(
        spark,
        [("a", time, 1, n) for n, time in enumerate(times)],
        f"{POINT_SCHEMA}, n int",
    )
    runs_df = collapse_runs(df, ["key"], "time", "value", tie_break=["n"])
    assert row_multiset(runs_df) == {("a", 1, START, START + HOUR, 4, None, None): 1}


def test_signed_zeros_form_one_stuck_run_at_positive_zero(spark):
    rows = [
        ("Sensor_1", START + HOUR * n, zero) for n, zero in enumerate([0.0, -0.0] * 4)
    ]
    readings_df = create_df(
        spark, rows, "sensor_id string, timestamp timestamp_ntz, temp_celsius double"
    )
    (run,) = find_stuck_runs(readings_df).collect()
    assert (run.points, str(run.temp_celsius)) == (8, "0.0")


def test_intervals_merge_across_short_gaps(series, points):
    intervals_df = points.selectExpr(
        "key", "time AS started_at", "time AS ended_at", "1 AS size"
    )
    expected = [
        (key, run[0][0], run[-1][0], len(run))
        for key, key_points in series.items()
        for run in cut(key_points, lambda a, b: b[0] - a[0] <= HOUR)
    ]
    merged_df = merge_intervals(intervals_df, ["key"], HOUR, {"size": F.sum})
    assert row_multiset(merged_df) == Counter(expected)
    assert row_multiset(
        merge_intervals(merged_df, ["key"], HOUR, {"size": F.sum})
    ) == Counter(expected)


@pytest.mark.parametrize("reach", [HOUR, 10 * HOUR])
def test_lookback_windows_match_reference(series, points, reach):
    def build_rolling_sum(window):
        return {
            "total": F.sum("value").over(
                window.rangeBetween(-(reach // MICROSECOND), 0)
            )
        }

    expected = [
        (
            key,
            time,
            value,
            sum(
                other_value
                for other_time, other_value in key_points
                if time - reach <= other_time <= time
            ),
        )
        for key, key_points in series.items()
        for time, value in key_points
    ]
    assert row_multiset(
        with_lookback_columns(points, ["key"], "time", reach, build_rolling_sum)
    ) == Counter(expected)


def test_sum_steps_spans_block_and_day_boundaries(series, points):
    row_counts, delta_sums = Counter(), Counter()
    for key, key_points in series.items():
        for (_, previous_value), (time, value) in pairwise(
            [key_points[0], *key_points]
        ):
            row_counts[key, time.date()] += 1
            delta_sums[key, time.date()] += abs(value - previous_value)
    dated_df = points.withColumn("day", F.col("time").cast("date"))
    step_exprs = {"moved": F.expr("abs(value - previous_value)")}
    expected = Counter(
        (*group_key, row_count, delta_sums[group_key])
        for group_key, row_count in row_counts.items()
    )
    assert (
        row_multiset(sum_steps(dated_df, ["key"], "time", step_exprs, ["day"]))
        == expected
    )


def test_running_aggregate_carries_across_blocks(series, points):
    expected = [
        (key, *point, total)
        for key, key_points in series.items()
        for point, total in zip(
            key_points, [None, *accumulate(value for _, value in key_points)]
        )
    ]
    block = to_slot_index(F.col("time"), HOUR)
    totals_df = with_running_aggregate(
        points,
        "total",
        F.col("value"),
        keys=["key"],
        order=["time"],
        block=block,
        combine=F.sum,
    )
    assert row_multiset(totals_df) == Counter(expected)


def test_as_of_join_preserves_heavily_duplicated_left_rows(
    spark, many_tasks, series, points
):
    left_rows = [
        (key, START + 35 * MINUTE * step)
        for key in (*series, "x")
        for step in range(150)
    ]
    left_rows += [("busy", series["busy"][40][0])] * 600 + [
        ("busy", None),
        (None, None),
    ]

    def find_latest_point(key, time):
        key_points = series.get(key, []) if key is not None and time else []
        return max(
            (point for point in key_points if time - HOUR <= point[0] <= time),
            default=None,
        )

    left_df = create_df(
        spark, left_rows, "key string, asked_at timestamp_ntz"
    ).repartition(5)
    joined_df = join_as_of(left_df, points, ["key"], "asked_at", "time", HOUR)
    assert row_multiset(joined_df) == Counter(
        (*row, find_latest_point(*row)) for row in left_rows
    )


def test_as_of_join_picks_max_time_and_value_among_dense_facts(spark, many_tasks):
    rng = random.Random(2)
    facts = [(START + MICROSECOND * rng.randrange(400), value) for value in range(2000)]
    lookup_times = [START + MICROSECOND * step for step in range(-3, 410)] + [
        START + MINUTE
    ] * 500
    facts_df = create_df(spark, [("busy", *fact) for fact in facts], POINT_SCHEMA)
    left_df = create_df(
        spark,
        [("busy", time) for time in lookup_times],
        "key string, asked_at timestamp_ntz",
    )
    expected = [
        ("busy", time, max((fact for fact in facts if fact[0] <= time), default=None))
        for time in lookup_times
    ]
    assert row_multiset(
        join_as_of(left_df, facts_df, ["key"], "asked_at", "time", HOUR)
    ) == Counter(expected)


def test_only_skewed_groups_use_expensive_path(spark):
    result_df = apply_by_group_size(
        spark.range(900).selectExpr("IF(id % 2 = 0, NULL, id) AS key"),
        ["key"],
        ordinary=lambda df: df.withColumn("dear", F.lit(False)),
        crowded=lambda df: df.withColumn("dear", F.lit(True)),
    )
    assert row_multiset(result_df) == {(None, True): 450} | {
        (key, False): 1 for key in range(1, 900, 2)
    }


def test_salted_join_matches_regular_join(spark):
    left_df = spark.range(300).selectExpr("least(id % 50, 3) AS key", "id AS a")
    right_df = spark.range(12).selectExpr("id % 5 AS key", "id AS b")
    salted_df = join_salted(
        left_df, right_df, ["key"], spread_by="a", rows_per_slice=20
    )
    assert row_multiset(salted_df) == row_multiset(left_df.join(right_df, "key"))


def test_medians_are_exact(spark):
    rng = random.Random(5)
    sizes = {"a": 1, "b": 2, "c": 101, None: 400}
    groups = {key: rng.choices(range(-90, 90), k=size) for key, size in sizes.items()}
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    counts_df = count_values(
        create_df(spark, rows, "key string, value int"), ["key"], "value"
    )
    medians_df = find_middle_values(
        counts_df, ["key"], "value", F.expr("floor(value / 16)")
    )
    assert row_multiset(medians_df) == Counter(
        (key, statistics.median_low(values), statistics.median_high(values))
        for key, values in groups.items()
    )


def test_ranks_are_global_across_partitions(spark, many_tasks):
    ranked_df = with_rank(spark.range(500), "rank", [F.desc("id")])
    assert row_multiset(ranked_df) == Counter(
        (row_id, 500 - row_id) for row_id in range(500)
    )


def test_pruning_keeps_incoming_days_and_skips_large_gaps(spark):
    incoming_times = [START + DAY * step**2 + 23 * HOUR for step in range(25)]
    existing_df = create_df(
        spark, [(START + DAY * step,) for step in range(600)], "time timestamp_ntz"
    )
    incoming_df = create_df(
        spark, [(time,) for time in (*incoming_times, None)], "time timestamp_ntz"
    )
    retained_days = {
        time.date()
        for (time,) in row_multiset(
            prune_to_incoming_days(existing_df, incoming_df, "time")
        )
    }
    assert {time.date() for time in incoming_times} <= retained_days
    assert len(retained_days) < 120
