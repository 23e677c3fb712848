"""Collapse runs of consecutive points with the same state, and merge nearby intervals."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import to_slot_index
from skyledger.operators.sequences import with_blocks

Aggregations = Mapping[str, Callable[[str], Column]]
"""Aggregate function for each column. Each must support re-aggregation, like sum or max."""

_TRIGGER_AGGREGATIONS: Aggregations = {"triggered_at": F.min, "triggered_points": F.sum}


def build_agg_columns(totals: Aggregations) -> list[Column]:
    """Build the aggregate expressions in ``totals``, each aliased to its input column name."""
    return [agg_func(name).alias(name) for name, agg_func in totals.items()]


def collapse_runs(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
    *,
    totals: Aggregations | None = None,
    tie_break: Sequence[str] = (),
    max_gap: timedelta | None = None,
    trigger: Column | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Return one row per maximal run of consecutive points with the same key and ``state_col``.

    A gap longer than ``max_gap`` also ends a run. The result contains the keys, ``state_col``,
    ``started_at``, ``ended_at``, ``points``, the ``totals``, and the following run's
    ``next_started_at`` and ``next_state``. Passing ``trigger`` adds ``triggered_at``, the time of
    the run's first matching point, and ``triggered_points``, the point count from there on.
    ``keep`` filters the resulting runs.

    Runs are first computed within time blocks to spread a hot key across tasks. Only the first and
    last run of a block can cross its boundaries, so only those are merged in one task per key.

    A series that changes state often has nearly as many runs as points, too many for a hash
    aggregation. Instead, each run is represented by its last row, which gets the run's bounds from
    running aggregates in the same sorted pass. Only ``totals`` and ``trigger`` need a second sort.
    """
    totals = {**(totals or {}), **({} if trigger is None else _TRIGGER_AGGREGATIONS)}
    run_filter = F.lit(True) if keep is None else keep

    def merge_segments(
        segments: DataFrame,
        run_col: str,
        group_col: str,
        order: Sequence[str],
        can_merge: Column,
    ) -> DataFrame:
        """Merge adjacent segments into runs; ``run_col`` is a run's point offset in its group."""
        window = Window.partitionBy(group_col, *keys).orderBy(*order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offset = F.col("_before")
        is_start = F.col("_opens")
        prev_end = F.col("_last_end")
        continues_run = (
            can_merge & (offset > 0) & F.col(state_col).eqNullSafe(F.col("_last_state"))
        )
        if max_gap is not None:
            continues_run &= F.col("started_at") - prev_end <= F.lit(max_gap)
        lookback_cols = {
            "_before": F.sum("points").over(running_window) - F.col("points"),
            "_last_state": F.lag(state_col).over(window),
            "_last_end": F.lag("ended_at").over(window),
        }
        # Null timestamps sort first; a run containing them starts at its first non-null timestamp.
        run_start = F.when(is_start | prev_end.isNull(), F.col("started_at"))
        boundary_cols = {
            run_col: F.max(F.when(is_start, offset)).over(running_window),
            "started_at": F.max(run_start).over(running_window),
            "_closes": F.lead(is_start, default=True).over(window),
        }
        segments = (
            segments.withColumns(lookback_cols)
            .withColumn("_opens", ~continues_run.eqNullSafe(True))
            .withColumns(boundary_cols)
        )
        if trigger is not None:
            segments = _propagate_trigger(segments, run_col, window)
        run_window = Window.partitionBy(group_col, *keys, run_col)
        return (
            segments.withColumns(
                {c: agg_func(c).over(run_window) for c, agg_func in totals.items()}
            )
            .where("_closes")
            .withColumn("points", offset + F.col("points") - F.col(run_col))
        )

    def build_next_run_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {"next_started_at": "started_at", "next_state": state_col}
        return {name: F.lead(column).over(window) for name, column in columns.items()}

    point_segments = with_blocks(points, keys, time_col, tie_break).withColumns(
        {"started_at": F.col(time_col), "ended_at": F.col(time_col), "points": F.lit(1)}
    )
    if trigger is not None:
        point_segments = point_segments.withColumns(
            {
                "triggered_at": F.when(trigger, F.col(time_col)),
                "triggered_points": F.when(trigger, 1),
            }
        )
    order = [time_col, *tie_break]
    # The two orderings are equivalent; reusing the most recent one avoids an extra sort.
    block_window = Window.partitionBy("_block", *keys).orderBy(
        ["_piece"] if totals else order
    )
    block_runs = (
        point_segments.repartition("_block", *keys)
        .transform(merge_segments, "_piece", "_block", order, F.lit(True))
        .withColumns(build_next_run_columns(block_window))
    )

    starts_block = F.col("_piece") == 0
    ends_block = F.col("next_started_at").isNull()
    is_boundary_run = starts_block | ends_block
    run_order = ["_block", "_piece"]
    next_cols = build_next_run_columns(
        Window.partitionBy("_lane", *keys).orderBy(*run_order)
    )
    return (
        block_runs.where(is_boundary_run | run_filter)
        .withColumn("_lane", F.when(~is_boundary_run, F.col("_block")))
        .withColumns(
            {c: F.when(ends_block, next_cols[c]).otherwise(F.col(c)) for c in next_cols}
        )
        .transform(merge_segments, "_run", "_lane", run_order, starts_block)
        .select(
            *keys, state_col, "started_at", "ended_at", "points", *totals, *next_cols
        )
        .where(run_filter)
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta, totals: Aggregations
) -> DataFrame:
    """Merge each key's intervals (``started_at``, ``ended_at``) that are at most ``max_gap`` apart.

    Intervals starting in the same ``max_gap``-wide slot always merge, so they are pre-aggregated.
    The window then processes at most one row per slot, regardless of the key's row count.
    """
    agg_cols = build_agg_columns({"started_at": F.min, "ended_at": F.max, **totals})
    slot = to_slot_index(F.col("started_at"), max_gap).alias("_slot")
    window = Window.partitionBy(*keys).orderBy("_slot")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = F.when(
        F.col("started_at") - prev_max_end <= F.lit(max_gap), 0
    ).otherwise(1)
    return (
        intervals.groupBy(*keys, slot)
        .agg(*agg_cols)
        .withColumn("_union", F.sum(start_flag).over(window))
        .groupBy(*keys, "_union")
        .agg(*agg_cols)
        .drop("_union")
    )


def _propagate_trigger(
    segments: DataFrame, run_col: str, window: WindowSpec
) -> DataFrame:
    """Count all points as triggered in the segments after a run's first triggered segment."""
    triggered_run = F.when(F.col("triggered_at").isNotNull(), F.col(run_col))
    last_triggered = F.max(triggered_run).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    point_count = F.when(last_triggered == F.col(run_col), F.col("points"))
    return segments.withColumn(
        "triggered_points", point_count.otherwise(F.col("triggered_points"))
    )
