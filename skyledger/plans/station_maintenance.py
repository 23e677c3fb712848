"""Jobs that reconcile the station targets with their source.

Append-only loads accumulate corrections as duplicate keys and miss late rows that arrive behind
the watermark. These jobs compare source and target with a single aggregation over their union,
which avoids a join and partially aggregates heavily duplicated keys before the shuffle.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.feeds.stations import (
    MEASURES,
    DEDUP_ORDER,
    REPORT_KEY,
    get_latest_reports,
)
from skyledger.functions.times import timestamp_ntz_literal, to_slot_index
from skyledger.operators.filters import all_not_null
from skyledger.operators.joins import join_null_safe
from skyledger.operators.latest import greatest_per_key
from skyledger.plans.marks import HighWaterMark
from skyledger.schemas import STATION_REPORT_SCHEMA, TIME, record
from skyledger.sources.datasets import copy_table, create_scratch_table
from skyledger.sources.tables import Table
from skyledger.workspace import materialize, create_small_df


def reload_target(
    source: Table, target: Table, mark: HighWaterMark, siblings: Sequence[Table] = ()
) -> None:
    """Overwrite the target with the latest source reports, then reset the watermark to match.

    ``siblings`` are the other targets that share the watermark. The reports between the old and
    new watermark are upserted into them.
    """
    target.replace(get_latest_reports(source.read(), versions=F.count("*")))
    max_loaded_time = target.greatest("loaded_time")
    incoming = source.read_after("loaded_time", mark.cutoff())
    for sibling in siblings:
        _upsert_reports(_filter_loaded_up_to(incoming, max_loaded_time), sibling)
    mark.reset(max_loaded_time)


def upsert_reports(
    source: Table, target: Table, mark: HighWaterMark, siblings: Sequence[Table] = ()
) -> DataFrame:
    """Upsert the reports after the watermark and return the target's rows with their ``action``.

    The watermark advances only after ``siblings``, the other targets that share it, are updated too.
    """
    incoming = materialize(
        get_latest_reports(source.read_after("loaded_time", mark.cutoff()))
    )
    changes = _upsert_reports(incoming, target)
    for sibling in siblings:
        _upsert_reports(incoming, sibling)
    mark.advance(incoming.agg(F.max("loaded_time")).first()[0])
    actions = changes.select(*REPORT_KEY, "action")
    return join_null_safe(target.read(), actions, REPORT_KEY, "left").fillna(
        {"action": "kept"}
    )


def backfill_overlaps(
    source: Table, target: Table, cutoffs: Sequence[datetime], overlap: timedelta
) -> DataFrame:
    """Append reports within ``overlap`` before each cutoff that are missing or stale in the target.

    Returns the appended reports, each with the earliest ``cutoff`` that matched it. All cutoffs are
    processed in one pass, with the same result as processing them in order. Only the overlap
    windows are read from the source.
    """
    intervals: list[tuple[datetime, datetime]] = []
    for cutoff in sorted(cutoffs):
        overlaps_previous = intervals and intervals[-1][1] >= cutoff - overlap
        intervals.append(
            (intervals.pop()[0] if overlaps_previous else cutoff - overlap, cutoff)
        )
    source_df = source.read_within("loaded_time", intervals)

    window_end = F.col("cutoff")
    loaded_time = F.col("loaded_time")
    cutoffs_df = create_small_df(
        source_df.sparkSession, zip(set(cutoffs)), record(cutoff=TIME)
    )
    slots = F.explode(
        F.array(
            to_slot_index(window_end, overlap) - 1, to_slot_index(window_end, overlap)
        )
    )
    overlap_reports = (
        source_df.withColumn("slot", to_slot_index(loaded_time, overlap))
        .join(cutoffs_df.withColumn("slot", slots), "slot")
        .where(loaded_time.between(window_end - F.lit(overlap), window_end))
    )
    latest = greatest_per_key(overlap_reports, ["cutoff", *REPORT_KEY], DEDUP_ORDER)
    candidates = latest.groupBy(*STATION_REPORT_SCHEMA.names).agg(
        F.min("cutoff").alias("cutoff")
    )

    target_df = target.read_after(
        "loaded_time", intervals[0][0] - overlap if intervals else None
    )
    target_load_times = target_df.groupBy(*REPORT_KEY).agg(
        F.max(loaded_time).alias("held")
    )
    comparison = join_null_safe(candidates, target_load_times, REPORT_KEY, "left")
    missed_reports = materialize(
        comparison.where("held IS NULL OR held < loaded_time").drop("held")
    )
    target.append(missed_reports.drop("cutoff"))
    return missed_reports


def catch_up_skipped(
    source: Table, target: Table, mark: HighWaterMark, overlap: timedelta | None = None
) -> DataFrame:
    """Append and return the reports up to the watermark that are missing or stale in the target.

    ``overlap`` limits both reads to a lookback window from the watermark. This is cheap enough to
    run after every load, and it catches rows committed just after a load read the source. Stale
    rows from before the window are not read, so their corrections are reported as ``missing``.
    """
    cutoff = mark.cutoff()
    lookback_start = cutoff - overlap if cutoff and overlap else None
    source_df, target_df = (
        table.read_after("loaded_time", lookback_start) for table in (source, target)
    )
    expected = _filter_loaded_up_to(source_df, cutoff)
    reason = F.when(F.col("target").isNull(), "missing").when(
        _source_is_newer(), "stale"
    )
    comparison = _compare_by_key(expected, target_df).select(
        *_report_columns(F.col("source")), reason.alias("reason")
    )
    skipped = materialize(comparison.where(all_not_null("reason")))
    target.append(skipped.drop("reason"))
    return skipped


def repair_target(source: Table, target: Table, mark: HighWaterMark) -> DataFrame:
    """Sync the target to exactly the latest reports up to the watermark and return the changes.

    Before the first load there is no watermark to reconcile against, so the target is unchanged.
    """
    cutoff = timestamp_ntz_literal(mark.cutoff())
    expected = source.read().where(F.col("loaded_time") <= cutoff)
    action = (
        F.when(F.col("target").isNull(), "insert")
        .when(F.col("source").isNull(), "delete")
        .when(F.expr("target != source OR least_target != source"), "update")
        .when(F.col("old_rows") > 1, "collapse")
    )
    comparison = _compare_by_key(expected, target.read()).where(cutoff.isNotNull())
    repair_plan = comparison.select(
        *_report_columns(F.col("source")), action.alias("action"), "old_rows"
    )
    changes = materialize(repair_plan.where(all_not_null("action")))
    _apply_changes(changes, target)
    return changes


def station_full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a station target from the full source and return it."""
    source, mark = _prepare_source_and_watermark(spark, data_dir)
    target = create_scratch_table(spark, "final_station")
    reload_target(source, target, mark)
    return target.read()


def station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new reports into a copy of the relational target, so corrections replace old rows."""
    source, mark = _prepare_source_and_watermark(spark, data_dir)
    return upsert_reports(source, copy_table(spark, data_dir, "final_station"), mark)


def station_skipped_rows_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the relational target with the reports that earlier loads skipped."""
    source, mark = _prepare_source_and_watermark(spark, data_dir)
    return catch_up_skipped(source, copy_table(spark, data_dir, "final_station"), mark)


def station_overlap_catchup(
    spark: SparkSession, data_dir: str, overlap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Backfill a copy of the relational target with rows missed just before each past watermark."""
    source, mark = _prepare_source_and_watermark(spark, data_dir)
    target = copy_table(spark, data_dir, "final_station")
    return backfill_overlaps(source, target, mark.past_cutoffs(), overlap)


def station_warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the warehouse target from the source and return the changes."""
    source, mark = _prepare_source_and_watermark(spark, data_dir)
    return repair_target(
        source, copy_table(spark, data_dir, "weather_station_data"), mark
    )


def _prepare_source_and_watermark(
    spark: SparkSession, data_dir: str
) -> tuple[Table, HighWaterMark]:
    tracker = copy_table(spark, data_dir, "load_time_tracker")
    return copy_table(spark, data_dir, "station_data"), HighWaterMark(spark, tracker)


def _filter_loaded_up_to(reports: DataFrame, cutoff: datetime | None) -> DataFrame:
    return reports.where(
        F.coalesce("loaded_time", timestamp_ntz_literal(cutoff))
        <= timestamp_ntz_literal(cutoff)
    )


def _upsert_reports(incoming: DataFrame, target: Table) -> DataFrame:
    """Upsert new or newer reports, deduplicate the target by key, and return the changed rows."""
    is_insert = F.col("target").isNull()
    is_newer = _source_is_newer()
    changes = materialize(
        _compare_by_key(incoming, target.read())
        .where(is_insert | is_newer | (F.col("old_rows") > 1))
        .select(
            *_report_columns(
                F.when(is_insert | is_newer, F.col("source")).otherwise(F.col("target"))
            ),
            F.when(is_insert, "inserted")
            .when(is_newer, "updated")
            .otherwise("kept")
            .alias("action"),
        )
    )
    _apply_changes(changes, target)
    return changes


def _apply_changes(changes: DataFrame, target: Table) -> None:
    """Upsert or delete the rows of the changed keys. Unaffected months are not rewritten."""
    upserts = changes.where("action != 'delete'").select(*STATION_REPORT_SCHEMA.names)

    def merge_changes(existing: DataFrame) -> DataFrame:
        unchanged = join_null_safe(
            existing, changes.select(*REPORT_KEY), REPORT_KEY, "left_anti"
        )
        return unchanged.unionByName(upserts)

    if not changes.isEmpty():
        target.revise(changes, merge_changes)


def _compare_by_key(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each side's latest values per key, plus the target's minimum values and row count."""
    values = F.struct(*DEDUP_ORDER)
    combined = source.select(*REPORT_KEY, values.alias("source")).unionByName(
        target.select(*REPORT_KEY, values.alias("target")), allowMissingColumns=True
    )
    return combined.groupBy(*REPORT_KEY).agg(
        F.max("source").alias("source"),
        F.max("target").alias("target"),
        F.min("target").alias("least_target"),
        F.count("target").alias("old_rows"),
    )


def _source_is_newer() -> Column:
    source_time = F.col("source.loaded_time")
    target_time = F.col("target.loaded_time")
    return F.coalesce(source_time > target_time, source_time.isNotNull())


def _report_columns(values: Column) -> list[Column | str]:
    return [
        *REPORT_KEY,
        *[values[name].alias(name) for name in (*MEASURES, "loaded_time")],
    ]
