"""Row filters that support predicate pushdown."""

from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import DAY, to_slot_index, slot_start

_MAX_RANGES = 16


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to the source."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def prune_to_incoming_days(
    stored: DataFrame, incoming: DataFrame, time_col: str
) -> DataFrame:
    """Prune a large table to a superset of its rows on the calendar days in ``incoming``."""
    return prune_intervals_to_days(
        stored, incoming.select(to_slot_index(F.col(time_col), DAY)), time_col, time_col
    )


def prune_intervals_to_days(
    stored: DataFrame, days: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Prune a table of intervals to a superset of those overlapping the day indexes in ``days``.

    The days are grouped into a few range predicates, split at the largest gaps, so an outlier
    timestamp in the year 2000 does not force a scan of all the data since.
    """
    sorted_days = sorted(
        row[0] for row in days.toDF("day").dropna().distinct().collect()
    )
    largest_gaps = sorted(pairwise(sorted_days), key=lambda gap: gap[0] - gap[1])[
        : _MAX_RANGES - 1
    ]
    range_starts = sorted_days[:1] + sorted(after for _, after in largest_gaps)
    range_ends = sorted(before for before, _ in largest_gaps) + sorted_days[-1:]
    predicates = [
        (F.col(end_col) >= slot_start(F.lit(first_day), DAY))
        & (F.col(start_col) < slot_start(F.lit(last_day + 1), DAY))
        for first_day, last_day in zip(range_starts, range_ends)
    ]
    return stored.where(reduce(or_, predicates, F.lit(False)))
