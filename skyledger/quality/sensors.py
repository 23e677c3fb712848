"""Detect sensor faults in temperature time series: stuck values and spikes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.feeds.sensors import build_time_series
from skyledger.functions.measures import SENSOR_CELSIUS
from skyledger.functions.times import HOUR, MICROSECOND
from skyledger.operators.filters import all_not_null
from skyledger.operators.runs import collapse_runs
from skyledger.operators.sequences import with_lookback_columns
from skyledger.sources.datasets import read_table

# Without this floor, any small change in a near-constant series would be flagged as a spike.
_MIN_STDDEV = 0.5


def find_stuck_runs(
    readings: DataFrame, min_points: int = 6, min_duration: timedelta = HOUR
) -> DataFrame:
    """Return long runs of identical consecutive temperatures for each sensor."""
    meets_min_duration = F.col("ended_at") - F.col("started_at") >= F.lit(min_duration)
    runs = collapse_runs(
        _temperature_points(readings),
        ["sensor_id"],
        "timestamp",
        "temp_celsius",
        keep=(F.col("points") >= min_points) & meets_min_duration,
    )
    # A run may mix 0.0 and -0.0; adding zero normalizes both to 0.0.
    celsius = (F.col("temp_celsius") + 0).alias("temp_celsius")
    return runs.select("sensor_id", "started_at", "ended_at", "points", celsius)


def detect_spikes(
    readings: DataFrame,
    lookback: timedelta = 6 * HOUR,
    min_points: int = 10,
    threshold: float = 4.0001,
) -> DataFrame:
    """Return points whose absolute rolling z-score, computed per sensor, exceeds ``threshold``.

    Rolling sums are computed as differences of cumulative sums. A sliding frame would re-aggregate
    the whole lookback window for every point, which is quadratic for a high-volume sensor.
    """
    valid_temp = SENSOR_CELSIUS.keep("temp_celsius")

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        def accumulate(aggregate: Column, end: int) -> Column:
            return F.zeroifnull(
                aggregate.over(window.rangeBetween(Window.unboundedPreceding, end))
            )

        before_lookback = -(lookback // MICROSECOND) - 1
        aggregates = {
            "baseline_points": F.count(valid_temp),
            "total": F.sum(valid_temp),
            "squares": F.sum(valid_temp * valid_temp),
        }
        return {
            name: accumulate(agg, -1) - accumulate(agg, before_lookback)
            for name, agg in aggregates.items()
        }

    count = F.col("baseline_points")
    total = F.col("total")
    sum_squares = F.col("squares")
    mean = F.try_divide(total, count)
    variance = F.try_divide(sum_squares - total * mean, count - 1)
    z_score = (F.col("temp_celsius") - mean) / F.sqrt(
        F.greatest(variance, F.lit(_MIN_STDDEV**2))
    )
    points = _temperature_points(readings)
    return (
        with_lookback_columns(
            points, ["sensor_id"], "timestamp", lookback, build_baseline_columns
        )
        .where((count >= min_points) & (F.abs(z_score) > threshold))
        .select(
            *points.columns, count, mean.alias("baseline_mean"), z_score.alias("score")
        )
    )


def sensor_stuck_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when a sensor was stuck at a constant temperature."""
    return find_stuck_runs(read_table(spark, data_dir, "sensor_readings"))


def sensor_spike_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature spikes relative to each sensor's preceding six hours."""
    return detect_spikes(read_table(spark, data_dir, "sensor_readings"))


def _temperature_points(readings: DataFrame) -> DataFrame:
    return build_time_series(
        readings.where(all_not_null("temp_celsius")), ["temp_celsius"]
    )
