"""Impute missing or invalid daily maximum temperatures in station time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.models.climate import seasonal_prediction, with_seasonal_fit
from skyledger.sources.datasets import read_table

# Capped just below 1, where the interpolation weights would evaluate to 0/0.
_MAX_AUTOCORRELATION = 0.99


def fill_gaps(
    reports: DataFrame, max_gap_days: int = 14, min_days: int = 180
) -> DataFrame:
    """Return an imputed ``max_temp`` for each day in gaps of at most ``max_gap_days``.

    Temperature is modelled as a seasonal cycle plus an AR(1) anomaly, both fitted per station. The
    estimate is the expected value given the observations at both ends of the gap. Stations with
    fewer than ``min_days`` observations have no reliable seasonal fit.
    """
    station_window = Window.partitionBy("station_id")
    ordered_window = station_window.orderBy("day")
    anomaly = F.col("anomaly")
    next_anomaly = F.col("following")
    span = F.col("span")
    autocorrelation = F.try_divide(
        F.avg(F.when(span == 1, anomaly * next_anomaly)).over(station_window),
        F.avg(anomaly * anomaly).over(station_window),
    )
    decay_factor = F.least(
        F.greatest(autocorrelation, F.lit(0)), F.lit(_MAX_AUTOCORRELATION)
    )
    gaps = (
        with_seasonal_fit(reports, min_days)
        .withColumn("anomaly", F.col("max_temp") - seasonal_prediction())
        .withColumn("following", F.lead(anomaly).over(ordered_window))
        .withColumn("span", F.datediff(F.lead("day").over(ordered_window), "day"))
        .withColumn("fade", decay_factor)
        .where(span.between(2, max_gap_days + 1))
    )

    def weight(distance: Column) -> Column:
        unexplained_variance = 1 - F.pow("fade", 2 * (span - distance))
        return (
            F.pow("fade", distance)
            * unexplained_variance
            / (1 - F.pow("fade", 2 * span))
        )

    step = F.col("step")
    estimate = (
        seasonal_prediction()
        + weight(step) * anomaly
        + weight(span - step) * next_anomaly
    )
    return (
        gaps.withColumn("step", F.explode(F.sequence(F.lit(1), span - 1)))
        .withColumn("day", F.date_add("day", step))
        .select(
            "station_id",
            "day",
            (span - 1).alias("gap_days"),
            estimate.alias("max_temp"),
        )
    )


def station_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute daily maxima for gaps of up to two weeks to avoid biasing monthly aggregates."""
    return fill_gaps(read_table(spark, data_dir, "station_data"))
