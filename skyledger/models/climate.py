"""Station climate models: annual seasonality and climate clustering."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.stations import get_daily_reports, get_daily_values
from skyledger.functions.measures import (
    PERCENT,
    STATION_CELSIUS,
    STATION_MAX_CELSIUS,
    STATION_PRECIPITATION,
)
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize, new_scratch_path

_DAYS_PER_YEAR = 365.25
_SEASONAL_COEFFICIENTS = ("base_temp", "cos_weight", "sin_weight")
_PROFILE_FEATURES = {
    "mean_min_temp": "min_temp",
    "mean_max_temp": "max_temp",
    "mean_humidity": "avg_humidity",
    "mean_precipitation": "precipitation_mm",
}
_CLUSTERING_ATTEMPTS = 10


def seasonal_features() -> dict[str, Column]:
    """Encode the position of ``day`` in the annual cycle as cosine and sine features."""
    angle = F.unix_date("day") * (2 * math.pi) / _DAYS_PER_YEAR
    return {"season_cos": F.cos(angle), "season_sin": F.sin(angle)}


def with_seasonal_fit(reports: DataFrame, min_days: int) -> DataFrame:
    """Return daily maxima and seasonal coefficients for stations with at least ``min_days`` days.

    The model is a least-squares harmonic regression. Its normal equations are solved in closed form
    from the covariances of cosine (c), sine (s) and temperature (y), for all stations at once.
    """
    station_window = Window.partitionBy("station_id")
    terms = {"c": "season_cos", "s": "season_sin", "y": "max_temp"}
    moments = {
        "days": F.count("*").over(station_window),
        **{f"mean_{a}": F.avg(name).over(station_window) for a, name in terms.items()},
        **{
            a + b: F.covar_pop(terms[a], terms[b]).over(station_window)
            for a, b in ("cc", "cs", "ss", "cy", "sy")
        },
    }
    weights = {
        "cos_weight": F.expr("try_divide(cy * ss - sy * cs, cc * ss - cs * cs)"),
        "sin_weight": F.expr("try_divide(sy * cc - cy * cs, cc * ss - cs * cs)"),
    }
    return (
        get_daily_values(reports, "max_temp", STATION_MAX_CELSIUS)
        .withColumns(seasonal_features())
        .withColumns(moments)
        .where(F.col("days") >= min_days)
        .withColumns(weights)
        .withColumn(
            "base_temp", F.expr("mean_y - cos_weight * mean_c - sin_weight * mean_s")
        )
        .select("station_id", "day", "max_temp", "days", *_SEASONAL_COEFFICIENTS)
    )


def seasonal_prediction() -> Column:
    """Predict the maximum temperature on ``day`` from :func:`fit_seasonal_models` coefficients."""
    cosine, sine = seasonal_features().values()
    return (
        F.col("base_temp") + F.col("cos_weight") * cosine + F.col("sin_weight") * sine
    )


def fit_seasonal_models(reports: DataFrame, min_days: int = 180) -> DataFrame:
    """Fit a seasonal model to each station's daily maxima and return its coefficients and RMSE."""
    residual = F.col("max_temp") - seasonal_prediction()
    return (
        with_seasonal_fit(reports, min_days)
        .groupBy("station_id")
        .agg(
            *[F.max(name).alias(name) for name in ("days", *_SEASONAL_COEFFICIENTS)],
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
    )


def build_climate_profiles(reports: DataFrame, min_days: int = 30) -> DataFrame:
    """Average each station's measurements over the days when all of them are in a valid range."""
    is_valid = (
        STATION_CELSIUS.holds("min_temp")
        & STATION_CELSIUS.holds("max_temp")
        & PERCENT.holds("avg_humidity")
        & STATION_PRECIPITATION.holds("precipitation_mm")
    )
    means = [
        F.avg(source_col).alias(name) for name, source_col in _PROFILE_FEATURES.items()
    ]
    return (
        get_daily_reports(reports.where(is_valid))
        .groupBy("station_id")
        .agg(*means, F.count("*").alias("days"))
        .where(F.col("days") >= min_days)
        .drop("days")
    )


def cluster_climates(
    profiles: DataFrame, model_path: str, n_clusters: int = 5
) -> DataFrame:
    """Cluster profiles with k-means on standardized features and save the fitted pipeline.

    With fewer than two distinct profiles, all rows get cluster 0 and no model is saved.
    """
    profiles = materialize(profiles)
    n_clusters = min(n_clusters, profiles.select(*_PROFILE_FEATURES).distinct().count())
    if n_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    preprocessor = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(_PROFILE_FEATURES), outputCol="means"),
            StandardScaler(inputCol="means", outputCol="features", withMean=True),
        ]
    ).fit(profiles)
    # Some initializations produce an empty cluster, so retry with a different seed.
    for seed in range(_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(
            k=n_clusters, seed=seed, initSteps=n_clusters, maxIter=200, tol=1e-3
        )
        kmeans_model = kmeans.fit(preprocessor.transform(profiles))
        if sum(size > 0 for size in kmeans_model.summary.clusterSizes) == n_clusters:
            break
    model = PipelineModel([*preprocessor.stages, kmeans_model])
    model.save(model_path)
    return assign_climates(profiles, model)


def assign_climates(profiles: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each profile's ``cluster``. New stations can be assigned with a loaded model."""
    return model.transform(profiles).select(
        *profiles.columns, F.col("prediction").alias("cluster")
    )


def station_seasonal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's seasonal model, which predicts the maximum temperature for any day."""
    return fit_seasonal_models(read_table(spark, data_dir, "station_data"))


def station_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate types based on their average weather."""
    profiles = build_climate_profiles(read_table(spark, data_dir, "station_data"))
    return cluster_climates(profiles, new_scratch_path(spark, "climate_model"))
