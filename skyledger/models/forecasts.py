"""Next-day station forecasts, evaluated with a chronological train/test split.

A single model is shared by all stations, with trailing means capturing station-specific effects.
To avoid leakage, a day's features use only observations from earlier days.
"""

import logging
from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.feeds.stations import get_daily_values
from skyledger.functions.measures import (
    PERCENT,
    STATION_MAX_CELSIUS,
    STATION_PRECIPITATION,
    WET_DAY_MM,
)
from skyledger.models.climate import seasonal_features
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

TEST_FROM = date(2025, 1, 1)
_TRAILING_DAYS = {"last_3_days": 3, "last_week": 7, "last_month": 30}
_FEATURES = ["previous", *_TRAILING_DAYS, "all_time", "season_cos", "season_sin"]
_TYPICAL_HUMIDITY = 60.0


def build_forecast_features(
    days: DataFrame, value: Column, **lag_features: Column
) -> DataFrame:
    """Build the features and ``actual`` label for days that directly follow a reported day."""
    window = Window.partitionBy("station_id").orderBy("day_number")
    features = {
        "previous": F.lag("actual").over(window),
        **{
            name: F.avg("actual").over(window.rangeBetween(-lookback_days, -1))
            for name, lookback_days in _TRAILING_DAYS.items()
        },
        "all_time": F.avg("actual").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        ),
        **seasonal_features(),
        **{name: F.lag(column).over(window) for name, column in lag_features.items()},
    }
    has_previous_day = F.lag("day_number").over(window) == F.col("day_number") - 1
    return (
        days.withColumns({"actual": value, "day_number": F.unix_date("day")})
        .withColumns({**features, "is_case": has_previous_day})
        .where("is_case")
        .select("station_id", "day", "actual", *features)
    )


def forecast_temperature(
    reports: DataFrame, model_path: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and save a linear model of next-day maximum temperature, then score the test set."""
    days = get_daily_values(reports, "max_temp", STATION_MAX_CELSIUS)
    train_df, test_df = _train_test_split(
        build_forecast_features(days, F.col("max_temp")), test_from
    )
    output_cols = ["station_id", "day", "previous", "actual"]
    if train_df.isEmpty():
        return train_df.select(*output_cols, F.lit(0.0).alias("predicted"))

    regression = LinearRegression(labelCol="actual", solver="normal", regParam=1e-4)
    predicted = linear_score(_train(regression, train_df, _FEATURES, model_path))

    slope, intercept = train_df.agg(
        F.zeroifnull(F.regr_slope("actual", "previous")),
        F.coalesce(F.regr_intercept("actual", "previous"), F.avg("actual")),
    ).first()
    baseline = intercept + slope * F.col("previous")
    _log_rmse("Temperature", test_df, predicted, baseline)
    return test_df.select(*output_cols, predicted.alias("predicted"))


def forecast_rain(
    reports: DataFrame, model_path: str, test_from: date = TEST_FROM
) -> DataFrame:
    """Train and save a logistic model of next-day rain probability, then score the test set."""
    days = get_daily_values(
        reports, "precipitation_mm", STATION_PRECIPITATION, carry=["avg_humidity"]
    )
    lag_features = {
        "log_rain": F.log1p("precipitation_mm"),
        "humidity": F.coalesce(PERCENT.keep("avg_humidity"), F.lit(_TYPICAL_HUMIDITY)),
    }
    is_wet = (F.col("precipitation_mm") >= WET_DAY_MM).cast("double")
    train_df, test_df = _train_test_split(
        build_forecast_features(days, is_wet, **lag_features), test_from
    )
    was_wet = F.col("previous") == 1
    output_cols = [
        "station_id",
        "day",
        was_wet.alias("was_wet"),
        (F.col("actual") == 1).alias("wet"),
    ]
    if train_df.isEmpty():
        return train_df.select(*output_cols, F.lit(0.0).alias("probability"))

    regression = LogisticRegression(
        labelCol="actual", family="binomial", regParam=1e-3, tol=1e-4
    )
    log_odds = linear_score(
        _train(regression, train_df, [*_FEATURES, *lag_features], model_path)
    )
    probability = 1 / (1 + F.exp(-log_odds))

    wet_rates = dict(train_df.groupBy(was_wet).agg(F.avg("actual")).collect())
    baseline = F.when(was_wet, wet_rates.get(True, 0.5)).otherwise(
        wet_rates.get(False, 0.5)
    )
    _log_rmse("Rain", test_df, probability, baseline)
    return test_df.select(*output_cols, probability.alias("probability"))


def linear_score(model: PipelineModel) -> Column:
    """Return a fitted or loaded model's linear predictor as an expression over its features."""
    assembler, linear_model = model.stages
    weights = zip(
        assembler.getInputCols(), linear_model.coefficients.toArray().tolist()
    )
    return sum(
        (F.col(name) * weight for name, weight in weights),
        F.lit(linear_model.intercept),
    )


def station_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's predicted and actual maximum temperature for the test period."""
    reports = read_table(spark, data_dir, "station_data")
    return forecast_temperature(reports, new_scratch_path(spark, "temperature_model"))


def station_rain_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's predicted rain probability and actual outcome for the test period."""
    reports = read_table(spark, data_dir, "station_data")
    return forecast_rain(reports, new_scratch_path(spark, "rain_model"))


def _train_test_split(df: DataFrame, test_from: date) -> tuple[DataFrame, DataFrame]:
    df = materialize(df)
    is_test = F.col("day") >= F.lit(test_from.isoformat()).cast("date")
    return df.where(~is_test), df.where(is_test)


def _train(
    estimator: Estimator, train_df: DataFrame, feature_cols: list[str], model_path: str
) -> PipelineModel:
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(train_df)
    model.save(model_path)
    return model


def _log_rmse(
    model_name: str, test_df: DataFrame, forecast: Column, baseline: Column
) -> None:
    rmse_exprs = [
        F.sqrt(F.avg((pred - F.col("actual")) ** 2)) for pred in (forecast, baseline)
    ]
    log.info(
        "%s forecast: test RMSE %s, baseline %s",
        model_name,
        *test_df.agg(*rmse_exprs).first()
    )
