"""A classifier that predicts the weather description from measurements."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.measures import KELVIN, MEASURED_HUMIDITY
from skyledger.functions.text import normalize_text_or_null
from skyledger.functions.times import timestamp_ntz_literal
from skyledger.operators.filters import all_not_null
from skyledger.operators.joins import broadcast_if_small
from skyledger.sources.datasets import read_table
from skyledger.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

TEST_START = datetime(2025, 6, 13)
# Feature columns and the bin widths used to discretize them for training.
_FEATURE_BIN_WIDTHS = {
    "temperature": 5,
    "humidity": 1,
    "pressure": 1,
    "wind_speed": 0.25,
}
_MAX_TREE_CLASSES = 32


@dataclass(frozen=True)
class ConditionModel:
    """A decision tree plus a lookup of the most frequent description per leaf and humidity band.

    Descriptions are free text with unbounded cardinality, so the tree only partitions the feature
    space. Each (leaf, band) pair is labeled by majority vote over all its training records, with
    bands spanning 10 percentage points of humidity. For unseen pairs, ``labels`` has per-band
    fallback rows (null ``leaf``) and one global fallback row (null ``band``).
    """

    tree: PipelineModel
    labels: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConditionModel":
        return cls(
            PipelineModel.load(f"{path}/tree"), spark.read.parquet(f"{path}/labels")
        )

    def save(self, path: str) -> None:
        self.tree.save(f"{path}/tree")
        self.labels.write.parquet(f"{path}/labels")

    def transform(self, records: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``baseline`` (the humidity band's most frequent description)."""
        assigned = self.tree.transform(records).withColumn("band", _band())
        leaf_band_labels = self.labels.where(all_not_null("leaf")).select(
            "leaf", "band", "label"
        )
        band_labels = self.labels.where(~all_not_null("leaf")).selectExpr(
            "band", "label AS baseline"
        )
        (default_label,) = (
            self.labels.where(~all_not_null("band")).select("label").first()
        )
        return (
            assigned.join(
                broadcast_if_small(leaf_band_labels), ["leaf", "band"], "left"
            )
            .join(broadcast_if_small(band_labels), "band", "left")
            .withColumn(
                "predicted", F.coalesce("label", "baseline", F.lit(default_label))
            )
            .select(*records.columns, "predicted", "baseline")
        )


def classify_conditions(
    history: DataFrame, model_path: str, test_start: datetime = TEST_START
) -> DataFrame:
    """Train and save a decision tree, then predict descriptions for test and unlabeled records.

    Training uses counts of binned features, so the records are scanned once and the tree's repeated
    passes run over an aggregate whose size is largely independent of the row count.
    """
    records = history.where(
        all_not_null("loaded_time", "pressure", "wind_speed")
        & KELVIN.holds("temperature")
        & MEASURED_HUMIDITY.holds("humidity")
    ).withColumn("actual", normalize_text_or_null(F.col("weather_description")))
    is_training = (
        F.col("loaded_time") < timestamp_ntz_literal(test_start)
    ) & all_not_null("actual")
    binned = [
        (F.rint(F.col(c) / width) * width).alias(c)
        for c, width in _FEATURE_BIN_WIDTHS.items()
    ]
    examples = materialize(
        records.where(is_training).groupBy(*binned, "actual").count()
    )
    output_cols = ["city", "loaded_time", "humidity", "actual"]
    if examples.isEmpty():
        return records.where(is_training).select(
            *output_cols, F.col("actual").alias("predicted")
        )

    model = _train(examples)
    model.save(model_path)
    predictions = model.transform(records.where(~is_training))
    scored = materialize(predictions.select(*output_cols, "predicted", "baseline"))
    _log_accuracy(scored)
    return scored.drop("baseline")


def weather_condition_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict weather descriptions, for imputing those missing from the feed."""
    history = read_table(spark, data_dir, "weather_history")
    return classify_conditions(history, new_scratch_path(spark, "condition_model"))


def _band() -> Column:
    return F.floor(F.col("humidity") / 10)


def _train(examples: DataFrame) -> ConditionModel:
    """Fit the decision tree and build the label lookup table.

    The most frequent descriptions each get their own class; the rest are hashed into shared ones.
    """
    label_counts = examples.groupBy("actual").agg(F.sum("count").alias("total"))
    top_labels = [
        row.actual
        for row in label_counts.orderBy(F.desc("total"), "actual").take(
            _MAX_TREE_CLASSES
        )
    ]
    indexed_class = (
        F.nullif(F.array_position(F.lit(top_labels), F.col("actual")), F.lit(0)) - 1
    )
    hashed_class = _MAX_TREE_CLASSES + F.pmod(F.xxhash64("actual"), _MAX_TREE_CLASSES)
    encoded = examples.withColumn(
        "class", F.coalesce(indexed_class, hashed_class).cast("double")
    )
    classifier = DecisionTreeClassifier(
        maxDepth=7, maxBins=64, minInstancesPerNode=10, seed=0
    )
    stages = [
        VectorAssembler(inputCols=list(_FEATURE_BIN_WIDTHS), outputCol="features"),
        classifier.setLabelCol("class").setWeightCol("count").setLeafCol("leaf"),
    ]
    tree = Pipeline(stages=stages).fit(encoded)

    grouping_sets = [["leaf", "band", "actual"], ["band", "actual"], ["actual"]]
    labels = (
        tree.transform(examples)
        .withColumn("band", _band())
        .groupingSets(grouping_sets, "leaf", "band", "actual")
        .agg(F.sum("count").alias("total"))
        .groupBy("leaf", "band")
        .agg(F.min(F.struct(-F.col("total"), "actual"))["actual"].alias("label"))
    )
    return ConditionModel(tree, materialize(labels))


def _log_accuracy(scored: DataFrame) -> None:
    def accuracy(prediction_col: str) -> Column:
        return F.avg(F.col(prediction_col).eqNullSafe(F.col("actual")).cast("double"))

    labeled = scored.where(all_not_null("actual"))
    accuracies = labeled.agg(accuracy("predicted"), accuracy("baseline")).first()
    log.info("Condition classifier: test accuracy %s, baseline %s", *accuracies)
