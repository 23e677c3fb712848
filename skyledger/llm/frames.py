"""DataFrame helpers shared by the operators, including column passthrough and document keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL_ID_SENTINEL = 2**63 - 1
DOCUMENT_KEY = ["id", "variant"]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class Passthrough:
    """Carry a caller's columns through an operator under temporary aliases.

    ``rows`` holds the given ``inputs`` and every original column under a positional alias, so the
    caller's column names cannot collide with the operator's.
    """

    def __init__(self, df: DataFrame, **inputs: Column):
        self._names = {
            f"_passed_{index}": name for index, name in enumerate(df.columns)
        }
        self.rows = df.select("*", *inputs.values()).toDF(*self._names, *inputs)

    def passed(self, column: str) -> str:
        """Return a column's alias in ``rows``. Use it after a shuffle to avoid shuffling a copy."""
        return next(
            alias for alias, name in self._names.items() if name.lower() == column
        )

    def restore(self, result: DataFrame, *outputs: str) -> DataFrame:
        """Select the original columns, then ``outputs``, which replace columns of the same name."""
        original_columns = [
            F.col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in outputs
        ]
        return result.select(*original_columns, *outputs)


def text_of(column: str = "text") -> Column:
    """Cast a column to string, converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def with_document_key(documents: DataFrame, **extra_inputs: Column) -> Passthrough:
    """Wrap documents in a ``Passthrough`` with ``text`` and the two ``DOCUMENT_KEY`` columns.

    Rows with the same id and text are one document. Different texts with the same id are separate
    documents, ordered by text hash. Null ids sort last.
    """
    return Passthrough(
        documents,
        id=F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID_SENTINEL)),
        variant=F.xxhash64(text_of()),
        text=text_of(),
        **extra_inputs,
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer inlines a column that is used once, even into a lambda, where it would be
    re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., count - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it to rows with a potentially skewed join key.

    Adaptive query execution splits a skewed partition only if both join sides come directly from a
    shuffle. An aggregate is already partitioned by its key, so Spark would not add one.
    """
    return aggregated.hint("rebalance")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session sets its own limit.

    A task's arrays use tens of times the batch size in memory, too much at Spark's default.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
