"""Test helpers for building small inputs, collecting results and injecting write failures."""

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from unittest.mock import patch

import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from skyledger.catalog import Query
from skyledger.schemas import MESSAGE_SCHEMA, record
from skyledger.workspace import create_small_df


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a job."""


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_small_df(spark, rows, struct_type)


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as tuples and count the occurrences of each."""
    return Counter(map(tuple, df.collect()))


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def evaluate(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    data_type: DataType,
    inputs: Iterable,
) -> dict:
    """Apply a column function and return a mapping from each input to its result."""
    input_df = create_df(spark, [(value,) for value in inputs], record(given=data_type))
    return dict(input_df.select("given", column_fn(F.col("given"))).collect())


def encode_weather_message(city: str, timestamp: str, **measurements) -> bytes:
    return json.dumps(
        {"city": city, "location_timestamp": timestamp, **measurements}
    ).encode()


def messages(
    spark: SparkSession, values: Iterable[bytes], first_offset: int = 0
) -> DataFrame:
    sent_at = datetime(2025, 6, 1)
    indexed_values = enumerate(values, first_offset)
    return create_df(
        spark,
        [(0, offset, sent_at, value) for offset, value in indexed_values],
        MESSAGE_SCHEMA,
    )


@contextmanager
def outage(owner: object, method: str, *, after: bool = False) -> Iterator[None]:
    """Patch ``method`` to fail before (or just ``after``) it runs, and assert that the block raises."""
    original = getattr(owner, method)

    def fail(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise SimulatedFailure("planned outage")

    with patch.object(owner, method, fail), pytest.raises(
        Exception, match="planned outage"
    ):
        yield


@contextmanager
def run_ahead(
    request: pytest.FixtureRequest, queries: Mapping[str, Query]
) -> Iterator[dict[tuple[str, str], Future]]:
    """Submit the queries for a module's selected tests and yield futures keyed by ``(name, folder)``.

    Small jobs spend most of their time in Spark planning and scheduling, so they run concurrently.
    """
    spark = request.getfixturevalue("spark")
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)

    def submit_query(name: str, folder: str) -> Future:
        data_dir = request.getfixturevalue(folder)
        return pool.submit(lambda: queries[name](spark, data_dir).toArrow())

    try:
        yield {(case["name"], case["folder"]): submit_query(**case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
