"""Batch and streaming readers for Parquet landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger.sources.filesystem import Location


def read_parquet_folder(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read Parquet files recursively, returning an empty DataFrame if there are none."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(_ensure_folder_exists(spark, directory))


def watch_parquet_folder(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from a directory recursively, regardless of file age."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return reader.parquet(_ensure_folder_exists(spark, directory))


def _ensure_folder_exists(spark: SparkSession, directory: str) -> str:
    location = Location(spark, directory)
    if not location.exists():
        location.make_folder()
    return directory
