"""Readers for input tables at `<folder>/<name>.parquet`, each a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from callsheet.sources.files import escape_glob
from callsheet.sources.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        escape_glob(f"{folder}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, folder: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read an input table as a streaming file source.

    A backlog is processed in micro-batches of about `bytes_per_batch`, each with at least one file.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    # The file source treats a plain path as a directory; a glob can also match a single file.
    pattern = f"{escape_glob(folder)}/{{{name}.parquet}}"
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(pattern)
