"""Predefined queries over delivered files. Each takes a session and the folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from callsheet.sources import deliveries
from callsheet.sources.inputs import read_table
from callsheet.sources.scratch import new_scratch_path
from callsheet.sources.tables import StoredTable


def read_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return every required field of the delivered files as a string, resolved by header name."""
    return deliveries.read_fields(read_table(spark, folder, "source_files"))


def source_file_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return every validation error in the delivered files, with its file, line and column."""
    return deliveries.find_validation_errors(read_table(spark, folder, "source_files"))


def validate_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the error report and return the validation status of each delivered file."""
    errors_table = StoredTable(spark, new_scratch_path(spark, "file-faults"))
    errors_df = errors_table.replace(source_file_faults(spark, folder))
    return deliveries.validate_files(
        read_table(spark, folder, "source_files"), errors_df
    )
