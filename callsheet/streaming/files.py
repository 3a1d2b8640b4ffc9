"""Streaming ingestion of app performance files."""

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.performance import MEASURES
from callsheet.operators.staging import stage_performance
from callsheet.sources import deliveries
from callsheet.sources.tables import AggregatingTable, StoredTable
from callsheet.streaming.job import StreamJob

_SOURCE = "app_performance"
_PROVENANCE_COLUMNS = ("delivered_at", "file_id", "line_no")

IS_PERFORMANCE_FILE = f"source_name = {sql_literal(_SOURCE)}"


class PerformanceFileIngest(StreamJob):
    """Maintain the most recently delivered metrics for each app and platform.

    Each row records its delivery time, source file and line number, so a late-arriving file cannot
    overwrite a newer delivery.

    Attributes:
        rejected: Files quarantined in full, with their status and raw text.
        faults: The validation errors in those files, by line and column.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = AggregatingTable(spark, f"{folder}/performance", newest_figures)
        self.rejected = StoredTable(spark, f"{folder}/rejected_files")
        self.faults = StoredTable(spark, f"{folder}/faults")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter the stream to performance files."""
        return stream_df.filter(IS_PERFORMANCE_FILE)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Validate the files, quarantine the invalid ones, and upsert the records from the rest."""
        errors_df = self.faults.append(
            deliveries.find_validation_errors(batch_df), version
        )
        rejected_df = deliveries.summarize_rejected_files(errors_df).select(
            "file_id", "status"
        )
        self.rejected.append(batch_df.join(rejected_df, "file_id"), version)
        self.table.merge(
            stage_performance_files(batch_df.join(rejected_df, "file_id", "left_anti")),
            version,
        )


def stage_performance_files(files_df: DataFrame) -> DataFrame:
    """Stage records from valid performance files, with delivery time, file ID and line number."""
    staged_df = stage_performance(
        deliveries.read_records(files_df, _SOURCE), keep=_PROVENANCE_COLUMNS
    )
    return staged_df.filter("app_id IS NOT NULL AND system IS NOT NULL")


def newest_figures(figures: DataFrame) -> DataFrame:
    """Return the most recently delivered metrics for each app and platform."""
    latest_agg = named_columns(
        newest=f"max(struct({', '.join(_PROVENANCE_COLUMNS + MEASURES)}))"
    )
    return (
        figures.groupBy("app_id", "system")
        .agg(*latest_agg)
        .select("app_id", "system", "newest.*")
    )
