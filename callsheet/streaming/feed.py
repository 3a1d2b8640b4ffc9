"""Compute exact install feed counts despite redelivered messages and data arriving days late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from callsheet.functions.dates import hour_start, seconds_between
from callsheet.functions.expressions import named_columns
from callsheet.operators.staging import IS_COMPLETE_INSTALL, stage_reports
from callsheet.sources.scratch import store
from callsheet.sources.tables import AggregatingTable, Partitioning, StoredTable
from callsheet.streaming.job import StreamJob

LATE_AFTER_SECONDS = 600


class ReportDedupStore:
    """Deduplication state for reports, stored in files because it must never expire.

    Duplicates of a report share its `updated_at`, so a micro-batch is checked only against the
    partitions in its date range, and within those only against its own ID range.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path

    def register(self, reports_df: DataFrame, version: int) -> DataFrame:
        """Store and return a micro-batch's distinct reports, with `deliveries` and `is_new`."""
        incoming_df = reports_df.groupBy(*reports_df.columns).agg(
            *named_columns(deliveries="count(*)")
        )

        def build_entries(df: DataFrame, is_new_expr: str) -> DataFrame:
            return df.select(
                *incoming_df.columns,
                *named_columns(is_new=is_new_expr, day="to_date(updated_at)"),
            )

        all_new_df = build_entries(incoming_df, "true")
        partitioning = Partitioning("day", "report_id", all_new_df.schema)
        table = StoredTable(self._spark, self._path, partitioning)
        if not table.exists():
            return table.append(all_new_df, version)

        incoming_df = store(incoming_df)
        range_exprs = (
            f"struct(min({column}), max({column}))" for column in ("day", "report_id")
        )
        day_range, id_range = (
            build_entries(incoming_df, "true").selectExpr(*range_exprs).first()
        )
        seen_df = (
            table.read()
            .filter(
                col("is_new")
                & col("day").between(*day_range)
                & col("report_id").between(*id_range)
            )
            .join(incoming_df, "report_id", "left_semi")
            .selectExpr("report_id", "true AS was_seen")
        )
        flagged_df = incoming_df.join(seen_df, "report_id", "left")
        return table.append(build_entries(flagged_df, "was_seen IS NULL"), version)


class InstallIngest(StreamJob):
    """Maintain one row per install, with its report count and first and last report times."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = AggregatingTable(spark, f"{folder}/installs", self._per_install)
        self._ledger = ReportDedupStore(spark, f"{folder}/reports")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Filter to reports that have all required install fields."""
        return (
            stage_reports(stream_df)
            .filter(IS_COMPLETE_INSTALL)
            .drop("publisher_id", "received_at")
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Deduplicate the reports and merge the new ones into the per-install aggregates."""
        new_reports_df = self._ledger.register(batch_df, version).filter("is_new")
        metrics = named_columns(
            reports="1L", first_reported_at="updated_at", last_reported_at="updated_at"
        )
        self.table.merge(new_reports_df.select("*", *metrics), version)

    @staticmethod
    def _per_install(df: DataFrame) -> DataFrame:
        return df.groupBy("app_id", "mmp", "install_date").agg(
            *named_columns(
                reports="sum(reports)",
                first_reported_at="min(first_reported_at)",
                last_reported_at="max(last_reported_at)",
            )
        )


class FeedHealth(StreamJob):
    """Track redeliveries, unusable reports and delivery delay per event-time hour."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = AggregatingTable(spark, f"{folder}/hours", self._per_hour)
        self._ledger = ReportDedupStore(spark, f"{folder}/reports")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Select the report columns needed for the health metrics."""
        delay_expr = seconds_between("updated_at", "received_at")
        return stage_reports(stream_df).select(
            "report_id",
            "updated_at",
            *named_columns(is_usable=IS_COMPLETE_INSTALL, delay=delay_expr),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Count every delivery, but exclude duplicates from the report-level counts."""
        metrics = named_columns(
            hour_start=hour_start("updated_at"),
            reports="bigint(is_new)",
            unusable="bigint(is_new AND NOT is_usable)",
            late=f"bigint(is_new AND delay > {LATE_AFTER_SECONDS})",
            max_delay_seconds="bigint(floor(delay))",
        )
        reports_df = self._ledger.register(batch_df, version)
        self.table.merge(reports_df.select("deliveries", *metrics), version)

    @staticmethod
    def _per_hour(df: DataFrame) -> DataFrame:
        sums = {
            column: f"sum({column})"
            for column in ("deliveries", "reports", "unusable", "late")
        }
        aggregations = named_columns(**sums, max_delay_seconds="max(max_delay_seconds)")
        return df.groupBy("hour_start").agg(*aggregations)
