"""Predefined streaming queries. Each takes a session and the folder of input tables.

Each runs a job on all available data in a new scratch folder and returns its output table.
"""

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators.performance import MEASURES
from callsheet.params import FOLLOW_UP_DATE
from callsheet.plans.market import Market
from callsheet.session import estimate_size_bytes
from callsheet.sources.inputs import read_table, stream_table
from callsheet.sources.scratch import new_scratch_path
from callsheet.streaming.accounts import AccountLinks
from callsheet.streaming.feed import FeedHealth, InstallIngest
from callsheet.streaming.files import PerformanceFileIngest
from callsheet.streaming.vendors import CurrentVendor, HomeLossAlerts, RolloutWaves


def stream_install_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's deduplicated installs, including late arrivals."""
    job = InstallIngest(spark, new_scratch_path(spark, "install-ingest"))
    return job.catch_up(stream_table(spark, folder, "sdk_install_feed"))


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly feed metrics: redeliveries, invalid reports and latency."""
    job = FeedHealth(spark, new_scratch_path(spark, "feed-health"))
    return job.catch_up(stream_table(spark, folder, "sdk_install_feed"))


def stream_current_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Return each app's current and previous vendor from the install history plus the feed."""
    history = Market.from_parquet(spark, folder).staged("sdk_installs")
    job = CurrentVendor(
        spark, new_scratch_path(spark, "current-vendor"), history, FOLLOW_UP_DATE
    )
    return job.catch_up(stream_table(spark, folder, "sdk_install_feed"))


def stream_home_loss_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return an alert for each competitor install on the batch build's home-vendor apps."""
    market = Market.from_parquet(spark, folder)
    job = HomeLossAlerts(spark, new_scratch_path(spark, "home-loss-alerts"), market)
    return job.catch_up(stream_table(spark, folder, "sdk_install_feed"))


def stream_rollout_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Return the waves in which a publisher rolled out one vendor to multiple apps."""
    feed_bytes = estimate_size_bytes(read_table(spark, folder, "sdk_install_feed"))
    job = RolloutWaves(spark, new_scratch_path(spark, "rollout-waves"), feed_bytes)
    return job.catch_up(stream_table(spark, folder, "sdk_install_feed"))


def stream_account_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the account-to-publisher links after applying all CRM changes."""
    market = Market.from_parquet(spark, folder)
    job = AccountLinks(spark, new_scratch_path(spark, "account-links"), market)
    return job.catch_up(stream_table(spark, folder, "crm_account_changes"))


def stream_performance_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest metrics per app and platform from the valid performance files."""
    job = PerformanceFileIngest(spark, new_scratch_path(spark, "performance-files"))
    metrics = job.catch_up(stream_table(spark, folder, "source_files"))
    return metrics.select("app_id", "system", *MEASURES, "file_id")
