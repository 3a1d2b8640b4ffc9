"""Streaming jobs that track vendor changes from install reports between batch builds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.skew import salted_join
from callsheet.operators.staging import INSTALL_KEY, IS_COMPLETE_INSTALL, stage_reports
from callsheet.plans.market import Market
from callsheet.session import estimate_size_bytes
from callsheet.sources.scratch import store
from callsheet.sources.tables import KeyedTable, Partitioning, StoredTable
from callsheet.streaming.buckets import HashBucketing
from callsheet.streaming.job import StreamJob

# Maximum gap in days between consecutive installs of a vendor within one rollout wave.
WAVE_GAP_DAYS = 45

_ADOPTION_SCHEMA = (
    "publisher_id STRING, mmp STRING, app_id STRING, dates ARRAY<DATE>, bucket INT"
)


class CurrentVendor(StreamJob):
    """Track each app's current and previous vendor by install date, regardless of arrival order.

    The streaming state holds the distinct installs reported for each app, at most one per vendor
    and day. The history stays on disk, bucketed and sorted by app with a bucket count based on its
    size, so a small micro-batch reads only the row groups that contain its apps.

    Args:
        history: The staged installs for the initial load. They are persisted on the first run.
        cutoff_date: Installs after this date are treated as invalid and dropped.
    """

    is_stateful = True

    def __init__(
        self, spark: SparkSession, folder: str, history: DataFrame, cutoff_date: date
    ) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/current_vendor", ["app_id"])
        self._horizon = cutoff_date
        self.buckets = HashBucketing(
            spark, folder, "app_id", estimate_size_bytes(history)
        )
        history_by_app = self.buckets.assign(self._per_app(history))
        partitioning = Partitioning("bucket", "app_id", history_by_app.schema)
        self._history = StoredTable(spark, f"{folder}/history", partitioning)
        if not self.table.exists():
            self.table.replace(self._vendors(self._history.replace(history_by_app)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit all installs reported so far for every app in a micro-batch."""
        return self._per_app(stage_reports(stream))

    def apply(self, batch: DataFrame, version: int) -> None:
        """Merge the batch with its apps' install history and upsert their vendors."""
        pruned_history = self._history.read().filter(self.buckets.may_hold(batch))
        history = pruned_history.join(batch, "app_id", "left_semi")
        joined = batch.join(
            history.withColumnRenamed("installs", "earlier"), "app_id", "left"
        )
        installs = named_columns(
            installs="sort_array(array_union(installs, coalesce(earlier, array())))"
        )
        self.table.upsert(
            self._vendors(joined.select("app_id", *installs)), version=version
        )

    def _per_app(self, installs: DataFrame) -> DataFrame:
        newest_first = "struct(-unix_date(install_date) AS age, mmp, install_date)"
        return (
            installs.filter(
                f"{IS_COMPLETE_INSTALL} AND install_date <= {sql_literal(self._horizon)}"
            )
            .groupBy("app_id")
            .agg(*named_columns(installs=f"sort_array(collect_set({newest_first}))"))
        )

    @staticmethod
    def _vendors(apps: DataFrame) -> DataFrame:
        return apps.selectExpr(
            "app_id",
            "installs[0].mmp AS current_mmp",
            "installs[0].install_date AS current_mmp_install_date",
            "get(installs, 1).mmp AS previous_mmp",
            "get(installs, 1).install_date AS previous_mmp_install_date",
            "bigint(size(installs)) AS install_count",
        )


class HomeLossAlerts(StreamJob):
    """Record one alert for the account owner per competitor install on a home-vendor app.

    Args:
        market: Provides the apps on the home vendor and their account owners. This list is
            snapshotted on the first run and stays fixed for the life of the job.
    """

    def __init__(self, spark: SparkSession, folder: str, market: Market) -> None:
        super().__init__(spark, folder)
        self.table = StoredTable(spark, f"{folder}/alerts")
        self._home_vendor = market.params.home_vendor
        self._watched = StoredTable(spark, f"{folder}/watched_apps")
        if not self._watched.exists():
            home_apps = market.switches.filter("is_on_home").selectExpr(
                "app_id", "current_mmp_install_date AS home_since", "publisher_id"
            )
            owners = market.crm.select(
                "publisher_id", "crm_id", "account_owner", "active_arr"
            )
            watched_apps = salted_join(
                home_apps,
                owners,
                ["publisher_id"],
                spread_by="app_id",
                hot=market.hot_publishers,
            )
            self._watched.replace(
                watched_apps.select("app_id", "home_since", *owners.columns)
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Filter the reports to competitor installs."""
        is_competitor = (
            f"{IS_COMPLETE_INSTALL} AND mmp <> {sql_literal(self._home_vendor)}"
        )
        return stage_reports(stream).filter(is_competitor).select(*INSTALL_KEY)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Append the losses that are not already in the alerts table."""
        competitor_installs = batch.distinct().join(self._watched.read(), "app_id")
        losses = store(competitor_installs.filter("install_date > home_since"))
        self.table.append(self.table.lacking(losses, INSTALL_KEY), version)


class RolloutWaves(StreamJob):
    """Detect bursts of installs of one vendor across a publisher's apps, a sign of a new contract.

    The streaming state is keyed at app level, so no entry grows with a publisher's app count.
    Adoptions are bucketed and sorted by publisher, so a micro-batch reads only matching buckets.

    Args:
        expected_bytes: Expected eventual size of the adoptions table. It sets the bucket count
            on the first run.
    """

    is_stateful = True

    def __init__(
        self, spark: SparkSession, folder: str, expected_bytes: int = 2**31
    ) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/waves", ["publisher_id", "mmp"])
        self.buckets = HashBucketing(spark, folder, "publisher_id", expected_bytes)
        partitioning = Partitioning(
            "bucket", "publisher_id", StructType.fromDDL(_ADOPTION_SCHEMA)
        )
        self._adoptions = KeyedTable(
            spark,
            f"{folder}/adoptions",
            [*self.table.keys, "app_id", "bucket"],
            partitioning,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Emit all install dates seen so far per publisher, vendor and app in a micro-batch."""
        valid_reports = stage_reports(stream).filter(
            f"{IS_COMPLETE_INSTALL} AND publisher_id IS NOT NULL"
        )
        dates = named_columns(dates="sort_array(collect_set(install_date))")
        return valid_reports.groupBy(*self.table.keys, "app_id").agg(*dates)

    def apply(self, batch: DataFrame, version: int) -> None:
        """Recompute all waves per affected publisher and vendor, as one install can merge two."""
        self._adoptions.upsert(self.buckets.assign(batch), version=version)
        affected_keys = store(batch.select(*self.table.keys).distinct())
        pruned_adoptions = self._adoptions.read().filter(
            self.buckets.may_hold(affected_keys)
        )
        adoptions = salted_join(
            pruned_adoptions,
            affected_keys,
            self.table.keys,
            "left_semi",
            spread_by="app_id",
        )
        self.table.upsert(detect_rollout_waves(adoptions), version=version)


def detect_rollout_waves(
    adoptions: DataFrame, gap_days: int = WAVE_GAP_DAYS
) -> DataFrame:
    """Sessionize installs into waves per publisher and vendor, keeping waves with multiple apps.

    Installs are pre-aggregated by install date and the same app's previous install date. An install
    adds an app to its wave unless the previous date is in the same wave. This gives an exact
    distinct app count without passing app-level rows through a window.

    Args:
        adoptions: The sorted, distinct install `dates` of each publisher, vendor and app.
    """
    window_spec = "OVER (PARTITION BY publisher_id, mmp ORDER BY day)"
    is_same_wave = f"datediff(day, lag(day) {window_spec}) <= {gap_days}"
    return (
        adoptions.selectExpr("*", "posexplode(dates) AS (at, day)")
        .groupBy(
            "publisher_id",
            "mmp",
            "day",
            *named_columns(day_before="get(dates, at - 1)"),
        )
        .agg(*named_columns(installs="count(*)"))
        .selectExpr("*", f"IF({is_same_wave}, NULL, day) AS opens_on")
        .selectExpr("*", f"max(opens_on) {window_spec} AS wave_start")
        .groupBy("publisher_id", "mmp", "wave_start")
        .agg(
            *named_columns(
                wave_end="max(day)",
                apps="sum(IF(day_before >= wave_start, 0, installs))",
            )
        )
        .filter("apps > 1")
    )
