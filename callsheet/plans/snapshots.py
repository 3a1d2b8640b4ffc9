"""Daily snapshots of the call list, for judging signals later by what became of them."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.dates import date_range
from callsheet.functions.expressions import sql_literal, sql_literals
from callsheet.operators.performance import MEASURES
from callsheet.operators.scoring import publisher_scores
from callsheet.operators.signal_history import compute_signals_as_of
from callsheet.operators.signals import sales_motion
from callsheet.plans.market import Market
from callsheet.session import run_concurrently
from callsheet.sources.scratch import materialize, store
from callsheet.sources.tables import StoredTable

SNAPSHOT_COLUMNS = (
    "as_of_date",
    "publisher_id",
    "rank",
    "signal",
    "sales_motion",
    "performance_score",
    "next_renewal_date",
)

# Dates that share one pass over the install history, and so the most that a stop can lose.
DATES_PER_BATCH = 31


class CallListHistory:
    """A history table with one independently replaced partition per date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def read(self, first: date, last: date) -> DataFrame:
        """The stored snapshots of a range of dates, both ends included."""
        partitions = map(self._partition, date_range(first, last))
        folders = [folder for partition in partitions for folder in partition.folders()]
        if not folders:
            raise FileNotFoundError(
                f"no snapshot from {first} to {last} in {self.folder}"
            )
        return self.spark.read.parquet(*folders)

    def backfill(
        self, market: Market, first: date, last: date, redo: bool = False
    ) -> list[date]:
        """Store the snapshots that a range of dates still lacks, and return those dates.

        With `redo`, every date in the range is replaced. Dates outside it are never touched.
        """
        days = [
            day
            for day in date_range(first, last)
            if redo or not self._partition(day).exists()
        ]
        if days:
            market = market.as_of(last)
            profiles = materialize(_build_static_profiles(market))
            for step in batched(days, DATES_PER_BATCH):
                # Stored in date order, so that each date's write reads only its own row groups.
                in_order = _build_daily_call_lists(
                    market, profiles, step
                ).sortWithinPartitions("as_of_date")
                lists = store(in_order)
                run_concurrently(
                    self.spark, *(partial(self._store, lists, day) for day in step)
                )
        return days

    def _partition(self, day: date) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{day.isoformat()}")

    def _store(self, lists: DataFrame, day: date) -> None:
        self._partition(day).replace(lists.filter(f"as_of_date = {sql_literal(day)}"))


def _build_static_profiles(market: Market) -> DataFrame:
    """Performance and CRM data have no history, so they are the same on every date."""
    motion = sales_motion("possible_crm_id IS NOT NULL")
    return market.publisher_totals.join(market.crm, "publisher_id").selectExpr(
        "publisher_id", *MEASURES, f"{motion} AS sales_motion"
    )


def _build_daily_call_lists(
    market: Market, profiles: DataFrame, days: Sequence[date]
) -> DataFrame:
    moments = profiles.selectExpr(
        "publisher_id", f"explode(array({sql_literals(days)})) AS as_of_date"
    )
    signals = compute_signals_as_of(moments, market.spans, market.apps, market.params)
    listed = materialize(
        signals.filter("signal IS NOT NULL")
        .select("as_of_date", "publisher_id", "signal", "next_renewal_date")
        .join(profiles, "publisher_id")
    )
    scores = publisher_scores(listed, market.params, within=["as_of_date"])
    return scores.select(*SNAPSHOT_COLUMNS)
