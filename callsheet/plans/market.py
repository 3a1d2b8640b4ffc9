"""The dependency graph of tables derived from the staged extracts."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import replace
from datetime import date
from functools import cache, cached_property, partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators import (
    contracts,
    duplicates,
    history,
    marts,
    matching,
    performance,
    rollup,
    scoring,
    signals,
)
from callsheet.operators.frames import nullify_columns, union_all
from callsheet.operators.skew import (
    BucketedDataset,
    HotKeys,
    find_hot_keys,
    transform_by_key,
)
from callsheet.operators.staging import STAGING_FUNCTIONS
from callsheet.params import DEFAULT_PARAMS, Params
from callsheet.session import run_concurrently
from callsheet.sources.inputs import read_table
from callsheet.sources.scratch import (
    materialize,
    new_scratch_path,
    store,
    store_bucketed,
)
from callsheet.sources.tables import StoredTable

# The CRM account columns required by sales motions, mismatch flags and the sync.
LINK_COLUMNS = (
    "publisher_id",
    "crm_id",
    "account_type",
    "possible_crm_id",
    "possible_account_type",
)


class BusinessTables(NamedTuple):
    """The golden table and the call list of one build."""

    golden_apps: DataFrame
    publisher_opportunities: DataFrame


class Market:
    """All tables derived from the five staged extracts, as of one date.

    Each table is planned lazily on first access, and Spark prunes unused columns. Tables with
    several downstream consumers are checkpointed.

    Args:
        staged: Returns the staged rows of the extract with the given name.

    Attributes:
        stored_crm: The materialized rows of `crm`, if this market was created by `stored`.
    """

    def __init__(
        self, staged: Callable[[str], DataFrame], params: Params = DEFAULT_PARAMS
    ) -> None:
        self.staged = cache(staged)
        self.params = params
        self.stored_crm: DataFrame | None = None
        self._by_publisher: BucketedDataset | None = None
        self._facts_as_of = params.as_of_date
        self._is_rollup_stored = False

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
    ) -> Self:
        """Create a market from the raw extracts at `<folder>/<extract>.parquet`."""
        return cls(
            lambda name: STAGING_FUNCTIONS[name](read_table(spark, folder, name)),
            params,
        )

    def as_of(self, as_of_date: date) -> Self:
        """Return this market as of another date, sharing the date-independent CRM links."""
        market = type(self)(self.staged, replace(self.params, as_of_date=as_of_date))
        for name in (
            "_hot_keys",
            "publisher_keys",
            "matches",
            "crm",
            "stored_crm",
            "links",
        ):
            if name in vars(self):
                setattr(market, name, getattr(self, name))
        return market

    def earlier(self, params: Params) -> Self:
        """Return this market with different parameters, as of the same or an earlier date.

        In addition to what `as_of` shares, reuses stored app facts and filters out later installs.
        """
        if params.as_of_date > self.params.as_of_date:
            raise ValueError(f"{params.as_of_date} is after {self.params.as_of_date}")
        market = self.as_of(params.as_of_date)
        market.params = params
        if self._by_publisher:
            market._use_app_facts(self._by_publisher, self._facts_as_of)
        return market

    def stored(self) -> Self:
        """Return a copy with staged extracts and CRM links materialized for reuse across dates."""
        spark = self.apps.sparkSession
        staged = run_concurrently(
            spark, *(partial(store, self.staged(name)) for name in STAGING_FUNCTIONS)
        )
        market = self.with_staged(**dict(zip(STAGING_FUNCTIONS, staged, strict=True)))
        crm_table = StoredTable(spark, new_scratch_path(spark, "crm"))
        market.crm = market.stored_crm = crm_table.replace(market.crm)
        return market

    def with_staged(self, **overrides: DataFrame) -> Self:
        """Return a market with the named extracts replaced by the given staged DataFrames."""
        return type(self)(
            lambda name: overrides[name] if name in overrides else self.staged(name),
            self.params,
        )

    def narrowed_to(self, apps: DataFrame) -> Self:
        """Return a market filtered to these staged apps, without sorting other apps' installs."""
        filtered_market = self.with_staged(app_identification=apps)
        filtered_market.timeline = self.timeline.join(apps, "app_id", "left_semi")
        filtered_market._hot_keys = self._hot_keys
        return filtered_market

    @property
    def apps(self) -> DataFrame:
        """The staged apps."""
        return self.staged("app_identification")

    @property
    def accounts(self) -> DataFrame:
        """The staged CRM records."""
        return self.staged("crm_accounts")

    @property
    def hot_publishers(self) -> HotKeys:
        """The publishers with too many apps for one task."""
        return self._hot_keys[0]

    @cached_property
    def timeline(self) -> DataFrame:
        """Deduplicated installs up to the as-of date, for both known and unknown apps."""
        return history.build_install_timeline(
            self.staged("sdk_installs"), self.params.as_of_date
        )

    @cached_property
    def app_installs(self) -> DataFrame:
        """The install timeline aggregated to one row per app."""
        installs = self.staged("sdk_installs")
        as_of_date = self.params.as_of_date

        def collect_installs(df: DataFrame) -> DataFrame:
            return history.app_installs(history.build_install_timeline(df, as_of_date))

        hot_apps = find_hot_keys(installs.filter("app_id IS NOT NULL"), "app_id")
        return transform_by_key(installs, ["app_id"], hot_apps, collect_installs)

    @cached_property
    def spans(self) -> DataFrame:
        """The periods during which known apps used each vendor."""
        return history.build_install_spans(self.timeline, self.apps)

    @cached_property
    def all_spans(self) -> DataFrame:
        """`spans` without the as-of date cutoff, for jobs that query other dates."""
        timeline = history.build_install_timeline(
            self.staged("sdk_installs"), as_of=None
        )
        return history.build_install_spans(timeline, self.apps)

    @cached_property
    def contract_periods(self) -> DataFrame:
        """Past and active contracts."""
        return contracts.contract_periods(self.spans)

    @cached_property
    def current_contracts(self) -> DataFrame:
        """The active contracts."""
        return contracts.current_contracts(self.contract_periods)

    @cached_property
    def switches(self) -> DataFrame:
        """The publisher, current and previous vendor, and last switch per known app with installs."""
        return self._switches_of_any_app.join(
            self.apps.select("app_id", "publisher_id"), "app_id"
        )

    @cached_property
    def renewals(self) -> DataFrame:
        """`switches` with each app's contract and its next renewal."""
        return contracts.app_renewals(
            self.switches, self.current_contracts, self.params, self.hot_publishers
        )

    @property
    def vendor_state(self) -> DataFrame:
        """`renewals` projected to the columns that the warehouse stores."""
        return self.renewals.selectExpr("app_id", *contracts.VENDOR_STATE_COLUMNS)

    @cached_property
    def app_totals(self) -> DataFrame:
        """Downloads, users and revenue per app."""
        return performance.app_totals(self.staged("app_performance"))

    @cached_property
    def publisher_totals(self) -> DataFrame:
        """App count, downloads, users and revenue per publisher."""
        return performance.publisher_totals(self.apps, self.app_totals)

    @cached_property
    def footprints(self) -> DataFrame:
        """Apps aggregated per publisher and current vendor."""
        apps = self.apps_with(self.app_totals, self._switches_of_any_app)
        return rollup.aggregate_vendor_usage(apps, self.params)

    @cached_property
    def rollup(self) -> DataFrame:
        """Product data aggregated per publisher, including its signal."""
        facts = rollup.build_publisher_rollup(
            self.footprints, self.current_contracts, self.params
        )
        return signals.with_signal(facts)

    @cached_property
    def publisher_keys(self) -> DataFrame:
        """The domain and name match keys of each publisher."""
        return store(matching.publisher_keys(self.apps))

    @cached_property
    def matches(self) -> DataFrame:
        """Matched account-publisher pairs."""
        return matching.account_matches(self.accounts, self.publisher_keys)

    @cached_property
    def crm(self) -> DataFrame:
        """Each publisher's merged CRM account."""
        match_keys = matching.publisher_keys(self.apps)
        return duplicates.publisher_crm(self.accounts, match_keys, self._hot_keys[1])

    @cached_property
    def links(self) -> DataFrame:
        """A materialized copy of `crm` with all columns except `LINK_COLUMNS` set to null."""
        return store(nullify_columns(self.crm, self.crm.drop(*LINK_COLUMNS).columns))

    @cached_property
    def publishers(self) -> DataFrame:
        """`rollup` joined with `crm`, plus the sales motion and the mismatch flag."""
        return signals.with_crm_status(self.rollup, self.crm)

    @cached_property
    def listed(self) -> DataFrame:
        """The signal and measures of the publishers on the call list."""
        opportunities = self.rollup.filter("signal IS NOT NULL")
        return materialize(
            opportunities.select("publisher_id", "signal", *performance.MEASURES)
        )

    @cached_property
    def scores(self) -> DataFrame:
        """`listed` with scores and ranks."""
        return scoring.publisher_scores(self.listed, self.params)

    def apps_with(self, *detail_dfs: DataFrame) -> DataFrame:
        """Left join the staged apps with DataFrames that have at most one row per app."""
        apps = self.apps
        for detail_df in detail_dfs:
            apps = apps.join(detail_df, "app_id", "left")
        return apps

    @cached_property
    def app_facts(self) -> DataFrame:
        """Every staged app with its category, per-platform performance and switches."""
        return self._app_facts_with(self._switches_of_any_app)

    def store_app_facts(self, blank: Collection[str] = ()) -> None:
        """Materialize the joined per-app sources, for jobs that need both apps and publishers.

        Apps and their installs are bucketed by publisher. Contracts, the rollup and the golden
        table then need no further shuffle of apps, except those of hot publishers.

        Args:
            blank: Columns of `app_facts` to set to null because the job never reads them.
        """
        facts = self._app_facts_with(self.app_installs)
        facts = performance.nullify_redundant_totals(
            nullify_columns(facts.drop("publisher_name_key"), blank)
        )
        bucketed_facts = BucketedDataset(facts, self.hot_publishers, spread_by="app_id")
        self._use_app_facts(bucketed_facts, self.params.as_of_date)

    def store_rollup(self) -> None:
        """Materialize `rollup`, for jobs that need both business tables.

        It is bucketed the same way as the stored apps, so joining the two needs no shuffle.
        """
        self.rollup = store_bucketed(self.rollup, "publisher_id")
        self._is_rollup_stored = True

    def golden_apps(
        self, publishers: DataFrame | None = None, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Build the golden table, optionally from a materialized copy of `publishers`."""
        return union_all(df for df, _ in self.golden_parts(publishers, hot_keys))

    def golden_parts(
        self, publishers: DataFrame | None = None, hot_keys: HotKeys | None = None
    ) -> list[tuple[DataFrame, HotKeys]]:
        """Build the golden table in parts with disjoint publishers, each paired with its hot keys.

        After `store_app_facts`, a part with no hot keys can be grouped or joined by publisher
        without a shuffle.
        """
        publishers = self.publishers if publishers is None else publishers
        hot_keys = hot_keys or self.hot_publishers
        if not self._by_publisher:
            return [
                (
                    marts.golden_apps(
                        self.app_facts, publishers, self.params, hot_keys
                    ),
                    hot_keys,
                )
            ]

        def build_part(apps: DataFrame, keys: HotKeys) -> DataFrame:
            part_publishers = (
                publishers.filter(keys.is_hot) if keys.pieces else publishers
            )
            apps_with_switches = history.with_switches(apps, self.params)
            return marts.golden_apps(
                apps_with_switches, part_publishers, self.params, keys
            )

        return [
            (build_part(apps, keys), keys) for apps, keys in self._stored_apps(hot_keys)
        ]

    def call_list(self, publishers: DataFrame | None = None) -> DataFrame:
        """Build the ranked call list, optionally from a materialized copy of `publishers`."""
        if publishers is None and self._is_rollup_stored:
            return marts.publisher_opportunities(
                self.publishers, self.params, self.scores
            )
        publishers = self.publishers if publishers is None else publishers
        return marts.publisher_opportunities(publishers, self.params)

    def business_tables(self) -> BusinessTables:
        """Build both business tables, computing the publishers only once.

        The duplicate ID lists can be very long and the sync never reads them, so they are not
        materialized and are computed only if selected.
        """
        publishers = materialize(self.publishers.drop("crm_duplicate_ids"))
        duplicate_ids = self.crm.select("publisher_id", "crm_duplicate_ids")
        golden = self.golden_apps(
            publishers.join(duplicate_ids, "publisher_id", "left")
        )
        return BusinessTables(golden, self.call_list(publishers))

    def sync_tables(self, *dates: date) -> list[BusinessTables]:
        """Build each date's business tables with all rows, populating only what a sync needs.

        `APP_ATTRIBUTE_COLUMNS` and account details are null. All dates share one set of CRM links.
        """
        spark = self.apps.sparkSession
        markets = [self.as_of(day) for day in dates]
        for market in markets:
            market._hot_keys = self._hot_keys

        def materialize_rollup(market: Market) -> DataFrame:
            market.store_app_facts(blank=marts.APP_ATTRIBUTE_COLUMNS)
            return store(market.rollup)

        def build_tables(market: Market, facts: DataFrame) -> BusinessTables:
            publishers = signals.with_crm_status(facts, links)
            return BusinessTables(
                market.golden_apps(publishers), market.call_list(publishers)
            )

        rollup_jobs = (partial(materialize_rollup, market) for market in markets)
        links, *rollups = run_concurrently(spark, lambda: self.links, *rollup_jobs)
        return run_concurrently(
            spark, *(partial(build_tables, *args) for args in zip(markets, rollups))
        )

    def _app_facts_with(self, vendors: DataFrame) -> DataFrame:
        platform_metrics = performance.pivot_by_platform(self.staged("app_performance"))
        return self.apps_with(self.staged("app_category"), platform_metrics, vendors)

    def _use_app_facts(self, bucketed_facts: BucketedDataset, as_of_date: date) -> None:
        self._by_publisher, self._facts_as_of = bucketed_facts, as_of_date
        self.rollup = union_all(
            self._rollup_of(apps) for apps, _ in self._stored_apps()
        )

    def _stored_apps(
        self, extra_hot_keys: HotKeys | None = None
    ) -> Iterator[tuple[DataFrame, HotKeys]]:
        cutoff = self.params.as_of_date
        for stored_facts, hot_keys in self._by_publisher.parts(extra_hot_keys):
            apps = performance.restore_redundant_totals(stored_facts)
            yield (
                history.filter_installs_as_of(apps, cutoff)
                if cutoff < self._facts_as_of
                else apps
            ), hot_keys

    def _rollup_of(self, apps: DataFrame) -> DataFrame:
        """Build the rollup for a subset of publishers from the stored facts of all their apps."""
        spans = history.build_install_spans(history.explode_installs(apps))
        active_contracts = contracts.current_contracts(
            contracts.contract_periods(spans)
        )
        vendor_usage = rollup.aggregate_vendor_usage(
            history.with_switches(apps, self.params), self.params
        )
        return signals.with_signal(
            rollup.build_publisher_rollup(vendor_usage, active_contracts, self.params)
        )

    @cached_property
    def _hot_keys(self) -> tuple[HotKeys, HotKeys]:
        return matching.find_hot_app_keys(self.apps)

    @cached_property
    def _switches_of_any_app(self) -> DataFrame:
        return history.app_switches(self.timeline, self.params)
