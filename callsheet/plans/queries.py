"""Predefined queries for the warehouse, its tables and its intermediate transformations.

Each query takes a SparkSession and the input table directory, and uses the default parameters.
Queries that persist data write to a new scratch directory and return the data read back from it.
"""

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators import (
    contracts,
    duplicates,
    history,
    marts,
    performance,
    rollup,
    staging,
)
from callsheet.operators.scoring import SCORE_COLUMNS
from callsheet.params import DEFAULT_PARAMS, FOLLOW_UP_DATE, Params
from callsheet.plans.market import Market
from callsheet.plans.refresh import INCREMENTAL_SOURCES, refresh_warehouse
from callsheet.plans.snapshots import CallListHistory
from callsheet.plans.warehouse import STAGED_TABLES, TABLE_NAMES, Warehouse
from callsheet.session import run_concurrently
from callsheet.sources.inputs import read_table
from callsheet.sources.scratch import new_scratch_path
from callsheet.sources.tables import KeyedTable, StoredTable

# The extracts cover all data through the default as-of date; the incremental feeds start after it.
EXTRACTED_AT = datetime(2026, 9, 15)


def stage_apps(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned apps with their publisher's domain and name keys."""
    return staging.stage_apps(read_table(spark, folder, "app_identification"))


def stage_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned app categories."""
    return staging.stage_categories(read_table(spark, folder, "app_category"))


def stage_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned and typed downloads, users and revenue per app and platform."""
    return staging.stage_performance(read_table(spark, folder, "app_performance"))


def stage_installs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleaned and typed install history."""
    return staging.stage_installs(read_table(spark, folder, "sdk_installs"))


def stage_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned and typed CRM records with their domain and name match keys."""
    return staging.stage_accounts(read_table(spark, folder, "crm_accounts"))


def normalize_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize CRM websites and app publisher domains into domain keys."""
    domains_df = _union_accounts_and_apps(spark, folder, "website", "publisher_domain")
    return staging.normalize_domains(domains_df, "value").drop("value")


def normalize_company_names(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize CRM account names and app publisher names into name keys."""
    names_df = _union_accounts_and_apps(spark, folder, "account_name", "publisher_name")
    return staging.normalize_company_names(names_df, "value").drop("value")


def installs_as_of(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return installs up to the as-of date, ranked within each app from newest to oldest."""
    installs_df = history.explode_duplicates(
        Market.from_parquet(spark, folder, params).timeline
    )
    return installs_df.select(
        "app_id", "recency_rank", "mmp", "install_date", "mmp_count"
    )


def app_switches(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each app's current and previous vendor, vendor history and recent-switch flag."""
    return Market.from_parquet(spark, folder, params).switches.drop("publisher_id")


def install_spans(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the date range of each install, ending at the app's next install."""
    spans_df = history.explode_duplicates(
        Market.from_parquet(spark, folder, params).spans
    )
    return spans_df.select(
        "app_id", "recency_rank", "publisher_id", "mmp", "span_start", "span_end"
    )


def contract_periods(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each continuous period, past or active, in which a publisher had an app on a vendor."""
    return Market.from_parquet(spark, folder, params).contract_periods


def current_contracts(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each active contract with its app count and next renewal."""
    market = Market.from_parquet(spark, folder, params)
    return contracts.with_renewal(market.current_contracts, params)


def app_renewals(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each app's contract, next renewal date and renewal window status."""
    return Market.from_parquet(spark, folder, params).renewals.selectExpr(
        "app_id",
        "publisher_id",
        "current_mmp AS mmp",
        "contract_start_date",
        "next_renewal_date",
        "days_to_renewal",
        "is_in_renewal_window",
        "renewal_window_opens",
    )


def app_vendor_state(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each app's vendor, latest switch and contract renewal."""
    return Market.from_parquet(spark, folder, params).vendor_state


def publisher_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the domain and name keys used to match CRM accounts to each publisher."""
    return Market.from_parquet(spark, folder).publisher_keys.filter(
        "match_key IS NOT NULL"
    )


def account_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match CRM accounts to publishers by domain, by name, or as a probable parent company."""
    return Market.from_parquet(spark, folder).matches


def rank_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each publisher's CRM records, with the most likely canonical record first."""
    market = Market.from_parquet(spark, folder)
    return duplicates.rank_duplicate_accounts(market.matches, market.accounts)


def publisher_crm(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher with its CRM account, merging duplicates field by field."""
    return Market.from_parquet(spark, folder).crm


def platform_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot performance metrics to one row per app, with total, iOS and Android columns."""
    return performance.pivot_by_platform(stage_performance(spark, folder))


def vendor_share(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each publisher's downloads and apps, broken down by current vendor."""
    return rollup.compute_vendor_share(
        Market.from_parquet(spark, folder, params).footprints
    )


def publisher_main_vendor(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each publisher's main vendor by downloads and its full vendor mix."""
    return rollup.get_main_vendor(Market.from_parquet(spark, folder, params).footprints)


def latest_switch(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the latest vendor switch for each publisher that switched recently."""
    return rollup.get_latest_switch(
        Market.from_parquet(spark, folder, params).footprints
    )


def publisher_rollup(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each publisher's size, switch and renewal counts, and next renewal dates."""
    return Market.from_parquet(spark, folder, params).rollup.selectExpr(
        *rollup.ROLLUP_COLUMNS
    )


def allocate_arr(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate publisher ARR to its primary app for summing; repeat it on all apps for filtering."""
    market = Market.from_parquet(spark, folder)
    primary_apps_df = rollup.get_primary_apps(market.apps, market.app_totals)
    publishers_df = primary_apps_df.join(market.crm, "publisher_id")
    return marts.allocate_arr(market.apps, publishers_df).select(
        "app_id",
        "publisher_id",
        "is_publisher_primary_row",
        "publisher_active_arr",
        "publisher_arr_repeated",
    )


def crm_sdk_mismatch(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Classify any mismatch between each publisher's CRM status and its use of the home SDK."""
    publishers_df = Market.from_parquet(spark, folder, params).publishers
    return publishers_df.select("publisher_id", "crm_type", "crm_sdk_mismatch")


def publisher_signals(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return each publisher's product signal and the sales motion derived from its CRM status."""
    return Market.from_parquet(spark, folder, params).publishers.select(
        "publisher_id",
        "signal",
        "sales_motion",
        "is_recent_switcher",
        "is_approaching_renewal",
    )


def publisher_scores(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Return the exact percentiles, score and rank of each publisher with a signal."""
    return Market.from_parquet(spark, folder, params).scores.select(
        "publisher_id", *SCORE_COLUMNS
    )


def golden_apps(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Stage and validate the five sources, then write and return each app's golden record."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "golden-apps"))
    tables = (*STAGED_TABLES, "int_publisher_crm", "golden_apps")
    warehouse.build(Market.from_parquet(spark, folder, params), tables)
    return warehouse.read("golden_apps")


def publisher_opportunities(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Write the call list: publishers with a recent switch or upcoming renewal, ranked by size."""
    table = StoredTable(spark, new_scratch_path(spark, "call-list"))
    return table.replace(Market.from_parquet(spark, folder, params).call_list())


def call_list_snapshots(
    spark: SparkSession,
    folder: str,
    last: date = DEFAULT_PARAMS.as_of_date,
    days: int = 7,
) -> DataFrame:
    """Backfill a history table with `days` daily call list snapshots, ending on `last`."""
    start_date = last - timedelta(days - 1)
    snapshots = CallListHistory(spark, new_scratch_path(spark, "call-list-history"))
    snapshots.backfill(Market.from_parquet(spark, folder), start_date, last)
    return snapshots.read(start_date, last)


def warehouse_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build a warehouse, load the incremental feeds and files, and return changed business rows."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.build(Market.from_parquet(spark, folder).as_of(FOLLOW_UP_DATE))
    incremental_dfs = (read_table(spark, folder, name) for name in INCREMENTAL_SOURCES)
    return refresh_warehouse(warehouse, *incremental_dfs, extracted_at=EXTRACTED_AT)


def build_scratch_warehouse(
    spark: SparkSession, market: Market, tables: Collection[str] = TABLE_NAMES
) -> Warehouse:
    """Build a scratch warehouse for checks and metrics, which don't need the duplicate ID lists."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.build(market, tables, duplicate_ids=False)
    return warehouse


def _union_accounts_and_apps(
    spark: SparkSession, folder: str, of_account: str, of_app: str
) -> DataFrame:
    accounts_df = read_table(spark, folder, "crm_accounts").selectExpr(
        "'account' AS side", "crm_id AS record_id", f"{of_account} AS value"
    )
    apps_df = read_table(spark, folder, "app_identification").selectExpr(
        "'app' AS side", "app_id AS record_id", f"{of_app} AS value"
    )
    return accounts_df.unionByName(apps_df)
