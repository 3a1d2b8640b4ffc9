"""Report entry points. Each takes a SparkSession and the directory of input tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from callsheet.operators.past_crm import build_daily_versions
from callsheet.operators.reviews import reviewed_crm
from callsheet.operators.staging import stage_deals, stage_reports, stage_reviews
from callsheet.params import DEFAULT_PARAMS, FOLLOW_UP_DATE, Params
from callsheet.plans.market import Market
from callsheet.plans.queries import build_scratch_warehouse
from callsheet.reports import (
    backtests,
    changes,
    crm_hygiene,
    estimates,
    revenue,
    routing,
    rule_checks,
    sales,
    vendor_trends,
)
from callsheet.session import run_concurrently
from callsheet.sources.inputs import read_table
from callsheet.sync.history import build_daily_payloads


def publisher_profile(
    spark: SparkSession, folder: str, name: str | None = None
) -> DataFrame:
    """Summarize the golden table for the named publisher, or for all publishers by default."""
    return revenue.get_publisher_profile(
        Market.from_parquet(spark, folder).golden_apps(), name
    )


def arr_by_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ARR overall and by territory, owner and account type."""
    return revenue.aggregate_arr_by_dimension(Market.from_parquet(spark, folder).crm)


def arr_under_app_filter(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate the ARR of publishers with an app matching each vendor, category and platform."""
    market = Market.from_parquet(spark, folder, params)
    return revenue.aggregate_arr_by_app_attribute(
        market.golden_apps(), market.staged("app_performance")
    )


def call_list_changes(
    spark: SparkSession,
    folder: str,
    old: date = DEFAULT_PARAMS.as_of_date,
    new: date = FOLLOW_UP_DATE,
) -> DataFrame:
    """Report call list additions, removals, and signal or rank changes between two dates."""
    market = Market.from_parquet(spark, folder)
    call_lists = run_concurrently(
        spark, lambda: market.as_of(old).scores, lambda: market.as_of(new).scores
    )
    return sales.diff_call_lists(*call_lists)


def call_list_routing(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Route the call list into work queues, proposing reps for rows without an owner."""
    tables = ("publisher_opportunities", "int_publisher_crm")
    warehouse = build_scratch_warehouse(
        spark, Market.from_parquet(spark, folder, params), tables
    )
    return routing.route_call_list(*map(warehouse.read, tables))


def signal_motion_summary(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Summarize call list size, ARR and unowned rows by signal and sales motion."""
    listed_df = Market.from_parquet(spark, folder, params).publishers.filter(
        "signal IS NOT NULL"
    )
    return sales.summarize_by_signal_and_motion(
        listed_df.selectExpr("*", "active_arr AS publisher_active_arr")
    )


def prospecting_list(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """List publishers that have no CRM account, with their size, vendor and signal."""
    return sales.build_prospecting_list(
        Market.from_parquet(spark, folder, params).publishers
    )


def crm_cleanup_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the CRM records that revenue operations should confirm, correct, merge or assign."""
    market = Market.from_parquet(spark, folder)
    return crm_hygiene.build_cleanup_list(
        market.accounts, market.publisher_keys, market.crm
    )


def near_miss_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Find unmatched accounts whose website is one typo away from a publisher's domain."""
    market = Market.from_parquet(spark, folder)
    return crm_hygiene.find_near_miss_domains(
        market.accounts, market.publisher_keys, market.crm
    )


def match_tier_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the precision of each match tier against manual reviews."""
    reviews_df = stage_reviews(read_table(spark, folder, "match_reviews"))
    market = Market.from_parquet(spark, folder)
    return crm_hygiene.compute_match_tier_precision(
        reviews_df, market.accounts, market.publisher_keys, market.crm
    )


def apply_match_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's account, ARR and sales motion before and after manual reviews."""
    reviews_df = stage_reviews(read_table(spark, folder, "match_reviews"))
    market = Market.from_parquet(spark, folder)
    return reviewed_crm(reviews_df, market.accounts, market.publisher_keys, market.crm)


def company_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts and publishers into connected components by shared domain or name."""
    market = Market.from_parquet(spark, folder)
    return crm_hygiene.cluster_companies(market.accounts, market.publisher_keys)


def deals_with_crm_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Join each deal to its account's type, ARR and owner as of the deal's open date."""
    return changes.join_deals_to_crm(
        read_table(spark, folder, "crm_deals"), *_load_crm_history(spark, folder)
    )


def arr_monthly_bridge(
    spark: SparkSession,
    folder: str,
    today: date = DEFAULT_PARAMS.as_of_date,
    months: int = 11,
) -> DataFrame:
    """Break down the change in total ARR for each of the last `months` complete months."""
    month_ends = [today.replace(day=1) - timedelta(1)]
    for _ in range(months):
        month_ends.append(month_ends[-1].replace(day=1) - timedelta(1))
    return changes.build_arr_bridge(*_load_crm_history(spark, folder), month_ends)


def sync_field_churn(
    spark: SparkSession,
    folder: str,
    last: date = DEFAULT_PARAMS.as_of_date,
    days: int = 7,
) -> DataFrame:
    """Report which fields trigger daily sync resends, and how often each is the sole cause."""
    first = last - timedelta(days - 1)
    payloads = build_daily_payloads(Market.from_parquet(spark, folder), first, last)
    return changes.compute_field_churn(payloads, first, last)


def ranking_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare call list ranks by revenue only, volume only and three equally weighted measures."""
    return rule_checks.compare_ranking_rules(Market.from_parquet(spark, folder).listed)


def main_vendor_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether alternative rules would select a different main vendor for a publisher."""
    return rule_checks.compare_main_vendor_rules(
        Market.from_parquet(spark, folder).footprints
    )


def renewal_rule_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Find signals that differ between publisher-level and app-level contracts."""
    market = Market.from_parquet(spark, folder)
    return rule_checks.compare_renewal_rules(
        market.rollup, market.switches, market.params
    )


def metric_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between publisher downloads, users and revenue."""
    return rule_checks.compute_metric_correlation(
        Market.from_parquet(spark, folder).publisher_totals
    )


def rollout_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the spread of dates on which a publisher's apps adopted the same vendor."""
    return rule_checks.compute_rollout_spread(
        Market.from_parquet(spark, folder).switches
    )


def signal_conversion(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Measure conversion to won deals by signal."""
    market = Market.from_parquet(spark, folder, params)
    return backtests.compute_signal_conversion(market, _load_deals(spark, folder))


def motion_conversion(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Measure conversion to won deals by signal and sales motion, using their pre-deal values."""
    market = Market.from_parquet(spark, folder, params)
    return backtests.compute_motion_conversion(
        market, _load_deals(spark, folder), _load_account_versions(spark, folder)
    )


def threshold_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how the renewal window and the recent-switch threshold affect the call list."""
    return backtests.compute_threshold_sensitivity(Market.from_parquet(spark, folder))


def threshold_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest how well each pair of thresholds predicts won deals."""
    return backtests.backtest_thresholds(
        Market.from_parquet(spark, folder), _load_deals(spark, folder)
    )


def tune_ranking_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Find the volume weight whose score best separates won deals from lost deals."""
    totals_df = Market.from_parquet(spark, folder).publisher_totals
    return backtests.tune_ranking_weight(totals_df, _load_deals(spark, folder))


def vendor_switch_flows(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Aggregate app switches and their downloads by month and vendor pair."""
    market = Market.from_parquet(spark, folder, params)
    return vendor_trends.compute_vendor_switch_flows(market.spans, market.app_totals)


def vendor_share_history(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Compute each vendor's market share at every past month end."""
    market = Market.from_parquet(spark, folder, params)
    return vendor_trends.compute_vendor_share_history(
        market.spans, market.app_totals, params.as_of_date
    )


def contract_retention(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Estimate retention by vendor for each of the first five contract years."""
    periods_df = Market.from_parquet(spark, folder, params).contract_periods
    return vendor_trends.estimate_contract_retention(periods_df, params.as_of_date)


def vendor_share_forecast(
    spark: SparkSession, folder: str, params: Params = DEFAULT_PARAMS
) -> DataFrame:
    """Forecast vendor shares of current apps for two years at the past year's switch rates."""
    spans_df = Market.from_parquet(spark, folder, params).spans
    return vendor_trends.forecast_vendor_share(spans_df, params.as_of_date)


def approx_publisher_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles and scores for all publishers, including those not on the call list."""
    return estimates.estimate_publisher_scores(
        Market.from_parquet(spark, folder).publisher_totals
    )


def approx_vendor_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct apps and publishers per vendor in the feed, by day, week and overall."""
    reports_df = stage_reports(read_table(spark, folder, "sdk_install_feed"))
    return estimates.estimate_vendor_reach(reports_df)


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate quantiles of app size in each category."""
    market = Market.from_parquet(spark, folder)
    apps_df = market.apps_with(market.staged("app_category"), market.app_totals)
    return estimates.estimate_metric_quantiles(apps_df)


def _load_deals(spark: SparkSession, folder: str) -> DataFrame:
    return stage_deals(read_table(spark, folder, "crm_deals"))


def _load_account_versions(spark: SparkSession, folder: str) -> DataFrame:
    feeds = ("crm_account_archive", "crm_account_changes")
    return build_daily_versions(*(read_table(spark, folder, feed) for feed in feeds))


def _load_crm_history(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the daily versions of all accounts and the publisher keys used to match them."""
    return (
        _load_account_versions(spark, folder),
        Market.from_parquet(spark, folder).publisher_keys,
    )
