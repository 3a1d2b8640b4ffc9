"""The two data marts: the golden table of apps and the call list of publishers."""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.contracts import (
    VENDOR_STATE_COLUMNS,
    with_renewal,
    with_renewal_window,
)
from callsheet.operators.performance import MEASURES, PLATFORMS
from callsheet.operators.scoring import SCORE_COLUMNS, publisher_scores
from callsheet.operators.skew import HotKeys, salted_join
from callsheet.params import Params
from callsheet.sources.scratch import materialize

_LINKED_ACCOUNT_COLUMNS = (
    "crm_id",
    "crm_account_name",
    "crm_match_method",
    "crm_duplicate_count",
    "crm_duplicate_ids",
    "account_type",
    "account_owner",
    "territory",
    "last_activity_date",
)
_POSSIBLE_ACCOUNT_COLUMNS = (
    "possible_crm_account_name",
    "possible_account_type",
    "possible_account_owner",
)

GOLDEN_COLUMNS = (
    "as_of_date",
    "app_id",
    "app_name",
    "app_domain",
    "app_category",
    "publisher_id",
    "publisher_name",
    "publisher_domain",
    "platforms",
    *MEASURES,
    *(f"{platform}_{measure}" for platform in PLATFORMS for measure in MEASURES),
    "publisher_main_mmp",
    *VENDOR_STATE_COLUMNS,
    *_LINKED_ACCOUNT_COLUMNS,
    "publisher_active_arr",
    "is_publisher_primary_row",
    "publisher_arr_repeated",
    "crm_sdk_mismatch",
    "possible_crm_id",
    *_POSSIBLE_ACCOUNT_COLUMNS,
)

# Descriptive columns of the golden table. No signal, flag, rank or count depends on them.
APP_ATTRIBUTE_COLUMNS = (
    "app_name",
    "app_domain",
    "app_category",
    "publisher_name",
    "publisher_domain",
    "platforms",
    *(f"{platform}_{measure}" for platform in PLATFORMS for measure in MEASURES),
)

CALL_LIST_COLUMNS = (
    "rank",
    "signal",
    "sales_motion",
    "crm_sdk_mismatch",
    "publisher_id",
    "publisher_name",
    "publisher_domain",
    "account_owner",
    "account_type",
    "territory",
    "crm_id",
    "crm_match_method",
    "publisher_active_arr",
    *_POSSIBLE_ACCOUNT_COLUMNS,
    "possible_active_arr",
    "performance_score",
    "volume_percentile",
    "revenue_percentile",
    *MEASURES,
    *(f"{measure}_rank" for measure in MEASURES),
    "app_count",
    "main_mmp",
    "mmp_mix",
    "current_mmp_count",
    "home_app_count",
    "is_recent_switcher",
    "last_switch_date",
    "switched_from",
    "switched_to",
    "apps_switched_recently",
    "is_approaching_renewal",
    "next_renewal_date",
    "days_to_renewal",
    "renewal_window_opens",
    "next_renewal_mmp",
    "main_mmp_next_renewal_date",
    "apps_renewing_in_window",
    "as_of_date",
)


def golden_apps(
    apps: DataFrame, publishers: DataFrame, params: Params, hot: HotKeys | None = None
) -> DataFrame:
    """Build the golden table: one row per app, enriched with its publisher's attributes.

    Args:
        apps: Staged apps joined with their category, platform pivot and switches.
        publishers: The publisher rollup with CRM status. All publisher-level attributes, including
            contracts, are added in a single salted join.
    """
    publisher_attributes = publishers.selectExpr(
        "publisher_id",
        "main_mmp AS publisher_main_mmp",
        "contract_starts",
        "primary_app_id",
        "active_arr",
        "crm_sdk_mismatch",
        "possible_crm_id",
        *_LINKED_ACCOUNT_COLUMNS,
        *_POSSIBLE_ACCOUNT_COLUMNS,
    )
    enriched = allocate_arr(apps, publisher_attributes, hot).select(
        "*",
        *named_columns(
            as_of_date=sql_literal(params.as_of_date),
            contract_start_date="try_element_at(contract_starts, current_mmp)",
        ),
    )
    return with_renewal(enriched, params).selectExpr(*GOLDEN_COLUMNS)


def allocate_arr(
    apps: DataFrame, publishers: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join apps to their publisher and expose its ARR in two columns.

    No single column is both safe to sum and safe to filter on. `publisher_active_arr` is populated
    only for the publisher's top-earning app; `publisher_arr_repeated` is populated for all its apps.
    """
    joined = salted_join(
        apps, publishers, ["publisher_id"], "left", spread_by="app_id", hot=hot
    )
    return joined.select(
        "*",
        *named_columns(
            is_publisher_primary_row="app_id = primary_app_id",
            publisher_active_arr="IF(app_id = primary_app_id, active_arr, NULL)",
            publisher_arr_repeated="active_arr",
        ),
    )


def publisher_opportunities(
    publishers: DataFrame, params: Params, scores: DataFrame | None = None
) -> DataFrame:
    """Build the call list: filter to publishers with a signal, then rank them by size.

    Args:
        publishers: The publisher rollup with CRM status.
        scores: Precomputed `publisher_scores` for publishers with a signal. If given, `publishers`
            is read only once and keeps its partitioning.
    """
    selected_columns = [
        name
        for name in publishers.columns
        if name in (*CALL_LIST_COLUMNS, "active_arr")
    ]
    opportunities = publishers.filter("signal IS NOT NULL").selectExpr(
        *selected_columns
    )
    if scores is None:
        opportunities = materialize(opportunities)
        # Ranking shuffles more than once, so pass only the columns it needs.
        scores = publisher_scores(
            opportunities.select("publisher_id", *MEASURES), params
        )
    scored = opportunities.join(
        scores.select("publisher_id", *SCORE_COLUMNS), "publisher_id"
    ).select(
        "*",
        *named_columns(
            as_of_date=sql_literal(params.as_of_date), publisher_active_arr="active_arr"
        ),
    )
    return with_renewal_window(scored, params).selectExpr(*CALL_LIST_COLUMNS)
