"""Roll apps up to publishers: vendor shares, the main vendor, switches and renewals.

Apps are aggregated once, to one *vendor usage* row per publisher and current vendor. All publisher
metrics derive from those few rows, so after that first aggregation, which combines map-side, a
publisher with millions of apps costs no more than any other.
"""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, named_columns, rounded_ratio
from callsheet.functions.text import ordered_string_agg
from callsheet.operators.contracts import with_renewal
from callsheet.operators.performance import MEASURE_SUMS
from callsheet.params import Params

ROLLUP_COLUMNS = (
    "publisher_id",
    "publisher_name",
    "publisher_domain",
    "app_count",
    "home_app_count",
    "downloads",
    "users",
    "revenue",
    "apps_switched_recently",
    "apps_left_home_sdk",
    "apps_adopted_home_sdk",
    "apps_switched_to_competitor",
    "apps_renewing_in_window",
    "home_apps_renewing",
    "competitor_apps_renewing",
    "next_renewal_date",
    "next_renewal_mmp",
    "main_mmp_next_renewal_date",
)

# The main vendor has the highest sort key: most downloads, then most apps, then the latest
# install. Vendor name is the final tiebreaker, so the result never depends on row order.
VENDOR_SORT_KEY = """IF(
    mmp IS NULL, NULL, struct(coalesce(downloads, 0), app_count, latest_install, mmp)
)"""

_TOP_REVENUE_APP_EXPR = "min(struct(revenue IS NULL, -revenue, app_id))"

_VENDOR_MIX_ITEM_EXPR = """concat(
    mmp, ' ', downloads_share_pct, '% (', app_count, ' app', IF(app_count > 1, 's', ''), ')'
)"""

_MAIN_VENDOR_AGGS = {
    "main_mmp": f"max_by(mmp, {VENDOR_SORT_KEY})",
    "mmp_mix": ordered_string_agg(
        _VENDOR_MIX_ITEM_EXPR, "~coalesce(downloads, 0), mmp", ", "
    ),
    "current_mmp_count": "count(mmp)",
}

_LATEST_SWITCH_AGGS = {
    "last_switch_date": "max(latest_switch).switch_date",
    "switched_from": "max(latest_switch).previous_mmp",
    "switched_to": "max(latest_switch).current_mmp",
}

MAIN_VENDOR_COLUMNS = tuple(_MAIN_VENDOR_AGGS)


def get_primary_apps(apps: DataFrame, totals: DataFrame) -> DataFrame:
    """Return each publisher's highest-revenue app without computing the full rollup."""
    apps_with_totals = apps.join(totals, "app_id", "left")
    return apps_with_totals.groupBy("publisher_id").agg(
        *named_columns(primary_app_id=f"{_TOP_REVENUE_APP_EXPR}.app_id")
    )


def aggregate_vendor_usage(apps: DataFrame, params: Params) -> DataFrame:
    """Aggregate apps by publisher and current vendor (`mmp`, null for apps without an install).

    Args:
        apps: Staged apps joined with their measures and switches.
    """
    is_from_home = f"previous_mmp = {sql_literal(params.home_vendor)}"
    switch_struct = "struct(switch_date, downloads IS NULL, downloads, app_id, previous_mmp, current_mmp)"
    return apps.groupBy("publisher_id", *named_columns(mmp="current_mmp")).agg(
        *named_columns(
            publisher_name="min(publisher_name)",
            publisher_domain="min(publisher_domain)",
            app_count="count(*)",
            **MEASURE_SUMS,
            latest_install="max(current_mmp_install_date)",
            recent_arrivals="count_if(is_recent_switch)",
            recent_arrivals_from_home=f"count_if(is_recent_switch AND {is_from_home})",
            ever_left_home=f"bool_or({is_from_home})",
            latest_switch=f"max(IF(is_recent_switch, {switch_struct}, NULL))",
            most_downloaded="min(struct(downloads IS NULL, ~downloads, app_id))",
            top_earner=_TOP_REVENUE_APP_EXPR,
        )
    )


def compute_vendor_share(vendor_usage: DataFrame) -> DataFrame:
    """Return downloads, download share and app count per publisher and current vendor."""
    return _with_download_share(vendor_usage.filter("mmp IS NOT NULL")).selectExpr(
        "publisher_id",
        "mmp",
        "coalesce(downloads, 0) AS downloads",
        "app_count",
        "latest_install",
        "downloads_share_pct",
    )


def build_publisher_rollup(
    vendor_usage: DataFrame, contracts: DataFrame, params: Params
) -> DataFrame:
    """Compute all publisher-level product metrics in a single aggregation.

    Returns `ROLLUP_COLUMNS`, the main vendor and the latest switch, plus the columns the golden
    table joins back to apps: `primary_app_id` and `contract_starts`, a map keyed by vendor.
    """
    is_home_vendor = f"mmp = {sql_literal(params.home_vendor)}"

    def sum_if(column: str, condition: str) -> str:
        return f"sum(IF({condition}, {column}, 0))"

    # Join on publisher only, so the window and the aggregation can reuse the partitioning.
    contract_starts = contracts.groupBy("publisher_id").agg(
        *named_columns(
            starts="map_from_entries(collect_list(struct(mmp, contract_start_date)))"
        )
    )
    usage_with_contracts = vendor_usage.join(
        contract_starts, "publisher_id", "left"
    ).select(
        *vendor_usage.columns,
        *named_columns(contract_start_date="try_element_at(starts, mmp)"),
    )
    usage_with_renewals = with_renewal(usage_with_contracts, params)
    renewal_sort_key = (
        "IF(mmp IS NULL, NULL, struct(next_renewal_date, most_downloaded))"
    )
    contract_entry = "IF(mmp IS NULL, NULL, struct(mmp, contract_start_date))"
    return (
        _with_download_share(usage_with_renewals)
        .groupBy("publisher_id")
        .agg(
            *named_columns(
                publisher_name="min(publisher_name)",
                publisher_domain="min(publisher_domain)",
                app_count="sum(app_count)",
                home_app_count=sum_if("app_count", is_home_vendor),
                **MEASURE_SUMS,
                apps_switched_recently="sum(recent_arrivals)",
                apps_left_home_sdk="sum(recent_arrivals_from_home)",
                apps_adopted_home_sdk=sum_if("recent_arrivals", is_home_vendor),
                apps_switched_to_competitor=sum_if(
                    "recent_arrivals", f"NOT {is_home_vendor}"
                ),
                apps_renewing_in_window=sum_if("app_count", "is_in_renewal_window"),
                home_apps_renewing=sum_if(
                    "app_count", f"is_in_renewal_window AND {is_home_vendor}"
                ),
                competitor_apps_renewing=sum_if(
                    "app_count", f"is_in_renewal_window AND NOT {is_home_vendor}"
                ),
                next_renewal_date="min(next_renewal_date)",
                next_renewal_mmp=f"min_by(mmp, {renewal_sort_key})",
                main_mmp_next_renewal_date=f"max_by(next_renewal_date, {VENDOR_SORT_KEY})",
                **_MAIN_VENDOR_AGGS,
                **_LATEST_SWITCH_AGGS,
                ever_left_home="bool_or(ever_left_home)",
                primary_app_id="min(top_earner).app_id",
                contract_starts=f"map_from_entries(collect_list({contract_entry}))",
            )
        )
    )


def get_main_vendor(vendor_usage: DataFrame) -> DataFrame:
    """Return each publisher's main vendor and vendor mix, e.g. `A 88% (1 app), B 13% (3 apps)`."""
    shares = _with_download_share(vendor_usage.filter("mmp IS NOT NULL"))
    return shares.groupBy("publisher_id").agg(*named_columns(**_MAIN_VENDOR_AGGS))


def get_latest_switch(vendor_usage: DataFrame) -> DataFrame:
    """Return the latest of each publisher's recent switches, breaking ties by app downloads."""
    switched = vendor_usage.filter("latest_switch IS NOT NULL")
    return switched.groupBy("publisher_id").agg(*named_columns(**_LATEST_SWITCH_AGGS))


def _with_download_share(vendor_usage: DataFrame) -> DataFrame:
    """Add each row's share of its publisher's vendor-attributed downloads, as a whole percentage."""
    total_expr = "sum(IF(mmp IS NULL, 0, coalesce(downloads, 0))) OVER (PARTITION BY publisher_id)"
    share_expr = rounded_ratio("coalesce(downloads, 0)", "attributed_downloads", 100)
    with_total = vendor_usage.selectExpr("*", f"{total_expr} AS attributed_downloads")
    return with_total.selectExpr("*", f"{share_expr} AS downloads_share_pct")
