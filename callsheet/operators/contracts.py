"""Vendor contracts and their renewals.

A contract belongs to the publisher, not the app. It begins when the first app adopts a vendor,
lasts while any app stays on it, and renews on each anniversary of its start.
"""

from pyspark.sql import DataFrame

from callsheet.functions.dates import next_anniversary
from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.skew import HotKeys, salted_join
from callsheet.params import Params

VENDOR_STATE_COLUMNS = (
    "current_mmp",
    "current_mmp_install_date",
    "is_on_home",
    "previous_mmp",
    "previous_mmp_install_date",
    "mmp_count",
    "mmp_history",
    "has_switched_mmp",
    "switch_date",
    "days_since_switch",
    "is_recent_switch",
    "contract_start_date",
    "next_renewal_date",
    "days_to_renewal",
    "is_in_renewal_window",
)


def merge_spans_by_start_day(spans: DataFrame) -> DataFrame:
    """Aggregate spans to one per publisher, vendor and start date, keeping the latest end date.

    This bounds the rows per publisher and vendor by the number of dates, regardless of app count.
    """
    return spans.groupBy("publisher_id", "mmp", "span_start").agg(
        *named_columns(
            span_end="max(span_end)",
            span_count="sum(copies)",
            open_spans="count_if(recency_rank = 1)",
        )
    )


def contract_periods(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into contracts for each publisher and vendor."""
    window_spec = "PARTITION BY publisher_id, mmp ORDER BY span_start"
    max_previous_end = f"max(span_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        merge_spans_by_start_day(spans)
        .selectExpr(
            "*", f"(span_start <= {max_previous_end}) IS NOT TRUE AS follows_gap"
        )
        .selectExpr("*", f"count_if(follows_gap) OVER ({window_spec}) AS contract_no")
        .groupBy("publisher_id", "mmp", "contract_no")
        .agg(
            *named_columns(
                contract_start_date="min(span_start)",
                contract_end_date="max(span_end)",
                span_count="sum(span_count)",
                current_app_count="sum(open_spans)",
            )
        )
    )


def current_contracts(periods: DataFrame) -> DataFrame:
    """Return the active contract, if any, for each publisher and vendor."""
    active = periods.filter("current_app_count > 0")
    return active.select(
        "publisher_id", "mmp", "current_app_count", "contract_start_date"
    )


def with_renewal(contracts: DataFrame, params: Params) -> DataFrame:
    """Add the next renewal date and renewal window, based on `contract_start_date`."""
    renewal_date = next_anniversary(
        "contract_start_date", sql_literal(params.as_of_date)
    )
    return with_renewal_window(
        contracts.selectExpr("*", f"{renewal_date} AS next_renewal_date"), params
    )


def with_renewal_window(df: DataFrame, params: Params) -> DataFrame:
    """Add the days until `next_renewal_date`, an in-window flag and the window's start date."""
    days_to_renewal = (
        f"bigint(datediff(next_renewal_date, {sql_literal(params.as_of_date)}))"
    )
    return df.select(
        "*",
        *named_columns(
            days_to_renewal=days_to_renewal,
            is_in_renewal_window=f"{days_to_renewal} <= {params.renewal_window_days}",
            renewal_window_opens=f"date_sub(next_renewal_date, {params.renewal_window_days})",
        ),
    )


def app_renewals(
    switches: DataFrame,
    contracts: DataFrame,
    params: Params,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join apps to active contracts on publisher and current vendor, and add renewal columns."""
    app_contracts = salted_join(
        switches,
        contracts.withColumnRenamed("mmp", "current_mmp"),
        ["publisher_id", "current_mmp"],
        "left",
        spread_by="app_id",
        hot=hot,
    )
    return with_renewal(app_contracts, params)
