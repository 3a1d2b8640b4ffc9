"""Daily vendor usage per publisher over a date range, from one pass over the install history.

Spans are clipped to the range and pre-aggregated before being exploded into days. Most apps keep
the same vendor throughout, so the explode multiplies aggregated rows rather than apps, and it
runs only after the last shuffle.
"""

from datetime import date

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.rollup import VENDOR_SORT_KEY
from callsheet.params import Params

# Aggregations that apply to both individual apps and pre-aggregated groups of apps.
_VENDOR_USAGE_AGGS = {
    "app_count": "sum(app_count)",
    "downloads": "sum(downloads)",
    "latest_install": "max(latest_install)",
    "last_switch_date": "max(last_switch_date)",
    "ever_left_home": "bool_or(ever_left_home)",
}


def aggregate_daily_vendor_usage(
    spans: DataFrame,
    app_totals: DataFrame,
    start_date: date,
    end_date: date,
    params: Params,
) -> DataFrame:
    """Return one row per publisher, `as_of_date` and vendor used by any of its apps that day.

    Args:
        spans: Install spans, which must not be truncated before `end_date`.
        app_totals: Downloads per app. These have no history, so the same values apply every day.
    """
    clipped_spans = spans.join(app_totals, "app_id", "left").select(
        "publisher_id",
        "mmp",
        "downloads",
        *named_columns(
            first_day=f"greatest(span_start, {sql_literal(start_date)})",
            last_day=f"least(date_sub(span_end, 1), {sql_literal(end_date)})",
            app_count="1L",
            latest_install="span_start",
            last_switch_date="IF(previous_mmp IS NULL, NULL, span_start)",
            ever_left_home=f"previous_mmp = {sql_literal(params.home_vendor)}",
        ),
    )
    return (
        clipped_spans.filter("first_day <= last_day")
        .groupBy("publisher_id", "mmp", "first_day", "last_day")
        .agg(*named_columns(**_VENDOR_USAGE_AGGS))
        .repartition("publisher_id")
        .selectExpr(
            "*", "explode(sequence(0, datediff(last_day, first_day))) AS days_on"
        )
        .groupBy(
            "publisher_id",
            *named_columns(as_of_date="date_add(first_day, days_on)"),
            "mmp",
        )
        .agg(*named_columns(**_VENDOR_USAGE_AGGS))
    )


def summarize_daily_vendors(daily_usage: DataFrame) -> DataFrame:
    """Return the vendors, main vendor and last switch per publisher and day with an install."""
    return daily_usage.groupBy("publisher_id", "as_of_date").agg(
        *named_columns(
            mmps="collect_list(mmp)",
            current_mmp_count="count(*)",
            main_mmp=f"max_by(mmp, {VENDOR_SORT_KEY})",
            last_switch_date="max(last_switch_date)",
            ever_left_home="bool_or(ever_left_home)",
        )
    )
