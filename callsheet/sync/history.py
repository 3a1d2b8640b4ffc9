"""Backfill daily sync payloads for every account over a date range, without a build per day."""

from datetime import date

from pyspark.sql import DataFrame

from callsheet.functions.dates import date_range
from callsheet.functions.expressions import sql_literals, named_columns
from callsheet.operators.frames import union_all
from callsheet.operators.performance import MEASURES
from callsheet.operators.scoring import publisher_scores
from callsheet.operators.signal_history import compute_signals_as_of
from callsheet.operators.signals import with_crm_status
from callsheet.operators.skew import find_hot_keys
from callsheet.operators.vendor_history import (
    aggregate_daily_vendor_usage,
    summarize_daily_vendors,
)
from callsheet.plans.market import LINK_COLUMNS, Market
from callsheet.session import run_concurrently
from callsheet.sources.scratch import store
from callsheet.sync.payload import BEST_LISTED, CURRENT_VENDORS, RECORD_COLUMNS

_SNAPSHOT_KEY = ["publisher_id", "as_of_date"]


def build_daily_payloads(market: Market, start_date: date, end_date: date) -> DataFrame:
    """Return the `sync_payload` rows for each day in a date range, with that day as `as_of_date`.

    The install history is read once, and all days are ranked in one sort. Performance and CRM data
    have no history, so every day has the same accounts. The market's own as-of date is ignored.
    """
    end_market = market.as_of(end_date)
    spans, publisher_totals, crm = run_concurrently(
        market.apps.sparkSession,
        lambda: store(end_market.spans),
        lambda: store(end_market.publisher_totals.drop("app_count")),
        lambda: store(
            end_market.crm.select(*LINK_COLUMNS).filter("crm_id IS NOT NULL")
        ),
    )
    snapshots = _build_daily_publisher_snapshots(
        end_market, spans, publisher_totals, start_date, end_date
    )
    publishers = with_crm_status(snapshots, crm).filter("crm_id IS NOT NULL")
    if not find_hot_keys(crm, "crm_id").pieces:
        # An account's daily rows are nearly identical, so co-locating them keeps the shuffle small.
        publishers = publishers.repartition("crm_id")
    # Explode to one row per vendor. Apps are counted on the first row only, to avoid overcounting.
    by_vendor = publishers.selectExpr(
        "*", "posexplode_outer(mmps) AS (place, current_mmp)"
    )
    accounts = by_vendor.groupBy("as_of_date", "crm_id").agg(
        *named_columns(
            best=f"{BEST_LISTED} FILTER (WHERE rank IS NOT NULL)",
            crm_sdk_mismatch="min(crm_sdk_mismatch)",
            current_mmps=CURRENT_VENDORS,
            next_renewal_date="min(next_renewal_date)",
            last_switch_date="max(last_switch_date)",
            app_count="sum(IF(place > 0, 0, app_count))",
            home_app_count="sum(IF(place > 0, 0, home_app_count))",
        )
    )
    return accounts.select("*", "best.*").select("as_of_date", *RECORD_COLUMNS)


def _build_daily_publisher_snapshots(
    market: Market,
    spans: DataFrame,
    publisher_totals: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per publisher and day, with its signal, vendors and rank."""
    explode_dates = f"explode(array({sql_literals(date_range(start_date, end_date))})) AS as_of_date"
    date_spine = publisher_totals.repartition("publisher_id").selectExpr(
        "publisher_id", explode_dates
    )
    signals = store(
        compute_signals_as_of(date_spine, spans, market.apps, market.params).select(
            *_SNAPSHOT_KEY, "signal", "next_renewal_date", "app_count", "home_app_count"
        )
    )
    scoring_input = signals.filter("signal IS NOT NULL").join(
        publisher_totals, "publisher_id"
    )
    scoring_input = store(scoring_input.select(*_SNAPSHOT_KEY, *MEASURES))
    ranks = publisher_scores(
        scoring_input, market.params, within=["as_of_date"]
    ).select(*_SNAPSHOT_KEY, "rank")
    vendors = summarize_daily_vendors(
        aggregate_daily_vendor_usage(
            spans, market.app_totals, start_date, end_date, market.params
        )
    )
    # Each input is unique on the snapshot key, so one shuffle by publisher merges all three.
    unioned = union_all([signals, vendors, ranks]).repartition("publisher_id")
    agg_exprs = {
        name: f"any_value({name}, true)"
        for name in unioned.drop(*_SNAPSHOT_KEY).columns
    }
    return (
        unioned.groupBy(*_SNAPSHOT_KEY)
        .agg(*named_columns(**agg_exprs))
        .fillna(0, ["current_mmp_count"])
    )
