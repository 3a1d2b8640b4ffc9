"""Backtest and tune the call list against historical deal outcomes.

Each deal is attributed to its publisher's signal as of the first day of the month it was opened in.
This avoids look-ahead bias from information that sales did not yet have.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, sql_literals, named_columns
from callsheet.operators.frames import constant_rows, union_all
from callsheet.operators.ordering import with_rank_stats
from callsheet.operators.past_crm import lookup_crm_as_of
from callsheet.operators.performance import MEASURES
from callsheet.operators.scoring import weighted_percentile_expr
from callsheet.operators.signal_history import compute_signals_as_of
from callsheet.operators.signals import SIGNAL_RULES, sales_motion
from callsheet.plans.market import Market
from callsheet.sources.scratch import materialize, store

RENEWAL_WINDOWS = (30, 60, 90, 120)
RECENT_SWITCH_WINDOWS = (60, 120, 180)
WEIGHT_PERCENTAGES = tuple(range(0, 101, 10))

_THRESHOLD_COLUMNS = ["renewal_window_days", "recent_switch_days"]
_OUTCOME_AGGS = {"won": "count_if(won)", "lost": "count_if(NOT won)"}
_CONVERSION_AGGS = {
    "deals": "sum(deals)",
    "won": "sum(won)",
    "lost": "sum(lost)",
    "win_rate": "try_divide(sum(won), sum(won + lost))",
    "won_amount": "coalesce(sum(won_amount), 0)",
}


def compute_signal_conversion(market: Market, deals: DataFrame) -> DataFrame:
    """Compute deal conversion metrics per signal, grouping deals without a signal as `none`."""
    return (
        _aggregate_deals_with_signals(market, deals)
        .groupBy(*named_columns(signal="coalesce(signal, 'none')"))
        .agg(*named_columns(**_CONVERSION_AGGS))
    )


def compute_motion_conversion(
    market: Market, deals: DataFrame, versions: DataFrame
) -> DataFrame:
    """Break down `compute_signal_conversion` by sales motion as of the start of the month.

    The current CRM state would classify every won prospect as an existing customer, so all three
    matching tiers are applied to the accounts as of the previous month end.

    Args:
        versions: Account history from `build_daily_versions`. No publisher has an account before
            the first version.
    """
    prev_month_end = named_columns(day="date_sub(as_of_date, 1)")
    monthly_deals = store(
        _aggregate_deals_with_signals(market, deals).select("*", *prev_month_end)
    )
    accounts = lookup_crm_as_of(
        monthly_deals.select("publisher_id", "day"), versions, market.publisher_keys
    )
    motion_expr = sales_motion("possible_crm_id IS NOT NULL")
    return (
        monthly_deals.join(accounts, ["publisher_id", "day"], "left")
        .groupBy(
            *named_columns(signal="coalesce(signal, 'none')", sales_motion=motion_expr)
        )
        .agg(*named_columns(**_CONVERSION_AGGS))
    )


def compute_threshold_sensitivity(
    market: Market,
    renewal_windows: Sequence[int] = RENEWAL_WINDOWS,
    switch_windows: Sequence[int] = RECENT_SWITCH_WINDOWS,
) -> DataFrame:
    """Compute the current call list's size and signal breakdown for each threshold pair."""
    publisher_dates = market.apps.select(
        "publisher_id", *named_columns(as_of_date=sql_literal(market.params.as_of_date))
    )
    signals = compute_signals_as_of(
        publisher_dates,
        market.spans,
        market.apps,
        market.params,
        renewal_windows,
        switch_windows,
    )
    count_aggs = {
        signal: f"count_if(signal = {sql_literal(signal)})" for signal in SIGNAL_RULES
    }
    stack_args = ", ".join(
        f"{sql_literal(signal)}, {signal}" for signal in SIGNAL_RULES
    )
    unpivot_expr = f"stack({len(count_aggs)}, {stack_args}) AS (signal, publishers)"
    return _aggregate_by_thresholds(
        signals,
        renewal_windows,
        switch_windows,
        list_size="count(signal)",
        **count_aggs,
    ).selectExpr(*_THRESHOLD_COLUMNS, unpivot_expr, "list_size")


def backtest_thresholds(
    market: Market,
    deals: DataFrame,
    renewal_windows: Sequence[int] = RENEWAL_WINDOWS,
    switch_windows: Sequence[int] = RECENT_SWITCH_WINDOWS,
) -> DataFrame:
    """Compute the call list's win rate and share of wins captured for each threshold pair."""
    closed_deals = deals.filter("won IS NOT NULL")
    listed_deals = "coalesce(sum(IF(signal IS NULL, 0, won + lost)), 0)"
    listed_won = "coalesce(sum(IF(signal IS NULL, 0, won)), 0)"
    return _aggregate_by_thresholds(
        _aggregate_deals_with_signals(
            market, closed_deals, renewal_windows, switch_windows
        ),
        renewal_windows,
        switch_windows,
        listed_deals=listed_deals,
        listed_won=listed_won,
        win_rate=f"try_divide({listed_won}, {listed_deals})",
        wins_captured=f"try_divide({listed_won}, sum(won))",
    )


def tune_ranking_weight(
    totals: DataFrame, deals: DataFrame, percentages: Sequence[int] = WEIGHT_PERCENTAGES
) -> DataFrame:
    """Compute the score's AUC on won versus lost deals for each volume weight and flag the best.

    Scores have four decimals, so deals aggregate into at most 10,001 bins per weight. Won-lost
    pairs are counted from the bins, avoiding a cross join. Ties go to the weight closest to 50%.
    """
    outcomes = (
        deals.filter("won IS NOT NULL")
        .groupBy("publisher_id")
        .agg(*named_columns(**_OUTCOME_AGGS))
    )
    totals_with_outcomes = materialize(
        totals.dropna(subset=MEASURES).join(outcomes, "publisher_id")
    )
    score_bins = (
        with_rank_stats(totals_with_outcomes, "publisher_id", MEASURES)
        .selectExpr("*", f"explode(array({sql_literals(percentages)})) AS weight_pct")
        .groupBy(
            "weight_pct",
            *named_columns(score=weighted_percentile_expr("weight_pct", 100)),
        )
        .agg(*named_columns(won="sum(won)", lost="sum(lost)"))
    )
    # Twice the Mann-Whitney U statistic: each win adds 2 per lower-scored loss and 1 per tied loss.
    cumulative_losses = "sum(lost) OVER (PARTITION BY weight_pct ORDER BY score)"
    points_expr = f"CAST(won AS DECIMAL(18, 0)) * (2 * {cumulative_losses} - lost)"
    weight_grid = constant_rows(
        totals.sparkSession,
        ["weight_pct", *_OUTCOME_AGGS],
        [[pct, 0, 0] for pct in percentages],
    )
    results = (
        union_all([score_bins.selectExpr("*", f"{points_expr} AS points"), weight_grid])
        .groupBy("weight_pct")
        .agg(
            *named_columns(
                won="sum(won)",
                lost="sum(lost)",
                auc="try_divide(double(sum(points)), 2D * sum(won) * sum(lost))",
            )
        )
    )
    best_weight = "min_by(weight_pct, struct(-auc, abs(weight_pct - 50), weight_pct))"
    return (
        results.selectExpr(
            "collect_list(struct(*)) AS one_per_weight", f"{best_weight} AS best"
        )
        .selectExpr("inline(one_per_weight)", "best")
        .selectExpr(*results.columns, "weight_pct = best AS is_best")
    )


def _aggregate_deals_with_signals(
    market: Market,
    deals: DataFrame,
    renewal_windows: Sequence[int] = (),
    switch_windows: Sequence[int] = (),
) -> DataFrame:
    """Aggregate deals by known publisher and month, and join the signal as of the month start."""
    monthly_deals = deals.groupBy(
        "publisher_id", *named_columns(as_of_date="trunc(opened_date, 'month')")
    ).agg(
        *named_columns(
            deals="count(*)", won_amount="sum(IF(won, amount, NULL))", **_OUTCOME_AGGS
        )
    )
    signals = compute_signals_as_of(
        monthly_deals,
        market.all_spans,
        market.apps,
        market.params,
        renewal_windows,
        switch_windows,
    )
    return monthly_deals.join(signals, ["publisher_id", "as_of_date"])


def _aggregate_by_thresholds(
    rows: DataFrame,
    renewal_windows: Sequence[int],
    switch_windows: Sequence[int],
    **aggs: str,
) -> DataFrame:
    """Aggregate by threshold pair, including pairs with no input rows."""
    pairs = product(renewal_windows, switch_windows)
    threshold_grid = constant_rows(rows.sparkSession, _THRESHOLD_COLUMNS, pairs)
    return (
        union_all([rows, threshold_grid])
        .groupBy(*_THRESHOLD_COLUMNS)
        .agg(*named_columns(**aggs))
    )
