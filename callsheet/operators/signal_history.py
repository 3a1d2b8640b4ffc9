"""Compute signals for multiple dates and thresholds in one pass over the install history.

Rebuilding the rollup for each date would repeat all of its work. Instead, each span emits a +1
delta on its start date and a -1 delta when it expires, and a running total per publisher gives
the counts on any date. Deltas are pre-aggregated by day, so window size does not grow with the
number of apps. Results are point-in-time correct: later events never affect an earlier date.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from callsheet.functions.dates import next_anniversary
from callsheet.functions.expressions import sql_literal, sql_literals, named_columns
from callsheet.operators.contracts import contract_periods
from callsheet.operators.frames import union_all
from callsheet.operators.signals import SIGNAL_EXPR
from callsheet.params import Params

_SNAPSHOT_KEY = ("publisher_id", "as_of_date")


def compute_signals_as_of(
    snapshot_keys: DataFrame,
    spans: DataFrame,
    apps: DataFrame,
    params: Params,
    renewal_windows: Sequence[int] = (),
    switch_thresholds: Sequence[int] = (),
) -> DataFrame:
    """Compute the signals of known publishers as of the given dates.

    Args:
        snapshot_keys: The (`publisher_id`, `as_of_date`) pairs to evaluate; duplicates are ignored.
        spans: Install spans, which must not be truncated before the latest of those dates.
        renewal_windows: Renewal windows to evaluate, in days. Defaults to the value in `params`.
        switch_thresholds: Recent-switch thresholds, in days. Defaults to the value in `params`.

    Returns:
        One row per snapshot key, `renewal_window_days` and `recent_switch_days`, with `signal`,
        `next_renewal_date`, and the underlying app counts and days to renewal.
    """
    snapshot_keys = snapshot_keys.select(*_SNAPSHOT_KEY).distinct()
    signal_counts = _count_signal_apps(
        snapshot_keys, spans, params, switch_thresholds or [params.recent_switch_days]
    )
    app_counts = apps.groupBy("publisher_id").agg(*named_columns(app_count="count(*)"))
    window_literals = sql_literals(renewal_windows or [params.renewal_window_days])
    # The signal rules only check whether any app renews, so a 0/1 flag replaces the actual count.
    renewal_flags = {
        "home_apps_renewing": "int(days_to_home_renewal <= renewal_window_days)",
        "competitor_apps_renewing": "int(days_to_competitor_renewal <= renewal_window_days)",
    }
    return (
        signal_counts.join(app_counts, "publisher_id")
        .join(
            _get_next_renewals(snapshot_keys, spans, params),
            list(_SNAPSHOT_KEY),
            "left",
        )
        .selectExpr("*", f"explode(array({window_literals})) AS renewal_window_days")
        .select("*", *named_columns(**renewal_flags))
        .selectExpr("*", f"{SIGNAL_EXPR} AS signal")
        .drop(*renewal_flags)
    )


def _count_signal_apps(
    snapshot_keys: DataFrame,
    spans: DataFrame,
    params: Params,
    switch_thresholds: Sequence[int],
) -> DataFrame:
    """Count home-vendor apps and recently switched apps for each snapshot key and threshold."""
    home_vendor = sql_literal(params.home_vendor)
    is_switch = "previous_mmp IS NOT NULL"
    delta_exprs = {
        "home_app_count": f"IF(mmp = {home_vendor}, staying, 0)",
        "apps_left_home_sdk": f"IF(previous_mmp = {home_vendor}, recent, 0)",
        "apps_adopted_home_sdk": f"IF({is_switch} AND mmp = {home_vendor}, recent, 0)",
        "apps_switched_to_competitor": f"IF({is_switch} AND mmp <> {home_vendor}, recent, 0)",
    }
    explode_thresholds = (
        f"explode(array({sql_literals(switch_thresholds)})) AS recent_switch_days"
    )
    switch_expiry = "least(span_end, date_add(span_start, recent_switch_days + 1))"
    deltas = (
        spans.filter(f"mmp = {home_vendor} OR {is_switch}")
        .selectExpr("*", explode_thresholds)
        .selectExpr(
            "*",
            f"""stack(3, span_start, 1, 1, {switch_expiry}, 0, -1, span_end, -1, 0)
                AS (as_of_date, staying, recent)""",
        )
        .select(*_SNAPSHOT_KEY, "recent_switch_days", *named_columns(**delta_exprs))
    )
    requested = snapshot_keys.selectExpr("*", explode_thresholds, "true AS is_asked")
    sums = {name: f"sum({name})" for name in delta_exprs}
    daily_deltas = (
        union_all(
            [
                deltas.groupBy(*_SNAPSHOT_KEY, "recent_switch_days").agg(
                    *named_columns(**sums)
                ),
                requested,
            ]
        )
        .repartition("publisher_id")
        .groupBy(*_SNAPSHOT_KEY, "recent_switch_days")
        .agg(*named_columns(is_asked="bool_or(is_asked)", **sums))
    )
    window_spec = (
        "OVER (PARTITION BY publisher_id, recent_switch_days ORDER BY as_of_date)"
    )
    cumulative_sums = named_columns(
        **{name: f"coalesce(sum({name}) {window_spec}, 0)" for name in delta_exprs}
    )
    running_totals = daily_deltas.select(
        *_SNAPSHOT_KEY, "recent_switch_days", "is_asked", *cumulative_sums
    )
    return running_totals.filter("is_asked").drop("is_asked")


def _get_next_renewals(
    snapshot_keys: DataFrame, spans: DataFrame, params: Params
) -> DataFrame:
    """Return the next renewals of each snapshot key's active contracts (at most one per vendor)."""
    is_home_vendor = f"mmp = {sql_literal(params.home_vendor)}"
    active_contracts = snapshot_keys.join(
        contract_periods(spans), "publisher_id"
    ).filter("contract_start_date <= as_of_date AND as_of_date < contract_end_date")
    renewal_expr = next_anniversary("contract_start_date", "as_of_date")
    days_to_renewal = "min(datediff(renewal, as_of_date))"
    return (
        active_contracts.selectExpr("*", f"{renewal_expr} AS renewal")
        .groupBy(*_SNAPSHOT_KEY)
        .agg(
            *named_columns(
                next_renewal_date="min(renewal)",
                days_to_home_renewal=f"{days_to_renewal} FILTER (WHERE {is_home_vendor})",
                days_to_competitor_renewal=f"{days_to_renewal} FILTER (WHERE NOT {is_home_vendor})",
            )
        )
    )
