"""Vendor switching, contract retention, and market share history and forecasts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, product

from callsheet.functions.dates import OPEN_END_DATE, month_index
from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.contracts import contract_periods
from callsheet.operators.frames import union_all
from callsheet.operators.markov import project_states

_DAYS_PER_CONTRACT_YEAR = 365


def compute_vendor_switch_flows(spans_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Aggregate app switches and their downloads by month, source vendor and target vendor."""
    group_cols = named_columns(
        switch_month="trunc(span_start, 'month')", from_mmp="replaced_mmp", to_mmp="mmp"
    )
    return (
        spans_df.filter("replaced_mmp <> mmp")
        .join(totals_df, "app_id", "left")
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                moves="count(*)",
                publishers="count(DISTINCT publisher_id)",
                downloads="coalesce(sum(downloads), 0)",
            )
        )
    )


def compute_vendor_share_history(
    spans_df: DataFrame, totals_df: DataFrame, as_of: date
) -> DataFrame:
    """Compute each vendor's apps, publishers and downloads at every month end up to `as_of`.

    Instead of exploding a span into one row per month, emit +1 in its start month and -1 in its
    end month, then take a running sum. Publisher counts use contract periods the same way, since
    a publisher has an app on a vendor exactly while a contract is active.
    """
    measures = ("apps", "publishers", "downloads")

    def to_monthly_deltas(
        periods_df: DataFrame, start_col: str, end_col: str
    ) -> DataFrame:
        deltas_expr = f"stack(2, trunc({start_col}, 'month'), 1, trunc({end_col}, 'month'), -1) AS (month, step)"
        return periods_df.selectExpr("*", deltas_expr)

    app_deltas_df = to_monthly_deltas(
        spans_df.join(totals_df, "app_id", "left"), "span_start", "span_end"
    )
    publisher_deltas_df = to_monthly_deltas(
        contract_periods(spans_df), "contract_start_date", "contract_end_date"
    )
    deltas_df = union_all(
        [
            app_deltas_df.selectExpr(
                "mmp", "month", "step AS apps", "step * downloads AS downloads"
            ),
            publisher_deltas_df.selectExpr("mmp", "month", "step AS publishers"),
        ]
    )
    cutoff_month_expr = f"trunc(date_add({sql_literal(as_of)}, 1), 'month')"
    vendor_window = "OVER (PARTITION BY mmp ORDER BY month)"
    running_totals_df = (
        deltas_df.filter(f"month < {cutoff_month_expr}")
        .groupBy("mmp", "month")
        .agg(
            *named_columns(
                **{measure: f"coalesce(sum({measure}), 0)" for measure in measures}
            )
        )
        .select(
            "mmp",
            "month",
            *named_columns(
                until=f"add_months(coalesce(lead(month) {vendor_window}, {cutoff_month_expr}), -1)",
                **{measure: f"sum({measure}) {vendor_window}" for measure in measures},
            ),
        )
    )
    return (
        running_totals_df.filter("apps > 0")
        .selectExpr(
            "explode(sequence(month, until, INTERVAL 1 MONTH)) AS month",
            "mmp",
            *measures,
        )
        .selectExpr(
            "last_day(month) AS month_end",
            "mmp",
            *measures,
            "apps / sum(apps) OVER (PARTITION BY month) AS app_share",
        )
    )


def estimate_contract_retention(
    periods_df: DataFrame, as_of: date, years: int = 5
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of retention by vendor and contract year.

    Active contracts are right-censored: they count for their observed duration and never as ended.
    """
    duration_expr = (
        f"datediff(least(contract_end_date, {sql_literal(as_of)}), contract_start_date)"
    )
    duration_counts_df = periods_df.groupBy(
        "mmp", *named_columns(length=duration_expr)
    ).agg(
        *named_columns(
            total="count(*)", endings=f"count_if(contract_end_date <> {OPEN_END_DATE})"
        )
    )
    at_risk_expr = "sum(total) OVER (PARTITION BY mmp ORDER BY length DESC)"
    within_horizon = f"length <= {_DAYS_PER_CONTRACT_YEAR} * contract_year"
    return (
        duration_counts_df.selectExpr("*", f"{at_risk_expr} AS at_risk")
        .selectExpr("*", f"explode(sequence(1, {years})) AS contract_year")
        .groupBy("mmp", "contract_year")
        .agg(
            *named_columns(
                contracts="sum(total)",
                ended=f"sum(IF({within_horizon}, endings, 0))",
                lasted=f"sum(IF({within_horizon}, 0, total))",
            ),
            product(expr(f"IF({within_horizon}, 1 - endings / at_risk, 1)")).alias(
                "retention"
            ),
        )
    )


def forecast_vendor_share(
    spans_df: DataFrame, as_of: date, months_back: int = 12, months_ahead: int = 24
) -> DataFrame:
    """Forecast each vendor's share of current apps with a Markov chain of recent switch rates."""
    last_month_expr = f"({month_index(f'date_add({sql_literal(as_of)}, 1)')} - 1)"
    first_seen_expr = (
        f"greatest({month_index('span_start')}, {last_month_expr} - {months_back})"
    )
    last_seen_expr = f"least({month_index('span_end')} - 1, {last_month_expr})"
    observed_df = spans_df.selectExpr(
        "*", f"greatest({last_seen_expr} - {first_seen_expr} + 1, 0) AS month_ends"
    )
    # A span observed at n month ends has n - 1 self-transitions, then one to the next observed span.
    successor_expr = """last(IF(month_ends > 0, mmp, NULL), true) OVER (
        PARTITION BY app_id ORDER BY recency_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""
    transitions_df = (
        observed_df.selectExpr(
            "*", f"IF(month_ends > 0, {successor_expr}, NULL) AS successor"
        )
        .selectExpr(
            "mmp AS source",
            """stack(2, mmp, greatest(month_ends - 1, 0), int(recency_rank = 1), successor, 1, 0)
                AS (target, observed, present)""",
        )
        .filter("target IS NOT NULL")
        .groupBy("source", "target")
        .agg(*named_columns(observed="sum(observed)", present="sum(present)"))
    )
    return project_states(transitions_df, months_ahead).selectExpr(
        "step AS months_ahead",
        "state AS mmp",
        "amount AS expected_apps",
        "amount / sum(amount) OVER (PARTITION BY step) AS app_share",
    )
