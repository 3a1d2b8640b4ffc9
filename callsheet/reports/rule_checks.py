"""Reports that validate the call list's business rules by comparing them with alternatives."""

from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame

from callsheet.functions.expressions import first_match, sql_literal, named_columns
from callsheet.operators.contracts import with_renewal
from callsheet.operators.frames import constant_rows, union_all
from callsheet.operators.ordering import with_rank_stats
from callsheet.operators.performance import MEASURES
from callsheet.operators.rollup import VENDOR_SORT_KEY
from callsheet.operators.scoring import weighted_percentile_expr, rank_by_score
from callsheet.operators.signals import SIGNAL_EXPR
from callsheet.params import Params
from callsheet.sources.scratch import materialize

# Volume weight for each ranking rule. The first entry is the rule currently in use.
RANKING_RULES = {
    "rank_balanced": Fraction(1, 2),
    "rank_revenue_only": Fraction(0),
    "rank_volume_only": Fraction(1),
    "rank_three_metrics": Fraction(2, 3),
}

# A publisher's apps adopting a vendor within this many days suggests a single contract rollout.
ROLLOUT_DAYS = 45


def compare_ranking_rules(listed_df: DataFrame) -> DataFrame:
    """Return each listed publisher's rank under every rule and largest shift from its current rank."""
    stack_args = ", ".join(
        f"{sql_literal(rule)}, {weight.numerator}, {weight.denominator}"
        for rule, weight in RANKING_RULES.items()
    )
    scored_df = (
        with_rank_stats(listed_df, "publisher_id", MEASURES)
        .selectExpr(
            "*",
            f"stack({len(RANKING_RULES)}, {stack_args}) AS (rule, parts, all_parts)",
        )
        .select(
            "rule",
            "publisher_id",
            "revenue",
            *named_columns(
                performance_score=weighted_percentile_expr("parts", "all_parts")
            ),
        )
    )
    rank_exprs = {
        rule: f"max(IF(rule = {sql_literal(rule)}, rank, NULL))"
        for rule in RANKING_RULES
    }
    baseline, *alternatives = RANKING_RULES
    shift_exprs = ", ".join(
        f"abs({baseline} - {alternative})" for alternative in alternatives
    )
    return (
        rank_by_score(scored_df, within=["rule"])
        .groupBy("publisher_id")
        .agg(*named_columns(**rank_exprs))
        .selectExpr("*", f"greatest({shift_exprs}) AS largest_shift")
    )


def compare_main_vendor_rules(footprints_df: DataFrame) -> DataFrame:
    """Compare each multi-vendor publisher's main vendor by downloads, apps, revenue and recency."""
    criteria = {
        "by_downloads": "coalesce(downloads, 0)",
        "by_apps": "app_count",
        "by_revenue": "coalesce(revenue, 0)",
        "by_latest": "latest_install",
    }
    vendor_exprs = {
        rule: f"max_by(mmp, struct({sort_key}, {VENDOR_SORT_KEY}))"
        for rule, sort_key in criteria.items()
    }
    vendor_cols = ", ".join(vendor_exprs)
    return (
        footprints_df.filter("mmp IS NOT NULL")
        .groupBy("publisher_id")
        .agg(*named_columns(vendors="count(*)", **vendor_exprs))
        .filter("vendors > 1")
        .selectExpr(
            "publisher_id",
            *vendor_exprs,
            f"least({vendor_cols}) = greatest({vendor_cols}) AS rules_agree",
        )
    )


def compare_renewal_rules(
    rollup_df: DataFrame, switches_df: DataFrame, params: Params
) -> DataFrame:
    """Return publishers whose signal would differ if every app renewed on its own anniversary."""
    app_contracts_df = switches_df.selectExpr(
        "*", "current_mmp_install_date AS contract_start_date"
    )
    renewal_count_exprs = {
        "home_apps_renewing": "count_if(is_in_renewal_window AND is_on_home)",
        "competitor_apps_renewing": "count_if(is_in_renewal_window AND NOT is_on_home)",
    }
    app_renewals_df = (
        with_renewal(app_contracts_df, params)
        .groupBy("publisher_id")
        .agg(
            *named_columns(
                per_app_renewal_date="min(next_renewal_date)", **renewal_count_exprs
            )
        )
    )
    effect_expr = first_match(
        {
            "removed": "signal IS NULL",
            "added": "per_app_signal IS NULL",
            "relabelled": "true",
        }
    )
    return (
        rollup_df.drop(*renewal_count_exprs)
        .join(app_renewals_df, "publisher_id")
        .selectExpr("*", f"{SIGNAL_EXPR} AS per_app_signal")
        .filter("NOT signal <=> per_app_signal")
        .selectExpr(
            "publisher_id",
            f"{effect_expr} AS effect",
            "signal AS contract_signal",
            "per_app_signal",
            "next_renewal_date AS contract_renewal_date",
            "per_app_renewal_date",
        )
    )


def compute_metric_correlation(totals_df: DataFrame) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each pair of measures across publishers."""
    pair_cols = ["metric_a", "metric_b"]
    metric_pairs = list(combinations(MEASURES, 2))
    stack_args = ", ".join(
        f"'{a}', '{b}', CAST({a} AS DECIMAL(38, 2)), CAST({b} AS DECIMAL(38, 2))"
        for a, b in metric_pairs
    )
    observations_df = (
        materialize(totals_df)
        .selectExpr(
            "publisher_id",
            f"stack({len(metric_pairs)}, {stack_args}) AS (metric_a, metric_b, a, b)",
        )
        .filter("a IS NOT NULL AND b IS NOT NULL")
    )
    ranked_df = with_rank_stats(
        observations_df, "publisher_id", ["a", "b"], within=pair_cols
    )

    def correlation_expr(x: str, y: str) -> str:
        ratio_expr = (
            f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        )
        return f"IF(min(a) < max(a) AND min(b) < max(b), {ratio_expr}, NULL)"

    # Rows below minus rows above is a linear function of the tie-averaged rank that Spearman uses.
    aggregates = named_columns(
        publishers="count(publisher_id)",
        pearson=correlation_expr("a", "b"),
        spearman=correlation_expr("a_below - a_above", "b_below - b_above"),
    )
    all_pairs_df = constant_rows(totals_df.sparkSession, pair_cols, metric_pairs)
    return union_all([ranked_df, all_pairs_df]).groupBy(*pair_cols).agg(*aggregates)


def compute_rollout_spread(switches_df: DataFrame) -> DataFrame:
    """Summarize how many days apart a publisher's apps adopted the same vendor.

    Returns one row per vendor, plus an overall row with a null `mmp`. The exact median keeps
    one counter per distinct number of days rather than one value per rollout.
    """
    spread_expr = (
        "datediff(max(current_mmp_install_date), min(current_mmp_install_date))"
    )
    return (
        switches_df.groupBy("publisher_id", "current_mmp")
        .agg(*named_columns(apps="count(*)", spread=spread_expr))
        .filter("apps > 1")
        .selectExpr("explode(array(current_mmp, NULL)) AS mmp", "spread")
        .groupBy("mmp")
        .agg(
            *named_columns(
                rollouts="count(*)",
                **{
                    f"within_{ROLLOUT_DAYS}_days": f"count_if(spread <= {ROLLOUT_DAYS})"
                },
                median_spread_days="median(spread)",
                max_spread_days="bigint(max(spread))",
            )
        )
    )
