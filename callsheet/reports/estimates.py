"""Approximate market-wide metrics from mergeable sketches, for when exact ranks are not needed."""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, sql_literals, named_columns
from callsheet.operators.performance import MEASURES
from callsheet.operators.staging import IS_COMPLETE_INSTALL
from callsheet.sources.scratch import materialize

# Accuracy for `percentile_approx`: the relative rank error is at most 1/10,000.
SKETCH_ACCURACY = 10_000

# Percentiles are looked up in a grid of 2^9 - 1 cut points, about 0.002 apart.
GRID_BITS = 9

# HyperLogLog sketches with 2^14 buckets have a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_publisher_scores(
    totals: DataFrame, volume_weight: float = 0.5
) -> DataFrame:
    """Estimate each publisher's percentile ranks (within 0.01) and score, propagating nulls.

    The first pass sketches each measure's distribution; the second binary searches the cut points
    for each value. Neither pass sorts or shuffles the publishers.
    """
    totals = materialize(totals)
    num_bins = 2**GRID_BITS
    probabilities = f"array({sql_literals(i / num_bins for i in range(1, num_bins))})"
    sketches = totals.selectExpr(
        *(
            f"struct(count({m}), percentile_approx(double({m}), {probabilities}, {SKETCH_ACCURACY}))"
            for m in MEASURES
        )
    ).first()

    def percentile_rank_expr(
        measure: str, non_null_count: int, cut_points: list[float] | None
    ) -> str:
        if non_null_count < 2:
            return f"IF({measure} IS NULL, NULL, 0D)"
        strides = sql_literals(2**bit for bit in reversed(range(GRID_BITS)))
        is_smaller = f"element_at(array({sql_literals(cut_points)}), passed + stride) < double({measure})"
        search_step = f"(passed, stride) -> IF({is_smaller}, passed + stride, passed)"
        approx_rank = f"ceil(aggregate(array({strides}), 0, {search_step}) * {non_null_count}L / {num_bins})"
        return f"IF({measure} IS NULL, NULL, least({approx_rank} / {non_null_count - 1}L, 1D))"

    volume_expr = "(downloads_percentile + users_percentile) / 2"
    score_expr = f"{float(volume_weight)}D * {volume_expr} + {1 - float(volume_weight)}D * revenue_percentile"
    percentile_exprs = (
        f"{percentile_rank_expr(measure, *sketch)} AS {measure}_percentile"
        for measure, sketch in zip(MEASURES, sketches, strict=True)
    )
    return totals.selectExpr("publisher_id", "app_count", *percentile_exprs).selectExpr(
        "*", f"{score_expr} AS performance_score"
    )


def estimate_vendor_reach(install_reports: DataFrame) -> DataFrame:
    """Estimate distinct app and publisher counts per vendor by day, by week and overall.

    The feed is scanned once to build daily sketches, which are merged for the longer periods.
    """
    daily_sketches = (
        install_reports.filter(IS_COMPLETE_INSTALL)
        .groupBy("mmp", *named_columns(day="to_date(updated_at)"))
        .agg(
            *named_columns(
                deliveries="count(*)",
                apps=f"hll_sketch_agg(app_id, {DISTINCT_SKETCH_BITS})",
                publishers=f"hll_sketch_agg(publisher_id, {DISTINCT_SKETCH_BITS})",
            )
        )
    )
    periods_expr = "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL)"
    return (
        daily_sketches.selectExpr("*", f"{periods_expr} AS (period_kind, period_start)")
        .groupBy("mmp", "period_kind", "period_start")
        .agg(
            *named_columns(
                deliveries="sum(deliveries)",
                approx_apps="hll_sketch_estimate(hll_union_agg(apps))",
                approx_publishers="hll_sketch_estimate(hll_union_agg(publishers))",
            )
        )
    )


def estimate_metric_quantiles(apps: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of each measure per app category."""
    stack_args = ", ".join(
        f"{sql_literal(measure)}, double({measure})" for measure in MEASURES
    )
    sketch_expr = f"percentile_approx(value, array({sql_literals(QUANTILES.values())}), {SKETCH_ACCURACY})"
    quantile_aggs = {name: f"{sketch_expr}[{i}]" for i, name in enumerate(QUANTILES)}
    return (
        apps.selectExpr(
            "app_category", f"stack({len(MEASURES)}, {stack_args}) AS (metric, value)"
        )
        .filter("value IS NOT NULL")
        .groupBy("app_category", "metric")
        .agg(*named_columns(apps="count(*)", **quantile_aggs, max_value="max(value)"))
    )
