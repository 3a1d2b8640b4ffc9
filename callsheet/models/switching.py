"""Prediction of which apps will switch vendor within a year."""

from datetime import date

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.models.learning import (
    FeatureSpec,
    Predictions,
    classify,
    evaluate_classifier,
    log_scale,
)
from callsheet.operators.skew import salted_join
from callsheet.plans.market import Market
from callsheet.sources.scratch import materialize

FEATURES = FeatureSpec(
    numeric=[
        log_scale(column)
        for column in ("downloads", "revenue", "days_on_vendor", "installs", "siblings")
    ],
    categorical=["current_mmp", "app_category"],
)


def predict_switches(
    market: Market, cutoff: date, training_years: int = 2
) -> Predictions:
    """Predict the one-year switch probability of every app with a vendor on the cutoff date.

    The model is trained on yearly snapshots taken before the cutoff. Their label windows all end
    by the cutoff, so later installs cannot leak into the training data or features.
    """
    sibling_counts = market.apps.groupBy("publisher_id").agg(
        *named_columns(siblings="count(*) - 1")
    )
    app_features = salted_join(
        market.apps_with(market.staged("app_category"), market.app_totals),
        sibling_counts,
        ["publisher_id"],
        spread_by="app_id",
        hot=market.hot_publishers,
    ).select("app_id", "app_category", "downloads", "revenue", "siblings")
    snapshots = materialize(
        _build_yearly_snapshots(market.all_spans, cutoff, training_years).join(
            app_features, "app_id"
        )
    )
    scored = classify(
        snapshots.filter("years_back > 0"),
        snapshots.filter("years_back = 0"),
        FEATURES,
        label="switched",
        out="switch_probability",
    )
    predictions = scored.select(
        "app_id", "current_mmp", "switched", "switch_probability"
    )
    return evaluate_classifier(predictions, "switched", "switch_probability")


def _build_yearly_snapshots(
    spans: DataFrame, cutoff: date, training_years: int
) -> DataFrame:
    """Snapshot each app at the start of each year and label whether it switched during that year."""
    year_start = f"add_months({sql_literal(cutoff)}, -12 * years_back)"
    year_end = f"add_months({sql_literal(cutoff)}, 12 - 12 * years_back)"
    history_filter = f"FILTER (WHERE span_start <= {year_start})"
    label_filter = (
        f"FILTER (WHERE span_start > {year_start} AND span_start <= {year_end})"
    )
    current_mmp = f"max(mmp) FILTER (WHERE span_start <= {year_start} AND {year_start} < span_end)"
    has_switched = f"min(mmp) {label_filter} < {current_mmp} OR max(mmp) {label_filter} > {current_mmp}"
    return (
        spans.selectExpr("*", f"explode(sequence(0, {training_years})) AS years_back")
        .groupBy("app_id", "years_back")
        .agg(
            *named_columns(
                current_mmp=current_mmp,
                days_on_vendor=f"min(datediff({year_start}, span_start)) {history_filter}",
                installs=f"count(*) {history_filter}",
                switched=f"({has_switched}) IS TRUE",
            )
        )
        .filter("current_mmp IS NOT NULL")
    )
