"""Predict the win probability of new deals."""

from datetime import date

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal
from callsheet.models.learning import (
    FeatureSpec,
    Predictions,
    classify,
    evaluate_classifier,
    log_scale,
)
from callsheet.operators.performance import MEASURES
from callsheet.operators.signal_history import compute_signals_as_of
from callsheet.operators.skew import salted_join
from callsheet.plans.market import Market
from callsheet.sources.scratch import materialize

FEATURES = FeatureSpec(
    numeric=[log_scale(measure) for measure in (*MEASURES, "app_count")],
    categorical=["signal", "account_type", "home_app_count > 0"],
)


def predict_deal_wins(market: Market, deals_df: DataFrame, cutoff: date) -> Predictions:
    """Train on deals closed before the cutoff and score those opened on or after it.

    The features are the publisher's size and CRM status, and its signal as of the date the deal
    was opened.
    """
    dated_df = deals_df.selectExpr("*", "opened_date AS as_of_date")
    publishers_df = market.publisher_totals.drop("app_count").join(
        market.crm.select("publisher_id", "account_type"), "publisher_id"
    )
    signals_df = compute_signals_as_of(
        dated_df, market.all_spans, market.apps, market.params
    ).join(publishers_df, "publisher_id")
    features_df = materialize(
        salted_join(
            dated_df, signals_df, ["publisher_id", "as_of_date"], spread_by="deal_id"
        )
    )
    scored_df = classify(
        features_df.filter(
            f"opened_date < {sql_literal(cutoff)} AND closed_date < {sql_literal(cutoff)}"
        ),
        features_df.filter(f"opened_date >= {sql_literal(cutoff)}"),
        FEATURES,
        label="won",
        out="win_probability",
    )
    result_df = scored_df.select("deal_id", "publisher_id", "won", "win_probability")
    return evaluate_classifier(result_df, "won", "win_probability")
