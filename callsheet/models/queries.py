"""Model entry points. Each takes a Spark session and the folder of input tables.

They return the scored rows. Held-out metrics are written to the `callsheet` logger and to a
single-row table, stored in `quality_folder` if provided.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from callsheet.models.account_matching import predict_matches
from callsheet.models.deal_wins import predict_deal_wins
from callsheet.models.revenue import estimate_revenue
from callsheet.models.switching import predict_switches
from callsheet.operators.performance import pivot_by_platform
from callsheet.operators.staging import stage_deals, stage_reviews
from callsheet.plans.market import Market
from callsheet.sources.inputs import read_table

# Time-based split: each model trains on data known before its cutoff and is tested on later data.
DEAL_CUTOFF = date(2026, 6, 1)
SWITCH_CUTOFF = date(2025, 9, 14)
REVIEW_CUTOFF = datetime(2026, 7, 1)


def deal_win_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = DEAL_CUTOFF,
    quality_folder: str | None = None,
) -> DataFrame:
    """Predict the win probability of each deal opened on or after the cutoff."""
    deals_df = stage_deals(read_table(spark, folder, "crm_deals"))
    predictions = predict_deal_wins(
        Market.from_parquet(spark, folder), deals_df, cutoff
    )
    return predictions.reported("deal wins", quality_folder)


def switch_propensity_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = SWITCH_CUTOFF,
    quality_folder: str | None = None,
) -> DataFrame:
    """Predict the probability that each app switches vendor in the year after the cutoff."""
    predictions = predict_switches(Market.from_parquet(spark, folder), cutoff)
    return predictions.reported("vendor switches", quality_folder)


def account_match_model(
    spark: SparkSession,
    folder: str,
    cutoff: datetime = REVIEW_CUTOFF,
    quality_folder: str | None = None,
) -> DataFrame:
    """Predict the match probability of each account-publisher pair reviewed since the cutoff."""
    reviews_df = stage_reviews(read_table(spark, folder, "match_reviews"))
    predictions = predict_matches(
        Market.from_parquet(spark, folder), reviews_df, cutoff
    )
    return predictions.reported("account matches", quality_folder)


def revenue_estimate_model(
    spark: SparkSession, folder: str, quality_folder: str | None = None
) -> DataFrame:
    """Estimate revenue for apps that report none, and for a 20% holdout of the rest."""
    market = Market.from_parquet(spark, folder)
    performance_df = pivot_by_platform(market.staged("app_performance"))
    apps_df = market.apps_with(market.staged("app_category"), performance_df)
    return estimate_revenue(apps_df, market.hot_publishers).reported(
        "app revenue", quality_folder
    )
