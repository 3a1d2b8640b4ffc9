"""Revenue estimation for apps with no reported revenue."""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import first_match, named_columns
from callsheet.models.learning import FeatureSpec, Predictions, log_scale, regress
from callsheet.operators.skew import HotKeys, salted_join
from callsheet.sources.scratch import materialize

FEATURES = FeatureSpec(
    numeric=[
        log_scale("downloads"),
        log_scale("users"),
        f"try_divide({log_scale('coalesce(ios_downloads, 0)')}, {log_scale('downloads')})",
    ],
    categorical=["app_category", "ios_downloads IS NULL", "android_downloads IS NULL"],
)

# Hold out 20% of the apps with known revenue as the test set.
IS_HELD_OUT = "right(app_id, 1) IN ('0', '5')"

# Shrink each publisher's mean residual toward zero with a prior of this many zero-residual apps.
PUBLISHER_PRIOR_APPS = 3

# Approximate log of the largest revenue the tables can store.
_MAX_LOG_REVENUE = 83


def estimate_revenue(apps: DataFrame, hot: HotKeys | None = None) -> Predictions:
    """Estimate revenue for apps with null revenue (`missing`) and for the holdout set (`test`).

    Log revenue is regressed on size, platforms and category. Predictions are then adjusted by the
    smoothed mean residual of the publisher's training apps.

    Args:
        apps: Staged apps joined with their category and platform pivot.
    """
    split_expr = first_match(
        {"missing": "revenue IS NULL", "test": IS_HELD_OUT, "train": "true"}
    )
    feature_columns = (
        "app_category",
        "downloads",
        "users",
        "ios_downloads",
        "android_downloads",
    )
    dataset = materialize(
        apps.filter("revenue IS NULL OR revenue >= 0").select(
            "app_id",
            "publisher_id",
            "revenue",
            *feature_columns,
            *named_columns(row_kind=split_expr, actual="log1p(revenue)"),
        )
    )
    is_training = "row_kind = 'train'"
    predictions = regress(
        dataset.filter(is_training), dataset, FEATURES, label="actual", out="expected"
    )
    publisher_residuals = (
        predictions.filter(is_training)
        .groupBy("publisher_id")
        .agg(
            *named_columns(
                deviation=f"sum(actual - expected) / (count(*) + {PUBLISHER_PRIOR_APPS})"
            )
        )
    )
    out_of_sample = predictions.filter(f"NOT {is_training}")
    with_residuals = salted_join(
        out_of_sample,
        publisher_residuals,
        ["publisher_id"],
        "left",
        spread_by="app_id",
        hot=hot,
    )
    estimate_expr = f"expm1(least(greatest(expected + coalesce(deviation, 0), 0), {_MAX_LOG_REVENUE}))"
    estimates = materialize(
        with_residuals.selectExpr(
            "app_id", "row_kind", "revenue", f"{estimate_expr} AS estimated_revenue"
        )
    )
    test_metrics = estimates.filter("row_kind = 'test'").select(
        *named_columns(
            rows="count(*)",
            log_rmse="sqrt(avg(pow(log1p(estimated_revenue) - log1p(revenue), 2)))",
            log_spread="stddev_pop(log1p(revenue))",
        )
    )
    return Predictions(estimates, test_metrics.first().asDict())
