"""Tests for model quality on holdout data and for data leakage."""

import numpy as np
import pytest

from callsheet.models import queries
from callsheet.sources.tables import StoredTable
from tests.awkward_tables import generate_edge_case_tables
from tests.builders import write_tables

# Maps each model to the dataset it must score.
MODELS = {
    queries.deal_win_model: "scored_deals",
    queries.switch_propensity_model: "scored_apps",
    queries.account_match_model: "scored_reviews",
    queries.revenue_estimate_model: "estimated_apps",
}


@pytest.fixture
def run_large(spark, data_root, tmp_path, caplog):
    """Run a model on the largest sample and return its predictions and stored metrics."""

    def run(model):
        scored_df = model(spark, str(data_root / "sf0.1"), quality_folder=str(tmp_path))
        (metrics,) = StoredTable(spark, str(tmp_path)).read().collect()
        assert f"{metrics.model} on held-out rows" in caplog.text
        return scored_df, metrics

    return run


def get_labeled_predictions(scored_df):
    """Return the labels and probabilities (the last two columns) of all labeled rows."""
    pairs = [row[-2:] for row in scored_df.collect() if row[-2] is not None]
    labels, probabilities = map(np.array, zip(*pairs))
    return labels, probabilities


def auc(labels, probabilities):
    negative_scores = np.sort(probabilities[~labels])
    doubled_ranks = sum(
        np.searchsorted(negative_scores, probabilities[labels], side)
        for side in ("left", "right")
    )
    return doubled_ranks.mean() / (2 * len(negative_scores))


def predictions(model, spark, input_dir):
    return {row[0]: row[-1] for row in model(spark, input_dir).collect()}


@pytest.mark.parametrize(
    ("model", "least_auc"),
    [
        (queries.deal_win_model, 0.68),
        (queries.switch_propensity_model, 0.64),
        (queries.account_match_model, 0.93),
    ],
)
def test_classifier_meets_min_auc_and_matches_stored_metrics(
    run_large, model, least_auc
):
    scored_df, metrics = run_large(model)
    labels, probabilities = get_labeled_predictions(scored_df)
    assert auc(labels, probabilities) >= least_auc
    assert (
        metrics.rows,
        metrics.observed_rate,
        metrics.predicted_rate,
    ) == pytest.approx((len(labels), labels.mean(), probabilities.mean()))
    assert metrics.auc == pytest.approx(auc(labels, probabilities), abs=1e-3)
    if model is queries.deal_win_model:
        assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.05)


def test_revenue_model_beats_mean_baseline_and_matches_stored_metrics(run_large):
    scored_df, metrics = run_large(queries.revenue_estimate_model)
    holdout = scored_df.filter("row_kind = 'test'").collect()
    actual, estimated = np.log1p(
        [(float(row.revenue), row.estimated_revenue) for row in holdout]
    ).T
    rmse = np.sqrt(np.mean((estimated - actual) ** 2))
    assert rmse <= 0.75 * actual.std()
    assert (metrics.log_rmse, metrics.log_spread) == pytest.approx((rmse, actual.std()))


@pytest.fixture(scope="module")
def other_future(tmp_path_factory):
    """Map each model to a copy of the edge-case tables with its holdout data modified."""

    def write_modified_tables(table, is_holdout, **overrides):
        tables = generate_edge_case_tables(seed=1)
        tables[table] = [
            {**row, **overrides} if is_holdout(row) else row for row in tables[table]
        ]
        return write_tables(tmp_path_factory.mktemp(table), **tables)

    def get_trimmed(row, column):
        return (row[column] or "").strip()

    return {
        queries.deal_win_model: write_modified_tables(
            "crm_deals",
            lambda row: not row["closed_date"]
            or row["closed_date"] >= queries.DEAL_CUTOFF,
            outcome="Won",
        ),
        queries.switch_propensity_model: write_modified_tables(
            "sdk_installs",
            lambda row: get_trimmed(row, "install_date") > str(queries.SWITCH_CUTOFF),
            mmp=None,
        ),
        queries.account_match_model: write_modified_tables(
            "match_reviews",
            lambda row: row["reviewed_at"] >= queries.REVIEW_CUTOFF,
            is_same_company=False,
        ),
        queries.revenue_estimate_model: write_modified_tables(
            "app_performance",
            lambda row: get_trimmed(row, "app_id").endswith(("0", "5")),
            revenue="123456",
        ),
    }


@pytest.mark.parametrize("model", MODELS)
def test_holdout_labels_do_not_leak_into_model(spark, awkward, other_future, model):
    original = predictions(model, spark, awkward)
    modified = predictions(model, spark, other_future[model])
    upper_bound = np.inf if model is queries.revenue_estimate_model else 1
    assert len(set(original.values())) > 1
    assert all(0 <= value < upper_bound for value in original.values())
    assert {key: modified[key] for key in original} == pytest.approx(original, rel=1e-6)


@pytest.mark.parametrize("model", [queries.deal_win_model, queries.account_match_model])
def test_probabilities_default_to_one_half_without_training_data(spark, awkward, model):
    scored_df = model(spark, awkward, cutoff=queries.REVIEW_CUTOFF.replace(year=2000))
    assert {row[-1] for row in scored_df.collect()} == {0.5}
