"""Tests that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest

from callsheet.operators.performance import MEASURES
from callsheet.reports import estimates, queries
from callsheet.sql_definitions import inline_dependencies
from tests.builders import make_df
from tests.comparison import run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward, data_root):
    return awkward if request.param == "awkward" else str(data_root / request.param)


def run_exact_sql(statement, data_dir):
    return run_sql(inline_dependencies(statement), data_dir)[1]


def assert_close_to_true_percentiles(pairs):
    non_null_pairs = sorted(pair for pair in pairs if pair[0] is not None)
    values = [value for value, _ in non_null_pairs]
    assert all(estimate is None for value, estimate in pairs if value is None)
    for value, estimate in non_null_pairs:
        assert 0 <= estimate <= 1
        assert (
            abs(estimate - bisect_left(values, value) / max(len(values) - 1, 1)) <= 0.01
        )
    for (value, estimate), (next_value, next_estimate) in pairwise(non_null_pairs):
        assert (
            estimate == next_estimate
            if value == next_value
            else estimate <= next_estimate
        )


def test_publisher_percentiles(spark, folder):
    scores = {
        row.publisher_id: row
        for row in queries.approx_publisher_scores(spark, folder).collect()
    }
    totals = run_exact_sql(
        "SELECT publisher_id, downloads, users, revenue FROM {{publisher_rollup}}",
        folder,
    )
    assert len(scores) == len(totals)
    for i, measure in enumerate(MEASURES, 1):
        assert_close_to_true_percentiles(
            [(total[i], scores[total[0]][f"{measure}_percentile"]) for total in totals]
        )
    for _, _, downloads, users, revenue, score in scores.values():
        has_all_measures = None not in (downloads, users, revenue)
        assert score == (
            pytest.approx((downloads + users) / 4 + revenue / 2)
            if has_all_measures
            else None
        )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 7, 64, 101, 513])
def test_percentiles_with_few_publishers(spark, size):
    totals_df = make_df(
        spark,
        "publisher_id STRING, app_count BIGINT, downloads BIGINT, users BIGINT, revenue BIGINT",
        [(str(i), i, i) for i in range(size)],
    )
    scores = estimates.estimate_publisher_scores(totals_df).collect()
    assert_close_to_true_percentiles(
        [(row.app_count, row.downloads_percentile) for row in scores]
    )


def test_vendor_reach(spark, folder):
    exact_counts = run_exact_sql(
        """
        SELECT mmp, period[1], period[2],
               count(*), count(DISTINCT app_id), count(DISTINCT publisher_id)
        FROM {{staged_reports}},
             unnest([('day', updated_at::DATE), ('week', date_trunc('week', updated_at)::DATE),
                     ('all', NULL)]) periods (period)
        WHERE is_usable
        GROUP BY ALL
        """,
        folder,
    )
    actual = {
        row[:3]: row[3:] for row in queries.approx_vendor_reach(spark, folder).collect()
    }
    assert len(actual) == len(exact_counts)
    for *key, deliveries, apps, publishers in exact_counts:
        expected_counts = [
            pytest.approx(count, rel=0.05, abs=2) for count in (apps, publishers)
        ]
        assert actual[tuple(key)] == (deliveries, *expected_counts)


def test_metric_quantiles(spark, folder):
    groups = run_exact_sql(
        """
        SELECT app_category, metric, list(value ORDER BY value)
        FROM (
            SELECT app_category, COLUMNS('^(downloads|users|revenue)$')::DOUBLE FROM {{golden_apps}}
        ) UNPIVOT (value FOR metric IN (downloads, users, revenue))
        GROUP BY ALL
        """,
        folder,
    )
    actual = {
        row[:2]: row for row in queries.approx_metric_quantiles(spark, folder).collect()
    }
    assert len(actual) == len(groups)
    for category, metric, values in groups:
        row, size = actual[category, metric], len(values)
        assert (row.apps, row.max_value) == (size, values[-1])
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in estimates.QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * size) <= 0.005 * size + 1 for rank in ranks
            )
