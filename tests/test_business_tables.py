"""Tests for the main vendor, signals, scores and both business tables, with hand-computed results."""

from fractions import Fraction

import pytest

from callsheet import Market, Params
from callsheet.functions.expressions import rounded_ratio
from callsheet.operators.performance import pivot_by_platform
from callsheet.operators.rollup import get_main_vendor
from callsheet.operators.scoring import (
    SCORE_COLUMNS,
    weighted_percentile_expr,
    publisher_scores,
)
from callsheet.reports.revenue import (
    aggregate_arr_with_app_filter,
    get_publisher_profile,
)
from tests.builders import (
    HOME_VENDOR,
    account,
    app,
    make_df,
    make_market,
    collect_sorted_rows,
)

LONG_AGO = "2023-03-01"
RENEWING = "2023-10-01"
LAST_WEEK = "2026-09-07"
PUBLISHER_SIZE_SCHEMA = (
    "publisher_id STRING, downloads BIGINT, users BIGINT, revenue BIGINT"
)


def build_market(spark, installs, **extracts):
    """Build a market where each app's publisher is the part of its ID before the first dot."""
    publisher_by_app = {
        install[0]: install[0].partition(".")[0] for install in installs
    }
    apps = [
        app(app_id, publisher, name=publisher)
        for app_id, publisher in publisher_by_app.items()
    ]
    return make_market(
        spark, app_identification=apps, sdk_installs=installs, **extracts
    )


def test_main_vendor_is_chosen_by_downloads_not_app_count(spark):
    downloads = {"p.1": "700", "p.2": "60", "p.3": "40", "p.4": None, "zero": "0"}
    market = build_market(
        spark,
        [
            (app_id, "Alpha" if app_id == "p.1" else "Beta", LONG_AGO)
            for app_id in downloads
        ],
        app_performance=[(app_id, "iOS", count) for app_id, count in downloads.items()],
    )
    assert collect_sorted_rows(get_main_vendor(market.footprints)) == [
        ("p", "Alpha", "Alpha 88% (1 app), Beta 13% (3 apps)", 2),
        ("zero", "Beta", None, 1),
    ]


def test_pivot_includes_all_rows_and_returns_null_for_missing_platform(spark):
    rows = [
        ("a", "iOS", "1"),
        ("a", "iOS", "2"),
        ("a", "ios", "4"),
        ("a", "Web", "8"),
        ("a", None, "16"),
    ]
    staged = make_market(
        spark, app_performance=[*rows, ("b",), (None, "iOS", "1")]
    ).staged
    columns = ("app_id", "platforms", "downloads", "ios_downloads", "android_downloads")
    assert collect_sorted_rows(
        pivot_by_platform(staged("app_performance")), *columns
    ) == [
        ("a", "Web, iOS, iOS, ios", 31, 3, None),
        ("b", None, None, None, None),
    ]


def test_each_publisher_gets_highest_priority_signal(spark):
    installs = [
        ("leaver.1", HOME_VENDOR, LONG_AGO),
        ("leaver.1", "Alpha", LAST_WEEK),
        ("leaver.2", "Beta", RENEWING),
        ("renewer.1", "Alpha", RENEWING),
        ("renewer.2", "Beta", LONG_AGO),
        ("renewer.2", "Alpha", LAST_WEEK),
        ("mover", "Alpha", LONG_AGO),
        ("mover", "Beta", LAST_WEEK),
        ("adopter.1", "Alpha", LONG_AGO),
        ("adopter.1", HOME_VENDOR, LAST_WEEK),
        ("adopter.2", None, None),
        ("convert", "Alpha", LONG_AGO),
        ("convert", HOME_VENDOR, LAST_WEEK),
        ("loyal", HOME_VENDOR, RENEWING),
        ("newcomer", "Alpha", LAST_WEEK),
    ]
    assert dict(
        collect_sorted_rows(
            build_market(spark, installs).call_list(), "publisher_id", "signal"
        )
    ) == {
        "leaver": "left_home_sdk",
        "renewer": "competitor_renewal",
        "mover": "switched_to_competitor",
        "adopter": "adopted_home_sdk",
        "loyal": "home_sdk_renewal",
    }


def test_sales_motion_uses_crm_and_mismatch_compares_crm_with_installs(spark):
    vendors = {
        "a": "Alpha",
        "b": HOME_VENDOR,
        "c.1": HOME_VENDOR,
        "c.2": HOME_VENDOR,
        "d": HOME_VENDOR,
        "e": None,
        "f": "Alpha",
    }
    account_types = {
        "a": "Customer",
        "b": "Prospect",
        "c": "Prospect",
        "d": "Churned",
        "e": "Customer",
    }
    market = build_market(
        spark,
        [
            *((app_id, mmp, LONG_AGO) for app_id, mmp in vendors.items()),
            ("c.2", "Alpha", "2023-04-01"),
        ],
        crm_accounts=[
            *(
                account(name, name, type=account_type)
                for name, account_type in account_types.items()
            ),
            account("f", "F Holdings", type="Customer"),
        ],
    )
    assert collect_sorted_rows(
        market.publishers, "publisher_id", "sales_motion", "crm_sdk_mismatch"
    ) == [
        ("a", "existing_customer", "customer_without_home_sdk"),
        ("b", "new_business", "prospect_on_home_sdk"),
        ("c", "new_business", "prospect_left_home_sdk"),
        ("d", "win_back", "churned_on_home_sdk"),
        ("e", "existing_customer", None),
        ("f", "verify_crm_account", "customer_without_home_sdk"),
    ]


def test_active_arr_is_additive_and_repeated_arr_is_filterable(spark):
    golden_df = build_market(
        spark,
        [
            ("p.1", "Alpha", LONG_AGO),
            ("p.2", "Beta", LONG_AGO),
            ("p.3", "Alpha", LONG_AGO),
        ],
        app_performance=[("p.2", "iOS", "1", "1", "-5")],
        crm_accounts=[account("1", "P", active_arr="800")],
    ).golden_apps()
    assert collect_sorted_rows(
        golden_df, "app_id", "publisher_active_arr", "publisher_arr_repeated"
    ) == [
        ("p.1", None, 800),
        ("p.2", 800, 800),
        ("p.3", None, 800),
    ]
    assert collect_sorted_rows(
        aggregate_arr_with_app_filter(golden_df, "current_mmp = 'Alpha'")
    ) == [(2, 1, 800)]
    assert collect_sorted_rows(
        get_publisher_profile(golden_df, "p"), "apps", "arr"
    ) == [(3, 800)]
    assert get_publisher_profile(golden_df, "nobody").isEmpty()


def test_list_aggregations_are_pruned_unless_selected(
    spark, awkward, configure, capsys
):
    configure("spark.sql.maxPlanStringLength", 10**7)
    golden_df = Market.from_parquet(spark, awkward).business_tables().golden_apps

    def plan_has_collect_list(df):
        df.explain()
        return "collect_list" in capsys.readouterr().out

    assert plan_has_collect_list(golden_df.select("crm_duplicate_ids"))
    assert not plan_has_collect_list(
        golden_df.drop("crm_duplicate_ids", "mmp_history", "platforms")
    )


def test_ties_share_percentile_and_nulls_count_as_largest(spark):
    sizes = [
        ("a", 10, 10, 10),
        ("b", 10, 10, 10),
        ("c", 30, 30, 30),
        ("d", None, 5, None),
    ]
    scores_df = publisher_scores(make_df(spark, PUBLISHER_SIZE_SCHEMA, sizes), Params())
    assert collect_sorted_rows(scores_df, "publisher_id", *SCORE_COLUMNS) == [
        ("a", 3, 0.0833, 0.1667, 0.0, 2, 2, 2),
        ("b", 4, 0.0833, 0.1667, 0.0, 2, 2, 2),
        ("c", 1, 0.75, 0.8333, 0.6667, 1, 1, 1),
        ("d", 2, 0.75, 0.5, 1.0, 4, 4, 4),
    ]


def test_null_ordering_and_volume_weight_are_configurable(spark):
    sizes = [("a", 1, 1, 9), ("b", 2, 2, 8), ("c", None, None, None)]
    params = Params(volume_weight=0.1, unknown_is_smallest=True)
    scores_df = publisher_scores(make_df(spark, PUBLISHER_SIZE_SCHEMA, sizes), params)
    assert collect_sorted_rows(
        scores_df, "rank", "publisher_id", "performance_score", "revenue_rank"
    ) == [
        (1, "a", 0.95, 1),
        (2, "b", 0.55, 2),
        (3, "c", 0.0, 3),
    ]


def test_single_publisher_scores_zero(spark):
    scores_df = publisher_scores(
        make_df(spark, PUBLISHER_SIZE_SCHEMA, [("a", 1, 1, 1)]), Params()
    )
    assert collect_sorted_rows(scores_df, "publisher_id", *SCORE_COLUMNS) == [
        ("a", 1, 0.0, 0.0, 0.0, 1, 1, 1)
    ]


def test_weighted_percentile_rounds_half_up_at_any_scale(spark):
    counts_df = make_df(
        spark,
        "downloads_below BIGINT, users_below BIGINT, revenue_below BIGINT, population BIGINT",
        [(57 * scale,) * 3 + (800 * scale + 1,) for scale in (1, 10**10)],
    )
    score_expr = weighted_percentile_expr(123_456_789, 10**9)
    assert collect_sorted_rows(counts_df.selectExpr(f"{score_expr} AS score")) == [
        (0.0713,),
        (0.0713,),
    ]


def test_ratios_round_half_away_from_zero_for_any_scale_and_sign(spark):
    pairs = [
        (numerator * scale, denominator * scale)
        for numerator in (-7, -1, 0, 1, 3, 7)
        for denominator in (-8, 0, 3, 8)
        for scale in (1, 10**15, 10**18)
    ]

    def expected_percent(numerator, denominator):
        exact = Fraction(100 * numerator, denominator)
        return int(exact + Fraction(1 if exact > 0 else -1, 2))

    ratios_df = make_df(spark, "a BIGINT, b BIGINT", pairs).selectExpr(
        "*", rounded_ratio("a", "b", 100)
    )
    assert ratios_df.collect() == [
        (a, b, expected_percent(a, b) if b else None) for a, b in pairs
    ]


@pytest.mark.parametrize(
    "settings",
    [{"volume_weight": 1.5}, {"renewal_window_days": -1}, {"home_vendor": ""}],
)
def test_rejects_invalid_params(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        Params(**settings)
