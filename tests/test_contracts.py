"""Tests for switches, contracts and renewals, with results hand-computed as of 14 September 2026."""

from datetime import date, timedelta

from callsheet import Params
from callsheet.functions.dates import next_anniversary
from callsheet.operators.history import explode_duplicates
from tests.builders import app, make_df, make_market, collect_sorted_rows


def build_market(spark, installs, **settings):
    """Build a market where each app's publisher is the first letter of its ID."""
    apps = [app(app_id, app_id[0]) for app_id in {install[0] for install in installs}]
    return make_market(
        spark, Params(**settings), app_identification=apps, sdk_installs=installs
    )


def test_recent_switch_threshold_is_inclusive(spark):
    installs = [
        ("a", "Alpha", "2022-04-12"),
        ("a", "Beta", "2026-05-17"),
        ("b", "Alpha", "2022-04-12"),
        ("b", "Beta", "2026-05-16"),
        ("c", "Alpha", "2026-09-14"),
        ("c", "Beta", "2026-09-15"),
        ("d", "Alpha", "2026-09-15"),
    ]
    columns = (
        "app_id",
        "previous_mmp",
        "current_mmp",
        "days_since_switch",
        "is_recent_switch",
    )
    assert collect_sorted_rows(
        build_market(spark, installs).vendor_state, *columns
    ) == [
        ("a", "Alpha", "Beta", 120, True),
        ("b", "Alpha", "Beta", 121, False),
        ("c", None, "Alpha", None, False),
    ]


def test_same_day_installs_and_duplicate_rows_count_as_switches(spark):
    installs = [("a", "Beta", "2026-01-01"), ("a", "Alpha", "2026-01-01")]
    installs += [("b", "Beta", "2026-01-01")] * 2
    columns = ("app_id", "previous_mmp", "current_mmp", "mmp_history")
    assert collect_sorted_rows(
        build_market(spark, installs).switches.filter("has_switched_mmp"), *columns
    ) == [
        ("a", "Beta", "Alpha", "Beta 2026-01-01 → Alpha 2026-01-01"),
        ("b", "Beta", "Beta", "Beta 2026-01-01 → Beta 2026-01-01"),
    ]


def test_home_vendor_name_supports_special_characters(spark):
    name = "O'Hara \\ Sons"
    market = build_market(spark, [("a", name, "2026-01-01")], home_vendor=name)
    assert collect_sorted_rows(market.switches, "is_on_home") == [(True,)]


def test_heavily_duplicated_installs_get_distinct_recency_ranks(spark):
    installs = [("a", "Alpha", "2026-01-01")] * 25_001 + [("a", "Beta", "2025-01-01")]
    spans = collect_sorted_rows(
        explode_duplicates(build_market(spark, installs).spans),
        "recency_rank",
        "mmp",
        "span_end",
    )
    assert spans == [
        (1, "Alpha", "9999-12-31"),
        *((rank, "Alpha", "2026-01-01") for rank in range(2, 25_002)),
        (25_002, "Beta", "2026-01-01"),
    ]


def test_contract_periods_split_only_on_coverage_gaps(spark):
    adjacent = [
        ("t1", "Alpha", "2023-01-01"),
        ("t1", "Beta", "2024-01-01"),
        ("t2", "Alpha", "2024-01-01"),
    ]
    with_gap = [
        ("g1", "Alpha", "2023-01-01"),
        ("g1", "Beta", "2024-01-01"),
        ("g2", "Alpha", "2024-01-02"),
    ]
    nested = [
        ("n1", "Alpha", "2021-01-01"),
        ("n1", "Beta", "2025-01-01"),
        ("n2", "Alpha", "2022-01-01"),
        ("n2", "Beta", "2022-06-01"),
        ("n3", "Alpha", "2024-01-01"),
    ]
    periods_df = build_market(
        spark, adjacent + with_gap + nested
    ).contract_periods.filter("mmp = 'Alpha'")
    assert collect_sorted_rows(periods_df.drop("mmp")) == [
        ("g", 1, "2023-01-01", "2024-01-01", 1, 0),
        ("g", 2, "2024-01-02", "9999-12-31", 1, 1),
        ("n", 1, "2021-01-01", "9999-12-31", 3, 1),
        ("t", 1, "2023-01-01", "9999-12-31", 2, 1),
    ]


def test_renewal_uses_publisher_contract_start_even_after_first_app_switches(spark):
    just_renewed = [("j1", "Alpha", "2025-08-20"), ("j2", "Alpha", "2025-09-30")]
    first_app_switched = [
        ("f1", "Alpha", "2022-08-15"),
        ("f1", "Beta", "2026-07-01"),
        ("f2", "Alpha", "2022-10-01"),
    ]
    state_df = build_market(
        spark, just_renewed + first_app_switched
    ).vendor_state.filter("current_mmp = 'Alpha'")
    assert collect_sorted_rows(
        state_df, "app_id", "next_renewal_date", "is_in_renewal_window"
    ) == [
        ("f2", "2027-08-15", False),
        ("j1", "2027-08-20", False),
        ("j2", "2027-08-20", False),
    ]


def test_renewal_window_bounds_are_inclusive(spark):
    start_dates = {
        "a": "2024-09-14",
        "b": "2025-12-13",
        "c": "2025-12-14",
        "d": "2026-09-14",
    }
    market = build_market(
        spark, [(app_id, "Alpha", start) for app_id, start in start_dates.items()]
    )
    assert collect_sorted_rows(
        market.renewals, "app_id", "days_to_renewal", "is_in_renewal_window"
    ) == [
        ("a", 0, True),
        ("b", 90, True),
        ("c", 91, False),
        ("d", 365, False),
    ]


def test_next_anniversary_matches_brute_force_search(spark):
    def find_anniversary(start, today):
        day = max(today, start + timedelta(1))
        is_leap_day = (start.month, start.day) == (2, 29)
        while True:
            is_february_end = day.month == 2 and (day + timedelta(1)).month == 3
            if (
                is_february_end
                if is_leap_day
                else (day.month, day.day) == (start.month, start.day)
            ):
                return day
            day += timedelta(1)

    days = [
        date(year, month, 1) + timedelta(offset)
        for year in range(2019, 2029)
        for month in (1, 3)
        for offset in (-2, -1, 0)
    ]
    pairs = [(start, today) for start in days for today in days if start <= today]
    actual_df = make_df(spark, "start DATE, today DATE", pairs).selectExpr(
        "*", next_anniversary("start", "today")
    )
    assert sorted(map(tuple, actual_df.collect())) == [
        (*pair, find_anniversary(*pair)) for pair in pairs
    ]
