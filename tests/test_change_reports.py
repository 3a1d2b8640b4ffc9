"""Tests for the CRM history, change attribution and routing reports, with hand-computed results."""

from datetime import date, datetime, timedelta
from itertools import combinations
from callsheet.operators.past_crm import expand_periods_to_days
from callsheet.reports import changes, queries
from callsheet.reports.routing import route_call_list
from tests.builders import account, app, make_df, collect_sorted_rows, write_tables


def write_change_history(output_dir, deals=()):
    """Write source tables containing a CRM change history and the given deals.

    Acme becomes a customer in February, its ARR rises then falls, and its account is deleted.
    Bolt's parent account is created in February.
    """
    activity_fields = {"account_owner": "Rep One", "last_activity_date": "2026-01-10"}
    history = [
        (
            datetime(2026, 1, 10),
            account("a", "Acme", type="Prospect", **activity_fields),
        ),
        (
            datetime(2026, 2, 10, 23, 59),
            account("a", "Acme", type="Customer", active_arr="100"),
        ),
        (datetime(2026, 3, 1), account("a", "Renamed", "acme.test", active_arr="150")),
        (datetime(2026, 4, 30), account("a", "Acme", active_arr="120")),
        (datetime(2026, 6, 2), {"crm_id": "a", "change_kind": "delete"}),
        (
            datetime(2026, 2, 5),
            account("b", "Bolt Holdings", type="Customer", active_arr="7"),
        ),
    ]
    return write_tables(
        output_dir,
        app_identification=[
            app("a1", "Acme", "Acme", "acme.test"),
            app("b1", "Bolt", "Bolt"),
        ],
        crm_account_archive=[
            {
                "change_id": i,
                "change_kind": "upsert",
                "updated_at": updated_at,
                **change,
            }
            for i, (updated_at, change) in enumerate(history)
        ],
        crm_deals=[
            {
                "deal_id": i,
                "publisher_id": publisher_id,
                "opened_date": day,
                "outcome": outcome,
            }
            for i, (publisher_id, day, outcome) in enumerate(deals)
        ],
    )


def test_deal_joins_account_state_as_of_end_of_opened_date(spark, tmp_path):
    days = [(1, 9), (2, 9), (2, 10), (3, 1), (6, 2)]
    deals = [("Acme", date(2026, *day), None) for day in days]
    deals += [
        (publisher_id, date(2026, 3, 1), None) for publisher_id in ("Bolt", "Stranger")
    ]
    joined_df = queries.deals_with_crm_as_of(
        spark, write_change_history(tmp_path, deals)
    )
    columns = (
        "deal_id",
        "crm_match_method",
        "account_type",
        "active_arr",
        "account_owner",
    )
    assert collect_sorted_rows(joined_df, *columns) == [
        (0, "unmatched", None, None, None),
        (1, "name", "Prospect", None, "Rep One"),
        (2, "name", "Customer", 100, None),
        (3, "domain", None, 150, None),
        (4, "unmatched", None, None, None),
        (5, "unmatched", None, None, None),
        (6, None, None, None, None),
    ]


def test_arr_bridge_classifies_monthly_movements(spark, tmp_path):
    bridge_df = queries.arr_monthly_bridge(spark, write_change_history(tmp_path))
    assert collect_sorted_rows(
        bridge_df, "month_end", "movement", "opening_arr", "closing_arr", "arr_change"
    ) == [
        ("2026-02-28", "new", 0, 100, 100),
        ("2026-03-31", "expansion", 100, 150, 50),
        ("2026-04-30", "contraction", 150, 120, -30),
        ("2026-05-31", "unchanged", 120, 120, 0),
        ("2026-06-30", "lost", 120, 0, -120),
    ]


def test_conversion_uses_prior_month_end_motion_including_possible_matches(
    spark, tmp_path
):
    deals = [
        ("Acme", date(2026, 2, 20), "Won"),
        ("Acme", date(2026, 3, 20), "Lost"),
        ("Bolt", date(2026, 2, 20), "Lost"),
        ("Bolt", date(2026, 3, 20), "Won"),
    ]
    rates_df = queries.motion_conversion(spark, write_change_history(tmp_path, deals))
    assert collect_sorted_rows(rates_df, "sales_motion", "deals", "win_rate") == [
        ("existing_customer", 1, 0.0),
        ("new_business", 2, 0.5),
        ("verify_crm_account", 1, 1.0),
    ]


def test_hot_domain_periods_are_distributed_across_partitions(spark, as_at_scale):
    key_schema = "key_kind STRING, match_key STRING"
    days = [date(2026, 1, 1) + timedelta(n) for n in range(40)]
    spans = list(combinations(days, 2))
    periods_df = make_df(
        spark,
        f"{key_schema}, since DATE, until DATE",
        [("domain", "hot", *s) for s in spans],
    )
    lookups_df = make_df(
        spark, f"{key_schema}, day DATE", [("domain", "hot", day) for day in days]
    )
    partition_ids_df = expand_periods_to_days(periods_df, lookups_df).selectExpr(
        "spark_partition_id() AS task"
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == sum((end - start).days for start, end in spans)
    assert len(partition_sizes) >= 7 and max(partition_sizes) < sum(partition_sizes) / 3


def test_mismatch_change_is_attributed_to_crm_or_sdk(spark):
    # Old and new states, each as (CRM type, number of apps on the home vendor).
    cases = {
        "crm": [("Prospect", 0), ("Customer", 0)],
        "sdk": [("Customer", 1), ("Customer", 0)],
        "either": [("Customer", 0), ("Partner", 1)],
        "both": [("Partner", 0), ("Churned", 1)],
        "no change": [("Partner", 0), ("Customer", 1)],
    }
    schema = """publisher_id STRING, crm_type STRING, home_app_count BIGINT,
        current_mmp_count BIGINT, ever_left_home BOOLEAN"""
    old_df, new_df = (
        make_df(
            spark,
            schema,
            [(name, *states[run], 1, False) for name, states in cases.items()],
        )
        for run in (0, 1)
    )
    assert collect_sorted_rows(
        changes.diff_mismatch_flags(old_df, new_df), "publisher_id", "cause", "new_flag"
    ) == [
        ("both", "both", "churned_on_home_sdk"),
        ("crm", "crm", "customer_without_home_sdk"),
        ("either", "either", None),
        ("sdk", "sdk", "customer_without_home_sdk"),
    ]


def test_unowned_rows_are_assigned_round_robin_by_territory_in_rank_order(spark):
    reps = [
        ("North", "Rep B"),
        ("North", "Rep A"),
        ("North", "Rep A"),
        ("South", "Rep C"),
    ]
    cases = [
        (("new_business", "North", None), ("proposed", "Rep A", 1)),
        (("win_back", "South", "Rep A"), ("owner", "Rep A", 2)),
        (("new_business", "North", None), ("proposed", "Rep B", 1)),
        (("partner", "North", "Rep B"), ("partnerships", None, 1)),
        (("new_business", "North", None), ("proposed", "Rep A", 3)),
        (("verify_crm_account", None, None), ("sales_ops", None, 1)),
        (("new_business", "West", None), ("sales_ops", None, 2)),
        (("new_business", None, None), ("proposed", "Rep A", 4)),
    ]
    owner_schema = "territory STRING, account_owner STRING"
    call_list_df = make_df(
        spark,
        f"publisher_id STRING, rank BIGINT, sales_motion STRING, {owner_schema}",
        [(f"P{rank}", rank, *row) for rank, (row, _) in enumerate(cases, 1)],
    )
    routed_df = route_call_list(call_list_df, make_df(spark, owner_schema, reps))
    assignments = collect_sorted_rows(
        routed_df, "rank", "route", "rep", "queue_position"
    )
    assert [row[1:] for row in assignments] == [expected for _, expected in cases]
