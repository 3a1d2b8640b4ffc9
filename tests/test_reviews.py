"""Tests that manual reviews add or remove matches and re-merge a shared key's remaining accounts."""

import random
from datetime import datetime

from callsheet.reports.queries import apply_match_reviews
from callsheet.sql_definitions import load_sql_definition
from tests.builders import account, app, collect_sorted_rows, write_tables
from tests.comparison import assert_matches_sql


def make_simultaneous_reviews(*decisions):
    """Build review rows with the same timestamp from (account, publisher, is_match) tuples."""
    return [
        (i, *decision, datetime(2026, 5, 1)) for i, decision in enumerate(decisions)
    ]


def test_reviews_confirm_or_reject_matches_and_clear_suggestions(spark, tmp_path):
    names = ["Acme", "Bolt", "Core", "Dune", "Echo", "Fern"]
    input_dir = write_tables(
        tmp_path,
        app_identification=[app(name, name, name, f"{name}.test") for name in names],
        crm_accounts=[
            account("a1", "Acme", "acme.test", type="Customer", active_arr="900"),
            account("a2", "Acme", type="Churned", active_arr="5"),
            account("b1", "Bolt", type="Partner"),
            account("b2", "Bolt Holdings"),
            account("c1", "Core Holdings", type="Customer", active_arr="70"),
            account("d1", "Dune Holdings", type="Prospect"),
            account("f1", "Fern Holdings"),
        ],
        match_reviews=make_simultaneous_reviews(
            *[("a1", "Acme", is_match) for is_match in (True, False, None)],
            ("a2", "Acme", True),
            ("b1", "Bolt", False),
            ("c1", "Core", True),
            ("c1", "Echo", True),
            ("d1", "Echo", True),
            ("f1", "Stranger", True),
            ("stranger", "Fern", True),
        ),
    )
    columns = (
        "crm_id",
        "crm_match_method",
        "crm_duplicate_count",
        "active_arr",
        "sales_motion",
    )
    assert collect_sorted_rows(
        apply_match_reviews(spark, input_dir), "publisher_id", *columns, "old_crm_id"
    ) == [
        ("Acme", "a2", "name", 0, 5, "win_back", "a1"),
        ("Bolt", None, "unmatched", 0, None, "new_business", "b1"),
        ("Core", "c1", "review", 0, 70, "existing_customer", None),
        ("Dune", None, "unmatched", 0, None, "new_business", None),
        ("Echo", "c1", "review", 1, 70, "existing_customer", None),
        ("Fern", None, "unmatched", 0, None, "verify_crm_account", None),
    ]


def test_many_rejections_on_shared_keys_match_pairwise_sql(
    spark, tmp_path, as_at_scale
):
    rng = random.Random(6)

    def make_random_account(crm_id, name, website=None):
        return account(
            crm_id,
            name,
            website,
            type=rng.choice(["Customer", "Prospect", "Churned", None]),
            active_arr=rng.choice([None, *map(str, range(9))]),
            last_activity_date=rng.choice([None, "2026-01-01", "2026-02-01"]),
            account_owner=rng.choice([None, f"Rep {crm_id}"]),
        )

    keys_by_kind = {
        "site": ("Other", "hub.test"),
        "name": ("Hub",),
        "parent": ("Spoke Holdings",),
    }
    accounts = [
        make_random_account(f"{kind}{i}", *keys)
        for kind, keys in keys_by_kind.items()
        for i in range(6)
    ]
    publisher_keys = [("Hub", "hub.test"), ("Hub", None), ("Spoke", None)]
    apps = [app(f"a{i}", f"P{i}", *publisher_keys[i % 3]) for i in range(60)]
    rejections = [
        (row["crm_id"], f"P{i}", False)
        for i in range(60)
        for row in accounts
        if rng.random() < i / 55
    ]
    confirmations = [
        ("parent0", "P0", True),
        ("site1", "P1", True),
        ("name2", "P59", True),
    ]
    reviews = make_simultaneous_reviews(*rejections, *confirmations)
    input_dir = write_tables(
        tmp_path, app_identification=apps, crm_accounts=accounts, match_reviews=reviews
    )
    reviewed_df = apply_match_reviews(spark, input_dir)
    assert_matches_sql(
        reviewed_df, load_sql_definition("apply_match_reviews"), input_dir
    )
