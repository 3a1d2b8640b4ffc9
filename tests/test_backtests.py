"""Tests for point-in-time correctness: deals are classified using data from before they opened."""

from datetime import date, datetime

from callsheet.reports import queries
from tests.builders import account, app, collect_sorted_rows, write_tables


def account_type_change(change_id, crm_id, account_type, changed_at):
    record = account(crm_id, website=f"{crm_id}.com", type=account_type)
    timestamps = {"updated_at": changed_at, "received_at": changed_at}
    return {**record, **timestamps, "change_id": change_id, "change_kind": "upsert"}


def test_won_prospect_is_not_counted_as_existing_customer(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        app_identification=[
            app("1", "P", domain="early.com"),
            app("2", "Q", domain="late.com"),
            app("3", "keyless"),
        ],
        crm_account_archive=[
            account_type_change(1, "early", "Prospect", datetime(2026, 1, 5)),
            account_type_change(
                2, "early", "Customer", datetime(2026, 3, 31, 23, 59, 59)
            ),
            account_type_change(3, "late", "Churned", datetime(2026, 1, 5)),
            account_type_change(4, "late", "Customer", datetime(2026, 4, 1)),
        ],
        crm_deals=[
            (1, "P", date(2026, 3, 10), date(2026, 3, 31), "Won", 100),
            (2, "P", date(2026, 4, 1), None, None, 50),
            (3, "Q", date(2026, 4, 1), date(2026, 4, 1), "Won", 70),
            (4, "keyless", date(2026, 4, 2), date(2026, 5, 1), "Lost", 10),
            (5, "unknown", date(2026, 4, 2), date(2026, 5, 1), "Won", 999),
        ],
    )
    assert collect_sorted_rows(queries.motion_conversion(spark, input_dir)) == [
        ("none", "existing_customer", 1, 0, 0, None, 0),
        ("none", "new_business", 2, 1, 1, 0.5, 100),
        ("none", "win_back", 1, 1, 0, 1.0, 70),
    ]
