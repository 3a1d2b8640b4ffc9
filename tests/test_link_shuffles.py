"""Tests that linking publishers to the CRM avoids redundant shuffles on the same key."""

from tests.builders import account, app, make_market, collect_sorted_rows


def test_publisher_join_reuses_partitioning_of_merged_records(
    spark, as_at_scale, plan_of
):
    crm_df = make_market(
        spark,
        app_identification=[app("a", "P", "Acme", "acme.test"), app("b", "Q", "Bolt")],
        crm_accounts=[account("1", "Acme"), account("2", "Bolt Holdings")],
    ).crm
    assert plan_of(crm_df).count("hashpartitioning(key_kind") == 2
    assert collect_sorted_rows(
        crm_df, "publisher_id", "crm_id", "crm_match_method", "possible_crm_id"
    ) == [
        ("P", "1", "name", None),
        ("Q", None, "unmatched", "2"),
    ]
