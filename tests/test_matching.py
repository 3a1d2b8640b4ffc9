"""Tests for account-to-publisher matching, deduplication and the cleanup reports built on both."""

from pyspark.sql.functions import expr

from callsheet.operators.duplicates import rank_duplicate_accounts
from callsheet.reports import crm_hygiene
from tests.builders import account, app, make_market, collect_sorted_rows

PUBLISHERS = [app("a", "P1", "Acme", "acme.test"), app("b", "P2", "Bolt", "bolt.test")]


def matches(spark, accounts, apps=PUBLISHERS):
    market = make_market(spark, app_identification=apps, crm_accounts=accounts)
    return collect_sorted_rows(market.matches, "crm_id", "publisher_id", "match_method")


def get_merged_crm_record(spark, accounts):
    market = make_market(
        spark, app_identification=PUBLISHERS[:1], crm_accounts=accounts
    )
    return market.crm.first()


def test_domain_match_takes_precedence_over_name_match(spark):
    accounts = [
        account("1", "Bolt", "acme.test"),
        account("2", "Bolt Inc", "typo.test"),
    ]
    assert matches(spark, accounts) == [("1", "P1", "domain"), ("2", "P2", "name")]


def test_null_and_empty_keys_do_not_match(spark):
    apps = [app("a", "P1", "会社", "N/A"), app("b", "P2")]
    assert matches(spark, [account("1", "商店", "N/A"), account("2")], apps) == []


def test_publisher_name_variants_do_not_duplicate_matches(spark):
    apps = [
        app("a", "P1", "Acme", "acme.test"),
        app("b", "P1", "Acme Games", "acme.test"),
    ]
    assert matches(spark, [account("1", "Acme", "acme.test")], apps) == [
        ("1", "P1", "domain")
    ]


def test_holding_company_is_suggested_only_when_both_sides_are_unmatched(spark):
    apps = [*PUBLISHERS, app("c", "P3", "Core"), app("d", "P4", "Core Holdings")]
    accounts = [
        account("1", "Acme Holdings"),
        account("2", "Bolt Holdings"),
        account("3", "Bolt"),
        account("4", "Core Holdings"),
    ]
    assert matches(spark, accounts, apps) == [
        ("1", "P1", "possible"),
        ("3", "P2", "name"),
        ("4", "P4", "name"),
    ]


def test_possible_match_is_reported_but_not_linked(spark):
    row = get_merged_crm_record(
        spark,
        [
            account(
                "1", "Acme Holdings", "parent.test", type="Customer", active_arr="900"
            )
        ],
    )
    assert (row.crm_match_method, row.crm_id, row.active_arr) == (
        "unmatched",
        None,
        None,
    )
    possible_match = (
        row.possible_crm_id,
        row.possible_account_type,
        row.possible_active_arr,
    )
    assert possible_match == ("1", "Customer", 900)


def test_merge_preserves_values_from_non_surviving_duplicates(spark):
    row = get_merged_crm_record(
        spark,
        [
            account(
                "1", "Acme (Duplicate)", "acme.test", type="Customer", active_arr="500"
            ),
            account(
                "2",
                "Acme",
                type="Prospect",
                active_arr="0",
                last_activity_date="2026-03-01",
            ),
            account(
                "3", "Acme", account_owner="Recent Rep", last_activity_date="2026-02-01"
            ),
            account(
                "4", "Acme", account_owner="Former Rep", last_activity_date="2026-01-01"
            ),
            account("5", "Acme", account_owner="Idle Rep", active_arr="300"),
        ],
    )
    assert (row.crm_id, row.account_type, row.crm_match_method) == (
        "2",
        "Prospect",
        "domain",
    )
    assert (row.active_arr, row.account_owner) == (500, "Recent Rep")
    assert (row.crm_duplicate_count, row.crm_duplicate_ids) == (4, "1, 3, 4, 5")


def test_records_rank_by_duplicate_marker_type_arr_activity_and_id(spark, as_at_scale):
    accounts_in_rank_order = [
        account("j", "Acme", type="Customer"),
        account("i", "Acme", type="Partner", active_arr="9"),
        account("h", "Acme", type="Churned", active_arr="9"),
        account("g", "Acme", type="Prospect", active_arr="9"),
        account("f", "Acme", type="Prospect", active_arr=str(-(2**63))),
        account("e", "Acme", type="Prospect", last_activity_date="1960-01-01"),
        account("c", "Acme", type="Prospect"),
        account("d", "Acme", type="Prospect"),
        account("k", "Acme", type="customer", active_arr="99"),
        account("b", "Acme (DUPLICATE)", type="Customer"),
        account("a", None, "acme.test", type="Customer"),
    ]
    market = make_market(
        spark, app_identification=PUBLISHERS, crm_accounts=accounts_in_rank_order
    )
    ranked_df = rank_duplicate_accounts(market.matches, market.accounts)
    assert collect_sorted_rows(ranked_df, "record_rank", "crm_id") == [
        (rank, record["crm_id"])
        for rank, record in enumerate(accounts_in_rank_order, 1)
    ]


def test_near_miss_domains_have_edit_distance_one(spark):
    near_misses = [
        "xacmé.test",
        "cmé.test",
        "bcmé.test",
        "acme.test",
        "acm😀.test",
        "acmé.tes",
        "acmé.tests",
    ]
    non_matches = ["camé.test", "acmé.te", "xacme.test"]
    market = make_market(
        spark,
        app_identification=[app("a", "P1", "Acme", "acmé.test")],
        crm_accounts=[
            account(domain, "Other", domain) for domain in near_misses + non_matches
        ],
    )
    actual_df = crm_hygiene.find_near_miss_domains(
        market.accounts, market.publisher_keys, market.crm
    )
    assert collect_sorted_rows(actual_df, "crm_id") == [
        (domain,) for domain in sorted(near_misses)
    ]


def test_clusters_are_transitive_and_require_account_publisher_links(spark):
    market = make_market(
        spark,
        app_identification=[
            *PUBLISHERS,
            app("c", "P3", "Twin"),
            app("d", "P4", "Twin"),
        ],
        crm_accounts=[
            account("1", "Bolt", "acme.test"),
            account("2", "Other", "bolt.test"),
        ],
    )
    clusters_df = crm_hygiene.cluster_companies(market.accounts, market.publisher_keys)
    assert collect_sorted_rows(clusters_df.drop("member_kind")) == [
        *((member, "account:1", 2, 2) for member in ("1", "2", "P1", "P2")),
        ("P3", "publisher:P3", 0, 1),
        ("P4", "publisher:P4", 0, 1),
    ]


def test_reports_avoid_join_explosion_on_hot_domain(spark):
    num_copies = 50_000

    def replicate_rows(df, *id_columns):
        numbered_df = df.selectExpr(
            "*", f"explode(sequence(1, {num_copies})) AS number"
        )
        id_exprs = dict.fromkeys(id_columns, expr("lpad(number, 5, '0')"))
        return numbered_df.withColumns(id_exprs).drop("number")

    seed_market = make_market(
        spark,
        app_identification=[app("a", domain="shared.test")],
        crm_accounts=[
            account("1", website="shared.test"),
            account("typo", website="sharid.test"),
        ],
    )
    shared_df, typo_df = (
        seed_market.accounts.filter(f"crm_id = '{crm_id}'") for crm_id in ("1", "typo")
    )
    market = seed_market.with_staged(
        app_identification=replicate_rows(seed_market.apps, "app_id", "publisher_id"),
        crm_accounts=replicate_rows(shared_df, "crm_id").union(typo_df),
    )
    inputs = market.accounts, market.publisher_keys, market.crm

    grouped_issues = crm_hygiene.build_cleanup_list(*inputs).groupBy(
        "issue", "publisher_id", "merge_into"
    )
    assert collect_sorted_rows(grouped_issues.count()) == [
        ("duplicate_to_merge", "00001", "00001", num_copies - 1),
        ("no_owner", "00001", None, 1),
    ]
    assert crm_hygiene.find_near_miss_domains(*inputs).count() == num_copies
    review_exprs = ("true AS is_same_company", "0 AS reviewed_at", "0 AS review_id")
    reviews_df = market.apps.selectExpr(
        "app_id AS crm_id", "publisher_id", *review_exprs
    )
    precision_df = crm_hygiene.compute_match_tier_precision(reviews_df, *inputs)
    assert collect_sorted_rows(precision_df, "match_method", "reviewed_pairs") == [
        ("domain", num_copies)
    ]
