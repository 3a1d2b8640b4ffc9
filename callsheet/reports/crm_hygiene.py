"""CRM hygiene reports for revenue operations. They do not modify publisher-account links.

Publishers are aggregated by match key before joining to accounts, so a widely shared domain or
name does not cause a many-to-many join explosion.
"""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.graph import connected_components
from callsheet.operators.matching import (
    MATCH_KEY_COLUMNS,
    account_keys,
    is_holding_company,
    with_match_key,
)
from callsheet.operators.reviews import get_latest_review_decisions
from callsheet.operators.skew import salted_join
from callsheet.operators.typos import find_one_edit_candidates
from callsheet.sources.scratch import store

# Domain suffix that identifies placeholder websites.
PLACEHOLDER_DOMAIN_SUFFIX = ".example"


def build_cleanup_list(
    accounts: DataFrame, publisher_keys: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return one row per CRM record and issue, with the lowest affected publisher ID.

    The issues are a holding company to confirm, a placeholder website, a duplicate to merge into
    the publisher's surviving record, and a surviving record whose publisher has no owner.
    """
    survivor_keys = _join_keys_to_survivors(publisher_keys, crm)
    first_publishers = survivor_keys.groupBy(*MATCH_KEY_COLUMNS).agg(
        *named_columns(
            first="min(struct(publisher_id, survivor))",
            first_unlinked="min(IF(survivor IS NULL, publisher_id, NULL))",
        )
    )
    # The first publisher's survivor is a duplicate for the next one with a different survivor.
    other_survivor = (
        "IF(survivor <> first.survivor, struct(publisher_id, survivor), NULL)"
    )
    key_summary = (
        salted_join(
            survivor_keys, first_publishers, MATCH_KEY_COLUMNS, spread_by="publisher_id"
        )
        .groupBy(*first_publishers.columns)
        .agg(*named_columns(second=f"min({other_survivor})"))
    )
    unowned_publishers = crm.filter("crm_id IS NOT NULL AND account_owner IS NULL")
    unowned_accounts = unowned_publishers.groupBy("crm_id").agg(
        *named_columns(unowned="min(publisher_id)")
    )
    keyed_accounts = store(with_match_key(accounts, publisher_keys))
    account_matches = salted_join(
        keyed_accounts, key_summary, MATCH_KEY_COLUMNS, "left", spread_by="crm_id"
    ).select(
        "*",
        *named_columns(
            linked="IF(is_confirmed, first.publisher_id, NULL)",
            suggested="IF(is_confirmed, NULL, first_unlinked)",
            duplicate="IF(is_confirmed, IF(first.survivor <> crm_id, first, second), NULL)",
        ),
    )
    is_placeholder = f"endswith(company_domain, {sql_literal(PLACEHOLDER_DOMAIN_SUFFIX)}) IS NOT FALSE"
    issues_expr = f"""stack(4,
        'holdings_to_confirm', {is_holding_company("account_name_key")} AND linked IS NULL,
            suggested, NULL,
        'placeholder_website', {is_placeholder}, linked, NULL,
        'duplicate_to_merge', duplicate IS NOT NULL, duplicate.publisher_id, duplicate.survivor,
        'no_owner', unowned IS NOT NULL, unowned, NULL
    ) AS (issue, applies, publisher_id, merge_into)"""
    return (
        account_matches.join(unowned_accounts, "crm_id", "left")
        .selectExpr("crm_id", issues_expr, "account_name", "active_arr")
        .filter("applies")
        .drop("applies")
    )


def find_near_miss_domains(
    accounts: DataFrame, publisher_keys: DataFrame, crm: DataFrame
) -> DataFrame:
    """Find publishers whose domain is at edit distance 1 from an unmatched account's domain."""
    survivor_keys = _join_keys_to_survivors(publisher_keys, crm)
    unlinked_keys = (
        survivor_keys.filter("survivor IS NULL").select(*MATCH_KEY_COLUMNS).distinct()
    )
    accounts_with_domain = with_match_key(
        accounts.filter("company_domain IS NOT NULL"), publisher_keys
    )
    unconfirmed = accounts_with_domain.filter("NOT is_confirmed").selectExpr(
        "crm_id",
        "company_domain",
        "xxhash64(company_domain) AS typed_hash",
        *MATCH_KEY_COLUMNS,
    )
    unmatched_accounts = store(
        salted_join(
            store(unconfirmed),
            unlinked_keys,
            MATCH_KEY_COLUMNS,
            "left_anti",
            spread_by="crm_id",
        )
    )
    publisher_domains = survivor_keys.filter("key_kind = 'domain'").selectExpr(
        "publisher_id",
        "survivor IS NOT NULL AS publisher_is_linked",
        "match_key AS publisher_domain",
        "xxhash64(match_key) AS known_hash",
    )
    candidate_pairs = store(
        find_one_edit_candidates(
            unmatched_accounts, "company_domain", publisher_domains, "publisher_domain"
        )
    )
    candidate_publishers = salted_join(
        publisher_domains, candidate_pairs, ["known_hash"], spread_by="publisher_id"
    )
    return (
        salted_join(
            unmatched_accounts, candidate_publishers, ["typed_hash"], spread_by="crm_id"
        )
        .filter("levenshtein(company_domain, publisher_domain, 1) = 1")
        .select(
            "crm_id",
            "publisher_id",
            "publisher_domain",
            "company_domain",
            "publisher_is_linked",
        )
    )


def compute_match_tier_precision(
    reviews: DataFrame, accounts: DataFrame, publisher_keys: DataFrame, crm: DataFrame
) -> DataFrame:
    """Compute each matching tier's precision from manual reviews; unmatched pairs go in `none`."""
    decisions = get_latest_review_decisions(reviews)
    keyed_accounts = with_match_key(accounts, publisher_keys).select(
        "crm_id", "match_method", *MATCH_KEY_COLUMNS
    )
    survivor_keys = _join_keys_to_survivors(publisher_keys, crm).selectExpr(
        "*", "true AS shares_key"
    )
    is_match = "shares_key AND (match_method <> 'possible' OR survivor IS NULL)"
    tier_counts = (
        salted_join(
            store(decisions),
            keyed_accounts,
            ["crm_id"],
            "left",
            spread_by="publisher_id",
        )
        .transform(store)
        .transform(
            salted_join,
            survivor_keys,
            ["publisher_id", *MATCH_KEY_COLUMNS],
            "left",
            spread_by="crm_id",
        )
        .groupBy(*named_columns(match_method=f"IF({is_match}, match_method, 'none')"))
        .agg(*named_columns(reviewed_pairs="count(*)", same_pairs="count_if(is_same)"))
    )
    # There are at most four tiers, so it is safe to collect them into one row with their total.
    tiers_with_total = tier_counts.selectExpr(
        "collect_list(struct(*)) AS tiers", "sum(same_pairs) AS all_same"
    )
    return tiers_with_total.selectExpr("inline(tiers)", "all_same").selectExpr(
        *tier_counts.columns,
        "same_pairs / reviewed_pairs AS same_rate",
        "try_divide(same_pairs, all_same) AS share_of_same",
    )


def cluster_companies(accounts: DataFrame, publisher_keys: DataFrame) -> DataFrame:
    """Cluster accounts and publishers that are transitively connected by shared domains or names.

    Connected components run over match keys rather than member pairs. A key links its members only
    if both an account and a publisher have it; a member with several such keys connects those keys.
    """
    node_expr = "key_kind || ':' || match_key AS node"
    account_nodes = account_keys(accounts).selectExpr("'account'", "crm_id", node_expr)
    publisher_nodes = publisher_keys.selectExpr(
        "'publisher'", "publisher_id", node_expr
    )
    member_columns = ["member_kind", "member_id"]
    member_nodes = store(
        account_nodes.union(publisher_nodes).toDF(*member_columns, "node")
    )
    is_account = "member_kind = 'account'"
    shared_nodes = (
        member_nodes.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(
            *named_columns(ties=f"bool_or({is_account}) AND NOT bool_and({is_account})")
        )
        .filter("ties")
    )
    member_links = store(
        salted_join(
            member_nodes, shared_nodes, ["node"], "left", spread_by="member_id"
        ).selectExpr(*member_columns, "IF(ties, node, NULL) AS other")
    )
    representative_nodes = store(
        member_links.groupBy(*member_columns).agg(*named_columns(node="min(other)"))
    )
    edges = salted_join(
        member_links.filter("other IS NOT NULL"),
        representative_nodes,
        member_columns,
        spread_by="other",
    )

    components = connected_components(edges)
    member_label = "member_kind || ':' || member_id"
    members = store(
        salted_join(
            representative_nodes, components, ["node"], "left", spread_by="member_id"
        ).selectExpr(
            *member_columns, f"coalesce(component, node, {member_label}) AS component"
        )
    )
    clusters = members.groupBy("component").agg(
        *named_columns(
            cluster_id=f"min({member_label})",
            cluster_accounts=f"count_if({is_account})",
            cluster_publishers=f"count_if(NOT {is_account})",
        )
    )
    return salted_join(members, clusters, ["component"], spread_by="member_id").drop(
        "component"
    )


def _join_keys_to_survivors(publisher_keys: DataFrame, crm: DataFrame) -> DataFrame:
    """Join each publisher's match keys to its surviving CRM ID (`survivor`, null if unlinked)."""
    survivors = crm.selectExpr("publisher_id", "crm_id AS survivor")
    return store(
        publisher_keys.filter("match_key IS NOT NULL").join(survivors, "publisher_id")
    )
