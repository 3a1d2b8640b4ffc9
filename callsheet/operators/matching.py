"""Matching CRM accounts to publishers, in three tiers.

1. `domain`: the account's website is one of the publisher's domains.
2. `name`: the website belongs to no publisher, but the names match.
3. `possible`: the account is "X Holdings", the publisher is "X", and neither has a match above.
   These pairs are reported for manual review and are never treated as links.

Keys must match exactly; fuzzy matching is left to the manual review reports. Each account is first
assigned the one key it can match on, so a single join covers all three tiers.
"""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import first_match, sql_literal, named_columns
from callsheet.operators.frames import with_pushdown_barrier
from callsheet.operators.skew import HotKeys, find_hot_keys_batch, salted_join
from callsheet.sources.scratch import store

# Name key suffix that indicates a probable parent company.
HOLDINGS_SUFFIX = " holdings"

MATCH_KEY_COLUMNS = ("key_kind", "match_key")


def is_holding_company(name_key: str) -> str:
    """Return a SQL predicate that checks whether a name key has the holding company suffix."""
    return f"endswith({name_key}, {sql_literal(HOLDINGS_SUFFIX)})"


def account_keys(accounts: DataFrame) -> DataFrame:
    """Return two rows per account: its domain key and its name key."""
    return accounts.selectExpr(
        "crm_id", _explode_match_keys("company_domain", "account_name_key")
    )


def publisher_keys(apps: DataFrame) -> DataFrame:
    """Return the distinct domain and name keys across each publisher's apps.

    Null keys match nothing but are kept, so that every publisher has a row.
    """
    match_keys = apps.selectExpr(
        "publisher_id", _explode_match_keys("publisher_domain", "publisher_name_key")
    )
    # Each tier filters these keys differently. Block pushdown so they share one scan and shuffle.
    return with_pushdown_barrier(match_keys.distinct())


def find_hot_app_keys(apps: DataFrame) -> tuple[HotKeys, HotKeys]:
    """Find the publisher IDs and match keys that have too many apps for one task."""
    hot_publishers, hot_domains, hot_names = find_hot_keys_batch(
        apps, ["publisher_id"], ["publisher_domain"], ["nullif(publisher_name_key, '')"]
    )
    return hot_publishers, HotKeys(
        ("match_key",), {**hot_domains.pieces, **hot_names.pieces}
    )


def with_match_key(accounts: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Add the single publisher key each account can match on, and the corresponding match tier.

    `is_confirmed` is true if any publisher matches the account by domain or name.
    """
    flagged = accounts
    key_columns = {"domain": "company_domain", "name": "account_name_key"}
    hot_keys = find_hot_keys_batch(
        accounts, *([column] for column in key_columns.values())
    )
    for (kind, column), hot in zip(key_columns.items(), hot_keys, strict=True):
        distinct_keys = (
            match_keys.filter(f"key_kind = '{kind}'")
            .selectExpr(f"match_key AS {column}")
            .distinct()
        )
        key_lookup = distinct_keys.selectExpr("*", f"true AS {kind}_is_known")
        flagged = salted_join(
            flagged, key_lookup, [column], "left", spread_by="crm_id", hot=hot
        )

    tier_expr = first_match(
        {
            "domain": "domain_is_known",
            "possible": f"{is_holding_company('account_name_key')} AND name_is_known IS NULL",
            "name": "true",
        }
    )
    subsidiary_name = (
        f"left(account_name_key, length(account_name_key) - {len(HOLDINGS_SUFFIX)})"
    )
    tiered = flagged.selectExpr("*", f"{tier_expr} AS match_method")
    return tiered.select(
        *accounts.columns,
        "match_method",
        *named_columns(
            is_confirmed="(domain_is_known OR name_is_known) IS TRUE",
            key_kind="IF(match_method = 'domain', 'domain', 'name')",
            match_key=f"""CASE match_method WHEN 'domain' THEN company_domain
                WHEN 'name' THEN account_name_key ELSE {subsidiary_name} END""",
        ),
    )


def account_links(accounts: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Link accounts to publishers by domain or name; an account with no link gets one `unmatched` row.

    These tiers do not depend on other accounts, so changed accounts can be matched incrementally.
    """
    keyed_accounts = with_match_key(accounts, match_keys).selectExpr(
        "crm_id",
        "match_method",
        "key_kind",
        "IF(is_confirmed, match_key, NULL) AS match_key",
    )
    return salted_join(
        store(keyed_accounts), match_keys, MATCH_KEY_COLUMNS, "left", spread_by="crm_id"
    ).selectExpr(
        "crm_id",
        "publisher_id",
        "IF(publisher_id IS NULL, 'unmatched', match_method) AS match_method",
    )


def account_matches(accounts: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Return one row per matched account and publisher, with its tier and `is_confirmed` flag."""
    keyed_accounts = store(
        with_match_key(accounts, match_keys).select(
            "crm_id", "match_method", *MATCH_KEY_COLUMNS
        )
    )
    pairs = store(
        salted_join(
            keyed_accounts, match_keys, MATCH_KEY_COLUMNS, spread_by="crm_id"
        ).selectExpr(
            "crm_id",
            "publisher_id",
            "match_method",
            "match_method <> 'possible' AS is_confirmed",
        )
    )
    confirmed_matches = pairs.filter("is_confirmed")
    linked_publishers = confirmed_matches.select("publisher_id").distinct()
    possible_matches = salted_join(
        pairs.filter("NOT is_confirmed"),
        linked_publishers,
        ["publisher_id"],
        "left_anti",
        spread_by="crm_id",
    )
    return confirmed_matches.unionByName(possible_matches)


def _explode_match_keys(domain: str, name_key: str) -> str:
    """Return SQL that unpivots a record to two (`key_kind`, `match_key`) rows; missing keys are null."""
    return f"stack(2, 'domain', {domain}, 'name', nullif({name_key}, '')) AS (key_kind, match_key)"
