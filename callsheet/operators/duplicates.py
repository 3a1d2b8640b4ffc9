"""CRM deduplication: merge each publisher's matching records into one, field by field.

Keeping a single record would lose values found only in its duplicates, such as the owner or ARR.
"""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literals, named_columns
from callsheet.functions.text import is_marked_duplicate
from callsheet.operators.matching import MATCH_KEY_COLUMNS, with_match_key
from callsheet.operators.ordering import with_row_number
from callsheet.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    explode_salts,
    with_salt,
)

# Account types from the weakest relationship to the strongest. Unlisted types rank lowest.
RELATIONSHIP_STRENGTH = ("Prospect", "Churned", "Partner", "Customer")

# Sort key that puts the surviving record first: not marked as a duplicate (null names sort
# last), then the strongest relationship, the highest ARR, the latest activity and the
# smallest ID. Bitwise NOT (`~`) reverses integer order and, unlike negation, cannot overflow.
_SURVIVOR_PRECEDENCE = f"""struct(
    coalesce(int({is_marked_duplicate("account_name")}), 2),
    -coalesce(array_position(array({sql_literals(RELATIONSHIP_STRENGTH)}), account_type), 0),
    active_arr IS NULL, ~active_arr,
    last_activity_date IS NULL, ~unix_date(last_activity_date),
    crm_id
)"""

# Aggregations that merge records. They are associative, so they also apply to partial results.
MERGE_RULES = {
    "survivor": "min(survivor)",
    "last_worked": "max(last_worked)",
    "active_arr": "max(active_arr)",
    "last_activity_date": "max(last_activity_date)",
    "record_count": "sum(record_count)",
}


def rank_duplicate_accounts(matches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rank each publisher's matched records by survivor precedence, starting at 1."""
    precedence = accounts.selectExpr("crm_id", f"{_SURVIVOR_PRECEDENCE} AS precedence")
    records = salted_join(matches, precedence, ["crm_id"], spread_by="publisher_id")
    ranked = with_row_number(
        records, ["precedence"], "record_rank", ["publisher_id", "is_confirmed"]
    )
    return ranked.select("publisher_id", "crm_id", "is_confirmed", "record_rank")


def publisher_crm(
    accounts: DataFrame, match_keys: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Return one row per publisher with its merged CRM account, or else a `possible_*` match.

    ID, name, type and territory come from the top-ranked record, and the owner from the most
    recently active record that has one. ARR is the maximum, never the sum, because duplicates
    represent the same company.

    Records are pre-aggregated by match key to avoid a many-to-many join when many accounts and
    publishers share a domain or name. IDs are collected only for keys that link to a
    publisher, and only if `crm_duplicate_ids` is selected.
    """
    hot = hot or find_hot_keys(match_keys, *MATCH_KEY_COLUMNS)
    candidates = with_salt(match_keys, hot, "publisher_id").join(
        _merge_by_key(accounts, match_keys, hot),
        [*MATCH_KEY_COLUMNS, *hot.salt],
        "left",
    )
    merged = candidates.groupBy("publisher_id").agg(
        *named_columns(
            **MERGE_RULES,
            **{
                f"possible_{name}": rule.replace(name, f"possible_{name}")
                for name, rule in MERGE_RULES.items()
            },
            record_ids="flatten(collect_list(record_ids))",
            by_domain="bool_or(key_kind = 'domain' AND record_count > 0)",
        )
    )
    duplicate_ids = (
        "array_join(sort_array(array_remove(record_ids, survivor.crm_id)), ', ')"
    )

    def nullify_if_linked(expr: str) -> str:
        return f"IF(survivor IS NULL, {expr}, NULL)"

    return merged.select(
        "publisher_id",
        *named_columns(
            crm_id="survivor.crm_id",
            crm_account_name="survivor.account_name",
            crm_match_method="IF(survivor IS NULL, 'unmatched', IF(by_domain, 'domain', 'name'))",
            crm_duplicate_count="coalesce(record_count - 1, 0)",
            crm_duplicate_ids=f"IF(record_count > 1, {duplicate_ids}, NULL)",
            account_type="survivor.account_type",
            account_owner="last_worked.account_owner",
            territory="survivor.territory",
            last_activity_date="last_activity_date",
            active_arr="active_arr",
            possible_crm_id=nullify_if_linked("possible_survivor.crm_id"),
            possible_crm_account_name=nullify_if_linked(
                "possible_survivor.account_name"
            ),
            possible_account_type=nullify_if_linked("possible_survivor.account_type"),
            possible_account_owner=nullify_if_linked(
                "possible_last_worked.account_owner"
            ),
            possible_active_arr=nullify_if_linked("possible_active_arr"),
        ),
    )


def with_merge_columns(accounts: DataFrame) -> DataFrame:
    """Add the input columns required by `MERGE_RULES`."""
    has_owner_and_activity = (
        "account_owner IS NOT NULL AND last_activity_date IS NOT NULL"
    )
    return accounts.select(
        "*",
        *named_columns(
            survivor=f"struct({_SURVIVOR_PRECEDENCE}, crm_id, account_name, account_type, territory)",
            last_worked=f"IF({has_owner_and_activity}, struct(last_activity_date, crm_id, account_owner), NULL)",
            record_count="1L",
        ),
    )


def _merge_by_key(
    accounts: DataFrame, match_keys: DataFrame, hot: HotKeys
) -> DataFrame:
    """Aggregate accounts by match key and salt, so the aggregation and join share one shuffle."""
    records = with_merge_columns(with_match_key(accounts, match_keys))
    aggregations = {
        f"{prefix}{name}": f"{rule} FILTER (WHERE match_method {operator} 'possible')"
        for prefix, operator in (("", "<>"), ("possible_", "="))
        for name, rule in MERGE_RULES.items()
    }
    return (
        explode_salts(records.filter("is_confirmed OR match_method = 'possible'"), hot)
        .groupBy(*MATCH_KEY_COLUMNS, *hot.salt)
        .agg(
            *named_columns(
                **aggregations,
                record_ids="collect_list(IF(is_confirmed, crm_id, NULL))",
            )
        )
    )
