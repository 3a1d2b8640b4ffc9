"""Override rule-based account-to-publisher matches with manual review decisions.

As in `duplicates`, records are merged per match key, never joined to every publisher sharing it.
When some of a key's records are rejected for a publisher, the merge is recomputed without them.
With n rejections, the best remaining value of any field is in the key's top n + 1, so only those
records are considered. Cost scales with accounts plus decisions, not with their product.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, desc, lit

from callsheet.functions.expressions import named_columns
from callsheet.operators.duplicates import MERGE_RULES, with_merge_columns
from callsheet.operators.frames import union_all
from callsheet.operators.matching import MATCH_KEY_COLUMNS, with_match_key
from callsheet.operators.ordering import with_row_number
from callsheet.operators.signals import sales_motion
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import store

# Records sharing a match key and tier form one candidate group for every publisher with that key.
_CANDIDATE_KEY = (*MATCH_KEY_COLUMNS, "match_method")

# Merged output fields and the sort direction that ranks records for each.
_FIELD_SORT_ORDERS = {"survivor": asc, "last_worked": desc, "active_arr": desc}
_REVIEW_MERGE_RULES = {
    name: MERGE_RULES[name] for name in (*_FIELD_SORT_ORDERS, "record_count")
}


def get_latest_review_decisions(reviews: DataFrame) -> DataFrame:
    """Return the latest non-null decision for each account-publisher pair as `is_same`."""
    return (
        reviews.filter("is_same_company IS NOT NULL")
        .groupBy("crm_id", "publisher_id")
        .agg(
            *named_columns(
                is_same="max_by(is_same_company, struct(reviewed_at, review_id))"
            )
        )
    )


def reviewed_crm(
    reviews: DataFrame, accounts: DataFrame, keys: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return each publisher's merged account and sales motion before (`old_*`) and after review.

    A rejected pair is unlinked, with no fallback to a lower tier. A confirmed pair is linked with
    method `review` unless the rules already matched it. A possible account is no longer suggested
    once it or the publisher is linked. Reviews of unknown accounts or publishers are ignored.

    Args:
        crm: The `publisher_crm` output for the same accounts and keys.
    """
    records = with_merge_columns(with_match_key(accounts, keys))
    records = store(
        records.select("crm_id", "is_confirmed", *_CANDIDATE_KEY, *_REVIEW_MERGE_RULES)
    )
    reviewed = store(
        _join_decisions_to_records(get_latest_review_decisions(reviews), records, keys)
    )
    new_links = reviewed.filter("is_same AND NOT (holds_key AND is_confirmed)")
    resolved_ids = (
        new_links.filter("match_method = 'possible'").select("crm_id").distinct()
    )
    candidates = records.filter("is_confirmed OR match_method = 'possible'")
    candidates = candidates.join(resolved_ids, "crm_id", "left_anti")
    rejected = reviewed.filter("holds_key AND NOT is_same")
    exclusions = store(
        salted_join(
            rejected, resolved_ids, ["crm_id"], "left_anti", spread_by="publisher_id"
        )
    )

    manual_matches = new_links.withColumn("match_method", lit("review"))
    match_dfs = (
        _exclude_rejected_candidates(candidates, exclusions, keys),
        manual_matches,
    )
    confirmed_filter = "FILTER (WHERE match_method <> 'possible')"
    merged = (
        union_all(
            df.select("publisher_id", "match_method", *_REVIEW_MERGE_RULES)
            for df in match_dfs
        )
        .groupBy("publisher_id")
        .agg(
            *named_columns(
                **{
                    name: f"{rule} {confirmed_filter}"
                    for name, rule in _REVIEW_MERGE_RULES.items()
                },
                # Alphabetical order matches method precedence: domain, name, review.
                method=f"min(match_method) {confirmed_filter}",
                suggested="min(survivor) FILTER (WHERE match_method = 'possible')",
            )
        )
    )
    motion_expr = sales_motion("possible_crm_id IS NOT NULL")
    old_columns = {
        "old_crm_id": "crm_id",
        "old_active_arr": "active_arr",
        "old_sales_motion": motion_expr,
    }
    new_columns = {
        "crm_id": "survivor.crm_id",
        "crm_match_method": "coalesce(method, 'unmatched')",
        "crm_duplicate_count": "coalesce(record_count - 1, 0)",
        "account_type": "survivor.account_type",
        "account_owner": "last_worked.account_owner",
        "active_arr": "active_arr",
        "possible_crm_id": "IF(survivor IS NULL AND old_crm_id IS NULL, suggested.crm_id, NULL)",
    }
    return (
        crm.select("publisher_id", *named_columns(**old_columns))
        .join(merged, "publisher_id", "left")
        .select("publisher_id", *named_columns(**new_columns), *old_columns)
        .select(
            "publisher_id",
            *new_columns,
            *named_columns(sales_motion=motion_expr),
            *old_columns,
        )
    )


def _join_decisions_to_records(
    decisions: DataFrame, records: DataFrame, keys: DataFrame
) -> DataFrame:
    """Join decisions on known pairs to records, setting `holds_key` if the publisher shares the key."""
    publishers = keys.select("publisher_id").distinct()
    with_records = store(
        salted_join(store(decisions), records, ["crm_id"], spread_by="publisher_id")
    )
    known_pairs = salted_join(
        with_records, publishers, ["publisher_id"], "left_semi", spread_by="crm_id"
    )
    flagged_keys = keys.selectExpr("*", "true AS holds_key")
    joined = salted_join(
        known_pairs,
        flagged_keys,
        ["publisher_id", *MATCH_KEY_COLUMNS],
        "left",
        spread_by="crm_id",
    )
    return joined.fillna({"holds_key": False})


def _exclude_rejected_candidates(
    candidates: DataFrame, exclusions: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return partial aggregates of each publisher's candidates, excluding its rejected records."""
    merged_groups = store(
        candidates.groupBy(*_CANDIDATE_KEY).agg(*named_columns(**_REVIEW_MERGE_RULES))
    )
    exclusion_counts = exclusions.groupBy("publisher_id", *_CANDIDATE_KEY).agg(
        *named_columns(cuts="count(*)")
    )
    unaffected = salted_join(
        keys, merged_groups, MATCH_KEY_COLUMNS, spread_by="publisher_id"
    ).join(exclusion_counts, ["publisher_id", *_CANDIDATE_KEY], "left_anti")
    remaining_counts = store(
        salted_join(
            exclusion_counts, merged_groups, _CANDIDATE_KEY, spread_by="publisher_id"
        )
        .selectExpr(
            "publisher_id",
            *_CANDIDATE_KEY,
            "cuts",
            "record_count - cuts AS record_count",
        )
        .filter("record_count > 0")
    )
    if remaining_counts.isEmpty():
        return unaffected
    affected_keys = remaining_counts.select(*_CANDIDATE_KEY).distinct()
    ranked = _rank_records_per_field(
        salted_join(
            candidates, affected_keys, _CANDIDATE_KEY, "left_semi", spread_by="crm_id"
        )
    )
    top_ranks = remaining_counts.selectExpr(
        "publisher_id", *_CANDIDATE_KEY, "explode(sequence(1L, cuts + 1)) AS place"
    )
    top_records = salted_join(
        top_ranks, ranked, [*_CANDIDATE_KEY, "place"], spread_by="publisher_id"
    )
    remaining_records = top_records.join(
        exclusions, ["publisher_id", "crm_id"], "left_anti"
    )
    return union_all([unaffected, remaining_counts, remaining_records])


def _rank_records_per_field(records: DataFrame) -> DataFrame:
    """Explode records to one row per field (others null), ranked per candidate group as `place`."""
    explode_fields = f"explode(sequence(0, {len(_FIELD_SORT_ORDERS) - 1})) AS field"
    masked_fields = {
        name: f"IF(field = {index}, {name}, NULL)"
        for index, name in enumerate(_FIELD_SORT_ORDERS)
    }
    exploded = records.selectExpr("*", explode_fields).select(
        "crm_id", "field", *_CANDIDATE_KEY, *named_columns(**masked_fields)
    )
    sort_order = [direction(name) for name, direction in _FIELD_SORT_ORDERS.items()]
    return with_row_number(
        exploded, [*sort_order, "crm_id"], "place", [*_CANDIDATE_KEY, "field"]
    )
