"""Point-in-time CRM lookups, reconstructed from the account change log.

Each account has one version per day on which it changed. Versions are aggregated by match key and
validity period before the join to the requested dates, which are deduplicated per key. Keys that
still have many periods are salted, so each task range-joins only a subset of those periods.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from callsheet.functions.dates import OPEN_END_DATE
from callsheet.functions.expressions import sql_literal, sql_literals, named_columns
from callsheet.operators.account_changes import last_changes
from callsheet.operators.duplicates import MERGE_RULES, with_merge_columns
from callsheet.operators.frames import union_all
from callsheet.operators.matching import MATCH_KEY_COLUMNS, with_match_key
from callsheet.operators.skew import salted_join
from callsheet.operators.staging import stage_accounts
from callsheet.sources.scratch import store


def build_daily_versions(*feeds: DataFrame) -> DataFrame:
    """Build staged end-of-day account versions (SCD Type 2), each valid over [`since`, `until`).

    If changes share a timestamp and change id, the later feed takes precedence.
    """
    changes = union_all(
        feed.select(
            *feed.drop("change_id").columns,
            *named_columns(
                change_id=f"struct(change_id, {feed_index} AS feed)",
                since="to_date(updated_at)",
            ),
        )
        for feed_index, feed in enumerate(feeds)
    )
    until_expr = f"coalesce(lead(since) OVER (PARTITION BY crm_id ORDER BY since), {OPEN_END_DATE})"
    versions = last_changes(changes, "since").selectExpr("*", f"{until_expr} AS until")
    return stage_accounts(
        versions.filter("change_kind = 'upsert'"), keep=["since", "until"]
    )


def lookup_crm_as_of(
    moments: DataFrame | Collection[date], versions: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return the matched, merged account for each distinct `publisher_id` and `day`, as of that day.

    If there is no confirmed match, `possible_crm_id` is the account that would have been suggested
    on that day. Unknown publishers are dropped.

    Args:
        moments: The (`publisher_id`, `day`) pairs to look up, or a few dates for all publishers.
    """
    records = with_merge_columns(with_match_key(store(versions), keys))
    records = records.filter("is_confirmed OR match_method = 'possible'")
    find_candidates = (
        _candidates_as_of if isinstance(moments, DataFrame) else _candidates_on_days
    )
    confirmed_filter = "FILTER (WHERE is_confirmed)"
    merge_aggs = named_columns(
        **{name: f"{rule} {confirmed_filter}" for name, rule in MERGE_RULES.items()},
        # `domain` sorts before `name`, so it takes precedence when both match.
        crm_match_method=f"coalesce(min(key_kind) {confirmed_filter}, 'unmatched')",
        suggested="min(survivor) FILTER (WHERE NOT is_confirmed)",
    )
    return (
        find_candidates(moments, records, keys)
        .groupBy("publisher_id", "day")
        .agg(*merge_aggs)
        .select(
            "publisher_id",
            "day",
            "survivor.crm_id",
            "crm_match_method",
            "survivor.account_type",
            "active_arr",
            "last_worked.account_owner",
            *named_columns(
                possible_crm_id="IF(survivor IS NULL, suggested.crm_id, NULL)"
            ),
        )
    )


def expand_periods_to_days(periods: DataFrame, days: DataFrame) -> DataFrame:
    """Range-join periods to days by match key, returning one row per period and `day` it covers."""
    joined = salted_join(
        periods, days, MATCH_KEY_COLUMNS, spread_by="struct(since, until)"
    )
    return joined.filter("since <= day AND day < until")


def _candidates_as_of(
    moments: DataFrame, records: DataFrame, keys: DataFrame
) -> DataFrame:
    """Left-join each requested publisher and day to the merged records then valid for its keys."""
    lookup_keys = store(
        salted_join(keys, moments.distinct(), ["publisher_id"], spread_by="match_key")
    )
    periods = store(_merge_by_period(records, *MATCH_KEY_COLUMNS))
    merged_by_key = (
        expand_periods_to_days(
            periods, lookup_keys.select(*MATCH_KEY_COLUMNS, "day").distinct()
        )
        .groupBy(*MATCH_KEY_COLUMNS, "day", "is_confirmed")
        .agg(*named_columns(**MERGE_RULES))
    )
    return salted_join(
        lookup_keys,
        merged_by_key,
        [*MATCH_KEY_COLUMNS, "day"],
        "left",
        spread_by="publisher_id",
    )


def _candidates_on_days(
    days: Collection[date], records: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return match candidates for every publisher on each day, without shuffling a row per day.

    Period bounds are rounded up to the next requested day, which leaves only a few distinct
    periods per key or publisher. Periods are exploded into days after the last shuffle.
    """
    days = sorted(set(days))

    def round_up_bound(bound: str) -> Column:
        when_clauses = " ".join(
            f"WHEN {bound} <= {sql_literal(day)} THEN {sql_literal(day)}"
            for day in days
        )
        return expr(f"CASE {when_clauses} ELSE {OPEN_END_DATE} END")

    rounded = records.withColumns(
        {bound: round_up_bound(bound) for bound in ("since", "until")}
    )
    merged_by_key = _merge_by_period(
        rounded.filter("since < until"), *MATCH_KEY_COLUMNS
    )
    candidates = salted_join(
        keys, merged_by_key, MATCH_KEY_COLUMNS, spread_by="publisher_id"
    )
    all_publishers = keys.select("publisher_id").distinct()
    return (
        union_all(
            [_merge_by_period(candidates, "publisher_id", "key_kind"), all_publishers]
        )
        .repartition("publisher_id")
        .selectExpr("*", f"explode(array({sql_literals(days)})) AS day")
        .filter("since IS NULL OR (since <= day AND day < until)")
    )


def _merge_by_period(records: DataFrame, *keys: str) -> DataFrame:
    return records.groupBy(*keys, "is_confirmed", "since", "until").agg(
        *named_columns(**MERGE_RULES)
    )
