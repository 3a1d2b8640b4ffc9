"""Historical reports: point-in-time deal accounts, ARR bridge, mismatch changes and field churn."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from callsheet.functions.dates import date_range
from callsheet.functions.expressions import first_match, sql_literal, named_columns
from callsheet.functions.text import clean_text
from callsheet.operators.frames import constant_rows, union_all
from callsheet.operators.past_crm import lookup_crm_as_of
from callsheet.operators.signals import IS_ON_HOME_VENDOR, mismatch_flag_expr
from callsheet.operators.skew import salted_join
from callsheet.sync.payload import CRM_FIELDS


def join_deals_to_crm(
    deals: DataFrame, versions: DataFrame, publisher_keys: DataFrame
) -> DataFrame:
    """Left join each deal to its publisher's account as of the end of the day the deal opened."""
    join_key_columns = named_columns(
        publisher_id=clean_text("publisher_id"), day="opened_date"
    )
    keyed_deals = deals.select("deal_id", "outcome", "amount", *join_key_columns)
    accounts = lookup_crm_as_of(
        keyed_deals.select("publisher_id", "day"), versions, publisher_keys
    )
    joined = salted_join(
        keyed_deals, accounts, ["publisher_id", "day"], "left", spread_by="deal_id"
    )
    deal_columns = (
        "deal_id",
        "publisher_id",
        "day AS opened_date",
        "outcome",
        "amount",
    )
    return joined.selectExpr(
        *deal_columns, *accounts.drop("publisher_id", "day", "possible_crm_id").columns
    )


def build_arr_bridge(
    versions: DataFrame, publisher_keys: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Aggregate publisher counts and ARR by movement type between consecutive month ends."""
    movement_expr = first_match(
        {
            "unchanged": "closing = opening",
            "new": "opening = 0",
            "lost": "closing = 0",
            "expansion": "closing > opening",
            "contraction": "true",
        }
    )
    return (
        lookup_crm_as_of(month_ends, versions, publisher_keys)
        .selectExpr("publisher_id", "day", "coalesce(active_arr, 0) AS closing")
        .selectExpr(
            "*", "lag(closing) OVER (PARTITION BY publisher_id ORDER BY day) AS opening"
        )
        .filter("opening <> 0 OR (opening = 0 AND closing <> 0)")
        .groupBy(*named_columns(month_end="day", movement=movement_expr))
        .agg(
            *named_columns(
                publishers="count(*)",
                opening_arr="sum(opening)",
                closing_arr="sum(closing)",
            )
        )
        .selectExpr("*", "closing_arr - opening_arr AS arr_change")
    )


def diff_mismatch_flags(old: DataFrame, new: DataFrame) -> DataFrame:
    """Find publishers whose mismatch flag changed between runs and attribute it to a source.

    A change is attributed to a source if updating only that source produces the new flag. The
    `cause` is `crm`, `sdk`, `either`, or `both` if both updates are required.

    Args:
        old: Publishers with their CRM status from the earlier run.
        new: Publishers with their CRM status from the later run.
    """

    def flag_expr(crm_run: str, sdk_run: str) -> str:
        return mismatch_flag_expr(
            f"{crm_run}.crm_type", f"{sdk_run}.is_on_home", f"{sdk_run}.ever_left_home"
        )

    flag_inputs = f"struct(crm_type, {IS_ON_HOME_VENDOR} AS is_on_home, ever_left_home)"
    caused_by_crm, caused_by_sdk = (
        f"{flag_expr(*runs)} <=> new_flag" for runs in (("new", "old"), ("old", "new"))
    )
    cause_rules = {
        "either": f"{caused_by_crm} AND {caused_by_sdk}",
        "crm": caused_by_crm,
        "sdk": caused_by_sdk,
        "both": "true",
    }
    return (
        old.select("publisher_id", *named_columns(old=flag_inputs))
        .join(
            new.select("publisher_id", *named_columns(new=flag_inputs)), "publisher_id"
        )
        .select(
            "*",
            *named_columns(
                old_flag=flag_expr("old", "old"), new_flag=flag_expr("new", "new")
            ),
        )
        .filter("NOT old_flag <=> new_flag")
        .selectExpr(
            "publisher_id",
            "old_flag",
            "new_flag",
            "old.crm_type AS old_crm_type",
            "new.crm_type AS new_crm_type",
            f"{first_match(cause_rules)} AS cause",
        )
    )


def compute_field_churn(
    payloads: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the records resent due to each synced field, for each day after `start_date`.

    Args:
        payloads: Daily records from `start_date` through `end_date`, each with its `as_of_date`.
            If an account has no record on a given day, all its fields are treated as null.
    """
    days = date_range(start_date + timedelta(1), end_date)
    record_expr = f"struct({', '.join(CRM_FIELDS)})"
    stack_expr = f"stack(2, as_of_date, {record_expr}, NULL, date_add(as_of_date, 1), NULL, {record_expr})"
    change_flags = ", ".join(
        f"NOT now.{field} <=> before.{field}" for field in CRM_FIELDS
    )
    daily_diffs = (
        payloads.selectExpr("crm_id", f"{stack_expr} AS (as_of_date, now, before)")
        .filter(
            f"as_of_date BETWEEN {sql_literal(days[0])} AND {sql_literal(end_date)}"
        )
        .groupBy("crm_id", "as_of_date")
        .agg(
            *named_columns(now="any_value(now, true)", before="any_value(before, true)")
        )
        .select("as_of_date", *named_columns(changes=f"array({change_flags})"))
        .selectExpr("*", "size(array_remove(changes, false)) AS causes")
    )
    # Add a date spine so that days with no resent records still appear in the output.
    date_spine = constant_rows(
        daily_diffs.sparkSession, ["as_of_date"], [[day] for day in days]
    )
    field_aggs = ", ".join(f"""struct(
            {sql_literal(field)} AS field_name,
            count_if(changes[{i}]) AS changed_records,
            count_if(changes[{i}] AND causes = 1) AS sole_cause_records
        )""" for i, field in enumerate(CRM_FIELDS))
    return (
        union_all([daily_diffs, date_spine])
        .groupBy("as_of_date")
        .agg(
            *named_columns(
                fields=f"array({field_aggs})", resent_records="count_if(causes > 0)"
            )
        )
        .selectExpr("as_of_date", "inline(fields)", "resent_records")
        .selectExpr(
            "*", "try_divide(sole_cause_records, resent_records) AS sole_cause_share"
        )
    )
