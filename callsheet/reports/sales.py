"""Call list reports for sales reps and sales operations."""

from pyspark.sql import DataFrame

from callsheet.functions.expressions import first_match, named_columns
from callsheet.operators.frames import constant_rows, union_all
from callsheet.operators.performance import MEASURES


def diff_call_lists(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two call lists, labelling additions, removals, and signal or rank changes."""
    before_df = old_df.selectExpr(
        "publisher_id", "signal AS old_signal", "rank AS old_rank"
    )
    after_df = new_df.selectExpr(
        "publisher_id", "signal AS new_signal", "rank AS new_rank"
    )
    change_conditions = {
        "entered": "old_rank IS NULL",
        "left": "new_rank IS NULL",
        "signal_changed": "old_signal <> new_signal",
        "rank_changed": "old_rank <> new_rank",
        "unchanged": "true",
    }
    return before_df.join(after_df, "publisher_id", "full").selectExpr(
        "publisher_id",
        f"{first_match(change_conditions)} AS change_kind",
        "old_signal",
        "new_signal",
        "old_rank",
        "new_rank",
        "old_rank - new_rank AS rank_gain",
    )


def summarize_by_signal_and_motion(listed_df: DataFrame) -> DataFrame:
    """Aggregate call list counts and ARR by signal and sales motion, with `all` for subtotals."""
    expanded_df = listed_df.selectExpr(
        "stack(4, signal, sales_motion, signal, 'all', 'all', sales_motion, 'all', 'all') "
        "AS (signal, sales_motion)",
        "true AS is_listed",
        "crm_id IS NULL AS is_unlinked",
        "account_owner IS NULL AS is_unowned",
        "crm_sdk_mismatch",
        "publisher_active_arr",
    )
    total_placeholder_df = constant_rows(
        listed_df.sparkSession, ["signal", "sales_motion"], [["all", "all"]]
    )
    aggregates = named_columns(
        publishers="count_if(is_listed)",
        unlinked="count_if(is_unlinked)",
        unowned="count_if(is_unowned)",
        mismatched="count(crm_sdk_mismatch)",
        arr="sum(publisher_active_arr)",
    )
    return (
        union_all([expanded_df, total_placeholder_df])
        .groupBy("signal", "sales_motion")
        .agg(*aggregates)
    )


def build_prospecting_list(publishers_df: DataFrame) -> DataFrame:
    """Return publishers with neither a matched account nor a probable parent company in the CRM."""
    return publishers_df.filter("crm_id IS NULL AND possible_crm_id IS NULL").select(
        "publisher_id",
        "publisher_name",
        "publisher_domain",
        "app_count",
        *MEASURES,
        "main_mmp",
        "next_renewal_date",
        "signal",
    )
