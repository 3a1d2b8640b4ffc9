"""Publisher profiles and ARR aggregations that count each publisher's ARR once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.frames import constant_rows, union_all
from callsheet.operators.performance import MEASURE_SUMS

ARR_DIMENSIONS = ("territory", "account_owner", "account_type")
LARGE_ACCOUNT_ARR = 100_000


def get_publisher_profile(golden_df: DataFrame, name: str | None = None) -> DataFrame:
    """Return the profile of the named publisher, or of all publishers if `name` is None."""
    if name is not None:
        golden_df = golden_df.filter(golden_df.publisher_name == name)
    group_cols = (
        "publisher_name",
        "publisher_main_mmp",
        "account_type",
        "account_owner",
    )
    return golden_df.groupBy(*group_cols).agg(
        *named_columns(
            categories="nullif(array_join(sort_array(collect_set(app_category)), ', '), '')",
            apps="count(*)",
            downloads=MEASURE_SUMS["downloads"],
            revenue=MEASURE_SUMS["revenue"],
            arr="sum(publisher_active_arr)",
            next_renewal="min(next_renewal_date)",
        )
    )


def aggregate_arr_by_dimension(
    crm_df: DataFrame, dimensions: Sequence[str] = ARR_DIMENSIONS
) -> DataFrame:
    """Aggregate publisher counts and ARR overall and by each CRM dimension, in one pass."""
    stack_args = [
        "'total', string(NULL)",
        *(f"{sql_literal(name)}, string({name})" for name in dimensions),
    ]
    unpivoted_df = crm_df.selectExpr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (dimension, dimension_value)",
        "publisher_id",
        "crm_id",
        "active_arr",
    )
    total_placeholder_df = constant_rows(
        crm_df.sparkSession, ["dimension"], [["total"]]
    )
    aggregates = named_columns(
        publishers="count(publisher_id)",
        linked_publishers="count(crm_id)",
        arr="sum(active_arr)",
    )
    return (
        union_all([unpivoted_df, total_placeholder_df])
        .groupBy("dimension", "dimension_value")
        .agg(*aggregates)
    )


def aggregate_arr_with_app_filter(
    golden_df: DataFrame, condition: Column | str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the ARR of publishers with at least one app matching the condition.

    Summing `publisher_active_arr` after filtering would miss publishers whose top app is excluded.
    """
    per_publisher_df = (
        golden_df.filter(condition)
        .groupBy(*group_cols, "publisher_id")
        .agg(*named_columns(apps="count(*)", arr="max(publisher_arr_repeated)"))
    )
    return per_publisher_df.groupBy(*group_cols).agg(
        *named_columns(
            apps="coalesce(sum(apps), 0)", publishers="count(*)", arr="sum(arr)"
        )
    )


def aggregate_arr_by_app_attribute(
    golden_df: DataFrame, performance_df: DataFrame
) -> DataFrame:
    """Apply `aggregate_arr_with_app_filter` by vendor, category and platform, and to large accounts."""
    platforms_df = performance_df.groupBy("app_id").agg(
        *named_columns(systems="collect_set(system)")
    )
    account_size_expr = f"IF(publisher_arr_repeated > {LARGE_ACCOUNT_ARR}, 'above_{LARGE_ACCOUNT_ARR}', NULL)"
    attributes_expr = f"""map(
        'current_mmp', array(current_mmp), 'app_category', array(app_category),
        'platform', systems, 'account_size', array({account_size_expr})
    )"""
    exploded_df = (
        golden_df.join(platforms_df, "app_id", "left")
        .selectExpr("*", f"explode({attributes_expr}) AS (filter_name, filter_values)")
        .selectExpr("*", "explode(filter_values) AS filter_value")
    )
    return aggregate_arr_with_app_filter(
        exploded_df, "filter_value IS NOT NULL", ["filter_name", "filter_value"]
    )
