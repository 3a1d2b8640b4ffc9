"""Aggregate per-platform performance to one row per app. A sum over no values is null, not 0."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from callsheet.functions.expressions import sql_literal, sql_literals, named_columns
from callsheet.functions.text import repeat_with_separator

# Measure columns and the SQL types of their sums.
MEASURE_TYPES = {"downloads": "BIGINT", "users": "BIGINT", "revenue": "DECIMAL(38, 2)"}
MEASURES = tuple(MEASURE_TYPES)
MEASURE_SUMS = {
    name: f"CAST(sum({name}) AS {sql_type})" for name, sql_type in MEASURE_TYPES.items()
}

# Platforms pivoted into their own columns, keyed by column prefix.
PLATFORMS = {"ios": "iOS", "android": "Android"}


def app_totals(performance: DataFrame) -> DataFrame:
    """Sum downloads, users and revenue per app across all platforms."""
    return (
        performance.filter("app_id IS NOT NULL")
        .groupBy("app_id")
        .agg(*named_columns(**MEASURE_SUMS))
    )


def pivot_by_platform(performance: DataFrame) -> DataFrame:
    """Return each app's totals, iOS and Android measures, and platforms (one entry per input row).

    iOS and Android rows are counted rather than collected, so most of the table needs only one
    shuffle. The rare other platforms are counted by name in a separate aggregation.
    """
    valid_rows = performance.filter("app_id IS NOT NULL")
    platform_filters = {
        name: f"FILTER (WHERE system = {sql_literal(s)})"
        for name, s in PLATFORMS.items()
    }
    platform_sums = {
        f"{platform}_{measure}": f"CAST(sum({measure}) {clause} AS {sql_type})"
        for platform, clause in platform_filters.items()
        for measure, sql_type in MEASURE_TYPES.items()
    }
    counts = {
        f"{platform}_rows": f"count(*) {clause}"
        for platform, clause in platform_filters.items()
    }
    totals = valid_rows.groupBy("app_id").agg(
        *named_columns(**MEASURE_SUMS, **platform_sums, **counts)
    )
    other_platforms = (
        valid_rows.filter(f"system NOT IN ({sql_literals(PLATFORMS.values())})")
        .groupBy("app_id", "system")
        .agg(*named_columns(copies="count(*)"))
        .groupBy("app_id")
        .agg(*named_columns(others="collect_list(struct(system, copies))"))
    )
    pivoted_structs = ", ".join(
        f"struct({sql_literal(system)} AS system, {platform}_rows AS copies)"
        for platform, system in PLATFORMS.items()
    )
    entry = f"IF(seen.copies > 0, {repeat_with_separator('seen.system', 'seen.copies', ', ')}, NULL)"
    entries = f"transform(sort_array(array({pivoted_structs}) || coalesce(others, array())), seen -> {entry})"
    return totals.join(other_platforms, "app_id", "left").selectExpr(
        "app_id",
        f"nullif(array_join({entries}, ', '), '') AS platforms",
        *MEASURES,
        *platform_sums,
    )


def nullify_redundant_totals(apps: DataFrame) -> DataFrame:
    """Null out totals equal to the sum of the platform columns, to reduce shuffle or storage size."""
    return apps.withColumns(
        {m: expr(f"nullif({m}, {_platform_sum(m)})") for m in MEASURES}
    )


def restore_redundant_totals(apps: DataFrame) -> DataFrame:
    """Recompute the totals removed by `nullify_redundant_totals`."""
    return apps.withColumns(
        {m: expr(f"coalesce({m}, {_platform_sum(m)})") for m in MEASURES}
    )


def publisher_totals(apps: DataFrame, totals: DataFrame) -> DataFrame:
    """Count apps and sum their measures per publisher."""
    apps_with_totals = apps.join(totals, "app_id", "left")
    return apps_with_totals.groupBy("publisher_id").agg(
        *named_columns(app_count="count(*)", **MEASURE_SUMS)
    )


def _platform_sum(measure: str) -> str:
    platform_columns = ", ".join(f"{platform}_{measure}" for platform in PLATFORMS)
    return f"coalesce(try_add({platform_columns}), {platform_columns})"
