"""Audit the product sources for issues that do not fail the build but should be fixed upstream."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.frames import union_all
from callsheet.session import estimate_size_bytes, get_shuffle_partitions

# Columns that, together with `app_id`, should uniquely identify a row in each source.
SOURCE_GRAIN = {
    "app_category": (),
    "app_performance": ("system",),
    "sdk_installs": ("mmp", "install_date"),
}

# IDs compress well, so grouping them takes many times their on-disk size in memory. The task cap
# matters only for sources whose size Spark cannot estimate.
BYTES_PER_TASK = 8 * 2**20
_MAX_TASKS_PER_PARTITION = 32


def audit_source_keys(read_staged: Callable[[str], DataFrame]) -> DataFrame:
    """Report unknown app IDs, missing apps and apps with duplicate keys in each source.

    All sources are unioned into one aggregation by `app_id`, where null IDs form a single group.
    The partition count scales with the input size to keep individual tasks small.
    """
    audit_inputs = [
        read_staged("app_identification").selectExpr("app_id", "true AS is_known")
    ]
    aggs = {"is_known": "count(is_known) > 0"}
    finding_exprs = []
    for source, grain in SOURCE_GRAIN.items():
        counts_by_key = read_staged(source).groupBy("app_id", *grain).count()
        audit_inputs.append(counts_by_key.withColumnRenamed("count", source))
        rows_col = f"{source}_rows"
        keys_col = f"{source}_keys"
        aggs |= {rows_col: f"coalesce(sum({source}), 0)", keys_col: f"count({source})"}
        count_exprs = {
            "unknown_app": f"IF(NOT is_known AND {rows_col} > 0, {rows_col}, NULL)",
            "missing_app": f"IF(is_known AND {rows_col} = 0, 0L, NULL)",
            "repeated_key": f"IF(app_id IS NOT NULL AND {rows_col} > {keys_col}, {rows_col} - {keys_col}, NULL)",
        }
        finding_exprs += [
            f"{sql_literal(source)}, {sql_literal(kind)}, {expr}"
            for kind, expr in count_exprs.items()
        ]

    combined = union_all(audit_inputs)
    min_partitions = get_shuffle_partitions(combined)
    target_partitions = estimate_size_bytes(combined) // BYTES_PER_TASK
    num_partitions = min(
        max(target_partitions, min_partitions),
        _MAX_TASKS_PER_PARTITION * min_partitions,
    )
    counts_by_app = (
        combined.repartition(num_partitions, "app_id")
        .groupBy("app_id")
        .agg(*named_columns(**aggs))
    )
    unpivoted = counts_by_app.selectExpr(
        "app_id",
        f"stack({len(finding_exprs)}, {', '.join(finding_exprs)}) AS (source_name, finding, row_count)",
    )
    findings = unpivoted.filter("row_count IS NOT NULL")
    return findings.select("source_name", "finding", "app_id", "row_count")
