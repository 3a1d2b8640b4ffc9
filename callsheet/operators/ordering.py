"""Exact row numbers and ranks without sorting a whole table, or a whole group, in one task.

Rows are range-partitioned into balanced slices and numbered within each. A per-slice summary then
provides the offset, which is the row count of preceding slices. Range bounds are nondeterministic,
so the sliced rows are checkpointed before anything is derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from callsheet.functions.expressions import named_columns
from callsheet.session import get_shuffle_partitions
from callsheet.sources.scratch import materialize


def assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID `_slice` and increasing ID `_serial`."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    id_columns = named_columns(
        _slice="spark_partition_id()", _serial="monotonically_increasing_id()"
    )
    return materialize(sorted_df.select("*", *id_columns))


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_column: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number in `order_by` order within each group, regardless of group size.

    End `order_by` with a unique column: rows with equal sort keys cannot be split between tasks.
    """
    grouped = df.selectExpr("*", f"{_group_key(within)} AS _group")
    sliced = assign_range_slices(grouped, [*within, *order_by])
    preceding_count = "sum(size) OVER (PARTITION BY _group ORDER BY _slice) - size"
    offsets = (
        sliced.groupBy("_group", "_slice")
        .agg(*named_columns(size="count(*)", first_serial="min(_serial)"))
        .select(
            "_group",
            "_slice",
            *named_columns(_shift=f"{preceding_count} - first_serial + 1"),
        )
    )
    if not within:
        # Safe to broadcast: without groups there is one row per shuffle partition at any data size.
        offsets = broadcast(offsets)
    with_offsets = sliced.join(offsets, ["_group", "_slice"])
    return with_offsets.selectExpr(*df.columns, f"_serial + _shift AS {output_column}")


def sort_with_lookup(
    df: DataFrame, order_by: Sequence[str], lookup: DataFrame
) -> DataFrame:
    """Sort rows and add the `lookup` columns, using the first sort column as the join key.

    Large lookup values are shuffled once per slice that needs them, and forward-filled into the
    matching rows only after the sort.
    """
    join_key = order_by[0]
    sliced = assign_range_slices(df, order_by)
    slice_lookup = sliced.select("_slice", join_key).distinct().join(lookup, join_key)
    # Lookup rows have a null `_serial`, so they sort before the data rows with the same key.
    fill_window = f"OVER (PARTITION BY _slice, {join_key} ORDER BY _serial ROWS UNBOUNDED PRECEDING)"
    fill_exprs = {
        name: expr(f"first({name}) {fill_window}")
        for name in lookup.drop(join_key).columns
    }
    combined = _repartition_by_slice(
        sliced.unionByName(slice_lookup, allowMissingColumns=True)
    )
    return (
        combined.withColumns(fill_exprs)
        .filter("_serial IS NOT NULL")
        .drop("_slice", "_serial")
    )


def sort_keys(numeric_expr: str) -> tuple[str, str]:
    """Return two sort expressions that preserve the exact order of integers or monetary amounts.

    Wide decimals are slow to compare. A double distinguishes all values of up to 15 digits, so
    the decimal is used only as a tiebreaker for larger values.
    """
    approx_value = f"double({numeric_expr})"
    return (
        approx_value,
        f"IF(abs({approx_value}) < 1e13, NULL, CAST({numeric_expr} AS DECIMAL(38, 2)))",
    )


def with_rank_stats(
    df: DataFrame, key: str, metrics: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's rank statistics within its group, for several metrics in one pass.

    Adds the group's `population` and, per metric, the count of rows with a smaller value
    (`<metric>_below`), a larger value (`<metric>_above`) and a null (`<metric>_unknown`). Nulls tie
    with each other, count all non-null values as below them, and are never counted as above.

    Args:
        df: Read more than once, so it should be stored or checkpointed.
        key: A non-null column that is unique within each group.
        metrics: Integer or monetary columns.
        within: Columns that form a small, fixed number of groups, such as a backfill step's dates.
    """
    grouped = df.selectExpr("*", f"{_group_key(within)} AS _group")
    stack_args = ", ".join(
        ", ".join((str(index), *sort_keys(name))) for index, name in enumerate(metrics)
    )
    unpivoted = df.selectExpr(
        *within,
        key,
        f"stack({len(metrics)}, {stack_args}) AS (_metric, _value, _exact)",
    )
    partition_by = ", ".join(("_slice", "_metric", *within))
    rank_window = (
        f"OVER (PARTITION BY {partition_by} ORDER BY _value NULLS LAST, _exact)"
    )
    # A row and its ties occupy positions [_start, _end) within their slice.
    ranked = materialize(
        unpivoted.repartitionByRange(
            "_metric", *within, asc_nulls_last("_value"), "_exact", key
        )
        .selectExpr("*", "spark_partition_id() AS _slice")
        .transform(_repartition_by_slice)
        .select(
            "*",
            *named_columns(
                _start=f"rank() {rank_window} - 1L", _end=f"count(*) {rank_window}"
            ),
        )
    ).selectExpr("*", f"{_group_key(within)} AS _group")
    # Safe to broadcast: each (group, metric) pair is contiguous in the sort order, so the summary's
    # row count is at most the number of slices plus the number of pairs.
    with_bounds = ranked.join(
        broadcast(_slice_bounds(ranked)), ["_group", "_metric", "_slice"]
    )

    count_exprs = {
        "below": "IF(_start = 0, _first_start, _offset + _start)",
        "above": "greatest(_known - IF(_end = _size, _last_end, _offset + _end), 0)",
        "unknown": "_population - _known",
    }
    pivot_exprs = {
        f"{metric}_{suffix}": f"max(IF(_metric = {index}, {count_expr}, NULL))"
        for index, metric in enumerate(metrics)
        for suffix, count_expr in count_exprs.items()
    }
    rank_stats = with_bounds.groupBy(key, "_group").agg(
        *named_columns(population="max(_population)", **pivot_exprs)
    )
    return grouped.join(rank_stats, [key, "_group"]).drop("_group")


def _slice_bounds(ranked: DataFrame) -> DataFrame:
    """Compute each slice's offset and the cross-slice tie bounds of its first and last values."""
    slice_stats = ranked.groupBy("_group", "_metric", "_slice").agg(
        *named_columns(
            _size="count(*)",
            filled="count(_value)",
            first_value="struct(min_by(_value, _start), min_by(_exact, _start))",
            first_end="min(_end)",
            last_value="struct(max_by(_value, _start), max_by(_exact, _start))",
            last_start="max(_start)",
        )
    )
    partition_clause = "PARTITION BY _group, _metric"
    with_offsets = slice_stats.select(
        "*",
        *named_columns(
            _offset=f"sum(_size) OVER ({partition_clause} ORDER BY _slice) - _size",
            _population=f"sum(_size) OVER ({partition_clause})",
            _known=f"sum(filled) OVER ({partition_clause})",
        ),
    )
    boundary_values = with_offsets.selectExpr(
        "*",
        "stack(2, first_value, 0L, first_end, last_value, last_start, _size) AS (value, low, high)",
    )
    tie_ranges = boundary_values.select(
        "*",
        *named_columns(
            tie_start=f"min(_offset + low) OVER ({partition_clause}, value)",
            tie_end=f"max(_offset + high) OVER ({partition_clause}, value)",
        ),
    )
    return tie_ranges.groupBy(
        "_group", "_metric", "_slice", "_size", "_offset", "_population", "_known"
    ).agg(*named_columns(_first_start="min(tie_start)", _last_end="max(tie_end)"))


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition with `_slice` as the partition ID; hashing would distribute slices unevenly."""
    return sliced.repartitionById(get_shuffle_partitions(sliced), "_slice")


def _group_key(columns: Sequence[str]) -> str:
    """Build a single join key from the group columns, using a struct to make the join null-safe."""
    return f"struct({', '.join(columns)})" if columns else "0"
