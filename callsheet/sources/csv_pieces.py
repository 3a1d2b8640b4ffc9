"""Split large CSV files at record boundaries so that Spark can parse the splits in parallel.

Whether a line break ends a record depends on every preceding quote. However, each line can be
evaluated independently as a state transition: whether it ends inside quotes when it starts outside
them (`if_closed`) or inside them (`if_open`). Transitions are composed within each file block, giving
one per block, and then across the file's blocks. This identifies the lines that complete an earlier
block's record, which move to that block's split. No values are parsed and no lines are modified.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.sources.files import escape_glob, plain_path
from callsheet.sources.scratch import new_scratch_path, scratch_scope, store

# Possessive quantifiers keep matching linear in the line length.
_UNCLOSED_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_QUOTE_PATTERN}"|(?!")[^,]*+)'
_ENDS_OUTSIDE_QUOTES_PATTERN = sql_literal(
    rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z"
)
_ENDS_INSIDE_QUOTES_PATTERN = sql_literal(
    rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_QUOTE_PATTERN}\z"
)
_BLANK_LINE_PATTERN = sql_literal(r"\A[\x00-\x20]*+\z")
_QUOTE = sql_literal('"')


def split_at_record_boundaries(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, list[str]]:
    """Split each file and return a mapping from its path to the scratch directories of its splits.

    Each split holds the header and about one block of records. A file is omitted if its record
    boundaries cannot be determined: text follows a closing quote, a quote is never closed, or the
    first line is not a complete header. Each task sorts either the lines of one block or one row
    per block of a file.
    """
    output_dir = new_scratch_path(spark, "csv-pieces")
    with scratch_scope(spark):
        lines_df = store(_compute_line_transitions(spark, files))
        blocks_df = store(_find_splittable_blocks(lines_df))
        splits = (
            blocks_df.filter("carried_until IS NOT NULL")
            .select("file", "piece")
            .collect()
        )
        if splits:
            _write_splits(lines_df, blocks_df, output_dir, len(splits))
    split_paths: dict[str, list[str]] = {}
    for file, split_id in splits:
        split_paths.setdefault(plain_path(file), []).append(
            f"{output_dir}/piece={split_id}"
        )
    return split_paths


def _compute_line_transitions(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Compute each line's transition. States are 1 inside quotes, 0 outside, and null if unknown."""

    def next_state_expr(line_expr: str, start_state: int) -> str:
        return f"""CASE
            WHEN NOT contains(value, {_QUOTE}) THEN {start_state}
            WHEN ({line_expr}) RLIKE {_ENDS_OUTSIDE_QUOTES_PATTERN} THEN 0
            WHEN ({line_expr}) RLIKE {_ENDS_INSIDE_QUOTES_PATTERN} THEN 1
        END"""

    return spark.read.text([escape_glob(file) for file in files], lineSep="\n").select(
        "value",
        *named_columns(
            file="_metadata.file_path",
            block="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
            if_closed=next_state_expr("value", 0),
            if_open=next_state_expr(f"{_QUOTE} || value", 1),
        ),
    )


def _compose_transitions(
    transitions_df: DataFrame, partition_by: str, order_by: str
) -> DataFrame:
    """Add `after_closed` and `after_open`: the state after each row, for either initial state.

    A transition preserves, flips or sets the state. One that is unknown for one input state is
    treated as setting it; if that input actually occurs, the row's own result is null, so the
    problem is still detected.
    """
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    preceding_window = f"OVER (PARTITION BY {partition_by} ORDER BY {order_by} {frame})"
    set_state_expr = "IF(if_closed <> if_open, NULL, coalesce(if_closed, if_open, 0))"

    def state_after_expr(initial_state: int) -> str:
        return f"IF((coalesce(last_set, {initial_state}) + flips) % 2 = 1, if_open, if_closed)"

    return (
        transitions_df.select(
            "*",
            *named_columns(flips=f"count_if(if_closed > if_open) {preceding_window}"),
        )
        .select(
            "*",
            *named_columns(
                last_set=f"last({set_state_expr} + flips, true) {preceding_window}"
            ),
        )
        .select(
            *transitions_df.columns,
            *named_columns(
                after_closed=state_after_expr(0), after_open=state_after_expr(1)
            ),
        )
    )


def _compute_block_transitions(lines_df: DataFrame) -> DataFrame:
    """Reduce each block to one transition.

    `first_end` is the line that ends the current record if the block starts inside quotes.
    """

    def final_state_expr(state_col: str) -> str:
        return f"IF(count({state_col}) = count(*), max_by({state_col}, serial), NULL)"

    # Filter out identity transitions, adding one placeholder before each block so no block is lost.
    placeholders_df = lines_df.groupBy("file", "block").agg(
        *named_columns(serial="min(serial) - 1", if_closed="0", if_open="1")
    )
    state_changes_df = lines_df.drop("value").filter(
        "NOT (if_closed <=> 0 AND if_open <=> 1)"
    )
    composed_df = _compose_transitions(
        placeholders_df.unionByName(state_changes_df), "file, block", "serial"
    )
    return composed_df.groupBy("file", "block").agg(
        *named_columns(
            piece="min(serial) + 1",
            first_end="min(IF(after_open = 0, serial, NULL))",
            if_closed=final_state_expr("after_closed"),
            if_open=final_state_expr("after_open"),
        )
    )


def _find_splittable_blocks(lines_df: DataFrame) -> DataFrame:
    """Return the blocks of files that can be split, each with its file's `header`.

    Lines up to and including `carried_until` belong to the split `earlier_piece`. If
    `carried_until` is null, the whole block does.
    """
    ascending_window = "OVER (PARTITION BY file ORDER BY block)"
    descending_window = "OVER (PARTITION BY file ORDER BY block DESC)"
    block_states_df = _compose_transitions(
        _compute_block_transitions(lines_df), "file", "block"
    ).select(
        "*",
        *named_columns(
            carried_until=f"IF(lag(after_closed) {ascending_window} = 1, first_end, -1)",
            is_clear="every(after_closed IS NOT NULL) OVER (PARTITION BY file)",
            last_state=f"first(after_closed) {descending_window}",
        ),
    )
    latest_split_expr = (
        f"last(IF(carried_until IS NULL, NULL, piece), true) {ascending_window}"
    )
    headers_df = (
        lines_df.filter("block = 0")
        .groupBy("file")
        .agg(*named_columns(header="min_by(value, serial)"))
    )
    return (
        block_states_df.select("*", *named_columns(latest_piece=latest_split_expr))
        .select(
            "*", *named_columns(earlier_piece=f"lag(latest_piece) {ascending_window}")
        )
        .filter("is_clear AND last_state = 0")
        .join(
            headers_df.filter(
                f"header RLIKE {_ENDS_OUTSIDE_QUOTES_PATTERN} AND header NOT RLIKE {_BLANK_LINE_PATTERN}"
            ),
            "file",
        )
        .select("file", "block", "piece", "carried_until", "earlier_piece", "header")
    )


def _write_splits(
    lines_df: DataFrame, blocks_df: DataFrame, output_dir: str, num_splits: int
) -> None:
    headers_df = blocks_df.filter("block > 0 AND carried_until IS NOT NULL").selectExpr(
        "piece", "-1L AS block", "0L AS serial", "header AS value"
    )
    records_df = lines_df.join(blocks_df, ["file", "block"]).selectExpr(
        "IF(serial > carried_until, piece, earlier_piece) AS piece",
        "block",
        "serial",
        "value",
    )
    splits_df = headers_df.unionByName(records_df).repartition(num_splits, "piece")
    writer = (
        splits_df.sortWithinPartitions("piece", "block", "serial")
        .select("piece", "value")
        .write
    )
    writer.partitionBy("piece").option("maxRecordsPerFile", 0).text(
        output_dir, "snappy", "\n"
    )
