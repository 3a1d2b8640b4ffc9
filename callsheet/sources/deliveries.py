"""Parse and validate delivered CSV files, stored as one table row per file.

Each file has its own header, so columns may appear in any order and are matched case-insensitively.
A line is malformed if its quoting is invalid or its field count differs from the header's.
"""

from pyspark.sql import DataFrame

from callsheet.functions import csv_lines
from callsheet.functions.expressions import (
    first_match,
    sql_literal,
    sql_literals,
    named_columns,
)
from callsheet.functions.text import clean_text
from callsheet.sources.schemas import COLUMN_FORMATS, EXTRACT_COLUMNS

# Validation error types, most severe first.
ERROR_TYPES = ("unknown_source", "missing_column", "malformed_line", "bad_value")

_FILE_KEY = ("file_id", "source_name")
_RECORD_MAP_EXPR = (
    "map_from_arrays(needed, transform(positions, at -> nullif(get(fields, at), '')))"
)
_IS_WELL_FORMED = "(fields IS NOT NULL AND size(fields) = width)"


def read_fields(files_df: DataFrame) -> DataFrame:
    """Return one row per required column of each well-formed line, as an untrimmed string."""
    return _parse_data_lines(files_df).selectExpr(
        *_FILE_KEY,
        "line_no",
        f"explode(IF({_IS_WELL_FORMED}, {_RECORD_MAP_EXPR}, NULL)) AS (column_name, field_value)",
    )


def read_records(files_df: DataFrame, source_name: str) -> DataFrame:
    """Parse one source's well-formed lines into its raw columns, ready for staging."""
    column_exprs = ", ".join(
        f"nullif(get(fields, positions[{index}]), '') AS {column}"
        for index, column in enumerate(EXTRACT_COLUMNS[source_name])
    )
    return _parse_data_lines(
        files_df.filter(f"source_name = {sql_literal(source_name)}")
    ).selectExpr(
        "file_id",
        "delivered_at",
        "line_no",
        f"inline(IF({_IS_WELL_FORMED}, array(struct({column_exprs})), NULL))",
    )


def find_validation_errors(files_df: DataFrame) -> DataFrame:
    """Return one row per validation error, with the offending file, line, column and value."""
    with_header_df = _with_header_metadata(files_df)
    unknown_source_df = with_header_df.filter("needed IS NULL").selectExpr(
        *_FILE_KEY, "'unknown_source' AS fault"
    )
    missing_columns_df = with_header_df.selectExpr(
        *_FILE_KEY,
        "'missing_column' AS fault",
        "1L AS line_no",
        "explode(filter(needed, (name, at) -> positions[at] < 0)) AS column_name",
    )

    invalid_value_cases = " ".join(
        f"WHEN {sql_literal(column)} THEN {text_format.rejects(clean_text('field.value'))}"
        for column, text_format in COLUMN_FORMATS.items()
    )
    bad_values_expr = f"filter(map_entries({_RECORD_MAP_EXPR}), field -> CASE field.key {invalid_value_cases} END)"
    raw_line_expr = "array(struct(string(NULL) AS key, line AS value))"
    line_errors_df = _parse_data_lines(files_df).selectExpr(
        *_FILE_KEY,
        f"IF({_IS_WELL_FORMED}, 'bad_value', 'malformed_line') AS fault",
        "line_no",
        f"inline(IF({_IS_WELL_FORMED}, {bad_values_expr}, {raw_line_expr})) AS (column_name, field_value)",
    )
    file_errors_df = missing_columns_df.unionByName(
        unknown_source_df, allowMissingColumns=True
    )
    return line_errors_df.unionByName(file_errors_df, allowMissingColumns=True)


def summarize_rejected_files(errors_df: DataFrame) -> DataFrame:
    """Aggregate `find_validation_errors` rows per file, with the most severe error as `status`."""
    count_exprs = {
        error: f"count_if(fault = {sql_literal(error)})" for error in ERROR_TYPES
    }
    missing_columns_expr = (
        "collect_list(IF(fault = 'missing_column', column_name, NULL))"
    )
    return errors_df.groupBy("file_id").agg(
        *named_columns(
            status=first_match(
                {error: f"{count} > 0" for error, count in count_exprs.items()}
            ),
            missing_columns=f"nullif(array_join(sort_array({missing_columns_expr}), ', '), '')",
            malformed_lines=count_exprs["malformed_line"],
            bad_values=count_exprs["bad_value"],
        )
    )


def validate_files(files_df: DataFrame, errors_df: DataFrame) -> DataFrame:
    """Return each file's status from `find_validation_errors`. Any error rejects the whole file."""
    line_counts_df = files_df.selectExpr(
        *_FILE_KEY, f"{csv_lines.split_lines('csv_text')} AS lines"
    ).selectExpr(
        *_FILE_KEY,
        "bigint(size(array_remove(slice(lines, 2, size(lines)), ''))) AS data_lines",
    )
    return line_counts_df.join(
        summarize_rejected_files(errors_df), "file_id", "left"
    ).selectExpr(
        *_FILE_KEY,
        "coalesce(status, 'accepted') AS status",
        "missing_columns",
        "data_lines",
        "coalesce(malformed_lines, 0) AS malformed_lines",
        "coalesce(bad_values, 0) AS bad_values",
    )


def _with_header_metadata(files_df: DataFrame) -> DataFrame:
    """Add the header `width`, required columns (`needed`) and their `positions` (-1 if missing)."""
    required_column_cases = " ".join(
        f"WHEN {sql_literal(source)} THEN array({sql_literals(columns)})"
        for source, columns in EXTRACT_COLUMNS.items()
    )
    first_line = (
        csv_lines.split_lines(r"regexp_extract(csv_text, '\\A[^\n]*+\n?', 0)") + "[0]"
    )
    return (
        files_df.select(
            *_FILE_KEY,
            "delivered_at",
            "csv_text",
            *named_columns(
                needed=f"CASE source_name {required_column_cases} END",
                header_line=f"lower({first_line})",
            ),
        )
        .selectExpr(
            "*", f"coalesce({csv_lines.parse_fields('header_line')}, array()) AS header"
        )
        .selectExpr(
            "*",
            "size(header) AS width",
            "transform(needed, name -> int(array_position(header, name)) - 1) AS positions",
        )
    )


def _parse_data_lines(files_df: DataFrame) -> DataFrame:
    """Split non-empty data lines into `fields`, for files with a known source and valid header."""
    lines_expr = (
        f"IF(array_min(positions) >= 0, {csv_lines.split_lines('csv_text')}, NULL)"
    )
    return (
        _with_header_metadata(files_df)
        .selectExpr("*", f"posexplode({lines_expr}) AS (line_index, line)")
        .filter("line_index > 0 AND line <> ''")
        .selectExpr(
            "*",
            "line_index + 1L AS line_no",
            f"{csv_lines.parse_fields('line')} AS fields",
        )
    )
