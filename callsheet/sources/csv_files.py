"""Lossless reading and writing of CSV files with a header row."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    concat,
    first,
    lit,
    nullif,
    raise_error,
    rtrim,
    struct,
    when,
)

from callsheet.operators.frames import union_all
from callsheet.sources.csv_pieces import split_at_record_boundaries
from callsheet.sources.files import escape_glob, plain_path

_DIALECT = {"header": True, "escape": '"'}

# With `enforceSchema` off, a file whose header differs from the first file's fails the read
# instead of having its columns mapped by position.
_READ_OPTIONS = {**_DIALECT, "enforceSchema": False}

CSV_WRITE_OPTIONS = {
    **_DIALECT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

BYTES_PER_TASK = 2**26

# Splitting a file copies it, which is not worthwhile if one task can parse it in seconds.
LARGE_FILE_BYTES = 2**30

# Matches a line that Spark's splittable and multiline readers parse identically. Every quoted value
# must close on the same line; counting quotes is not enough to check this, e.g. `5" disk,"a`.
# The line must not contain an embedded CR (the splittable reader would break there) or be only
# whitespace (it would be skipped). Possessive quantifiers keep matching linear in the line length.
_FIELD_PATTERN = r"""(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)"""
_COMPLETE_RECORD_PATTERN = rf"\A\x{{FEFF}}?+(?![\x00-\x20&&[^\r]]++\r?\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


class MissingColumnError(ValueError):
    """Raised when a source is missing a required column."""


def read_raw_csv(
    spark: SparkSession, path: str, columns: Sequence[str], multiline: bool = True
) -> DataFrame:
    """Read the given columns of a CSV file or directory as strings, matched by header name.

    Records may end in any mix of LF and CRLF, and quoted line breaks are preserved. The exception
    is a last value quoted only because it ends in CR; that CR is treated as part of the line ending.

    A parallel scan first checks each file for multiline records. Files without any are parsed in
    parallel, regardless of size. Spark must parse each remaining file in a single task, so large
    ones are split first (see `csv_pieces`) unless their quoting is malformed, and the rest are
    repartitioned before further processing. The values are the same in every case.

    Args:
        multiline: Set to False to skip the scan. Only safe if no value contains a line break.
    """
    lines_df = spark.read.text(escape_glob(path), lineSep="\n")
    unsplittable_groups = _find_unsplittable_files(lines_df) if multiline else []
    dfs = [_read_unsplittable(spark, sizes) for sizes in unsplittable_groups]
    if not dfs:
        dfs = [read_records(spark, [path], multiline=False)]
    elif splittable_paths := set(map(plain_path, lines_df.inputFiles())).difference(
        *unsplittable_groups
    ):
        splittable_df = read_records(spark, sorted(splittable_paths), multiline=False)
        # Empty files have no header, so exclude them from the missing column check.
        dfs += [splittable_df] if splittable_df.columns else []
    missing_cols = [
        column for column in columns if any(column not in df.columns for df in dfs)
    ]
    if missing_cols:
        raise MissingColumnError(f"{path} lacks the columns: {', '.join(missing_cols)}")
    return union_all(df.select(*columns) for df in dfs)


def read_records(
    spark: SparkSession, paths: list[str], multiline: bool = True
) -> DataFrame:
    """Read records with lowercase column names, skipping blank lines and failing on malformed ones."""
    # Without `lineSep`, the parser infers it from the first line and rewrites quoted line breaks.
    options = {**_READ_OPTIONS, "lineSep": "\n"} if multiline else _READ_OPTIONS
    escaped_paths = [escape_glob(path) for path in paths]
    header_schema = spark.read.options(**options).csv(escaped_paths).schema
    col_names = [name.removesuffix("\r").lower() for name in header_schema.names]
    if not col_names:
        return spark.range(0).select()
    reader = spark.read.options(
        **options, multiLine=multiline, columnNameOfCorruptRecord="_raw"
    )
    positional_names = [f"_{i}" for i in range(len(col_names) + 1)]
    raw_df = (
        reader.schema(header_schema.add("_raw", "string"))
        .csv(escaped_paths)
        .toDF(*positional_names)
    )
    *values, corrupt_record = map(col, positional_names)
    parse_error = raise_error(concat(lit("malformed CSV record: "), corrupt_record))
    is_record = (
        when(values[0] == "\r", False)
        .when(corrupt_record.isNull(), True)
        .otherwise(parse_error)
    )
    if multiline:
        # The parser drops a CR after a closing quote, but leaves it on an unquoted value.
        trimmed = nullif(rtrim(values[-1], lit("\r")), lit(""))
        values[-1] = when(values[-1].rlike(r"\A[^,\r\n]*\r\z"), trimmed).otherwise(
            values[-1]
        )
    return raw_df.filter(is_record).select(*values).toDF(*col_names)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV files to a new directory, with nulls as empty fields."""
    rows.write.options(**CSV_WRITE_OPTIONS).csv(path)


def _find_unsplittable_files(lines_df: DataFrame) -> list[dict[str, int]]:
    """Return path-to-size mappings for input files with a line that is not a complete record.

    Files form at most two groups, by header line ending, since the parser treats a header's
    trailing CR as part of the last column name.
    """
    ends_in_cr = when(
        col("_metadata.file_block_start") == 0, col("value").endswith("\r")
    )
    files_df = lines_df.groupBy("_metadata.file_path", "_metadata.file_size").agg(
        bool_and(col("value").rlike(_COMPLETE_RECORD_PATTERN)).alias("is_splittable"),
        first(ends_in_cr, ignorenulls=True).alias("header_has_cr"),
    )
    groups = files_df.filter("NOT is_splittable").groupBy("header_has_cr")
    group_rows = groups.agg(collect_list(struct("file_path", "file_size"))).collect()
    return [
        {plain_path(uri): size for uri, size in sorted(sizes)}
        for _, sizes in group_rows
    ]


def _read_unsplittable(spark: SparkSession, sizes: dict[str, int]) -> DataFrame:
    large_files = [file for file, size in sizes.items() if size > LARGE_FILE_BYTES]
    split_paths = split_at_record_boundaries(spark, large_files) if large_files else {}
    paths = [path for file in sizes for path in split_paths.get(file, [file])]
    num_partitions = math.ceil(
        sum(sizes[file] for file in sizes.keys() - split_paths) / BYTES_PER_TASK
    )
    num_partitions += sum(map(len, split_paths.values()))
    records_df = read_records(spark, paths)
    return (
        records_df.repartition(num_partitions)
        if num_partitions > len(paths)
        else records_df
    )
