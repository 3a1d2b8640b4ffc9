"""Tests for parsing and validating delivered files. Malformed inputs are intentional."""

from datetime import datetime

from callsheet.sources import deliveries
from tests.builders import make_df, collect_sorted_rows


def make_source_files_df(spark, *files):
    rows = [
        (i, source, datetime(2026, 9, 1), text)
        for i, (source, text) in enumerate(files)
    ]
    return make_df(spark, "source_files", rows)


def test_fields_are_resolved_by_name_and_unquoted_but_not_trimmed(spark):
    header = '\N{BYTE ORDER MARK}"APP_CATEGORY",app_id,App_Id'
    text = header + '\r\n\r\n"a, ""b""", 1 ,2\n"",3,4\nragged\n'
    fields_df = deliveries.read_fields(
        make_source_files_df(spark, ("app_category", text))
    )
    assert collect_sorted_rows(fields_df, "line_no", "column_name", "field_value") == [
        (3, "app_category", 'a, "b"'),
        (3, "app_id", " 1 "),
        (4, "app_category", None),
        (4, "app_id", "3"),
    ]


def test_long_quoted_field_is_read_in_full(spark):
    text = 'app_id,app_category\n1,"' + 'a,""' * 50_000 + '"'
    records_df = deliveries.read_records(
        make_source_files_df(spark, ("app_category", text)), "app_category"
    )
    assert collect_sorted_rows(records_df, "app_category") == [('a,"' * 50_000,)]


def test_validation_reports_error_locations_and_rejects_invalid_files(spark):
    header = "app_id,mmp,install_date"
    files_df = make_source_files_df(
        spark,
        ("sdk_installs", header),
        ("sdk_installs", f"{header}\na,b, 2026-01-01 \na,b, "),
        ("sdk_installs", f"{header}\na,b,2026-13-01"),
        ("sdk_installs", f'{header}\na,b,soon\na,b\na,"b"c,'),
        ("sdk_installs", "app_id,vendor\na"),
        ("sdk_installs", None),
        ("SDK_INSTALLS", f"{header}\na"),
    )
    errors_df = deliveries.find_validation_errors(files_df)
    assert collect_sorted_rows(
        errors_df.filter("file_id <= 3").drop("source_name")
    ) == [
        (2, "bad_value", 2, "install_date", "2026-13-01"),
        (3, "bad_value", 2, "install_date", "soon"),
        (3, "malformed_line", 3, None, "a,b"),
        (3, "malformed_line", 4, None, 'a,"b"c,'),
    ]
    assert collect_sorted_rows(
        deliveries.validate_files(files_df, errors_df).drop("source_name")
    ) == [
        (0, "accepted", None, 0, 0, 0),
        (1, "accepted", None, 2, 0, 0),
        (2, "bad_value", None, 1, 0, 1),
        (3, "malformed_line", None, 3, 2, 1),
        (4, "missing_column", "install_date, mmp", 1, 0, 0),
        (5, "missing_column", "app_id, install_date, mmp", 0, 0, 0),
        (6, "unknown_source", None, 1, 0, 0),
    ]
