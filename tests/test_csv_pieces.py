"""Tests that parsing a large multiline CSV file in parallel matches a single-pass read."""

import csv
import io
import random
from pathlib import Path

import pytest

from callsheet.sources import csv_files
from callsheet.sources.csv_files import read_raw_csv, read_records
from callsheet.sources.csv_pieces import split_at_record_boundaries
from tests.builders import collect_sorted_rows

FILLER_ROWS = '1,"two\nlines"\n' * 50


@pytest.fixture(autouse=True)
def every_file_is_large(monkeypatch, configure, as_at_scale):
    monkeypatch.setattr(csv_files, "LARGE_FILE_BYTES", 0)
    configure("spark.sql.files.maxPartitionBytes", 500)
    configure("spark.sql.files.maxRecordsPerFile", 40)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_split_read_matches_reference_parser(spark, tmp_path, plan_of, end):
    rng = random.Random(end)
    path = tmp_path / "large [100%].csv"
    # Include lines that look like records, and lines that could open or close a quoted field.
    values = [
        "é😀",
        '5" disk',
        '"a,b"',
        '"\n"',
        '",\n,"',
        '"x\r\ny"',
        '"""\n"""',
        '"\n1,2\n\n"',
        "",
    ]
    records = [",".join(rng.choices(values, k=2)) for _ in range(600)]
    records.insert(300, 'spans blocks,"' + "no quote, here\n" * 150 + '"')
    text = end.join(['"a",b', *records])
    path.write_text(f"\N{BYTE ORDER MARK}{text}", newline="")

    df = read_raw_csv(spark, str(path), ["a", "b"])
    assert "Exchange" not in plan_of(df)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 12
    _, *expected = map(tuple, csv.reader(io.StringIO(text, newline="")))
    assert collect_sorted_rows(df.fillna("")) == sorted(expected)
    assert collect_sorted_rows(df) == collect_sorted_rows(
        read_records(spark, [str(path)])
    )


def test_file_with_ambiguous_record_boundaries_is_not_split(spark, tmp_path):
    # All but the first are intentionally malformed.
    file_contents = {
        "sound": f"a,b\n{FILLER_ROWS}",
        "text after a quote": f'a,b\n{FILLER_ROWS}1,"x"y\n{FILLER_ROWS}',
        "never closed": f'a,b\n{FILLER_ROWS}1,"x',
        "late header": f"\na,b\n{FILLER_ROWS}",
    }
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_text(text, newline="")
    paths = list(map(str, tmp_path.iterdir()))
    assert [Path(path).stem for path in split_at_record_boundaries(spark, paths)] == [
        "sound"
    ]
    df = read_raw_csv(spark, str(tmp_path), ["a", "b"])
    assert collect_sorted_rows(df) == collect_sorted_rows(read_records(spark, paths))


@pytest.mark.parametrize(
    ("second", "complaint"),
    [
        (f"b,a\n{FILLER_ROWS}", "header does not conform"),
        (f"a,b\n{FILLER_ROWS}1,2,3\n", "malformed CSV"),
    ],
    ids=["another header", "ragged record"],
)
def test_split_read_raises_same_errors_as_unsplit_read(
    spark, tmp_path, second, complaint
):
    (tmp_path / "1.csv").write_text(f"a,b\n{FILLER_ROWS}")
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(Exception, match=complaint):
        read_raw_csv(spark, str(tmp_path), ["a", "b"]).collect()
