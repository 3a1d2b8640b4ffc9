"""Tests for stored tables, CSV I/O and the scratch directory."""

import random
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from callsheet.sources import csv_files
from callsheet.sources.csv_files import (
    MissingColumnError,
    read_raw_csv,
    read_records,
    write_csv,
)
from callsheet.sources.files import Notes
from callsheet.sources.scratch import CHECKPOINT_SETTING, new_scratch_path
from callsheet.sources.tables import (
    KeyedTable,
    AggregatingTable,
    Partitioning,
    StoredTable,
)
from callsheet.streaming import buckets as bucketing
from callsheet.streaming.buckets import BUCKET_BYTES, HashBucketing
from tests.awkward_tables import EDGE_CASE_STRINGS
from tests.builders import make_df, collect_sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda *rows: make_df(spark, "key STRING, value BIGINT", list(rows))


def test_table_can_be_overwritten_from_its_own_data(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    original_df = table.replace(pairs(("a", 1)))
    table.replace(table.read().selectExpr("key", "value + 1 AS value"))
    assert collect_sorted_rows(StoredTable(spark, str(tmp_path)).read()) == [("a", 2)]
    assert collect_sorted_rows(original_df) == [("a", 1)]
    assert len(table.superseded()) == 1


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    table.replace(pairs(("a", 1), ("b", 2)))
    failing_df = table.read().selectExpr(
        "key", "IF(key = 'b', raise_error('stop'), 0) AS value"
    )
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished table"):
        StoredTable(spark, str(tmp_path / "absent")).read()


def test_versioned_append_is_idempotent(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    table.fold_size = 2
    for version in (1, 2, 3):
        table.append(pairs(("a", version)), version)
    assert collect_sorted_rows(table.append(pairs(("a", 99)), version=1)) == [("a", 1)]
    assert collect_sorted_rows(table.read()) == [("a", 1), ("a", 2), ("a", 3)]


def test_appends_never_rewrite_base_or_compacted_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(-1_000, 0))
    for i in range(101):
        table.append(spark.range(i, i + 1, numPartitions=1))
    assert collect_sorted_rows(table.read()) == [(i,) for i in range(-1_000, 101)]
    assert (len(table.folders()), len(table.superseded())) == (1 + 6 + 5, 96)
    assert spark.read.parquet(f"{tmp_path}/*").count() == 1_000 + 101 + 96


def test_key_lookup_uses_partition_pruning_and_predicate_pushdown(
    spark, tmp_path, pairs, plan_of, monkeypatch
):
    buckets = HashBucketing(
        spark, str(tmp_path), "key", expected_bytes=10 * BUCKET_BYTES
    )
    assert (
        HashBucketing(spark, str(tmp_path), "key", expected_bytes=0).count
        == buckets.count
        == 10
    )

    def open_table():
        partitioning = Partitioning("bucket", "key", buckets.assign(pairs()).schema)
        return KeyedTable(spark, str(tmp_path), ["key", "bucket"], partitioning)

    def lookup(*keys):
        return (
            open_table()
            .read()
            .filter(buckets.may_hold(pairs(*zip(keys))))
            .drop("bucket")
        )

    open_table().upsert(buckets.assign(pairs()))
    assert collect_sorted_rows(lookup("k1")) == []
    open_table().replace(buckets.assign(pairs(*((f"k{i}", 1) for i in range(200)))))
    for updates_df in (pairs(("k1", 2), ("new", 2)), pairs(("k1", 3)), pairs()):
        open_table().upsert(buckets.assign(updates_df))
    assert collect_sorted_rows(lookup("k1", "k2", "it's absent")) == [
        ("k1", 3),
        ("k2", 1),
    ]
    assert (collect_sorted_rows(lookup()), open_table().read().count()) == ([], 201)

    plan = plan_of(lookup("k1", "k2", "k3"))
    scan_count = plan.count("ReadSchema")
    assert (
        len(re.findall(r"PartitionFilters: \[.*bucket#\d+ IN", plan)) == scan_count > 1
    )
    assert len(re.findall(r"PushedFilters: \[.*In\(key", plan)) == scan_count
    stored_keys = [
        pq.ParquetFile(file).read()["key"] for file in tmp_path.rglob("*.parquet")
    ]
    assert all(keys.to_pylist() == sorted(keys.to_pylist()) for keys in stored_keys)

    monkeypatch.setattr(bucketing, "MAX_NAMED_KEYS", 1)
    assert {("k1", 3), ("k2", 1)} < set(
        collect_sorted_rows(lookup("k1", "k2"))
    ) and lookup("k1", "k2").count() < 80


def test_compaction_preserves_partitioned_table_rows(spark, tmp_path, pairs):
    buckets = HashBucketing(spark, str(tmp_path), "key", expected_bytes=0)
    partitioning = Partitioning("bucket", "key", buckets.assign(pairs()).schema)
    for changes in ([], [], [("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]):
        table = KeyedTable(spark, str(tmp_path), ["key", "bucket"], partitioning)
        table.fold_size = 2
        table.upsert(buckets.assign(pairs(*changes)))
    assert collect_sorted_rows(table.read(), "key", "value") == [
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]
    assert len(table.folders()) == 2


def test_glob_characters_in_paths_are_treated_literally(spark, tmp_path, pairs):
    table_dir = str(tmp_path / "run[1] {a, b}*")
    StoredTable(spark, table_dir).replace(pairs(("a", 1)))
    assert collect_sorted_rows(StoredTable(spark, table_dir).read()) == [("a", 1)]
    write_csv(pairs(("a", 1)), f"{table_dir}/pairs")
    assert collect_sorted_rows(read_raw_csv(spark, f"{table_dir}/pairs", ["key"])) == [
        ("a",)
    ]


def test_notes_ignore_partial_writes_and_reject_duplicate_sequence_numbers(
    spark, tmp_path
):
    notes = Notes(spark, str(tmp_path))
    assert notes.latest() is None
    notes.add({"said": "first"})
    # Write truncated JSON to simulate a crash mid-write.
    notes.file(1).write('{"said": "sec')
    assert notes.latest() == {"said": "first", "number": 0}
    with pytest.raises(FileExistsError):
        notes.add({}, number=1)


@pytest.mark.parametrize("fold_size", [2, 16])
def test_upsert_replaces_all_rows_for_key(spark, tmp_path, pairs, fold_size):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.fold_size = fold_size
    table.replace(
        pairs(("kept", 1), ("swapped", 1), ("swapped", 2), ("gone", 1), ("back", 1))
    )
    table.upsert(pairs(("swapped", 3), ("new", 1)), remove=pairs(("gone",), ("back",)))
    table.upsert(pairs(("swapped", None), ("back", 2), ("back", 3)))
    table.upsert(pairs())
    assert collect_sorted_rows(table.read()) == [
        ("back", 2),
        ("back", 3),
        ("kept", 1),
        ("new", 1),
        ("swapped", None),
    ]
    assert len(table.folders()) == (3 if fold_size == 2 else 4)


@pytest.mark.parametrize("fold_size", [2, 16])
def test_merge_aggregates_with_existing_rows(spark, tmp_path, pairs, fold_size):
    table = AggregatingTable(
        spark, str(tmp_path), lambda df: df.groupBy("key").sum().toDF(*df.columns)
    )
    table.fold_size = fold_size
    for batch_df in (
        pairs(("a", 1), ("a", 2)),
        pairs(("a", 4), ("b", 1)),
        pairs(("a", 8)),
    ):
        table.merge(batch_df)
    assert collect_sorted_rows(table.read()) == [("a", 15), ("b", 1)]


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        *EDGE_CASE_STRINGS,
        " padded ",
        "lone\rreturn",
        '""',
        '\\"',
        "null",
        "x" * 100_000,
        None,
    ]
    df = make_df(
        spark,
        "text STRING, id STRING",
        [(text, str(i)) for i, text in enumerate(texts)],
    )
    write_csv(df, str(tmp_path / "texts"))
    assert collect_sorted_rows(
        read_raw_csv(spark, str(tmp_path / "texts"), ["text", "id"])
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "ends", ["\n \n \n", "\r\n \r\n \r\n", "\n \r\n \r\n", "\r\n \n \r\n"]
)
def test_accepts_lf_and_crlf_and_preserves_quoted_newlines(spark, tmp_path, ends):
    def write_and_read(quoted_value, multiline):
        lines = ["a,b", "1,plain ", f'2,"{quoted_value}"']
        file = tmp_path / f"{multiline}.csv"
        file.write_text("".join(map(str.__add__, lines, ends.split(" "))), newline="")
        return collect_sorted_rows(
            read_raw_csv(spark, str(file), ["a", "b"], multiline)
        )

    assert write_and_read("x, y", multiline=False) == [("1", "plain "), ("2", "x, y")]
    assert write_and_read("x\r\ny\nz\r", multiline=True) == [
        ("1", "plain "),
        ("2", "x\r\ny\nz\r"),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_skips_blank_lf_and_crlf_lines_and_rejects_malformed_records(
    spark, tmp_path, multiline
):
    (tmp_path / "with lf.csv").write_text("a,b\n1,\n\n", newline="")
    (tmp_path / "with crlf.csv").write_text("a,b\r\n\r\n2,\r\n\r\n", newline="")
    df = read_raw_csv(spark, str(tmp_path), ["a", "b"], multiline)
    assert collect_sorted_rows(df) == [("1", None), ("2", None)]
    (tmp_path / "ragged.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Exception, match="malformed CSV record: 1,2,3"):
        read_raw_csv(spark, str(tmp_path), ["a", "b"], multiline).collect()


def test_large_csv_with_quoted_newline_is_repartitioned(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(csv_files, "BYTES_PER_TASK", 100)
    configure("spark.sql.files.maxPartitionBytes", 100)
    (tmp_path / "one.csv").write_text("a\n" + "value\n" * 100 + '"two\nlines"\n')
    df = read_raw_csv(spark, str(tmp_path / "one.csv"), ["a"])
    assert df.selectExpr("spark_partition_id()").distinct().count() == 7
    assert collect_sorted_rows(df) == [("two\nlines",), *[("value",)] * 100]


def test_large_splittable_csv_is_read_in_parallel_and_matches_multiline_read(
    spark, tmp_path, configure, plan_of
):
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    rng = random.Random(4)
    file = tmp_path / "large.csv"
    values = [
        "",
        " ",
        '""',
        '" a,b "',
        '""""',
        '"a ""b"","',
        '5" disk',
        ' "a',
        "\\",
        "#é😀",
        "\0",
    ]
    lines = [",".join(rng.choices(values, k=3)) for _ in range(5_000)]
    lines += ["", f'''1,2,"{'x""' * 50_000}"''']
    terminated_lines = (
        line + rng.choice(["\n", "\r\n"])
        for line in ['\N{BYTE ORDER MARK}"a",b,c', *lines]
    )
    file.write_text("".join(terminated_lines), newline="")
    df = read_raw_csv(spark, str(file), ["a", "b", "c"])
    assert "Exchange" not in plan_of(df)
    assert df.selectExpr("spark_partition_id()").distinct().count() > 3
    assert collect_sorted_rows(df) == collect_sorted_rows(
        read_records(spark, [str(file)], multiline=True)
    )


def test_multiline_mode_is_detected_per_file(spark, tmp_path):
    file_contents = {
        "plain 100%": 'a,b\n"x",y\n',
        "even quotes [1]": 'a,b\n5" disk,"one\n""two"""\n',
        "break in crlf": 'a,b\r\n"one\r\ntwo",y\r\n',
        "lone cr": "a,b\none\rtwo,y\n",
    }
    for name, text in file_contents.items():
        (tmp_path / f"{name}.csv").write_text(text, newline="")
    assert collect_sorted_rows(read_raw_csv(spark, str(tmp_path), ["a", "b"])) == [
        ('5" disk', 'one\n"two"'),
        ("one\r\ntwo", "y"),
        ("one\rtwo", "y"),
        ("x", "y"),
    ]


def test_preserves_whitespace_only_lines_and_skips_empty_files(spark, tmp_path):
    (tmp_path / "blanks.csv").write_text("a\n  \nx\n")
    (tmp_path / "empty.csv").touch()
    assert collect_sorted_rows(read_raw_csv(spark, str(tmp_path), ["a"])) == [
        ("  ",),
        ("x",),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, multiline):
    file = tmp_path / "one.csv"
    file.write_text("\N{BYTE ORDER MARK}B,extra,a\r\n007,x, 1\r\n", newline="")
    assert collect_sorted_rows(
        read_raw_csv(spark, str(file), ["a", "b"], multiline)
    ) == [(" 1", "007")]
    with pytest.raises(MissingColumnError, match="lacks the columns: c"):
        read_raw_csv(spark, str(file), ["a", "c"], multiline)


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_raw_csv(spark, str(tmp_path), ["a", "b"]).collect()


def make_stub_session(master, settings):
    """Return a minimal SparkSession stub with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    assert new_scratch_path(cluster_session, "job").startswith("hdfs:///shared/job-")


def test_scratch_path_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        new_scratch_path(make_stub_session("local[2]", {}), "job")
    ).parent.is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(make_stub_session("yarn", {}), "job")
