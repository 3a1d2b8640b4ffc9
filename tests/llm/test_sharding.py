"""Tests that sharding produces exact shard sizes, writes each row once and shuffles uniformly."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from callsheet.llm import queries, sharding
from callsheet.llm.sharding import communication_matrix, write_shards
from tests.builders import collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, documents


def chi_square(observed, expected):
    return float(((np.asarray(observed) - expected) ** 2 / expected).sum())


def expected_shard_positions(num_rows, num_shards):
    return sorted((i % num_shards, i // num_shards) for i in range(num_rows))


def test_matrix_distribution_matches_uniform_permutations():
    sizes = np.array([3, 0, 2, 2])
    rng = np.random.default_rng(1)
    draws = 10_000
    observed = Counter(
        communication_matrix(sizes, 3, rng).tobytes() for _ in range(draws)
    )
    matrices = [np.frombuffer(cells, np.int64).reshape(4, 3) for cells in observed]
    assert {(*m.sum(axis=1), *m.sum(axis=0)) for m in matrices} == {(*sizes, 3, 2, 2)}
    probabilities = [
        24 * 24 / 5_040 / math.prod(map(math.factorial, m.ravel())) for m in matrices
    ]
    assert sum(probabilities) == pytest.approx(1)
    assert chi_square(
        list(observed.values()), draws * np.array(probabilities)
    ) < 2 * len(observed)


def test_matrix_marginals_are_exact_for_a_trillion_rows():
    sizes = np.full(1_000, 10**9)
    matrix = communication_matrix(sizes, 8, np.random.default_rng(2))
    assert (matrix.sum(axis=1) == sizes).all() and (
        matrix.sum(axis=0) == 10**12 // 8
    ).all()
    assert chi_square(matrix, 10**9 / 8) == pytest.approx(999 * 7, rel=0.06)


def test_shuffle_is_deterministic_per_seed_and_uncorrelated_with_input_order(
    spark, tmp_path, configure
):
    spark.range(40_000, numPartitions=5).write.parquet(str(tmp_path / "ordered"))

    def shuffle_rows(seed, cores):
        configure("spark.sql.leafNodeDefaultParallelism", cores)
        ordered_df = spark.read.parquet(str(tmp_path / "ordered"))
        return collect_sorted_rows(
            write_shards(ordered_df, 4, seed=seed, from_files=True)
        )

    baseline = shuffle_rows(seed=0, cores=8)
    assert baseline == shuffle_rows(seed=0, cores=1) != shuffle_rows(seed=1, cores=8)
    ids, shard, slot = np.array(baseline).T
    positions = 10_000 * shard + slot
    for x, y in ((ids, positions), (positions[:-1], positions[1:])):
        cells = np.histogram2d(x, y, bins=20)[0]
        assert chi_square(cells, cells.mean()) == pytest.approx(19 * 19, rel=0.25)


@pytest.mark.parametrize("shards", [1, 7, 64])
def test_edge_case_rows_are_written_once_in_slot_order(
    spark, tmp_path, as_at_scale, shards
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "very long " * 500_000),
        *[(2, "one of many copies")] * 30,
    ]
    docs = documents(spark, rows)
    output_dir = tmp_path / "shards [1]"
    conflicting_df = docs.withColumns({"shard": lit("old"), "slot": lit("old")})
    sharded_df = write_shards(conflicting_df, shards, str(output_dir))
    assert_columns_preserved(sharded_df.drop("shard", "slot"), docs)
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == collect_sorted_rows(
        docs, "doc_id", "text"
    )
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        len(rows), shards
    )
    for shard_dir in output_dir.glob("shard=*"):
        tables = (
            pq.ParquetFile(file).read(["slot"])
            for file in sorted(shard_dir.glob("*.parquet"))
        )
        slots = [slot for table in tables for slot in table["slot"].to_pylist()]
        assert slots == list(range(len(slots)))


def test_max_cells_reduces_partition_count_without_losing_rows(spark, monkeypatch):
    matrices = []

    def record_matrix(*args):
        matrices.append(communication_matrix(*args))
        return matrices[-1]

    monkeypatch.setattr(sharding, "communication_matrix", record_matrix)
    sharded_df = write_shards(spark.range(100, numPartitions=16), 4, max_cells=8)
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        100, 4
    )
    assert len(*matrices) <= 3
    assert spark.conf.get("spark.sql.files.maxPartitionNum", None) is None


def test_fails_when_input_changes_between_scans(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_partition_sizes", lambda df: np.array([9]))
    with pytest.raises(Exception, match="changed between two scans"):
        write_shards(spark.range(10, numPartitions=1), 2, from_files=True)


def test_shard_documents_reports_every_written_document(spark, sample):
    sharded_df = queries.shard_documents(spark, sample)
    texts = collect_sorted_rows(queries.read_input(spark, sample), "doc_id", "text")
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in texts]
    assert collect_sorted_rows(sharded_df.drop("shard", "slot")) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    ]
    assert collect_sorted_rows(sharded_df, "shard", "slot") == expected_shard_positions(
        len(texts), 8
    )


def test_empty_input_returns_no_rows(spark):
    assert write_shards(documents(spark, []), 8).count() == 0
