"""A uniformly random shuffle into shards of exact sizes (Gustedt, 2008), in DataFrame operations.

Under a uniform shuffle, the row counts sent from each input partition to each shard follow a
multivariate hypergeometric distribution. This communication matrix is sampled first, using only the
partition row counts. Each partition then permutes its rows locally and splits them into ranges of
the sampled sizes, the rows are exchanged once, and each shard is permuted again. Every permutation
of the rows is equally likely.

A shard never has to be processed by a single task. The second permutation sorts by a random key
that is split into equal-width buckets, and each bucket's first slot is the row count of the
preceding buckets. Neither counting pass reads any input columns.
"""

import json
import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    expr,
    from_json,
    lit,
    posexplode,
    spark_partition_id,
)

from callsheet.functions.expressions import named_columns
from callsheet.llm.selection import with_document_struct
from callsheet.session import configured, estimate_size_bytes, get_shuffle_partitions
from callsheet.sources.files import escape_glob
from callsheet.sources.scratch import new_scratch_path, scratch_scope, store

_INPUT_CHANGED_MESSAGE = (
    "the rows changed between two scans; pass from_files only for a plain scan of files"
)


def write_shards(
    docs: DataFrame,
    num_shards: int,
    output_dir: str | None = None,
    *,
    seed: int = 0,
    from_files: bool = False,
    file_bytes: int = 2**27,
    max_cells: int = 2**22,
) -> DataFrame:
    """Shuffle rows into `<output_dir>/shard=<n>` and return them as written, with `shard` and `slot`.

    Shard sizes differ by at most one row, with the extra rows in the first shards. `slot` is a
    row's zero-based position in its shard when the Parquet files are read in name order. The same
    files, seed and settings produce the same shards on any number of executors.

    Assignment ignores column values, so nulls, empty texts, ties and duplicates get no special
    handling, and duplicate texts are distributed like any other rows. Text length is limited only
    by Spark's row size. Existing `shard` and `slot` columns are replaced, and all others are
    preserved. Empty input writes no data files.

    Args:
        output_dir: Must not exist yet. Defaults to a scratch directory.
        from_files: Whether the input is a file scan with at most filters and projections, so that
            every scan has the same partitions. Otherwise the input is materialized first.
        file_bytes: The approximate number of bytes that each task sorts and writes.
        max_cells: Approximate limit on the entries in each broadcast table (the communication matrix
            and the bucket offsets). Partitions or files are made larger to stay within it.
    """
    if not 1 <= num_shards <= max_cells:
        raise ValueError("shards must lie between 1 and max_cells")
    spark = docs.sparkSession
    num_partitions = get_shuffle_partitions(docs)
    output_dir = output_dir or new_scratch_path(spark, "shards")
    # By default, Spark's file splits depend on the core count, which changes if an executor is lost.
    partition_conf = {
        "spark.sql.files.minPartitionNum": str(num_partitions),
        "spark.sql.files.maxPartitionNum": str(max_cells // num_shards),
    }
    with configured(spark, partition_conf), scratch_scope(spark):
        rows = with_document_struct(docs.drop("shard", "slot"))
        rows = rows if from_files else store(rows)
        rng = np.random.default_rng(seed)
        matrix = communication_matrix(_partition_sizes(rows), num_shards, rng)
        num_files = min(
            max(num_partitions, estimate_size_bytes(rows) / file_bytes), max_cells
        )
        buckets_per_shard = math.ceil(num_files / num_shards)
        sharded_df = _shuffle_to_shards(
            _assign_shards(rows, matrix, rng), num_shards, buckets_per_shard
        )
        sharded_df.write.partitionBy("shard").parquet(output_dir)
    written_df = spark.read.schema(sharded_df.schema).parquet(escape_glob(output_dir))
    return written_df.select(*map(_quote_identifier, sharded_df.columns))


def communication_matrix(
    sizes: np.ndarray, num_shards: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the partition-to-shard row counts of a uniform shuffle, given the partition sizes."""
    base_size, remainder = divmod(int(sizes.sum()), num_shards)
    matrix = np.zeros((len(sizes), num_shards), np.int64)
    unassigned = sizes.copy()
    for shard in range(num_shards):
        matrix[:, shard] = draw_without_replacement(
            unassigned, base_size + (shard < remainder), rng
        )
        unassigned -= matrix[:, shard]
    return matrix


def draw_without_replacement(
    sizes: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample without NumPy's limit of a billion items.

    Each round draws a Bernoulli sample. If it is too large, sampling continues within it; otherwise
    it is accepted and sampling continues on the remaining items. Every item has the same
    probability, so all subsets of the requested size are equally likely. Each round reduces the
    number of items still needed to about its square root.
    """
    accepted = np.zeros_like(sizes)
    while num_samples:
        drawn = rng.binomial(sizes, num_samples / sizes.sum())
        if drawn.sum() > num_samples:
            sizes = drawn
        else:
            accepted = accepted + drawn
            sizes = sizes - drawn
            num_samples = num_samples - drawn.sum()
    return accepted


def _partition_sizes(rows: DataFrame) -> np.ndarray:
    counts = dict(rows.groupBy(spark_partition_id()).count().collect())
    return np.array(
        [
            counts.get(partition_id, 0)
            for partition_id in range(max(counts, default=0) + 1)
        ]
    )


def _assign_shards(
    rows: DataFrame, matrix: np.ndarray, rng: np.random.Generator
) -> DataFrame:
    """Assign each row a `shard` and a sort `key` for the second permutation, without a shuffle."""
    num_shards = matrix.shape[1]
    offsets_json = json.dumps(np.pad(matrix.cumsum(axis=1), ((0, 0), (1, 0))).tolist())
    offsets_df = rows.sparkSession.range(1, numPartitions=1).select(
        posexplode(from_json(lit(offsets_json), "array<array<bigint>>")).alias(
            "source", "starts"
        )
    )
    # Generate both keys in scan order so that a retried task produces the same values.
    local_key, sort_key = (f"rand({seed}L)" for seed in rng.integers(2**62, size=2))
    assigned_df = (
        rows.select(
            "*",
            *named_columns(
                source="spark_partition_id()", local_key=local_key, key=sort_key
            ),
        )
        .sortWithinPartitions("local_key")
        .select(
            "document",
            "source",
            "key",
            *named_columns(serial="monotonically_increasing_id()"),
        )
        .join(broadcast(offsets_df), "source", "left")
        .select(
            "*",
            *named_columns(rank="serial - shiftleft(bigint(source), 33)", shard="0"),
        )
    )
    # Binary search for the last shard whose start offset is at or before the row's rank.
    for power in reversed(range(num_shards.bit_length())):
        candidate_shard = f"shard + {2**power}"
        search_step = expr(
            f"IF(get(starts, {candidate_shard}) <= rank, {candidate_shard}, shard)"
        )
        assigned_df = assigned_df.withColumn("shard", search_step)
    validated_shard = f"IF(starts IS NULL OR shard = {num_shards}, raise_error('{_INPUT_CHANGED_MESSAGE}'), shard)"
    return assigned_df.select(
        "document", "key", "serial", *named_columns(shard=validated_shard)
    )


def _shuffle_to_shards(
    assigned_df: DataFrame, num_shards: int, buckets_per_shard: int
) -> DataFrame:
    """Repartition each shard into key-range buckets (`piece`) and number its rows in key order."""
    bucketed_df = assigned_df.select(
        "*",
        *named_columns(
            piece=f"shard * {buckets_per_shard} + int(key * {buckets_per_shard})"
        ),
    )
    offset_expr = "sum(count) OVER (PARTITION BY shard ORDER BY piece) - count"
    counts_df = bucketed_df.groupBy("shard", "piece").count()
    offsets_df = store(
        counts_df.select("piece", *named_columns(first_slot=offset_expr))
    )
    row_number_expr = (
        "row_number() OVER (PARTITION BY shard, piece ORDER BY key, serial)"
    )
    return (
        bucketed_df.repartitionById(num_shards * buckets_per_shard, "piece")
        .join(broadcast(offsets_df), "piece", "left")
        .select(
            "document.*",
            "shard",
            *named_columns(slot=f"first_slot + {row_number_expr} - 1"),
        )
    )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
