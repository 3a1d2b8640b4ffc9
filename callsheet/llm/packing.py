"""Best-fit-decreasing sequence packing, planned from a histogram of piece lengths.

Pieces of equal length are interchangeable, so planning needs only their counts. The planner fills
whole ranges of equally full sequences at once, and the plan size depends only on the capacity. Each
piece is then assigned a slot by its rank among pieces of the same length. The result matches
packing the whole corpus sequentially on a single machine.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from callsheet.functions.expressions import sql_literals, named_columns
from callsheet.session import get_shuffle_partitions
from callsheet.sources.scratch import store

# Using many shards per partition reduces skew from hash partitioning collisions.
_SHARDS_PER_PARTITION = 16


class SlotRange(NamedTuple):
    """Slots for equal-length `pieces` in consecutive sequences, `per_sequence` adjacent in each."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by `length`, assigning each a zero-based `sequence_id` and a contiguous `offset`.

    Existing columns with those two names are replaced, and all others are preserved. Duplicate rows
    each get a slot, the result is deterministic, and empty input produces empty output. Rows of
    equal length are assigned to slots in row hash order.

    Raises:
        ValueError: If a length is null or not between 1 and `capacity`.
    """
    hashed_df = store(_with_row_hash(pieces.drop("sequence_id", "offset"), capacity))
    histogram = dict(hashed_df.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    schema = pa.schema((name, pa.int64()) for name in SlotRange._fields)
    plan = pa.Table.from_pylist(
        [row._asdict() for row in plan_slots(histogram, capacity)], schema
    )
    # Safe to broadcast: the plan has at most a few rows per pair of lengths at any corpus size.
    slots_df = broadcast(pieces.sparkSession.createDataFrame(plan))
    return (
        _rank_within_length(hashed_df, histogram)
        .join(slots_df, "length")
        .filter("rank >= first_rank AND rank < first_rank + pieces")
        .select(
            "whole.*",
            *named_columns(
                sequence_id="first_sequence + (rank - first_rank) DIV per_sequence",
                offset="first_offset + (rank - first_rank) % per_sequence * length",
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with concatenated `token_ids`, `doc_ids` and `offsets`."""
    parts = named_columns(
        parts="sort_array(collect_list(struct(offset, doc_id, token_ids)))"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(*parts)
        .select(
            "sequence_id",
            *named_columns(
                token_ids="aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more))",
                doc_ids="parts.doc_id",
                offsets="parts.offset",
            ),
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[SlotRange]:
    """Yield slot ranges, assigning the longest pieces first to the fullest sequence they fit in."""
    # Ranges of equally full sequences as (free space, first sequence, count), fullest first.
    ranges = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        rank = 0
        while rank < count:
            free_space, start, num_sequences = ranges.pop(
                bisect_left(ranges, (length,))
            )
            per_sequence = min(free_space // length, count - rank)
            num_filled = min(num_sequences, (count - rank) // per_sequence)
            yield SlotRange(
                length,
                rank,
                num_filled * per_sequence,
                start,
                per_sequence,
                capacity - free_space,
            )
            rank += num_filled * per_sequence
            if free_space > per_sequence * length:
                insort(ranges, (free_space - per_sequence * length, start, num_filled))
            if num_filled < num_sequences:
                insort(
                    ranges, (free_space, start + num_filled, num_sequences - num_filled)
                )


def _with_row_hash(pieces: DataFrame, capacity: int) -> DataFrame:
    """Wrap each row in a `whole` struct, with its `length` (null if invalid) and its hash as `lot`.

    Storing these two columns separately lets the counting passes skip reading the token ids.
    """
    valid_length_expr = f"int(IF(length BETWEEN 1 AND {capacity}, length, NULL))"
    hashable_cols = (
        col("whole")[name] for name, dtype in pieces.dtypes if "map<" not in dtype
    )
    wrapped_df = pieces.select(
        *named_columns(whole="struct(*)", length=valid_length_expr)
    )
    return wrapped_df.withColumn("lot", xxhash64(*hashable_cols))


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return `whole`, `length` and each row's zero-based `rank` among rows of the same length.

    Each length is split into shards in proportion to its share of rows or tokens, whichever is
    larger. Rows are numbered within their shard, then offset by the row count of preceding shards.
    """
    total_rows = sum(histogram.values())
    total_tokens = sum(map(math.prod, histogram.items()))
    target_shards = _SHARDS_PER_PARTITION * get_shuffle_partitions(pieces)
    shard_counts = [1] * (max(histogram, default=0) + 1)
    for length, count in histogram.items():
        shard_counts[length] = math.ceil(
            target_shards * count * max(1 / total_rows, length / total_tokens)
        )
    sharded_df = pieces.select(
        "*",
        *named_columns(shard=f"pmod(lot, array({sql_literals(shard_counts)})[length])"),
    )
    offset_expr = "sum(count) OVER (PARTITION BY length ORDER BY shard) - count"
    offsets_df = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("*", *named_columns(before=offset_expr))
    )
    row_number_expr = "row_number() OVER (PARTITION BY length, shard ORDER BY lot)"
    return sharded_df.join(offsets_df, ["length", "shard"]).select(
        "whole", "length", *named_columns(rank=f"before + {row_number_expr} - 1")
    )
