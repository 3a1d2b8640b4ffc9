"""Substring deduplication using Rabin-Karp hashes over sliding windows of words.

There is one window per word in the corpus, far too many to shuffle as individual rows. Instead,
they are batched into compressed packets, one per sender and destination group. Windows are first
shuffled by hash, and all but the earliest occurrence are marked as duplicates. The duplicates are
then shuffled by document and merged into maximal intervals.

Each sender has a bounded fan-out, so a very large number of groups requires several shuffle hops.
Duplicates are marked before every hop and rerouted by document. A passage that appears in every
document therefore reaches its hash group only once per sender, which prevents skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import arrow_udf, expr

from callsheet.functions.expressions import named_columns
from callsheet.llm.words import hash_words, mix64, split_words, chunk_texts
from callsheet.session import configured, get_shuffle_partitions
from callsheet.sources.scratch import store

# Odd bases for two polynomial hashes modulo 2**64: one identifies a window, the other routes it.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

_DOCUMENT_KEYS = ["turn", "version"]
_PACKET_SCHEMA = "address int, packet binary"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class _ShuffleNetwork(NamedTuple):
    """Shuffle topology: group addresses have `hops` digits in base `fanout`, one set per hop."""

    fanout: int
    hops: int


def remove_repeated_passages(
    docs_df: DataFrame,
    window: int = 50,
    *,
    group_bytes: int = 2**23,
    max_fanout: int = 512,
) -> DataFrame:
    """Remove every word covered by a window that also occurs earlier in the corpus.

    Earlier means a smaller `doc_id`, or an earlier start in the same text. Each output row has
    `doc_id`, `n_words`, `n_removed`, the `removed` word intervals (zero-based, end-exclusive) and
    the remaining `text`. Whitespace after retained words is preserved.

    Null text is treated as empty, and texts shorter than a window are unchanged. Null ids sort
    last. Rows that share an id are ordered by a checksum of their text, so duplicate rows all get
    the result that a single row would. Empty input returns no rows. Windows are considered equal if
    their 64-bit hashes match within a group; the false positive probability is about 1e-13 per
    window, regardless of corpus size. Other columns are ignored and may have any name. Processing
    a text takes about 20 times its size in memory.

    Args:
        group_bytes: Bytes of text whose windows one task holds in memory at a time.
        max_fanout: Maximum number of groups one sender writes to. Neither setting affects the
            result.
    """
    texts_df = docs_df.select("doc_id", "text").select(
        "*",
        *named_columns(
            turn=f"coalesce(bigint(doc_id), {2**63 - 1}L)", version="hash(text)"
        ),
    )
    num_groups = (
        texts_df.selectExpr("sum(octet_length(text))").first()[0] or 0
    ) // group_bytes + 2
    hops = math.ceil(math.log(num_groups, max_fanout))
    network = _ShuffleNetwork(math.ceil(num_groups ** (1 / hops)), hops)
    # Release the window shuffle files before the texts are shuffled for the join with intervals.
    with configured(docs_df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        intervals_df = store(_removal_intervals(texts_df, window, network))

    @arrow_udf("n_words long, text string")
    def remove_passages(texts: pa.Array, removed: pa.Array) -> pa.Array:
        intervals = (spans.as_py() for spans in removed)
        rows = [
            row
            for chunk in chunk_texts(texts)
            for row in _remove_intervals(chunk, intervals)
        ]
        return pa.array(rows, pa.struct({"n_words": pa.int64(), "text": pa.string()}))

    n_removed = "aggregate(removed, 0L, (words, span) -> words + span.end - span.start)"
    return (
        texts_df.join(intervals_df, _DOCUMENT_KEYS, "left")
        .withColumn("removed", expr("coalesce(removed, array())"))
        .withColumn("cut", remove_passages("text", "removed"))
        .select(
            "doc_id",
            "cut.n_words",
            *named_columns(n_removed=n_removed),
            "removed",
            "cut.text",
        )
    )


def _removal_intervals(
    texts_df: DataFrame, window: int, network: _ShuffleNetwork
) -> DataFrame:
    """Return the `removed` intervals for each document that contains duplicate windows."""

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for chunk in chunk_texts(batch["text"], 2**21):
                doc_keys = batch.select(_DOCUMENT_KEYS).slice(offset, len(chunk))
                offset += len(chunk)
                windows = _mark_duplicates(
                    _hash_windows(chunk, doc_keys, window, network), network
                )
                source_address = int(_document_routes(doc_keys, network)[0])
                yield from _scatter(windows, source_address, network).to_batches()

    def shuffle_hop(
        packets_df: DataFrame, step: Callable[[pa.Table, _ShuffleNetwork], pa.Table]
    ) -> DataFrame:
        def forward(address: tuple, group: pa.Table) -> pa.Table:
            return _scatter(
                step(_deserialize_windows(group), network), address[0].as_py(), network
            )

        return _group_by_address(packets_df).applyInArrow(forward, _PACKET_SCHEMA)

    def merge_group(group: pa.Table) -> pa.Table:
        return _merge_windows(_deserialize_windows(group), window)

    # Sort so that a retried task produces exactly the same packets as the failed attempt.
    sorted_df = texts_df.select(*_DOCUMENT_KEYS, "text").sortWithinPartitions(
        *_DOCUMENT_KEYS
    )
    packets_df = sorted_df.mapInArrow(emit_packets, _PACKET_SCHEMA)
    relay_hops = network.hops - 1
    for step in (
        *[_mark_duplicates] * relay_hops,
        _select_duplicates,
        *[lambda duplicates, _: duplicates] * relay_hops,
    ):
        packets_df = shuffle_hop(packets_df, step)
    return _group_by_address(packets_df).applyInArrow(
        merge_group,
        "turn long, version int, removed array<struct<start: long, end: long>>",
    )


def _group_by_address(df: DataFrame) -> GroupedData:
    """Assign the similarly sized groups to partitions round-robin; hashing would cause skew."""
    return df.repartitionById(get_shuffle_partitions(df), "address").groupBy("address")


def _hash_windows(
    texts: Sequence[bytes],
    doc_keys: pa.RecordBatch,
    window: int,
    network: _ShuffleNetwork,
) -> pa.Table:
    """Compute each window's document keys, `start`, `hash` and `route`, in O(1) per window."""
    words = split_words(texts)
    word_hashes = hash_words(words)
    counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    starts = np.arange(len(doc_indices)) - np.repeat(np.cumsum(counts) - counts, counts)
    positions = words.offsets[doc_indices] + starts

    def rolling_hash(base: int) -> np.ndarray:
        powers, inverse_powers = (
            np.full(len(word_hashes), factor, np.uint64).cumprod()
            for factor in (base, pow(base, -1, 2**64))
        )
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), (word_hashes * powers).cumsum()]
        )
        return (
            prefix_sums[positions + window] - prefix_sums[positions]
        ) * inverse_powers[positions]

    window_hashes, routes = map(rolling_hash, _HASH_BASES)
    return pa.table(
        {
            **{name: doc_keys[name].take(doc_indices) for name in _DOCUMENT_KEYS},
            "start": starts.astype(np.int32),
            "hash": np.maximum(window_hashes, 1),
            "route": (routes >> 32).astype(np.uint32) % network.fanout**network.hops,
        }
    )


def _mark_duplicates(windows: pa.Table, network: _ShuffleNetwork) -> pa.Table:
    """Mark duplicates of an earlier window in this table with hash 0 and route them by document."""
    hashes, routes = (windows[name].to_numpy().copy() for name in ("hash", "route"))
    hash_order = np.argsort(hashes)[np.count_nonzero(hashes == 0) :]
    same_hash = np.diff(hashes[hash_order]) == 0
    if not same_hash.any():
        return windows
    matches = hash_order[np.r_[same_hash, False] | np.r_[False, same_hash]]
    keys = np.stack(
        [windows[name].to_numpy()[matches] for name in (*_DOCUMENT_KEYS, "start")]
    )
    sort_order = np.lexsort((*keys[::-1], hashes[matches]))
    matches, keys = matches[sort_order], keys[:, sort_order]
    is_duplicate = np.r_[False, np.diff(hashes[matches]) == 0]
    # Duplicate input rows yield the same window. Drop the extra copies so it does not match itself.
    is_self_match = (
        is_duplicate & np.r_[False, (keys[:, 1:] == keys[:, :-1]).all(axis=0)]
    )
    duplicates = matches[is_duplicate]
    hashes[duplicates] = 0
    routes[duplicates] = _document_routes(
        windows.select(_DOCUMENT_KEYS).take(duplicates), network
    )
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[matches[is_self_match]] = False
    return _replace(windows, hash=hashes, route=routes).filter(keep_mask)


def _select_duplicates(windows: pa.Table, network: _ShuffleNetwork) -> pa.Table:
    """Return only the duplicates, routed by document. Equal windows must already be co-located."""
    marked = _mark_duplicates(windows, network)
    duplicates = marked.filter(marked["hash"].to_numpy() == 0)
    return _replace(duplicates, route=_document_routes(duplicates, network))


def _merge_windows(duplicates: pa.Table, window: int) -> pa.Table:
    """Merge each document's duplicate windows into maximal word intervals."""
    ordered = duplicates.sort_by(
        [(name, "ascending") for name in (*_DOCUMENT_KEYS, "start")]
    )
    doc_ids, versions, starts = (
        ordered[name].to_numpy() for name in (*_DOCUMENT_KEYS, "start")
    )
    is_new_doc = np.r_[
        True, (doc_ids[1:] != doc_ids[:-1]) | (versions[1:] != versions[:-1])
    ]
    is_new_interval = is_new_doc | np.r_[True, np.diff(starts) > window]
    bounds = [
        starts[is_new_interval].astype(np.int64),
        starts[np.roll(is_new_interval, -1)].astype(np.int64) + window,
    ]
    intervals = pa.StructArray.from_arrays(bounds, ["start", "end"])
    offsets = np.flatnonzero(np.r_[is_new_doc[is_new_interval], True])
    doc_keys = ordered.select(_DOCUMENT_KEYS).filter(is_new_doc)
    return doc_keys.append_column(
        "removed", pa.ListArray.from_arrays(offsets, intervals)
    )


def _remove_intervals(
    texts: Sequence[bytes], removed: Iterator[list]
) -> Iterator[tuple[int, bytes]]:
    """Yield each original word count and the text minus its intervals and their trailing space."""
    data, starts, _, offsets = split_words(texts)
    text_end = 0
    for text, start_word, end_word, intervals in zip(
        texts, offsets, offsets[1:], removed
    ):
        position = text_end + 1
        text_end = text_end + 1 + len(text)
        segments = []
        for interval in intervals:
            segments.append(data[position : starts[start_word + interval["start"]]])
            next_word = start_word + interval["end"]
            position = starts[next_word] if next_word < end_word else text_end
        yield end_word - start_word, b"".join([*segments, data[position:text_end]])


def _document_routes(
    rows: pa.Table | pa.RecordBatch, network: _ShuffleNetwork
) -> np.ndarray:
    id_hashes, version_hashes = (
        mix64(rows[name].to_numpy()) for name in _DOCUMENT_KEYS
    )
    return ((3 * id_hashes + version_hashes) % network.fanout**network.hops).astype(
        np.uint32
    )


def _scatter(windows: pa.Table, address: int, network: _ShuffleNetwork) -> pa.Table:
    """Build the packets for the next hop, shifting one digit of each `route` into the address."""
    next_routes, digits = np.divmod(windows["route"].to_numpy(), network.fanout)
    ordered = _replace(windows, route=next_routes).take(
        digits.astype(np.uint16).argsort(kind="stable")
    )
    sizes = np.bincount(digits)
    used_digits = np.flatnonzero(sizes)
    ends = np.cumsum(sizes)
    packets = (
        _serialize_windows(ordered[ends[digit] - sizes[digit] : ends[digit]])
        for digit in used_digits
    )
    addresses = (address * network.fanout + used_digits) % network.fanout**network.hops
    columns = pa.array(addresses, pa.int32()), pa.array(packets, pa.binary())
    return pa.table(columns, ["address", "packet"])


def _serialize_windows(windows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, windows.schema, options=options) as writer:
        writer.write_table(windows)
    return sink.getvalue().to_pybytes()


def _deserialize_windows(group: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    packets = (packet.as_buffer() for packet in group["packet"])
    tables = (
        pa.ipc.open_stream(packet, options=options).read_all() for packet in packets
    )
    return pa.concat_tables(tables).combine_chunks()


def _replace(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    return pa.table(
        {name: columns.get(name, table[name]) for name in table.column_names}
    )
