"""SimHash near-duplicate detection using deletion-variant signatures.

If two fingerprints differ in at most three bits and are split into two segments, one segment
differs in at most one bit. Indexing each segment once per bit, with that bit as a wildcard, gives
such a pair a shared join key. This key is much longer, and so more selective, than one based on
exact segment matches. Candidate pairs come from an equi-join on these keys and are verified by
Hamming distance.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from callsheet.functions.expressions import named_columns
from callsheet.llm.components import propagate_component_min
from callsheet.llm.selection import Selection, with_document_struct
from callsheet.llm.words import limit_arrow_batch_size, chunk_texts
from callsheet.operators.frames import union_all
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import store

_BUCKET_KEYS = ["mask", "differs", "key"]
_SHINGLE_BATCH_SIZE = 50_000


def dedup_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_rows: int = 500,
) -> Selection:
    """Deduplicate by connected components of similar fingerprints, keeping the smallest id in each.

    The report has `doc_id`, `fingerprint` (64 bits as a signed long) and `component_id` (the
    smallest id in the component) for every row. Texts that are null or have no words get
    fingerprint zero and are matched like any other. Null ids sort last. Exactly one row is kept per
    component, even among identical rows. Empty input produces empty output. Other columns are
    preserved regardless of name. Processing a text takes about 15 times its size in memory.

    Args:
        max_distance: The maximum Hamming distance between matching fingerprints.
        bucket_rows: The row count above which a bucket is split further. Does not affect the result.
    """
    limit_arrow_batch_size(docs)
    keyed_df = with_document_struct(docs, "doc_id", "text").select(
        "*",
        *named_columns(
            member="struct(doc_id IS NULL AS anonymous, doc_id, xxhash64(text) AS version)"
        ),
    )
    fingerprints_df = store(
        keyed_df.select(
            "member", fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    distinct_df = store(
        fingerprints_df.groupBy("fingerprint").agg(*named_columns(keeper="min(member)"))
    )
    edges_df = find_close_pairs(distinct_df, max_distance, bucket_rows)
    components_df = propagate_component_min(
        distinct_df, "fingerprint", "keeper", edges_df
    )
    report_df = salted_join(
        fingerprints_df, components_df, ["fingerprint"], spread_by="member"
    ).selectExpr("member.doc_id", "fingerprint", "keeper.doc_id AS component_id")
    canonical_df = components_df.selectExpr("keeper AS member").distinct()
    # The deduplication shuffle is reused only by an inner join on keys of exactly the same type.
    join_key = col("member").cast(canonical_df.schema["member"].dataType)
    deduped_df = keyed_df.select(join_key, "document").dropDuplicates(["member"])
    return Selection(
        report_df, deduped_df.join(canonical_df, "member").select("document.*")
    )


def fingerprint(text: Column | str, shingle_words: int) -> Column:
    """Compute a text's SimHash as the strict bitwise majority of its XXH64 shingle hashes (seed 42).

    ASCII letters are lowercased, and every occurrence of a shingle is counted. A text shorter than
    `shingle_words` is treated as a single shingle.
    """

    def hash_text(text: bytes) -> int:
        words = text.lower().split()
        width = min(shingle_words, len(words))
        shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
        hashes = map(xxhash.xxh64_digest, shingles, repeat(42))
        bit_counts = np.zeros(64, np.int64)
        while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
            bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        majority_bits = 2 * bit_counts > len(words) - width + 1
        return int.from_bytes(np.packbits(majority_bits).tobytes(), signed=True)

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(t) for chunk in chunk_texts(texts) for t in chunk], pa.int64()
        )

    return simhash(text)


def find_close_pairs(
    distinct_df: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return every `fingerprint` pair within `max_distance` at least once, as `node` and `other`.

    Oversized buckets are excluded from the self-join. Their members already match on the bits in
    the mask, so the search repeats on the remaining bits until all buckets are small enough. This
    does not lose any pairs.
    """
    if not 0 <= max_distance < 16:
        raise ValueError("the distance must be from 0 to 15 bits")
    # A bucket larger than this has at least two free bits per segment.
    max_bucket_size = max(bucket_rows, 4 ** (max_distance // 2 + 1))
    pending_df = distinct_df.selectExpr(
        "fingerprint AS node", "0L AS mask", "0L AS differs"
    )
    pair_dfs = []
    while True:
        signatures_df = _build_signatures(pending_df, max_distance)
        bucket_sizes_df = signatures_df.groupBy(*_BUCKET_KEYS).count()
        oversized_df = store(
            bucket_sizes_df.filter(f"count > {max_bucket_size}").drop("count")
        )
        # Force a sort-merge join: Spark estimates one signature per fingerprint and might broadcast.
        joinable_df = signatures_df.join(oversized_df, _BUCKET_KEYS, "left_anti").hint(
            "merge"
        )
        verified_df = joinable_df.join(
            joinable_df.withColumnRenamed("node", "other"), _BUCKET_KEYS
        ).filter(
            f"""node < other AND bit_count(node ^ other) <= {max_distance}
            AND (node ^ other) & differs = differs"""
        )
        pair_dfs.append(verified_df.select("node", "other"))
        if oversized_df.isEmpty():
            return union_all(pair_dfs)
        pending_df = store(
            signatures_df.join(oversized_df, _BUCKET_KEYS, "left_semi").drop("key")
        )


def _build_signatures(pending_df: DataFrame, max_distance: int) -> DataFrame:
    """Generate a signature for each `node` and each variant of the bits not yet in its `mask`."""

    def expand_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, masks, diff_masks = (
                batch[name].to_numpy() for name in ("node", "mask", "differs")
            )
            for fixed_mask in np.unique(masks):
                row_indices = np.flatnonzero(masks == fixed_mask)
                variants = np.array(
                    list(_mask_variants(int(fixed_mask), max_distance)), np.uint64
                )
                segments, wildcards = variants.view(np.int64).T
                yield pa.record_batch(
                    {
                        "node": np.repeat(nodes[row_indices], len(variants)),
                        "mask": np.tile(fixed_mask | segments, len(row_indices)),
                        "differs": (diff_masks[row_indices, None] | wildcards).ravel(),
                    }
                )

    expanded_df = pending_df.mapInArrow(
        expand_variants, "node long, mask long, differs long"
    )
    return expanded_df.selectExpr("*", "node & mask AS key")


def _mask_variants(fixed_mask: int, max_distance: int) -> Iterator[tuple[int, int]]:
    """Yield the bits that must match and the wildcard bit that must differ for each variant.

    A segment's variants miss a pair only if it differs in two or more of the segment's bits. At an
    even distance, a pair missed by all other segments must match exactly on the last, so that one
    needs no wildcards. Only a segment's first variant also covers pairs that match on all its bits.
    """
    free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
    num_segments = max_distance // 2 + 1
    for segment_index in range(num_segments):
        first_bit, *other_bits = segment = free_bits[segment_index::num_segments]
        if 2 * segment_index == max_distance:
            yield sum(segment), 0
        else:
            yield sum(segment) - first_bit, 0
            yield from ((sum(segment) - wildcard, wildcard) for wildcard in other_bits)
