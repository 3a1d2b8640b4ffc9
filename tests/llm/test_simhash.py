"""Tests that SimHash fingerprints, pairs and groups match a brute-force reference."""

import random
from itertools import combinations

import pytest
import xxhash

from callsheet.llm.simhash import find_close_pairs, dedup_simhash
from callsheet.sources.scratch import store
from tests.builders import make_df, collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    prose,
    compute_component_min_ids,
)


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def test_groups_are_connected_components_of_close_fingerprints(spark, as_at_scale):
    rng = random.Random(1)
    words = prose(rng, 600).split()
    rows = [
        *EDGE_CASE_ROWS,
        (800, prose(rng, 60_000)),
        (801, "ONE  two"),
        (802, "a b c d"),
    ]
    for i in range(40):
        words[rng.randrange(len(words))] = f"edit{i}"
        rows += [(100 - i, " ".join(words)), (200 + i, "a much copied text")]
    ids = [row[0] for row in rows]
    fingerprints = [reference_fingerprint(row[1]) for row in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    components = compute_component_min_ids(ids, edges)
    groups = compute_component_min_ids(list(range(len(rows))), edges)
    assert any(
        hamming_distance(fingerprints[index], fingerprints[group]) > 2
        for index, group in enumerate(groups)
    )

    docs = documents(spark, rows)
    report, deduped_df = dedup_simhash(docs, max_distance=2)
    assert_same_rows(
        collect_sorted_rows(report), list(zip(ids, fingerprints, components))
    )
    assert_same_rows(
        collect_sorted_rows(deduped_df, "doc_id"),
        [(components[group],) for group in set(groups)],
    )
    assert_columns_preserved(deduped_df, docs)


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(1, 500), (2, 500), (2, 1), (3, 30), (4, 500)]
)
def test_finds_all_close_pairs_in_skewed_buckets(spark, max_distance, bucket_rows):
    rng = random.Random(max_distance)
    base_fingerprint = rng.getrandbits(64)
    flips = [[bit] for bit in range(64)] + [
        rng.sample(range(64), n % 4) for n in range(150)
    ]
    fingerprints = sorted(
        {
            to_signed_int64(base_fingerprint ^ sum(1 << bit for bit in bits))
            for bits in flips
        }
    )
    fingerprints_df = make_df(
        spark, "fingerprint BIGINT", [(value,) for value in fingerprints]
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert (
        sorted(
            set(
                collect_sorted_rows(
                    find_close_pairs(fingerprints_df, max_distance, bucket_rows)
                )
            )
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert [result.count() for result in dedup_simhash(documents(spark, []))] == [0, 0]


def test_signatures_are_not_broadcast_for_small_fingerprint_table(spark, plan_of):
    fingerprints_df = store(
        spark.range(1_000).selectExpr("xxhash64(id) AS fingerprint")
    )
    assert "BroadcastHashJoin Inner" not in plan_of(
        find_close_pairs(fingerprints_df, 2, bucket_rows=500)
    )
