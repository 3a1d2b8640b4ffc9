"""Tests that substring deduplication matches a brute-force sliding-window reference."""

import random

import pytest

from callsheet.llm.substring_dedup import remove_repeated_passages
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose


def reference_substring_dedup(rows, window):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        deduped_text = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results[doc_id, text] = doc_id, len(words), len(removed), deduped_text
    return [results[row] for row in rows]


@pytest.mark.parametrize("routing", [{}, {"group_bytes": 50_000, "max_fanout": 3}])
def test_matches_brute_force_with_single_and_multi_hop_routing(spark, routing):
    rng = random.Random(2)
    shared_text = prose(rng, 12)
    long_text = prose(rng, 150_000)
    rows = [
        *EDGE_CASE_ROWS,
        (500, long_text),
        (499, long_text[-300:]),
        (501, long_text[:300]),
        (None, shared_text),
    ]
    for doc_id in range(99, 0, -1):
        rows.append(
            (doc_id, f"{prose(rng, doc_id % 9)}\n{shared_text} {prose(rng, 40, 'a b')}")
        )
    rows += [(600, "again " * 30), (600, "again " * 30)]
    deduped_df = remove_repeated_passages(documents(spark, rows, 5), 4, **routing)
    actual = collect_sorted_rows(deduped_df, "doc_id", "n_words", "n_removed", "text")
    normalized = [(*row[:3], b" ".join(row[3].encode().split())) for row in actual]
    assert_same_rows(normalized, reference_substring_dedup(rows, 4))


def test_merges_removed_intervals_and_preserves_whitespace(spark):
    texts = ["a b c x d e f", "new\n\na b c  d e f\tend\n", "c d e, c d e", "a b"]
    deduped_df = remove_repeated_passages(
        documents(spark, list(enumerate(texts, 1))), window=3
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "removed", "text") == [
        (1, [], "a b c x d e f"),
        (2, [(1, 7)], "new\n\nend\n"),
        (3, [(3, 6)], "c d e, "),
        (4, [], "a b"),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, "too short")]])
def test_removes_nothing_when_corpus_has_no_full_window(spark, rows):
    deduped_df = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]
