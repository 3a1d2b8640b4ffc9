"""Tests that source mixing matches reference targets and samples close to them."""

import random
from collections import Counter

import pytest

from callsheet.llm.mixing import mix_sources
from callsheet.llm.queries import select_mix
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    reference_uniform_draw,
)

WEIGHT_SCHEMA = "source STRING, weight DOUBLE"


def make_long_tailed_documents(source_counts, seed=4):
    """Generate the given number of document rows per source, with log-normal word counts."""
    rng = random.Random(seed)
    names = [name for name, count in source_counts.items() for _ in range(count)]
    return [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), None, name)
        for doc_id, name in enumerate(names)
    ]


def reference_targets(sizes, weights, volume, max_epochs):
    capped = set()
    while True:
        remaining = volume * sum(sizes.values()) - sum(
            max_epochs * sizes[name] for name in capped
        )
        scale = remaining / sum(
            weight for name, weight in weights.items() if name not in capped
        )
        over_cap = {
            name for name in sizes if scale * weights[name] > max_epochs * sizes[name]
        }
        if over_cap <= capped:
            return {
                name: min(scale * weights[name], max_epochs * sizes[name])
                for name in sizes
            }
        capped |= over_cap


def test_mix_meets_capped_source_targets_and_is_deterministic(spark, as_at_scale):
    rows = make_long_tailed_documents(
        {"Hot": 1500, "a": 150, "b": 400, "c": 50, "é": 500, None: 700}
    )
    report = collect_sorted_rows(select_mix(documents(spark, rows)).report)
    sizes = Counter()
    sampled_words = Counter()
    targets = {}
    for row, (_, size, _, target, words, copies, source) in zip(
        rows, report, strict=True
    ):
        assert (size, words, source) == (len(row[1].split()), size * copies, row[3])
        sizes[source] += size
        sampled_words[source] += words
        targets[source] = target
    weights = {"Hot": 5, "a": 2, "b": 1, "c": 5, "é": 2, None: 1}
    assert targets == pytest.approx(reference_targets(sizes, weights, 1.5, 2))
    assert dict(sampled_words) == pytest.approx(targets, rel=0.015)
    for _, _, source_size, target, _, copies, source in report:
        assert source_size == sizes[source]
        assert abs(copies - target / source_size) < 1
    assert (
        collect_sorted_rows(select_mix(documents(spark, rows[::-1], 7)).report)
        == report
    )


def test_sample_size_is_fixed_and_odds_are_proportional_to_document_size(spark):
    rows = [
        (doc_id, "w " * (16, 31)[doc_id % 2], None, "only") for doc_id in range(4000)
    ]
    docs = documents(spark, rows)
    weights = make_df(spark, WEIGHT_SCHEMA, [("only", 1.0)])
    reports = (
        mix_sources(docs, weights, volume=0.3, seed=seed).report for seed in (1, 2)
    )
    first, second = (
        collect_sorted_rows(report.filter("copies = 1"), "doc_id", "size")
        for report in reports
    )
    assert len(first) == len(second)
    assert first != second
    size_counts = Counter(size for _, size in first + second)
    short_odds, long_odds = (
        size_counts[size] / (4000 - size_counts[size]) for size in (16, 31)
    )
    assert long_odds / short_odds == pytest.approx(31 / 16, rel=0.15)


def test_selects_lowest_pareto_ranks_in_each_size_band(spark):
    rows = make_long_tailed_documents({"only": 600})
    weights = make_df(spark, WEIGHT_SCHEMA, [("only", 1.0)])
    report = mix_sources(documents(spark, rows), weights, volume=1.4).report
    copies = dict(collect_sorted_rows(report, "doc_id", "copies"))
    bands = {}
    for doc_id, text, *_ in filter(lambda row: row[1], rows):
        size, draw = len(text.split()), reference_uniform_draw("mix", 0, doc_id, text)
        bands.setdefault(size.bit_length(), []).append((doc_id, size, draw))
    assert set(copies.values()) == {1, 2} and len(bands) > 5
    for band in bands.values():
        ranked = sorted(
            (u / (1 - u) / size, copies[doc_id]) for doc_id, size, u in band
        )
        counts = [count for _, count in ranked]
        assert counts == sorted(counts, reverse=True)


def test_edge_case_rows_match_reported_copy_counts(spark):
    texts = {"unweighted": "a b", "negative": "a b", "wordless": None, "twice": "a b"}
    rows = [
        (doc_id, text, None, source)
        for doc_id, (source, text) in enumerate(texts.items())
    ]
    docs = documents(spark, [*rows, (5, "w " * 200_000, None, "long"), *EDGE_CASE_ROWS])
    valid_weights = [(source, 1.0) for source in (None, "wordless", "twice", "long")]
    weights = make_df(
        spark, WEIGHT_SCHEMA, [*valid_weights, ("negative", -1.0), ("twice", None)]
    )
    report, mixed_df = mix_sources(docs, weights, max_epochs=3)
    copies = collect_sorted_rows(report, "doc_id", "copies")
    assert copies[1:6] == [(0, 0), (1, 0), (2, 0), (3, 3), (5, 1)]
    assert collect_sorted_rows(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, count in copies for _ in range(count)
    ]
    assert_columns_preserved(mixed_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert [result.count() for result in select_mix(documents(spark, []))] == [0, 0]
