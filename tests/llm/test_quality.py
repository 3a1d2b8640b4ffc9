"""Tests that importance resampling keeps unseen prose and filters out junk."""

import math
import random
from collections import Counter
from itertools import chain

import numpy as np
import pytest
import xxhash

from callsheet.llm import queries
from callsheet.llm.quality import labelled_examples, resample_by_importance
from tests.builders import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    reference_uniform_draw,
    prose,
)

# Transforms that deliberately corrupt prose.
JUNK_TRANSFORMS = [
    lambda words: "!! ".join(words).upper(),
    lambda words: " | ".join(words),
    lambda words: "### ".join(words),
    lambda words: f"{words[0]}{words[1]} " * len(words),
]


def mix_bits(value):
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        value = (value ^ value >> shift) * factor % 2**64
    return value ^ value >> 31


def buckets_of(text):
    """Yield the hash buckets for unigrams and bigrams of words and word shapes."""

    def classify_byte(byte):
        char = "a" if byte > 127 else chr(byte)
        char_class = "A" * char.isupper() + "a" * char.islower() + "0" * char.isdigit()
        return ord(char_class or char)

    previous = (0, 0)
    for word in (text or "").encode().split():
        head, tail = (
            int.from_bytes(word[offset : offset + 8], "little") for offset in (0, 8)
        )
        word_hash = mix_bits(mix_bits(mix_bits(len(word)) ^ head) ^ tail)
        word_hash = xxhash.xxh64_intdigest(word) if len(word) > 16 else word_hash
        shape = bytes(
            [
                word_hash == previous[0],
                *map(classify_byte, (word[0], word[-2:][0], word[-1])),
            ]
        )
        current = word_hash, mix_bits(int.from_bytes(shape))
        yield from (
            gram >> 48
            for gram in (
                *current,
                *(mix_bits(3 * a + b) for a, b in zip(previous, current)),
            )
        )
        previous = current


def reference_weights(texts, examples):
    raw_counts, target_counts = (
        Counter(chain(*map(buckets_of, dataset))) for dataset in (texts, examples)
    )
    scale = raw_counts.total() / target_counts.total()
    log_ratios = {
        b: math.log((scale * target_counts[b] + 30) / (count + 30))
        for b, count in raw_counts.items()
    }
    doc_log_ratios = ([log_ratios[b] for b in buckets_of(text)] for text in texts)
    return np.array(
        [sum(ratios) * 128 / max(len(ratios) / 4, 128) for ratios in doc_log_ratios]
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    clean = [(i, prose(rng, 150)) for i in range(200)]
    junk = [
        (300 + i, JUNK_TRANSFORMS[i % 4](prose(rng, 150).split())) for i in range(40)
    ]
    return documents(spark, [*clean, (200, prose(rng, 50_000)), *junk, *EDGE_CASE_ROWS])


def test_keeps_unseen_prose_and_drops_junk_and_blank_documents(corpus):
    report, sampled_df = resample_by_importance(
        corpus, corpus.filter("doc_id BETWEEN 0 AND 79"), 205
    )
    assert report.count() == corpus.count()
    selected = collect_sorted_rows(report.filter("kept"), "doc_id")
    ids = {doc_id for (doc_id,) in selected}
    assert ids >= set(range(201))
    assert not ids & {*range(300, 340), 900, 901, 902, 903}
    assert selected.count((907,)) in (0, 2)
    assert collect_sorted_rows(sampled_df, "doc_id") == selected
    assert_columns_preserved(sampled_df, corpus)


def test_sample_is_gumbel_top_k(corpus):
    docs = corpus.filter("doc_id BETWEEN 0 AND 399")
    target = corpus.filter("doc_id < 80")
    report = collect_sorted_rows(resample_by_importance(docs, target, keep=50).report)
    assert (
        collect_sorted_rows(
            resample_by_importance(docs.repartition(7), target, keep=50).report
        )
        == report
    )
    weights, keys, keep_mask = np.array(report, float).T[2:]
    assert keep_mask[np.argsort(-keys)].tolist() == [1] * 50 + [0] * (len(report) - 50)
    assert np.mean(keys - weights) == pytest.approx(np.euler_gamma, abs=0.25)
    assert np.std(keys - weights) == pytest.approx(np.pi / 6**0.5, abs=0.25)


def test_weights_and_samples_match_reference_and_samples_vary_by_seed(corpus):
    docs, target = (
        corpus.filter(f"doc_id BETWEEN 0 AND {max_id}") for max_id in (399, 79)
    )
    rows = collect_sorted_rows(docs, "doc_id", "text")
    weights = reference_weights(
        [text for _, text in rows], [text for _, text in rows[:80]]
    )
    samples = []
    for seed in (0, 1):
        report, sampled_df = resample_by_importance(docs, target, share=0.5, seed=seed)
        actual = [
            weight for _, weight in collect_sorted_rows(report, "doc_id", "log_weight")
        ]
        assert actual == pytest.approx(weights, abs=0.005)
        keys = weights - np.log(
            -np.log([reference_uniform_draw("importance", seed, *row) for row in rows])
        )
        samples.append({rows[i][0] for i in np.argsort(-keys)[: len(rows) // 2]})
        assert collect_sorted_rows(sampled_df, "doc_id") == sorted(zip(samples[-1]))
    assert samples[0] != samples[1] and max(samples[0] | samples[1]) <= 200


def test_short_junk_does_not_outrank_long_clean_document(spark):
    rng = random.Random(5)
    clean = [(i, prose(rng, 150)) for i in range(200)]
    # Synthetic junk: short prose fragments, deliberately corrupted.
    junk = [(300 + i, JUNK_TRANSFORMS[0](prose(rng, 10).split())) for i in range(30)]
    docs = documents(spark, [*clean, (200, prose(rng, 20_000)), *junk])
    target = docs.filter("doc_id < 10")

    for sample_size in (201, 205):
        selected = collect_sorted_rows(
            resample_by_importance(docs, target, sample_size).documents, "doc_id"
        )
        assert len(selected) == sample_size and set(selected) >= set(zip(range(201)))


def test_empty_target_gives_equal_weights_and_drops_only_blank_documents(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    empty_target = documents(spark, [])
    report = resample_by_importance(docs, empty_target, share=1).report
    for _, n_words, log_weight, _, is_kept in collect_sorted_rows(report):
        assert (log_weight, is_kept) == (0, n_words > 0)


def test_predicts_held_out_labels(spark, data_root):
    input_dir = str(data_root / "sf0.1")
    docs, labels = (
        queries.read_input(spark, input_dir, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 2 = 0")
    target = labelled_examples(docs, train_labels.filter("quality = 1"), 1_000)
    assert target.count() == 1_000
    (positive_rate,) = train_labels.selectExpr("avg(quality)").first()
    report = resample_by_importance(docs, target, share=positive_rate).report
    holdout_df = report.join(labels.filter("doc_id % 2 = 1"), "doc_id")
    keep_rates = (
        holdout_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
    )
    assert dict(keep_rates.collect()) == pytest.approx({0: 0, 1: 1}, abs=0.01)


def test_score_quality_keeps_top_gumbel_keys_at_positive_label_rate(spark, sample):
    report = collect_sorted_rows(
        queries.score_quality(spark, sample).dropna(), "gumbel_key", "kept"
    )
    labels = collect_sorted_rows(queries.read_input(spark, sample, "labels"), "quality")
    sample_size = round(np.mean(labels) * len(report))
    assert [is_kept for _, is_kept in report] == [False] * (
        len(report) - sample_size
    ) + [True] * sample_size


def test_empty_input_returns_no_rows(spark, corpus):
    results = resample_by_importance(documents(spark, []), corpus)
    assert [result.count() for result in results] == [0, 0]
