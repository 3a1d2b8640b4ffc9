"""Tests for predefined queries that have no SQL definition and are not covered by operator tests."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from callsheet.llm import queries
from tests.builders import collect_sorted_rows
from tests.llm.corpora import compute_component_min_ids


@pytest.fixture(scope="module")
def texts(spark, sample):
    return dict(
        collect_sorted_rows(
            queries.read_input(spark, sample).fillna({"text": ""}), "doc_id", "text"
        )
    )


def test_source_mix_counts_words_and_upsamples_by_50_percent(spark, sample, texts):
    mix = collect_sorted_rows(
        queries.compute_source_mix(spark, sample), "doc_id", "size", "taken"
    )
    sizes = [(doc_id, len(text.encode().split())) for doc_id, text in texts.items()]
    assert [row[:2] for row in mix] == sizes
    assert all(sampled_words in (0, size, 2 * size) for _, size, sampled_words in mix)
    _, total_words, sampled_words = map(sum, zip(*mix))
    assert sampled_words == pytest.approx(1.5 * total_words, rel=0.1)


def test_fingerprints_are_simhashes_as_16_hex_digits(spark, sample, texts):
    def compute_fingerprint(text):
        words = text.encode().lower().split()
        starts = range(max(len(words) - 2, bool(words)))
        hashes = [
            xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in starts
        ]
        bits = (
            bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
        return f"{sum(2**bit for bit in bits):016x}"

    actual = dict(
        collect_sorted_rows(
            queries.find_near_duplicates(spark, sample), "doc_id", "fingerprint"
        )
    )
    assert actual == {
        doc_id: compute_fingerprint(text) for doc_id, text in texts.items()
    }
    assert any(digits.startswith("0") for digits in actual.values())


def test_packed_pieces_have_valid_checksums_and_contiguous_offsets(
    spark, sample, texts
):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }
    sequence_lengths = Counter()
    doc_lengths = Counter()
    for piece in queries.pack_documents(spark, sample).orderBy("offset").collect():
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
        doc_lengths[piece.doc_id] += piece.length
    assert max(sequence_lengths.values()) <= queries.SEQUENCE_TOKENS
    assert doc_lengths == {doc_id: len(token_ids) for doc_id, token_ids in ids.items()}


def test_similar_embeddings_match_brute_force(spark, tmp_path):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(40, 64))[rng.integers(40, size=100)]
    vectors += 0.1 * rng.normal(size=vectors.shape)
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.9
    groups = compute_component_min_ids(
        list(range(100)), np.argwhere(is_similar).tolist()
    )
    assert collect_sorted_rows(
        queries.find_similar_embeddings(spark, str(tmp_path))
    ) == [
        (vec_id, is_similar[vec_id].sum() - 1, group, vec_id == group)
        for vec_id, group in enumerate(groups)
    ]
