"""Tests for word hashing and for consistent word splitting across Python, SQL and NumPy."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from callsheet.llm.words import (
    hash_words,
    collapse_whitespace,
    split_words,
    segment_sums,
    word_count,
)
from tests.builders import make_df
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS

TEXTS = st.lists(st.text("aab\x00é \n\x0b", max_size=60).map(str.encode), max_size=6)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_split_matches_python_and_hashes_do_not_collide(texts):
    texts = [
        *texts,
        b" ".join(
            b"a" * size + suffix for size in range(40) for suffix in (b"b", b"c")
        ),
    ]
    words = split_words(texts)
    actual = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    words_by_text = [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert words_by_text == [text.split() for text in texts]
    hashes = hash_words(words).tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_empty_segments_sum_to_zero():
    offsets = np.array([0, 0, 2, 2, 3, 3])
    assert segment_sums(np.array([1, 2, 4]), offsets).tolist() == [0, 3, 0, 4, 0]
    assert segment_sums(np.array([], int), np.array([0, 0])).tolist() == [0]


def test_sql_whitespace_handling_matches_python(spark):
    docs = make_df(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
    result_df = docs.selectExpr("text", word_count("text"), collapse_whitespace("text"))
    for text, count, normalized in result_df.collect():
        words = (text or "").encode().split()
        assert (count, normalized.encode().strip(b" ")) == (
            len(words),
            b" ".join(words),
        )
