"""Test language identification on held-out texts and the underlying codeword decoding."""

import math
import random
import zlib

import numpy as np
import pytest

from callsheet.llm import queries
from callsheet.llm.language import (
    codeword_scores,
    design_codewords,
    identify_languages,
    train_language_model,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, documents, prose

# Syllables for nine synthetic languages. Adjacent languages share about half their syllables.
SYLLABLES = (
    "ta ri mon el su ka ben do lu gor ni ash pé vo um zi ja ort ки ла 語 の".split()
)
LANGUAGES = {f"l{i}": " ".join(SYLLABLES[2 * i :][:5]) for i in range(9)}


def make_labelled_documents(seed, languages=LANGUAGES, each=30):
    rng = random.Random(seed)
    labels = [lang for lang in languages for _ in range(each)]
    return [
        (doc_id, prose(rng, 25, LANGUAGES[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "l0"), (None, "123", "never"), *EDGE_CASE_ROWS]
    return train_language_model(
        documents(spark, make_labelled_documents(1) + invalid_rows),
        examples_per_language=20,
    )


@pytest.mark.parametrize("languages", [2, 4, 5, 9, 100])
def test_code_corrects_errors_below_half_min_hamming_distance(languages):
    codewords = design_codewords(languages)
    num_bits = codewords.shape[1]
    min_distance = min(
        (a != b).sum() for i, a in enumerate(codewords) for b in codewords[:i]
    )
    assert min_distance >= num_bits / 4
    margins = 5.0 * codewords
    margins[:, : (min_distance - 1) // 2] *= -1
    scores = codeword_scores(margins, codewords, np.full(codewords.shape, 1 / num_bits))
    assert scores.argmax(axis=1).tolist() == list(range(languages))


def test_codeword_scores_weight_bits_by_reliability():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([[2.0, -3.0]])
    assert codeword_scores(margins, codewords, np.array([[0.5, 0.5]] * 2)).argmax() == 1
    assert codeword_scores(margins, codewords, np.array([[0.9, 0.1]] * 2)).argmax() == 0


def test_distinguishes_similar_languages_on_unseen_texts(spark, model):
    rows = make_labelled_documents(2)
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert model.languages == list(LANGUAGES)
    assert (
        np.mean([row[2] == prediction[1] for row, prediction in zip(rows, predictions)])
        > 0.98
    )
    assert all(0 < score <= 1 for _, _, score, _ in predictions)


def test_handles_edge_case_long_and_ambiguous_texts(spark, model):
    rng = random.Random(3)
    mixed_text = (
        f"{prose(rng, 20_000, LANGUAGES['l0'])} {prose(rng, 60_000, LANGUAGES['l5'])}"
    )
    rows = [
        (1, mixed_text),
        (2, mixed_text.upper()),
        (3, "su"),
        (4, "12 + 3 😀"),
        *EDGE_CASE_ROWS,
    ]
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert len(predictions) == len(rows)
    results = {doc_id: tuple(rest) for doc_id, *rest in predictions}
    assert results[1] == results[2] == ("l5", pytest.approx(1), False)
    assert results[3][0] in ("l0", "l1", "l2") and results[3][2]
    assert {results[doc_id] for doc_id in (4, 900, 901, 902)} == {("und", 0, True)}


@pytest.mark.parametrize(("languages", "expected"), [([], "und"), (["l3"], "l3")])
def test_prediction_is_fixed_with_zero_or_one_training_language(
    spark, languages, expected
):
    model = train_language_model(
        documents(spark, make_labelled_documents(1, languages))
    )
    predictions_df = identify_languages(documents(spark, [(1, "anything")]), model)
    assert collect_sorted_rows(predictions_df, "lang_pred") == [(expected,)]
    assert identify_languages(documents(spark, []), model).count() == 0


def test_scores_match_python_reference(spark, model):
    def reference_predict(text):
        data = f" {text.lower()} ".encode()
        ngrams = (data[i : i + n] for n in (2, 3, 5) for i in range(len(data) - n + 1))
        buckets = [
            int.from_bytes(g, "little") * 0x9E3779B97F4A7C15 % 2**64 >> 48
            for g in ngrams
        ]
        margins = [
            sum(weights[buckets]) / 4_096 / math.sqrt(3 * len(data))
            for weights in model.weights
        ]
        likelihoods = [
            math.prod(
                (1 + math.exp(-b * m)) ** -w
                for b, m, w in zip(codeword, margins, reliability)
            )
            for codeword, reliability in zip(model.codewords, model.reliability)
        ]
        return model.languages[likelihoods.index(max(likelihoods))], pytest.approx(
            max(likelihoods) / sum(likelihoods)
        )

    rows = [
        (doc_id, text[: 5 + doc_id])
        for doc_id, text, _ in make_labelled_documents(5, each=5)
    ]
    predictions = collect_sorted_rows(identify_languages(documents(spark, rows), model))
    assert [row[1:3] for row in predictions] == [
        reference_predict(text) for _, text in rows
    ]


def test_tie_resolves_to_first_language_and_is_flagged(spark):
    same_text_df = documents(spark, [(1, "same words", "a"), (2, "same words", "B")])
    predictions_df = identify_languages(
        same_text_df, train_language_model(same_text_df)
    )
    assert collect_sorted_rows(predictions_df) == [
        (doc_id, "B", 0.5, True) for doc_id in (1, 2)
    ]


def test_language_limit_raises_error_and_is_configurable(spark):
    words = (chr(0x4E00 + 64 * i) + chr(0x4E01 + 64 * i) for i in range(260))
    rows = [(i, f"{word} " * 30, f"l{i}") for i, word in enumerate(words)]
    docs_df = documents(spark, rows, partitions=1)
    with pytest.raises(ValueError, match="more than 256 languages"):
        train_language_model(docs_df)
    predictions_df = identify_languages(
        docs_df, train_language_model(docs_df, max_languages=260)
    )
    assert collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [
        (doc_id, lang) for doc_id, _, lang in rows
    ]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    rows = make_labelled_documents(4, ["l0", "l4"])
    mislabelled_rows = [
        (doc_id, text, "false" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in rows
    ]
    make_df(spark, DOCUMENT_SCHEMA, mislabelled_rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions_df = queries.detect_document_languages(spark, str(tmp_path))
    assert collect_sorted_rows(predictions_df, "doc_id", "held_out", "lang_pred") == [
        (doc_id, is_held_out(doc_id), lang) for doc_id, _, lang in rows
    ]


def test_held_out_accuracy_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    predictions_df = queries.detect_document_languages(spark, data_dir).filter(
        "held_out AND lang_pred <> 'und'"
    )
    joined_df = predictions_df.join(queries.read_input(spark, data_dir), "doc_id")
    assert joined_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
