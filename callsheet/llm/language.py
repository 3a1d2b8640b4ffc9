"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a binary codeword. For each bit, a linear classifier over hashed byte
n-grams separates the languages that set the bit from those that do not. The predicted language is
the one whose codeword is nearest to the classifier margins. Decoding is loss-weighted (Escalera,
Pujol and Radeva, 2010): each bit is weighted by its reliability on the language.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from callsheet.functions.expressions import sql_literals, named_columns
from callsheet.llm.selection import uniform_draw
from callsheet.llm.words import limit_arrow_batch_size, segment_sums, chunk_texts

UNDETERMINED = "und"
BUCKET_BITS = 16
NGRAM_BYTES = (2, 3, 5)

_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Weights are quantised to integer multiples of this, so sums do not depend on row batching.
_WEIGHT_UNIT = 2**-12


class LanguageModel(NamedTuple):
    """A +1/-1 codeword and bit reliabilities per language, and hash bucket weights per bit."""

    languages: list[str]
    codewords: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray


def train_language_model(
    labelled: DataFrame,
    examples_per_language: int = 20_000,
    seed: int = 0,
    max_languages: int = 256,
) -> LanguageModel:
    """Train a model on the rows with a non-null `lang` and at least one letter in `text`.

    Args:
        examples_per_language: Languages with more rows are randomly downsampled to about this
            size. `doc_id` is used only for sampling.
        max_languages: Guards against a `lang` column that does not hold language labels. Increase
            it to support more languages; fitting needs about 3 MB of memory for each.

    Raises:
        ValueError: If the number of languages exceeds `max_languages`.
    """
    limit_arrow_batch_size(labelled)
    valid_docs = labelled.select("doc_id", "text", "lang").filter(
        f"lang IS NOT NULL AND {_HAS_LETTER}"
    )
    lang_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(lang_counts) > max_languages:
        raise ValueError(f"more than {max_languages} languages; raise max_languages")
    if not lang_counts:
        return LanguageModel([], *np.empty((3, 0, 0)))
    sample_rates = sql_literals(
        examples_per_language / count for count in lang_counts.values()
    )
    examples = (
        valid_docs.select(
            "*",
            *named_columns(
                label=f"int(array_position(array({sql_literals(lang_counts)}), lang)) - 1"
            ),
        )
        .filter(f"{uniform_draw('language', seed)} < get(array({sample_rates}), label)")
        .select("label", "text")
    )
    codewords = design_codewords(len(lang_counts), seed)
    weights = _fit_bit_classifiers(_count_ngrams(examples, len(lang_counts)), codewords)
    reliability = _estimate_bit_reliability(examples, codewords, weights)
    return LanguageModel(list(lang_counts), codewords, reliability, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Predict each row's language (`lang_pred`) from its full text, with a `score` from 0 to 1.

    Text that is null or has no letters is labelled `und` with score 0, as is every row if the model
    has no languages. Ties go to the first language in code point order. Rows are classified
    independently, regardless of `doc_id`, and empty input yields empty output. Other columns are
    ignored and may have any name. Each text needs about 70 times its size in memory.

    Args:
        min_lead: Rows whose top two scores differ by less than this are flagged `is_ambiguous`.
    """
    limit_arrow_batch_size(docs)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("lang_pred string, score double, is_ambiguous boolean")
    def decode(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        languages, codewords, reliability, weights = broadcast_model.value
        # The first column is `und`, the fallback if all scores are 0; the last ensures a runner-up.
        scores = np.zeros((len(texts), 2 + len(languages)))
        valid_mask = has_letter.to_numpy(zero_copy_only=False)
        if languages and valid_mask.any():
            margins = _compute_margins(texts.filter(has_letter), weights)
            scores[valid_mask, 1:-1] = codeword_scores(margins, codewords, reliability)
        second_best, best = np.sort(scores, axis=1)[:, -2:].T
        predictions = pa.array([UNDETERMINED, *languages]).take(scores.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [predictions, best, best - second_best < min_lead],
            ["lang_pred", "score", "is_ambiguous"],
        )

    decoded = docs.select("doc_id", decode("text", expr(_HAS_LETTER)).alias("decoded"))
    return decoded.select("doc_id", "decoded.*")


def design_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Return an exhaustive code for up to five languages, else the best-separated random candidate."""
    if num_languages <= 5:
        splits = [(1, *rest) for rest in product((1, -1), repeat=num_languages - 1)]
        return np.array(splits[1:] or splits).T
    rng = np.random.default_rng(seed)
    balanced_code = np.resize([1, -1], (num_languages, 1)).repeat(
        math.ceil(8 * math.log2(num_languages)), axis=1
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def codeword_scores(
    margins: np.ndarray, codewords: np.ndarray, reliability: np.ndarray
) -> np.ndarray:
    """Return the softmax of the codewords' negated weighted logistic losses, per row of margins."""
    loss_if_set = np.logaddexp(0, -margins)
    loss_if_clear = np.logaddexp(0, margins)
    losses = (
        loss_if_set @ (reliability * (codewords > 0)).T
        + loss_if_clear @ (reliability * (codewords < 0)).T
    )
    odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
    return odds / odds.sum(axis=1, keepdims=True)


def _fit_bit_classifiers(counts: np.ndarray, codewords: np.ndarray) -> np.ndarray:
    """Fit each bit's classifier as a linear combination of the languages' n-gram log odds.

    The least-squares target is a mean output of +1 for languages with the bit set, otherwise -1.
    """
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    background_freqs = freqs.mean(axis=0) + 1 / counts.size
    log_odds = np.log(freqs + 0.05 * background_freqs) - np.log(background_freqs)
    # The last row is the intercept. N-grams unseen in training get zero weight.
    basis = np.vstack([log_odds - log_odds.mean(axis=0), counts.any(axis=0)])
    coefficients = np.linalg.lstsq(freqs @ basis.T, codewords, rcond=1e-3)[0]
    return np.round(coefficients.T @ basis / _WEIGHT_UNIT).astype(np.int32)


def _count_ngrams(examples: DataFrame, num_languages: int) -> np.ndarray:
    """Count n-grams per language and hash bucket."""

    def accumulate(counts: np.ndarray, texts: pa.Array, _: int) -> None:
        for chunk in chunk_texts(pc.utf8_lower(texts), 2**18):
            counts += np.bincount(_ngram_buckets(chunk)[0], minlength=len(counts))

    counts = _aggregate_counts(examples, (num_languages, 2**BUCKET_BITS), accumulate)
    counts[:, 0] = 0
    return counts


def _estimate_bit_reliability(
    examples: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Estimate each bit's accuracy on each language, normalised to sum to 1 per language."""
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def accumulate(correct_counts: np.ndarray, texts: pa.Array, label: int) -> None:
        correct_counts += (
            _compute_margins(texts, broadcast_weights.value) * codewords[label] > 0
        ).sum(axis=0)

    correct_counts = 1 + _aggregate_counts(examples, codewords.shape, accumulate)
    return correct_counts / correct_counts.sum(axis=1, keepdims=True)


def _aggregate_counts(
    examples: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, pa.Array, int], None],
) -> np.ndarray:
    """Sum per-partition count matrices, with each label's row filled by `accumulate(row, texts, label)`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in batches:
            for label in batch["label"].unique().to_pylist():
                accumulate(
                    counts[label],
                    batch["text"].filter(pc.equal(batch["label"], label)),
                    label,
                )
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "hits": counts.flat[cells]})

    partial_counts = examples.mapInArrow(count_partition, "cell long, hits long")
    totals = (
        partial_counts.groupBy("cell").agg(*named_columns(hits="sum(hits)")).toArrow()
    )
    counts = np.zeros(shape)
    counts.flat[totals["cell"].to_numpy()] = totals["hits"].to_numpy()
    return counts


def _compute_margins(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Compute the margin per text and bit: the mean n-gram weight times sqrt(n-gram count)."""
    margins = []
    for chunk in chunk_texts(pc.utf8_lower(texts), 2**15):
        buckets, offsets = _ngram_buckets(chunk)
        sums = np.stack(
            [
                segment_sums(bit_weights.take(buckets), offsets)
                for bit_weights in weights
            ],
            axis=1,
        )
        margins.append(sums * _WEIGHT_UNIT / np.sqrt(np.diff(offsets))[:, None])
    return np.concatenate(margins)


def _ngram_buckets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of the n-grams starting at each byte, and each text's offset into them.

    Texts are padded with a space at both ends. N-grams that overrun a text go to reserved bucket 0.
    """
    data = b"".join(b" %b " % text for text in texts)
    offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
    windows = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,)).copy()
    buckets = np.empty((len(data), len(NGRAM_BYTES)), np.int64)
    for column, size in enumerate(NGRAM_BYTES):
        ngrams = windows & 2 ** (8 * size) - 1
        buckets[:, column] = ngrams * _HASH_MULTIPLIER >> 64 - BUCKET_BITS
        overruns = np.maximum(
            offsets[1:, None] - np.arange(1, size), offsets[:-1, None]
        )
        buckets[overruns, column] = 0
    return buckets.ravel(), offsets * len(NGRAM_BYTES)
