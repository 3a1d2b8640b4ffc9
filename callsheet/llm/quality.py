"""Quality filtering by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams generative models are fitted over hashed buckets, one to the target examples and
one to the whole raw corpus. A document's importance weight is its likelihood ratio, and Gumbel
top-k samples documents by that weight without replacement. The paper splits texts into fixed-length
examples. Here texts are not split; instead, the log ratio of a longer text is normalized to that
length to avoid length bias.

Features are n-grams of words and of word shapes: case, digits, punctuation, and whether a word
repeats the previous one. Words distinguish topics, while shapes detect junk made up of rare words.
"""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    desc,
    monotonically_increasing_id,
    xxhash64,
)

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.llm.selection import Selection, uniform_draw, with_document_struct
from callsheet.llm.words import (
    hash_words,
    limit_arrow_batch_size,
    mix64,
    split_words,
    segment_sums,
    chunk_texts,
)
from callsheet.operators.ordering import with_row_number
from callsheet.sources.scratch import store

BUCKET_BITS = 16

# Log ratios are stored as integer multiples of this unit, so sums do not depend on row batching.
_LOG_WEIGHT_UNIT = 2**-16

# Word shape lookup table: letters and digits map to their character class, punctuation to itself.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


def resample_by_importance(
    docs: DataFrame,
    target_docs: DataFrame,
    keep: int | None = None,
    *,
    share: float = 0.85,
    example_words: int = 128,
    smoothing: float = 30.0,
    seed: int = 0,
) -> Selection:
    """Sample documents whose `text` resembles that of the target examples.

    The report has `doc_id`, `n_words`, `log_weight`, `gumbel_key` and `kept` for every row, and the
    rows with the k largest keys are kept. Texts that are null or have no words get a null key and
    are never kept. Rows with the same id and text share a random draw, so they tie and are all kept
    if one is in the top k. Without target examples, all weights are equal and sampling is uniform.
    Empty input produces empty output. Other columns are preserved regardless of name. Texts are
    scanned but never shuffled; processing one takes about 25 times its size in memory.

    Args:
        keep: The sample size, k.
        share: The fraction of documents containing words to sample when `keep` is not set.
        example_words: The word count to which a longer text's total log ratio is normalized.
        smoothing: The raw corpus count at which an n-gram's ratio gets half weight.
    """
    limit_arrow_batch_size(docs)
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(
        _log_ratios(_count_ngrams(target_docs), _count_ngrams(docs), smoothing)
    )

    @arrow_udf("n_words long, log_weight double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        word_counts, ratio_sums = [], []
        for chunk in chunk_texts(texts):
            buckets, offsets = _ngram_buckets(chunk)
            word_counts.append(np.diff(offsets))
            ratio_sums.append(
                segment_sums(broadcast_ratios.value[buckets].sum(axis=0), offsets)
            )
        n_words = np.concatenate(word_counts)
        log_ratios = np.concatenate(ratio_sums) * _LOG_WEIGHT_UNIT
        columns = [
            n_words,
            log_ratios * example_words / np.maximum(n_words, example_words),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "log_weight"])

    gumbel_noise = f"-ln(-ln({uniform_draw('importance', seed)}))"
    weighted_df = (
        with_document_struct(docs, "doc_id", "text")
        .withColumn("weighed", compute_log_weights("text"))
        .select("document", "doc_id", "text", "weighed.*")
        .select(
            "*",
            *named_columns(
                gumbel_key=f"IF(n_words > 0, log_weight + {gumbel_noise}, NULL)"
            ),
        )
    )
    scores_df = store(
        weighted_df.drop("document", "text").withColumn(
            "serial", monotonically_increasing_id()
        )
    )
    is_sampled = _top_k_predicate(scores_df, keep, share)
    return Selection(
        scores_df.drop("serial").select("*", *named_columns(kept=is_sampled)),
        weighted_df.filter(is_sampled).select("document.*"),
    )


def labelled_examples(
    docs: DataFrame, ids_df: DataFrame, max_examples: int = 200_000
) -> DataFrame:
    """Filter documents by `doc_id`, using a deterministic sample of at most `max_examples` ids.

    The limit keeps the ids small enough to broadcast, which avoids shuffling the corpus.
    """
    sampled_ids_df = (
        ids_df.select("doc_id").orderBy(xxhash64("doc_id")).limit(max_examples)
    )
    return docs.join(broadcast(sampled_ids_df), "doc_id", "left_semi")


def _top_k_predicate(scores_df: DataFrame, keep: int | None, share: float) -> str:
    """Return a SQL predicate that matches the rows with the k largest Gumbel keys."""
    keys_df = scores_df.filter("gumbel_key IS NOT NULL").select("gumbel_key", "serial")
    num_candidates = keys_df.count()
    sample_size = min(
        num_candidates, round(share * num_candidates) if keep is None else keep
    )
    if sample_size <= 0:
        return "false"
    ranked_df = with_row_number(keys_df, [desc("gumbel_key"), "serial"], "place")
    cutoff_row = ranked_df.filter(f"place = {sample_size}L").first()
    return f"(gumbel_key >= {sql_literal(cutoff_row.gumbel_key)}) IS TRUE"


def _log_ratios(
    target_counts: np.ndarray, raw_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    """Compute each bucket's target-to-raw log probability ratio, smoothed towards 0 if rare."""
    if not target_counts.any():
        return np.zeros(len(raw_counts), np.int32)
    expected_counts = target_counts * (raw_counts.sum() / target_counts.sum())
    log_ratios = np.log((expected_counts + smoothing) / (raw_counts + smoothing))
    return np.round(log_ratios / _LOG_WEIGHT_UNIT).astype(np.int32)


def _count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each task."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                counts += np.bincount(
                    _ngram_buckets(chunk)[0].ravel(), minlength=len(counts)
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "hits": counts[nonzero_buckets]}
        )

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "bucket long, hits long"
    )
    totals = (
        partial_counts_df.groupBy("bucket")
        .agg(*named_columns(hits="sum(hits)"))
        .toArrow()
    )
    counts = np.zeros(2**BUCKET_BITS)
    counts[totals["bucket"].to_numpy()] = totals["hits"].to_numpy()
    return counts


def _ngram_buckets(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets of the four n-grams ending at each word, and each text's word offset."""
    words = split_words(texts)
    data, starts, ends, offsets = words

    def lag(values: np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[offsets[offsets < len(values)]] = 0
        return shifted

    hashes = hash_words(words)
    shapes = (hashes == lag(hashes)).astype(np.uint64)
    for positions in (starts, np.maximum(starts, ends - 2), ends - 1):
        shapes = shapes << 8 | _SHAPE_OF_BYTE[data[positions]]
    unigrams = [hashes, mix64(shapes)]
    bigrams = [mix64(3 * lag(features) + features) for features in unigrams]
    return (np.stack(unigrams + bigrams) >> 64 - BUCKET_BITS).view(np.int64), offsets
