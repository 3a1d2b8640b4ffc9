"""SQL and NumPy helpers for words, defined as runs of characters other than ASCII whitespace."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LANE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def word_count(text_expr: str) -> str:
    """Return a SQL expression that counts words; null counts as 0."""
    return rf"bigint(coalesce(regexp_count({text_expr}, r'\S+'), 0))"


def collapse_whitespace(text_expr: str) -> str:
    """Return a SQL expression that collapses whitespace runs to one space; null becomes empty."""
    # Skip single spaces to avoid unnecessary replacements.
    return rf"regexp_replace(coalesce({text_expr}, ''), r'\s(?:\s+|(?<! ))', ' ')"


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches to 2 MB unless the session already sets a size.

    At the default of 64 MB, the JVM and every worker each hold hundreds of megabytes off-heap.
    `create_session_builder` sets the size, so its sessions are never modified. In other sessions
    the setting is not restored, because results are evaluated lazily, after the operator returns.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_CONF_KEY, "2m")


def chunk_texts(texts: pa.Array, target_bytes: int = 2**20) -> Iterator[list[bytes]]:
    """Yield whole UTF-8 texts in chunks of about `target_bytes` to bound a task's memory use."""
    chunk, chunk_bytes = [], 0
    for text in texts.cast(pa.large_binary()):
        chunk.append(text.as_py() or b"")
        chunk_bytes += len(chunk[-1])
        if chunk_bytes >= target_bytes:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


class WordSpans(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`; text `t` has words `offsets[t]:offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: Sequence[bytes]) -> WordSpans:
    """Find the word boundaries in a batch of texts."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 16]), np.uint8)
    is_whitespace = (data == 32) | (data - 9 < 5)
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return WordSpans(data, starts, ends, np.searchsorted(starts, text_starts))


def hash_words(words: WordSpans) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each word."""
    data, starts, ends, _ = words
    sizes = ends - starts
    lanes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    head = lanes[starts] & _LANE_MASKS.take(sizes, mode="clip")
    tail = lanes[starts + 8] & _LANE_MASKS.take(sizes - 8, mode="clip")
    hashes = mix64(mix64(mix64(sizes) ^ head) ^ tail)
    for i in np.flatnonzero(sizes > 16):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i] : ends[i]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ mixed >> 31


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return exact integer sums between consecutive offsets, which must cover all values."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros(len(is_nonempty), np.int64)
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=np.int64
    )
    return sums
