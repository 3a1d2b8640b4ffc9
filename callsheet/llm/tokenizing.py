"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from callsheet.functions.expressions import named_columns
from callsheet.llm.words import limit_arrow_batch_size

# The regex that byte-level BPE uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte-level vocabularies map these bytes to themselves, and all others to U+0100 onwards.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))

BYTES_PER_ID = 4


def tokenize_pieces(
    docs_df: DataFrame, tokenizer_path: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split it only if it exceeds `max_length`.

    When a document is split, every piece except the first is full. Each piece has `doc_id`, `piece`
    (zero-based), `start` (its token offset in the document), `length`, and `token_ids` as
    little-endian 32-bit integers. Null and empty texts produce only `end_id`. Every row gets its
    own pieces, even if its id is null or duplicated. Empty input returns no rows. Other columns are
    ignored and may have any name. Processing a text takes about 10 times its size in memory.

    Args:
        tokenizer_path: Path on the driver to a JSON file in the `tokenizers` library format.
    """
    limit_arrow_batch_size(docs_df)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_vocab = docs_df.sparkSession.sparkContext.broadcast(
        (tokenizer_json, _extract_merge_ranks(tokenizer_json))
    )

    @arrow_udf("array<binary>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = _build_encoder(*broadcast_vocab.value)
        end_token = end_id.to_bytes(BYTES_PER_ID, "little")
        max_bytes = max_length * BYTES_PER_ID

        def to_pieces(text: str) -> list[bytes]:
            ids = encode(text).tobytes() + end_token
            first_size = len(ids) % max_bytes or max_bytes
            return [
                ids[:first_size],
                *(
                    ids[i : i + max_bytes]
                    for i in range(first_size, len(ids), max_bytes)
                ),
            ]

        for texts in batches:
            yield pa.array(
                (to_pieces(text.as_py() or "") for text in texts), pa.list_(pa.binary())
            )

    return (
        docs_df.select("doc_id", tokenize("text").alias("pieces"))
        .select(
            "*", *named_columns(first_length=f"length(pieces[0]) DIV {BYTES_PER_ID}")
        )
        .selectExpr(
            "doc_id", "first_length", "posexplode_outer(pieces) AS (piece, token_ids)"
        )
        .select(
            "doc_id",
            "piece",
            *named_columns(
                start=f"IF(piece = 0, 0, first_length + (piece - 1L) * {max_length})",
                length=f"length(token_ids) DIV {BYTES_PER_ID}",
            ),
            "token_ids",
        )
    )


def _build_encoder(
    tokenizer_json: str, tiktoken_vocab: dict | None
) -> Callable[[str], np.ndarray]:
    """Build an encoder that returns the same ids as `tokenizers`, without adding special tokens.

    Uses `tiktoken`, which is several times faster, if the vocabulary is available as merge ranks.
    """

    @cache
    def get_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_with_tokenizers(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, "<u4"
        )

    if tiktoken_vocab is None:
        return encode_with_tokenizers
    encoding = tiktoken.Encoding(
        "ranked", pat_str=_PRETOKENIZE_PATTERN, **tiktoken_vocab
    )

    def encode_with_tiktoken(text: str) -> np.ndarray:
        try:
            return encoding.encode_to_numpy(text, allowed_special="all").astype(
                "<u4", copy=False
            )
        except ValueError:
            # tiktoken's regex engine fails on a run of about a million similar characters.
            return encode_with_tokenizers(text)

    return encode_with_tiktoken


def _extract_merge_ranks(tokenizer_json: str) -> dict | None:
    """Return ranks and special tokens for plain byte-level BPE with ids in merge order, or None."""
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    vocab = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    if merge_ids != sorted(merge_ids) or len(vocab) != 256 + len(merge_ids):
        return None
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    byte_decoder = dict(enumerate(non_printable, start=256))
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocab.items()
    }
    return {"mergeable_ranks": ranks, "special_tokens": special_tokens}
