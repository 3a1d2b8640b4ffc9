"""Compute digests of formatted conversations to detect lost, injected or incorrectly masked turns."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from callsheet.llm.chat_templates import parse_instructions, unescape

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def compute_digests(formatted: DataFrame) -> DataFrame:
    """Compute per-conversation digests of `format_in_parts` output for the instruction template.

    `turns_sha256` hashes each role and text, parsed from the formatted text alone, with a newline
    after each. `loss_sha256` hashes the unescaped text selected by the loss mask. Hashing is
    sequential, so the parts of a long conversation stream through a single task, one at a time.
    """

    def digest_conversation(conv_id: int, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = total_chars = 0
        for part in parts:
            total_chars += len(part["text"])
            for role, text in parse_instructions(part["text"]):
                n_turns += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in filter(itemgetter("has_loss"), part["spans"]):
                loss_text = unescape(
                    part["text"][span["text_start"] : span["text_end"]]
                )
                loss_chars += len(loss_text)
                loss_hash.update(loss_text.encode())
        values = (
            conv_id,
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            total_chars,
        )
        return dict(zip(_DIGEST_SCHEMA.names, values))

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row.as_py() for batch in batches for row in batch.to_struct_array())
        results = (
            digest_conversation(*group)
            for group in groupby(rows, itemgetter("conv_id"))
        )
        for chunk in batched(results, 10_000):
            yield pa.RecordBatch.from_pylist(list(chunk), _DIGEST_SCHEMA)

    split_parts = formatted.where("is_split").repartition("conv_id")
    sorted_parts = split_parts.sortWithinPartitions("conv_id", "part", "example")
    unsplit = formatted.where("NOT is_split")
    return unsplit.unionByName(sorted_parts).mapInArrow(
        digest_partition, from_arrow_schema(_DIGEST_SCHEMA)
    )
