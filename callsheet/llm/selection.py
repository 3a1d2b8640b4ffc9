"""Shared helpers for operators that filter or upsample documents."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


class Selection(NamedTuple):
    """A `report` with the decision for every input row, and the selected `documents`.

    `documents` has the same columns as the input. Each DataFrame is computed only if it is used.
    """

    report: DataFrame
    documents: DataFrame


def with_document_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` plus the full row, nested in a `document` struct to avoid name collisions."""
    return docs.select(struct("*").alias("document"), *columns)


def uniform_draw(salt: str, seed: int) -> str:
    """Return a SQL expression for a uniform random value in (0, 1), hashed from `doc_id` and `text`.

    Values are deterministic across reruns and task retries, and independent across salts.
    """
    hash_expr = f"shiftrightunsigned(xxhash64('{salt}', {seed}L, doc_id, text), 12)"
    return f"({hash_expr} + 0.5D) / {2**52}D"
