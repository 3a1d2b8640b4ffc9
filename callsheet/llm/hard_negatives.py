"""Mine hard negatives for contrastive training by exactly scoring every anchor against every row.

Vectors are quantised and packed into bit planes once. Anchors are partitioned into blocks and rows
into stripes, and each task scores one block against one stripe with subset-sum tables
(`bit_planes`). Both task inputs are bounded regardless of label skew, and nothing is broadcast. Each
task emits only its local top-k, which Spark merges into the global top-k. One search finds the
positives, scoring only same-label pairs, and a second finds negatives scoring just below each one.
"""

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema

from callsheet.functions.expressions import named_columns
from callsheet.llm.bit_planes import PackedRows, pack_planes, unpack_planes
from callsheet.session import get_shuffle_partitions
from callsheet.sources.scratch import store

_ANCHOR_BATCH_SIZE = 64

# Below this stripe size, building the lookup tables costs more than using them.
_MIN_STRIPE_ROWS = 512

_IS_ELIGIBLE = """
    vec_id IS NOT NULL AND label IS NOT NULL
    AND forall(embedding, component -> abs(double(component)) < double('Infinity'))
"""
_HIT_SCHEMA = pa.schema(
    dict.fromkeys(("anchor", "anchor_id", "band", "vec_id", "score"), pa.int64())
)


class TilingConfig(NamedTuple):
    """Approximate limits on anchors and rows per task. These do not affect the results."""

    anchors: int = 65_536
    rows: int = 65_536


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 5,
    margin: tuple[Fraction, Fraction] = (Fraction(4, 5), Fraction(1)),
    scale: float = 256,
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """For each anchor-positive pair, find rows with a different label that score nearly as high.

    Input rows have an integer `vec_id`, an `embedding` and a `label`; other columns are read only by
    `is_anchor` and may have any name. Each component x is quantised to floor(scale * x), and a row's
    score is its inner product with the anchor. Rows are ranked by descending score, then ascending
    id. The result has `anchor_id`, `positive_id`, `rank` (from 1), `negative_id`, `positive_score`
    and `negative_score`.

    A row is excluded if its id, label, vector or any component is null, or a component is not
    finite. Shorter or empty vectors are zero-padded. Duplicate rows count separately as anchors and
    as candidates, but a row with the anchor's id is never its positive. The result is empty if there
    are no anchors. The job fails if components are so large that a score could overflow 64 bits. A
    task needs about 500 bytes per stripe row, plus just over a byte per packed vector component.

    Args:
        positives: Number of top-scoring same-label rows to select per anchor.
        negatives: Number of top-scoring rows with a different label to select per positive.
        margin: Minimum and maximum score of a negative, as fractions of the positive's score.
            A positive with a score below zero therefore has no negatives.
    """
    if min(positives, negatives, *tiling) < 1:
        raise ValueError("positives, negatives and the tiling must be at least 1")
    packed = _pack_eligible_rows(vectors, is_anchor, scale)
    search = _build_searcher(packed, tiling)
    anchors = packed.where("is_anchor")

    unbounded_band = named_columns(
        bands=f"array(struct({-(2**63)}L AS low, {2**63 - 1}L AS high))"
    )
    positive_hits = search(
        anchors.select("*", *unbounded_band), positives, same_label=True
    )
    positive_pairs = store(positive_hits.drop("band", "anchor_id"))
    low = _score_fraction(margin[0], "ceil")
    high = _score_fraction(margin[1], "floor")
    bands = f"sort_array(collect_list(struct(rank, {low} AS low, {high} AS high)))"
    anchor_bands = positive_pairs.groupBy(*named_columns(serial="anchor")).agg(
        *named_columns(bands=bands)
    )

    positives_by_band = positive_pairs.selectExpr(
        "anchor",
        "rank - 1L AS band",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return (
        search(anchors.join(anchor_bands, "serial"), negatives, same_label=False)
        .join(positives_by_band, ["anchor", "band"])
        .selectExpr(
            "anchor_id",
            "positive_id",
            "rank",
            "vec_id AS negative_id",
            "positive_score",
            "score AS negative_score",
        )
    )


def _pack_eligible_rows(
    vectors: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    """Materialise eligible rows with packed `planes` and a unique `serial` to distinguish duplicates."""

    @arrow_udf("binary")
    def pack(embeddings: pa.Array) -> pa.Array:
        scaled = np.floor(scale * embeddings.flatten().to_numpy().astype(np.float64))
        if np.abs(scaled).max(initial=0) >= 2**62:
            raise OverflowError(
                "vector components are too large for exact 64-bit scores"
            )
        offsets = np.cumsum(embeddings.value_lengths().to_numpy())
        return pa.array(
            map(pack_planes, np.split(scaled.astype(np.int64), offsets)[:-1]),
            pa.binary(),
        )

    projected = vectors.select(
        "vec_id", "label", "embedding", is_anchor.alias("is_anchor")
    )
    return store(
        projected.where(_IS_ELIGIBLE).select(
            *named_columns(
                vec_id="bigint(vec_id)", serial="monotonically_increasing_id()"
            ),
            "label",
            "is_anchor",
            pack("embedding").alias("planes"),
        )
    )


def _build_searcher(
    packed: DataFrame, tiling: TilingConfig
) -> Callable[..., DataFrame]:
    """Return a function that finds the top-k rows within each of an anchor's score `bands`."""
    row_count, anchor_count = packed.selectExpr(
        "count(*)", "count_if(is_anchor)"
    ).first()
    num_blocks = max(1, math.ceil(anchor_count / tiling.anchors))
    stripes_for_parallelism = min(
        get_shuffle_partitions(packed) // num_blocks, row_count // _MIN_STRIPE_ROWS
    )
    num_stripes = max(1, math.ceil(row_count / tiling.rows), stripes_for_parallelism)

    def replicate_to_tiles(
        df: DataFrame, start: str, count: int, step: int
    ) -> DataFrame:
        tile_expr = f"explode(sequence(int({start}), int({start}) + {(count - 1) * step}, {step}))"
        replicated = df.drop("is_anchor").select("*", *named_columns(tile=tile_expr))
        # Both cogroup inputs come from one table, so re-alias the columns to disambiguate them.
        return replicated.toDF(*replicated.columns).repartitionById(
            get_shuffle_partitions(packed), "tile"
        )

    def search(anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        def search_tile(block: pa.Table, stripe: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _top_k_in_tile(block, stripe, k, same_label), _HIT_SCHEMA
            )

        by_block = replicate_to_tiles(
            anchors,
            f"pmod(xxhash64(serial), {num_blocks}) * {num_stripes}",
            num_stripes,
            1,
        )
        by_stripe = replicate_to_tiles(
            packed, f"pmod(xxhash64(serial), {num_stripes})", num_blocks, num_stripes
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY anchor, band ORDER BY score DESC, vec_id)"
        )
        return (
            by_block.groupBy("tile")
            .cogroup(by_stripe.drop("serial").groupBy("tile"))
            .applyInArrow(search_tile, from_arrow_schema(_HIT_SCHEMA))
            .select("*", *named_columns(rank=rank_expr))
            .where(f"rank <= {k}")
        )

    return search


def _top_k_in_tile(
    block: pa.Table, stripe: pa.Table, k: int, same_label: bool
) -> Iterator[pa.RecordBatch]:
    """Yield the stripe's top-k rows for each anchor and score band in the block."""
    if not (len(block) and len(stripe)):
        return
    stripe = stripe.sort_by("vec_id")
    all_labels = pa.concat_arrays([*block["label"].chunks, *stripe["label"].chunks])
    label_codes = np.split(
        all_labels.dictionary_encode().indices.to_numpy(), [len(block)]
    )
    block, stripe = (
        table.drop_columns("label")
        .append_column("label", pa.array(labels))
        .combine_chunks()
        for table, labels in zip((block, stripe), label_codes, strict=True)
    )
    if same_label:
        anchors_by_label, rows_by_label = map(_indices_by_label, label_codes)
        for label in anchors_by_label.keys() & rows_by_label.keys():
            anchors = block.take(anchors_by_label[label])
            rows = stripe.take(rows_by_label[label])
            yield from _top_k_rows(anchors, rows, k, differing_in="vec_id")
    else:
        yield from _top_k_rows(block, stripe, k, differing_in="label")


def _indices_by_label(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each label to its indices, in ascending order."""
    order = np.argsort(labels, kind="stable")
    distinct, starts = np.unique(labels[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:]), strict=True))


def _top_k_rows(
    block: pa.Table, rows: pa.Table, k: int, differing_in: str
) -> Iterator[pa.RecordBatch]:
    """Yield, per anchor and band, the top-k rows whose `differing_in` value is not the anchor's."""
    ids = rows["vec_id"].to_numpy()
    exclusion_keys = rows[differing_in].to_numpy()
    candidates = PackedRows(rows["planes"].to_pylist())
    for start in range(0, len(block), _ANCHOR_BATCH_SIZE):
        anchors, hits = block.slice(start, _ANCHOR_BATCH_SIZE).to_pylist(), []
        all_scores = candidates.scores(
            [unpack_planes(anchor["planes"]) for anchor in anchors]
        )
        for anchor, scores in zip(anchors, all_scores, strict=True):
            # Most rows score below every band, so prune them once up front.
            indices = np.flatnonzero(
                scores >= min(band["low"] for band in anchor["bands"])
            )
            indices = indices[exclusion_keys[indices] != anchor[differing_in]]
            filtered_scores = scores[indices]
            for band_index, band in enumerate(anchor["bands"]):
                in_band = indices[
                    (filtered_scores >= band["low"]) & (filtered_scores <= band["high"])
                ]
                query_key = anchor["serial"], anchor["vec_id"], band_index
                hits += [
                    (*query_key, ids[i], scores[i])
                    for i in _top_k_indices(scores, in_band, k)
                ]
        if hits:
            yield pa.record_batch(list(np.array(hits, np.int64).T), schema=_HIT_SCHEMA)


def _top_k_indices(scores: np.ndarray, indices: np.ndarray, k: int) -> np.ndarray:
    """Return the `k` highest-scoring of the ascending `indices`, breaking ties by lowest index."""
    if len(indices) > k:
        indices = indices[scores[indices] >= np.partition(scores[indices], -k)[-k]]
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def _score_fraction(fraction: Fraction, rounding: str) -> str:
    """Build an exact SQL expression for the `floor` or `ceil` of `fraction` times `score`."""
    numerator, denominator = (
        Fraction(fraction).limit_denominator(10**9).as_integer_ratio()
    )
    scaled = f"(CAST(score AS DECIMAL(19, 0)) * {numerator} + {denominator - 1 if rounding == 'ceil' else 0})"
    return f"({scaled} - pmod({scaled}, {denominator})) DIV {denominator}"
