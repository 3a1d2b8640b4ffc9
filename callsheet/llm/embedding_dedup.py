"""Find near-duplicate embeddings with spherical-cap filters and exact cosine verification.

1. Every vector is list-decoded to its filters.
2. Vectors with the same top filters are compared with a pivot, and those nearly identical to it
   form a cluster with the pivot as `head`. This reduces a large duplicate group to a few heads.
3. Heads are self-joined on their filters, with hot filters split into tiles. They are shuffled as
   sketches of one byte per component, whose error bound prunes heads that cannot match in a tile.
4. Only the remaining candidates are joined to their full vectors and verified by matrix
   multiplication. Each pair is counted only in its first shared filter.
5. By the triangle inequality, usually either all or none of the pairs between two clusters match.
   Borderline cluster pairs are verified member by member, again in tiles.

Each tile emits a match count and one edge per row rather than every matching pair.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, size

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.llm.cap_filters import (
    CapFilters,
    design_filters,
    list_decode,
    normalize_rows,
)
from callsheet.llm.components import local_components, propagate_component_min
from callsheet.llm.sketches import sketch_vectors, decode_sketches
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import store

# Maximum cluster radius, as a fraction of the angular match threshold.
_CLUSTER_RADIUS_FRACTION = 0.15

# Added to every cluster's radius so rounding error never decides a match without verification.
_ANGLE_TOLERANCE = 1e-6

_MAX_CAP_SHARE = 0.02
_DECODE_BATCH_SIZE = 1_000

# A null `links` marks `head` and `partner` as a borderline cluster pair.
_MATCH_SCHEMA = "node long, head long, partner long, links long"


def dedup_embeddings(
    vectors: DataFrame,
    cosine: float = 0.9,
    *,
    recall: float = 0.99,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Match rows with `embedding` similarity of at least `cosine` and find connected components.

    Returns `vec_id`, `n_links`, `component_id` (the component's smallest id) and `kept` (whether
    the row has that id) for each row. Pairs below the threshold never match. Vectors that are null,
    empty or zero, or contain a null or non-finite value, match nothing, and vectors of different
    dimensions never match. Duplicate rows match each other. A null id never identifies a component
    and is not kept. Empty input gives empty output. Other columns are ignored and may have any name.

    Args:
        recall: Target recall for pairs exactly at the threshold. It is higher for closer pairs.
        tile_rows: Approximate number of vectors on each side of a task's pairwise comparison.
    """
    if not (0 < cosine < 1 and 0 < recall < 1):
        raise ValueError("the cosine and the recall must lie between 0 and 1")
    dim_counts = (
        vectors.filter("size(embedding) > 0")
        .groupBy(size("embedding"))
        .count()
        .collect()
    )
    # Caps shrink as the table grows, so uniformly distributed vectors fill half a tile per filter.
    codebooks = {
        dim: design_filters(
            dim, min(tile_rows / 2 / row_count, _MAX_CAP_SHARE), cosine, recall, seed
        )
        for dim, row_count in dim_counts
    }
    members = store(
        _assign_clusters(
            store(_assign_filters(vectors, codebooks)),
            _CLUSTER_RADIUS_FRACTION * math.acos(cosine),
        )
    )
    clusters = store(
        members.groupBy("head").agg(
            *named_columns(
                weight="count(*)",
                radius=f"IF(count(*) > 1, max(angle) + {sql_literal(_ANGLE_TOLERANCE)}, 0D)",
                component_id="min(vec_id)",
                embedding="any_value(IF(node = head, embedding, NULL), true)",
                filters="any_value(IF(node = head, filters, NULL), true)",
            )
        )
    )
    candidates = store(_screen(_build_filter_tiles(clusters, tile_rows), cosine))
    cluster_matches = store(
        _verify_candidates(_with_vectors(candidates, clusters), cosine)
    )
    borderline = cluster_matches.filter("links IS NULL")
    member_matches = store(
        _verify_candidates(
            _build_border_tiles(borderline, clusters, members, tile_rows), cosine
        )
    )

    confirmed = cluster_matches.filter("links IS NOT NULL")
    edges = confirmed.unionByName(member_matches).selectExpr(
        "head AS node", "partner AS other"
    )
    summaries = clusters.select("head", "weight", "component_id")
    cluster_stats = propagate_component_min(
        summaries, "head", "component_id", edges
    ).join(
        confirmed.groupBy("head").agg(*named_columns(shared_links="sum(links)")),
        "head",
        "left",
    )
    member_stats = member_matches.groupBy("node").agg(
        *named_columns(own_links="sum(links)")
    )
    return (
        salted_join(members, cluster_stats, ["head"], spread_by="node")
        .join(member_stats, "node", "left")
        .select(
            "vec_id",
            *named_columns(
                n_links="weight - 1 + coalesce(shared_links, 0) + coalesce(own_links, 0)"
            ),
            "component_id",
            *named_columns(kept="coalesce(vec_id = component_id, false)"),
        )
    )


def _assign_filters(
    vectors: DataFrame, codebooks: Mapping[int, CapFilters]
) -> DataFrame:
    """Add a unique `node` id to each row, plus `norm` and `filters` (null for invalid vectors)."""
    # One codebook per vector dimension, each with at most a few thousand codewords.
    codebook_tuples = {dim: tuple(filters) for dim, filters in codebooks.items()}
    broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(codebook_tuples)

    @arrow_udf("norm double, filters array<long>")
    def decode(embeddings: pa.Array) -> pa.Array:
        return _decode_batch(embeddings, broadcast_codebooks.value)

    decoded = vectors.select(
        "vec_id", "embedding", decode("embedding").alias("decoded")
    )
    return decoded.selectExpr(
        "monotonically_increasing_id() AS node", "vec_id", "embedding", "decoded.*"
    )


def _decode_batch(
    embeddings: pa.Array, codebooks: Mapping[int, CapFilters]
) -> pa.Array:
    dims = pc.list_value_length(embeddings).fill_null(0).to_numpy()
    decoded = [(None, None)] * len(embeddings)
    for dim in np.unique(dims[dims > 0]).tolist():
        same_dim_rows = np.flatnonzero(dims == dim)
        for rows in np.array_split(
            same_dim_rows, math.ceil(len(same_dim_rows) / _DECODE_BATCH_SIZE)
        ):
            values = _to_matrix(embeddings.take(rows))
            is_valid = np.isfinite(values).all(axis=1) & values.any(axis=1)
            unit_vectors = normalize_rows(values[is_valid])
            norms = (unit_vectors * values[is_valid]).sum(axis=1)
            for row, norm, filters in zip(
                rows[is_valid], norms, list_decode(unit_vectors, codebooks[dim])
            ):
                # Encode the dimension in the filter id to avoid collisions between codebooks.
                decoded[row] = (norm, filters + (dim << 44))
    return pa.array(
        decoded, pa.struct({"norm": pa.float64(), "filters": pa.list_(pa.int64())})
    )


def _assign_clusters(decoded: DataFrame, max_radius: float) -> DataFrame:
    """Add each row's cluster `head` (its own node if unclustered) and its `angle` to that head."""
    top_filters_hash = "xxhash64(array_sort(slice(filters, 1, 3)))"
    bucketed = decoded.select(
        "*", *named_columns(cell=f"IF(filters IS NULL, node, {top_filters_hash})")
    )
    # A pivot picked by hash most likely belongs to the largest group in its cell.
    pivots = bucketed.groupBy("cell").agg(
        *named_columns(
            rows="count(*)",
            pivot="min_by(struct(node, embedding, norm), struct(xxhash64(vec_id), node))",
        )
    )
    diffs = "zip_with(embedding, pivot.embedding, (own, other) -> own / norm - other / pivot.norm)"
    chord = f"sqrt(aggregate({diffs}, 0D, (total, gap) -> total + gap * gap))"
    in_radius = f"angle <= {sql_literal(max_radius)}"
    return (
        salted_join(
            bucketed, pivots.filter("rows > 1"), ["cell"], "left", spread_by="node"
        )
        .select("*", *named_columns(angle=f"2 * asin({chord} / 2)"))
        .select(
            "node",
            "vec_id",
            "embedding",
            "filters",
            *named_columns(
                head=f"IF({in_radius}, pivot.node, node)",
                angle=f"IF({in_radius}, angle, 0D)",
            ),
        )
    )


def _build_filter_tiles(clusters: DataFrame, tile_rows: int) -> DataFrame:
    """Explode heads by filter, splitting hot filters into blocks with one tile per block pair."""
    sketch = arrow_udf(sketch_vectors, "binary")("embedding").alias("sketch")
    sketched = clusters.filter("filters IS NOT NULL").select(
        "head", "radius", "filters", sketch
    )
    postings = sketched.selectExpr(
        "head", "radius", "sketch", "explode(filters) AS cap"
    )
    hot_filters = store(postings.groupBy("cap").count().filter(f"count > {tile_rows}"))
    num_blocks = f"coalesce(ceil(count / {tile_rows}), 1)"
    return (
        postings.join(hot_filters, "cap", "left")
        .select(
            "*",
            *named_columns(
                block=f"pmod(xxhash64(head), {num_blocks})",
                facing=f"explode(sequence(0L, {num_blocks} - 1))",
            ),
        )
        .select(
            "head",
            "radius",
            "sketch",
            *named_columns(
                tile="array(cap, least(block, facing), greatest(block, facing))",
                side="int(sign(block - facing))",
            ),
        )
    )


def _screen(tiles: DataFrame, cosine: float) -> DataFrame:
    """Return the `head`, `tile` and `side` of each cluster that may have a match in its tile."""
    max_angle = math.acos(cosine) + _ANGLE_TOLERANCE

    def screen_tile(tile: pa.Table) -> pa.Table:
        unit_vectors, errors = decode_sketches(tile["sketch"].to_pylist())
        slack = tile["radius"].to_numpy() + errors
        pairs, cosines = _pairs_within_angle(
            unit_vectors, tile["side"].to_numpy(), max_angle + 2 * slack.max()
        )
        may_match = np.arccos(cosines.clip(-1, 1)) <= max_angle + slack[pairs].sum(
            axis=0
        )
        return tile.select(["head", "tile", "side"]).take(
            np.unique(pairs[:, may_match])
        )

    return tiles.groupBy("tile").applyInArrow(
        screen_tile, "head long, tile array<long>, side int"
    )


def _with_vectors(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join candidates to the embeddings and cluster metadata needed for verification."""
    earlier = "filter(filters, other -> other < tile[0])"
    joined = candidates.join(clusters.drop("component_id"), "head")
    return joined.select("*", *named_columns(node="head", earlier=earlier)).drop(
        "filters"
    )


def _build_border_tiles(
    borderline: DataFrame, clusters: DataFrame, members: DataFrame, tile_rows: int
) -> DataFrame:
    """Build one tile per combination of member blocks for each borderline cluster pair."""
    block_counts = clusters.selectExpr("head", f"ceil(weight / {tile_rows}) AS blocks")
    directed_pairs = (
        borderline.selectExpr(
            "stack(2, head, partner, partner, head) AS (head, partner)"
        )
        .join(block_counts.toDF("partner", "partner_blocks"), "partner")
        .join(block_counts, "head")
    )
    head_key = "head, pmod(xxhash64(node), blocks)"
    partner_key = "partner, facing"
    return (
        salted_join(members, directed_pairs, ["head"], spread_by="node")
        .selectExpr("*", "explode(sequence(0L, partner_blocks - 1)) AS facing")
        .select(
            "node",
            "head",
            "embedding",
            *named_columns(
                weight="1L",
                radius="0D",
                tile=f"IF(head < partner, array({head_key}, {partner_key}), array({partner_key}, {head_key}))",
                side="IF(head < partner, -1, 1)",
                earlier="CAST(array() AS ARRAY<BIGINT>)",
            ),
        )
    )


def _verify_candidates(tiles: DataFrame, cosine: float) -> DataFrame:
    """Check exact cosine similarity in each `tile`: `side` -1 against side 1, or within side 0."""
    max_angle = math.acos(cosine)

    def verify_tile(tile: pa.Table) -> pa.Table:
        nodes, heads, weights, radii, sides = (
            tile[name].to_numpy()
            for name in ("node", "head", "weight", "radius", "side")
        )
        unit_vectors = normalize_rows(_to_matrix(tile["embedding"].combine_chunks()))
        pairs, cosines = _pairs_within_angle(
            unit_vectors, sides, max_angle + 2 * radii.max() + _ANGLE_TOLERANCE
        )
        is_first = (
            ~_shares_earlier_filter(tile["earlier"], pairs)
            if len(cosines)
            else np.zeros(0, bool)
        )
        slack = radii[pairs].sum(axis=0)
        is_match = cosines >= np.where(slack > 0, np.cos(max_angle - slack), cosine)
        may_match = (slack > 0) & (cosines >= np.cos(max_angle + slack))
        confirmed = pairs[:, is_first & is_match]
        borderline = pairs[:, is_first & ~is_match & may_match]
        matched, roots = local_components(*confirmed)
        match_counts = np.bincount(
            confirmed.ravel(), weights[confirmed[::-1].ravel()], len(tile)
        ).astype(np.int64)
        indices = np.r_[matched, borderline[0]]
        return pa.table(
            {
                "node": nodes[indices],
                "head": heads[indices],
                "partner": heads[np.r_[roots, borderline[1]]],
                "links": pa.array(
                    match_counts[indices], mask=np.arange(len(indices)) >= len(matched)
                ),
            }
        )

    return tiles.groupBy("tile").applyInArrow(verify_tile, _MATCH_SCHEMA)


def _pairs_within_angle(
    unit_vectors: np.ndarray, sides: np.ndarray, angle: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compare a tile's sides and return the unique index pairs within `angle` and their cosines."""
    left_indices = np.flatnonzero(sides <= 0)
    right_indices = np.flatnonzero(sides >= 0)
    cosines = unit_vectors[left_indices] @ unit_vectors[right_indices].T
    rows, columns = np.nonzero(
        cosines >= (math.cos(angle) if angle < math.pi else -math.inf)
    )
    pairs = np.stack([left_indices[rows], right_indices[columns]])
    is_canonical = (sides[pairs[0]] != 0) | (pairs[0] < pairs[1])
    return pairs[:, is_canonical], cosines[rows, columns][is_canonical]


def _shares_earlier_filter(earlier: pa.ChunkedArray, pairs: np.ndarray) -> np.ndarray:
    """Return a mask of the row pairs whose lists of earlier filters overlap."""
    rows, inverse = np.unique(pairs, return_inverse=True)
    filter_lists = earlier.take(rows).combine_chunks()
    _, filter_indices, counts = np.unique(
        filter_lists.flatten(), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    parents = pc.list_parent_indices(filter_lists).to_numpy()
    columns = np.cumsum(is_shared)[filter_indices] - 1
    incidence = np.zeros((len(rows), is_shared.sum()), np.float32)
    incidence[
        parents[is_shared[filter_indices]], columns[is_shared[filter_indices]]
    ] = 1
    return (incidence @ incidence.T)[tuple(inverse.reshape(2, -1))] > 0


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix, with NaN for null components."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    return values.reshape(len(embeddings), -1)
