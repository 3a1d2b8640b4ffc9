"""Test spherical cap filters and embedding deduplication against an all-pairs reference."""

from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from callsheet.llm import embedding_dedup
from callsheet.llm.cap_filters import design_filters, list_decode, normalize_rows
from callsheet.llm.components import local_components
from callsheet.llm.embedding_dedup import dedup_embeddings
from callsheet.llm.sketches import sketch_vectors, decode_sketches
from tests.builders import collect_sorted_rows
from tests.llm.corpora import compute_component_min_ids


def table(spark, ids, vectors, dtype=pa.float32()):
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(dtype)),
    }
    colliding_cols = {
        name: lit("own") for name in ("node", "head", "norm", "filters", "kept")
    }
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(3)
        .withColumns(colliding_cols)
    )


def make_vectors_at_cosine(rng, vectors, cosines):
    """For each unit vector, generate another with exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.broadcast_to(cosines, len(vectors))[:, None]
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def reference_embedding_dedup(vectors):
    normalized = normalize_rows(vectors)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    return adjacency.sum(axis=1), compute_component_min_ids(
        list(range(len(normalized))), np.argwhere(adjacency)
    )


def test_list_decode_finds_all_directions_above_threshold():
    filters = design_filters(24, 0.002, cosine=0.9, recall=0.95, seed=0)
    vectors = normalize_rows(np.random.default_rng(0).normal(size=(200, 24)))
    for vector, filter_ids in zip(vectors, list_decode(vectors, filters)):
        dot_products = reduce(np.add.outer, filters.codewords @ vector).ravel()
        expected_count = max((dot_products >= filters.height).sum(), filters.least)
        assert (
            filter_ids.tolist() == np.argsort(-dot_products)[:expected_count].tolist()
        )


@pytest.mark.parametrize("cap_share", [1e-2, 1e-6])
def test_recall_at_threshold_holds_for_wide_and_narrow_caps(cap_share):
    rng = np.random.default_rng(1)
    filters = design_filters(64, cap_share, cosine=0.9, recall=0.99, seed=0)
    vectors = normalize_rows(rng.exponential(size=(1000, 64)) ** 3)
    filter_ids = (
        list_decode(side, filters)
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.9))
    )
    assert (
        np.mean([bool(set(left) & set(right)) for left, right in zip(*filter_ids)])
        > 0.97
    )


def test_links_nearly_all_pairs_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.normal(size=(1000, 64)))
    neighbours = make_vectors_at_cosine(
        rng, originals, np.resize([0.8999, 0.9001, 0.92, 0.97], 1000)
    )
    vectors = (
        np.vstack([originals, neighbours]) * rng.uniform(0.1, 9, (2000, 1))
    ).astype(np.float32)
    degrees = np.array(
        collect_sorted_rows(dedup_embeddings(table(spark, range(2000), list(vectors))))
    )[:, 1]
    expected_degrees, _ = reference_embedding_dedup(vectors)
    assert (degrees <= expected_degrees).all()
    assert degrees.sum() >= 0.98 * expected_degrees.sum()


@pytest.mark.parametrize("dimension", [1, 2, 64, 768, 70_000])
def test_sketch_angular_error_is_within_bound(dimension):
    rng = np.random.default_rng(5)
    # One large component sets the scale, so all the others incur the maximum quantization error.
    worst_case = np.r_[127, np.full(dimension - 1, 0.4999)]
    vectors = np.vstack(
        [rng.normal(size=(20, dimension)) ** 3, worst_case, 1e300 * worst_case]
    )
    sketches = sketch_vectors(pa.array(list(vectors))).to_pylist()
    decoded, error_bounds = decode_sketches(sketches)
    assert {len(sketch) for sketch in sketches} == {dimension}
    assert (
        np.arccos((decoded * normalize_rows(vectors)).sum(axis=1).clip(max=1))
        <= error_bounds
    ).all()


def test_screening_fetches_few_vectors_without_losing_matches(spark, monkeypatch):
    rng = np.random.default_rng(6)
    singletons, originals = (
        normalize_rows(rng.normal(size=(count, 64))) for count in (1000, 100)
    )
    vectors = np.vstack(
        [singletons, originals, make_vectors_at_cosine(rng, originals, 0.900001)]
    ).astype(np.float32)
    vectors_df = table(spark, range(len(vectors)), list(vectors))
    original_screen = embedding_dedup._screen
    fetched_fractions = []

    def bypass_screening(tiles, cosine):
        fetched_fractions.append(original_screen(tiles, cosine).count() / tiles.count())
        return tiles.select("head", "tile", "side")

    screened_rows = collect_sorted_rows(dedup_embeddings(vectors_df))
    monkeypatch.setattr(embedding_dedup, "_screen", bypass_screening)
    assert screened_rows == collect_sorted_rows(dedup_embeddings(vectors_df))
    assert sum(row[1] for row in screened_rows) >= 194
    assert fetched_fractions[0] < 0.1


def test_counts_are_exact_for_large_tight_loose_and_borderline_clusters(
    spark, as_at_scale
):
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.normal(size=(2, 32)))
    neighbours = make_vectors_at_cosine(rng, centres[[0, 0]], [0.9, 0.97])
    clusters = [
        (centres[0], 150, 0.9998),
        (centres[0], 60, 1.0),
        (centres[1], 80, 0.98),
    ]
    clusters += [(neighbours[0], 50, 0.9998), (neighbours[1], 30, 0.9998)]
    vectors = np.vstack(
        [
            make_vectors_at_cosine(rng, np.tile(centre, (size, 1)), cosine)
            for centre, size, cosine in clusters
        ]
    ).astype(np.float32)
    vectors_df = table(spark, range(len(vectors)), list(vectors))
    degrees, components = reference_embedding_dedup(vectors)
    assert len(set(degrees[:150])) > 10
    assert collect_sorted_rows(
        dedup_embeddings(vectors_df, recall=0.999, tile_rows=40)
    ) == [
        (i, degrees[i], component, i == component)
        for i, component in enumerate(components)
    ]


def test_invalid_vectors_match_nothing_and_null_or_duplicate_ids_are_handled(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1e300, 1e300]),
            (21, [1e-300, 1e-300]),
            (None, [1.0, 1.2]),
            (None, [-1.0, 1.0]),
        ],
        *[(22, [1.0, 1.0, 0.0]), (23, [5.0]), (23, [5.0]), (24, [-5.0])],
    ]
    assert collect_sorted_rows(
        dedup_embeddings(table(spark, *zip(*rows), pa.float64()))
    ) == [
        *((i, 0, i, True) for i in range(12)),
        *[(20, 2, 20, True), (21, 2, 20, False), (22, 0, 22, True)],
        *[(23, 1, 23, True), (23, 1, 23, True), (24, 0, 24, True)],
        *[(None, 0, None, False), (None, 2, 20, False)],
    ]


def test_local_components_match_reference():
    edges = np.random.default_rng(4).integers(300, size=(200, 2))
    nodes, roots = local_components(*edges.T)
    expected = compute_component_min_ids(list(range(300)), edges)
    assert roots.tolist() == [expected[node] for node in nodes]


def test_empty_input_returns_no_rows(spark):
    assert dedup_embeddings(table(spark, [], [])).count() == 0
