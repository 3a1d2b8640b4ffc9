"""Test that lookup-table scores are exact and hard negative mining matches brute force."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from callsheet.llm import queries
from callsheet.llm.bit_planes import PackedRows, pack_planes, unpack_planes
from callsheet.llm.hard_negatives import TilingConfig, mine_hard_negatives
from callsheet.sql_definitions import load_sql_definition
from tests.builders import collect_sorted_rows
from tests.comparison import assert_matches_sql

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>, label STRING"
INTERNAL_COLUMN_NAMES = (
    "serial planes is_anchor tile band bands score rank anchor anchor_id".split()
)

COMPONENTS = st.integers(-2, 2) | st.integers(-300, 300) | st.integers(-(2**27), 2**27)
INTEGER_VECTORS = st.lists(st.lists(COMPONENTS, max_size=20), min_size=1, max_size=6)

EDGE_CASE_VECTORS = [
    (300, None, "a"),
    (303, [1.0, 1.0], None),
    (None, [1.0] * 11, "a"),
    *((306, [1.0, invalid], "b") for invalid in (None, math.nan, math.inf, -math.inf)),
    (309, [], "a"),
    (312, [0.0] * 11, "b"),
    (315, [0.5, -0.0001], "c"),
    (318, [0.25] * 5_000, "a"),
    (321, [9_000.0, -9_000.0], "b"),
    (324, [1.0] * 11, "alone"),
    *[(327, [0.5] * 11, "a")] * 2,
    (-3, [0.5] * 11, "c"),
]


def dot(left, right):
    return sum(a * b for a, b in zip(left, right))


def reference_hard_negatives(
    rows, positives=5, negatives=5, margin=(Fraction(4, 5), 1)
):
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label, *(vector or ()))
        and all(map(math.isfinite, vector))
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if row[0] % 3 == 0
    ):
        ranked = sorted(
            (-dot(anchor, vector), vec_id, label)
            for vec_id, vector, label in valid_rows
        )
        positive_pool = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        negative_pool = [
            (vec_id, -score) for score, vec_id, label in ranked if label != anchor_label
        ]
        for positive_id, pos_score in positive_pool[:positives]:
            in_margin = [
                row
                for row in negative_pool
                if margin[0] * pos_score <= row[1] <= margin[1] * pos_score
            ]
            for rank, (negative_id, neg_score) in enumerate(in_margin[:negatives], 1):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, neg_score)
                )
    return sorted(triplets)


def run_mining(spark, rows, **options):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("x"))
    )
    return mine_hard_negatives(vectors_df, col("vec_id") % 3 == 0, **options)


@settings(database=None, deadline=None, max_examples=300)
@given(INTEGER_VECTORS, INTEGER_VECTORS)
def test_lookup_scores_equal_dot_product_for_any_bit_width_and_length(anchors, rows):
    packed_anchors, packed_rows = (
        [pack_planes(np.array(vector, np.int64)) for vector in side]
        for side in (anchors, rows)
    )
    scores = PackedRows(packed_rows).scores(list(map(unpack_planes, packed_anchors)))
    assert scores.tolist() == [[dot(anchor, row) for row in rows] for anchor in anchors]


def test_raises_when_score_might_overflow():
    large_vector = np.array([2**40, 1])
    with pytest.raises(OverflowError):
        PackedRows([pack_planes(large_vector)]).scores([large_vector])


@pytest.mark.parametrize(
    ("tiling", "options"),
    [
        (TilingConfig(), {}),
        (TilingConfig(anchors=20, rows=9), {}),
        (
            TilingConfig(rows=60),
            {"positives": 2, "negatives": 9, "margin": (Fraction(1, 3), 2)},
        ),
    ],
)
def test_mining_matches_brute_force_on_edge_cases_and_ties(
    spark, as_at_scale, tiling, options
):
    rng = random.Random(11)
    rows = [
        (
            i,
            [rng.choice([-0.51, 0.0, 0.25, 0.5]) for _ in range(11)],
            rng.choice("aaabc"),
        )
        for i in range(130)
    ]
    rows += [(i, rows[0][1], "abc"[i % 2]) for i in range(130, 200)] + EDGE_CASE_VECTORS
    expected = reference_hard_negatives(rows, **options)
    assert len(expected) > 1_000
    assert (
        collect_sorted_rows(run_mining(spark, rows, tiling=tiling, **options))
        == expected
    )


def test_mining_matches_brute_force_on_skewed_labels(spark, as_at_scale):
    rng = random.Random(12)
    labels = ["hot"] * 250 + [str(rng.randrange(90)) for _ in range(200)]
    rows = [
        (i, [rng.uniform(-1, 1) for _ in range(3)], label)
        for i, label in enumerate(labels)
    ]
    assert collect_sorted_rows(
        run_mining(spark, rows, tiling=TilingConfig(rows=100))
    ) == reference_hard_negatives(rows)


def test_query_matches_sql_and_avoids_cartesian_product(spark, data_root, plan_of):
    data_dir = str(data_root / "sf0.1")
    triplets_df = queries.hard_negatives(spark, data_dir)
    assert (
        "Cartesian" not in (plan := plan_of(triplets_df)) and "NestedLoop" not in plan
    )
    assert_matches_sql(triplets_df, load_sql_definition("hard_negatives"), data_dir)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], "a"), (2, [1.0], "b")]])
def test_input_without_anchors_returns_no_rows(spark, rows):
    assert run_mining(spark, rows).count() == 0
