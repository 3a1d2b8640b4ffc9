"""Tests for skew handling and distributed ordering operators against brute-force results."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from callsheet.operators.graph import connected_components, resolve_pointers
from callsheet.operators.markov import project_states
from callsheet.operators.ordering import (
    with_row_number,
    assign_range_slices,
    sort_with_lookup,
    with_rank_stats,
)
from callsheet.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    find_hot_keys_batch,
    salted_join,
)
from tests.builders import make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_at_scale")

SCHEMA = "id BIGINT, team STRING, x BIGINT, y BIGINT"


def skewed_rows(size, seed=0):
    """Generate rows with one hot team, many ties and nulls, and values beyond double precision."""
    rng = random.Random(seed)
    return [
        (
            row_id,
            rng.choice(["big"] * 6 + [None, "small"]),
            rng.choice([None, None, 0, 0, 0, rng.randrange(-20, 20)]),
            2**62 + rng.randrange(size),
        )
        for row_id in range(size)
    ]


def largest_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = make_df(spark, SCHEMA, skewed_rows(300))
    lookup_df = make_df(
        spark, "team STRING, label STRING", [("big", "a"), ("big", "b"), (None, "c")]
    )
    salted_df = salted_join(df, lookup_df, ["team"], how, spread_by="id")
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(
        df.join(lookup_df, "team", how)
    )


def test_salting_redistributes_only_the_hot_key(spark):
    df = make_df(
        spark, SCHEMA, [(n, "big" if n % 3 else f"team{n}") for n in range(900)]
    )
    counts_df = df.groupBy("team").count()
    assert len(find_hot_keys(df, "team").pieces) == 1
    assert largest_share(df.join(counts_df, "team")) > 0.6
    assert largest_share(salted_join(df, counts_df, ["team"], spread_by="id")) < 0.3


def test_batch_hot_key_detection_matches_per_column_detection(spark):
    df = make_df(spark, SCHEMA, skewed_rows(300))
    team_hot_keys, x_hot_keys = find_hot_keys_batch(df, ["team"], ["x"])
    assert team_hot_keys == find_hot_keys(df, "team")
    assert x_hot_keys == find_hot_keys_from_counts(
        df.groupBy("x").count(), "x", rows="count"
    )


def test_sort_with_lookup_matches_join_then_sort(spark):
    df = make_df(spark, SCHEMA, skewed_rows(400))
    lookup_df = make_df(
        spark, "team STRING, label STRING", [("big", "a"), ("absent", "b")]
    )
    expected_df = (
        df.join(lookup_df, "team", "left")
        .orderBy("team", "id")
        .select(*df.columns, "label")
    )
    assert (
        sort_with_lookup(df, ["team", "id"], lookup_df).collect()
        == expected_df.collect()
    )


def test_salted_join_rejects_unsupported_join_type(spark):
    df = make_df(spark, SCHEMA, [])
    with pytest.raises(ValueError, match="full join"):
        salted_join(df, df, ["team"], "full", spread_by="id")


def test_range_slices_split_skewed_group(spark):
    sliced_df = assign_range_slices(
        make_df(spark, SCHEMA, skewed_rows(800)), ["team", "id"]
    )
    assert max(size for _, size in sliced_df.groupBy("_slice").count().collect()) < 160


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("size", [0, 1, 400])
def test_row_numbers_match_window_function(spark, within, size):
    df = make_df(spark, SCHEMA, skewed_rows(size))
    partition_clause = "PARTITION BY team" if within else ""
    expected_df = df.selectExpr(
        "*", f"row_number() OVER ({partition_clause} ORDER BY x DESC, id) AS place"
    )
    assert collect_sorted_rows(
        with_row_number(df, [desc("x"), "id"], "place", within)
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("within", [[], ["team"]])
@pytest.mark.parametrize("size", [0, 1, 9, 400])
def test_rank_stats_match_brute_force(spark, within, size):
    rows = skewed_rows(size)

    def compute_expected_stats(row):
        peers = [peer for peer in rows if not within or peer[1] == row[1]]
        counts = []
        for col_index in (2, 3):
            non_null = [
                peer[col_index] for peer in peers if peer[col_index] is not None
            ]
            value = float("inf") if row[col_index] is None else row[col_index]
            counts += [
                sum(other < value for other in non_null),
                sum(other > value for other in non_null),
            ]
        return (row[0], len(peers), *counts)

    ranked_df = with_rank_stats(make_df(spark, SCHEMA, rows), "id", ["x", "y"], within)
    columns = ("id", "population", "x_below", "x_above", "y_below", "y_above")
    assert collect_sorted_rows(ranked_df, *columns) == list(
        map(compute_expected_stats, rows)
    )


def test_connected_components_of_long_path_star_and_cycle(spark):
    path = [(node, node + 1) for node in range(300)]
    star = [(leaf, 1000) for leaf in range(1001, 1100)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001), (2000, 2000)]
    edges_df = make_df(
        spark, "node BIGINT, other BIGINT", [*path, *star, *cycle, (3000, 3000)]
    )
    components = defaultdict(list)
    for node, component in collect_sorted_rows(connected_components(edges_df)):
        components[component].append(node)
    assert sorted(components.values()) == [
        [*range(301)],
        [*range(1000, 1100)],
        [2000, 2001, 2002],
    ]


def test_resolve_pointers_finds_terminal_nodes_and_detects_cycles(spark):
    pointers = {node: node + 1 for node in range(70)}
    pointers |= {leaf: 69 for leaf in range(100, 140)}
    pointers |= {200: 200, 300: 301, 301: 302, 302: 303, 303: 301}

    def traverse(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    resolved_df = resolve_pointers(
        make_df(spark, "node BIGINT, target BIGINT", list(pointers.items()))
    )
    assert collect_sorted_rows(resolved_df) == [
        (node, *traverse(node)) for node in sorted(pointers)
    ]


def test_project_states_applies_observed_transition_rates(spark):
    transitions_df = make_df(
        spark,
        "source STRING, target STRING, observed BIGINT, present BIGINT",
        [("a", "a", 3, 128), ("a", "b", 3, 0), ("b", "b", 0, 0)],
    )
    assert collect_sorted_rows(
        project_states(transitions_df, steps=7), "step", "state", "amount"
    ) == [
        (step, state, amount)
        for step in range(8)
        for state, amount in (("a", 128 / 2**step), ("b", 128 - 128 / 2**step))
    ]
