"""Group near-duplicate pairs into connected components."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from callsheet.operators.graph import connected_components
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import store

_EDGE_BATCH_SIZE = 1_000_000


def propagate_component_min(
    df: DataFrame, key_col: str, value_col: str, edges: DataFrame
) -> DataFrame:
    """Replace each row's `value_col` with the minimum over its connected component.

    Args:
        df: One row per `key_col`, a long column. It is read twice, so it should be materialised.
        edges: Pairs of keys, in columns `node` and `other`.
    """
    # The second pass merges star graphs that different tasks built around the same nodes.
    star_edges = _sparsify_edges(
        _sparsify_edges(edges.select("node", "other")).repartition("node")
    )
    labels = connected_components(star_edges).withColumnRenamed("node", key_col)
    labelled = store(df.select(key_col, value_col).join(labels, key_col))
    component_mins = labelled.groupBy("component").agg(
        F.min(value_col).alias("_smallest")
    )
    min_by_key = salted_join(
        labelled.drop(value_col), component_mins, ["component"], spread_by=key_col
    )
    return (
        df.join(min_by_key.drop("component"), key_col, "left")
        .withColumn(value_col, coalesce("_smallest", value_col))
        .drop("_smallest")
    )


def local_components(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes in a batch of edges and the smallest node in each one's component."""
    nodes, inverse = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = inverse.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[roots]


def _sparsify_edges(edges: DataFrame) -> DataFrame:
    """Replace batches of edges with star graphs that preserve connectivity with far fewer edges.

    Sorting first makes the output deterministic across task retries.
    """
    return edges.sortWithinPartitions("node", "other").mapInArrow(
        _to_star_edges, "node long, other long"
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_star_batch(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(local_components(*endpoints)), names=["node", "other"]
        )

    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= _EDGE_BATCH_SIZE:
            yield build_star_batch(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield build_star_batch(buffer)
