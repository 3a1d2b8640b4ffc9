"""Merkle manifests: one root hash that commits to a dataset, and an inclusion proof for each row.

Rows are grouped, for example by language. Each group has its own tree, and the group roots are the
leaves of a top-level tree. A tree is split into partitions of one complete subtree each, which
obtain the upper levels of their proofs through a butterfly exchange. In each round, partitions
whose indices differ in a single base-`fanout` digit exchange their current ancestor hashes. Each
computes the parent hash locally and records the other hashes as siblings. After the last round,
every partition has the root and its proof, so there is no top-down pass and no task has to load a
whole group.

A node is the lowercase hex SHA-256 of its children's concatenated hex digests. A trailing node with
fewer children, even one, is hashed the same way. The root of a single-leaf tree is the leaf itself.
"""

import hashlib
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.pandas.types import from_arrow_type

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.ordering import with_row_number
from callsheet.operators.skew import salted_join
from callsheet.sources.scratch import scratch_scope, store

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# One level of a proof: the concatenated sibling digests to the left and to the right of the path.
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})
_PROOF_TYPE = from_arrow_type(pa.list_(_PROOF_STEP_TYPE))


class TreeShape(NamedTuple):
    """Tree fanout and approximate number of leaves per task. Only the fanout affects the output."""

    fanout: int = 2
    partition_leaves: int = 4_096

    def levels_above(self, num_nodes: int) -> int:
        """Return the number of levels needed to reduce `num_nodes` nodes to a single root."""
        return next(levels for levels in range(64) if self.fanout**levels >= num_nodes)

    @property
    def local_levels(self) -> int:
        """The height of a partition's subtree."""
        return max(1, self.levels_above(self.partition_leaves + 1) - 1)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    shape: TreeShape = TreeShape(),
) -> DataFrame:
    """Return each row's `doc_id`, `group`, in-group `position`, `leaf`, `proof`, `subroot` and `root`.

    A leaf hashes the fields in order, encoding null as `-` and other values as
    `<UTF-8 byte length>:<text>`, so null and empty values differ. Leaves are sorted by `doc_id`,
    nulls first, with ties broken by leaf hash. Groups are also sorted nulls first, with strings in
    byte order. A proof lists the siblings at each level, through the group's `subroot` to the `root`.

    Duplicate rows get separate leaves, and empty input yields empty output. Other columns are
    ignored and may have any name. Texts are hashed during the scan and never shuffled; each needs
    about three times its size in memory.
    """
    leaves = _build_row_leaves(docs, fields, group_by, shape)
    partitions = _butterfly_reduce(leaves, shape)
    group_leaves = _build_group_leaves(partitions, shape)
    group_proofs = _with_proofs(
        group_leaves, _butterfly_reduce(group_leaves, shape), shape
    ).selectExpr("subtree AS tree", "proof AS crown_proof", "node AS root")
    partition_proofs = salted_join(
        partitions, store(group_proofs), ["tree"], spread_by="part"
    ).selectExpr(
        "tree", "part", "proof || crown_proof AS proof", "node AS subroot", "root"
    )
    leaf_proofs = _with_proofs(leaves.drop("serial"), partition_proofs, shape)
    return leaf_proofs.select(
        "doc_id", "tree.group", "position", "leaf", "proof", "subroot", "root"
    )


def dataset_root(
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    group_by: str = "lang",
    shape: TreeShape = TreeShape(),
) -> str | None:
    """Return the same root as `build_manifest` without building row proofs, or None for empty input.

    Proofs show inclusion but not completeness. Comparing roots checks both: the root also changes
    if a row is removed along with its manifest entry, or one copy of a duplicate row is dropped.
    """
    with scratch_scope(docs.sparkSession):
        partitions = _butterfly_reduce(
            _build_row_leaves(docs, fields, group_by, shape), shape
        )
        root_row = (
            _butterfly_reduce(_build_group_leaves(partitions, shape), shape)
            .select("node")
            .first()
        )
    return root_row.node if root_row else None


def verify_manifest(
    manifest: DataFrame,
    docs: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    trusted_root: str | None = None,
) -> DataFrame:
    """Verify a dataset against a stored manifest by recomputing the root from each leaf and proof.

    Adds to each entry the matching row's current hash (`found_leaf`), the root recomputed from it
    (`folded_root`), whether that equals the expected root (`verified`), and a `status`: `intact`,
    `altered` (same id, different content) or `missing`. Each distinct row that matches no entry is
    appended as `unlisted`. Identical rows are interchangeable, and a row with a null id is never
    `altered`. Only differences are joined to the proofs, so a small diff avoids shuffling them.

    Args:
        trusted_root: The root announced by the publisher. If omitted, each entry is checked against
            its own `root` column, which anyone with write access to the manifest can tamper with.
    """
    expected_root = (
        "root" if trusted_root is None else sql_literal(trusted_root.lower())
    )
    expected_leaves = manifest.selectExpr("doc_id", "leaf", "true AS is_listed")
    actual_leaves = docs.select(
        "doc_id", *named_columns(leaf=leaf_digest(fields), is_listed="false")
    )
    differences = store(
        expected_leaves.unionByName(actual_leaves)
        .groupBy("doc_id", "leaf")
        .agg(
            *named_columns(
                is_lost="bool_and(is_listed)", is_new="NOT bool_or(is_listed)"
            )
        )
        .where("is_lost OR is_new")
    )
    added = differences.where("is_new").selectExpr("doc_id", "leaf AS found_leaf")
    replacements = added.groupBy("doc_id").agg(
        *named_columns(found_leaf="min(found_leaf)")
    )
    removed = differences.where("is_lost").drop("is_new")
    removed = store(
        salted_join(removed, replacements, ["doc_id"], "left", spread_by="leaf").drop(
            "doc_id"
        )
    )

    status = "IF(is_lost, IF(found_leaf IS NULL, 'missing', 'altered'), 'intact')"
    entries = salted_join(
        manifest, removed, ["leaf"], "left", spread_by="position"
    ).select(
        *manifest.columns,
        *named_columns(status=status, found_leaf="IF(is_lost, found_leaf, leaf)"),
    )
    unlisted = added.join(
        removed.select("found_leaf").distinct(), "found_leaf", "left_anti"
    )
    return (
        entries.unionByName(unlisted.withColumn("status", lit("unlisted")), True)
        .select("*", *named_columns(folded_root=root_from_proof("found_leaf", "proof")))
        .select(
            "*", *named_columns(verified=f"(folded_root = {expected_root}) IS TRUE")
        )
    )


def leaf_digest(fields: Sequence[str]) -> str:
    """Return a SQL expression for a row's leaf hash. Length prefixes disambiguate field boundaries."""
    string_exprs = (f"string(`{field}`)" for field in fields)
    encoded_fields = (
        f"ifnull(octet_length({expr}) || ':', '-'), ifnull({expr}, '')"
        for expr in string_exprs
    )
    return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def root_from_proof(leaf: str, proof: str) -> str:
    """Return a SQL expression that recomputes the root from a leaf and its proof."""
    parent = "sha2(step.before || node || step.after, 256)"
    return f"aggregate({proof}, {leaf}, (node, step) -> {parent})"


def proof_digest(proof: str) -> str:
    """Return a SQL expression that hashes all of a proof's siblings, in leaf-to-root order."""
    return f"sha2(array_join(transform({proof}, step -> step.before || step.after), ''), 256)"


def _build_row_leaves(
    docs: DataFrame, fields: Sequence[str], group_by: str, shape: TreeShape
) -> DataFrame:
    """Hash each row into a leaf and assign its position in its group's tree."""
    if shape.fanout < 2:
        raise ValueError("the fanout must be at least 2")
    tree_key = struct(col(group_by).alias("group")).alias("tree")
    leaf_columns = named_columns(
        leaf=leaf_digest(fields), serial="monotonically_increasing_id()"
    )
    return _assign_leaf_positions(
        store(docs.select("doc_id", tree_key, *leaf_columns)),
        ["doc_id", "leaf", "serial"],
        shape,
    )


def _build_group_leaves(partitions: DataFrame, shape: TreeShape) -> DataFrame:
    """Turn each group root into a leaf and assign its position in the top-level tree."""
    subroots = partitions.where("part = 0").select(
        *named_columns(subtree="tree", leaf="node", tree="0")
    )
    return _assign_leaf_positions(subroots, ["subtree"], shape)


def _assign_leaf_positions(
    leaves: DataFrame, order_by: Sequence[str], shape: TreeShape
) -> DataFrame:
    """Add each leaf's `position` in its `tree` and its partition index (`part`)."""
    numbered = with_row_number(leaves, order_by, "place", ["tree"])
    partition_expr = f"(place - 1) DIV {shape.fanout**shape.local_levels}"
    return numbered.select(
        *leaves.columns, *named_columns(position="place - 1", part=partition_expr)
    )


def _butterfly_reduce(leaves: DataFrame, shape: TreeShape) -> DataFrame:
    """Return the tree root (`node`) and the subtree root's `proof` for each `tree` and `part`.

    Each tree's partition count is padded to a power of the fanout, so every exchange partner exists.
    Padding partitions start with a null node but receive ancestor hashes like any other.
    """

    def compute_subtree_root(partition: pa.Table) -> pa.Table:
        root_level = _build_subtree(partition.sort_by("position"), shape)[-1]
        return (
            partition.select(["tree", "part"])
            .slice(0, 1)
            .append_column("node", pa.array(root_level))
        )

    grouped_leaves = leaves.select("tree", "part", "position", "leaf").groupBy(
        "tree", "part"
    )
    schema = leaves.selectExpr("tree", "part", "leaf AS node").schema
    subtree_roots = store(grouped_leaves.applyInArrow(compute_subtree_root, schema))
    partition_counts = subtree_roots.groupBy("tree").agg(
        *named_columns(parts="count(*)")
    )
    (max_partitions,) = partition_counts.selectExpr("coalesce(max(parts), 0)").first()
    strides = [
        shape.fanout**level for level in range(shape.levels_above(max_partitions))
    ]

    widths = ", ".join(
        f"IF(parts > {stride}L, {stride * shape.fanout}L, 1L)" for stride in strides
    )
    padding_expr = f"explode(sequence(part, array_max(array(1L, {widths or '1L'})) - 1, parts)) AS seat"
    state = (
        salted_join(subtree_roots, partition_counts, ["tree"], spread_by="part")
        .selectExpr("*", padding_expr)
        .selectExpr(
            "tree", "parts", "seat AS part", "IF(seat < parts, node, NULL) AS node"
        )
        .withColumn("proof", array().cast(_PROOF_TYPE))
    )
    for stride in strides:
        state = _exchange_round(state, stride, shape.fanout)
    return store(state.where("part < parts").drop("parts"))


def _exchange_round(state: DataFrame, stride: int, fanout: int) -> DataFrame:
    """Run one exchange round among partitions `stride` apart. Fully reduced trees are unchanged."""
    digit = f"(part DIV {stride}L % {fanout})"
    window_spec = (
        f"PARTITION BY tree, part - {digit} * {stride}L ORDER BY part ROWS BETWEEN"
    )
    before, after = (
        f"array_join(collect_list(node) OVER ({window_spec} {frame}), '')"
        for frame in (
            "UNBOUNDED PRECEDING AND 1 PRECEDING",
            "1 FOLLOWING AND UNBOUNDED FOLLOWING",
        )
    )
    parent = "sha2(nullif(concat_ws('', before, node, after), ''), 256)"
    return state.select("*", *named_columns(before=before, after=after)).select(
        "tree",
        "parts",
        "part",
        *named_columns(
            node=f"IF(parts > {stride}L, {parent}, node)",
            proof=f"IF(parts > {stride}L, proof || array(struct(before, after)), proof)",
        ),
    )


def _with_proofs(
    leaves: DataFrame, partitions: DataFrame, shape: TreeShape
) -> DataFrame:
    """Add each partition's columns to its leaves, prepending each leaf's local steps to `proof`."""
    shared_columns = partitions.drop("tree", "part", "proof").columns

    def build_proofs(partition: pa.Table, metadata: pa.Table) -> pa.Table:
        partition, (metadata,) = partition.sort_by("position"), metadata.to_pylist()
        steps, step_indices, leaf_indices = [], [], np.arange(len(partition))
        for level, nodes in enumerate(_build_subtree(partition, shape)[:-1]):
            step_indices.append(len(steps) + leaf_indices // shape.fanout**level)
            steps += [
                {"before": "".join(siblings[:i]), "after": "".join(siblings[i + 1 :])}
                for siblings in batched(nodes, shape.fanout)
                for i in range(len(siblings))
            ]
        step_indices += [
            np.full(len(partition), len(steps) + i)
            for i in range(len(metadata["proof"]))
        ]
        flat_steps = pa.array(steps + metadata["proof"], _PROOF_STEP_TYPE).take(
            np.array(step_indices, np.int64).T.ravel()
        )
        offsets = pa.array(
            len(step_indices) * np.arange(len(partition) + 1), pa.int32()
        )
        partition = partition.append_column(
            "proof", pa.ListArray.from_arrays(offsets, flat_steps)
        )
        for name in shared_columns:
            partition = partition.append_column(
                name, pa.repeat(metadata[name], len(partition))
            )
        return partition

    added_columns = {
        "proof": lit(None).cast(_PROOF_TYPE),
        **dict.fromkeys(shared_columns, F.expr("string(NULL)")),
    }
    cogrouped = leaves.groupBy("tree", "part").cogroup(
        partitions.groupBy("tree", "part")
    )
    return cogrouped.applyInArrow(
        build_proofs, leaves.withColumns(added_columns).schema
    )


def _build_subtree(partition: pa.Table, shape: TreeShape) -> list[list[str]]:
    """Build the levels of a partition's subtree, from its sorted leaves up to its root.

    A partially filled first partition is the entire tree. Later partitions always have full height.
    """
    levels = [partition["leaf"].to_pylist()]
    is_first = partition["part"][0].as_py() == 0
    for _ in range(
        shape.levels_above(len(partition)) if is_first else shape.local_levels
    ):
        sibling_groups = batched(levels[-1], shape.fanout)
        levels.append(
            [
                hashlib.sha256("".join(siblings).encode()).hexdigest()
                for siblings in sibling_groups
            ]
        )
    return levels
