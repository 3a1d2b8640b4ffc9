"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
Most joins here have an aggregate on one side, such as one row per publisher, so hot keys are
salted explicitly. The choice of hot keys affects only how work is distributed, never the result.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from callsheet.session import estimate_size_bytes, get_shuffle_partitions
from callsheet.sources.scratch import store_bucketed

# A key with more rows than this is split into salt buckets of about this size.
ROWS_PER_SALT_SETTING = "spark.callsheet.hotKeyRows"
DEFAULT_ROWS_PER_SALT = 25_000

# Any key outside the top 1,000 holds under 0.1% of the rows and is joined without salting.
MAX_HOT_KEYS = 1_000

_SAMPLES_PER_SALT = 50
_BYTES_PER_ROW = 100


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets for each hot key, indexed by key hash."""

    columns: tuple[str, ...]
    pieces: Mapping[int, int]

    @property
    def salt(self) -> tuple[str, ...]:
        """Salt columns to append to the join key; empty if there are no hot keys."""
        return ("_salt",) if self.pieces else ()

    @property
    def is_hot(self) -> str:
        """SQL predicate that is true for rows with a hot key."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.pieces)
        return (
            f"xxhash64({', '.join(self.columns)}) IN ({hashes})" if hashes else "false"
        )

    @property
    def piece_count(self) -> str:
        """SQL expression for the number of salt buckets for a row's key."""
        hash_expr = f"xxhash64({', '.join(self.columns)})"
        map_entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.pieces.items()
        )
        return f"IF({self.is_hot}, element_at(map({map_entries}), {hash_expr}), 1)"


class BucketedDataset:
    """A dataset shuffled once and bucketed by key, for repeated aggregations and joins on that key.

    Args:
        hot: Hot values of the single-column bucket key. Their rows are not co-located.
        spread_by: A column of the same type as the key, used to bucket hot-key rows instead.
    """

    def __init__(self, rows: DataFrame, hot: HotKeys, spread_by: str) -> None:
        (self._key,), self._hot = hot.columns, hot
        bucket_expr = f"IF({hot.is_hot}, {spread_by}, {self._key}) AS _place"
        self._stored = store_bucketed(rows.selectExpr("*", bucket_expr), "_place")

    def parts(
        self, extra_hot_keys: HotKeys | None = None
    ) -> list[tuple[DataFrame, HotKeys]]:
        """Split the dataset into non-skewed rows, which need no shuffle, and hot-key rows, if any.

        Each part is returned with its hot keys, and no key appears in both.
        """
        columns = self._hot.columns
        hot = HotKeys(
            columns, {**self._hot.pieces, **(extra_hot_keys or self._hot).pieces}
        )
        non_skewed = self._stored.filter(f"NOT ({hot.is_hot})").drop(self._key)
        parts = [
            (non_skewed.withColumnRenamed("_place", self._key), HotKeys(columns, {}))
        ]
        if hot.pieces:
            parts.append((self._stored.filter(hot.is_hot).drop("_place"), hot))
        return parts


def find_hot_keys(rows: DataFrame, *columns: str) -> HotKeys:
    """Estimate which values of `columns`, including null, have too many rows for one task."""
    return find_hot_keys_batch(rows, columns)[0]


def find_hot_keys_batch(rows: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """Run `find_hot_keys` for several keys, each a list of columns, in a single scan."""
    rows_per_salt = _get_rows_per_salt(rows)
    if estimate_size_bytes(rows) < rows_per_salt * _BYTES_PER_ROW:
        return [HotKeys(tuple(key), {}) for key in keys]
    samples_per_salt = min(_SAMPLES_PER_SALT, rows_per_salt)
    hashes = ", ".join(f"xxhash64({', '.join(key)})" for key in keys)
    sample_counts = (
        rows.sample(samples_per_salt / rows_per_salt, seed=0)
        .selectExpr(f"posexplode(array({hashes})) AS (key_number, key_hash)")
        .groupBy("key_number", "key_hash")
        .count()
    )
    return _collect_hot_keys(
        sample_counts.selectExpr("*", f"count / {samples_per_salt} AS pieces"), keys
    )


def find_hot_keys_from_counts(summary: DataFrame, column: str, rows: str) -> HotKeys:
    """Find hot keys in a table with one row per key, using `rows` as the row count expression."""
    salt_count_expr = f"({rows}) / {_get_rows_per_salt(summary)} AS pieces"
    key_sizes = summary.selectExpr(
        "0 AS key_number", f"xxhash64({column}) AS key_hash", salt_count_expr
    )
    return _collect_hot_keys(key_sizes, [[column]])[0]


def transform_by_key(
    rows: DataFrame,
    key: Sequence[str],
    hot: HotKeys,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` with one shuffle for all its groupings and windows, which must include `key`.

    Hot-key rows are not repartitioned. They pass through `transform` separately, so that its
    first aggregation combines them map-side.

    Args:
        hot: Hot keys over a subset of the `key` columns.
    """
    non_skewed = transform(rows.filter(f"NOT ({hot.is_hot})").repartition(*key))
    if not hot.pieces:
        return non_skewed
    # Spark may plan a join on the partitioning that both sides of a union share, and then fail
    # because the union did not preserve it. Coalescing hides that partitioning without a shuffle.
    skewed = transform(rows.filter(hot.is_hot)).coalesce(
        max(get_shuffle_partitions(rows), 2)
    )
    return non_skewed.unionByName(skewed)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to `lookup`, salting the hot keys of `rows` to distribute them across tasks.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        spread_by: A column of `rows` that varies within a key. Salts come from its hash, so
            partitioning is deterministic across task retries.
        hot: Precomputed hot keys over a subset of the `on` columns. Pass them when `rows` is
            expensive to compute twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the lookup's unmatched rows")
    hot = hot or find_hot_keys(rows, *on)
    salted = with_salt(rows, hot, spread_by)
    replicated_lookup = explode_salts(lookup, hot)
    return salted.join(replicated_lookup, [*on, *hot.salt], how).drop(*hot.salt)


def with_salt(rows: DataFrame, hot: HotKeys, spread_by: str) -> DataFrame:
    """Assign each row to one of its key's salt buckets by hashing `spread_by`."""
    if not hot.pieces:
        return rows
    return rows.selectExpr(
        "*", f"int(pmod(xxhash64({spread_by}), {hot.piece_count})) AS _salt"
    )


def explode_salts(rows: DataFrame, hot: HotKeys) -> DataFrame:
    """Replicate each row once per salt bucket of its key."""
    if not hot.pieces:
        return rows
    return rows.selectExpr("*", f"explode(sequence(0, {hot.piece_count} - 1)) AS _salt")


def _collect_hot_keys(
    key_sizes: DataFrame, keys: Sequence[Sequence[str]]
) -> list[HotKeys]:
    # Allow several salt buckets per partition to even out hash partitioning collisions.
    max_salts = 4 * get_shuffle_partitions(key_sizes)
    largest_keys = key_sizes.filter("pieces > 1").orderBy("pieces", ascending=False)
    salt_counts = [{} for _ in keys]
    for row in largest_keys.take(MAX_HOT_KEYS * len(keys)):
        salt_counts[row.key_number][row.key_hash] = min(
            math.ceil(row.pieces), max_salts
        )
    return [HotKeys(tuple(key), counts) for key, counts in zip(keys, salt_counts)]


def _get_rows_per_salt(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
