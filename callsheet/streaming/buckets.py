"""Hash-partition a job's table so that micro-batch key lookups can prune most of it."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from callsheet.functions.expressions import sql_literals
from callsheet.sources.files import Notes

BUCKET_BYTES = 2**26
MIN_BUCKETS, MAX_BUCKETS = 8, 2**13

# Above this many keys, few row groups can be skipped, so the predicate filters on buckets only.
MAX_NAMED_KEYS = 1_000


class HashBucketing:
    """Derive a `bucket` partition column from the hash of a string key.

    The bucket count is computed from the expected size on first use and persisted in the folder,
    because it must not change once rows have been written.
    """

    def __init__(
        self, spark: SparkSession, folder: str, key: str, expected_bytes: int
    ) -> None:
        metadata_log = Notes(spark, f"{folder}/buckets")
        if not metadata_log.latest():
            target_buckets = math.ceil(expected_bytes / BUCKET_BYTES)
            metadata_log.add(
                {"count": min(max(target_buckets, MIN_BUCKETS), MAX_BUCKETS)}
            )
        self.key = key
        self.count = metadata_log.latest()["count"]

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add the `bucket` column."""
        return rows.selectExpr(
            "*", f"int(pmod(xxhash64({self.key}), {self.count})) AS bucket"
        )

    def may_hold(self, lookup_df: DataFrame) -> Column:
        """Build a predicate matching every row with a key in `lookup_df`, and possibly others.

        The bucket filter prunes partitions. Files are sorted by key, so the key filter skips row
        groups.
        """
        keys_df = self.assign(lookup_df.select(self.key).distinct())
        filter_rows = keys_df.take(MAX_NAMED_KEYS + 1)
        if len(filter_rows) > MAX_NAMED_KEYS:
            filter_rows = keys_df.select("bucket").distinct().collect()
        if not filter_rows:
            return lit(False)
        column_values = zip(filter_rows[0].asDict(), zip(*filter_rows))
        predicates = (
            f"{column} IN ({sql_literals(sorted(set(values)))})"
            for column, values in column_values
        )
        return expr(" AND ".join(predicates))
