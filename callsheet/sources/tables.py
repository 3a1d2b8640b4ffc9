"""Tables stored as versioned Parquet directories.

Each write goes to a new directory and is committed only once its `_SUCCESS` marker exists. A job
can therefore read a table while overwriting it, and an interrupted write leaves the previous data
intact. This module never deletes data: `superseded` lists what a retention policy may expire. Each
table has one writer at a time.
"""

import math
import re
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from copy import copy
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from callsheet.functions.expressions import named_columns
from callsheet.sources.csv_files import CSV_WRITE_OPTIONS, read_records
from callsheet.sources.files import Location, escape_glob
from callsheet.sources.scratch import PARQUET_CODEC

_VERSION_NAME_PATTERN = r"v(\d+)-(?:(full)|part|fold(\d+))-[0-9a-f]+"
_FULL_WRITE_LEVEL = math.inf

# Pages fit several multi-megabyte values, so a repeated value is dictionary-encoded once per row
# group. Frequent size checks stop the writer from buffering too many such rows.
_PARQUET_OPTIONS = {
    "compression": PARQUET_CODEC,
    "parquet.page.size": 2**25,
    "parquet.dictionary.page.size": 2**24,
    "parquet.page.size.row.check.min": 2,
    "parquet.page.size.row.check.max": 100,
}


class _TableVersion(NamedTuple):
    """One write. Appends are level 0; others supersede the lower-level writes just before them."""

    version: int
    level: float
    name: str

    @classmethod
    def called(cls, name: str) -> Self:
        version, is_full, level = re.fullmatch(_VERSION_NAME_PATTERN, name).groups()
        return cls(
            int(version), _FULL_WRITE_LEVEL if is_full else int(level or 0), name
        )


class Partitioning(NamedTuple):
    """A table layout that enables partition pruning and row group skipping on `read()`.

    The partition `column` must be last in `schema`. The schema is explicit because an empty write
    produces no file to infer it from.
    """

    column: str
    sort_by: str
    schema: StructType


class StoredTable:
    """A versioned table that supports full overwrites and appends.

    Attributes:
        fold_size: The number of same-level writes that are compacted into one write at the next
            level. Reads stay cheap, each row is rewritten only a logarithmic number of times, and
            full writes are never compacted.
    """

    fold_size = 16

    def __init__(
        self, spark: SparkSession, path: str, partitioning: Partitioning | None = None
    ) -> None:
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self._pinned: set[str] | None = None
        self._schemas: dict[str, StructType] = {}
        self._guard: Callable[[], None] | None = None

    def guarded_by(self, guard: Callable[[], None] | None) -> Self:
        """Return a copy with a pre-commit check, to fence a writer that loses ownership mid-write.

        `guard` is called after the files are written but before the commit, and may raise to abort.
        """
        guarded_table = copy(self)
        guarded_table._guard = guard
        return guarded_table

    def pin(self, snapshot: Collection[str]) -> Self:
        """Restrict reads to the given snapshot plus later writes made through this instance."""
        self._pinned = set(snapshot)
        return self

    def snapshot(self) -> list[str]:
        """Return the names of the immutable writes that currently make up the table."""
        return [write.name for write in self._live_writes()]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_writes())

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((write.version for write in self._live_writes()), default=-1)

    def folders(self) -> list[str]:
        """Return the directories of the current snapshot."""
        return [f"{self.path}/{name}" for name in self.snapshot()]

    def superseded(self) -> list[str]:
        """Return the directories superseded by later writes."""
        live_writes = self._live_writes()
        version = self.version()
        older_writes = (write for write in self._listed() if write.version < version)
        return [
            f"{self.path}/{write.name}"
            for write in older_writes
            if write not in live_writes
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the result."""
        if not (writes := self._live_writes()):
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self._combine(writes)

    def lacking(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of `df` whose keys are not yet in the table. Reads `df` twice.

        The table is first semi-joined to `df`. If `df` is small and file-backed, Spark knows its
        size and scans the table without shuffling it.
        """
        if not self.exists():
            return df
        existing_keys_df = (
            self.read().select(*keys).distinct().join(df, list(keys), "left_semi")
        )
        return df.join(existing_keys_df, list(keys), "left_anti").select(*df.columns)

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        return self._load([self._write(df, self._next_version(), _FULL_WRITE_LEVEL)])

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append `df` and return the appended rows read back from storage.

        Pass `version` to make retries idempotent, for example in a restarted stream. A version
        that is already committed is returned instead of being written again.
        """
        for write in self._visible():
            if (write.version, write.level) == (version, 0) and self._is_finished(
                write
            ):
                return self._load([write])
        self._fold_recent()
        write_version = self._next_version() if version is None else version
        return self._load([self._write(df, write_version, level=0)])

    def _fold_recent(self) -> None:
        while True:
            recent = self._live_writes()[-self.fold_size :]
            if len(recent) < self.fold_size or recent[0].level != recent[-1].level:
                return
            self._write(
                self._fold(self._load(recent)), recent[-1].version, recent[-1].level + 1
            )

    def _fold(self, df: DataFrame) -> DataFrame:
        """Merge the rows of several appends. By default, return them unchanged."""
        return df

    def _combine(self, writes: Sequence[_TableVersion]) -> DataFrame:
        return self._fold(self._load(writes)) if len(writes) > 1 else self._load(writes)

    def _load(self, writes: Sequence[_TableVersion]) -> DataFrame:
        schema = self._schema_of(writes[-1])
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        # Lets Spark discover the same partition column under multiple root directories.
        reader = reader.option("ignoreInvalidPartitionPaths", True)
        return reader.parquet(
            *(escape_glob(f"{self.path}/{write.name}") for write in writes)
        )

    def _schema_of(self, write: _TableVersion) -> StructType | None:
        """Return the write's schema if it is known without running a schema inference job."""
        return (
            self.partitioning.schema
            if self.partitioning
            else self._schemas.get(write.name)
        )

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.options(**_PARQUET_OPTIONS).parquet(folder)

    def _write(self, df: DataFrame, version: int, level: float) -> _TableVersion:
        write_type = {0: "part", _FULL_WRITE_LEVEL: "full"}.get(level, f"fold{level}")
        name = f"v{version:08d}-{write_type}-{uuid.uuid4().hex[:12]}"
        self._schemas[name] = df.schema
        if partitioning := self.partitioning:
            df = df.hint("rebalance", partitioning.column)
            df = df.sortWithinPartitions(partitioning.column, partitioning.sort_by)
        writer = df.write.partitionBy(partitioning.column) if partitioning else df.write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", not self._guard
        )
        self._save(writer, f"{self.path}/{name}")
        if self._guard:
            self._guard()
            Location(self.spark, f"{self.path}/{name}/_SUCCESS").write(overwrite=True)
        if self._pinned is not None:
            self._pinned.add(name)
        return _TableVersion(version, level, name)

    def _next_version(self) -> int:
        committed_writes = filter(
            self._is_finished, sorted(self._listed(), reverse=True)
        )
        return next((write.version + 1 for write in committed_writes), 0)

    def _live_writes(self) -> list[_TableVersion]:
        """Return the committed writes that have not been superseded, oldest first."""
        live_writes, level = [], 0
        for write in sorted(self._visible(), reverse=True):
            if (
                level < _FULL_WRITE_LEVEL
                and write.level >= level
                and self._is_finished(write)
            ):
                live_writes.append(write)
                level = write.level
        return live_writes[::-1]

    def _visible(self) -> Iterator[_TableVersion]:
        return (
            self._listed()
            if self._pinned is None
            else map(_TableVersion.called, self._pinned)
        )

    def _listed(self) -> Iterator[_TableVersion]:
        return map(
            _TableVersion.called,
            Location(self.spark, self.path).names(_VERSION_NAME_PATTERN),
        )

    def _is_finished(self, write: _TableVersion) -> bool:
        if write.name in (self._pinned or ()):
            return True
        return Location(self.spark, f"{self.path}/{write.name}/_SUCCESS").exists()


class KeyedTable(StoredTable):
    """A merge-on-read table with upserts and deletes by key, which writes only the changes.

    A key may have several rows; they are replaced together. Keys in a change must not be null,
    and any partition column must be one of the key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        partitioning: Partitioning | None = None,
    ) -> None:
        super().__init__(spark, path, partitioning)
        self.keys = list(keys)

    def upsert(
        self, df: DataFrame, remove: DataFrame | None = None, version: int | None = None
    ) -> None:
        """Delete the existing rows for every key in `df` or `remove`, then insert `df`."""
        write_version = self._next_version() if version is None else version
        changes_df = df.selectExpr("*", "true AS _is_row")
        if remove is not None:
            tombstones_df = remove.selectExpr(*self.keys, "false AS _is_row")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self.append(
            changes_df.selectExpr("*", f"{write_version}L AS _version"), write_version
        )

    def _schema_of(self, write: _TableVersion) -> StructType | None:
        schema = super()._schema_of(write)
        if self.partitioning and write.level < _FULL_WRITE_LEVEL:
            return (
                StructType([*schema]).add("_is_row", "boolean").add("_version", "long")
            )
        return schema

    def _fold(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(*self.keys).agg(*named_columns(_version="max(_version)"))
        return df.join(latest_df, latest_df.columns, "left_semi").select(*df.columns)

    def _combine(self, writes: Sequence[_TableVersion]) -> DataFrame:
        deltas = [write for write in writes if write.level < _FULL_WRITE_LEVEL]
        if not deltas:
            return self._load(writes)
        upserts_df = (
            super()._combine(deltas).filter("_is_row").drop("_is_row", "_version")
        )
        if len(deltas) == len(writes):
            return upserts_df
        base_df = self._load(writes[:1])
        changed_keys_df = self._load(deltas).select(*self.keys)
        return (
            base_df.join(changed_keys_df, self.keys, "left_anti")
            .select(*base_df.columns)
            .unionByName(upserts_df)
        )


class AggregatingTable(StoredTable):
    """A table that merges new rows with existing ones by aggregation, such as summing counts.

    `aggregate_fn` must reduce its input to one row per key with the same columns, and be
    associative and commutative. A merge then writes only its own rows and never reads the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        aggregate_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path)
        self.rule = aggregate_fn

    def merge(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Insert new keys, aggregate into existing ones, and return the rows that were written."""
        return self.append(self.rule(df), version)

    def _fold(self, df: DataFrame) -> DataFrame:
        return self.rule(df)


class CsvExport(StoredTable):
    """A table exported for spreadsheet users as CSV files with headers, and read back as strings.

    Reading the files in name order preserves the input row order.
    """

    def _load(self, writes: Sequence[_TableVersion]) -> DataFrame:
        return read_records(
            self.spark, [f"{self.path}/{write.name}" for write in writes]
        )

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.options(**CSV_WRITE_OPTIONS).csv(folder)
