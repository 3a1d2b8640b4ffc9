"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from callsheet.session import get_shuffle_partitions
from callsheet.sources.files import Location, escape_glob

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Most tables hold IDs, names and domains, which zstd compresses far better than Spark's default.
PARQUET_CODEC = "zstd"

_checkpoint_dir_lock = threading.Lock()
_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("made_in_scope")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet so that Spark has accurate size statistics.

    Spark can then broadcast it if, and only if, it is small, before shuffling the other side of a
    join. Iterative jobs need this too: a checkpoint inherits its plan's size estimate, each join
    multiplies those estimates, and the arithmetic soon dominates planning time.

    Args:
        read_with: The session used to read the result back. Defaults to the session of `rows`.
    """
    folder = new_scratch_path(rows.sparkSession, "table")
    _scoped_scratch_folders.get([]).append(folder)
    rows.write.parquet(folder, compression=PARQUET_CODEC)
    return (
        (read_with or rows.sparkSession)
        .read.schema(rows.schema)
        .parquet(escape_glob(folder))
    )


def store_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Like `store`, but bucketed by `key` so that grouping or joining on it avoids a shuffle.

    Spark only reads bucketing metadata from the catalog. The catalog entry is dropped as soon as
    the table has been resolved, which leaves its files in place.
    """
    spark = rows.sparkSession
    num_buckets = get_shuffle_partitions(rows)
    folder = new_scratch_path(spark, "table")
    table_name = f"callsheet_{uuid.uuid4().hex}"
    _scoped_scratch_folders.get([]).append(folder)
    writer = (
        rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).sortBy(key)
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=folder,
        compression=PARQUET_CODEC,
        __globPaths__=False,
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `store` or `store_bucketed` created inside the block."""
    created_folders: list[str] = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            Location(spark, folder).remove()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            folder = spark.conf.get(CHECKPOINT_SETTING, None)
            if not folder and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors can reach"
                )
            sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="callsheet-"))
    return sc.getCheckpointDir()
