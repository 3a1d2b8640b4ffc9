"""Tests that stored and intermediate tables use Zstandard regardless of the session's codec."""

from callsheet.sources.scratch import store
from callsheet.sources.tables import StoredTable


def test_tables_are_written_with_zstandard(spark, tmp_path):
    df = spark.range(3)
    for stored_df in (store(df), StoredTable(spark, str(tmp_path)).replace(df)):
        assert {path.split(".")[-2] for path in stored_df.inputFiles()} == {"zstd"}
