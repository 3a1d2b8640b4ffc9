"""Tests that the source key audit uses more partitions, not larger ones, as its input grows."""

from callsheet import Market
from callsheet.quality import audit
from callsheet.session import get_shuffle_partitions
from tests.builders import app, write_tables


def test_partition_count_scales_with_source_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audit, "BYTES_PER_TASK", 100)
    input_dir = write_tables(
        tmp_path, app_identification=[app(f"a{n}") for n in range(3000)]
    )
    findings_df = audit.audit_source_keys(Market.from_parquet(spark, input_dir).staged)
    assert findings_df.rdd.getNumPartitions() > get_shuffle_partitions(findings_df)
    assert findings_df.filter("finding = 'missing_app'").count() == 3 * 3000
