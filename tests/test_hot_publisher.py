"""Tests a build whose fully materialized golden table is larger than the JVM heap."""

import subprocess
import sys
from pathlib import Path

from callsheet import Market
from callsheet.plans.warehouse import Warehouse
from callsheet.session import create_session_builder
from tests.builders import account, app, write_tables

APPS, ACCOUNTS, SISTERS = 500, 60_000, 20
HEAP_SIZE = "512m"


def build_and_verify(data_dir: str) -> None:
    """Build and export the warehouse, then verify the golden table.

    Must run in a separate process because the heap size is fixed when Spark starts.
    """
    spark_conf = {
        "spark.driver.memory": HEAP_SIZE,
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.enabled": "false",
    }
    spark = (
        create_session_builder().master("local[2]").config(map=spark_conf).getOrCreate()
    )
    warehouse = Warehouse(spark, f"{data_dir}/warehouse")
    warehouse.build(Market.from_parquet(spark, data_dir))
    warehouse.export()
    list_sizes_df = warehouse.read("golden_apps").selectExpr(
        "octet_length(crm_duplicate_ids) AS bytes"
    )
    assert list_sizes_df.groupBy("bytes").count().collect() == [
        (20 * (ACCOUNTS - 1) - 2, APPS + SISTERS)
    ]
    assert warehouse.exports["golden_apps"].read().count() == APPS + SISTERS


def test_hot_publisher_on_hot_domain_builds_and_exports_with_limited_heap(tmp_path):
    apps = [app(f"a{i}", "hot", domain="hot.test") for i in range(APPS)]
    apps += [app(f"s{i}", f"sister{i}", domain="hot.test") for i in range(SISTERS)]
    accounts = [account(f"{i:018}", website="hot.test") for i in range(ACCOUNTS)]
    accounts += [account(f"unmatched{i}") for i in range(ACCOUNTS)]
    data_dir = write_tables(tmp_path, app_identification=apps, crm_accounts=accounts)
    script = f"from {__name__} import build_and_verify; build_and_verify({data_dir!r})"
    repo_root = Path(__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, check=True, timeout=900
    )
