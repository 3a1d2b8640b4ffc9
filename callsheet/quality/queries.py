"""Predefined data quality queries. Each takes a Spark session and the input table directory.

The checks first build the tables they need in a scratch directory, and write failing rows there.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from callsheet.params import DEFAULT_PARAMS, FOLLOW_UP_DATE
from callsheet.plans.market import Market
from callsheet.plans.queries import build_scratch_warehouse
from callsheet.quality import audit
from callsheet.session import run_concurrently
from callsheet.sources.inputs import read_table
from callsheet.sources.scratch import new_scratch_path

# End of day on the follow-up date.
CHECKED_AT = datetime(2026, 10, 3)


def source_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report unknown apps, missing apps and duplicate keys in the product sources."""
    return audit.audit_source_keys(Market.from_parquet(spark, folder).staged)
