"""Predefined sync queries. Each takes a session and the folder of input tables.

Queries that send records use scratch copies of the folder's sync state and CRM table.
"""

import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.frames import constant_rows, union_all
from callsheet.params import DEFAULT_PARAMS, FOLLOW_UP_DATE
from callsheet.plans.market import BusinessTables, Market
from callsheet.session import run_concurrently
from callsheet.sources.inputs import read_table
from callsheet.sources.scratch import new_scratch_path, store
from callsheet.sources.tables import KeyedTable
from callsheet.sync.repair import run_repair

# Sync run timestamp for the default as-of date.
RUN_TIME = datetime(2026, 9, 14, 6)

# A scratch copy of the CRM has no outages, so retries need no backoff.
NO_DELAY = timedelta(0)

# (run date, policy) pairs as a scheduler might trigger them, including a late run and a rerun.
RELEASE_SCHEDULE = (
    (DEFAULT_PARAMS.as_of_date, "lenient"),
    (FOLLOW_UP_DATE, "strict"),
    (date(2026, 9, 28), "lenient"),
    (date(2026, 9, 21), "lenient"),
    (date(2026, 9, 28), "lenient"),
)

_RECORD_COUNT_EXPRS = (
    "record_count AS records_sent",
    "IF(accepted, record_count, 0) AS records_accepted",
)
