"""Schemas and test doubles for a small synthetic CRM, used by the sync and repair tests."""

from itertools import count
from pathlib import Path

from callsheet.sources.tables import KeyedTable

GOLDEN_SCHEMA = """crm_id STRING, current_mmp STRING, crm_sdk_mismatch STRING, next_renewal_date DATE,
    switch_date DATE, is_on_home BOOLEAN"""
CALL_LIST_SCHEMA = (
    "crm_id STRING, rank BIGINT, signal STRING, sales_motion STRING, main_mmp STRING"
)


class InterruptedAfterUpsert(KeyedTable):
    def upsert(self, df):
        super().upsert(df)
        raise InterruptedError


def make_concurrent_run(state):
    """Return a function that simulates another run acquiring and releasing the state's lock.

    It writes the marker files without a SparkSession, so a sender can call it mid-round.
    """
    lock_dir = Path(state.path, "turns")

    def simulate_run():
        lock_number = len(list(lock_dir.glob("[0-9]*.json")))
        for suffix in ("json", "ended"):
            (lock_dir / f"{lock_number:08d}.{suffix}").write_text("{}")

    return simulate_run
