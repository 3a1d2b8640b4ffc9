"""Reconcile against the CRM to repair drift that an incremental sync cannot detect.

The sync relies on its own record of what it sent, so it misses values that were edited, restored
from a backup or lost in the CRM. Also, a batch containing a deleted account is rejected in full on
every run, which leaves its other accounts stale. A repair compares the CRM's actual values and
excludes deleted accounts before batching.
"""

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from callsheet.alerts import Alert, log_alert
from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.sources.tables import CsvExport, KeyedTable, StoredTable
from callsheet.sync.destinations import Destination, TableDestination
from callsheet.sync.payload import (
    BATCH_SIZE,
    CRM_FIELDS,
    sync_payload,
    with_fingerprint,
)
from callsheet.sync.run import RETRY_DELAY, SyncRun
from callsheet.sync.turns import Turn

STALE, MISSING = "stale", "missing_in_crm"


@dataclass(frozen=True)
class RepairResult:
    """A repair's findings, a CSV of ids missing from the CRM, and the run that sent the updates."""

    findings: DataFrame
    missing_ids: CsvExport
    run: SyncRun


def reconcile(payload: DataFrame, state: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return one row per mismatched `crm_id`, with its `finding` and ten expected field values.

    An id in the payload or the state with no CRM account is `missing_in_crm`. An account is `stale`
    if it differs from its payload record, or has any synced field set but no payload record;
    `stale_fields` lists the fields that differ. Payload hashes are not used.
    """
    actual_fields = ", ".join(
        f"{field} AS {column}" for column, field in CRM_FIELDS.items()
    )
    diff_exprs = (
        f"IF({column} <=> shown.{column}, NULL, '{column}')"
        for column in sorted(CRM_FIELDS)
    )
    stale_fields = f"concat_ws(', ', {', '.join(diff_exprs)})"
    unlinked = state.select("crm_id").join(payload, "crm_id", "left_anti")
    return (
        payload.unionByName(unlinked, allowMissingColumns=True)
        .join(
            accounts.select(
                *named_columns(crm_id="id", shown=f"struct({actual_fields})")
            ),
            "crm_id",
            "full",
        )
        .select(
            "crm_id",
            *named_columns(
                finding=f"IF(shown IS NULL, {sql_literal(MISSING)}, {sql_literal(STALE)})",
                stale_fields=f"IF(shown IS NULL, NULL, {stale_fields})",
            ),
            *CRM_FIELDS,
        )
        .filter("NOT stale_fields <=> ''")
    )


def run_repair(
    golden: DataFrame,
    call_list: DataFrame,
    state: KeyedTable,
    destination: Destination,
    run_folder: str,
    run_time: datetime | None = None,
    *,
    export: DataFrame | None = None,
    run_date: date | None = None,
    batch_size: int = BATCH_SIZE,
    alert: Alert = log_alert,
    retry_delay: timedelta = RETRY_DELAY,
    turn: Turn | None = None,
) -> RepairResult:
    """Update stale accounts with their expected values, and export the ids missing from the CRM.

    A repair uses the same locking as any sync and records accepted updates in the same state table.
    Missing ids are neither sent nor created, and keep their state rows. Calling again with the same
    folder resumes the repair from its stored findings.

    Args:
        export: The accounts of an external CRM (one accessed through a sender), exported after
            the last sync. A table-backed CRM is read directly.
        run_date: The snapshot date of the business tables. Defaults to their `as_of_date`.

    Raises:
        SyncRefusedError: If a sync is active, or a sync for a later date has started.
    """
    if export is None and not isinstance(destination, TableDestination):
        raise ValueError(
            "an outside CRM can only be compared through an export of its accounts"
        )
    findings = StoredTable(state.spark, f"{run_folder}/findings")
    missing_ids = CsvExport(state.spark, f"{run_folder}/missing_ids")

    def build_repair_records() -> DataFrame:
        accounts = destination.accounts.read() if export is None else export
        mismatches = findings.replace(
            reconcile(sync_payload(golden, call_list), state.read(), accounts)
        )
        missing = mismatches.filter(f"finding = {sql_literal(MISSING)}").selectExpr(
            "crm_id AS id"
        )
        if not missing_ids.replace(missing.orderBy("id")).isEmpty():
            alert(
                f"the CRM lacks accounts, which are listed in {missing_ids.path}",
                missing,
            )
        stale = mismatches.filter(f"finding = {sql_literal(STALE)}")
        return with_fingerprint(stale.drop("finding", "stale_fields"))

    run_date = run_date or next(
        (day for (day,) in golden.select("as_of_date").take(1)), None
    )
    with SyncRun(run_folder, state, destination, run_time, run_date, turn) as run:
        run.plan_records(build_repair_records, batch_size)
        run.finish(alert=alert, retry_delay=retry_delay)
    return RepairResult(findings.read(), missing_ids, run)
