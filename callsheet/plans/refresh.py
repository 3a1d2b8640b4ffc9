"""Incremental refresh of an existing warehouse, without a full rebuild.

Product data is recomputed only for publishers affected by new data. CRM links and call list ranks
are recomputed for all publishers, since a single change can affect any of them. Only changed rows
are written to each table.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from callsheet.functions.expressions import first_match, sql_literal, named_columns
from callsheet.operators.account_changes import last_changes, upserted_accounts
from callsheet.operators.frames import union_all
from callsheet.operators.marts import CALL_LIST_COLUMNS
from callsheet.operators.signals import with_crm_status
from callsheet.operators.skew import salted_join
from callsheet.operators.staging import INSTALL_KEY
from callsheet.plans.incremental import reported_installs
from callsheet.plans.warehouse import (
    Warehouse,
    select_main_vendors,
    select_app_vendor_state,
)
from callsheet.session import run_concurrently
from callsheet.sources import deliveries
from callsheet.sources.scratch import store
from callsheet.sources.tables import AggregatingTable, StoredTable
from callsheet.streaming.files import (
    IS_PERFORMANCE_FILE,
    stage_performance_files,
    newest_figures,
)

# The input tables of `refresh_warehouse`, in argument order.
INCREMENTAL_SOURCES = ("crm_account_changes", "sdk_install_feed", "source_files")

# The columns included for each row in the change report.
_CHANGE_REPORT_COLUMNS = (
    "crm_id",
    "publisher_active_arr",
    "downloads",
    "next_renewal_date",
)


def refresh_warehouse(
    warehouse: Warehouse,
    changes: DataFrame,
    reports: DataFrame,
    files: DataFrame,
    extracted_at: datetime,
) -> DataFrame:
    """Load new data from both feeds and the delivered files, and return the changed business rows.

    Afterwards every table equals a full rebuild from the staged sources, as of the build's date.
    The tables and the load state are committed atomically, so an interrupted refresh can safely
    be rerun.

    Args:
        extracted_at: The time up to which the build's extracts cover the feeds. Only the first
            refresh needs it; later runs resume from the stored high-water marks.
    """
    warehouse.reopen()
    params = warehouse.params
    marks = warehouse.manifest.get("marks", [str(extracted_at)] * 2)
    accounts_mark, installs_mark = map(datetime.fromisoformat, marks)
    accounts_mark, (installs_mark, new_installs), new_metrics = run_concurrently(
        warehouse.spark,
        partial(_load_accounts, warehouse, changes, accounts_mark),
        partial(_load_installs, warehouse, reports, installs_mark),
        partial(_load_performance, warehouse, files),
    )
    change_report = _update_derived(
        warehouse, new_installs.select("app_id").union(new_metrics.select("app_id"))
    )
    warehouse.commit(params, marks=[accounts_mark, installs_mark])
    return change_report


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the `change_kind`, `changed_columns` and `new` row for each key whose row differs."""
    column_diff_exprs = ", ".join(
        f"IF(old.{column} <=> new.{column}, NULL, {sql_literal(column)})"
        for column in sorted(old_df.columns)
    )
    change_kind = first_match(
        {"inserted": "old IS NULL", "deleted": "new IS NULL", "updated": "true"}
    )
    row_struct = f"struct({', '.join(old_df.columns)})"
    return (
        old_df.select(key, *named_columns(old=row_struct))
        .join(new_df.select(key, *named_columns(new=row_struct)), key, "full")
        .filter("NOT old <=> new")
        .selectExpr(
            key,
            f"{change_kind} AS change_kind",
            f"IF({change_kind} = 'updated', concat_ws(', ', {column_diff_exprs}), NULL) AS changed_columns",
            "new",
        )
    )


def _load_accounts(
    warehouse: Warehouse, changes: DataFrame, mark: datetime
) -> datetime:
    latest_changes = store(
        last_changes(changes.filter(f"updated_at > {sql_literal(mark)}"))
    )
    warehouse.tables["stg_crm_accounts"].upsert(
        upserted_accounts(latest_changes).drop("updated_at"),
        remove=latest_changes.filter("change_kind <> 'upsert'"),
    )
    return latest_changes.selectExpr("max(updated_at)").first()[0] or mark


def _load_installs(
    warehouse: Warehouse, reports: DataFrame, mark: datetime
) -> tuple[datetime, DataFrame]:
    table = warehouse.tables["stg_sdk_installs"]
    incoming_installs = store(
        reported_installs(reports.filter(f"updated_at > {sql_literal(mark)}"))
    )
    new_installs = table.append(
        table.lacking(incoming_installs, INSTALL_KEY).select(*INSTALL_KEY)
    )
    return (
        incoming_installs.selectExpr("max(updated_at)").first()[0] or mark,
        new_installs,
    )


def _load_performance(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Load new performance files, tracking seen files and metric lineage in two auxiliary tables."""
    spark = warehouse.spark
    folder = f"{warehouse.folder}/tables"
    seen_files = warehouse.attach(
        "seen_files", StoredTable(spark, f"{folder}/seen_files")
    )
    delivered_metrics = warehouse.attach(
        "delivered_figures",
        AggregatingTable(spark, f"{folder}/delivered_figures", newest_figures),
    )
    performance_files = files.filter(IS_PERFORMANCE_FILE)
    new_file_ids = seen_files.append(
        seen_files.lacking(performance_files.select("file_id"), ["file_id"])
    )
    new_files = performance_files.join(new_file_ids, "file_id", "left_semi")
    invalid_ids = store(
        deliveries.find_validation_errors(new_files).select("file_id").distinct()
    )
    new_metrics = delivered_metrics.merge(
        stage_performance_files(new_files.join(invalid_ids, "file_id", "left_anti"))
    )
    table = warehouse.tables["stg_app_performance"]
    table.upsert(
        delivered_metrics.read()
        .join(new_metrics, table.keys, "semi")
        .select(table.read().columns)
    )
    return new_metrics


def _update_derived(warehouse: Warehouse, changed_apps: DataFrame) -> DataFrame:
    spark = warehouse.spark
    market = warehouse.market()
    crm_changed_ids = _merge_into_table(
        warehouse, "int_publisher_crm", market.crm
    ).select("publisher_id")
    product_changed_ids = market.apps.join(changed_apps, "app_id", "left_semi").select(
        "publisher_id"
    )
    affected_publishers = store(product_changed_ids.union(crm_changed_ids).distinct())
    affected_apps = store(
        salted_join(
            market.apps,
            affected_publishers,
            ["publisher_id"],
            "left_semi",
            spread_by="app_id",
        )
    )
    filtered_extracts = {
        extract: market.staged(extract).join(affected_apps, "app_id", "left_semi")
        for extract in ("app_category", "app_performance", "sdk_installs")
    }
    filtered_market = market.with_staged(
        app_identification=affected_apps, **filtered_extracts
    )
    filtered_market.store_app_facts()
    rollup = store(filtered_market.rollup)
    refreshed_publishers = with_crm_status(rollup, warehouse.read("int_publisher_crm"))

    def update_apps() -> DataFrame:
        golden = store(filtered_market.golden_apps(refreshed_publishers))
        _merge_into_table(
            warehouse, "int_app_mmp", select_app_vendor_state(golden), affected_apps
        )
        return _listed(
            "golden_apps",
            _merge_into_table(warehouse, "golden_apps", golden, affected_apps),
        )

    def update_call_list() -> DataFrame:
        table_name = "publisher_opportunities"
        fact_columns = [
            column
            for column in refreshed_publishers.columns
            if column in CALL_LIST_COLUMNS
        ]
        unaffected_publishers = warehouse.read(table_name).join(
            affected_publishers, "publisher_id", "left_anti"
        )
        candidates = refreshed_publishers.select(*fact_columns, "active_arr").union(
            unaffected_publishers.select(*fact_columns, "publisher_active_arr")
        )
        return _listed(
            table_name,
            _merge_into_table(warehouse, table_name, market.call_list(candidates)),
        )

    def update_vendors() -> None:
        _merge_into_table(
            warehouse,
            "int_publisher_mmp",
            select_main_vendors(rollup),
            affected_publishers,
        )

    *change_reports, _ = run_concurrently(
        spark, update_apps, update_call_list, update_vendors
    )
    return union_all(change_reports)


def _merge_into_table(
    warehouse: Warehouse,
    table_name: str,
    source_df: DataFrame,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Upsert and delete rows so the keys in `scope` match `source_df`, and return the changes."""
    table = warehouse.tables[table_name]
    target_df = (
        table.read()
        if scope is None
        else table.read().join(scope, table.keys, "left_semi")
    )
    changes = store(
        diff_rows(target_df.select(table.read().columns), source_df, *table.keys)
    )
    table.upsert(
        changes.filter("new IS NOT NULL").select("new.*"), changes.filter("new IS NULL")
    )
    return changes


def _listed(table_name: str, changes: DataFrame) -> DataFrame:
    return changes.select(
        *named_columns(
            table_name=sql_literal(table_name), record_id=changes.columns[0]
        ),
        "change_kind",
        "changed_columns",
        *(f"new.{column}" for column in _CHANGE_REPORT_COLUMNS),
    )
