"""Build ten warehouse tables from the five source extracts and commit them atomically."""

from collections.abc import Collection, Mapping
from dataclasses import asdict, replace
from datetime import date
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from callsheet.functions.expressions import sql_literal, named_columns
from callsheet.operators.contracts import VENDOR_STATE_COLUMNS
from callsheet.operators.frames import union_all
from callsheet.operators.ordering import sort_with_lookup
from callsheet.operators.rollup import MAIN_VENDOR_COLUMNS
from callsheet.operators.skew import find_hot_keys_from_counts
from callsheet.operators.staging import STAGING_FUNCTIONS
from callsheet.params import DEFAULT_PARAMS, Params
from callsheet.plans.market import BusinessTables, Market
from callsheet.session import run_concurrently
from callsheet.sources.csv_files import read_raw_csv
from callsheet.sources.files import Notes
from callsheet.sources.schemas import EXTRACT_COLUMNS
from callsheet.sources.tables import CsvExport, KeyedTable, StoredTable

# Upsert key for each table. Installs are append-only.
TABLE_KEYS = {
    "stg_app_identification": ["app_id"],
    "stg_app_category": ["app_id"],
    "stg_app_performance": ["app_id", "system"],
    "stg_sdk_installs": None,
    "stg_crm_accounts": ["crm_id"],
    "int_app_mmp": ["app_id"],
    "int_publisher_crm": ["publisher_id"],
    "int_publisher_mmp": ["publisher_id"],
    "golden_apps": ["app_id"],
    "publisher_opportunities": ["publisher_id"],
}
TABLE_NAMES = tuple(TABLE_KEYS)
STAGED_TABLES = tuple(f"stg_{extract}" for extract in EXTRACT_COLUMNS)
SUPPORTING_TABLES = tuple(
    name for name in TABLE_NAMES if name not in BusinessTables._fields
)

# A list of this many duplicate IDs takes about as many bytes as the rest of a golden row.
IDS_PER_ROW = 50


class Warehouse:
    """A directory of tables (`tables/<name>`) and their CSV exports (`exports/<name>`).

    A manifest records a consistent set of table snapshots. Writes become visible to other readers
    only after `commit` writes the next manifest, so a failed job leaves all tables unchanged.

    Attributes:
        manifest: The latest manifest, including its `number`; None until a build has finished.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._manifests = Notes(spark, f"{folder}/manifests")
        self.exports = {
            name: CsvExport(spark, f"{folder}/exports/{name}")
            for name in BusinessTables._fields
        }
        self.reopen()

    @property
    def params(self) -> Params:
        """The parameters that the tables were built with."""
        if not self.manifest:
            raise FileNotFoundError(f"no finished build at {self.folder}")
        stored = self.manifest["params"]
        as_of = date.fromisoformat(stored["as_of_date"])
        weight = Fraction(stored["volume_weight"])
        return Params(**stored | {"as_of_date": as_of, "volume_weight": weight})

    def read(self, name: str) -> DataFrame:
        """Read a stored table by name."""
        return self.tables[name].read()

    def business_tables(self) -> BusinessTables:
        """Read the stored golden table and call list."""
        return BusinessTables(*map(self.read, BusinessTables._fields))

    def market(self, params: Params | None = None) -> Market:
        """Return a `Market` backed by the stored staging tables."""
        return Market(
            lambda extract: self.read(f"stg_{extract}"), params or self.params
        )

    def reopen(self) -> None:
        """Reload the tables from the latest manifest, ignoring uncommitted writes."""
        self.manifest = self._manifests.latest()
        self.tables = self._open(self.manifest["tables"] if self.manifest else {})

    def attach[Table: StoredTable](self, name: str, table: Table) -> Table:
        """Register an extra table to commit atomically with the others. A rebuild empties it."""
        self.tables[name] = table.pin(self.manifest["tables"].get(name, ()))
        return table

    def commit(self, params: Params, **metadata: object) -> None:
        """Publish the current table snapshots and any extra metadata in a new manifest."""
        snapshots = {name: table.snapshot() for name, table in self.tables.items()}
        self._manifests.add({"tables": snapshots, "params": asdict(params), **metadata})
        self.manifest = self._manifests.latest()

    def build(
        self,
        sources: Market,
        table_names: Collection[str] = TABLE_NAMES,
        duplicate_ids: bool = True,
    ) -> Market:
        """Replace all tables atomically. Writing a staging table casts and validates every value.

        Args:
            table_names: The tables to write; defaults to all. Work needed only by other tables
                is skipped.
            duplicate_ids: Whether to populate `crm_duplicate_ids`, which can be very long.

        Returns:
            The `Market` used for the build, so further queries can reuse its intermediate results.
        """
        pending_tables = self._open({})

        def write_if_selected(name: str, df: DataFrame) -> DataFrame:
            return pending_tables[name].replace(df) if name in table_names else df

        def stage_extract(extract: str) -> DataFrame:
            return write_if_selected(f"stg_{extract}", sources.staged(extract))

        staged = run_concurrently(
            self.spark,
            *(partial(stage_extract, extract) for extract in EXTRACT_COLUMNS),
        )
        market = Market(
            dict(zip(EXTRACT_COLUMNS, staged, strict=True)).get, sources.params
        )
        if sources.stored_crm is not None:
            market.crm = sources.stored_crm
        needs_app_tables = "golden_apps" in table_names or "int_app_mmp" in table_names

        def build_rollup() -> DataFrame:
            if needs_app_tables:
                market.store_app_facts()
                market.store_rollup()
            return market.rollup

        def build_publisher_crm() -> DataFrame:
            null_columns = (
                {} if duplicate_ids else {"crm_duplicate_ids": expr("string(NULL)")}
            )
            return write_if_selected(
                "int_publisher_crm", market.crm.withColumns(null_columns)
            )

        rollup, market.crm = run_concurrently(
            self.spark, build_rollup, build_publisher_crm
        )
        publishers = market.publishers

        def write_app_tables() -> None:
            if needs_app_tables:
                golden = write_if_selected(
                    "golden_apps", _build_golden_apps(market, publishers, duplicate_ids)
                )
                write_if_selected("int_app_mmp", select_app_vendor_state(golden))

        def write_call_list() -> None:
            if "publisher_opportunities" in table_names:
                write_if_selected("publisher_opportunities", market.call_list())

        write_main_vendors = partial(
            write_if_selected, "int_publisher_mmp", select_main_vendors(rollup)
        )
        run_concurrently(
            self.spark, write_app_tables, write_call_list, write_main_vendors
        )
        self.tables = pending_tables
        self.commit(sources.params)
        return market

    def export(self) -> None:
        """Overwrite the CSV exports, sorting apps by publisher and ID and the call list by rank."""
        call_list = self.read("publisher_opportunities").orderBy("rank")
        run_concurrently(
            self.spark,
            lambda: self.exports["golden_apps"].replace(self._golden_in_order()),
            lambda: self.exports["publisher_opportunities"].replace(call_list),
        )

    def row_counts(self) -> DataFrame:
        """Count the rows read back from each table and from its export, if it has one."""
        counts = [
            table.read().selectExpr(
                f"{sql_literal(name)} AS table_name", f"count(*) AS {column}"
            )
            for column, tables in (
                ("row_count", self.tables),
                ("exported_rows", self.exports),
            )
            for name, table in tables.items()
            if name in TABLE_NAMES
        ]
        aggs = named_columns(
            row_count="max(row_count)", exported_rows="max(exported_rows)"
        )
        return union_all(counts).groupBy("table_name").agg(*aggs)

    def _golden_in_order(self) -> DataFrame:
        """Sort golden rows. Long duplicate ID lists bypass the sort via a lookup by publisher."""
        golden = self.read("golden_apps")
        sort_keys = ["publisher_id", "app_id"]
        with_duplicates = self.read("int_publisher_crm").filter(
            "crm_duplicate_count > 0"
        )
        if with_duplicates.filter(
            f"crm_duplicate_count > {10 * IDS_PER_ROW}"
        ).isEmpty():
            return golden.orderBy(*sort_keys)
        id_lookup = with_duplicates.select("publisher_id", "crm_duplicate_ids")
        sorted_apps = sort_with_lookup(
            golden.drop("crm_duplicate_ids"), sort_keys, id_lookup
        )
        return sorted_apps.select(golden.columns)

    def _open(self, snapshots: Mapping[str, list[str]]) -> dict[str, StoredTable]:
        def open_table(name: str, keys: list[str] | None) -> StoredTable:
            path = f"{self.folder}/tables/{name}"
            table = (
                KeyedTable(self.spark, path, keys)
                if keys
                else StoredTable(self.spark, path)
            )
            return table.pin(snapshots.get(name, ()))

        return {name: open_table(name, keys) for name, keys in TABLE_KEYS.items()}


def select_app_vendor_state(golden: DataFrame) -> DataFrame:
    """Select the `int_app_mmp` rows from the given golden rows."""
    return golden.filter("current_mmp IS NOT NULL").select(
        "app_id", *VENDOR_STATE_COLUMNS
    )


def select_main_vendors(rollup: DataFrame) -> DataFrame:
    """Select the `int_publisher_mmp` rows from the publisher rollup."""
    return rollup.filter("main_mmp IS NOT NULL").select(
        "publisher_id", *MAIN_VENDOR_COLUMNS
    )


def load_market_from_csv(
    spark: SparkSession, folder: str, params: Params, multiline: bool = True
) -> Market:
    """Load a `Market` from extracts at `<folder>/<extract>.csv`, each a file or a directory."""

    def stage_extract(extract: str) -> DataFrame:
        raw = read_raw_csv(
            spark, f"{folder}/{extract}.csv", EXTRACT_COLUMNS[extract], multiline
        )
        return STAGING_FUNCTIONS[extract](raw)

    return Market(stage_extract, params)


def build_warehouse(
    spark: SparkSession,
    source_folder: str,
    output_folder: str,
    as_of: date | None = None,
    params: Params = DEFAULT_PARAMS,
    multiline: bool = True,
) -> Warehouse:
    """Rebuild the warehouse and its exports from CSV extracts.

    The build is idempotent and safe to rerun after an interruption.

    Args:
        as_of: Overrides `params.as_of_date`, the date treated as today.
        multiline: Whether quoted values may span lines; see `read_raw_csv`.
    """
    params = replace(params, as_of_date=as_of or params.as_of_date)
    warehouse = Warehouse(spark, output_folder)
    warehouse.build(load_market_from_csv(spark, source_folder, params, multiline))
    warehouse.export()
    return warehouse


def _build_golden_apps(
    market: Market, publishers: DataFrame, duplicate_ids: bool
) -> DataFrame:
    """Build the golden table, detecting hot publishers by estimated output size.

    A publisher's duplicate ID list is repeated on each of its apps, so row counts understate skew.
    """
    row_weight = f"1 + crm_duplicate_count / {IDS_PER_ROW}" if duplicate_ids else "1"
    hot_keys = find_hot_keys_from_counts(
        publishers, "publisher_id", rows=f"app_count * ({row_weight})"
    )
    return market.golden_apps(publishers, hot_keys)
