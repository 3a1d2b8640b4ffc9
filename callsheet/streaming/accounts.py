"""Maintain account-to-publisher links from the CRM change feed."""

from pyspark.sql import DataFrame, SparkSession

from callsheet.operators.account_changes import last_changes, upserted_accounts
from callsheet.operators.matching import (
    MATCH_KEY_COLUMNS,
    account_keys,
    account_links,
    publisher_keys,
)
from callsheet.operators.skew import salted_join
from callsheet.plans.market import Market
from callsheet.sources.scratch import store
from callsheet.sources.tables import KeyedTable, StoredTable
from callsheet.streaming.job import StreamJob


class AccountLinks(StreamJob):
    """Link each existing account to publishers by domain or name, or mark it as `unmatched`.

    The state store holds each account's latest change in source order, including deletes. An
    out-of-order upsert therefore neither overwrites a newer one nor restores a deleted account.

    Args:
        market: Supplies the initial accounts and the publishers to match. Both are persisted
            on the first run in this folder.
    """

    is_stateful = True

    def __init__(self, spark: SparkSession, folder: str, market: Market) -> None:
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/links", ["crm_id"])
        self._keys = StoredTable(spark, f"{folder}/publisher_keys")
        if not self.table.exists():
            publisher_keys_df = self._keys.replace(publisher_keys(market.apps))
            self.table.replace(account_links(market.accounts, publisher_keys_df))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Emit the latest known change for each account in a micro-batch."""
        return last_changes(stream_df)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Delete the changed accounts' links and rematch the accounts that still exist."""
        accounts_df = upserted_accounts(batch_df)
        lookup_keys_df = account_keys(accounts_df).select(*MATCH_KEY_COLUMNS).distinct()
        publisher_keys_df = salted_join(
            self._keys.read(),
            lookup_keys_df,
            MATCH_KEY_COLUMNS,
            "left_semi",
            spread_by="publisher_id",
        )
        links_df = account_links(accounts_df, store(publisher_keys_df))
        self.table.upsert(
            links_df, remove=batch_df.filter("change_kind <> 'upsert'"), version=version
        )
