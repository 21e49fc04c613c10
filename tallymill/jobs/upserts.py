"""Upsert newly fetched API pages into stored tables.

The first run bootstraps the table from the extract. Later runs start from the stored table, ingest new and updated
extract rows, and rewrite only the id blocks affected by those or by incoming rows. The extracts are never modified.

With ``max_deltas``, up to that many consecutive runs append only their changed rows as deltas, and the next run
compacts them into the blocks. Read such a table with ``TRANSACTIONS.read`` or ``DEALS.read``, since the base files
alone are stale.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import parse_digits
from tallymill.operators.controls import require_tie
from tallymill.operators.deals import parse_deals
from tallymill.operators.matching import (
    count_distinct_keys,
    having_match,
    with_exists_flag,
)
from tallymill.operators.series import union_all
from tallymill.operators.versions import get_latest_records, upsert_if_newer
from tallymill.plans.books import Books
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.sinks.layers import LayeredTable
from tallymill.sinks.outputs import PendingSnapshot, OutputFolder
from tallymill.sources import pages

TRANSACTION_COLUMNS = (
    "transaction_id",
    "tran_type",
    "tran_date",
    "customer_id",
    "subsidiary_id",
    "modified_at",
)
DEAL_STATE_COLUMNS = (
    "deal_id",
    "amount",
    "probability",
    "stage_id",
    "owner_id",
    "closed_at",
    "is_open",
    "is_won",
    "seen_at",
)


@dataclass(frozen=True)
class VersionedTable(LayeredTable):
    """A stored table with one row per ``key``, in which a later ``version`` replaces an earlier one."""

    version: str
    on_newer: str

    def upsert(
        self,
        snapshot_store: OutputFolder,
        extract: DataFrame,
        incoming: DataFrame,
        quarantine: DataFrame,
        max_deltas: int = 0,
    ) -> DataFrame:
        """Publish and return the merged table, with each row's merge outcome in the ``action`` column.

        ``incoming`` may have a subset of the columns of ``extract``; the remaining columns keep their extract values.
        """
        if max_deltas < 0:
            raise ValueError("max_deltas must not be negative")
        target_df = extract.withColumn("extract_version", F.col(self.version))
        with snapshot_store.publish() as snapshot:
            changes_df = materialize(incoming)
            if self.name not in snapshot.datasets:
                self._merge_blocks(snapshot, target_df, changes_df)
            else:
                extract_updates = materialize(
                    self._not_taken_in(target_df, self.read(snapshot))
                )
                affected_keys = changes_df.select(self.key).union(
                    extract_updates.select(self.key)
                )
                if self.n_deltas(snapshot) < max_deltas:
                    self._merge_as_delta(
                        snapshot, extract_updates, changes_df, affected_keys
                    )
                else:
                    blocks = self.blocks_to_rewrite(snapshot, affected_keys)
                    target_df = self._take_in(
                        extract_updates, self.read(snapshot, blocks), changes_df.columns
                    )
                    self._merge_blocks(snapshot, target_df, changes_df, blocks)
            snapshot.write(quarantine=quarantine)
        return self._with_actions(snapshot).select(*extract.columns, "action")

    def _merge_blocks(
        self,
        snapshot: PendingSnapshot,
        target_df: DataFrame,
        changes_df: DataFrame,
        blocks: list | None = None,
    ) -> None:
        self.rewrite(
            snapshot,
            upsert_if_newer(
                target_df, changes_df, self.key, self.version, self.on_newer
            ),
            blocks,
        )
        self._check(target_df, self.read(snapshot, blocks))

    def _merge_as_delta(
        self,
        snapshot: PendingSnapshot,
        extract_updates: DataFrame,
        changes_df: DataFrame,
        affected_keys: DataFrame,
    ) -> None:
        target_df = self._take_in(
            extract_updates,
            materialize(having_match(self.read(snapshot), affected_keys, self.key)),
            changes_df.columns,
        )
        merged_df = upsert_if_newer(
            target_df, changes_df, self.key, self.version, self.on_newer
        )
        modified_df = with_exists_flag(
            merged_df, extract_updates, self.key, "is_fresh"
        ).filter("is_fresh OR action != 'kept'")
        if not (delta_df := materialize(modified_df.drop("is_fresh"))).isEmpty():
            self.append(snapshot, delta_df)
            self._check(
                target_df,
                having_match(self._with_actions(snapshot), affected_keys, self.key),
            )

    def _with_actions(self, snapshot: PendingSnapshot) -> DataFrame:
        """Read the table, setting ``action`` to ``kept`` for rows written by an earlier snapshot."""
        action = F.when(
            F.col("merged_in") == snapshot.number, F.col("action")
        ).otherwise("kept")
        return self.read(snapshot).withColumn("action", action)

    def _not_taken_in(self, extract: DataFrame, target_df: DataFrame) -> DataFrame:
        """Return the extract rows that are new or have a later version than the one already ingested."""
        ingested_versions = target_df.select(
            self.key, F.col("extract_version").alias("taken")
        )
        return (
            extract.join(ingested_versions, self.key, "left")
            .filter("taken IS NULL OR extract_version > taken")
            .drop("taken")
        )

    def _take_in(
        self,
        extract_updates: DataFrame,
        existing_df: DataFrame,
        page_columns: Sequence[str],
    ) -> DataFrame:
        """Upsert extract updates into the existing rows, preserving values set by a more recent API page."""
        page_values = having_match(existing_df, extract_updates, self.key).select(
            *page_columns
        )
        updated_df = upsert_if_newer(
            extract_updates, page_values, self.key, self.version, self.on_newer
        ).drop("action")
        unchanged_df = (
            with_exists_flag(existing_df, extract_updates, self.key, "is_fresh")
            .filter("NOT is_fresh")
            .select(extract_updates.columns)
        )
        return materialize(unchanged_df.unionByName(updated_df))

    def _check(self, before_df: DataFrame, after_df: DataFrame) -> None:
        """Validate that the row count and distinct key count both grew by exactly the number of inserts."""
        expected_keys = before_df.select(self.key).union(
            after_df.filter("action = 'inserted'").select(self.key)
        )
        require_tie(
            f"the table {self.name}",
            expected_keys.selectExpr("1 AS row_count", "1 AS distinct_keys"),
            union_all(
                after_df.selectExpr("1 AS row_count"),
                count_distinct_keys(after_df, self.key),
            ),
        )


TRANSACTIONS = VersionedTable(
    "transactions", key="transaction_id", version="modified_at", on_newer="updated"
)
DEALS = VersionedTable("deals", key="deal_id", version="seen_at", on_newer="replaced")


@scratch_scope()
def transaction_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    max_deltas: int = 0,
) -> DataFrame:
    """Upsert newly pulled ERP transaction headers into a stored table, keeping the latest version of each."""
    books = Books(spark, data_dir)
    items = pages.materialize_entries(
        pages.parse_erp_items(pages.deduplicate_pages(books.pages(pages.ERP_OBJECT)))
    )
    latest_df = get_latest_records(
        items.filter("problem IS NULL"),
        ["transaction_id"],
        ["modified_at", "pull_id", "page_no", "position"],
    )
    merged_df = TRANSACTIONS.upsert(
        OutputFolder(spark, output),
        extract=books.table("erp_transactions"),
        incoming=latest_df.select(*TRANSACTION_COLUMNS),
        quarantine=pages.quarantine(items),
        max_deltas=max_deltas,
    )
    return merged_df.select(*TRANSACTION_COLUMNS, "action")


@scratch_scope()
def deal_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    max_deltas: int = 0,
) -> DataFrame:
    """Upsert newly fetched CRM deal pages into a stored table, keeping the latest version of each deal.

    The stored table has all columns of the extract. Returns each deal's state and merge action.
    """
    books = Books(spark, data_dir)
    raw_records = pages.crm_records(books.pages("deals")).withColumn(
        "deal_id", parse_digits("id")
    )
    problem_expr = "CASE WHEN deal_id IS NULL THEN 'id_not_a_number' WHEN properties IS NULL THEN 'no_properties' END"
    records = pages.materialize_entries(pages.flag_problem(raw_records, problem_expr))
    latest_df = get_latest_records(
        records.filter("problem IS NULL"), ["deal_id"], pages.RECORD_ORDER
    ).selectExpr(
        "deal_id",
        "fetched_at AS seen_at",
        *(f"properties['{name}'] AS {name}" for name in pages.DEAL_PROPERTIES),
    )
    incoming_df = parse_deals(latest_df)
    extract_df = books.deals().withColumnRenamed("pulled_at", "seen_at")
    merged_df = DEALS.upsert(
        OutputFolder(spark, output),
        extract_df,
        incoming_df,
        pages.quarantine(records),
        max_deltas,
    )
    return merged_df.select(*DEAL_STATE_COLUMNS, "action")
