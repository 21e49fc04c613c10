"""A merge-on-read table with one row per key that stores upserts as appended deltas.

With scattered changes, rewriting the affected id blocks would rewrite the whole table. A delta contains only the
changed rows. Reads shuffle the deltas to find the latest row per key and exclude those keys from the base with an
anti join.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.controls import ObservedTotals, checksum_aggregates
from tallymill.operators.versions import get_latest_records
from tallymill.runtime.sizing import broadcast_if_small
from tallymill.sinks.merging import id_block, get_partition_values
from tallymill.sinks.outputs import Dataset, PendingSnapshot, Snapshot


@dataclass(frozen=True)
class LayeredTable:
    """A base dataset partitioned into blocks of the integer ``key``, plus deltas that override it.

    The ``merged_in`` column holds the number of the snapshot that wrote each row.
    """

    name: str
    key: str

    @property
    def deltas(self) -> str:
        return f"{self.name}_deltas"

    def n_deltas(self, snapshot: Snapshot) -> int:
        return (
            len(snapshot.paths(self.deltas)) if self.deltas in snapshot.datasets else 0
        )

    def read(self, snapshot: Snapshot, blocks: Collection | None = None) -> DataFrame:
        """Return the latest row per key, optionally limited to the blocks returned by ``blocks_to_rewrite``."""
        base_df = snapshot.read(self.name, blocks).drop("block")
        if not self.n_deltas(snapshot):
            return base_df
        deltas_df = snapshot.read(self.deltas)
        unchanged_df = base_df.join(
            broadcast_if_small(deltas_df.select(self.key)), self.key, "left_anti"
        )
        return unchanged_df.unionByName(
            get_latest_records(deltas_df, [self.key], ["merged_in"])
        )

    def append(self, draft: PendingSnapshot, rows: DataFrame) -> None:
        """Upsert rows by appending a delta. The write is checksummed because a lost row would expose a stale one."""
        delta = ObservedTotals(rows, checksum_aggregates(rows.columns))
        draft.append(
            **{
                self.deltas: delta.rows.withColumn(
                    "merged_in", F.lit(draft.number)
                ).hint("rebalance")
            }
        )
        written_df = draft.read(self.deltas).filter(F.col("merged_in") == draft.number)
        delta.require_tie(f"the delta of {self.name}", written_df)

    def blocks_to_rewrite(self, draft: PendingSnapshot, keys_df: DataFrame) -> list:
        """Return the blocks containing any key from ``keys_df`` or from an existing delta."""
        keys_df = keys_df.select(self.key)
        if self.n_deltas(draft):
            keys_df = keys_df.union(draft.read(self.deltas).select(self.key))
        return get_partition_values(
            keys_df.select(id_block(draft, self.name, self.key).alias("block")), "block"
        )

    def rewrite(
        self, draft: PendingSnapshot, rows: DataFrame, blocks: Collection | None = None
    ) -> None:
        """Overwrite the whole table, or the blocks returned by ``blocks_to_rewrite``, and drop all deltas."""
        metadata_cols = {
            "merged_in": F.lit(draft.number),
            "block": id_block(draft, self.name, self.key),
        }
        draft.write(
            **{
                self.name: Dataset(
                    rows.withColumns(metadata_cols),
                    partition_by="block",
                    replacing=blocks,
                )
            }
        )
        draft.datasets.pop(self.deltas, None)
