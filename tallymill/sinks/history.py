"""A merge-on-read SCD Type 2 table that ingests changes as appended files.

The table stores *observations*: the values a source reported for a key at a given timestamp. In the base dataset, each
observation is annotated with the version it starts, if any. A batch only appends a folder of changes, so write volume
depends on batch size rather than key distribution. Reads recompute versions only for changed keys; all other rows come
directly from the base, without a shuffle. Compaction persists that result for the affected id blocks.

Observations that do not start a version are retained, because a late-arriving earlier observation or a retraction can
turn them into version starts.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import timestamp_literal
from tallymill.operators.controls import ObservedTotals, checksum_aggregates
from tallymill.operators.matching import with_exists_flag
from tallymill.operators.series import union_all
from tallymill.sinks.merging import id_block, get_partition_values
from tallymill.sinks.outputs import Dataset, PendingSnapshot, Snapshot


@dataclass(frozen=True)
class HistoryTable:
    """Tracks the history of the ``values`` columns per integer ``key``, ordered by the timestamp column ``moment``.

    Observations with the same key and timestamp are ranked by ``precedence``, descending with nulls last. The top one
    starts a version if it is the key's first or differs from the previous one. ``source`` is the column identifying
    the delivery that an observation came from.
    """

    name: str
    key: str
    moment: str
    values: tuple[str, ...]
    precedence: tuple[str, ...]
    source: str

    @property
    def columns(self) -> list[str]:
        return [self.key, self.moment, *self.values, *self.precedence, self.source]

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def create(self, draft: PendingSnapshot, observations: DataFrame) -> None:
        self._write_base(draft, self._marked(observations.select(self.columns)), None)

    def append(
        self, draft: PendingSnapshot, observations: DataFrame, *retractions: DataFrame
    ) -> None:
        """Append observations and retract those matching a ``key`` and ``source`` pair in ``retractions``."""
        changes_df = union_all(
            observations.select(*self.columns, *alias_columns(is_withdrawal="false")),
            *(
                keys_df.select(
                    self.key, self.source, *alias_columns(is_withdrawal="true")
                )
                for keys_df in retractions
            ),
        )
        batch = ObservedTotals(changes_df, checksum_aggregates(changes_df.columns))
        draft.append(
            **{
                self.changes: batch.rows.withColumn("batch", F.lit(draft.number)).hint(
                    "rebalance"
                )
            }
        )
        batch.require_tie(
            f"the batch for {self.name}",
            draft.read(self.changes).filter(F.col("batch") == draft.number),
        )

    def compact(self, draft: PendingSnapshot) -> None:
        """Merge pending changes into the base, rewriting only the affected id blocks."""
        if self.changes in draft.datasets:
            changed_blocks_df = draft.read(self.changes).select(
                id_block(draft, self.name, self.key).alias("block")
            )
            if blocks := get_partition_values(changed_blocks_df, "block"):
                self._write_base(draft, self.observations(draft, blocks), blocks)
            del draft.datasets[self.changes]

    def observations(
        self, snapshot: Snapshot, blocks: Collection | None = None
    ) -> DataFrame:
        """Return all observations, with ``version_no``, ``valid_to`` and ``changed_fields`` set on version starts."""
        base_df = snapshot.read(self.name, blocks).drop("block")
        if self.changes not in snapshot.datasets:
            return base_df
        changes_df = snapshot.read(self.changes)
        base_df = with_exists_flag(base_df, changes_df, self.key, "has_changes")
        is_retracted = F.bool_or("is_withdrawal").over(
            Window.partitionBy(self.key, self.source)
        )
        affected_df = (
            union_all(base_df.filter("has_changes").select(self.columns), changes_df)
            .repartition(self.key)
            .withColumn("is_withdrawn", is_retracted)
            .filter("is_withdrawn IS NOT TRUE")
        )
        return (
            base_df.filter("NOT has_changes")
            .drop("has_changes")
            .unionByName(self._marked(affected_df))
        )

    def versions(self, snapshot: Snapshot) -> DataFrame:
        """Return one row per version, valid over ``[valid_from, valid_to)``; the latest version is open-ended."""
        version_starts_df = self.observations(snapshot).filter("version_no IS NOT NULL")
        validity_cols = alias_columns(valid_from=self.moment, valid_to="valid_to")
        return version_starts_df.select(
            self.key, "version_no", *self.values, *validity_cols, "changed_fields"
        )

    def as_of(self, snapshot: Snapshot, timestamp: date | datetime) -> DataFrame:
        """Return the version of each key that was valid at ``timestamp``."""
        is_expired = (F.col("valid_to") <= timestamp_literal(timestamp)).eqNullSafe(
            True
        )
        return self.versions(snapshot).filter(
            (F.col("valid_from") <= timestamp_literal(timestamp)) & ~is_expired
        )

    def _write_base(
        self, draft: PendingSnapshot, versioned_df: DataFrame, blocks: Collection | None
    ) -> None:
        base = ObservedTotals(versioned_df, checksum_aggregates(versioned_df.columns))
        output_df = base.rows.withColumn("block", id_block(draft, self.name, self.key))
        draft.write(
            **{self.name: Dataset(output_df, partition_by="block", replacing=blocks)}
        )
        base.require_tie(f"the table {self.name}", draft.read(self.name, blocks))

    def _marked(self, observations: DataFrame) -> DataFrame:
        """Add version metadata to observations that start a version. All window functions share a single sort."""
        window = Window.partitionBy(self.key).orderBy(
            self.moment, *map(F.desc, self.precedence)
        )
        prior_window, running_window = (
            window.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
        )
        changed_fields = (
            F.when(~F.col("before")[name].eqNullSafe(F.col(name)), name)
            for name in self.values
        )
        compared_df = (
            observations.withColumn(
                "counts",
                ~F.lag(self.moment).over(window).eqNullSafe(F.col(self.moment)),
            )
            .withColumn(
                "before",
                F.last(F.when(F.col("counts"), F.struct(*self.values)), True).over(
                    prior_window
                ),
            )
            .withColumn(
                "changed",
                F.when(F.isnotnull("before"), F.concat_ws(",", *changed_fields)),
            )
            .withColumn(
                "start",
                F.when(
                    F.expr("counts AND changed IS DISTINCT FROM ''"), F.col(self.moment)
                ),
            )
        )
        version_cols = {
            "version_no": F.count("start").over(running_window).cast("int"),
            "valid_to": F.expr("lead(start) IGNORE NULLS").over(window),
            "changed_fields": F.col("changed"),
        }
        is_start = F.isnotnull("start")
        return compared_df.select(
            *self.columns,
            *(F.when(is_start, col).alias(name) for name, col in version_cols.items()),
        )
