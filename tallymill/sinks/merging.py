"""Incremental merges into stored tables that rewrite only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Expr, as_column
from tallymill.runtime.scratch import materialize
from tallymill.sinks.outputs import Dataset, PendingSnapshot

BLOCKS_SETTING = "spark.tallymill.blocks"
IDS_PER_RUN_SETTING = "spark.tallymill.idsPerRun"
_DEFAULT_LAYOUT = {BLOCKS_SETTING: 512, IDS_PER_RUN_SETTING: 2**20}
MAX_LOG_FOLDERS = 4


def id_block(draft: PendingSnapshot, table: str, numeric_id: Expr) -> Column:
    """Return the partition expression for a table keyed by a numeric id.

    Ranges of consecutive ids map to the same block. Changes cluster on recent ids, so a merge rewrites only a few
    blocks, whereas hash partitioning would spread the same changes across all of them. A new table takes its layout
    from the session config, and the layout is persisted with the table.
    """
    configured_layout = [
        int(draft.spark.conf.get(setting, str(default)))
        for setting, default in _DEFAULT_LAYOUT.items()
    ]
    num_blocks, ids_per_run = draft.notes.setdefault(
        f"layout_of_{table}", configured_layout
    )
    if num_blocks < 1 or ids_per_run < 1 or ids_per_run.bit_count() != 1:
        raise ValueError(
            f"{BLOCKS_SETTING} must be positive, and {IDS_PER_RUN_SETTING} a power of two"
        )
    return F.pmod(
        F.shiftright(as_column(numeric_id), ids_per_run.bit_length() - 1),
        F.lit(num_blocks),
    ).cast("int")


def get_partition_values(rows: DataFrame, partition_by: str | None) -> list | None:
    """Collect the distinct partition values, or return None (all partitions) if ``partition_by`` is None.

    Partitions are months or id blocks, so the result is small enough to collect to the driver.
    """
    if partition_by is None:
        return None
    return [
        row[0]
        for row in rows.select(F.col(partition_by).cast("string")).distinct().collect()
    ]


def merge_into(
    draft: PendingSnapshot,
    name: str,
    rows: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    partition_by: str | None = None,
) -> list | None:
    """Merge ``rows`` into the table ``name``, creating it if needed, and return the partitions written (None for all).

    ``combine`` reduces rows with the same key to one row. It must be associative and commutative, like summing
    or selecting the latest version. Each key must belong to exactly one partition.
    """
    merged_df = combine(rows)
    affected_partitions = None
    if name in draft.datasets:
        changes_df = materialize(merged_df)
        affected_partitions = get_partition_values(changes_df, partition_by)
        merged_df = combine(
            draft.read(name, affected_partitions).unionByName(changes_df)
        )
    draft.write(
        **{
            name: Dataset(
                merged_df, partition_by=partition_by, replacing=affected_partitions
            )
        }
    )
    return affected_partitions


def refresh_subtotals(
    draft: PendingSnapshot,
    table: str,
    blocks: list | None,
    aggregate_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    """Update and return a table's per-block subtotals, so that computing totals scans only the changed blocks."""
    name = f"{table}_subtotals"
    subtotals_df = aggregate_fn(draft.read(table, blocks), ["block"])
    draft.write(**{name: Dataset(subtotals_df, partition_by="block", replacing=blocks)})
    return draft.read(name).drop("block")


def append_new_rows(
    draft: PendingSnapshot, name: str, rows: DataFrame, partition_by: str
) -> None:
    """Deduplicate ``rows`` and append those not already present in the log table ``name``.

    A partition that already has ``MAX_LOG_FOLDERS`` folders is compacted into one when it receives new rows, so the
    manifest stays small regardless of the number of batches.
    """
    if name not in draft.datasets:
        draft.write(**{name: Dataset(rows.distinct(), partition_by=partition_by)})
        return
    incoming_df = materialize(rows.distinct())
    new_df = materialize(
        incoming_df.subtract(
            draft.read(name, get_partition_values(incoming_df, partition_by))
        )
    )
    parts_to_compact = [
        part
        for part in get_partition_values(new_df, partition_by)
        if len(draft.paths(name, [part])) >= MAX_LOG_FOLDERS
    ]
    output_df = new_df.unionByName(draft.read(name, parts_to_compact))
    draft.write(
        **{
            name: Dataset(
                output_df, partition_by=partition_by, replacing=parts_to_compact
            )
        }
    )
