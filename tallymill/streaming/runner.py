"""Stream extract files into an output directory with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallymill.plans.books import Books
from tallymill.runtime.scratch import scratch_scope
from tallymill.runtime.storage import Storage
from tallymill.sinks.outputs import PendingSnapshot, Snapshot, OutputFolder
from tallymill.sources.extracts import read_stream


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and retention settings for a stream.

    By default, the stream processes all available files and stops. With an ``interval`` such as ``5 minutes``, it runs
    indefinitely. Superseded files are retained for ``editions_kept`` batches, so readers must finish within that time.
    """

    files_per_batch: int = 1000
    interval: str | None = None
    editions_kept: int = 10

    def __post_init__(self) -> None:
        if min(self.files_per_batch, self.editions_kept) < 1:
            raise ValueError("files_per_batch and editions_kept must be at least 1")


AVAILABLE_NOW = StreamConfig()


def run_stream(
    books: Books,
    table: str,
    output: str | None,
    process_batch: Callable[[DataFrame, PendingSnapshot], None],
    config: StreamConfig,
) -> Snapshot:
    """Call ``process_batch`` on each micro-batch of new extract files and publish its writes as one snapshot.

    Each snapshot records its batch ID, which makes replays idempotent. If the stream stops after publishing but
    before Spark commits the checkpoint, the replayed batch is skipped; if it stops earlier, nothing was published.

    Finance data may arrive arbitrarily late, so no watermark could safely evict state. State is therefore kept
    in the output tables on shared storage rather than in executor memory.
    """
    store = OutputFolder(books.spark, output)
    checkpoint_dir = f"{store.root}/_progress"
    if "batch_id" in store.current().notes and not Storage(
        books.spark, checkpoint_dir
    ).exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so it is unknown which files were read; start in a new folder"
        )

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.current().notes.get("batch_id", -1):
            with scratch_scope(), store.publish(batch_id=batch_id) as snapshot:
                process_batch(batch, snapshot)
            store.retire_own(config.editions_kept)

    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    query = (
        read_stream(books.spark, books.data_dir, table, config.files_per_batch)
        .writeStream.foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not store.current().datasets:
        # No files have arrived yet; publish empty tables so that readers still get the schema.
        with store.publish() as snapshot:
            process_batch(books.table(table).limit(0), snapshot)
    return store.current()
