"""Output folders with atomic commits across multiple datasets.

Each run writes a new *snapshot* alongside the previous ones and commits it by renaming a small
manifest file. If a run fails partway, the previous snapshot remains current, and readers never see a
mix of two snapshots::

    <root>/_editions/00000002.json           manifest with the location of each current dataset
    <root>/edition-2-<token>/<dataset>/      plain Parquet, CSV or JSON files

Concurrent writers to the same folder are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import new_scratch_path
from tallymill.runtime.storage import Storage
from tallymill.sinks.buckets import BucketSpec, read_bucketed, write_bucketed
from tallymill.sources.formats import READ_OPTIONS, WRITE_OPTIONS, validate_format

_UNPARTITIONED = ""


@dataclass(frozen=True)
class Dataset:
    """A DataFrame and its write configuration.

    ``partition_by`` names a non-null, low-cardinality date or integer column. If ``replacing`` lists
    partition values, only those partitions are overwritten and all others are retained; if it is
    empty, the rows are appended. A dataset with ``buckets`` is stored as Parquet and partitioned according to the
    bucket spec, which allows null partition values; its partitions can be overwritten but not appended to.
    """

    frame: DataFrame
    file_format: str = "parquet"
    partition_by: str | None = None
    replacing: Collection | None = None
    buckets: BucketSpec | None = None

    def __post_init__(self) -> None:
        validate_format(self.file_format)


class Snapshot:
    """A consistent set of datasets, with the writer's progress metadata in ``notes``."""

    def __init__(
        self, spark: SparkSession, root: str, number: int, datasets: dict, notes: dict
    ):
        self.spark = spark
        self.root = root
        self.number = number
        self.datasets = datasets
        self.notes = notes

    def partitions(self, name: str, candidates: Collection | None = None) -> list[str]:
        keys = self.datasets[name]["parts"].keys()
        return sorted(keys if candidates is None else keys & set(map(str, candidates)))

    def paths(self, name: str, partitions: Collection | None = None) -> list[str]:
        """Return the folder paths of a dataset, optionally limited to the given partitions."""
        parts = self.datasets[name]["parts"]
        return [
            f"{self.root}/{folder}"
            for key in self.partitions(name, partitions)
            for folder in parts[key]
        ]

    def all_paths(self) -> list[str]:
        return [path for name in self.datasets for path in self.paths(name)]

    def read(self, name: str, partitions: Collection | None = None) -> DataFrame:
        file_format = self.datasets[name]["format"]
        schema = StructType.fromJson(self.datasets[name]["schema"])
        if not (paths := self.paths(name, partitions)):
            return self._no_rows(schema)
        if buckets := self.datasets[name].get("buckets"):
            partition_paths = dict(
                zip(self.partitions(name, partitions), paths, strict=True)
            )
            return read_bucketed(
                self.spark, partition_paths, schema, BucketSpec(*buckets)
            )
        return self.spark.read.load(
            paths, file_format, schema, **READ_OPTIONS[file_format]
        )

    def read_or_empty(self, name: str, schema: str) -> DataFrame:
        """Read a dataset, or return an empty DataFrame if it does not exist yet, as on a job's first run."""
        return (
            self.read(name)
            if name in self.datasets
            else self._no_rows(StructType.fromDDL(schema))
        )

    def _no_rows(self, schema: StructType) -> DataFrame:
        return self.spark.range(0).select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )


class PendingSnapshot(Snapshot):
    """An uncommitted snapshot, initialized from the current one. It can be read and validated before the commit."""

    def __init__(self, current: Snapshot, file_format: str):
        super().__init__(
            current.spark,
            current.root,
            current.number + 1,
            dict(current.datasets),
            dict(current.notes),
        )
        self.folder = f"edition-{self.number}-{uuid.uuid4().hex[:12]}"
        self.file_format = file_format

    def write(self, **datasets: DataFrame | Dataset) -> None:
        """Write datasets concurrently, each replacing its previous version."""
        run_concurrently(
            self.spark,
            *(partial(self._write, name, data) for name, data in datasets.items()),
        )

    def append(self, **dataframes: DataFrame) -> None:
        """Append each DataFrame to its Parquet dataset as a new folder, creating the dataset if needed."""
        replacing_by_name = {
            name: () if name in self.datasets else None for name in dataframes
        }
        self.write(
            **{
                name: Dataset(df, replacing=replacing_by_name[name])
                for name, df in dataframes.items()
            }
        )

    def _write(self, name: str, data: DataFrame | Dataset) -> None:
        dataset = data if isinstance(data, Dataset) else Dataset(data, self.file_format)
        parts = {}
        if dataset.replacing is not None:
            replaced_keys = set(map(str, dataset.replacing))
            parts = {
                key: folders
                for key, folders in self.datasets[name]["parts"].items()
                if key not in replaced_keys
            }
        for key, folder in self._write_files(dataset, f"{self.folder}/{name}").items():
            if dataset.buckets and key in parts:
                raise ValueError(
                    f"{name} has rows for the bucketed partition {key}, which is not being replaced"
                )
            parts[key] = [*parts.get(key, []), folder]
        self.datasets[name] = {
            "format": dataset.file_format,
            "schema": dataset.frame.schema.jsonValue(),
            "parts": parts,
            "buckets": dataset.buckets,
        }

    def _write_files(self, dataset: Dataset, folder: str) -> dict[str, str]:
        """Write the dataset to a new folder and return a mapping of partition value to relative path."""
        path = f"{self.root}/{folder}"
        options = WRITE_OPTIONS[dataset.file_format]
        if dataset.buckets:
            partition_dirs = write_bucketed(dataset.frame, path, dataset.buckets)
            return {key: f"{folder}/{name}" for key, name in partition_dirs.items()}
        if dataset.partition_by is None:
            dataset.frame.write.save(path, dataset.file_format, **options)
            return {_UNPARTITIONED: folder}
        # Partition by a copy of the column so that partitions from different snapshots can be read
        # together. Rebalancing writes one file per small partition and splits large ones across tasks.
        partition_col = f"by_{dataset.partition_by}"
        rebalanced_df = dataset.frame.withColumn(
            partition_col, F.col(dataset.partition_by)
        ).hint("rebalance", partition_col)
        rebalanced_df.write.save(
            path, dataset.file_format, partitionBy=partition_col, **options
        )
        partition_dirs = [
            name
            for name in Storage(self.spark, path).names(path)
            if name.startswith(f"{partition_col}=")
        ]
        return {
            name.removeprefix(f"{partition_col}="): f"{folder}/{name}"
            for name in partition_dirs
        }


class OutputFolder:
    """The place where one job publishes; without a ``root``, a new folder under ``spark.checkpoint.dir``.

    ``file_format`` applies to frames that are written without a ``Dataset`` of their own.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, file_format: str = "parquet"
    ):
        self.spark = spark
        self.file_format = validate_format(file_format)
        self.root = str(root or new_scratch_path(spark, "output")).rstrip("/")
        self._storage = Storage(spark, self.root)
        self._own_paths: set[str] = set()

    def _index_path(self, number: int) -> str:
        return f"{self.root}/_editions/{number:08d}.json"

    def _numbers(self) -> list[int]:
        names = self._storage.names(f"{self.root}/_editions")
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def _edition(self, number: int) -> Snapshot:
        return Snapshot(
            self.spark,
            self.root,
            number,
            **json.loads(self._storage.read_text(self._index_path(number))),
        )

    def current(self) -> Snapshot:
        """Return the latest committed snapshot, or an empty one if none exists."""
        numbers = self._numbers()
        return (
            self._edition(numbers[-1])
            if numbers
            else Snapshot(self.spark, self.root, 0, {}, {})
        )

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def publish(self, **notes) -> Iterator[PendingSnapshot]:
        """Yield a pending snapshot that is committed when the block exits, or discarded if it raises."""
        draft = PendingSnapshot(self.current(), self.file_format)
        draft.notes.update(notes)
        draft_folder = f"{self.root}/{draft.folder}"
        try:
            yield draft
        except Exception:
            self._storage.remove(draft_folder)
            raise
        manifest_path = f"{draft_folder}/_index.json"
        self._storage.create_text(
            manifest_path,
            json.dumps({"datasets": draft.datasets, "notes": draft.notes}, default=str),
        )
        self._storage.move(manifest_path, self._index_path(draft.number))
        written_paths = {
            path for path in draft.all_paths() if path.startswith(f"{draft_folder}/")
        }
        self._own_paths |= {
            *written_paths,
            draft_folder,
            self._index_path(draft.number),
        }

    def superseded_paths(self) -> list[str]:
        """Return dataset folders from older snapshots that still exist but are not referenced by the current one."""
        historical_paths = {
            path
            for number in self._numbers()
            for path in self._edition(number).all_paths()
        }
        return sorted(
            filter(
                self._storage.exists, historical_paths - set(self.current().all_paths())
            )
        )

    def retire_own(self, keep: int) -> None:
        """Delete paths written by this instance that the last ``keep`` snapshots no longer reference.

        This prevents a long-running stream from filling its storage. Output from previous runs is never deleted.
        """
        retained_numbers = self._numbers()[-keep:]
        live_paths = {
            path
            for number in retained_numbers
            for path in (*self._edition(number).all_paths(), self._index_path(number))
        }
        live_paths |= {
            f"{self.root}/{path.removeprefix(self.root).split('/')[1]}"
            for path in live_paths
        }
        for path in self._own_paths - live_paths:
            self._storage.remove(path)
        self._own_paths &= live_paths
