from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import materialize_all, new_scratch_path, scratch_scope
from tallymill.sinks.outputs import Dataset, OutputFolder
from tallymill.sources.formats import FILE_FORMATS
from tests.company import utc_timestamp, day
from tests.odd_company import TEXTS
from tests.support import SimulatedJobFailure, records, values


def test_failed_publish_keeps_previous_snapshot_and_cleans_up_files(spark, output):
    store = OutputFolder(spark, output)
    with store.publish(loaded=1) as snapshot:
        snapshot.write(a=spark.range(1), b=spark.range(2))
    files_before = sorted(Path(output).rglob("*"))
    with pytest.raises(SimulatedJobFailure), store.publish(loaded=2) as snapshot:
        snapshot.write(a=spark.range(5))
        assert (snapshot.read("a").count(), store.read("a").count()) == (5, 1)
        raise SimulatedJobFailure
    assert store.current().notes == {"loaded": 1}
    assert sorted(Path(output).rglob("*")) == files_before


def test_publish_preserves_other_datasets_and_unmanaged_files(spark, output):
    Path(output).mkdir()
    Path(output, "notes.txt").write_text("not ours")
    store = OutputFolder(spark, output)
    with store.publish() as snapshot:
        snapshot.write(a=spark.range(1), b=spark.range(2))
    previous_df = store.read("a")
    previous_paths = snapshot.paths("a")
    with store.publish() as snapshot:
        snapshot.write(a=spark.range(3))
    assert [df.count() for df in (previous_df, store.read("a"), store.read("b"))] == [
        1,
        3,
        2,
    ]
    assert store.superseded_paths() == previous_paths
    assert Path(output, "notes.txt").read_text() == "not ours"


def test_cleanup_deletes_only_superseded_files_from_current_run(spark, output):
    with OutputFolder(spark, output).publish() as previous_run_snapshot:
        previous_run_snapshot.write(table=Dataset(spark.range(2), partition_by="id"))
    store, snapshots = OutputFolder(spark, output), []
    for ids in ([0, 1], [0], [0], [0]):
        with store.publish() as snapshot:
            snapshot.write(
                table=Dataset(spark.range(len(ids)), partition_by="id", replacing=ids)
            )
        store.retire_own(keep=2)
        snapshots.append(snapshot)
    paths_exist = [
        [Path(path).exists() for path in snapshot.paths("table")]
        for snapshot in (previous_run_snapshot, *snapshots)
    ]
    assert paths_exist == [
        [True, True],
        [False, True],
        [False, True],
        [True, True],
        [True, True],
    ]
    assert not Path(output, snapshots[1].folder).exists()
    assert values(store.read("table"), "id") == [(0,), (1,)]


def test_concurrent_publish_rejects_later_commit(spark, output):
    store = OutputFolder(spark, output)
    with pytest.raises(FileExistsError), store.publish(writer="slow"):
        with OutputFolder(spark, output).publish(writer="fast"):
            pass
    assert store.current().notes == {"writer": "fast"}


def test_partition_overwrite_clears_partitions_with_no_new_rows(spark, output):
    store = OutputFolder(spark, output)
    with store.publish() as snapshot:
        snapshot.write(
            table=Dataset(
                spark.range(3).selectExpr("id", "'old' AS age"), partition_by="id"
            )
        )
    with store.publish() as snapshot:
        snapshot.write(
            table=Dataset(
                spark.range(1).selectExpr("id", "'new' AS age"),
                partition_by="id",
                replacing=[0, 1],
            )
        )
    assert values(store.read("table"), "id age") == [(0, "new"), (2, "old")]


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_all_formats_round_trip_losslessly(spark, output, file_format):
    texts = [
        *TEXTS,
        "\n",
        "\r",
        "ends in\r\n",
        "\ttab",
        "\\N",
        '\\"',
        "nul\0inside",
        "\0",
        "\u2028",
        "\ufeffmarked",
        "x" * 100_000,
    ]
    rows = [
        (
            text,
            n,
            Decimal("-0.01"),
            0.1 + 0.2,
            utc_timestamp("1500-03-01 01:02:03.000004"),
            day("2026-04"),
            n % 2 == 0,
        )
        for n, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        [*rows, (None, -1, *[None] * 5)],
        "t string, n int, m decimal(18,2), d double, at timestamp, on date, b boolean",
    )
    with OutputFolder(spark, output).publish() as snapshot:
        snapshot.write(rows=Dataset(df, file_format))
    assert records(snapshot.read("rows").orderBy("n")) == records(df.orderBy("n"))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope():
        assert [
            df.count() for df in materialize_all(spark.range(1), spark.range(2))
        ] == [1, 2]
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 2
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_concurrent_actions_inherit_caller_job_group(spark):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "month end")
    try:
        assert (
            run_concurrently(
                spark, *[lambda: context.getLocalProperty("spark.jobGroup.id")] * 2
            )
            == ["month end"] * 2
        )
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
