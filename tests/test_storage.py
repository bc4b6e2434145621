"""Test that table updates are atomic and scratch tables are written to the shared directory."""

from __future__ import annotations

import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from bidsieve.operators.components import connected_components
from bidsieve.session import run_concurrently
from bidsieve.sources import folders, scratch
from bidsieve.sources.exports import write_csv
from bidsieve.sources.published import publish
from bidsieve.sources.tables import AppendTable, KeyedTable, PartitionedTable
from tests.support import column, table


def test_interrupted_write_preserves_table_and_rerun_replaces_it(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    append_table = AppendTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        append_table.read()
    first_version = append_table.replace(spark.range(2))

    def fail_before_commit(path: str) -> None:
        spark.range(100).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        append_table.publish(fail_before_commit, batch_id=0)
    snapshot_df = append_table.read()
    assert not append_table.has_batch(0)

    append_table.replace(spark.range(5, 7))
    append_table.append(spark.range(1), batch_id=0)
    assert column(snapshot_df, "id", "id") == [0, 1]
    assert column(append_table.read(), "id", "id") == [0, 5, 6]
    assert append_table.has_batch(0) and not append_table.has_batch(1)
    assert (
        len(append_table.superseded()) == 2
        and first_version in append_table.superseded()
    )
    assert (tmp_path / "notes.txt").exists()


def test_external_reader_sees_single_version_after_reruns_and_interruptions(
    spark, tmp_path, monkeypatch
):
    def fail_during_write(path: str) -> None:
        spark.range(100).write.csv(path, header=True)
        raise InterruptedError

    def fail_between_renames(session, path: str, new_path: str) -> None:
        if "_drafts" in path:
            raise InterruptedError
        original_rename(session, path, new_path)

    def assert_published(expected_ids: list[str]) -> None:
        for pattern in ("current", "current/*.csv", "*"):
            assert (
                column(spark.read.csv(f"{tmp_path}/{pattern}", header=True), "id", "id")
                == expected_ids
            )

    (tmp_path / "_notes.txt").write_text("not part of the result")
    write_csv(spark.range(3), str(tmp_path))
    assert write_csv(spark.range(5, 7), str(tmp_path)) == f"{tmp_path}/current"
    with pytest.raises(InterruptedError):
        publish(spark, str(tmp_path), fail_during_write)
    original_rename = folders.rename
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "rename", fail_between_renames)
        write_csv(spark.range(100), str(tmp_path))
    assert_published(["5", "6"])
    write_csv(spark.range(1), str(tmp_path))
    assert_published(["0"])
    assert (tmp_path / "_notes.txt").exists() and len(
        list((tmp_path / "_archive").iterdir())
    ) == 2


def test_write_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "current").mkdir()
    with pytest.raises(FileExistsError):
        write_csv(spark.range(3), str(tmp_path))


def test_version_count_stays_bounded_across_appends(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path))
    for batch_id in range(50):
        append_table.append(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        assert (
            len(append_table.current()) <= 13 and append_table.last_batch() == batch_id
        )
    assert len(append_table.current()) == 8
    assert column(append_table.read(), "id", "id") == list(range(50))
    assert column(append_table.last_written(), "id", "id") == [49]


def test_connected_components_cleans_up_intermediate_tables(spark):
    with scratch.scratch_scope(spark):
        components_df = connected_components(spark.range(8).selectExpr("id", "id + 1"))
        assert (
            len(
                list(
                    Path(
                        scratch.new_scratch_path(spark).removeprefix("file:")
                    ).parent.iterdir()
                )
            )
            == 1
        )
        assert column(components_df, "component", "node") == [0] * 9


def test_compaction_preserves_rows_and_last_batch_id(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path))
    for batch_id in range(3):
        append_table.append(spark.range(batch_id), batch_id)
    append_table.compact()
    assert [version.batch_id for version in append_table.current()] == [2]
    assert column(append_table.read(), "id", "id") == [0, 0, 1]


def test_keyed_table_matches_reference_dict_across_upserts_and_compaction(
    spark, tmp_path
):
    rng = random.Random(6)
    keyed_table = KeyedTable(spark, str(tmp_path), ["key"], max_deltas=3)
    expected = {}
    for step in range(9):
        updates = {
            key: rng.choice([None, 1, 2])
            for key in rng.sample(range(10 if step % 2 else 20), 6)
        }
        updates_df = table(spark, updates.items(), "key int, value int")
        if step % 2:
            keyed_table.restate(updates_df, lambda df: df.filter("key < 10"))
            expected = {key: value for key, value in expected.items() if key >= 10}
        else:
            keyed_table.merge(updates_df)
        expected |= updates
        assert sorted(keyed_table.read().collect()) == sorted(expected.items())
        assert len(keyed_table.current()) <= 4


def test_partitions_are_overwritten_and_cleared_independently(spark, tmp_path):
    schema = "value string, year int"
    partitioned_table = PartitionedTable(spark, str(tmp_path), "year", schema)
    assert partitioned_table.read().isEmpty()
    partitioned_table.replace_partitions(
        table(spark, [("a", 1), ("b", 2), ("c", 3)], schema)
    )
    partitioned_table.replace_partitions(
        table(spark, [("B", 2)], schema), values=[2, 3]
    )
    assert sorted(partitioned_table.read().collect()) == [("B", 2), ("a", 1)]


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(3))
        )
        file_path = Path(scoped_df.inputFiles()[0].removeprefix("file://"))
        assert (
            file_path.is_relative_to(
                scratch.get_shared_root(spark).removeprefix("file:")
            )
            and file_path.exists()
        )
    assert not file_path.exists()
    assert unscoped_df.count() == 3


def test_cluster_requires_configured_shared_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_root(session)
    session.conf[scratch.CHECKPOINT_SETTING] = "hdfs:///shared"
    assert scratch.get_shared_root(session) == "hdfs:///shared"
