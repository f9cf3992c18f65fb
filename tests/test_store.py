"""Tests that publishing is atomic and never deletes existing files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from docloom.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_location,
)


def test_rerun_overwrites_table_and_can_be_rolled_back(spark, store):
    for row_count in (1, 2, 3):
        with store.publish(size=row_count) as draft:
            draft.write("numbers", spark.range(row_count))
    assert (store.read("numbers").count(), store.current().properties) == (
        3,
        {"size": 3},
    )
    assert store.superseded_folders() == [store.version(1).files.location]

    store.restore(1)
    assert (store.read("numbers").count(), store.current().number) == (1, 4)
    assert store.superseded_folders() == [store.version(2).files.location]


def test_failed_run_publishes_nothing(spark, store):
    with store.publish() as draft:
        draft.write("first", spark.range(1))
    with pytest.raises(RuntimeError), store.publish() as draft:
        draft.write_all({"first": spark.range(5), "second": spark.range(5)})
        raise RuntimeError("stopped")
    assert store.read("first").count() == 1
    with pytest.raises(LookupError):
        store.read("second")


def test_only_first_concurrent_commit_succeeds(store):
    first_draft = store.begin(writer=1)
    second_draft = store.begin(writer=2)
    first_draft.commit()
    with pytest.raises(FileExistsError):
        second_draft.commit()
    assert store.current().properties == {"writer": 1}


def test_commits_preserve_existing_files(spark, store, output):
    unrelated_file = Path(output, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    for _ in range(20):
        store.begin().commit()
    assert (store.current().number, unrelated_file.read_text()) == (20, "mine")


def test_repeated_appends_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr("docloom.sources.store.PARTS_PER_MERGE", 3)
    part_counts = []
    for i in range(10):
        with store.publish() as draft:
            draft.append("numbers", spark.range(i, i + 1, numPartitions=1))
        part_counts.append(len(draft.parts("numbers")))
    assert part_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert sorted(row.id for row in store.read("numbers").collect()) == list(range(10))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        new_scratch_location(cluster_session)
