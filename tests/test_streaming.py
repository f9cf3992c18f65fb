"""Tests that streaming jobs reach the same state regardless of micro-batch boundaries and restarts."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from docloom.cli import discover_jobs
from docloom.domain.tables import SCHEMAS, load
from docloom.jobs.cdc.lines import (
    cdc_snapshot_cutover,
    cdc_tombstone_expiry,
    cdc_versioned_upsert,
)
from tests.odd_tables import make_order_line_change, write_table


def copy_source_without_table(
    source: str, excluded_table: str, parent_dir: Path
) -> str:
    """Copy all but one table of a source. The copy is writable regardless of the original file permissions."""
    target_dir = parent_dir / "source"
    target_dir.mkdir()
    for table in SCHEMAS.keys() - {excluded_table}:
        shutil.copyfile(
            Path(source, f"{table}.parquet"), target_dir / f"{table}.parquet"
        )
    return str(target_dir)


def add_stream_file(source: str, table: str, file_number: int, rows) -> None:
    """Add a file to a streaming source, with an mtime a month before the previous file's to mimic an archive copy."""
    path = Path(source, f"{table}.parquet", f".{file_number}.parquet")
    write_table(path, table, rows)
    backdated_mtime = path.stat().st_mtime - file_number * 30 * 86_400
    os.utime(path, (backdated_mtime, backdated_mtime))
    path.rename(path.with_name(f"{file_number}.parquet"))


def test_job_consumes_change_log_until_stopped(spark, store, tmp_path):
    source = str(tmp_path / "source")
    add_stream_file(
        source,
        "change_log",
        1,
        [make_order_line_change(1, "c", 1, committed=0, arrived=0)],
    )

    def wait_for_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while store.current().number < version:
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        job_future = pool.submit(
            cdc_versioned_upsert,
            spark,
            source,
            store.root.location,
            every="200 milliseconds",
        )
        try:
            wait_for_version(1)
            add_stream_file(
                source,
                "change_log",
                2,
                [make_order_line_change(2, "d", 1, committed=1, arrived=1)],
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [(row.order_id, row.deleted) for row in job_future.result().collect()] == [
        (1, True)
    ]


def test_rejects_resuming_target_from_different_snapshot(spark, odd_source, store):
    cdc_snapshot_cutover(spark, odd_source, store.root.location)
    assert (
        store.version(1).files.read_json("run-manifest.json")["cutoverCommit"]
        == 5_000_000_000
    )
    with pytest.raises(ValueError, match="was cut over at commit 5000000000"):
        cdc_snapshot_cutover(spark, odd_source, store.root.location, commit_no=7)


def test_missing_change_log_raises_but_empty_directory_does_not(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        cdc_tombstone_expiry(spark, str(tmp_path))
    (tmp_path / "change_log.parquet").mkdir()
    assert cdc_tombstone_expiry(spark, str(tmp_path)).isEmpty()
