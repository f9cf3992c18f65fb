"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from docloom.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Parquet v2 uses delta encoding, which suits increasing values such as sorted keys and offsets.
_PARQUET_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

type Materialize = Callable[[DataFrame], DataFrame]


def new_scratch_location(spark: SparkSession) -> str:
    """Return a unique path that all executors can access for the lifetime of the application."""
    shared = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared = tempfile.gettempdir()
    return f"{_create_application_folder(spark, shared)}/{uuid4().hex}"


def materialize(rows: DataFrame, *, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. ``compact`` trades a little time for less disk space.

    Downstream reads get column pruning and accurate size statistics, and executor loss causes no recomputation.
    """
    return _written(rows, new_scratch_location(rows.sparkSession), compact=compact)


@contextmanager
def working_tables(
    spark: SparkSession, *, release_shuffles: bool = True, compact: bool = False
) -> Iterator[Materialize]:
    """Yield a :func:`materialize` function for the intermediate tables of a long job, and delete them on exit.

    A materialized step no longer needs its shuffle files, so within the block Spark can clean them up immediately.
    """
    folder = Folder(spark, new_scratch_location(spark))
    with (
        released_shuffles(spark, release_shuffles),
        folder.temporary("steps") as location,
    ):
        # Intermediate tables are mostly hashes and IDs, which don't benefit from dictionary encoding.
        yield lambda rows: _written(
            rows, f"{location}/{uuid4().hex}", dictionaries=compact, compact=compact
        )


@contextmanager
def released_shuffles(spark: SparkSession, release: bool = True) -> Iterator[None]:
    """Within the block, have Spark delete each action's shuffle files as soon as the action finishes."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, release or previous_setting)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def _written(
    rows: DataFrame, location: str, dictionaries: bool = True, compact: bool = False
) -> DataFrame:
    writer = rows.write.option("parquet.enable.dictionary", dictionaries)
    (writer.options(**_PARQUET_WRITE_OPTIONS) if compact else writer).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@cache
def _create_application_folder(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).make_temporary(f"docloom-{uuid4().hex}")
