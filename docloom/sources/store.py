"""Atomic publishing of a job's Parquet tables and sidecar files.

Each run writes to its own folder and then adds one numbered commit file that lists the folders of each
table. Readers use the latest commit, so a rerun replaces the previous output, an interrupted run has no
effect, and nothing is ever overwritten in place.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from docloom.operators.frames import constant_rows
from docloom.session import map_concurrently
from docloom.sources.files import Folder
from docloom.sources.scratch import new_scratch_location

PARTS_PER_MERGE = 16

_RUN_FOLDER_GLOB = "v[0-9]*-*"
_LOG = logging.getLogger(__name__)


class Version:
    """A snapshot of the tables, sidecar files and properties at one commit."""

    def __init__(
        self,
        root: Folder,
        number: int,
        folder: str,
        tables: Mapping,
        properties: Mapping,
    ):
        self.root = root
        self.number = number
        self.folder = folder
        self.tables = dict(tables)
        self.properties = dict(properties)
        self.files = root.child(folder)

    def read(self, table: str) -> DataFrame:
        return self.read_parts(table, self.parts(table))

    def parts(self, table: str) -> list[str]:
        """Return the table's data folders, oldest first."""
        return self.tables[table]["parts"] if table in self.tables else []

    def read_parts(self, table: str, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return constant_rows(
                self.root.spark, [], self.schema(table).toNullable().toDDL()
            )
        return self.root.spark.read.schema(self.schema(table)).parquet(
            *map(self.root.path, parts)
        )

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self._entry(table)["schema"])

    def notes(self, table: str) -> dict[str, Any]:
        """Return the metadata that the writer recorded about the table's parts."""
        return self._entry(table).get("notes", {})

    def _entry(self, table: str) -> dict[str, Any]:
        if table not in self.tables:
            raise LookupError(
                f"no table {table!r} is published in {self.root.location}"
            )
        return self.tables[table]


class Draft(Version):
    """An uncommitted version, visible only to its writer until :meth:`commit`."""

    def __init__(self, base: Version):
        number = base.number + 1
        super().__init__(
            base.root,
            number,
            f"v{number:06d}-{uuid4().hex[:12]}",
            base.tables,
            base.properties,
        )
        self.base = base

    def write(
        self,
        table: str,
        df: DataFrame,
        *,
        kept_parts: Sequence[str] = (),
        audit_columns: Sequence[str] = (),
        rows_per_file: int | None = None,
        compact: bool = False,
    ) -> DataFrame:
        """Overwrite a table with ``df``, retaining ``kept_parts``, and return the new rows read back from storage.

        ``audit_columns`` are written and returned, but excluded from the published schema. ``compact`` trades a little
        time for less disk space.
        """
        part = f"{self.folder}/{table}/{uuid4().hex[:12]}"
        _create_writer(df, rows_per_file).parquet(
            self.root.path(part), compression="zstd" if compact else None
        )
        published_schema = StructType(
            [field for field in df.schema if field.name not in audit_columns]
        )
        self.tables[table] = {
            "schema": published_schema.jsonValue(),
            "parts": [*kept_parts, part],
        }
        return self.root.spark.read.schema(df.schema).parquet(self.root.path(part))

    def write_split(
        self,
        df: DataFrame,
        table_sql: str,
        columns: Mapping[str, Sequence[str]],
        rows_per_file: int | None = None,
    ) -> None:
        """Overwrite several tables in one pass, each with its own ``columns``. ``table_sql`` routes rows to tables."""
        part = f"{self.folder}/{uuid4().hex[:12]}"
        _create_writer(
            df.selectExpr("*", f"{table_sql} AS `table`"), rows_per_file
        ).parquet(self.root.path(part), partitionBy="table")
        for table, column_names in columns.items():
            parts = [path for path in [f"{part}/table={table}"] if self.root.has(path)]
            self.tables[table] = {
                "schema": df.select(*column_names).schema.jsonValue(),
                "parts": parts,
            }

    def write_parts(
        self,
        table: str,
        df: DataFrame,
        *,
        by: str | None = None,
        rows_per_page: int | None = None,
    ) -> list[str]:
        """Write one part, or one per value of the partition column ``by``. Register them with :meth:`set_parts`."""
        part = f"{self.folder}/{table}/{uuid4().hex[:12]}"
        writer = (
            df.write.option("parquet.page.row.count.limit", rows_per_page)
            if rows_per_page
            else df.write
        )
        writer.parquet(self.root.path(part), partitionBy=by)
        return (
            [f"{part}/{name}" for name in self.root.names(f"{part}/{by}=*")]
            if by
            else [part]
        )

    def set_parts(
        self,
        table: str,
        parts: Sequence[str],
        schema: StructType | None = None,
        notes: Mapping | None = None,
    ) -> None:
        """Set the parts that make up a table. The schema and notes are unchanged unless provided."""
        updates = {
            "parts": list(parts),
            "schema": schema and schema.jsonValue(),
            "notes": notes,
        }
        self.tables[table] = self.tables.get(table, {}) | {
            key: value for key, value in updates.items() if value is not None
        }

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        written_dfs = map_concurrently(
            self.root.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written_dfs))

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table and return only the new rows, read back from storage.

        Uses tiered compaction: every sixteen parts at one level are merged into one part at the next, so a
        table that is appended to every minute keeps few parts, and each row is rewritten only a few times.
        """
        append_count = self.tables.get(table, {}).get("appends", 0) + 1
        appended_df = self.write(table, df, kept_parts=self.parts(table))
        full_levels = next(
            level for level in count() if append_count % PARTS_PER_MERGE ** (level + 1)
        )
        if full_levels:
            parts = self.parts(table)
            num_to_merge = 1 + full_levels * (PARTS_PER_MERGE - 1)
            self.write(
                table,
                self.read_parts(table, parts[-num_to_merge:]),
                kept_parts=parts[:-num_to_merge],
            )
        self.tables[table]["appends"] = append_count
        return appended_df

    def append_all(self, tables: Mapping[str, DataFrame]) -> None:
        map_concurrently(
            self.root.spark, lambda name: self.append(name, tables[name]), tables
        )

    def commit(self) -> None:
        """Publish the draft. Raises ``FileExistsError`` if another writer has committed since it was created."""
        _write_commit(self, self.number)


class Store:
    """A versioned output location. Defaults to scratch storage that lasts only as long as the application."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.root = Folder(spark, location or new_scratch_location(spark))

    def current(self) -> Version:
        return self.version(self._latest_number())

    def version(self, number: int) -> Version:
        """Load a committed version. Version 0 is the empty state before the first commit."""
        if number == 0:
            return Version(self.root, 0, "", {}, {})
        return Version(self.root, number, **self.root.read_json(_commit_path(number)))

    def read(self, table: str) -> DataFrame:
        return self.current().read(table)

    def begin(self, **properties: Any) -> Draft:
        draft = Draft(self.current())
        draft.properties.update(properties)
        return draft

    @contextmanager
    def publish(self, **properties: Any) -> Iterator[Draft]:
        """Yield a draft and commit it if the block exits without an error."""
        draft = self.begin(**properties)
        yield draft
        draft.commit()

    def restore(self, number: int) -> None:
        """Roll back to an earlier version by republishing it as a new commit."""
        _write_commit(self.version(number), self._latest_number() + 1)

    def run_folders(self) -> tuple[list[Folder], list[Folder]]:
        """Return the folders of committed runs and of uncommitted runs, as two lists."""
        latest = self._latest_number()
        committed = []
        uncommitted = []
        for name in self.root.names(_RUN_FOLDER_GLOB):
            is_committed = (
                _parse_run_number(name) <= latest
                and self.version(_parse_run_number(name)).folder == name
            )
            (committed if is_committed else uncommitted).append(self.root.child(name))
        return committed, uncommitted

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders that none of the latest versions references. Deleting them is left to the location's owner."""
        latest = self._latest_number()
        referenced = set()
        for number in range(max(latest - keep_versions, 0) + 1, latest + 1):
            version = self.version(number)
            referenced.add(version.folder)
            referenced.update(
                part.split("/")[0]
                for table in version.tables
                for part in version.parts(table)
            )
        candidates = (
            name
            for name in self.root.names(_RUN_FOLDER_GLOB)
            if _parse_run_number(name) <= latest
        )
        return [self.root.path(name) for name in candidates if name not in referenced]

    def _latest_number(self) -> int:
        """Find the latest commit number by exponential search, which relies on commit numbers having no gaps."""
        latest, stride = 0, 1
        while stride:
            if self.root.has(_commit_path(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest


def _create_writer(df: DataFrame, rows_per_file: int | None) -> DataFrameWriter:
    return (
        df.write.option("maxRecordsPerFile", rows_per_file)
        if rows_per_file
        else df.write
    )


def _parse_run_number(folder: str) -> int:
    return int(folder[1:].split("-")[0])


def _commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"


def _write_commit(version: Version, number: int) -> None:
    temp_path = f"commits/pending-{uuid4().hex}"
    record = {
        "folder": version.folder,
        "tables": version.tables,
        "properties": version.properties,
    }
    version.root.write_json(temp_path, record)
    version.root.rename(temp_path, _commit_path(number))
    _LOG.info(
        "published version %d of %s: %s",
        number,
        version.root.location,
        version.properties,
    )
