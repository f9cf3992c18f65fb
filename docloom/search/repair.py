"""Reconcile a persisted index of nested documents with its source, writing only the differences.

Ids are hash-partitioned into chunks. Documents for all pending chunks are rebuilt in a single pass over the source and
staged in one scratch directory per chunk. Each chunk diffs its staged documents against its own index buckets, then
writes inserts, updates and tombstones for deletes. A journal records completed chunks, so an interrupted run resumes
with the remaining ones. Changes become visible to readers only after the index has been read back and its checksum
matches that of the rebuilt documents.

A repair can be restricted to a set of suspect ids. It then reads and verifies only the index pages containing them.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.types import StructType

from docloom.operators.frames import constant_rows
from docloom.operators.nested_diff import (
    DELETED,
    KEPT,
    OUTCOMES,
    diff_documents,
    document_hash,
)
from docloom.session import map_concurrently
from docloom.sources import ledger
from docloom.sources.bucketed import (
    BucketedTable,
    hash_slot,
    slot_range_index,
    split_slot_ranges,
)
from docloom.sources.files import Folder
from docloom.sources.journal import Journal
from docloom.sources.scratch import Materialize, new_scratch_location, working_tables
from docloom.sources.store import Draft, Store, Version

# Rebuilds documents from the source, given an id predicate and the indexed ids that match it.
type Build = Callable[[Column, DataFrame], DataFrame]

_ENTRY_SCHEMA = (
    ", ".join(f"{outcome} long" for outcome in OUTCOMES)
    + ", resumed_chunks int, changed_fields map<string, long>"
)


class RepairError(RuntimeError):
    """Raised when the repaired index fails validation and is not published."""


@dataclass(frozen=True)
class DocumentIndex:
    """Documents keyed by a unique ``id_column``. Repairs preserve indexed fields that are missing from the source."""

    store: Store
    id_column: str

    @property
    def table(self) -> BucketedTable:
        return BucketedTable("documents", (self.id_column,), bulky=True)

    def exists(self) -> bool:
        return self.table.exists(self.store.current())

    def start(self, documents: DataFrame) -> None:
        """Initialize the index by publishing a copy of existing documents."""
        rows = documents.select(
            self.id_column,
            struct(*documents.drop(self.id_column).columns).alias("document"),
        )
        with self.store.publish() as draft:
            self.table.load(
                draft,
                rows.selectExpr(
                    "*", f"'{KEPT}' AS outcome", "FALSE AS deleted", "0 AS version"
                ),
            )

    def documents(self, version: Version | None = None) -> DataFrame:
        return self.table.live_rows(version or self.store.current()).select(
            self.id_column, "document.*"
        )

    def outcomes(
        self, version: Version, suspects: DataFrame | None = None
    ) -> DataFrame:
        """Return the documents in ``version`` and the ids deleted by its repair, each with its repair outcome."""
        rows = self.table.rows(version, suspects).filter(
            f"NOT deleted OR version = {version.number}"
        )
        outcome_sql = f"IF(version = {version.number}, outcome, '{KEPT}') AS outcome"
        return rows.selectExpr(self.id_column, outcome_sql, "document.*")

    def repair(
        self,
        build: Build,
        plan: Mapping[str, Any],
        num_chunks: int,
        run_id: str | None = None,
        max_deleted_ratio: float = 1.0,
        suspects: DataFrame | None = None,
    ) -> Version:
        """Reconcile the index with the output of ``build`` and record the run in the ledger.

        ``plan`` must identify every input that the rebuilt documents depend on. The repair is not published if
        verification fails or if more than ``max_deleted_ratio`` of the examined documents would be deleted, which
        guards against a truncated source.

        ``suspects`` is an optional materialized table of ids, which must be determined by the plan. If given, all
        other documents are left unchanged.
        """
        if num_chunks < 1:
            raise ValueError("a repair needs at least one chunk")
        draft = self.store.begin()
        spark = self.store.spark
        slot_ranges = split_slot_ranges(num_chunks)
        journal = Journal(draft, {**plan, "chunks": num_chunks})
        completed_steps = journal.finished()
        pending_chunks = [
            chunk_id
            for chunk_id in range(num_chunks)
            if f"chunk-{chunk_id}" not in completed_steps
        ]
        with (
            self._fresh_documents(
                draft.base, build, suspects, num_chunks, pending_chunks
            ) as read_chunk,
            working_tables(spark, release_shuffles=False) as materialize_temp,
        ):

            def process_chunk(chunk_id: int) -> dict:
                return journal.step(
                    f"chunk-{chunk_id}",
                    lambda: self._repair_chunk(
                        draft,
                        slot_ranges[chunk_id],
                        read_chunk(chunk_id),
                        suspects,
                        materialize_temp,
                    ),
                )

            reports = map_concurrently(spark, process_chunk, range(num_chunks))
        self.table.attach(
            draft,
            {
                part: rows
                for report in reports
                for part, rows in report["batch"].items()
            },
        )

        counts, field_counts = (
            sum((Counter(report[key]) for report in reports), Counter())
            for key in ("counts", "fields")
        )
        try:
            self._verify(
                draft,
                counts,
                sum(report["checksum"] for report in reports),
                max_deleted_ratio,
                suspects,
            )
        except RepairError:
            # Commit the rejection separately, so the next run starts a new journal instead of reusing these chunks.
            with self.store.publish() as rejection_draft:
                self._record(
                    rejection_draft,
                    None,
                    "refused",
                    counts,
                    len(journal.resumed),
                    field_counts,
                )
            raise
        self._record(
            draft,
            run_id,
            "repair" if suspects is None else "targeted",
            counts,
            len(journal.resumed),
            field_counts,
        )
        if counts.total() > counts[KEPT]:
            draft.properties["before_repair"] = draft.base.number
        draft.commit()
        return draft

    def roll_back(self, run_id: str | None = None) -> DataFrame:
        """Undo the latest repair that made changes and return the ledger entry. Each call undoes one more repair."""
        with self.store.publish() as draft:
            if (version_number := draft.properties.get("before_repair")) is None:
                raise LookupError(
                    f"{self.store.root.location} has no repair to roll back"
                )
            previous = self.store.version(version_number)
            draft.tables[self.table.name] = previous.tables[self.table.name]
            draft.properties["before_repair"] = previous.properties.get("before_repair")
            return self._record(draft, run_id, "rollback", Counter(), 0, {})

    @contextmanager
    def _fresh_documents(
        self,
        base: Version,
        build: Build,
        suspects: DataFrame | None,
        num_chunks: int,
        pending_chunks: Sequence[int],
    ) -> Iterator[Callable[[int], DataFrame]]:
        """Build and stage all ``pending_chunks`` in one pass, and yield a function that reads a chunk by its id."""
        spark = self.store.spark
        chunk_column = slot_range_index(self.id_column, num_chunks)
        with Folder(spark, new_scratch_location(spark)).temporary("fresh") as location:
            staging = Store(spark, location).begin()
            if pending_chunks:
                is_pending = (
                    chunk_column.isin(pending_chunks)
                    if len(pending_chunks) < num_chunks
                    else lit(True)
                )
                rebuilt = build(
                    is_pending,
                    self.table.live_rows(base, suspects)
                    .select(self.id_column)
                    .filter(is_pending),
                )
                if suspects is not None:
                    rebuilt = rebuilt.join(suspects, self.id_column, "left_semi")
                chunked = rebuilt.withColumn(
                    "_chunk",
                    chunk_column if len(pending_chunks) > 1 else lit(pending_chunks[0]),
                )
                if len(pending_chunks) > 1:
                    chunked = chunked.hint("rebalance", col("_chunk"))
                staging.set_parts(
                    "fresh",
                    staging.write_parts("fresh", chunked, by="_chunk"),
                    rebuilt.schema,
                )
            parts_by_chunk = {
                int(part.rpartition("=")[2]): [part] for part in staging.parts("fresh")
            }
            yield lambda chunk_id: staging.read_parts(
                "fresh", parts_by_chunk.get(chunk_id, [])
            )

    def _indexed(
        self, version: Version, slots: range, suspects: DataFrame | None
    ) -> DataFrame:
        if suspects is None:
            rows = self.table.rows_in(version, slots)
        else:
            rows = self.table.rows(
                version,
                suspects.filter(hash_slot(self.id_column).between(slots[0], slots[-1])),
            )
        return rows.filter("NOT deleted").select(self.id_column, "document.*")

    def _repair_chunk(
        self,
        draft: Draft,
        slots: range,
        rebuilt: DataFrame,
        suspects: DataFrame | None,
        materialize_temp: Materialize,
    ) -> dict:
        schema = self._shape(draft)
        indexed = self._indexed(draft.base, slots, suspects)
        merged_fields = (
            col("new" if name in rebuilt.columns else "old")[name].alias(name)
            for name in schema.names
        )
        merged_document = when(
            col("outcome") != DELETED, struct(*merged_fields).cast(schema)
        )
        # For unchanged documents, materialize only the hash, not the content.
        diff = materialize_temp(
            diff_documents(indexed, rebuilt, [self.id_column]).select(
                self.id_column,
                when(col("outcome") != KEPT, merged_document).alias("document"),
                "outcome",
                "changed",
                when(
                    col("outcome") != DELETED, document_hash(merged_document, schema)
                ).alias("hash"),
            )
        )
        changes = diff.filter(f"outcome <> '{KEPT}'").selectExpr(
            self.id_column,
            "document",
            "outcome",
            f"outcome = '{DELETED}' AS deleted",
            f"{draft.number} AS version",
        )
        report = {
            "batch": self.table.write_batch(draft, changes),
            "counts": {},
            "fields": {},
            "checksum": 0,
        }
        # Count each document once under the empty path, and once more for each changed field.
        exploded = diff.withColumn(
            "path", expr("explode(array_prepend(coalesce(changed, array()), ''))")
        )
        for outcome, path, count, checksum in (
            exploded.groupBy("outcome", "path")
            .agg(*_count_and_checksum("hash"))
            .collect()
        ):
            report["fields" if path else "counts"][path or outcome] = count
            report["checksum"] += 0 if path else int(checksum)
        return report

    def _verify(
        self,
        draft: Draft,
        counts: Counter,
        checksum: int,
        max_deleted_ratio: float,
        suspects: DataFrame | None,
    ) -> None:
        indexed_count = sum(counts[outcome] for outcome in OUTCOMES[1:])
        if counts[DELETED] > max_deleted_ratio * indexed_count:
            raise RepairError(
                f"{counts[DELETED]} of {indexed_count} documents would be deleted"
            )
        stored = self.table.live_rows(draft, suspects)
        hashes = stored.select(
            document_hash(col("document"), self._shape(draft)).alias("hash")
        )
        actual = tuple(hashes.agg(*_count_and_checksum("hash")).first())
        expected = (counts.total() - counts[DELETED], checksum)
        if actual != expected:
            raise RepairError(
                f"the index reads back with the count and checksum {actual}, not {expected}"
            )

    def _record(
        self,
        draft: Draft,
        run_id: str | None,
        action: str,
        counts: Counter,
        num_resumed: int,
        field_counts: Mapping[str, int],
    ) -> DataFrame:
        entry = (
            *(counts[outcome] for outcome in OUTCOMES),
            num_resumed,
            sorted(field_counts.items()),
        )
        rows = constant_rows(self.store.spark, [entry], _ENTRY_SCHEMA)
        return ledger.record(draft, run_id, rows, action=action, version=draft.number)

    def _shape(self, version: Version) -> StructType:
        return version.schema(self.table.name)["document"].dataType.toNullable()


def _count_and_checksum(hash_column: str) -> tuple[Column, Column]:
    return F.count("*"), expr(
        f"coalesce(sum(CAST({hash_column} AS DECIMAL(28, 0))), 0)"
    )
