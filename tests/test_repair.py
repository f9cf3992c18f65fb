"""Tests for order index repair and export recovery after a failure at any stage."""

from collections import Counter
from datetime import datetime
from operator import xor
from pathlib import Path

import pytest
import xxhash
from pyspark.sql.functions import col

from docloom.domain.tables import load
from docloom.jobs import load_equivalent_sql
from docloom.jobs.serving.reindex import index_partial_reindex, index_rollback
from docloom.operators.frames import constant_rows
from docloom.operators.nested_diff import diff_documents, document_hash
from docloom.search.repair import DocumentIndex, RepairError
from docloom.sources.bucketed import BucketedTable
from tests.compare import assert_same_rows, query_duckdb, read_table_rows
from tests.odd_tables import make_edge_case_tables, write_tables


def stop(*_):
    raise RuntimeError("stopped")


def get_file_mtimes(directory: str, pattern: str = "*") -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob(pattern)}


def test_arrays_are_compared_as_multisets_at_every_depth(spark):
    schema = """id int, who struct<name string, tags array<string>>, lines array<struct<parts array<int>>>,
        notes map<int, int>"""
    cases = [
        (
            (("a", ["x", "y"]), [([1, 2],), None, ([3],)], [(1, 1), (2, 2)]),
            (("a", ["y", "x"]), [([3],), ([2, 1],), None], [(2, 2), (1, 1)]),
            None,
        ),
        (
            (None, [([1],), ([1],), ([2],)], None),
            (None, [([1],), ([2],), ([2],)], None),
            ["lines"],
        ),
        ((None, None, []), (None, [], None), ["lines", "notes"]),
        ((None, [None], None), ((None, None), [(None,)], None), ["who", "lines"]),
        ((("a", []), [], None), (("A", []), [], None), ["who.name"]),
    ]
    old_df = constant_rows(
        spark,
        [
            *((doc_id, *case[0]) for doc_id, case in enumerate(cases)),
            (8, None, None, None),
        ],
        schema,
    )
    new_df = constant_rows(
        spark,
        [
            *((doc_id, *case[1]) for doc_id, case in enumerate(cases)),
            (9, None, None, None),
        ],
        schema,
    )
    diff_df = diff_documents(old_df, new_df, ["id"])
    document_schema = diff_df.schema["new"].dataType
    hashes_match = document_hash(col("old"), document_schema) == document_hash(
        col("new"), document_schema
    )
    actual_df = diff_df.select("id", "outcome", "changed", hashes_match)
    assert sorted(actual_df.collect()) == [
        *(
            (
                doc_id,
                "rewritten" if changed_paths else "kept",
                changed_paths,
                not changed_paths,
            )
            for doc_id, (*_, changed_paths) in enumerate(cases)
        ),
        (8, "deleted", None, False),
        (9, "added", None, False),
    ]


def test_repair_is_incremental_idempotent_and_supports_rollback(
    spark, sample_source, store
):
    index = DocumentIndex(store, "order_id")
    expected = query_duckdb(sample_source, load_equivalent_sql("index_partial_reindex"))
    counts = Counter(row["outcome"] for row in expected)
    source_mtimes = get_file_mtimes(sample_source)
    result_df = index_partial_reindex(
        spark, sample_source, store.root.location, chunks=2, run_id="first"
    )
    assert_same_rows(result_df, expected)
    initial_version = store.version(1)
    repaired_version = store.current()
    new_parts = [
        part
        for part in repaired_version.parts("documents")
        if part not in initial_version.parts("documents")
    ]
    assert index.table.buckets(repaired_version) == initial_version.parts("documents")
    assert (
        repaired_version.read_parts("documents", new_parts).count()
        == counts.total() - counts["kept"]
        > 0
    )

    rerun_df = index_partial_reindex(
        spark, sample_source, store.root.location, chunks=1, run_id="second"
    )
    assert_same_rows(
        rerun_df,
        [row | {"outcome": "kept"} for row in expected if row["outcome"] != "deleted"],
    )
    assert store.current().tables["documents"] == repaired_version.tables["documents"]

    index_rollback(spark, store.root.location, "undo")
    assert_same_rows(index.documents(), load(spark, sample_source, "order_documents"))
    with pytest.raises(LookupError, match="no repair"):
        index_rollback(spark, store.root.location)
    entries = {entry.run_id: entry for entry in store.read("ledger").collect()}
    assert [entries[run_id].action for run_id in sorted(entries)] == [
        "repair",
        "repair",
        "rollback",
    ]
    assert {outcome: entries["first"][outcome] for outcome in counts} == counts
    assert (
        sum(entries["first"].changed_fields.values()) >= counts["rewritten"]
        and not entries["second"].changed_fields
    )
    assert get_file_mtimes(sample_source) == source_mtimes


@pytest.mark.parametrize("source_changes", [False, True])
def test_interrupted_repair_skips_completed_chunks_unless_source_changed(
    spark, store, tmp_path, monkeypatch, source_changes
):
    tables = make_edge_case_tables()
    source = write_tables(tmp_path / "my source", tables)
    original_repair_chunk = DocumentIndex._repair_chunk
    attempted_chunks = []

    def fail_first_chunk_once(index, draft, chunk_range, *args):
        report = original_repair_chunk(index, draft, chunk_range, *args)
        attempted_chunks.append(chunk_range.start)
        return (
            stop()
            if chunk_range.start == 0 and attempted_chunks.count(0) == 1
            else report
        )

    monkeypatch.setattr(DocumentIndex, "_repair_chunk", fail_first_chunk_once)
    with pytest.raises(RuntimeError, match="stopped"):
        index_partial_reindex(spark, source, store.root.location, chunks=3)
    assert_same_rows(
        DocumentIndex(store, "order_id").documents(),
        load(spark, source, "order_documents"),
    )

    if source_changes:
        write_tables(
            Path(source),
            {"order_headers": tables["order_headers"][::2]},
            ["order_headers"],
        )
    result_df = index_partial_reindex(spark, source, store.root.location, chunks=3)
    assert_same_rows(
        result_df, query_duckdb(source, load_equivalent_sql("index_partial_reindex"))
    )
    assert (len(attempted_chunks), store.read("ledger").first().resumed_chunks) == (
        (6, 0) if source_changes else (4, 2)
    )


def test_repair_that_fails_verification_is_not_published(
    spark, odd_source, store, monkeypatch
):
    original_write_batch = BucketedTable.write_batch
    location = store.root.location
    with monkeypatch.context() as patch, pytest.raises(RepairError, match="reads back"):
        patch.setattr(
            BucketedTable,
            "write_batch",
            lambda *args: original_write_batch(
                *args[:2], args[2].filter("order_id <> 30")
            ),
        )
        index_partial_reindex(spark, odd_source, location, chunks=1)
    with pytest.raises(RepairError, match="would be deleted"):
        index_partial_reindex(
            spark, odd_source, location, chunks=1, max_deleted_percent=5
        )
    assert store.current().tables["documents"] == store.version(1).tables["documents"]

    result_df = index_partial_reindex(
        spark,
        odd_source,
        location,
        datetime(1969, 1, 1),
        datetime(1970, 1, 1),
        chunks=1,
    )
    pre_1970_order_ids = (
        row["order_id"]
        for row in read_table_rows(odd_source, "order_headers")
        if str(row["order_date"]) < "1970"
    )
    assert {
        row.order_id for row in result_df.filter("outcome = 'added'").collect()
    } == {order_id for order_id in pre_1970_order_ids if order_id < 20}
