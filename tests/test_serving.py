"""Tests for the output that serving jobs persist in addition to the rows they return."""

import hashlib
import json
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from docloom.domain.orders import ORDER_LINES
from docloom.domain.tables import ORDER_TABLES, load_tables
from docloom.jobs import load_equivalent_sql
from docloom.jobs.bulk.loading import bulk_load_documents
from docloom.jobs.serving import rebuild
from docloom.jobs.serving.snapshot_delta import snapshot_delta_operations
from docloom.jobs.serving.sync import order_index_sync, order_sync_rejects
from docloom.plans.projection import Projection
from docloom.sources.store import Draft, Store
from tests.compare import assert_same_rows, query_duckdb, read_table_rows
from tests.odd_tables import make_edge_case_tables, write_tables


def list_chunk_files(store: Store) -> list[Path]:
    return sorted(Path(store.current().files.path("bulk")).glob("*.ndjson"))


def read_bulk_json(store: Store) -> list[dict]:
    return [
        json.loads(line)
        for path in list_chunk_files(store)
        for line in path.read_bytes().splitlines()
    ]


def test_bulk_load_upserts_into_existing_documents(spark, store, tmp_path):
    # Synthetic documents. The last one has a single field whose name mimics two known fields.
    batches = [
        {"a": {"orderId": "1"}, "b": {"orderId": "2"}},
        {"b": {}, "c": {"id: STRING, orderId": "3"}},
    ]
    for batch_no, documents in enumerate(batches):
        json_lines = [
            json.dumps(line)
            for doc_id, body in documents.items()
            for line in ({"index": {"_id": doc_id}}, body)
        ]
        tables = {
            "bulk_lines": [
                ("file", line_no, text) for line_no, text in enumerate(json_lines, 1)
            ]
        }
        target_df = bulk_load_documents(
            spark, write_tables(tmp_path / str(batch_no), tables), store.root.location
        )
    assert dict(target_df.select("id", "order_id").collect()) == {"a": "1", "b": None}
    assert [
        (row.line_no, row.reason) for row in store.read("quarantine").collect()
    ] == [(4, "unknown_field")]


def test_sync_limits_batch_size_and_accounts_for_every_candidate(
    spark, larger_source, store
):
    documents_df = order_index_sync(spark, larger_source, store.root.location)
    batch_sizes = [
        pq.read_metadata(path.removeprefix("file://")).num_rows
        for path in documents_df.inputFiles()
    ]
    assert max(batch_sizes) == 10_000
    candidate_count = len(
        query_duckdb(larger_source, load_equivalent_sql("sync_candidates"))
    )
    assert sum(batch_sizes) + store.read("rejects").count() == candidate_count


def test_non_rejected_lines_are_written_to_valid_table(spark, odd_source, store):
    order_sync_rejects(spark, odd_source, store.root.location)
    select_ids = "SELECT order_id, product_id, customer_id, employee_id FROM"
    valid_sql = f"{select_ids} ({load_equivalent_sql('sync_candidates')}) EXCEPT ALL {select_ids} ({load_equivalent_sql('order_sync_rejects')})"
    assert_same_rows(store.read("valid"), query_duckdb(odd_source, valid_sql))


def test_alias_switches_only_after_verified_rebuild(
    spark, odd_source, store, monkeypatch
):
    first, second = rebuild.index_rebuild_cutover(
        spark, odd_source, store.root.location
    ).collect()
    assert (first.passed, second.passed, store.read("documents").count()) == (
        True,
        False,
        first.loaded,
    )
    report = store.root.read_json("load-reports/000001.json")
    assert (
        max(report["rejects_by_reason"].values())
        <= report["rejected"]
        <= sum(report["rejects_by_reason"].values())
    )

    def interrupt_commit(draft):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Draft, "commit", interrupt_commit)
        rebuild.index_rebuild(spark, odd_source, store.root.location)
    assert store.current().properties["index_version"] == 1

    assert (
        rebuild.index_rebuild(spark, odd_source, store.root.location)
        .first()
        .alias_version
        == 3
    )
    store.restore(1)
    assert store.current().properties["index_version"] == 1


def test_second_rebuild_joins_only_previously_rejected_lines(
    spark, odd_source, monkeypatch
):
    original_join, input_counts = Projection.join, []

    def spy_join(projection, tables):
        input_counts.append(tables["order_details"].count())
        return original_join(projection, tables)

    monkeypatch.setattr(Projection, "join", spy_join)
    rebuild.index_rebuild_cutover(spark, odd_source)
    lines = read_table_rows(odd_source, "order_details")
    invalid_lines = [
        line
        for line in lines
        if line["unit_price"] < 0
        or line["quantity"] <= 0
        or not 0 <= line["discount"] <= 1
    ]
    assert input_counts[-2:] == [len(lines), len(invalid_lines)]


@pytest.mark.parametrize(
    "price", [Decimal(5), Decimal(0)], ids=["first passes", "first fails"]
)
def test_second_rebuild_contains_all_documents_despite_nulls_and_duplicates(
    spark, store, tmp_path, price
):
    tables = {table: rows + rows[:4] for table, rows in make_edge_case_tables().items()}
    amounts = [
        (price, 1, Decimal(0)),
        (None, None, None),
        (Decimal(-1), None, Decimal(0)),
        (None, 0, Decimal(2)),
    ]
    keys = [
        (order_id, product_id)
        for order_id in (None, 2**40, *range(20))
        for product_id in (None, 2**40, 1, 9)
    ]
    tables["order_details"] = 2 * [
        (*key, *amount) for key in keys for amount in amounts
    ]
    source = write_tables(tmp_path / "source", tables, ORDER_TABLES)

    first, second = rebuild.index_rebuild_cutover(
        spark, source, store.root.location
    ).collect()
    assert (first.passed, second.passed, second.source_lines) == (
        price > 0,
        False,
        len(tables["order_details"]),
    )
    assert 0 < first.loaded < first.attempted == second.attempted == second.read_back
    folder = store.root.read_json("load-reports/000002.json")["folder"]
    stored_df = spark.read.parquet(
        store.root.path(f"{folder}/documents"), recursiveFileLookup=True
    )
    assert_same_rows(stored_df, ORDER_LINES.documents(load_tables(spark, source)))


def test_snapshot_operations_are_versioned_and_emitted_once(spark, odd_source, store):
    operations = snapshot_delta_operations(
        spark, odd_source, store.root.location
    ).collect()
    actions = [
        (action, *metadata.values())
        for line in read_bulk_json(store)
        if "id" not in line
        for action, metadata in line.items()
    ]
    action_by_op = {"upsert": "index", "tombstone": "delete"}
    assert {operation.op for operation in operations} == set(action_by_op)
    assert sorted(actions) == sorted(
        (
            action_by_op[row.op],
            "order_lines_alias",
            row.id,
            6_000_000_000,
            "external_gte",
        )
        for row in operations
    )
    assert snapshot_delta_operations(spark, odd_source, store.root.location).isEmpty()
    assert list_chunk_files(store) == []
