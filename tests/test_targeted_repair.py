"""Test targeted index repairs, their scan volume, and the preview of what a repair would change."""

import json
from collections import Counter
from collections.abc import Iterator
from datetime import datetime
from decimal import Decimal

import pytest

from docloom.domain.tables import load, load_tables
from docloom.jobs import load_equivalent_sql
from docloom.jobs.serving.reindex import (
    find_affected_orders,
    index_partial_reindex,
    index_repair_preview,
    index_rollback,
    index_targeted_repair,
)
from docloom.operators.frames import constant_rows
from docloom.operators.nested_diff import diff_values
from docloom.search.repair import DocumentIndex
from docloom.sources.bucketed import hash_slot, slot_range_index, split_slot_ranges
from docloom.sources.scratch import materialize
from tests.compare import assert_same_rows, query_duckdb, read_table_rows


def to_json(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f'"{name}":{to_json(member)}' for name, member in value.items())
            + "}"
        )
    if isinstance(value, Decimal):
        return str(value)
    return json.dumps(
        value.isoformat(timespec="microseconds")
        if isinstance(value, datetime)
        else value
    )


def flatten_fields(value, path: str = "") -> Iterator[tuple[str, str]]:
    if isinstance(value, dict):
        for name in value.keys() - {"order_id", "outcome", "total_amount"}:
            yield from flatten_fields(value[name], f"{path}.{name}".lstrip("."))
    elif isinstance(value, list):
        yield from ((f"{path}[]", to_json(element)) for element in value)
    else:
        yield path, to_json(value)


@pytest.mark.parametrize("count", [1, 7, 1000])
def test_slot_range_index_selects_range_containing_hash_slot(spark, count):
    ranges = split_slot_ranges(count)
    rows = (
        spark.range(5000)
        .select(hash_slot("id"), slot_range_index("id", count))
        .collect()
    )
    assert all(slot in ranges[range_index] for slot, range_index in rows)


def test_diff_values_reports_only_changed_values(spark):
    schema = "id int, who struct<name string>, tags array<string>"
    old = [
        (1, ("a",), ["x", "x", "y", None]),
        (2, None, None),
        (3, ("c",), ["p", "q"]),
        (4, ("d",), []),
    ]
    new = [
        (1, ("[b]\n",), ["y", "x"]),
        (2, (None,), []),
        (3, ("c",), ["q", "p"]),
        (5, None, ["z"]),
    ]
    diff_df = diff_values(
        constant_rows(spark, old, schema), constant_rows(spark, new, schema), ["id"]
    )
    assert sorted(diff_df.collect()) == [
        (1, "rewritten", "tags[]", '"x"', 2, 1),
        (1, "rewritten", "tags[]", "null", 1, 0),
        (1, "rewritten", "who.name", '"[b]\\n"', 0, 1),
        (1, "rewritten", "who.name", '"a"', 1, 0),
        (2, "rewritten", "tags", "null", 1, 0),
        (2, "rewritten", "who", "null", 1, 0),
        (2, "rewritten", "who.name", "null", 0, 1),
        (4, "deleted", "who.name", '"d"', 1, 0),
        (5, "added", "tags[]", '"z"', 0, 1),
        (5, "added", "who", "null", 0, 1),
    ]


def test_repair_preview_matches_reference_diff(spark, any_source):
    indexed = {
        row["order_id"]: row for row in read_table_rows(any_source, "order_documents")
    }
    expected = []
    for row in query_duckdb(any_source, load_equivalent_sql("index_partial_reindex")):
        old = Counter(flatten_fields(indexed.get(row["order_id"], {})))
        new = Counter(flatten_fields({} if row["outcome"] == "deleted" else row))
        expected += [
            (row["order_id"], row["outcome"], *key, old[key], new[key])
            for key in old | new
            if old[key] != new[key]
        ]
    actual = index_repair_preview(spark, any_source).collect()
    normalized = [
        (*row[:3], to_json(json.loads(row.value, parse_float=Decimal)), *row[4:])
        for row in actual
    ]
    assert sorted(normalized) == sorted(expected)


def test_finds_orders_that_embed_changed_rows(spark, empty_source):
    headers = [(1, "A", 7), (2, "B", 8), (3, None, None), (4, None, None), (5, "C", 9)]
    tables = load_tables(spark, empty_source) | {
        "order_headers": constant_rows(
            spark, headers, "order_id long, customer_id string, employee_id long"
        ),
        "order_details": constant_rows(
            spark, [(3, 30), (4, 40), (5, 50)], "order_id long, product_id long"
        ),
        "products": constant_rows(
            spark, [(30, 6), (50, None)], "product_id long, category_id long"
        ),
    }
    # Product 40 and order 6 were deleted. Customer C and employee 9 are only foreign keys. One change has a null key.
    changes = [
        ("customer_accounts", None, None, "A", None, None),
        ("employees", None, None, None, 8, None),
        ("categories", None, None, None, None, 6),
        ("categories", None, None, None, None, None),
        ("products", None, 40, None, None, None),
        ("order_headers", 6, None, "C", 9, None),
        ("order_details", 6, 50, None, None, None),
    ]
    schema = "source_table string, order_id long, product_id long, customer_id string, employee_id int, category_id int"
    assert sorted(
        find_affected_orders(tables, constant_rows(spark, changes, schema)).collect()
    ) == [*zip([1, 2, 3, 4, 6])]


def test_targeted_repair_preserves_other_documents_and_can_be_rolled_back(
    spark, sample_source, store
):
    location = store.root.location
    index = DocumentIndex(store, "order_id")
    repaired_df = index_targeted_repair(spark, sample_source, location, chunks=2)
    assert_same_rows(
        repaired_df,
        query_duckdb(sample_source, load_equivalent_sql("index_targeted_repair")),
    )
    repaired_ids = {
        row.order_id for row in repaired_df.filter("outcome <> 'kept'").collect()
    }
    stale_before, stale_after = (
        {
            row.order_id
            for row in index_repair_preview(spark, sample_source, path).collect()
        }
        for path in (None, location)
    )
    assert repaired_ids and stale_after and stale_before - stale_after == repaired_ids

    index_rollback(spark, location)
    assert_same_rows(index.documents(), load(spark, sample_source, "order_documents"))
    assert {entry.action for entry in store.read("ledger").collect()} == {
        "targeted",
        "rollback",
    }


def test_partial_reindex_scans_source_once_for_all_chunks(
    spark, sample_source, output, rows_scanned
):
    line_count = load(spark, sample_source, "order_details").count()
    assert (
        rows_scanned(
            lambda: index_partial_reindex(spark, sample_source, output, chunks=5),
            "order_details",
        )
        == line_count
    )


def test_repairing_few_keys_scans_small_fraction_of_large_index(
    spark, store, rows_scanned
):
    size, index = 300_000, DocumentIndex(store, "id")
    index.start(spark.range(size).selectExpr("id", "id AS price"))
    source_df = spark.range(1, size + 1).selectExpr("id", "id + id % 2 AS price")
    candidates_df = materialize(
        constant_rows(spark, [(0,), (11,), (12,), (size,), (-5,)], "id long")
    )

    def run_repair() -> None:
        index.repair(
            lambda predicate, _: source_df.filter(predicate),
            {},
            2,
            suspects=candidates_df,
        )

    assert 0 < rows_scanned(run_repair, store.root.location) < size / 100
    assert sorted(
        index.outcomes(store.current()).filter("outcome <> 'kept'").collect()
    ) == [
        (0, "deleted", None),
        (11, "rewritten", 12),
        (size, "added", size),
    ]
