"""Tests for table changes: safety checks, affected row counts and idempotency."""

import pytest
from pyspark.sql.functions import col, expr, lit

from docloom.domain.tables import load
from docloom.jobs.table_changes import orders, products
from docloom.operators import changes
from docloom.operators.frames import constant_rows
from docloom.sources.store import Store
from tests.compare import assert_same_rows, read_table_rows


@pytest.fixture
def teams(spark):
    return constant_rows(
        spark,
        [(1, "Sales", 5), (2, "Stores", None), (4, None, 1)],
        "id int, name string, size int",
    )


@pytest.fixture
def listing(spark):
    rows = [
        (1, 1, "Sales", 5),
        (2, 2, "Depot", 9),
        (3, 3, "Fleet", 2),
        (4, 2, "STORES", None),
        (5, None, "Odd", 0),
    ]
    return constant_rows(spark, rows, "entry int, id int, name string, size int")


@pytest.mark.parametrize(
    "job",
    [
        products.snapshot_diff_apply,
        products.update_from_entities,
        products.upsert_update_columns,
        products.upsert_do_nothing,
        products.insert_or_replace,
        products.upsert_null_safe_unique,
    ],
)
def test_applying_feed_is_idempotent(spark, odd_source, store, tmp_path, job):
    job(spark, odd_source, store.root.location)
    assert store.read("products").dtypes == load(spark, odd_source, "products").dtypes
    with store.publish() as draft:
        draft.write("product_feed", load(spark, odd_source, "product_feed"))

    rerun_store = Store(spark, str(tmp_path / "again"))
    job(spark, store.root.location, rerun_store.root.location)
    assert_same_rows(rerun_store.read("products"), store.read("products"))
    counts = rerun_store.current().properties["changed_rows"]
    assert counts["inserted"] == counts["deleted"] == 0


def test_snapshot_apply_row_counts_match_diff(spark, odd_source, store):
    products.snapshot_diff_apply(spark, odd_source, store.root.location)
    counts = dict(
        products.snapshot_diff(spark, odd_source)
        .groupBy("change_kind")
        .count()
        .collect()
    )
    expected = {
        "inserted": counts["added"],
        "updated": counts["changed"],
        "replaced": 0,
        "deleted": counts["removed"],
    }
    assert store.current().properties["changed_rows"] == expected


def test_update_preserves_other_rows_and_columns(spark, odd_source, store):
    updated_ids = {
        row.order_id
        for row in orders.update_where_returning(
            spark, odd_source, store.root.location
        ).collect()
    }
    expected = [
        (
            row | {"status_code": 3, "ship_via": None}
            if row["order_id"] in updated_ids
            else row
        )
        for row in read_table_rows(odd_source, "order_headers")
    ]
    assert_same_rows(store.read("order_headers"), expected)
    assert store.current().properties["changed_rows"]["updated"] == len(updated_ids) > 0


def test_new_products_without_name_are_quarantined(spark, odd_source, store):
    inserted_count = products.insert_generated_ids(
        spark, odd_source, store.root.location
    ).count()
    new_feed_nos = {
        row["feed_no"]
        for row in read_table_rows(odd_source, "product_feed")
        if row["product_id"] is None
    }
    assert store.read("unnamed").count() == len(new_feed_nos) - inserted_count > 0
    assert (
        store.read("products").count()
        == len(read_table_rows(odd_source, "products")) + inserted_count
    )


def test_update_and_delete_require_either_condition_or_all_rows(teams):
    for kwargs in ({}, {"where": lit(True), "all_rows": True}):
        with pytest.raises(ValueError, match="either a condition or all_rows"):
            changes.update(teams, {"size": 0}, **kwargs)
        with pytest.raises(ValueError, match="either a condition or all_rows"):
            changes.delete(teams, **kwargs)
    assert changes.delete(teams, all_rows=True).isEmpty()


def test_assignments_read_pre_update_values(teams):
    swapped_df = changes.update(
        teams, {"id": col("size"), "size": col("id")}, all_rows=True
    )
    assert [(row.id, row.size) for row in swapped_df.collect()] == [
        (5, 1),
        (None, 2),
        (1, 4),
    ]


def test_insert_applies_column_selection_and_defaults(teams, listing):
    result_df = changes.insert(
        teams,
        listing.filter("entry = 3"),
        exclude=["name", "size"],
        defaults={"size": 7},
    )
    assert tuple(result_df.filter("outcome = 'inserted'").first()) == (
        3,
        None,
        7,
        "inserted",
    )
    with pytest.raises(ValueError, match="unknown columns: colour, entry"):
        changes.insert(teams, listing, include=["entry"], exclude=["colour"])


def test_diff_uses_latest_entry_and_accepts_custom_predicate(teams, listing):
    def get_change_kinds(**options) -> dict:
        return dict(
            changes.diff_tables(teams, listing, ["id"], "entry", **options)
            .select("id", "change_kind")
            .collect()
        )

    assert get_change_kinds() == {2: "changed", 3: "added", 4: "removed"}
    assert get_change_kinds(is_changed=expr("lower(old.name) <> lower(new.name)")) == {
        3: "added",
        4: "removed",
    }
