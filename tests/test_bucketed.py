"""Tests that bucketed tables behave like a key-value store while reading and rewriting only a fraction of the data."""

import random

import pytest

from docloom.operators.frames import constant_rows
from docloom.sources import bucketed
from docloom.sources.bucketed import BucketedTable, split_slot_ranges

TABLE = BucketedTable("numbers", ("id",))


def numbers(spark, *bounds: int):
    return spark.range(*bounds).selectExpr("id", "id * 2 AS value", "FALSE AS deleted")


@pytest.mark.parametrize("keeps_deletes", [False, True])
def test_compaction_and_splits_preserve_rows_and_rewrite_at_most_a_quarter_of_buckets(
    spark, store, monkeypatch, keeps_deletes
):
    monkeypatch.setattr(bucketed, "MAX_BATCHES", 2)
    monkeypatch.setattr(bucketed, "ROWS_PER_PAGE", 4)
    monkeypatch.setattr(
        bucketed, "_bits_for", lambda row_count: 2 if row_count < 110 else 3
    )
    table = BucketedTable("numbers", ("id",), keeps_deletes=keeps_deletes)
    rng = random.Random(0)
    draft = store.begin()
    table.load(draft, numbers(spark, 100))
    expected = {key: (key, key * 2, False) for key in range(100)}
    for batch in range(7):
        changes = [
            (key, batch, rng.random() < 0.3) for key in rng.sample(range(160), 30)
        ]
        buckets_before = set(table.buckets(draft))
        table.add(
            draft, constant_rows(spark, changes, "id long, value long, deleted boolean")
        )
        expected |= {change[0]: change for change in changes}
        live_rows = sorted(row for row in expected.values() if not row[2])
        assert (
            len(buckets_before - set(table.buckets(draft))) <= len(buckets_before) / 4
        )
        assert len(draft.parts(table.name)) - len(table.buckets(draft)) <= 4
        # Lookup keys of a narrower type (int instead of long) must still match.
        keys_df = constant_rows(spark, zip(range(batch, 170, 17)), "id int")
        assert sorted(table.live_rows(draft, keys_df).collect()) == [
            row for row in live_rows if row[0] % 17 == batch
        ]
    assert len(table.buckets(draft)) == 8
    range_scan_rows = (
        row
        for slots in split_slot_ranges(3)
        for row in table.rows_in(draft, slots).collect()
    )
    assert sorted(row for row in range_scan_rows if not row.deleted) == live_rows
    assert (
        draft.read_parts(table.name, table.buckets(draft)).filter("deleted").isEmpty()
        != keeps_deletes
    )


def test_point_lookups_scan_smaller_fraction_of_larger_table(
    spark, store, rows_scanned
):
    scan_ratios = {}
    for table_size in (100_000, 1_600_000):
        TABLE.load(draft := store.begin(), numbers(spark, table_size))
        for num_keys in (200, 5001):
            matched_rows = []
            keys_df = spark.range(num_keys).selectExpr(
                f"id * {table_size // num_keys} AS id"
            )
            num_scanned = rows_scanned(
                lambda: matched_rows.extend(TABLE.rows(draft, keys_df).collect()),
                "/numbers",
            )
            scan_ratios[table_size, num_keys] = num_scanned / table_size
            assert len(matched_rows) == num_keys
    assert scan_ratios[100_000, 200] < 0.3 and scan_ratios[1_600_000, 200] < 0.02
    assert scan_ratios[1_600_000, 5001] < 0.4 < scan_ratios[100_000, 5001]


def test_lookup_above_key_limit_still_prunes_buckets(spark, store, monkeypatch):
    monkeypatch.setattr(bucketed, "LOOKUP_KEYS", 10)
    TABLE.load(draft := store.begin(), numbers(spark, 4000))
    keys_df = spark.range(4000).filter(
        bucketed.hash_slot("id") < split_slot_ranges(4)[0].stop
    )
    matched_df = TABLE.rows(draft, keys_df)
    assert matched_df.count() == keys_df.count() > 10
    assert (
        len({path.rpartition("/")[0] for path in matched_df.inputFiles()})
        == 1
        < len(TABLE.buckets(draft))
    )


def test_empty_batch_creates_empty_table_without_parts(spark, store):
    with store.publish() as draft:
        assert TABLE.add(draft, numbers(spark, 0)) is None
    assert (
        store.current().parts(TABLE.name) == []
        and TABLE.rows(store.current(), spark.range(3)).isEmpty()
    )
