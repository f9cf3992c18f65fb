"""Tests for version histories and as-of (point-in-time) joins."""

import random
from itertools import groupby, pairwise

from docloom.jobs import load_equivalent_sql
from docloom.jobs.cdc.order_time import order_time_documents
from docloom.operators import temporal
from docloom.operators.frames import constant_rows
from docloom.sources.scratch import materialize
from tests.compare import assert_same_rows, query_duckdb
from tests.odd_tables import make_edge_case_tables, write_tables


def test_as_of_join_returns_effective_version_with_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(temporal, "VERSIONS_PER_PAGE", 4)
    rng = random.Random(0)
    # Timestamps are sometimes slightly out of order, and the changes are skewed toward key 0.
    changes = [
        (rng.choice([0] * 8 + [1, 2]), seq // 2 + rng.randint(-3, 3), seq)
        for seq in range(1, 600)
    ]
    snapshot = [(0, None, 0), (1, None, 0), (3, None, 0)]
    input_dfs = (
        constant_rows(spark, rows, "id int, at int, number int")
        for rows in (snapshot, changes + changes[:50])
    )
    history_df = materialize(
        temporal.build_version_history(*input_dfs, ["id"], "at", "number")
    )
    for _, versions in groupby(
        history_df.orderBy("id", "version_no").collect(), lambda version: version.id
    ):
        *_, latest = versions = list(versions)
        assert latest.valid_to is None and all(
            prev.valid_to == curr.valid_from for prev, curr in pairwise(versions)
        )

    def get_expected_version(key: int | None, as_of: int | None) -> int | None:
        prior_changes = [
            change for change in changes if as_of is not None and change[1] <= as_of
        ]
        applied_seqs = [
            seq for change_key, _, seq in snapshot + prior_changes if change_key == key
        ]
        return (
            max(applied_seqs) if applied_seqs and max(applied_seqs) % 5 != 1 else None
        )

    events = [(key, ts) for key in (*range(5), None) for ts in (*range(-5, 310), None)]
    events_df = constant_rows(spark, events, "id int, moment int")
    actual_df = temporal.join_as_of(
        events_df, history_df.filter("number % 5 <> 1"), ["id"], "moment", held="number"
    )
    assert_same_rows(
        actual_df,
        [
            {"id": key, "moment": ts, "held": get_expected_version(key, ts)}
            for key, ts in events
        ],
    )


def test_documents_use_versions_as_of_order_time_and_rerun_overwrites_them(
    spark, odd_source, store, tmp_path
):
    tables = make_edge_case_tables()
    rng = random.Random(1)
    commit_times = [change[2] for change in tables["change_log"]]
    tables["order_headers"] = [
        (*order[:3], rng.choice(commit_times), *order[4:])
        for order in tables["order_headers"]
    ]
    source = write_tables(tmp_path / "source", tables)
    order_time_documents(spark, odd_source, store.root.location)
    order_time_documents(spark, source, store.root.location, change_log=odd_source)

    expected = query_duckdb(source, load_equivalent_sql("order_time_documents"))
    product_versions = {
        tuple(row["product"].values()) for row in expected if row["product"]
    }
    assert len(product_versions) > len({product[0] for product in product_versions})
    assert_same_rows(store.read("documents"), expected)
    assert store.read("products_history").filter("valid_from IS NULL").count() == len(
        tables["products"]
    )
