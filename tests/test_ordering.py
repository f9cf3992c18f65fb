"""Tests for running totals, ranks, chunk packing and pagination, checked against window functions and Python loops."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from docloom.domain.tables import load
from docloom.jobs.search.structured import TOTAL_AMOUNT_DESC_ORDER, search_keyset_pages
from docloom.operators.buckets import Terms, nested_terms, terms
from docloom.operators.frames import constant_rows
from docloom.operators.hierarchy import find_ancestors
from docloom.operators.paging import fetch_page
from docloom.operators.running import (
    BLOCK_COLUMN,
    RangeBlocks,
    with_ranks,
    running,
    top_rows_per_group,
)
from docloom.operators.sorting import asc, desc, top_rows, window_sql
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: about half the rows share one owner, and every column except id has nulls and ties."""
    rng = random.Random(1)
    timestamps = [
        None,
        *(
            datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=offset)
            for offset in range(4)
        ),
    ]
    rows = [
        (
            event_id,
            rng.choice(["hot"] * 5 + ["", 'é"', "a", None, str(event_id)]),
            rng.choice(timestamps),
        )
        + (rng.choice([None, -2, 0, 7]),)
        for event_id in range(3000)
    ]
    return constant_rows(
        spark, rows, "id bigint, owner string, at timestamp_ntz, amount bigint"
    ).repartition(5)


@pytest.mark.parametrize(
    ("partition_by", "order"),
    [
        ([], ["id"]),
        (["owner"], ["at", "id"]),
        (["owner", "amount"], [desc("at"), "id"]),
        ([], [desc("owner", nulls_last=False), asc("at", nulls_last=True), desc("id")]),
    ],
)
def test_running_totals_match_window_function(events, partition_by, order):
    over_clause = f"OVER ({window_sql(partition_by, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = events.selectExpr(
        "*",
        f"coalesce(sum(amount) {over_clause}, 0) AS total",
        f"max(id) {over_clause} AS top",
    )
    assert_same_rows(
        running(
            events, order, partition_by, sums={"total": "amount"}, maxima={"top": "id"}
        ),
        expected_df,
    )


def test_ranks_match_window_function(events):
    expected_df = events.selectExpr(
        "*", "rank() OVER (PARTITION BY owner ORDER BY amount DESC) AS rank"
    )
    assert_same_rows(with_ranks(events, [desc("amount")], ["owner"]), expected_df)


def test_skewed_group_is_split_into_small_blocks(events):
    block_sizes_df = (
        RangeBlocks(events, ["id"], ["owner"])
        .assign(events)
        .groupBy(BLOCK_COLUMN)
        .count()
    )
    assert block_sizes_df.agg(F.max("count")).first()[0] < events.count() / 10


def test_keyset_pages_match_sequential_cursor_pagination(spark, odd_source):
    hits_df = load(spark, odd_source, "order_documents").filter(
        "customer.customer_id IS NOT NULL"
    )
    expected, cursor, page_no = [], None, 1
    while page_no == 1 or cursor:
        page = fetch_page(
            hits_df.select("order_id", "total_amount"),
            TOTAL_AMOUNT_DESC_ORDER,
            150,
            cursor,
        )
        cursor_fields = dict(
            zip(("after_amount", "after_order_id"), cursor or (None, None))
        )
        expected += [
            hit.asDict() | {"page_no": page_no, "hit_no": n} | cursor_fields
            for n, hit in enumerate(page.hits, 1)
        ]
        assert (page.next_cursor is None) == (len(page.hits) < 150)
        cursor, page_no = page.next_cursor, page_no + 1
    assert_same_rows(search_keyset_pages(spark, odd_source, 150), expected)


def test_pagination_requires_sort_key(events):
    with pytest.raises(ValueError, match="at least one sort key"):
        top_rows(events, [asc("id", enabled=False)], 5, skip=5)


def test_top_rows_per_group_supports_limit_above_window_group_limit_threshold(events):
    order = [desc("amount"), "id"]
    expected_df = events.selectExpr(
        "*", f"row_number() OVER ({window_sql(['owner'], order)}) AS hit_no"
    )
    actual_df = top_rows_per_group(events, ["owner"], order, 1001)
    assert_same_rows(actual_df, expected_df.filter("hit_no <= 1001"))
    assert (
        actual_df.dtypes == expected_df.dtypes
        and expected_df.filter("hit_no > 1001").count() > 0
    )


def test_terms_returns_top_500_buckets_in_order(events):
    keys_df = events.selectExpr("id * id % 1999 AS key")
    expected = Counter(sorted(row.key for row in keys_df.collect())).most_common()[:500]
    assert [
        row[:2]
        for row in terms(keys_df, Terms("key", 500)).orderBy("bucket_no").collect()
    ] == expected


def test_nested_terms_computes_metrics_at_each_level(events):
    def build_bucket_paths(rows: list, levels: list[Terms]) -> list[dict]:
        if not levels:
            return [{}]
        name, buckets = levels[0].column, []
        for key in sorted({row[name] for row in rows} - {None}):
            bucket_rows = [row for row in rows if row[name] == key]
            buckets.append(
                (
                    key,
                    bucket_rows,
                    {
                        "doc_count": len(bucket_rows),
                        "kinds": len({row.id % 40 for row in bucket_rows}),
                    },
                )
            )
        buckets.sort(key=lambda bucket: -bucket[2][levels[0].order_by])
        return [
            {
                name: key,
                f"{name}_no": rank,
                **{f"{name}_{metric}": value for metric, value in metrics.items()},
                **child_path,
            }
            for rank, (key, bucket_rows, metrics) in enumerate(
                buckets[: levels[0].size], 1
            )
            for child_path in build_bucket_paths(bucket_rows, levels[1:]) or [{}]
        ]

    levels = [Terms("owner", 150), Terms("amount", 2, order_by="kinds"), Terms("at", 3)]
    actual_df = nested_terms(events, levels, {"kinds": "count(DISTINCT id % 40)"})
    assert_same_rows(
        actual_df,
        [
            dict.fromkeys(actual_df.columns) | path
            for path in build_bucket_paths(events.collect(), levels)
        ],
    )


def test_find_ancestors_handles_deep_hierarchy_with_cycle(spark):
    parents = {node: node + 1 for node in range(69)} | {
        69: 60,
        70: 70,
        71: 99,
        72: None,
    }
    expected = []
    for node in parents:
        path = [node]
        while (parent := parents.get(path[-1])) is not None and parent not in path:
            path.append(parent)
        expected += [
            {"node": node, "ancestor": ancestor, "distance": distance}
            for distance, ancestor in enumerate(path)
        ]
    assert_same_rows(
        find_ancestors(
            constant_rows(spark, parents.items(), "id int, up int"), "id", "up"
        ),
        expected,
    )
