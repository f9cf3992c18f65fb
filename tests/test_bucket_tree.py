"""Tests for bucket trees, checked against a recursive reference implementation."""

import json
import random
from collections.abc import Iterator

import pytest

from docloom.jobs.analytics.buckets import bucket_drilldown_tree
from docloom.operators.bucket_tree import Metric, TreeRequest, build_bucket_tree
from docloom.operators.buckets import Terms
from docloom.operators.frames import constant_rows
from tests.compare import assert_same_rows

SCHEMA = "many int, colour string, `odd name` string, amount int"
METRICS = [
    Metric("total", "sum", "amount"),
    Metric("mean", "avg", "amount"),
    Metric("known", "value_count", "amount"),
]


def reference_bucket_tree(
    rows: list[dict], levels: list[Terms], path_prefix: str = "", depth: int = 1
) -> Iterator[dict]:
    level, buckets = levels[0], []
    for key in sorted({row[level.column] for row in rows} - {None}):
        bucket_rows = [row for row in rows if row[level.column] == key]
        amounts = [row["amount"] for row in bucket_rows if row["amount"] is not None]
        total, mean = (
            (sum(amounts), sum(amounts) / len(amounts)) if amounts else (None, None)
        )
        buckets.append(
            (
                key,
                bucket_rows,
                {
                    "doc_count": len(bucket_rows),
                    "total": total,
                    "mean": mean,
                    "known": len(amounts),
                },
            )
        )
    direction = -1 if level.descending else 1
    buckets.sort(
        key=lambda bucket: (
            bucket[2][level.order_by] is None,
            direction * (bucket[2][level.order_by] or 0),
        )
    )
    for rank, (key, bucket_rows, metrics) in enumerate(buckets[: level.size], 1):
        yield {
            "bucket_path": f"{path_prefix}{rank}",
            "depth": depth,
            "bucket_key": str(key),
        } | metrics
        if levels[1:]:
            yield from reference_bucket_tree(
                bucket_rows, levels[1:], f"{path_prefix}{rank}.", depth + 1
            )


@pytest.mark.parametrize(
    "levels",
    [
        [Terms("many", 1200, "total", descending=False), Terms("colour", 2**40)],
        [
            Terms("colour", 3),
            Terms("odd name", 2, "known"),
            Terms("colour", 1),
            Terms("many", 4, "mean"),
            Terms("amount", 0),
        ],
    ],
)
def test_matches_reference_across_depths_and_sizes(spark, levels):
    rng = random.Random(0)
    pools = [
        range(1500),
        ["red", "Red", "", "🧀", "￮", None],
        ["a", "b", "c", None],
        [-1, 0, 5, None],
    ]
    documents_df = constant_rows(
        spark, (tuple(map(rng.choice, pools)) for _ in range(4000)), SCHEMA
    )
    expected = reference_bucket_tree(
        [row.asDict() for row in documents_df.collect()], levels
    )
    assert_same_rows(
        build_bucket_tree(documents_df, TreeRequest(levels, METRICS)), expected
    )


def test_reports_all_validation_errors_at_once(spark):
    metrics = [Metric("depth", "sum", "colour"), Metric("usual", "mode", "many")]
    request = TreeRequest([Terms("shade", -1, "price")], metrics)
    with pytest.raises(ValueError) as exc_info:
        build_bucket_tree(constant_rows(spark, [], SCHEMA), request)
    assert len(str(exc_info.value).split("; ")) == 6


def test_job_reads_request_from_file(spark, odd_source, tmp_path):
    orders_metric = {"name": "orders", "kind": "cardinality", "field": "order_id"}
    request = {"levels": [{"field": "country", "size": 2}], "metrics": [orders_metric]}
    (tmp_path / "request.json").write_text(json.dumps(request))
    buckets = bucket_drilldown_tree(
        spark, odd_source, str(tmp_path / "request.json")
    ).collect()
    assert sorted(row.bucket_path for row in buckets) == ["1", "2"]
    assert all(0 < row.orders <= row.doc_count for row in buckets)
