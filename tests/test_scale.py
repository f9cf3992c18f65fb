"""Tests for the properties that jobs rely on to scale: query plan shape and retry-safe tasks."""

import pytest
from pyspark.sql import DataFrame

from docloom.domain.orders import ORDER_LINES
from docloom.domain.tables import load, load_tables
from docloom.jobs.analytics.buckets import bucket_top_hits
from docloom.jobs.analytics.sales import customer_analysis
from docloom.jobs.relational.orders import buyers_of_discontinued
from docloom.jobs.relational.products import products_not_in_feed
from docloom.jobs.search.structured import search_min_should_match
from docloom.jobs.search.text import search_match_text
from docloom.jobs.serving.sync import order_index_sync
from docloom.operators.joins import join_summary, skewed_left_join, prefilter_by_keys
from docloom.search import predicates
from tests.compare import assert_same_rows


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering the AQE skew thresholds to a few kilobytes."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def final_plan(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def get_final_plan(df: DataFrame) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_projection_joins_split_skewed_partitions(
    spark, larger_source, as_if_large, final_plan
):
    tables = load_tables(spark, larger_source)
    tables["order_details"] = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1, id) AS order_id",
        "IF(id % 3 = 1, 1, id % 900) AS product_id",
        "id AS unit_price",
        "xxhash64(id) DIV 1000000 AS quantity",
        "0 AS discount",
    )
    tables["order_headers"] = spark.range(90_000, numPartitions=8).selectExpr(
        "id AS order_id",
        "string(IF(id % 3 = 1, 1, id)) AS customer_id",
        "id % 600 AS employee_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS order_date",
    )
    tables["customer_accounts"] = spark.range(90_000).selectExpr(
        *(f"string(id) AS {name}" for name in tables["customer_accounts"].columns)
    )
    plan = final_plan(ORDER_LINES.documents(tables).selectExpr("max(xxhash64(*))"))
    for join_key in ("product_id", "customer_id", "order_id"):
        assert f"SortMergeJoin(skew=true) [{join_key}" in plan


def test_join_summary_splits_skewed_partitions(spark, as_if_large, final_plan):
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "IF(id % 3 = 0, 0, id % 900) AS key"
    )
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert "skew=true" in final_plan(joined_df.selectExpr("max(value / count)"))


@pytest.mark.parametrize("per_share", [1, 20])
def test_skewed_left_join_matches_regular_left_join(spark, monkeypatch, per_share):
    monkeypatch.setattr("docloom.operators.joins.PARTNERS_PER_SHARE", per_share)
    left_df = spark.range(40).selectExpr("nullif(id % 20, 5) AS key", "id AS row_id")
    right_df = spark.range(150).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id % 11, 7)) AS key", "id AS partner_id"
    )
    assert_same_rows(
        skewed_left_join(left_df, right_df, ["key"], "partner_id"),
        left_df.join(right_df, "key", "left"),
    )


def test_bitmap_prefilter_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 100)
    candidate_ids = {row.id for row in prefilter_by_keys(df, "id", keys_df).collect()}
    assert candidate_ids >= set(range(0, 20_000, 100)) and len(candidate_ids) < 1500
    monkeypatch.setattr("docloom.operators.joins.BITMAP_WORDS", 3)
    assert prefilter_by_keys(df, "id", keys_df) is df


@pytest.mark.parametrize("job", [order_index_sync, customer_analysis])
def test_order_details_are_scanned_once(spark, larger_source, rows_scanned, job):
    line_count = load(spark, larger_source, "order_details").count()
    assert (
        rows_scanned(
            lambda: job(spark, larger_source).collect(), "order_details.parquet"
        )
        == line_count
    )


def test_top_hits_are_limited_before_shuffle(spark, sample_source, final_plan):
    assert "row_number(), 3, Partial" in final_plan(
        bucket_top_hits(spark, sample_source)
    )


def test_not_in_does_not_require_broadcast(
    spark, sample_source, as_if_large, final_plan
):
    assert "Broadcast" not in final_plan(products_not_in_feed(spark, sample_source))


def test_filters_are_pushed_down_to_scan(spark, sample_source, final_plan):
    assert "GreaterThanOrEqual(order_date,2024" in final_plan(
        buyers_of_discontinued(spark, sample_source)
    )
    filtered_df = load(spark, sample_source, "order_documents").filter(
        predicates.term("customer.country", "Avenor")
    )
    assert "EqualTo(customer.country,Avenor)" in final_plan(filtered_df)


def test_search_prunes_unused_nested_fields(spark, sample_source, final_plan):
    plan = final_plan(search_min_should_match(spark, sample_source))
    assert "order_lines:array<struct<product:struct<category_name:string>>>" in plan


def test_text_is_tokenized_once_for_all_queries(spark, sample_source, final_plan):
    assert (
        final_plan(search_match_text(spark, sample_source)).count("regexp_extract_all")
        == 1
    )


def test_aggregation_partition_count_scales_with_order_count(
    spark, larger_source, shuffles_of, monkeypatch
):
    num_tasks = spark.sparkContext.defaultParallelism + 11
    orders_per_task = (
        order_count := load(spark, larger_source, "order_headers").count()
    ) // num_tasks
    monkeypatch.setattr("docloom.jobs.analytics.sales.ORDERS_PER_TASK", orders_per_task)
    shuffles = shuffles_of(lambda: customer_analysis(spark, larger_source))
    order_partitionings = [
        partitioning
        for _, partitioning in shuffles
        if partitioning.startswith("hashpartitioning(order_id")
    ]
    assert order_partitionings and all(
        f", {order_count // orders_per_task}), REPARTITION_BY_NUM" in partitioning
        for partitioning in order_partitionings
    )
