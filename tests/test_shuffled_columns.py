"""Tests that full documents are excluded from shuffles that only need their keys."""

from docloom.domain.tables import load
from docloom.jobs.cdc.order_time import order_time_documents
from docloom.operators.joins import filter_with_late_materialization
from docloom.search.repair import DocumentIndex
from docloom.sources.scratch import materialize


def test_late_materialization_is_exact_across_files_splits_and_duplicate_keys(
    spark, configure, output
):
    df = spark.range(150_000, numPartitions=2).selectExpr(
        "id", "nullif(id % 70000, 5) AS key"
    )
    df.write.option("parquet.block.size", 100_000).parquet(output)
    configure({"spark.sql.files.maxPartitionBytes": "200k"})
    excluded_df = spark.range(0, 70_000, 3).toDF("key")
    result_df = filter_with_late_materialization(
        spark.read.parquet(output),
        ["key"],
        lambda keys_df: keys_df.join(excluded_df, "key", "left_anti"),
    )
    assert result_df.columns == df.columns
    assert sorted(row.id for row in result_df.collect()) == [
        row_id for row_id in range(150_000) if row_id % 70_000 % 3
    ]


def test_large_key_lookup_does_not_shuffle_index_documents(spark, store, shuffles_of):
    index = DocumentIndex(store, "id")
    matched_rows = []
    index.start(spark.range(5000).selectExpr("id", "id * 2 AS price"))
    lookup_keys_df = materialize(spark.range(0, 6000, 2))
    shuffles = shuffles_of(
        lambda: matched_rows.extend(
            index.table.rows(store.current(), lookup_keys_df).collect()
        )
    )
    assert sorted(row.document.price for row in matched_rows) == list(
        range(0, 10_000, 4)
    )
    assert shuffles and not any("document" in columns for columns, _ in shuffles)


def test_order_lines_join_products_before_customers(spark, sample_source, shuffles_of):
    shuffles = shuffles_of(lambda: order_time_documents(spark, sample_source))
    product_shuffle_columns = [
        columns
        for columns, partitioning in shuffles
        if partitioning.startswith("hashpartitioning(product_id")
    ]
    assert product_shuffle_columns and not any(
        {"id", "customer"} & columns for columns in product_shuffle_columns
    )
