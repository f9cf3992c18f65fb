"""Tests for reports with no exact SQL equivalent, plus additional guarantees of the other reports."""

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from docloom.functions.literals import sql_literal
from docloom.functions.numbers import mean_to_cents
from docloom.jobs import load_equivalent_sql
from docloom.jobs.analytics.buckets import bucket_cardinality
from docloom.jobs.quality.columns import column_profile
from docloom.jobs.quality.reconciliation import reconciliation_ledger
from docloom.jobs.relational.orders import product_sales_for_year, register_status_text
from docloom.jobs.relational.products import product_catalog_xml
from docloom.jobs.scalars.columns import customer_text_functions, line_number_functions
from docloom.jobs.table_changes.orders import delete_where
from docloom.jobs.warehouse.tables import (
    warehouse_flat_view,
    warehouse_import,
    warehouse_reconciliation,
)
from docloom.operators.buckets import cardinality_sql
from docloom.operators.frames import constant_rows
from docloom.operators.joins import where_not_in
from docloom.operators.profiles import detect_schema_changes
from tests.compare import assert_same_rows, collect_rows, query_duckdb, read_table_rows
from tests.odd_tables import write_tables


def approx_count(expected: int):
    return pytest.approx(expected, rel=0.05, abs=3)


def test_bucket_cardinality_approximates_exact_counts(spark, any_source):
    actual = {
        row.pop("category_name"): tuple(row.values())
        for row in collect_rows(bucket_cardinality(spark, any_source))
    }
    assert actual == {
        row["category_name"]: (
            row["doc_count"],
            approx_count(row["approx_customers"]),
            approx_count(row["approx_orders"]),
        )
        for row in query_duckdb(
            any_source, load_equivalent_sql("exact_bucket_cardinality")
        )
    }


def test_cardinality_estimate_handles_large_inputs_and_counts_empty_strings(spark):
    estimates = (
        spark.range(1_000_000)
        .selectExpr(*map(cardinality_sql, ("id", "''", "NULL")))
        .first()
    )
    assert tuple(estimates) == (approx_count(1_000_000), 1, 0)


def test_column_profile_matches_python_reference(spark, any_source):
    profile = collect_rows(column_profile(spark, any_source))
    assert len(profile) == 28
    for row in profile:
        values = [
            record[row["column_name"]]
            for record in read_table_rows(any_source, row["table_name"])
        ]
        non_null_values = [value for value in values if value is not None]
        null_count = len(values) - len(non_null_values)
        expected = {
            "row_count": len(values),
            "null_count": null_count,
            "null_rate": null_count / len(values) if values else None,
        }
        for type_name, python_type in (
            ("number", int | Decimal),
            ("time", datetime),
            ("text", str),
        ):
            typed_values = [
                value for value in non_null_values if isinstance(value, python_type)
            ]
            expected |= {
                f"min_{type_name}": min(typed_values, default=None),
                f"max_{type_name}": max(typed_values, default=None),
            }
        assert row == row | expected | {
            "approx_distinct": approx_count(len(set(non_null_values)))
        }


def test_line_number_functions_match_equivalent_sql(spark, any_source):
    expected = query_duckdb(
        any_source, load_equivalent_sql("line_numbers_without_draw")
    )
    assert_same_rows(line_number_functions(spark, any_source).drop("draw"), expected)


def test_random_draws_are_uniformly_distributed(spark, larger_source):
    draws = [
        row.draw
        for row in line_number_functions(spark, larger_source).select("draw").collect()
    ]
    assert Counter(draw // 0.1 for draw in draws) == dict.fromkeys(
        range(10), approx_count(len(draws) // 10)
    )


def test_product_catalog_xml_extracts_fields_and_flags_malformed_xml(spark, odd_source):
    rows = collect_rows(
        product_catalog_xml(spark, odd_source).orderBy("product_id").drop("product_id")
    )
    assert [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ] == [
        {
            "well_formed": True,
            "summary": " x y<&>&é",
            "picture_angle": "",
            "material": "Tin",
        },
        {"well_formed": True, "manufacturer": "Café"},
        {"well_formed": True},
        *[{"well_formed": False}] * 3,
    ]


def test_reconciliation_ledger_is_idempotent_per_run_id(spark, sample_source, store):
    for run_id in ("a", "b", "a"):
        assert (
            reconciliation_ledger(
                spark, sample_source, store.root.location, run_id
            ).count()
            == 12
        )
    assert store.read("ledger").count() == 24


# Synthetic SQL injection payloads.
SQL_INJECTION_STRINGS = [
    "x' OR '1'='1",
    "\\' OR TRUE --",
    "${spark.app.name}",
    "{products}",
    ":shipped_from",
    '"\n;',
]


@pytest.mark.parametrize("text", SQL_INJECTION_STRINGS)
def test_literals_and_parameters_prevent_sql_injection(spark, sample_source, text):
    assert spark.range(1).selectExpr(sql_literal(text)).first()[0] == text
    echo_sql = "SELECT :excluded_category AS given FROM {categories}"
    result_df = product_sales_for_year(
        spark,
        sample_source,
        excluded_category=text,
        statement=echo_sql,
        where="given <> ''",
    )
    assert result_df.first().given == text


def test_registered_status_function_is_callable_from_sql(spark):
    rows = spark.sql(
        f"SELECT {register_status_text(spark)}(code) FROM VALUES (3), (NULL) AS codes(code)"
    ).collect()
    assert [row[0] for row in rows] == ["Backordered", "** Invalid **"]


@pytest.mark.parametrize(
    ("listed", "expected"), [([], {1, 2, None}), ([1, 1], {2}), ([1, None], set())]
)
def test_not_in_follows_sql_null_semantics(spark, listed, expected):
    df, excluded_df = (
        constant_rows(spark, [(n,) for n in numbers], "n int")
        for numbers in ([1, 2, None], listed)
    )
    assert {row.n for row in where_not_in(df, "n", excluded_df).collect()} == expected


def test_mean_just_below_half_a_cent_rounds_down(spark):
    rows = [
        (Decimal("499.99"), 100_000),
        (Decimal("500.00"), 100_000),
        (Decimal("-0.01"), 2),
    ]
    totals_df = constant_rows(spark, rows, "total decimal(38,2), n bigint")
    means_df = totals_df.select(mean_to_cents(col("total"), col("n")))
    assert [str(row[0]) for row in means_df.collect()] == ["0.00", "0.01", "-0.01"]


def test_type_changes_are_classified_as_additive_breaking_or_lossy(spark):
    old_df = constant_rows(spark, [(1, 1, 1), (None, None, 128)], "a int, b int, c int")
    changes = detect_schema_changes(
        old_df, constant_rows(spark, [], "a bigint, b string, c tinyint").schema
    ).collect()
    assert [(row.impact, row.affected_rows) for row in changes] == [
        ("additive", 0),
        ("breaking", 1),
        ("lossy", 1),
    ]
    assert detect_schema_changes(old_df, old_df.schema).isEmpty()


def test_delete_reports_deleted_row_count(spark, odd_source, store):
    remaining_count = delete_where(spark, odd_source, store.root.location).count()
    deleted_count = len(read_table_rows(odd_source, "order_headers")) - remaining_count
    assert store.current().properties["changed_rows"]["deleted"] == deleted_count > 0


def test_warehouse_reconciliation_appends_one_ledger_row_per_run_id(
    spark, odd_source, store
):
    for run_id in ("first", "first", "second"):
        warehouse_reconciliation(spark, odd_source, store.root.location, run_id)
    (metrics,) = query_duckdb(
        odd_source, load_equivalent_sql("warehouse_reconciliation")
    )
    expected = [{"run_id": run_id} | metrics for run_id in ("first", "second")]
    assert_same_rows(store.read("ledger").drop("recorded_at"), expected)


def test_import_output_is_valid_source_for_downstream_warehouse_jobs(
    spark, odd_source, output
):
    warehouse_import(spark, odd_source, output)
    assert_same_rows(
        warehouse_flat_view(spark, output),
        query_duckdb(odd_source, load_equivalent_sql("warehouse_flat_view")),
    )


def test_title_caps_uses_unicode_uppercase_instead_of_titlecase(spark, tmp_path):
    source = write_tables(
        tmp_path,
        {"customer_accounts": [("A", None, None, "ǆep  ßa o'NEIL", *[None] * 7)]},
    )
    assert (
        customer_text_functions(spark, source).first().title_caps == "Ǆep  SSa O'neil"
    )


def test_assert_same_rows_detects_mismatches():
    for mismatched_rows in (
        [{"a": 1}],
        [{"a": 1}, {"a": 2}],
        [{"a": 1}, {"b": 1}],
        [{"a": 1}, {"a": None}],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows([{"a": 1}, {"a": 1}], mismatched_rows)
