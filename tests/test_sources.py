"""Tests for staged files, numbered lines, the catalog and database sources."""

import random
import shutil
from datetime import date
from uuid import uuid4

import pytest

from docloom.domain.tables import ORDER_TABLES, load
from docloom.jobs.warehouse.tables import warehouse_import
from docloom.operators.frames import constant_rows
from docloom.sources import delimited
from docloom.sources.catalog import CatalogFilter
from tests.compare import read_table_rows


def test_field_patterns_validate_integer_ranges_and_dates(spark):
    def is_valid_date(text: str) -> bool:
        try:
            return bool(date.fromisoformat(text))
        except ValueError:
            return False

    date_strings = [
        f"{y:04d}-{m:02d}-{d:02d}"
        for y in (0, 4, 1900, 2000, 2023, 2024)
        for m in range(14)
        for d in range(33)
    ]
    cases = {delimited.DATE: {text: is_valid_date(text) for text in date_strings}}
    for field_type, bits in (
        (delimited.SMALLINT, 15),
        (delimited.INT, 31),
        (delimited.BIGINT, 63),
    ):
        boundary_values = [
            2**bits + direction * 10**power
            for direction in (-1, 0, 1)
            for power in range(20)
        ]
        cases[field_type] = {
            str(sign * n): -(2**bits) <= sign * n < 2**bits
            for n in boundary_values
            for sign in (1, -1)
        }
    cases[delimited.UNSIGNED_BYTE] = {
        f"{number:03d}": 0 <= number <= 255 for number in range(-3, 1200)
    }

    for field_type, expected in cases.items():
        lines_df = constant_rows(
            spark, [(text,) for text in expected], "line_text string"
        )
        parsed_rows = delimited.parse_lines(lines_df, {"value": field_type}).collect()
        assert {
            row.line_text: row.status == "loaded" for row in parsed_rows
        } == expected
        assert all(row.record.value is not None for row in parsed_rows if row.record)


def test_import_publishes_typed_tables_and_quarantines_invalid_lines(
    spark, odd_source, store
):
    status_df = warehouse_import(spark, odd_source, store.root.location)
    source_lines = {
        (row["file_name"], row["line_no"]): row["line_text"]
        for row in read_table_rows(odd_source, "warehouse_lines")
    }
    quarantined_rows = store.read("quarantine").collect()
    assert quarantined_rows and all(
        row.line_text == source_lines[row.file_name, row.line_no]
        for row in quarantined_rows
    )
    tables = [store.read(table_name) for table_name in ("customer", "product", "fact")]
    assert [len(table.columns) for table in tables] == [29, 36, 26]
    assert (
        sum(table.count() for table in tables) + len(quarantined_rows)
        == status_df.count()
    )


def test_catalog_filter_applies_patterns_to_tables_and_columns():
    catalog_filter = CatalogFilter(
        includes=["*/order_*"], excludes=["main/*_log", "*/*.ship_*", "*"]
    )
    assert list(
        filter(
            catalog_filter.has_table, ["order_x", "Order_x", "order_log", "x_order_"]
        )
    ) == ["order_x"]
    assert catalog_filter.has_column(
        "order_x", "shipped"
    ) and not catalog_filter.has_column("order_x", "ship_via")
    assert not catalog_filter.has_column("order_log", "shipped")


@pytest.fixture(scope="module")
def database_url(spark, sample_source) -> str:
    """Load the sample tables into the embedded, in-memory Derby database bundled with Spark and return its JDBC URL."""
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:{uuid4().hex}"
    for table in ORDER_TABLES:
        df = load(spark, sample_source, table)
        write_options = (
            {"createTableColumnTypes": "CUSTOMER_ID VARCHAR(99)"}
            if table == "customer_accounts"
            else {}
        )
        df.toDF(*map(str.upper, df.columns)).write.options(**write_options).jdbc(
            f"{url};create=true", table
        )
    prefixed_df = spark.range(1000).selectExpr(
        "format_string('ACCOUNT-%06d', id) AS CODE"
    )
    prefixed_df.write.option("createTableColumnTypes", "CODE VARCHAR(99)").jdbc(
        url, "prefixed"
    )
    return url
