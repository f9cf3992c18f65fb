"""Validate data against the source database's constraints, since a document store enforces none of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from docloom.domain.orders import RELATIONSHIPS
from docloom.domain.tables import ORDER_TABLES, load, load_tables
from docloom.functions.literals import sql_literal
from docloom.operators import integrity, rules
from docloom.operators.frames import union_all
from docloom.operators.rules import ColumnRule
from docloom.plans.relationships import many_to_one

# CHECK constraints as (table, column, expression), as listed in a database catalog.
CHECK_CONSTRAINTS = (
    ("order_details", "unit_price", "unit_price >= 0"),
    ("order_details", "quantity", "quantity > 0"),
    ("order_details", "discount", "discount >= 0 AND discount <= 1"),
    ("products", "unit_price", "unit_price >= 0"),
    ("products", "units_in_stock", "units_in_stock >= 0"),
    ("products", "units_on_order", "units_on_order >= 0"),
    ("products", "reorder_level", "reorder_level >= 0"),
)

COLUMN_RULES = (
    *(rules.rule_for_check(*constraint) for constraint in CHECK_CONSTRAINTS),
    ColumnRule("products", "discontinued", rules.accepted_values("0", "1")),
    ColumnRule("customer_accounts", "customer_id", rules.NON_BLANK),
    ColumnRule("customer_accounts", "company_name", rules.REQUIRED),
    ColumnRule("customer_accounts", "company_name", rules.max_length(256)),
    ColumnRule("product_feed", "product_name", rules.REQUIRED),
    ColumnRule("product_feed", "barcode", rules.pattern("[0-9]{13}")),
)

FOREIGN_KEYS = (
    *RELATIONSHIPS,
    many_to_one("employees", "employees", "reports_to", to=["employee_id"]),
    many_to_one("categories", "categories", "parent_category_id", to=["category_id"]),
)

UNIQUE_KEYS = {
    "customer_accounts": ("company_name", "postal_code"),
    "products": ("product_name", "supplier_id"),
}


def constraint_rule_checks(
    spark: SparkSession, source: str, declared: Sequence[ColumnRule] = COLUMN_RULES
) -> DataFrame:
    """Count the rows that violate each declared column rule."""
    return rules.check_rules(
        load_tables(spark, source, {rule.table for rule in declared}), declared
    )


def foreign_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """List foreign key values with no matching parent row, by table and column."""
    tables = load_tables(spark, source)
    return union_all(
        integrity.missing_parents(tables, foreign_key).selectExpr(
            f"{sql_literal(foreign_key.child)} AS table_name",
            f"{sql_literal(foreign_key.columns[0])} AS column_name",
            f"string({foreign_key.columns[0]}) AS missing_value",
            "row_count",
        )
        for foreign_key in FOREIGN_KEYS
    )


def secondary_unique_violations(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate values of secondary unique keys. Empty strings are treated as null, and nulls are exempt."""
    return union_all(
        integrity.duplicate_keys(
            integrity.empty_as_null(load(spark, source, table).select(*key_columns)),
            key_columns,
        ).selectExpr(
            f"{sql_literal(table)} AS table_name",
            f"string({key_columns[0]}) AS first_part",
            f"string({key_columns[1]}) AS second_part",
            "row_count",
        )
        for table, key_columns in UNIQUE_KEYS.items()
    )


def join_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report join quality metrics for every relationship, and for the product feed used in place of products."""
    tables = load_tables(spark, source, [*ORDER_TABLES, "product_feed"])
    relationships = [
        *RELATIONSHIPS,
        many_to_one("order_details", "product_feed", "product_id"),
    ]
    return union_all(
        integrity.join_quality(tables, relationship) for relationship in relationships
    )
