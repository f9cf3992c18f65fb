"""Relationships between the order tables, and the serving document projection for order lines."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.tables import PRIMARY_KEYS, load_tables
from docloom.operators.frames import spread
from docloom.operators.rules import NON_NEGATIVE, POSITIVE, ZERO_TO_ONE
from docloom.plans.document_tests import DocumentTest
from docloom.plans.expressions import column, raw
from docloom.plans.projection import Field, FieldKind, ConversionLoss, Projection
from docloom.plans.relationships import Relationship, join_relationships, many_to_one

# Join orders after products so that the joined lines stay partitioned by order.
RELATIONSHIPS = (
    many_to_one("order_details", "products", "product_id"),
    many_to_one("products", "categories", "category_id", lookup=True),
    many_to_one("order_details", "order_headers", "order_id"),
    many_to_one("order_headers", "customer_accounts", "customer_id"),
    many_to_one("order_headers", "employees", "employee_id", lookup=True),
)

# An order line is served only if its required parent rows exist. Employee and category may be missing.
REQUIRED_PARENTS = ("products", "order_headers", "customer_accounts")
OPTIONAL_PARENTS = ("employees", "categories")

# Sales amount of an order line after discount, exact to four decimal places.
LINE_SALES_SQL = "CAST(order_details.unit_price * order_details.quantity * (1 - order_details.discount) AS DECIMAL(38, 4))"
LINE_SALES_SOURCE_COLUMNS = (
    "order_details.unit_price",
    "order_details.quantity",
    "order_details.discount",
)

# Document id of an order line, derived only from its primary key.
LINE_ID_SQL = "concat(order_details.order_id, ':', order_details.product_id)"


def get_parent_relationships(
    required: Collection[str], optional: Collection[str] = ()
) -> tuple[Relationship, ...]:
    """Return the relationships to the given parent tables, each marked as required or optional."""
    return tuple(
        relationship if relationship.parent in required else relationship.optional()
        for relationship in RELATIONSHIPS
        if relationship.parent in required or relationship.parent in optional
    )


def join_order_lines(
    spark: SparkSession,
    source: str,
    required: Collection[str] = REQUIRED_PARENTS,
    optional: Collection[str] = (),
) -> DataFrame:
    """Join order lines to the given parent tables only. Columns are referenced as ``table.column``."""
    tables = load_tables(spark, source, ["order_details", *required, *optional])
    return join_relationships(
        tables, "order_details", get_parent_relationships(required, optional)
    )


def load_document_tables(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """Load the six order tables, spreading order lines across partitions for jobs with a high per-row compute cost."""
    tables = load_tables(spark, source)
    return tables | {"order_details": spread(tables["order_details"])}


def compute_order_subtotals(lines_df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute ``line_count`` and the exact ``subtotal`` of each order with lines, also grouping by ``per``."""
    grouped_lines = lines_df.alias("order_details").groupBy("order_id", *per)
    return grouped_lines.agg(
        expr("count(1) AS line_count"), expr(f"sum({LINE_SALES_SQL}) AS subtotal")
    )


def compute_country_totals(
    tables: Mapping[str, DataFrame], per: Sequence[str] = ()
) -> DataFrame:
    """Compute ``line_count``, ``order_count`` and exact ``revenue`` per country for lines with an order and customer.

    Rows are pre-aggregated before each join, so every join is one-to-one and large customers don't cause skew.
    For tables that hold multiple snapshots, ``per`` lists the columns that identify a snapshot. They are added to the
    join and grouping keys.
    """
    orders_df = compute_order_subtotals(tables["order_details"], per).selectExpr(
        "order_id",
        *per,
        "line_count",
        "1L AS order_count",
        "coalesce(subtotal, 0) AS revenue",
    )
    sums = [
        expr(f"sum({metric}) AS {metric}")
        for metric in ("line_count", "order_count", "revenue")
    ]
    customers_df = (
        orders_df.join(tables["order_headers"], ["order_id", *per])
        .groupBy("customer_id", *per)
        .agg(*sums)
    )
    return (
        customers_df.join(tables["customer_accounts"], ["customer_id", *per])
        .groupBy("country", *per)
        .agg(*sums)
    )


def build_range_violation_conditions(table: str) -> dict[str, str]:
    """Return SQL predicates, keyed by reason, for out-of-range order line values. ``table`` is a name or alias."""
    return {
        "price": NON_NEGATIVE.broken_by(f"{table}.unit_price"),
        "quantity": POSITIVE.broken_by(f"{table}.quantity"),
        "discount": ZERO_TO_ONE.broken_by(f"{table}.discount"),
    }


_DOCUMENT_ID = raw(
    "order_headers.order_id || ':' || products.product_id",
    ["order_headers.order_id", "products.product_id"],
)

ORDER_LINES = Projection(
    name="order-lines",
    alias="order_lines_alias",
    root="order_details",
    relationships=get_parent_relationships(REQUIRED_PARENTS, OPTIONAL_PARENTS),
    key=PRIMARY_KEYS["order_details"],
    fields=(
        Field("id", FieldKind.KEYWORD, _DOCUMENT_ID, required=True),
        Field(
            "orderId",
            FieldKind.KEYWORD,
            column("order_headers.order_id"),
            required=True,
        ),
        Field("orderDate", FieldKind.DATE, column("order_headers.order_date")),
        Field(
            "customer.customerId",
            FieldKind.KEYWORD,
            column("customer_accounts.customer_id"),
            required=True,
        ),
        Field(
            "customer.companyName",
            FieldKind.TEXT,
            column("customer_accounts.company_name"),
        ),
        Field(
            "customer.contactName",
            FieldKind.TEXT,
            column("customer_accounts.contact_name"),
        ),
        Field(
            "customer.country", FieldKind.KEYWORD, column("customer_accounts.country")
        ),
        Field("employee.employeeId", FieldKind.LONG, column("employees.employee_id")),
        Field("employee.firstName", FieldKind.TEXT, column("employees.first_name")),
        Field("employee.lastName", FieldKind.TEXT, column("employees.last_name")),
        Field("employee.title", FieldKind.TEXT, column("employees.title")),
        Field(
            "product.productId",
            FieldKind.LONG,
            column("products.product_id"),
            required=True,
        ),
        Field("product.productName", FieldKind.TEXT, column("products.product_name")),
        Field(
            "product.categoryName",
            FieldKind.KEYWORD,
            column("categories.category_name"),
        ),
        Field(
            "unitPrice",
            FieldKind.DOUBLE,
            column("order_details.unit_price"),
            required=True,
            loss=ConversionLoss.PRECISION,
        ),
        Field(
            "quantity", FieldKind.LONG, column("order_details.quantity"), required=True
        ),
        Field(
            "discount",
            FieldKind.DOUBLE,
            column("order_details.discount"),
            required=True,
            loss=ConversionLoss.PRECISION,
        ),
        Field(
            "lineSales",
            FieldKind.DOUBLE,
            raw(LINE_SALES_SQL, LINE_SALES_SOURCE_COLUMNS),
            required=True,
            loss=ConversionLoss.PRECISION,
        ),
    ),
)

# Serving contract: data quality checks that every exported order-line document must pass.
ORDER_LINE_TESTS = (
    DocumentTest("id-is-unique", "id", "unique"),
    DocumentTest("order-id-required", "orderId", "required"),
    DocumentTest("product-id-required", "product.productId", "required"),
    DocumentTest("unit-price-non-negative", "unitPrice", "number", ">= 0"),
    DocumentTest("quantity-positive", "quantity", "number", "> 0"),
    DocumentTest("discount-range", "discount", "number", "BETWEEN 0 AND 1"),
    DocumentTest("line-sales-non-negative", "lineSales", "number", ">= 0"),
)
