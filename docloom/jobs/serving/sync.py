"""Nightly full reload of the serving table, for consumers of the legacy document schema.

That schema has no nulls, stores dates as strings, rounds sales to cents, and requires every parent row of a line.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.orders import (
    LINE_SALES_SQL,
    LINE_SALES_SOURCE_COLUMNS,
    ORDER_LINES,
    RELATIONSHIPS,
    load_document_tables,
)
from docloom.domain.tables import PRIMARY_KEYS, load_tables
from docloom.functions.text import WHITE_SPACE
from docloom.operators.rules import NON_BLANK, POSITIVE, reasons
from docloom.plans.expressions import Expression, call, column, concat, constant, raw
from docloom.plans.projection import Field, FieldKind, Projection
from docloom.plans.spec_diff import compare_projections
from docloom.sources.store import Store, Version

BATCH_SIZE = 10_000


def _coalesce_to_empty(value: Expression) -> Expression:
    return call("coalesce", value, constant(""))


def _build_text_field(
    path: str, source: str, kind: FieldKind = FieldKind.TEXT
) -> Field:
    return Field(path, kind, _coalesce_to_empty(column(source)))


_LINE_ID = concat(
    column("order_details.order_id"), constant("_"), column("order_details.product_id")
)

SYNCED_LINES = Projection(
    name="synced-lines",
    alias="synced_lines_alias",
    root="order_details",
    relationships=RELATIONSHIPS,
    key=PRIMARY_KEYS["order_details"],
    fields=(
        Field("id", FieldKind.KEYWORD, _LINE_ID),
        Field("orderId", FieldKind.LONG, column("order_details.order_id")),
        Field(
            "orderDate",
            FieldKind.KEYWORD,
            _coalesce_to_empty(
                call("string", call("date", column("order_headers.order_date")))
            ),
        ),
        Field(
            "customer.customerId",
            FieldKind.KEYWORD,
            call(
                "btrim", column("customer_accounts.customer_id"), constant(WHITE_SPACE)
            ),
        ),
        _build_text_field("customer.companyName", "customer_accounts.company_name"),
        _build_text_field("customer.contactName", "customer_accounts.contact_name"),
        _build_text_field(
            "customer.country", "customer_accounts.country", FieldKind.KEYWORD
        ),
        Field("employee.employeeId", FieldKind.LONG, column("employees.employee_id")),
        _build_text_field("employee.firstName", "employees.first_name"),
        _build_text_field("employee.lastName", "employees.last_name"),
        _build_text_field("employee.title", "employees.title"),
        Field("product.productId", FieldKind.LONG, column("products.product_id")),
        _build_text_field("product.productName", "products.product_name"),
        _build_text_field(
            "product.categoryName", "categories.category_name", FieldKind.KEYWORD
        ),
        Field(
            "unitPrice",
            FieldKind.DOUBLE,
            column("order_details.unit_price"),
            stored_as="decimal(10,2)",
        ),
        Field("quantity", FieldKind.LONG, column("order_details.quantity")),
        Field(
            "discount",
            FieldKind.DOUBLE,
            column("order_details.discount"),
            stored_as="decimal(3,2)",
        ),
        Field(
            "lineSales",
            FieldKind.DOUBLE,
            call("bround", raw(LINE_SALES_SQL, LINE_SALES_SOURCE_COLUMNS), constant(2)),
            stored_as="decimal(38,2)",
        ),
    ),
)

ID_VIOLATION_CONDITIONS = {
    "OrderId must be positive": POSITIVE.broken_by("order_details.order_id"),
    "CustomerId cannot be empty": NON_BLANK.broken_by("customer_accounts.customer_id"),
    "EmployeeId must be positive": POSITIVE.broken_by("employees.employee_id"),
    "ProductId must be positive": POSITIVE.broken_by("order_details.product_id"),
}
_ID_COLUMNS = (
    "order_details.order_id",
    "order_details.product_id",
    "customer_accounts.customer_id",
    "employees.employee_id",
)


def order_index_sync(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Reload the serving table with the lines whose ids are valid, in files of at most 10,000 documents.

    All lines are validated first, and invalid ones are written to ``rejects``. The output is published atomically.
    """
    return _validate_and_publish_lines(
        spark, source, output, "documents", SYNCED_LINES.select_list(), BATCH_SIZE
    ).read("documents")


def order_sync_rejects(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the lines the sync would reject, with all reasons. The ids of valid lines are written to ``valid``."""
    return _validate_and_publish_lines(
        spark, source, output, "valid", list(_ID_COLUMNS)
    ).read("rejects")


def projection_spec_diff(
    spark: SparkSession,
    source: str,
    old: Projection = SYNCED_LINES,
    new: Projection = ORDER_LINES,
) -> DataFrame:
    """Diff two projections (legacy and current by default), reporting each change, its impact and affected documents."""
    return compare_projections(
        old, new, load_tables(spark, source, {*old.tables, *new.tables})
    )


def _validate_and_publish_lines(
    spark: SparkSession,
    source: str,
    output: str | None,
    table: str,
    columns: list[str],
    batch_size: int | None = None,
) -> Version:
    """Publish valid lines to ``table`` and invalid lines to ``rejects``, raising if the row counts do not reconcile."""
    validated = SYNCED_LINES.join(load_document_tables(spark, source)).withColumn(
        "reasons", reasons(ID_VIOLATION_CONDITIONS)
    )
    columns_by_table = {table: columns, "rejects": [*_ID_COLUMNS, "reasons"]}
    exprs_by_table = {
        name: dict(zip(validated.selectExpr(*exprs).columns, exprs))
        for name, exprs in columns_by_table.items()
    }
    observation = Observation()
    projected = validated.selectExpr(
        *(exprs_by_table["rejects"] | exprs_by_table[table]).values()
    )
    with Store(spark, output).publish(spec_hash=SYNCED_LINES.spec_hash) as draft:
        observed = projected.observe(observation, expr("count(1) AS lines"))
        draft.write_split(
            observed,
            f"IF(size(reasons) = 0, '{table}', 'rejects')",
            exprs_by_table,
            batch_size,
        )
        counts = {
            "valid": draft.read(table).count(),
            "rejected": draft.read("rejects").count(),
        }
        draft.properties["line_counts"] = counts
        if sum(counts.values()) != observation.get["lines"]:
            raise RuntimeError(
                f"{observation.get['lines']} lines were checked, but {counts} written"
            )
    return draft
