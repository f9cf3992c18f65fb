"""Publish column-level lineage and validate declared lineage against the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docloom.domain.orders import (
    LINE_ID_SQL,
    LINE_SALES_SQL,
    LINE_SALES_SOURCE_COLUMNS,
    ORDER_LINES,
)
from docloom.domain.tables import PRIMARY_KEYS, load_tables
from docloom.plans import lineage
from docloom.plans.expressions import raw
from docloom.plans.metadata import lineage_record, write_metadata
from docloom.plans.projection import Field, FieldKind, Projection
from docloom.sources.store import Store

# A spec proposed for publishing. Its net_price field has an undeclared dependency on discount.
PROPOSED_LINE_PRICES = Projection(
    name="line-prices",
    alias="line_prices_alias",
    root="order_details",
    relationships=(),
    key=PRIMARY_KEYS["order_details"],
    fields=(
        Field(
            "id",
            FieldKind.KEYWORD,
            raw(LINE_ID_SQL, ["order_details.order_id", "order_details.product_id"]),
        ),
        Field(
            "line_sales",
            FieldKind.DOUBLE,
            raw(LINE_SALES_SQL, LINE_SALES_SOURCE_COLUMNS),
        ),
        Field(
            "net_price",
            FieldKind.DOUBLE,
            raw(
                "order_details.unit_price * (1 - order_details.discount)",
                ["order_details.unit_price"],
            ),
        ),
    ),
)


def lineage_edges(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    projection: Projection = ORDER_LINES,
) -> DataFrame:
    """Publish lineage edges from source columns to document fields, each with its confidence and document count."""
    lineage.require_traceable(projection.fields)
    edges = lineage.measure_edges(
        projection, load_tables(spark, source, projection.tables)
    )
    with Store(spark, output).publish(spec_hash=projection.spec_hash) as draft:
        draft.files.write_json("lineage.json", lineage_record(projection))
        return draft.write(
            "edges", edges.withColumn("spec_hash", lit(projection.spec_hash))
        ).drop("spec_hash")


def declared_dependency_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    projection: Projection = PROPOSED_LINE_PRICES,
) -> DataFrame:
    """Validate a spec's declared lineage on every row, and publish the spec's metadata only if the audit passes.

    The audit results are always published. If the spec is rejected, the ``blocked`` commit property gives the reason.
    """
    tables = load_tables(spark, source, projection.tables)
    findings = lineage.audit_dependencies(projection, tables)
    with Store(spark, output).publish(
        spec_hash=projection.spec_hash, blocked=None
    ) as draft:
        audit = draft.write("audit", findings)
        try:
            lineage.require_honest(audit)
            draft.properties["audited_spec"] = projection.spec_hash
            write_metadata(draft, projection, tables)
        except lineage.LineageError as error:
            draft.properties["blocked"] = str(error)
    return audit.selectExpr(
        "field_name",
        "substring_index(source_column, '.', -1) AS column_name",
        "rows_checked",
        "rows_changed",
        "honest",
    )
