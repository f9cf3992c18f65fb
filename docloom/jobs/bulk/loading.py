"""Load bulk files into a document table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.orders import ORDER_LINES
from docloom.domain.tables import load
from docloom.operators.frames import without_whole_stage_codegen
from docloom.plans.strict_mapping import typed_document
from docloom.sources import bulk_reader
from docloom.sources.scratch import materialize
from docloom.sources.store import Store


def bulk_load_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert valid documents from bulk files into the target by id, and quarantine invalid action/document pairs.

    Files are applied in name order and a later write replaces the whole document, so reloading them is
    idempotent. Returns one row per target document, with the file and line of its latest write.
    """
    pairs = bulk_reader.pairs(load(spark, source, "bulk_lines"))
    document_sql = typed_document("parsed", ORDER_LINES.shape)
    validated = materialize(
        bulk_reader.check_pairs(pairs, ORDER_LINES.shape).select(
            "id",
            "file_name",
            "line_no",
            "fault",
            without_whole_stage_codegen(
                f"IF(fault IS NULL, {document_sql}, NULL)"
            ).alias("document"),
            expr(
                "IF(fault IS NULL, NULL, struct(action_text, document_text)) AS refused"
            ),
        )
    )
    writes_by_id = validated.filter("fault IS NULL").groupBy("id")
    last_write_sql = "max_by(struct(file_name, line_no, document), struct(file_name, line_no)) AS last"
    documents = writes_by_id.agg(
        expr("count(1) AS write_count"), expr(last_write_sql)
    ).select("id", "write_count", "last.*")
    rejected = validated.filter("fault IS NOT NULL").selectExpr(
        "file_name", "line_no", "fault AS reason", "refused.*"
    )

    with Store(spark, output).publish(spec_hash=ORDER_LINES.spec_hash) as draft:
        if draft.parts("documents"):
            documents = (
                draft.read("documents")
                .join(documents, "id", "left_anti")
                .unionByName(documents)
            )
        target = draft.write_all({"documents": documents, "quarantine": rejected})[
            "documents"
        ]
    return target.select(
        "id",
        "write_count",
        "file_name",
        "line_no",
        "document.order_id",
        "document.customer.customer_id",
        "document.product.product_name",
        "document.line_sales",
    )
