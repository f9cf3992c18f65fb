"""Point-in-time documents with customers, employees and products as of the order date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from docloom.domain.orders import LINE_ID_SQL, LINE_SALES_SQL
from docloom.domain.replicas import REPLICAS
from docloom.domain.tables import SNAPSHOT_COMMIT, load, load_tables
from docloom.operators.joins import prefilter_by_keys
from docloom.operators.temporal import build_version_history, join_as_of
from docloom.session import map_concurrently
from docloom.sources.scratch import materialize
from docloom.sources.store import Store
from docloom.streaming.keyed_table import VERSION

# Per parent table, the fields to select from the version that was valid on the order date.
_PARENT_FIELD_EXPRESSIONS = {
    "customer_accounts": {
        "customer": "struct(customer_id, company_name, contact_name, country)"
    },
    "employees": {"employee": "struct(employee_id, first_name, last_name, title)"},
    "products": {
        "listed": "struct(product_id, product_name)",
        "category_id": "category_id",
    },
    "categories": {"category_name": "category_name"},
}


def order_time_documents(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    change_log: str | None = None,
    commit_no: int = SNAPSHOT_COMMIT,
) -> DataFrame:
    """Publish the history of the four parent tables, and the order lines with their parents as of the order date.

    The snapshot is read from ``source``, as is the log unless ``change_log`` names another source. Orders and lines
    use their current state. A parent that didn't exist on the order date is null, and an order with a null date joins
    to the snapshot versions. Each ``<table>_history`` is an SCD Type 2 table with every version of every row,
    including deletes, and its validity period.
    """
    snapshot = load_tables(spark, source)
    log = load(spark, change_log or source, "change_log")
    with Store(spark, output).publish(commit_no=commit_no) as draft:

        def write_history(table: str) -> DataFrame:
            replica = REPLICAS[table]
            changes = replica.changes(log.filter(f"commit_no > {commit_no}"))
            initial_rows = replica.snapshot_rows(snapshot[table], commit_no)
            return draft.write(
                f"{table}_history",
                build_version_history(
                    initial_rows, changes, replica.key, "committed_at", VERSION
                ),
            )

        histories = dict(
            zip(
                _PARENT_FIELD_EXPRESSIONS,
                map_concurrently(spark, write_history, _PARENT_FIELD_EXPRESSIONS),
                strict=True,
            )
        )

        def join_as_of_order_date(
            df: DataFrame, table: str, version_filter: str = "TRUE"
        ) -> DataFrame:
            live_versions = histories[table].filter(f"NOT deleted AND {version_filter}")
            return join_as_of(
                df,
                live_versions,
                REPLICAS[table].key,
                "order_date",
                **_PARENT_FIELD_EXPRESSIONS[table],
            )

        def get_current_rows(table: str, snapshot_df: DataFrame) -> DataFrame:
            replica = REPLICAS[table]
            return replica.replay(snapshot_df, commit_no, log).select(
                *replica.key, *replica.columns
            )

        # Orders placed before the first product change all match the initial versions, so their lines can be joined
        # to products without looking up the order date.
        first_change_time = histories["products"].agg(F.min("valid_from")).scalar()
        is_post_change = coalesce(col("order_date") >= first_change_time, lit(False))
        orders = materialize(
            get_current_rows("order_headers", snapshot["order_headers"]).withColumn(
                "is_late", is_post_change
            )
        )
        post_change_orders = orders.filter("is_late").select(
            "order_id", "order_date", "is_late"
        )
        post_change_lines = get_current_rows(
            "order_details",
            prefilter_by_keys(
                snapshot["order_details"], "order_id", post_change_orders
            ),
        )
        undated_lines = get_current_rows(
            "order_details", snapshot["order_details"]
        ).selectExpr(
            "*", "CAST(NULL AS TIMESTAMP_NTZ) AS order_date", "FALSE AS is_late"
        )
        lines = join_as_of_order_date(
            undated_lines, "products", "valid_from IS NULL"
        ).unionByName(
            join_as_of_order_date(
                post_change_lines.join(post_change_orders, "order_id"), "products"
            )
        )
        # Add customers in the last shuffle, so their columns are shuffled once per order rather than once per line.
        joined = lines.drop("order_date").join(
            join_as_of_order_date(orders, "customer_accounts"), ["order_id", "is_late"]
        )
        for table in ("categories", "employees"):
            joined = join_as_of_order_date(joined, table)
        product_sql = "IF(listed IS NULL, NULL, struct(listed.product_id, listed.product_name, category_name)) AS product"
        documents = joined.alias("order_details").selectExpr(
            f"{LINE_ID_SQL} AS id",
            "order_date",
            "customer",
            "employee",
            product_sql,
            f"{LINE_SALES_SQL} AS line_sales",
        )
        return draft.write("documents", documents, compact=True)
