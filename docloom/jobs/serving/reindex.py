"""Jobs that backfill and repair the order document index."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from docloom.domain.tables import SNAPSHOT_COMMIT, load, load_tables
from docloom.functions.literals import sql_literal
from docloom.operators.frames import union_all
from docloom.operators.joins import join_summary, where_in, prefilter_by_keys
from docloom.operators.nested_diff import diff_values
from docloom.search.repair import Build, DocumentIndex
from docloom.sources.journal import fingerprint_files
from docloom.sources.scratch import materialize
from docloom.sources.store import Store

# Order date range covered by the index.
SINCE = datetime(2024, 1, 1)
BEFORE = datetime(2025, 1, 1)


def index_partial_reindex(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    since: datetime = SINCE,
    before: datetime = BEFORE,
    chunks: int = 4,
    max_deleted_percent: int = 100,
    run_id: str | None = None,
) -> DataFrame:
    """Repair the order index at ``output`` from the source tables, and backfill missing orders in the date range.

    A new index is initialized from ``order_documents``. Only changed documents are rewritten, ignoring line order.
    An interrupted run resumes with its unfinished chunks, and ``index_rollback`` reverts a completed one.
    Returns every document with its outcome: added, rewritten, kept or deleted.
    """
    tables = load_tables(spark, source)
    index = _open_index(spark, source, output)
    plan = {
        "source": fingerprint_files(spark, tables.values()),
        "period": (since, before),
    }
    repaired = index.repair(
        _make_document_builder(tables, since, before),
        plan,
        chunks,
        run_id,
        max_deleted_percent / 100,
    )
    return index.outcomes(repaired)


def index_targeted_repair(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    after_commit: int = 0,
    through_commit: int = SNAPSHOT_COMMIT,
    since: datetime = SINCE,
    before: datetime = BEFORE,
    chunks: int = 1,
    max_deleted_percent: int = 100,
    run_id: str | None = None,
) -> DataFrame:
    """Repair only the order documents affected by a commit range of the change log, e.g. after a stream outage.

    The log is only used to identify affected orders: those that changed or whose lines, customer, employee, products
    or categories changed. Documents are rebuilt from the source, which must be current as of ``through_commit``, so
    duplicate events, late events and events without a row image are harmless. No other document is built or compared.
    Returns the affected orders, and handles resume and rollback, in the same way as ``index_partial_reindex``.
    """
    tables = load_tables(spark, source)
    change_log = load(spark, source, "change_log")
    missed_changes = change_log.filter(
        f"op IN ('c', 'u', 'd') AND commit_no > {after_commit:d} AND commit_no <= {through_commit:d}"
    )
    affected_ids = materialize(find_affected_orders(tables, missed_changes))
    index = _open_index(spark, source, output)
    plan = {
        "source": fingerprint_files(spark, [change_log, *tables.values()]),
        "period": (since, before),
        "commits": (after_commit, through_commit),
    }
    prefiltered_tables = {
        name: prefilter_by_keys(tables[name], "order_id", affected_ids)
        for name in ("order_headers", "order_details")
    }
    builder = _make_document_builder(tables | prefiltered_tables, since, before)
    return index.outcomes(
        index.repair(
            builder, plan, chunks, run_id, max_deleted_percent / 100, affected_ids
        ),
        affected_ids,
    )


def index_repair_preview(
    spark: SparkSession,
    source: str,
    index: str | None = None,
    since: datetime = SINCE,
    before: datetime = BEFORE,
) -> DataFrame:
    """Dry-run ``index_partial_reindex`` and return a value-level diff without writing anything.

    Compares against the stored ``index`` if given, otherwise ``order_documents``. Returns one row per order, ``path``
    and ``value`` (as JSON) whose occurrence count differs between the indexed and rebuilt documents. Each order line
    is compared as a single value.
    """
    if index:
        indexed = DocumentIndex(Store(spark, index), "order_id").documents()
    else:
        indexed = load(spark, source, "order_documents")
    rebuilt = _make_document_builder(load_tables(spark, source), since, before)(
        lit(True), indexed.select("order_id")
    )
    return diff_values(indexed, rebuilt, ["order_id"])


def index_rollback(
    spark: SparkSession, source: str, run_id: str | None = None
) -> DataFrame:
    """Roll back the order index at ``source`` to the version before its latest repair."""
    return DocumentIndex(Store(spark, source), "order_id").roll_back(run_id)


def find_affected_orders(
    tables: Mapping[str, DataFrame], changes: DataFrame
) -> DataFrame:
    """Return the distinct ids of orders whose documents include, or used to include, a row modified by ``changes``.

    Following current foreign keys is sufficient: a row that moved to another parent has its own change event.
    """

    def get_changed_keys(key: str, *table_names: str) -> DataFrame:
        return changes.filter(col("source_table").isin(*table_names)).select(key)

    products_in_changed_categories = where_in(
        tables["products"], "category_id", get_changed_keys("category_id", "categories")
    )
    affected_product_ids = get_changed_keys("product_id", "products").union(
        products_in_changed_categories.select("product_id")
    )
    affected_dfs = (
        get_changed_keys("order_id", "order_headers", "order_details"),
        where_in(
            tables["order_headers"],
            "customer_id",
            get_changed_keys("customer_id", "customer_accounts"),
        ),
        where_in(
            tables["order_headers"],
            "employee_id",
            get_changed_keys("employee_id", "employees"),
        ),
        where_in(tables["order_details"], "product_id", affected_product_ids),
    )
    return union_all(df.select("order_id") for df in affected_dfs).dropna().distinct()


def order_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one document per order, with lines sorted by product id. Missing customer, employee or product is null."""
    customers = tables["customer_accounts"].selectExpr(
        "customer_id",
        "struct(customer_id, company_name, contact_name, country) AS customer",
    )
    employees = tables["employees"].selectExpr(
        "employee_id", "struct(employee_id, first_name, last_name, title) AS employee"
    )
    products = join_summary(
        tables["products"], tables["categories"], ["category_id"], "left"
    ).selectExpr(
        "product_id", "struct(product_id, product_name, category_name) AS product"
    )
    orders = tables["order_headers"]
    line_struct = (
        "struct(product_id, struct(product, unit_price, quantity, discount) AS line)"
    )
    lines = (
        join_summary(
            tables["order_details"].join(orders, "order_id", "left_semi"),
            products,
            ["product_id"],
            "left",
        )
        .groupBy("order_id")
        .agg(expr(f"sort_array(collect_list({line_struct})).line AS order_lines"))
    )
    return (
        join_summary(orders, customers, ["customer_id"], "left")
        .transform(join_summary, employees, ["employee_id"], "left")
        .join(lines, "order_id", "left")
        .selectExpr(
            "order_id",
            "order_date",
            "customer",
            "employee",
            "coalesce(order_lines, array()) AS order_lines",
        )
    )


def _open_index(spark: SparkSession, source: str, output: str | None) -> DocumentIndex:
    index = DocumentIndex(Store(spark, output), "order_id")
    if not index.exists():
        index.start(load(spark, source, "order_documents"))
    return index


def _make_document_builder(
    tables: Mapping[str, DataFrame], since: datetime, before: datetime
) -> Build:
    """Return a function that builds documents for orders that are already indexed or within the date range."""
    in_period = (
        f"order_date >= {sql_literal(since)} AND order_date < {sql_literal(before)}"
    )

    def build_documents(key_filter: Column, indexed_ids: DataFrame) -> DataFrame:
        indexed_flags = indexed_ids.withColumn("is_indexed", lit(True))
        orders = (
            tables["order_headers"]
            .filter(key_filter)
            .join(indexed_flags, "order_id", "left")
        )
        filtered_tables = {
            "order_headers": orders.filter(f"is_indexed OR {in_period}"),
            "order_details": tables["order_details"].filter(key_filter),
        }
        return order_documents(tables | filtered_tables)

    return build_documents
