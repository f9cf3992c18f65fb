"""Batch evaluation of saved requests for the orders and warehouse domains.

Every job publishes validation errors to the ``request_errors`` table and runs only the valid requests.
"""

from collections.abc import Callable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from docloom.domain.orders import LINE_SALES_SQL, ORDER_LINES
from docloom.domain.tables import load, load_tables
from docloom.domain.warehouse import build_flat_view, load_warehouse_tables
from docloom.operators.frames import constant_rows, union_all
from docloom.search import request_batch
from docloom.search.requests import (
    Domain,
    IndexDomain,
    Request,
    SqlDomain,
    iter_request_batches,
)
from docloom.sources.scratch import materialize
from docloom.sources.store import Store

_ERRORS_TABLE = "request_errors"

_KEYWORD_FIELDS = ("Country", "CustomerId", "ProductCategory", "OrderId")
_TEXT_FIELDS = (*_KEYWORD_FIELDS, "EmployeeLastName")

ORDERS_DOMAIN = IndexDomain(
    name="orders",
    operations={
        "Term": _KEYWORD_FIELDS,
        "Terms": _KEYWORD_FIELDS,
        "Match": ("EmployeeLastName",),
        "Prefix": ("CustomerId",),
        "Range": ("LineSales",),
    },
    aggregations={"Terms": ("Country", "ProductCategory"), "Sum": ("LineSales",)},
)
WAREHOUSE_DOMAIN = SqlDomain(
    name="warehouse",
    operations=dict.fromkeys(("Term", "Terms", "Match", "Prefix"), _TEXT_FIELDS)
    | {"Range": ("LineSales",)},
    aggregations={"Terms": _TEXT_FIELDS, "Sum": ("LineSales",)},
)

# SQL expressions for the logical fields of an order line, grouped by source table.
_ORDER_FIELDS = {
    "order_details": {"LineSales": LINE_SALES_SQL},
    "order_headers": {"OrderId": "string(order_id)"},
    "customer_accounts": {"Country": "country", "CustomerId": "customer_id"},
    "employees": {"EmployeeLastName": "last_name"},
    "categories": {"ProductCategory": "category_name"},
}


def search_request_batch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the first page of matching order lines for each saved order search, sorted by key."""

    def evaluate_batch(requests: list[Request]) -> DataFrame:
        searches = [
            request
            for request in _filter_valid_requests(requests)
            if request.aggregations is None
        ]
        hits = request_batch.get_top_hits(
            _load_order_lines(spark, source, searches), searches, ORDER_LINES.key
        )
        line_id = "order_id || ':' || product_id AS id"
        return hits.selectExpr(
            "request_id", "hit_no", line_id, "LineSales AS line_sales"
        )

    return _evaluate_requests(spark, source, output, ORDERS_DOMAIN, evaluate_batch)


def search_request_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count validation errors and hits per saved order request, to find those that are invalid or match nothing."""

    def evaluate_batch(requests: list[Request]) -> DataFrame:
        error_counts = [
            (request.request_id, len(request.problems)) for request in requests
        ]
        hits = request_batch.totals(
            _load_order_lines(spark, source, _filter_valid_requests(requests)),
            _filter_valid_requests(requests),
        )
        return constant_rows(
            spark, error_counts, "request_id bigint, error_count int"
        ).join(hits, "request_id", "left")

    return _evaluate_requests(spark, source, output, ORDERS_DOMAIN, evaluate_batch)


def analytics_request_batch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the terms and sum aggregations of each saved order request over its matching order lines."""

    def evaluate_batch(requests: list[Request]) -> DataFrame:
        agg_requests = [
            request
            for request in _filter_valid_requests(requests)
            if request.aggregations
        ]
        return request_batch.compute_aggregation_buckets(
            _load_order_lines(spark, source, agg_requests), agg_requests
        )

    return _evaluate_requests(spark, source, output, ORDERS_DOMAIN, evaluate_batch)


def warehouse_request_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count the matching flat view rows and sum their line sales for each saved warehouse request."""

    def evaluate_batch(requests: list[Request]) -> DataFrame:
        totals = request_batch.totals(
            _load_warehouse_rows(spark, source),
            _filter_valid_requests(requests),
            ["LineSales"],
        )
        return totals.withColumnRenamed("LineSales", "line_sales")

    return _evaluate_requests(spark, source, output, WAREHOUSE_DOMAIN, evaluate_batch)


def warehouse_search_batch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Return the first page of matching flat view rows for each saved warehouse search, sorted by ID."""

    def evaluate_batch(requests: list[Request]) -> DataFrame:
        searches = [
            request
            for request in _filter_valid_requests(requests)
            if request.aggregations is None
        ]
        hits = request_batch.get_top_hits(
            _load_warehouse_rows(spark, source), searches, ["id", "LineSales"]
        )
        return hits.selectExpr("request_id", "hit_no", "id", "LineSales AS line_sales")

    return _evaluate_requests(spark, source, output, WAREHOUSE_DOMAIN, evaluate_batch)


def warehouse_analytics_batch(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Compute the terms and sum aggregations of each saved warehouse request over its matching rows."""

    def evaluate_batch(requests: list[Request]) -> DataFrame:
        agg_requests = [
            request
            for request in _filter_valid_requests(requests)
            if request.aggregations
        ]
        return request_batch.compute_aggregation_buckets(
            _load_warehouse_rows(spark, source), agg_requests
        )

    return _evaluate_requests(spark, source, output, WAREHOUSE_DOMAIN, evaluate_batch)


def _evaluate_requests(
    spark: SparkSession,
    source: str,
    output: str | None,
    domain: Domain,
    evaluate_batch: Callable[[list[Request]], DataFrame],
) -> DataFrame:
    """Evaluate requests with one document scan per batch, materializing each result before planning the next."""
    batches = iter_request_batches(load(spark, source, "search_requests"), domain)
    results, error_parts = [], []
    with Store(spark, output).publish() as draft:
        for requests in chain([next(batches, [])], batches):
            draft.write(
                _ERRORS_TABLE,
                request_batch.build_validation_report(spark, requests),
                kept_parts=error_parts,
            )
            error_parts = draft.parts(_ERRORS_TABLE)
            results[-1:] = [*map(materialize, results[-1:]), evaluate_batch(requests)]
    return union_all(results)


def _filter_valid_requests(requests: list[Request]) -> list[Request]:
    return [request for request in requests if not request.problems]


def _load_order_lines(
    spark: SparkSession, source: str, requests: list[Request]
) -> DataFrame:
    """Load searchable order lines with their logical fields, evaluating leaf predicates per table before the join."""
    tables = load_tables(spark, source)
    added_columns = []
    for name, fields in _ORDER_FIELDS.items():
        original_columns = tables[name].columns
        with_fields = (
            tables[name]
            .alias(name)
            .withColumns({field: expr(sql) for field, sql in fields.items()})
        )
        tables[name] = request_batch.evaluate_leaf_predicates(with_fields, requests)
        added_columns += [
            f"{name}.{column}"
            for column in tables[name].columns
            if column not in original_columns
        ]
    return ORDER_LINES.join(tables).select(
        "order_details.order_id", "order_details.product_id", *added_columns
    )


def _load_warehouse_rows(spark: SparkSession, source: str) -> DataFrame:
    return build_flat_view(
        load_warehouse_tables(spark, source), order_id_type="STRING"
    ).selectExpr(
        "id",
        "country AS Country",
        "customer_id AS CustomerId",
        "product_category AS ProductCategory",
        "employee_last_name AS EmployeeLastName",
        "order_id AS OrderId",
        "CAST(line_sales AS DECIMAL(38, 4)) AS LineSales",
    )
