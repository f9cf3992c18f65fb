"""Structured search jobs: term, range and nested queries."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, expr, lower, transform

from docloom.domain.tables import load
from docloom.functions.literals import sql_literal
from docloom.functions.text import tokens
from docloom.operators.frames import summarize
from docloom.operators.paging import paginate
from docloom.operators.sorting import desc, top_rows
from docloom.search import predicates as P
from docloom.search.date_math import date_window
from docloom.search.fulltext import match
from docloom.search.multi_search import multi_search

DATE_WINDOWS = {
    "today": {"gte": "today", "lte": "now"},
    "last_36_hours": {"gte": "now-36h", "lte": "now"},
    "last_30_days": {"gte": "now-30d/d", "lte": "now/d"},
    "this_week": {"gte": "now/w", "lte": "now"},
    "this_year": {"gte": "now/y", "lte": "now"},
    "last_month": {"gte": "now-1M/M", "lt": "now/M"},
    "anchored": {"gte": "2024-01-31||", "lt": "2024-01-31||+1M"},
}

TOTAL_AMOUNT_DESC_ORDER = (desc("total_amount"), "order_id")


def search_term_filters(spark: SparkSession, source: str) -> DataFrame:
    """Return the matching order documents for each of several term, range and exists filters."""
    filters = {
        "term": P.term("customer.country", "Brelund"),
        "normalized": P.term(lower("customer.country"), "brelund"),
        "one_of": P.one_of(
            "customer.country", ["Cassorie", "Fjørlund", "Jorund Isles"]
        ),
        "none_of": P.one_of("customer.country", []),
        "amount_between": P.between("total_amount", 500, 1000),
        "amount_above": P.in_range("total_amount", gt=5000),
        "date_range": P.in_range(
            "order_date", gte=datetime(2024, 3, 1), lt=datetime(2024, 4, 1)
        ),
        "has_lines": P.has_elements("order_lines"),
        "no_title": P.term("employee.title", None),
    }
    hits = multi_search(load(spark, source, "order_documents"), "filter_name", filters)
    return hits.select("filter_name", "order_id")


def search_boolean_algebra(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate boolean combinations of country, amount and employee title predicates for every order document."""
    is_domestic = P.term("customer.country", "Avenor")
    is_large = P.in_range("total_amount", gte=1000)
    has_title = P.exists("employee.title")
    flags = {
        "all_of": P.all_of([is_domestic, is_large, has_title]),
        "any_of": P.any_of([is_domestic, is_large, has_title]),
        "not_a": ~is_domestic,
        "a_xor_b": P.xor(is_domestic, is_large),
        "a_nand_b": P.nand(is_domestic, is_large),
        "a_implies_b": P.implies(is_domestic, is_large),
        "compound": (is_domestic | ~is_large) & ~~has_title,
        "empty_and": P.all_of([]),
        "empty_or": P.any_of([]),
    }
    return (
        load(spark, source, "order_documents")
        .withColumns(flags)
        .select("order_id", *flags)
    )


def search_min_should_match(spark: SparkSession, source: str) -> DataFrame:
    """Find orders that satisfy ``minimum_should_match`` over five clauses, as a count, percentage and expression."""
    clauses = [
        P.one_of("customer.country", ["Avenor", "Brelund"]),
        P.in_range("total_amount", gte=1500),
        P.in_range("order_date", gte=datetime(2024, 7, 1)),
        P.term("employee.title", "Field Seller"),
        P.nested_match(
            "order_lines.product.category_name",
            lambda category: P.term(category, "Drinks"),
        ),
    ]
    rules = {"count": 2, "percent": "75%", "expression": "-1"}
    match_counts = load(spark, source, "order_documents").select(
        "order_id", P.count_matching_clauses(clauses).alias("clauses_met")
    )
    filters = {
        name: col("clauses_met") >= P.required_matches(rule, len(clauses))
        for name, rule in rules.items()
    }
    return multi_search(match_counts, "rule_name", filters).select(
        "rule_name", "order_id", "clauses_met"
    )


def search_date_math(
    spark: SparkSession,
    source: str,
    now: datetime = datetime(2024, 12, 18, 15, 30),
    windows: Mapping[str, Mapping[str, str]] = DATE_WINDOWS,
) -> DataFrame:
    """Return the document count and the first and last order date for each date window, relative to ``now``."""
    window_flags = {
        f"in_{i}": date_window("order_date", now, **bounds)
        for i, bounds in enumerate(windows.values())
    }
    aggregations = (
        {
            "window_name": sql_literal(name),
            "doc_count": f"count_if({flag})",
            "first_date": f"min(order_date) FILTER (WHERE {flag})",
            "last_date": f"max(order_date) FILTER (WHERE {flag})",
        }
        for name, flag in zip(windows, window_flags)
    )
    return summarize(
        load(spark, source, "order_documents").withColumns(window_flags), aggregations
    )


def search_nested_lines(
    spark: SparkSession,
    source: str,
    include_category: str = "Drinks",
    exclude_category: str = "Catch",
) -> DataFrame:
    """Find orders with a discounted line of 10+ units in ``include_category`` and no line in ``exclude_category``."""

    def is_match(line: Column) -> Column:
        in_category = P.term(line["product"]["category_name"], include_category)
        return (
            in_category
            & P.in_range(line["quantity"], gte=10)
            & P.in_range(line["discount"], gt=0)
        )

    has_excluded = P.nested_match(
        "order_lines.product.category_name",
        lambda category: P.term(category, exclude_category),
    )
    return (
        load(spark, source, "order_documents")
        .withColumn("matches", transform("order_lines", is_match))
        .filter(array_contains("matches", True) & ~has_excluded)
        .selectExpr(
            "order_id",
            "customer.customer_id",
            "size(array_remove(matches, FALSE)) AS matching_lines",
            "int(array_position(matches, TRUE)) AS first_position",
        )
    )


def search_nested_two_levels(spark: SparkSession, source: str) -> DataFrame:
    """Find customers with a shipped, high-freight order that contains a high-quantity, discounted line.

    Each level is filtered and aggregated from its own table, so a large customer is never collected into one document.
    """
    lines = load(spark, source, "order_details").filter(
        "quantity >= 30 AND discount >= 0.10"
    )
    orders = load(spark, source, "order_headers").filter(
        "freight > 50 AND shipped_date IS NOT NULL"
    )
    matches = (
        orders.join(lines.groupBy("order_id").count(), "order_id")
        .groupBy("customer_id")
        .agg(expr("count(1) AS matching_orders"), expr("sum(count) AS matching_lines"))
    )
    return (
        load(spark, source, "customer_accounts")
        .select("customer_id", "company_name")
        .join(matches, "customer_id")
    )


def search_conditional_clauses(
    spark: SparkSession,
    source: str,
    only_kelmora: bool = False,
    only_small_lines: bool = True,
    skip: int = 5,
    take: int = 50,
) -> DataFrame:
    """Return one page of food retailers' orders, using a bool query with optional clauses enabled by flags."""
    has_small_line = P.nested_match(
        "order_lines.quantity", lambda quantity: P.one_of(quantity, [1, 2, 3])
    )
    query = (
        P.BoolQuery()
        .must(P.term("customer.country", "Kelmora"), enabled=only_kelmora)
        .must(match(tokens("customer.company_name"), "Market foods deli"))
        .filter(has_small_line, enabled=only_small_lines)
        .should(match(tokens("employee.last_name"), "veldrane"))
        .should(match(tokens("employee.title"), "seller"))
    )
    hits = load(spark, source, "order_documents").filter(query.predicate)
    page = top_rows(
        hits.select("order_id", query.should_met.alias("should_met")),
        ["order_id"],
        take,
        skip=skip,
    )
    return page.select("hit_no", "order_id", "should_met")


def search_keyset_pages(
    spark: SparkSession, source: str, page_size: int = 500
) -> DataFrame:
    """Paginate all orders that have a customer by descending amount, adding the page's keyset cursor to each hit.

    ``paging.fetch_page`` can fetch any of these pages given only its cursor.
    """
    hits = load(spark, source, "order_documents").filter(
        P.exists("customer.customer_id")
    )
    return paginate(
        hits.select("order_id", "total_amount"), TOTAL_AMOUNT_DESC_ORDER, page_size
    ).selectExpr(
        "order_id",
        "total_amount",
        "page_no",
        "hit_no",
        "cursor.total_amount AS after_amount",
        "cursor.order_id AS after_order_id",
    )
