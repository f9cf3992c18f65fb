"""Tests for saved requests, checked against a brute-force evaluation of every filter tree on every document."""

import json
import re
from collections import Counter
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from docloom.jobs import load_equivalent_sql
from docloom.jobs.requests import saved
from docloom.operators.frames import constant_rows
from docloom.search import request_batch
from docloom.search.requests import _parse_filter_tree, validate_request
from tests.compare import assert_same_rows, collect_rows, query_duckdb, read_table_rows
from tests.odd_tables import make_edge_case_tables, write_tables

WIDE_FLAT_VIEW_SQL = load_equivalent_sql("warehouse_flat_view").replace(
    "BIGINT) AS order_id", "HUGEINT) AS order_id"
)
DOCUMENT_QUERIES = {
    "orders": f"""
        SELECT order_id || ':' || product_id AS id, country AS Country, customer_id AS CustomerId,
               category_name AS ProductCategory, last_name AS EmployeeLastName,
               CAST(order_id AS VARCHAR) AS OrderId, line_sales AS LineSales
        FROM ({load_equivalent_sql("served_lines")}) ORDER BY order_id, product_id""",
    "warehouse": f"""
        SELECT id, country AS Country, customer_id AS CustomerId, product_category AS ProductCategory,
               employee_last_name AS EmployeeLastName, CAST(order_id AS VARCHAR) AS OrderId, line_sales AS LineSales
        FROM ({WIDE_FLAT_VIEW_SQL}) ORDER BY id NULLS FIRST, line_sales NULLS FIRST""",
}


def evaluate_filter(tree: list, document: dict, sql_semantics: bool) -> bool | None:
    operation, *arguments = tree
    if operation == "Not":
        child_result = evaluate_filter(arguments[0], document, sql_semantics)
        return None if child_result is None else not child_result
    if operation in ("And", "Or"):
        results = [
            evaluate_filter(child, document, sql_semantics) for child in arguments[0]
        ]
        short_circuit_value = operation == "Or"
        return (
            short_circuit_value
            if short_circuit_value in results
            else None if None in results else not short_circuit_value
        )
    value = document[arguments[0]]
    operand = arguments[1]
    if value is None:
        return None if sql_semantics and operand != [] else False
    if operation in ("Term", "Terms"):
        return value in (operand if operation == "Terms" else [operand])
    if operation == "Range":
        low, high = (
            Decimal(default) if bound is None else bound
            for bound, default in zip(arguments[1:], ("-inf", "inf"))
        )
        return low <= value <= high if sql_semantics else low < value < high
    if sql_semantics:
        pattern = re.escape(operand).replace("%", ".*").replace("_", ".")
        return bool(
            (re.search if operation == "Match" else re.match)(
                pattern, value, re.I | re.S | re.ASCII
            )
        )
    if operation == "Prefix":
        return value.startswith(operand)
    tokens, phrase = (re.findall(r"[^\W_]+", text.lower()) for text in (value, operand))
    return bool(phrase) and any(
        tokens[start : start + len(phrase)] == phrase for start in range(len(tokens))
    )


def error_count(request: dict) -> int:
    """Count a request's validation errors using an independent implementation of both domains' rules."""
    keyword_fields = ["Country", "CustomerId", "ProductCategory", "OrderId"]
    is_orders_domain = request["domain_name"] == "orders"

    def is_disallowed(field: str, *allowed_orders_fields: str) -> bool:
        return field not in (
            allowed_orders_fields
            if is_orders_domain
            else [*keyword_fields, "EmployeeLastName"]
        )

    def count_filter_errors(node) -> int:
        types = list(map(type, node)) if type(node) is list else []
        if types == [str, list] and node[0] in ("And", "Or"):
            return sum(map(count_filter_errors, node[1]))
        if len(types) == 2 and node[0] == "Not":
            return count_filter_errors(node[1])
        if types == [str, str, str] and node[0] in ("Term", "Match", "Prefix"):
            return is_disallowed(
                node[1],
                *{"Match": ["EmployeeLastName"], "Prefix": ["CustomerId"]}.get(
                    node[0], keyword_fields
                ),
            )
        if (
            types == [str, str, list]
            and node[0] == "Terms"
            and set(map(type, node[2])) <= {str}
        ):
            return is_disallowed(node[1], *keyword_fields)
        is_bounded = len(types) == 4 and set(types[2:]) in (
            {float},
            {float, type(None)},
        )
        return not (is_bounded and node[:2] == ["Range", "LineSales"])

    def is_invalid_aggregation(aggregation: dict | None) -> bool:
        if aggregation and aggregation["kind"] == "Terms":
            return is_disallowed(
                aggregation["field_name"], "Country", "ProductCategory"
            )
        return not aggregation or (aggregation["kind"], aggregation["field_name"]) != (
            "Sum",
            "LineSales",
        )

    try:
        filter_json = request["predicate_json"]
        filter_errors = filter_json is not None and count_filter_errors(
            json.loads(filter_json, parse_int=float, parse_constant=int)
        )
    except ValueError:
        filter_errors = 1
    return filter_errors + sum(
        map(is_invalid_aggregation, request["aggregations"] or [])
    )


def get_expected_matches(source: str, domain) -> list[tuple[dict, list[dict]]]:
    """Return each valid request in the domain, paired with its matching documents in sort order."""
    documents = query_duckdb(source, DOCUMENT_QUERIES[domain.name])
    matches = []
    for request in read_table_rows(source, "search_requests"):
        if request["domain_name"] == domain.name and not error_count(request):
            tree = json.loads(
                request["predicate_json"] or '["And", []]', parse_float=Decimal
            )
            matches.append(
                (
                    request,
                    [
                        row
                        for row in documents
                        if evaluate_filter(tree, row, domain is saved.WAREHOUSE_DOMAIN)
                    ],
                )
            )
    return matches


@pytest.mark.parametrize(
    ("job", "domain"),
    [
        (saved.search_request_batch, saved.ORDERS_DOMAIN),
        (saved.warehouse_search_batch, saved.WAREHOUSE_DOMAIN),
    ],
)
def test_search_requests_return_first_page_of_hits(spark, any_source, job, domain):
    expected = [
        {
            "request_id": request["request_id"],
            "hit_no": rank,
            "id": hit["id"],
            "line_sales": hit["LineSales"],
        }
        for request, hits in get_expected_matches(any_source, domain)
        if request["aggregations"] is None
        for rank, hit in enumerate(hits[:50], 1)
    ]
    assert_same_rows(job(spark, any_source), expected)


@pytest.mark.parametrize(
    ("job", "domain"),
    [
        (saved.analytics_request_batch, saved.ORDERS_DOMAIN),
        (saved.warehouse_analytics_batch, saved.WAREHOUSE_DOMAIN),
    ],
)
def test_analytics_requests_return_expected_buckets(spark, any_source, job, domain):
    def compute_buckets(aggregation: dict, hits: list[dict]) -> list[tuple]:
        values = [
            hit[aggregation["field_name"]]
            for hit in hits
            if hit[aggregation["field_name"]] is not None
        ]
        if aggregation["kind"] == "Sum":
            return [("Sum", len(hits), sum(values, Decimal(0)))]
        limit = (
            10
            if aggregation["bucket_limit"] is None
            else sorted([1, aggregation["bucket_limit"], 100])[1]
        )
        return [
            (key, count, None)
            for key, count in Counter(sorted(values)).most_common()[:limit]
        ]

    result_df = job(spark, any_source)
    expected = [
        dict(
            zip(
                result_df.columns,
                (request["request_id"], agg_no, rank, aggregation["agg_name"], *bucket),
                strict=True,
            )
        )
        for request, hits in get_expected_matches(any_source, domain)
        for agg_no, aggregation in enumerate(request["aggregations"] or [], 1)
        for rank, bucket in enumerate(compute_buckets(aggregation, hits), 1)
    ]
    assert_same_rows(result_df, expected)


def test_counts_cover_valid_and_invalid_requests(spark, any_source, store):
    result = collect_rows(
        saved.search_request_counts(spark, any_source, store.root.location)
    )

    requests = read_table_rows(any_source, "search_requests")
    expected = {
        request["request_id"]: None
        for request in requests
        if request["domain_name"] == "orders"
    }
    expected |= {
        request["request_id"]: len(hits)
        for request, hits in get_expected_matches(any_source, saved.ORDERS_DOMAIN)
    }
    assert {row["request_id"]: row["hit_count"] for row in result} == expected
    reported_errors = Counter(
        row.request_id for row in store.read("request_errors").collect()
    )
    assert reported_errors == {
        row["request_id"]: row["error_count"]
        for row in result
        if row["hit_count"] is None
    }
    expected_errors = Counter(
        {
            row["request_id"]: error_count(row)
            for row in requests
            if row["domain_name"] == "orders"
        }
    )
    assert reported_errors == +expected_errors


def test_sample_request_errors_match_manual_counts(spark, sample_source):
    invalid_df = (
        saved.search_request_counts(spark, sample_source)
        .filter("error_count > 0")
        .drop("hit_count")
    )
    assert dict(invalid_df.collect()) == {
        57: 1,
        58: 1,
        59: 2,
        60: 1,
        61: 1,
        63: 1,
        66: 2,
    }


def test_order_id_exceeding_64_bits_is_matched_as_string(spark, tmp_path):
    request = (1, "warehouse", json.dumps(["Term", "OrderId", "9" * 20]), None)
    source = write_tables(
        tmp_path, make_edge_case_tables() | {"search_requests": [request]}
    )
    ((_, hits),) = get_expected_matches(source, saved.WAREHOUSE_DOMAIN)
    assert (
        saved.warehouse_request_totals(spark, source).first().hit_count == len(hits) > 0
    )


def test_handles_large_number_of_requests(spark, tmp_path, store):
    trees = [
        '["Range", "LineSales", 0, null]',
        '["Not", ["Range", "LineSales", 0, null]]',
        '["Term", "Size", "L"]',
    ]
    requests = [
        (request_id, "orders", trees[request_id % 3], None)
        for request_id in range(10_001)
    ]
    source = write_tables(
        tmp_path, make_edge_case_tables() | {"search_requests": requests}
    )
    has_sales_counts = Counter(
        line["LineSales"] > 0
        for line in query_duckdb(source, DOCUMENT_QUERIES["orders"])
    )
    expected_counts = [
        (0, has_sales_counts[True]),
        (0, has_sales_counts[False]),
        (1, None),
    ]
    result_df = saved.search_request_counts(spark, source, store.root.location)
    assert sorted(result_df.collect()) == [
        (request_id, *expected_counts[request_id % 3]) for request_id in range(10_001)
    ]
    assert store.read("request_errors").count() == 3333


def test_warehouse_totals_follow_three_valued_logic(spark, any_source):
    expected = []
    for request, hits in get_expected_matches(any_source, saved.WAREHOUSE_DOMAIN):
        sales = [hit["LineSales"] for hit in hits if hit["LineSales"] is not None]
        total = sum(sales) if sales else None
        expected.append(
            {
                "request_id": request["request_id"],
                "hit_count": len(hits),
                "line_sales": total,
            }
        )
    assert_same_rows(saved.warehouse_request_totals(spark, any_source), expected)


@pytest.mark.parametrize(
    ("text", "problems"),
    [
        (None, []),
        ('["Or", [["And", []], ["Range", "LineSales", null, 1e400]]]', []),
        ('["And", [["Term"', [(None, None)]),
        ("null", [(None, None)]),
        pytest.param(
            '["Not", ' * 100_000 + '["And", []]' + "]" * 100_000, [], id="very deep"
        ),
        ('["Range", "LineSales", NaN, 1]', [(None, None)]),
        ('["Range", "LineSales", true, 1]', [("LineSales", "Range")]),
        ('["Range", "LineSales", null, null]', [("LineSales", "Range")]),
        ('["Terms", "Country", ["a", null]]', [("Country", "Terms")]),
        ('["term", "Country", "a"]', [("Country", "term")]),
        (
            '["And", [["Term", "Colour", "a"], ["Term", "Size", "b"]], "extra"]',
            [(None, "And")],
        ),
        (
            '["And", [["Prefix", "Country", "A"], ["Not", ["Term", "X", "b"]]]]',
            [("Country", "Prefix"), ("X", "Term")],
        ),
    ],
)
def test_validation_reports_every_error_with_field_and_operation(text, problems):
    assert [
        problem[:2]
        for problem in validate_request(1, text, None, saved.ORDERS_DOMAIN).problems
    ] == problems


def test_requests_and_leaf_predicates_span_multiple_bitmask_words(spark):
    documents_df = spark.range(400).selectExpr("string(id % 300) AS Country")
    requests = [
        validate_request(
            n, json.dumps(["Term", "Country", str(n)]), None, saved.ORDERS_DOMAIN
        )
        for n in range(310)
    ]
    expected = [
        {"request_id": n, "hit_count": (n < 100) + (n < 300)} for n in range(310)
    ]
    assert_same_rows(request_batch.totals(documents_df, requests), expected)
    top_hits_df = request_batch.get_top_hits(
        documents_df, requests, ["Country"], size=1
    )
    assert dict(top_hits_df.select("request_id", "Country").collect()) == {
        n: str(n) for n in range(300)
    }


@pytest.mark.parametrize(
    "domain",
    [saved.ORDERS_DOMAIN, saved.WAREHOUSE_DOMAIN],
    ids=["two-valued", "three-valued"],
)
def test_evaluates_deeply_nested_filter_with_alternating_operators(spark, domain):
    documents = [
        {"Country": str(i * 37), "CustomerId": [None, "a", "b"][i % 3]}
        for i in range(60)
    ]
    filter_json = '["And", []]'
    results = [True] * len(documents)
    for level in range(2000):
        leaf = (
            ["Term", "Country", str(level)]
            if level % 500
            else ["Term", "CustomerId", "a"]
        )
        if level % 2:
            filter_json = f'["Or", [{filter_json}, {json.dumps(leaf)}]]'
        else:
            filter_json = (
                f'["Not", ["Or", [{json.dumps(leaf)}, ["Not", {filter_json}]]]]'
            )
        short_circuit_value = bool(level % 2)
        for i, document in enumerate(documents):
            if (
                leaf_result := evaluate_filter(
                    leaf, document, domain is saved.WAREHOUSE_DOMAIN
                )
            ) is not False and results[i] != short_circuit_value:
                results[i] = leaf_result and short_circuit_value
    documents_df = constant_rows(
        spark,
        [tuple(row.values()) for row in documents],
        "Country string, CustomerId string",
    )
    hits_df = request_batch.get_top_hits(
        documents_df,
        [validate_request(1, filter_json, None, domain)],
        ["Country"],
        size=60,
    )
    expected = {
        document["Country"]
        for document, is_match in zip(documents, results)
        if is_match
    }
    assert {hit.Country for hit in hits_df.collect()} == expected and 10 < len(
        expected
    ) < 50


@settings(max_examples=1000)
@given(
    st.lists(
        st.sampled_from(["[", "[", "]", "]", ",", " ", "1", '"]"', "null", "{}"]),
        max_size=8,
    ).map("".join)
)
def test_filter_tree_parser_matches_json_loads(text):
    def try_parse(parser):
        try:
            return parser(text)
        except ValueError:
            return ValueError

    assert try_parse(_parse_filter_tree) == try_parse(json.loads)
