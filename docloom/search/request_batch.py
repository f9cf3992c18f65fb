"""Execute a batch of saved search requests in a single pass over the documents.

Each distinct leaf predicate is evaluated once and stored as a bit in a bitmask. Documents with the same bitmask match
the same requests, so they are pre-aggregated or ranked together, and only the few remaining rows are exploded per
request. The cost scales with the number of documents, not with the total number of matches across requests.
"""

import re
from collections.abc import Iterable, Sequence
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr

from docloom.functions.literals import sql_literal
from docloom.operators.buckets import MAX_BUCKETS, Terms, bucket_limit
from docloom.operators.frames import constant_rows, without_whole_stage_codegen
from docloom.operators.running import top_rows_per_group
from docloom.operators.sorting import Order, sort_keys
from docloom.search.requests import LeafPredicate, Request

PAGE_SIZE = 50

_BITS_PER_WORD = 63


def build_validation_report(
    spark: SparkSession, requests: Sequence[Request]
) -> DataFrame:
    """Return one row per validation error, with its request id, field and operation."""
    rows = [
        (request.request_id, *problem)
        for request in requests
        for problem in request.problems
    ]
    return constant_rows(
        spark,
        rows,
        "request_id bigint, field_name string, operation string, message string",
    )


def evaluate_leaf_predicates(df: DataFrame, requests: Sequence[Request]) -> DataFrame:
    """Add bitmask columns for the distinct leaf predicates whose logical fields are columns of ``df``.

    The functions below call this automatically. Calling it earlier, on a parent table before its join, evaluates each
    predicate once per parent instead of once per document, and carries an integer through the join instead of text.
    """
    bitmask_columns = {
        word_column: without_whole_stage_codegen(
            _pack_bits_sql(f"bigint({leaf.sql})" for leaf in leaves)
        )
        for word_column, leaves in _group_leaves_into_words(requests).items()
        if leaves[0].field in df.columns and word_column not in df.columns
    }
    return df.withColumns(bitmask_columns)


def get_top_hits(
    documents: DataFrame,
    requests: Sequence[Request],
    order: Order,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top ``size`` hits per request, with ``request_id``, ``hit_no`` and the document columns."""
    order_keys = sort_keys(order)
    # Prune before exploding: a top hit must also rank in the top N of the documents matching the same set of requests.
    match_masks = {
        f"_matched_{word_index}": without_whole_stage_codegen(
            _pack_bits_sql(f"IF({condition}, 1L, 0L)" for condition in conditions)
        )
        for word_index, conditions in enumerate(
            batched(_build_filter_conditions(requests), _BITS_PER_WORD)
        )
    }
    evaluated = evaluate_leaf_predicates(documents, requests)
    with_masks = evaluated.withColumns(match_masks).select(
        *evaluated.columns, *match_masks
    )
    candidates = top_rows_per_group(
        with_masks, list(match_masks), order_keys, size, place="_place"
    )
    hits = _explode_matching_requests(candidates, requests).select(
        "request_id", *documents.columns
    )
    return top_rows_per_group(hits, ["request_id"], order_keys, size)


def totals(
    documents: DataFrame, requests: Sequence[Request], sum_fields: Sequence[str] = ()
) -> DataFrame:
    """Return each request's ``hit_count`` and the sums of ``sum_fields``. A sum is null if there are no values."""
    zero_counts = [(request.request_id, 0) for request in requests]
    all_requests = constant_rows(
        documents.sparkSession, zero_counts, "request_id bigint, doc_count bigint"
    )
    partial_aggs = _cells(documents, requests, [], sum_fields).unionByName(
        all_requests, allowMissingColumns=True
    )
    sums = (expr(f"sum(_sum_{field}) AS {field}") for field in sum_fields)
    return partial_aggs.groupBy("request_id").agg(
        expr("sum(doc_count) AS hit_count"), *sums
    )


def compute_aggregation_buckets(
    documents: DataFrame, requests: Sequence[Request]
) -> DataFrame:
    """Return the buckets of each request's ``Terms`` and ``Sum`` aggregations. A sum has one bucket even if empty."""
    agg_specs = [
        (
            request.request_id,
            agg_no,
            agg.agg_name,
            agg.kind,
            agg.field_name,
            bucket_limit(agg.bucket_limit),
        )
        for request in requests
        for agg_no, agg in enumerate(request.aggregations or (), 1)
    ]
    aggregations = constant_rows(
        documents.sparkSession,
        agg_specs,
        "request_id bigint, agg_no int, agg_name string, kind string, field_name string, bucket_limit int",
    )
    group_fields = sorted(
        {field for *_, kind, field, _ in agg_specs if kind == "Terms"}
    )
    sum_fields = sorted({field for *_, kind, field, _ in agg_specs if kind == "Sum"})

    key_cases = "".join(
        f" WHEN field_name = {sql_literal(field)} THEN {field}"
        for field in group_fields
    )
    sum_cases = "".join(
        f" WHEN field_name = {sql_literal(field)} THEN _sum_{field}"
        for field in sum_fields
    )
    partial_buckets = (
        _cells(documents, requests, group_fields, sum_fields)
        .join(aggregations, "request_id")
        .selectExpr(
            *aggregations.columns,
            f"CASE WHEN kind = 'Sum' THEN 'Sum'{key_cases} END AS bucket_key",
            "doc_count",
            f"CAST(CASE WHEN kind = 'Terms' THEN NULL{sum_cases} END AS DECIMAL(38, 4)) AS sub_value",
        )
    )
    empty_sums = aggregations.filter("kind = 'Sum'").selectExpr(
        "*",
        "'Sum' AS bucket_key",
        "0L AS doc_count",
        "CAST(0 AS DECIMAL(38, 4)) AS sub_value",
    )
    buckets = (
        partial_buckets.filter("bucket_key IS NOT NULL")
        .unionByName(empty_sums)
        .groupBy(*aggregations.columns, "bucket_key")
        .agg(expr("sum(doc_count) AS doc_count"), expr("sum(sub_value) AS sub_value"))
    )
    ranked = top_rows_per_group(
        buckets,
        ["request_id", "agg_no"],
        Terms("bucket_key").order,
        MAX_BUCKETS,
        place="bucket_no",
    )
    return ranked.filter("bucket_no <= bucket_limit").select(
        "request_id",
        "agg_no",
        "bucket_no",
        "agg_name",
        "bucket_key",
        "doc_count",
        "sub_value",
    )


def _cells(
    documents: DataFrame,
    requests: Sequence[Request],
    group_fields: Sequence[str],
    sum_fields: Sequence[str],
) -> DataFrame:
    """Pre-aggregate counts and sums by bitmask and ``group_fields``, then explode by matching ``request_id``."""
    grouped = evaluate_leaf_predicates(documents, requests).groupBy(
        *_group_leaves_into_words(requests), *group_fields
    )
    partial_aggs = grouped.agg(
        expr("count(1) AS doc_count"),
        *(expr(f"sum({field}) AS _sum_{field}") for field in sum_fields),
    )
    return _explode_matching_requests(partial_aggs, requests).select(
        "request_id", *partial_aggs.columns
    )


def _build_filter_conditions(requests: Sequence[Request]) -> list[str]:
    """Rewrite each request's condition as a SQL expression over the bitmask columns."""
    bit_checks = {
        leaf.name: f"(getbit({word_column}, {bit}) = 1)"
        for word_column, leaves in _group_leaves_into_words(requests).items()
        for bit, leaf in enumerate(leaves)
    }
    return [
        re.sub(
            r"\w+", lambda match: bit_checks.get(match[0], match[0]), request.condition
        )
        for request in requests
    ]


def _explode_matching_requests(df: DataFrame, requests: Sequence[Request]) -> DataFrame:
    """Explode each row into one row per matching request, adding its ``request_id``."""
    ids_sql = ", ".join(
        f"IF({sql}, {request.request_id}L, NULL)"
        for request, sql in zip(requests, _build_filter_conditions(requests))
    )
    with_ids = df.withColumn(
        "_ids", without_whole_stage_codegen(f"CAST(array({ids_sql}) AS ARRAY<BIGINT>)")
    )
    return with_ids.withColumn("request_id", explode_outer("_ids")).filter(
        "request_id IS NOT NULL"
    )


def _group_leaves_into_words(
    requests: Sequence[Request],
) -> dict[str, tuple[LeafPredicate, ...]]:
    """Group distinct leaf predicates into single-field bitmask words, so a word is null exactly when its field is."""
    leaves = sorted({leaf for request in requests for leaf in request.leaves})
    return {
        f"_{field}_{word_index}": word_leaves
        for field, field_leaves in groupby(leaves, lambda leaf: leaf.field)
        for word_index, word_leaves in enumerate(batched(field_leaves, _BITS_PER_WORD))
    }


def _pack_bits_sql(bits: Iterable[str]) -> str:
    return (
        " | ".join(f"shiftleft({bit}, {position})" for position, bit in enumerate(bits))
        or "0L"
    )
