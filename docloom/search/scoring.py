"""Relevance scoring: field boosts, score functions and BM25."""

import operator
from collections.abc import Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    lit,
    ln,
    log10,
    log1p,
    sqrt,
    try_divide,
    when,
)

from docloom.functions.dates import seconds_between
from docloom.functions.literals import as_column, literal, sql_literal
from docloom.functions.text import query_tokens, tokens
from docloom.search.fulltext import terms_matched
from docloom.sources.scratch import materialize

type Curve = Literal["gauss", "exp", "linear"]

MODIFIERS = {
    "none": lambda value: value,
    "log": log10,
    "log1p": lambda value: log10(value + 1),
    "log2p": lambda value: log10(value + 2),
    "ln": ln,
    "ln1p": log1p,
    "ln2p": lambda value: ln(value + 2),
    "square": lambda value: value * value,
    "sqrt": sqrt,
    "reciprocal": lambda value: try_divide(lit(1.0), value),
}


def best_fields(
    boosts: Mapping[str, int], query: str, tie_breaker: Decimal = Decimal(0)
) -> Column:
    """Return the highest field score plus ``tie_breaker`` times the sum of the other field scores.

    ``boosts`` maps token columns to weights; a field's score is its weight times the number of matched query tokens.
    """
    scores = [terms_matched(field, query) * boost for field, boost in boosts.items()]
    max_score = greatest(lit(0), *scores)
    return max_score + (reduce(operator.add, scores) - max_score) * lit(tie_breaker)


def field_value_factor(
    field: Column | str,
    factor: float = 1.0,
    modifier: str = "none",
    missing: float = 1.0,
) -> Column:
    """Compute a score from a numeric field. Negative values are clamped to 0, as scores must not be negative."""
    value = greatest(coalesce(as_column(field).cast("double"), lit(missing)), lit(0.0))
    return MODIFIERS[modifier](value * factor)


def decay(
    curve: Curve,
    distance: Column,
    scale: float,
    offset: float = 0.0,
    decay_factor: float = 0.5,
) -> Column:
    """Return a score of 1 within ``offset`` or for a null distance, and ``decay_factor`` at ``offset + scale``."""
    scaled_distance = greatest(F.abs(distance) - offset, lit(0.0)) / scale
    if curve == "linear":
        return greatest(1 - scaled_distance * (1 - decay_factor), lit(0.0))
    return F.pow(
        decay_factor,
        {"gauss": scaled_distance * scaled_distance, "exp": scaled_distance}[curve],
    )


def date_decay(
    curve: Curve,
    field: Column | str,
    origin: datetime,
    scale: timedelta,
    offset: timedelta = timedelta(0),
) -> Column:
    """Apply :func:`decay` to the absolute time difference from ``origin``, reaching 0.5 at ``offset + scale``."""
    distance = seconds_between(literal(origin), field).cast("double")
    return decay(curve, distance, scale.total_seconds(), offset.total_seconds())


def filter_boost(predicate: Column, weight: float) -> Column:
    """Return an additive boost: ``weight`` for documents that match the predicate, otherwise 0."""
    return when(predicate, weight).otherwise(0.0)


def bm25(
    documents: DataFrame, text_col: str, query: str, *, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the documents that contain any query token, replacing ``text_col`` with their BM25 ``score``.

    Corpus statistics cover every document with a token in ``text_col``, so filter the result rather than the input
    to keep scores unchanged. Each document is tokenized once and reduced to a few counts; none are shuffled.
    """
    terms = list(dict.fromkeys(query_tokens(query)))
    passthrough_cols = [name for name in documents.columns if name != text_col]
    tf_cols = [f"_frequency_{index}" for index in range(len(terms))]
    counts_df = documents.withColumn("_tokens", tokens(text_col)).selectExpr(
        *passthrough_cols,
        "size(_tokens) AS _length",
        *(
            f"size(_tokens) - size(array_remove(_tokens, {sql_literal(term)})) AS {tf_col}"
            for term, tf_col in zip(terms, tf_cols)
        ),
    )
    corpus_df = materialize(counts_df).filter("_length > 0")
    doc_freq_sql = "".join(
        f", count_if({tf_col} > 0) AS {tf_col}" for tf_col in tf_cols
    )
    corpus_stats = corpus_df.selectExpr(
        f"struct(count(1) AS size, avg(_length) AS mean_length{doc_freq_sql})"
    ).scalar()

    def build_term_score_sql(tf_col: str) -> str:
        idf = f"ln(1 + (_corpus.size - _corpus.{tf_col} + 0.5D) / (_corpus.{tf_col} + 0.5D))"
        saturation = f"{k1}D * ({1 - b}D + {b}D * _length / _corpus.mean_length)"
        return f"{idf} * {tf_col} * {k1 + 1}D / ({tf_col} + {saturation})"

    matches_df = corpus_df.filter(
        " OR ".join(f"{tf_col} > 0" for tf_col in tf_cols) or "FALSE"
    )
    score_sql = " + ".join(map(build_term_score_sql, tf_cols)) or "0D"
    return matches_df.withColumn("_corpus", corpus_stats).selectExpr(
        *passthrough_cols, f"{score_sql} AS score"
    )
