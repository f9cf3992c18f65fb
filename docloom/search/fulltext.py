"""Full-text predicates and match metrics over token arrays produced by ``functions.text.tokens``.

Tokenization is the expensive step, so precompute the tokens in a separate column when several queries use them.
"""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_min,
    contains,
    expr,
    levenshtein,
    like,
    lit,
    sequence,
    size,
    startswith,
    struct,
    transform,
    try_element_at,
    when,
)

from docloom.functions.literals import as_column, sql_literal
from docloom.functions.text import query_tokens, join_padded_tokens
from docloom.search.predicates import (
    all_of,
    count_matching_clauses,
    exists,
    nested_match,
    required_matches,
)

type Edits = int | Literal["auto"]

_WILDCARD_TO_LIKE = str.maketrans(
    {"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": "\\\\"}
)


def terms_matched(token_list: Column | str, query: str, edits: Edits = 0) -> Column:
    """Count the distinct query terms that match a token, exactly or within edit distance ``edits``."""
    terms = list(dict.fromkeys(query_tokens(query)))
    if edits:
        return count_matching_clauses(fuzzy(token_list, term, edits) for term in terms)
    terms_array = expr(
        f"CAST(array({', '.join(map(sql_literal, terms))}) AS ARRAY<STRING>)"
    )
    return size(array_intersect(token_list, terms_array))


def match(
    token_list: Column | str,
    query: str,
    *,
    minimum_should_match: int | str = 1,
    edits: Edits = 0,
    zero_terms: Literal["none", "all"] = "none",
) -> Column:
    """Match rows that contain at least ``minimum_should_match`` query terms, in any order.

    ``zero_terms`` controls whether a query with no terms matches all rows or none.
    """
    if not (terms := set(query_tokens(query))):
        return lit(zero_terms == "all")
    return terms_matched(token_list, query, edits) >= required_matches(
        minimum_should_match, len(terms)
    )


def phrase(token_list: Column | str, query: str) -> Column:
    """Match rows that contain the query terms consecutively and in order."""
    if not (terms := query_tokens(query)):
        return lit(False)
    return contains(join_padded_tokens(token_list), lit(f" {' '.join(terms)} "))


def phrase_positions(token_list: Column | str, query: str) -> Column:
    """Return the 1-based token positions at which the phrase starts. Occurrences may overlap."""
    tokens = as_column(token_list)
    terms = query_tokens(query)
    empty_array = expr("CAST(array() AS ARRAY<INT>)")
    if not terms:
        return empty_array

    def starts_at(position: Column) -> Column:
        return all_of(
            try_element_at(tokens, position + offset) == term
            for offset, term in enumerate(terms)
        )

    has_all_terms = all_of(array_contains(tokens, term) for term in terms)
    return when(
        has_all_terms, F.filter(sequence(lit(1), size(tokens)), starts_at)
    ).otherwise(empty_array)


def prefix(value: Column | str, start: str) -> Column:
    """Match keyword values that begin with ``start`` (case-sensitive)."""
    return exists(value) & startswith(value, lit(start))


def wildcard(value: Column | str, pattern: str) -> Column:
    """Match whole keyword values against a case-sensitive pattern: ``*`` matches any characters, ``?`` exactly one."""
    return exists(value) & like(value, lit(pattern.translate(_WILDCARD_TO_LIKE)))


def token_prefix(token_list: Column | str, start: str) -> Column:
    """Match rows where any token begins with ``start`` (case-insensitive)."""
    return nested_match(token_list, lambda token: prefix(token, start.lower()))


def token_wildcard(token_list: Column | str, pattern: str) -> Column:
    """Match rows where any token fully matches the wildcard pattern (case-insensitive)."""
    return nested_match(token_list, lambda token: wildcard(token, pattern.lower()))


def max_edit_distance(term: str, edits: Edits) -> int:
    """Resolve the maximum edit distance. ``auto`` allows 0 edits for up to 2 characters, 1 for 3-5, and 2 otherwise."""
    if edits != "auto":
        return edits
    return 0 if len(term) <= 2 else 1 if len(term) <= 5 else 2


def is_fuzzy_match(token: Column | str, term: str, edits: Edits = "auto") -> Column:
    """Check whether a single token is within Levenshtein distance ``edits`` of ``term``."""
    return _bounded_edit_distance(token, term, edits) >= 0


def fuzzy(token_list: Column | str, term: str, edits: Edits = "auto") -> Column:
    """Match rows where any token is within Levenshtein distance ``edits`` of ``term``."""
    return nested_match(token_list, lambda token: is_fuzzy_match(token, term, edits))


def closest_token(token_list: Column | str, term: str, edits: Edits = "auto") -> Column:
    """Return a ``(distance, token)`` struct for the closest token within ``edits``, or null if there is none.

    Ties go to the lexicographically smallest token.
    """

    def with_distance(token: Column) -> Column:
        return struct(
            _bounded_edit_distance(token, term, edits).alias("distance"),
            token.alias("token"),
        )

    return array_min(
        F.filter(
            transform(token_list, with_distance),
            lambda candidate: candidate["distance"] >= 0,
        )
    )


def _bounded_edit_distance(token: Column | str, term: str, edits: Edits) -> Column:
    """Return the Levenshtein distance, short-circuiting to -1 once it exceeds the threshold."""
    return levenshtein(token, lit(term.lower()), max_edit_distance(term, edits))
