"""A persisted inverted index: searches read only their terms' postings, and a refresh analyses only changed texts.

The index consists of three bucketed tables. ``postings`` stores the positions of each term in each text, and ``terms``
stores document frequencies; both are keyed by term. ``texts`` is keyed by document and stores each text's hash and
terms, which are used to detect changes and remove stale postings. The raw text is not stored. Every commit records
the text and token counts per field, so ranking does not need to scan the corpus either.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    expr,
    inline,
    isnotnull,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from docloom.functions.literals import sql_name
from docloom.functions.text import query_tokens, tokens
from docloom.operators.frames import constant_rows, evaluate_once, spread
from docloom.operators.joins import join_summary
from docloom.search import fulltext
from docloom.search.multi_search import multi_search
from docloom.search.predicates import required_matches
from docloom.session import run_concurrently
from docloom.sources.bucketed import BucketedTable
from docloom.sources.scratch import materialize, working_tables
from docloom.sources.store import Draft, Version

POSTINGS = BucketedTable("postings", ("term", "field_name", "doc_id"))
TERMS = BucketedTable("terms", ("term", "field_name"))
TEXTS = BucketedTable("texts", ("doc_id", "field_name"))

_CLAUSE_SCHEMA = "clause_no int, query_name string, field_name string, term string, offset int, required int"
_SCORED_TERM_SCHEMA = "query_text string, term string, field_name string, boost double, texts long, tokens long"


@dataclass(frozen=True)
class Search:
    """A query for documents whose ``field`` matches at least ``required`` of the ``clauses``.

    With ``in_a_row``, the matches must be at consecutive positions. A clause is either a literal term or a predicate
    on the ``term`` column, which is first expanded against the term dictionary.
    """

    field: str
    clauses: Sequence[str | Column]
    required: int = 1
    in_a_row: bool = False


def match(
    field: str,
    query: str,
    *,
    minimum_should_match: int | str = 1,
    edits: fulltext.Edits = 0,
    zero_terms: Literal["none", "all"] = "none",
) -> Search:
    """Build an index search with the same semantics as ``fulltext.match``."""
    if not (terms := list(dict.fromkeys(query_tokens(query)))):
        return Search(field, (), int(zero_terms != "all"))
    return Search(
        field,
        [_fuzzy_clause(term, edits) for term in terms],
        required_matches(minimum_should_match, len(terms)),
    )


def phrase(field: str, query: str) -> Search:
    terms = query_tokens(query)
    return Search(field, terms, max(len(terms), 1), in_a_row=True)


def prefix(field: str, start: str) -> Search:
    return Search(field, [fulltext.prefix("term", start.lower())])


def wildcard(field: str, pattern: str) -> Search:
    return Search(field, [fulltext.wildcard("term", pattern.lower())])


def fuzzy(field: str, term: str, edits: fulltext.Edits = "auto") -> Search:
    return Search(field, [_fuzzy_clause(term.lower(), edits)])


def build_index(
    draft: Draft, documents: DataFrame, id_column: str, fields: Sequence[str]
) -> None:
    """Build the index for the given fields. Document ids must be unique and non-null. A null text has no terms."""
    spark = draft.root.spark
    texts = _extract_field_texts(
        spread(documents.select(id_column, *fields)), id_column, fields
    )
    with working_tables(spark, release_shuffles=False) as materialize_temp:
        analysed = materialize_temp(_analyse_texts(texts))
        doc_counts = (
            _build_postings(analysed)
            .groupBy(*TERMS.key, "deleted")
            .agg(count("*").alias("doc_count"))
        )
        run_concurrently(
            spark,
            lambda: POSTINGS.load(draft, _build_postings(analysed)),
            lambda: TERMS.load(draft, materialize_temp(doc_counts)),
            lambda: TEXTS.load(draft, _build_text_rows(analysed)),
            lambda: _update_field_stats(
                draft, dict.fromkeys(fields, (0, 0)), analysed, analysed.limit(0)
            ),
        )
    draft.properties["fields"] = list(fields)


def refresh_index(
    draft: Draft, documents: DataFrame, id_column: str, *, is_complete: bool = True
) -> bool:
    """Incrementally update the index from ``documents`` (one row per id) and return whether anything changed.

    Indexed fields missing from the input are left unchanged. If ``is_complete``, the input is a full snapshot and
    documents absent from it are deleted. Only entries for new, changed and deleted texts are written.
    """
    spark = draft.root.spark
    indexed = TEXTS.live_rows(draft)
    incoming = _extract_field_texts(
        documents,
        id_column,
        [name for name in draft.properties["fields"] if name in documents.columns],
    )
    with working_tables(spark, release_shuffles=False) as materialize_temp:
        analysed = materialize_temp(
            _analyse_texts(
                incoming.join(indexed, [*TEXTS.key, "text_hash"], "left_anti")
            )
        )
        stale = indexed.join(analysed, list(TEXTS.key), "left_semi")
        if is_complete:
            removed = indexed.join(
                documents.select(col(id_column).alias("doc_id")), "doc_id", "left_anti"
            )
            stale = stale.unionByName(removed.withColumn("deleted", lit(True)))
        stale = materialize_temp(stale)
        tombstones = stale.filter("deleted").select(*TEXTS.key, "deleted")
        if (
            TEXTS.add(
                draft,
                _build_text_rows(analysed).unionByName(
                    tombstones, allowMissingColumns=True
                ),
            )
            is None
        ):
            return False

        stale_postings = stale.selectExpr(
            "explode(terms) AS term", *TEXTS.key, "1 AS was_held"
        )
        joined = _build_postings(analysed).join(
            stale_postings, list(POSTINGS.key), "full"
        )
        posting_changes = materialize_temp(
            joined.fillna({"deleted": True, "was_held": 0})
        )
        deltas = (
            posting_changes.groupBy(*TERMS.key)
            .agg(expr("sum(int(NOT deleted) - was_held) AS gain"))
            .filter("gain <> 0")
        )

        def update_doc_counts() -> None:
            counts = deltas.join(
                TERMS.live_rows(draft, deltas.select(*TERMS.key)),
                list(TERMS.key),
                "left",
            )
            total_sql = "coalesce(doc_count, 0) + gain"
            TERMS.add(
                draft,
                counts.selectExpr(
                    *TERMS.key,
                    f"{total_sql} = 0 AS deleted",
                    f"{total_sql} AS doc_count",
                ),
            )

        run_concurrently(
            spark,
            lambda: POSTINGS.add(draft, posting_changes.drop("was_held")),
            update_doc_counts,
            lambda: _update_field_stats(
                draft, draft.properties["sizes"], analysed, stale
            ),
        )
    return True


def read_index_entries(version: Version) -> DataFrame:
    """Return all postings with 1-based ``positions``, the text's ``field_length`` and the term's ``doc_count``."""
    doc_counts = TERMS.live_rows(version).drop("deleted")
    return join_summary(
        POSTINGS.live_rows(version).drop("deleted"), doc_counts, TERMS.key
    )


def read_field_terms(version: Version, fields: Iterable[str]) -> DataFrame:
    """Return every ``term`` in the given fields, with its ``field_name`` and ``doc_count``."""
    _require_fields(version, field_names := set(fields))
    return (
        TERMS.live_rows(version)
        .filter(col("field_name").isin(field_names))
        .drop("deleted")
    )


def search_index(version: Version, searches: Mapping[str, Search]) -> DataFrame:
    """Run named searches in one lookup, returning ``query_name``, ``doc_id``, ``clauses_met`` and ``positions``.

    ``positions`` is sorted ascending. It holds start positions for a phrase, and matching token positions otherwise.
    """
    _require_fields(version, {search.field for search in searches.values()})
    query_terms = _resolve_query_terms(version, searches)
    postings = POSTINGS.live_rows(version, query_terms.select(*TERMS.key)).join(
        query_terms, list(TERMS.key)
    )
    candidates = postings.groupBy(
        "query_name", "doc_id", "required", isnotnull("offset").alias("in_a_row")
    ).agg(
        expr("size(collect_set(clause_no)) AS clauses_met"),
        expr(
            "collect_list(transform(positions, place -> place - coalesce(offset, 0))) AS lists"
        ),
    )
    phrase_starts_sql = (
        "reduce(lists, lists[0], (common, places) -> array_intersect(common, places))"
    )
    positions_sql = f"sort_array(IF(in_a_row, {phrase_starts_sql}, array_distinct(flatten(lists)))) AS positions"
    hits = candidates.filter("clauses_met >= required").selectExpr(
        "query_name", "doc_id", "clauses_met", positions_sql
    )
    all_doc_ids = TEXTS.live_rows(version).select("doc_id").distinct()
    match_all_names = (name for name, search in searches.items() if not search.required)
    match_all_hits = (
        all_doc_ids.select(lit(name), "doc_id", lit(0), array())
        for name in match_all_names
    )
    return reduce(
        lambda acc, df: acc.union(df),
        match_all_hits,
        hits.filter("size(positions) > 0"),
    )


def score_index(
    version: Version,
    queries: Iterable[str],
    boosts: Mapping[str, float],
    *,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return a ``score`` for each ``query_text`` and ``doc_id`` that share a token, using one lookup for all queries.

    Each field is scored as in ``scoring.bm25`` and multiplied by its boost. A document gets its highest field score.
    """
    _require_fields(version, set(boosts))
    field_stats = version.properties["sizes"]
    rows = [
        (query, term, field, float(boost), *field_stats[field])
        for query in dict.fromkeys(queries)
        for term in dict.fromkeys(query_tokens(query))
        for field, boost in boosts.items()
    ]
    query_terms = constant_rows(version.root.spark, rows, _SCORED_TERM_SCHEMA)
    join_keys = list(TERMS.key)
    term_stats = query_terms.join(
        TERMS.live_rows(version, query_terms.select(join_keys)), join_keys
    )
    idf_sql = "ln(1 + (texts - doc_count + 0.5D) / (doc_count + 0.5D))"
    length_norm_sql = f"{k1}D * ({1 - b}D + {b}D * field_length * texts / tokens)"
    score_sql = f"sum(boost * {idf_sql} * size(positions) * {k1 + 1}D / (size(positions) + {length_norm_sql})) AS score"
    postings = POSTINGS.live_rows(version, query_terms.select(join_keys)).join(
        term_stats, join_keys
    )
    field_scores = postings.groupBy("query_text", "doc_id", "field_name").agg(
        expr(score_sql)
    )
    return field_scores.groupBy("query_text", "doc_id").agg(
        F.max("score").alias("score")
    )


def _require_fields(version: Version, fields: set[str]) -> None:
    if unknown := fields - set(version.properties["fields"]):
        raise LookupError(f"the index has no field {', '.join(sorted(unknown))}")


def _update_field_stats(
    draft: Draft,
    previous: Mapping[str, Sequence[int]],
    added: DataFrame,
    removed: DataFrame,
) -> None:
    """Update each field's count of texts with at least one token, and its total token count."""
    increments, decrements = (
        texts.filter("field_length > 0").selectExpr(
            "field_name", f"{sign} AS texts", f"{sign} * field_length AS tokens"
        )
        for sign, texts in ((1, added), (-1, removed))
    )
    deltas = (
        increments.union(decrements)
        .groupBy("field_name")
        .sum("texts", "tokens")
        .collect()
    )
    updated = {
        field: (previous[field][0] + text_delta, previous[field][1] + token_delta)
        for field, text_delta, token_delta in deltas
    }
    draft.properties["sizes"] = {**previous, **updated}


def _fuzzy_clause(term: str, edits: fulltext.Edits) -> str | Column:
    max_distance = fulltext.max_edit_distance(term, edits)
    return levenshtein("term", lit(term), max_distance) >= 0 if max_distance else term


def _resolve_query_terms(version: Version, searches: Mapping[str, Search]) -> DataFrame:
    """Return one row per clause and matching term. The term dictionary is scanned only for predicate clauses."""
    rows, conditions = [], {}
    for name, search in searches.items():
        for offset, clause in enumerate(search.clauses):
            if isinstance(clause, Column):
                conditions[len(rows)] = (col("field_name") == search.field) & clause
            term = None if isinstance(clause, Column) else clause
            rows.append(
                (
                    len(rows),
                    name,
                    search.field,
                    term,
                    offset if search.in_a_row else None,
                    search.required,
                )
            )
    clauses = constant_rows(version.root.spark, rows, _CLAUSE_SCHEMA)
    if not conditions:
        return clauses
    expanded = multi_search(TERMS.live_rows(version), "clause_no", conditions).select(
        "clause_no", "term"
    )
    return materialize(
        clauses.dropna(subset="term").unionByName(
            clauses.drop("term").join(expanded, "clause_no")
        )
    )


def _extract_field_texts(
    documents: DataFrame, id_column: str, fields: Sequence[str]
) -> DataFrame:
    texts = array(
        *(
            struct(lit(name), col(sql_name(name)).cast("string").alias("text"))
            for name in fields
        )
    )
    typed_texts = texts.cast("array<struct<field_name string, text string>>")
    exploded = documents.select(col(id_column).alias("doc_id"), inline(typed_texts))
    return exploded.withColumn("text_hash", xxhash64("text"))


def _analyse_texts(texts: DataFrame) -> DataFrame:
    """Tokenize each text into ``entries`` of (term, positions). Sorting tokens within the row avoids a shuffle."""
    sorted_pairs_sql = (
        "sort_array(transform(words, (term, at) -> struct(term, at + 1 AS place)))"
    )
    tokenized = evaluate_once(
        evaluate_once(texts, words=tokens("text")), pairs=expr(sorted_pairs_sql)
    )
    run_starts = expr(
        "transform(pairs, (own, at) -> IF(own.term = get(pairs, at - 1).term, NULL, at))"
    )
    term_runs = evaluate_once(
        tokenized, places=col("pairs.place"), starts=array_compact(run_starts)
    )
    positions_sql = (
        "slice(places, start + 1, coalesce(get(starts, at + 1), size(places)) - start)"
    )
    entries_sql = f"transform(starts, (start, at) -> struct(pairs[start].term AS term, {positions_sql} AS positions))"
    return term_runs.selectExpr(
        *TEXTS.key,
        "text_hash",
        "size(places) AS field_length",
        f"{entries_sql} AS entries",
    )


def _build_postings(analysed: DataFrame) -> DataFrame:
    return analysed.selectExpr(
        "inline(entries)", *TEXTS.key, "field_length", "FALSE AS deleted"
    )


def _build_text_rows(analysed: DataFrame) -> DataFrame:
    return analysed.selectExpr(
        *TEXTS.key,
        "text_hash",
        "field_length",
        "entries.term AS terms",
        "FALSE AS deleted",
    )
