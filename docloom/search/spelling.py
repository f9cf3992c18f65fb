"""Term suggestions and misspelling detection based on an inverted index's term dictionary.

Misspellings are found without pairwise comparison. Two terms are one edit apart if and only if they share a wildcard
pattern, formed by putting a gap in place of one character or between two (Bocek et al., "Fast similarity search in
large dictionaries", 2007). Each term is exploded into its patterns, each pattern is aggregated to its most frequent
term, and each term takes the best candidate across its patterns.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from docloom.functions.text import query_tokens
from docloom.operators.frames import constant_rows
from docloom.operators.joins import join_summary
from docloom.operators.running import top_rows_per_group
from docloom.operators.sorting import desc
from docloom.search import fulltext
from docloom.search.inverted import POSTINGS, TERMS, read_field_terms
from docloom.search.multi_search import multi_search
from docloom.sources.scratch import materialize
from docloom.sources.store import Version

# Shorter words are within one edit of too many others; longer terms and terms with digits are treated as codes.
WORD_PATTERN = r"^[\p{L}\p{M}]{4,64}$"


def suggest_terms(
    version: Version,
    field: str,
    queries: Iterable[str],
    limit: int,
    max_edits: fulltext.Edits = "auto",
) -> DataFrame:
    """Return the top ``limit`` terms that complete each query's last token or are within ``max_edits`` of it.

    Prefix completions have ``distance`` 0. Terms are ranked by distance, then by descending document frequency. A query
    without tokens has no suggestions. All queries share one scan of the field's terms, and no postings are read.
    """
    prefixes = [
        (query, tokens[-1])
        for query in dict.fromkeys(queries)
        if (tokens := query_tokens(query))
    ]
    queries_df = constant_rows(
        version.root.spark, prefixes, "typed string, stem string"
    )
    conditions = {
        prefix: fulltext.prefix("term", prefix)
        | fulltext.is_fuzzy_match("term", prefix, max_edits)
        for _, prefix in prefixes
    }
    matches_df = multi_search(
        read_field_terms(version, [field]), "stem", conditions or {"": lit(False)}
    ).join(queries_df, "stem")
    scored_df = matches_df.withColumn(
        "distance", expr("IF(startswith(term, stem), 0, levenshtein(term, stem))")
    )
    top_df = top_rows_per_group(
        scored_df,
        ["typed"],
        ["distance", desc("doc_count"), "term"],
        limit,
        place="suggestion_no",
    )
    return top_df.select("typed", "suggestion_no", "term", "distance", "doc_count")


def find_corrections(terms_df: DataFrame, min_ratio: int) -> DataFrame:
    """Return the words that are one edit from a word in the same field at least ``min_ratio`` times as frequent.

    ``terms_df`` has one row per ``field_name`` and ``term``, with a positive ``doc_count``. The most frequent candidate
    is added as ``correction``, along with its ``correction_count``. Ties go to the lexicographically smallest term.
    """
    if min_ratio < 2:
        raise ValueError("a correction must be at least twice as common as the term")
    patterns_df = (
        terms_df.filter(col("term").rlike(WORD_PATTERN))
        .selectExpr(
            "field_name",
            "term",
            "doc_count",
            "explode(sequence(0, 2 * length(term))) AS gap",
        )
        .selectExpr(
            "*",
            "left(term, int(gap DIV 2)) AS head",
            "substring(term, int((gap + 3) DIV 2)) AS tail",
        )
    )
    join_key = ["field_name", "head", "tail"]
    most_frequent = expr("min(struct(-doc_count AS rarity, term)) AS best")
    candidates_df = join_summary(
        patterns_df,
        patterns_df.filter(col("doc_count") >= min_ratio)
        .groupBy(*join_key)
        .agg(most_frequent),
        join_key,
    )
    return (
        candidates_df.filter(-col("best.rarity") >= min_ratio * col("doc_count"))
        .groupBy("field_name", "term", "doc_count")
        .agg(F.min("best").alias("best"))
        .selectExpr(
            "field_name",
            "term",
            "doc_count",
            "best.term AS correction",
            "-best.rarity AS correction_count",
        )
    )


def find_misspellings(
    version: Version, fields: Iterable[str], min_ratio: int
) -> DataFrame:
    """Run :func:`find_corrections` on an index and join each term to its postings (``doc_id`` and ``positions``)."""
    corrections_df = materialize(
        find_corrections(read_field_terms(version, fields), min_ratio)
    )
    postings_df = POSTINGS.live_rows(version, corrections_df.select(*TERMS.key))
    return join_summary(postings_df, corrections_df, TERMS.key).select(
        "doc_id", *corrections_df.columns, "positions"
    )
