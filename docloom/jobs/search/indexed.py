"""Maintain an inverted index of product text fields and query it without scanning the products table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docloom.domain.tables import load
from docloom.operators.frames import latest_per_key
from docloom.operators.running import top_rows_per_group
from docloom.operators.sorting import desc
from docloom.search import inverted, spelling
from docloom.sources.store import Store

TEXT_FIELDS = ("product_name", "description")


def text_index_maintenance(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    fields: Sequence[str] = TEXT_FIELDS,
    feed: str | None = None,
) -> DataFrame:
    """Refresh the text index at ``output`` from the product feed, first building it from the products if it is missing.

    The feed is loaded from ``feed``, which defaults to ``source``. It is a full snapshot: products missing from it are
    deleted from the index, while fields missing from it keep their postings. The refresh is atomic, and nothing is
    committed if nothing changed. Returns every term of every indexed text, with its positions.
    """
    store = _indexed(spark, source, output, fields)
    latest_feed = latest_per_key(
        load(spark, feed or source, "product_feed").dropna(subset="product_id"),
        ["product_id"],
        "feed_no",
    )
    if inverted.refresh_index(draft := store.begin(), latest_feed, "product_id"):
        draft.commit()
    return inverted.read_index_entries(store.current()).selectExpr(
        "field_name",
        "term",
        "doc_id AS product_id",
        "positions",
        "field_length",
        "doc_count",
    )


def indexed_text_search(
    spark: SparkSession,
    source: str,
    index: str | None = None,
    fields: Sequence[str] = TEXT_FIELDS,
    match: Sequence[str] = ("Smoked CRÈME", "cheese, honey"),
    phrase: Sequence[str] = ("sea salt", "cold pressed olive oil", "with with"),
    prefix: Sequence[str] = ("choc",),
    wildcard: Sequence[str] = ("p?pp*",),
    fuzzy: Sequence[str] = ("choclate", "tee"),
) -> DataFrame:
    """Run each text query against every field, using the postings of its terms in the stored ``index``.

    The products table is read only if the index does not exist yet. Returns, per query and product, the number of
    matched terms and their positions, or the start positions for a phrase query.
    """
    texts_by_builder = {
        inverted.match: match,
        inverted.phrase: phrase,
        inverted.prefix: prefix,
    }
    texts_by_builder |= {inverted.wildcard: wildcard, inverted.fuzzy: fuzzy}
    queries = {
        f"{build_query.__name__} {field}: {text}": build_query(field, text)
        for build_query, texts in texts_by_builder.items()
        for text in texts
        for field in fields
    }
    hits = inverted.search_index(
        _indexed(spark, source, index, fields).current(), queries
    )
    return hits.toDF("query_name", "product_id", "terms_matched", "positions")


def indexed_relevance_ranking(
    spark: SparkSession,
    source: str,
    index: str | None = None,
    fields: Sequence[str] = ("product_name^2", "description"),
    queries: Sequence[str] = ("smoked herring pepper", "sea salt", "honey cheese"),
    take: int = 50,
) -> DataFrame:
    """Rank products for each query by the BM25 score of their best field, using only the stored ``index``.

    Boost a field with the ``field^boost`` syntax. The products table is read only if the index does not exist yet.
    """
    boosts = {
        name: float(boost or 1)
        for name, _, boost in (field.partition("^") for field in fields)
    }
    scores = inverted.score_index(
        _indexed(spark, source, index, list(boosts)).current(), queries, boosts
    )
    # Round so that scores differing only by floating-point noise are treated as ties.
    rounded_scores = scores.withColumn("rounded", F.round("score", 6))
    top_hits = top_rows_per_group(
        rounded_scores, ["query_text"], [desc("rounded"), "doc_id"], take
    )
    return top_hits.selectExpr("query_text", "hit_no", "doc_id AS product_id", "score")


def indexed_suggestions(
    spark: SparkSession,
    source: str,
    index: str | None = None,
    field: str = "product_name",
    typed: Sequence[str] = ("c", "Smoked HER", "choclate", "tee", "crè", "?"),
    take: int = 10,
) -> DataFrame:
    """Autocomplete or correct the last word of each input, using only the term dictionary of the stored ``index``.

    Completions rank above corrections, and frequent terms above rare ones. The products table is read only if the
    index does not exist yet.
    """
    return spelling.suggest_terms(
        _indexed(spark, source, index, [field]).current(), field, typed, take
    )


def indexed_misspellings(
    spark: SparkSession,
    source: str,
    index: str | None = None,
    fields: Sequence[str] = TEXT_FIELDS,
    ratio: int = 5,
) -> DataFrame:
    """List likely typos that keep products from matching exact searches, for an editor to review.

    A term is flagged if it is one edit away from a term with ``ratio`` times its document frequency in the same field.
    Returns each affected product with the term's positions and the suggested correction. Only the postings of flagged
    terms are read.
    """
    misspellings = spelling.find_misspellings(
        _indexed(spark, source, index, fields).current(), fields, ratio
    )
    return misspellings.withColumnRenamed("doc_id", "product_id")


def _indexed(
    spark: SparkSession, source: str, location: str | None, fields: Sequence[str]
) -> Store:
    store = Store(spark, location)
    if (indexed_fields := store.current().properties.get("fields")) is None:
        with store.publish() as draft:
            inverted.build_index(
                draft, load(spark, source, "products"), "product_id", fields
            )
    elif not set(fields) <= set(indexed_fields):
        raise ValueError(
            f"{store.root.location} indexes only {', '.join(indexed_fields)}"
        )
    return store
