"""Full-text search jobs. Each does a single full scan of its input, regardless of the number of queries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    flatten,
    lit,
    struct,
    transform,
)

from docloom.domain.tables import load
from docloom.functions.text import apply_synonyms, keyword, tokens
from docloom.search import fulltext
from docloom.search import predicates as P
from docloom.search.multi_search import multi_search, explode_search_results

# Synonyms for the product name analyser. Maps a token or token sequence to its indexed term.
PRODUCT_SYNONYMS = {
    "soda": "beverages",
    "pop": "beverages",
    "sea food": "seafood",
    "veggies": "produce",
}

MATCH_QUERIES = {
    "any": ("Smoked CRÈME", {}),
    "all": ("cheese, honey", {"minimum_should_match": "100%"}),
    "most": ("organic dark chocolate tea pepper", {"minimum_should_match": "75%"}),
    "empty_none": ("--", {}),
    "empty_all": ("--", {"zero_terms": "all"}),
}
PHRASES = ("sea salt", "cold pressed olive oil", "with with")
MISSPELLINGS = {"chees": 2, "creme": 1, "choclate": "auto", "tee": "auto", "ta": "auto"}


def search_match_text(
    spark: SparkSession,
    source: str,
    queries: Mapping[str, tuple[str, Mapping]] = MATCH_QUERIES,
) -> DataFrame:
    """Run named match queries, each a pair of query text and ``fulltext.match`` options, on product descriptions."""
    match_exprs = {
        name: struct(
            fulltext.match("words", query, **options).alias("is_hit"),
            fulltext.terms_matched("words", query).alias("tokens_matched"),
        )
        for name, (query, options) in queries.items()
    }
    results = explode_search_results(
        _load_tokenized_products(spark, source, "description"),
        "query_name",
        match_exprs,
        "outcome",
    )
    return results.filter("outcome.is_hit").select(
        "query_name", "product_id", "outcome.tokens_matched"
    )


def search_phrase(
    spark: SparkSession, source: str, phrases: Sequence[str] = PHRASES
) -> DataFrame:
    """Find phrases in product descriptions, returning the occurrence count and first position of each."""
    positions = {
        phrase: fulltext.phrase_positions("words", phrase) for phrase in phrases
    }
    results = explode_search_results(
        _load_tokenized_products(spark, source, "description"),
        "phrase",
        positions,
        "starts",
    )
    return results.filter("size(starts) > 0").selectExpr(
        "phrase",
        "product_id",
        "size(starts) AS occurrences",
        "starts[0] AS first_position",
    )


def search_prefix_wildcard(spark: SparkSession, source: str) -> DataFrame:
    """Run search-as-you-type prefix and wildcard queries on product names, both tokenized and as keywords."""
    searches = {
        "token_prefix": fulltext.token_prefix("words", "choc"),
        "token_wildcard": fulltext.token_wildcard("words", "p?pp*"),
        "keyword_prefix": fulltext.prefix(keyword("product_name"), "Br"),
        "keyword_wildcard": fulltext.wildcard(keyword("product_name"), "* S?ok* C*"),
    }
    hits = multi_search(
        _load_tokenized_products(spark, source, "product_name"), "query_name", searches
    )
    return hits.select("query_name", "product_id", "product_name")


def search_fuzzy(
    spark: SparkSession, source: str, terms: Mapping[str, fulltext.Edits] = MISSPELLINGS
) -> DataFrame:
    """Fuzzy-match product names, returning the closest token within each term's maximum edit distance."""
    closest_tokens = {
        term: fulltext.closest_token("words", term, max_edits)
        for term, max_edits in terms.items()
    }
    results = explode_search_results(
        _load_tokenized_products(spark, source, "product_name"),
        "term",
        closest_tokens,
        "nearest",
    )
    return results.filter("nearest IS NOT NULL").selectExpr(
        "term", "product_id", "nearest.distance", "nearest.token AS best_token"
    )


def search_synonyms(
    spark: SparkSession,
    source: str,
    queries: Sequence[str] = ("Pop", "sea food", "produce"),
) -> DataFrame:
    """Search product names, applying the synonym analyser to both the name and the query."""
    products = _load_tokenized_products(spark, source, "product_name").withColumn(
        "words", apply_synonyms("words", PRODUCT_SYNONYMS)
    )
    searches = {
        query: arrays_overlap(
            "words", apply_synonyms(tokens(lit(query)), PRODUCT_SYNONYMS)
        )
        for query in queries
    }
    hits = multi_search(products, "query_text", searches)
    return hits.selectExpr(
        "query_text", "product_id", "array_join(words, ' ') AS analysed_name"
    )


def search_query_string(spark: SparkSession, source: str) -> DataFrame:
    """Run four query-string-style searches on the product names of each order.

    The equivalent query strings are ``chees~2``, ``Choc*``, ``seafood -crab`` (for field sellers' orders only)
    and ``("olive oil" | honey) + smoked``. A phrase cannot span multiple product names.
    """
    name_tokens = coalesce(
        transform("order_lines.product.product_name", lambda name: tokens(name)),
        array(),
    )
    orders = (
        load(spark, source, "order_documents")
        .withColumn("names", name_tokens)
        .withColumn("words", flatten("names"))
    )
    has_seafood, has_crab, has_honey, has_smoked = (
        fulltext.match("words", term) for term in ("seafood", "crab", "honey", "smoked")
    )
    has_olive_oil = P.nested_match(
        "names", lambda name: fulltext.phrase(name, "olive oil")
    )
    searches = {
        1: fulltext.fuzzy("words", "chees", 2),
        2: fulltext.token_prefix("words", "Choc"),
        3: P.term("employee.title", "Field Seller") & has_seafood & ~has_crab,
        4: has_smoked & (has_honey | has_olive_oil),
    }
    return multi_search(orders, "query_no", searches).select("query_no", "order_id")


def _load_tokenized_products(
    spark: SparkSession, source: str, column: str
) -> DataFrame:
    return load(spark, source, "products").withColumn("words", tokens(column))
