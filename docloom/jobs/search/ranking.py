"""Search jobs that compute relevance scores."""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col

from docloom.domain.tables import load
from docloom.functions.text import tokens
from docloom.operators.frames import evaluate_once
from docloom.operators.sorting import desc, top_rows
from docloom.search import predicates as P
from docloom.search import scoring


def search_multi_field_boost(
    spark: SparkSession,
    source: str,
    query: str = "smoked seafood Veldrane",
    take: int = 50,
) -> DataFrame:
    """Rank orders by best-fields score, boosting product names highest, then company name, then employee name."""
    fields = {
        "product_words": tokens(array_join("order_lines.product.product_name", " ")),
        "company_words": tokens("customer.company_name"),
        "employee_words": tokens("employee.last_name"),
    }
    score = scoring.best_fields(
        dict(zip(fields, (3, 2, 1))), query, tie_breaker=Decimal("0.3")
    )
    scored = evaluate_once(
        load(spark, source, "order_documents").withColumns(fields),
        score=score.cast("decimal(6,1)"),
    )
    top_hits = top_rows(
        scored.filter("score > 0").select("order_id", "score"),
        [desc("score"), "order_id"],
        take,
    )
    return top_hits.select("hit_no", "order_id", "score")


def search_function_score(
    spark: SparkSession, source: str, origin: datetime = datetime(2024, 12, 1)
) -> DataFrame:
    """Score orders that have an employee using the total amount, date decay from ``origin`` and a country boost."""
    decays = {
        f"{curve}_decay": scoring.date_decay(
            curve, "order_date", origin, timedelta(days=30), timedelta(days=7)
        )
        for curve in ("gauss", "exp", "linear")
    }
    score_components = {
        "value_factor": scoring.field_value_factor("total_amount", 1.2, "log1p"),
        **decays,
    }
    weight = 0.5
    boost = scoring.filter_boost(P.term("customer.country", "Brelund"), 2.0)
    score = col("value_factor") + col("gauss_decay") + weight + boost
    orders = load(spark, source, "order_documents").filter(P.exists("employee"))
    return orders.withColumns(score_components).select(
        "order_id", *score_components, score.alias("score")
    )


def search_relevance_ranking(
    spark: SparkSession,
    source: str,
    query: str = "smoked herring pepper",
    take: int = 50,
) -> DataFrame:
    """Rank active products by the BM25 score of their description, using corpus statistics from all products."""
    products = load(spark, source, "products").select(
        "product_id", "discontinued", "description"
    )
    active_products = scoring.bm25(products, "description", query).filter(
        "discontinued = '0'"
    )
    # Round so that scores differing only by floating-point error are treated as ties.
    top_hits = top_rows(
        active_products.withColumn("rounded", F.round("score", 6)),
        [desc("rounded"), "product_id"],
        take,
    )
    return top_hits.select("hit_no", "product_id", "score")
