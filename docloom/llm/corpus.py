"""Corpus table loading, and the text and word definitions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read ``<source>/<table>.parquet`` with all columns, since corpora may have their own metadata columns."""
    return spark.read.parquet(f"{source}/{table}.parquet")


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null as empty string) and ``extra_columns`` to avoid column name conflicts."""
    return documents.select(
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
        *extra_columns,
    )


def document_key(*extra_columns: str) -> Column:
    """Build the ``document`` join key, which identifies a row across passes even if its ID is null or not unique."""
    # Keep the hash nullable to match keys read back from a table; otherwise joins add a cast and an extra shuffle.
    text_hash = when(isnotnull("text"), xxhash64("text")).alias("text_hash")
    return struct(
        col("doc_id").cast("long").alias("doc_id"), text_hash, *extra_columns
    ).alias("document")


def deterministic_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows for model fitting. Rows are chosen by a hash of their values for reproducibility."""
    fraction = min(1.0, 2 * size / max(df.count(), 1))
    normalized_hash = pmod(xxhash64(*df.columns), lit(2**53)) / 2**53
    return df.filter(normalized_hash < fraction).orderBy(normalized_hash).limit(size)
