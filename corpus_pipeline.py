"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the source directory. All stages except the last
preserve their input columns. ``spark-submit corpus_pipeline.py SOURCE OUTPUT`` writes the final sequences.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col

from docloom.llm.corpus import WORD_PATTERN, load
from docloom.llm.jobs import END_OF_DOCUMENT, SEQUENCE_TOKENS, SOURCE_WEIGHTS
from docloom.llm.language_id import filter_by_language_confidence, train_language_model
from docloom.llm.line_dedup import dedup_lines
from docloom.llm.mixing import mix_sources, cyclic_weights
from docloom.llm.near_dedup import drop_near_duplicates
from docloom.llm.sequence_packing import assemble_sequences, pack_pieces
from docloom.llm.tokenizing import default_tokenizer_file, tokenize_documents
from docloom.session import build_session
from docloom.sources.scratch import materialize


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents that match no known language.

    A document is dropped if no language reaches the confidence threshold, or if its score for the top language is
    closer to that of unrelated texts than to that of the language's own texts. Null texts and texts without letters
    are dropped; if there are no labels, every document is. Long texts are scored without truncation, and duplicate
    rows get the same result. All columns are preserved. Empty input returns an empty DataFrame.
    """
    return filter_by_language_confidence(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, recompute ``n_chars``, and drop documents with no remaining words.

    The first occurrence in the document with the smallest id is kept, with null ids sorted last. Null and empty texts
    are dropped, and long lines are compared without truncation. Rows with the same id and text get the same result.
    Other columns pass through regardless of name. Empty input returns an empty DataFrame.
    """
    deduplicated_df = dedup_lines(docs, count_column=None).withColumn(
        "n_chars", char_length("text").cast("long")
    )
    return deduplicated_df.filter(col("text").rlike(WORD_PATTERN))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with at least 80% five-word shingle similarity, keeping the smallest id per cluster.

    Null ids sort last. Null and blank texts never match and are kept, and long texts are compared without truncation.
    Rows with the same id and text are reduced to one. Other columns pass through regardless of name. Empty input
    returns an empty DataFrame.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times, with its original id.

    A null source is treated as a regular source. Null and blank texts are never sampled, and long texts contribute
    their full word count. Every row counts as a document, even with a null or duplicate id. Other columns pass through
    regardless of name. Empty input returns an empty DataFrame.
    """
    return mix_sources(docs, cyclic_weights(SOURCE_WEIGHTS)).repeat(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk with its token ``ids``, ``sequence_id`` and ``offset``.

    Duplicate rows are included. A null or empty text yields only the end-of-document token, and a long text is split
    into chunks, all of which are packed. Ties between chunks of equal length are broken by a hash of their values.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    chunks_df = tokenize_documents(
        docs, default_tokenizer_file(), longest=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = load(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    source, output = sys.argv[1:]
    assemble_sequences(run(build_session("corpus pipeline"), source)).write.parquet(
        output
    )
