"""Job entry points that run each operator with its production settings on the full tables in a source directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    transform,
)

from docloom.llm.chat_format import compute_chat_digests, format_chats
from docloom.llm.chat_layouts import extract_json_turns, extract_table_turns
from docloom.llm.corpus import load
from docloom.llm.exact_dedup import find_exact_duplicates
from docloom.llm.html_extraction import extract_main_text
from docloom.llm.language_id import train_language_model
from docloom.llm.line_dedup import dedup_lines
from docloom.llm.merkle import Manifest, build_manifest, update_manifest
from docloom.llm.mixing import mix_sources, cyclic_weights
from docloom.llm.near_dedup import TensoredMinHash, find_near_duplicates
from docloom.llm.nearest_neighbours import nearest_neighbours
from docloom.llm.prefix_trie import build_prefix_trie
from docloom.llm.pseudo_likelihood import score_documents, train_masked_model
from docloom.llm.secret_scan import (
    RANDOM,
    RULES,
    build_training_samples,
    scan_secrets,
    train_randomness_model,
)
from docloom.llm.sequence_packing import pack_pieces
from docloom.llm.tokenizing import default_tokenizer_file, tokenize_documents
from docloom.sources.store import Store, Version

SOURCE_WEIGHTS = (5, 2, 1)
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def line_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus from each document."""
    return dedup_lines(load(spark, source, "documents").select("doc_id", "text"))


def neighbour_search(
    spark: SparkSession, source: str, *, query_every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = load(spark, source, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % query_every == 0), k
    )


def near_dedup(
    spark: SparkSession, source: str, *, words: int = 3, percent: int = 85
) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is retained."""
    return find_near_duplicates(
        load(spark, source, "documents"), TensoredMinHash(words, percent)
    )


def likelihood_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    documents = load(spark, source, "documents")
    return score_documents(documents, train_masked_model(documents))


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the retained document among its exact duplicates, ignoring whitespace differences."""
    return find_exact_duplicates(load(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with at most three epochs per source."""
    return mix_sources(
        load(spark, source, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    ).totals()


def sequence_packing(
    spark: SparkSession, source: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    documents = load(spark, source, "documents")
    tokenizer_file = tokenizer_file or default_tokenizer_file()
    chunks = tokenize_documents(
        documents, tokenizer_file, longest=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training to measure accuracy."""
    documents = load(spark, source, "documents")
    held_out = expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")
    prediction = train_language_model(documents.filter(~held_out)).prediction(
        spark, "text"
    )
    predicted = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predicted.select("doc_id", "held_out", "prediction.*")


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of those matches, and all rule and model spans."""
    documents = load(spark, source, "documents")
    scanned = scan_secrets(
        documents, train_randomness_model(build_training_samples(documents))
    )
    counts = (
        expr(
            f"bigint(size(filter(spans, s -> s.kind = '{rule.kind}'))) AS n_{rule.kind}"
        )
        for rule in RULES
    )
    rule_spans = F.filter("spans", lambda span: span["kind"] != RANDOM)
    digest = sha2(_format_spans(rule_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )


def mixed_chat_formatting(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Format a directory of JSON Lines chats as training text. The schema may vary from line to line.

    A chat's id is the SHA-256 of its line, so identical lines are deduplicated. Lines that match no known layout are
    published as ``unknown``, with a fingerprint of their fields.
    """
    lines = (
        spark.read.text(source).toDF("record").filter("trim(record) <> ''").distinct()
    )
    turns, unknown = extract_json_turns(
        lines.withColumn("conv_id", sha2("record", 256))
    )
    with Store(spark, output).publish() as draft:
        return draft.write_all({"formatted": format_chats(turns), "unknown": unknown})[
            "formatted"
        ]


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(
        load(spark, source, "pages").select("page_id", "url", "html")
    )


def conversation_trie(spark: SparkSession, source: str) -> DataFrame:
    """Return each conversation prefix, the number of conversations that share it, and the words saved by sharing it."""
    return build_prefix_trie(load(spark, source, "conversations")).with_end_digests()


def dataset_manifest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a Merkle manifest of the documents and return the leaf count and subtree root for each language."""
    with Store(spark, output).publish() as draft:
        build_manifest(load(spark, source, "documents")).write(draft)
    return _read_subroots(draft)


def dataset_manifest_update(
    spark: SparkSession, source: str, output: str, *, withdrawn: str | None = None
) -> DataFrame:
    """Upsert a batch of documents into the manifest at ``output`` without reading previously ingested documents.

    Incoming documents replace those with the same id, so reapplying a batch produces the same root.
    ``withdrawn`` is the path to a Parquet table with the ``doc_id`` of additional documents to delete.
    """
    documents = load(spark, source, "documents")
    removed_ids = documents.select("doc_id")
    if withdrawn:
        removed_ids = removed_ids.union(spark.read.parquet(withdrawn).select("doc_id"))
    with Store(spark, output).publish() as draft:
        update_manifest(Manifest.read(draft.base), documents, removed_ids).write(draft)
    return _read_subroots(draft)


def dataset_audit(spark: SparkSession, source: str, *, manifest: str) -> DataFrame:
    """Verify each document in a dataset, or any subset of it, against a published manifest."""
    return build_proof_report(
        Manifest.read(Store(spark, manifest).current()),
        load(spark, source, "documents"),
    )


def build_proof_report(manifest: Manifest, documents: DataFrame) -> DataFrame:
    """Run ``Manifest.verify`` and replace each proof with the SHA-256 of its sibling hashes."""
    siblings = expr(
        "array_join(transform(proof, step -> step.before || step.after), '')"
    )
    report = manifest.verify(documents).withColumn("proof", sha2(siblings, 256))
    return report.withColumnRenamed("proof", "proof_sha256")


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format conversations in any known layout, then parse the text back and return digests for each conversation."""
    return compute_chat_digests(format_chats(extract_table_turns(conversations)))


def _read_subroots(version: Version) -> DataFrame:
    return version.read("trees").withColumn(
        "root", lit(version.properties["root"]).cast("string")
    )


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )
