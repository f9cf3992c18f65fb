"""Exact deduplication that compares content-defined chunk fingerprints instead of full texts.

A text is split wherever the hash of an eight-byte sliding window falls in a narrow range, so identical passages
produce identical chunks. Each text is represented by its recipe, the ordered list of its chunk fingerprints. Distinct
chunks are shuffled once, in rows of bounded size, to check for fingerprint collisions. Other shuffles use only recipes.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    char_length,
    coalesce,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
)

from docloom.llm.batches import slice_text_batches
from docloom.llm.corpus import select_texts
from docloom.operators.joins import join_summary
from docloom.sources.scratch import materialize

_WHITESPACE = b" \t\n\v\f\r"
_WINDOW_BYTES = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Chunker:
    """Splits texts into content-defined chunks and fingerprints them. Settings affect performance, never results."""

    smallest: int = 256
    usual: int = 1024
    largest: int = 8192
    fingerprint_bits: int = 63

    def chunks(self, content: bytes) -> list[bytes]:
        windows = np.ndarray(
            max(len(content) - _WINDOW_BYTES, 0), "<u8", content, strides=(1,)
        )
        anchors = (
            np.flatnonzero(~(windows * _HASH_MULTIPLIER) < (2**64 - 1) // self.usual)
            + _WINDOW_BYTES
        )
        boundaries = [0]
        for end in [*anchors.tolist(), len(content)]:
            boundaries += range(boundaries[-1] + self.largest, end, self.largest)
            if end - boundaries[-1] >= self.smallest or boundaries[-1] < end == len(
                content
            ):
                boundaries.append(end)
        return [content[start:end] for start, end in pairwise(boundaries)]

    def fingerprint(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.fingerprint_bits)


def find_exact_duplicates(
    documents: DataFrame, chunker: Chunker = Chunker()
) -> DataFrame:
    """Group documents whose texts are identical ignoring ASCII whitespace, and select one to keep per group.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest
    of the text without whitespace. The row with the longest original text is kept, with ties broken by smallest ID.

    Null, empty and blank texts form one group. Null IDs sort last in ties. Fully duplicated rows all count toward
    ``group_size``, but at most one is marked ``kept``. Texts are compared in full, regardless of length. Other columns
    are ignored. Empty input produces empty output.
    """
    texts = select_texts(
        documents, coalesce(char_length("text"), lit(0)).alias("characters")
    )
    fingerprinted = texts.mapInArrow(
        lambda batches: _fingerprint_documents(batches, chunker),
        "doc_id long, characters int, text_sha256 string, fingerprints array<long>",
    )
    chunks = texts.mapInArrow(
        lambda batches: _extract_chunks(batches, chunker),
        "text_sha256 string, place int, fingerprint long, chunk binary",
    )
    recipes = (
        materialize(fingerprinted.withColumn("row_id", monotonically_increasing_id()))
        .transform(
            join_summary,
            _resolve_fingerprint_collisions(chunks),
            ["text_sha256"],
            "left",
        )
        .selectExpr(
            "doc_id",
            "row_id",
            "characters",
            "text_sha256",
            "struct(fingerprints, variants) AS recipe",
        )
    )
    groups = recipes.groupBy("recipe").agg(
        expr("min(struct(-characters, doc_id IS NULL, doc_id, row_id)) AS keeper"),
        expr("count(1) AS group_size"),
    )
    return join_summary(recipes, materialize(groups), ["recipe"]).selectExpr(
        "doc_id",
        "keeper.doc_id AS keep_id",
        "group_size",
        "row_id = keeper.row_id AS kept",
        "text_sha256",
    )


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """For each text with fingerprint collisions, return the position and variant number of its colliding chunks."""
    fingerprint_window = Window.partitionBy("fingerprint")
    # Partial aggregation merges duplicates map-side, so a very common chunk is shuffled only once per task.
    collision_flags = chunks.groupBy("fingerprint").agg(
        expr("min(chunk) <> max(chunk) AS is_ambiguous")
    )
    colliding_chunks = chunks.join(
        materialize(collision_flags.filter("is_ambiguous")), "fingerprint", "left_semi"
    )
    variants = colliding_chunks.select("fingerprint", "chunk").distinct()
    variants = variants.withColumn(
        "variant", row_number().over(fingerprint_window.orderBy("chunk"))
    )
    return materialize(
        join_summary(colliding_chunks, variants, ["fingerprint", "chunk"])
        .groupBy("text_sha256")
        .agg(expr("sort_array(collect_set(struct(place, variant))) AS variants"))
    )


def _strip_whitespace(batch: pa.RecordBatch) -> list[bytes]:
    return [
        text.translate(None, _WHITESPACE)
        for text in batch["text"].cast(pa.large_binary()).to_pylist()
    ]


def _fingerprint_documents(
    batches: Iterable[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        contents = _strip_whitespace(batch)
        fingerprints = [
            list(map(chunker.fingerprint, chunker.chunks(content)))
            for content in contents
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "characters": batch["characters"],
                "text_sha256": [
                    hashlib.sha256(content).hexdigest() for content in contents
                ],
                "fingerprints": pa.array(fingerprints, pa.list_(pa.int64())),
            }
        )


def _extract_chunks(
    batches: Iterable[pa.RecordBatch], chunker: Chunker
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "text_sha256": "string",
            "place": "int32",
            "fingerprint": "int64",
            "chunk": "binary",
        }
    )
    for batch in slice_text_batches(batches):
        digests = {
            content: hashlib.sha256(content).hexdigest()
            for content in _strip_whitespace(batch)
        }
        rows = [
            {
                "text_sha256": digest,
                "place": position,
                "fingerprint": chunker.fingerprint(chunk),
                "chunk": chunk,
            }
            for content, digest in digests.items()
            for position, chunk in enumerate(chunker.chunks(content))
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)
