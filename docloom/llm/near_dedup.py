"""Near-duplicate detection using MinHash LSH with tensored banding.

Standard banding computes separate minhashes for every hash table. Here each document gets a small set of half keys,
and each pair of half keys forms the key for one table, as in Andoni and Indyk, "Near-optimal hashing algorithms for
approximate nearest neighbor in high dimensions" (2008). This way, 66 tables need only 24 minhashes instead of 264.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
)

from docloom.functions.binding import bind_once
from docloom.functions.strings import ascii_lower
from docloom.llm.batches import slice_text_batches
from docloom.llm.corpus import WORD_PATTERN, document_key, select_texts
from docloom.llm.similarity import (
    Similarity,
    find_shared_buckets,
    cluster_similar_texts,
)
from docloom.llm.union_find import with_roots
from docloom.operators.joins import join_summary, prefilter_by_keys
from docloom.sources.scratch import materialize, working_tables

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class TensoredMinHash:
    """MinHash LSH settings. Texts match if their ``words``-word shingle sets have Jaccard similarity >= ``percent`` / 100.

    ``miss_rate`` is the maximum probability that a pair exactly at the threshold collides in no table. Increasing
    ``half_hashes`` produces fewer false-positive candidates but requires more tables.
    """

    words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    half_hashes: int = 2

    @property
    def halves(self) -> int:
        """The minimum number of half keys for two or more to match at the threshold with probability >= 1 - ``miss_rate``."""
        p_match = (self.percent / 100) ** self.half_hashes
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** m + m * p_match * (1 - p_match) ** (m - 1)
            <= self.miss_rate
        )

    def table_keys(self, half_keys_col: str) -> Column:
        pairs = combinations(range(self.halves), 2)
        return expr(
            f"array({', '.join(f'xxhash64({half_keys_col}[{a}], {half_keys_col}[{b}])' for a, b in pairs)})"
        )

    def shingles(self, text: Column) -> Column:
        def build_shingles(words: Column) -> Column:
            starts = sequence(lit(1), greatest(size(words) - self.words + 1, lit(1)))
            return transform(
                starts, lambda start: concat_ws(" ", F.slice(words, start, self.words))
            )

        return bind_once(
            regexp_extract_all(ascii_lower(text), lit(WORD_PATTERN), 0), build_shingles
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the distinct :meth:`shingles`."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        hashes = word_hashes[: max(len(word_hashes) - self.words + 1, 1)]
        for offset in range(1, min(self.words, len(word_hashes))):
            hashes = (
                hashes ^ hashes >> np.uint64(31)
            ) * _HASH_MULTIPLIER + word_hashes[offset : offset + len(hashes)]
        hashes = np.sort(hashes)
        return np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))


def find_near_duplicates(
    documents: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle size forms a single
    shingle. ``component_id`` is the smallest id in the connected component of verified matches, and ``kept`` is true
    for that document.

    Null and blank texts have no shingles and never match. Long texts are not truncated. ``component_id`` is null only
    if every id in the component is null. Duplicate rows get the same result, and different texts with the same id are
    treated as separate documents. Other columns are ignored, and empty input gives empty output.
    """
    return _assign_representatives(documents, method).selectExpr(
        "document.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "document.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, method: TensoredMinHash = TensoredMinHash()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component found by :func:`find_near_duplicates`."""
    representatives = (
        _assign_representatives(documents, method)
        .filter("document = keeper")
        .select("document")
    )
    deduplicated = documents.select(
        document_key(), struct("*").alias("row")
    ).dropDuplicates(["document"])
    return deduplicated.join(
        representatives.distinct(), "document", "left_semi"
    ).select("row.*")


def _assign_representatives(documents: DataFrame, method: TensoredMinHash) -> DataFrame:
    """Return each input row's ``document`` key, ``n_shingles``, and its component representative's key (``keeper``)."""
    texts = select_texts(documents, document_key()).drop("doc_id")
    schema = "document struct<doc_id long, text_hash long>, n_shingles long, set_digest binary, half_keys array<long>"
    min_document = expr("min(struct(document.doc_id IS NULL, document)).document")
    with working_tables(documents.sparkSession) as materialize_temp:
        signatures = materialize_temp(
            texts.mapInArrow(
                lambda batches: _compute_signatures(batches, method), schema
            )
        )
        # Collapse all documents with identical shingle sets into a single graph node.
        nodes = materialize_temp(
            signatures.filter("n_shingles > 0")
            .groupBy("set_digest", "half_keys")
            .agg(min_document.alias("document"))
            .withColumn("node", monotonically_increasing_id())
        )
        bucket_members = find_shared_buckets(
            nodes.withColumn("buckets", method.table_keys("half_keys")),
            materialize_temp,
        )
        candidates = materialize_temp(
            nodes.join(bucket_members.select("node").distinct(), "node").select(
                "node", "document"
            )
        )
        candidate_texts = prefilter_by_keys(texts, "document", candidates).join(
            candidates.hint("shuffle_hash"), "document"
        )
        candidate_texts = materialize_temp(
            candidate_texts.select("node", "text").distinct()
        )
        roots = cluster_similar_texts(
            bucket_members,
            candidate_texts,
            Similarity(method.shingles, method.percent),
            materialize_temp,
        )

        clustered = materialize_temp(with_roots(nodes.drop("half_keys"), roots))
        representatives = join_summary(
            clustered,
            clustered.groupBy("root").agg(min_document.alias("keeper")),
            ["root"],
        )
        resolved = join_summary(
            signatures,
            representatives.select("set_digest", "keeper"),
            ["set_digest"],
            "left",
        )
        return materialize(
            resolved.selectExpr(
                "document", "n_shingles", "coalesce(keeper, document) AS keeper"
            )
        )


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], method: TensoredMinHash
) -> Iterator[pa.RecordBatch]:
    # Multiplication by an odd number modulo 2**64 is a permutation of the hash space.
    shape = (method.halves, method.half_hashes, 1)
    permutations = np.random.default_rng(0).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)
    for batch in slice_text_batches(batches):
        shingle_sets = [
            method.shingle_hashes(text)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        minhashes = np.full((len(shingle_sets), *shape[:2]), 2**64 - 1, np.uint64)
        for signature, hashes in zip(minhashes, shingle_sets, strict=True):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    (permutations * hashes[start : start + _SHINGLE_BATCH_SIZE]).min(
                        axis=2
                    ),
                    out=signature,
                )
        yield pa.record_batch(
            {
                "document": batch["document"],
                "n_shingles": list(map(len, shingle_sets)),
                "set_digest": list(map(xxhash.xxh3_128_digest, shingle_sets)),
                "half_keys": list(minhashes.sum(axis=2).view(np.int64)),
            }
        )
