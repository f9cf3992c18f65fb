"""Approximate maximum inner product search using multi-index hashing of learned binary codes.

A code holds the sign bits of a vector under several rotations, learned by iterative quantization (Gong and Lazebnik,
2011). The normalized Hamming distance between two codes estimates the angle between their vectors. A search expands
each query's Hamming radius until a better neighbour is unlikely to lie beyond it, then reranks the candidates by exact
inner product.

The index is built once, as size-bounded shards that each hold vectors from one *cell* (a cluster of similar
directions). A query first searches one shard of its own cell. Its k-th best score there becomes a lower bound, the
``floor``: the query is then routed only to cells that could contain a vector with at least that score, and probes them
only up to the corresponding radius.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit

from docloom.llm.batches import build_binary_array, flatten_binary_array
from docloom.llm.corpus import deterministic_sample
from docloom.llm.multi_index import MultiIndex
from docloom.llm.vector_shard import Shard
from docloom.operators.running import top_rows_per_group
from docloom.operators.sorting import desc
from docloom.sources.scratch import materialize

_ROTATION_ITERATIONS = 20
_KMEANS_ITERATIONS = 5
_ROW_BATCH_SIZE = 1024

# Tolerance that exceeds the floating-point error in a computed angle.
_ANGLE_MARGIN = 1e-6


class _Quantizer(NamedTuple):
    rotations: np.ndarray
    centres: np.ndarray


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index.

    ``cells`` has one row per non-empty cell, with its shard count (``shards``), maximum angle to the centroid
    (``widest``) and maximum vector norm (``longest``).
    """

    geometry: Broadcast
    cells: DataFrame
    shards: DataFrame

    def search(
        self, queries: DataFrame, k: int, recall: float, block_rows: int
    ) -> DataFrame:
        assigned = materialize(
            _assign_cells(queries, self.geometry).drop("angle", "length")
        )
        initial_probes = assigned.selectExpr(
            "*", "0 AS shard", "double('-inf') AS floor"
        )
        initial_hits = materialize(self._visit(initial_probes, k, recall, block_rows))
        kth_score = expr(f"IF(count(1) = {k}, min(score), NULL) AS floor")
        thresholds = initial_hits.groupBy(col("query_id").alias("vec_id")).agg(
            kth_score
        )
        routed = materialize(
            self._routed(
                assigned.join(thresholds, "vec_id", "left").fillna({"floor": -math.inf})
            )
        )
        extra_probes = (
            routed.withColumnRenamed("cell", "home")
            .withColumn("cell", explode("cells"))
            .join(self.cells.selectExpr("cell", "shards"), "cell")
            .withColumn("shard", expr("explode(sequence(0, shards - 1))"))
            .filter("cell <> home OR shard > 0")
        )
        hits = initial_hits.union(
            self._visit(
                extra_probes.select(initial_probes.columns), k, recall, block_rows
            )
        )
        top_k = top_rows_per_group(
            hits, ["query_id"], [desc("score"), "vec_id"], k, place="rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _routed(self, queries: DataFrame) -> DataFrame:
        """Add the candidate ``cells`` that could reach each query's ``floor``. Pruning is exact and loses no recall."""
        quantizer = self.geometry
        cell_stats = self.cells.toArrow()
        cell_ids, max_angles, max_norms = (
            cell_stats[name].to_numpy() for name in ("cell", "widest", "longest")
        )

        def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, _, norms, angles in _compute_centroid_angles(
                batches, quantizer.value
            ):
                min_angles = np.clip(
                    angles[:, cell_ids] - max_angles - _ANGLE_MARGIN, 0, np.pi / 2
                )
                max_scores = (
                    np.cos(min_angles)
                    * max_norms
                    * norms[:, None]
                    * (1 + _ANGLE_MARGIN)
                )
                query_indices, cell_indices = np.nonzero(
                    ~(max_scores < batch["floor"].to_numpy()[:, None])
                )
                offsets = np.searchsorted(query_indices, np.arange(len(batch) + 1))
                yield batch.append_column(
                    "cells", pa.ListArray.from_arrays(offsets, cell_ids[cell_indices])
                )

        return queries.mapInArrow(
            route, queries.withColumn("cells", lit(None).cast("array<int>")).schema
        )

    def _visit(
        self, probes: DataFrame, k: int, recall: float, block_rows: int
    ) -> DataFrame:
        """Search each query's ``cell`` and ``shard``. Hot shards are replicated per query block to mitigate skew."""
        keys = ["cell", "shard"]
        z_score = NormalDist().inv_cdf(recall)
        block_counts = materialize(
            probes.groupBy(*keys).agg(
                expr(f"int(ceil(count(1) / {block_rows})) AS blocks")
            )
        )
        salted = probes.join(block_counts, keys).withColumn(
            "block", expr("pmod(hash(vec_id), blocks)")
        )
        replicas = self.shards.join(block_counts, keys).selectExpr(
            *keys, "packed", "explode(sequence(0, blocks - 1)) AS block"
        )

        def search_shard(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
            schema = pa.schema(
                {"query_id": "int64", "vec_id": "int64", "score": "float64"}
            )
            if not len(shard_table) or not len(query_block):
                return schema.empty_table()
            shard = Shard.unpacked(shard_table["packed"][0].as_py())
            queries = _to_arrays(query_block, shard.vectors.shape[1])
            return pa.table(
                shard.search(*queries, query_block["floor"].to_numpy(), k, z_score),
                schema=schema,
            )

        cogrouped = _repartition_and_group(replicas, *keys, "block").cogroup(
            _repartition_and_group(salted, *keys, "block")
        )
        return cogrouped.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    code_words: int = 4,
    training_rows: int = 4096,
    cell_rows: int = 1024,
    shard_rows: int = 16384,
    block_rows: int = 16384,
) -> DataFrame:
    """Return each query's top ``k`` neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding``; a query never matches its own id. The score is the double-precision
    inner product of the original vectors, with ties broken by the smaller id. ``recall`` is the target probability of
    retrieving the k-th true neighbour. Rotations and centroids are fitted on at most ``training_rows`` vectors, but all
    rows are indexed. One cell is created per ``cell_rows`` rows, capped at one per four training rows.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null or non-finite
    value. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    Other columns are ignored, and empty input produces empty output.
    """
    vectors, queries = materialize(_select_valid_vectors(vectors)), materialize(
        _select_valid_vectors(queries)
    )
    (num_vectors, vector_dim), (_, query_dim) = (
        df.selectExpr("count(1)", "coalesce(max(size(embedding)), 1)").first()
        for df in (vectors, queries)
    )
    sample = (
        deterministic_sample(vectors, training_rows)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    sample = _to_matrix(sample, max(vector_dim, query_dim))
    centroids = train_centroids(sample, min(num_vectors // cell_rows, len(sample) // 4))
    quantizer = vectors.sparkSession.sparkContext.broadcast(
        _Quantizer(train_rotations(sample, 64 * code_words), centroids)
    )
    return _indexed(vectors, quantizer, shard_rows).search(
        queries, k, recall, block_rows
    )


def train_centroids(sample: np.ndarray, num_centroids: int) -> np.ndarray:
    """Fit at least one unit-norm centroid using spherical k-means with farthest-first initialization."""
    if num_centroids < 2:
        return np.eye(1, sample.shape[1])
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    seed_indices = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(num_centroids):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    centroids = unit_vectors[seed_indices]
    for _ in range(_KMEANS_ITERATIONS):
        # Give the previous centroid a small weight so that an empty cluster keeps its position.
        sums = 1e-3 * centroids
        np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def train_rotations(sample: np.ndarray, num_bits: int) -> np.ndarray:
    """Learn ``num_bits`` projections in orthonormal blocks, each rotated to minimize binary quantization error."""
    dimensions = sample.shape[1]
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    rng, rotations = np.random.default_rng(0), []
    for bit_offset in range(0, num_bits, dimensions):
        rotation = np.linalg.qr(
            rng.standard_normal((dimensions, min(dimensions, num_bits - bit_offset)))
        ).Q
        # The rotation is underdetermined with fewer vectors than dimensions.
        for _ in range(_ROTATION_ITERATIONS if len(sample) > dimensions else 0):
            u, _, vt = np.linalg.svd(
                unit_vectors.T @ np.sign(unit_vectors @ rotation), full_matrices=False
            )
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, value -> abs(value) < double('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, value -> value <> 0)"
    )
    return valid_df.groupBy(col("vec_id").cast("long")).agg(
        F.min("embedding").alias("embedding")
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = vectors.flatten().to_numpy()
    return matrix


def _to_arrays(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    codes = (
        flatten_binary_array(table["code"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(table), -1)
    )
    return (
        table["vec_id"].to_numpy(),
        _to_matrix(table["embedding"].combine_chunks(), dimensions),
        codes,
    )


def _compute_centroid_angles(
    batches: Iterable[pa.RecordBatch], quantizer: _Quantizer
) -> Iterator[tuple]:
    """Yield size-bounded chunks of rows with their vectors, norms and angles to every centroid."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            chunk = batch.slice(start, _ROW_BATCH_SIZE)
            vectors = _to_matrix(chunk["embedding"], len(quantizer.rotations))
            norms = np.linalg.norm(vectors, axis=1)
            yield chunk, vectors, norms, np.arccos(
                np.clip(vectors @ quantizer.centres.T / norms[:, None], -1, 1)
            )


def _assign_cells(df: DataFrame, quantizer: Broadcast) -> DataFrame:
    """Add each vector's binary ``code``, nearest ``cell``, ``angle`` to that cell's centroid and norm (``length``)."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, vectors, norms, angles in _compute_centroid_angles(
            batches, quantizer.value
        ):
            codes = np.packbits(vectors @ quantizer.value.rotations > 0, axis=1)
            code = build_binary_array(
                codes.ravel(), np.arange(len(batch) + 1) * codes.shape[1]
            ).cast(pa.binary())
            new_columns = {
                "code": code,
                "cell": angles.argmin(axis=1).astype(np.int32),
                "angle": angles.min(axis=1),
            }
            input_columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            yield pa.record_batch(input_columns | new_columns | {"length": norms})

    return df.mapInArrow(
        assign,
        f"{df.schema.toDDL()}, code binary, cell int, angle double, length double",
    )


def _indexed(vectors: DataFrame, quantizer: Broadcast, shard_rows: int) -> VectorIndex:
    """Build the index. Cells over ``shard_rows`` rows (e.g. from a heavily duplicated vector) are hash-sharded by id."""
    assigned = materialize(_assign_cells(vectors, quantizer))
    agg_exprs = (
        f"int(ceil(count(1) / {shard_rows})) AS shards",
        "max(angle) AS widest",
        "max(length) AS longest",
    )
    cells = materialize(assigned.groupBy("cell").agg(*map(expr, agg_exprs)))

    def build_shard(table: pa.Table) -> pa.Table:
        ids, matrix, codes = _to_arrays(table, len(quantizer.value.rotations))
        embeddings = (
            matrix.astype(np.float32)
            if table["embedding"].type.value_type == pa.float32()
            else matrix
        )
        packed = pa.array([Shard(ids, embeddings, MultiIndex(codes)).packed()])
        return (
            table.select(["cell", "shard"]).slice(0, 1).append_column("packed", packed)
        )

    sharded = assigned.join(cells, "cell").withColumn(
        "shard", expr("int(pmod(xxhash64(vec_id), shards))")
    )
    shards = _repartition_and_group(sharded, "cell", "shard").applyInArrow(
        build_shard, "cell int, shard int, packed binary"
    )
    return VectorIndex(quantizer, cells, materialize(shards))


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` with a fixed partition count, so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    ).groupBy(*keys)
