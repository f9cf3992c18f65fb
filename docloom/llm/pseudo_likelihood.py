"""Document scoring by masked pseudo-likelihood: how well each token is predicted from its left and right context.

The vocabulary is built and the network is trained on the full corpus. A document's hash determines its synchronous
training step, its worker and its order within that worker. All workers in a step start from the same weights, and their
results are averaged by tree aggregation. The model therefore depends only on the corpus, not on its file layout.

Half of the network's ids are reserved for the most frequent tokens. All other tokens are hashed into the remaining ids.
Each hash bucket has its own embedding and prediction, and a token's probability within its bucket is its relative
frequency. The token counts grow with the corpus, so they stay in a DataFrame and are joined in.
"""

import math
from collections.abc import Iterable, Iterator
from copy import deepcopy
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from docloom.llm.batches import (
    build_binary_array,
    flatten_binary_array,
    concat_ranges,
    slice_text_batches,
)
from docloom.llm.corpus import select_texts
from docloom.llm.window_network import (
    NetworkShape,
    Weights,
    compute_gradients,
    init_weights,
    log_probabilities,
)
from docloom.sources.scratch import materialize, working_tables

_TOKENS_PER_STEP = 1024
_BYTE_WEIGHTS = np.random.default_rng(0).integers(2**64, size=64, dtype=np.uint64)

# Tokens per step for a single worker. Workers scale with the square root: 4x the tokens use 2 workers with 2x each.
_TOKENS_FOR_ONE = 2**16

# Logarithms are converted to fixed-point integers before Spark sums them, so the result is independent of row order.
_LOG_SCALE = 2**24


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model with hash buckets for out-of-vocabulary (OOV) tokens.

    ``vocabulary`` holds the tokens with a dedicated id, starting at 0, and ``id_uses`` holds the frequency of every id.
    ``token_counts`` has the frequency (``uses``) of every ``token`` in the corpus. It is omitted when the model is sent
    to executors.
    """

    shape: NetworkShape
    vocabulary: pa.Array
    id_uses: np.ndarray
    weights: dict[str, np.ndarray]
    token_counts: DataFrame | None = None

    def ids_of(self, tokens: pa.Array) -> np.ndarray:
        """Return each token's vocabulary id, or its hash bucket id if it is out of vocabulary."""
        ids = (
            pc.index_in(tokens, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        if (is_oov := ids < 0).any():
            data, offsets = flatten_binary_array(tokens.filter(is_oov))
            byte_positions = concat_ranges(
                np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
            )
            hashes = np.add.reduceat(
                _BYTE_WEIGHTS.take(byte_positions & 63) * data, offsets[:-1]
            ) >> np.uint64(32)
            ids[is_oov] = len(self.vocabulary) + hashes % np.uint64(
                self.shape.edge_id - len(self.vocabulary)
            )
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated ids with padding around each text, plus each token's position and text index."""
        return self.encode_tokens(*split_tokens(texts))

    def encode_tokens(
        self, tokens: pa.Array, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Like :meth:`encode`, but for texts that are already tokenized."""
        text_indices = np.repeat(np.arange(len(counts)), counts)
        positions = np.arange(len(tokens)) + (text_indices + 1) * self.shape.window
        ids = np.full(
            len(tokens) + (len(counts) + 1) * self.shape.window, self.shape.edge_id
        )
        ids[positions] = self.ids_of(tokens)
        return ids, positions, text_indices

    def examples(
        self, ids: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield mini-batches of context ids and target ids for the tokens at ``positions``."""
        offsets = np.delete(
            np.arange(-self.shape.window, self.shape.window + 1), self.shape.window
        )
        for start in range(0, len(positions), _TOKENS_PER_STEP):
            batch_positions = positions[start : start + _TOKENS_PER_STEP]
            yield ids.take(batch_positions[:, None] + offsets), ids.take(
                batch_positions
            )


def split_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize into lowercase words and single ASCII punctuation marks. Return the tokens and the count per text."""
    data, offsets = flatten_binary_array(pc.utf8_lower(texts))
    is_word_byte = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
    is_non_whitespace = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_non_whitespace & ~continues_word[:-1])
    stops = np.flatnonzero(is_non_whitespace & ~continues_word[1:]) + 1
    # Segments alternate between tokens and the gaps that follow them.
    segments = build_binary_array(
        data, np.append(np.column_stack([starts, stops]), len(data))
    )
    return segments.take(np.arange(0, len(segments), 2)), np.diff(
        np.searchsorted(starts, offsets)
    )


def train_masked_model(
    documents: DataFrame,
    shape: NetworkShape = NetworkShape(),
    *,
    epochs: int = 1,
    steps: int = 4,
    mask_rate: float = 0.2,
    learning_rate: float = 0.1,
) -> MaskedModel:
    """Train on all documents. Each epoch runs ``steps`` steps and predicts a ``mask_rate`` fraction of the tokens.

    Training is deterministic: the same rows produce the same model regardless of partitioning or task retries.
    """
    texts = select_texts(documents)
    token_counts = materialize(_count_tokens(texts.select("text")))
    model = _init_model(token_counts, shape)
    squared_grads = {
        name: np.ones_like(values) for name, values in model.weights.items()
    }
    num_workers = max(
        math.isqrt(int(model.id_uses.sum()) // steps // _TOKENS_FOR_ONE), 1
    )
    for global_step in range(epochs * steps):
        hashed = texts.withColumn(
            "draw", xxhash64(lit(global_step // steps), "doc_id", "text")
        )
        batch = hashed.filter(f"pmod(draw, {steps}) = {global_step % steps}")
        partitioned = batch.repartitionById(
            num_workers, expr(f"int(pmod(draw >> 16, {num_workers}))")
        )
        ordered = partitioned.sortWithinPartitions("draw").select("text")
        model, squared_grads = _train_step(
            model, squared_grads, ordered, mask_rate, learning_rate, seed=global_step
        )
    return replace(model, token_counts=token_counts)


def score_documents(documents: DataFrame, model: MaskedModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` for each input row.

    The log-likelihood is summed over all tokens of the full text. Perplexity is per token, and lower values mean the
    text is more similar to the corpus. Null or blank texts have no tokens, a log-likelihood of 0 and a null perplexity.
    Rows are scored independently, regardless of id. Other columns are ignored, and empty input produces empty output.
    Tokens not seen in the corpus are given a count of one.
    """
    # Tokens with a count of one can be skipped: ln(1) = 0, the same contribution as a token with no match in the join.
    log_counts = model.token_counts.filter("uses > 1").selectExpr(
        "token", f"bigint(ln(uses) * {_LOG_SCALE}) AS log_uses"
    )
    with working_tables(documents.sparkSession) as checkpoint:
        scored = _score_with_network(
            select_texts(documents), replace(model, token_counts=None)
        )
        scored = checkpoint(scored.withColumn("row", monotonically_increasing_id()))
        oov_corrections = (
            scored.select("row", explode("rare_tokens").alias("token"))
            .join(log_counts.hint("shuffle_hash"), "token")
            .groupBy("row")
            .agg(F.sum("log_uses").alias("log_uses"))
        )
        corrected = scored.join(oov_corrections, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            f"likelihood + coalesce(log_uses, 0) / {_LOG_SCALE} AS pseudo_log_likelihood",
        )
        perplexity = expr("exp(try_divide(-pseudo_log_likelihood, n_tokens))")
        return materialize(corrected.withColumn("pseudo_perplexity", perplexity))


def _score_with_network(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Return each text's OOV tokens (``rare_tokens``) and its log ``likelihood`` assuming each has a count of one."""

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            tokens, counts = split_tokens(batch["text"])
            ids, positions, text_indices = model.encode_tokens(tokens, counts)
            is_oov = ids[positions] >= len(model.vocabulary)
            id_log_probs = [
                log_probabilities(model.weights, *minibatch)
                for minibatch in model.examples(ids, positions)
            ]
            token_log_probs = (
                np.concatenate([[], *id_log_probs])
                - np.log(model.id_uses).take(ids[positions]) * is_oov
            )
            oov_offsets = np.searchsorted(
                text_indices[is_oov], np.arange(len(batch) + 1)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": counts,
                    "likelihood": np.bincount(
                        text_indices, token_log_probs, len(batch)
                    ).astype(float),
                    "rare_tokens": pa.ListArray.from_arrays(
                        oov_offsets, tokens.filter(is_oov).cast(pa.binary())
                    ),
                }
            )

    return texts.mapInArrow(
        score_batches,
        "doc_id long, n_tokens long, likelihood double, rare_tokens array<binary>",
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 2**22):
            tokens, counts = split_tokens(batch["text"])[0].value_counts().flatten()
            yield pa.record_batch({"token": tokens.cast(pa.binary()), "uses": counts})

    return (
        texts.mapInArrow(count_per_batch, "token binary, uses long")
        .groupBy("token")
        .agg(F.sum("uses").alias("uses"))
    )


def _init_model(token_counts: DataFrame, shape: NetworkShape) -> MaskedModel:
    top_tokens = (
        token_counts.orderBy(desc("uses"), "token").limit(shape.edge_id // 2).toArrow()
    )
    base_model = MaskedModel(
        shape,
        top_tokens["token"].combine_chunks().cast(pa.large_binary()),
        np.zeros(0),
        {},
    )

    def map_to_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = base_model.ids_of(batch["token"].cast(pa.large_binary()))
            yield pa.record_batch({"id": ids, "uses": batch["uses"]})

    totals = (
        token_counts.mapInArrow(map_to_ids, "id long, uses long")
        .groupBy("id")
        .agg(F.sum("uses"))
        .toArrow()
    )
    # Add-one smoothing of the hash buckets reserves probability mass for unseen tokens.
    id_counts = (np.arange(shape.edge_id) >= len(top_tokens)).astype(np.int64)
    id_counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return replace(
        base_model, id_uses=id_counts, weights=init_weights(shape, id_counts)
    )


def _train_step(
    model: MaskedModel,
    prev_squared_grads: Weights,
    texts: DataFrame,
    mask_rate: float,
    learning_rate: float,
    seed: int,
) -> tuple[MaskedModel, Weights]:
    """Run Adagrad on each partition, then average the weights and squared gradients, weighted by example count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        num_examples = 0
        weights, squared_grads = deepcopy((model.weights, prev_squared_grads))
        for batch in slice_text_batches(batches, 2**20):
            ids, positions, _ = model.encode(batch["text"])
            masked_positions = rng.permutation(
                positions[rng.random(len(positions)) < mask_rate]
            )
            num_examples += len(masked_positions)
            for minibatch in model.examples(ids, masked_positions):
                for name, gradient in compute_gradients(weights, *minibatch).items():
                    squared_grads[name] += gradient**2
                    gradient *= learning_rate
                    gradient /= np.sqrt(squared_grads[name])
                    weights[name] -= gradient
        if num_examples:
            sums = num_examples * np.concatenate(
                [[1.0], *weights.values(), *squared_grads.values()], axis=None
            )
            yield pa.record_batch({"sums": [sums.tobytes()]})

    partition_sums = texts.mapInArrow(train_partition, "sums binary").rdd.map(
        lambda row: np.frombuffer(row.sums)
    )
    sums = partition_sums.treeAggregate(np.zeros(1), np.add, np.add, depth=3)
    if not sums[0]:
        return model, prev_squared_grads

    def unflatten(means: np.ndarray) -> Weights:
        parts = np.split(
            means, np.cumsum([values.size for values in model.weights.values()])[:-1]
        )
        pairs = zip(model.weights.items(), parts, strict=True)
        return {
            name: part.reshape(template.shape).astype(template.dtype)
            for (name, template), part in pairs
        }

    weights, squared_grads = map(unflatten, np.split(sums[1:] / sums[0], 2))
    return replace(model, weights=weights), squared_grads
