"""Language identification using multinomial naive Bayes over hashed character n-grams.

The posterior only ranks the languages seen in training. To detect text in an unknown language, the likelihood of its
highest-order n-grams is compared with that of the predicted language's training text.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from docloom.llm.batches import slice_text_batches

UNDETERMINED = "und"

_HASH_MULTIPLIER = 0x9E3779B1

# Tolerance in standard errors, so that short texts are not rejected because of sampling noise.
_UNCERTAINTY_FACTOR = 3


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``longest`` into ``2 ** bits`` buckets.

    Hashing is case-insensitive and treats every non-letter ASCII character as a word boundary. N-grams made up only
    of boundaries map to bucket 0, which does not affect scores.
    """

    longest: int
    bits: int

    def sparse_rows(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse matrix per n-gram length, as concatenated bucket indices and each text's start offset."""
        padding = " " * self.longest
        padded = [text + padding for text in pc.utf8_lower(texts).to_pylist()]
        offsets = np.cumsum([0, *map(len, padded[:-1])])
        codepoints = np.frombuffer(
            "".join([padding, *padded]).encode("utf-32-le"), np.uint32
        )
        codepoints = codepoints * (
            (codepoints - np.uint32(ord("a")) < 26) | (codepoints > 127)
        )
        hashes = np.zeros(len(codepoints) - self.longest, np.uint32)
        for lag in range(self.longest):
            hashes = (
                hashes + codepoints[self.longest - lag : len(codepoints) - lag]
            ) * np.uint32(_HASH_MULTIPLIER)
            yield (hashes >> np.uint32(32 - self.bits)).astype(np.intp), offsets


class Calibration(NamedTuple):
    """Per-language log-probability statistics for the highest-order n-grams.

    ``own`` and ``spread`` are the leave-one-out mean and standard deviation on the training text. ``foreign`` is the
    mean over all buckets, the baseline for unrelated text. ``unseen`` is the log-probability of an empty bucket.
    """

    own: np.ndarray
    spread: np.ndarray
    foreign: np.ndarray
    unseen: np.ndarray


class _Predictions(NamedTuple):
    language: np.ndarray
    score: np.ndarray
    fit: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher
    calibration: Calibration

    def prediction(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a struct of ``lang_pred``, the most likely language of the whole text, and ``score``, its probability.

        Null text and text without letters get ``und`` with score 0, as does all text if the model had no training data.
        Ties go to the first language by name. No other column is read.
        """
        labels = pa.array([*self.languages, UNDETERMINED])

        def to_struct(predictions: _Predictions) -> pa.Array:
            fields = [labels.take(predictions.language), pa.array(predictions.score)]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        return self._judged(spark, text, to_struct, "lang_pred string, score double")

    def accepts(
        self, spark: SparkSession, text: Column | str, min_score: float, min_fit: float
    ) -> Column:
        """Return whether the text has a predicted language that meets both ``min_score`` and ``min_fit``.

        Fit is about 1 for text that resembles the training data and about 0 for unrelated text.
        """
        num_languages = len(self.languages)

        def is_accepted(preds: _Predictions) -> pa.Array:
            return pa.array(
                (preds.language < num_languages)
                & (preds.score >= min_score)
                & (preds.fit >= min_fit)
            )

        return self._judged(spark, text, is_accepted, "boolean")

    def _judged(
        self,
        spark: SparkSession,
        text: Column | str,
        postprocess: Callable[[_Predictions], pa.Array],
        return_type: str,
    ) -> Column:
        log_priors = self.log_priors
        hasher = self.hasher
        calibration = self.calibration
        log_probs_bc = spark.sparkContext.broadcast(self.log_probabilities)

        def predict(texts: pa.Array) -> pa.Array:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            scored = [
                _predict_languages(
                    batch["text"], hasher, log_priors, log_probs_bc.value, calibration
                )
                for batch in slices
            ]
            return postprocess(
                _Predictions(*map(np.concatenate, zip(*scored, strict=True)))
            )

        return arrow_udf(predict, return_type)(coalesce(text, lit("")))


def train_language_model(
    labelled: DataFrame,
    *,
    longest_ngram: int = 4,
    hash_bits: int = 16,
    smoothing: float = 0.1,
    max_bytes: int = 2**30,
) -> LanguageModel:
    """Train a model on the n-gram counts of all rows with non-null ``text`` and ``lang``, including duplicate rows.

    Counts are pre-aggregated within each task, so no text is shuffled. The model takes 8 bytes per language for each of
    ``2 ** hash_bits`` buckets. Because it is broadcast, exceeding ``max_bytes`` raises ``ValueError``; the bucket count
    is never reduced to fit. Other columns are ignored, and input without labelled rows produces an empty model.
    """
    training_df = labelled.select("text", "lang").dropna()
    max_languages = min(max_bytes >> hash_bits + 3, 2**30)
    docs_per_language = dict(
        labelled.select("lang")
        .dropna()
        .groupBy("lang")
        .count()
        .limit(max_languages + 1)
        .collect()
    )
    if len(docs_per_language) > max_languages:
        raise ValueError(
            f"there are more than {max_languages} languages: raise max_bytes, or lower hash_bits"
        )
    languages = sorted(docs_per_language)
    language_ids = {language: index for index, language in enumerate(languages)}
    hasher = NgramHasher(longest_ngram, hash_bits)

    schema = "language long, bucket long, count long, of_longest long"
    grouped = training_df.mapInArrow(
        lambda batches: _count_ngrams(batches, hasher, language_ids), schema
    ).groupBy("language", "bucket")
    language, bucket, *sums = (
        column.to_numpy()
        for column in grouped.sum("count", "of_longest").toArrow().columns
    )
    counts, longest_counts = np.zeros((2, len(languages), 2**hasher.bits))
    counts[language, bucket], longest_counts[language, bucket] = sums
    counts += smoothing
    log_probabilities = np.log(counts / counts[:, 1:].sum(axis=1, keepdims=True))
    # Ignore n-grams unseen in every language, which would otherwise favour the language with the least training text.
    log_probabilities[
        :, np.setdiff1d(np.arange(2**hasher.bits), bucket[bucket > 0])
    ] = 0
    doc_counts = np.array([docs_per_language[name] for name in languages])
    calibration = _compute_calibration(counts[:, 1:], longest_counts[:, 1:], smoothing)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
        hasher,
        calibration,
    )


def filter_by_language_confidence(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.6,
    min_fit: float = 0.5,
) -> DataFrame:
    """Keep rows whose text matches a known language on both posterior score and fit. All columns pass through."""
    return documents.filter(
        model.accepts(documents.sparkSession, "text", min_score, min_fit)
    )


def _compute_calibration(
    counts: np.ndarray, longest_counts: np.ndarray, smoothing: float
) -> Calibration:
    totals = counts.sum(axis=1, keepdims=True)
    weights = longest_counts / np.maximum(longest_counts.sum(axis=1, keepdims=True), 1)
    leave_one_out = np.log(np.maximum(counts - 1, smoothing) / totals)
    mean = (weights * leave_one_out).sum(axis=1)
    std = np.sqrt((weights * (leave_one_out - mean[:, None]) ** 2).sum(axis=1))
    # A language with little training data scores close to chance. Enforce a margin so its own texts are not rejected.
    baseline = np.minimum(np.log(counts / totals).mean(axis=1), mean - 2)
    return Calibration(mean, std, baseline, np.log(smoothing / totals[:, 0]))


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], hasher: NgramHasher, language_ids: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros((2, 2**hasher.bits), np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            language_counts = totals[language_ids[language.as_py()]]
            for batch_slice in slice_text_batches(
                [batch.filter(pc.equal(batch["lang"], language))]
            ):
                for length, (buckets, _) in enumerate(
                    hasher.sparse_rows(batch_slice["text"]), 1
                ):
                    language_counts[length // hasher.longest] += np.bincount(
                        buckets, minlength=2**hasher.bits
                    )
    for language_id, (shorter_counts, longest_counts) in totals.items():
        nonzero = np.flatnonzero(shorter_counts + longest_counts)
        counts = {
            "count": shorter_counts[nonzero] + longest_counts[nonzero],
            "of_longest": longest_counts[nonzero],
        }
        yield pa.record_batch(
            {"language": np.full(len(nonzero), language_id), "bucket": nonzero} | counts
        )


def _predict_languages(
    texts: pa.Array,
    hasher: NgramHasher,
    log_priors: np.ndarray,
    log_probabilities: np.ndarray,
    calibration: Calibration,
) -> _Predictions:
    """Return each text's language index, score and fit. An index of ``len(log_priors)`` means undetermined."""
    if not len(log_priors):
        return _Predictions(np.zeros(len(texts), np.int64), *np.zeros((2, len(texts))))
    total_loglik = np.zeros((len(log_priors), len(texts)))
    for buckets, offsets in hasher.sparse_rows(texts):
        ngram_loglik = np.array(
            [
                np.add.reduceat(log_probs.take(buckets), offsets)
                for log_probs in log_probabilities
            ]
        )
        total_loglik += ngram_loglik
    # Each character is counted once per n-gram length, so average over the lengths to avoid overcounting.
    log_joint = total_loglik / hasher.longest + log_priors[:, None]
    best = log_joint.argmax(axis=0)
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)

    mean, std, baseline, unseen_log_prob = (stat[best] for stat in calibration)
    num_ngrams, num_known = (
        np.add.reduceat(mask, offsets)
        for mask in (buckets > 0, log_probabilities[0].take(buckets) < 0)
    )
    adjusted_loglik = (
        ngram_loglik[best, np.arange(len(texts))]
        + (num_ngrams - num_known) * unseen_log_prob
        + _UNCERTAINTY_FACTOR * std * np.sqrt(num_ngrams)
    )
    fit = (adjusted_loglik / np.maximum(num_ngrams, 1) - baseline) / (mean - baseline)
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return _Predictions(
        np.where(has_letter, best, len(log_priors)), posterior * has_letter, fit
    )
