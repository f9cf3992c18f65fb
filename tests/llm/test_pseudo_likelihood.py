import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docloom.llm import jobs
from docloom.llm.pseudo_likelihood import (
    score_documents,
    split_tokens,
    train_masked_model,
)
from docloom.llm.window_network import (
    NetworkShape,
    compute_gradients,
    init_weights,
    log_probabilities,
)
from tests.compare import read_table_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text

SMALL_SHAPE = NetworkShape(side=9, window=2, embedding=8, hidden=16)
EDGE_ID = SMALL_SHAPE.edge_id


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+|[^ \t-\r]", (text or "").lower())


def ids_of(model, tokens: list[str]) -> list[int]:
    return model.ids_of(
        pa.array([token.encode() for token in tokens], pa.large_binary())
    ).tolist()


def counting(seed: int) -> str:
    """Generate runs of three consecutively numbered words, so each word is predictable from a neighbour in its run."""
    rng = random.Random(seed)
    return " ".join(
        f"w{start + step}"
        for start in rng.choices(range(0, 30, 3), k=100)
        for step in range(3)
    )


CORPUS = [*EDGE_CASE_ROWS, *((seed, counting(seed)) for seed in range(300))]


@pytest.fixture(scope="module")
def model(spark):
    return train_masked_model(
        documents(spark, CORPUS), SMALL_SHAPE, epochs=3, mask_rate=0.5
    )


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    return {
        name: rng.normal(0, 0.5, initial.shape)
        for name, initial in init_weights(SMALL_SHAPE, np.ones(EDGE_ID)).items()
    }


@given(st.lists(st.text("aB3 \n,'é🧀\0", max_size=12), min_size=1, max_size=4))
def test_split_tokens_returns_words_and_single_punctuation_marks(texts):
    tokens, counts = split_tokens(pa.array(texts))
    assert [token.decode() for token in tokens.to_pylist()] == [
        token for text in texts for token in tokenize(text)
    ]
    assert counts.tolist() == [len(tokenize(text)) for text in texts]


def test_probabilities_sum_to_one(weights):
    context_ids = np.tile([EDGE_ID, 4, 0, 17], (EDGE_ID, 1))
    assert np.exp(
        log_probabilities(weights, context_ids, np.arange(EDGE_ID))
    ).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(weights):
    rng = np.random.default_rng(1)
    batch = rng.integers(EDGE_ID + 1, size=(50, 4)), rng.integers(EDGE_ID, size=50)
    for name, gradient in compute_gradients(weights, *batch).items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        forward, backward = (
            log_probabilities(weights | {name: weights[name] + delta}, *batch)
            for delta in (step, -step)
        )
        assert (backward - forward).sum() / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_held_out_text_has_lower_perplexity_than_shuffled_or_random_text(spark, model):
    text = counting(1000)
    shuffled = " ".join(random.Random(0).sample(text.split(), 300))
    scored_df = score_documents(
        documents(spark, enumerate([text, shuffled, make_random_text(0, 300)])), model
    )
    held_out_ppl, shuffled_ppl, random_ppl = (
        row.pseudo_perplexity for row in sorted(scored_df.collect())
    )
    assert held_out_ppl < 2 and min(shuffled_ppl, random_ppl) > 100


def test_prediction_uses_left_and_right_context(model):
    ids, positions, _ = model.encode(pa.array([counting(1001)]))
    probabilities = np.exp(
        log_probabilities(model.weights, *next(model.examples(ids, positions)))
    )
    # The first word of a run is predictable only from its right context, and the last only from its left context.
    assert probabilities[0::3].mean() > 0.5 and probabilities[2::3].mean() > 0.5


def test_scores_match_per_token_reference_for_edge_case_and_long_texts(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, " ".join(map(counting, range(10))))]
    token_counts = Counter(token for _, text in CORPUS for token in tokenize(text))
    weights = model.weights
    id_counts = Counter(
        token_id for _, text in CORPUS for token_id in ids_of(model, tokenize(text))
    )

    def log_softmax(logits: np.ndarray, target: int) -> float:
        return logits[target] - math.log(sum(map(math.exp, logits)))

    def reference_log_likelihood(text: str | None) -> float:
        ids = [EDGE_ID, EDGE_ID, *ids_of(model, tokenize(text)), EDGE_ID, EDGE_ID]
        total = 0.0
        for i, token in enumerate(tokenize(text), 2):
            inputs = np.concatenate(
                [weights["embeddings"][ids[i + offset]] for offset in (-2, -1, 1, 2)]
            )
            hidden, (row, column) = np.tanh(inputs @ weights["to_hidden"]), divmod(
                ids[i], SMALL_SHAPE.side
            )
            total += log_softmax(hidden @ weights["to_rows"] + weights["row_bias"], row)
            gated = hidden * weights["gates"][row]
            total += log_softmax(
                gated @ weights["to_columns"] + weights["column_bias"][row], column
            )
            total += (
                math.log(token_counts.get(token, 1) / (id_counts[ids[i]] + 1))
                if ids[i] >= len(model.vocabulary)
                else 0
            )
        return total

    actual = score_documents(documents(spark, rows), model).collect()
    assert Counter(row[:2] for row in actual) == Counter(
        (doc_id, len(tokenize(text))) for doc_id, text in rows
    )
    expected = {
        (doc_id, len(tokenize(text))): reference_log_likelihood(text)
        for doc_id, text in rows
    }
    assert {row[:2]: row.pseudo_log_likelihood for row in actual} == pytest.approx(
        expected, rel=1e-3
    )
    assert all((row.pseudo_perplexity is None) == (row.n_tokens == 0) for row in actual)


def test_tokens_in_same_class_are_scored_by_frequency(spark, model):
    # Synthetic words. Those in ``common`` fill the vocabulary, leaving only the shared class IDs for the rest.
    common = [f"w{i}" for i in range(EDGE_ID // 2)]
    candidates = [f"x{i}" for i in range(1000)]
    unseen, *seen = [
        word
        for word, token_id in zip(candidates, ids_of(model, candidates))
        if token_id == EDGE_ID - 1
    ][:4]
    token_counts = dict(zip(seen, (90, 3, 1), strict=True))
    corpus = [
        " ".join(common * 100),
        *(f"{word} " * count for word, count in token_counts.items()),
    ]
    trained = train_masked_model(documents(spark, enumerate(corpus)), SMALL_SHAPE)
    assert {token.decode() for token in trained.vocabulary.to_pylist()} == set(common)

    rows = list(enumerate(f"w1 {word} w2 {word}" for word in [unseen, *token_counts]))
    actual = sorted(score_documents(documents(spark, rows * 2), trained).collect())
    unseen_score, *seen_scores = (row.pseudo_log_likelihood for row in actual[::2])
    assert [row.doc_id for row in actual] == [0, 0, 1, 1, 2, 2, 3, 3]
    assert np.subtract(seen_scores, unseen_score) == pytest.approx(
        2 * np.log(list(token_counts.values())), abs=1e-4
    )


def test_context_distinguishes_out_of_vocabulary_tokens(spark):
    filler = [(500 + i, f"f{i} " * 3500) for i in range(EDGE_ID // 2)]
    trained = train_masked_model(
        documents(spark, CORPUS + filler), SMALL_SHAPE, epochs=2, steps=2, mask_rate=0.5
    )
    assert not any(token.startswith(b"w") for token in trained.vocabulary.to_pylist())
    text = counting(1000)
    texts = [text, " ".join(random.Random(0).sample(text.split(), 300))]
    held_out, shuffled = sorted(
        score_documents(documents(spark, enumerate(texts)), trained).collect()
    )
    assert 10 * held_out.pseudo_perplexity < shuffled.pseudo_perplexity


def test_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr("docloom.llm.pseudo_likelihood._TOKENS_FOR_ONE", 4000)
    first, *others = (
        train_masked_model(
            documents(spark, CORPUS).repartition(n), SMALL_SHAPE, steps=2
        )
        for n in (1, 4, 32)
    )
    assert all(
        np.allclose(other.weights[name], values)
        for other in others
        for name, values in first.weights.items()
    )


def test_model_trained_on_empty_corpus_can_score_documents(spark):
    untrained = train_masked_model(documents(spark, []), SMALL_SHAPE)
    assert score_documents(documents(spark, []), untrained).collect() == []
    assert math.isfinite(
        score_documents(documents(spark, [(1, "new")]), untrained)
        .first()
        .pseudo_perplexity
    )


def test_job_scores_every_token_in_sample_data(spark, sample_source):
    actual = jobs.likelihood_scores(spark, sample_source).collect()
    expected = {
        row["doc_id"]: len(tokenize(row["text"]))
        for row in read_table_rows(sample_source, "documents")
    }
    assert {row.doc_id: row.n_tokens for row in actual} == expected
    assert all(
        -math.inf < row.pseudo_log_likelihood < 0 for row in actual if row.n_tokens
    )
