import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from docloom.llm import jobs
from docloom.llm.corpus import load
from docloom.llm.language_id import (
    NgramHasher,
    filter_by_language_confidence,
    train_language_model,
)
from tests.compare import read_table_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "gr": "αβγδεζηθ"}
ROWS = [
    *(
        (seed, make_random_text(seed, 100, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ),
    *((*row, None) for row in EDGE_CASE_ROWS),
    (None, None, "aa"),
    (1, "", "bb"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, ROWS, SCHEMA))


def predict_languages(spark, model, texts: list) -> list[tuple]:
    rows = (
        documents(spark, enumerate(texts))
        .select("doc_id", model.prediction(spark, "text"))
        .collect()
    )
    return [tuple(prediction) for _, prediction in sorted(rows)]


def test_equal_ngrams_share_a_bucket_and_do_not_span_texts():
    single, batched = (
        list(NgramHasher(3, 16).sparse_rows(pa.array(texts)))
        for texts in (["abab"], ["xy", "ABAB"])
    )
    for (expected_buckets, _), (buckets, offsets) in zip(single, batched, strict=True):
        assert buckets[offsets[1] :].tolist() == expected_buckets.tolist()
    bigrams = single[1][0].tolist()
    assert (
        bigrams[1] == bigrams[3]
        and len(set(bigrams[:5])) == 4
        and bigrams[5:] == [0, 0]
    )


def test_model_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = train_language_model(
        documents(spark, ROWS[::-1], SCHEMA).repartition(5)
    )
    assert retrained.languages == list(ALPHABETS) and np.array_equal(
        retrained.log_probabilities, model.log_probabilities
    )


def test_prediction_uses_full_text_and_is_case_insensitive(spark, model):
    mixed_text = f"{make_random_text(98, 2000, ALPHABETS['aa'])} {make_random_text(97, 80_000, ALPHABETS['bb'])}"
    texts = [
        *(make_random_text(99, 10, letters).upper() for letters in ALPHABETS.values()),
        mixed_text,
    ]
    assert predict_languages(spark, model, texts) == [
        (lang, pytest.approx(1, abs=0.01)) for lang in [*ALPHABETS, "bb"]
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        predict_languages(spark, model, [None, "", " \n", "12 + 3", "🧀…"])
        == [("und", 0.0)] * 5
    )


def test_tie_resolves_to_first_language_and_fails_confidence_filter(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same", "zz"), (2, "same", "yy")], SCHEMA)
    )
    assert predict_languages(spark, tied_model, ["same"]) == [("yy", 0.5)]
    assert filter_by_language_confidence(
        documents(spark, [(1, "same")]), tied_model
    ).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark):
    untrained = train_language_model(documents(spark, [], SCHEMA))
    assert (
        predict_languages(spark, untrained, ["words"]) == [("und", 0.0)]
        and predict_languages(spark, untrained, []) == []
    )


def test_many_languages_keep_bucket_count_and_enforce_max_bytes(spark):
    labelled_df = documents(
        spark, [(i, make_random_text(i, 3), f"l{i}") for i in range(130)], SCHEMA
    )
    assert train_language_model(labelled_df).log_probabilities.shape == (130, 2**16)
    with pytest.raises(ValueError, match="raise max_bytes"):
        train_language_model(labelled_df, max_bytes=2**26)


def test_predictions_match_reference_naive_bayes(spark, model):
    def hash_ngrams(text: str) -> list[int]:
        code_points = (
            [0] * 4
            + [
                ord(char) if "a" <= char <= "z" or char > "\x7f" else 0
                for char in text.lower()
            ]
            + [0] * 4
        )
        buckets = []
        for end in range(4, len(code_points)):
            hash_value = 0
            for code_point in reversed(code_points[end - 3 : end + 1]):
                hash_value = (hash_value + code_point) * 0x9E3779B1 % 2**32
                buckets.append(hash_value >> 16)
        return list(filter(None, buckets))

    counts = {
        lang: Counter(
            b
            for _, text, label in ROWS
            if label == lang
            for b in hash_ngrams(text or "")
        )
        for lang in ALPHABETS
    }
    doc_counts = Counter(lang for *_, lang in ROWS)
    seen_buckets = set().union(*counts.values())

    def predict_reference(text: str) -> tuple:
        known_buckets = [
            bucket for bucket in hash_ngrams(text) if bucket in seen_buckets
        ]
        weights = {
            lang: doc_counts[lang]
            * math.prod(
                ((lang_counts[b] + 0.1) / (lang_counts.total() + 6553.5)) ** 0.25
                for b in known_buckets
            )
            for lang, lang_counts in counts.items()
        }
        return max(weights, key=weights.get), pytest.approx(
            max(weights.values()) / sum(weights.values())
        )

    texts = [
        *(make_random_text(seed, 1 + seed % 3, "efghefghefghdi") for seed in range(30)),
        "Ef, zz β!",
    ]
    assert predict_languages(spark, model, texts) == list(map(predict_reference, texts))


def test_filter_drops_unseen_languages_and_gibberish_but_keeps_corpus(
    spark, larger_source
):
    # Synthetic sentences in Russian, Chinese, Arabic and Finnish, plus random letters.
    out_of_distribution_texts = [
        "Вчера вечером мы долго гуляли по старому городу и разговаривали о книгах, которые прочитали летом.",
        "昨天晚上我们在老城区散步了很久，一边走一边谈论夏天读过的那些书，后来又去河边的小店喝了茶。",
        "مشينا مساء أمس طويلا في المدينة القديمة وتحدثنا عن الكتب التي قرأناها في الصيف الماضي.",
        "Eilen illalla kävelimme pitkään vanhassa kaupungissa ja puhuimme kirjoista, jotka olimme lukeneet kesällä.",
        make_random_text(0, 30),
    ]
    corpus_df = load(spark, larger_source, "documents")
    corpus_model = train_language_model(corpus_df)
    assert (
        filter_by_language_confidence(
            documents(spark, enumerate(out_of_distribution_texts)), corpus_model
        ).collect()
        == []
    )
    assert (
        filter_by_language_confidence(corpus_df, corpus_model).count()
        >= 0.99 * corpus_df.count()
    )


def test_job_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    documents(spark, ROWS, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    predictions = jobs.language_id(spark, str(tmp_path)).collect()
    assert Counter(row.doc_id for row in predictions) == Counter(row[0] for row in ROWS)
    assert {row[2:] for row in predictions if row.doc_id in (900, 901, 902)} == {
        ("und", 0)
    }


def test_filter_keeps_high_confidence_rows_unchanged(spark, model):
    confident_rows = [(1, make_random_text(1, 9, ALPHABETS["aa"]))] * 2 + [
        (None, make_random_text(2, 9, ALPHABETS["gr"]))
    ]
    filtered_df = filter_by_language_confidence(
        documents(spark, [*confident_rows, (2, None), (3, "404")]), model
    )
    assert Counter(filtered_df.collect()) == Counter(
        documents(spark, confident_rows).collect()
    )


def test_job_accuracy_on_held_out_set(spark, larger_source):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(larger_source, "documents")
    }
    predictions = jobs.language_id(spark, larger_source).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )
    assert all(0 <= row.score <= 1 for row in predictions)
