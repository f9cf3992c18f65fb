"""Tests for spelling suggestions and corrections. The misspellings in this file are intentional test data."""

import random
from collections import Counter

import pytest

from docloom.functions.text import query_tokens
from docloom.jobs.search.indexed import indexed_suggestions
from docloom.operators.frames import constant_rows
from docloom.search import inverted, spelling
from tests.compare import read_table_rows

TERMS_SCHEMA = "field_name string, term string, doc_count long"
TYPED_QUERIES = [
    "c",
    "Smoked HER",
    "choclate",
    "tee",
    "tee",
    "green tee",
    "crè",
    "?",
    "",
]


def edit_distance(source: str, target: str) -> int:
    previous_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        current_row = [i]
        for j, target_char in enumerate(target):
            current_row.append(
                min(
                    current_row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (source_char != target_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


def test_suggestions_match_brute_force_search_of_product_names(spark, any_source):
    names = (row["product_name"] for row in read_table_rows(any_source, "products"))
    doc_counts = Counter(term for name in names for term in set(query_tokens(name)))
    expected = []
    for query in {query for query in TYPED_QUERIES if query_tokens(query)}:
        prefix = query_tokens(query)[-1]
        distances = {
            term: 0 if term.startswith(prefix) else edit_distance(term, prefix)
            for term in doc_counts
        }
        candidates = [
            term
            for term in doc_counts
            if distances[term] <= (len(prefix) > 2) + (len(prefix) > 5)
        ]
        top_terms = sorted(
            candidates, key=lambda term: (distances[term], -doc_counts[term], term)
        )[:4]
        expected += [
            (query, rank, term, distances[term], doc_counts[term])
            for rank, term in enumerate(top_terms, 1)
        ]
    assert sorted(
        indexed_suggestions(spark, any_source, typed=TYPED_QUERIES, take=4).collect()
    ) == sorted(expected)


def test_corrections_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(0)
    doc_counts = {
        (
            rng.choice("xy"),
            "".join(rng.choices("aé𐐨", k=rng.randint(4, 6))),
        ): rng.choice([1, 1, 2, 3, 6, 9])
        for _ in range(400)
    }
    expected = []
    for (field, term), count in doc_counts.items():
        candidates = (
            (-other_count, other_term)
            for (other_field, other_term), other_count in doc_counts.items()
            if other_field == field and other_count >= 3 * count
        )
        if best := min(
            (
                candidate
                for candidate in candidates
                if edit_distance(term, candidate[1]) == 1
            ),
            default=None,
        ):
            expected.append((field, term, count, best[1], -best[0]))
    ineligible_terms = [("x", "aaa", 99), ("x", "aaa1", 99), ("x", "a" * 100_000, 1)]
    terms_df = constant_rows(
        spark,
        [*((*key, count) for key, count in doc_counts.items()), *ineligible_terms],
        TERMS_SCHEMA,
    )
    assert len(expected) > 100 and sorted(
        spelling.find_corrections(terms_df, 3).collect()
    ) == sorted(expected)
    with pytest.raises(ValueError, match="twice as common"):
        spelling.find_corrections(terms_df, 1)


def test_index_refresh_removes_corrected_misspelling_from_report_and_suggestions(
    spark, store
):
    def make_documents(final_text: str):
        return constant_rows(
            spark,
            enumerate([*["wild honey"] * 5, None, final_text]),
            "id long, name string",
        )

    def get_suggestions(*queries: str) -> list[tuple]:
        return [
            row[2:]
            for row in sorted(
                spelling.suggest_terms(store.current(), "name", queries, 5).collect()
            )
        ]

    with store.publish() as draft:
        inverted.build_index(draft, make_documents("Hony, wild hony"), "id", ["name"])
    assert spelling.find_misspellings(store.current(), ["name"], 5).collect() == [
        (6, "name", "hony", 1, "honey", 5, [1, 3])
    ]
    assert (
        get_suggestions("hony") == [("hony", 0, 1), ("honey", 1, 5)]
        and not get_suggestions()
    )

    with store.publish() as draft:
        inverted.refresh_index(draft, make_documents("Honey, wild honey"), "id")
    assert spelling.find_misspellings(store.current(), ["name"], 5).isEmpty()
    assert get_suggestions("hony") == [("honey", 1, 6)]
    with pytest.raises(LookupError, match="no field title"):
        spelling.find_misspellings(store.current(), ["title"], 5)
