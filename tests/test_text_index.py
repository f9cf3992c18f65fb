"""Tests that inverted index searches match a full scan while reading only a small part of the index."""

from pathlib import Path

import pytest

from docloom.domain.tables import load
from docloom.functions.text import tokens
from docloom.jobs import load_equivalent_sql
from docloom.jobs.search.indexed import (
    TEXT_FIELDS,
    indexed_text_search,
    text_index_maintenance,
)
from docloom.operators.frames import constant_rows
from docloom.search import fulltext, inverted, scoring
from docloom.search.multi_search import multi_search
from docloom.sources.store import Draft
from tests.compare import assert_same_rows, query_duckdb

# Each case is (indexed search, equivalent full-scan search, query text, options passed to both).
SEARCH_CASES = [
    (inverted.match, fulltext.match, "Smoked CRÈME nothing", {}),
    (
        inverted.match,
        fulltext.match,
        "sea salt sea olive tea",
        {"minimum_should_match": "75%"},
    ),
    (
        inverted.match,
        fulltext.match,
        "tee sea chese",
        {"minimum_should_match": "100%", "edits": "auto"},
    ),
    (inverted.match, fulltext.match, "--", {}),
    (inverted.match, fulltext.match, "--", {"zero_terms": "all"}),
    (inverted.phrase, fulltext.phrase, "sea food sea", {}),
    (inverted.phrase, fulltext.phrase, "with, with", {}),
    (inverted.phrase, fulltext.phrase, "", {}),
    (inverted.prefix, fulltext.token_prefix, "CH", {}),
    (inverted.wildcard, fulltext.token_wildcard, "?r*e", {}),
    (inverted.fuzzy, fulltext.fuzzy, "chees", {"edits": 2}),
    (inverted.fuzzy, fulltext.fuzzy, "BR", {}),
]


def test_indexed_search_matches_full_scan_for_all_query_types(spark, odd_source, store):
    products_df = load(spark, odd_source, "products")
    inverted.build_index(draft := store.begin(), products_df, "product_id", TEXT_FIELDS)
    cases = {
        f"{i} {field}": (field, *case)
        for i, case in enumerate(SEARCH_CASES)
        for field in TEXT_FIELDS
    }
    index_queries = {
        name: search(field, text, **options)
        for name, (field, search, _, text, options) in cases.items()
    }
    scan_queries = {
        name: scan(tokens(field), text, **options)
        for name, (field, _, scan, text, options) in cases.items()
    }
    expected_df = multi_search(products_df, "query_name", scan_queries).selectExpr(
        "query_name", "product_id AS doc_id"
    )
    assert_same_rows(
        inverted.search_index(draft, index_queries).select(*expected_df.columns),
        expected_df,
    )
    with pytest.raises(LookupError, match="no field notes"):
        inverted.search_index(draft, {"other": inverted.match("notes", "tea")})


def test_search_skips_most_postings_of_unrelated_terms(
    spark, larger_source, store, rows_scanned
):
    with store.publish() as draft:
        inverted.build_index(
            draft, load(spark, larger_source, "products"), "product_id", TEXT_FIELDS
        )
    disabled_queries = dict.fromkeys(("prefix", "wildcard", "fuzzy"), ())
    hits_df = indexed_text_search(
        spark,
        "no source",
        store.root.location,
        match=["honey"],
        phrase=["sea salt"],
        **disabled_queries,
    )
    postings_df = store.read("postings")
    match_count = postings_df.filter("term IN ('honey', 'sea', 'salt')").count()
    assert (
        0
        < match_count
        <= rows_scanned(hits_df.collect, store.root.location)
        <= match_count + 3 * 2 * 128
        < postings_df.count() / 8
    )


def test_incremental_refresh_matches_rebuild_and_writes_only_changes(spark, store):
    def make_texts_df(texts_by_id: dict[int, str | None]):
        return constant_rows(spark, texts_by_id.items(), "id long, text string")

    current_texts = {
        1: "red red wine",
        2: "white wine",
        3: None,
        4: "stays as it is",
        5: "long " * 50_000,
    }
    draft = store.begin()
    inverted.build_index(draft, make_texts_df(current_texts), "id", ["text"])
    for batch, is_complete, reindexed_ids in [
        ({1: "red wine", 3: "now red", 4: "stays as it is", 6: "new"}, True, {1, 3, 6}),
        ({1: None, 2: "white wine", 6: "new"}, False, {1, 2}),
    ]:
        parts_before = draft.parts("texts")
        assert inverted.refresh_index(
            draft, make_texts_df(batch), "id", is_complete=is_complete
        )
        assert draft.parts("texts")[-1] not in parts_before
        written_rows = draft.read_parts("texts", draft.parts("texts")[-1:]).collect()
        assert {row.doc_id for row in written_rows if not row.deleted} == reindexed_ids
        current_texts = batch if is_complete else current_texts | batch
    inverted.build_index(
        rebuilt_draft := store.begin(), make_texts_df(current_texts), "id", ["text"]
    )
    expected_df = inverted.read_index_entries(rebuilt_draft)
    assert_same_rows(
        inverted.read_index_entries(draft).select(expected_df.columns), expected_df
    )
    assert (
        inverted.TERMS.live_rows(draft).count()
        == inverted.TERMS.live_rows(rebuilt_draft).count()
    )


def test_refresh_is_atomic_and_idempotent(spark, odd_source, store, monkeypatch):
    original_commit = Draft.commit
    location = store.root.location

    def fail_after_first_commit(draft: Draft) -> None:
        if draft.number > 1:
            raise RuntimeError("stopped")
        original_commit(draft)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(Draft, "commit", fail_after_first_commit)
        text_index_maintenance(spark, odd_source, location)
    hits_df = indexed_text_search(spark, "no source", location)
    assert_same_rows(
        hits_df, query_duckdb(odd_source, load_equivalent_sql("indexed_text_search"))
    )
    for _ in range(2):
        entries_df = text_index_maintenance(
            spark, "no source", location, feed=odd_source
        )
        assert_same_rows(
            entries_df,
            query_duckdb(odd_source, load_equivalent_sql("text_index_maintenance")),
        )
        assert len(list(Path(location, "commits").glob("*.json"))) == 2


def test_bm25_scores_after_refresh_match_full_scan(spark, store):
    schema = "id long, text string"
    initial_df = constant_rows(
        spark,
        [(1, "red red wine"), (2, "dry wine"), (3, None), (4, "red tea"), (5, "ale")],
        schema,
    )
    updated_df = constant_rows(
        spark,
        [(1, "red red wine"), (2, "--"), (3, "a dry red one"), (5, "ale"), (6, None)],
        schema,
    )
    with store.publish() as draft:
        inverted.build_index(draft, initial_df, "id", ["text"])
    with store.publish() as draft:
        inverted.refresh_index(draft, updated_df, "id")
    index_scores_df = inverted.score_index(
        store.current(), ["Red wine red", "Red wine red", "tea", ""], {"text": 3}
    )
    scan_scores_df = scoring.bm25(updated_df, "text", "red wine")
    assert_same_rows(
        index_scores_df,
        scan_scores_df.selectExpr(
            "'Red wine red' AS query_text", "id AS doc_id", "3 * score AS score"
        ),
    )
