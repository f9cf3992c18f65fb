from collections import Counter

import pytest

import corpus_pipeline
from docloom.sources.scratch import materialize
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    make_random_text,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = make_random_text(1000, 40)
CLEAN_ROWS = [
    (seed, f"{make_random_text(seed, 300)}\n{FOOTER}", "aa", f"source {seed % 3}", 0)
    for seed in range(30)
]
# A near-duplicate of the first document, rewrapped so that line dedup does not match its lines.
REWRAPPED_TEXT = "".join(
    word + " \n"[i % 5 == 4]
    for i, word in enumerate(apply_random_edits(make_random_text(0, 300), 0, 2).split())
)
ROWS = [
    *CLEAN_ROWS,
    (100, CLEAN_ROWS[1][1], "aa", "source 0", 0),
    (101, REWRAPPED_TEXT, "aa", "source 0", 0),
    (102, "404 - 500", "aa", "source 1", 0),
    (103, make_random_text(103, 4000), None, None, None),
    *((*row, None, None, None) for row in EDGE_CASE_ROWS),
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list]:
    """Run the pipeline on ``ROWS`` and return each stage's output rows, keyed by stage name."""
    source_dir = str(tmp_path_factory.mktemp("corpus"))
    stage_dfs = []
    documents(spark, ROWS, SCHEMA).write.parquet(f"{source_dir}/documents.parquet")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "materialize",
            lambda df: stage_dfs.append(materialize(df)) or stage_dfs[-1],
        )
        assert corpus_pipeline.run(spark, source_dir) is stage_dfs[-1]
    return {
        name: df.collect()
        for (name, _), df in zip(corpus_pipeline.STAGES, stage_dfs, strict=True)
    }


def ids(rows: list) -> Counter:
    return Counter(row[0] for row in rows)


def test_each_filter_drops_only_expected_documents(results):
    assert ids(ROWS) - ids(results["language_id"]) == Counter(
        [102, 900, 901, 902, None]
    )
    assert ids(results["language_id"]) - ids(results["line_dedup"]) == Counter([100])
    assert [row.doc_id for row in results["line_dedup"] if FOOTER in row.text] == [0]
    assert ids(results["line_dedup"]) - ids(results["near_dedup"]) == Counter(
        [101, 903]
    )


def test_stages_preserve_document_columns(results):
    expected_columns = [
        *(column.split()[0] for column in SCHEMA.split(", ")),
        *CONFLICTING_COLUMN_NAMES,
    ]
    for stage in ("line_dedup", "near_dedup", "source_mix"):
        assert all(
            list(row.asDict()) == expected_columns and row.n_chars == len(row.text)
            for row in results[stage]
        )
    assert (
        set(results["source_mix"])
        <= set(results["near_dedup"])
        <= set(results["line_dedup"])
    )


def test_source_weights_are_applied_and_all_mixed_documents_are_packed(results):
    word_counts = Counter()
    for row in results["source_mix"]:
        word_counts[row.source] += len(split_words(row.text))
    words_per_weight = (
        sum(len(split_words(row.text)) for row in results["near_dedup"]) / 13
    )
    assert [word_counts[f"source {i}"] for i in range(3)] == pytest.approx(
        [5 * words_per_weight, 2 * words_per_weight, words_per_weight], abs=170
    )
    chunks = results["sequence_packing"]
    assert ids([row for row in chunks if row.piece == 0]) == ids(results["source_mix"])
    assert all(
        row.offset + row.length <= 1024 and len(row.ids) == 4 * row.length
        for row in chunks
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    documents(spark, [], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark):
    edge_case_df = documents(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], SCHEMA
    )
    outputs = {
        name: stage(spark, edge_case_df, "").collect()
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    non_blank_ids = ids([row for row in EDGE_CASE_ROWS if split_words(row[1])])
    assert ids(outputs["line_dedup"]) == ids(outputs["source_mix"]) == non_blank_ids
    assert ids(EDGE_CASE_ROWS) - ids(outputs["near_dedup"]) == Counter([903])
    assert ids(outputs.pop("sequence_packing")) == ids(EDGE_CASE_ROWS)
    assert all(
        row[name] == "mine"
        for rows in outputs.values()
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
