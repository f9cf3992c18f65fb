import hashlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from docloom.llm import jobs
from docloom.llm.exact_dedup import Chunker, find_exact_duplicates
from tests.compare import read_table_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    make_random_text,
    split_words,
)

LONG = make_random_text(0, 60_000)
ROWS = [
    *EDGE_CASE_ROWS,
    (7, "ab c"),
    (5, "a bc"),
    (None, "a\vbc"),
    (3, "abc"),
    (4, "a bc"),
    (10, LONG),
    (11, LONG.replace(" ", "\r\n")),
    (12, LONG[:-1] + "!"),
    (13, "x" * 20_000),
    (14, "x" * 20_001),
]


def reference_exact_dedup(rows: list[tuple]) -> Counter:
    groups = {}
    for row in sorted(rows, key=lambda row: (-len(row[1] or ""), by_id(row))):
        groups.setdefault("".join(split_words(row[1])), []).append(row[0])
    return Counter(
        (
            doc_id,
            ids[0],
            len(ids),
            rank == 0,
            hashlib.sha256(content.encode()).hexdigest(),
        )
        for content, ids in groups.items()
        for rank, doc_id in enumerate(ids)
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_duplicate_groups_match_full_text_reference(spark, rows):
    assert Counter(
        find_exact_duplicates(documents(spark, rows)).collect()
    ) == reference_exact_dedup(rows)


def test_fingerprint_collisions_do_not_merge_distinct_documents(spark):
    assert Counter(
        find_exact_duplicates(
            documents(spark, ROWS), Chunker(fingerprint_bits=1)
        ).collect()
    ) == reference_exact_dedup(ROWS)


def test_job_matches_reference_on_sample_data(spark, sample_source):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_source, "documents")
    ]
    assert Counter(
        jobs.exact_dedup(spark, sample_source).collect()
    ) == reference_exact_dedup(rows)


@given(st.binary(max_size=300))
def test_chunks_respect_size_limits_and_reconstruct_content(content):
    chunks = Chunker(smallest=4, usual=8, largest=16).chunks(content)
    assert b"".join(chunks) == content
    assert all(0 < len(chunk) <= 16 for chunk in chunks) and all(
        len(chunk) >= 4 for chunk in chunks[:-1]
    )


def test_insertion_changes_only_nearby_chunks():
    before, after = (
        Chunker().chunks(text.encode()) for text in (LONG, "inserted" + LONG)
    )
    assert len(before) > 100 and len(set(after) - set(before)) <= 2
