import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docloom.llm import jobs
from docloom.llm.bin_plan import plan_bins, reduce_by_dominance
from docloom.llm.sequence_packing import assemble_sequences, pack_pieces
from docloom.llm.tokenizing import (
    FragmentEncoder,
    default_tokenizer_file,
    tokenize_documents,
)
from tests.compare import read_table_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text

_TEXT_FRAGMENTS = [
    "a",
    "the",
    "7",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    ".",
    ",",
    "'s",
    "'",
    "é",
    "🧀",
    " ",
    "<|endoftext|>",
    "<",
]


@cache
def encoders(name: str) -> tuple[Tokenizer, FragmentEncoder]:
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    return Tokenizer.from_str(tokenizer_json), FragmentEncoder(tokenizer_json)


def reference_chunks(rows: list[tuple], max_length: int) -> list[tuple]:
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [
                *encoders("byte_bpe_50k.json")[0]
                .encode(text or "", add_special_tokens=False)
                .ids,
                2,
            ],
            "<u4",
        )
        for chunk_index, end in enumerate(
            range((len(token_ids) - 1) % max_length + 1, len(token_ids) + 1, max_length)
        ):
            start = max(end - max_length, 0)
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return chunks


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        if candidates := [fill for fill in fills if fill + length <= capacity]:
            fills.remove(max(candidates))
        fills.append(max(candidates, default=0) + length)
    return fills


@cache
def fewest_bins(
    lengths: tuple[int, ...], capacity: int, fills: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(fills)
    options = {
        tuple(sorted((*fills[:i], fill + lengths[0], *fills[i + 1 :])))
        for i, fill in enumerate((*fills, 0))
        if fill + lengths[0] <= capacity
    }
    return min(fewest_bins(lengths[1:], capacity, option) for option in options)


def get_sequence_lengths(
    placements: list[tuple[int, int, int]], capacity: int
) -> list[int]:
    """Return the length of each sequence, asserting that sequence IDs and offsets are contiguous."""
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id] <= capacity - length
        fills[sequence_id] += length
    assert list(fills) == list(range(len(fills)))
    return list(fills.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = encoders(name)
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr("docloom.llm.tokenizing.REMEMBERED_BYTES", 2000)
    tokenizer, encoder = encoders("byte_bpe_50k.json")
    for text in (make_random_text(seed % 3, 200) for seed in range(7)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(lengths):
    fixed_bins, remaining = reduce_by_dominance(Counter(lengths), 20)
    assert sum(count for _, count in fixed_bins) + fewest_bins(
        tuple(remaining.elements()), 20
    ) == fewest_bins(tuple(lengths), 20)


def test_dominance_reduction_fixes_bins_of_up_to_three_items():
    fixed_bins, remaining = reduce_by_dominance(
        {95: 2, 70: 3, 30: 3, 45: 1, 28: 1, 24: 1}, 100
    )
    assert (fixed_bins, remaining) == (
        [((95,), 2), ((70, 30), 3), ((45, 28, 24), 1)],
        Counter(),
    )


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=10))
def test_plan_matches_per_item_best_fit_decreasing(histogram):
    placements = [
        (
            run.first_bin + item // run.per_bin,
            run.first_offset + item % run.per_bin * run.length,
            run.length,
        )
        for run in plan_bins(histogram, 30)
        for item in range(run.items)
    ]
    fixed_bins, remaining = reduce_by_dominance(histogram, 30)
    fixed_fills = [
        sum(contents) for contents, count in fixed_bins for _ in range(count)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert sorted(get_sequence_lengths(placements, 30)) == sorted(
        fixed_fills + best_fit_decreasing(list(remaining.elements()), 30)
    )


def test_plan_size_does_not_scale_with_item_count():
    runs = plan_bins({length: 10**12 // length for length in range(1, 1025)}, 1024)
    assert len(runs) < 10_000


@pytest.mark.parametrize(
    "rows",
    [[*EDGE_CASE_ROWS, (1, make_random_text(0, 3000)), (2, " a" * 31)], []],
    ids=["odd rows", "no rows"],
)
def test_sequences_contain_every_chunk_at_its_assigned_offset(spark, rows):
    packed_df = pack_pieces(
        tokenize_documents(
            documents(spark, rows), default_tokenizer_file(), longest=16, end_id=2
        ),
        16,
    )
    actual = packed_df.collect()
    assert Counter(row[:5] for row in actual) == Counter(reference_chunks(rows, 16))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == len(
        get_sequence_lengths(
            [(row.sequence_id, row.offset, row.length) for row in actual], 16
        )
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual
    )


@pytest.mark.parametrize("length", [None, 0, 17])
def test_rejects_chunk_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces have no length from 1 to 16"):
        pack_pieces(spark.createDataFrame([(length,), (3,)], "length long"), 16)


def test_job_packs_sample_data_at_least_as_tightly_as_best_fit(spark, larger_source):
    chunks = reference_chunks(
        [
            (row["doc_id"], row["text"])
            for row in read_table_rows(larger_source, "documents")
        ],
        1024,
    )
    actual = jobs.sequence_packing(spark, larger_source).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks
    )
    fills = get_sequence_lengths(
        [(row.sequence_id, row.offset, row.length) for row in actual], 1024
    )
    assert len(fills) <= len(best_fit_decreasing([chunk[3] for chunk in chunks], 1024))
