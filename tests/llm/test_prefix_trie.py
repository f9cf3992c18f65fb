"""Test the conversation trie against a reference dictionary of all prefixes, using synthetic conversations."""

import random
from collections import defaultdict
from collections.abc import Iterable
from hashlib import sha256

import pytest

from docloom.llm import jobs, lcp_forest
from docloom.llm import prefix_trie as module
from docloom.llm.prefix_trie import build_prefix_trie
from docloom.operators.frames import constant_rows
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.texts import documents, split_words

SCHEMA = "conv_id long, turn long, role string, text string"


def group_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple[str, str]]]:
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    ):
        if conv_id is not None:
            conversations[conv_id].append((role or "", text or ""))
    return dict(conversations)


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    nodes = {}
    for prefix, ids in sorted(ids_by_prefix.items(), key=lambda item: -len(item[0])):
        child_nodes = [nodes[child] for child in children[prefix]]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        saved_tokens = (len(ids) - 1) * len(split_words(prefix[-1][1])) if prefix else 0
        nodes[prefix] = {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": ids_by_prefix[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "n_children": len(child_nodes),
            "n_leaves": sum(child["n_leaves"] for child in child_nodes) or 1,
            "saved_tokens": saved_tokens
            + sum(child["saved_tokens"] for child in child_nodes),
            "ends_sha256": sha256(terminal_ids.encode()).hexdigest(),
        }
    return list(nodes.values())


def make_overlapping_chats(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (
            conv_id,
            3 * turn,
            ("user", "assistant")[turn % 2],
            rng.choice(["hi", "hi", "hi", "how are\tyou", ""]),
        )
        for conv_id in rng.sample(range(-50, 5000), count)
        for turn in range(rng.randint(1, 7))
    ]


@pytest.mark.parametrize(
    ("block_rows", "per_merge", "turns_per_key"),
    [(16384, 256, 1024), (7, 4, 3), (1, 20, 8)],
)
def test_trie_matches_reference_across_block_sizes(
    spark, monkeypatch, block_rows, per_merge, turns_per_key
):
    monkeypatch.setattr(lcp_forest, "BLOCKS_PER_MERGE", per_merge)
    monkeypatch.setattr(module, "_IDS_PER_PIECE", 5)
    rows = make_overlapping_chats(block_rows, 300)
    trie = build_prefix_trie(
        documents(spark, rows, SCHEMA),
        block_rows=block_rows,
        turns_per_key=turns_per_key,
    )
    assert_same_rows(
        trie.with_end_digests(), reference_trie(group_by_conversation(rows))
    )
    assert sorted(end.rank for end in trie.ends.collect()) == list(range(300))


def test_handles_edge_case_turns_and_empty_conversations(spark):
    long_text = "word " * 200_000
    rows = [
        *[(1, None, None, None), (2, 5, "", ""), (None, 0, "user", "nobody's")],
        *[
            (3, 0, "user", "b"),
            (3, 0, "user", "a"),
            (3, 0, "assistant", "z"),
            (4, 0, "assistant", "z"),
        ],
        *[
            (4, 1, "user", "a"),
            (5, 0, "user", "same"),
            (5, 0, "user", "same"),
            (6, 9, "user", "same"),
        ],
        *[
            (7, 0, "us", "era"),
            (8, 0, "user", "a"),
            (9, 0, "user", long_text + "x"),
            (10, 0, "user", long_text + "y"),
        ],
        *[
            (11, 0, "user", long_text + "x"),
            (11, None, "user", "🧀\N{NO-BREAK SPACE}first"),
        ],
    ]
    conv_ids_df = constant_rows(
        spark, [(0,), (0,), (3,), (40,), (None,)], "conv_id long"
    )
    trie = build_prefix_trie(documents(spark, rows, SCHEMA), conv_ids_df, block_rows=4)
    assert_same_rows(
        trie.with_end_digests(),
        reference_trie(group_by_conversation(rows) | {0: [], 40: []}),
    )


def test_handles_long_shared_prefixes_and_many_duplicates(spark):
    base_turns = [("user", f"turn {i}") for i in range(300)]
    conversations = {
        1: base_turns,
        2: base_turns[:299] + [("user", "other")],
        3: base_turns[:257],
        4: base_turns,
    }
    conversations |= dict.fromkeys(range(10, 400), base_turns[:2])
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in conversations.items()
        for turn, message in enumerate(turns)
    ]
    trie = build_prefix_trie(
        documents(spark, rows, SCHEMA), block_rows=32, turns_per_key=20
    )
    assert_same_rows(trie.with_end_digests(), reference_trie(conversations))


def test_empty_input_returns_no_nodes(spark):
    assert build_prefix_trie(documents(spark, [], SCHEMA)).with_end_digests().isEmpty()


def test_job_matches_reference_on_sample_data(spark, sample_source):
    rows = [
        tuple(row.values()) for row in read_table_rows(sample_source, "conversations")
    ]
    assert_same_rows(
        jobs.conversation_trie(spark, sample_source),
        reference_trie(group_by_conversation(rows)),
    )
