import random
from collections import Counter

import pytest
import xxhash

from docloom.llm import jobs
from docloom.llm.line_dedup import LineMinHash, dedup_lines
from docloom.operators.frames import constant_rows
from docloom.sources import scratch
from tests.compare import read_table_rows
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    reference_component_roots,
    by_id,
    documents,
    apply_random_edits,
    make_random_text,
    split_words,
)

NOTICE = make_random_text(1, 60)
LONG = make_random_text(2, 20_000)
GREEK = make_random_text(3, 60, "αβγδεζηθικλμ🧀")
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            30 - seed,
            f"{make_random_text(50 + seed, 20)}\n\n{apply_random_edits(NOTICE, seed, 1)}\n \nHome",
        )
        for seed in range(20)
    ),
    (40, NOTICE),
    (None, f"{NOTICE}\nand a line of its own\n"),
    (41, apply_random_edits(NOTICE, 0, 20)),
    (42, "again and again\nhome\nagain and again"),
    (43, LONG),
    (
        44,
        f"{apply_random_edits(LONG, 0, 30)}\n{LONG[: len(LONG) // 2]} {make_random_text(4, 10_000)}",
    ),
    (45, GREEK),
    (46, GREEK + "!"),
    (47, "buy now " * 500),
    (48, "buy now " * 900),
]


def shingles(line: str) -> set[str]:
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def reference_line_dedup(rows: list[tuple]) -> Counter:
    occurrences = [
        (row, line_number, line)
        for row in sorted(set(rows), key=by_id)
        for line_number, line in enumerate((row[1] or "").split("\n"))
        if split_words(line)
    ]
    roots = reference_component_roots([shingles(line) for *_, line in occurrences], 80)
    removed = {
        occurrence[:2]
        for i, (occurrence, root) in enumerate(zip(occurrences, roots, strict=True))
        if root != i
    }
    expected = Counter()
    for row in rows:
        lines = (row[1] or "").split("\n")
        remaining = [
            line
            for line_number, line in enumerate(lines)
            if (row, line_number) not in removed
        ]
        expected[
            row[0], row[1] and "\n".join(remaining), len(lines) - len(remaining)
        ] += 1
    return expected


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_keeps_first_line_per_component_without_python_udfs(spark, rows, monkeypatch):
    original_write, written_dfs = scratch._written, []
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda df, path, **kwargs: written_dfs.append(df)
        or original_write(df, path, **kwargs),
    )

    result_df = dedup_lines(documents(spark, rows))
    actual = result_df.collect()
    assert Counter(
        (row.doc_id, row.text, row.lines_removed) for row in actual
    ) == reference_line_dedup(rows)
    assert all(
        row[name] == "mine" for row in actual for name in CONFLICTING_COLUMN_NAMES
    )
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*written_dfs, result_df]
    )
    assert not any(
        name in plans
        for name in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


def test_job_matches_reference_on_sample_data(spark, sample_source):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_source, "documents")
    ]
    assert Counter(
        jobs.line_dedup(spark, sample_source).collect()
    ) == reference_line_dedup(rows)


def reference_lsh_buckets(line: str, bands: int, bins: int) -> list[int]:
    min_hashes = {}
    for shingle_hash in sorted(
        xxhash.xxh64_intdigest(shingle.encode("utf-32-be"), 42) >> 1
        for shingle in shingles(line)
    ):
        min_hashes.setdefault((shingle_hash >> 32) % bins, shingle_hash)
    buckets = [
        xxhash.xxh64_intdigest(band.to_bytes(4, "little"), 42) for band in range(bands)
    ]
    for bin_id in range(bins):
        source_bin = next(
            candidate
            for candidate in [bin_id, *random.Random(bin_id).sample(range(bins), bins)]
            if candidate in min_hashes
        )
        buckets[bin_id % bands] = xxhash.xxh64_intdigest(
            min_hashes[source_bin].to_bytes(8, "little"), buckets[bin_id % bands]
        )
    return buckets


@pytest.mark.parametrize(("bands", "bins_per_band"), [(8, 4), (3, 1), (14, 5)])
def test_lsh_buckets_match_reference_across_line_lengths(spark, bands, bins_per_band):
    lines = [text[:length] for text in (LONG, GREEK) for length in [*range(1, 30), 250]]
    rows = [(i, 0, line) for i, line in enumerate(lines) for _ in range(1 + i % 3)]
    minhash = LineMinHash(bands=bands, bins_per_band=bins_per_band)
    signatures = sorted(
        minhash.sign(
            constant_rows(spark, rows, "line_hash long, line_check long, line string")
        ).collect()
    )
    assert [
        (row.copies, [bucket % 2**64 for bucket in row.buckets]) for row in signatures
    ] == [
        (1 + i % 3, reference_lsh_buckets(line, bands, bands * bins_per_band))
        for i, line in enumerate(lines)
    ]


def test_signature_explodes_to_one_row_per_four_shingles(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    lines_df = constant_rows(
        spark, [(0, 0, LONG[:1007])], "line_hash long, line_check long, line string"
    )
    signatures_df = LineMinHash().sign(lines_df)
    assert [row.copies for row in signatures_df.collect()] == [1]
    plan_node = signatures_df._jdf.queryExecution().executedPlan()
    while plan_node.nodeName() != "Generate":
        plan_node = plan_node.children().head()
    assert plan_node.metrics().apply("numOutputRows").value() == 250


def test_lines_just_above_the_threshold_share_a_band(spark):
    pair_rows = []
    for seed in range(1500):
        num_edits = 1 + seed % 10
        line = make_random_text(seed, 20 * num_edits)
        a, b = shingles(line), shingles(
            edited_line := apply_random_edits(line, seed, num_edits)
        )
        if 0.8 <= len(a & b) / len(a | b) < 0.83:
            pair_rows += [(seed, 0, line), (seed, 1, edited_line)]
    signatures = (
        LineMinHash()
        .sign(
            constant_rows(
                spark, pair_rows, "line_hash long, line_check long, line string"
            )
        )
        .collect()
    )
    bucket_counts = Counter(
        (row.line_hash, bucket) for row in signatures for bucket in row.buckets
    )
    matched_seeds = {seed for (seed, _), count in bucket_counts.items() if count == 2}
    assert len(pair_rows) > 600 and 2 * len(matched_seeds) / len(pair_rows) > 0.97


def test_repetitive_lines_match_regardless_of_prefix(spark):
    # Synthetic spam: a repeated phrase in three variants (unchanged, starting mid-phrase, and with a prefix).
    spam = [f"{make_random_text(seed, 100)} " * 100 for seed in range(4)]
    lines = [
        variant
        for line in spam
        for variant in (line, line[250:], f"{make_random_text(9, 7)} {line}")
    ]
    rows = list(enumerate(lines))

    lines_df = constant_rows(spark, rows, "line_hash long, line string").selectExpr(
        "*", "0 AS line_check"
    )
    buckets = [row.buckets for row in sorted(LineMinHash().sign(lines_df).collect())]
    assert all(shingles(line) == shingles(line[250:]) for line in spam)
    assert buckets[0::3] == buckets[1::3]

    actual = dedup_lines(documents(spark, rows)).collect()
    assert Counter(
        (row.doc_id, row.text, row.lines_removed) for row in actual
    ) == reference_line_dedup(rows)
    assert sorted(row.doc_id for row in actual if row.text) == [0, 3, 6, 9]
