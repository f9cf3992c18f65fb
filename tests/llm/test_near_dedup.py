import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, split

from docloom.llm import jobs, similarity
from docloom.llm.near_dedup import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from docloom.llm.similarity import (
    Similarity,
    find_shared_buckets,
    cluster_similar_texts,
)
from docloom.llm.union_find import find_component_roots
from docloom.operators.frames import constant_rows
from docloom.sources.scratch import materialize
from tests.compare import read_table_rows
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    reference_component_roots,
    by_id,
    documents,
    apply_random_edits,
    make_random_text,
    split_words,
)

BASE = make_random_text(1, 200)
LONG = make_random_text(2, 20_000)
DRIFTING = make_random_text(3, 400).split()
TEXTS = [
    *(apply_random_edits(BASE, seed, 1 + seed % 7) for seed in range(120)),
    *(
        f"{make_random_text(4, 150)} {make_random_text(100 + seed, 5 * seed)}"
        for seed in range(15)
    ),
    *(" ".join(DRIFTING[start : start + 150]) for start in range(0, 200, 10)),
    BASE.upper().replace(" ", "\t\n"),
    LONG,
    apply_random_edits(LONG, 0, 50),
    f"{LONG[: len(LONG) // 2]} {make_random_text(5, 10_000)}",
    "two words",
    "TWO  words",
    "words two",
    "É",
    "é",
]
ROWS = [*EDGE_CASE_ROWS, *zip(random.Random(0).sample(range(500), len(TEXTS)), TEXTS)]


def reference_near_dedup(
    rows: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    rows, shingle_sets = sorted(rows, key=by_id), []
    for _, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    root_ids = [
        rows[root][0]
        for root in reference_component_roots(shingle_sets, threshold_percent)
    ]
    return [
        (row[0], len(shingles), root_id, row[0] == root_id)
        for row, shingles, root_id in zip(rows, shingle_sets, root_ids, strict=True)
    ]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_components_match_all_pairs_reference(spark, rows):
    assert Counter(find_near_duplicates(documents(spark, rows)).collect()) == Counter(
        reference_near_dedup(rows, 5, 80)
    )


def test_job_matches_reference_on_sample_data(spark, sample_source):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_source, "documents")
    ]
    assert Counter(jobs.near_dedup(spark, sample_source).collect()) == Counter(
        reference_near_dedup(rows, 3, 85)
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    df = documents(
        spark,
        [*EDGE_CASE_ROWS, (2, BASE), (1, apply_random_edits(BASE, 0, 1)), (None, BASE)],
    )
    expected = {row for row in df.collect() if row.text != BASE}
    assert Counter(drop_near_duplicates(df).collect()) == Counter(expected)


def test_tensoring_reuses_minhashes_across_lsh_tables(spark):
    minhash = TensoredMinHash(3, 85)
    halves_df = spark.range(1).select(lit(list(range(minhash.halves))).alias("halves"))
    table_keys = set(halves_df.select(minhash.table_keys("halves")).first()[0])
    assert (minhash.halves * minhash.half_hashes, len(table_keys)) == (24, 66)


def cluster_single_bucket(spark, shingle_sets: list[set]) -> list[int]:
    rows = [
        (node, " ".join(map(str, shingles)))
        for node, shingles in enumerate(shingle_sets)
    ]
    texts_df = constant_rows(spark, rows, "node long, text string")
    members_df = find_shared_buckets(
        texts_df.withColumn("buckets", lit([0])), materialize
    )
    roots = dict(
        cluster_similar_texts(
            members_df,
            texts_df,
            Similarity(lambda text: split(text, " "), 80),
            materialize,
        ).collect()
    )
    return [roots.get(node, node) for node in range(len(shingle_sets))]


@pytest.mark.parametrize("crowd", [2, 1000], ids=["crowded", "not crowded"])
def test_single_bucket_clustering_matches_reference(spark, monkeypatch, crowd):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    monkeypatch.setattr(similarity, "SHARE_ROWS", 20)
    rng = random.Random(1)
    shingle_sets = [set(rng.sample(range(16), rng.randint(4, 11))) for _ in range(300)]
    expected = reference_component_roots(shingle_sets, 80)
    assert (
        50 < len(set(expected)) < 280
        and cluster_single_bucket(spark, shingle_sets) == expected
    )


def test_large_bucket_needs_about_one_comparison_per_text(spark, monkeypatch):
    original_possible = similarity._possible
    pair_counts = []

    def counting_possible(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_possible(pairs_df, *args)

    monkeypatch.setattr(similarity, "_possible", counting_possible)
    near_duplicates = [
        set(range(50)) - {node % 50} | {f"own{node}"} for node in range(1000)
    ]
    partial_overlaps = [
        set(range(50)) | {f"own{node}-{word}" for word in range(15)}
        for node in range(1000)
    ]
    assert cluster_single_bucket(spark, near_duplicates + partial_overlaps) == [
        0
    ] * 1000 + list(range(1000, 2000))
    assert sum(pair_counts) < 3000


def test_templated_texts_generate_few_candidate_pairs(spark, monkeypatch):
    original_without_sketches = similarity._without_sketches
    original_possible = similarity._possible
    pair_dfs = []
    monkeypatch.setattr(
        similarity,
        "_without_sketches",
        lambda df: pair_dfs.append(df) or original_without_sketches(df),
    )
    monkeypatch.setattr(
        similarity,
        "_possible",
        lambda df, *args: pair_dfs.append(df) or original_possible(df, *args),
    )

    # The template has nine slots with twelve possible values each, so no text has a unique shingle.
    rng = random.Random(3)
    slot_values = [rng.choices(range(12), k=9) for _ in range(1500)]
    slot_values += [[0, *values[1:]] for values in slot_values[:20]]
    shingle_sets = [
        {
            *range(10),
            *(
                f"{slot}-{value}-{part}"
                for slot, value in enumerate(values)
                for part in range(8)
            ),
        }
        for values in slot_values
    ]
    assert cluster_single_bucket(spark, shingle_sets) == reference_component_roots(
        shingle_sets, 80
    )
    assert sum(df.count() for df in pair_dfs) < 20 * len(shingle_sets)


def test_union_find_converges_in_few_passes_on_long_chain(spark):
    nodes = random.Random(2).sample(range(600), 600)
    materialized_dfs = []

    def tracking_materialize(df):
        materialized_dfs.append(df)
        return materialize(df)

    edges_df = constant_rows(
        spark,
        [*zip(nodes, nodes[1:]), (700, 700), (802, 801), (801, 802)],
        "a long, b long",
    )
    assert dict(
        find_component_roots(edges_df, tracking_materialize).collect()
    ) == dict.fromkeys(range(1, 600), 0) | {802: 801}
    assert len(materialized_dfs) < 20
