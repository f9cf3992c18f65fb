import math

import numpy as np
import pytest

from docloom.llm import jobs
from docloom.llm.multi_index import HammingSearch, MultiIndex
from docloom.llm.nearest_neighbours import (
    VectorIndex,
    train_rotations,
    nearest_neighbours,
)
from tests.compare import read_table_rows
from tests.llm.texts import documents

SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(
    num_rows: int, dimensions: int, num_clusters: int = 12
) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((num_clusters, dimensions))
    return centroids[
        rng.integers(num_clusters, size=num_rows)
    ] + 0.5 * rng.standard_normal((num_rows, dimensions))


def compute_recall(
    results: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate ranks and scores, then return recall@k against the exact nearest neighbours."""
    hits = 0
    for query_id in query_ids:
        neighbours, scores = (
            sorted(row for row in results if row.query_id == query_id),
            vectors @ vectors[query_id],
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            scores[[row.vec_id for row in neighbours]], rel=1e-12
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in neighbours}
            & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("rows", [1, 40, 3000])
def test_probing_retrieves_exactly_the_codes_within_the_radius(rows):
    bits = make_clustered_vectors(rows, 128) > 0
    codes = np.packbits(bits, axis=1).view(np.uint64)
    query_ids = [0, rows // 2]
    search = HammingSearch(MultiIndex(codes), codes[query_ids])
    matches = []
    distances = (bits != bits[query_ids, None]).sum(axis=2)
    for radius in range(129):
        radii = np.array([radius, min(3 * radius, 128)])
        matches += zip(*search.widen(radii), strict=True)
        assert sorted(matches) == list(
            zip(*np.nonzero(distances <= radii[:, None]), strict=True)
        )


def test_small_radius_probes_few_codes():
    codes = np.random.default_rng(0).integers(2**64, size=(5000, 2), dtype=np.uint64)
    index = MultiIndex(codes)
    assert (
        len(index.probe(index.entries(codes[:1]), np.array([-1]), np.array([15]))) < 250
    )


def test_trained_rotations_reduce_quantization_error():
    vectors = make_clustered_vectors(1000, 32)
    trained = train_rotations(vectors, 64)
    untrained = train_rotations(vectors[:0], 64)
    assert trained[:, :32].T @ trained[:, :32] == pytest.approx(np.eye(32), abs=1e-9)
    assert np.abs(vectors @ trained).sum() > 1.05 * np.abs(vectors @ untrained).sum()


@pytest.mark.parametrize("spread", [0.0, 0.7], ids=["like lengths", "unlike lengths"])
def test_recall_across_shards_and_blocks(spark, spread):
    vectors = make_clustered_vectors(2000, 48) * np.random.default_rng(1).lognormal(
        0, spread, (2000, 1)
    )
    df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    size_options = {"cell_rows": 400, "shard_rows": 300, "block_rows": 15}
    results = nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), 10, **size_options
    ).collect()
    assert compute_recall(results, vectors, range(0, 2000, 50), 10) >= 0.95


def test_fraction_of_cells_probed_is_small_and_decreases_as_clustered_data_grows(
    spark, monkeypatch
):
    original_visit = VectorIndex._visit
    visits_by_size = {}
    for num_rows in (2000, 8000):
        counts, vectors = visits_by_size.setdefault(
            num_rows, []
        ), make_clustered_vectors(num_rows, 48, num_rows // 200)
        monkeypatch.setattr(
            VectorIndex,
            "_visit",
            lambda *args: counts.append(args[1].count()) or original_visit(*args),
        )
        df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
        results = nearest_neighbours(
            df, df.filter("vec_id % 50 = 0"), 10, cell_rows=128
        ).collect()
        assert compute_recall(results, vectors, range(0, num_rows, 50), 10) >= 0.95
    probed_fractions = {
        num_rows: sum(counts) / (num_rows // 50 * (num_rows // 128))
        for num_rows, counts in visits_by_size.items()
    }
    assert probed_fractions[8000] < 1 / 8 < probed_fractions[2000] < 1 / 4


def test_job_recall_on_sample_data(spark, sample_source):
    rows = sorted(
        read_table_rows(sample_source, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        compute_recall(
            jobs.neighbour_search(spark, sample_source).collect(),
            vectors,
            range(0, len(rows), 20),
            20,
        )
        >= 0.95
    )


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (1, [-1.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    df = documents(spark, [*rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    result_df = nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"), 20)
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 5).collect() == []
