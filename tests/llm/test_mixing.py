import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, groupby

import pytest

from docloom.llm import jobs
from docloom.llm.mixing import fixed_weights, mix_sources, cyclic_weights
from tests.compare import read_table_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text, split_words

SCHEMA = "doc_id long, text string, source string"
_RNG = random.Random(0)
_SOURCES = ["hot"] * 6 + ["Z", "é", "", None]
ROWS = [
    *((*row, "odd") for row in EDGE_CASE_ROWS),
    *(
        (doc_id, make_random_text(doc_id, _RNG.randint(1, 60)), _RNG.choice(_SOURCES))
        for doc_id in range(300)
    ),
    (400, make_random_text(400, 5000), "hot"),
    (401, " ", "blank"),
]


def compute_expected_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped_targets = {}
    while True:
        words_per_weight = Fraction(
            sizes.total() - sum(capped_targets.values()), sum(weights.values())
        )
        over_cap = [
            source
            for source, weight in weights.items()
            if weight * words_per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: float(weight * words_per_weight)
                for source, weight in weights.items()
            }
        capped_targets |= {
            source: 3 * sizes[source] for source in over_cap if weights.pop(source)
        }


def assert_totals_match_targets(totals: list, rows: list[tuple]) -> None:
    assert Counter((row.doc_id, row.size) for row in totals) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    for source, target in compute_expected_targets(rows).items():
        source_rows = [row for row in totals if row.source == source]
        source_size = sum(row.size for row in source_rows)
        assert all(
            row.target == pytest.approx(target) and row.source_size == source_size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = round(target) // max(source_size, 1)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in source_rows
        )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, ROWS, SCHEMA), cyclic_weights([5, 2, 1]), block_words=16
    )


def test_every_source_meets_its_capped_target(mix):
    assert_totals_match_targets(mix.totals().collect(), ROWS)


def test_job_meets_targets_on_sample_data(spark, sample_source):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_source, "documents")
    ]
    assert_totals_match_targets(jobs.source_mix(spark, sample_source).collect(), rows)


def test_schedule_has_fixed_size_blocks_and_proportional_prefixes(mix):
    slots = [
        list(segments)
        for _, segments in groupby(
            sorted(mix.schedule.collect()), lambda segment: segment.slot
        )
    ]
    slot_counts = Counter(slot[0].source for slot in slots)
    running_counts = Counter()
    partial_counts = Counter()
    for prefix_length, slot in enumerate(slots, 1):
        (source,) = {segment.source for segment in slot}
        end_offsets = [segment.slot_offset + segment.words for segment in slot]
        assert [segment.slot_offset for segment in slot] == [0, *end_offsets[:-1]]
        partial_counts[source] += end_offsets[-1] != 16
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - prefix_length * count / len(slots)) < 5
            for name, count in slot_counts.items()
        )
    assert len(slots) > 800 and max(partial_counts.values()) == 1


def test_mix_is_independent_of_row_order_and_partitioning(spark, mix):
    repartitioned_df = documents(spark, ROWS[::-1], SCHEMA).repartition(5)
    rerun = mix_sources(repartitioned_df, cyclic_weights([5, 2, 1]), block_words=16)
    assert Counter(rerun.totals().collect()) == Counter(mix.totals().collect())


def test_documents_are_repeated_by_rounded_epoch_count(spark, mix):
    df = documents(spark, ROWS, SCHEMA)
    expected = Counter()
    for row in mix.totals().filter("size > 0").collect():
        expected[row.doc_id, row.size] += (2 * row.taken + row.size) // (2 * row.size)
    repeated = mix.repeat(df).collect()
    assert (
        Counter((row.doc_id, len(split_words(row.text))) for row in repeated)
        == expected
    )
    assert set(repeated) <= set(df.collect())


def test_fixed_weights_with_oversized_share_are_capped_at_max_epochs(spark):
    rows = [(1, "a b", "web"), (2, "c d e", None), (3, "f", "unnamed")]
    mixed = mix_sources(
        documents(spark, rows, SCHEMA),
        fixed_weights({"web": 1.0, None: 9.0}),
        share=10,
        max_epochs=2,
    )
    assert {row.doc_id: row.taken for row in mixed.totals().collect()} == {
        1: 4,
        2: 6,
        3: 0,
    }


def test_empty_input_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, [], SCHEMA), cyclic_weights([1]))
        .totals()
        .collect()
        == []
    )
