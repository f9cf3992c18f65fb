"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from docloom.operators.frames import constant_rows

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row row_id document node root size length piece content line repeats kept score offset count".split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (None, "a row without an id"),
    (None, None),
    (903, "the very same row twice"),
    (903, "the very same row twice"),
    (904, "one id for one text"),
    (904, "and for quite another one"),
    (905, "Ünïcödé 🧀 漢字 no break"),
]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns whose names collide with the operators' internal ones."""
    return (
        constant_rows(spark, rows, schema)
        .coalesce(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine")))
    )


def make_random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = make_random_text(rng.getrandbits(32), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def by_id(row: Sequence) -> tuple:
    """Return a sort key that orders rows by their first column, nulls last."""
    return row[0] is None, row[0] or 0


def reference_component_roots(sets: Sequence[set], threshold_percent: int) -> list[int]:
    """Return the lowest index in each set's connected component, linking sets that meet the Jaccard threshold."""
    roots = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and roots[a] != roots[b]
            and 100 * overlap
            >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return roots
