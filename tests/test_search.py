"""Tests for search predicates, text analysis, date math and scoring."""

import math
import random
from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import array, lit

from docloom.functions.text import apply_synonyms, query_tokens, tokens
from docloom.operators.frames import constant_rows
from docloom.search import fulltext, scoring
from docloom.search import predicates as P
from docloom.search.date_math import resolve_date_math


def evaluate_column(spark, column):
    return spark.range(1).select(column).first()[0]


def test_combined_predicates_follow_two_valued_logic(spark):
    rng = random.Random(5)
    documents = list(product([None, 0, 1], repeat=2))
    leaves = [
        (P.term("a", 1), lambda a, b: a == 1),
        (P.term("a", None), lambda a, b: a is None),
        (P.one_of("b", [0, None]), lambda a, b: b == 0),
        (P.in_range("b", gt=0, lte=1), lambda a, b: b == 1),
        (P.all_of([]), lambda a, b: True),
        (P.any_of([]), lambda a, b: False),
    ]
    operators = [
        (lambda x, y: P.all_of([x, y, x]), lambda x, y: x and y),
        (lambda x, y: ~P.any_of([y, x]), lambda x, y: not (x or y)),
        (P.xor, lambda x, y: x != y),
        (P.nand, lambda x, y: not (x and y)),
        (P.implies, lambda x, y: y or not x),
    ]

    def build_tree(depth: int):
        if depth == 0:
            return rng.choice(leaves)
        (left, eval_left), (right, eval_right), (op, eval_op) = (
            build_tree(depth - 1),
            build_tree(depth - 1),
            rng.choice(operators),
        )
        return op(left, right), lambda a, b: eval_op(eval_left(a, b), eval_right(a, b))

    trees = [build_tree(depth % 4) for depth in range(60)]
    actual = (
        constant_rows(spark, documents, "a int, b int")
        .select(array(*(column for column, _ in trees)))
        .collect()
    )
    assert [row[0] for row in actual] == [
        [evaluate(*document) for _, evaluate in trees] for document in documents
    ]


def test_nested_conditions_must_match_same_element_at_each_level(spark):
    customers = [
        ("same order", [(60, [1]), (60, [30])]),
        ("different orders", [(60, [1]), (10, [30])]),
        ("gaps", [None, (None, [30]), (60, None), (60, [None])]),
        ("none", None),
    ]
    documents_df = constant_rows(
        spark,
        customers,
        "name string, orders array<struct<freight: int, lines: array<int>>>",
    )

    def is_match(order):
        return P.in_range(order["freight"], gt=50) & P.nested_match(
            order["lines"], lambda line: P.term(line, 30)
        )

    assert [
        row[0]
        for row in documents_df.select(P.nested_match("orders", is_match)).collect()
    ] == [True, False, False, False]


@pytest.mark.parametrize(
    ("rule", "clauses", "expected"),
    [
        (2, 5, 2),
        (9, 5, 9),
        (0, 5, 1),
        ("-1", 5, 4),
        ("-9", 5, 1),
        ("75%", 5, 3),
        ("-25%", 5, 4),
        ("3<75%", 3, 3),
        ("3<75%", 4, 3),
        ("2<-1 5<50%", 5, 4),
        ("2<-1 5<50%", 9, 4),
    ],
)
def test_minimum_should_match_rules(rule, clauses, expected):
    assert P.required_matches(rule, clauses) == expected


@pytest.mark.parametrize(
    ("expression", "round_up", "expected"),
    [
        ("now", False, "2024-03-31 15:30:45"),
        ("today+90m/h", False, "2024-03-31 01:00"),
        ("now-1M", False, "2024-02-29 15:30:45"),
        ("now/w", False, "2024-03-25"),
        ("now+9M/y", True, "2024-12-31 23:59:59.999999"),
        ("2024-01-01T00:30+01:00||/d", False, "2023-12-31"),
    ],
)
def test_date_math(expression, round_up, expected):
    assert resolve_date_math(
        expression, datetime(2024, 3, 31, 15, 30, 45), round_up=round_up
    ) == datetime.fromisoformat(expected)


def test_invalid_expressions_raise_value_error(spark):
    with pytest.raises(ValueError, match="now-1x"):
        resolve_date_math("now-1x", datetime.min)
    with pytest.raises(ValueError, match="most"):
        P.required_matches("most", 3)
    with pytest.raises(ValueError, match="at least one bound"):
        P.in_range("a")


def test_disabled_clauses_are_ignored(spark):
    df = constant_rows(spark, [(1,), (2,), (None,)], "n int")
    query = P.BoolQuery().must_not(P.term("n", 1)).should(P.term("n", 9), enabled=False)
    assert [row.n for row in df.filter(query.predicate).collect()] == [2, None]
    assert df.filter(query.should(P.term("n", 9)).predicate).isEmpty()


def test_queries_and_documents_are_tokenized_identically(spark):
    texts = [
        "CRÈME brûlée",
        "cre\N{COMBINING GRAVE ACCENT}me",
        "x_y½2²",
        "İ ΟΔΟΣ",
        "茶🧀อ่อน",
        "--",
        "",
    ]
    actual = (
        constant_rows(spark, [(text,) for text in texts], "text string")
        .select(tokens("text"))
        .collect()
    )
    assert [row[0] for row in actual] == list(map(query_tokens, texts))
    assert query_tokens(texts[2]) == ["x", "y", "2"]


def test_synonyms_replace_longest_match_without_chaining(spark):
    rules = {"a": "b", "b": "c", "a b": "ab", "A-B-C": "abc"}
    analyzed_tokens = apply_synonyms(tokens(lit("a a b c a b b a bb")), rules)
    assert evaluate_column(spark, analyzed_tokens) == ["b", "abc", "ab", "c", "b", "bb"]


def test_wildcard_treats_other_characters_as_literals(spark):
    def matches(text: str, pattern: str) -> bool:
        return evaluate_column(spark, fulltext.wildcard(lit(text), pattern))

    assert (
        matches("100%_\\🧀\n", "100%_\\??")
        and not matches("100 x", "100%_")
        and not matches("ab", "a")
    )


def test_match_supports_fuzzy_matching(spark):
    document_tokens = tokens(lit("smoked chese"))
    assert evaluate_column(
        spark,
        fulltext.match(
            document_tokens, "smoked cheese", minimum_should_match="100%", edits="auto"
        ),
    )
    assert not evaluate_column(
        spark,
        fulltext.match(document_tokens, "smoked cheese", minimum_should_match="100%"),
    )


@pytest.mark.parametrize("curve", ["gauss", "exp", "linear"])
def test_decay_score_equals_decay_value_at_scale_distance(spark, curve):
    scores = array(
        *(
            scoring.decay(curve, lit(distance).cast("double"), 10, 2, 0.2)
            for distance in (None, 2, -12)
        )
    )
    assert evaluate_column(spark, scores) == pytest.approx([1, 1, 0.2])


def test_field_value_modifiers(spark):
    scores = array(
        *(
            scoring.field_value_factor(lit(2), 2, modifier)
            for modifier in scoring.MODIFIERS
        )
    )
    logarithms = [log(value) for log in (math.log10, math.log) for value in (4, 5, 6)]
    assert evaluate_column(spark, scores) == pytest.approx(
        [4, *logarithms, 16, 2, 0.25]
    )
