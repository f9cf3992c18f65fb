"""Null-safe search predicates in two-valued logic: a condition on a null field is false, so its negation is true.

Every leaf predicate has the form ``field IS NOT NULL AND ...``, which still allows pushdown to the Parquet scan.
Combine predicates with ``&``, ``|`` and ``~`` or with the functions in this module; Spark simplifies the result.
"""

import operator
import re
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnotnull, isnull, lit

from docloom.functions.literals import as_column, literal
from docloom.operators.filters import is_in


def exists(field: Column | str) -> Column:
    """Match non-null values, including empty strings."""
    return isnotnull(field)


def has_elements(array_field: Column | str) -> Column:
    """Match arrays with at least one non-null element."""
    return nested_match(array_field, exists)


def term(field: Column | str, value: Any) -> Column:
    """Match values exactly equal to ``value``. Passing None matches nulls."""
    return (
        isnull(field)
        if value is None
        else exists(field) & (as_column(field) == literal(value))
    )


def one_of(field: Column | str, values: Collection[Any]) -> Column:
    """Match any of ``values``. An empty collection matches nothing."""
    return exists(field) & is_in(
        field, [value for value in values if value is not None]
    )


def in_range(
    field: Column | str,
    *,
    gt: Any = None,
    gte: Any = None,
    lt: Any = None,
    lte: Any = None,
) -> Column:
    """Match numbers or dates within the given bounds."""
    bounds = {operator.gt: gt, operator.ge: gte, operator.lt: lt, operator.le: lte}
    column = as_column(field)
    conditions = [
        compare(column, literal(bound))
        for compare, bound in bounds.items()
        if bound is not None
    ]
    if not conditions:
        raise ValueError("a range needs at least one bound")
    return all_of([exists(column), *conditions])


def between(field: Column | str, low: Any, high: Any) -> Column:
    """Match values between ``low`` and ``high``, inclusive."""
    return in_range(field, gte=low, lte=high)


def nested_match(
    array_field: Column | str, predicate: Callable[[Column], Column]
) -> Column:
    """Match arrays in which a single element satisfies the entire predicate, which may itself be nested."""
    return coalesce(F.exists(array_field, predicate), lit(False))


def all_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with AND. An empty input matches every document."""
    return _reduce_balanced(operator.and_, list(predicates) or [lit(True)])


def any_of(predicates: Iterable[Column]) -> Column:
    """Combine predicates with OR. An empty input matches no documents."""
    return _reduce_balanced(operator.or_, list(predicates) or [lit(False)])


def xor(left: Column, right: Column) -> Column:
    return left != right


def nand(left: Column, right: Column) -> Column:
    return ~(left & right)


def implies(premise: Column, conclusion: Column) -> Column:
    return ~premise | conclusion


def count_matching_clauses(clauses: Iterable[Column]) -> Column:
    """Count the clauses that each document matches."""
    return reduce(operator.add, (clause.cast("int") for clause in clauses), lit(0))


def required_matches(rule: int | str, num_clauses: int) -> int:
    """Return how many of ``num_clauses`` optional clauses a minimum-should-match rule requires (at least one).

    A rule is a count (``2``) or a percentage, rounded down (``"75%"``). A negative value specifies how many clauses
    may be missing. A conditional rule such as ``"3<75%"`` applies when there are more than three clauses and
    requires all of them otherwise. Conditional rules can be chained, as in ``"2<-1 5<50%"``.
    """
    active_rule = "100%"
    for sub_rule in str(rule).split():
        if not (parsed := re.fullmatch(r"(?:(\d+)<)?(-?\d+%?)", sub_rule)):
            raise ValueError(f"unreadable minimum-should-match rule {rule!r}")
        if num_clauses > int(parsed[1] or -1):
            active_rule = parsed[2]
    amount = abs(int(active_rule.rstrip("%")))
    count = num_clauses * amount // 100 if active_rule.endswith("%") else amount
    return max(num_clauses - count if active_rule.startswith("-") else count, 1)


def at_least(rule: int | str, clauses: Sequence[Column]) -> Column:
    """Match documents that satisfy a minimum-should-match rule (see :func:`required_matches`)."""
    return count_matching_clauses(clauses) >= required_matches(rule, len(clauses))


@dataclass(frozen=True, eq=False)
class BoolQuery:
    """An immutable boolean query builder. Clauses added with ``enabled=False`` are ignored."""

    required: tuple[Column, ...] = ()
    optional: tuple[Column, ...] = ()
    minimum_should_match: int | str = 1

    def must(self, clause: Column, *, enabled: bool = True) -> "BoolQuery":
        return replace(self, required=(*self.required, clause)) if enabled else self

    def filter(self, clause: Column, *, enabled: bool = True) -> "BoolQuery":
        """Alias for :meth:`must`, since matching and scoring are separate here."""
        return self.must(clause, enabled=enabled)

    def must_not(self, clause: Column, *, enabled: bool = True) -> "BoolQuery":
        return self.must(~clause, enabled=enabled)

    def should(self, clause: Column, *, enabled: bool = True) -> "BoolQuery":
        return replace(self, optional=(*self.optional, clause)) if enabled else self

    @property
    def should_met(self) -> Column:
        return count_matching_clauses(self.optional)

    @property
    def predicate(self) -> Column:
        should_conditions = (
            [at_least(self.minimum_should_match, self.optional)]
            if self.optional
            else []
        )
        return all_of([*self.required, *should_conditions])


def _reduce_balanced(
    combine: Callable[[Column, Column], Column], operands: Sequence[Column]
) -> Column:
    """Reduce as a balanced binary tree, so thousands of clauses don't make the expression too deep to analyse."""
    if len(operands) == 1:
        return operands[0]
    mid = len(operands) // 2
    return combine(
        _reduce_balanced(combine, operands[:mid]),
        _reduce_balanced(combine, operands[mid:]),
    )
