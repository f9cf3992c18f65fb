"""Field expressions with column-level lineage.

Lineage is tracked as an expression is built rather than parsed from SQL afterwards. It is *exact* when no raw SQL
is used, *declared* when raw SQL lists its source columns, and *opaque* when it doesn't. A composite expression
takes the least reliable grade of its arguments.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum
from typing import Any

from docloom.functions.literals import sql_literal


class Grade(IntEnum):
    EXACT = 0
    DECLARED = 1
    OPAQUE = 2

    @property
    def label(self) -> str:
        return self.name.capitalize()


@dataclass(frozen=True)
class Expression:
    """A Spark SQL expression over ``table.column`` references, with the source columns it depends on."""

    sql: str
    sources: frozenset[str] = frozenset()
    grade: Grade = Grade.EXACT


def column(name: str) -> Expression:
    """Reference a source column by its qualified ``table.column`` name."""
    return Expression(name, frozenset([name]))


def constant(value: Any) -> Expression:
    return Expression(sql_literal(value))


def call(function_name: str, *arguments: Expression) -> Expression:
    """Build a call to a built-in or registered Spark SQL function."""
    sql = f"{function_name}({', '.join(argument.sql for argument in arguments)})"
    grade = max((argument.grade for argument in arguments), default=Grade.EXACT)
    if grade is Grade.OPAQUE:
        return Expression(sql, grade=grade)
    return Expression(
        sql, frozenset().union(*(argument.sources for argument in arguments)), grade
    )


def concat(*parts: Expression) -> Expression:
    return call("concat", *parts)


def raw(sql: str, depends_on: Iterable[str] | None = None) -> Expression:
    """Wrap raw SQL. Without ``depends_on`` its lineage is opaque, and projections that use it can't be published."""
    if depends_on is None:
        return Expression(f"({sql})", grade=Grade.OPAQUE)
    return Expression(f"({sql})", frozenset(depends_on), Grade.DECLARED)
