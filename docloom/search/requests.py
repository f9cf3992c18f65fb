"""Validate saved search and analytics requests against a domain and compile them to Spark SQL conditions.

A request's filter is a JSON tree over logical field names. Leaves are ``["Term", field, text]``,
``["Terms", field, [texts]]``, ``["Match", field, text]``, ``["Prefix", field, text]`` and
``["Range", field, min, max]``; branches are ``["And", [trees]]``, ``["Or", [trees]]`` and ``["Not", tree]``.
"""

import hashlib
import json
import re
import string
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from docloom.functions.literals import sql_literal
from docloom.functions.text import build_phrase_pattern, query_tokens

# Requests are compiled into the query plan, so they are fetched to the driver in batches of this size.
REQUEST_BATCH_SIZE = 2000

_JSON_WHITESPACE = re.compile(r"[ \t\n\r]*")

# Numeric fields are monetary amounts, stored with four decimal places.
_MONEY_QUANTUM = Decimal("0.0001")
_MONEY_LIMIT = Decimal("1e33")


class ValidationIssue(NamedTuple):
    """A validation error for one filter node or aggregation of a request."""

    field_name: str | None
    operation: str | None
    message: str


class LeafPredicate(NamedTuple):
    """A SQL predicate on a single field."""

    field: str
    sql: str

    @property
    def name(self) -> str:
        """The alias of this leaf in a request's condition. Identical leaves share an alias across requests."""
        return "_leaf_" + hashlib.sha256(self.sql.encode()).hexdigest()[:24]


@dataclass(frozen=True)
class Request:
    """A validated request. ``condition`` is SQL over the ``leaves`` aliases, usable only if ``problems`` is empty."""

    request_id: int
    condition: str
    leaves: Sequence[LeafPredicate]
    aggregations: Sequence[Row] | None
    problems: Sequence[ValidationIssue]


@dataclass(frozen=True)
class Domain(ABC):
    """The allowed fields for each operation and aggregation type, and the semantics of leaf predicates."""

    name: str
    operations: Mapping[str, Collection[str]]
    aggregations: Mapping[str, Collection[str]]

    def terms(self, field: str, values: Sequence[str]) -> str:
        return (
            f"{field} IN ({', '.join(map(sql_literal, values))})" if values else "FALSE"
        )

    @abstractmethod
    def match(self, field: str, text: str) -> str: ...

    @abstractmethod
    def prefix(self, field: str, text: str) -> str: ...

    @abstractmethod
    def bounds(self, low: Decimal | None, high: Decimal | None) -> list[str]: ...

    @abstractmethod
    def with_null_rule(self, leaf: str) -> str:
        """Apply the domain's null semantics to a leaf, which evaluates to null when its field is null."""


class IndexDomain(Domain):
    """Search index semantics: exact prefixes, phrase matches, exclusive bounds, and false for a missing field."""

    def match(self, field: str, text: str) -> str:
        terms = query_tokens(text)
        return (
            f"lower({field}) RLIKE {sql_literal(build_phrase_pattern(terms))}"
            if terms
            else "FALSE"
        )

    def prefix(self, field: str, text: str) -> str:
        return f"startswith({field}, {sql_literal(text)})"

    def bounds(self, low: Decimal | None, high: Decimal | None) -> list[str]:
        return [
            *_compile_range_bound(">", low, ROUND_FLOOR),
            *_compile_range_bound("<", high, ROUND_CEILING),
        ]

    def with_null_rule(self, leaf: str) -> str:
        return f"coalesce({leaf}, FALSE)"


class SqlDomain(Domain):
    """SQL table semantics: ASCII case-insensitive ``LIKE``, inclusive bounds, and three-valued logic for nulls."""

    def match(self, field: str, text: str) -> str:
        return _ascii_ilike_prefix(field, f"%{text}")

    def prefix(self, field: str, text: str) -> str:
        return _ascii_ilike_prefix(field, text)

    def bounds(self, low: Decimal | None, high: Decimal | None) -> list[str]:
        return [
            *_compile_range_bound(">=", low, ROUND_CEILING),
            *_compile_range_bound("<=", high, ROUND_FLOOR),
        ]

    def with_null_rule(self, leaf: str) -> str:
        return leaf


@dataclass
class _CaseExpression:
    """A condition stored as a flat list of SQL ``WHEN`` clauses, in reverse order, plus an ``ELSE`` value.

    An AND or OR node extends the clause list of its largest operand and nests only the others. This keeps the
    nesting depth of the generated SQL logarithmic in the size of the tree, however deep the tree is.
    """

    otherwise: str
    cases: list[str]
    size: int = 1

    @property
    def sql(self) -> str:
        return (
            f"CASE {' '.join(reversed(self.cases))} ELSE {self.otherwise} END"
            if self.cases
            else self.otherwise
        )


def iter_request_batches(
    requests_df: DataFrame, domain: Domain
) -> Iterator[list[Request]]:
    """Validate a domain's saved requests and yield them in bounded batches, including the invalid ones."""
    rows = requests_df.filter(col("domain_name") == domain.name).toLocalIterator()
    for batch in batched(rows, REQUEST_BATCH_SIZE):
        yield [
            validate_request(
                row.request_id, row.predicate_json, row.aggregations, domain
            )
            for row in batch
        ]


def validate_request(
    request_id: int,
    filter_json: str | None,
    aggregations: Sequence[Row] | None,
    domain: Domain,
) -> Request:
    """Validate and compile a request, collecting all issues instead of stopping at the first."""
    leaves: list[LeafPredicate] = []
    issues: list[ValidationIssue] = []
    condition = "TRUE"
    if filter_json is not None:
        try:
            condition = _compile_condition(
                _parse_filter_tree(filter_json), domain, leaves, issues
            )
        except (ValueError, ArithmeticError, RecursionError) as error:
            issues = [ValidationIssue(None, None, f"unreadable filter: {error}")]
    for aggregation in aggregations or ():
        kind, field = (
            (aggregation.kind, aggregation.field_name) if aggregation else (None, None)
        )
        if field not in domain.aggregations.get(kind, ()):
            issues.append(
                ValidationIssue(
                    field, kind, f"{domain.name} has no aggregation {kind} on {field}"
                )
            )
    return Request(request_id, condition, leaves, aggregations, issues)


def _parse_filter_tree(text: str) -> Any:
    """Parse JSON with exact ``Decimal`` numbers.

    Arrays are parsed iteratively because ``json.loads`` hits the recursion limit when they are deeply nested.
    """
    decoder = json.JSONDecoder(
        parse_int=Decimal, parse_float=Decimal, parse_constant=_reject_json_constant
    )
    open_arrays = [[]]
    position = 0
    after_value = False
    while (position := _JSON_WHITESPACE.match(text, position).end()) < len(text):
        char = text[position]
        position = position + 1
        in_array = len(open_arrays) > 1
        if char == "]" and in_array and (after_value or not open_arrays[-1]):
            open_arrays[-2].append(open_arrays.pop())
        elif after_value:
            if char != "," or not in_array:
                raise ValueError(f"unexpected {char!r} at character {position}")
        elif char == "[":
            open_arrays.append([])
        else:
            value, position = decoder.raw_decode(text, position - 1)
            open_arrays[-1].append(value)
        after_value = char not in "[,"
    if len(open_arrays) > 1 or not after_value:
        raise ValueError("the text ends too early")
    return open_arrays[0][0]


def _compile_condition(
    tree: Any,
    domain: Domain,
    leaves: list[LeafPredicate],
    issues: list[ValidationIssue],
) -> str:
    """Compile a filter tree to a boolean SQL expression, appending to ``leaves`` and ``issues`` in place.

    Negations are pushed down to the leaves, so unknown (null) can be treated as false everywhere above them.
    """
    stack, steps = [(tree, False)], []
    while stack:
        match stack.pop():
            case ["Not", child], negated:
                stack.append((child, not negated))
            case ["And" | "Or" as boolean_op, list(children)], negated:
                steps.append(((boolean_op == "And") != negated, len(children)))
                stack += [(child, negated) for child in reversed(children)]
            case node, negated:
                leaf_sql = _compile_leaf(node, domain, leaves, issues)
                steps.append(
                    _CaseExpression(f"({leaf_sql} IS {sql_literal(not negated)})", [])
                )

    operands: list[_CaseExpression] = []
    for step in reversed(steps):
        if not isinstance(step, _CaseExpression):
            is_and, operand_count = step
            step = _combine_operands(
                is_and, [operands.pop() for _ in range(operand_count)]
            )
        operands.append(step)
    return operands[0].sql


def _combine_operands(is_and: bool, operands: list[_CaseExpression]) -> _CaseExpression:
    *others, largest = sorted(operands, key=lambda operand: operand.size) or [
        _CaseExpression(sql_literal(is_and), [])
    ]
    for other in others:
        largest.cases.append(
            f"WHEN NOT {other.sql} THEN FALSE"
            if is_and
            else f"WHEN {other.sql} THEN TRUE"
        )
        largest.size += other.size
    return largest


def _compile_leaf(
    node: Any,
    domain: Domain,
    leaves: list[LeafPredicate],
    issues: list[ValidationIssue],
) -> str:
    match node:
        case ["Term", str(field), str(text)]:
            condition = domain.terms(field, [text])
        case ["Terms", str(field), list(values)] if all(
            isinstance(value, str) for value in values
        ):
            condition = domain.terms(field, values)
        case ["Match", str(field), str(text)]:
            condition = domain.match(field, text)
        case ["Prefix", str(field), str(text)]:
            condition = domain.prefix(field, text)
        case [
            "Range",
            str(field),
            Decimal() | None as low,
            Decimal() | None as high,
        ] if (low, high) != (None, None):
            condition = " AND ".join(
                f"{field} {bound}" for bound in domain.bounds(low, high)
            )
        case _:
            names = (
                [part if isinstance(part, str) else None for part in node[:2]]
                if isinstance(node, list)
                else []
            )
            operation, field = [*names, None, None][:2]
            issues.append(
                ValidationIssue(field, operation, "not a known form of filter")
            )
            return "FALSE"

    # Only field names in the domain's allowlist may appear in the generated SQL.
    if field not in domain.operations.get(node[0], ()):
        issues.append(
            ValidationIssue(
                field, node[0], f"{domain.name} has no operation {node[0]} on {field}"
            )
        )
        return "FALSE"
    if condition == "FALSE":
        return condition
    leaves.append(LeafPredicate(field, condition))
    return domain.with_null_rule(leaves[-1].name)


def _compile_range_bound(
    comparison: str, value: Decimal | None, rounding: str
) -> list[str]:
    """Compile a range bound, clamped and rounded to a representable amount that matches exactly the same values."""
    if value is None:
        return []
    quantized = min(max(value, -_MONEY_LIMIT), _MONEY_LIMIT).quantize(
        _MONEY_QUANTUM, rounding, Context(prec=38)
    )
    return [f"{comparison} {sql_literal(quantized)}"]


def _ascii_ilike_prefix(field: str, pattern: str) -> str:
    """Compile a ``LIKE`` prefix pattern to ``RLIKE``. Java's case-insensitive flag folds ASCII letters only."""
    replacements = {"%": ".*", "_": "."} | {
        char: "\\" + char for char in string.punctuation if char not in "%_"
    }
    regex = "".join(replacements.get(char, char) for char in pattern.strip("%"))
    return f"{field} RLIKE {sql_literal(('(?is)' if pattern.startswith('%') else r'(?is)\A') + regex)}"


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
