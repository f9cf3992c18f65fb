"""Strict parsing of pipe-delimited lines against a declared layout.

Spark's CSV reader trims numbers, rounds decimals and repairs malformed quotes, so it is unsuitable for imports
that must account for every line. Here each type is a regex that also enforces its value range, so a single match
validates a whole line, and only the fields that a query uses are cast.

A field that starts with a quote must end with its closing quote; inside, ``|`` is literal and ``""`` is an escaped
quote. Whitespace is not trimmed, and an empty field is null.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from docloom.functions.literals import sql_literal, sql_name
from docloom.operators.frames import evaluate_once, without_whole_stage_codegen


@dataclass(frozen=True)
class FieldType:
    """A field type: a regex ``pattern`` for valid values, and a SQL ``conversion`` template that casts ``{text}``."""

    pattern: str | None
    conversion: str


def _build_int_range_regex(limit: int) -> str:
    """Build a regex for the integers from 0 to ``limit``, inclusive.

    It matches numbers with fewer digits, ``limit`` itself, and same-length numbers whose first differing digit is lower.
    """
    digits = str(limit)
    alternatives = [f"[0-9]{{1,{len(digits) - 1}}}", digits]
    for index, digit in enumerate(map(int, digits)):
        if digit:
            alternatives.append(
                f"{digits[:index]}[0-{digit - 1}][0-9]{{{len(digits) - index - 1}}}"
            )
    return f"0*(?:{'|'.join(alternatives)})"


def _make_integer_type(min_value: int, max_value: int, sql_type: str) -> FieldType:
    negative_pattern = _build_int_range_regex(-min_value) if min_value else "0+"
    return FieldType(
        f"{_build_int_range_regex(max_value)}|-{negative_pattern}",
        f"try_cast({{text}} AS {sql_type})",
    )


_NON_LEAP_MONTH_DAY_PATTERN = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR_PATTERN = (
    "[0-9]{2}(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"
)

TEXT = FieldType(None, "{text}")
BIGINT = _make_integer_type(-(2**63), 2**63 - 1, "BIGINT")
INT = _make_integer_type(-(2**31), 2**31 - 1, "INT")
SMALLINT = _make_integer_type(-(2**15), 2**15 - 1, "SMALLINT")
UNSIGNED_BYTE = _make_integer_type(0, 255, "SMALLINT")
BIT = FieldType("[01]", "({text} = '1')")
FLOAT = FieldType(r"-?0*[0-9]{1,308}(?:\.[0-9]+)?", "try_cast({text} AS DOUBLE)")
MONEY = FieldType(
    r"-?0*[0-9]{1,15}(?:\.[0-9]{1,4}0*)?", "try_cast({text} AS DECIMAL(19, 4))"
)
DATE = FieldType(
    f"(?!0000)(?:[0-9]{{4}}-(?:{_NON_LEAP_MONTH_DAY_PATTERN})|(?:{_LEAP_YEAR_PATTERN})-02-29)",
    "try_cast({text} AS DATE)",
)
HEX_BYTES = FieldType("(?:[0-9A-Fa-f]{2})++", "try_to_binary({text}, 'hex')")

type Layout = Mapping[str, FieldType]

_FIELD_PATTERN = '"(?:[^"]++|"")*+"|(?!")[^|]*+'
_RAW_FIELDS_SQL = f"regexp_extract_all(concat(line_text, '|'), {sql_literal(rf'\G({_FIELD_PATTERN})\|')}, 1)"
_UNQUOTE_SQL = """IF(startswith(cell, '"'), replace(substring(cell, 2, length(cell) - 2), '""', '"'), cell)"""
_CELLS_SQL = rf"""
    IF(contains(line_text, '"'), transform({_RAW_FIELDS_SQL}, cell -> {_UNQUOTE_SQL}), split(line_text, r'\|', -1))"""


def read_records(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse ``line_text`` into typed columns, dropping malformed lines."""
    valid_df = evaluate_once(
        lines_df.filter(_build_line_validation_sql(layout.values())),
        _cells=expr(_CELLS_SQL),
    )
    return valid_df.selectExpr(*_build_conversion_exprs(layout))


def parse_lines(lines_df: DataFrame, layout: Layout) -> DataFrame:
    """Parse the ``line_text`` column of every row, adding ``status``, ``bad_field`` and the typed ``record``.

    ``status`` is ``field_count``, ``bad_value`` or ``loaded``. ``bad_field`` is the 1-based position of the
    first value that is invalid for its type. ``record`` is null unless the status is ``loaded``.
    """
    status_sql = f"""
        CASE
            WHEN {_build_line_validation_sql(layout.values())} THEN 'loaded'
            WHEN {_build_line_validation_sql([TEXT] * len(layout))} THEN 'bad_value'
            ELSE 'field_count'
        END"""
    bad_field_cases = "".join(
        f" WHEN _cells[{index}] NOT RLIKE {sql_literal(rf'\A(?:{field_type.pattern})?\z')} THEN {index + 1}"
        for index, field_type in enumerate(layout.values())
        if field_type.pattern
    )
    return lines_df.withColumns(
        {"status": expr(status_sql), "_cells": expr(_CELLS_SQL)}
    ).select(
        *lines_df.columns,
        "status",
        expr(
            f"CASE WHEN status <> 'bad_value' THEN int(NULL){bad_field_cases} END AS bad_field"
        ),
        without_whole_stage_codegen(
            f"IF(status = 'loaded', struct({', '.join(_build_conversion_exprs(layout))}), NULL)"
        ).alias("record"),
    )


def _build_line_validation_sql(field_types: Iterable[FieldType]) -> str:
    """Build SQL that checks a line has exactly these fields. Atomic groups make an invalid field fail fast."""
    field_patterns = (
        (
            f'{field_type.pattern}|"(?:{field_type.pattern})?"|'
            if field_type.pattern
            else _FIELD_PATTERN
        )
        for field_type in field_types
    )
    line_pattern = "".join(rf"(?>(?:{pattern})\|)" for pattern in field_patterns)
    return f"concat(line_text, '|') RLIKE {sql_literal(rf'\A{line_pattern}\z')}"


def _build_conversion_exprs(layout: Layout) -> list[str]:
    return [
        field_type.conversion.format(text=f"nullif(_cells[{index}], '')")
        + f" AS {sql_name(name)}"
        for index, (name, field_type) in enumerate(layout.items())
    ]
