"""String functions with no built-in Spark equivalent. Positions are 1-based and measured in code points."""

import string
import sys
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    char_length,
    coalesce,
    concat,
    concat_ws,
    encode,
    format_string,
    isnotnull,
    least,
    left,
    lit,
    lower,
    nullif,
    octet_length,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    rtrim,
    substr,
    transform,
    translate,
    upper,
    when,
)


def trimmed_length(text: Column) -> Column:
    """Return the length excluding trailing spaces."""
    return char_length(rtrim(text))


def utf16_bytes(text: Column) -> Column:
    """Return the UTF-16 byte length, excluding any byte order mark."""
    return octet_length(encode(text, "UTF-16LE"))


def first_code_point(text: Column) -> Column:
    """Return the first character's code point, or null for an empty string."""
    return when(text != "", F.ascii(text))


def from_code_point(code: Column) -> Column:
    """Return the character for a Unicode code point, or null if invalid. Spark's ``char`` wraps around at 256."""
    code_point = code.try_cast("int")
    return when(
        code_point.between(0, sys.maxunicode) & ~code_point.between(0xD800, 0xDFFF),
        format_string("%c", code_point),
    )


def ascii_upper(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def capitalized(word: Column) -> Column:
    """Uppercase the first character and lowercase the rest. ``initcap`` uses title case, which occasionally differs."""
    return concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))


def capitalize_words(text: Column) -> Column:
    """Capitalize each word like ``initcap``, but treat any non-alphanumeric character as a word boundary."""
    segments = regexp_extract_all(
        text, lit(r"[\p{L}\p{M}\p{Nd}]+|[^\p{L}\p{M}\p{Nd}]+"), 0
    )
    return array_join(transform(segments, capitalized), "")


def concat_present(*parts: Column) -> Column:
    """Concatenate strings, treating nulls as empty strings."""
    return concat_ws("", *parts)


def substring_between(text: Column, start: Column, stop: Column) -> Column:
    """Return the substring from ``start`` (inclusive) to ``stop`` (exclusive), ignoring out-of-range positions."""
    clamped_start = when(start < 1, 1).otherwise(start)
    return substr(text, clamped_start, stop - clamped_start)


def find_nth_occurrence(
    text: Column,
    substring: Column,
    occurrence: Column | int = 1,
    start: Column | int = 1,
) -> Column:
    """Return the position of the nth match of ``substring`` from ``start``, counting overlaps, or 0 if not found."""

    def find_next(previous_pos: Column, _: Column | int) -> Column:
        # A failed search returns null, which propagates through the remaining searches.
        return nullif(position(substring, text, previous_pos + 1), lit(0))

    initial_pos = (lit(start) - 1).cast("int")
    occurrence_col = lit(occurrence)
    if isinstance(occurrence, int):
        match_pos = reduce(find_next, range(occurrence), initial_pos)
    else:
        iterations = array_repeat(
            lit(0), least(occurrence_col, char_length(text) + 1).cast("int")
        )
        match_pos = aggregate(iterations, initial_pos, find_next)
    has_valid_args = (
        isnotnull(text)
        & isnotnull(substring)
        & isnotnull(initial_pos)
        & (occurrence_col > 0)
    )
    return when(has_valid_args, coalesce(match_pos, lit(0)))


def format_general_number(number: Column, fmt: str) -> Column:
    """Format a number with C-style ``%g``, stripping the trailing zeros that Java's formatter keeps."""
    return regexp_replace(
        format_string(fmt, number), r"(?:(\.\d*[1-9])|\.)0*(?=[eE]|$)", "$1"
    )


def quote_sql_literal(text: Column) -> Column:
    """Quote a string as a SQL literal, doubling embedded single quotes. Null becomes the string ``NULL``."""
    quote = lit("'")
    return coalesce(concat(quote, replace(text, quote, lit("''")), quote), lit("NULL"))
