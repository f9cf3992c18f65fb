"""Text analysis: whitespace handling, tokenization, keywords and synonyms."""

import unicodedata
from collections.abc import Mapping, Sequence
from itertools import chain, groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    char_length,
    coalesce,
    concat,
    create_map,
    lit,
    lower,
    regexp_extract_all,
    transform,
    try_element_at,
    when,
)

from docloom.functions.literals import as_column

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Tokens consist of letters, marks and digits, given here as a Java character class and as Unicode categories.
TOKEN_CHARACTERS = r"\p{L}\p{M}\p{Nd}"
TOKEN_CATEGORIES = ("L", "M", "Nd")

# Strings longer than this many code points are not indexed as keywords.
MAX_KEYWORD_LENGTH = 256


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is empty or only whitespace. Null input returns null."""
    return strip(text) == ""


def keyword(text: Column | str) -> Column:
    """Return the untokenized value used for exact-match filters and buckets, or null if it is too long to index."""
    return when(char_length(text) <= MAX_KEYWORD_LENGTH, as_column(text))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase tokens, preserving order and accents. Null input returns an empty array."""
    return regexp_extract_all(
        lower(coalesce(text, lit(""))), lit(f"[{TOKEN_CHARACTERS}]+"), 0
    )


def query_tokens(query: str) -> list[str]:
    """Tokenize a query string using the same rules as :func:`tokens`."""
    groups = groupby(
        query.lower(),
        lambda character: unicodedata.category(character).startswith(TOKEN_CATEGORIES),
    )
    return ["".join(group) for is_token, group in groups if is_token]


def build_phrase_pattern(terms: Sequence[str]) -> str:
    """Build a Java regex that matches the terms as consecutive whole tokens in lowercased text."""
    token_char = f"[{TOKEN_CHARACTERS}]"
    separator = f"[^{TOKEN_CHARACTERS}]++"
    return f"(?:\\A|[^{TOKEN_CHARACTERS}]){separator.join(terms)}(?!{token_char})"


def join_padded_tokens(token_list: Column | str) -> Column:
    """Join tokens with spaces and pad both ends, so that phrase matching becomes a substring search."""
    space = lit(" ")
    return concat(space, array_join(token_list, " "), space)


def apply_synonyms(token_list: Column | str, synonyms: Mapping[str, str]) -> Column:
    """Replace tokens and phrases with their synonyms in one left-to-right pass, preferring the longest match."""
    rules = {
        " ".join(query_tokens(phrase)): synonym for phrase, synonym in synonyms.items()
    }
    if "" in rules:
        raise ValueError("every synonym rule needs at least one token to replace")
    if not rules:
        return as_column(token_list)
    phrases = sorted(
        (phrase for phrase in rules if " " in phrase), key=len, reverse=True
    )
    term_pattern = "|".join([*(f"{phrase}(?= )" for phrase in phrases), "[^ ]+"])
    lookup = create_map(*map(lit, chain.from_iterable(rules.items())))
    terms = regexp_extract_all(join_padded_tokens(token_list), lit(term_pattern), 0)
    return transform(terms, lambda term: coalesce(try_element_at(lookup, term), term))
