"""Formatting and parsing with Oracle number format models, using the symbols of Oracle's default territory.

Numbers are formatted from their decimal string, so results are exact for any type, magnitude and scale. Rounding that
string requires higher-order functions, which Spark evaluates in interpreted mode. Where the model allows, integers and
decimals are therefore rounded with a cast instead, so that formatting can use codegen.
"""

import re
from dataclasses import dataclass
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    format_string,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    lpad,
    ltrim,
    replace,
    right,
    rtrim,
    substring,
    substring_index,
    translate,
    trim,
    try_add,
    try_multiply,
    when,
)

from docloom.functions import numbers
from docloom.functions.binding import bind_once
from docloom.functions.typed import is_type_category

# Maps currency elements to (symbol, reserved width).
_CURRENCIES = {
    "": ("", 0),
    "$": ("$", 1),
    "L": ("$", 10),
    "U": ("$", 10),
    "C": ("USD", 7),
}

# Maps sign elements to (positive prefix, positive suffix, negative prefix, negative suffix).
_SIGNS = {
    "": ("", "", "-", ""),
    "S": ("+", "", "-", ""),
    "S last": ("", "+", "", "-"),
    "MI last": ("", " ", "", "-"),
    "PR last": ("", " ", "<", ">"),
}

# Roman numerals for 0 to 9, and the letters substituted for I, V and X in each place from thousands down to ones.
_ROMAN_DIGITS = ("", "I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX")
_ROMAN_PLACES = ("M--", "CDM", "XLC", "IVX")

_DECIMAL_MODEL_PATTERN = re.compile(
    r"""(?P<sign>S?) (?P<blank>B?) (?P<currency>[$LUC]?) (?=[.DV]?[09])
    (?P<whole>(?:[09]+(?:[,G][09]+)*)?) (?P<point>[.DV]?) (?P<decimals>[09]*) (?P<exponent>(?:EEEE)?)
    (?P<last_currency>[$LUC]?) (?P<last_sign>S|MI|PR|)""",
    re.VERBOSE,
)
_HEX_DIGITS_PER_LIMB = 12


@dataclass(frozen=True)
class NumberModel:
    """Base class for number format models. Output is padded to ``width`` unless ``is_compact`` (``FM`` mode) is set."""

    is_compact: bool
    width: int

    def write(self, number: Column) -> Column:
        """Format a number or numeric string, rounding half away from zero. On overflow, fill the output with ``#``."""

        def format_any_type(text: Column) -> Column:
            body = when(
                is_type_category(number, "exact") | text.rlike(numbers.NUMBER_PATTERN),
                self._body(text),
            )
            is_number = is_type_category(number, "number") | text.rlike(
                numbers.NUMBER_PATTERN
            )
            return self._padded(body, isnotnull(text) & is_number)

        decimal_string = numbers.to_decimal_string(number)
        generic_result = bind_once(decimal_string, format_any_type)
        if (fast_path_body := self._body_by_cast(decimal_string)) is None:
            return generic_result
        return when(
            is_type_category(number, "exact"),
            self._padded(fast_path_body, isnotnull(decimal_string)),
        ).otherwise(generic_result)

    def read(self, text: Column) -> Column:
        """Parse a string into a number with the model's full scale. Return null if it doesn't match the model."""
        raise ValueError("this number format model cannot be read")

    def _body(self, text: Column) -> Column:
        """Format the output of ``to_decimal_string`` without padding. Return null on overflow."""
        raise NotImplementedError

    def _body_by_cast(self, text: Column) -> Column | None:
        """Format an integer or decimal like ``_body``, but without higher-order functions.

        Return None if the model cannot be implemented with a cast.
        """
        return None

    def _padded(self, body: Column, is_number: Column) -> Column:
        """Apply padding and the overflow marker.

        ``body`` is kept outside conditional branches so that Spark's subexpression elimination applies to it.
        """
        formatted = rtrim(body) if self.is_compact else lpad(body, self.width, " ")
        return coalesce(formatted, when(is_number, "#" * self.width))


def parse_number_model(model: str) -> NumberModel | None:
    """None for text that is no number model. One with elements that exclude each other is an error."""
    is_compact = model[:2].upper() == "FM"
    elements = model[2:] if is_compact else model
    if re.fullmatch("0*[Xx]+", elements):
        return _HexModel(is_compact, len(elements) + 1, elements)
    if elements.upper() == "RN":
        return _RomanModel(is_compact, 15, elements[0].islower())
    if not (model_match := _DECIMAL_MODEL_PATTERN.fullmatch(elements.upper())):
        return None
    parts = model_match.groupdict()
    used_chars = set(model_match[0])
    conflicts = (
        parts["sign"] and parts["last_sign"],
        parts["currency"] and parts["last_currency"],
        used_chars & set(",.") and used_chars & set("GD"),
        parts["exponent"] and (used_chars & set(",GV") or not parts["whole"]),
    )
    if any(conflicts):
        raise ValueError(
            f"the elements of the number format {model!r} exclude each other"
        )
    numeric_width = len(
        parts["whole"] + parts["point"].replace("V", "") + parts["decimals"]
    )
    affix_width = (
        1
        + (parts["last_sign"] == "PR")
        + _CURRENCIES[parts["currency"] or parts["last_currency"]][1]
    )
    return _DecimalModel(
        is_compact, numeric_width + affix_width + 5 * bool(parts["exponent"]), **parts
    )


@dataclass(frozen=True)
class _DecimalModel(NumberModel):
    sign: str
    blank: str
    currency: str
    whole: str
    point: str
    decimals: str
    exponent: str
    last_currency: str
    last_sign: str

    @property
    def _groups(self) -> list[int]:
        return (
            [1]
            if self.exponent
            else [len(group) for group in re.split("[,G]", self.whole)]
        )

    @property
    def _forced_digits(self) -> int:
        """Minimum number of integer digits to output, including leading zeros."""
        return len(re.sub("[,G]", "", self.whole).lstrip("9"))

    def _frame(self, is_negative: bool) -> tuple[str, str]:
        """Return the prefix and suffix (sign and currency symbol) that surround the digits."""
        prefix, suffix = _SIGNS[
            f"{self.last_sign} last" if self.last_sign else self.sign
        ][2 * is_negative :][:2]
        return (
            prefix + _CURRENCIES[self.currency][0],
            _CURRENCIES[self.last_currency][0] + suffix,
        )

    def _body(self, text: Column) -> Column:
        def format_digits(digits: Column, *exponent: Column) -> Column:
            formatted = self._in_frame(text, self._laid_out(digits), *exponent)
            return (
                when(digits == "", "").otherwise(formatted) if self.blank else formatted
            )

        if not self.exponent:
            return bind_once(
                numbers.scaled_digits(text, lit(len(self.decimals))), format_digits
            )

        def format_scientific(digits: Column) -> Column:
            # Rounding up may have added a digit.
            power = when(digits == "", 0).otherwise(
                magnitude + length(digits) - len(self.decimals) - 1
            )
            return format_digits(
                substring(digits, 1, len(self.decimals) + 1),
                format_string("E%+03d", power),
            )

        magnitude = numbers.magnitude(text)
        return bind_once(
            numbers.scaled_digits(text, len(self.decimals) - magnitude),
            format_scientific,
        )

    def _body_by_cast(self, text: Column) -> Column | None:
        scale = len(self.decimals)
        group_sizes = self._groups
        is_simple_model = self.whole and not (
            self.blank or self.exponent or self.point == "V"
        )
        if not is_simple_model or sum(group_sizes) + scale > numbers.MAX_PRECISION:
            return None
        # The decimal type has exactly the model's precision and scale, so values that overflow become null.
        rounded = text.try_cast(
            f"decimal({sum(group_sizes) + scale}, {scale})"
        ).try_cast("string")
        fraction = self._trimmed(substring(rounded, -scale, scale))
        integer_digits = ltrim(substring_index(rounded, ".", 1), lit("-0"))
        min_digits = (
            lit(self._forced_digits)
            if self._forced_digits
            else (fraction == "").cast("int")
        )
        integer_part = lpad(
            integer_digits, greatest(length(integer_digits), min_digits), "0"
        )
        if len(group_sizes) > 1:
            group_starts = accumulate(group_sizes, initial=-sum(group_sizes))
            grouped = concat_ws(
                ",",
                *(
                    substring(integer_part, start, size)
                    for start, size in zip(group_starts, group_sizes)
                ),
            )
            integer_part = ltrim(grouped, lit(","))
        return self._in_frame(
            text, integer_part, lit("." if self.point else ""), fraction
        )

    def _in_frame(self, text: Column, *parts: Column) -> Column:
        prefix, suffix = (
            when(text.startswith("-"), negative).otherwise(positive)
            for positive, negative in zip(
                self._frame(False), self._frame(True), strict=True
            )
        )
        return concat(prefix, *parts, suffix)

    def _trimmed(self, fraction: Column) -> Column:
        """Strip optional trailing zeros from the fractional part in fill mode."""
        if not (self.is_compact and self.point != "V" and self.decimals.endswith("9")):
            return fraction
        min_scale = len(self.decimals.rstrip("9"))
        optional_digits = rtrim(
            substring(fraction, min_scale + 1, len(self.decimals)), lit("0")
        )
        return concat(substring(fraction, 1, min_scale), optional_digits)

    def _laid_out(self, digits: Column) -> Column:
        """Insert group separators and the decimal point into a digit string that has no leading zeros."""
        scale = len(self.decimals)
        group_sizes = self._groups
        padded = lpad(digits, sum(group_sizes) + scale, "0")
        group_starts = accumulate(group_sizes, initial=1)
        grouped = concat_ws(
            ",",
            *(
                substring(padded, start, size)
                for start, size in zip(group_starts, group_sizes)
            ),
        )
        fraction = self._trimmed(substring(padded, sum(group_sizes) + 1, scale))

        integer_length = length(digits) - scale
        min_digits = lit(1 if self.exponent else self._forced_digits)
        digit_count = greatest(
            integer_length,
            when(integer_length > 0, min_digits) if self.blank else min_digits,
            (fraction == "").cast("int"),
        )
        # widths[n] is the number of characters, including separators, spanned by the rightmost n digits.
        widths = [
            0,
            *(
                position
                for position, char in enumerate(reversed(self.whole), 1)
                if char in "09"
            ),
        ]
        integer_part = right(
            grouped, get(lit(widths[: sum(group_sizes) + 1]), digit_count)
        )
        return concat(
            integer_part, lit("." if self.point in (".", "D") else ""), fraction
        )

    def read(self, text: Column) -> Column:
        if self.point == "V":
            return super().read(text)
        group_sizes = self._groups
        scale = len(self.decimals)
        separator = ",?" if "G" in self.whole else ","
        integer_patterns = (
            rf"\d{{1,{size}}}"
            + "".join(
                rf"{separator}\d{{{next_size}}}"
                for next_size in group_sizes[index + 1 :]
            )
            for index, size in enumerate(group_sizes)
            if size
        )
        number_pattern = rf"(?=\.?\d)(?:{'|'.join(integer_patterns)})?" + (
            rf"(?:\.\d{{0,{scale}}})?" if self.point else ""
        )
        number_pattern += r"E[-+]\d{1,3}" if self.exponent else ""
        matches_positive, matches_negative = (
            text.rlike(
                rf"\A *{re.escape(prefix)}{number_pattern}{re.escape(suffix.rstrip())} *\z"
            )
            for prefix, suffix in map(self._frame, (False, True))
        )
        unsigned = replace(btrim(text, lit(" +-<>$USD")), lit(","))
        signed = when(matches_positive, unsigned).when(
            matches_negative, concat(lit("-"), unsigned)
        )
        if self.exponent or scale > numbers.MAX_PRECISION:
            return numbers.to_exact_decimal(
                signed, min(max(scale, numbers.DEFAULT_SCALE), numbers.MAX_PRECISION)
            )
        return signed.try_cast(f"decimal({numbers.MAX_PRECISION}, {scale})")


@dataclass(frozen=True)
class _HexModel(NumberModel):
    """Hexadecimal format model. Decimals can exceed 64 bits, so they are converted in three limbs."""

    elements: str

    def _body(self, text: Column) -> Column:
        def to_hex(integer_value: Column) -> Column:
            base, base_squared = (
                lit(Decimal(16 ** (_HEX_DIGITS_PER_LIMB * power))) for power in (1, 2)
            )
            limbs = (
                call_function("div", integer_value, base_squared),
                call_function("div", integer_value % base_squared, base),
                integer_value % base,
            )
            return ltrim(
                concat(
                    *(
                        lpad(F.hex(limb.cast("long")), _HEX_DIGITS_PER_LIMB, "0")
                        for limb in limbs
                    )
                ),
                lit("0"),
            )

        rounded = when(
            ~text.startswith("-"), text.try_cast(f"decimal({numbers.MAX_PRECISION}, 0)")
        )
        return bind_once(bind_once(rounded, to_hex), self._laid_out)

    def _body_by_cast(self, text: Column) -> Column | None:
        if len(self.elements) > _HEX_DIGITS_PER_LIMB:
            return None
        rounded = when(~text.startswith("-"), text.try_cast("decimal(18, 0)"))
        return self._laid_out(F.hex(rounded.cast("long")))

    def _laid_out(self, digits: Column) -> Column:
        min_digits = lit(len(self.elements) if self.elements.startswith("0") else 1)
        padded = lpad(digits, greatest(length(digits), min_digits), "0")
        formatted = when(length(digits) <= len(self.elements), padded)
        return lower(formatted) if "x" in self.elements else formatted

    def read(self, text: Column) -> Column:
        digits = ltrim(trim(text), lit("0"))
        is_valid = text.rlike(rf"\A *[0-9A-Fa-f]{{1,{len(self.elements)}}} *\z") & (
            length(digits) <= 3 * _HEX_DIGITS_PER_LIMB
        )
        number = lit(0)
        for limb_index in range(3):
            limb = conv(
                substring(
                    lpad(digits, 3 * _HEX_DIGITS_PER_LIMB, "0"),
                    1 + limb_index * _HEX_DIGITS_PER_LIMB,
                    _HEX_DIGITS_PER_LIMB,
                ),
                16,
                10,
            )
            shifted = try_multiply(number, lit(16**_HEX_DIGITS_PER_LIMB))
            number = try_add(shifted, limb.cast(f"decimal({numbers.MAX_PRECISION}, 0)"))
        return when(is_valid, number)


@dataclass(frozen=True)
class _RomanModel(NumberModel):
    is_lower: bool

    def _body(self, text: Column) -> Column:
        rounded = text.try_cast("decimal(4, 0)")
        digits = lpad(rounded.cast("string"), 4, "0")
        numeral_parts = (
            translate(
                get(
                    lit(list(_ROMAN_DIGITS)),
                    substring(digits, position, 1).try_cast("int"),
                ),
                "IVX",
                letters,
            )
            for position, letters in enumerate(_ROMAN_PLACES, 1)
        )
        numeral = when(rounded.between(1, 3999), concat(*numeral_parts))
        return lower(numeral) if self.is_lower else numeral
