"""Numeric functions with no built-in Spark equivalent."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    concat,
    floor,
    isnotnull,
    least,
    left,
    length,
    lit,
    ltrim,
    overlay,
    regexp_extract,
    repeat,
    replace,
    rpad,
    rtrim,
    shiftrightunsigned,
    signum,
    sqrt,
    struct,
    substr,
    substring,
    substring_index,
    translate,
    trim,
    try_multiply,
    typeof,
    upper,
    when,
    xxhash64,
)

from docloom.functions.binding import bind_once
from docloom.functions.typed import try_cast_to, is_type_category

MAX_PRECISION = 38
# Scale for numbers parsed from strings when none is specified.
DEFAULT_SCALE = 18

NUMBER_PATTERN = r"\A[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d{1,3})?\z"

# Clamp limit for counts and positions: no string or number is this long, and the sum of two still fits in an int.
_MAX_INT_ARG = 2**30 - 1


def truncate(number: Column, decimals: int = 0) -> Column:
    """Truncate a decimal toward zero using exact arithmetic."""
    return when(number < 0, ceil(number, decimals)).otherwise(floor(number, decimals))


def round_half_away(number: Column, decimals: Column | int = 0) -> Column:
    """Round any numeric type half away from zero. ``decimals`` may vary per row; overflow returns null."""
    if isinstance(decimals, int) and 0 <= decimals <= MAX_PRECISION:
        return F.round(number, decimals)
    return _round_to_scale(number, decimals, toward_zero=False)


def round_toward_zero(number: Column, decimals: Column | int = 0) -> Column:
    """Like :func:`round_half_away`, but truncate the extra digits."""
    return _round_to_scale(number, decimals, toward_zero=True)


def to_clamped_int(number: Column | int) -> Column:
    """Clamp a position, length or scale and cast it to the ``int`` Spark functions expect, truncating any fraction."""
    value = lit(number).try_cast("double")
    return (
        when(F.abs(value) > _MAX_INT_ARG, signum(value) * _MAX_INT_ARG)
        .otherwise(value)
        .try_cast("int")
    )


def to_decimal_string(number: Column) -> Column:
    """Format a number as a string, with ``E`` marking any exponent. Doubles use the shortest round-trip form."""
    text = number.try_cast("string")
    return when(is_type_category(number, "number"), text).otherwise(upper(trim(text)))


def scaled_digits(
    text: Column, decimals: Column, *, toward_zero: bool = False
) -> Column:
    """Multiply a decimal string by ``10 ** decimals`` and round to an integer, omitting the sign and leading zeros."""

    def round_digits(parts: Column) -> Column:
        digits = parts["digits"]
        num_digits = parts["point"] + decimals
        truncated = rpad(digits, when(num_digits < 0, 0).otherwise(num_digits), "0")
        if toward_zero:
            return truncated
        # Add one with carry: trailing nines become zeros and the preceding digit is incremented.
        prefix = rtrim(concat(lit("0"), truncated), lit("9"))
        incremented = overlay(
            prefix,
            translate(substring(prefix, -1, 1), "012345678", "123456789"),
            length(prefix),
        )
        rounds_up = (num_digits >= 0) & (substr(digits, num_digits + 1, lit(1)) >= "5")
        return when(rounds_up, rpad(incremented, num_digits + 1, "0")).otherwise(
            truncated
        )

    return ltrim(bind_once(_parse_decimal_digits(text), round_digits), lit("0"))


def magnitude(text: Column) -> Column:
    """Return the base-10 exponent of the first non-zero digit of a decimal string."""
    parts = _parse_decimal_digits(text)
    return (
        parts["point"]
        - 1
        - length(parts["digits"])
        + length(ltrim(parts["digits"], lit("0")))
    )


def to_exact_decimal(number: Column, scale: int) -> Column:
    """Cast a number or numeric string to a decimal of the given scale; return null if it would round or overflow."""

    def cast_losslessly(text: Column) -> Column:
        parts = _parse_decimal_digits(text)
        required_digits = length(rtrim(parts["digits"], lit("0")))
        fits_scale = text.rlike(NUMBER_PATTERN) & (
            (required_digits == 0) | (required_digits <= parts["point"] + scale)
        )
        return when(fits_scale, text.try_cast(f"decimal({MAX_PRECISION}, {scale})"))

    return bind_once(to_decimal_string(number), cast_losslessly)


def absolute(number: Column) -> Column:
    """Return the absolute value, or null for an integer type's minimum value, which would overflow."""
    safe_abs = when(
        isnotnull(try_multiply(number, lit(-1).cast("tinyint"))), F.abs(number)
    )
    # Spark keeps only 34 digits of precision when negating a decimal.
    is_high_precision = typeof(number).rlike(r"^decimal\(3[5-8]")
    return when(
        is_high_precision,
        try_cast_to(ltrim(to_decimal_string(number), lit("-")), typeof(safe_abs)),
    ).otherwise(safe_abs)


def real_power(base: Column, exponent: Column) -> Column:
    """Return ``base ** exponent``, or null if the result is complex or overflows."""
    return when(F.abs(power := F.pow(base, exponent)) < float("inf"), power)


def sign(number: Column) -> Column:
    return signum(number).try_cast("int")


def square_root(number: Column) -> Column:
    """Return the square root, or null rather than NaN for a negative number."""
    return when(number >= 0, sqrt(number))


def mean_to_cents(total: Column, count: Column) -> Column:
    """Divide a two-decimal amount by a positive count, rounding half away from zero to the nearest cent.

    Avoids double rounding: decimal division already rounds to six places, which misrounds values just below a half.
    """
    cents = call_function("div", F.abs(total) * 200 + count, count * 2)
    return ((cents * sign(total)).cast("decimal(20, 0)") / 100).cast("decimal(18, 2)")


def deterministic_uniform(seed: int, *key: Column | str) -> Column:
    """Hash a key to a uniform value in [0, 1). Unlike ``rand``, the result is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(2**53)


def _parse_decimal_digits(text: Column) -> Column:
    """Parse a decimal string into a struct of its ``digits`` and the position of the decimal ``point``."""
    mantissa = ltrim(substring_index(text, "E", 1), lit("+-"))
    exponent = when(
        text.contains("E"), substring_index(text, "E", -1).try_cast("smallint")
    ).otherwise(0)
    point_pos = length(substring_index(mantissa, ".", 1)) + exponent
    return struct(replace(mantissa, lit(".")).alias("digits"), point_pos.alias("point"))


def _round_to_scale(
    number: Column, decimals: Column | int, toward_zero: bool
) -> Column:
    """Round via the digit string, because Spark's rounding requires a constant scale and fails on overflow."""
    target_scale = to_clamped_int(decimals)

    def round_string(text: Column) -> Column:
        def format_digits(digits: Column) -> Column:
            suffix = when(target_scale > 0, concat(lit("E-"), target_scale)).otherwise(
                repeat(lit("0"), -target_scale)
            )
            return when(digits == "", "0").otherwise(
                concat(regexp_extract(text, "^-?", 0), digits, suffix)
            )

        parts = _parse_decimal_digits(text)
        is_not_finite = isnotnull(target_scale) & ~text.rlike(NUMBER_PATTERN)
        is_unchanged = (
            parts["point"] + target_scale >= length(parts["digits"])
        ) | is_not_finite
        rounded = when(is_unchanged, text).otherwise(
            bind_once(
                scaled_digits(text, target_scale, toward_zero=toward_zero),
                format_digits,
            )
        )
        if not toward_zero:
            return rounded
        # Fast path: a decimal with no exponent can be truncated with a much cheaper substring.
        is_plain_decimal = (
            typeof(number).startswith("decimal")
            & (target_scale >= 0)
            & ~text.contains("E")
        )
        return when(
            is_plain_decimal,
            left(text, length(substring_index(text, ".", 1)) + 1 + target_scale),
        ).otherwise(rounded)

    input_scale = regexp_extract(typeof(number), r"^decimal\(\d+,(\d+)", 1).try_cast(
        "int"
    )
    result_scale = (
        least(input_scale, lit(max(decimals, 0)))
        if isinstance(decimals, int)
        else input_scale
    )
    result_type = (
        when(
            isnotnull(input_scale),
            concat(lit(f"decimal({MAX_PRECISION},"), result_scale, lit(")")),
        )
        .when(is_type_category(number, "number"), typeof(number))
        .otherwise("double")
    )
    return try_cast_to(bind_once(to_decimal_string(number), round_string), result_type)
