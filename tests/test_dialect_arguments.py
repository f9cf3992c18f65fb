"""Tests for dialect functions with uncommon arguments, all input types and extreme values."""

from datetime import date, datetime, timedelta
from decimal import ROUND_DOWN, ROUND_HALF_UP, Decimal, localcontext
from itertools import product

import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from docloom.functions.dialects import DIALECTS, get_dialect_function
from docloom.operators.frames import constant_rows

TIMESTAMP = datetime(2024, 3, 10, 2, 30, 45, 623456)

# Test cases by dialect, as (function name, *arguments, documented result).
DOCUMENTED_CASES = {
    "sqlite": [
        ("char", -1, "\N{REPLACEMENT CHARACTER}"),
        ("char", 72, 1114112, 105, "H\N{REPLACEMENT CHARACTER}i"),
        ("abs", -(2**63), None),
    ],
    "sqlserver": [
        ("round", 2**63 - 1, -1, None),
        ("dateadd", "year", 8000, TIMESTAMP, None),
    ],
    "postgres": [
        ("date_trunc", "decade", TIMESTAMP, datetime(2020, 1, 1)),
        ("date_trunc", "century", datetime(2000, 12, 31), datetime(1901, 1, 1)),
        ("date_trunc", "millennium", TIMESTAMP, datetime(2001, 1, 1)),
        ("date_part", "millennium", TIMESTAMP, 3),
        ("make_time", 25, 61, 0, None),
        ("make_time", 24, 0, 0, timedelta(days=1)),
        ("make_time", 24, 0, 0.5, None),
        ("power", -8, 0.5, None),
        ("trunc", 1.5e20, 1, 1.5e20),
        ("trunc", 0.9999999999999999, 2, 0.99),
    ],
    "oracle": [
        ("trunc", TIMESTAMP, "WW", datetime(2024, 3, 4)),
        ("trunc", TIMESTAMP, "w", datetime(2024, 3, 8)),
        ("trunc", datetime(2021, 1, 2), "IYYY", datetime(2019, 12, 30)),
        ("trunc", TIMESTAMP, "CC", datetime(2001, 1, 1)),
        ("trunc", date(2024, 3, 10), date(2024, 3, 10)),
        ("trunc", Decimal("-" + "9" * 30 + ".99999999"), -(10**30) + 1),
        ("trunc", Decimal("1e-9"), 0),
        ("trunc", 1.5e300, 1.5e300),
        ("trunc", None, None),
        ("chr", -1, None),
        ("next_day", TIMESTAMP, "Mondays", TIMESTAMP + timedelta(1)),
        ("next_day", TIMESTAMP, "soon", None),
    ],
    "mysql": [
        ("date_add", TIMESTAMP, "INTERVAL '1' DAY", TIMESTAMP + timedelta(1)),
        (
            "date_add",
            TIMESTAMP,
            "INTERVAL '-1 10' DAY_HOUR",
            TIMESTAMP - timedelta(1, hours=10),
        ),
        (
            "date_add",
            TIMESTAMP,
            "INTERVAL '1:10' DAY_SECOND",
            TIMESTAMP + timedelta(seconds=70),
        ),
        (
            "date_add",
            TIMESTAMP,
            "INTERVAL '1.5' SECOND_MICROSECOND",
            TIMESTAMP + timedelta(seconds=1.5),
        ),
        (
            "date_add",
            TIMESTAMP,
            "INTERVAL 1.5 SECOND",
            TIMESTAMP + timedelta(seconds=1.5),
        ),
        ("date_add", TIMESTAMP, "INTERVAL 1.5 HOUR", TIMESTAMP + timedelta(hours=2)),
        ("date_add", TIMESTAMP, "INTERVAL 99999999999999999999 YEAR", None),
        (
            "date_sub",
            datetime(2024, 3, 31),
            "INTERVAL '1-1' YEAR_MONTH",
            datetime(2023, 2, 28),
        ),
        ("extract", "WEEK", TIMESTAMP, 10),
        ("extract", "YEAR_MONTH", TIMESTAMP, 202403),
        ("extract", "DAY_MICROSECOND", TIMESTAMP, 10023045623456),
        ("cast", "🧀bcd", "CHAR(3)", "🧀bc"),
        ("cast", True, "CHAR", "1"),
        ("cast", "a", "BINARY(3)", b"a\0\0"),
        ("cast", TIMESTAMP, "TIME", timedelta(hours=2, minutes=30, seconds=46)),
        (
            "cast",
            "-1 10:11:12.34",
            "TIME(1)",
            -timedelta(hours=34, minutes=11, seconds=12.3),
        ),
        ("cast", "2024-03-10 02:30:00", "TIME", timedelta(hours=2, minutes=30)),
        ("cast", 101112, "TIME", timedelta(hours=10, minutes=11, seconds=12)),
        ("cast", "10:61", "TIME", None),
        ("cast", TIMESTAMP, "DATETIME", datetime(2024, 3, 10, 2, 30, 46)),
        ("cast", 20240310, "DATE", date(2024, 3, 10)),
        ("cast", "2024/3/10 02:30", "DATETIME(6)", datetime(2024, 3, 10, 2, 30)),
        ("cast", "2024", "DATE", None),
        ("cast", date(2024, 3, 10), "SIGNED INTEGER", 20240310),
        ("cast", TIMESTAMP, "DECIMAL(20, 2)", Decimal("20240310023045.62")),
        ("cast", 2.5, "SIGNED", 2),
        ("cast", Decimal("2.5"), "SIGNED", 3),
        ("cast", 1e30, "SIGNED", 2**63 - 1),
        ("cast", -1000, "DECIMAL(4,2)", Decimal("-99.99")),
        ("cast", " .5e1x", "DOUBLE", 5),
    ],
}

# Function names by argument types: t = text, i = integer, x = any numeric type, m = timestamp.
SIGNATURES = {
    "x": "abs sign floor ceil ceiling sqrt round trunc",
    "xi": "round trunc truncate power mod",
    "i": "char chr space zeroblob",
    "iii": "make_date make_time",
    "t": "ascii unicode initcap quote hex to_number to_date date datetime julianday",
    "ti": "left right repeat replicate",
    "tii": "substr substring mid",
    "tit": "lpad rpad",
    "tti": "charindex locate",
    "mi": "add_months eomonth",
    "mt": "next_day",
}


@pytest.mark.parametrize("dialect", DOCUMENTED_CASES)
def test_functions_return_documented_results(spark, dialect):
    calls = (
        get_dialect_function(dialect, name)(*arguments).alias("value")
        for name, *arguments, _ in DOCUMENTED_CASES[dialect]
    )
    actual = spark.range(1).select(*calls).first()
    assert [
        (case, value)
        for case, value in zip(DOCUMENTED_CASES[dialect], actual)
        if value != case[-1]
    ] == []


@pytest.mark.parametrize(
    ("kind", "texts"),
    [
        ("decimal(38, 0)", ["123456789012345678901234", "-" + "4" * 37 + "5", "0"]),
        ("decimal(38, 37)", ["-1." + "2345" * 9 + "9", "0." + "9" * 37]),
        ("double", ["1.2345e-50", "-9.95e60", "2.675"]),
        ("bigint", ["-4999999999999999950"]),
    ],
)
def test_round_and_truncate_support_any_scale_from_a_column(spark, kind, texts):
    cases = list(product(texts, range(-62, 63)))
    number_col = col("text").cast(kind)
    scale_col = col("places")
    calls = (
        get_dialect_function("mysql", name)(number_col, scale_col)
        for name in ("ROUND", "TRUNCATE")
    )
    actual = (
        constant_rows(spark, cases, "text string, places int").select(*calls).collect()
    )
    convert = float if kind == "double" else Decimal
    with localcontext(prec=200):
        assert actual == [
            tuple(
                convert(Decimal(text).quantize(Decimal(1).scaleb(-scale), mode))
                for mode in (ROUND_HALF_UP, ROUND_DOWN)
            )
            for text, scale in cases
        ]


@pytest.mark.parametrize("dialect", DIALECTS)
def test_extreme_values_do_not_raise(spark, dialect):
    integers = [0, -1, 13, 0xD800, 2**31 - 1, -(2**31), 2**63 - 1, -(2**63), None]
    other_values = [
        ("", float("nan"), Decimal("9" * 38), datetime(1, 1, 1)),
        ("🧀 x", -1e308, Decimal("-" + "9" * 38), datetime(9999, 12, 31, 23, 59, 59)),
        ("9" * 30, float("inf"), Decimal(0), TIMESTAMP),
        ("1e999999999999", 5e-324, None, None),
    ]
    schema = "i long, t string, real double, exact decimal(38, 0), m timestamp_ntz"
    df = constant_rows(
        spark,
        ((integer, *rest) for integer, rest in product(integers, other_values)),
        schema,
    )
    failures = []
    for signature, names in SIGNATURES.items():
        for name in DIALECTS[dialect].keys() & names.split():
            column_combinations = product(
                *(
                    ("i", "real", "exact") if type_code == "x" else [type_code]
                    for type_code in signature
                )
            )
            calls = (
                get_dialect_function(dialect, name)(*map(col, columns))
                for columns in column_combinations
            )
            try:
                df.select(
                    *(length(call.cast("string")).alias("length") for call in calls)
                ).collect()
            except (PySparkException, Py4JError) as error:
                failures.append((name, signature, str(error)[:120]))
    assert not failures, failures


def test_temporal_columns_match_string_inputs_without_string_parsing(
    spark, monkeypatch
):
    timestamps = [
        TIMESTAMP,
        datetime(2023, 12, 31, 23, 59, 59, 999500),
        datetime.min,
        datetime(1969, 7, 20, 0, 0, 1, 500),
    ]
    df = constant_rows(
        spark,
        [(timestamp, timestamp.date()) for timestamp in timestamps],
        "moment timestamp_ntz, day date",
    )

    def format_datetimes(*exprs: str) -> list:
        return df.select(
            *(
                get_dialect_function("sqlite", "datetime")(F.expr(expr), "subsec")
                for expr in exprs
            )
        ).collect()

    from_strings = format_datetimes("string(moment)", "string(day)")
    monkeypatch.setattr(
        "docloom.functions.dialects.sqlite_dates._WRITTEN", "(?!)" + "()" * 7
    )
    assert (
        format_datetimes("moment", "day") == from_strings
        and from_strings[1][0] == "2024-01-01 00:00:00.000"
    )


def test_truncating_small_decimal_skips_digit_string_conversion(spark, monkeypatch):
    monkeypatch.setattr(
        "docloom.functions.numbers.scaled_digits",
        lambda *_, **__: lit(None).cast("string"),
    )
    cases = list(
        product(map(Decimal, ("-0.059", "0.000", "19.999", "-1234567.891")), range(5))
    )
    df = constant_rows(spark, cases, "number decimal(10, 3), places int")
    truncated = df.select(
        get_dialect_function("mysql", "truncate")(col("number"), col("places"))
    ).collect()
    assert truncated == [
        (number.quantize(Decimal(10) ** -scale, ROUND_DOWN),) for number, scale in cases
    ]
