"""Tests for SQL dialect functions: SQLite is checked against Python's sqlite3, the others against documented results."""

import sqlite3
from contextlib import closing
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from docloom.functions.dialects import DIALECTS, get_dialect_function
from docloom.jobs.scalars.migration import dialect_migration_report
from docloom.jobs.scalars.parity import STANDARD_CALLS, dialect_function_parity
from docloom.operators.frames import constant_rows
from tests.compare import read_table_rows

# A Sunday, at a time that falls in the DST gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 45, 123456)
JAN_31 = datetime(2024, 1, 31, 23)
FEB_29 = datetime(2024, 2, 29, 1)

COMMON_DIALECT_CASES = [
    ("upper", "a", "A"),
    ("lower", "A", "a"),
    ("ltrim", " a ", "a "),
    ("rtrim", " a ", " a"),
    ("trim", " a\t", "a\t"),
    ("replace", "aba", "a", "c", "cbc"),
    ("coalesce", None, None, 3, 3),
    ("nullif", 1, 1, None),
    ("abs", -2, 2),
    ("round", Decimal("-2.5"), -3),
    ("sign", -0.5, -1),
]
SERVER_DIALECT_CASES = [
    ("reverse", "a🧀", "🧀a"),
    ("floor", -1.5, -2),
    ("power", 2, 3, 8),
    ("sqrt", 9, 3),
    ("sqrt", -1, None),
]

# Test cases by dialect, as (function name, *arguments, expected result).
DOCUMENTED_CASES = {
    "sqlserver": [
        ("len", " é  ", 2),
        ("datalength", "é🧀", 6),
        ("substring", "abcd", 0, 3, "ab"),
        ("left", "abc", 2, "ab"),
        ("right", "abc", 5, "abc"),
        ("charindex", "b", "abcb", 3, 4),
        ("charindex", "", "a", 0),
        ("ceiling", 1.2, 2),
        ("charindex", "a", "a", -1, 1),
        ("concat", "a", None, "b", "ab"),
        ("concat_ws", None, "a", None, "b", "ab"),
        ("replicate", "ab", 2, "abab"),
        ("replicate", "a", -1, None),
        ("power", 2, -1, 0),
        ("power", 2.0, -1, 0.5),
        ("power", Decimal("2.0"), -2, 0.3),
        ("power", 0, -1, None),
        ("isnull", None, "x", "x"),
        ("year", DST_GAP_TIMESTAMP, 2024),
        ("month", DST_GAP_TIMESTAMP, 3),
        ("day", DST_GAP_TIMESTAMP, 10),
        ("datepart", "dw", DST_GAP_TIMESTAMP, 1),
        ("datepart", "wk", DST_GAP_TIMESTAMP, 11),
        ("datepart", "iso_week", DST_GAP_TIMESTAMP, 10),
        ("datepart", "ms", DST_GAP_TIMESTAMP, 123),
        ("dateadd", "mm", 1, JAN_31, datetime(2024, 2, 29, 23)),
        ("eomonth", JAN_31, 1, date(2024, 2, 29)),
        ("datediff", "month", JAN_31, FEB_29, 1),
        ("datediff", "year", datetime(2023, 12, 31), JAN_31, 1),
        (
            "datediff",
            "week",
            DST_GAP_TIMESTAMP - timedelta(hours=3),
            DST_GAP_TIMESTAMP,
            1,
        ),
        ("datediff", "hh", DST_GAP_TIMESTAMP, datetime(2024, 3, 10, 1, 59), -1),
        (
            "datediff",
            "minute",
            datetime(1969, 12, 31, 23, 59, 59),
            datetime(1970, 1, 1),
            1,
        ),
    ],
    "postgres": [
        ("char_length", "é", 1),
        ("character_length", "", 0),
        ("length", "a ", 2),
        ("btrim", " a ", "a"),
        ("substring", "abcd", -1, 4, "ab"),
        ("position", "b", "ab", 2),
        ("strpos", "ab", "c", 0),
        ("repeat", "a", -1, ""),
        ("concat", None, "b", "b"),
        ("concat_ws", None, "a", "b", None),
        ("left", "abcde", -2, "abc"),
        ("right", "abcde", -2, "cde"),
        ("lpad", "hi", 5, "xy", "xyxhi"),
        ("rpad", "hello", 2, "x", "he"),
        ("initcap", "o'neil mc-X 1a", "O'Neil Mc-X 1a"),
        ("ceil", -1.5, -1),
        ("ceiling", 1, 1),
        ("mod", -9, 4, -1),
        ("trunc", Decimal("-42.438"), 2, Decimal("-42.43")),
        ("date_trunc", "hour", DST_GAP_TIMESTAMP, datetime(2024, 3, 10, 2)),
        ("date_trunc", "week", DST_GAP_TIMESTAMP, datetime(2024, 3, 4)),
        ("date_part", "dow", DST_GAP_TIMESTAMP, 0),
        ("extract", "isodow", DST_GAP_TIMESTAMP, 7),
        ("date_part", "second", DST_GAP_TIMESTAMP, 45.123456),
        ("date_part", "epoch", datetime(1970, 1, 2), 86400),
        ("age", datetime(2001, 4, 10), datetime(1957, 6, 13), (43 * 12 + 9, 27, 0)),
        ("age", JAN_31, FEB_29, (0, -28, -7200)),
        ("make_date", 2024, 2, 29, date(2024, 2, 29)),
        ("make_date", 2023, 2, 29, None),
        ("make_time", 8, 15, 23.5, timedelta(hours=8, minutes=15, seconds=23.5)),
    ],
    "mysql": [
        ("char_length", "é", 1),
        ("character_length", "🧀", 1),
        ("length", "é", 2),
        ("substring", "abc", -2, "bc"),
        ("substr", "abc", 0, 2, ""),
        ("mid", "abc", -4, 3, ""),
        ("instr", "ab", "b", 2),
        ("locate", "a", "aba", 2, 3),
        ("position", "x", "a", 0),
        ("concat", "a", None, None),
        ("concat_ws", ",", "a", None, "", "a,"),
        ("left", "abc", -1, ""),
        ("right", "abc", 1, "c"),
        ("repeat", "a", 3, "aaa"),
        ("lpad", "hi", -1, "?", None),
        ("rpad", "hi", 3, "?", "hi?"),
        ("space", 2, "  "),
        ("ascii", "é", 195),
        ("ascii", "", 0),
        ("char", 77, "M"),
        ("ifnull", None, 1, 1),
        ("if", False, 1, 2, 2),
        ("ceil", 0.1, 1),
        ("ceiling", -0.1, 0),
        ("pow", 2, -2, 0.25),
        ("mod", 5, 0, None),
        ("truncate", 199, -2, 100),
        ("extract", "MICROSECOND", DST_GAP_TIMESTAMP, 123456),
        ("year", DST_GAP_TIMESTAMP, 2024),
        ("quarter", DST_GAP_TIMESTAMP, 1),
        ("month", DST_GAP_TIMESTAMP, 3),
        ("day", DST_GAP_TIMESTAMP, 10),
        ("hour", DST_GAP_TIMESTAMP, 2),
        ("minute", DST_GAP_TIMESTAMP, 30),
        ("second", DST_GAP_TIMESTAMP, 45),
        ("dayofweek", DST_GAP_TIMESTAMP, 1),
        ("dayofyear", DST_GAP_TIMESTAMP, 70),
        ("datediff", JAN_31, FEB_29, -29),
        ("date_add", JAN_31, "INTERVAL 1 MONTH", datetime(2024, 2, 29, 23)),
        ("last_day", DST_GAP_TIMESTAMP, date(2024, 3, 31)),
        ("date_sub", FEB_29, "2 hour", datetime(2024, 2, 28, 23)),
        ("timestampdiff", "MONTH", JAN_31, FEB_29, 0),
        ("timestampdiff", "MONTH", DST_GAP_TIMESTAMP, JAN_31, -1),
        ("timestampdiff", "DAY", JAN_31, FEB_29, 28),
        (
            "date_format",
            DST_GAP_TIMESTAMP,
            "%W %e %b at %T o'clock",
            "Sunday 10 Mar at 02:30:45 o'clock",
        ),
        ("date_format", DST_GAP_TIMESTAMP, "%M%m %D 100%% %q", "March03 10th 100% q"),
        (
            "date_format",
            datetime(1999, 1, 1),
            "%D %w %U %u %X-%V %x-%v",
            "1st 5 00 00 1998-52 1998-53",
        ),
        (
            "date_format",
            datetime(2008, 12, 31),
            "%U %u %X-%V %x-%v",
            "52 53 2008-52 2009-01",
        ),
        ("cast", -1, "UNSIGNED", 2**64 - 1),
        ("cast", "12.9abc", "SIGNED", 12),
        ("cast", 12.9, "SIGNED", 13),
        ("cast", "x", "DECIMAL(5, 2)", 0),
        ("convert", "2024-02-30", "DATE", None),
        ("convert", 5, "CHAR", "5"),
    ],
    "oracle": [
        ("length", "", None),
        ("trim", "  ", None),
        ("substr", "ABCDEFG", -5, 4, "CDEF"),
        ("substr", "abc", 0, 2, "ab"),
        ("substr", "abc", 2, 0, None),
        ("replace", "abc", "b", None, "ac"),
        ("replace", "abc", "", "x", "abc"),
        ("instr", "CORPORATE FLOOR", "OR", 3, 2, 14),
        ("instr", "CORPORATE FLOOR", "OR", -3, 2, 2),
        ("instr", "aaa", "aa", -1, 2),
        ("instr", "ab", "b", 1, 3, 0),
        ("instr", "a", "", None),
        ("concat", None, "a", "a"),
        ("lpad", "a", 3, "  a"),
        ("rpad", "a", 3, "*", "a**"),
        ("initcap", "the-soap", "The-Soap"),
        ("ascii", "Q", 81),
        ("translate", "a*b c", " *", "_", "ab_c"),
        ("chr", 8364, "€"),
        ("nvl", "", "x", "x"),
        ("nvl", 0, 1, 0),
        ("nvl2", "", 1, 2, 2),
        ("decode", None, 1, "one", None, "null", "other", "null"),
        ("ceil", 0.5, 1),
        ("mod", 11, 0, 11),
        ("trunc", Decimal("15.79"), 15),
        ("trunc", -1.5e-7, 0),
        ("trunc", -(2**62) - 1, -(2**62) - 1),
        ("trunc", DST_GAP_TIMESTAMP, datetime(2024, 3, 10)),
        ("trunc", DST_GAP_TIMESTAMP, "MM", datetime(2024, 3, 1)),
        ("trunc", FEB_29, "DAY", datetime(2024, 2, 25)),
        ("extract", "HOUR", DST_GAP_TIMESTAMP, 2),
        ("add_months", FEB_29, 1, datetime(2024, 3, 31, 1)),
        ("months_between", FEB_29, JAN_31, 1),
        ("months_between", datetime(1995, 2, 2), datetime(1995, 1, 1), 1 + 1 / 31),
        ("next_day", FEB_29, "THURSDAY", datetime(2024, 3, 7, 1)),
        ("last_day", DST_GAP_TIMESTAMP, DST_GAP_TIMESTAMP.replace(day=31)),
        ("to_char", Decimal("-0.50"), "-.5"),
        ("to_char", Decimal("100.00"), "100"),
        ("to_char", DST_GAP_TIMESTAMP, "YYYY-MM-DD HH24:MI", "2024-03-10 02:30"),
        ("to_char", Decimal("-12.345"), "9990.99", "  -12.35"),
        ("to_char", 1234, "FM9,999", "1,234"),
        ("to_date", "10/03/2024 02", "DD/MM/YYYY HH24", datetime(2024, 3, 10, 2)),
        ("to_char", DST_GAP_TIMESTAMP, "DD-MON-YYYY", "10-MAR-2024"),
        (
            "to_char",
            DST_GAP_TIMESTAMP,
            'Day|fmmonth "in Q"Q, HH AM|fmHH.FF3',
            "Sunday   |march in Q1, 2 AM|02.123",
        ),
        (
            "to_char",
            DST_GAP_TIMESTAMP,
            "IYYY IW WW W DDD D J SSSSS",
            "2024 10 10 2 070 1 2460380 09045",
        ),
        ("to_date", "5/3/2024", "DD/MM/YYYY", datetime(2024, 3, 5)),
        ("to_date", "20240305", "YYYY-MM-DD HH24:MI:SS", datetime(2024, 3, 5)),
        (
            "to_date",
            "january 15, 1989, 11:05 pm",
            "Month dd, YYYY, HH:MI AM",
            datetime(1989, 1, 15, 23, 5),
        ),
        ("to_date", "27-OCT-98", "DD-MON-RR", datetime(1998, 10, 27)),
        ("to_date", "2024 60", "YYYY DDD", datetime(2024, 2, 29)),
        ("to_date", "2023 366", "YYYY DDD", None),
        ("to_date", "5/3", "DD/MM/YYYY", None),
        ("to_date", "30/02/2024", "DD/MM/YYYY", None),
        ("to_number", "1.5", 1.5),
        ("to_number", "-1,200", "9,999", -1200),
    ],
}

# Expected results of the current date/time functions when as_of is DST_GAP_TIMESTAMP.
# PySpark converts time-zone-aware timestamps to the system's local time zone on collect.
_LOCAL_TIMESTAMP = (
    DST_GAP_TIMESTAMP.replace(tzinfo=UTC).astimezone().replace(tzinfo=None)
)
_CURRENT_DATE_AND_TIME = {
    "current_date": DST_GAP_TIMESTAMP.date(),
    "current_time": DST_GAP_TIMESTAMP - datetime(2024, 3, 10),
}
CLOCK_FUNCTION_CASES = {
    "sqlserver": dict.fromkeys(
        ["getdate", "sysdatetime", "getutcdate", "sysutcdatetime"], DST_GAP_TIMESTAMP
    ),
    "postgres": {"now": _LOCAL_TIMESTAMP, "current_timestamp": _LOCAL_TIMESTAMP}
    | _CURRENT_DATE_AND_TIME,
    "sqlite": {"datetime": "2024-03-10 02:30:45"},
    "mysql": dict.fromkeys(["now", "sysdate", "current_timestamp"], DST_GAP_TIMESTAMP)
    | {
        "curdate": _CURRENT_DATE_AND_TIME["current_date"],
        "curtime": _CURRENT_DATE_AND_TIME["current_time"],
    }
    | _CURRENT_DATE_AND_TIME,
    "oracle": dict.fromkeys(
        ["sysdate", "current_date"], DST_GAP_TIMESTAMP.replace(microsecond=0)
    )
    | dict.fromkeys(["systimestamp", "current_timestamp"], _LOCAL_TIMESTAMP),
}

_TEXTS = ["", " Crème É ", "it's🧀", None]
TIME_VALUES = [
    *(
        "2024-01-31",
        "2024-01-31 10:30",
        "2024-03-10 02:30:45",
        "2023-01-01T23:59:59.125",
        "2024-02-29T00:00Z",
    ),
    *(
        "1969-12-31T23:30:00-00:15",
        "2024-12-30 01:00 +02:00",
        "10:30",
        "10:30:00",
        "10:30:00.5Z",
    ),
    *(
        "2460000.5",
        "2460000.123456",
        "1700000000",
        "2024-13-01",
        "2024-1-1",
        "25:00",
        "soon",
        "",
        None,
    ),
]
_MODIFIERS = [
    *(
        "+1 month",
        "-1 years",
        "1.5 months",
        "-0.5 year",
        "+1.5 days",
        "3 hours",
        "-90 minutes",
        "0.25 seconds",
    ),
    *(
        "+01:30",
        "-00:00:30.5",
        "start of day",
        "start of month",
        "START OF YEAR",
        "weekday 0",
        "weekday 3",
    ),
    *("unixepoch", "julianday", "auto", "some day"),
]
# Call templates in which None is a placeholder for each entry in TIME_VALUES.
SQLITE_TIME_CALLS = [
    *product(["date", "time", "datetime", "julianday", "unixepoch"], [None]),
    *product(["julianday"], [None], _MODIFIERS),
    ("datetime", None, "auto", "start of month", "+1 month", "-1 day"),
    *product(
        ["strftime"],
        ["%Y%m%d %j %H:%M:%S %f", "%s %J", "%Y-%W day %w, 100%%", "%!"],
        [None],
    ),
]
# These cases need a newer SQLite version or depend on the time zone, so they use documented results.
NEWER_SQLITE_CASES = [
    (
        "strftime",
        "%G %g %V %U %u %e|%k|%l %I %p %P",
        "2023-01-01 13:05",
        "2022 22 52 01 7  1|13| 1 01 PM pm",
    ),
    ("strftime", "%F %T %R", "2023-01-01 13:05", "2023-01-01 13:05:00 13:05"),
    ("date", "2024-01-31", "+1 month", "floor", "2024-02-29"),
    ("date", "2024-01-31", "+1 month", "ceiling", "2024-03-02"),
    ("datetime", "2024-01-15", "-0001-02-03 04:05", "2022-11-11 19:55:00"),
    ("time", "10:30:00.25", "subsec", "10:30:00.250"),
    ("unixepoch", "1970-01-01 00:00:01.5", "subsec", 1.5),
    ("time", "2024-07-01 12:00", "localtime", "08:00:00"),
    ("time", "2024-07-01 12:00", "utc", "16:00:00"),
]
SQLITE_CALLS = [
    *(case[:-1] for case in COMMON_DIALECT_CASES if case[0] != "round"),
    *product(["length", "upper", "lower", "unicode"], _TEXTS),
    *product(["hex", "quote", "typeof"], [*_TEXTS, 12, 1.5, b"\0\xff"]),
    *product(["substr"], ["abcde"], [-7, -2, 0, 2, 9], [-3, 0, 2, 9]),
    *product(["substring"], ["abcde"], [-7, -2, 0, 9]),
    ("date", 2460000.5),
    # Tested without modifiers, since some make older SQLite versions drop the UTC offset of a time-only value.
    ("datetime", "10:30:00.5+14:00"),
    ("datetime", 1700000000, "unixepoch"),
    *product(["min", "max", "ifnull"], [1, None], [2]),
    ("instr", "é🧀a", "a"),
    ("char", 129472),
    ("zeroblob", 2),
    ("iif", True, 1, 2),
    ("round", 2.5),
    ("round", 15, -1),
    ("printf", "%05d%%", 12),
    ("printf", "%.2f", 3),
    ("printf", "<%s>", None),
    *product(
        ["printf"],
        ["%i", "%+5d|", "%-5ld|", "%.4d", "%,d", "%#x", "%o", "%e", "%g", "%8.3G"],
        [1234, "2.5x"],
    ),
    *product(["printf"], ["%q", "%Q", "%w", "%-6s|", "%.2s"], ["it's", None]),
    ("printf", "%c%u %s and %d", "xyz", -1, "three"),
]


def evaluate(spark, dialect: str, calls, as_of: datetime | None = None) -> list:
    columns = [
        get_dialect_function(dialect, name, as_of)(*args) for name, *args in calls
    ]
    return list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize("dialect", DOCUMENTED_CASES)
def test_functions_match_documented_results(spark, dialect):
    cases = [*COMMON_DIALECT_CASES, *SERVER_DIALECT_CASES, *DOCUMENTED_CASES[dialect]]
    results = evaluate(spark, dialect, [case[:-1] for case in cases])
    assert [
        (case, result) for case, result in zip(cases, results) if result != case[-1]
    ] == []


def test_sqlite_functions_match_sqlite3(spark):
    with closing(sqlite3.connect(":memory:")) as conn:
        expected = [
            conn.execute(
                f"SELECT {name}({', '.join('?' * len(args))})", args
            ).fetchone()[0]
            for name, *args in SQLITE_CALLS
        ]
    expected = [
        pytest.approx(value, rel=1e-14) if isinstance(value, float) else value
        for value in expected
    ]
    comparisons = zip(SQLITE_CALLS, evaluate(spark, "sqlite", SQLITE_CALLS), expected)
    assert [(call, got, want) for call, got, want in comparisons if got != want] == []


def test_sqlite_time_values_modifiers_and_format_codes_match_sqlite3(spark):
    def fill_placeholders(args: list, value) -> list:
        return [value if arg is None else arg for arg in args]

    columns = (
        get_dialect_function("sqlite", name)(*fill_placeholders(args, col("value")))
        for name, *args in SQLITE_TIME_CALLS
    )
    actual_rows = (
        constant_rows(spark, zip(TIME_VALUES), "value string")
        .select("value", *columns)
        .collect()
    )
    with closing(sqlite3.connect(":memory:")) as conn:
        comparisons = [
            (value, name, args, got, want)
            for value, *results in actual_rows
            for (name, *args), got in zip(SQLITE_TIME_CALLS, results, strict=True)
            for (want,) in conn.execute(
                f"SELECT {name}({', '.join('?' * len(args))})",
                fill_placeholders(args, value),
            )
        ]
    assert [
        comparison for comparison in comparisons if comparison[-2] != comparison[-1]
    ] == []
    assert evaluate(spark, "sqlite", [case[:-1] for case in NEWER_SQLITE_CASES]) == [
        case[-1] for case in NEWER_SQLITE_CASES
    ]


def test_numeric_arguments_accept_columns(spark):
    df = constant_rows(spark, [(2,), (-1,), (None,)], "n int")
    calls = [
        ("sqlserver", "ROUND", Decimal("995.125"), col("n")),
        ("mysql", "TRUNCATE", -995.125, col("n")),
        ("sqlite", "ROUND", 995.125, col("n")),
        ("oracle", "INSTR", "abcabca", "a", col("n")),
        ("oracle", "INSTR", "abcabca", "a", 1, col("n")),
    ]
    actual = df.select(
        *(get_dialect_function(dialect, name)(*args) for dialect, name, *args in calls)
    ).collect()
    assert actual == [
        (Decimal("995.13"), -995.12, 995.13, 4, 4),
        (1000, -990, 995, 7, None),
        (None,) * 5,
    ]


@pytest.mark.parametrize("dialect", CLOCK_FUNCTION_CASES)
def test_clock_functions_return_as_of_timestamp(spark, dialect):
    assert evaluate(
        spark, dialect, zip(CLOCK_FUNCTION_CASES[dialect]), DST_GAP_TIMESTAMP
    ) == list(CLOCK_FUNCTION_CASES[dialect].values())


def test_clock_functions_default_to_current_time_in_session_time_zone(spark):
    before = datetime.now(UTC).replace(tzinfo=None)
    local, utc = evaluate(spark, "sqlserver", [("getdate",), ("getutcdate",)])
    assert before <= utc <= datetime.now(UTC).replace(tzinfo=None) and (
        utc - local
    ) / timedelta(hours=1) in (4, 5)


def test_random_functions_return_distinct_values_per_row(spark):
    random_df = spark.range(50).select(
        get_dialect_function("sqlite", "RANDOM")(),
        get_dialect_function("mysql", "RAND")(),
    )
    sqlite_values, mysql_values = map(set, zip(*random_df.collect()))
    assert (
        len(sqlite_values) == len(mysql_values) == 50
        and min(sqlite_values) < -(2**32)
        and all(0 <= value < 1 for value in mysql_values)
    )


@pytest.mark.parametrize("dialect", DIALECTS)
def test_every_dialect_function_has_a_test_case(dialect):
    dialect_cases = (
        SQLITE_CALLS + SQLITE_TIME_CALLS
        if dialect == "sqlite"
        else SERVER_DIALECT_CASES + DOCUMENTED_CASES[dialect]
    )
    tested_functions = {case[0] for case in COMMON_DIALECT_CASES + dialect_cases} | set(
        CLOCK_FUNCTION_CASES[dialect]
    )
    assert tested_functions == set(DIALECTS[dialect]) - {"rand", "random"}


def test_unsupported_function_or_format_code_raises(spark):
    with pytest.raises(LookupError, match="postgres has no function LEN"):
        get_dialect_function("postgres", "LEN")
    with pytest.raises(ValueError, match="TZR"):
        get_dialect_function("oracle", "TO_CHAR")(col("moment"), "YYYY TZR")


def test_parity_job_evaluates_requested_function_on_every_row(spark, odd_source):
    result_df = dialect_function_parity(
        spark, odd_source, "postgres", "left", ["company_name", "-3"]
    )
    assert dict(result_df.select("row_key", "value").collect()) == {
        row["customer_id"]: row["company_name"] and row["company_name"][:-3]
        for row in read_table_rows(odd_source, "customer_accounts")
    }


def test_parity_job_evaluates_standard_calls_on_every_row(spark, odd_source):
    actual = {
        row[:4]: row.value
        for row in dialect_function_parity(spark, odd_source).collect()
    }
    assert len(actual) == sum(
        len(read_table_rows(odd_source, table)) * len(calls)
        for table, calls in STANDARD_CALLS.items()
    )
    assert {key[2:] for key in actual} == {
        key[2:] for key, value in actual.items() if value is not None
    }
    assert {value for key, value in actual.items() if key[3] == "GETDATE()"} == {
        "2025-01-01 00:00:00"
    }
    for order in read_table_rows(odd_source, "order_headers"):
        key = "order_headers", str(order["order_id"]), "oracle", "TRUNC(order_date)"
        assert actual[key] == (
            order["order_date"] and f"{order['order_date'].date()} 00:00:00"
        )


def test_migration_report_counts_mismatched_rows(spark, odd_source):
    report = {
        (row.dialect, row.function_name): row
        for row in dialect_migration_report(spark, odd_source).collect()
    }
    countries = [
        row["country"]
        for row in read_table_rows(odd_source, "customer_accounts")
        if row["country"] is not None
    ]
    assert (
        report["sqlserver", "LEN"].rows_differing
        == sum(country.endswith(" ") for country in countries)
        > 0
    )
    assert (
        report["mysql", "LENGTH"].rows_differing
        == sum(not country.isascii() for country in countries)
        > 0
    )
    assert report["oracle", "LENGTH"].rows_differing == countries.count("") > 0
    assert report["postgres", "LENGTH"].rows_differing == 0
