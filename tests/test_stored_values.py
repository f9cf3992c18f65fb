"""Test number format models and stored time parsing against Python references and documented results."""

import math
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col

from docloom.functions.dialects import get_dialect_function
from docloom.functions.literals import literal
from docloom.functions.stored_times import (
    epoch_seconds_to_timestamp,
    parse_epoch_seconds,
)
from docloom.jobs.scalars.stored_values import number_format_models, stored_time_values
from docloom.operators.frames import constant_rows
from tests.compare import assert_same_rows, read_table_rows

TO_CHAR, TO_NUMBER = (
    get_dialect_function("oracle", name) for name in ("TO_CHAR", "TO_NUMBER")
)
EPOCH = datetime(1970, 1, 1)

FORMAT_CASES = [
    (12.5, "FM999.99", "12.5"),
    (0.5, "999.99", "    .50"),
    (0, "99.99", "   .00"),
    (Decimal("-0.001"), "99.99", "  -.00"),
    (Decimal("-0.2"), "90.99", " -0.20"),
    (0, "9999", "    0"),
    (0, "FM999.99", "0."),
    (0, "FM999.00", ".00"),
    (7, "0,009", " 0,007"),
    (123, "9G999D99", "   123.00"),
    (Decimal("999.995"), "FM999.99", "#######"),
    (Decimal("0.5"), ".9", " .5"),
    (Decimal("123.45"), "FM999.009", "123.45"),
    (Decimal("123.0"), "FM999.009", "123.00"),
    (12.5, "S999.99", " +12.50"),
    (-1234567890, "9999999999S", "1234567890-"),
    (-12.5, "999.99MI", " 12.50-"),
    (12.5, "FM999.99MI", "12.5"),
    (-5, "99PR", " <5>"),
    (5, "99PR", "  5 "),
    (Decimal("123.45"), "L999.99", "          $123.45"),
    (-5, "$99", " -$5"),
    (5, "FM9C", "5USD"),
    (0, "B90.99", "      "),
    (1, "B9999", "    1"),
    (Decimal("1.235"), "99V99", "  124"),
    (Decimal("123.456"), "9.9EEEE", "  1.2E+02"),
    (1e123, "9.9EEEE", " 1.0E+123"),
    (-0.000996, "FM9.0EEEE", "-1.0E-03"),
    (0, "9.9EEEE", "  0.0E+00"),
    (255, "XX", " FF"),
    (254.5, "fm000x", "00ff"),
    (256, "XX", "###"),
    (-1, "FMXX", "###"),
    (Decimal(2**120 + 11), "FM" + "X" * 40, f"{2**120 + 11:X}"),
    (1994, "RN", "        MCMXCIV"),
    (4, "FMrn", "iv"),
    (0, "RN", "#" * 15),
    (-(2**63), "FM" + "9" * 19, str(-(2**63))),
    (1.5e50, "FM" + "9" * 60, "15" + "0" * 49),
    (1.25e-45, "FM." + "9" * 46, "." + "0" * 44 + "13"),
    (float("nan"), "99", "###"),
    (" 1.5e1 ", "99", " 15"),
    ("junk", "99", None),
    (None, "99", None),
    (datetime(2024, 1, 2), "99", None),
    (5, "YYYY", None),
    ("2024-01-02", "DD.MM.", "02.01."),
]
PARSE_CASES = [
    ("0.000000000012", None, Decimal("1.2e-11")),
    ("1" * 37 + ".5", None, Decimal("1" * 37 + ".5")),
    ("junk", None, None),
    ("NaN", None, None),
    ("." + "0" * 29 + "7", "9." + "9" * 30, Decimal("7e-30")),
    (".5" + "0" * 44, "." + "9" * 45, Decimal("0.5")),
    (".5" + "0" * 43 + "1", "." + "9" * 45, None),
    ("1.234", "9.99", None),
    ("1234", "999", None),
    ("12,34", "9,999", None),
    ("1234", "9G999", 1234),
    ("5", "S9", None),
    ("-5", "9MI", None),
    ("$5", "9", None),
    ("", "9", None),
    ("ff", "XX", 255),
    ("F" * 36, "X" * 40, None),
]


def reference_format_number(number: Decimal, model: str) -> str:
    """Format a number in plain Python, supporting only the format models the job uses."""
    is_compact = model.startswith("FM")
    model = model.removeprefix("FM")
    digits = re.sub("S|MI", "", model)
    width, (whole, _, decimals) = len(digits) + 1 + 9 * ("L" in model), digits.lstrip(
        "L"
    ).partition(".")
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        text = (
            f"{number:X}"
            if "X" in model
            else format(abs(number), f"{',' * (',' in model)}.{len(decimals)}f")
        )
    if len(text.partition(".")[0]) > len(whole) or text.startswith("-"):
        return "#" * width
    if decimals and "0" not in whole:
        text = text.removeprefix("0")
    if is_compact and "0" not in decimals:
        text = re.sub(r"^\.$", "0.", text.rstrip("0"))
    text = "$" * ("L" in model) + text
    minus = "-" * (number < 0)
    text = (
        text + (minus or " ")
        if "MI" in model
        else (minus or "+" * ("S" in model)) + text
    )
    return text if is_compact else text.rjust(width)


def reference_parse_timestamp(value: str | None) -> datetime | None:
    date = r"(\d{4})-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
    clock = r"([01]\d|2[0-3]):([0-5]\d)"
    time = rf"{clock}(?::([0-5]\d)(?:\.\d+)?)?(?:Z|([+-]){clock})?"
    if not (match := re.fullmatch(rf"{date}(?:[ T]{time})?", value or "")):
        return None
    parts = (part if part in "+-" else int(part) for part in match.groups("0"))
    year, month, day, hour, minute, second, sign, *zone = parts
    utc_offset = timedelta(hours=zone[0], minutes=zone[1]) * (-1 if sign == "-" else 1)
    return (
        datetime(year, month, 1, hour, minute, second) + timedelta(day - 1) - utc_offset
    )


def test_format_models_match_documented_results(spark):
    actual = (
        spark.range(1)
        .select(*(TO_CHAR(*case[:2]).alias("text") for case in FORMAT_CASES))
        .first()
    )
    assert [
        (case, text) for case, text in zip(FORMAT_CASES, actual) if text != case[2]
    ] == []
    actual = (
        spark.range(1)
        .select(*(TO_NUMBER(*case[:2]).alias("number") for case in PARSE_CASES))
        .first()
    )
    assert [
        (case, number) for case, number in zip(PARSE_CASES, actual) if number != case[2]
    ] == []


def test_to_char_and_to_number_round_trip(spark):
    models = "9,999,990.999 FMS9999999.999 L9G999G999D999MI FM$9999999.999PR 0000000.000CS 9.9999999999EEEE".split()
    values = [
        Decimal(text)
        for text in ("0", "0.001", "-0.5", "12", "-1000", "999.999", "-7654321.125")
    ]
    number = col("number")
    parsed_cols = (TO_NUMBER(col(f"text_{i}"), model) for i, model in enumerate(models))
    text_cols = {f"text_{i}": TO_CHAR(number, model) for i, model in enumerate(models)}
    df = (
        constant_rows(spark, zip(values), "number decimal(10, 3)")
        .withColumns(text_cols)
        .select(number, *parsed_cols)
    )
    assert [set(row) for row in df.collect()] == [{value} for value in values]


def test_to_number_without_model_never_rounds_string_column(spark):
    text_df = constant_rows(
        spark, zip(["0.000000000012", "1e-30", " 2.50 ", "0e-99"]), "text string"
    )
    actual = text_df.select(
        TO_NUMBER(col("text")), TO_NUMBER(col("text"), None, 30)
    ).collect()
    assert actual == [
        (Decimal("1.2e-11"),) * 2,
        (None, Decimal("1e-30")),
        (2.5, 2.5),
        (0, 0),
    ]


@pytest.mark.parametrize("model", ["S99MI", "$9L", "9,999D9", "9,9.9EEEE"])
def test_rejects_mutually_exclusive_format_elements(spark, model):
    with pytest.raises(ValueError, match="exclude each other"):
        TO_CHAR(1, model)


def test_number_format_models_matches_reference(spark, any_source):
    def build_expected_row(line: dict) -> dict:
        sales = line["unit_price"] * line["quantity"] * (1 - line["discount"])
        ledger = reference_format_number(sales, "99,990.99MI")
        return {
            "order_id": line["order_id"],
            "product_id": line["product_id"],
            "plain_text": reference_format_number(line["unit_price"], "999.99"),
            "compact_text": reference_format_number(line["unit_price"], "FM999.99"),
            "signed_text": reference_format_number(line["discount"], "S0.9"),
            "hex_text": reference_format_number(line["quantity"], "XX"),
            "ledger_text": ledger,
            "money_text": reference_format_number(sales, "FML99,990.00"),
            "ledger_value": (
                None
                if "#" in ledger
                else sales.quantize(Decimal("0.01"), ROUND_HALF_UP)
            ),
        }

    assert_same_rows(
        number_format_models(spark, any_source),
        map(build_expected_row, read_table_rows(any_source, "order_details")),
    )


def test_number_format_models_avoids_lambdas_that_block_codegen(spark, sample_source):
    plan = (
        number_format_models(spark, sample_source)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert "lambdafunction" not in plan


@pytest.mark.parametrize("kind", ["bigint", "decimal(10, 3)", "decimal(38, 12)"])
def test_exact_numeric_and_string_inputs_format_identically(spark, kind):
    models = "999.99 FM999.99 S0.9 9999 FM99. 9,099PR 9G99G990D009MI FML99,990.00 FM9,999.909CS XX fm000x".split()
    models += [
        "9" * 26 + "." + "9" * 12,
        "9" * 27 + "." + "9" * 12,
        "X" * 12,
        "X" * 13,
        "FM.99",
        "B90.9",
        "FM99V99",
    ]
    magnitudes = f"0 1e-12 0.004 0.005 0.5 0.95 7 100 255.5 999.994 999.995 1000 99999.995 {16**12 - 1} {16**12} 9e25"
    values = [
        None,
        str(-(2**63)),
        *(sign + magnitude for magnitude in magnitudes.split() for sign in "+-"),
    ]
    input_df = constant_rows(spark, zip(values), "given string")
    numbers_df = input_df.select(
        col("given").cast("decimal(38, 12)").try_cast(kind).alias("number")
    )
    as_number, as_text = (
        numbers_df.select(
            *(TO_CHAR(value, model).alias("text") for model in models)
        ).collect()
        for value in (col("number"), col("number").cast("string"))
    )
    assert as_number == as_text
    assert set(as_number[0]) == {None}


def test_stored_time_format_is_inferred_from_value(spark):
    cases = {
        ("2024-02-31", False): "2024-03-02 00:00:00",
        ("2023-02-29T23:30-01:00", False): "2023-03-02 00:30:00",
        ("2024-03-10 02:30:59.99999Z", False): "2024-03-10 02:30:59",
        ("00:10+05:30", False): "1999-12-31 18:40:00",
        ("12:34:56", False): "2000-01-01 12:34:56",
        ("now", False): "2025-01-01 00:00:00",
        ("2440587.5", False): "1970-01-01 00:00:00",
        ("2460310.6", False): "2024-01-01 02:24:00",
        ("2440587.5", True): "1970-01-29 05:56:27",
        ("-0.5", True): "1969-12-31 23:59:59",
    }
    unparseable = (
        "2024-02-32",
        "2024-13-01",
        "24:00",
        "1:00",
        "2024-01-01Z",
        "31/01/2025",
        "1e99",
        "-1",
        "",
        None,
    )
    cases |= {(value, False): None for value in unparseable}
    seconds = parse_epoch_seconds(
        col("value"), literal(datetime(2025, 1, 1)), col("declared")
    )
    parsed_df = constant_rows(spark, cases, "value string, declared boolean").select(
        "*", epoch_seconds_to_timestamp(seconds).cast("string")
    )
    assert {row[:2]: row[2] for row in parsed_df.collect()} == cases


def test_stored_time_values_matches_reference(spark, any_source):
    def build_expected_row(form: str, row_id: int, timestamp: datetime | None) -> dict:
        return {
            "form": form,
            "row_id": row_id,
            "moment": timestamp and str(timestamp),
            "epoch_seconds": timestamp
            and math.floor((timestamp - EPOCH).total_seconds()),
            "due_date": timestamp and str(timestamp.date() + timedelta(30)),
            "week_label": timestamp and timestamp.strftime("%Y-%W-%w"),
        }

    # Python's datetime does not support year 0, so its expected values are hardcoded.
    feed = {
        row["feed_no"]: row["updated_text"]
        for row in read_table_rows(any_source, "product_feed")
    }
    year_zero = {"moment": "0000-01-01 00:00:00", "epoch_seconds": -62167219200}
    year_zero |= {"due_date": "0000-01-31", "week_label": "0000-00-6"}
    expected_rows = [
        (
            build_expected_row("feed", key, None) | year_zero
            if text == "0000-01-01"
            else build_expected_row("feed", key, reference_parse_timestamp(text))
        )
        for key, text in feed.items()
    ]
    defaults_by_form = {
        "minute": {"second": 0},
        "clock": {"year": 2000, "month": 1, "day": 1},
        "julian": {"hour": 0, "minute": 0, "second": 0},
        "epoch": {},
    }
    for order in read_table_rows(any_source, "order_headers"):
        for form, defaults in defaults_by_form.items():
            ordered_at = order["order_date"] and order["order_date"].replace(
                microsecond=0, **defaults
            )
            expected_rows.append(
                build_expected_row(form, order["order_id"], ordered_at)
            )
    assert_same_rows(stored_time_values(spark, any_source), expected_rows)
