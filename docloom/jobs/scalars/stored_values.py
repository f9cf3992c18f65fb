"""Format and parse numbers and timestamps in the source databases' display and storage formats."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    dayofweek,
    expr,
    floor,
    lit,
    unix_date,
)

from docloom.domain.orders import LINE_SALES_SQL
from docloom.domain.tables import load
from docloom.functions import dates
from docloom.functions.dialects import get_dialect_function
from docloom.functions.literals import literal
from docloom.functions.stored_times import (
    epoch_seconds_to_timestamp,
    parse_epoch_seconds,
)
from docloom.operators.frames import evaluate_once, spread


def number_format_models(
    spark: SparkSession,
    source: str,
    plain: str = "999.99",
    compact: str = "FM999.99",
    signed: str = "S0.9",
    hexadecimal: str = "XX",
    ledger: str = "99,990.99MI",
    money: str = "FML99,990.00",
) -> DataFrame:
    """Format order line amounts with Oracle number format models, and parse the ledger text back into a number.

    ``plain`` and ``compact`` format the price, ``signed`` the discount, ``hexadecimal`` the quantity, and ``ledger``
    and ``money`` the line sales. An amount that overflows its model is rendered as ``#`` signs, which parse as null.
    """
    to_char, to_number = (
        get_dialect_function("oracle", name) for name in ("TO_CHAR", "TO_NUMBER")
    )
    lines = (
        spread(load(spark, source, "order_details"))
        .alias("order_details")
        .withColumn("sales", expr(LINE_SALES_SQL))
    )
    format_specs = {
        "plain_text": ("unit_price", plain),
        "compact_text": ("unit_price", compact),
        "signed_text": ("discount", signed),
        "hex_text": ("quantity", hexadecimal),
        "ledger_text": ("sales", ledger),
        "money_text": ("sales", money),
    }
    text_columns = (
        to_char(col(column), model).alias(name)
        for name, (column, model) in format_specs.items()
    )
    formatted = lines.select("order_id", "product_id", *text_columns)
    return formatted.withColumn("ledger_value", to_number(col("ledger_text"), ledger))


def stored_time_values(
    spark: SparkSession,
    source: str,
    as_of: datetime = datetime(2025, 1, 1),
    due_days: int = 30,
) -> DataFrame:
    """Parse the feed's update times, and the order dates in four storage formats used by untyped databases.

    A single parser infers the format from each value; only epoch seconds must be flagged explicitly. "now" resolves to
    ``as_of``. Returns the UTC timestamp, its epoch seconds, the date ``due_days`` later, and a label with the year,
    Monday-based week number and weekday.
    """
    order_date = col("order_date")
    encodings = {
        "minute": dates.format_timestamp(order_date, "yyyy-MM-dd HH:mm"),
        "clock": dates.format_timestamp(order_date, "HH:mm:ss"),
        "julian": unix_date(dates.date_of(order_date)) + dates.JULIAN_DAY_OF_EPOCH,
        "epoch": floor(dates.epoch_seconds(order_date)),
    }
    orders = load(spark, source, "order_headers").select(
        col("order_id").alias("row_id"),
        *(value.cast("string").alias(name) for name, value in encodings.items())
    )
    feed = (
        load(spark, source, "product_feed")
        .selectExpr("feed_no", "'feed'", "updated_text")
        .distinct()
    )
    raw_values = orders.unpivot("row_id", list(encodings), "form", "value").union(feed)

    parsed = evaluate_once(
        raw_values,
        epoch_seconds=parse_epoch_seconds(
            col("value"), literal(as_of), col("form") == "epoch"
        ),
    )
    timestamp = epoch_seconds_to_timestamp(col("epoch_seconds"))
    week_parts = (
        dates.format_timestamp(timestamp, "yyyy-"),
        dates.padded(dates.mondays_so_far)(timestamp),
        lit("-"),
    )
    return parsed.select(
        "form",
        "row_id",
        dates.format_timestamp(timestamp, "yyyy-MM-dd HH:mm:ss").alias("moment"),
        "epoch_seconds",
        date_add(dates.date_of(timestamp), due_days).cast("string").alias("due_date"),
        concat(*week_parts, (dayofweek(timestamp) - 1).cast("string")).alias(
            "week_label"
        ),
    )
