"""Cleaned and derived columns for customers, orders, order lines and the product feed. No job shuffles a wide table."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    datediff,
    dayofmonth,
    dayofweek,
    dayofyear,
    expr,
    floor,
    greatest,
    hour,
    instr,
    last_day,
    least,
    lit,
    lower,
    lpad,
    minute,
    month,
    next_day,
    nullif,
    nvl2,
    octet_length,
    replace,
    reverse,
    right,
    rpad,
    second,
    split,
    substring_index,
    transform,
    translate,
    trim,
    trunc,
    try_divide,
    upper,
    year,
)

from docloom.domain.orders import LINE_SALES_SQL, join_order_lines
from docloom.domain.tables import load
from docloom.functions import conversions, dates, numbers, strings


def customer_text_functions(spark: SparkSession, source: str) -> DataFrame:
    """Normalize customer contact data for labels and mailings: trim, convert case, pad, mask and concatenate."""
    contact = trim("contact_name")
    columns = {
        "contact": contact,
        "contact_upper": upper(contact),
        "country_lower": lower("country"),
        "contact_length": strings.trimmed_length(col("contact_name")),
        "space_at": instr(contact, " "),
        "given_name": substring_index(contact, " ", 1),
        "title_caps": array_join(
            transform(split("contact_title", " "), strings.capitalized), " "
        ),
        "address_line": replace("address", lit("\n"), lit(", ")),
        "phone_plain": translate("phone", ".() ", "-"),
        "postal_padded": lpad("postal_code", 8, "0"),
        "short_name": rpad("company_name", 12, "."),
        "phone_masked": concat(lit("****"), right("phone", lit(4))),
        "place": concat_ws(", ", "city", "region_name", "country"),
    }
    return _select_derived_columns(
        load(spark, source, "customer_accounts"), ["customer_id"], columns
    )


def customer_text_encodings(spark: SparkSession, source: str) -> DataFrame:
    """Measure, encode and quote company names as the source databases do, and fill in missing contact data."""
    name = col("company_name")
    fax = nullif("fax", lit(""))
    columns = {
        "utf8_bytes": octet_length(name),
        "utf16_bytes": strings.utf16_bytes(name),
        "name_hex": F.hex(name),
        "first_code": strings.first_code_point(name),
        "reversed": reverse(name),
        "second_e": strings.find_nth_occurrence(name, lit("e"), 2),
        "quoted": strings.quote_sql_literal(name),
        "fax_or_null": fax,
        "reach": coalesce(fax, "phone", lit("none")),
        "has_region": nvl2("region_name", lit("yes"), lit("no")),
        "region_class": expr(
            "decode(region_name, NULL, 'unset', 'North', 'north', 'other')"
        ),
    }
    return _select_derived_columns(
        load(spark, source, "customer_accounts"), ["customer_id"], columns
    )


def line_number_functions(spark: SparkSession, source: str, seed: int = 0) -> DataFrame:
    """Derive rounded, truncated and per-unit values per order line, plus a seeded random number for audit sampling."""
    sales = col("sales")
    quantity = col("quantity")
    discount = col("discount")
    columns = {
        "rounded": F.round(sales, 2).cast("decimal(38,2)"),
        "truncated": numbers.truncate(sales, 1).cast("decimal(38,1)"),
        "ceiling_sales": ceil(sales).try_cast("bigint"),
        "floor_sales": floor(sales).try_cast("bigint"),
        "abs_sales": F.abs(sales),
        "sales_sign": numbers.sign(sales),
        "loose_units": quantity % 12,
        "root_quantity": numbers.square_root(quantity),
        "compounded": F.pow(1 - discount, 3),
        "net_unit_price": try_divide(sales.cast("double"), quantity),
        "clamped_discount": least(greatest(discount, lit(0)), lit(1)).cast(
            "decimal(3,2)"
        ),
        "draw": numbers.deterministic_uniform(seed, "order_id", "product_id"),
    }
    lines = join_order_lines(spark, source, required=()).withColumn(
        "sales", expr(LINE_SALES_SQL)
    )
    return _select_derived_columns(lines, ["order_id", "product_id"], columns)


def order_date_fields(spark: SparkSession, source: str) -> DataFrame:
    """Derive date dimension attributes from each order date: date parts, period boundaries and labels."""
    whole_seconds = floor(dates.epoch_seconds("order_date")).cast("bigint")
    day = dates.date_of("order_date")
    columns = {
        "order_year": year(day),
        "order_month": month(day),
        "order_day": dayofmonth(day),
        "order_hour": hour("order_date"),
        "order_minute": minute("order_date"),
        "order_second": second("order_date"),
        "day_of_week": dayofweek(day),
        "day_of_year": dayofyear(day),
        "order_on": day,
        "quarter_start": trunc(day, "quarter"),
        "month_end": last_day(day),
        "time_text": dates.format_timestamp("order_date", "HH:mm:ss"),
        "label": dates.format_timestamp("order_date", "dd/MM/yyyy HH:mm"),
        "epoch_seconds": whole_seconds,
        "julian_day": dates.julian_day(whole_seconds),
    }
    return _select_derived_columns(
        load(spark, source, "order_headers"), ["order_id"], columns
    )


def order_date_arithmetic(
    spark: SparkSession, source: str, as_of: date = date(2025, 1, 1)
) -> DataFrame:
    """Compute each order's due dates and its time to ship, in calendar boundaries crossed and whole units elapsed."""
    order_date = "order_date"
    shipped_date = "shipped_date"
    columns = {
        "day_boundaries": dates.count_unit_boundaries("day", order_date, shipped_date),
        "month_boundaries": dates.count_unit_boundaries(
            "month", order_date, shipped_date
        ).cast("int"),
        "whole_days": dates.diff_whole_units("day", order_date, shipped_date),
        "whole_hours": dates.diff_whole_units("hour", order_date, shipped_date),
        "age_days": datediff(lit(as_of), order_date),
        "reminder_at": dates.add_units("hour", lit(-36), "required_date"),
        "payment_due": add_months(order_date, 1),
        "next_month_end": last_day(add_months(order_date, 1)),
        "next_monday": next_day(order_date, "Monday"),
    }
    return _select_derived_columns(
        load(spark, source, "order_headers"), ["order_id"], columns
    )


def feed_text_conversions(spark: SparkSession, source: str) -> DataFrame:
    """Parse the feed's timestamps and barcodes, with null for unparseable values, and cast its prices to strings."""
    feed = (
        load(spark, source, "product_feed")
        .select("feed_no", "updated_text", "barcode", "unit_price")
        .distinct()
    )
    text = col("updated_text")
    timestamp_parts = {
        "written": conversions.parse_local_timestamp(text),
        "offset": conversions.offset_minutes(text),
    }
    columns = {
        "updated_at": conversions.convert_to_utc(col("written"), col("offset")),
        "written_date": dates.date_of("written"),
        "offset_minutes": col("offset"),
        "barcode_number": conversions.parse_digits(col("barcode")),
        "price_text": col("unit_price").cast("string"),
    }
    return _select_derived_columns(
        feed.withColumns(timestamp_parts), ["feed_no"], columns
    )


def _select_derived_columns(
    df: DataFrame, key_columns: list[str], columns: Mapping[str, Column]
) -> DataFrame:
    return df.select(
        *key_columns, *(column.alias(name) for name, column in columns.items())
    )
