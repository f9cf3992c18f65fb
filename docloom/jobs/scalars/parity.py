"""Evaluate SQL dialect functions on full tables so the results can be compared with the source database's."""

import ast
from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from docloom.domain.tables import PRIMARY_KEYS, load
from docloom.functions.dialects import get_dialect_function
from docloom.operators.frames import spread, union_all

# (dialect, function name, *arguments)
type Call = tuple[str, str, *tuple[str, ...]]

# One representative call for each kind of dialect function, grouped by table.
STANDARD_CALLS: dict[str, list[Call]] = {
    "customer_accounts": [
        ("sqlserver", "LEN", "country"),
        ("sqlserver", "DATALENGTH", "company_name"),
        ("sqlite", "UPPER", "company_name"),
        ("sqlite", "LOWER", "city"),
        ("oracle", "LTRIM", "customer_id"),
        ("oracle", "RTRIM", "country"),
        ("postgres", "BTRIM", "contact_name"),
        ("sqlserver", "SUBSTRING", "company_name", "0", "4"),
        ("oracle", "REPLACE", "phone", "'-'", "NULL"),
        ("sqlserver", "CHARINDEX", "' '", "contact_name"),
        ("postgres", "CONCAT", "region_name", "country"),
        ("mysql", "CONCAT_WS", "', '", "city", "region_name"),
        ("postgres", "LEFT", "company_name", "-3"),
        ("sqlserver", "RIGHT", "phone", "4"),
        ("mysql", "REVERSE", "postal_code"),
        ("sqlserver", "REPLICATE", "'*'", "length(phone)"),
        ("oracle", "INSTR", "company_name", "'e'", "-1", "2"),
        ("oracle", "LPAD", "postal_code", "8", "'0'"),
        ("mysql", "RPAD", "city", "12", "'.'"),
        ("postgres", "INITCAP", "contact_title"),
        ("sqlite", "PRINTF", "'%-12s %Q'", "city", "region_name"),
        ("oracle", "CHR", "ascii(customer_id) + 32"),
        ("mysql", "ASCII", "company_name"),
        ("sqlite", "HEX", "city"),
        ("sqlite", "QUOTE", "address"),
        ("sqlite", "ZEROBLOB", "length(postal_code)"),
        ("mysql", "SPACE", "length(postal_code)"),
        ("oracle", "TRANSLATE", "phone", "'.() '", "'-'"),
        ("sqlite", "TYPEOF", "fax"),
        ("oracle", "NVL", "fax", "'none'"),
        ("sqlserver", "COALESCE", "fax", "phone"),
        ("postgres", "NULLIF", "fax", "''"),
        ("sqlite", "IIF", "fax IS NULL", "'post'", "'fax'"),
        ("oracle", "NVL2", "region_name", "'yes'", "'no'"),
        ("oracle", "DECODE", "region_name", "NULL", "'unset'", "'set'"),
        ("sqlserver", "GETDATE"),
        ("sqlserver", "GETUTCDATE"),
        ("postgres", "CURRENT_DATE"),
        ("mysql", "CURTIME"),
        ("mysql", "RAND", "xxhash64(customer_id)"),
        ("mysql", "CAST", "postal_code", "'UNSIGNED'"),
        ("oracle", "TO_NUMBER", "postal_code"),
    ],
    "order_details": [
        ("sqlserver", "ABS", "quantity"),
        ("sqlserver", "POWER", "quantity", "-1"),
        ("mysql", "SQRT", "quantity"),
        ("oracle", "MOD", "12", "quantity"),
        ("mysql", "TRUNCATE", "discount", "1"),
    ],
    "order_headers": [
        ("sqlserver", "ROUND", "freight", "2 - ship_via"),
        ("sqlserver", "CEILING", "freight"),
        ("postgres", "FLOOR", "freight"),
        ("oracle", "SIGN", "freight"),
        ("sqlite", "MAX", "freight", "ship_via"),
        ("sqlite", "MIN", "freight", "ship_via"),
        ("oracle", "TRUNC", "order_date"),
        ("sqlserver", "DATEPART", "'week'", "order_date"),
        ("sqlserver", "DATEADD", "'month'", "1", "order_date"),
        ("sqlserver", "DATEDIFF", "'day'", "order_date", "shipped_date"),
        *(
            ("mysql", field, "order_date")
            for field in "YEAR MONTH DAY HOUR MINUTE SECOND DAYOFWEEK DAYOFYEAR".split()
        ),
        ("sqlserver", "EOMONTH", "order_date"),
        ("postgres", "DATE_TRUNC", "'quarter'", "order_date"),
        ("postgres", "AGE", "order_date"),
        (
            "postgres",
            "MAKE_DATE",
            "year(order_date) + 1",
            "month(order_date)",
            "day(order_date)",
        ),
        ("postgres", "MAKE_TIME", "hour(order_date)", "minute(order_date)", "0"),
        ("sqlite", "DATE", "order_date", "'+1 month'"),
        ("sqlite", "TIME", "order_date"),
        ("sqlite", "DATETIME", "order_date", "'start of day'", "'weekday 1'"),
        ("sqlite", "JULIANDAY", "order_date"),
        ("sqlite", "UNIXEPOCH", "order_date"),
        ("mysql", "DATE_FORMAT", "order_date", "'%W, %M %D'"),
        ("mysql", "TIMESTAMPDIFF", "'DAY'", "order_date", "shipped_date"),
        ("oracle", "ADD_MONTHS", "order_date", "1"),
        ("oracle", "MONTHS_BETWEEN", "required_date", "order_date"),
        ("oracle", "NEXT_DAY", "order_date", "'MONDAY'"),
        ("oracle", "TO_CHAR", "order_date", "'DD-MON-YYYY'"),
        (
            "oracle",
            "TO_DATE",
            "concat_ws('/', month(order_date), year(order_date))",
            "'MM/YYYY'",
        ),
    ],
}


def dialect_function_parity(
    spark: SparkSession,
    source: str,
    dialect: str | None = None,
    function: str | None = None,
    arguments: Sequence[str] = (),
    table: str = "customer_accounts",
    as_of: datetime = datetime(2025, 1, 1),
) -> DataFrame:
    """Evaluate a SQL dialect function on every row of a table, using that dialect's semantics.

    Arguments are literals, such as ``3`` or ``'text'``, or Spark expressions over the table's columns. If no function
    is given, all ``STANDARD_CALLS`` are evaluated. Current date and time functions use ``as_of``. Returns
    ``table_name``, ``row_key``, ``dialect``, ``call`` and the ``value`` as a string.
    """
    if (dialect is None) != (function is None):
        raise ValueError("give both a dialect and a function, or neither")
    calls_by_table = (
        {table: [(dialect, function, *arguments)]} if function else STANDARD_CALLS
    )
    return union_all(
        _evaluate_calls(name, spread(load(spark, source, name)), calls, as_of)
        for name, calls in calls_by_table.items()
    )


def _evaluate_calls(
    table: str, df: DataFrame, calls: Sequence[Call], as_of: datetime
) -> DataFrame:
    results = df.withColumns(
        {
            f"_value_{i}": get_dialect_function(dialect, name, as_of)(
                *map(_parse_argument, arguments)
            )
            for i, (dialect, name, *arguments) in enumerate(calls)
        }
    )
    string_exprs = [
        f"{'hex' if dtype == 'binary' else 'string'}({name})"
        for name, dtype in results.dtypes[-len(calls) :]
    ]
    row_key = f"concat_ws(':', {', '.join(PRIMARY_KEYS[table])}) AS row_key"
    result_arrays = results.selectExpr(
        row_key, f"array({', '.join(string_exprs)}) AS texts"
    )
    return result_arrays.selectExpr(
        "row_key", "posexplode_outer(texts) AS (number, value)"
    ).select(
        lit(table).alias("table_name"),
        "row_key",
        lit([dialect for dialect, *_ in calls])[col("number")].alias("dialect"),
        lit([f"{name}({', '.join(arguments)})" for _, name, *arguments in calls])[
            col("number")
        ].alias("call"),
        "value",
    )


def _parse_argument(text: str) -> Any:
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return expr(text)
