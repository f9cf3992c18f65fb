"""Measure how many rows would produce different results after migrating a query from a source database to Spark."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from docloom.domain.tables import load
from docloom.functions.dialects import get_dialect_function
from docloom.functions.literals import sql_literal
from docloom.operators.frames import summarize, union_all


@dataclass(frozen=True)
class ParityCheck:
    """A naive Spark SQL translation and, per dialect, the function name and arguments that it would replace."""

    spark_sql: str
    calls: Mapping[str, tuple]


def dialect_migration_report(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate dialect functions on full tables and count the rows where the Spark counterpart gives a different value.

    If ``rows_differing`` is above 0, a migrated query needs ``functions.dialects`` to preserve its results.
    """
    checks = _build_parity_checks()
    return union_all(
        compare_with_spark(table, load(spark, source, table), checks[table])
        for table in checks
    )


def compare_with_spark(
    table: str, df: DataFrame, checks: Sequence[ParityCheck]
) -> DataFrame:
    """Run all parity checks in a single pass and return one summary row per check and dialect."""
    result_columns, summary_exprs = {}, []
    for i, check in enumerate(checks):
        result_columns[f"spark_{i}"] = expr(check.spark_sql)
        for dialect, (name, *arguments) in check.calls.items():
            result_columns[f"{dialect}_{i}"] = get_dialect_function(dialect, name)(
                *arguments
            )
            summary_exprs.append(
                {
                    "table_name": sql_literal(table),
                    "spark_sql": sql_literal(check.spark_sql),
                    "dialect": sql_literal(dialect),
                    "function_name": sql_literal(name),
                    "rows_checked": "count(1)",
                    "null_results": f"count_if({dialect}_{i} IS NULL)",
                    "rows_differing": f"count_if(NOT {dialect}_{i} <=> spark_{i})",
                }
            )
    return summarize(df.withColumns(result_columns), summary_exprs)


def _build_parity_checks() -> dict[str, list[ParityCheck]]:
    def build_calls(dialects: str, *call) -> dict[str, tuple]:
        return dict.fromkeys(dialects.split(), call)

    name, region, country, fax = map(
        col, ("company_name", "region_name", "country", "fax")
    )
    order_date, shipped_date, freight, carrier = map(
        col, ("order_date", "shipped_date", "freight", "ship_via")
    )
    quantity = col("quantity")
    discount = col("discount")
    return {
        "customer_accounts": [
            ParityCheck(
                "length(country)",
                {"sqlserver": ("LEN", country)}
                | build_calls("postgres mysql oracle", "LENGTH", country),
            ),
            ParityCheck(
                "upper(company_name)", build_calls("postgres sqlite", "UPPER", name)
            ),
            ParityCheck(
                "initcap(company_name)", build_calls("postgres", "INITCAP", name)
            ),
            ParityCheck(
                "ascii(company_name)",
                {"sqlite": ("UNICODE", name), "mysql": ("ASCII", name)},
            ),
            ParityCheck(
                "substring(company_name, 0, 4)",
                build_calls("sqlserver sqlite mysql", "SUBSTRING", name, 0, 4)
                | {"oracle": ("SUBSTR", name, 0, 4)},
            ),
            ParityCheck(
                "left(company_name, -3)",
                build_calls("postgres mysql", "LEFT", name, -3),
            ),
            ParityCheck(
                "concat(region_name, country)",
                build_calls(
                    "sqlserver postgres mysql oracle", "CONCAT", region, country
                ),
            ),
            ParityCheck(
                "nvl(fax, 'none')",
                {"sqlserver": ("ISNULL", fax, "none"), "oracle": ("NVL", fax, "none")},
            ),
        ],
        "order_headers": [
            ParityCheck(
                "datediff(shipped_date, order_date)",
                {
                    "sqlserver": ("DATEDIFF", "day", order_date, shipped_date),
                    "mysql": ("TIMESTAMPDIFF", "DAY", order_date, shipped_date),
                },
            ),
            ParityCheck(
                "date_part('dow', order_date)",
                {
                    "sqlserver": ("DATEPART", "weekday", order_date),
                    "postgres": ("DATE_PART", "dow", order_date),
                },
            ),
            ParityCheck(
                "add_months(order_date, 1)",
                {
                    "oracle": ("ADD_MONTHS", order_date.cast("date"), 1),
                    "sqlite": ("DATE", order_date, "+1 month"),
                },
            ),
            ParityCheck(
                "last_day(order_date)",
                {
                    "sqlserver": ("EOMONTH", order_date),
                    "oracle": ("LAST_DAY", order_date),
                },
            ),
            ParityCheck(
                "greatest(freight, ship_via)", {"sqlite": ("MAX", freight, carrier)}
            ),
        ],
        "order_details": [
            ParityCheck(
                "try_mod(12, quantity)",
                build_calls("postgres mysql oracle", "MOD", 12, quantity),
            ),
            ParityCheck("sqrt(quantity)", build_calls("mysql", "SQRT", quantity)),
            ParityCheck(
                "floor(discount, 1)",
                {
                    "postgres": ("TRUNC", discount, 1),
                    "mysql": ("TRUNCATE", discount, 1),
                },
            ),
            ParityCheck(
                "round(quantity, -1)",
                build_calls("sqlserver sqlite", "ROUND", quantity, -1),
            ),
        ],
    }
