"""Column profiling, lossy cast detection and schema change analysis."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docloom.functions.literals import sql_literal, sql_name
from docloom.operators.buckets import cardinality_sql
from docloom.operators.frames import constant_rows, summarize, union_all

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64, "long": 64}

# A cast to floating point counts as lossless if the result rounds back to the same cent.
FLOAT_TOLERANCE = "0.005"

SCHEMA_CHANGES_SCHEMA = (
    "column_name string, change_kind string, old_type string, new_type string, impact string, "
    "affected_rows bigint, needs_reindex boolean"
)


def profile_table(table: str, df: DataFrame) -> DataFrame:
    """Compute each column's row and null counts, null rate, min, max and approximate distinct count in one pass."""
    type_families = (
        ("number", NumericType, "DECIMAL(38, 2)"),
        ("time", (TimestampNTZType, TimestampType, DateType), "TIMESTAMP_NTZ"),
        ("text", StringType, "STRING"),
    )

    def build_profile_exprs(field: StructField) -> dict[str, str]:
        value = sql_name(field.name)
        min_max_exprs = {}
        for family, types, output_type in type_families:
            for agg_name in ("min", "max"):
                agg_sql = (
                    f"{agg_name}({value})"
                    if isinstance(field.dataType, types)
                    else "NULL"
                )
                min_max_exprs[f"{agg_name}_{family}"] = (
                    f"try_cast({agg_sql} AS {output_type})"
                )
        return {
            "table_name": sql_literal(table),
            "column_name": sql_literal(field.name),
            "row_count": "count(1)",
            "null_count": f"count(1) - count({value})",
            "null_rate": f"try_divide(count(1) - count({value}), count(1))",
            **min_max_exprs,
            "approx_distinct": cardinality_sql(value),
        }

    return summarize(df, map(build_profile_exprs, df.schema))


def exact_column_stats(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null and distinct counts per column, plus the byte count of string and binary columns."""
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        # Unpivot to (column number, binary value) pairs, so one aggregation covers all columns of all tables.
        binary_exprs = ", ".join(
            f"binary(string({sql_name(name)}))" for name in df.columns
        )
        exploded_df = df.selectExpr(
            f"posexplode(array({binary_exprs})) AS (position, value)"
        )
        unpivoted_dfs.append(
            exploded_df.selectExpr(
                f"position + {len(column_metadata)} AS column_no", "value"
            )
        )
        for name, data_type in df.dtypes:
            column_metadata.append(
                (len(column_metadata), table, name, data_type in ("string", "binary"))
            )

    value_counts_df = union_all(unpivoted_dfs).groupBy("column_no", "value").count()
    totals_df = value_counts_df.groupBy("column_no").agg(
        expr("sum(count) AS row_count"),
        expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        expr("count(value) AS distinct_count"),
        expr("sum(count * length(value)) AS byte_count"),
    )
    metadata_schema = (
        "column_no int, table_name string, column_name string, has_bytes boolean"
    )
    metadata_df = constant_rows(
        value_counts_df.sparkSession, column_metadata, metadata_schema
    )
    return metadata_df.join(totals_df, "column_no", "left").selectExpr(
        "table_name",
        "column_name",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("row_count", "null_count", "distinct_count")
        ),
        "IF(has_bytes, coalesce(byte_count, 0), NULL) AS byte_count",
    )


def is_lossy_cast_sql(value: str, target_type: str) -> str:
    """Build a SQL predicate that is true if casting to ``target_type`` changes a value. It never fails on overflow."""
    if bits := INTEGER_BITS.get(target_type):
        return f"({value} <> floor({value}) OR {value} NOT BETWEEN {-(2 ** (bits - 1))} AND {2 ** (bits - 1) - 1})"
    if target_type in ("float", "double"):
        round_trip = f"try_cast(CAST(CAST({value} AS {target_type}) AS DOUBLE) AS DECIMAL(37, 12))"
        return f"({value} IS NOT NULL AND (abs({round_trip} - {value}) < {FLOAT_TOLERANCE}) IS NOT TRUE)"
    if target_type == "date":
        return f"({value} <> CAST({value} AS DATE))"
    raise ValueError(f"no loss check for the type {target_type!r}")


def count_lossy_casts(
    table: str, df: DataFrame, mappings: Iterable[tuple[str, str]]
) -> DataFrame:
    """Count the values that a cast would change for each (column, target type) pair, in one pass."""

    def build_loss_exprs(column: str, target_type: str) -> dict[str, str]:
        lossy_count = f"count_if({is_lossy_cast_sql(sql_name(column), target_type)})"
        return {
            "table_name": sql_literal(table),
            "column_name": sql_literal(column),
            "target_type": sql_literal(target_type),
            "checked": f"count({sql_name(column)})",
            "lost": lossy_count,
            "grade": f"IF({lossy_count} = 0, 'Lossless', 'LossyPrecision')",
        }

    return summarize(df, (build_loss_exprs(*mapping) for mapping in mappings))


def detect_schema_changes(df: DataFrame, new_schema: StructType) -> DataFrame:
    """Return the columns that ``new_schema`` adds, removes or retypes, with the impact and affected row count."""
    old_types = dict(df.dtypes)
    new_types = {field.name: field.dataType.simpleString() for field in new_schema}
    changes = []
    for name in old_types | new_types:
        old_type = old_types.get(name)
        new_type = new_types.get(name)
        if old_type == new_type:
            continue
        both_integers = old_type in INTEGER_BITS and new_type in INTEGER_BITS
        if old_type is None or (
            both_integers and INTEGER_BITS[new_type] > INTEGER_BITS[old_type]
        ):
            impact, is_affected = "additive", "FALSE"
        elif both_integers:
            impact = "lossy"
            is_affected = is_lossy_cast_sql(sql_name(name), new_type)
        else:
            impact = "breaking"
            is_affected = f"{sql_name(name)} IS NOT NULL"
        changes.append(
            {
                "column_name": sql_literal(name),
                "change_kind": sql_literal(
                    "added"
                    if old_type is None
                    else "removed" if new_type is None else "retyped"
                ),
                "old_type": f"CAST({sql_literal(old_type)} AS STRING)",
                "new_type": f"CAST({sql_literal(new_type)} AS STRING)",
                "impact": sql_literal(impact),
                "affected_rows": f"count_if({is_affected})",
                "needs_reindex": sql_literal(old_type is not None),
            }
        )
    return (
        summarize(df, changes)
        if changes
        else constant_rows(df.sparkSession, [], SCHEMA_CHANGES_SCHEMA)
    )
