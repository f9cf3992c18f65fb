"""General-purpose DataFrame helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docloom.functions.literals import sql_name


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def constant_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Embed a few rows in the plan as a local relation, so their size is known and no Python task has to read them."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a table with few partitions across all cores, ahead of work that costs far more than the scan."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(cores, *map(sql_name, rows.columns))
        if rows.rdd.getNumPartitions() < cores / 2
        else rows
    )


def latest_per_key(rows: DataFrame, key: Sequence[str], sequence: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest value of the SQL expression ``sequence``.

    Uses an aggregate instead of a window, so the rows of a hot key are partially aggregated before the shuffle.
    """
    value_columns = ", ".join(
        sql_name(name) for name in rows.columns if name not in key
    )
    latest_row = expr(f"max_by(struct({value_columns}), {sequence}) AS _winner")
    return rows.groupBy(*key).agg(latest_row).select(*key, "_winner.*")


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, such as parsed text, so that downstream filters don't recompute them.

    Spark pushes a filter below a projection by inlining the projected expression everywhere the filter
    references it. It never does this with the output of a generator.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", inline(array(values)))


def without_whole_stage_codegen(sql: str) -> Column:
    """Wrap a large expression to exclude it from whole-stage code generation.

    Whole-stage codegen would emit a single method, and the JVM doesn't JIT-compile methods over 8,000 bytes. For any
    projection with a lambda, Spark falls back to expression codegen, which splits the code into small methods.
    """
    return expr(f"IF(forall(array(TRUE), always -> always), {sql}, NULL)")


def summarize(rows: DataFrame, row_specs: Iterable[Mapping[str, str]]) -> DataFrame:
    """Compute one output row per entry of ``row_specs``, in a single pass over ``rows``.

    Each spec maps output column names to aggregate or constant SQL expressions.
    """
    structs = (
        "struct(" + ", ".join(f"{sql} AS {name}" for name, sql in spec.items()) + ")"
        for spec in row_specs
    )
    return rows.selectExpr(f"array({', '.join(structs)}) AS findings").selectExpr(
        "inline(findings)"
    )


def fingerprint(rows: DataFrame) -> DataFrame:
    """Return one row with ``row_count`` and ``checksum``, independent of row order and partitioning."""
    return rows.selectExpr(
        "count(1) AS row_count", f"{checksum_sql(rows.columns)} AS checksum"
    )


def checksum_sql(columns: Sequence[str]) -> str:
    """Build aggregate SQL that sums row hashes. ``xxhash64`` skips nulls, so null flags are hashed too."""
    hash_args = ", ".join(f"{name}, {name} IS NULL" for name in map(sql_name, columns))
    return f"coalesce(sum(CAST(xxhash64({hash_args}) AS DECIMAL(28, 0))), 0)"
