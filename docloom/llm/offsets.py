"""Prefix sums ordered by a uniformly distributed key, such as a hash, within groups of any size."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, struct


def with_offsets(
    df: DataFrame,
    group_col: str,
    key_col: str,
    key_bits: int,
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the exclusive prefix sum of the SQL ``value_expr`` within each ``group_col``.

    Rows are ordered by ``key_col`` and ``row_id``. The key's leading bits split each group into buckets of roughly
    equal size, several per shuffle partition, so no sampling is needed. One window runs within each bucket, and another
    over each group's bucket totals.
    """
    bucket_bits = (
        2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    bucket_id = shiftright(key_col, max(key_bits - bucket_bits, 0))
    bucketed = df.withColumn(
        "slice", struct(col(group_col).alias("group"), bucket_id.alias("number"))
    )

    def exclusive_sum(expr: str, window: WindowSpec) -> Column:
        return F.sum(F.expr(expr)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.expr(expr)

    totals = bucketed.groupBy("slice").agg(F.sum(F.expr(value_expr)).alias("total"))
    bucket_offsets = totals.select(
        "slice",
        exclusive_sum(
            "total", Window.partitionBy("slice.group").orderBy("slice")
        ).alias("carry"),
    )
    local_offset = exclusive_sum(
        value_expr, Window.partitionBy("slice").orderBy(key_col, "row_id")
    )
    return (
        bucketed.join(bucket_offsets, "slice")
        .withColumn(output_col, local_offset + col("carry"))
        .drop("slice", "carry")
    )
