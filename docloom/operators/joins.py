"""Skew-tolerant joins and membership filters.

No input table is forced into a broadcast: Spark broadcasts a side if its measured size allows, and otherwise
shuffles and splits the skewed partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, isnotnull

from docloom.functions.literals import sql_name
from docloom.sources.scratch import materialize

PARTNERS_PER_SHARE = 10_000

# Maximum size of a broadcast key bitmap, in 64-bit words.
BITMAP_WORDS = 2**20


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``summary`` that has one row per join key, such as an aggregate.

    Adaptive query execution doesn't split a skewed partition if the join shares its partitioning with an upstream or
    downstream aggregation or join. A null-safe equality has its own partitioning, so a hot key can always be split,
    at the cost of one extra shuffle of the summary.
    """
    key_aliases = {name: f"_summary_{name}" for name in on}
    if not nulls_match:
        summary = summary.filter(
            " AND ".join(f"{sql_name(name)} IS NOT NULL" for name in on)
        )
    join_condition = " AND ".join(
        f"{sql_name(name)} <=> {sql_name(alias)}" for name, alias in key_aliases.items()
    )
    return rows.join(
        summary.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def skewed_left_join(
    rows: DataFrame, right: DataFrame, on: Sequence[str], right_id: str
) -> DataFrame:
    """Left join to a ``right`` table that may be skewed on the join key and whose rows are identified by ``right_id``.

    Spark can split only the left side of a left outer join, so hot keys are salted: their right rows are hashed
    into buckets, and their left rows are replicated once per bucket.
    """
    key = list(on)
    bucket_counts_df = (
        right.dropna(subset=key)
        .groupBy(*key)
        .agg(expr(f"ceil(count(1) / {PARTNERS_PER_SHARE}) AS _shares"))
    )
    hot_keys_df = materialize(bucket_counts_df.filter("_shares > 1"))
    if hot_keys_df.isEmpty():
        return rows.join(right, key, "left")

    salt = expr(f"pmod(xxhash64({sql_name(right_id)}), coalesce(_shares, 1))")
    all_salts = expr("explode(sequence(0, coalesce(_shares, 1) - 1))")
    salted_df = (
        right.join(hot_keys_df, key, "left").withColumn("_share", salt).drop("_shares")
    )
    joined_df = (
        rows.join(hot_keys_df, key, "left")
        .withColumn("_share", all_salts)
        .join(salted_df, [*key, "_share"], "left")
    )
    # A hot key always has matches, so an empty salt bucket must not produce an unmatched row.
    return joined_df.filter(
        f"_shares IS NULL OR {sql_name(right_id)} IS NOT NULL"
    ).drop("_share", "_shares")


def prefilter_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Keep rows whose ``column`` occurs in the materialized table ``keys``, with a few percent false positives.

    Uses a broadcast bitmap of key hashes, like a Bloom filter. ``rows`` is not shuffled, so a selective downstream
    join shuffles only a fraction of it. If the keys would saturate even the largest bitmap, all rows are returned.
    """
    key_count = keys.count()
    if key_count > 64 * BITMAP_WORDS:
        return rows
    num_words = min(key_count // 3 + 1, BITMAP_WORDS)
    hash_sql = f"xxhash64({sql_name(column)})"
    word_index = expr(f"pmod({hash_sql} >> 6, {num_words})")
    mask = expr(f"shiftleft(1L, int({hash_sql} & 63))")
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return rows.join(
        broadcast(bitmap_df),
        (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def filter_with_late_materialization(
    scan_df: DataFrame, key: Sequence[str], filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn``, made of semi or anti joins on ``key``, to a Parquet scan without shuffling other columns.

    Only the keys and their file positions are shuffled. The result is broadcast back as a bitmap with one bit per row.
    """
    indexed_df = scan_df.selectExpr(
        "*",
        "unhex(md5(_metadata.file_path)) AS _file",
        "bitmap_bucket_number(_metadata.row_index + 1) AS _stretch",
        "int(bitmap_bit_position(_metadata.row_index + 1)) AS _bit",
    )
    matches_by_bucket = filter_fn(
        indexed_df.select(*key, "_file", "_stretch", "_bit")
    ).groupBy("_file", "_stretch")
    bitmaps_df = matches_by_bucket.agg(expr("bitmap_construct_agg(bigint(_bit))")).toDF(
        "_of_file", "_of_stretch", "_bits"
    )
    byte_sql = "int(conv(hex(substring(_bits, (_bit >> 3) + 1, 1)), 16, 10))"
    is_bit_set = expr(
        f"_file = _of_file AND _stretch = _of_stretch AND getbit({byte_sql}, _bit & 7) = 1"
    )
    return indexed_df.join(broadcast(bitmaps_df), is_bit_set, "left_semi").drop(
        "_file", "_stretch", "_bit"
    )


def where_in(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Filter by SQL's ``column IN (values)``, where ``values`` is a single-column DataFrame of any size."""
    return join_summary(rows, values.toDF(column).distinct(), [column], "left_semi")


def where_not_exists(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Filter by SQL's ``NOT EXISTS``, keeping rows whose ``column`` has no match in ``values``. Nulls never match."""
    return join_summary(rows, values.toDF(column).distinct(), [column], "left_anti")


def where_not_in(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Filter by SQL's ``column NOT IN (values)``: true for an empty list, else never true with a null on either side.

    Spark's null-aware anti join broadcasts the whole list regardless of size. This uses a regular anti join plus a
    scalar null flag.
    """
    has_null = values.toDF("value").selectExpr("bool_or(value IS NULL)").scalar()
    is_empty = has_null.isNull()
    return where_not_exists(
        rows.filter(is_empty | (~has_null & isnotnull(column))), column, values
    )
