"""Running totals, row numbers and ranks over a whole table, or over groups of any size.

A plain window function processes each group in a single task. This module first range-partitions the rows into
blocks of roughly equal size. Windows run within each block, and groups that span several blocks add the totals
from their preceding blocks. Block assignment depends only on a row's values, so task retries are deterministic.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, from_json, lit, struct, to_json
from pyspark.sql.types import ArrayType

from docloom.functions.literals import sql_name
from docloom.operators.frames import evaluate_once
from docloom.operators.joins import join_summary
from docloom.operators.sorting import (
    Order,
    SortKey,
    sort_keys,
    sorts_after_sql,
    window_sql,
)
from docloom.sources.scratch import materialize

BLOCK_COLUMN = "_block"
BLOCKS_PER_PARTITION = 4
SAMPLES_PER_BLOCK = 20

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_COMBINE_SQL = {"sum": "coalesce({}, 0) + coalesce({}, 0)", "max": "greatest({}, {})"}
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def running(
    rows: DataFrame,
    order: Order,
    partition_by: Sequence[str] = (),
    *,
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running sums and maxima of SQL expressions within each group, excluding the current row.

    ``order`` should be unique within a group. A group's first row gets 0 for sums and null for maxima.
    ``rows`` is scanned several times, mostly for just its sort keys, so materialize it if it is expensive to compute.
    """
    return (
        RangeBlocks(rows, order, partition_by)
        .running(rows, sums=sums, maxima=maxima)
        .drop(BLOCK_COLUMN)
    )


def with_row_numbers(
    rows: DataFrame,
    order: Order,
    partition_by: Sequence[str] = (),
    name: str = "row_no",
) -> DataFrame:
    """Add a consecutive, 1-based ``bigint`` row number within each group."""
    return running(rows, order, partition_by, sums={name: "1"}).withColumn(
        name, expr(f"{name} + 1")
    )


def top_rows_per_group(
    rows: DataFrame,
    partition_by: Sequence[str],
    order: Order,
    limit: int,
    *,
    place: str = "hit_no",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in the ``place`` column.

    Up to ``windowGroupLimitThreshold``, Spark also applies the limit map-side, so a skewed group shuffles few
    rows. Larger limits fall back to block-based row numbering.
    """
    if limit <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        numbered_df = rows.selectExpr(
            "*", f"row_number() OVER ({window_sql(partition_by, order)}) AS {place}"
        )
    else:
        numbered_df = with_row_numbers(materialize(rows), order, partition_by, place)
    return numbered_df.filter(f"{place} <= {limit}").withColumn(
        place, col(place).cast("int")
    )


def with_ranks(
    rows: DataFrame, order: Order, partition_by: Sequence[str] = (), name: str = "rank"
) -> DataFrame:
    """Add the equivalent of SQL ``rank()``. Ties are pre-aggregated so that frequent values do not skew a block."""
    blocks = RangeBlocks(rows, order, partition_by)
    key_columns = [key.column for key in blocks.keys]
    offsets_df = blocks.running(
        rows.groupBy(*key_columns).agg(expr("count(1) AS _ties")), sums={name: "_ties"}
    )
    return join_summary(
        rows,
        offsets_df.selectExpr(*map(sql_name, key_columns), f"{name} + 1 AS {name}"),
        key_columns,
        nulls_match=True,
    )


def bisect(
    rows: DataFrame,
    array_column: str,
    max_length: int,
    is_after: Callable[[str], str],
    name: str,
) -> DataFrame:
    """Binary-search the sorted ``array_column`` and add the number of elements preceding each row as ``name``.

    ``is_after`` takes the SQL for an element and returns a SQL predicate that is true if the row sorts after it.
    Arrays must not be longer than ``max_length``.
    """
    search_df = rows.withColumn("_passed", lit(0))
    for stride in (2**bit for bit in reversed(range(max_length.bit_length()))):
        element_sql = f"get({array_column}, _passed + {stride - 1})"
        step_sql = f"IF({element_sql} IS NOT NULL AND {is_after(element_sql)}, _passed + {stride}, _passed)"
        search_df = search_df.withColumn("_passed", expr(step_sql))
    # Prevent predicate pushdown, which would repeatedly inline each step into the next and blow up the expression.
    return evaluate_once(search_df, **{name: col("_passed")}).drop("_passed")


class RangeBlocks:
    """Range-partitions rows into blocks, using a sample whose size depends only on the number of shuffle partitions.

    The sample only affects block balance; results are the same for any boundaries. Each boundary is the sort key of
    a row in ``rows`` and is the inclusive upper bound of its block.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Order,
        partition_by: Sequence[str] = (),
        samples_per_block: int = SAMPLES_PER_BLOCK,
    ):
        self.partition_by = list(partition_by)
        self.order = sort_keys(order)
        self.keys = sort_keys([*partition_by, *self.order])
        self._compared = _pack_ascending_runs(self.keys)

        sort_keys_df = rows.selectExpr(*self._compared.values())
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        target_sample_size = num_partitions * BLOCKS_PER_PARTITION * samples_per_block
        sample = (
            sort_keys_df.sample(
                min(1.0, target_sample_size / max(sort_keys_df.count(), 1)), seed=0
            )
            .orderBy(*(key.to_column() for key in self._compared))
            .limit(2 * target_sample_size)
            .select(to_json(struct("*"), _LOSSLESS_JSON_OPTIONS))
            .collect()
        )
        boundaries = [
            row[0] for row in sample[samples_per_block - 1 :: samples_per_block]
        ]
        self._cuts = from_json(
            lit(f"[{','.join(boundaries)}]"),
            ArrayType(sort_keys_df.schema),
            _LOSSLESS_JSON_OPTIONS,
        )
        self._cut_count = len(boundaries)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN``, the number of block boundaries that sort before the row."""

        def is_after(boundary: str) -> str:
            return sorts_after_sql(
                list(self._compared),
                [f"{boundary}.{key.column}" for key in self._compared],
            )

        keyed_df = rows.selectExpr("*", *self._compared.values()).withColumn(
            "_cuts", self._cuts
        )
        return bisect(
            keyed_df, "_cuts", self._cut_count, is_after, BLOCK_COLUMN
        ).select(*map(sql_name, rows.columns), BLOCK_COLUMN)

    def running(
        self,
        rows: DataFrame,
        *,
        sums: Mapping[str, str] | None = None,
        maxima: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Add running aggregates like the module-level :func:`running`, but keep ``BLOCK_COLUMN``."""
        aggregates = {name: ("sum", sql) for name, sql in (sums or {}).items()}
        aggregates |= {name: ("max", sql) for name, sql in (maxima or {}).items()}
        blocked_df = self.assign(rows)

        block_window = f"{window_sql([BLOCK_COLUMN, *self.partition_by], self.order)} {_PRECEDING_ROWS_FRAME}"
        within_block_df = blocked_df.selectExpr(
            "*",
            *(
                f"{agg_func}({sql}) OVER ({block_window}) AS _inside_{name}"
                for name, (agg_func, sql) in aggregates.items()
            ),
        )
        join_condition = " AND ".join(
            f"{name} <=> _carried_to.{name}" for name in self._block_key
        )
        carryover_df = self.carried_totals(blocked_df, aggregates).selectExpr(
            f"struct({', '.join(self._block_key)}) AS _carried_to",
            *(f"{name} AS _carried_{name}" for name in aggregates),
        )
        combined_exprs = (
            f"{_COMBINE_SQL[agg_func].format(f'_carried_{name}', f'_inside_{name}')} AS {name}"
            for name, (agg_func, _) in aggregates.items()
        )
        joined_df = within_block_df.join(
            broadcast(carryover_df), expr(join_condition), "left"
        )
        return joined_df.selectExpr(
            *map(sql_name, rows.columns), BLOCK_COLUMN, *combined_exprs
        )

    @property
    def _block_key(self) -> list[str]:
        return [sql_name(name) for name in (BLOCK_COLUMN, *self.partition_by)]

    def carried_totals(
        self, blocked_df: DataFrame, aggregates: Mapping[str, tuple[str, str]]
    ) -> DataFrame:
        """For each block that continues a group, return the group key and its totals over the preceding blocks.

        ``aggregates`` maps each output name to its function (``sum`` or ``max``) and SQL expression. Only a block's
        first group can start in an earlier block, so there is at most one row per block, few enough to broadcast.
        """
        if self.partition_by:
            # A group can only span blocks if it contains the block's lower or upper boundary.
            boundary_conditions = (
                " AND ".join(
                    f"{name} <=> get(_cuts, {boundary_index})._sort_0.{name}"
                    for name in self._block_key[1:]
                )
                for boundary_index in (f"{BLOCK_COLUMN} - 1", BLOCK_COLUMN)
            )
            blocked_df = blocked_df.withColumn("_cuts", self._cuts).filter(
                " OR ".join(boundary_conditions)
            )
        preceding_window = (
            f"{window_sql(self.partition_by, [BLOCK_COLUMN])} {_PRECEDING_ROWS_FRAME}"
        )
        return (
            blocked_df.groupBy(*self._block_key)
            .agg(
                *(
                    expr(f"{agg_func}({sql}) AS _own_{name}")
                    for name, (agg_func, sql) in aggregates.items()
                )
            )
            .selectExpr(
                *self._block_key,
                f"count(1) OVER ({preceding_window}) AS _earlier_blocks",
                *(
                    f"{agg_func}(_own_{name}) OVER ({preceding_window}) AS {name}"
                    for name, (agg_func, _) in aggregates.items()
                ),
            )
            .filter("_earlier_blocks > 0")
            .drop("_earlier_blocks")
        )


def _pack_ascending_runs(keys: Sequence[SortKey]) -> dict[SortKey, str]:
    """Pack consecutive ascending, nulls-first keys into structs, preserving the sort order.

    Returns the new keys (``_sort_0``, ``_sort_1``, ...) mapped to their SQL. Structs sort ascending with nulls
    first, and a struct comparison is a single call in generated code.
    """
    packed_keys = []
    for is_default_order, run in groupby(keys, lambda key: key == SortKey(key.column)):
        if is_default_order:
            packed_keys.append(
                (
                    SortKey(""),
                    f"struct({', '.join(sql_name(key.column) for key in run)})",
                )
            )
        else:
            packed_keys += [(key, sql_name(key.column)) for key in run]
    return {
        replace(key, column=f"_sort_{i}"): f"{sql} AS _sort_{i}"
        for i, (key, sql) in enumerate(packed_keys)
    }
