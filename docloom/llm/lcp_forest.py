"""Find a trie's branching nodes using union-find over the longest common prefixes (LCPs) of sorted sequences.

Adjacent sequences are connected by an edge whose depth is their LCP length. Edges are processed deepest first: each
merges two adjacent intervals into a trie node at the edge's depth. Each task processes one block of the sort order.
An interval with a deeper edge leading out of the block cannot be finalized locally, so it is contracted to a single
row. The few such rows from many blocks are then merged in the same way, until one block covers all sequences.
"""

from dataclasses import dataclass, fields
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from docloom.operators.frames import union_all
from docloom.operators.joins import join_summary
from docloom.sources.scratch import Materialize

BLOCKS_PER_MERGE = 256

# Row kinds emitted per block: a finalized node; a sequence that ends at a node; an interval that is still open; or the
# old key of an interval that was merged into a larger one at the same depth.
NODE, END, OPEN, RENAMED = range(4)


@dataclass(slots=True)
class _LcpInterval:
    """Consecutive sequences, starting at rank ``first``, that share a prefix of length ``depth``.

    ``(first, depth)`` is the key of the interval's trie node. ``shared_words`` is the total word count of the common
    prefixes of all adjacent pairs in the interval. ``lcp`` and ``lcp_words`` describe the edge to the previous interval.
    """

    first: int
    depth: int
    lcp: int
    lcp_words: int
    smallest: int
    members: int
    children: int
    leaves: int
    shared_words: int


_INTERVAL_FIELDS = [field.name for field in fields(_LcpInterval)]
_COLUMNS = ["kind", "parent_first", "parent_depth", *_INTERVAL_FIELDS]


def find_branching_nodes(
    sequences: DataFrame, count: int, block_rows: int, checkpoint: Materialize
) -> DataFrame:
    """Return a ``NODE`` row wherever the ``count`` sorted sequences branch or end, and an ``END`` row per sequence.

    ``sequences`` must have a zero-based ``rank``, an id in ``smallest``, the length in ``depth``, and ``lcp`` and
    ``lcp_words`` relative to the previous sequence (``lcp`` is -1 for the first). Each output row has the
    ``parent_depth`` and ``parent_smallest`` of its parent node or, for ``END`` rows, of the node the sequence ends at.
    For the root node these are -1 and null.
    """
    initial_columns = {"first": col("rank"), "members": lit(1)} | dict.fromkeys(
        _INTERVAL_FIELDS[-3:], lit(0)
    )
    intervals = sequences.withColumns(initial_columns)
    block_width = block_rows
    levels = []
    while not levels or block_width < count * BLOCKS_PER_MERGE:
        merge = partial(
            _merge_intervals, lists_ends=not levels, is_whole=block_width >= count
        )
        blocks = intervals.selectExpr(
            *_INTERVAL_FIELDS, f"first DIV {block_width} AS block"
        ).groupBy("block")
        levels.append(
            checkpoint(
                blocks.applyInArrow(
                    lambda block: merge(block), " long, ".join(_COLUMNS) + " long"
                )
            )
        )
        intervals = levels[-1].filter(f"kind = {OPEN}")
        block_width = block_width * BLOCKS_PER_MERGE

    join_keys = ["parent_first", "parent_depth"]
    resolved = finalized = union_all(levels).filter(f"kind IN ({NODE}, {END})")
    for level in levels[1:]:
        key_map = (
            level.filter(f"kind = {RENAMED}")
            .select("first", "depth", "parent_first")
            .toDF(*join_keys, "new_name")
        )
        joined = join_summary(resolved, key_map, join_keys, "left")
        resolved = joined.withColumn(
            "parent_first", coalesce("new_name", "parent_first")
        ).drop("new_name")
    parents = (
        finalized.filter(f"kind = {NODE}")
        .select("first", "depth", "smallest")
        .toDF(*join_keys, "parent_smallest")
    )
    return join_summary(resolved, parents, join_keys, "left").drop(
        "parent_first", "lcp", "lcp_words"
    )


def _merge_intervals(block: pa.Table, lists_ends: bool, is_whole: bool) -> pa.Table:
    intervals = [
        _LcpInterval(*values)
        for values in zip(
            *block.sort_by("first").select(_INTERVAL_FIELDS).to_pydict().values(),
            strict=True,
        )
    ]
    # The next block is not visible here, so assume it may share the last interval's entire prefix.
    edge_depths = [
        *(interval.lcp for interval in intervals),
        -1 if is_whole else intervals[-1].depth,
    ]
    parents = list(range(len(intervals)))
    stops = list(range(1, len(intervals) + 1))
    rows = []

    def find(i: int) -> int:
        while parents[i] != i:
            parents[i] = i = parents[parents[i]]
        return i

    def emit(
        kind: int,
        interval: _LcpInterval,
        parent_first: int = -1,
        parent_depth: int = -1,
    ) -> None:
        rows.append(
            (
                kind,
                parent_first,
                parent_depth,
                *(getattr(interval, name) for name in _INTERVAL_FIELDS),
            )
        )

    # Identical sequences are adjacent in sort order and end at the same node, keyed by the rank of the first one.
    first_equal_rank = intervals[0].first
    for interval in intervals if lists_ends else ():
        first_equal_rank = (
            first_equal_rank if interval.lcp == interval.depth else interval.first
        )
        emit(END, interval, first_equal_rank, interval.depth)

    for right in sorted(range(1, len(intervals)), key=lambda i: -edge_depths[i]):
        left, depth = find(right - 1), edge_depths[right]
        if max(edge_depths[left], edge_depths[stops[right]]) > depth:
            continue
        left_interval = intervals[left]
        merged = _LcpInterval(
            left_interval.first,
            depth,
            left_interval.lcp,
            left_interval.lcp_words,
            left_interval.smallest,
            0,
            0,
            0,
            intervals[right].lcp_words,
        )
        for interval in (left_interval, intervals[right]):
            is_child = interval.depth > depth
            if is_child:
                emit(NODE, interval, merged.first, depth)
            elif interval is not left_interval and not lists_ends:
                emit(RENAMED, interval, merged.first, depth)
            merged.smallest = min(merged.smallest, interval.smallest)
            merged.members += interval.members
            merged.children += 1 if is_child else interval.children
            merged.leaves += max(interval.leaves, 1) if is_child else interval.leaves
            merged.shared_words += interval.shared_words
        intervals[left], parents[right], stops[left] = merged, left, stops[right]

    for i, interval in enumerate(intervals):
        if parents[i] == i:
            emit(NODE if is_whole else OPEN, interval)
    return pa.table(list(map(list, zip(*rows, strict=True))), names=_COLUMNS)
