"""Pack document chunks into as few training sequences as possible, without splitting them further.

Bin packing is global rather than per partition. Spark builds a histogram of chunk lengths, ``bin_plan`` computes
a plan from it, and each chunk is assigned a position based on its rank among chunks of the same length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from docloom.llm.bin_plan import PlacementRun, plan_bins
from docloom.llm.offsets import with_offsets
from docloom.operators.frames import constant_rows
from docloom.sources.scratch import materialize


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, both contiguous from 0, to rows with a ``length`` from 1 to ``capacity``.

    Existing columns with these two names are replaced; all others are preserved. Chunks of equal length are
    assigned in the order of their row hash, so reruns are deterministic, and duplicate rows each get their own
    position. Empty input yields empty output. A null or out-of-range length raises ``ValueError``.
    """
    row_struct = struct("*").alias("piece")
    rows = pieces.drop("sequence_id", "offset").select("length", row_struct)
    rows = materialize(
        rows.selectExpr(
            "*", "xxhash64(piece) AS draw", "monotonically_increasing_id() AS row_id"
        )
    )

    histogram = dict(
        rows.groupBy(expr(f"IF(length BETWEEN 1 AND {capacity}, length, NULL)"))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    # The plan is small enough to broadcast: typically a few runs per length, at worst one per length and bin type.
    schema = ", ".join(f"{name} long" for name in PlacementRun._fields)
    runs = broadcast(
        constant_rows(pieces.sparkSession, plan_bins(histogram, capacity), schema)
    )
    return (
        with_offsets(rows, "length", "draw", 64, "1", "rank")
        .join(runs, "length")
        .filter("rank >= first_rank AND rank < first_rank + items")
        .selectExpr(
            "piece.*",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate chunk ``ids`` per ``sequence_id``, and collect their ``doc_ids`` and ``lengths`` for masking."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, length, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
