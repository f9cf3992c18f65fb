"""Mix sources to target weights, interleaved so that any contiguous range has close to the target proportions.

Each source's documents are shuffled, concatenated, repeated until its target is met, and split into blocks of equal
word count. The unit interval is divided among the sources in proportion to their block counts. Schedule slot ``i`` is
assigned to the source whose interval contains the ``i``-th van der Corput point, and a source's ``k``-th slot holds
its ``k``-th block.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
    xxhash64,
)

from docloom.llm.corpus import WORD_PATTERN, document_key
from docloom.llm.offsets import with_offsets
from docloom.operators.frames import constant_rows
from docloom.operators.joins import join_summary
from docloom.operators.running import running
from docloom.operators.sorting import asc
from docloom.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
type Weighting = Callable[[DataFrame], DataFrame]

_POINTS_PER_ROW = 2**14


def fixed_weights(weights: Mapping[str | None, float]) -> Weighting:
    """Return a weighting that looks up weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = constant_rows(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_summary(
            sources, weights_df, ["source"], "left", nulls_match=True
        ).fillna({"weight": 0.0})

    return add_weights


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``cycle`` round-robin to the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = running(sources, [asc("source", nulls_last=True)], sums={"place": "1"})
        return ranked.withColumn(
            "weight", lit(list(map(float, cycle)))[col("place") % len(cycle)]
        ).drop("place")

    return add_weights


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources. ``schedule`` has one row per sampled document segment.

    Its columns are ``slot`` and ``slot_offset``, which define the read order, ``source``, ``doc_id``, ``epoch`` (the
    number of earlier passes over the source), ``first_word`` and ``words``. ``row_id`` is the join key to ``rows``.
    """

    rows: DataFrame
    schedule: DataFrame

    def totals(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source`` for each input row."""
        return self._taken().select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def repeat(self, documents: DataFrame) -> DataFrame:
        """Return ``documents`` with all columns, repeating each row as many times as it was sampled.

        The one partially sampled document per source is rounded to a whole number of copies. Among rows with the same
        id, source and text, an arbitrary one is used for all copies.
        """
        copy_counts = (
            self._taken()
            .filter("taken > 0")
            .selectExpr("document", "CAST(round(taken / size) AS INT) AS copies")
        )
        repeated_keys = copy_counts.selectExpr(
            "explode(array_repeat(document, copies)) AS document"
        )
        deduplicated = documents.select(
            document_key("source"), struct("*").alias("row")
        ).dropDuplicates(["document"])
        return deduplicated.join(repeated_keys, "document").select("row.*")

    def _taken(self) -> DataFrame:
        sampled_words = self.schedule.groupBy("row_id").agg(
            F.sum("words").alias("taken")
        )
        return self.rows.join(sampled_words, "row_id", "left").fillna({"taken": 0})


def mix_sources(
    documents: DataFrame,
    weighting: Weighting,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Sample a ``share`` of all words from rows of ``doc_id``, ``text`` and ``source``, allocated by source weight.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed to the other
    sources by weight. Each source meets its target to the nearest word.

    A null source is treated like any other. Null and blank texts have size 0 and are never sampled; long texts span
    multiple blocks. Every row is a separate document, even if its id is null or duplicated. The random order depends
    only on ``seed`` and the row values, so reruns are deterministic. Other columns are ignored, and empty input gives
    an empty mix.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = documents.select(
        "doc_id", "source", word_count.alias("size"), document_key("source")
    )
    doc_sizes = materialize(
        doc_sizes.withColumn("row_id", monotonically_increasing_id())
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    quotas = (
        _with_target_sizes(materialize(weighting(sources)), share, max_epochs)
        .withColumn("quota", expr("CAST(round(target) AS LONG)"))
        .withColumn("blocks", expr(f"(quota + {block_words - 1}) DIV {block_words}"))
    )
    quotas = materialize(running(quotas, ["source"], sums={"first_block": "blocks"}))

    shuffled = doc_sizes.withColumn("draw", xxhash64(lit(seed), "document"))
    doc_offsets = with_offsets(shuffled, "source", "draw", 64, "size", "words_before")
    rows = materialize(join_summary(doc_offsets, quotas, ["source"], nulls_match=True))
    schedule = _split_into_segments(rows, max_epochs, block_words).join(
        _assign_slots(quotas), "block"
    )
    columns = (
        "slot",
        "slot_offset",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "words",
        "row_id",
    )
    return Mix(rows, schedule.select(*columns))


def _with_target_sizes(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: increase the words per unit of weight until no more sources reach their cap."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    scale = 0.0
    while True:
        is_capped = cap < weight * scale
        remaining_words = F.sum("source_size") * share - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", least(cap.cast("double"), weight * scale)
            )
        scale = next_scale


def _assign_slots(quotas: DataFrame) -> DataFrame:
    """Assign a schedule ``slot`` to every ``block``.

    Scaled by a power of two, a slot's van der Corput point is its bit-reversed index. Reversing the bits again maps
    each of a source's points to its slot, which avoids a range join. Points beyond the last source leave unused slots.
    """
    num_bits = max((quotas.agg(F.sum("blocks")).first()[0] or 0) - 1, 1).bit_length()
    stripes = quotas.filter("blocks > 0").selectExpr(
        "first_block",
        "first_block + blocks - 1 AS last_point",
        f"explode(sequence(first_block, first_block + blocks - 1, {_POINTS_PER_ROW})) AS stripe",
    )
    slots = (
        stripes.repartition("stripe")
        .withColumn(
            "point",
            expr(
                f"explode(sequence(stripe, least(stripe + {_POINTS_PER_ROW - 1}, last_point)))"
            ),
        )
        .withColumn(
            "slot",
            expr(
                f"CAST(conv(reverse(lpad(bin(point), {num_bits}, '0')), 2, 10) AS LONG)"
            ),
        )
        .selectExpr("first_block", "slot", "point AS row_id")
    )
    ranked = with_offsets(slots, "first_block", "slot", num_bits, "1", "rank")
    return ranked.selectExpr("slot", "first_block + rank AS block")


def _split_into_segments(
    rows: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each document at the block boundaries of its source's repeated word stream, one row per segment."""
    epoch_spans = (
        rows.selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .withColumn("begin", expr("epoch * source_size + words_before"))
        .withColumn("stop", expr("least(begin + size, quota)"))
        .filter("begin < stop")
    )
    segments = epoch_spans.selectExpr(
        "*",
        f"explode(sequence(begin DIV {block_words}, (stop - 1) DIV {block_words})) AS own_block",
    ).withColumn("enters", expr(f"greatest(begin, own_block * {block_words})"))
    return segments.selectExpr(
        "row_id",
        "source",
        "doc_id",
        "epoch",
        "first_block + own_block AS block",
        f"enters % {block_words} AS slot_offset",
        "enters - begin AS first_word",
        f"least(stop, (own_block + 1) * {block_words}) - enters AS words",
    )
