"""A prefix trie over conversation turns, used to measure the computation that prefix caching would save.

Each turn is hashed to a digest, so texts are read but never shuffled. Conversations are sorted by their digest
sequences, each is compared with its predecessor, and ``lcp_forest`` derives the branching nodes from the resulting
longest common prefixes (LCPs). The single-child nodes between them are reconstructed from their first member's turns.
No row or task has to hold an entire conversation, or all conversations that share a prefix.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, regexp_count

from docloom.llm.corpus import WORD_PATTERN
from docloom.llm.lcp_forest import END, NODE, find_branching_nodes
from docloom.operators.joins import join_summary
from docloom.operators.running import with_ranks, running
from docloom.sources.scratch import Materialize, materialize, working_tables

_NODE_KEY = ["conv_id", "depth"]
_IDS_PER_PIECE = 4096


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest conversation id passing through the node.

    ``nodes`` also has ``parent_conv_id``, ``n_convs``, ``n_children`` and the subtree aggregates ``n_leaves`` and
    ``saved_tokens`` (the words that all but one member can skip recomputing). ``ends`` maps each ``member`` to its
    terminal node and to its ``rank`` in an ordering that keeps every subtree contiguous.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_end_digests(self) -> DataFrame:
        """Return ``nodes`` with ``ends_sha256``, the hash of the sorted, comma-joined ids of the members ending there.

        The id list is built in bounded chunks. SHA-256 is sequential, so a node's chunks are streamed through one task.
        """
        ids = expr(
            "array_join(CAST(sort_array(collect_list(member)) AS ARRAY<STRING>), ',') AS ids"
        )
        chunks = self.ends.groupBy(
            *_NODE_KEY, expr(f"rank DIV {_IDS_PER_PIECE} AS piece")
        ).agg(ids)
        sorted_chunks = chunks.repartition(*_NODE_KEY).sortWithinPartitions(
            *_NODE_KEY, "piece"
        )
        digests = sorted_chunks.mapInArrow(
            _compute_end_digests, "conv_id long, depth long, ends_sha256 string"
        )
        return self.nodes.join(digests, _NODE_KEY, "left").fillna(
            {"ends_sha256": sha256().hexdigest()}
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    block_rows: int = 16384,
    turns_per_key: int = 1024,
) -> PrefixTrie:
    """Build a trie with one node per distinct turn prefix, from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are equal if their role and full text match; a null role or text is treated as empty. Turns are ordered by
    ``turn`` (any sortable type, nulls first), then by role and text. Duplicate rows count as separate turns, and rows
    with a null ``conv_id`` are dropped. ``conversations`` may list the ``conv_id`` of additional conversations without
    turns; these end at the root. Other columns are ignored. With no conversations, the trie is empty and has no root.

    ``block_rows`` and ``turns_per_key`` limit the data held per task and per row. Neither affects the result.
    """
    with working_tables(turns.sparkSession) as checkpoint:
        steps = checkpoint(_build_steps(turns, conversations, checkpoint))
        num_conversations, max_depth = steps.selectExpr(
            "count_if(depth = 0)", "coalesce(max(depth), 0)"
        ).first()
        sort_keys = _build_sort_keys(steps, max_depth, turns_per_key, checkpoint)
        ranks = checkpoint(
            running(sort_keys, ["key", "conv_id"], sums={"rank": "1"}).drop("key")
        )
        sequences = _compute_common_prefixes(join_summary(steps, ranks, ["conv_id"]))
        nodes_and_ends = checkpoint(
            find_branching_nodes(sequences, num_conversations, block_rows, checkpoint)
        )
        ends = nodes_and_ends.filter(f"kind = {END}").select(
            "parent_smallest", "parent_depth", "smallest", "first"
        )
        nodes = _expand_nodes(
            nodes_and_ends.filter(f"kind = {NODE}"), steps, turns_per_key
        )
        return PrefixTrie(
            materialize(nodes), materialize(ends.toDF(*_NODE_KEY, "member", "rank"))
        )


def _build_steps(
    turns: DataFrame, conversations: DataFrame | None, checkpoint: Materialize
) -> DataFrame:
    """Return the turn digest (``step``) and word counts (``words``, ``words_before``) per ``conv_id`` and ``depth``.

    Every conversation starts with the same empty step at depth 0, which represents the root.
    """
    role, text = (
        coalesce(col(name).cast("string"), lit("")).alias(name)
        for name in ("role", "text")
    )
    valid_turns = turns.select(col("conv_id").cast("long"), "turn", role, text).filter(
        "conv_id IS NOT NULL"
    )
    valid_turns = valid_turns.withColumn(
        "step", expr("left(sha2(length(role) || ':' || role || text, 256), 32)")
    )
    hashed = checkpoint(
        valid_turns.select(
            "conv_id",
            "turn",
            "step",
            regexp_count("text", lit(WORD_PATTERN)).alias("words"),
        )
    )

    # Text is only a tiebreaker for distinct turns that share a turn number, so only those texts are reread.
    turn_key = ["conv_id", "turn"]
    tied_keys = checkpoint(
        hashed.groupBy(*turn_key)
        .agg(expr("min(step) <> max(step) AS is_tied"))
        .filter("is_tied")
    )
    with_tiebreaker = hashed.withColumn("tie", lit(0))
    if not tied_keys.isEmpty():
        tied_turns = join_summary(
            valid_turns, tied_keys, turn_key, "left_semi", nulls_match=True
        ).select("role", "text", "step")
        tie_ranks = running(
            checkpoint(tied_turns.distinct()), ["role", "text"], sums={"tie": "1"}
        ).select("step", "tie")
        with_tiebreaker = checkpoint(join_summary(hashed, tie_ranks, ["step"], "left"))
    numbered = running(
        with_tiebreaker,
        ["turn", "tie"],
        ["conv_id"],
        sums={"earlier": "1", "words_before": "words"},
    )

    conv_ids = hashed.select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(
            conversations.select(col("conv_id").cast("long")).dropna()
        )
    roots = conv_ids.distinct().selectExpr(
        "conv_id", "0L AS depth", "'' AS step", "0 AS words", "0L AS words_before"
    )
    return roots.union(
        numbered.selectExpr("conv_id", "earlier + 1", "step", "words", "words_before")
    )


def _build_sort_keys(
    steps: DataFrame, longest: int, chunk_size: int, checkpoint: Materialize
) -> DataFrame:
    """Return a ``key`` per ``conv_id``, of at most ``chunk_size`` symbols, that sorts like its step sequence.

    Longer sequences are split into chunks, whose ranks become the symbols of a shorter sequence, until one key remains.
    """
    symbols = steps.selectExpr("conv_id", "depth AS place", "step AS symbol")
    key_expr = expr(
        "array_join(sort_array(collect_list(struct(place, symbol))).symbol, '') AS key"
    )
    while True:
        keys = checkpoint(
            symbols.groupBy("conv_id", expr(f"place DIV {chunk_size} AS stretch")).agg(
                key_expr
            )
        )
        if not (longest := longest // chunk_size):
            return keys.drop("stretch")
        symbols = with_ranks(keys, ["key"]).selectExpr(
            "conv_id", "stretch AS place", "lpad(hex(rank), 16, '0') AS symbol"
        )


def _compute_common_prefixes(steps: DataFrame) -> DataFrame:
    """Compute each conversation's LCP with its predecessor in rank order, using a self-join on individual steps."""
    previous_steps = steps.selectExpr(
        "rank + 1 AS rank", "depth", "step", "TRUE AS agrees"
    )
    return (
        steps.join(previous_steps, ["rank", "depth", "step"], "left")
        .groupBy("rank", col("conv_id").alias("smallest"))
        .agg(
            expr("max(depth) AS length"),
            expr(
                "coalesce(min(depth - 1) FILTER (WHERE agrees IS NULL), max(depth)) AS lcp"
            ),
            expr(
                "coalesce(min(words_before) FILTER (WHERE agrees IS NULL), sum(words)) AS lcp_words"
            ),
        )
        .withColumnRenamed("length", "depth")
    )


def _expand_nodes(
    branching_nodes: DataFrame, steps: DataFrame, chunk_size: int
) -> DataFrame:
    """Return each branching node plus the chain of single-child nodes linking it to its nearest branching ancestor."""
    chunk_expr = f"explode(sequence((parent_depth + 1) DIV {chunk_size}, depth DIV {chunk_size})) AS stretch"
    chains = branching_nodes.selectExpr("*", chunk_expr).withColumnRenamed(
        "depth", "bottom"
    )
    join_condition = f"conv_id = smallest AND depth DIV {chunk_size} = stretch AND depth > parent_depth AND depth <= bottom"
    return steps.join(chains, expr(join_condition)).selectExpr(
        *_NODE_KEY,
        "IF(depth = parent_depth + 1, parent_smallest, smallest) AS parent_conv_id",
        "members AS n_convs",
        "IF(depth = bottom, children, 1) AS n_children",
        "greatest(leaves, 1) AS n_leaves",
        "shared_words - (members - 1) * words_before AS saved_tokens",
    )


def _compute_end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_node(node_key: tuple[int, int], chunks: Iterable[dict]) -> dict:
        hasher = sha256()
        for index, chunk in enumerate(chunks):
            hasher.update(f"{',' if index else ''}{chunk['ids']}".encode())
        return dict(
            zip(_NODE_KEY, node_key, strict=True), ends_sha256=hasher.hexdigest()
        )

    chunks = (chunk for batch in batches for chunk in batch.to_pylist())
    rows = (
        hash_node(*group)
        for group in groupby(chunks, lambda chunk: (chunk["conv_id"], chunk["depth"]))
    )
    return (
        pa.RecordBatch.from_pylist(list(row_batch))
        for row_batch in batched(rows, 10_000)
    )
