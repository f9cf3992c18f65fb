"""Cluster near-duplicate texts from MinHash buckets, verifying every edge against the full shingle sets.

Bucket sizes are not capped, and no match within a bucket is missed. Each text is first compared with a
representative text; after that, only texts that are still in different clusters are compared. A million duplicates
therefore take about a million comparisons. Two lossless filters prune dissimilar pairs:

* Texts in large buckets go through the prefix and positional filters of Xiao et al., "Efficient similarity
  joins for near duplicate detection" (2008): two sets can only be similar if their rarest shingles overlap.
  Texts that merely share a passage never become a candidate pair.
* Each set has a short bitmap sketch in which every shingle flips one bit. The Hamming distance between two sketches
  is a lower bound on the size of the sets' symmetric difference, which prunes most pairs before their texts are
  shuffled. Where many texts share even their rarest shingles, as templated texts do, the sketch filter is part of
  the join condition, so pruned pairs are never materialized.

The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    size,
    sort_array,
    xxhash64,
)

from docloom.llm.union_find import find_component_roots, with_roots
from docloom.operators.joins import join_summary, prefilter_by_keys
from docloom.sources.scratch import Materialize

# Buckets with more members than this count as large and go through prefix filtering.
CROWD = 16

# Approximate rows per salt value when spreading the texts that share a shingle across tasks.
SHARE_ROWS = 16_384

_SKETCH_WORDS = 16


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if the Jaccard index of their ``shingles`` is at least ``percent`` / 100."""

    shingles: Callable[[Column], Column]
    percent: int

    def members_of(self, texts: DataFrame) -> DataFrame:
        """Explode each text's shingle set into rows of ``node``, set ``size`` and hashed ``shingle``."""
        # This form lets Spark build each set only once and iterate over it in generated code.
        shingle_sets = texts.select(
            "node", array_distinct(self.shingles(col("text"))).alias("shingles")
        )
        members = shingle_sets.selectExpr(
            "node", "size(shingles) AS size", "explode_outer(shingles) AS shingle"
        )
        return members.withColumn("shingle", xxhash64("shingle"))

    def is_met(self, sizes: Column, diff_size: Column) -> Column:
        """Check the threshold, given two sets' summed ``sizes`` and the size of their symmetric difference."""
        return diff_size * (100 + self.percent) <= sizes * (100 - self.percent)

    @property
    def is_possible(self) -> Column:
        """Whether sets ``a`` and ``b`` could meet the threshold, based on their sketches."""
        # Doubles represent these counts exactly and avoid Spark's expensive overflow check on every addition.
        hamming_sql = " + ".join(
            f"double(bit_count(a.bits_{i} ^ b.bits_{i}))" for i in range(_SKETCH_WORDS)
        )
        return self.is_met(expr("double(a.size) + b.size"), expr(hamming_sql))


def find_shared_buckets(signatures: DataFrame, materialize: Materialize) -> DataFrame:
    """Explode each node's ``buckets`` into ``bucket``, ``node`` and a ``members`` count, dropping singleton buckets."""
    entries = signatures.select("node", explode("buckets").alias("bucket"))
    shared = materialize(
        entries.groupBy("bucket").agg(count("*").alias("members")).filter("members > 1")
    )
    return materialize(
        prefilter_by_keys(entries, "bucket", shared).join(
            shared.hint("shuffle_hash"), "bucket"
        )
    )


def cluster_similar_texts(
    members: DataFrame,
    texts: DataFrame,
    similarity: Similarity,
    materialize: Materialize,
) -> DataFrame:
    """Cluster the nodes from :func:`find_shared_buckets` by their ``text``.

    Returns ``node`` and ``root`` as in ``union_find``. Any two similar texts that share a bucket end up in the
    same cluster.
    """
    sketches = materialize(_compute_sketches(texts, similarity))
    small_buckets = members.filter(f"members <= {CROWD}")
    large_bucket_texts = texts.join(
        members.filter(f"members > {CROWD}").select("node").distinct(), "node"
    )
    entries = materialize(
        _with_hubs(
            materialize(
                _select_prefix_shingles(materialize(large_bucket_texts), similarity)
            )
        )
    )

    seed_pairs = small_buckets.select(
        "node", F.min("node").over(Window.partitionBy("bucket"))
    ).union(
        entries.filter("size <= hub.reach AND hub.size <= reach").select(
            "node", "hub.node"
        )
    )
    roots = find_component_roots(
        materialize(
            _verify_pairs(
                _possible(seed_pairs, sketches, similarity), texts, similarity
            )
        ),
        materialize,
    )

    hinted_roots = roots.hint("shuffle_hash")
    large_bucket_pairs = _large_bucket_candidates(
        materialize(
            _filter_mergeable_entries(
                materialize(_with_group_roots(entries, hinted_roots))
            )
        ),
        sketches,
        similarity,
    )
    small_bucket_pairs = _cross_group_candidates(
        with_roots(small_buckets, hinted_roots), sketches, similarity
    )
    new_edges = materialize(
        _verify_pairs(
            large_bucket_pairs.union(small_bucket_pairs).distinct(), texts, similarity
        )
    )
    return (
        roots
        if new_edges.isEmpty()
        else find_component_roots(roots.union(new_edges), materialize)
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the shingle set ``size`` and the 64-bit sketch words for each ``node``."""
    bit_masks = similarity.members_of(texts).selectExpr(
        "node",
        f"(shingle >> 6) & {_SKETCH_WORDS - 1} AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    word_exprs = (
        f"coalesce(bit_xor(bit) FILTER (WHERE word = {i}), 0) AS bits_{i}"
        for i in range(_SKETCH_WORDS)
    )
    return bit_masks.groupBy("node").agg(
        count("*").alias("size"), *map(expr, word_exprs)
    )


def _possible(
    pairs: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the distinct node pairs that pass the sketch filter."""
    ordered_pairs = (
        pairs.toDF("x", "y")
        .filter("x <> y")
        .selectExpr("least(x, y) AS node_a", "greatest(x, y) AS node_b")
    )
    sketched = ordered_pairs.distinct()
    for side in ("a", "b"):
        side_sketches = sketches.selectExpr(
            f"node AS node_{side}", f"struct(*) AS {side}"
        )
        sketched = join_summary(
            sketched, side_sketches.hint("shuffle_hash"), [f"node_{side}"]
        )
    return _without_sketches(sketched.filter(similarity.is_possible))


def _cross_group_candidates(
    small_buckets: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return node pairs that share a bucket, have different roots and pass the sketch filter.

    Buckets of two are skipped because the comparison with their representative already covered them.
    """
    sketched = small_buckets.filter("members > 2").join(
        sketches.hint("shuffle_hash"), "node"
    )
    is_candidate = expr("a.bucket = b.bucket AND a.node < b.node AND a.root <> b.root")
    return _without_sketches(
        sketched.alias("a").join(
            sketched.alias("b"), is_candidate & similarity.is_possible
        )
    )


def _without_sketches(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "a.node AS node_a", "b.node AS node_b", "a.size AS size_a", "b.size AS size_b"
    )


def _select_prefix_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each text's prefix: the shingles that could be the rarest one it shares with a similar text.

    The overlap of two such texts is limited to the shingles from that position onward. ``reach`` is the largest
    ``size`` of the other text for which that overlap meets the threshold. Each ``shingle`` is identified by its
    rarity key.
    """
    shingles = similarity.members_of(texts)
    percent = similarity.percent
    sorted_shingles = (
        join_summary(
            shingles,
            _rank_shingles_by_frequency(shingles).hint("shuffle_hash"),
            ["shingle"],
        )
        .repartition("node")
        .groupBy("node")
        .agg(
            first("size").alias("size"),
            sort_array(collect_list("rarity")).alias("shared"),
        )
    )
    prefix_sql = f"slice(shared, 1, int(greatest(size(shared) + 1 - ({percent}L * size + 99) DIV 100, 0)))"
    reach_sql = (
        f"(size(shared) - place) * {100 + percent}L DIV {percent} - size AS reach"
    )
    entries = sorted_shingles.selectExpr(
        "*", f"posexplode({prefix_sql}) AS (place, shingle)"
    )
    return entries.selectExpr("shingle", "node", "size", reach_sql)


def _rank_shingles_by_frequency(shingles: DataFrame) -> DataFrame:
    """Compute ``rarity``, a sort key by frequency and then descending hash, for each ``shingle`` in multiple texts.

    Key collisions can add candidates but never remove any.
    """
    frequencies = (
        shingles.groupBy("shingle")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    # Pack the frequency into the 23 bits after the sign bit and the hash into the remaining 40.
    rarity_sql = f"shiftleft(least(frequency, {2**23 - 1}), 40) | shiftrightunsigned(shingle ^ {2**63 - 1}, 24)"
    return frequencies.selectExpr("shingle", f"{rarity_sql} AS rarity")


def _with_hubs(entries: DataFrame) -> DataFrame:
    """Add each shingle's ``hub`` (representative text) and drop entries whose ``reach`` is too small for any match.

    The hub is the text with the least unique content, i.e. the highest ``reach / size``. The smaller of two similar
    texts always has ``reach >= size``, so only those texts need to be considered as matches.
    """
    hubs = (
        entries.filter("reach >= size")
        .groupBy("shingle")
        .agg(
            expr("max(struct(reach / size AS centrality, node, size, reach)) AS hub"),
            F.min("size").alias("smallest"),
        )
    )
    return join_summary(entries, hubs.hint("shuffle_hash"), ["shingle"]).filter(
        "reach >= smallest"
    )


def _with_group_roots(entries: DataFrame, roots: DataFrame) -> DataFrame:
    rooted_entries = with_roots(entries, roots).withColumn("hub", col("hub.node"))
    return join_summary(
        rooted_entries, roots.toDF("hub", "hub_root"), ["hub"], "left"
    ).selectExpr(
        "shingle",
        "node",
        "size",
        "reach",
        "root",
        "root <> coalesce(hub_root, hub) AS is_apart",
    )


def _filter_mergeable_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that could still merge two clusters. One side of such a pair must be outside the hub's cluster."""
    shingle_stats = entries.groupBy("shingle").agg(
        expr(f"int(ceil(count(1) / {SHARE_ROWS})) AS shares"),
        expr("min(size) FILTER (WHERE is_apart) AS apart_size"),
        expr("max(reach) FILTER (WHERE is_apart) AS apart_reach"),
    )
    joined = join_summary(
        entries, shingle_stats.dropna().hint("shuffle_hash"), ["shingle"]
    )
    return joined.filter(
        "is_apart OR size <= apart_reach AND apart_size <= reach"
    ).drop("apart_size", "apart_reach")


def _large_bucket_candidates(
    entries: DataFrame, sketches: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return cross-cluster pairs that share a prefix shingle and pass the positional and sketch filters."""
    sketched = join_summary(
        entries, sketches.drop("size").hint("shuffle_hash"), ["node"]
    )
    replicated = (
        sketched.filter("is_apart")
        .selectExpr(
            "*",
            "explode(IF(reach >= size, array(TRUE, FALSE), array(TRUE))) AS reaches_itself",
        )
        .selectExpr("*", "explode(sequence(0, shares - 1)) AS share")
    )
    salted = sketched.selectExpr(
        "*", "reach >= size AS reaches_itself", "pmod(hash(node), shares) AS share"
    )
    is_candidate = "(a.node < b.node OR NOT b.is_apart) AND a.root <> b.root AND a.size <= b.reach AND b.size <= a.reach"
    joined = replicated.alias("a").join(
        salted.alias("b"), ["shingle", "reaches_itself", "share"]
    )
    return _without_sketches(joined.filter(expr(is_candidate) & similarity.is_possible))


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    for side in ("a", "b"):
        pairs = join_summary(
            pairs,
            texts.selectExpr(f"node AS node_{side}", f"text AS text_{side}"),
            [f"node_{side}"],
        )
    only_in_a = array_except(
        similarity.shingles(col("text_a")), similarity.shingles(col("text_b"))
    )
    diff_size = expr("size_b - size_a") + 2 * size(only_in_a)
    return pairs.filter(similarity.is_met(expr("size_a + size_b"), diff_size)).select(
        "node_a", "node_b"
    )
