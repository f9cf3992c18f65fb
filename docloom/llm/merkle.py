"""Merkle manifests: a single root digest for a dataset, with a short inclusion proof for each document.

Each group of documents, such as a language, has its own tree, and the roots of those trees are the leaves of a top
tree (``crown`` in the code). All nodes are stored in a postorder log. Each build task processes an aligned block of
one level, so sibling groups are never split, and appends ancestor nodes as they are completed; the block roots are
the input to the next tier of tasks. Node positions have a closed form (see ``postorder``), so tasks are independent
and proofs look up siblings by position without traversing the tree. No task processes more than one block.

The log entries before a leaf depend only on earlier leaves. An incremental update therefore reuses each tree's log up
to the first changed block and appends from there.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    count,
    lit,
    max_by,
    pmod,
    sha2,
    xxhash64,
)

from docloom.functions.literals import sql_name
from docloom.llm.postorder import TreeShape
from docloom.operators.frames import union_all
from docloom.operators.joins import join_summary
from docloom.operators.running import running
from docloom.sources.scratch import materialize
from docloom.sources.store import Draft, Version

TOP_TREE_ID = -1

_BLOCK_KEY = ["tree", "block"]
_LOG_SCHEMA = (
    "tree long, leaves long, block long, position long, level int, digest string"
)
_TABLES = ("entries", "trees", "log")
_PROOF_STEP_TYPE = pa.struct({"before": pa.string(), "after": pa.string()})


@dataclass(frozen=True)
class ManifestLayout:
    """Configuration for a manifest's trees.

    ``fields`` are the columns hashed into each leaf. ``block_levels`` is the number of levels built per task; it does
    not affect digests or positions.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fanout: int = 8
    block_levels: int = 4

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs at least two children, and a builder at least one level"
            )

    @property
    def block_nodes(self) -> int:
        return self.fanout**self.block_levels

    def leaves_of(
        self, documents: DataFrame, digest_col: str, *extra_cols: Column
    ) -> DataFrame:
        """Select ``doc_id`` and the SHA-256 of the fields, each encoded as ``<byte length>:<text>``, or ``-`` if null."""
        field_exprs = (f"string({sql_name(field)})" for field in self.fields)
        encoded = ", ".join(
            f"coalesce(octet_length({expr}) || ':' || {expr}, '-')"
            for expr in field_exprs
        )
        return documents.select(
            col("doc_id").cast("long"),
            F.expr(f"sha2(concat({encoded}), 256) AS {digest_col}"),
            *extra_cols,
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's Merkle root and the tables needed to generate proofs. ``root`` is None for an empty dataset.

    ``entries`` holds each document's ``leaf`` digest, ``tree`` and leaf ``index``. ``trees`` holds each tree's
    ``group``, number of ``leaves`` and ``subroot``. ``log`` holds every node's ``digest`` by ``tree`` and ``position``.
    """

    layout: ManifestLayout
    root: str | None
    entries: DataFrame
    trees: DataFrame
    log: DataFrame

    def write(self, draft: Draft) -> None:
        draft.write_all({table: getattr(self, table) for table in _TABLES})
        draft.properties.update(root=self.root, layout=asdict(self.layout))

    @classmethod
    def read(cls, version: Version) -> "Manifest":
        layout = ManifestLayout(**version.properties["layout"])
        return cls(layout, version.properties["root"], *map(version.read, _TABLES))

    def verify(self, documents: DataFrame) -> DataFrame:
        """Verify each document against the root using its inclusion proof. Any subset of the dataset can be checked.

        Returns one row per input row: ``doc_id``; the manifest's ``leaf``, ``subroot``, ``root`` and ``proof``;
        ``folded_root``, the root recomputed from the input row and the proof; and ``verified``, whether the roots match.
        A proof has one step per level, holding the concatenated digests of the siblings ``before`` and ``after``.

        Each row is matched null-safely to the first entry with the same id and content, falling back to the first with
        the same id. Unmatched rows have no proof and fail verification. Duplicate rows get the same result. Other
        columns are ignored, and empty input gives empty output.
        """
        input_digests = (
            self.layout.leaves_of(documents, "claimed")
            .groupBy("doc_id", "claimed")
            .count()
        )
        first_entry = F.expr("min(struct(tree, index, leaf))")
        exact_matches = self.entries.groupBy(
            "doc_id", col("leaf").alias("claimed")
        ).agg(first_entry.alias("alike"))
        id_matches = self.entries.groupBy("doc_id").agg(first_entry.alias("namesake"))
        resolved = materialize(
            join_summary(
                input_digests,
                exact_matches,
                ["doc_id", "claimed"],
                "left",
                nulls_match=True,
            )
            .transform(join_summary, id_matches, ["doc_id"], "left", nulls_match=True)
            .selectExpr(
                "doc_id", "claimed", "count", "inline(array(coalesce(alike, namesake)))"
            )
        )
        unmatched = resolved.filter("tree IS NULL")
        proofs = self.with_proofs(resolved.filter("tree IS NOT NULL")).unionByName(
            unmatched, allowMissingColumns=True
        )
        root = lit(self.root).cast("string").alias("root")
        recomputed = proofs.select(
            "*",
            root,
            compute_root_from_proof(col("claimed"), col("proof")).alias("folded_root"),
        )
        return _repeat_rows(recomputed, "count").selectExpr(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
            "(folded_root = root) IS TRUE AS verified",
        )

    def with_proofs(self, entries: DataFrame) -> DataFrame:
        """Add ``subroot`` and ``proof`` columns to rows that identify a leaf by ``tree`` and ``index``.

        All leaves in a block share the siblings above that block, so those are looked up by position once per block.
        The remaining siblings come from the block's own range of the log.
        """
        layout = self.layout
        requests = entries.withColumn(
            "block", F.expr(f"index DIV {layout.block_nodes}")
        )
        # Salt heavily requested blocks to limit skew, so that no task gets much more than one block's worth of rows.
        salt_count = F.expr(f"ceil(count(1) / {layout.block_nodes}) AS shares")
        blocks = materialize(
            join_summary(
                requests.groupBy(*_BLOCK_KEY).agg(salt_count), self.trees, ["tree"]
            )
        )
        crown = TreeShape(self.trees.count(), layout.fanout)

        sibling_positions = blocks.select(*_BLOCK_KEY, "leaves").mapInArrow(
            partial(_outer_sibling_positions, layout, crown),
            "tree long, block long, node_tree long, position long",
        )
        outer_nodes = self.log.filter(
            f"level >= {layout.block_levels} OR tree = {TOP_TREE_ID}"
        )
        outer_nodes = outer_nodes.selectExpr("tree AS node_tree", "position", "digest")
        inner_nodes = self.log.filter(f"level < {layout.block_levels}")
        nodes = (
            join_summary(sibling_positions, outer_nodes, ["node_tree", "position"])
            .unionByName(
                inner_nodes.selectExpr(
                    *_BLOCK_KEY, "tree AS node_tree", "position", "digest"
                )
            )
            .join(
                blocks.selectExpr(
                    *_BLOCK_KEY,
                    "leaves",
                    "subroot",
                    "explode(sequence(0, shares - 1)) AS share",
                ),
                _BLOCK_KEY,
            )
        )
        salted = join_summary(
            requests, blocks.select(*_BLOCK_KEY, "shares"), _BLOCK_KEY
        )
        salted = salted.withColumn(
            "share", pmod(xxhash64(*map(sql_name, entries.columns)), "shares")
        )
        null_proof = lit(None).cast("array<struct<before string, after string>>")
        schema = salted.withColumns(
            {"subroot": lit(None).cast("string"), "proof": null_proof}
        ).schema
        cogrouped = salted.groupBy(*_BLOCK_KEY, "share").cogroup(
            nodes.toDF(*nodes.columns).groupBy(*_BLOCK_KEY, "share")
        )
        proofs = cogrouped.applyInArrow(
            lambda rows, block_nodes: _attach_proofs(layout, crown, rows, block_nodes),
            schema,
        )
        return proofs.drop("block", "share", "shares")


def build_manifest(
    documents: DataFrame, layout: ManifestLayout = ManifestLayout()
) -> Manifest:
    """Build a manifest by hashing each row once and constructing the trees from the digests. Text is never shuffled.

    Digests are lowercase hex, and a parent is the SHA-256 of its children's concatenated hex digests. Groups are sorted
    in byte order and leaves by ``doc_id``, both with nulls first. Ties on id are broken by digest, and each duplicate
    row gets its own leaf. Null and empty fields hash differently, and texts are never truncated.
    Other columns are ignored, and empty input gives a manifest with no nodes.
    """
    hashed = _hash_documents(documents, layout)
    trees, num_groups, max_shape = _assign_tree_ids(
        hashed.groupBy("group").agg(count("*").alias("leaves")), layout
    )
    indexed = running(hashed, ["doc_id", "leaf"], ["group"], sums={"index": "1"})
    entries = materialize(
        join_summary(indexed, trees, ["group"], nulls_match=True).drop("group")
    )

    log, subroots = _build_trees(
        entries.withColumnRenamed("leaf", "digest"), max_shape, layout
    )
    return _finalize_manifest(
        layout, entries.drop("leaves"), trees, num_groups, log, subroots
    )


def update_manifest(
    manifest: Manifest, added: DataFrame, removed: DataFrame | None = None
) -> Manifest:
    """Incrementally update a manifest: delete the rows whose ``doc_id`` is in ``removed`` and insert ``added``.

    The result matches a full :func:`build_manifest`, including edge cases, without reading the original documents.
    Appending to a group computes only the new nodes plus one block; a change in the middle shifts the subsequent
    leaves, whose nodes are rebuilt from their digests. A null id in ``removed`` deletes the rows with null ids, and
    unknown or duplicate ids have no additional effect. To replace a document, both remove and add it.
    """
    layout = manifest.layout
    new_leaves = _hash_documents(added, manifest.layout)
    retained = join_summary(
        manifest.entries, manifest.trees.select("tree", "group"), ["tree"]
    )
    changed = new_leaves
    if removed is not None:
        removed_ids = removed.select(col("doc_id").cast("long")).distinct()
        changed = new_leaves.union(
            join_summary(
                retained, removed_ids, ["doc_id"], "left_semi", nulls_match=True
            ).select(new_leaves.columns)
        )
        retained = join_summary(
            retained, removed_ids, ["doc_id"], "left_anti", nulls_match=True
        )

    # Reuse only the full blocks before a tree's last unshifted leaf, so every tree has at least one leaf to resume from.
    first_changes = changed.groupBy("group").agg(
        F.expr("min(struct(doc_id, leaf)) AS first_change")
    )
    reusable_prefixes = materialize(
        join_summary(retained, first_changes, ["group"], "left", nulls_match=True)
        .filter("first_change IS NULL OR struct(doc_id, leaf) < first_change")
        .groupBy("group", col("tree").alias("former"))
        .agg(
            F.expr(
                f"max(index) DIV {layout.block_nodes} * {layout.block_nodes} AS settled"
            )
        )
    )
    to_reindex = join_summary(
        retained, reusable_prefixes, ["group"], "left", nulls_match=True
    ).filter("index >= coalesce(settled, 0)")
    tail = materialize(new_leaves.union(to_reindex.select(new_leaves.columns)))
    group_sizes = join_summary(
        tail.groupBy("group").count(),
        reusable_prefixes,
        ["group"],
        "left",
        nulls_match=True,
    )
    group_sizes = group_sizes.fillna({"settled": 0}).selectExpr(
        "group", "former", "settled", "settled + count AS leaves"
    )
    trees, num_groups, max_shape = _assign_tree_ids(group_sizes, layout)
    indexed = running(tail, ["doc_id", "leaf"], ["group"], sums={"index": "1"})
    with_tree_ids = join_summary(indexed, trees, ["group"], nulls_match=True)
    appended = materialize(
        with_tree_ids.selectExpr(
            "doc_id", "leaf", "settled + index AS index", "tree", "leaves"
        )
    )

    def remap_and_filter(df: DataFrame, condition: str) -> DataFrame:
        return join_summary(
            df.withColumnRenamed("tree", "former"), trees, ["former"]
        ).filter(condition)

    prefix_length_sql = " + ".join(
        f"settled DIV {layout.fanout**level}" for level in range(max_shape.height + 1)
    )
    reused_log = remap_and_filter(manifest.log, f"position < {prefix_length_sql}")

    def get_preceding_nodes(level: int) -> DataFrame:
        in_boundary_block = f"block DIV {layout.block_nodes} = settled DIV {layout.fanout**level} DIV {layout.block_nodes}"
        return reused_log.filter(f"level = {level} AND {in_boundary_block}").selectExpr(
            "tree", "leaves", "block AS index", "digest"
        )

    rebuilt_log, subroots = _build_trees(
        appended.withColumnRenamed("leaf", "digest"),
        max_shape,
        layout,
        get_preceding_nodes,
    )
    log_suffix = join_summary(rebuilt_log, trees, ["tree"]).filter(
        f"position >= {prefix_length_sql}"
    )
    log = reused_log.select(rebuilt_log.columns).union(
        log_suffix.select(rebuilt_log.columns)
    )
    entries = appended.drop("leaves")
    entries = (
        remap_and_filter(manifest.entries, "index < settled")
        .select(entries.columns)
        .union(entries)
    )
    return _finalize_manifest(
        layout, entries, trees.drop("former", "settled"), num_groups, log, subroots
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the root digest from a leaf digest and its inclusion proof."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def _repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in two steps to keep the intermediate arrays small."""
    chunks = df.selectExpr("*", f"explode(sequence({count_col}, 1, -65536)) AS _left")
    return chunks.selectExpr(
        "*", "explode(array_repeat(0, int(least(_left, 65536)))) AS _copy"
    )


def _hash_documents(documents: DataFrame, layout: ManifestLayout) -> DataFrame:
    return materialize(
        layout.leaves_of(
            documents, "leaf", col(sql_name(layout.group_by)).alias("group")
        )
    )


def _assign_tree_ids(
    group_sizes: DataFrame, layout: ManifestLayout
) -> tuple[DataFrame, int, TreeShape]:
    """Add a ``tree`` id to rows of ``group`` and ``leaves``. Also return the group count and the largest tree's shape."""
    group_sizes = materialize(group_sizes)
    num_groups, max_leaves = group_sizes.selectExpr(
        "count(1)", "coalesce(max(leaves), 0)"
    ).first()
    return (
        materialize(running(group_sizes, ["group"], sums={"tree": "1"})),
        num_groups,
        TreeShape(max_leaves, layout.fanout),
    )


def _finalize_manifest(
    layout: ManifestLayout,
    entries: DataFrame,
    trees: DataFrame,
    num_groups: int,
    log: DataFrame,
    subroots: DataFrame,
) -> Manifest:
    top_leaves = subroots.selectExpr(
        f"{TOP_TREE_ID}L AS tree", f"{num_groups}L AS leaves", "tree AS index", "digest"
    )
    top_log, root_df = _build_trees(
        top_leaves, TreeShape(num_groups, layout.fanout), layout
    )
    root = next((row.digest for row in root_df.collect()), None)
    trees = trees.join(subroots.withColumnRenamed("digest", "subroot"), "tree")
    return Manifest(layout, root, entries, trees, log.union(top_log))


def _build_trees(
    leaves: DataFrame,
    max_shape: TreeShape,
    layout: ManifestLayout,
    get_preceding_nodes: Callable[[int], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Build trees from leaves numbered by ``index``, returning the log and the root ``digest`` of each ``tree``.

    If the leaves start after block 0, ``get_preceding_nodes`` supplies the existing nodes that complete the first
    block at each higher level.
    """
    tiers, nodes = [], leaves
    for level in range(0, max(max_shape.height, 1), layout.block_levels):
        if get_preceding_nodes and level:
            nodes = nodes.unionByName(
                get_preceding_nodes(level), allowMissingColumns=True
            )
        blocks = nodes.selectExpr(
            "tree",
            "leaves",
            f"index DIV {layout.block_nodes} AS block",
            "index",
            "digest",
        )
        tiers.append(
            materialize(
                blocks.groupBy(*_BLOCK_KEY).applyInArrow(
                    lambda block: _build_block(layout, level, block), _LOG_SCHEMA
                )
            )
        )
        top_level = level + layout.block_levels
        nodes = (
            tiers[-1]
            .filter(f"level = {top_level} AND leaves > {layout.fanout**top_level}")
            .withColumnRenamed("block", "index")
        )
    log = union_all(tiers)
    roots = log.groupBy("tree").agg(max_by("digest", "position").alias("digest"))
    return log.drop("leaves"), materialize(roots)


def _build_block(layout: ManifestLayout, level: int, block: pa.Table) -> pa.Table:
    """Compute the log rows for the ancestors of an aligned block of nodes.

    Input nodes are included only if they are leaves; nodes at higher levels are already in the log.
    """
    tree, num_leaves, block_id = (
        block[name][0].as_py() for name in ("tree", "leaves", "block")
    )
    shape = TreeShape(num_leaves, layout.fanout)
    digests = block.sort_by("index")["digest"].to_pylist()
    top_level = min(level + layout.block_levels, shape.height)
    completed = shape.completed(
        level, block_id * layout.block_nodes, digests, top_level
    )
    levels, indexes, digests = zip(
        *(node for node in completed if node[0] > level or not level), strict=True
    )
    constant_cols = {"tree": tree, "leaves": num_leaves, "block": block_id}
    return pa.table(
        {name: pa.repeat(value, len(levels)) for name, value in constant_cols.items()}
        | {
            "position": list(map(shape.position, levels, indexes)),
            "level": pa.array(levels, pa.int32()),
        }
        | {"digest": digests}
    )


def _outer_sibling_positions(
    layout: ManifestLayout, crown: TreeShape, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each leaf block, yield the tree and position of every sibling on the path from its root to the manifest root."""

    def iter_sibling_positions(
        shape: TreeShape, start_level: int, index: int
    ) -> Iterator[int]:
        for level in range(start_level, shape.height):
            yield from (
                shape.position(level, sibling)
                for sibling in shape.run(level, index)
                if sibling != index
            )
            index //= layout.fanout

    schema = pa.schema(
        dict.fromkeys((*_BLOCK_KEY, "node_tree", "position"), pa.int64())
    )
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            group_positions = iter_sibling_positions(
                TreeShape(block["leaves"], layout.fanout),
                layout.block_levels,
                block["block"],
            )
            for tree, positions in (
                (block["tree"], group_positions),
                (TOP_TREE_ID, iter_sibling_positions(crown, 0, block["tree"])),
            ):
                rows += [
                    block | {"node_tree": tree, "position": position}
                    for position in positions
                ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _attach_proofs(
    layout: ManifestLayout, crown: TreeShape, rows: pa.Table, nodes: pa.Table
) -> pa.Table:
    group_tree = nodes["tree"][0].as_py()
    num_leaves = nodes["leaves"][0].as_py()
    shapes = {group_tree: TreeShape(num_leaves, layout.fanout), TOP_TREE_ID: crown}
    trees, positions, digests = (
        nodes[name].to_pylist() for name in ("node_tree", "position", "digest")
    )
    digest_lookup = dict(zip(zip(trees, positions, strict=True), digests, strict=True))
    steps = []

    @cache
    def get_digest(tree: int, level: int, index: int) -> str:
        return digest_lookup[tree, shapes[tree].position(level, index)]

    @cache
    def build_proof_path(tree: int, level: int, index: int) -> tuple[int, ...]:
        """Return the path from a node to the root as indexes into ``steps``. Adjacent leaves share most steps."""
        if level == shapes[tree].height:
            return () if tree == TOP_TREE_ID else build_proof_path(TOP_TREE_ID, 0, tree)
        siblings = shapes[tree].run(level, index)
        sides = range(siblings.start, index), range(index + 1, siblings.stop)
        steps.append(
            tuple(
                "".join(get_digest(tree, level, sibling) for sibling in side)
                for side in sides
            )
        )
        return len(steps) - 1, *build_proof_path(
            tree, level + 1, index // layout.fanout
        )

    paths = pa.array(
        [build_proof_path(group_tree, 0, index) for index in rows["index"].to_pylist()],
        pa.list_(pa.int32()),
    )
    proofs = pa.ListArray.from_arrays(
        paths.offsets, pa.array(steps, _PROOF_STEP_TYPE).take(paths.values)
    )
    return rows.append_column(
        "subroot", pa.repeat(nodes["subroot"][0], len(rows))
    ).append_column("proof", proofs)
