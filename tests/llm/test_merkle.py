"""Test Merkle manifests against reference trees built level by level in plain Python."""

from hashlib import sha256
from itertools import batched

import pytest

from docloom.llm import jobs
from docloom.llm.merkle import (
    TOP_TREE_ID,
    ManifestLayout,
    build_manifest,
    update_manifest,
)
from docloom.llm.postorder import TreeShape
from docloom.operators.frames import constant_rows
from tests.compare import assert_same_rows, read_table_rows
from tests.llm.texts import EDGE_CASE_ROWS, documents, make_random_text

FIELDS = ManifestLayout().fields
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_merkle_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root hash and each leaf's inclusion proof (its left and right siblings at every level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = list(batched(nodes, fanout))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(groups[group_index][:offset]),
                    "".join(groups[group_index][offset + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * fanout
    return nodes[0], proofs


def reference_report(
    rows: list[tuple], transform_row=lambda row: row, fanout: int = 8
) -> list[dict]:
    languages = sorted(
        {row[2] for row in rows},
        key=lambda name: (name is not None, (name or "").encode()),
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    groups = [
        [row for row in sorted_rows if row[2] == language] for language in languages
    ]
    trees = [
        reference_merkle_tree(list(map(leaf_of, group)), fanout) for group in groups
    ]
    root, top_proofs = reference_merkle_tree([subroot for subroot, _ in trees], fanout)
    report = []
    for group, (subroot, proofs), top_proof in zip(
        groups, trees, top_proofs, strict=True
    ):
        for row in group:
            proof, node_hash = proofs[group.index(row)] + top_proof, leaf_of(
                transform_row(row)
            )
            for left, right in proof:
                node_hash = digest(left, node_hash, right)
            record = {
                "doc_id": row[0],
                "leaf": leaf_of(row),
                "subroot": subroot,
                "root": root,
            }
            record["proof_sha256"] = digest(
                *(siblings for step in proof for siblings in step)
            )
            report.append(
                record | {"folded_root": node_hash, "verified": node_hash == root}
            )
    return report


def corpus(sizes: dict[str | None, int]) -> list[tuple]:
    languages = [language for language, size in sizes.items() for _ in range(size)]
    return [
        (i * 7 % 1009, "web", language, 5, make_random_text(i, 3))
        for i, language in enumerate(languages)
    ]


def postorder(num_leaves: int, fanout: int) -> list[tuple[int, int]]:
    def visit(level: int, index: int) -> list[tuple[int, int]]:
        children = range(index * fanout, (index + 1) * fanout) if level else ()
        existing_children = (
            child for child in children if child * fanout ** (level - 1) < num_leaves
        )
        return [
            *(node for child in existing_children for node in visit(level - 1, child)),
            (level, index),
        ]

    return visit(TreeShape(num_leaves, fanout).height, 0)


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_positions_and_completed_nodes_match_postorder_traversal(fanout):
    for num_leaves in range(1, 140):
        shape, traversal = TreeShape(num_leaves, fanout), postorder(num_leaves, fanout)
        assert [shape.position(*node) for node in traversal] == list(
            range(len(traversal))
        )
        assert [
            node[:2] for node in shape.completed(0, 0, "x" * num_leaves, shape.height)
        ] == traversal


@pytest.mark.parametrize(("fanout", "block_levels"), [(8, 4), (8, 1), (3, 2)])
def test_proofs_match_reference_across_block_sizes(spark, fanout, block_levels):
    sizes = {
        "en": 150,
        "de": 65,
        "fr": 64,
        None: 9,
        "": 8,
        "É": 1,
        "🧀": 2,
        "￮": 1,
        "EN": 1,
        "z": 27,
    }
    rows = corpus(sizes) + [
        (doc_id, None, "en", None, text) for doc_id, text in EDGE_CASE_ROWS
    ]
    rows.append((-5, "", "de", 0, "long " * 400_000))
    manifest = build_manifest(
        documents(spark, rows, SCHEMA),
        ManifestLayout(fanout=fanout, block_levels=block_levels),
    )
    assert_same_rows(
        jobs.build_proof_report(manifest, documents(spark, rows, SCHEMA)),
        reference_report(rows, fanout=fanout),
    )

    log = manifest.log.orderBy("position").collect()
    for tree_id, num_leaves in [
        (TOP_TREE_ID, len(sizes)),
        *manifest.trees.select("tree", "leaves").collect(),
    ]:
        levels = [level for level, _ in postorder(num_leaves, fanout)]
        assert [
            (node.position, node.level) for node in log if node.tree == tree_id
        ] == list(enumerate(levels))


def test_verify_rejects_only_tampered_and_unknown_rows(spark):
    rows = corpus({"en": 20, "de": 3})
    manifest = build_manifest(
        documents(spark, rows, SCHEMA), ManifestLayout(block_levels=1)
    )
    # Tampered rows: many altered texts under one ID, a value set to null, and a changed language.
    tampered = [(*rows[0][:4], f"forgery {i}") for i in range(30)]
    tampered += [(rows[1][0], None, *rows[1][2:]), (*rows[2][:2], "de", *rows[2][3:])]
    results = manifest.verify(
        documents(spark, [*tampered, (5000, *rows[3][1:]), *rows[3:9]], SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in results if row.verified) == sorted(
        row[0] for row in rows[3:9]
    )
    assert [row.doc_id for row in results if row.proof is None] == [5000] and len(
        results
    ) == len(tampered) + 7


def test_single_leaf_is_root_and_empty_manifest_has_no_root(spark):
    single_row_df = documents(spark, corpus({None: 1}), SCHEMA)
    (row,) = build_manifest(single_row_df).verify(single_row_df).collect()
    assert (
        row.leaf == row.subroot == row.root == row.folded_root
        and row.proof == []
        and row.verified
    )

    empty_manifest = build_manifest(single_row_df.limit(0))
    assert (
        empty_manifest.root is None
        and empty_manifest.log.isEmpty()
        and empty_manifest.verify(single_row_df.limit(0)).isEmpty()
    )
    assert not empty_manifest.verify(single_row_df).first().verified


def test_audit_verifies_sample_data_against_published_manifest(
    spark, sample_source, output
):
    rows = [
        tuple(row[name] for name in FIELDS)
        for row in read_table_rows(sample_source, "documents")
    ]
    expected = reference_report(rows)
    trees = jobs.dataset_manifest(spark, sample_source, output).collect()
    assert {tree.root for tree in trees} == {expected[0]["root"]}
    assert_same_rows(
        jobs.dataset_audit(spark, sample_source, manifest=output), expected
    )


def reference_node_log(rows: list[tuple], fanout: int) -> list[tuple]:
    """Return the expected (tree, position, level, digest) of every node."""

    def build_tree_log(tree_id: int, leaves: list[str]) -> list[tuple]:
        levels = [leaves]
        while len(levels[-1]) > 1:
            levels.append([digest(*group) for group in batched(levels[-1], fanout)])
        traversal = enumerate(postorder(len(leaves), fanout))
        return [
            (tree_id, position, level, levels[level][index])
            for position, (level, index) in traversal
        ]

    languages = sorted(
        {row[2] for row in rows}, key=lambda name: (name is not None, name or "")
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, leaf_of(row))
    )
    trees = [
        build_tree_log(i, [leaf_of(row) for row in sorted_rows if row[2] == name])
        for i, name in enumerate(languages)
    ]
    return [
        node
        for tree in (
            build_tree_log(TOP_TREE_ID, [tree[-1][3] for tree in trees]),
            *trees,
        )
        for node in tree
    ]


def make_documents(language: str | None, ids) -> list[tuple]:
    return [(doc_id, "web", language, 5, f"text {doc_id}") for doc_id in ids]


def test_incremental_update_matches_full_rebuild(spark):
    # One tree gains a level, one loses a middle leaf, one is unchanged, one is removed and two are added,
    # which renumbers every tree.
    layout = ManifestLayout(fanout=2, block_levels=2)
    deleted_ids = [111, 111, 300, None, 999]
    old_rows = (
        make_documents("en", range(23))
        + make_documents("es", range(100, 120))
        + make_documents("fr", range(200, 208))
    )
    old_rows += make_documents("it", [300, None])
    new_rows = (
        make_documents("en", [22, *range(23, 41)])
        + make_documents(None, [None, 400])
        + [(500, None, "de", None, None)]
    )
    original = build_manifest(constant_rows(spark, old_rows, SCHEMA), layout)
    updated = update_manifest(
        original,
        constant_rows(spark, new_rows, SCHEMA),
        constant_rows(spark, [*zip(deleted_ids)], "doc_id int"),
    )

    rows = [row for row in old_rows if row[0] not in deleted_ids] + new_rows
    assert sorted(
        updated.log.select("tree", "position", "level", "digest").collect()
    ) == reference_node_log(rows, 2)
    assert_same_rows(
        jobs.build_proof_report(updated, constant_rows(spark, rows, SCHEMA)),
        reference_report(rows, fanout=2),
    )


def test_update_job_upserts_and_deletes_by_id_in_published_manifest(
    spark, tmp_path, output
):
    def write_batch(name: str, rows: list[tuple]) -> str:
        constant_rows(spark, rows, SCHEMA).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
        return str(tmp_path / name)

    first_batch = make_documents("en", range(12))
    second_batch = make_documents("de", [11, 12])
    assert jobs.dataset_manifest(spark, write_batch("none", []), output).isEmpty()
    jobs.dataset_manifest_update(spark, write_batch("first", first_batch), output)
    withdrawn_path = f"{write_batch('withdrawn', first_batch[:1])}/documents.parquet"
    trees_df = jobs.dataset_manifest_update(
        spark, write_batch("second", second_batch), output, withdrawn=withdrawn_path
    )
    root = reference_report(first_batch[1:11] + second_batch)[0]["root"]
    assert sorted(trees_df.select("group", "leaves", "root").collect()) == [
        ("de", 2, root),
        ("en", 10, root),
    ]
