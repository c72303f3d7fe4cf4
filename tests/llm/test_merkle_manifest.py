import hashlib
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, sha2

from strikemart.llm.merkle_blocks import Block, node_offset
from strikemart.llm.merkle_manifest import (
    TreeLayout,
    Manifest,
    root_from_proof,
    leaf_digest,
)
from strikemart.llm.recipe import MANIFEST_COLUMNS
from strikemart.session import default_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document_table,
    documents,
    prose,
    still_mine,
    with_conflicting_columns,
)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: dict) -> str:
    values = (row[name] for name in MANIFEST_COLUMNS)
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def reference_tree(
    nodes: list[str], arity: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and each leaf's inclusion proof (sibling hashes per level)."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        groups = [nodes[start : start + arity] for start in range(0, len(nodes), arity)]
        for leaf_index, proof in enumerate(proofs):
            group_index, pos = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                (
                    "".join(groups[group_index][:pos]),
                    "".join(groups[group_index][pos + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            digest(*group) for group in groups
        ], leaves_per_node * arity
    return nodes[0], proofs


def reference_root_from_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node


def reference_manifest(rows: list[dict], arity: int) -> list[tuple]:
    """Return each row with its leaf digest, subroot, root and inclusion proof."""

    def sort_key(row):
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            plain_leaf(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row["lang"])
    ]
    subtrees = [reference_tree(list(map(plain_leaf, group)), arity) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in subtrees], arity)
    return [
        (row, plain_leaf(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def with_leaf_digests(df):
    return df.withColumn("leaf", leaf_digest(*MANIFEST_COLUMNS)).drop("text")


def assert_proofs_match_reference(actual, rows, arity):
    expected = reference_manifest(document_table(rows).to_pylist(), arity)
    assert Counter(
        (row.doc_id, row.leaf, row.subroot, row.root, *row.proof) for row in actual
    ) == Counter((row["doc_id"], *digests, *proof) for row, *digests, proof in expected)


def reference_layout(arity, levels, depth=0, index=0):
    """Return nodes in van Emde Boas order: the top half of a subtree, then each bottom subtree."""
    if levels == 1:
        return [(depth, index)]
    top_levels = levels // 2
    nodes = reference_layout(arity, top_levels, depth, index)
    for subtree_index in range(
        index * arity**top_levels, (index + 1) * arity**top_levels
    ):
        nodes += reference_layout(
            arity, levels - top_levels, depth + top_levels, subtree_index
        )
    return nodes


@pytest.mark.parametrize(("arity", "levels"), [(2, 1), (2, 4), (2, 7), (3, 5), (8, 4)])
def test_node_offsets_match_recursive_layout(arity, levels):
    nodes = reference_layout(arity, levels)
    offsets = [
        int(node_offset(arity, levels, depth, np.array(index)))
        for depth, index in nodes
    ]
    assert offsets == list(range(len(nodes)))


@pytest.mark.parametrize("count", [1, 2, 8, 9, 64, 65, 511, 512])
def test_block_matches_reference_tree(count):
    leaves = [digest(str(n)) for n in range(count)]
    block = Block.build(8, TreeLayout().height(count), bytes.fromhex("".join(leaves)))
    root, proofs = reference_tree(leaves, 8)
    assert block.root == root
    assert block.siblings(np.arange(count)[::-1]) == proofs[::-1]


def test_edge_case_proofs_match_reference_across_tiers_and_partitions(spark, tmp_path):
    lang_counts = {"hot": 65, "full": 16, "four": 4, "é": 5, "": 1, None: 2, "Z": 3}
    rows = [
        (7 * n % 67, f"text {n}", None, lang)
        for lang in lang_counts
        for n in range(lang_counts[lang])
    ]
    rows += [(None, text, "", "odd") for text in [*EDGE_CASE_TEXTS, prose(0, 100_000)]]
    rows += [(-5, "repeated", "a", "odd")] * 3
    passthrough_columns = ("tree", "key", "index", "size", "row", "block", "serial")
    leaves_df = with_conflicting_columns(
        with_leaf_digests(documents(spark, rows)), "root", "proof", *passthrough_columns
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        Manifest.build(leaves_df, geometry=TreeLayout(2, 2)).save(str(tmp_path))

    manifest = Manifest.load(spark, str(tmp_path))
    recomputed_roots = {
        "true": root_from_proof("leaf"),
        "false": root_from_proof(sha2("leaf", 256)),
    }
    result = manifest.proofs().withColumns(recomputed_roots).collect()
    assert_proofs_match_reference(result, rows, 2)
    assert all(
        still_mine(row, *passthrough_columns)
        and row["true"] == row.root != row["false"]
        for row in result
    )
    assert manifest.root() == result[0].root
    filtered_result = (
        manifest.proofs(col("row.doc_id") == -5).withColumns(recomputed_roots).collect()
    )
    assert sorted(filtered_result) == sorted(row for row in result if row.doc_id == -5)


def test_single_leaf_is_the_root(spark):
    (row,) = (
        Manifest.build(with_leaf_digests(documents(spark, [(1, "é")])))
        .proofs()
        .collect()
    )
    assert (
        row.leaf
        == row.subroot
        == row.root
        == digest("1:1", "4:site", "2:en", "1:1", "2:é")
    )
    assert row.proof == []


def test_empty_input_has_no_root(spark):
    manifest = Manifest.build(with_leaf_digests(documents(spark, [])))
    assert manifest.root() is None and manifest.proofs().collect() == []
