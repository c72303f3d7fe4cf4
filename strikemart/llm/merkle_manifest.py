"""Merkle manifest: a root digest that commits to a dataset, with an inclusion proof for each row.

Each group of rows has its own tree, and a top-level tree combines their roots. Trees are stored as
aligned subtrees of fixed height, one `Block` per table row. The block roots of one tier are the
leaves of the next, so a task holds only some of a tree's blocks, regardless of group size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
)
from pyspark.sql.types import StructType

from strikemart.llm.frames import stage
from strikemart.llm.merkle_blocks import Block

_BLOCK_KEYS = ["tree", "block"]
# Columns that a node needs from the levels above it to complete its proof.
_UPPER_LEVEL_COLUMNS = ["subroot", "root", "proof"]
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


def leaf_digest(*cols: Column | str) -> Column:
    """Return the SHA-256 of the columns, each encoded as "<byte length>:<text>", or "-" if null."""
    texts = [
        (F.col(col) if isinstance(col, str) else col).cast("string") for col in cols
    ]
    length_prefixed = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha2(concat(*[coalesce(text, lit("-")) for text in length_prefixed]), 256)


def root_from_proof(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the root from `leaf` and `proof`. Only the original leaf yields the manifest root."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return sha2(concat(siblings["before"], node, siblings["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


@dataclass(frozen=True)
class TreeLayout:
    """The tree's branching factor and the number of levels above the leaves in each block."""

    arity: int = 8
    block_height: int = 3

    @property
    def width(self) -> int:
        return self.arity**self.block_height

    def height(self, num_leaves: int) -> int:
        """Return the block height for a tier of `num_leaves`. Only the top tier may be shorter."""
        heights = range(self.block_height)
        return next(
            (h for h in heights if self.arity**h >= num_leaves), self.block_height
        )

    def block(self) -> Column:
        return expr(f"index div {self.width}").alias("block")

    def is_whole_tier(self) -> Column:
        return F.col("size") <= self.width


@dataclass(frozen=True)
class Forest:
    """A set of Merkle trees, stored as (`tree`, `index`, `row`) entries and blocks per tier."""

    entries: DataFrame
    tiers: list[DataFrame]
    geometry: TreeLayout

    @classmethod
    def build(cls, leaves: DataFrame, geometry: TreeLayout) -> "Forest":
        """Build a forest from a DataFrame with `tree`, `key`, `leaf` and `row` columns."""
        entries, max_tree_size = _index_leaves(leaves)
        tiers = [stage(_blocks(entries, geometry))]
        while max_tree_size > geometry.width ** len(tiers):
            block_roots = (
                tiers[-1]
                .filter(~geometry.is_whole_tier())
                .select(
                    "tree",
                    F.col("block").alias("index"),
                    expr(f"(size - 1) div {geometry.width} + 1").alias("size"),
                    F.col("digest").alias("leaf"),
                )
            )
            tiers.append(stage(_blocks(block_roots, geometry)))
        return cls(entries.select("tree", "index", "row"), tiers, geometry)

    def roots(self) -> DataFrame:
        blocks = reduce(DataFrame.union, self.tiers)
        return blocks.filter(self.geometry.is_whole_tier()).select("tree", "digest")

    def prove(
        self, entries: DataFrame, root_proofs: DataFrame, tier: int = 0
    ) -> DataFrame:
        """Return each entry's `row` and proof, extended with its tree's proof from `root_proofs`.

        All leaves in a block share the proof above the block root, so it is computed only once.
        """
        blocks = self.tiers[tier]
        is_root_block = self.geometry.is_whole_tier()
        block_proofs = (
            blocks.filter(is_root_block).select(*_BLOCK_KEYS).join(root_proofs, "tree")
        )
        if tier + 1 < len(self.tiers):
            block_roots = blocks.filter(~is_root_block).select(
                "tree", F.col("block").alias("index"), struct(*_BLOCK_KEYS).alias("row")
            )
            block_proofs = block_proofs.unionByName(
                self.prove(block_roots, root_proofs, tier + 1).select(
                    "row.*", *_UPPER_LEVEL_COLUMNS
                )
            )
        return _with_proofs(
            entries, blocks.join(block_proofs, _BLOCK_KEYS), self.geometry
        )

    def save(self, path: str) -> None:
        self.entries.write.parquet(f"{path}/entries")
        for tier, blocks in enumerate(self.tiers):
            blocks.write.parquet(f"{path}/blocks/tier={tier}")
        metadata = {**vars(self.geometry), "tiers": len(self.tiers)}
        metadata_df = self.entries.sparkSession.createDataFrame(
            pa.Table.from_pylist([metadata])
        )
        metadata_df.coalesce(1).write.parquet(f"{path}/geometry")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forest":
        *layout_args, num_tiers = spark.read.parquet(f"{path}/geometry").first()
        tiers = [
            spark.read.parquet(f"{path}/blocks/tier={tier}")
            for tier in range(num_tiers)
        ]
        return cls(
            spark.read.parquet(f"{path}/entries"), tiers, TreeLayout(*layout_args)
        )


@dataclass(frozen=True)
class Manifest:
    """A dataset's per-group Merkle trees and the top-level tree over their roots."""

    groups: Forest
    top: Forest

    @classmethod
    def build(
        cls,
        df: DataFrame,
        group_col: str = "lang",
        key_col: str = "doc_id",
        geometry: TreeLayout = TreeLayout(),
    ) -> "Manifest":
        """Build a manifest for `df`, whose `leaf` column must hold each row's `leaf_digest`.

        Within a group, leaves are sorted by `key_col` (nulls first), then by digest; duplicate
        rows each get a leaf. Groups are sorted by their UTF-8 bytes, with the null group first.
        A single leaf is its own subroot, and a single subroot is the root. Empty input has no
        root and no proofs. All columns are stored, so drop large ones from `df` first: only their
        digest is needed.
        """
        tree_id = coalesce(concat(lit("="), F.col(group_col).cast("string")), lit(""))
        leaves = df.select(
            tree_id, key_col, "leaf", struct("*").dropFields(*_UPPER_LEVEL_COLUMNS)
        )
        groups = Forest.build(leaves.toDF("tree", "key", "leaf", "row"), geometry)
        subroots = groups.roots().select(
            lit(""), "tree", "digest", struct("tree", "digest")
        )
        return cls(
            groups, Forest.build(subroots.toDF("tree", "key", "leaf", "row"), geometry)
        )

    def root(self) -> str | None:
        row = self.top.roots().first()
        return row.digest if row else None

    def proofs(self, condition: Column | None = None) -> DataFrame:
        """Return the stored rows with their `subroot`, `root` and a `proof` for `root_from_proof`.

        A proof lists the sibling digests `before` and `after` the path at each level, leaf to root.
        `condition` filters on fields of the `row` struct; only blocks with matches are decoded.
        """
        empty_proof = array().cast(_PROOF_SCHEMA)
        top_root_proof = (
            self.top.roots()
            .select("tree", "digest", "digest", empty_proof)
            .toDF("tree", *_UPPER_LEVEL_COLUMNS)
        )
        top_proofs = self.top.prove(self.top.entries, top_root_proof)
        subroot_proofs = stage(
            top_proofs.select("row.*", "root", "proof").toDF(
                "tree", *_UPPER_LEVEL_COLUMNS
            )
        )
        entries = (
            self.groups.entries
            if condition is None
            else self.groups.entries.filter(condition)
        )
        return self.groups.prove(entries, subroot_proofs).select(
            "row.*", *_UPPER_LEVEL_COLUMNS
        )

    def save(self, path: str) -> None:
        """Write the manifest as Parquet tables under `path`, which must not already contain one."""
        self.groups.save(f"{path}/groups")
        self.top.save(f"{path}/top")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        return cls(
            Forest.load(spark, f"{path}/groups"), Forest.load(spark, f"{path}/top")
        )


def _index_leaves(leaves: DataFrame) -> tuple[DataFrame, int]:
    """Add each leaf's `index` within its tree and the tree's `size`; also return the maximum size.

    Leaves are sorted across range partitions, which then exchange only one count per tree.
    """
    # Materialize the leaves first, or range partition sampling would hash every text again.
    staged_leaves = stage(leaves.withColumn("serial", monotonically_increasing_id()))
    sort_cols = ["tree", "key", "leaf", "serial"]
    position_cols = {
        "shard": spark_partition_id(),
        "serial": monotonically_increasing_id(),
    }
    sorted_leaves = staged_leaves.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    positioned_leaves = stage(sorted_leaves.withColumns(position_cols))

    tree_window = Window.partitionBy("tree")
    partition_offset = F.sum("count").over(tree_window.orderBy("shard")) - F.col(
        "count"
    )
    partition_stats = stage(
        positioned_leaves.groupBy("tree", "shard")
        .agg(count("*").alias("count"), F.min("serial").alias("first"))
        .withColumns(
            {
                "shift": partition_offset - F.col("first"),
                "size": F.sum("count").over(tree_window),
            }
        )
    )
    index = (F.col("serial") + F.col("shift")).alias("index")
    indexed_leaves = positioned_leaves.join(partition_stats, ["tree", "shard"]).select(
        "tree", index, "size", "leaf", "row"
    )
    return indexed_leaves, partition_stats.agg(F.max("size")).first()[0] or 0


def _blocks(leaves: DataFrame, geometry: TreeLayout) -> DataFrame:
    """Build one tier of blocks, each with its leaf `count`, `nodes` and root `digest`."""

    def build_blocks(leaf_digests: pa.Array, tier_sizes: pa.Array) -> pa.Array:
        pairs = zip(leaf_digests.to_pylist(), tier_sizes.to_pylist())
        blocks = (
            Block.build(geometry.arity, geometry.height(size), digests)
            for digests, size in pairs
        )
        result_type = pa.struct({"nodes": pa.binary(), "digest": pa.string()})
        return pa.array(
            [(block.nodes.tobytes(), block.root) for block in blocks], result_type
        )

    sorted_digests = sort_array(collect_list(struct("index", "leaf")))["leaf"]
    leaves_by_block = leaves.groupBy("tree", geometry.block(), "size").agg(
        count("*").alias("count"), unhex(array_join(sorted_digests, "")).alias("leaves")
    )
    block_struct = arrow_udf(build_blocks, "nodes binary, digest string")(
        "leaves", "size"
    )
    return leaves_by_block.withColumn("built", block_struct).select(
        *_BLOCK_KEYS, "size", "count", "built.*"
    )


def _with_proofs(
    entries: DataFrame, blocks: DataFrame, geometry: TreeLayout
) -> DataFrame:
    """Attach proofs to entries after the last shuffle, as they are far larger than the manifest."""

    def build_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proof_type = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
        for batch in batches:
            for block_entries, record in zip(
                batch["asked"], batch.drop_columns("asked").to_pylist()
            ):
                block = Block(
                    geometry.arity,
                    geometry.height(record["size"]),
                    record["count"],
                    record["nodes"],
                )
                paths = block.siblings(
                    block_entries.values.field("index").to_numpy() % geometry.width
                )
                proof_suffix = [
                    (step["before"], step["after"]) for step in record["proof"]
                ]
                roots = [
                    pa.repeat(record[name], len(paths)) for name in ("subroot", "root")
                ]
                proofs = pa.array([path + proof_suffix for path in paths], proof_type)
                rows = pa.concat_arrays([block_entries.values.field("row")])
                yield pa.record_batch(
                    [rows, *roots, proofs], ["row", *_UPPER_LEVEL_COLUMNS]
                )

    entry_list = collect_list(struct("index", "row")).alias("asked")
    entries_by_block = entries.groupBy("tree", geometry.block()).agg(entry_list)
    schema = StructType(
        [entries.schema["row"], *[blocks.schema[name] for name in _UPPER_LEVEL_COLUMNS]]
    )
    return entries_by_block.join(blocks, _BLOCK_KEYS).mapInArrow(build_proofs, schema)
