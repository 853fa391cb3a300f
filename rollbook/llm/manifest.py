"""Build a Merkle manifest: a root hash for the dataset and an inclusion proof (witness) for each row.

Leaves are appended one at a time to a frontier of incomplete subtrees. A node's witness starts with its
left siblings and is extended as each right sibling is completed. Each task processes one aligned block of
leaves. Block roots are then combined recursively in the same way, followed by the shard roots. Leaf
witnesses are only materialised in the final step, so they are never shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.names import ColumnLike, column
from rollbook.llm.arrays import to_list_array
from rollbook.llm.stages import stored
from rollbook.operators import join_lookup, number_within_group

MERKLE_PATH_SCHEMA = "array<struct<left string, right string>>"

_PROOF_SCHEMA = f"witness {MERKLE_PATH_SCHEMA}, subroot string, root string"


def leaf_hash(fields: Sequence[ColumnLike]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<UTF-8 byte length>:<text>`, or `-` if null."""
    string_cols = [column(field).cast("string") for field in fields]
    length_prefixed = [
        F.concat(F.octet_length(col).cast("string"), F.lit(":"), col)
        for col in string_cols
    ]
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def build_manifest(
    leaves_df: DataFrame,
    shard_by: str = "lang",
    order_by: str = "doc_id",
    arity: int = 8,
    block_levels: int = 4,
) -> DataFrame:
    """Add the `witness`, shard `subroot` and dataset `root` to each row of a DataFrame of `leaf` hashes.

    Leaves are sorted by `order_by` within each shard. Each group of `arity` consecutive nodes (the last may
    be smaller) is replaced by the SHA-256 of its concatenated hex digests until one node remains. Subroots
    are sorted by shard and combined into the root the same way. A witness lists the `left` and `right`
    siblings at each level. A task holds `arity ** block_levels` rows at a time; `block_levels` does not
    affect the result.

    Null shard keys form a separate shard that sorts first. Null `order_by` values sort last, and ties are
    broken by leaf hash. Duplicate rows each get a leaf, and a null leaf is treated as an empty string.
    Empty input returns no rows. Other columns are passed through, so drop the document text first. Existing
    `witness`, `subroot` and `root` columns are replaced.
    """
    if arity < 2 or block_levels < 1:
        raise ValueError(
            "a block has at least one level, and a node at least two children"
        )
    leaves_df = leaves_df.drop(*StructType.fromDDL(_PROOF_SCHEMA).names)
    nodes_df = leaves_df.select(
        column(shard_by).alias("tree"),
        column(order_by).alias("order"),
        F.coalesce("leaf", F.lit("")).alias("digest"),
        F.struct("*").alias("row"),
    )

    def assign_positions(nodes_df: DataFrame, *order_cols: ColumnLike) -> DataFrame:
        nodes_df = number_within_group(
            nodes_df, "tree", list(order_cols), "place", size_col="size"
        )
        return stored(
            nodes_df.selectExpr("tree", "place - 1 AS place", "size", "digest", "row")
        )

    def build_root_proof(root_df: DataFrame) -> DataFrame:
        empty_witness = F.array().cast(MERKLE_PATH_SCHEMA)
        return root_df.withColumns(
            {
                "witness": empty_witness,
                "subroot": F.col("digest"),
                "root": F.col("digest"),
            }
        )

    def build_shard_proofs(subroots_df: DataFrame) -> DataFrame:
        shards_df = subroots_df.selectExpr(
            "0 AS tree", "digest", "struct(tree, place, digest AS subroot) AS row"
        )
        shards_df = assign_positions(
            shards_df, F.isnotnull("row.tree"), F.col("row.tree")
        )
        return _build_proofs(shards_df, build_root_proof, arity, block_levels).select(
            "row.*", "witness", "root"
        )

    nodes_df = assign_positions(stored(nodes_df), "order", "digest")
    return _build_proofs(nodes_df, build_shard_proofs, arity, block_levels).select(
        "row.*", "witness", "subroot", "root"
    )


def compute_merkle_root(leaf: ColumnLike, witness: ColumnLike = "witness") -> Column:
    """Recompute the root from a leaf and its witness. It matches the manifest only if the row is unchanged."""

    def hash_parent(node: Column, siblings: Column) -> Column:
        return F.sha2(F.concat(siblings["left"], node, siblings["right"]), 256)

    return F.aggregate(column(witness), column(leaf), hash_parent)


def verify_rows(leaves_df: DataFrame, manifest_df: DataFrame, root: str) -> DataFrame:
    """Add a `verified` column that is true if a witness in `manifest_df` links the row's `leaf` to `root`.

    Only the root needs to be trusted. Modified rows, unknown rows and null leaves fail verification.
    Duplicate rows are preserved, and an existing `verified` column is replaced.
    """
    verified_df = manifest_df.filter(compute_merkle_root("leaf") == root).select(
        "leaf", F.lit(True).alias("verified")
    )
    joined_df = join_lookup(
        leaves_df.drop("verified"), verified_df.distinct(), "leaf", match_nulls=False
    )
    return joined_df.withColumn("verified", F.isnotnull("verified"))


class MerkleFrontier:
    """The incomplete subtrees of an append-only Merkle tree of fixed height.

    For each node appended so far, `left` and `right` hold its witness entry: its completed siblings' digests.
    """

    def __init__(self, arity: int, height: int):
        self._arity, self._height = arity, height
        self._open = [[] for _ in range(height + 1)]
        self.left = [[] for _ in range(height + 1)]
        self.right = [[] for _ in range(height + 1)]

    def append(self, digest: str, level: int = 0) -> None:
        """Append a leaf, or the root of a completed subtree at `level`."""
        siblings = self._open[level]
        right = self.right[level]
        for sibling_index in range(len(right) - len(siblings), len(right)):
            right[sibling_index] += digest
        self.left[level].append("".join(siblings))
        right.append("")
        siblings.append(digest)
        if len(siblings) == self._arity:
            self._complete(level)

    def seal(self) -> str:
        """Finalise any incomplete subtrees and return the root hash."""
        for level in range(self._height):
            if self._open[level]:
                self._complete(level)
        (root,) = self._open[self._height]
        return root

    def witnesses(self, root_witness: pa.StructArray) -> pa.ListArray:
        """Return each leaf's witness: its Merkle path in the sealed tree, followed by `root_witness`."""
        leaf_indices = np.arange(len(self.left[0]))
        level_entries = []
        entry_indices = []
        offset = 0
        for level in range(self._height):
            sibling_arrays = [
                pa.array(side[level], root_witness.type[0].type)
                for side in (self.left, self.right)
            ]
            level_entries.append(
                pa.StructArray.from_arrays(
                    sibling_arrays, fields=list(root_witness.type)
                )
            )
            entry_indices.append(offset + leaf_indices // self._arity**level)
            offset += len(level_entries[-1])
        shared_indices = np.broadcast_to(
            offset + np.arange(len(root_witness)),
            (len(leaf_indices), len(root_witness)),
        )
        entries = pa.concat_arrays([*level_entries, root_witness]).take(
            np.column_stack([*entry_indices, shared_indices]).ravel()
        )
        return to_list_array(
            entries, np.full(len(leaf_indices), self._height + len(root_witness))
        )

    def _complete(self, level: int) -> None:
        children, self._open[level] = self._open[level], []
        self.append(hashlib.sha256("".join(children).encode()).hexdigest(), level + 1)


def _build_proofs(
    nodes_df: DataFrame,
    root_proof_fn: Callable[[DataFrame], DataFrame],
    arity: int,
    block_levels: int,
) -> DataFrame:
    """Return the `row` and inclusion proof for each node.

    Each node has a `digest` and an index (`place`) among the `size` nodes of its `tree`.
    `root_proof_fn` builds the proofs for the tree roots.
    """
    block_size = arity**block_levels

    def build_frontier(block: pa.Table) -> MerkleFrontier:
        tree_size = block["size"][0].as_py()
        frontier = MerkleFrontier(
            arity, sum(arity**level < tree_size for level in range(block_levels))
        )
        for digest in block["digest"].to_pylist():
            frontier.append(digest)
        return frontier

    def compute_block_root(block: pa.Table) -> pa.Table:
        root = pa.array(
            [build_frontier(block.sort_by("place")).seal()], block["digest"].type
        )
        return block.select(["tree", "block", "size"])[:1].append_column("digest", root)

    def build_block_proofs(block: pa.Table, root_proof: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        frontier = build_frontier(block)
        frontier.seal()
        roots = {
            name: pa.repeat(root_proof[name][0], len(block))
            for name in ("subroot", "root")
        }
        witnesses = frontier.witnesses(root_proof["witness"][0].values)
        return pa.table({"row": block["row"], "witness": witnesses, **roots})

    nodes_df = nodes_df.withColumn("block", F.expr(f"place DIV {block_size}"))
    block_root_schema = nodes_df.select("tree", "block", "size", "digest").schema
    block_roots_df = (
        nodes_df.drop("row")
        .groupBy("tree", "block")
        .applyInArrow(compute_block_root, block_root_schema)
    )
    block_roots_df = stored(
        block_roots_df.selectExpr(
            "tree",
            "block AS place",
            f"(size - 1) DIV {block_size} + 1 AS size",
            "digest",
        )
    )
    if block_roots_df.filter("size > 1").isEmpty():
        root_proofs_df = root_proof_fn(block_roots_df)
    else:
        parents_df = block_roots_df.withColumn("row", F.struct("tree", "place"))
        root_proofs_df = _build_proofs(
            parents_df, root_proof_fn, arity, block_levels
        ).select("row.*", "witness", "subroot", "root")
    # Rows get much larger here, so set the partition count explicitly to stop AQE coalescing by input size.
    n_partitions = int(nodes_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(n_partitions, max(block_roots_df.count(), 1))
    grouped_nodes = nodes_df.repartition(n_partitions, "tree", "block").groupBy(
        "tree", "block"
    )
    grouped_proofs = root_proofs_df.repartition(n_partitions, "tree", "place").groupBy(
        "tree", "place"
    )
    schema = StructType([nodes_df.schema["row"], *StructType.fromDDL(_PROOF_SCHEMA)])
    return grouped_nodes.cogroup(grouped_proofs).applyInArrow(
        build_block_proofs, schema
    )
