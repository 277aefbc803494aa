"""Merkle manifest of a dataset: one digest for all rows, and a witness for each.

A row's witness holds the digests that lead from it to the root, so anybody who has the
row and its witness can check it without the other rows. Witnesses are built while rows are
appended: a row starts with an empty one, and each time the subtree that it is in gets
its sibling, the sibling's digest is added. Tasks do this for blocks of rows; the roots of
the blocks are then appended in the same way, until one node is left.

A node's digest is the SHA-256 of its children's digests as lower-case hex text. A node
without a sibling is hashed alone.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prorrata.operators.ordering import attach, number_in_groups
from prorrata.session import store

#: Rows that one call appends: base-2 logarithm, so that blocks are whole subtrees.
BLOCK_LEVELS = 12
WITNESS = "array<struct<before:boolean,digest:string>>"
_WITNESS_TYPE = pa.list_(pa.struct([("before", pa.bool_()), ("digest", pa.string())]))


def leaf_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in UTF-8 bytes, a colon and its text, or `-` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _parent(*digests: str) -> str:
    return sha256("".join(digests).encode()).hexdigest()


class GrowingTree:
    """A tree that digests are appended to, with the witness of each as far as it is known.

    A step of a witness is (whether the sibling comes before, its digest), with a null
    digest where the node has no sibling.
    """

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[bool, str | None]]] = []
        self._open: list[tuple[int, int, str]] = []  # height, first leaf and digest of each whole subtree

    def append(self, digest: str) -> None:
        self.witnesses.append([])
        self._open.append((0, len(self.witnesses) - 1, digest))
        self._join_equals()

    def _join_equals(self) -> None:
        """Join the last two subtrees as long as they have one height; each completes the other's witnesses."""
        while len(self._open) > 1 and self._open[-1][0] == self._open[-2][0]:
            (height, first, left), (_, middle, right) = self._open[-2:]
            self._extend(first, middle, (False, right))
            self._extend(middle, len(self.witnesses), (True, left))
            self._open[-2:] = [(height + 1, first, _parent(left, right))]

    def _extend(self, start: int, stop: int, step: tuple[bool, str | None]) -> None:
        for witness in self.witnesses[start:stop]:
            witness.append(step)

    def close(self, height: int = 0) -> str:
        """Complete the tree and return its root, which lies at `height` or above."""
        while len(self._open) > 1 or self._open[0][0] < height:
            level, first, digest = self._open.pop()
            self._extend(first, len(self.witnesses), (False, None))
            self._open.append((level + 1, first, _parent(digest)))
            self._join_equals()
        return self._open[0][2]


def _grow(nodes: DataFrame, group: list[str]) -> DataFrame:
    """Add `root` and `witness` to nodes that have `digest`, and `position` and `size` within their group."""
    rows = 1 << BLOCK_LEVELS

    def append_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        tree = GrowingTree()
        for digest in block["digest"].to_pylist():
            tree.append(digest)
        alone = block["size"][0].as_py() <= rows
        root = tree.close(0 if alone else BLOCK_LEVELS)
        return (block.append_column("root", pa.array([root] * len(block), pa.string()))
                .append_column("witness", pa.array(tree.witnesses, _WITNESS_TYPE)))

    schema = nodes.withColumns({"root": F.lit(""), "witness": F.lit(None).cast(WITNESS)}).schema
    block = F.shiftright("position", BLOCK_LEVELS)
    grown = store(nodes.groupBy(*group, block.alias("block")).applyInArrow(append_block, schema), "merkle-blocks")
    if grown.where(F.col("size") > rows).isEmpty():
        return grown
    blocks = grown.where(F.col("position") % rows == 0).select(
        *group, block.alias("position"), F.ceil(F.col("size") / rows).alias("size"), F.col("root").alias("digest"))
    above = _grow(blocks, group).select(*group, F.col("position").alias("block"), F.col("root").alias("top"), F.col("witness").alias("rest"))
    return attach(grown.withColumn("block", block), above, [*group, "block"]).select(
        *nodes.columns, F.col("top").alias("root"), F.concat("witness", "rest").alias("witness"))


def dataset_manifest(leaves: DataFrame, group: str, order: str, digest: str = "leaf", keep: tuple[str, ...] = ()) -> DataFrame:
    """Build one tree for each group of rows, and one over the groups.

    Within a group rows stand by `order`, then by digest; groups stand by their value as text.
    Nulls come first in both. Returns one row per row of `leaves`: the columns `group`, `order`,
    `digest` and those in `keep`, then `subroot`, `root` and `witness`, which leads from the digest
    through the subroot to the root. Repeated rows are leaves of their own. Other columns are
    ignored; an empty table gives an empty result.
    """
    rows = leaves.select(F.col(group).alias("group"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                         F.struct(F.col(group), F.col(order), F.col(digest), *keep).alias("row"))
    # Dealing out by ranges reads its input twice; the digests are stored first, so that the texts are read once.
    grown = _grow(number_in_groups(store(rows, "digests"), ["group"], ["order", "digest"], "merkle-leaves"), ["group"])
    subroots = grown.where("position = 0").select(F.lit(0).alias("all"), "group", F.col("root").alias("digest"))
    top = _grow(number_in_groups(subroots, ["all"], ["group"], "merkle-subroots"), ["all"])
    top = top.select("group", F.col("root").alias("top"), F.col("witness").alias("rest"))
    return attach(grown, top, ["group"]).select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"),
                                                F.concat("witness", "rest").alias("witness"))


def fold_witness(digest: Column, witness: Column) -> Column:
    """The root that a row's digest and its witness lead to."""
    def step(node: Column, sibling: Column) -> Column:
        other = F.coalesce(sibling["digest"], F.lit(""))
        return F.sha2(F.when(sibling["before"], F.concat(other, node)).otherwise(F.concat(node, other)), 256)

    return F.aggregate(witness, digest, step)


def witness_digests(witness: Column) -> Column:
    """The siblings' digests, from the row to the root, as one text."""
    return F.array_join(witness["digest"], "")
