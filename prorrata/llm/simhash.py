"""Near duplicates by SimHash.

A text's fingerprint has 64 bits; each is set if it is set in more than half of the
hashes of the text's word shingles, so that texts with few different shingles have
fingerprints with few different bits. `link_fingerprints` finds all pairs within a
number of bits without comparing all pairs, and documents are grouped by their links.
"""

from __future__ import annotations

from itertools import accumulate, combinations
from math import log2

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prorrata.llm.components import connected_components
from prorrata.session import store

HASH_SEED = 42
#: Hashes whose bits are counted at once, which bounds memory for texts of any length.
COUNTED_AT_ONCE = 1 << 16
#: Bits of a block mask beyond those that number the fingerprints: one chance meeting in 2^4 rows.
SPARE_BITS = 4


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without a word.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words than
    a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words)))
    starts = [0, *ends]
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    last = min(shingle_words, len(words)) - 1
    hashes = np.fromiter((digest(joined[s:e - 1], HASH_SEED) for s, e in zip(starts, ends[last:])), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED_AT_ONCE):
        part = hashes[i:i + COUNTED_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """`fingerprint` of a text column."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def _block_masks(distance: int, fingerprints: int) -> list[int]:
    """Masks of which any two fingerprints within `distance` bits agree on at least one.

    The bits are cut into `distance + shared` blocks; at most `distance` of them can differ,
    so `shared` blocks agree. `shared` is chosen so that a mask has some bits more than it
    takes to tell the fingerprints apart, which keeps chance meetings rare at every size.
    """
    wanted = log2(max(fingerprints, 2)) + SPARE_BITS
    shared = next((s for s in range(3, 8) if 64 * s / (distance + s) >= wanted), 8)
    edges = [64 * i // (distance + shared) for i in range(distance + shared + 1)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _close(a: str, b: str, distance: int) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance


def _meeting_in_blocks(prints: DataFrame, masks: list[int]) -> DataFrame:
    """Each fingerprint under every mask with which it meets another, beside the smallest of those (`first`).

    There is a row for every mask, which the planner's size estimates leave out, so the join
    is told to shuffle both sides instead of sending one to every executor.
    """
    blocks = prints.select("print", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in masks]))
                           .alias("mask", "block"))
    shared = blocks.groupBy("mask", "block").agg(F.min("print").alias("first"), F.count("*").alias("members"))
    return blocks.hint("merge").join(shared.where("members > 1"), ["mask", "block"]).drop("members")


def link_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Group the distinct values of the column `print` that chains of close pairs connect.

    Returns `print` and `group`, the smallest fingerprint of its group as a signed number, where
    these differ; any other fingerprint is its own group. Two steps keep a large family of
    copies from being paired with itself: every member of a block is first compared with
    the block's smallest fingerprint only, and after grouping by these links, only members
    of different groups that meet in a block are compared.
    """
    prints = prints.select("print").distinct()
    meeting = store(_meeting_in_blocks(prints, _block_masks(distance, prints.count())), "blocks")
    to_first = meeting.where(_close("print", "first", distance)).select(F.col("print").alias("a"), F.col("first").alias("b"))
    grouped = connected_components(to_first)

    member = (meeting.join(grouped, meeting["print"] == grouped["node"], "left")
              .select("mask", "block", "print", F.coalesce("component", "print").alias("group")))
    mixed = member.groupBy("mask", "block").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    rest = member.join(mixed.select("mask", "block"), ["mask", "block"])
    left = rest.select("mask", "block", F.col("print").alias("a"), F.col("group").alias("group_a"))
    right = rest.select("mask", "block", F.col("print").alias("b"), F.col("group").alias("group_b"))
    across = (left.join(right, ["mask", "block"]).where((F.col("group_a") < F.col("group_b")) & _close("a", "b", distance))
              .select("a", "b"))
    in_group = grouped.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return connected_components(in_group.union(across)).toDF("print", "group")


def near_duplicate_groups(docs: DataFrame, shingle_words: int, distance: int, doc_id: str = "doc_id",
                          text: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of `docs`: `doc_id`, `fingerprint` (a signed 64-bit number) and
    `component_id`, the smallest id in the document's group, its own if it has no partner.
    Null, empty and blank texts have fingerprint 0 and are linked like any other. Equal
    fingerprints are merged before any pair is formed, so copies cost one comparison.
    An empty table gives an empty result; other columns of `docs` are ignored.
    """
    prints = store(docs.select(F.col(doc_id).alias("doc_id"), fingerprint_column(F.col(text), shingle_words)
                               .alias("print")), "fingerprints")
    owners = prints.groupBy("print").agg(F.min("doc_id").alias("owner"))
    groups = link_fingerprints(prints, distance)
    owned = owners.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    lowest = owned.groupBy("group").agg(F.min("owner").alias("component_id"))
    component = owned.join(lowest, "group").select("print", "component_id")
    return prints.join(component, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")
