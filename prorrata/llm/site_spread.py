"""Boilerplate lines, found by how many sites carry them.

Notices, menus and slogans stand on many sites; prose stands on one. Every line gets a
HyperLogLog sketch of the sites that have it. Lines whose estimate is clearly below or
above the limit are decided by it, the few near the limit by an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prorrata.session import store

#: Base-2 logarithm of a sketch's registers, and three times the relative standard error that this gives.
SKETCH_SIZE = 12
SKETCH_MARGIN = 3 * 1.04 / 2 ** (SKETCH_SIZE / 2)


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a line that has nothing else."""
    bare = F.btrim(line, F.lit(" \t\r\f\v"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines that at least `min_sites` sites carry.

    `lines` has `line` (a key), `site`, and `place`, which orders a line's occurrences.
    Returns `line` and `first_place`. A null site counts as no site.
    """
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_SIZE)).alias("sites"),
        F.min("place").alias("first_place")).where(F.col("sites") >= min_sites * (1 - SKETCH_MARGIN))
    spread = store(spread, "line-spread")
    near = F.col("sites") <= min_sites * (1 + SKETCH_MARGIN)
    exact = (lines.join(spread.where(near), "line").select("line", "site", "first_place").distinct()
             .groupBy("line").agg(F.count("site").alias("sites"), F.min("first_place").alias("first_place"))
             .where(F.col("sites") >= min_sites))
    return spread.where(~near).select("line", "first_place").union(exact.select("line", "first_place"))


def boilerplate_places(docs: DataFrame, min_sites: int = 5, doc_id: str = "doc_id", text: str = "text",
                       site: str = "source") -> DataFrame:
    """Where documents have lines that `min_sites` or more sites carry.

    A line's first occurrence, in the document with the smallest id, is left out, so that
    taking the lines away makes nothing vanish from the corpus. Returns `doc_id` and
    `places`, the numbers of its lines from 0, for documents that have any.
    """
    lines = (docs.select(F.col(doc_id).alias("doc_id"), F.col(site).cast("string").alias("site"),
                         F.posexplode(F.transform(_lines(F.col(text)), _line_key)).alias("pos", "line"))
             .where("line is not null").select("line", "site", F.struct("doc_id", "pos").alias("place")))
    lines = store(lines, "lines")
    return (lines.join(boilerplate_lines(lines, min_sites), "line").where("place != first_place")
            .groupBy(F.col("place.doc_id").alias("doc_id")).agg(F.collect_set("place.pos").alias("places")))


def without_lines(text: Column, places: Column) -> Column:
    """The text without the lines at the given places; unchanged if `places` is null."""
    kept = F.filter(_lines(text), lambda _, i: ~F.array_contains(places, i))
    return F.when(places.isNull(), text).otherwise(F.array_join(kept, "\n"))


def remove_boilerplate(docs: DataFrame, min_sites: int = 5, doc_id: str = "doc_id", text: str = "text",
                       site: str = "source") -> DataFrame:
    """Take the lines that `boilerplate_places` finds out of the documents.

    Lines are compared without the white space around them; blank lines stay. Returns one
    row per row of `docs`: `doc_id`, `text` (null if it was, empty if every line went),
    `n_lines` and `n_removed`. Rows that repeat an id are treated alike. Other columns are
    ignored; an empty table gives an empty result.
    """
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    found = known.join(boilerplate_places(docs, min_sites, doc_id, text, site), "doc_id", "left")
    return found.select("doc_id", without_lines(F.col("text"), F.col("places")).alias("text"),
                        F.coalesce(F.size(_lines(F.col("text"))), F.lit(0)).alias("n_lines"),
                        F.coalesce(F.size("places"), F.lit(0)).alias("n_removed"))
