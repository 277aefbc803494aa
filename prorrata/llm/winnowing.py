"""Benchmark passages in training documents, found by winnowing.

From every run of consecutive word k-gram hashes, the smallest hash is kept as a
fingerprint. Two texts that share a span at least as long as the k-gram and the run
together cover share a fingerprint, wherever the span lies, so joining fingerprints
finds every such pair of document and benchmark item. Each pair is then extended to the
exact words that they share.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prorrata.session import store

#: Keeps digits and lower-case letters and every non-ASCII byte, lowers A-Z, and turns the rest into blanks.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of any non-ASCII characters."""
    return (text or "").encode().translate(_WORD_BYTES).split()


def _runs(words: list[bytes], length: int) -> list[bytes]:
    """Every run of `length` consecutive words, joined by blanks."""
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    return [joined[s:e - 1] for s, e in zip([0, *ends], ends[length - 1:])]


def winnow(words: list[bytes], span: int) -> np.ndarray:
    """Fingerprints of which texts that share `span` consecutive words have one in common.

    k-grams of half the span are hashed and the smallest hash of each run of them is kept.
    The span is part of the hash: fingerprints of different spans never meet.
    """
    gram = (span + 1) // 2
    run = span - gram + 1
    if len(words) < span:
        return np.empty(0, np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(x, span) for x in _runs(words, gram)], np.uint64).view(np.int64)
    lowest = hashes[:len(hashes) - run + 1].copy()
    for i in range(1, run):
        np.minimum(lowest, hashes[i:len(hashes) - run + 1 + i], out=lowest)
    return np.unique(lowest)


def _span(words: list[bytes], window: int) -> int:
    """Words that a hit in an item takes: a window, or the whole of a shorter item."""
    return min(window, len(words))


def _document_prints(text: Column, spans: list[int]) -> Column:
    """Fingerprints of a document for every span that an item has."""

    @F.pandas_udf("array<long>")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([np.concatenate([winnow(words, s) for s in spans]) for words in map(words_of, texts)],
                         dtype=object)

    return F.explode(prints(text)).alias("print")


def _item_prints(text: Column, window: int) -> Column:
    """An item's span and its fingerprints for that span alone."""

    @F.pandas_udf("span int, prints array<long>")
    def prints(texts: pd.Series) -> pd.DataFrame:
        rows = [(_span(words, window), winnow(words, _span(words, window)) if words else []) for words in map(words_of, texts)]
        return pd.DataFrame(rows, columns=["span", "prints"])

    return prints(text)


def _shared_words(text: Column, items: Column, window: int) -> Column:
    """Count a document's words and those inside a window of any of the given items."""

    @F.pandas_udf("n_words long, n_hit long, item_ids array<string>")
    def extend(texts: pd.Series, candidates: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, candidates):
            words = words_of(text)
            owners: dict[int, dict[bytes, set[str]]] = {}
            for item in found if found is not None else ():
                item_words = words_of(item["text"])
                length = _span(item_words, window)
                for run in _runs(item_words, length):
                    owners.setdefault(length, {}).setdefault(run, set()).add(item["item_id"])
            hit, ids = np.zeros(len(words), bool), set()
            for length, windows in owners.items():
                for i, run in enumerate(_runs(words, length)):
                    if run in windows:
                        hit[i:i + length] = True
                        ids |= windows[run]
            rows.append((len(words), int(hit.sum()), sorted(ids)))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "item_ids"])

    return extend(text, items)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, doc_id: str = "doc_id",
                      text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """How much of every document lies in passages of a benchmark.

    A document's word is hit if it lies in `window` consecutive words that also stand in
    an item; an item of fewer words counts as a whole. Returns one row per row of `docs`:
    `doc_id`, `n_words`, `n_hit` and `item_ids` (as text, sorted, of the items with a hit
    window). Null texts and texts without a word have zeros and no items; items without a
    word match nothing; an item without an id counts under the empty id. Either table may
    be empty, repeat rows and have other columns.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"),
                             F.col(item_text).alias("text")).where("text is not null").distinct()
    items = store(items.select("item_id", "text", F.xxhash64("item_id", "text").alias("item"),
                               _item_prints(F.col("text"), window).alias("own")).where("own.span > 0"), "benchmark-items")
    spans = sorted(r.span for r in items.select("own.span").distinct().collect())

    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    if not spans:
        found = known.withColumn("items", F.lit(None).cast("array<struct<item_id:string,text:string>>"))
    else:
        prints = items.select("item", F.explode("own.prints").alias("print"))
        pairs = known.select("doc_id", _document_prints(F.col("text"), spans)).join(prints, "print").select("doc_id", "item").distinct()
        texts = items.select("item", F.struct("item_id", "text").alias("found"))
        found = known.join(pairs.join(texts, "item").groupBy("doc_id").agg(F.collect_set("found").alias("items")), "doc_id", "left")
    return (found.select("doc_id", _shared_words(F.col("text"), F.col("items"), window).alias("found"))
            .select("doc_id", "found.*"))
