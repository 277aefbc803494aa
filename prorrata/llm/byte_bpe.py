"""Byte-level BPE encoding and decoding with a given vocabulary of ranked pieces.

A text is cut into words by the split pattern of the vocabulary; each word's bytes are
merged in order of rank. Words repeat far more than texts do, so every worker merges a
distinct word once and looks it up afterwards. All new words of some texts are merged
together, one pair of each at a time. Decoding concatenates the pieces.

The vocabulary has a fixed size, a few tens of thousands of pieces, and goes to every
worker with the function.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from base64 import b64decode
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Memory for the ids of words seen, in bytes, and what one word takes besides its letters and ids.
REMEMBERED_BYTES, WORD_BYTES = 48_000_000, 200
#: Texts that are encoded at once, which bounds a worker's memory.
TEXTS_AT_ONCE = 256
#: Words that are merged together, and the bytes of the longest of them. A longer word is merged by itself.
WORDS_AT_ONCE, SHORT_WORD = 1 << 13, 48
NO_RANK = np.int32(2**31 - 1)


@cache
def _class_ranges(prop: str) -> str:
    """The characters below U+10000 with a Unicode property, as ranges for a character class."""
    has = regex.compile(rf"\p{{{prop}}}+")
    plane = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x10000))
    return "".join(f"{re.escape(m[0][0])}-{re.escape(m[0][-1])}" for m in has.finditer(plane))


@cache
def _split_patterns() -> tuple[re.Pattern, regex.Pattern]:
    """The split pattern for texts below U+10000, in the faster of two libraries, and for any text.

    Contractions, then letters, digits or other marks with a blank before them, then white
    space up to the last blank before a word.
    """
    letter, number, space = map(_class_ranges, ("L", "N", "White_Space"))
    contraction = "'s|'t|'re|'ve|'m|'ll|'d"
    plain = re.compile(rf"{contraction}| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                       rf"|[{space}]+(?![^{space}])|[{space}]+")
    return plain, regex.compile(rf"{contraction}| ?\p{{L}}+| ?\p{{N}}+| ?[^\s\p{{L}}\p{{N}}]+|\s+(?!\S)|\s+")


_BEYOND = re.compile("[\U00010000-\U0010ffff]")


def split_words(text: str) -> list[str]:
    plain, any_text = _split_patterns()
    return (any_text if _BEYOND.search(text) else plain).findall(text)


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge neighbouring pieces of one word, lowest rank first and leftmost among equals.

    A queue of pairs over linked pieces keeps the time at n log n.
    """
    n = len(word)
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    alive = [True] * n

    def pair(i: int) -> tuple[int, int, int] | None:
        if end[i] == n:
            return None
        rank = ranks.get(word[i:end[end[i]]])
        return None if rank is None else (rank, i, end[end[i]])

    queue = [p for p in map(pair, range(n)) if p]
    heapify(queue)
    while queue:
        _, i, stop = heappop(queue)
        if not alive[i] or end[i] == n or end[end[i]] != stop:
            continue
        alive[end[i]] = False
        end[i] = stop
        if stop < n:
            before[stop] = i
        for j in (i, before[i]):
            if j >= 0 and (p := pair(j)):
                heappush(queue, p)
    return [ranks[word[i:end[i]]] for i in range(n) if alive[i]]


class Vocabulary:
    """Ranked byte pieces; the rank is the token id."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = {i: piece for piece, i in ranks.items()}
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((left << 32 | right, rank) for piece, rank in ranks.items() for i in range(1, len(piece))
                       if (left := ranks.get(piece[:i])) is not None and (right := ranks.get(piece[i:])) is not None)
        # The last pair is in no word; it keeps every search inside the table.
        self._pairs = np.array([p for p, _ in pairs] + [2**63 - 1], np.int64)
        self._pair_ranks = np.array([r for _, r in pairs] + [NO_RANK], np.int32)
        self._byte_ranks = self._rank(self._bytes[:, None], self._bytes)
        self._known: dict[str, bytes] = {}
        self._room = REMEMBERED_BYTES

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a file with a base64 piece and its rank on each line."""
        with open(path, "rb") as file:
            return cls({b64decode(line[0]): int(line[1]) for line in map(bytes.split, file) if line})

    def __reduce__(self):
        return _vocabulary, (tuple(self.ranks.items()),)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of what pairs of tokens make, `NO_RANK` where that is no piece."""
        pairs = left.astype(np.int64) << 32 | right
        at = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[at] == pairs, self._pair_ranks[at], NO_RANK)

    def _merge_short(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word. Every pass merges the pair of lowest rank, leftmost among equals, in each word."""
        n, width = len(words), max(map(len, words)) + 1
        letters = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(n, width)
        beyond = np.arange(width) >= np.fromiter(map(len, words), np.int64, n)[:, None]
        ids = np.where(beyond, NO_RANK, self._bytes[letters])
        ranks = np.where(beyond[:, 1:], NO_RANK, self._byte_ranks[letters[:, :-1], letters[:, 1:]])
        merged, rows = np.full_like(ids, NO_RANK), np.arange(n)
        while len(rows):
            at = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(rows)), at]
            done = rank == NO_RANK
            merged[rows[done], :ids.shape[1]] = ids[done]
            rows, ids, ranks, at, rank = (x[~done] for x in (rows, ids, ranks, at, rank))
            # Both rows of values lose the place after the merged pair's first; the column that closes each row stays.
            place, width = np.arange(len(rows)), ids.shape[1] - 1
            shifted = np.arange(width) + (np.arange(width) > at[:, None])
            ids = np.take_along_axis(ids, shifted, 1)
            ranks = np.take_along_axis(np.pad(ranks, ((0, 0), (0, 1)), constant_values=NO_RANK), shifted, 1)[:, :max(1, width - 1)]
            ids[place, at] = rank
            after = np.minimum(at + 1, width - 1)
            ranks[place, np.minimum(at, ranks.shape[1] - 1)] = np.where(at < after, self._rank(rank, ids[place, after]), NO_RANK)
            inner = np.flatnonzero(at)
            ranks[inner, at[inner] - 1] = self._rank(ids[inner, at[inner] - 1], rank[inner])
        used = merged != NO_RANK
        ends = (4 * used.sum(axis=1).cumsum()).tolist()
        flat = merged[used].tobytes()
        return [flat[start:end] for start, end in zip([0, *ends], ends)]

    def _learn(self, words: set[str]) -> None:
        """Remember the token ids of new words. Words of like length are merged together."""
        encoded = sorted(((word.encode(), word) for word in words), key=lambda w: len(w[0]))
        short = [w for w in encoded if len(w[0]) <= SHORT_WORD]
        for i in range(0, len(short), WORDS_AT_ONCE):
            part = short[i:i + WORDS_AT_ONCE]
            self._known.update(zip((w for _, w in part), self._merge_short([b for b, _ in part])))
        for letters, word in encoded[len(short):]:
            self._known[word] = np.array(_merge_long(letters, self.ranks), np.int32).tobytes()
        self._room -= sum(WORD_BYTES + 4 * len(letters) for letters, _ in encoded)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; none for a null or empty one."""
        split = [split_words(t or "") for t in texts]
        self._learn(set().union(*split).difference(self._known))
        ids = [np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.int32) for words in split]
        if self._room < 0:
            self._known.clear()
            self._room = REMEMBERED_BYTES
        return ids

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that token ids stand for. An id outside the vocabulary raises."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


@cache
def _vocabulary(ranks: tuple[tuple[bytes, int], ...]) -> Vocabulary:
    """One vocabulary for all tasks of a worker, so that they share the words it has merged."""
    return Vocabulary(dict(ranks))


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, doc_id: str = "doc_id", text: str = "text",
                 decode: bool = True) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `token_ids`, and `decoded`, the bytes that the ids stand for.

    Whole texts are encoded, without special tokens. `decoded` equals the text's UTF-8 bytes; it
    is left out if `decode` is false. Null and empty texts have no ids. Repeated rows stay,
    an empty table gives an empty result, and other columns of `docs` are ignored.
    """
    known = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    added = {"token_ids": F.array().cast("array<int>")} | ({"decoded": F.lit(b"")} if decode else {})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                ids = vocabulary.encode(part["text"].to_pylist())
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                columns = {"doc_id": part["doc_id"], "token_ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))}
                if decode:
                    columns["decoded"] = pa.array(map(vocabulary.decode, ids), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return known.mapInArrow(encode, known.select("doc_id", *[c.alias(name) for name, c in added.items()]).schema)
