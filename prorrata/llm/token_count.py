"""Token counts without tokens.

A training run's size and cost follow from how many tokens its texts have, not from which.
A word starts as one symbol per byte; every merge takes one away. Merges are found with a
queue of neighbouring pairs by rank over a linked list of symbols, so the time for a word
grows with n log n, however long it is.
"""

from __future__ import annotations

import json
import re
from functools import cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from prorrata.llm.byte_bpe import split_words

#: Memory for the counts of words seen, in bytes, and what one word takes besides its letters.
REMEMBERED_BYTES, WORD_BYTES = 48_000_000, 160


def _byte_letters() -> list[str]:
    """The letter that vocabulary files write for each byte: itself if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b) if b in visible else chr(256 + hidden.index(b)) for b in range(256)]


class MergeRules:
    """Ranked merges of neighbouring symbols, and the strings that are one token wherever they stand."""

    def __init__(self, merges: tuple[tuple[str, str], ...], whole: tuple[str, ...]):
        self.merges, self.whole = merges, whole
        numbers = {letter: b for b, letter in enumerate(_byte_letters())}
        self._merged = [numbers.setdefault(left + right, len(numbers)) for left, right in merges]
        # For each symbol, the ranks of its pairs by the symbol that follows. The last entry stands for no symbol.
        self._pairs: list[dict[int, int]] = [{} for _ in range(len(numbers) + 1)]
        for rank, (left, right) in enumerate(merges):
            self._pairs[numbers[left]].setdefault(numbers[right], rank)
        self._whole = re.compile("|".join(map(re.escape, sorted(whole, key=len, reverse=True)))) if whole else None
        self._known: dict[str, int] = {}
        self._room = REMEMBERED_BYTES

    @classmethod
    def read(cls, path: str) -> MergeRules:
        """Read a JSON vocabulary of byte-level BPE. Other kinds of vocabulary raise a ValueError."""
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        model, cut = found["model"], found["pre_tokenizer"] or {}
        plain = not any((found["normalizer"], model.get("ignore_merges"), cut.get("add_prefix_space"),
                         any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in found["added_tokens"])))
        if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or not plain:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        return cls(tuple(map(tuple, merges)), tuple(t["content"] for t in found["added_tokens"]))

    def __reduce__(self):
        return _rules, (self.merges, self.whole)

    def count_word(self, word: bytes) -> int:
        """Symbols that are left of a word once no pair can be merged."""
        pairs, merged, n = self._pairs, self._merged, len(word)
        # An entry is rank * n + position, so that the lowest rank comes first and the leftmost among equals.
        queue = [pairs[a][b] * n + i for i, (a, b) in enumerate(zip(word, word[1:])) if b in pairs[a]]
        heapify(queue)
        # -1 stands for the end of the word and for symbols that were merged into the one before.
        symbols, after, before = [*word, -1], list(range(1, n + 1)), list(range(-1, n))
        left = n
        while queue:
            rank, i = divmod(heappop(queue), n)
            j = after[i]
            if pairs[symbols[i]].get(symbols[j]) != rank:
                continue
            new = symbols[i] = merged[rank]
            symbols[j] = -1
            after[i] = k = after[j]
            before[k] = i
            left -= 1
            if (r := pairs[new].get(symbols[k])) is not None:
                heappush(queue, r * n + i)
            h = before[i]
            if h >= 0 and (r := pairs[symbols[h]].get(new)) is not None:
                heappush(queue, r * n + h)
        return left

    def count(self, text: str | None) -> int:
        """Tokens of a text; none for a null or empty one."""
        if not text:
            return 0
        parts = self._whole.split(text) if self._whole else [text]
        return len(parts) - 1 + sum(map(self._count_plain, parts))

    def _count_plain(self, text: str) -> int:
        words, known = split_words(text), self._known
        new = set(words).difference(known)
        for word in new:
            known[word] = self.count_word(word.encode())
        total = sum(map(known.__getitem__, words))
        self._room -= sum(map(len, new)) + WORD_BYTES * len(new)
        if self._room < 0:
            known.clear()
            self._room = REMEMBERED_BYTES
        return total


@cache
def _rules(merges: tuple[tuple[str, str], ...], whole: tuple[str, ...]) -> MergeRules:
    """One set of rules for all tasks of a worker, so that they share the words it has counted."""
    return MergeRules(merges, whole)


def count_tokens(text: Column, rules: MergeRules) -> Column:
    """Number of tokens of a text column, over whole texts and without begin or end tokens; 0 for null and empty ones."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([rules.count(t) for t in texts], dtype="int64")

    return count(text)
