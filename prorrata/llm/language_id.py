"""Language of texts, including texts that mix languages.

A word's script decides which languages it can belong to, its letter trigrams how well
it fits each of them. Viterbi then labels the words of a text with the most likely
sequence of languages, in which every switch costs a penalty, so that a text falls into
spans and a stray foreign word does not open one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First and last code point of the scripts that tell languages apart; letters outside belong to no script.
SCRIPTS = {"latin": (0x0041, 0x024F), "greek": (0x0370, 0x03FF), "cyrillic": (0x0400, 0x052F), "armenian": (0x0530, 0x058F),
           "hebrew": (0x0590, 0x05FF), "arabic": (0x0600, 0x077F), "devanagari": (0x0900, 0x097F), "bengali": (0x0980, 0x09FF),
           "tamil": (0x0B80, 0x0BFF), "thai": (0x0E00, 0x0E7F), "georgian": (0x10A0, 0x10FF), "kana": (0x3040, 0x30FF),
           "han": (0x3400, 0x9FFF), "hangul": (0xAC00, 0xD7AF)}
#: A language uses a script if at least this share of its words does.
SCRIPT_SHARE = 0.02
SWITCH_PENALTY = 12.0
OTHER_SCRIPT = -100.0
#: Letters scored, and words times texts labelled, at once; both bound memory.
LETTERS_AT_ONCE = 1 << 21
CELLS = 1 << 21


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


class Words:
    """The letter runs of some texts: their trigrams, scripts and places.

    Each letter of a word stands in the middle of one trigram; a word's neighbours count as
    blanks. `trigram` packs the three code points into one number.
    """

    def __init__(self, texts: Sequence[str]):
        # Lower case may change a text's length; such a text is taken as it is, to keep places right.
        lowered = (x if len(x) == len(t) else t for t, x in ((t, t.lower()) for t in texts))
        joined = " " + " ".join(lowered) + "  "
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        is_letter = _letters()[codes]
        codes[~is_letter] = 32
        at = np.flatnonzero(is_letter)
        self.trigram = codes[at - 1] << 42 | codes[at] << 21 | codes[at + 1]
        self.first = np.flatnonzero(~is_letter[at - 1])  # of each word, among the letters
        self.start = at[self.first]
        self.end = np.append(at[self.first[1:] - 1], at[-1:]) + 1 if len(at) else self.start
        bounds = np.array(list(SCRIPTS.values()))
        initial = codes[self.start][:, None]
        inside = (bounds[:, 0] <= initial) & (initial <= bounds[:, 1])
        self.script = np.where(inside.any(axis=1), inside.argmax(axis=1), len(SCRIPTS))
        text_start = np.cumsum([1, *(len(t) + 1 for t in texts)])
        self.text_start = text_start[:-1]
        self.per_text = np.diff(np.searchsorted(self.start, text_start))


def _chunks(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """Consecutive texts of about `LETTERS_AT_ONCE` characters together."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= LETTERS_AT_ONCE:
            yield texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]


class LanguageModel:
    """Log likelihood of letter trigrams and the scripts of each language, by sorted language name."""

    def __init__(self, trigrams: dict[str, dict[int, int]], scripts: dict[str, dict[int, int]]):
        self.languages = sorted(trigrams)
        seen = sorted(set().union(*trigrams.values()))
        counts = np.array([[trigrams[x].get(g, 0) for x in self.languages] for g in seen] + [[0] * len(self.languages)])
        self.known = np.array(seen)
        self.weights = np.log((counts + 1) / (counts.sum(axis=0) + len(counts))).astype(np.float32)
        uses = np.array([[scripts.get(x, {}).get(s, 0) for x in self.languages] for s in range(len(SCRIPTS) + 1)])
        self.uses = uses >= np.maximum(SCRIPT_SHARE * uses.sum(axis=0), 1)

    def word_scores(self, words: Words) -> np.ndarray:
        """How well each word fits each language; zeros where no language uses the word's script."""
        place = np.searchsorted(self.known, words.trigram)
        place[self.known[np.minimum(place, len(self.known) - 1)] != words.trigram] = len(self.known)
        fit = np.add.reduceat(self.weights[place], words.first, axis=0) if len(words.first) else np.empty((0, len(self.languages)))
        candidates = self.uses[words.script]
        fit = np.where(candidates, fit, -np.inf)
        some = candidates.any(axis=1)
        fit[some] -= fit[some].max(axis=1, keepdims=True)
        return np.where(some[:, None], np.maximum(fit, OTHER_SCRIPT), 0.0)

    def label_words(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The language number of every word of every text."""
        labels: list[np.ndarray] = []
        for chunk in _chunks(texts):
            words = Words(chunk)
            scores = self.word_scores(words)
            last = np.cumsum(words.per_text)
            found: list[np.ndarray] = [np.empty(0, np.int64)] * len(chunk)
            order = sorted(np.flatnonzero(words.per_text), key=lambda i: -words.per_text[i])
            while order:
                width = max(1, CELLS // int(words.per_text[order[0]]))
                group, order = order[:width], order[width:]
                rows = [np.arange(last[i] - words.per_text[i], last[i]) for i in group]
                for i, path in zip(group, self._viterbi(rows, scores)):
                    found[i] = path
            labels += found
        return labels

    @staticmethod
    def _viterbi(rows: list[np.ndarray], scores: np.ndarray) -> list[np.ndarray]:
        """`rows` are sorted from the longest to the shortest text, so those still running come first."""
        lengths = np.array([len(r) for r in rows])
        steps = int(lengths[0])
        words = np.zeros((steps, len(rows)), np.int64)
        for column, r in enumerate(rows):
            words[:len(r), column] = r
        running = np.searchsorted(-lengths, -np.arange(1, steps + 1), side="right")
        best = scores[words[0]]
        came_from = np.empty((steps, len(rows), scores.shape[1]), np.int8 if scores.shape[1] < 128 else np.int16)
        stay = np.arange(scores.shape[1])
        for t in range(1, steps):
            n = running[t]
            state = best[:n]
            top = state.argmax(axis=1)[:, None]
            switched = state.max(axis=1, keepdims=True) - SWITCH_PENALTY
            came_from[t, :n] = np.where(state >= switched, stay, top)
            best[:n] = np.maximum(state, switched) + scores[words[t, :n]]
        last = best.argmax(axis=1)
        path = np.zeros((steps, len(rows)), np.int16)
        columns = np.arange(len(rows))
        for t in range(steps - 1, -1, -1):
            n = running[t]
            path[t, :n] = last[:n]
            if t:
                last[:n] = came_from[t, columns[:n], last[:n]]
        return [path[:n, column] for column, n in enumerate(lengths)]

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Language, start and end of each span of a text, from its first word to its last."""
        words = Words([text])
        spans: list[tuple[str, int, int]] = []
        labels = np.concatenate(self.label_words([text]) or [np.empty(0, np.int64)])
        for label, start, end in zip(labels, words.start - 1, words.end - 1):
            language = self.languages[label]
            first = spans.pop()[1] if spans and spans[-1][0] == language else int(start)
            spans.append((language, first, int(end)))
        return spans


def train_language_model(docs: DataFrame, text: str = "text", lang: str = "lang", sample_docs: int = 20_000,
                         seed: int = 11) -> LanguageModel | None:
    """Learn from about `sample_docs` random documents that have a text and a language.

    Returns None if none of them has a letter, as in an empty table.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for words in map(Words, _chunks(texts.tolist())):
                    for kind, values in (("trigram", words.trigram), ("script", words.script)):
                        keys, n = np.unique(values, return_counts=True)
                        yield pd.DataFrame({"lang": language, "kind": kind, "key": keys, "n": n})

    sample = labelled.sample(min(1.0, sample_docs / max(labelled.count(), 1)), seed)
    counted = (sample.mapInPandas(count, "lang string, kind string, key long, n long")
               .groupBy("lang", "kind", "key").agg(F.sum("n").alias("n")).collect())
    if not counted:
        return None
    found: dict[str, dict[str, dict[int, int]]] = {"trigram": {}, "script": {}}
    for row in counted:
        found[row.kind].setdefault(row.lang, {})[row.key] = row.n
    return LanguageModel(found["trigram"], found["script"])


def language_column(text: Column, model: LanguageModel | None) -> Column:
    """A struct of `lang`, the language of most words, and `score`, the share of words it has.

    Texts without a letter, and null ones, are `und` with score 0, as is any text where no
    language could be learned. Equal shares go to the first language by name; repeated rows
    get equal results.
    """
    if model is None:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for labels in model.label_words(texts.fillna("").tolist()):
            shares = np.bincount(labels, minlength=len(model.languages))
            top = int(shares.argmax())
            rows.append((model.languages[top], shares[top] / len(labels)) if len(labels) else ("und", 0.0))
        return pd.DataFrame(rows, columns=["lang", "score"])

    return identify(text)
