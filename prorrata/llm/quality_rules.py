"""Quality rules as a short-circuit cascade.

Every rule may reject a document on its own, so the verdict does not depend on the
order in which the rules run; only the work does. `plan_cascade` measures each rule
on a bounded sample of the documents and puts the rule first that rejects most per
second. `judge` then stops at a document's first failing rule.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from time import perf_counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = " \t\n\v\f\r"


class TextView:
    """A text and what the rules ask about it, each worked out at most once.

    Words are runs of anything but ASCII white space. A null text has no words.
    """

    def __init__(self, text: str | None):
        self.text = text or ""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.encode().split()

    @cached_property
    def word_chars(self) -> int:
        return len(self.text) - sum(map(self.text.count, ASCII_SPACE))

    @cached_property
    def symbols(self) -> int:
        return sum(map(self.text.count, SYMBOLS))

    @cached_property
    def lines(self) -> list[str]:
        """The lines that have a word."""
        return [line for line in self.text.split("\n") if line.strip(ASCII_SPACE)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside a window of three words that the text has more than once."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        covered, end = 0, 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def upper_letters(self) -> int:
        return sum(map(str.isupper, self.text))

    @cached_property
    def letters(self) -> int:
        return sum(map(str.isalpha, self.text))


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextView], bool]


TOO_SHORT = Rule("too_short", lambda t: len(t.words) < 50)
REPETITIVE = Rule("repetitive", lambda t: 100 * t.repeated_words > 50 * len(t.words))
#: The rules that every corpus gets, and those that look for damaged or non-prose text.
BASE_RULES = (TOO_SHORT, REPETITIVE)
PROSE_RULES = (
    Rule("symbol_heavy", lambda t: 5 * t.symbols > len(t.words)),
    Rule("duplicate_lines", lambda t: 10 * t.duplicate_lines > 5 * len(t.lines)),
    Rule("word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 20 * len(t.words)),
    Rule("shouting", lambda t: 2 * t.upper_letters > t.letters),
)
RULES = BASE_RULES + PROSE_RULES


def judge(text: str | None, rules: Sequence[Rule]) -> str | None:
    """The name of the first rule that rejects the text, or None."""
    view = TextView(text)
    return next((rule.name for rule in rules if rule.rejects(view)), None)


def plan_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text",
                 sample_docs: int = 2000, seed: int = 7) -> list[Rule]:
    """Order the rules by rejections per second on about `sample_docs` random documents.

    The sample only decides the order, never a verdict. An empty table, or one in
    which no rule rejects anything, keeps the given order among equals.
    """
    rows = docs.count()
    if not rows:
        return list(rules)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i, rule in enumerate(rules):
                start = perf_counter()
                rejected = sum(bool(rule.rejects(TextView(x))) for x in batch["text"])
                yield pd.DataFrame({"rule": [i], "rejected": [rejected], "seconds": [perf_counter() - start]})

    sample = docs.select(F.col(text).alias("text")).sample(min(1.0, sample_docs / rows), seed)
    found = (sample.mapInPandas(measure, "rule int, rejected long, seconds double")
             .groupBy("rule").agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds")).collect())
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in found}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def rejected_by(text: Column, cascade: Sequence[Rule]) -> Column:
    """Name of the cascade's first rule that rejects the text; null keeps the document.

    A null or empty text is rejected by the rule on short texts, where the cascade has it.
    """
    cascade = list(cascade)

    @F.pandas_udf("string")
    def first_failing(texts: pd.Series) -> pd.Series:
        return pd.Series([judge(t, cascade) for t in texts], dtype=object)

    return first_failing(text)


def measured_verdict(text: Column, cascade: Sequence[Rule]) -> Column:
    """The counts behind the rules next to the verdict, for reports on a corpus.

    A struct of `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    `base_failed` (a base rule rejects the text) and `kept` (no rule of the cascade does).
    """
    cascade = list(cascade)

    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                  "base_failed boolean, kept boolean")
    def measure(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for view in map(TextView, texts):
            base_failed = any(rule.rejects(view) for rule in BASE_RULES)
            kept = not base_failed and not any(rule.rejects(view) for rule in cascade)
            rows.append((len(view.words), view.word_chars, view.symbols, view.duplicate_lines, view.repeated_words,
                         base_failed, kept))
        return pd.DataFrame(rows, columns=["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                           "base_failed", "kept"])

    return measure(text)
