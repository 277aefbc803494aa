"""URL filtering by site rules and by the words in a URL.

Host names run words together. `UrlModel` splits them into the most likely words with
the counts of words seen in URLs (Viterbi over a unigram model) and scores the words of
host and path with multinomial naive Bayes, trained on labelled URLs. The words of all URLs
stay in a table, however many there are; numbers are no words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prorrata.session import store

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words that mark a URL as unwanted when they stand alone in its host; the first labels to learn from.
UNWANTED_WORDS = ("ads", "adult", "bet", "bets", "betting", "casino", "gambling", "loans", "lottery", "pills", "poker",
                  "porn", "replica", "sex", "slots", "spam", "viagra", "warez", "xxx")
#: Words of URLs in general, so that names are split where a corpus shows them only run together.
COMMON_WORDS = ("best", "big", "blog", "book", "buy", "cheap", "city", "club", "com", "daily", "farm", "fast", "food",
                "free", "game", "games", "health", "home", "house", "info", "life", "live", "mail", "market", "media",
                "money", "music", "my", "net", "news", "now", "online", "org", "photo", "play", "school", "science",
                "shop", "sport", "store", "super", "the", "top", "track", "travel", "video", "web", "win", "world")
LONGEST_WORD = 24


@dataclass(frozen=True)
class SiteRule:
    """Allow or block a host with its subdomains, from a path on; written `host/path`."""

    rule: str
    verdict: str

    @property
    def host(self) -> str:
        return self.rule.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.rule.partition("/")[2]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or where `://` is missing."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """The longest rule that fits, as a struct of `rule` and `verdict`; null if none does."""
    longest_first = sorted(rules, key=lambda r: (-len(r.rule), r.rule))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    return F.coalesce(*[F.when(fits(r), F.struct(F.lit(r.rule).alias("rule"), F.lit(r.verdict).alias("verdict")))
                        for r in longest_first], F.lit(None))


def split_name(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """The cheapest way to cut a name into words with the given counts; letters between them stay together."""
    cost = {w: -log(n / total) for w, n in counts.items()}
    # An unknown letter costs more than any known word, so that known words win where they fit.
    unknown_letter = log(total) + 3
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1][0] + unknown_letter, end - 1)]
        for start in range(max(0, end - LONGEST_WORD), end):
            if (c := cost.get(name[start:end])) is not None:
                options.append((best[start][0] + c, start))
        best.append(min(options))
    words, unknown, end = [], "", len(name)
    while end:
        start = best[end][1]
        piece = name[start:end]
        if piece in cost:
            words += [unknown] * bool(unknown) + [piece]
            unknown = ""
        else:
            unknown = piece + unknown
        end = start
    return (words + [unknown] * bool(unknown))[::-1]


def _split_names(names: DataFrame, words: DataFrame, total: int) -> DataFrame:
    """Cut the distinct values of `name` into `pieces` by the counts `n` of the table's words.

    `known` tells whether all pieces are words of more than two letters. Only the words that
    stand somewhere in a name are brought to it.
    """
    @F.pandas_udf("pieces array<string>, known boolean")
    def split(name: pd.Series, found: pd.Series, n: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *known in zip(name, found, n):
            counts = dict(zip(*known))
            pieces = split_name(text, counts, total)
            rows.append((pieces, all(len(piece) > 2 and piece in counts for piece in pieces)))
        return pd.DataFrame(rows, columns=["pieces", "known"])

    size = F.length("name")
    parts = F.flatten(F.transform(F.sequence(F.lit(1), size), lambda start: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), size - start + 1)), lambda n: F.col("name").substr(start, n))))
    held = (names.where("name != ''").select("name").distinct().select("name", F.explode(F.array_distinct(parts)).alias("word"))
            .join(words.select("word", "n"), "word", "left").groupBy("name")
            .agg(F.collect_list(F.when(F.col("n").isNotNull(), F.struct("word", "n"))).alias("held")))
    return held.select("name", split("name", "held.word", "held.n").alias("cut")).select("name", "cut.*")


@dataclass(frozen=True)
class UrlModel:
    """A table of words with their count `n` and log odds `odds` for unwanted against wanted URLs."""

    words: DataFrame
    total: int
    prior: float

    def split(self, name: str) -> list[str]:
        """The most likely words of one name."""
        row = _split_names(self.words.sparkSession.createDataFrame([(name,)], "name string"), self.words, self.total).first()
        return row.pieces if row else []

    def token_odds(self, tokens: DataFrame) -> DataFrame:
        """The odds of each distinct `word` of hosts, cut into its pieces, and of paths (`in_path`)."""
        odds = self.words.select("word", "odds")
        names = tokens.where("not in_path").select(F.col("word").alias("name"))
        pieces = _split_names(names, self.words, self.total).select("name", F.explode("pieces").alias("word"))
        hosts = pieces.join(odds, "word").groupBy("name").agg(F.sum("odds").alias("odds"))
        return hosts.select(F.col("name").alias("word"), F.lit(False).alias("in_path"), "odds").union(
            odds.select("word", F.lit(True), "odds"))


def _words(part: Column) -> Column:
    return F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), F.lit(0))


def _tokens(host: Column, path: Column) -> Column:
    """The words of host and path as structs of `word` and `in_path`."""
    marked = lambda part, in_path: F.transform(_words(part), lambda w: F.struct(w.alias("word"), F.lit(in_path).alias("in_path")))
    return F.concat(marked(host, False), marked(path, True))


def train_url_model(urls: DataFrame, url: str = "url", unwanted: Column | None = None) -> UrlModel:
    """Count the words of all URLs and learn which of them mark unwanted ones.

    `unwanted` labels the URLs, null for unlabelled ones; without it a URL is unwanted if a
    word of `UNWANTED_WORDS` stands alone in its host. The model keeps every word. A host name
    that falls apart into words known from paths and word lists counts as these words.
    """
    host, path = url_parts(F.col(url))
    if unwanted is None:
        unwanted = F.arrays_overlap(_words(host), F.array(*map(F.lit, UNWANTED_WORDS)))
    counted = store(urls.select(unwanted.cast("boolean").alias("bad"), F.inline(_tokens(host, path))).groupBy("word")
                    .agg(F.count("*").alias("n"), F.count_if("in_path").alias("in_path"), F.count_if("bad").alias("bad"),
                         F.count_if(~F.col("bad")).alias("good")), "url-words")
    rated = urls.agg(F.count_if(unwanted).alias("bad"), F.count_if(~unwanted).alias("good")).first()

    listed = urls.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, COMMON_WORDS + UNWANTED_WORDS))), F.lit(1).cast("long"))
    known = store(counted.where("in_path > 0").select("word", F.col("in_path").alias("n")).union(listed)
                  .groupBy("word").agg(F.max("n").alias("n")), "known-words")
    cut = _split_names(counted.select(F.col("word").alias("name")), known, known.agg(F.sum("n")).first()[0])
    pieces = F.when(F.col("known"), F.col("pieces")).otherwise(F.array("name"))
    learned = (counted.join(cut.select("name", pieces.alias("pieces")), F.col("word") == F.col("name"))
               .select(F.explode("pieces").alias("word"), (F.col("n") - F.col("in_path")).alias("n"), "bad", "good"))
    words = store(known.select("word", "n", F.lit(0).cast("long").alias("bad"), F.lit(0).cast("long").alias("good")).union(learned)
                  .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "bad", "good")]), "word-counts")
    seen = F.col("bad") + F.col("good") > 0
    sums = words.agg(F.sum("n").alias("n"), (F.sum("bad") + F.count_if(seen)).alias("bad"),
                     (F.sum("good") + F.count_if(seen)).alias("good")).first()
    odds = F.when(seen, F.log((F.col("bad") + 1) / max(sums.bad, 1)) - F.log((F.col("good") + 1) / max(sums.good, 1))).otherwise(0.0)
    return UrlModel(words.select("word", "n", odds.alias("odds")), sums.n, log((rated.bad + 1) / (rated.good + 1)))


def judge_urls(urls: DataFrame, rules: Sequence[SiteRule], model: UrlModel, key: str = "page_id",
               url: str = "url") -> DataFrame:
    """One row per URL: the key, `host`, `path`, `rule`, `verdict` and `score`.

    A site rule decides where one fits; elsewhere the model blocks URLs with positive log
    odds. Null URLs and ones without `://` have an empty host and path and are judged by the
    model's prior. Other columns are ignored.
    """
    host, path = url_parts(F.col(url))
    parts = urls.select(F.col(key).alias(key), host.alias("host"), path.alias("path"))
    tokens = _tokens(F.col("host"), F.col("path"))
    odds = store(model.token_odds(parts.select(F.inline(tokens))), "token-odds")
    columns = ["row", key, "host", "path"]
    scored = (parts.withColumn("row", F.monotonically_increasing_id()).select(*columns, F.inline_outer(tokens))
              .join(odds, ["word", "in_path"], "left").groupBy(*columns)
              .agg((F.coalesce(F.sum("odds"), F.lit(0.0)) + model.prior).alias("score"))
              .withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules)))
    by_model = F.when(F.col("score") > 0, "block").otherwise("allow")
    return scored.select(key, "host", "path", "matched.rule",
                         F.coalesce("matched.verdict", by_model).alias("verdict"), "score")
