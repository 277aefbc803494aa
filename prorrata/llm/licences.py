"""Licence notices in documents, by a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of a paragraph,
or none. Its probability has to pass a limit set on paragraphs without a licence, and the
paragraph has to contain most of a known notice of that family. A notice may be wrapped, so
every group of neighbouring lines that is about as long as a notice counts as a paragraph.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prorrata.session import store

def _gnu(name: str, work: str) -> tuple[str, ...]:
    """Notices of a licence of the GNU project."""
    return (f"Licensed under the GNU {name}, version 3.", f"This work is licensed under the GNU {name}, version 3.",
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published "
            "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")


def _creative_commons(code: str, name: str) -> tuple[str, ...]:
    return f"This work is licensed under a Creative Commons {name} 4.0 International License.", f"Licensed under CC {code} 4.0."


#: Notices as they stand in works under each licence family.
NOTICES = {
    "agpl": _gnu("Affero General Public License", "program"),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    "cc-by": _creative_commons("BY", "Attribution"),
    "cc-by-nc": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-nd": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "cc-by-nc-sa": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nd": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-sa": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "gpl": _gnu("General Public License", "program"),
    "lgpl": _gnu("Lesser General Public License", "library"),
    "mit": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
#: Words that set a family apart from licences whose notices read alike. A notice without them belongs to another licence.
SIGNS = {
    "agpl": "gnu affero general public",
    "apache": "apache license",
    "bsd": "bsd license|redistribution and use in source and binary",
    "cc-by": r"(attribution|by) \d",
    "cc-by-nc": r"(attribution noncommercial|by nc) \d",
    "cc-by-nc-nd": r"(noncommercial noderivatives|by nc nd) \d",
    "cc-by-nc-sa": r"(noncommercial sharealike|by nc sa) \d",
    "cc-by-nd": r"(attribution noderivatives|by nd) \d",
    "cc-by-sa": r"(attribution sharealike|by sa) \d",
    "gpl": "gnu general public",
    "lgpl": "gnu lesser general public",
    "mit": "mit license|permission is hereby granted free of charge",
    "mpl": "mozilla public license",
}
NONE = "none"
#: Share of a notice's word pairs that a paragraph must contain.
CONFIRMED_SHARE = 0.7
#: Share of paragraphs without a licence that may pass the probability limit.
FALSE_SHARE = 0.001
#: Weight of a notice in training, and the most that all lines without a licence weigh together.
NOTICE_WEIGHT, PLAIN_WEIGHT = 20.0, 10_000.0
#: Lines that one task learns from. Every task returns a whole set of coefficients in each pass.
TAUGHT_AT_ONCE = 500_000
#: Words that a notice may have after its first line: those of the longest known one, and a quarter more.
WRAPPED_WORDS = max(len(re.findall(r"\w+", notice)) for notices in NOTICES.values() for notice in notices) * 5 // 4
#: Finds, at the start of each line, the line and the words after it, up to the next line without a letter or digit.
_PASSAGE = (r"(?md)^(?=([^\n]*+(?:[^\p{L}\p{Nd}\n]*+(?:\n[^\p{L}\p{Nd}\n]*+)?[\p{L}\p{Nd}]++){0,%d}+))" % WRAPPED_WORDS)


def _words(text: Column) -> Column:
    """Lower-cased words with a mark for the start of the text."""
    return F.split(F.concat(F.lit("^ "), F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{Nd}]+", " "))), " ")


def _pairs(words: Column) -> Column:
    return F.array_distinct(F.zip_with(F.slice(words, 2, F.size(words)), F.slice(words, 3, F.size(words)),
                                       lambda a, b: F.concat_ws(" ", a, b)))


def _notices(spark: SparkSession) -> DataFrame:
    rows = [F.struct(F.lit(family).alias("family"), F.lit(text).alias("text")) for family, texts in NOTICES.items() for text in texts]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _notice_pairs(notice: str) -> list[str]:
    """What `_pairs` finds in a notice, as constants."""
    words = re.findall(r"[a-z0-9]+", notice.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _longest_pairs(notice: str) -> list[str]:
    """The longest word pairs of a notice, one more than a confirmed paragraph may lack."""
    pairs = sorted(_notice_pairs(notice), key=lambda pair: (-len(pair), pair))
    return pairs[:int(len(pairs) * (1 - CONFIRMED_SHARE) + 1e-9) + 1]


def _telling_pairs() -> str:
    """A pattern for lower-cased texts that fits wherever enough of any notice stands to confirm it."""
    chosen = set()
    for notice in (text for texts in NOTICES.values() for text in texts):
        chosen.update(_longest_pairs(notice))
    return "(?<![a-z0-9])(?:" + "|".join(pair.replace(" ", r"[^\p{L}\p{Nd}]+") for pair in sorted(chosen)) + ")"


def _may_hold_notice(text: Column) -> Column:
    return F.lower(text).rlike(_telling_pairs())


def _contained(words: Column, family: Column) -> Column:
    """The largest share of a notice of the family that the words contain."""
    def share(notice: str) -> Column:
        wanted = _notice_pairs(notice)
        return F.size(F.array_intersect(_pairs(words), F.array(*map(F.lit, wanted)))) / len(wanted)

    return F.coalesce(*[F.when(family == name, F.greatest(F.lit(0.0), *map(share, notices)))
                        for name, notices in NOTICES.items()], F.lit(0.0))


def _has_sign(words: Column, family: Column) -> Column:
    """Whether the words that set the family apart stand among `words`."""
    text = F.array_join(words, " ")
    return F.coalesce(*[F.when(family == name, text.rlike(rf"\b({sign})")) for name, sign in SIGNS.items()], F.lit(False))


def _matched_pairs(words: Column, family: Column) -> Column:
    """The most word pairs that the words share with a notice of the family of which they contain enough."""
    def matched(notice: str) -> Column:
        wanted = _notice_pairs(notice)
        n = F.size(F.array_intersect(_pairs(words), F.array(*map(F.lit, wanted))))
        return F.when(n / len(wanted) >= CONFIRMED_SHARE, n).otherwise(0)

    return F.coalesce(*[F.when(family == name, F.greatest(F.lit(0), *map(matched, notices)))
                        for name, notices in NOTICES.items()], F.lit(0))


def _line_groups(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Groups of neighbouring lines that may hold a notice: `row`, `doc_id`, `paragraph`, the first line, and `last`.

    `row` tells rows of `docs` apart that repeat an id.
    """
    passages = (docs.where(_may_hold_notice(F.col(text)))
                .select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                .select("row", "doc_id", F.posexplode(F.regexp_extract_all("text", F.lit(_PASSAGE), F.lit(1))).alias("paragraph", "text"))
                .where(_may_hold_notice(F.col("text"))).withColumn("lines", F.split("text", "\n")))
    grown = F.transform("lines", lambda line, i: F.array_join(F.slice("lines", 1, i + 1), " "))
    return (passages.select("row", "doc_id", "paragraph", F.posexplode(grown).alias("more", "text"))
            .where(_may_hold_notice(F.col("text")))
            .select("row", "doc_id", "paragraph", (F.col("paragraph") + F.col("more")).alias("last"), _words(F.col("text")).alias("words")))


def _without_overlaps(found: Column) -> Column:
    """The first of the groups of lines, and each later one that shares no line with those taken before."""
    def take(taken: Column, group: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t["paragraph"] <= group["last"]) & (group["paragraph"] <= t["last"]))
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(group)))

    return F.aggregate(found, F.slice(found, 1, 0), take)


@dataclass(frozen=True)
class LicenceModel:
    classifier: PipelineModel
    families: tuple[str, ...]
    limit: float

    def rate(self, paragraphs: DataFrame) -> DataFrame:
        """Add `family`, the most likely licence family, and its `probability`."""
        rated = self.classifier.transform(paragraphs)
        chances = F.slice(vector_to_array("probability"), 2, len(self.families))
        best = F.array_max(F.zip_with(chances, F.array(*map(F.lit, self.families)),
                                      lambda p, name: F.struct(p.alias("probability"), name.alias("family"))))
        return rated.select(*paragraphs.columns, best.alias("best")).select(*paragraphs.columns, "best.family", "best.probability")


def _rare_words() -> list[str]:
    """Words of which at least one stands in any line that has a telling pair or a good part of a notice.

    Of each notice it has the longest words, until the pairs without them are too few.
    """
    chosen = set()
    for notice in (text for texts in NOTICES.values() for text in texts):
        pairs = _notice_pairs(notice)
        left, telling = pairs, set(_longest_pairs(notice))
        for word in sorted({w for pair in pairs for w in pair.split()}, key=lambda w: (-len(w), w)):
            if len(left) < len(pairs) * CONFIRMED_SHARE / 2 and not telling.intersection(left):
                break
            chosen.add(word)
            left = [pair for pair in left if word not in pair.split()]
    return sorted(chosen)


def _plain_paragraphs(docs: DataFrame, text: str) -> DataFrame:
    """The `words` of all lines that contain neither a good part of a notice nor a telling one."""
    known = [_notice_pairs(notice) for texts in NOTICES.values() for notice in texts]
    every, rare = F.array(*map(F.lit, sorted(set().union(*known)))), F.array(*map(F.lit, _rare_words()))

    telling = F.array(*map(F.lit, sorted({pair for texts in NOTICES.values() for notice in texts for pair in _longest_pairs(notice)})))

    def has_part(pairs: Column) -> Column:
        shares = [F.size(F.array_intersect(pairs, F.array(*map(F.lit, wanted)))) / len(wanted) for wanted in known]
        # A single pair is too small a part of any notice.
        return F.arrays_overlap(pairs, telling) | ((F.size(pairs) > 1) & (F.greatest(*shares) >= CONFIRMED_SHARE / 2))

    # Within `exists`, words and pairs are made once for a line and not for every notice that they are compared with.
    lines = docs.select(F.explode(F.split(F.col(text), "\n")).alias("text")).where(F.col("text").rlike(r"\p{L}"))
    plain = F.filter(F.array(_words(F.col("text"))), lambda words: F.when(~F.arrays_overlap(words, rare), True).otherwise(
        ~F.exists(F.array(F.array_intersect(_pairs(words), every)), has_part)))
    return lines.select(F.explode(plain).alias("words"))


def train_licence_model(docs: DataFrame, text: str = "text", features: int = 1 << 14) -> LicenceModel:
    """Learn from the known notices and from the paragraphs of all documents.

    Notices are also learned with up to a quarter of their words missing at either end.
    Lines that contain a notice, or a telling part of one, are left out; of the others, half teach the
    class without a licence and half set the probability limit. However many they are, those that teach weigh
    no more than `PLAIN_WEIGHT` together, or they would drown the notices. An empty table leaves only the notices.
    """
    families = tuple(sorted(NOTICES))
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double")
    cut = F.explode(F.sequence(F.lit(0), F.floor(F.size("words") / 4).cast("int")))
    notices = _notices(docs.sparkSession).withColumn("words", _words(F.col("text")))
    whole = notices.select("words", number.alias("label"))
    short = notices.select("words", number.alias("label"), cut.alias("cut"))
    learned = (whole.union(short.select(F.slice("words", F.col("cut") + 1, F.size("words")), "label"))
               .union(short.select(F.slice("words", 1, F.size("words") - F.col("cut")), "label"))
               .withColumn("weight", F.lit(NOTICE_WEIGHT))
               .union(notices.limit(1).select(F.array(F.lit("^")), F.lit(0.0), F.lit(1.0))))

    counted = [NGram(n=2, inputCol="words", outputCol="word_pairs"),
               HashingTF(inputCol="word_pairs", outputCol="features", numFeatures=features, binary=True)]
    count_pairs = PipelineModel(counted)
    plain = store(count_pairs.transform(_plain_paragraphs(docs, text))
                  .select("features", (F.xxhash64("words") % 2 == 0).alias("teaches")), "plain-paragraphs")
    teaching = plain.where("teaches")
    n = teaching.count()
    training = (teaching.select("features", F.lit(0.0).alias("label"), F.lit(min(1.0, PLAIN_WEIGHT / max(n, 1))).alias("weight"))
                .coalesce(n // TAUGHT_AT_ONCE + 1)
                .union(count_pairs.transform(learned).select("features", "label", "weight").coalesce(1)))
    regression = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", family="multinomial",
                                    regParam=1e-4, elasticNetParam=0.5, maxIter=20).fit(training)
    held = LicenceModel(PipelineModel([regression]), families, 0.0).rate(plain.where("not teaches").select("features"))
    limit = held.agg(F.percentile_approx("probability", 1 - FALSE_SHARE, 10_000)).first()[0]
    return LicenceModel(PipelineModel([*counted, regression]), families, max(0.5, limit or 0.0))


def find_licences(docs: DataFrame, model: LicenceModel, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence notice: `doc_id`, `paragraph` (from 0), `family`, `probability` and `contained`.

    `paragraph` is the line in which the notice starts; it may go on over the next lines, up to
    one without a letter or digit. Groups of lines below the probability limit, or with too
    little of a known notice of their family (`contained`) or without its name, are unknown and not listed. Of
    groups that overlap, the one with most of a notice in the fewest lines is listed. Null and empty texts have
    no paragraphs; rows that repeat give repeated results; other columns are ignored.
    """
    rated = model.rate(_line_groups(docs, doc_id, text)).where(F.col("probability") >= model.limit)
    words, family = F.col("words"), F.col("family")
    known = (rated.withColumn("matched", _matched_pairs(words, family)).where("matched > 0").where(_has_sign(words, family))
             .withColumn("contained", _contained(words, family)))
    group = F.struct((-F.col("matched")).alias("order"), (F.col("last") - F.col("paragraph")).alias("more"), "paragraph", "last",
                     "probability", "contained")
    best = known.groupBy("row", "doc_id", "family").agg(F.sort_array(F.collect_list(group)).alias("found"))
    return (best.select("doc_id", "family", F.explode(_without_overlaps(F.col("found"))).alias("notice"))
            .select("doc_id", "notice.paragraph", "family", "notice.probability", "notice.contained"))
