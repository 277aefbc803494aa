"""Each corpus operator applied to a folder of Parquet tables.

Every function takes the session and the folder and reads whole tables: `documents`
(`doc_id`, `text`, `lang`, `source`), `pages` (`page_id`, `url`, `html`) and `benchmark`
(`item_id`, `text`). The parameters of each job stand at the top.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prorrata.llm import (byte_bpe, language_id, licences, quality_rules, simhash, site_spread, token_count, training_order,
                          url_filter, winnowing, wrappers)
from prorrata.session import new_run_dir, store

SITE_RULES = (url_filter.SiteRule("com/", "allow"), url_filter.SiteRule("example.com/en/", "block"),
              url_filter.SiteRule("www.example.com/en/", "allow"), url_filter.SiteRule("net/es/", "block"),
              url_filter.SiteRule("net/fr/", "block"))
SHINGLE_WORDS, FINGERPRINT_BITS = 4, 4
BENCHMARK_WINDOW = 13
#: A document is contaminated if benchmark passages hold at least one word in this many.
CONTAMINATED_ONE_IN = 20
BOILERPLATE_SITES = 5
ORDER_KEY = 20_240_501
#: Sequences of 512 token ids; two bytes hold any id of the vocabulary.
TOKEN_LAYOUT = training_order.ShardLayout(sequence_bytes=1024, token_bytes=2)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COUNTED_VOCABULARY = "byte_bpe_50k.json"
#: Tokens that a model reads at once.
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def vocabulary(folder: str | None = None) -> byte_bpe.Vocabulary:
    """The ranked pieces in `folder`, by default the one that TOKENIZER_DIR names."""
    return byte_bpe.Vocabulary.read(f"{folder or os.environ['TOKENIZER_DIR']}/{RANK_FILE}")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its URL."""
    pages = table(spark, folder, "pages")
    return url_filter.judge_urls(pages, SITE_RULES, url_filter.train_url_model(pages))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    model = language_id.train_language_model(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.language_column(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as shards in training order, and list where every sequence lies."""
    encoded = byte_bpe.encode_texts(table(spark, folder, "documents"), vocabulary(), decode=False)
    return training_order.write_in_training_order(encoded, new_run_dir(spark, "shards"), ORDER_KEY, TOKEN_LAYOUT, text="token_ids")


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return site_spread.remove_boilerplate(table(spark, folder, "documents"), BOILERPLATE_SITES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html", url_filter.url_parts(F.col("url"))[0].alias("host"))
    learned = store(wrappers.learn_wrappers(pages), "wrappers")
    texts = wrappers.extract_main_text(pages, learned, ["page_id", "url"])
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = simhash.near_duplicate_groups(table(spark, folder, "documents"), SHINGLE_WORDS, FINGERPRINT_BITS)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= n_words)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which items."""
    overlap = winnowing.benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"), BENCHMARK_WINDOW)
    return overlap.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                          F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                          is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    docs = table(spark, folder, "documents")
    verdict = quality_rules.measured_verdict(F.col("text"), quality_rules.plan_cascade(docs))
    return docs.select("doc_id", verdict.alias("found")).select("doc_id", "found.*")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    return digests(byte_bpe.encode_texts(table(spark, folder, "documents"), vocabulary()))


def digests(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents."""
    docs = table(spark, folder, "documents")
    return licences.find_licences(docs, licences.train_licence_model(docs))


def token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    rules = token_count.MergeRules.read(f"{tokenizers or os.environ['TOKENIZER_DIR']}/{COUNTED_VOCABULARY}")
    docs = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                          token_count.count_tokens(F.col("text"), rules).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
