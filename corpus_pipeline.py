"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage takes the session, the documents that the stage before it kept, and the folder
with the other tables. Its result is written as Parquet and read again for the next one,
so that a run that loses executors, or stops, repeats one stage at most. All but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prorrata.llm import byte_bpe, jobs, quality_rules, simhash, site_spread, winnowing
from prorrata.session import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return docs.where(quality_rules.rejected_by(F.col("text"), quality_rules.plan_cascade(docs)).isNull())


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many sites share out of the texts. No document is dropped."""
    found = site_spread.boilerplate_places(docs, jobs.BOILERPLATE_SITES).select(F.col("doc_id").alias("id"), "places")
    text = site_spread.without_lines(docs["text"], found["places"])
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.join(found, docs["doc_id"] == found["id"], "left").select(
        *[changed.get(c, docs[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates, once if the table repeats it."""
    groups = store(simhash.near_duplicate_groups(docs, jobs.SHINGLE_WORDS, jobs.FINGERPRINT_BITS), "groups")
    dropped = groups.groupBy("doc_id").agg(F.max(F.col("doc_id") != F.col("component_id")).alias("dropped"))
    # Join and count have one key, so the texts are shuffled once.
    kept = docs.hint("merge").join(dropped, "doc_id", "left").where(~F.coalesce("dropped", F.lit(False)))
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    return kept.withColumn("copy", copy).where("copy = 1 or doc_id is null").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that benchmark passages make up to a noticeable part."""
    overlap = winnowing.benchmark_overlap(docs, jobs.table(spark, sf_dir, "benchmark"), jobs.BENCHMARK_WINDOW)
    found = overlap.where(jobs.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document, and a digest of the bytes that they decode to."""
    encoded = byte_bpe.encode_texts(docs, jobs.vocabulary())
    return encoded.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", strip_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = jobs.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
