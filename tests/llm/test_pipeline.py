"""Stages of the corpus pipeline on small made-up rows."""

from hashlib import sha256

import corpus_pipeline


def test_token_ids_decode_to_the_text(spark):
    texts = {1: "A river, a stone", 2: "ñ 漢字"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    found = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.encode_tokens(spark, docs, "").collect()}
    assert found == {i: sha256(text.encode()).hexdigest() for i, text in texts.items()}


def test_repeated_rows_of_a_kept_document_stay_once(spark):
    text = "river stone cloud amber field winter lantern copper"
    rows = [(1, text), (1, text), (2, text), (3, "violet thunder maple silver garden meadow"), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert found.count(1) == found.count(3) == 1 and 2 not in found


def test_near_duplicates_read_the_texts_once(spark, tmp_path):
    """Every reading is shuffled, which would take the disk space of all texts again."""
    rows = [(1, "river stone cloud"), (2, "violet thunder maple")]
    spark.createDataFrame(rows, "doc_id int, text string").write.parquet(f"{tmp_path}/docs")
    found = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
    assert found._jdf.queryExecution().executedPlan().toString().count("text:string") == 1
    assert sorted(r.doc_id for r in found.collect()) == [1, 2]
