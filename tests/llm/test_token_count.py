"""Token counts equal those of the library that the vocabulary file is made for."""

import os
import random

import pytest
from tokenizers import Tokenizer

from prorrata.llm import token_count
from prorrata.llm.jobs import COUNTED_VOCABULARY, token_counts

# Made-up pieces: special strings, contractions, white space of all kinds, other scripts and a long word.
PIECES = ["<|endoftext|>", "<|", "the", "a", " ", "  ", "\n", "\t", " ", "é", "漢", "😀", "12", "'ll", "'S", "!?", "x" * 300]


@pytest.fixture(scope="module")
def path():
    return f"{os.environ['TOKENIZER_DIR']}/{COUNTED_VOCABULARY}"


def test_random_texts_as_the_library_counts_them(path):
    rules, library = token_count.MergeRules.read(path), Tokenizer.from_file(path)
    rng = random.Random(5)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 25))) for _ in range(2000)]
    assert [rules.count(t) for t in texts] == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def test_full_memory_of_words_changes_nothing(path, monkeypatch):
    monkeypatch.setattr(token_count, "REMEMBERED_BYTES", 500)
    small = token_count.MergeRules.read(path)
    texts = [f"river number{i} and river number{i % 7}" for i in range(50)]
    monkeypatch.undo()
    assert [small.count(t) for t in texts] == [token_count.MergeRules.read(path).count(t) for t in texts]


def test_table_with_odd_rows(spark, tmp_path):
    long = "water and stone " * 20_000
    rows = [(1, "river", "x"), (1, "river", "x"), (2, None, "x"), (3, "", None), (None, "ñ", "x"), (4, long, "x")]
    spark.createDataFrame(rows, "doc_id int, text string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in token_counts(spark, str(tmp_path)).collect()}
    assert found[1][0] == 5 and not found[1][2] and found[2] == found[3] == (0, 0, False)
    assert found[None][0] == 2 and found[4] == (320_000, 60_001, True)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_counts(spark, str(tmp_path)).collect() == []


def test_other_vocabularies_are_refused(path):
    with pytest.raises(ValueError):
        token_count.MergeRules.read(path.replace("byte_bpe_50k", "word_bpe_49k"))
