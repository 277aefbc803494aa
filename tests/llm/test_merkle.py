"""The manifest's tree against one that is built level by level from all rows at once."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from prorrata.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def level_by_level(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [h(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
    return digests[0]


@pytest.mark.parametrize("n", range(1, 40))
def test_growing_tree(n):
    digests = [h(str(i)) for i in range(n)]
    tree = merkle.GrowingTree()
    for d in digests:
        tree.append(d)
    root = tree.close()
    assert root == level_by_level(digests)
    for node, witness in zip(digests, tree.witnesses):
        for before, sibling in witness:
            node = h(sibling or "", node) if before else h(node, sibling or "")
        assert node == root


def leaves(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string, root string")
    return docs.withColumn("leaf", merkle.leaf_digest(F.col("doc_id"), F.col("text")))


def test_blocks_groups_and_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", 2)
    sizes = {None: 1, "de": 4, "en": 37, "é": 2, "f": 17}
    rows = [(100 * k + i, lang, f"text {i}", "a clashing name") for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(200, "en", "text 0", None), (None, "en", None, None)]
    found = merkle.dataset_manifest(leaves(spark, rows), "lang", "doc_id").withColumn(
        "folded", merkle.fold_witness(F.col("leaf"), F.col("witness"))).collect()

    def leaf(doc_id, text):
        return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)))

    subroots = {}
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted(((r[0] is not None, r[0] or 0, leaf(r[0], r[2])) for r in rows if r[1] == lang))
        subroots[lang] = level_by_level([d for *_, d in own])
    root = level_by_level(list(subroots.values()))
    assert len(found) == len(rows)
    assert all(r.root == r.folded == root and r.subroot == subroots[r.lang] for r in found)


def test_changed_row_does_not_lead_to_the_root(spark):
    rows = [(i, "en", f"text {i}", "") for i in range(5)]
    manifest = merkle.dataset_manifest(leaves(spark, rows), "lang", "doc_id")
    other = merkle.fold_witness(F.sha2(F.lit("other"), 256), F.col("witness"))
    assert manifest.where(other == F.col("root")).isEmpty()


def test_empty_table(spark):
    assert merkle.dataset_manifest(leaves(spark, []), "lang", "doc_id").collect() == []
