"""The whole corpus pipeline over small saved tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline


def test_stages_feed_each_other(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.count() > 0 and packed.where("length > 4096").isEmpty()


def test_filtering_stages_keep_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.schema.names == docs.schema.names
        assert not kept.isEmpty()


@pytest.fixture
def saved(spark, scratch):
    """Saves made-up documents, some of them odd, with columns named like those of the stages."""

    def save(rows, name):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
        for clash in ("cuts", "row", "fingerprint", "component", "size", "repeats", "text_hash", "statistics", "a.b"):
            docs = docs.selectExpr("*", f"'clash' as `{clash}`")
        docs.write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int").write.parquet(
            f"{scratch}/{name}/labels.parquet")
        return f"{scratch}/{name}"

    return save


def test_odd_documents(spark, saved):
    rng = random.Random(2)
    words = lambda n: " ".join("".join(rng.choice("aeioumnrst") for _ in range(6)) for _ in range(n))
    texts = {i: words(60) for i in range(20)}
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()]
    rows += [(30, texts[3], "en", "web", 1), rows[5], (31, None, None, None, None), (32, "", "en", "web", 0), (None, words(50), "en", "web", None)]
    folder = saved(rows, "odd")
    packed = corpus_pipeline.run(spark, folder).collect()
    ids = Counter(r.doc_id for r in packed if r.start == 0)
    assert None in ids and not {30} & set(ids) and {*range(20)} <= set(ids)
    assert max(ids.values()) <= corpus_pipeline.queries.MAX_EPOCHS
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names and kept.where("`a.b` != 'clash' or cuts != 'clash'").isEmpty()


def test_no_documents(spark, saved):
    assert corpus_pipeline.run(spark, saved([], "none")).collect() == []
