"""The classifier must do well on documents whose labels it never saw."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from hexpulse.llm import quality_classifier as qc


def made_up_text(rng, good):
    words = ["".join(rng.choice("aeioumnrst") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(30, 200))]
    return " ".join(words) + "." if good else " ".join(w + rng.choice(["***", "$$$", "###"]) for w in words)


def test_held_out_accuracy_and_odd_rows(spark, documents):
    rng = random.Random(4)
    truth = {i: int(rng.random() < 0.8) for i in range(600)}
    rows = [(i, made_up_text(rng, good)) for i, good in truth.items()]
    docs = documents([*rows, (1000, None), (1001, ""), (None, rows[0][1]), rows[0]])
    labels = spark.createDataFrame([*truth.items(), (1000, None), (1001, 7), (None, 1)], "doc_id long, quality int")
    learn = F.col("doc_id") % 3 != 1
    found = qc.classify_documents(docs, labels, learn).collect()
    assert len(found) == 604 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    unseen = [r for r in found if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 3 == 1]
    assert np.mean([r.predicted == truth[r.doc_id] for r in unseen]) > 0.97
    kept = qc.keep_good_documents(docs, labels, learn)
    assert kept.columns == docs.columns and kept.count() == sum(r.predicted for r in found)


def test_no_labels_and_no_documents(spark, documents):
    docs = documents([(1, "some text"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert [r.score for r in qc.classify_documents(docs, labels, F.lit(True)).collect()] == [0.5, 0.5]
    assert qc.classify_documents(docs.limit(0), labels, F.lit(True)).collect() == []


def test_isotonic_pools_violators():
    scores, chances = qc.isotonic(np.array([0., 1, 2, 3]), np.array([0., 2, 0, 4]), np.array([2, 2, 2, 4]))
    assert list(scores) == [0, 1.5, 3] and list(chances) == [0, 0.5, 1]
