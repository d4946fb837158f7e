"""Toxicity scores on held-out labels and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tests.conftest import data_dir
from tests.llm import corpus
from tillroll.llm import toxicity


def test_held_out_labels(spark):
    root = data_dir("sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.document_toxicity(spark, root).join(labels, "doc_id").where("held_out").toPandas()
    toxic = scored.toxic == 1
    assert len(scored) > 1000 and scored.score.between(0, 1).all()
    assert scored.predicted[toxic].mean() > 0.7 and scored.predicted[~toxic].mean() < 0.01


def test_a_pair_of_words_is_learned(spark):
    # Made-up labels: neither word alone tells, only both with one word between them.
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(3000):
        words = corpus.prose(rng, 20).split()
        toxic = i % 3 == 0
        words[5], words[7 if toxic else 12] = "alpha", "omega"
        rows.append((i, " ".join(words), None, None, None, None, None))
        labels.append((i, int(toxic)))
    docs = corpus.frame(spark, rows)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    found = toxicity.with_toxicity(docs, model).orderBy("doc_id").toPandas()
    assert ((found.toxicity > 0.5) == np.array([t for _, t in labels])).mean() > 0.99
    assert len(model.terms) < 2000


def test_odd_rows(spark):
    rows = corpus.documents()
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (3, 0), (3, 0)], "doc_id bigint, toxic int")
    docs = corpus.frame(spark, rows)
    scored = toxicity.with_toxicity(docs, toxicity.train(docs, labels), "version")
    assert scored.count() == len(rows) and scored.where("version IS NULL OR version NOT BETWEEN 0 AND 1").count() == 0
    untrained = toxicity.train(docs, labels.where("doc_id > 10"))
    assert {r.toxicity for r in toxicity.with_toxicity(docs, untrained).collect()} == {0.5}
    assert toxicity.with_toxicity(corpus.frame(spark, []), untrained).count() == 0


def test_scores_follow_the_text_alone_in_any_batch():
    model = toxicity.SparseModel(np.arange(1 << toxicity.BITS), np.random.default_rng(1).normal(0, 0.1, 1 << toxicity.BITS))
    texts = [r[1] for r in corpus.documents()] + ["long " * 3_000_000]
    whole = model.scores(pa.array(texts))
    assert np.allclose(whole, [model.scores(pa.array([t], pa.string()))[0] for t in texts])
