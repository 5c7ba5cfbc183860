"""Quality votes against a plain search for neighbours, and on texts held out."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from cograph.llm.quality_votes import TERMS, documents_quality_votes, latent_axes, score_quality, term_counts, train

GOOD = ["the river ran {} past the old mill and on to the sea", "She wrote {} letters, and each one was answered.", "Rain fell on {} roofs."]
BAD = ["a{} | b | c | d | e | f", "BUY!!! {} NOW!!! BUY!!!", "## {} ## $$ %% ##", "word word word word {} word"]


def labelled(spark, n=60):
    """Texts made up for the test: prose has label 1, noise 0."""
    rows = [(i, pattern.format(i), int(pattern in GOOD)) for i, pattern in enumerate((GOOD + BAD) * n)]
    return (spark.createDataFrame([(i, t, "mine") for i, t, _ in rows], "doc_id long, text string, score string"),
            spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int"))


def test_votes_equal_a_plain_search(spark):
    docs, labels = labelled(spark)
    model = train(docs, labels.where("doc_id % 2 = 0"), voters=5)
    texts = [r.text for r in docs.orderBy("doc_id").limit(40).collect()] + ["", None, "x" * 100_000, "東京 | 大阪"]
    scores = model.score(texts)
    for text, score in zip(texts, scores):
        place = model.place(term_counts([(text or "").encode()]))[0]
        alike = [round(float(np.dot(place, v)), 5) for v in model.vectors]
        least = sorted(alike)[-5]
        votes = [(max(a, 0) ** 8, y) for a, y in zip(alike, model.labels) if a >= least - 1e-9]
        total = sum(v for v, _ in votes)
        assert abs(score - (sum(v * y for v, y in votes) / total if total else model.labels.mean())) < 0.02
        # Texts scored together don't change each other's score.
        assert abs(score - model.score([text])[0]) < 1e-6


def test_terms_of_one_text_do_not_depend_on_others():
    texts = [b"One two two.", b"", b"  ", "Größe | 12".encode(), b"One two two."]
    together = term_counts(texts)
    assert (together == np.concatenate([term_counts([t]) for t in texts])).all()
    assert together[0, TERMS - 1] == 0 and term_counts([b"two two"])[0, TERMS - 1] == 1


def test_axes_are_leading_singular_vectors():
    x = np.random.default_rng(1).normal(size=(40, 12)).astype(np.float32) * 3.0 ** -np.arange(12)
    axes = latent_axes(x.astype(np.float32), 4)
    assert np.allclose(np.abs(np.linalg.svd(x)[2][:4] @ axes), np.eye(4), atol=1e-3)


def test_held_out_texts(spark):
    docs, labels = labelled(spark)
    model = train(docs, labels.where("doc_id % 3 <> 0"))
    rows = score_quality(docs, model).join(labels, "doc_id").where("doc_id % 3 = 0").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in rows]) > 0.95


def test_odd_inputs(spark):
    docs, labels = labelled(spark, 2)
    none = train(docs, labels.where("false"))
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    one = train(docs, labels.where("quality = 1").unionAll(labels.select(F.lit(None).cast("long"), F.lit(1))))
    assert {r.score for r in score_quality(docs, one).collect()} == {1.0}
    assert score_quality(docs.where("false"), replace(one, voters=500)).count() == 0
    assert train(docs.where("false"), labels).score(["a"]) == [0.5]


def test_stored_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = documents_quality_votes(spark, folder).join(labels, "doc_id").where("held_out and quality is not null").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.9
