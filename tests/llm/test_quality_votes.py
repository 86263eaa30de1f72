"""Quality scores on held-out, made-up texts, and against votes computed one by one."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import quality_votes


def text(rng, good):
    """Made-up prose, or the same with a mark after each word."""
    words = ["".join(rng.choices("aeiostrn", k=rng.randrange(2, 9))) for _ in range(rng.randrange(5, 60))]
    return " ".join(words) if good else " ".join(w + "##" for w in words) if rng.random() < 0.5 else " ".join([words[0]] * 30)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    rows = [(i, text(rng, i % 3 > 0), i % 3 > 0) for i in range(400)]
    docs = [(i, t, 0.0) for i, t, _ in rows] + [(900, None, 0.0), (901, "", 0.0), (902, " \n", 0.0), (None, rows[1][1], 0.0), (1, rows[1][1], 0.0)]
    labels = [(i, int(good), None) for i, _, good in rows] + [(0, None, None), (None, 1, None), (777, 1, None)]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, score double"),
        spark.createDataFrame(labels, "doc_id long, quality int, text string"),
    )


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    rows = quality_votes.score_quality(docs, labels, F.col("doc_id") % 2 == 0).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == 405 and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.5) == (i % 3 > 0) for i in range(1, 400, 2)]
    assert np.mean(right) > 0.97
    assert scores[900] == scores[901] == scores[902] == 0 and scores[None] == scores[1]


def test_votes_are_those_of_the_nearest(monkeypatch):
    rng = np.random.default_rng(1)
    vectors = quality_votes._scaled(rng.normal(size=(200, 8)))
    space = quality_votes.LabelledSpace(np.eye(8), vectors, rng.integers(0, 2, 200).astype(float))
    for row in rng.normal(size=(50, 8)):
        cosines = sorted(((float(v @ row / np.linalg.norm(row)), label) for v, label in zip(vectors, space.labels)), reverse=True)
        near = [(max(c, 0) ** quality_votes.SHARPNESS, label) for c, label in cosines[: quality_votes.NEIGHBOURS]]
        wanted = sum(w * label for w, label in near) / sum(w for w, _ in near)
        assert space.votes(row[None])[0] == pytest.approx(wanted)


def test_long_texts_are_read_whole(monkeypatch):
    text = random.Random(2).randbytes(5000) + b" same same same " * 50
    whole = quality_votes.term_shares(text)
    monkeypatch.setattr(quality_votes, "SLICE_BYTES", 700)
    assert np.allclose(quality_votes.term_shares(text), whole)


def test_copies_do_not_crowd_out_other_texts(spark, monkeypatch):
    monkeypatch.setattr(quality_votes, "SAMPLE", 50)
    rng = random.Random(9)
    texts = [text(rng, True) for _ in range(100)] + [text(rng, False)] * 500
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    learned = quality_votes.fit_on(docs, labels, "quality")
    assert 25 <= len(learned.labels) - 1 <= 75 and list(learned.labels).count(0) == 1


def test_nothing_to_learn_from_or_to_score(tables):
    docs, labels = tables
    scores = {r.score for r in quality_votes.score_quality(docs, labels.limit(0), F.lit(True)).collect()}
    assert scores == {0, 0.5}
    assert quality_votes.score_quality(docs.limit(0), labels, F.lit(True)).collect() == []
