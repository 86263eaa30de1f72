"""Language identification with a string kernel.

Two texts are similar when they share many short letter sequences. The kernel
counts the distinct n-grams of one to three letters that both have, divided by
the geometric mean of how many each has (a blended presence spectrum). A few
landmark texts per language stand in for the training set (the Nyström
method), one ridge regression per language is fitted against the rest, and the
whole model folds into two matrices: n-grams by landmarks, and landmarks by
languages. Scoring a batch of texts is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Different labelled texts per language that the regression is fitted on, and how many of them are landmarks.
#: Both bound what reaches the driver; every document is scored.
TRAINING_TEXTS = 300
LANDMARKS = 40
#: Characters of the pieces into which training texts are cut, so that short texts are learned too.
PIECE_LENGTHS = (12, 40, 200)
RIDGE = 1e-2
BATCH_ROWS = 256
SLICE_BYTES = 1 << 20

UNDETERMINED = "und"

#: Byte to code: A-Z and a-z alike, bytes of non-ASCII characters, and anything else a word gap.
_CODES = np.full(256, 1, np.int32)
_CODES[97:123] = _CODES[65:91] = np.arange(2, 28)
_CODES[128:] = np.arange(28, 156)
CODES = 156


def _grams(text: bytes) -> np.ndarray:
    """Codes of all n-grams of one to three letters or gaps in a text, repeats included."""
    one = _CODES[np.frombuffer(b" " + text + b" ", np.uint8)]
    one = one[np.r_[True, (one[1:] != 1) | (one[:-1] != 1)]]  # a run of gaps is one gap
    two = one[:-1] * CODES + one[1:]
    return np.concatenate([one, two, two[:-1] * CODES + one[2:]])


@dataclass
class LanguageModel:
    """Predicts the language of texts; ``languages`` are the labels it was fitted with."""

    languages: list[str]
    grams: np.ndarray  #: codes of the n-grams in any landmark, in rising order
    landmarks: np.ndarray  #: n-grams by landmark texts, each scaled by the root of its n-gram count
    weights: np.ndarray  #: landmarks by languages

    @cached_property
    def column(self) -> np.ndarray:
        """N-gram code to column of the presence matrix; the last column gathers unknown n-grams."""
        column = np.full(CODES**3, len(self.grams), np.int32)
        column[self.grams] = np.arange(len(self.grams))
        return column

    def kernel(self, texts: list[bytes]) -> np.ndarray:
        """Similarity of each text to each landmark. Long texts go in slices; only presence is kept."""
        present = np.zeros((len(texts), len(self.landmarks) + 1), np.float32)
        for row, text in zip(present, texts):
            for at in range(0, max(len(text), 1), SLICE_BYTES):
                row[self.column[_grams(text[max(at - 2, 0) : at + SLICE_BYTES])]] = 1
        present = present[:, :-1]
        return present @ self.landmarks / np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the best language per text, and its score from 0 to 1."""
        scores = self.kernel(texts) @ self.weights
        best = scores.argmax(1)
        return best, np.clip(scores[np.arange(len(best)), best], 0, 1).astype(float)


def fit(texts: list[bytes], labels: list[str]) -> LanguageModel:
    """Fit on labelled texts; the first ``LANDMARKS`` of each language become its landmarks."""
    languages = sorted(set(labels))
    seen = dict.fromkeys(languages, 0)
    marks = []
    for text, label in zip(texts, labels):
        seen[label] += 1
        if seen[label] <= LANDMARKS:
            marks.append(np.unique(_grams(text)))
    known = np.unique(np.concatenate([np.empty(0, np.int32), *marks]))
    landmarks = np.zeros((len(known), len(marks)), np.float32)
    for i, grams in enumerate(marks):
        landmarks[np.searchsorted(known, grams), i] = len(grams) ** -0.5
    model = LanguageModel(languages, known, landmarks, np.zeros((len(marks), len(languages)), np.float32))
    if not languages:
        return model

    samples, targets = [], []
    for i, (text, label) in enumerate(zip(texts, labels)):
        for length in (len(text), *PIECE_LENGTHS):
            start = i * 7919 % max(len(text) - length, 1)
            samples.append(text[start : start + length])
            targets.append(languages.index(label))
    # Nyström features are K W^(-1/2), with W the kernel among landmarks; small eigenvalues carry only noise.
    values, vectors = np.linalg.eigh((landmarks.T @ landmarks).astype(float))
    strong = values > values[-1] * 1e-6
    root = vectors[:, strong] / np.sqrt(values[strong])
    features = model.kernel(samples) @ root
    wanted = np.eye(len(languages))[targets]
    solved = np.linalg.solve(features.T @ features + RIDGE * len(samples) * np.eye(root.shape[1]) * 1e-2, features.T @ wanted)
    model.weights = (root @ solved).astype(np.float32)
    return model


def fit_on(docs: DataFrame, training: Column) -> LanguageModel:
    """Fit on up to ``TRAINING_TEXTS`` different texts per non-NULL ``lang`` among those where ``training`` holds.

    The texts with the smallest hashes are taken, so the choice depends
    neither on the order nor on the partitions of the table, nor on how often
    a text is repeated.
    """
    labelled = docs.where(training & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    by_hash = Window.partitionBy("lang").orderBy("hash")
    chosen = (
        labelled.select("lang", F.xxhash64("text").alias("hash"))
        .distinct()
        .withColumn("place", F.row_number().over(by_hash))
        .where(F.col("place") <= TRAINING_TEXTS)
        .select("lang", "hash")
    )
    rows = (
        labelled.select("lang", "text", F.xxhash64("text").alias("hash"))
        .join(F.broadcast(chosen), ["lang", "hash"], "left_semi")
        .dropDuplicates(["lang", "hash"])
        .orderBy("hash", "lang")
        .select("text", "lang")
        .collect()
    )
    return fit([r["text"].encode() for r in rows], [r["lang"] for r in rows])


def identify_languages(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, ``score``.

    Learns from ``text`` and ``lang`` of the rows where ``training`` holds;
    predictions use the text alone. NULL texts and texts without a letter
    are ``und`` with score 0, as is everything when no row can be learned
    from. Repeated rows are predicted alike. Other columns are ignored.
    """
    model = fit_on(docs, training)
    model.__dict__.pop("column", None)  # tasks build this table themselves
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.slice(at, BATCH_ROWS)
                lettered = np.array(part.column(2).to_pylist(), dtype=bool) & bool(model.languages)
                best, scores = np.full(len(part), len(names) - 1), np.zeros(len(part))
                if lettered.any():
                    texts = part.column(1).filter(pa.array(lettered)).cast(pa.binary()).to_pylist()
                    best[lettered], scores[lettered] = model.predict(texts)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names[best], pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    text = F.col("text").cast("string")
    lettered = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", text.alias("text"), lettered.alias("lettered")).mapInArrow(
        predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    )
