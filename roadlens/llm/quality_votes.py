"""Quality of documents by the votes of labelled neighbours.

Texts are compared in a latent semantic space. Their terms are the sequences
of two and three bytes, and how often a word follows itself. Terms are weighted
by rarity, and a singular value decomposition of labelled texts gives the space
in which texts that use related terms lie close together. The labelled texts'
vectors are few and go to all tasks, where blocks of documents meet all of them
in one matrix product. The nearest ones vote, each by its similarity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.session import write_stage

#: About how many different texts per label the space is made of. They are all that reaches the driver and all tasks;
#: every document is scored.
SAMPLE = 1000
TERMS = 4096
DIMENSIONS = 64
NEIGHBOURS = 15
#: Votes are weighted by this power of the cosine.
SHARPNESS = 4
#: How many terms a word counts for that follows itself.
REPEAT_WEIGHT = 16

BLOCK_ROWS = 256
SLICE_BYTES = 1 << 20

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def term_shares(text: bytes) -> np.ndarray:
    """Root of each term's share in a text; the last term is the repeated word. Long texts are read in slices."""
    counts = np.zeros(TERMS + 1)
    for at in range(0, len(text), SLICE_BYTES):
        one = np.frombuffer(text, np.uint8, min(SLICE_BYTES + 2, len(text) - at), at).astype(np.uint32)
        two = one[:-1] << np.uint32(8) | one[1:]
        three = two[:-1] << np.uint32(8) | one[2:]
        codes = np.concatenate([two[:SLICE_BYTES] | np.uint32(1 << 24), three])
        counts[:-1] += np.bincount(codes * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=TERMS)
    counts[-1] = REPEAT_WEIGHT * sum(a[0] == b[0] for a, b in pairwise(_WORD.finditer(text)))
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one; rows of zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


@dataclass
class LabelledSpace:
    """Vectors of labelled texts, and what takes other texts there."""

    axes: np.ndarray  #: terms by dimensions, rarity included
    vectors: np.ndarray  #: labelled texts by dimensions, of length one
    labels: np.ndarray  #: a number from 0 to 1 for each of them

    @staticmethod
    def fit(shares: np.ndarray, labels: np.ndarray) -> LabelledSpace:
        """Latent semantic analysis of texts by terms."""
        n = max(len(shares), 1)
        rarity = np.log(n / np.maximum((shares > 0).sum(0), 1)) + 0.2
        texts = _scaled(shares * rarity).astype(float)
        values, vectors = np.linalg.eigh(texts @ texts.T)
        strong = np.flatnonzero(values > 1e-6)[-DIMENSIONS:]
        axes = texts.T @ (vectors[:, strong] / np.sqrt(values[strong]))
        return LabelledSpace((axes * rarity[:, None]).astype(np.float32), _scaled(texts @ axes).astype(np.float32), labels)

    def votes(self, shares: np.ndarray) -> np.ndarray:
        """The mean label of each text's nearest neighbours, weighted by similarity; 0.5 if none is similar."""
        if not len(self.labels):
            return np.full(len(shares), 0.5)
        cosines = np.maximum(_scaled(shares @ self.axes) @ self.vectors.T, 0)
        near = np.argpartition(-cosines, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        weights = np.take_along_axis(cosines, near, 1).astype(float) ** SHARPNESS
        total = weights.sum(1)
        return np.where(total > 0, (weights * self.labels[near]).sum(1) / np.maximum(total, 1e-300), 0.5)


def _shares(texts: list[bytes]) -> np.ndarray:
    return np.array([term_shares(text) for text in texts], np.float32).reshape(-1, TERMS + 1)


def fit_on(docs: DataFrame, labels: DataFrame, label: str) -> LabelledSpace:
    """The space of about SAMPLE different texts of each label, or all if there are fewer.

    Copies of a text count once, with the mean of their labels. Texts are
    chosen by their hash, so the choice depends neither on the order nor on
    the partitions of the tables.
    """
    hashed = docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("hash"))
    known = labels.select("doc_id", F.col(label).cast("double").alias("label")).where("label IS NOT NULL")
    texts = write_stage(
        hashed.select("doc_id", "hash").join(known, "doc_id").groupBy("hash").agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label")),
        "labelled-texts",
    )
    good = F.col("label") >= 0.5
    sizes = dict(texts.groupBy(good).count().collect())
    # A hash is evenly spread, so this share of its values holds about as many texts.
    share = F.when(good, SAMPLE / sizes.get(True, SAMPLE)).otherwise(SAMPLE / sizes.get(False, SAMPLE))
    chosen = texts.where(F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                shares = _shares(part.column(2).cast(pa.binary()).to_pylist()).astype("<f2")
                yield pa.RecordBatch.from_arrays([*part.columns[:2], pa.array([s.tobytes() for s in shares], pa.binary())], ["hash", "label", "shares"])

    sample = hashed.join(F.broadcast(chosen), ["doc_id", "hash"]).select("hash", "label", "text")
    rows = sample.mapInArrow(measure, "hash bigint, label double, shares binary").collect()
    rows = sorted({row["hash"]: row for row in rows}.values())
    shares = np.array([np.frombuffer(row["shares"], "<f2") for row in rows], np.float32).reshape(-1, TERMS + 1)
    return LabelledSpace.fit(shares, np.array([row["label"] for row in rows]))


def score_quality(docs: DataFrame, labels: DataFrame, training: Column, label: str = "quality") -> DataFrame:
    """One row per document: ``doc_id`` and ``score``, from 0 to 1; the higher, the more its neighbours are labelled 1.

    ``labels`` has ``doc_id`` and a column of 0 and 1. Only labels of
    documents where ``training`` holds are learned from; a score depends on
    the text alone. Texts without a word, and NULL ones, score 0. Without
    labels, and for texts unlike all labelled ones, the score is 0.5.
    Repeated rows are scored alike. Other columns are ignored.
    """
    space = fit_on(docs.where(F.coalesce(training, F.lit(False))), labels, label)
    shared = docs.sparkSession.sparkContext.broadcast(space)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                worded = np.array([_WORD.search(text) is not None for text in texts])
                scores = np.where(worded, shared.value.votes(_shares(texts)), 0).round(6)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], ["doc_id", "score"])

    return docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double"
    )
