"""Log-likelihood of whole documents under a recurrent model trained on the corpus.

Words are counted over the whole training corpus. The most frequent ones are
slots of their own for the network (see ``gru``); all others share a slot per
ending (a hash of their last two bytes) and are told apart inside it by their
smoothed counts, so every word has a probability, also an unseen one.

The network learns from all words of the training texts. They are cut into
stretches, and each round trains on other stretches of every text until all
were used. In a round, copies of the network are trained side by side and then
averaged. Scoring reads every text once.
Only the head of the vocabulary, of fixed size, is sent to the tasks; the
counts of rarer words are joined to the documents that have them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm import gru
from roadlens.llm.words import SPACED, Words, mix, word_slices
from roadlens.session import write_stage

FREQUENT = 1024  #: words with a slot of their own
ENDINGS = 64  #: slots shared by the other words
HEAD = 1 << 20  #: words whose counts are sent to the tasks
FIRST_BITS = 20  #: bits of a hash that tell where to look for it in the head
SHIFT = np.uint64(64 - FIRST_BITS)
STRETCH_WORDS = 64  #: words of the stretches that training texts are cut into
COPY_STRETCHES = 4096  #: stretches that one copy of the network is trained on in a round
ROUNDS = 3
AVERAGED_AT_ONCE = 32
SLICE_BYTES = 8 << 20

#: The end of a text stands among the words with this hash and a slot of its own, the last one of an ending.
END = np.uint64(0x656E64)


@dataclass
class Vocabulary:
    """What tasks know about words: hashes and counts of the head, most frequent first, and totals."""

    hashes: np.ndarray
    counts: np.ndarray
    train_tokens: int
    distinct: int
    ending_mass: np.ndarray  #: smoothed count of all words that share an ending slot, an unseen word included
    rising: np.ndarray = field(init=False)  #: the hashes in rising order, and the greatest number after the last
    places: np.ndarray = field(init=False)  #: where each of those is in the head, and -1 after the last
    begins: np.ndarray = field(init=False)  #: where in ``rising`` the hashes with the same first bits begin

    def __post_init__(self):
        order = np.argsort(self.hashes).astype(np.int32)
        self.rising = np.append(self.hashes[order], np.uint64(2**64 - 1))
        self.places = np.append(order, np.int32(-1))
        self.begins = np.searchsorted(self.rising, np.arange(1 << FIRST_BITS, dtype=np.uint64) << SHIFT).astype(np.int32)

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word in the head (-1: not there), and its slot."""
        at = self.begins[hashes >> SHIFT]
        behind = np.flatnonzero(self.rising[at] < hashes)
        while len(behind):  # few hashes share their first bits
            at[behind] += 1
            behind = behind[self.rising[at[behind]] < hashes[behind]]
        place = np.where(self.rising[at] == hashes, self.places[at], -1)
        return place, np.where((place >= 0) & (place < FREQUENT), place, FREQUENT + endings)

    def slot_counts(self) -> np.ndarray:
        frequent = np.zeros(FREQUENT)
        frequent[: min(FREQUENT, len(self.counts))] = self.counts[:FREQUENT]
        return np.concatenate([frequent, self.ending_mass])


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of all words with an end mark after each text, and where the texts begin."""
    last = words.data[words.ends - 1].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    endings = (mix(last << np.uint64(8) | before) % np.uint64(ENDINGS)).astype(np.int16)
    stops = words.first[1:]
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes(), stops, END), np.insert(endings, stops, 0), first


def _count_words(docs: DataFrame) -> DataFrame:
    """``hash``, ``ending`` and ``n`` of each distinct word of the texts, end marks included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(0), SPACED, SLICE_BYTES):
                hashes, endings, _ = _tokens(words)
                counted = pc.value_counts(pa.array(hashes)).flatten()
                at = pc.index_in(counted[0], pa.array(hashes)).to_numpy()
                columns = [pa.array(counted[0].to_numpy().view(np.int64)), pa.array(endings[at], pa.int32()), counted[1]]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "ending", "n"])

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "hash bigint, ending int, n bigint")
    return found.groupBy("hash", "ending").agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame) -> Vocabulary:
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The head is cut at a count, found from the number of words of each magnitude.
    magnitude = F.floor(F.log2("n") * 16)
    least, room = None, HEAD
    for size, words in counts.groupBy(magnitude.alias("size")).count().orderBy(F.desc("size")).collect():
        if words > room:
            break
        least, room = size, room - words
    head = counts.where(magnitude >= least) if least is not None else counts.limit(0)
    table = head.select("hash", "n").toArrow()
    hashes, sizes = table["hash"].to_numpy().view(np.uint64), table["n"].to_numpy()
    order = np.lexsort((hashes, -sizes))
    hashes, sizes = hashes[order], sizes[order]

    mass = np.full(ENDINGS, 0.5)
    frequent = [int(h) for h in hashes[:FREQUENT].view(np.int64)]
    rest = counts.where(~F.col("hash").isin(frequent)) if frequent else counts
    for ending, n in rest.groupBy("ending").agg(F.sum(F.col("n") + 0.5)).collect():
        mass[ending] += n
    return Vocabulary(hashes, sizes, total, distinct, mass)


def _stretches(docs: DataFrame, vocabulary) -> DataFrame:
    """``slots`` of all stretches of the texts, end marks included, and the ``turn`` (round) that trains on each.

    Neighbouring stretches have different turns. The first one's depends on
    the text's length and first word, so that short texts spread over all rounds.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(0), SPACED, SLICE_BYTES):
                hashes, endings, first = _tokens(words)
                slots = vocabulary.value.look_up(hashes, endings)[1].astype("<i2")
                sizes = np.diff(first)
                pieces = -(-sizes // STRETCH_WORDS)
                nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(first[:-1], pieces) + nth * STRETCH_WORDS
                begin = (mix(hashes[first[:-1]] + sizes.astype(np.uint64)) % np.uint64(ROUNDS)).astype(np.int64)
                bounds = pa.py_buffer((np.append(starts, len(slots)) * slots.itemsize).astype(np.int32))
                cuts = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds, pa.py_buffer(slots)])
                turns = pa.array((np.repeat(begin, pieces) + nth) % ROUNDS, pa.int32())
                yield pa.RecordBatch.from_arrays([cuts, turns], ["slots", "turn"])

    return docs.select(F.col("text").cast("string")).mapInArrow(cut, "slots binary, turn int")


def _pack(weights: gru.Weights) -> bytes:
    return np.concatenate([w.ravel() for w in weights.values()]).astype("<f4").tobytes()


def _unpack(packed: bytes, like: gru.Weights) -> gru.Weights:
    flat, weights, at = np.frombuffer(packed, "<f4"), {}, 0
    for name, w in like.items():
        weights[name] = flat[at : at + w.size].reshape(w.shape)
        at += w.size
    return weights


def _end_slot(vocabulary: Vocabulary) -> int:
    place = np.flatnonzero(vocabulary.hashes[:FREQUENT] == END)
    return int(place[0]) if len(place) else FREQUENT


def _trained(stretches: DataFrame, vocabulary: Vocabulary) -> gru.Weights:
    """Weights after ROUNDS rounds, each over the stretches whose turn it is."""
    weights, end_slot = gru.new_weights(vocabulary.slot_counts()), _end_slot(vocabulary)
    n_stretches = stretches.count()
    if not n_stretches:
        return weights
    copies = -(-n_stretches // (COPY_STRETCHES * ROUNDS))
    dealt = write_stage(stretches.repartition(copies), "stretches") if copies > 1 else stretches.coalesce(1)
    context = stretches.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared, rate = context.broadcast(weights), 0.02 / 2**turn

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stretches = (np.frombuffer(s, "<i2") for b in batches for s in b.column(0).to_pylist())
            while parts := list(islice(stretches, COPY_STRETCHES)):
                first = np.cumsum([0, *map(len, parts)])
                new = gru.train(shared.value, np.concatenate(parts).astype(np.int64), first, end_slot, rate)
                columns = [pa.array([first[-1]], pa.int64()), pa.array([zlib.crc32(parts[0].tobytes())], pa.int64()), pa.array([_pack(new)])]
                yield pa.RecordBatch.from_arrays(columns, ["n", "copy", "weights"])

        due = dealt.where(F.col("turn") == turn).select("slots")
        trained = write_stage(due.mapInArrow(train, "n bigint, copy bigint, weights binary"), "network-copies")
        averaged = _averaged(trained, copies)
        if averaged:  # a few short texts may leave a round without stretches
            weights = _unpack(averaged, weights)
    return weights


def _averaged(copies: DataFrame, n: int) -> bytes | None:
    """The mean of about n copies, weighted by the words they saw, taken in groups so that no task holds many."""

    def average(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_numpy()
        mean = sum(np.frombuffer(w, "<f4") * (s / sizes.sum()) for w, s in zip(table["weights"].to_pylist(), sizes))
        return pa.table({"n": [sizes.sum()], "copy": [table["copy"][0].as_py()], "weights": [mean.astype("<f4").tobytes()]})

    while True:
        n = -(-n // AVERAGED_AT_ONCE)
        copies = copies.groupBy(F.pmod(F.xxhash64("copy"), F.lit(n))).applyInArrow(average, copies.schema)
        if n == 1:
            row = copies.select("weights").first()
            return row and row[0]


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    Learns from the texts of the rows where ``training`` holds. Tokens are the
    words between ASCII white space, A-Z lower-cased, and an end mark per
    text; a NULL text is an empty one. ``base_score`` is the log10 probability
    under smoothed word counts, ``score`` that under the network. ``n_known``
    counts tokens seen in training. Without training rows every word is
    unseen. Each row is scored by itself, whatever its id. Other columns are
    ignored.
    """
    learned = docs.where(F.coalesce(training, F.lit(False)))
    counts = write_stage(_count_words(learned), "word-counts")
    vocabulary = _vocabulary(counts)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(vocabulary)
    network = context.broadcast(_trained(write_stage(_stretches(learned, shared), "stretches"), vocabulary))
    end_slot = _end_slot(vocabulary)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of = shared.value
        head_log = np.append(np.log10(words_of.counts + 0.5), 0.0)  # the last is for words outside the head
        mass_log = np.append(np.zeros(FREQUENT), np.log10(words_of.ending_mass))
        for batch in batches:
            for words in word_slices(batch.column(1), SPACED, SLICE_BYTES):
                hashes, endings, first = _tokens(words)
                place, slots = words_of.look_up(hashes, endings)
                each = np.add.reduceat
                starts, logs = first[:-1], head_log[place]
                inside = np.where(slots >= FREQUENT, logs - mass_log[slots], 0)
                rare = place < 0
                rare_until = np.cumsum(rare)[first[1:] - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[words.rows],
                        pa.array(np.diff(first)),
                        pa.array(each((~rare).astype(np.int64), starts)),
                        pa.array(each(logs, starts)),
                        pa.array(gru.log_likelihoods(network.value, slots, first, end_slot) / np.log(10) + each(inside, starts)),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(0, rare_until), pa.int32()), pa.array(hashes[rare].view(np.int64))
                        ),
                    ],
                    ["doc_id", "n_tokens", "n_head", "head_log", "network_log", "rare"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, n_head bigint, head_log double, network_log double, rare array<bigint>"
    )
    scored = write_stage(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (
        scored.select("row", F.explode("rare").alias("hash"))
        .join(counts.select("hash", "n"), "hash", "left")
        .groupBy("row")
        .agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"))
    )
    per_token = float(np.log10(vocabulary.train_tokens + 0.5 * (vocabulary.distinct + 1)))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("head_log") + rare_log - F.col("n_tokens") * per_token).alias("base_score"),
        (F.col("network_log") + rare_log).alias("score"),
    )
