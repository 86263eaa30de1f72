"""Benchmark text inside documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words, and a window into
shingles. A document holds a window only if it holds every shingle of it, so
joining on the window's rarest shingle alone (the prefix that full
containment needs) loses nothing and meets the fewest documents.

1. One scan of the documents keeps each passage made of benchmark shingles
   only, tested against a bitmap of fixed size. Such passages are few, and
   hold every place where a window can lie.
2. Shingle counts over these passages order the shingles by rarity.
3. Passages and windows join on the rarest shingle. Its place in the window
   gives the window's place in the passage; windows that would stick out are
   dropped by these bounds, and the others are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.words import ALPHANUMERIC, bitmap_of, in_bitmap, shingles, word_slices
from roadlens.session import write_stage

SHINGLE_WORDS = 5

_PASSAGES = "array<struct<at:int,size:int,words:string,keys:array<bigint>>>"


def find_benchmark_text(docs: DataFrame, items: DataFrame, window_words: int = 13) -> DataFrame:
    """One row per document: ``doc_id`` and what its text shares with ``items`` (``item_id``, ``text``).

    ``n_words``; ``spans``, the word ranges (``start``, ``until``) where a
    window of ``window_words`` item words occurs; ``n_hit``, the words inside
    them; and ``items``, the sorted ids (as strings) of the items whose
    windows occur. An item of fewer words is one window. Words are runs of
    ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
    NULL or wordless texts have no words and no spans, on either side. Every
    row is looked at by itself, so rows with repeated or NULL ids keep their
    own results. Other columns are ignored.
    """
    windows = write_stage(_windows(items, window_words), "benchmark-windows")
    sizes = [(r["size"], r["shortest"]) for r in windows.groupBy("size").agg(F.min("length").alias("shortest")).collect()]
    scanned = _scan(docs, sizes, bitmap_of(windows.select(F.explode("keys")))).withColumn("row", F.monotonically_increasing_id())
    scanned = write_stage(scanned, "passages")

    keyed = (
        scanned.select("row", F.inline("passages"))
        .select("row", "at", F.split("words", " ").alias("words"), F.posexplode("keys").alias("place", "key"))
        .select(
            "row",
            "key",
            (F.col("at") + F.col("place")).alias("place"),
            F.least("place", F.lit(window_words - 1)).alias("before"),
            F.slice("words", F.greatest(F.col("place") - window_words + 2, F.lit(1)), 2 * window_words).alias("around"),
        )
    )
    counts = keyed.groupBy("key").agg(F.count("*").alias("n"))
    rarest = (
        windows.select("window", "length", F.size("keys").alias("n_keys"), F.posexplode("keys").alias("offset", "key"))
        .distinct()
        .join(counts, "key")
        .groupBy("window", "length", "n_keys")
        .agg(F.count("*").alias("n_found"), F.min(F.struct("n", "key", "offset")).alias("rarest"))
        .where("n_found = n_keys")
        .select("window", "length", "rarest.key", "rarest.offset")
    )
    first = F.col("before") - F.col("offset")
    hits = (
        keyed.join(rarest, "key")
        .where((first >= 0) & (first + F.col("length") <= F.size("around")))
        .where(F.array_join(F.slice("around", first + 1, F.col("length")), " ") == F.col("window"))
        .select("row", "window", (F.col("place") - F.col("offset")).alias("start"), "length")
    )
    found = (
        hits.join(windows.select("window", "item_id").distinct(), "window")
        .groupBy("row")
        .agg(
            F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("until")))).alias("spans"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["until"] - F.greatest(s["start"], done["until"]), F.lit(0))).alias("n"),
            F.greatest(s["until"], done["until"]).alias("until"),
        ),
        lambda done: done["n"].cast("bigint"),
    )
    return scanned.join(found.withColumn("n_hit", covered), "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("spans", F.expr("cast(array() as array<struct<start:int,until:int>>)")).alias("spans"),
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items"),
    )


def contaminated(least_pct: int = 5):
    """True for documents with at least ``least_pct`` percent of their words in benchmark windows."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_pct * F.col("n_words"))


def _windows(items: DataFrame, window_words: int) -> DataFrame:
    """Each window of each item: its words, their number, and its shingles from left to right."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for words in word_slices(batch.column(1), ALPHANUMERIC):
                hashes = words.hashes()
                ids = batch.column(0)[words.rows].to_pylist()
                for item, first, n in zip(ids, words.first, words.counts):
                    length = min(int(n), window_words)
                    size = min(length, SHINGLE_WORDS)
                    for at in range(first, first + n - length + 1) if n else ():
                        keys = shingles(hashes[at : at + length], np.array([0, length]), size)[0]
                        rows.append((item, words.text(at, at + length), length, size, keys.view(np.int64).tolist()))
            if rows:
                kinds = (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], ["item_id", "window", "length", "size", "keys"]
                )

    return items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).mapInArrow(
        cut, "item_id string, window string, length int, size int, keys array<bigint>"
    )


def _scan(docs: DataFrame, sizes: list[tuple[int, int]], bitmap: np.ndarray) -> DataFrame:
    """Word counts, and the passages whose shingles are all in the bitmap and which are long enough for a window."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap)

    def passages(words) -> list[list[tuple]]:
        found = [[] for _ in words.counts]
        hashes = words.hashes()
        for size, shortest in sizes:
            keys, at = shingles(hashes, words.first, size)
            hits = np.flatnonzero(in_bitmap(keys, shared.value))
            if not len(hits):
                continue
            row = np.searchsorted(words.first, at[hits], "right") - 1
            new = np.flatnonzero((np.diff(at[hits]) != 1) | (np.diff(row) != 0)) + 1
            for a, b in zip([0, *new], [*new, len(hits)]):
                if b - a + size - 1 >= shortest:
                    begin, n = int(at[hits[a]]), int(b - a)
                    text = words.text(begin, begin + n + size - 1)
                    inside = begin - int(words.first[row[a]])
                    found[row[a]].append((inside, size, text, keys[hits[a:b]].view(np.int64).tolist()))
        return found

    kind = pa.list_(
        pa.struct([("at", pa.int32()), ("size", pa.int32()), ("words", pa.string()), ("keys", pa.list_(pa.int64()))])
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), ALPHANUMERIC):
                rows = [[dict(zip(("at", "size", "words", "keys"), p)) for p in ps] for ps in passages(words)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[words.rows], pa.array(words.counts, pa.int64()), pa.array(rows, kind)],
                    ["doc_id", "n_words", "passages"],
                )

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words bigint, passages {_PASSAGES}"
    )
