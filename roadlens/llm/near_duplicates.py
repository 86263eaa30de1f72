"""Near-duplicate documents by bottom-k sketches.

Each document is the set of its distinct word shingles, hashed once. The k
smallest hashes are its sketch: two similar sets share most of their smallest
values, and the k smallest values of both sketches together are a fair sample
of the union, so the shared part of that sample estimates the similarity.

1. Documents with equal sets collapse into one class, so copies never meet.
2. Inverted lists (sketch value to classes) propose pairs. Short lists pair
   all their members. A long list comes from a passage that many texts share,
   or from a large family of near copies. Only texts with little of their own
   beside such common values can be linked through them alone, and those are
   first compared with the most typical members of each list, which connects
   a family without pairing everyone.
3. The union estimate drops pairs that are clearly unlike, and the full sets
   decide the rest exactly. Connected components of the links are groups.
4. A second pass looks at what the typical members may have missed: texts that
   long lists connect, but that are still in different groups. The shingles a
   text shares with no other of them bound its similarity to all of them,
   which settles most pairs; the full sets decide the others where the texts
   meet, so that only links leave the join. The number of comparisons grows
   with the texts outside a family's largest group times the family's size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import small_batches
from roadlens.llm.words import SPACED, bitmap_of, distinct_shingles, in_bitmap, word_slices
from roadlens.operators.components import connected_components
from roadlens.session import write_stage

#: Values kept per document. Two sets of similarity 0.75 share none of them once in 10**14 pairs.
SKETCH_SIZE = 24
#: A list of up to so many classes pairs them all at once; a longer one begins with its typical members.
SHORT_LIST = 64
TYPICAL_MEMBERS = 32
#: Tasks over which the second look at one family is spread.
FAMILY_SHARES = 16
#: Standard errors by which the estimate may fall short before a pair is dropped unchecked.
MARGIN = 4.5


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_pct: int = 75) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when their shingle sets have a Jaccard similarity of
    at least ``similarity_pct`` percent. ``component_id`` is the smallest
    doc_id reachable over links; only that document is ``kept``. Words are
    separated by ASCII white space and compared with A-Z lower-cased. A text
    shorter than a shingle counts as one. NULL texts and texts without words
    are linked with nothing. Rows that repeat a doc_id count as one document
    in the links and stay separate rows; a NULL doc_id gets a NULL component,
    and is kept. Other columns are ignored.
    """
    with small_batches(docs.sparkSession):
        sketched = write_stage(_sketches(docs, shingle_words), "sketches")
    same_set = ["n_shingles", "set_sum", "set_xor"]
    filled = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy(same_set).agg(F.min("doc_id").alias("class_id"))
    members = write_stage(
        filled.join(classes, same_set).select(
            "doc_id", "n_shingles", "class_id", F.when(F.col("doc_id") == F.col("class_id"), F.col("sketch")).alias("sketch")
        ),
        "classes",
    )
    typical = members.where("sketch IS NOT NULL").select("class_id", "sketch")
    least = similarity_pct / 100 - MARGIN * (similarity_pct * (100 - similarity_pct) / 1e4 / SKETCH_SIZE) ** 0.5

    lists = write_stage(_inverted_lists(typical), "inverted-lists")
    common = write_stage(_common_texts(lists, typical, least), "common-texts")
    long = common.select("class_id", "weight", F.explode("values").alias("value"))
    met = _pairs_of_short_lists(lists).union(_pairs_with_typical_members(long)).distinct()
    pairs = write_stage(_estimated(met, typical, least), "similar-pairs")
    in_question = pairs.select("a").union(pairs.select("b")).union(common.select("class_id"))
    with small_batches(docs.sparkSession):
        sets = write_stage(_full_sets(docs, in_question, shingle_words), "shingles")
    groups = connected_components(_confirmed(pairs, sets, similarity_pct))

    links = _links_between_groups(common, sets, groups, similarity_pct, least)
    groups = connected_components(groups.toDF("a", "b").union(links))
    alone = sketched.where("n_shingles = 0 OR doc_id IS NULL").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    found = members.join(groups, members["class_id"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")
    )
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _long_lists(sets: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, sets)])
    values = np.concatenate([np.empty(0, np.uint64), *sets]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, set size, two checksums that tell equal sets, and the smallest hashes, halved to keep their order as signed numbers."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_slices(batch.column(1), SPACED):
                sets = distinct_shingles(words, size)
                sums = np.array([[s.sum(dtype=np.uint64), np.bitwise_xor.reduce(s * s, initial=0)] for s in sets], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[words.rows],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(sums[:, 0].view(np.int64)),
                        pa.array(sums[:, 1].copy().view(np.int64)),
                        _long_lists([s[:SKETCH_SIZE] >> np.uint64(1) for s in sets]),
                    ],
                    ["doc_id", "n_shingles", "set_sum", "set_xor", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        sketch, "doc_id bigint, n_shingles bigint, set_sum bigint, set_xor bigint, sketch array<bigint>"
    )


def _inverted_lists(typical: DataFrame) -> DataFrame:
    """Sketch values that several classes have: ``value``, ``class_id``, and the ``length`` of the value's list."""
    values = typical.select("class_id", F.explode("sketch").alias("value"))
    return values.join(values.groupBy("value").agg(F.count("*").alias("length")).where("length > 1"), "value")


def _common_texts(lists: DataFrame, typical: DataFrame, least: float) -> DataFrame:
    """Classes with enough ``values`` in long lists to be linked through these alone.

    The higher its ``weight``, the fewer edits of its own a member of a family has.
    """
    in_long = lists.where(F.col("length") > SHORT_LIST).groupBy("class_id")
    values = in_long.agg(F.collect_list("value").alias("values"), F.sum("length").alias("weight"))
    return typical.join(values, "class_id").where(F.size("values") >= F.lit(least) * F.size("sketch"))


def _pairs_of_short_lists(lists: DataFrame) -> DataFrame:
    short = lists.where(F.col("length") <= SHORT_LIST).select("value", F.col("class_id").alias("a"))
    return short.join(short.withColumnRenamed("a", "b"), "value").where("a < b").select("a", "b")


def _pairs_with_typical_members(long: DataFrame) -> DataFrame:
    leaders = (
        long.groupBy("value", F.pmod(F.xxhash64("class_id"), F.lit(TYPICAL_MEMBERS)))
        .agg(F.max_by("class_id", F.struct("weight", -F.col("class_id"))).alias("leader"))
        .groupBy("value")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    # A text meets the same leaders in most of its lists, so they are gathered per text before pairs are formed.
    met = F.array_distinct(F.flatten(F.collect_list("leaders")))
    led = long.join(leaders, "value").groupBy("class_id").agg(met.alias("leaders"))
    pairs = led.select("class_id", F.explode("leaders").alias("leader")).where("class_id <> leader")
    return pairs.select(F.least("class_id", "leader").alias("a"), F.greatest("class_id", "leader").alias("b"))


def _alike(one: str, other: str, least: float) -> Column:
    """Whether the estimate from two sketches does not rule the wanted similarity out."""
    shared = F.array_intersect(one, other)
    # The sample has at least as many values as the longer sketch, so most unlike pairs drop out before anything is sorted.
    enough = F.size(shared) >= F.lit(least) * F.greatest(F.size(one), F.size(other))
    sample = F.slice(F.sort_array(F.array_union(one, other)), 1, SKETCH_SIZE)
    return enough & (F.size(F.array_intersect(shared, sample)) >= F.lit(least) * F.size(sample))


def _estimated(pairs: DataFrame, typical: DataFrame, least: float) -> DataFrame:
    both = pairs.join(typical.toDF("a", "sketch_a"), "a").join(typical.toDF("b", "sketch_b"), "b")
    return both.where(_alike("sketch_a", "sketch_b", least)).select("a", "b")


def _full_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of at least the documents with the given ids."""
    # Texts are far larger than the sets of the few documents in question, so they are filtered where they are read.
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap_of(ids))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            batch = batch.filter(pa.array(in_bitmap(ids, wanted.value)))
            for words in word_slices(batch.column(1), SPACED):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[words.rows], _long_lists(distinct_shingles(words, size))], ["doc_id", "shingles"]
                )

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return texts.mapInArrow(full_sets, "doc_id bigint, shingles array<bigint>")


def _linked(one: str, other: str, similarity_pct: int) -> Column:
    """Whether two full shingle sets are similar enough."""
    # Solved for the shared part, which is costly: Spark would compute it anew wherever the condition names it.
    shared = F.size(F.array_intersect(one, other)).cast("bigint")
    return (100 + similarity_pct) * shared >= F.lit(similarity_pct).cast("bigint") * (F.size(one) + F.size(other))


def _confirmed(pairs: DataFrame, sets: DataFrame, similarity_pct: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return both.where(_linked("set_a", "set_b", similarity_pct)).select("a", "b")


def _shareable(common: DataFrame, sets: DataFrame) -> DataFrame:
    """Set size ``n`` of each common text, and how many of its shingles (``n_met``) another one has too.

    Both are NULL for an id with several texts, about which they say nothing.
    """
    sets = sets.join(common.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
    own = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("class_id"))
        .where("n = 1")
        .groupBy("class_id")
        .agg(F.count("*").alias("n_own"))
    )
    sizes = sets.groupBy(F.col("doc_id").alias("class_id")).agg(
        F.when(F.count("*") == 1, F.max(F.size("shingles"))).alias("n")
    )
    return sizes.join(own, "class_id", "left").select(
        "class_id", "n", (F.col("n") - F.coalesce("n_own", F.lit(0))).alias("n_met")
    )


def _links_between_groups(
    common: DataFrame, sets: DataFrame, groups: DataFrame, similarity_pct: int, least: float
) -> DataFrame:
    """Links between texts that long lists connect, but that are in different groups so far."""
    texts = write_stage(
        common.select("class_id", "sketch", "values")
        .join(_shareable(common, sets), "class_id")
        .join(groups.toDF("class_id", "component"), "class_id", "left")
        .withColumn("component", F.coalesce("component", "class_id"))
        .where(f"n IS NULL OR 100 * n_met >= {similarity_pct} * n")
        .join(sets.withColumnRenamed("doc_id", "class_id"), "class_id"),
        "texts-in-long-lists",
    )
    # Two texts meet in many lists; what the lists connect is a family, in which they meet once.
    met = texts.select("class_id", F.explode("values").alias("value"))
    first = met.groupBy("value").agg(F.min("class_id").alias("first"))
    families = connected_components(met.join(first, "value").select("class_id", "first").toDF("a", "b"))
    members = write_stage(texts.join(families.toDF("class_id", "family"), "class_id"), "families")
    largest = (
        members.groupBy("family", "component")
        .agg(F.count("*").alias("size"))
        .groupBy("family")
        .agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
    )
    # A large family is spread over many tasks: each has some of the texts outside its largest group, and all members.
    outside = members.join(largest, "family").where("component <> largest")
    x = outside.withColumn("share", F.pmod(F.xxhash64("class_id"), F.lit(FAMILY_SHARES)).cast("int")).alias("x")
    met = members.join(outside.select("family").distinct(), "family", "left_semi")
    y = met.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(FAMILY_SHARES - 1)))).alias("y")
    most = F.least("x.n_met", "y.n_met")
    return x.join(
        y,
        (F.col("x.family") == F.col("y.family"))
        & (F.col("x.share") == F.col("y.share"))
        & (F.col("x.component") != F.col("y.component"))
        # Two members outside the largest group meet twice.
        & ((F.col("y.component") == F.col("x.largest")) | (F.col("x.class_id") < F.col("y.class_id")))
        & F.coalesce(100 * most >= similarity_pct * (F.col("x.n") + F.col("y.n") - most), F.lit(True))
        & _alike("x.sketch", "y.sketch", least)
        & _linked("x.shingles", "y.shingles", similarity_pct),
    ).select(F.col("x.class_id").alias("a"), F.col("y.class_id").alias("b"))
