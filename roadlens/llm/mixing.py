"""Mixing sources by temperature.

Raising the token shares of the sources to an exponent below one flattens
them: large sources weigh less than they hold, small ones more. The exponent
is found by bisection, so that the mix reaches a wanted entropy or repeats no
source too often. The weights are then realised in passes over each source.
Every pass is a new random order of blocks of documents, and in the last one
each block stops once its share of the budget is used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadlens.session import write_stage

BLOCK_DOCUMENTS = 10_000
#: Exponents tried at once; each search step narrows the range that much.
SECTIONS = 32
SEARCH_STEPS = 6


def source_weights(docs: DataFrame, max_repeats: float | None = None, entropy: float | None = None) -> DataFrame:
    """``source``, ``n_docs``, ``n_tokens``, ``exponent``, ``weight`` and ``repeats`` per source.

    ``docs`` has ``source`` and ``n_tokens``. The exponent is the one nearest
    to 0 that repeats no source more than ``max_repeats`` times, or the one
    nearest to 1 whose weights have at least ``entropy`` (1 is the entropy of
    equal weights). ``repeats`` says how often each source is passed in the
    smallest mix that leaves no document out: 1 for the largest source.
    Sources without tokens are passed once and have weight 0.
    """
    if (max_repeats is None) == (entropy is None):
        raise ValueError("give either max_repeats or entropy")
    totals = write_stage(docs.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("n_tokens").alias("n_tokens")), "sources")
    filled = totals.where("n_tokens > 0")
    n_sources, largest = filled.agg(F.count("*"), F.max("n_tokens")).first()

    size = F.col("n_tokens") / F.lit(float(largest or 1))  # relative to the largest source

    def section(low: float, high: float) -> tuple[float, float]:
        steps = [low + (high - low) * i / SECTIONS for i in range(SECTIONS + 1)]
        power = F.pow(size, F.col("exponent"))
        measured = (
            filled.withColumn("exponent", F.explode(F.array(*map(F.lit, steps))))
            .groupBy("exponent")
            .agg(F.max(power / size).alias("repeats"), F.sum(power).alias("sum"), F.sum(power * F.ln(power)).alias("log"))
            .withColumn("entropy", (F.ln("sum") - F.col("log") / F.col("sum")) / F.lit(math.log(max(n_sources, 2))))
            .orderBy("exponent")
            .collect()
        )
        if max_repeats is not None:
            good = [r["repeats"] <= max_repeats for r in measured]  # false, then true
            at = good.index(True) if True in good else SECTIONS
            return steps[max(at - 1, 0)], steps[at]
        good = [r["entropy"] >= entropy for r in measured]  # true, then false
        at = good.index(False) if False in good else SECTIONS
        return steps[max(at - 1, 0)], steps[at]

    low, high = 0.0, 1.0
    if n_sources > 1:
        for _ in range(SEARCH_STEPS):
            low, high = section(low, high)
    exponent = high if max_repeats is not None else low
    power = F.when(F.col("n_tokens") > 0, F.pow(size, F.lit(exponent))).otherwise(0.0)
    weight_sum = filled.agg(F.sum(power)).first()[0] or 1.0
    return totals.select(
        "source",
        "n_docs",
        "n_tokens",
        F.lit(exponent).alias("exponent"),
        (power / F.lit(weight_sum)).alias("weight"),
        F.when(F.col("n_tokens") > 0, power / size).otherwise(1.0).alias("repeats"),
    )


def mix_sources(docs: DataFrame, max_repeats: float | None = None, entropy: float | None = None, seed: int = 1) -> DataFrame:
    """The mix: ``doc_id``, ``source``, ``n_tokens``, ``weight``, ``epoch``, ``mix_at``; a row per use of a document.

    Every document is used once at least; sources that weigh more than they
    hold are passed again. Sorting by ``mix_at`` (0 to 1) gives a stream in
    which all sources advance at their weights. Tokens are words between
    ASCII white space. A NULL source is a source of its own, named ''. NULL
    and empty texts have no tokens and are used in whole passes only. Rows
    that repeat a doc_id are used as rows of their own. Other columns are
    ignored.
    """
    counted = write_stage(
        docs.select(
            "doc_id",
            F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
            F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint").alias("n_tokens"),
        ),
        "token-shares",
    )
    weights = source_weights(counted, max_repeats, entropy).select("source", "n_docs", "weight", "repeats")
    blocks = F.ceil(F.col("n_docs") / BLOCK_DOCUMENTS)
    uses = (
        counted.join(weights, "source")
        .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), blocks))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.ceil(F.round("repeats", 9)).cast("int") - 1)))
        .withColumn("key", F.xxhash64("doc_id", "epoch", "n_tokens", F.lit(seed)))
    )
    block = Window.partitionBy("source", "block", "epoch")
    before = F.sum("n_tokens").over(block.orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n_tokens")
    placed = uses.withColumns({"before": before, "total": F.greatest(F.sum("n_tokens").over(block), F.lit(1))})
    # A document enters if more than half of it fits the part of the pass that the budget allows.
    passed = F.col("epoch") + (F.col("before") + F.col("n_tokens") / 2) / F.col("total")
    return placed.where((F.col("epoch") + 1 <= F.round("repeats", 9)) | (passed < F.col("repeats"))).select(
        "doc_id",
        "source",
        "n_tokens",
        "weight",
        "epoch",
        ((F.col("epoch") + F.col("before") / F.col("total")) / F.greatest("repeats", F.lit(1.0))).alias("mix_at"),
    )


def mixed_documents(docs: DataFrame, max_repeats: float | None = None, entropy: float | None = None, seed: int = 1) -> DataFrame:
    """The documents themselves, each as often as the mix uses it, with their own columns only.

    Rows that repeat a doc_id are used together.
    """
    uses = mix_sources(docs, max_repeats, entropy, seed).select(F.col("doc_id").alias("_used"), "epoch").distinct()
    return docs.join(uses, docs["doc_id"].eqNullSafe(uses["_used"])).select(docs["*"])
