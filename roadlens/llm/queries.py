"""The corpus operators over a folder of tables, one function per result.

The folder holds ``documents.parquet``, ``benchmark.parquet`` for the benchmark
overlap, and ``labels.parquet`` for the quality votes. Vocabulary files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (
    benchmark_overlap,
    fill_in_middle,
    language,
    language_model,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    quality_votes,
    sharding,
    token_counts,
    token_files,
)
from roadlens.session import new_work_dir, write_stage

_log = logging.getLogger(__name__)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(n: int = 5) -> Column:
    """A number from 0 to n - 1 that depends on doc_id alone, for holding documents out."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the words inside benchmark windows, a digest of the items met, and the verdict."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = benchmark_overlap.find_benchmark_text(read_documents(spark, tables_dir), items)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        benchmark_overlap.contaminated().alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near-duplicates, and whether it is the one that stays."""
    return near_duplicates.near_duplicates(read_documents(spark, tables_dir))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens per document under the lower-casing vocabulary with word ends."""
    return token_counts.count_tokens(read_documents(spark, tables_dir), vocabulary("word_bpe_49k.json"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back, and return each document's place and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_documents(spark, tables_dir), vocabulary("byte_bpe_50k.json"), path)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language per document, learned from four fifths of the labelled ones."""
    docs = read_documents(spark, tables_dir)
    held_out = F.coalesce(fold() == 0, F.lit(True))
    found = language.identify_languages(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def uniform_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents in 24 shards of equal row counts, and return each one's place and the checksum of its text.

    Sizes and checksums are taken from the written shards, so they tell what arrived there.
    """
    docs = read_documents(spark, tables_dir)
    shards = write_stage(sharding.shard_documents(docs, shards=24), "shards", compression="zstd")
    text = F.coalesce("text", F.lit(""))
    return shards.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def temperature_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uses of each document in a mix that passes no source more than twice."""
    return mixing.mix_sources(read_documents(spark, tables_dir), max_repeats=2.0)


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All texts with personal numbers and dates replaced, and how many of each kind.

    The key comes from the session setting ``roadlens.pseudonym.key``. Without
    it a public one is used, with a warning: then anybody can undo the
    pseudonyms, so such a result is for trials only.
    """
    key = spark.conf.get("roadlens.pseudonym.key", None)
    if not key:
        _log.warning("roadlens.pseudonym.key is not set; pseudonyms made with the public key can be undone by anybody")
    return pseudonyms.pseudonymise(read_documents(spark, tables_dir), key or "public").select("doc_id", "text", "replaced")


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict per document."""
    ledger = quality.quality_ledger(read_documents(spark, tables_dir))
    return ledger.withColumns({"base_failed": ~quality.kept_by("base"), "kept": quality.kept_by("v2")})


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is, by word counts and by a network, learned from four fifths of the documents."""
    held_out = F.coalesce(fold() == 1, F.lit(True))
    found = language_model.score_documents(read_documents(spark, tables_dir), ~held_out)
    return found.withColumn("held_out", held_out)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is to be of good quality, learned from four fifths of the labelled documents."""
    docs, labels = read_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.coalesce(fold() == 0, F.lit(True))
    scored = quality_votes.score_quality(docs, labels, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is rearranged for filling in its middle, with digests of the new and the restored text."""
    return fill_in_middle.round_trip_digests(read_documents(spark, tables_dir))
