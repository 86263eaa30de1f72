"""From raw documents to token files for training, in five stages.

Each stage takes the documents that the stage before it kept and returns the
ones it keeps, with the same columns; the last one returns an index of the
token files it wrote. ``run`` writes every stage's result under the session's
checkpoint folder and reads it back, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import benchmark_overlap, language, mixing, near_duplicates, queries, token_files
from roadlens.llm.batches import small_batches
from roadlens.session import new_work_dir, write_stage

#: Languages are accepted from this score on; a text unlike every learned language stays below it.
LEAST_LANGUAGE_SCORE = 0.2
MAX_REPEATS = 2.0


def _without(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], rejected: Column) -> DataFrame:
    """The rows of ``docs`` that an operator does not reject.

    Rows are numbered, and the operator sees the number as doc_id. So each row
    has a verdict of its own, also where ids are NULL or repeated. ``docs`` is
    read from written files: the numbers depend on these alone, so they are the
    same whenever the files are read.
    """
    row = max(docs.columns, key=len) + "_row"
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    with small_batches(docs.sparkSession):
        verdicts = judge(numbered.drop("doc_id").withColumnRenamed(row, "doc_id"))
        out = write_stage(verdicts.where(rejected).select(F.col("doc_id").alias(row)), "rejected")
    return numbered.join(out, row, "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and texts in none of the languages that the documents are labelled with.

    NULL and empty texts go. Equal texts share their fate. Without labelled
    documents no language is known, and nothing stays.
    """
    judge = lambda rows: language.identify_languages(rows, F.lit(True))
    return _without(docs, judge, (F.col("lang_pred") == language.UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the first one in the table.

    Rows that repeat a doc_id with the same text are copies like any other.
    Texts without words, NULL ones included, are nobody's duplicates and stay.
    """
    return _without(docs, near_duplicates.near_duplicates, ~F.col("kept"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents with a twentieth of their words or more inside benchmark windows.

    Texts without words stay, and everything does if there is no benchmark text.
    """
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return _without(docs, lambda rows: benchmark_overlap.find_benchmark_text(rows, items), benchmark_overlap.contaminated())


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Raise small sources by using their documents up to twice; no document is left out.

    Documents without a source form one. Texts without words are used once.
    """
    return mixing.mixed_documents(docs, max_repeats=MAX_REPEATS)


def tokens_on_disk(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them and the checksum of its ids.

    The files are in the order of doc_id, NULLs first, so that a document is
    found by its id; both uses of a repeated document lie side by side. NULL
    and empty texts have the end mark only.
    """
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, queries.vocabulary("byte_bpe_50k.json"), path)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("mix", mixed_sources),
    ("token files", tokens_on_disk),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table of a folder."""
    docs = queries.read_documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
