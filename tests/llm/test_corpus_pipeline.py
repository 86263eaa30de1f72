"""All stages of the corpus pipeline over made-up documents with odd rows."""

import os
import random

import pyarrow as pa
import pytest

import corpus_pipeline
from roadlens.llm.batches import small_batches
from roadlens.session import write_stage

needs_vocabulary = pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR names no folder of vocabularies")


def prose(rng, n):
    return " ".join("".join(rng.choice(["ka", "to", "mi", "ru"]) for _ in range(rng.randrange(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents with copies, benchmark text, ids that are NULL or repeated, and a column with a clashing name."""
    rng = random.Random(11)
    folder = str(tmp_path_factory.mktemp("tables"))
    texts = [prose(rng, rng.randrange(20, 80)) for _ in range(40)]
    item = prose(rng, 30)
    rows = [(i, t, "xx", ["big", "big", "big", "small", None][i % 5], i) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "xx", "big", 0), (None, texts[1], None, "big", 0), (2, texts[2], "xx", "big", 0)]  # copies
    rows += [(3, prose(rng, 40), "xx", "big", 0), (None, prose(rng, 40), "xx", None, 0)]  # other texts under odd ids
    rows += [(200, f"{prose(rng, 9)} {item}", "xx", "big", 0), (201, None, "xx", "big", 0), (202, "12 !", None, "big", 0), (203, "", "xx", None, 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _row long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@needs_vocabulary
def test_every_stage_does_its_work(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, texts = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_stage(stage(spark, docs, tables), "tested")
        if name != "token files":
            assert docs.columns == columns
            texts[name] = sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in docs.collect())
    given = {r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    language, unique, clean, mixed = texts.values()
    assert {t for *_, t in language} == given - {None, "", "12 !"} and len(language) == 46
    assert sorted(t for *_, t in unique) == sorted({t for *_, t in language})
    assert set(unique) - set(clean) == {r for r in unique if r[1] == 200} and len(clean) == len(unique) - 1
    assert set(mixed) == set(clean) and len(mixed) > len(clean)
    assert docs.count() == len(mixed)


@needs_vocabulary
def test_no_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = write_stage(stage(spark, docs, tables), "tested")
        assert docs.count() == 0


def test_texts_reach_python_in_small_batches(spark):
    rows = spark.range(6, numPartitions=1).selectExpr("id", "repeat('word ', 400000) AS text")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)], pa.int64())], ["n"])

    with small_batches(spark):
        found = [r["n"] for r in rows.mapInArrow(sizes, "n bigint").collect()]
    assert sum(found) == 6 and max(found) <= 3
    assert [r["n"] for r in rows.mapInArrow(sizes, "n bigint").collect()] == [6]
