"""How much text an executor hands to its Python workers at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

BATCH_BYTES = 4 << 20
_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run inside this block pass rows to Python in batches of a few MB.

    Spark counts rows by default, so a batch grows with the length of texts.
    Its buffers lie outside the executor's heap, once for each task, and
    the worker holds them a second time. A row is never split: one longer than
    a batch is a batch of its own. A limit that the session has already set
    stays as it is.
    """
    if spark.conf.get(_LIMIT, None) is not None:
        yield
        return
    spark.conf.set(_LIMIT, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(_LIMIT)
