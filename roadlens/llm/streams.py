"""Rows of sorted partitions as plain Python streams, for work that goes through a group once in order."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

#: Rows of the Arrow batches that streams are packed into.
BATCH_ROWS = 1024


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches one by one, so that a group may go on over many batches."""
    for batch in batches:
        for at in range(0, len(batch), BATCH_ROWS):
            yield from zip(*(column.slice(at, BATCH_ROWS).to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches of a stream of rows."""
    rows = iter(rows)
    while part := list(islice(rows, BATCH_ROWS)):
        columns = [pa.array(column, field.type) for column, field in zip(zip(*part), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
