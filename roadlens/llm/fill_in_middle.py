"""Rearranging documents so that a model learns to fill in the middle.

A document is cut at two places into a prefix, a middle and a suffix, and the
middle is moved to the end behind marks. Long texts never move as a whole: they
go in pieces of whole units, keyed by document and place in the output. One
shuffle brings the pieces of a document together in output order, where they
stream into a digest or into the new text. Sorted once more by their places in
the original text, which takes no further shuffle, they restore it.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The parts of a text after each mark, numbered as they stand in the original.
PARTS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
#: Parts in output order, by form.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

#: Units of a piece, and characters looked at together.
PIECE_UNITS = 16_384
SLICE_CHARS = 1 << 20

#: Text that a partition of the shuffle holds on average. Larger ones are sorted on disk.
PARTITION_BYTES = 64 << 20

Key = tuple[int, int, int]  # document, part, piece
HEAD = -1  #: the part of the entry that goes before all pieces of a document


def _unit_starts(text: str, at: int) -> np.ndarray:
    """Where units begin among the characters of a slice. A unit is a run of ASCII letters or any other character."""
    begin = max(at - 1, 0)
    chars = np.frombuffer(text[begin : at + SLICE_CHARS].encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((chars | 32) - 97) < 26
    starts = ~letter
    starts[1:] |= ~letter[:-1]
    starts[:1] |= at == 0
    return np.flatnonzero(starts[at - begin :]) + at


class Cuts:
    """Places in a text by the number of units before them."""

    def __init__(self, text: str):
        self.text = text
        self._last = (0, _unit_starts(text, 0))
        self._before = np.cumsum([0, len(self._last[1]), *(len(_unit_starts(text, at)) for at in range(SLICE_CHARS, len(text), SLICE_CHARS))])
        self.units = int(self._before[-1])

    def place(self, unit: int) -> int:
        """The character at which a unit begins, or the length of the text for the one after the last."""
        if unit == self.units:
            return len(self.text)
        nth = int(np.searchsorted(self._before, unit, "right")) - 1
        if nth != self._last[0]:
            self._last = nth, _unit_starts(self.text, nth * SLICE_CHARS)
        return int(self._last[1][unit - self._before[nth]])

    def pieces(self, first: int, until: int) -> Iterator[str]:
        """The text of these units, in pieces of PIECE_UNITS at most."""
        ends = [*range(first, until, PIECE_UNITS), until]
        places = [self.place(unit) for unit in ends]
        return (self.text[a:b] for a, b in zip(places, places[1:]))


def _cut(row: int, doc_id, text: str, seed: int, rearranged_pct: int, suffix_first_pct: int) -> Iterator[tuple[Key, object]]:
    """The head of a document and its pieces, marks included, in output order."""
    cuts = Cuts(text)
    n = cuts.units
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or any(mark in text for mark in PARTS) or chosen % 100 >= rearranged_pct:
        yield (row, HEAD, 0), (doc_id, n, "plain", None, None)
        yield from (((row, 0, i), piece) for i, piece in enumerate(cuts.pieces(0, n)))
        return
    first, second = sorted((one % (n + 1), other % (n + 1)))
    ends = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, n)}
    form = "spm" if order % 100 < suffix_first_pct else "psm"
    start, stop = cuts.place(first), cuts.place(second)
    yield (row, HEAD, 0), (doc_id, n, form, start, stop - start)
    at = 0
    for mark in FORMS[form]:
        for piece in (mark, *cuts.pieces(*ends[mark])):
            yield (row, 0, at), piece
            at += 1


def _document(key: Key) -> int:
    """Deals out pieces by document. Both sorts use this function, so the second one finds them in place."""
    return key[0]


def _sorted_pieces(docs: DataFrame, seed: int, rearranged_pct: int, suffix_first_pct: int) -> RDD:
    """Heads and pieces of all documents, each document in output order."""
    texts = docs.select(
        F.monotonically_increasing_id(), F.col("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit(""))
    ).rdd
    pieces = texts.flatMap(lambda row: _cut(*row, seed, rearranged_pct, suffix_first_pct))
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    partitions = max(texts.getNumPartitions(), math.ceil(size / PARTITION_BYTES))
    return pieces.repartitionAndSortWithinPartitions(partitions, _document)


def _by_document(pieces: Iterable[tuple[Key, object]]) -> Iterator[tuple[int, object, Iterator[str]]]:
    """Each document's row number, its head and the stream of its pieces."""
    for row, entries in groupby(pieces, lambda entry: entry[0][0]):
        yield row, next(entries)[1], (piece for _, piece in entries)


def _digested(pieces: Iterable[tuple[Key, object]]) -> Iterator[tuple[Key, object]]:
    """Digests of the outputs, and the pieces keyed by where the marks say that they stood."""
    for row, (doc_id, n, form, *sizes), texts in _by_document(pieces):
        sha, part = hashlib.sha256(), 0
        for at, text in enumerate(texts):
            sha.update(text.encode())
            if form != "plain" and text in PARTS:
                part = PARTS[text]
            else:
                yield (row, part, at), text
        yield (row, HEAD, 0), (doc_id, n, form, *sizes, sha.hexdigest())


def _restored(pieces: Iterable[tuple[Key, object]]) -> Iterator[tuple]:
    for _, head, texts in _by_document(pieces):
        sha = hashlib.sha256()
        for text in texts:
            sha.update(text.encode())
        yield *head, sha.hexdigest()


def _columns(docs: DataFrame) -> str:
    kind = docs.schema["doc_id"].dataType.simpleString()
    return f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint"


def rearrange_documents(docs: DataFrame, seed: int = 1, rearranged_pct: int = 90, suffix_first_pct: int = 20) -> DataFrame:
    """One row per document: ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars``, ``text``.

    ``n`` counts the units of the text, runs of ASCII letters and single other
    characters, and the cuts lie between units. Where they lie, and the form,
    depend on the seed and doc_id alone. ``text`` is
    ``<P>prefix<S>suffix<M>middle`` in the form ``psm``,
    ``<S>suffix<P>prefix<M>middle`` in ``spm``, and the text itself in
    ``plain``: for all but ``rearranged_pct`` percent of the documents, and
    for empty texts and texts that hold a mark, whose sizes are NULL. A NULL
    text is an empty one. Rows that repeat a doc_id are rearranged each by
    itself; those without one are cut as if it were an empty text. Other
    columns are ignored.
    """
    pieces = _sorted_pieces(docs, seed, rearranged_pct, suffix_first_pct)
    texts = pieces.mapPartitions(lambda entries: ((*head, "".join(parts)) for _, head, parts in _by_document(entries)))
    return docs.sparkSession.createDataFrame(texts, f"{_columns(docs)}, text string", verifySchema=False)


def round_trip_digests(docs: DataFrame, seed: int = 1, rearranged_pct: int = 90, suffix_first_pct: int = 20) -> DataFrame:
    """The columns of ``rearrange_documents`` with SHA-256 digests for ``text``.

    ``output_sha256`` is that of the rearranged text, ``restored_sha256`` that
    of the text put together again from it by its marks.
    """
    pieces = _sorted_pieces(docs, seed, rearranged_pct, suffix_first_pct)
    digested = pieces.mapPartitions(_digested, preservesPartitioning=True)
    original = digested.repartitionAndSortWithinPartitions(pieces.getNumPartitions(), _document)
    columns = f"{_columns(docs)}, output_sha256 string, restored_sha256 string"
    return docs.sparkSession.createDataFrame(original.mapPartitions(_restored), columns, verifySchema=False)
