"""Token ids of a corpus as ORC files in document order.

ORC stores the ids as run-length encoded integers in stripes that tasks read
in parallel. Row indexes and Bloom filters on ``doc_id`` let a reader that
wants some documents skip the stripes and row groups without them.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from roadlens.llm.batches import small_batches
from roadlens.llm.memo import Memo
from roadlens.llm.token_counts import byte_letters, has_recent_characters

#: How byte-level vocabularies split a text before they merge bytes.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TEXT_BYTES = 4 << 20
#: Pieces and chunks that a worker remembers as Python objects. Each takes some 200 bytes, in every worker of an executor.
MOST_PIECES, MOST_CHUNKS = 50_000, 50_000
#: Memory for the pieces that a worker remembers in columns, where each takes some 40 bytes.
KNOWN_BYTES = 12 << 20
#: Words or pieces of a batch that are Python objects at the same time.
AT_ONCE = 10_000

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
}


class KnownPieces:
    """The ids of pieces as two Arrow columns, for many pieces at a time.

    Once the columns take ``KNOWN_BYTES``, only the pieces of the latest call are kept.
    """

    def __init__(self, encode_piece: Callable[[str], bytes]):
        self._encode_piece = encode_piece
        self._pieces, self._ids = pa.array([], pa.large_string()), pa.array([], pa.large_binary())

    def ids_of(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        found = pieces.dictionary_encode()
        places = pc.index_in(found.dictionary, value_set=self._pieces).fill_null(-1).to_numpy().copy()
        unknown = places < 0
        new = found.dictionary.filter(pa.array(unknown))
        places[unknown] = np.arange(len(self._pieces), len(self._pieces) + len(new))
        slices = (new[at : at + AT_ONCE].to_pylist() for at in range(0, len(new), AT_ONCE))
        ids = [pa.array(list(map(self._encode_piece, some)), pa.large_binary()) for some in slices]
        self._pieces, self._ids = pa.concat_arrays([self._pieces, new]), pa.concat_arrays([self._ids, *ids])
        encoded = self._ids.take(pa.array(places[found.indices.to_numpy()]))
        if self._pieces.nbytes + self._ids.nbytes > KNOWN_BYTES:
            self._pieces, self._ids = found.dictionary, self._ids.take(pa.array(places))
        return encoded


class Encoder:
    """Token ids of texts as bytes, four per id.

    Tokens may begin with a space but never go on after one, so a text is cut
    at its spaces and each distinct chunk is encoded once. ``encode_all`` does
    so for many texts together and takes about half the time.
    """

    def __init__(self, vocabulary_json: str):
        library = Tokenizer.from_str(vocabulary_json)
        special = [t.content for t in library.get_added_tokens_decoder().values()]
        letters = dict(enumerate(byte_letters()))
        tokenize = library.model.tokenize

        def encode_piece(piece: str) -> bytes:
            tokens = tokenize(piece.encode().decode("latin-1").translate(letters))
            return array("I", [t.id for t in tokens]).tobytes()

        pieces = Memo(encode_piece, MOST_PIECES)

        def needs_library(text: str) -> bool:
            return any(s in text for s in special) or has_recent_characters(text)

        def encode(text: str) -> bytes:
            if needs_library(text):
                ids = library.encode(text, add_special_tokens=False).ids
                return array("I", ids).tobytes()
            return b"".join(map(pieces.__getitem__, PIECES.findall(text)))

        def encode_after_space(chunk: str) -> bytes | None:
            """None where the space is part of a longer run of white space, which is a token of its own."""
            return None if not chunk or chunk[0].isspace() else encode(" " + chunk)

        self._encode, self._after_space = encode, Memo(encode_after_space, MOST_CHUNKS)
        self._known, self._needs_library = KnownPieces(encode_piece), needs_library

    def __call__(self, text: str) -> bytes:
        start, *chunks = text.split(" ")
        encoded = list(map(self._after_space.__getitem__, chunks))
        return self._encode(text) if None in encoded else self._encode(start) + b"".join(encoded)

    def encode_all(self, texts: pa.StringArray) -> Iterator[bytes]:
        """The ids of each text, in order; none may be NULL."""
        chunks = pc.split_pattern(texts, " ")
        first = np.concatenate([[0], np.cumsum(pc.list_value_length(chunks).to_numpy())])
        found = chunks.flatten().dictionary_encode()
        pieces, odd = [pa.array([], pa.large_string())], []
        for at in range(0, len(found.dictionary), AT_ONCE):
            words = found.dictionary[at : at + AT_ONCE].to_pylist()
            # Chunks after a run of white space, and those only the library can encode, leave their texts to __call__.
            alone = [i for i, word in enumerate(words) if not word or word[0].isspace()]
            if self._needs_library(" ".join(words)):
                alone += [i for i, word in enumerate(words) if self._needs_library(word)]
            for i in alone:
                words[i] = "-"
            odd += [at + i for i in alone]
            pieces.append(pa.array(PIECES.findall(" " + " ".join(words)), pa.large_string()))
        odd_texts = set()
        if odd:
            places = np.flatnonzero(np.isin(found.indices.to_numpy(), odd))
            odd_texts.update((np.searchsorted(first, places, "right") - 1).tolist())

        # A space stands only where a chunk begins, so the pieces that start with one tell the chunks apart.
        pieces = pa.concat_arrays(pieces)
        _, ends, data = self._known.ids_of(pieces).buffers()
        ends = np.frombuffer(ends, np.int64)[np.append(np.flatnonzero(pc.starts_with(pieces, " ")), len(pieces))]
        encoded = pa.Array.from_buffers(pa.large_binary(), len(found.dictionary), [None, pa.py_buffer(ends), data])
        _, ends, data = encoded.take(found.indices).buffers()
        ends, data = np.frombuffer(ends, np.int64), memoryview(data)
        for i, text in enumerate(texts):
            if i in odd_texts:
                yield self(text.as_py())
            else:
                start = self._encode(text.as_py().partition(" ")[0])
                yield start + data[ends[first[i] + 1] : ends[first[i + 1]]]


@lru_cache(maxsize=1)
def _encoder(vocabulary_json: str) -> Encoder:
    """The encoder of this worker process, which later tasks find with all it has encoded."""
    return Encoder(vocabulary_json)


def write_token_files(docs: DataFrame, vocabulary_path: str, path: str, end_id: int = 0) -> None:
    """Encode every text, append ``end_id`` and write the ids to a new folder in rising doc_id order.

    A row has ``doc_id``, ``n_tokens``, ``ids``, and its place: ``part``, the
    number of its range of ids, and ``start_in_part``, the ids before it
    there. NULL texts are empty ones; NULL ids come first; rows that repeat an
    id lie side by side, ordered by their texts. Other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            encoded, size, first = [], 0, 0
            for row, ids in enumerate(encoder.encode_all(batch.column(1)), 1):
                encoded.append(ids + end_id.to_bytes(4, "little"))
                size += len(encoded[-1])
                if size >= TEXT_BYTES or row == len(batch):
                    counts = np.array([len(e) // 4 for e in encoded])
                    ends = np.cumsum([0, *counts])
                    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column(0)[first:row],
                            pa.array(np.full(len(counts), part), pa.int32()),
                            pa.array(start + ends[:-1], pa.int64()),
                            pa.array(counts, pa.int64()),
                            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                        ],
                        ["doc_id", "part", "start_in_part", "n_tokens", "ids"],
                    )
                    start += int(ends[-1])
                    encoded, size, first = [], 0, row

    kind = docs.schema["doc_id"].dataType.simpleString()
    encoded = (
        docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, f"doc_id {kind}, part int, start_in_part bigint, n_tokens bigint, ids array<int>")
    )
    with small_batches(docs.sparkSession):
        encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    A filter on ``doc_id`` reaches the files' indexes and Bloom filters.
    """
    rows = spark.read.orc(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return rows.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            ends = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(
        checksum, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint"
    )
