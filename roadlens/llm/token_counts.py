"""Token counts of a byte-pair vocabulary with word ends, without making any tokens.

A word starts as one symbol per byte. The adjacent pair of the lowest rank is
merged until no pair has a rank, so the count is the number of bytes less the
number of merges. The candidates wait in a heap; the symbols form a linked
list, so a merge only touches its two neighbours.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadlens.llm.memo import Memo

#: Where the vocabulary splits a normalised text.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


_recent = Memo(lambda c: unicodedata.ucd_3_2_0.category(c) == "Cn")


def has_recent_characters(text: str) -> bool:
    """Whether a text has characters that Unicode gained after version 3.2.

    Libraries built on different versions may not agree on whether such a
    character is a letter, so texts that have one go through the vocabulary's
    own library as a whole.
    """
    return not text.isascii() and any(map(_recent.__getitem__, set(text)))


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the characters from code point 256 on, in order.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merges_needed(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """How many merges it takes until no adjacent pair of symbols has a rank; equal ranks go from left to right."""
    n = len(symbols)
    symbols = list(symbols)
    before, after = list(range(-1, n - 1)), list(range(1, n + 1))
    heap = [(ranks[p], i, *p) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        _, i, left, right = heapq.heappop(heap)
        j = after[i]
        if symbols[i] != left or j == n or symbols[j] != right:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = left + right, ""
        merges += 1
        k = after[i] = after[j]
        if k < n:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, *pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], h, *pair))
    return merges


class TokenCounter:
    """Counts the tokens of texts under a vocabulary file of the tokenizers library."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"])
        ranks = {pair: rank for rank, pair in enumerate(pairs)}
        letters, end = byte_letters(), model["end_of_word_suffix"] or ""

        library = Tokenizer.from_str(vocabulary_json)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        split_special = regex.compile("|".join(map(regex.escape, special))).split if special else lambda text: [text]

        def count_word(word: str) -> int:
            symbols = [letters[b] for b in word.encode()]
            symbols[-1] += end
            return len(symbols) - merges_needed(symbols, ranks)

        def count(chunk: str) -> int:
            if has_recent_characters(chunk):
                return len(library.encode(chunk, add_special_tokens=False).ids)
            parts = split_special(chunk)
            # A capital sigma is lower-cased by itself here, whatever follows it.
            plain = (unicodedata.normalize("NFC", p).replace("\u03a3", "\u03c3").lower() for p in parts)
            return len(parts) - 1 + sum(count_word(w) for p in plain for w in WORDS.findall(p))

        self._counts = Memo(count)

    def __call__(self, text: str) -> int:
        """Tokens of a whole text. Strings of special tokens inside it count as one token each.

        No token spans a space, so what stands between spaces is counted once
        wherever it recurs.
        """
        return sum(map(self._counts.__getitem__, text.split(" ")))


@lru_cache(maxsize=1)
def _counter(vocabulary_json: str) -> TokenCounter:
    """The counter of this worker process, which later tasks find with all it has counted."""
    return TokenCounter(vocabulary_json)


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``vocabulary_path`` is a tokenizers JSON file on the machine that starts
    the job; its text travels with the tasks. NULL texts count as empty ones.
    Each row is counted by itself, whatever its id. Other columns are ignored.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            totals = [counter(t.as_py()) for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(totals, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return (
        docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), text.alias("text"))
        .mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, n_tokens bigint")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )
