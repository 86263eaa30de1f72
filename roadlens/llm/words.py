"""Words and word shingles of Arrow text columns as numpy arrays of 64-bit hashes.

Tasks that compare texts word by word read them straight from the UTF-8 bytes
of an Arrow batch, so no Python string is made per word. Words are runs of
bytes that a 256-entry table keeps; every byte of a non-ASCII character
belongs to a word, and A-Z is lower-cased on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text turned into arrays at once; a longer single text makes a slice of its own.
SLICE_BYTES = 2 << 20
#: Bytes or words for which there are 64-bit numbers on the way to hashes, however long the text is.
BLOCK = 1 << 18

_PRIME = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64)


def _table(separators: set[int]) -> np.ndarray:
    """For each byte its lower-case form, or 0 where words are separated."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[sorted(separators)] = 0
    return table


#: Words are everything between the six ASCII white-space characters. Byte 0 is kept as 255, which UTF-8 never uses.
SPACED = _table({32, *range(9, 14)})
SPACED[0] = 255
#: Words are runs of ASCII letters and digits and of non-ASCII characters.
ALPHANUMERIC = _table({*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)})


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_of(base: int) -> np.ndarray:
    """base**0 .. base**BLOCK modulo 2**64."""
    steps = np.full(BLOCK + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_INVERSE = pow(_PRIME, -1, 2**64)
_UP, _DOWN = _powers_of(_PRIME), _powers_of(_INVERSE)


@dataclass
class Words:
    """The words of a run of texts: flat arrays, and where each text's words begin."""

    data: np.ndarray  #: lower-cased bytes of all texts
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    first: np.ndarray  #: for text i its words are first[i] up to first[i + 1]
    rows: slice  #: which rows of the batch these texts are

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, word: int = 0, until: int | None = None) -> np.ndarray:
        """One 64-bit hash for each word from ``word`` on, the same for equal words anywhere.

        Words are differences of one running sum over the bytes, which is
        carried from block to block, so a word may be longer than a block.
        """
        starts, ends = self.starts[word:until], self.ends[word:until]
        opened, closed, shift = (np.zeros(len(starts), np.uint64) for _ in range(3))
        begin, stop = (int(starts[0]), int(ends[-1])) if len(starts) else (0, 0)
        before = np.uint64(0)
        for at in range(begin, stop, BLOCK):
            part = self.data[at : min(at + BLOCK, stop)]
            total = np.zeros(len(part) + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[part] * _UP[: len(part)], out=total[1:])
            total *= np.uint64(pow(_PRIME, at - begin, 2**64))
            total += before
            before = total[-1]
            a, b = np.searchsorted(starts, (at, at + len(part)))
            opened[a:b] = total[starts[a:b] - at]
            shift[a:b] = _DOWN[starts[a:b] - at] * np.uint64(pow(_INVERSE, at - begin, 2**64))
            a, b = np.searchsorted(ends, (at, at + len(part)), "right")
            closed[a:b] = total[ends[a:b] - at]
        return mix((closed - opened) * shift)

    def text(self, word: int, until: int) -> str:
        """Words word .. until - 1, joined by one space."""
        return b" ".join(
            self.data[a:b].tobytes() for a, b in zip(self.starts[word:until], self.ends[word:until])
        ).decode("utf-8", "replace")


#: Fewest and most bits of a bitmap sent to all tasks: 128 KB to 32 MB.
BITMAP_BITS = (1 << 20, 1 << 28)


#: Row numbers differ in their lowest bits inside a partition and in the highest ones between partitions; this mixes both.
_FOLD = 0x9E3779B1


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """A bit for each value of a bigint column; what reaches the driver is bounded by BITMAP_BITS.

    There are at least 64 bits for each value, as long as the bound allows.
    """
    keys = keys.toDF("key").where("key IS NOT NULL").select(F.expr(f"key ^ (shiftrightunsigned(key, 33) * {_FOLD}L)").alias("key"))
    least, most = BITMAP_BITS
    bits = min(max(1 << (64 * keys.count()).bit_length(), least), most)
    cells = (
        keys.groupBy(F.expr(f"cast(shiftrightunsigned(key, 6) & {bits // 64 - 1} as int)").alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(bits // 64, np.int64)
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(keys: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit keys may be among those of the bitmap; the others surely are not."""
    keys = keys ^ ((keys >> np.uint64(33)) * np.uint64(_FOLD))
    cells = (keys >> np.uint64(6)) & np.uint64(len(bitmap) - 1)
    return (bitmap[cells] >> (keys & np.uint64(63))) & np.uint64(1) == 1


def shingles(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words that lie inside one text, and the word each run begins with."""
    found, places = [np.empty(0, np.uint64)], [np.empty(0, np.int32)]
    for start in range(0, len(hashes) - size + 1, BLOCK):
        n = min(BLOCK, len(hashes) - size + 1 - start)
        rolled = hashes[start : start + n].copy()
        for k in range(1, size):
            rolled *= np.uint64(_PRIME)
            rolled += hashes[start + k : start + k + n]
        words = np.arange(start, start + n)
        at = np.flatnonzero(first[np.searchsorted(first, words, "right")] - words >= size)
        found.append(mix(rolled[at] + np.uint64(size)))
        places.append((at + start).astype(np.int32))
    return np.concatenate(found), np.concatenate(places)


def _edges(low: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word, and the byte after it; ``inner`` has the places where texts begin and end."""
    kept = np.zeros(len(low) + 2, dtype=bool)
    np.not_equal(low, 0, out=kept[1:-1])
    joined = inner[kept[inner] & kept[inner + 1]]  # a word ends one text and another begins the next
    turns = np.flatnonzero(kept[1:] != kept[:-1]).astype(np.int32)
    if len(joined):
        turns = np.sort(np.concatenate([turns, joined, joined]).astype(np.int32))
    return turns[::2].copy(), turns[1::2].copy()


def word_slices(texts: pa.Array, table: np.ndarray, slice_bytes: int = SLICE_BYTES) -> Iterator[Words]:
    """Words of a text column, a few MB of text at a time; a null has none."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        until = max(row + 1, int(np.searchsorted(offsets, offsets[row] + slice_bytes, "right")) - 1)
        until = min(until, len(texts))
        low = table[data[offsets[row] : offsets[until]]]
        inner = offsets[row : until + 1] - offsets[row]
        starts, ends = _edges(low, inner)
        yield Words(low, starts, ends, np.searchsorted(starts, inner), slice(row, until))
        row = until


def _distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for the few hundred of a text, sorting is cheaper than the hash table of np.unique."""
    values = np.sort(values)
    return values[np.diff(values, prepend=~values[:1]) != 0]


def distinct_shingles(words: Words, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its `size`-word shingles.

    A text of fewer words is one shingle, its whole word sequence; a text
    without words has none.
    """
    hashes, counts = words.hashes(), words.counts
    found, at = shingles(hashes, words.first, size)
    bounds = np.searchsorted(at, words.first)
    sets = [_distinct(found[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        sets[i] = shingles(hashes[words.first[i] : words.first[i + 1]], np.array([0, counts[i]]), int(counts[i]))[0]
    return sets
