"""Word and shingle hashes of whole Arrow text columns, computed on their UTF-8 bytes.

Texts are cut into words where an ASCII separator byte stands, so the bytes of a non-ASCII
letter always stay together. Every word becomes a 64-bit hash; two different words share one
with a chance of about 2**-60. Everything runs on numpy arrays that cover many texts at once,
and callers pass bounded slices (`slices`), so memory does not grow with a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEP_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_PLACES = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def byte_table(separators: str) -> np.ndarray:
    """Value of each byte within a word, 0 for separators; A-Z count as a-z."""
    table = _BYTE_VALUES.copy()
    table[65:91] = table[97:123]
    table[np.frombuffer(separators.encode("ascii"), np.uint8)] = 0
    return table


#: Words are runs of anything but ASCII white space.
BLANKS = byte_table(" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
MARKS = byte_table("".join(map(chr, [*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)])))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts hold about `most` bytes; one longer text stands alone."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes, dtype=np.int64) - sizes) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache
def _usual_powers(base: np.uint64) -> np.ndarray:
    return _powers(base, 2 * SLICE_BYTES)


def _weights(base: np.uint64, n: int) -> np.ndarray:
    """The first n powers; those of a usual slice are computed once."""
    return _usual_powers(base)[:n] if n <= 2 * SLICE_BYTES else _powers(base, n)


def _scan(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word, the bounds of the texts, and all bytes."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    none = np.zeros(0, np.int64)
    if len(texts) == 0:
        return none.astype(np.uint64), none, np.zeros(1, np.int64), none.astype(np.uint8)
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if bounds[-1] == bounds[0]:
        return none.astype(np.uint64), none, np.zeros(len(bounds), np.int64), none.astype(np.uint8)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    value = table[data]
    inside = value != 0
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    start = np.flatnonzero(begins)
    if not len(start):
        return none.astype(np.uint64), none, bounds, data
    value *= _weights(_STEP, len(data))
    return mix(np.add.reduceat(value, start) * _weights(_STEP_INVERSE, len(data))[start]), start, bounds, data


def words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and n + 1 offsets: text i has the words from offset i to offset i + 1.

    Null texts have no words.
    """
    hashes, start, bounds, _ = _scan(texts, table)
    return hashes, np.searchsorted(start, bounds)


def lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Every line that holds a word: text (its number), line, place (among the text's lines with words), id, n_words.

    Lines have the same id if they have the same words.
    """
    hashes, start, bounds, data = _scan(texts, BLANKS)
    breaks = np.flatnonzero(data == 10)
    row, text = np.searchsorted(breaks, start), np.searchsorted(bounds, start, "right") - 1
    first = np.flatnonzero(np.diff(row, prepend=-1) + np.diff(text, prepend=-1)) if len(start) else start
    n_words, text = np.diff(first, append=len(start)), text[first]
    total = np.add.reduceat(hashes * _weights(_STEP, len(hashes)), first) if len(first) else hashes
    return {"text": text, "line": row[first] - np.searchsorted(breaks, bounds[text]),
            "place": np.arange(len(first)) - np.searchsorted(text, text),
            "id": mix(total * _weights(_STEP_INVERSE, len(hashes))[first] + n_words.astype(np.uint64)).view(np.int64),
            "n_words": n_words}


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of the `width` words from each word on; the last width - 1 windows do not exist."""
    n = max(0, len(hashes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out += hashes[k:k + n] * _PLACES[k]
    return mix(out)


def shingle_sets(hashes: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct `width`-word shingles of each text; a shorter text is one shingle, an empty one has none."""
    runs = windows(hashes, width)
    sets = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(runs[a:b - width + 1]))
        else:
            sets.append(windows(hashes[a:b], b - a) + np.uint64(b - a) if b > a else np.zeros(0, np.uint64))
    return sets
