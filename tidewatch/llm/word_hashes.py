"""64-bit hashes of all words of a batch of texts, computed with NumPy.

A word is a maximal run of characters other than space and the control
characters tab to carriage return. A-Z count as a-z. Each byte is multiplied by
a random odd number for its place in the word, so that two different words
share a hash with a chance of about 2**-57.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[ord("A") + 0: ord("Z") + 1] = _LOWER[ord("a"): ord("z") + 1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, start: int = 0) -> np.ndarray:
    """Pseudo-random 64-bit numbers ``start`` to ``start + n`` of one fixed series."""
    return mixed(np.arange(start + 1, start + n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string array into runs of rows of about ``SLICE_BYTES``.

    Yields (first row, end row, bytes, bounds): text ``k`` of the run is
    ``bytes[bounds[k]:bounds[k + 1]]``. The array must hold no nulls.
    """
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        end = min(end, len(texts))
        yield row, end, data[offsets[row]: offsets[end]], offsets[row: end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the number of its first word."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts + 1]
    ends[cuts - 1] = inside[cuts]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def hashed_words(data: np.ndarray, bounds: np.ndarray,
                 beginnings: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end byte of every word, and each text's first word number.

    With ``beginnings``, the hashes are a matrix: next to the whole word's stands that of its first
    bytes, for each number of bytes given.
    """
    starts, ends, first = word_spans(data, bounds)
    if not len(starts):
        return np.zeros((0, 1 + len(beginnings)) if beginnings else 0, np.uint64), starts, ends, first
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(before, lengths)
    odd = seeds(int(lengths.max())) | np.uint64(1)
    values = _LOWER[data[~_SPACE[data]]] * odd[place]
    whole = mixed(np.add.reduceat(values, before) + lengths.astype(np.uint64))
    if not beginnings:
        return whole, starts, ends, first
    parts = [mixed(np.add.reduceat(np.where(place < n, values, 0), before) + np.uint64(n << 32)) for n in beginnings]
    return np.stack([whole, *parts], axis=1), starts, ends, first
