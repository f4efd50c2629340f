"""Words and word hashes of whole Arrow text columns, without a Python loop over words.

Words are runs of bytes outside ASCII white space (space and 0x09-0x0D), after
lower-casing A-Z.  UTF-8 keeps every byte of a longer character above 0x7F, so
byte runs and character runs are the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BLOCK_BYTES = 1 << 17
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# One random 64-bit value per byte: a word's hash is a polynomial over these.
_VALUE = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_VALUE = _VALUE[_LOWER]
_VALUE[_SPACE] = 0  # so that white space after a word adds nothing to its hash
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (the finaliser of splitmix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``most`` bytes of ``text`` (or one row)."""
    for batch in batches:
        sizes = np.asarray(pc.binary_length(batch[text]).fill_null(0), dtype=np.int64)
        part = np.cumsum(sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, null as empty, and where each row starts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of every row, and where each row's words start."""
    return located_hashes(*text_bytes(column))[:2]


def located_hashes(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """:func:`word_hashes` of rows of UTF-8 bytes, with each word's first byte and end."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), none, none
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    first = np.zeros(len(data) + 1, dtype=bool)  # a row's first byte starts a new word
    first[offsets] = True
    starts = np.flatnonzero(inside[:-1] & (first[:-1] | ~np.concatenate(([False], inside[:-2]))))
    ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        upto = max(at + 1, int(np.searchsorted(ends, starts[at] + _BLOCK_BYTES, side="right")))
        a, b = starts[at], ends[upto - 1]
        length = (ends[at:upto] - starts[at:upto]).astype(np.int64)
        place = np.arange(b - a) - np.repeat(starts[at:upto] - a, np.diff(np.append(starts[at:upto], b)))
        value = _VALUE[data[a:b]] * _powers(int(length.max()) if len(length) else 1)[np.minimum(place, length.max() - 1)]
        hashes[at:upto] = np.add.reduceat(value, starts[at:upto] - a)
        at = upto
    return mix(hashes), np.searchsorted(starts, offsets), starts, ends


def sums_by_row(values: np.ndarray, row_starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` (one per word, first axis) over each row's words."""
    total = np.concatenate((np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)))
    return total[row_starts[1:]] - total[row_starts[:-1]]


_known = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    global _known
    if len(_known) < n:
        _known = np.concatenate(([np.uint64(1)], np.cumprod(np.full(max(n, 2 * len(_known)), _BASE))))
    return _known
