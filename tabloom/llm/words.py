"""Words and 64-bit hashes of whole texts, computed on Arrow buffers with NumPy.

A word is a run of bytes other than the space and the control bytes 9 to 13, so
in valid UTF-8 it is a match of ``[^\\x20\\x09-\\x0D]+``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IN_WORD = np.ones(256, dtype=bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# An odd base has an inverse modulo 2^64, which moves any hash to position zero.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_CHUNK_BYTES = 1 << 19


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and where each text starts and ends.
    A null text has no bytes."""
    filled = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(filled.buffers()[1], dtype=np.int64)
    offsets = offsets[filled.offset : filled.offset + len(filled) + 1]
    data = np.frombuffer(filled.buffers()[2] or b"", dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Split a column into runs of whole texts of about 0.5 MB: (first row, end row,
    bytes, offsets). This bounds the memory of the hashes, not the texts."""
    data, offsets = text_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + _CHUNK_BYTES, "right")) - 1
        end = min(rows, max(end, first + 1))
        yield (first, end, data[offsets[first] : offsets[end]],
               offsets[first : end + 1] - offsets[first])
        first = end


def row_slices(batches: Iterable[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Smaller batches, where Python objects for each row would take much memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of words before each text
    (one more entry than texts)."""
    edges, last = [np.zeros(0, dtype=np.int64)], False
    for first in range(0, len(data), _CHUNK_BYTES):
        inside = _IN_WORD[data[first : first + _CHUNK_BYTES]]
        edges.append(first + np.flatnonzero(inside != np.concatenate(([last], inside[:-1]))))
        last = inside[-1]
    edges = np.concatenate([*edges, [len(data)] if last else []]).astype(np.int64)
    # A word also ends where its text ends, whatever the next text starts with.
    cuts = np.unique(offsets[1:-1])
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    cuts = cuts[_IN_WORD[data[cuts - 1]] & _IN_WORD[data[cuts]]]
    starts, ends = edges[::2], edges[1::2]
    if len(cuts):
        starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    return starts, ends, np.searchsorted(starts, offsets)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Rabin-Karp hash of values[start:end] for every span, modulo 2^64: one prefix
    sum of value times power, from which each span's hash is a difference."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(values))[:-1],
              out=sums[1:])
    moved = (sums[ends] - sums[starts]) * _powers(_INVERSE, len(values))[starts]
    return mix(moved + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of words in order, about 0.5 MB of text at a time."""
    out, first = np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        end = max(first + 1, int(np.searchsorted(ends, starts[first] + _CHUNK_BYTES, "right")))
        base = starts[first]
        out[first:end] = span_hashes(data[base : ends[end - 1]], starts[first:end] - base, ends[first:end] - base)
        first = end
    return out
