"""64-bit names of words and of windows over them, computed on whole Arrow batches with numpy.

Equal windows get equal names wherever they stand, so Spark can group windows
by name. A window of 2h symbols is named by the pair of names of its halves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
_ODD = (U(0x9E3779B97F4A7C15), U(0xBF58476D1CE4E5B9), U(0x94D049BB133111EB))
_BYTES = np.random.default_rng(20).integers(0, 2**64, size=(64, 256), dtype=U)
#: Space and the control characters tab to carriage return separate words.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(a: np.ndarray, b) -> np.ndarray:
    """Names of ordered pairs."""
    z = a ^ (a >> U(31))
    z *= _ODD[0]
    z += b
    z ^= z >> U(29)
    z *= _ODD[1]
    z ^= z >> U(32)
    return z


def window_names(x: np.ndarray, length: int) -> np.ndarray:
    """Names of all windows of `length` symbols, built by doubling; len(x) - length + 1 of them."""
    if len(x) < length:
        return np.empty(0, U)
    done, size, power, width = None, 0, x, 1
    while True:
        if length & width:
            n = len(x) - size - width + 1
            done = power[:n] if done is None else mix(done[:n], power[size : size + n])
            size += width
        width *= 2
        if width > length:
            return done
        power = mix(power[: len(x) - width + 1], power[width // 2 : width // 2 + len(x) - width + 1])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(UTF-8 bytes, offsets) of a text column without copying; nulls are empty."""
    column = column.cast(pa.large_binary()) if column.type != pa.large_binary() else column
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def in_parts(batch: pa.RecordBatch, text: int = 1, size: int = 6 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about `size` bytes of text each, to bound what is held at once."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(batch)]
    for i, j in zip(cuts, cuts[1:]):
        if j > i:
            yield batch.slice(i, j - i)


def byte_symbols(data: np.ndarray) -> np.ndarray:
    return _BYTES[0][data]


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop) of every word in the bytes, and the offset of each text's first word among them."""
    word = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)  # True where a text begins or ends
    edge[offsets] = True
    first = word.copy()
    first[1:] &= ~word[:-1] | edge[1:-1]
    last = word.copy()
    last[:-1] &= ~word[1:] | edge[1:-1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


def word_symbols(data: np.ndarray, offsets: np.ndarray, lower: bool = False, piece: int = 1 << 20):
    """(names of all words, offset of each text's first word). With `lower`, A-Z count as a-z."""
    starts, stops, first = word_bounds(data, offsets)
    out = np.empty(len(starts), U)
    i = 0
    while i < len(starts):  # pieces bound the memory of a large batch
        j = max(i + 1, int(np.searchsorted(stops, starts[i] + piece, side="right")))
        own, length = starts[i:j], stops[i:j] - starts[i:j]
        begin = np.cumsum(length) - length
        at = np.arange(int(length.sum())) - np.repeat(begin, length)
        b = data[np.repeat(own, length) + at]
        if lower:
            b = _LOWER[b]
        term = _BYTES[at & 63, b]
        if length.max() > 64:  # only bytes past the 64th, so that a word's name rests on its own bytes alone
            far = np.flatnonzero(at > 63)
            term[far] = mix(term[far], (at[far] >> 6).astype(U))
        out[i:j] = mix(np.add.reduceat(term, begin), length.astype(U))
        i = j
    return out, first


def slices(offsets: np.ndarray, size: int, overlap: int):
    """Cuts texts of symbols into pieces of about `size`: (first text, next text, start, stop).

    Several short texts share a piece. A longer text is cut into pieces that
    overlap by `overlap` symbols, so each of its windows lies whole in one.
    """
    i, n = 0, len(offsets) - 1
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, side="right")) - 1
        if j > i:
            yield i, j, int(offsets[i]), int(offsets[j])
            i = j
        else:
            for s in range(int(offsets[i]), int(offsets[i + 1]), size):
                yield i, i + 1, s, min(int(offsets[i + 1]), s + size + overlap)
            i += 1
