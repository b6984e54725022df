"""Arrow string columns as flat byte arrays, cut into blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each text; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``utf8`` in runs of whole texts of about ``limit`` bytes, so work arrays stay small.

    A text longer than the limit is a block of its own and is never cut.
    """
    data, offsets = utf8(texts)
    first = 0
    while first < len(offsets) - 1:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(offsets) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, limit: int = BLOCK_BYTES) -> pa.Array:
    """A string column of parts of ``data``, which may overlap. About ``limit`` bytes are copied at a time."""
    lengths = ends - starts
    bounds = np.append(0, np.cumsum(lengths))
    out, first = [pa.array([], pa.large_string())], 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + limit, side="right")) - 1)
        offsets = bounds[first : last + 1] - bounds[first]
        places = np.arange(offsets[-1]) + np.repeat(starts[first:last] - offsets[:-1], lengths[first:last])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[places])]
        out.append(pa.Array.from_buffers(pa.large_string(), last - first, buffers))
        first = last
    return pa.concat_arrays(out)


def owners(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The number of the text that each of some ascending places lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(places, offsets)))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class WordHasher:
    """Hashes all words of a block of texts without a Python loop over words.

    ``code`` maps each byte to what is hashed for it, or to 0 for bytes between words.
    """

    def __init__(self, code: np.ndarray) -> None:
        self.code = code
        self._up = self._down = np.zeros(0, np.uint64)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text number and 64-bit hash of every word, in order."""
        starts, _, hashes = self.words(data, offsets)
        return owners(starts, offsets), hashes

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and hash of every word. Long texts are read in parts that end between words."""
        found, first, part = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0, BLOCK_BYTES
        while first < len(data):
            last = min(first + part, len(data))
            gaps = np.flatnonzero(self.code[data[first:last]] == 0) if last < len(data) else ()
            if last < len(data) and not len(gaps):
                part *= 2
                continue
            last = first + int(gaps[-1]) + 1 if len(gaps) else last
            edges = offsets[np.searchsorted(offsets, first) : np.searchsorted(offsets, last)] - first
            starts, ends, hashes = self._part(data[first:last], edges)
            found.append((starts + first, ends + first, hashes))
            first, part = last, BLOCK_BYTES
        starts, ends, hashes = (np.concatenate(parts) for parts in zip(*found, strict=True))
        return starts, ends, hashes

    def _part(self, data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if len(self._up) < len(data):
            self._up = np.cumprod(np.full(len(data), _BASE, np.uint64))
            self._down = np.cumprod(np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64))
        coded = self.code[data]
        word = coded > 0
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        begins[edges] = word[edges]
        ends[:-1] &= ~word[1:]
        ends[edges[edges > 0] - 1] = word[edges[edges > 0] - 1]
        starts = np.flatnonzero(begins)
        if not len(starts):
            return starts, starts, np.zeros(0, np.uint64)
        # A word's bytes times rising powers of a base, moved back to the power zero. Sums run from
        # one start to the next; bytes between words count as zero.
        coded *= self._up[: len(data)]
        return starts, np.flatnonzero(ends) + 1, mixed(np.add.reduceat(coded, starts) * self._down[starts])
