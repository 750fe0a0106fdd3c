"""Arrow text columns as NumPy byte arrays, and hashes of their words and substrings.

Everything here works on a run of whole texts laid end to end, so the cost
per text is small and memory is bounded by the run, not by the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

RUN_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
WHITE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
FOLDED_CODES = BYTE_CODES.copy()
FOLDED_CODES[65:91] = BYTE_CODES[97:123]


def text_runs(column: pa.Array, most: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of runs of rows of about ``most`` bytes; a null counts as an empty text."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    n = len(column)
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


class PrefixHashes:
    """Polynomial hashes of any substring of a byte run, from one cumulative sum."""

    def __init__(self) -> None:
        self.powers = self.inverses = np.ones(1, np.uint64)

    def load(self, data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> PrefixHashes:
        n = len(data)
        if len(self.powers) < n + 1:
            size = max(n + 1, RUN_BYTES)
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, INVERSE, np.uint64)])
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes[data] * self.powers[:n], out=self.sums[1:])
        return self

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The unmixed hash of data[start:end], the same wherever the bytes stand."""
        return (self.sums[end] - self.sums[start]) * self.inverses[start]


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end) of every run of bytes that are not ASCII white space, and each text's first word (plus the total)."""
    solid = ~WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.r_[False, solid[:-1]] if len(data) else solid
    after = np.r_[solid[1:], False] if len(data) else solid
    starts = np.flatnonzero(solid & (~before | edge[:-1]))
    ends = np.flatnonzero(solid & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_shingles(
    data: np.ndarray, offsets: np.ndarray, hashes: PrefixHashes, width: int = 5
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words in order, A-Z folded, and each text's first one (plus the total).

    A text with fewer words has one shingle of all its words; one without words has none.
    """
    starts, ends, first = word_spans(data, offsets)
    words = mix(hashes.load(data, FOLDED_CODES).of(starts, ends) + (ends - starts).astype(np.uint64))
    counts = np.diff(first)
    held = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    firsts = np.r_[0, np.cumsum(held)]
    at = np.repeat(first[:-1] - firsts[:-1], held) + np.arange(firsts[-1])
    length = np.repeat(np.minimum(counts, width), held)
    out = words[at]
    for j in range(1, width):
        longer = np.flatnonzero(length > j) if len(length) and length.min() < width else slice(None)
        out[longer] = mix(out[longer] * np.uint64(BASE) + words[at[longer] + j])
    return out, firsts


def least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, in time that does not depend on the width."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
