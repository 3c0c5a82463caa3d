"""Words of many texts at once, as NumPy arrays over the bytes of an Arrow column.

A word is a run of bytes that a table maps to non-zero codes. Word hashes come
from one cumulative sum over a block of texts: with prefix sums of
``code[i] * BASE**i`` (modulo 2**64), a word's value is the difference at its
two ends, scaled back to position zero. No loop runs per text or per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
MIX = np.uint64(0xD6E8FEB86659FD93)

_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = have = np.multiply.accumulate(steps)
    return have


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h = (h ^ (h >> np.uint64(29))) * MIX
    return h ^ (h >> np.uint64(32))


def code_table(is_separator: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Code per byte: 0 for separators, else the byte plus one, A-Z as a-z when folding case."""
    codes = np.arange(1, 257, dtype=np.uint64)
    if fold_case:
        codes[65:91] += np.uint64(32)
    codes[is_separator] = 0
    return codes


def _is_space() -> np.ndarray:
    mask = np.zeros(256, bool)
    mask[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
    return mask


SPACE_SEPARATED = code_table(_is_space())
CASED_SPACE_SEPARATED = code_table(_is_space(), fold_case=False)


class Words(NamedTuple):
    """Words of a block of texts, in order."""

    hashes: np.ndarray  # 64-bit hash of each word
    starts: np.ndarray  # first byte of each word in the block
    ends: np.ndarray  # byte after each word
    first: np.ndarray  # index of each text's first word, and the number of words at the end

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_blocks(column: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``block_bytes``.

    Yields (first row, row after the last, bytes, text boundaries). Null texts
    count as empty. A text longer than a block makes a block of its own.
    """
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        if not len(chunk):
            continue
        chunk = chunk.fill_null("")
        wide = pa.types.is_large_string(chunk.type)
        offsets = np.frombuffer(chunk.buffers()[1], np.int64 if wide else np.int32)[chunk.offset : chunk.offset + len(chunk) + 1].astype(np.int64)
        raw = chunk.buffers()[2]
        data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(chunk):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
            stop = min(stop, len(chunk))
            yield row, stop, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row]
            row = stop


def split_words(data: np.ndarray, bounds: np.ndarray, codes: np.ndarray = SPACE_SEPARATED) -> Words:
    """Find and hash the words of a block; a word never runs on into the next text."""
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(bounds), np.int64))
    coded = codes[data]
    inside = coded != 0
    edges = bounds[(bounds > 0) & (bounds < n)]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    coded *= _powers_of(BASE, n)[:n]
    sums = np.cumsum(coded)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mixed((sums[ends - 1] - before) * _powers_of(BASE_INVERSE, n)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def sum_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each text's values, zero for texts without words."""
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values, by sorting; much faster here than hashing them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def distinct_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values and how often each occurs."""
    values = np.sort(values)
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[first], np.diff(first, append=len(values))
