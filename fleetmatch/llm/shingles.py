"""Hashed words and word shingles of whole Arrow text columns, computed with numpy instead of per-word Python.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage return, with A-Z
lower-cased. Words hash to 64 bits by a polynomial over their bytes, so one cumulative sum serves all words of a
piece of text. A shingle hashes its words' hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
GROUP_BYTES = 4 << 20
SPACES = b"\x09\x0a\x0b\x0c\x0d\x20"

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_IS_SPACE = np.isin(np.arange(256, dtype=np.uint8), np.frombuffer(SPACES, np.uint8))


def mix(h: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scramble of 64-bit values; each seed gives another one."""
    h = h ^ np.uint64((seed * _BASE) & _MASK)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _byte_values() -> np.ndarray:
    lower = np.arange(256, dtype=np.uint64)
    lower[ord("A") : ord("Z") + 1] += np.uint64(32)
    return mix(lower + np.uint64(1), 7)


_VALUES = _byte_values()


class _Powers:
    """Powers of the base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            powers = []
            for base in (_BASE, pow(_BASE, -1, 1 << 64)):
                row = np.full(n, base, np.uint64)
                row[0] = 1
                powers.append(np.cumprod(row))
            self.up, self.down = powers
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset at which each row starts, plus the end; null counts as ''."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(offsets):
        return whole[:0], np.zeros(1, np.int64)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _IS_SPACE, head: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each row the index of its first word (plus the end).

    gaps tells for each byte value whether it separates words. With head, only so many bytes of each word count.
    """
    hashes, starts = [], []
    firsts = np.zeros(len(data) + 1, bool)
    firsts[offsets] = True
    at = 0
    while at < len(data):
        end = min(at + PIECE_BYTES, len(data))
        while end < len(data) and not (gaps[data[end]] or firsts[end]):
            step = np.flatnonzero(gaps[data[end : end + PIECE_BYTES]] | firsts[end : min(end + PIECE_BYTES, len(data))])
            end = end + int(step[0]) if len(step) else min(end + PIECE_BYTES, len(data))
        piece = data[at:end]
        gap = np.ones(len(piece) + 1, bool)
        gap[:-1] = gaps[piece]
        begins = ~gap[:-1]
        begins[1:] &= gap[:-2] | firsts[at + 1 : end]
        ends = ~gap[:-1]
        ends &= gap[1:] | firsts[at + 1 : end + 1]
        first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        up, down = _POWERS.upto(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_VALUES[piece] * up[:-1], out=total[1:])
        stop = np.minimum(last, first + head) if head else last
        hashes.append(mix((total[stop] - total[first]) * down[first]))
        starts.append(first + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each row the sorted distinct hashes of its shingles of so many words.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(offsets) - 1:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + GROUP_BYTES)) - 1)
        yield from _sets_of_rows(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], words)
        row = stop


def _sets_of_rows(data: np.ndarray, offsets: np.ndarray, words: int) -> Iterator[np.ndarray]:
    hashes, at = hashed_words(data, offsets)
    runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for k in range(words):
        runs = mix(runs + hashes[k : k + len(runs)], k + 1)
    for first, end in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
        if end - first >= words:
            yield np.unique(runs[first : end - words + 1])
        elif end > first:
            short = np.full(1, end - first, np.uint64)
            for k, h in enumerate(hashes[first:end]):
                short = mix(short + h, 100 + k)
            yield short
        else:
            yield hashes[:0]
