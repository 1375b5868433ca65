"""Words and hashes of whole batches of texts, computed with numpy.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All functions work on the UTF-8
bytes of many texts at once, so a task needs no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.RandomState(20).randint(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


@dataclass
class Words:
    """Words of a run of texts: ``first[i]:first[i + 1]`` are those of text i."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold at most ``limit`` bytes, or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total, at = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))), 0
    while at < len(sizes):
        to = max(at + 1, int(np.searchsorted(total, total[at] + limit, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find the words of each text; null counts as empty. ``lower`` maps A-Z to a-z."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw and len(raw) else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    word = ~_SPACE[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    begins[inner] = word[inner]
    ends[inner - 1] = word[inner - 1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``values[start:end]``; equal runs have equal hashes wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(values) + 1)[starts] + (ends - starts).astype(np.uint64))


def window_hashes(words: Words, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies within one text."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    last = np.repeat(words.first[1:], words.counts)
    starts = starts[starts + size <= last[: len(starts)]]
    return starts, span_hashes(hashes, starts, starts + size)


def _order(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = mix(values + mix(owner.astype(np.uint64) + np.uint64(1)))
    order = sorted_order(keys)
    return order, keys[order][1:] == keys[order][:-1]


def seen_before(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether an earlier item of the same text has the same value."""
    order, same = _order(values, owner)
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    return out


def repeated(values: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether another item of the same text has the same value."""
    order, same = _order(values, owner)
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def sorted_order(values: np.ndarray) -> np.ndarray:
    """Order that sorts non-negative integers, equal ones by place.

    Sorting integers that hold a value's highest bits and its place is much
    faster than an indirect sort, which is left for values that differ in
    their lowest bits only.
    """
    if not len(values):
        return np.zeros(0, np.int64)
    values, bits = values.astype(np.uint64, copy=False), len(values).bit_length()
    lost = max(0, int(values.max()).bit_length() + bits - 64)
    packed = np.sort(((values >> np.uint64(lost)) << np.uint64(bits)) | np.arange(len(values), dtype=np.uint64))
    order = (packed & np.uint64((1 << bits) - 1)).astype(np.int64)
    if lost and (values[order[1:]] < values[order[:-1]]).any():
        return np.argsort(values, kind="stable")
    return order


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of every ``start .. start + length``, one range after another."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """The first n powers of ``base`` modulo 2**64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]
