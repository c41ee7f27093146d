"""Words of whole text columns as numpy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return.  Every function works on one Arrow batch inside
a Spark task; nothing here touches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_CHUNK = 1 << 18
_LONG_WORD = 1 << 12
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_BYTE = np.frombuffer(hashlib.shake_128(b"byte codes").digest(8 * 256), np.uint64)
_POW = _powers(_BASE, _CHUNK + _LONG_WORD)
_INV = _powers(pow(_BASE, -1, 1 << 64), _CHUNK + _LONG_WORD)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """Words of several documents, in order.

    ``bounds[i]:bounds[i + 1]`` are the words of document ``i``; ``starts`` and
    ``ends`` are byte positions in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, equal exactly when the words are (but for chance collisions)."""
        starts, ends = self.starts, self.ends
        out = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            base = int(starts[at])
            to = max(at + 1, int(np.searchsorted(starts, base + _CHUNK)))
            last = min(int(ends[to - 1]), base + _CHUNK + _LONG_WORD)
            sums = np.zeros(last - base + 1, np.uint64)
            np.cumsum(_BYTE[self.data[base:last]] * _POW[: last - base], out=sums[1:])
            lo = starts[at:to] - base
            hi = np.minimum(ends[at:to] - base, last - base)
            out[at:to] = (sums[hi] - sums[lo]) * _INV[lo]
            at = to
        sizes = ends - starts
        out += sizes.astype(np.uint64)
        for i in np.flatnonzero(sizes > _LONG_WORD):
            word = self.data[starts[i]:ends[i]].tobytes()
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        return mix(out)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def find_words(texts: pa.Array, lower: bool = False, space: np.ndarray = _SPACE) -> Words:
    """Words of a binary or string array; a null text has none.  ``lower`` folds A-Z, ``space`` marks the bytes between words."""
    width = np.int64 if pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width, len(texts) + 1, texts.offset * np.dtype(width).itemsize).astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    at = at - at[0]
    inside = np.zeros(len(raw) + 1, bool)
    np.logical_not(space[raw], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    first[heads] = inside[heads]
    last = inside[:-1] & ~inside[1:]
    tails = at[1:][at[:-1] < at[1:]] - 1
    last[tails] = inside[tails]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(_LOWER[raw] if lower else raw, starts, ends, np.searchsorted(starts, at))


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most_bytes``, at least one row each.

    It bounds the temporary arrays of a task, whatever the batch size of the session.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    run = np.cumsum(sizes.astype(np.int64)) // most_bytes
    cuts = [0, *(np.flatnonzero(np.diff(run)) + 1), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a)


def runs(bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of ``size`` consecutive words within a document, and its document."""
    counts = np.maximum(np.diff(bounds) - size + 1, 0)
    docs = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return np.arange(len(docs)) - first[docs] + bounds[:-1][docs], docs


def sequence_hashes(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` consecutive word hashes from each start, order included."""
    total = np.full(len(starts), size, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[starts + i]
    return mix(total)


def exact_order(keys: np.ndarray) -> np.ndarray:
    """Stable order of non-negative whole numbers; numbers and places sorted as one value when they fit."""
    bits = max(len(keys) - 1, 1).bit_length()
    if not len(keys) or int(keys.max()).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    packed = np.sort(keys.astype(np.int64) << bits | np.arange(len(keys)))
    return packed & ((1 << bits) - 1)


def group_order(hashes: np.ndarray) -> np.ndarray:
    """An order that puts equal 64-bit hashes together, first come first.

    Sorts the upper bits and the place as one value; should two different
    hashes agree in those bits, it sorts in full.
    """
    low = np.uint64((1 << max(len(hashes) - 1, 1).bit_length()) - 1)
    packed = np.sort(hashes & ~low | np.arange(len(hashes), dtype=np.uint64))
    order = (packed & low).astype(np.int64)
    sorted_ = hashes[order]
    if (((packed[1:] ^ packed[:-1]) <= low) & (sorted_[1:] != sorted_[:-1])).any():
        return np.argsort(hashes, kind="stable")
    return order


class WordTable:
    """Numbers the distinct words that a task meets; ``fresh`` holds those not yet worked on.

    ``most`` bounds the table: ``full`` tells the owner to start a new one.
    """

    def __init__(self, most: int = 1_000_000):
        self.known: dict[int, int] = {}
        self.fresh: list[bytes] = []
        self.most = most

    @property
    def full(self) -> bool:
        return len(self.known) > self.most

    def number(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        """The number of every word; ``hashes`` tells words apart."""
        order = group_order(hashes)
        ordered = hashes[order]
        new = np.r_[True, ordered[1:] != ordered[:-1]] if len(order) else np.zeros(0, bool)
        first = order[new]
        get = self.known.get
        codes = ordered[new].tolist()
        numbers = [get(code, -1) for code in codes]
        fresh = [i for i, n in enumerate(numbers) if n < 0]
        data, places = words.data.tobytes(), first[fresh] if fresh else first[:0]
        for i, a, b in zip(fresh, words.starts[places].tolist(), words.ends[places].tolist()):
            numbers[i] = self.known[codes[i]] = len(self.known)
            self.fresh.append(data[a:b])
        out = np.empty(len(order), np.int32)
        out[order] = np.repeat(np.array(numbers, np.int32), np.diff(np.r_[np.flatnonzero(new), len(order)]))
        return out


class Lists:
    """Lists of numbers stored end to end."""

    def __init__(self):
        self.flat, self.sizes, self.first = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.flat, self.sizes = np.concatenate([self.flat, flat]), np.concatenate([self.sizes, sizes])
        self.first = np.cumsum(self.sizes) - self.sizes

    def take(self, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The chosen lists one after the other, and their sizes."""
        size = self.sizes[which]
        place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - self.first[which], size)
        return self.flat[place], size

