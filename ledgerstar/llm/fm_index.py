"""A compressed full-text index over word sequences, searched for many patterns at once."""

from __future__ import annotations

import numpy as np

from ledgerstar.llm.words import exact_order

#: Suffixes are ordered by so many words; patterns may be as long.
DEPTH = 64


class FmIndex:
    """FM-index of a word sequence: its Burrows-Wheeler transform in a wavelet matrix.

    ``text`` holds words as numbers from 1, with 0 between pieces.  ``owner``
    gives each position's document as a number; ``search`` can ask whether a
    pattern occurs in a document below a given number.
    """

    def __init__(self, text: np.ndarray, owner: np.ndarray):
        self.size = len(text)
        order = self._suffix_order(text)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))]).astype(np.int64)
        self._build_wavelet(text[order - 1])
        self._build_minima(owner[order].astype(np.int32))

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        rank, width = text.astype(np.int64), 1
        while True:
            after = np.zeros(len(rank), np.int64)
            after[:-width] = rank[width:] + 1
            key = rank * (int(rank.max()) + 2) + after
            order = exact_order(key)
            width *= 2
            if width >= DEPTH:
                return order
            key = key[order]
            rank = np.empty(len(order), np.int64)
            rank[order] = np.cumsum(np.r_[False, key[1:] != key[:-1]])

    def _build_wavelet(self, symbols: np.ndarray) -> None:
        levels = max(1, int(symbols.max()).bit_length())
        self.levels = []
        for level in range(levels - 1, -1, -1):
            bits = (symbols >> level & 1).astype(bool)
            padded = np.zeros((self.size // 64 + 1) * 64, bool)
            padded[:self.size] = bits
            packed = np.packbits(padded, bitorder="little").view(np.uint64)
            ones = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((level, packed, ones, int(self.size - bits.sum())))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])
        alphabet = np.arange(1 << levels)
        self.base = self._follow(alphabet, np.zeros(len(alphabet), np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Walk positions down the wavelet matrix along the bits of their symbols."""
        for level, packed, ones, zeros in self.levels:
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            rank = ones[word] + np.bitwise_count(packed[word] & below)
            at = np.where(symbol >> level & 1, zeros + rank, at - rank)
        return at

    def _build_minima(self, owner: np.ndarray) -> None:
        rows, width = [owner], 1
        while 2 * width <= self.size:
            low = rows[-1].copy()
            np.minimum(low[:-width], rows[-1][width:], out=low[:-width])
            rows.append(low)
            width *= 2
        self.minima = np.stack(rows)

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward step: suffix ranges of ``word`` followed by the patterns of the given ranges."""
        both = np.concatenate([word, word])
        at = self._follow(both, np.concatenate([low, high])) - self.base[both] + self.before[both]
        return at[:len(word)], at[len(word):]

    def first_owner(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest document number among the suffixes of each non-empty range."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        return np.minimum(self.minima[level, low], self.minima[level, high - (1 << level)])


def earlier_matches(index: FmIndex, text: np.ndarray, starts: np.ndarray, ends: np.ndarray, owners: np.ndarray,
                    size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of at least ``size`` words that also occur in a document with a smaller number.

    The pieces ``text[starts:ends]`` are streamed against the index.  From the
    end of a stretch the match grows to the left while an earlier document
    still has it; where it stops, the next end is the nearest one that can
    still give a window.  After a short match, a probe in the middle of the
    next windows rules several of them out at once.  Returns the piece, first
    word and end of each stretch; together they cover exactly the windows of
    ``size`` words found in earlier documents.
    """
    lane = DEPTH - size + 1
    windows = np.maximum(ends - starts - size + 1, 0)
    per = -(-windows // lane)
    piece = np.repeat(np.arange(len(starts)), per)
    nth = np.arange(len(piece)) - np.repeat(np.cumsum(per) - per, per)
    low = starts[piece] + nth * lane
    end = np.minimum(low + lane + size - 1, ends[piece])
    own = owners[piece]
    at, goal, probing = end.copy(), low.copy(), np.zeros(len(low), bool)
    last = end.copy()
    s, t = np.zeros(len(low), np.int64), np.full(len(low), index.size)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    while len(low):
        s2, t2 = index.extend(text[at - 1], s, t)
        ok = s2 < t2
        some = np.flatnonzero(ok)
        ok[some] = index.first_owner(s2[some], t2[some]) < own[some]
        s, t = np.where(ok, s2, s), np.where(ok, t2, t)
        at = at - ok
        reached = ok & (at == goal)
        stopped = ~ok
        full = (reached | stopped) & ~probing & (end - at >= size)
        if full.any():
            found.append((piece[full], at[full], end[full]))
        # A probe that holds proves nothing: test its last window itself.  One that fails rules out
        # every window ending at or after it.
        again = reached & probing
        after = np.where(full, at - 1 + size, end - 1)
        last = np.where(again, last, np.where(stopped, after, last))
        over = (reached & ~probing) | (stopped & (last - low < size))
        turn = again | (stopped & ~over)
        ahead = turn & ~again & ~full
        skip = np.where(ahead, np.minimum(size - 5, last - size - low), 0) if size > 5 else np.zeros(len(low), np.int64)
        skip = np.maximum(skip, 0)
        probing = np.where(turn, skip > 0, probing)
        end = np.where(turn, last - skip, end)
        goal = np.where(turn, np.where(skip > 0, last - size, low), goal)
        at = np.where(turn, end, at)
        s, t = np.where(turn, 0, s), np.where(turn, index.size, t)
        if over.any():
            keep = ~over
            piece, low, end, own, at, goal, probing, last, s, t = (
                x[keep] for x in (piece, low, end, own, at, goal, probing, last, s, t))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none
    return tuple(np.concatenate(x) for x in zip(*found))
