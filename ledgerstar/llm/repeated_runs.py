"""Stretches of a text that repeat themselves with a fixed period, and texts without the repeats.

A run of period ``q`` of enough words crosses a grid point: for every period,
places are looked at only every ``q`` words or so, and where the word matches
the one ``q`` words on, the match is extended both ways.  Long extensions come
from suffixes sorted at sampled places alone: from any two places a few words
lead to two samples, whose common words are a range minimum over the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstar.llm.tables import texts
from ledgerstar.llm.words import Words, find_words, mix, sequence_hashes, slices

#: Least words of a run, bytes of text worked on at a time, and pairs of places looked at together.
LEAST_WORDS = 12
SLICE_BYTES = 1 << 20
_PAIRS = 1 << 19
#: Of every seven places these are sampled; any two places are at most six words before two samples.
_STEP, _COVER = 7, (0, 1, 3)
_TO_SAMPLES = np.array([[next(d for d in range(_STEP) if (a + d) % _STEP in _COVER and (b + d) % _STEP in _COVER)
                         for b in range(_STEP)] for a in range(_STEP)])


def _ahead(text: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words from ``i`` and ``j`` on are equal, compared one by one, ``most`` at most and never over six."""
    out, same = np.zeros(len(i), np.int64), np.ones(len(i), bool)
    for k in range(_STEP - 1):
        same = same & (k < most) & (text[np.minimum(i + k, len(text) - 1)] == text[np.minimum(j + k, len(text) - 1)])
        out += same
    return out


class CommonWords:
    """Answers how many words two places of a text have in common from there on.

    ``text`` holds a code per word; it must begin and end with, and texts in it
    be parted by, codes that occur once.
    """

    def __init__(self, text: np.ndarray):
        size = len(text)
        self.text = np.concatenate([text, mix(np.arange(_STEP, dtype=np.uint64) + np.uint64(1 << 62))])
        at = np.flatnonzero(np.isin(np.arange(size) % _STEP, _COVER))
        self.sample = np.zeros(size + _STEP, np.int32)
        self.sample[at] = np.arange(len(at))
        # Ranks of one block of words after each sample, then of two, four, ... blocks, until all differ.
        levels = [np.unique(sequence_hashes(self.text, at, _STEP), return_inverse=True)[1].astype(np.int32)]
        while levels[-1].max(initial=-1) + 1 < len(at):
            then = at + (_STEP << len(levels) - 1)
            second = np.where(then < size, levels[-1][self.sample[np.minimum(then, size)]] + 1, 0)
            levels.append(np.unique(levels[-1].astype(np.int64) << 32 | second, return_inverse=True)[1].astype(np.int32))
        self.place = levels[-1]
        order = np.argsort(self.place)
        a, b = at[order[:-1]], at[order[1:]]
        blocks = np.zeros(len(a), np.int32)
        for k in range(len(levels) - 2, -1, -1):
            x, y = a + _STEP * blocks, b + _STEP * blocks
            inside = np.maximum(x, y) < size
            same = inside & (levels[k][self.sample[np.minimum(x, size)]] == levels[k][self.sample[np.minimum(y, size)]])
            blocks += same.astype(np.int32) << k
        self.least = [blocks]
        while (half := 1 << len(self.least) - 1) * 2 <= len(blocks):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        near = _TO_SAMPLES[i % _STEP, j % _STEP]
        out = _ahead(self.text, i, j, near)
        far = np.flatnonzero(out == near)
        x, y = i[far] + near[far], j[far] + near[far]
        a, b = self.place[self.sample[x]], self.place[self.sample[y]]
        a, b = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp((b - a).astype(float))[1] - 1
        blocks = np.zeros(len(far), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            blocks[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        x, y = x + _STEP * blocks, y + _STEP * blocks
        out[far] += _STEP * blocks + _ahead(self.text, x, y, _STEP)
        return out


def _grid(sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Text, place and period for all places to look at, in blocks.

    A run of period ``q`` matches itself ``q`` words on at ``max(q, least - q)``
    places or more in a row, so every such number of words one is enough.
    """
    periods = np.where(sizes >= least, sizes // 2, 0)
    ends = np.cumsum(periods)
    at = 0
    while at < ends[-1]:
        row = np.arange(at, min(at + _PAIRS // 4, ends[-1]))
        doc = np.searchsorted(ends, row, "right")
        period = row - (ends - periods)[doc] + 1
        apart = np.maximum(period, least - period)
        count = -(-(sizes[doc] - period) // apart)
        total = np.cumsum(count)
        rows = max(int(np.searchsorted(total, _PAIRS, "right")), 1)
        which = np.repeat(np.arange(rows), count[:rows])
        yield doc[which], (np.arange(len(which)) - (total - count)[which]) * apart[which], period[which]
        at += rows


def find_runs_in(words: np.ndarray, bounds: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, length and smallest period of every run, in that order, from word codes and the bounds of the texts."""
    sizes = np.diff(bounds)
    docs = len(sizes)
    # Texts stand between codes that occur once.
    text = np.empty(len(words) + docs + 1, np.uint64)
    base = bounds[:-1] + np.arange(docs) + 1
    parted = np.r_[base - 1, len(text) - 1]
    text[parted] = mix(np.arange(docs + 1, dtype=np.uint64) + np.uint64(1 << 63))
    inside = np.ones(len(text), bool)
    inside[parted] = False
    text[inside] = words
    back = text[::-1]

    def matches(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Text and both places of the matches on the grid that a run may hold."""
        for doc, place, period in _grid(sizes, least) if docs else ():
            i = base[doc] + place
            same = np.flatnonzero(text[i] == text[i + period])
            i, j, doc = i[same], i[same] + period[same], doc[same]
            near = _ahead(text, i, j, _STEP) + _ahead(back, len(text) - i, len(text) - j, _STEP)
            some = near >= _STEP - 1
            yield doc[some], i[some], j[some]

    take = np.zeros(docs, bool)
    for doc, _, _ in matches(sizes):
        take[doc] = True
    if not take.any():
        return (np.zeros(0, np.int64),) * 4
    # Only texts with longer matches are sorted.
    part = np.repeat(np.r_[take, False], np.r_[sizes + 1, 1])
    part[-1] = True
    short = text[part]
    shift = np.cumsum(part) - 1
    after, before = CommonWords(short), CommonWords(short[::-1].copy())
    found = []
    for doc, i, j in matches(np.where(take, sizes, 0)):
        a, b = shift[i], shift[j]
        start = i - before(len(short) - a, len(short) - b)
        length = j + after(a, b) - start
        good = length >= np.maximum(least, 2 * (j - i))
        rows = np.stack([doc, start - base[doc], length, j - i], 1)[good]
        found.append(np.unique(rows, axis=0))
    rows = np.unique(np.concatenate(found), axis=0)
    # The same stretch also repeats with multiples of its period.
    return tuple(rows[np.r_[True, (rows[1:, :3] != rows[:-1, :3]).any(1)][:len(rows)]].T)


def _joined(words: Words, keep: np.ndarray) -> pa.Array:
    """The chosen words of every text, joined by one space."""
    doc = words.doc_of_word()[keep]
    starts, sizes = words.starts[keep], (words.ends - words.starts)[keep]
    sizes = sizes + np.r_[doc[1:] == doc[:-1], False][:len(doc)]
    ends = np.cumsum(sizes)
    place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)
    data = np.append(words.data, np.uint8(32))[place]
    data[ends[:-1][doc[1:] == doc[:-1]] - 1] = 32
    bounds = np.r_[0, ends][np.searchsorted(doc, np.arange(len(words.bounds)))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)])


def find_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every whole text.

    A run is a stretch of ``least`` words or more that repeats with a period of
    half its length at most and that no neighbouring word continues.  ``runs``
    lists start, length and smallest period, by start, then length.
    ``collapsed`` is the text with only the first period of each run, its words
    joined by one space.  Null, empty and blank texts have no runs and an empty
    ``collapsed``; repeated rows are answered each; other columns are ignored.
    """
    if least < 2 * (_STEP - 1):
        raise ValueError(f"runs have {2 * (_STEP - 1)} words at least")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = find_words(part.column("text"))
                doc, start, length, period = find_runs_in(words.hashes(), words.bounds, least)
                gone = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(gone, words.bounds[doc] + start + period, 1)
                np.add.at(gone, words.bounds[doc] + start + length, -1)
                fields = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
                runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(part.num_rows + 1)), pa.int32()), fields)
                collapsed = _joined(words, np.cumsum(gone)[:-1] == 0).cast(pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(words.bounds)), runs, collapsed],
                                                 ["doc_id", "n_words", "runs", "collapsed"])

    return texts(docs).mapInArrow(
        work, "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_report(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Runs of every text in short: their number, the longest one, and digests of all runs and of the collapsed text."""
    found = find_runs(docs, least)
    lines = F.transform(F.array_sort("runs", _by_start_and_period), lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")).alias("lines"), "collapsed")
    length = -F.col("longest.less")
    return found.select(
        "doc_id", "n_runs", F.col("longest.start").alias("start"), length.alias("length"), F.col("longest.period").alias("period"),
        F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def _by_start_and_period(a, b):
    first, second = F.struct(a["start"], a["period"]), F.struct(b["start"], b["period"])
    return F.when(first < second, -1).when(first > second, 1).otherwise(0)
