"""Search for license notices in texts: where they stand and how much of the notice is there.

Winnowed fingerprints of all notices, kept in an inverted index, find the
places of a text at which a notice may stand.  There the notice is aligned with
the text word by word, within a band around the place.  The best alignment
tells which words of the text belong to the notice and how much of it they are.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerstar.llm.tables import int64s, read_table, texts
from ledgerstar.llm.words import find_words, runs, sequence_hashes, slices

_GNU = (("GPL-2.0", "program", "", "2"), ("GPL-3.0", "program", "", "3"), ("LGPL-2.1", "library", "Lesser", "2.1"),
        ("LGPL-3.0", "library", "Lesser", "3"), ("AGPL-3.0", "program", "Affero", "3"))
_GNU_TERMS = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the [[GNU {1} General Public "
              "License]] as published by the Free Software Foundation, either [[version {2}]] of the License, or (at your option) any "
              "later version.")
_GNU_REST = (" This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
             "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} General Public License for more "
             "details. You should have received a copy of the GNU {1} General Public License along with this {0}.")
_CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                     ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                     ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
#: Notices that stand for a license whose text is elsewhere, as (license, text).  Words in double brackets tell the license from
#: others and may not be missing.
SHORT_NOTICES = (
    ("Apache-2.0", "Licensed under the [[Apache License, Version 2.0]]."),
    ("Apache-2.0", 'Licensed under the [[Apache License, Version 2.0]] (the "License"); you may not use this file except in compliance '
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                   "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                   '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
                   "specific language governing permissions and limitations under the License."),
    ("Apache", "Released under the [[Apache License]]."),
    ("BSD", "Released under the [[BSD License]]."),
    ("BSD-2-Clause", "Released under the [[BSD 2-Clause License]]."),
    ("BSD-3-Clause", "Released under the [[BSD 3-Clause License]]."),
    ("AGPL", "Released under the [[GNU Affero General Public License]]."),
    ("GPL", "Released under the [[GNU General Public License]]."),
    ("LGPL", "Released under the [[GNU Lesser General Public License]]."),
    ("MIT", "Released under the [[MIT License]]."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((name, f"This work is licensed under the [[GNU {kind} General Public License, version {version}]].") for name, _, kind, version in _GNU),
    *((name, _GNU_TERMS.format(*words)) for name, *words in _GNU),
    *((name, (_GNU_TERMS + _GNU_REST).format(*words)) for name, *words in _GNU),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons [[{name} 4.0]] International License.")
      for code, name in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"Creative Commons [[{name} 4.0]] International License") for code, name in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"Licensed under CC [[{code} 4.0]].") for code, _ in _CREATIVE_COMMONS),
)
#: Titles that tell a whole license text from later versions and from other licenses with nearly the same text.
TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International",
    "CC0-1.0": "CC0 1.0 Universal",
    "GPL-2.0": "GNU General Public License Version 2",
    "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}
#: Words of a fingerprint, and neighbouring fingerprints of which one is kept at least.
RUN, WINDOW = 3, 2
#: A passage may be longer than its notice by a quarter, or by this many words if that is more.
SLACK = 4
_BREAKS = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])
# A cell of an alignment holds its score, its matched words and its first word in one number, so the largest is the best.
_GAP, _WORD = 1 << 40, 1 << 20
_MATCH = 4 * _GAP + _WORD


@cache
def known_notices() -> tuple[tuple[str, str], ...]:
    """The short notices and the whole license texts, as (license, text) with telling words in double brackets."""
    whole = []
    for file in sorted(files("ledgerstar.llm").joinpath("notices").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        if title := TITLES.get(name):
            text = re.sub(r"\W+".join(re.findall(r"\w+", title)), r"[[\g<0>]]", text, count=1, flags=re.IGNORECASE)
        whole.append((name, text))
    return SHORT_NOTICES + tuple(whole)


def word_hashes(text: str) -> np.ndarray:
    return find_words(pa.array([text.encode()], pa.binary()), lower=True, space=_BREAKS).hashes()


def winnow(words: np.ndarray, run: int, window: int) -> dict[int, int]:
    """Place and hash of the smallest fingerprint in every window of neighbouring fingerprints of ``run`` words."""
    prints = sequence_hashes(words, np.arange(max(len(words) - run + 1, 0)), run)
    if not len(prints):
        return {}
    views = np.lib.stride_tricks.sliding_window_view(prints, min(window, len(prints)))
    kept = np.unique(np.arange(len(views)) + views.argmin(axis=1))
    return dict(zip(kept.tolist(), prints[kept].tolist()))


def places_of(phrase: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where the words hold the phrase unbroken."""
    if not 0 < len(phrase) <= len(words):
        return np.zeros(0, np.int64)
    return np.flatnonzero((np.lib.stride_tricks.sliding_window_view(words, len(phrase)) == phrase).all(axis=1))


class Passage(NamedTuple):
    """Words ``first`` to ``end`` of a text, of which ``matched`` are words of the notice."""

    matched: int
    first: int
    end: int


class Notice:
    """The words of a notice, its telling phrases and its fingerprints.

    A notice with telling phrases is indexed by the longest of them: as it must
    stand unbroken in the text, one of its fingerprints is always found.
    Others are indexed whole, and a tenth of their fingerprints must be found
    near the same place.
    """

    def __init__(self, name: str, text: str, percent: int):
        self.name, self.words = name, word_hashes(text)
        self.size = len(self.words)
        self.needed = max(1, -(-percent * self.size // 100))
        self.slack = max(SLACK, self.size // 4)
        self.vocabulary = np.unique(self.words)
        self.telling = [phrase for phrase in map(word_hashes, re.findall(r"\[\[(.+?)\]\]", text, re.DOTALL)) if len(phrase)]
        indexed = max(self.telling, key=len, default=self.words)
        self.run = min(RUN, len(indexed))
        window = max(1, min(WINDOW, len(indexed) - self.run + 1))
        self.prints = {start + place: value for start in places_of(indexed, self.words).tolist()
                       for place, value in winnow(indexed, self.run, window).items()}
        self.fewest = 1 if self.telling else max(1, len(self.prints) // 10)

    def align(self, text: np.ndarray, low: int, high: int, start: int) -> Passage:
        """The best alignment with words ``low`` to ``high`` of a text in which the notice starts near ``start``.

        A matched word counts 4, a missing or an additional one -1.
        """
        width, base = 2 * self.slack + 1, start - self.slack
        near = np.zeros(self.size + width, np.uint64)
        low, high = max(low, base), min(high, base + len(near))
        near[low - base:high - base] = text[low:high]
        steps = np.arange(width, dtype=np.int64)
        gaps, row, lost = steps * _GAP, np.zeros(width, np.int64), np.zeros(width, np.int64)
        best, end = 0, 0
        for i, word in enumerate(self.words):
            lost[:-1] = row[1:] - _GAP
            row = np.maximum(np.where(near[i:i + width] == word, np.maximum(row, steps + i) + _MATCH, 0), lost)
            row = np.maximum(np.maximum.accumulate(row + gaps) - gaps, 0)
            at = int(row.argmax())
            if (value := int(row[at])) > best or value == best and i + at + 1 < end:
                best, end = value, i + at + 1
        return Passage(best % _GAP // _WORD, base + best % _WORD, base + end)

    def around(self, text: np.ndarray, seed: int, place: int) -> Passage | None:
        """The best passage that has text word ``seed``, which is like word ``place`` of the notice."""
        start = seed - place
        low, high = max(0, start - self.slack), min(len(text), start + self.size + self.slack)
        while among(text[low:high], self.vocabulary)[1].sum() >= self.needed:
            passage = self.align(text, low, high, start)
            if passage.first <= seed < passage.end:
                return passage if self.holds(text, passage) else None
            if not passage.matched:
                return None
            low, high = (low, passage.first) if seed < passage.first else (passage.end, high)
        return None

    def holds(self, text: np.ndarray, passage: Passage) -> bool:
        words = text[passage.first:passage.end]
        return self.needed <= passage.matched and len(words) <= self.size + self.slack and all(len(places_of(phrase, words)) for phrase in self.telling)

    def find(self, text: np.ndarray, seeds: list[tuple[int, int]]) -> Iterator[Passage]:
        """Passages at the (text word, word of the notice) pairs at which fingerprints agree."""
        starts = np.sort([seed - place for seed, place in seeds])
        limit, tried = 0, None
        for seed, place in sorted(seeds):
            start = seed - place
            if seed < limit or start == tried:
                continue
            if np.diff(np.searchsorted(starts, [start - self.slack, start + self.slack + 1]))[0] < self.fewest:
                continue
            tried = start
            if passage := self.around(text, seed, place):
                limit = passage.end
                yield passage


def among(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of every value in a sorted array, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


class NoticeIndex:
    """The inverted index: for every fingerprint, the notices that have it and where."""

    def __init__(self, notices: tuple[tuple[str, str], ...], percent: int):
        self.notices = [Notice(name, text, percent) for name, text in notices]
        self.postings: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        heads: dict[int, set[int]] = defaultdict(set)
        for number, notice in enumerate(self.notices):
            for place, value in notice.prints.items():
                self.postings[notice.run][value].append((number, place))
                heads[notice.run].add(int(notice.words[place]))
        self.postings = {run: dict(found) for run, found in self.postings.items()}
        self.tables = {run: (np.sort(np.array(list(heads[run]), np.uint64)), np.sort(np.array(list(found), np.uint64)))
                       for run, found in self.postings.items()}

    def seeds(self, words: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], list[tuple[int, int]]]:
        """By document and notice, the places at which they share a fingerprint."""
        found = defaultdict(list)
        for run, (heads, prints) in self.tables.items():
            starts, docs = runs(bounds, run)
            first = among(words[starts], heads)[1]
            starts, docs = starts[first], docs[first]
            values = sequence_hashes(words, starts, run)
            hit = among(values, prints)[1]
            for start, doc, value in zip((starts - bounds[docs])[hit].tolist(), docs[hit].tolist(), values[hit].tolist()):
                for number, place in self.postings[run][value]:
                    found[doc, number].append((start, place))
        return found


def best_first(passages: list[tuple[Passage, Notice]]) -> Iterator[tuple[Passage, Notice]]:
    """Leave out passages that overlap one with more matched words, or with as many of a shorter notice."""
    edges: list[int] = []
    for passage, notice in sorted(passages, key=lambda p: (-p[0].matched, p[1].size, p[0], p[1].name)):
        at = bisect_right(edges, passage.first)
        # Edges are the first and end words of what was taken: an even place lies between two passages.
        if at % 2 == 0 and (at == len(edges) or edges[at] >= passage.end):
            edges[at:at] = passage.first, passage.end
            yield passage, notice


def find_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None, percent: int = 75) -> DataFrame:
    """License notices of which a text holds ``percent`` or more of the words, in order.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.
    ``notices`` are (license, text); by default all known ones.  Words of a
    notice in double brackets, such as a license's name and version, must stand
    in the text unbroken.
    Returns ``doc_id``, ``license``, ``first_word`` and ``end_word`` (positions
    in the text; signs part words), ``matched`` words and ``coverage``.  Case
    and signs don't matter.  Where notices overlap, the one with more matched
    words is reported.  Null and empty texts hold none, rows without an id are
    left out, repeated rows are reported each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(known_notices() if notices is None else notices, percent))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_words(part.column("text"), lower=True, space=_BREAKS)
                words, bounds = found.hashes(), found.bounds
                passages = defaultdict(list)
                for (doc, number), seeds in index.seeds(words, bounds).items():
                    notice = index.notices[number]
                    passages[doc] += [(p, notice) for p in notice.find(words[bounds[doc]:bounds[doc + 1]], seeds)]
                ids = int64s(part, "doc_id")
                rows = [(int(ids[doc]), notice.name, p.first, p.end, p.matched, p.matched / notice.size)
                        for doc, some in passages.items() for p, notice in best_first(some)]
                if rows:
                    names = ["doc_id", "license", "first_word", "end_word", "matched", "coverage"]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return texts(docs).where("doc_id is not null").mapInArrow(
        work, "doc_id long, license string, first_word long, end_word long, matched long, coverage double")


def license_notices_job(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_notices(read_table(spark, folder, "documents"))
