"""Byte-level BPE: encoding by merge ranks, and decoding.

All distinct pre-tokens of a batch are merged together.  A queue keeps, per
merge rank, the places where that merge applies; the lowest rank is always
next, so each pre-token sees its own merges in order.  The work grows with the
number of merges, whatever the length of a single pre-token.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.tables import read_table, texts
from ledgerstar.llm.words import Lists, Words, WordTable, find_words, slices

#: How texts are cut into pre-tokens: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by a task before it starts afresh, and characters cut at a time.
REMEMBERED = 500_000
#: Bytes of text whose new words are worked out together, and that are cut into words together.
LEARN_BYTES = 8 << 20
CUT_BYTES = 1 << 20
_PIECE = 1 << 20


def _distinct(places: np.ndarray) -> np.ndarray:
    places = np.sort(places)
    return places[np.r_[True, places[1:] != places[:-1]]] if len(places) else places


class RankQueue:
    """Places waiting for a merge, in one bucket per rank, under a bitmap of non-empty buckets.

    Each bit of an upper level tells whether the 64 bits below hold any, so the
    lowest rank is found by one find-first-set per level.
    """

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels = []
        while not self.levels or len(self.levels[-1]) > 1:
            ranks = -(-ranks // 64)
            self.levels.append([0] * ranks)

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        heads = np.flatnonzero(np.r_[True, ranks[1:] != ranks[:-1]]) if len(ranks) else ()
        ends = [*heads[1:], len(ranks)]
        for rank, a, b in zip(ranks[heads].tolist() if len(ranks) else (), heads, ends):
            held = self.buckets.get(rank)
            if held is not None:
                held.append(places[a:b])
                continue
            self.buckets[rank] = [places[a:b]]
            for level in self.levels:
                word = level[rank >> 6]
                level[rank >> 6] = word | 1 << (rank & 63)
                if word:
                    break
                rank >>= 6

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its places, or None when nothing waits."""
        if not self.levels[-1][0]:
            return None
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            rank = rank << 6 | (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            level[at >> 6] &= ~(1 << (at & 63))
            if level[at >> 6]:
                break
            at >>= 6
        held = self.buckets.pop(rank)
        return rank, held[0] if len(held) == 1 else np.concatenate(held)


class BytePairs:
    """A vocabulary of byte strings by rank, with the merges it allows."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.token = [b""] * self.size
        merges = []
        for token, rank in ranks.items():
            self.token[rank] = token
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    merges.append((left * self.size + right, rank))
        merges.sort()
        self.pairs = np.array([p for p, _ in merges] + [np.iinfo(np.int64).max], np.int64)
        self.merged = np.array([r for _, r in merges] + [-1], np.int64)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.whole = ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = left * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def encode(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all parts in a row, and how many each part has."""
        sizes = np.array([len(p) for p in parts], np.int64)
        ids = self.single[np.frombuffer(b"".join(parts), np.uint8)]
        n = len(ids)
        after = np.arange(1, n + 1)
        after[np.cumsum(sizes)[sizes > 0] - 1] = n
        before = np.full(n + 1, -1)
        before[after[after < n]] = np.flatnonzero(after < n)
        alive = np.ones(n, bool)
        waiting = np.full(n + 1, -1)
        queue = RankQueue(self.size)

        def renew(places: np.ndarray) -> None:
            follow = after[places]
            has = follow < n
            waiting[places[~has]] = -1
            places, follow = places[has], follow[has]
            rank = self._rank(ids[places], ids[follow])
            waiting[places] = rank
            queue.push(rank[rank >= 0], places[rank >= 0])

        renew(np.arange(n))
        while (item := queue.pop()) is not None:
            rank, places = item
            # Entries whose pair has changed since are stale.
            places = _distinct(places[waiting[places] == rank])
            if len(places) > 1:
                # Overlapping places, as in "aaa", merge from the left: every other one of a chain.
                chained = np.r_[False, after[places[:-1]] == places[1:]]
                if chained.any():
                    nth = np.arange(len(places))
                    places = places[(nth - np.maximum.accumulate(np.where(chained, 0, nth))) % 2 == 0]
            if not len(places):
                continue
            gone = after[places]
            ids[places] = rank
            alive[gone] = False
            waiting[gone] = -1
            follow = after[gone]
            after[places] = follow
            before[follow] = places
            before[n] = -1
            left = before[places]
            renew(_distinct(np.concatenate([places, left[left >= 0]])))
        part = np.repeat(np.arange(len(parts)), sizes)
        return ids[alive].astype(np.int32), np.bincount(part[alive], minlength=len(parts))


class _Numbers(dict):
    """Numbers strings in the order they are first met."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number

    def since(self, number: int) -> list[str]:
        return [key for key, _ in zip(reversed(self), range(len(self) - number))][::-1]


class _Encoder:
    """Encodes texts through their distinct words, each worked out once with the space or line end before it.

    A pre-token never spans a single space between two other characters except
    as its own first character, nor a line end between two such characters.
    Texts with other white space are cut by the pattern as a whole.
    """

    def __init__(self, pairs: BytePairs, pattern: str):
        self.pairs, self.split = pairs, regex.compile(pattern).findall
        self.words = WordTable(REMEMBERED)
        self.parts = _Numbers()
        self.of_word, self.of_part = Lists(), Lists()
        self.odd = np.zeros(0, np.int32)

    def number(self, part: pa.RecordBatch) -> tuple[list[np.ndarray], list[int]]:
        """The words of each text as numbers, and which texts have other white space than single signs."""
        column = part.column("text")
        found = find_words(column)
        data, starts, ends, bounds = found.data, found.starts, found.ends, found.bounds
        heads = bounds[:-1][np.diff(bounds) > 0]
        before = data[starts - 1] if len(starts) else np.zeros(0, np.uint8)
        strange = (starts != np.r_[0, ends[:-1]][:len(starts)] + 1) | (before != 0x20) & (before != 0x0A)
        strange[heads], before[heads] = False, 0
        # A word's piece starts with the sign before it.
        pieces = Words(data, starts - (before > 0), ends, bounds)
        known = len(self.words.known)
        numbers = self.words.number(pieces, found.hashes() + before.astype(np.uint64))
        fresh = self.words.fresh[known - len(self.words.known):] if len(self.words.known) > known else []
        odd = [known + i for i, w in enumerate(fresh) if len((w[1:] if w[:1] in b" \n" else w).decode().strip()) !=
               len((w[1:] if w[:1] in b" \n" else w).decode())] if fresh else []
        self.odd = np.concatenate([self.odd, np.array(odd, np.int32)])
        if len(self.odd):
            strange |= np.isin(numbers, self.odd)
        sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        text_start = np.cumsum(sizes) - sizes
        some = np.diff(bounds) > 0
        whole = sizes == 0
        whole[some] = (starts[heads] == text_start[some]) & (ends[bounds[1:][some] - 1] == (text_start + sizes)[some])
        bad = np.concatenate([[0], np.cumsum(strange)])
        irregular = np.flatnonzero(~whole | (bad[bounds[1:]] > bad[bounds[:-1]]))
        return [numbers[a:b] for a, b in zip(bounds, bounds[1:])], irregular.tolist()

    def encode(self, batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Token ids of the texts, part by part: the rows, all their ids, and where each text's begin."""
        cut, strange = [], []
        for part in slices(batch, "text", CUT_BYTES):
            numbers, irregular = self.number(part)
            whole = {i: np.fromiter(map(self.parts.__getitem__, self._irregular(part.column("text")[i].as_py().decode())), np.int64)
                     for i in irregular}
            cut.append((part, numbers))
            strange.append(whole)
        self.learn()
        for (part, numbers), whole in zip(cut, strange):
            # Runs of regular texts are looked up at once.
            flat, sizes = self.of_word.take(np.concatenate(numbers))
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *map(len, numbers)])]
            if whole:
                lists = [self.of_part.take(whole[i])[0] if i in whole else flat[a:b] for i, (a, b) in enumerate(zip(ends, ends[1:]))]
                flat, ends = np.concatenate(lists), np.cumsum([0, *map(len, lists)])
            yield part, flat, ends

    def _irregular(self, text: str) -> Iterator[str]:
        """Cut a text by the pattern, in stretches of about a million characters that end before a single space."""
        at = 0
        while len(text) - at > _PIECE and (cut := regex.compile(r"(?<=\S) (?=\S)").search(text, at + _PIECE)):
            yield from self.split(text[at:cut.start()])
            at = cut.start()
        yield from self.split(text[at:])

    def learn(self) -> None:
        """Work out the words and pre-tokens met since the last call."""
        split, parts, numbers, counts = self.split, self.parts, [], []
        for word in self.words.fresh:
            found = split(word.decode())
            counts.append(len(found))
            numbers.extend(map(parts.__getitem__, found))
        self.words.fresh = []
        self.of_part.add(*self.pairs.encode([p.encode() for p in parts.since(len(self.of_part.sizes))]))
        ids, sizes = self.of_part.take(np.array(numbers, np.int64))
        total = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum([0, *counts])]
        self.of_word.add(ids, np.diff(total))


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())}


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, carry_digest: bool = False) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of each whole text.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.  Null
    and empty texts have no ids.  Repeated rows are encoded each.
    ``carry_digest`` adds ``text_crc32`` of the text's bytes.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        coder = _Encoder(pairs, pattern)
        for batch in chain.from_iterable(slices(b, "text", LEARN_BYTES) for b in batches):
            if coder.words.full:
                coder = _Encoder(pairs, pattern)
            for part, ids, ends in coder.encode(batch):
                listed = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))
                rest = [part.column(c) for c in part.schema.names if c != "text"]
                names = [c for c in part.schema.names if c != "text"]
                yield from pa.Table.from_arrays([*rest, listed], [*names, "ids"]).to_batches(1000)

    digest = F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias("text_crc32")
    schema = "doc_id long, text_crc32 long, ids array<int>" if carry_digest else "doc_id long, ids array<int>"
    return texts(docs, *([digest] if carry_digest else [])).mapInArrow(work, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The input with ``decoded``, the bytes that ``ids`` stand for; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: text for text, rank in shared.value.items()}.__getitem__
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            ids = batch.column("ids")
            done = pa.array([b"".join(map(token, i.values.to_pylist())) if i.is_valid else None for i in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, done], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{name}` {kind}" for name, kind in encoded.dtypes if name != "decoded")
    return encoded.drop("decoded").mapInArrow(work, f"{fields}, decoded binary")


def token_digests_job(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode every document and decode it again: number of tokens, digests of the ids and of the decoded bytes."""
    ranks = load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    coded = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
