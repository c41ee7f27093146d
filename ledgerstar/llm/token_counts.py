"""Token counts of whole texts by a transducer compiled from a byte-level BPE tokenizer.

The transducer reads characters.  Each transition says by how much the number
of tokens changes, so the sum along a text is its token count at every point.
States and transitions are worked out when a text first needs them.

Texts are cut into chunks, mostly words.  A chunk can be entered in few
states; its map tells for each of them the state after it and the tokens
added.  Maps of repeated chunks are known already, and a prefix scan composes
the maps of a text, which gives the state in which every chunk is entered.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.tables import read_table, texts
from ledgerstar.llm.words import Words, WordTable, slices

#: Bytes of text worked on at a time, and how many transitions and chunks a task remembers before it starts afresh.
SLICE_BYTES = 1 << 20
MOST_TRANSITIONS = 300_000
MOST_CHUNKS = 150_000
_NEVER = 1 << 40
_SPACE = 4
#: The rest of a contraction that a pre-token may start with, by its first letter.
_CONTRACTIONS = {"s": "", "t": "", "m": "", "d": "", "r": "e", "v": "e", "l": "l"}


def _byte_signs() -> dict[str, int]:
    """The byte that each sign of a byte-level vocabulary stands for: printable ones themselves, the others from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """What byte-level BPE does within one pre-token, as an automaton over its bytes.

    Cutting a token sequence after any token leaves the encoding of the part
    before it.  So the encoding of a prefix is its last token after the encoding
    of what precedes that token, and a state needs only the last tokens at the
    places where a token that is still open may have begun.
    """

    START = (b"", ((-1, 0),))

    def __init__(self, vocabulary: dict[str, int], merges: list):
        signs = _byte_signs()
        self.token = {bytes(signs[c] for c in text): n for text, n in vocabulary.items() if all(c in signs for c in text)}
        self.open = {token[:i] for token in self.token for i in range(len(token))}
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            both = vocabulary[left], vocabulary[right]
            self.rank[both] = rank
            if vocabulary[left + right] in self.made:
                raise ValueError(f"two merges make the token {left + right!r}")
            self.made[vocabulary[left + right]] = rank, *both
        self.stay: dict[tuple[int, int], bool] = {}
        self.sound: dict[int, bool] = {}

    def _apart(self, left: int, right: int, limit: int = _NEVER) -> bool:
        """Whether nothing merges across the border of two neighbours before rank ``limit``.

        Takes back the latest merge beside the border again and again, and looks
        whether the tokens then at the border would have merged first.
        """
        until_left = until_right = limit
        while True:
            rank = self.rank.get((left, right), _NEVER)
            # Of equal merges the one further left comes first.
            if rank < until_left and rank <= until_right and rank < limit:
                return False
            made_left, made_right = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_left[0] > made_right[0]:
                until_left, left = made_left[0], made_left[2]
            else:
                until_right, right = made_right[0], made_right[1]

    def _whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        known = self.sound.get(token)
        if known is None:
            made = self.made.get(token)
            known = self.sound[token] = made is None or (
                self._whole(made[1]) and self._whole(made[2]) and self._apart(made[1], made[2], made[0]))
        return known

    def _follows(self, last: int, token: int) -> bool:
        """Whether ``token`` can be the next one after ``last``; -1 stands for the start of a pre-token."""
        known = self.stay.get((last, token))
        if known is None:
            known = self.stay[last, token] = self._whole(token) and (last < 0 or self._apart(last, token))
        return known

    def feed(self, state: tuple, data: bytes) -> tuple[tuple, int]:
        """The state after more bytes, and by how much the number of tokens has changed."""
        change = 0
        for byte in data:
            text, ends = state[0] + bytes([byte]), state[1]
            for at, (last, count) in enumerate(ends):
                if (token := self.token.get(text[at:])) is not None and self._follows(last, token):
                    break
            more = count + 1
            first = 0
            while text[first:] not in self.open:
                first += 1
            state = text[first:], (*((last, count - more) for last, count in ends[first:]), (token, 0))
            change += more
        return state, change


class Transducer:
    """Counts tokens character by character, pre-tokens included.

    A state is the kind of pre-token being read with what its encoding still
    depends on.  White space stays open until the next character shows whether
    its last sign belongs to what follows.
    """

    def __init__(self, tokenizer: str):
        from tokenizers.pre_tokenizers import ByteLevel

        found = json.loads(tokenizer)
        model, cut = found["model"], found["pre_tokenizer"]
        plain = (found.get("normalizer") is None and cut["type"] == "ByteLevel" and not cut["add_prefix_space"] and cut.get("use_regex", True)
                 and model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
        if not plain or any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in found["added_tokens"]):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        self.special = [t["content"] for t in found["added_tokens"]]
        self.merges = Merges(model["vocab"], model["merges"])
        self.cut = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self.kinds: dict[str, str] = {}
        #: The states in which a chunk may be entered: nothing open, or an apostrophe that may begin a contraction.
        self.states = [("closed",), ("quote", self.merges.feed(Merges.START, b"'")[0])]
        self.number = {s: i for i, s in enumerate(self.states)}
        self.steps: dict[int, int] = {}

    def kind(self, char: str) -> str:
        """The class of a character: the library itself tells with what it stays together."""
        known = self.kinds.get(char)
        if known is None:
            known = next((k for k, c in (("letter", "a"), ("digit", "1"), ("other", "!")) if len(self.cut(c + char)) == 1), "space")
            self.kinds[char] = known
        return known

    def _begin(self, char: str) -> tuple[tuple, int]:
        kind = self.kind(char)
        inner, change = self.merges.feed(Merges.START, char.encode())
        if char == "'":
            return ("quote", inner), change
        return (("space", -change, char, inner) if kind == "space" else (kind, inner)), change

    def _step(self, state: tuple, char: str) -> tuple[tuple, int]:
        kind, feed = self.kind(char), self.merges.feed
        if state[0] == "space":
            _, without_last, last, inner = state
            if kind == "space":
                inner, change = feed(inner, char.encode())
                return ("space", -change, char, inner), change
            if last == " ":
                inner, change = feed(Merges.START, (" " + char).encode())
                return (kind, inner), without_last + change
            after, change = self._begin(char)
            return after, without_last + feed(Merges.START, last.encode())[1] + change
        if state[0] == "quote":
            if kind == "other":
                inner, change = feed(state[1], char.encode())
                return ("other", inner), change
            if _CONTRACTIONS.get(char) == "":
                return ("closed",), feed(state[1], char.encode())[1]
            after, change = self._begin(char)
            return (("half", char, after[1], change) if char in _CONTRACTIONS else after), change
        if state[0] == "half":
            _, first, inner, count = state
            if char == _CONTRACTIONS[first]:
                return ("closed",), feed(Merges.START, f"'{first}{char}".encode())[1] - 1 - count
            state = "letter", inner
        if state[0] == kind:
            inner, change = feed(state[1], char.encode())
            return (kind, inner), change
        return self._begin(char)

    def run(self, state: int, text: str) -> tuple[int, int]:
        """Read a text from a state: the state after it, and the tokens added."""
        total, steps = 0, self.steps
        for char in text:
            key = state << 21 | ord(char)
            step = steps.get(key)
            if step is None:
                after, change = self._step(self.states[state], char)
                number = self.number.setdefault(after, len(self.states))
                if number == len(self.states):
                    self.states.append(after)
                step = steps[key] = number << 16 | change + 0x8000
            state = step >> 16
            total += (step & 0xFFFF) - 0x8000
        return state, total

    def forget(self) -> None:
        """Drop all but the states in which chunks are entered."""
        del self.states[2:]
        self.number = {s: i for i, s in enumerate(self.states)}
        self.steps.clear()


def scan(maps: np.ndarray) -> np.ndarray:
    """Compose maps with all maps before them: row ``i`` becomes the state after map ``i`` for each state at the start.

    Doubles the reach of every row per round, and ends once no row depends on its start.
    """
    maps, reach = maps.copy(), 1
    while reach < len(maps) and (maps != maps[:, :1]).any():
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    return maps


class Counter:
    """Counts the tokens of text columns, remembering the maps of the chunks it has met."""

    def __init__(self, tokenizer: str):
        self.machine = Transducer(tokenizer)
        kinds = [self.machine.kind(chr(b)) for b in range(128)]
        self.kind = np.array([{"letter": 1, "digit": 2, "other": 3, "space": _SPACE}[k] for k in kinds] + [0] * 128, np.uint8)
        wide = [c for c in map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x2100), 0x3000]) if self.machine.kind(c) == "space"]
        self.wide_spaces = [int.from_bytes(c.encode(), "big") for c in wide]
        self.forget()

    def forget(self) -> None:
        self.table = WordTable(MOST_CHUNKS)
        self.after, self.added = np.zeros((0, 2), np.int8), np.zeros((0, 2), np.int32)

    def chunks(self, column: pa.Array) -> Words:
        """Cut texts before white space, and between ASCII letters, digits and other signs."""
        width = np.int64 if pa.types.is_large_binary(column.type) else np.int32
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, width, len(column) + 1, column.offset * np.dtype(width).itemsize).astype(np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
        at = at - at[0]
        kind = self.kind[raw]
        before, here = kind[:-1], kind[1:]
        cut = np.zeros(len(raw), bool)
        np.logical_and(here != before, (here == _SPACE) | (before != _SPACE) & (before > 0) & (here > 0), out=cut[1:])
        # White space beyond ASCII belongs to the white space after it.
        wide = np.flatnonzero(cut[3:] & (before[2:] == 0)) + 3
        for size in (2, 3):
            code = sum(raw[wide - i].astype(np.int64) << 8 * (i - 1) for i in range(1, size + 1))
            cut[wide[np.isin(code, self.wide_spaces)]] = False
        cut[at[:-1][at[:-1] < at[1:]]] = True
        starts = np.flatnonzero(cut)
        return Words(raw, starts, np.r_[starts[1:], len(raw)][:len(starts)], np.searchsorted(starts, at))

    def learn(self) -> None:
        """Work out the maps of the chunks met since the last call."""
        run, after, added = self.machine.run, [], []
        for chunk in self.table.fresh:
            text = chunk.decode()
            state, total = run(0, text)
            after.append(state == 1)
            added.append(total)
            if text[0] in _CONTRACTIONS:
                state, total = run(1, text)
            after.append(state == 1)
            added.append(total)
        self.table.fresh = []
        self.after = np.concatenate([self.after, np.array(after, np.int8).reshape(-1, 2)])
        self.added = np.concatenate([self.added, np.array(added, np.int32).reshape(-1, 2)])
        if len(self.machine.steps) > MOST_TRANSITIONS:
            self.machine.forget()

    def _plain(self, column: pa.Array) -> np.ndarray:
        if self.table.full:
            self.forget()
        found = self.chunks(column)
        chunk = self.table.number(found, found.hashes())
        self.learn()
        if not len(chunk):
            return np.zeros(len(column), np.int64)
        some = np.diff(found.bounds) > 0
        maps = self.after[chunk].astype(np.int64)
        # What follows a text starts with nothing open.
        maps[found.bounds[1:][some] - 1] = 0
        added = self.added[chunk, np.r_[0, scan(maps)[:-1, 0]]].astype(np.int64)
        out = np.zeros(len(column), np.int64)
        out[some] = np.add.reduceat(added, found.bounds[:-1][some])
        return out

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Tokens of every text; a special token's text inside it counts as that one token."""
        special = [s.encode() for s in self.machine.special]
        column = pc.fill_null(column, b"")
        rows = np.zeros(len(column), bool)
        for sign in special:
            rows |= pc.match_substring(column, sign).to_numpy(zero_copy_only=False)
        if not rows.any():
            return self._plain(column)
        split = re.compile(b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))).split
        parts = [split(text) if cut else [text] for text, cut in zip(column.to_pylist(), rows)]
        sizes = np.array([len(p) for p in parts])
        counts = self._plain(pa.array([p for part in parts for p in part], pa.large_binary()))
        return np.add.reduceat(counts, np.cumsum(sizes) - sizes) + sizes - 1


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every whole text, as the tokenizers library gives them.

    ``tokenizer`` is the JSON of a byte-level BPE tokenizer.  Null and empty
    texts have no bytes and no tokens; repeated rows are counted each, and a
    row without an id keeps its null.  Columns of ``docs`` other than
    ``doc_id`` and ``text`` are ignored.  An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                counter = counter or Counter(shared.value)
                column = part.column("text")
                size = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), size, pa.array(counter(column))], ["doc_id", "n_bytes", "n_tokens"])

    return texts(docs).mapInArrow(work, "doc_id long, n_bytes long, n_tokens long")


def token_counts_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of all documents, and which have more than ``limit`` tokens."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    return count_tokens(read_table(spark, folder, "documents"), tokenizer).withColumn("over_limit", F.col("n_tokens") > limit)
