"""Token ids of a corpus in compact files, in document order.

Ids are numbered by how often they occur, so that common ones take one byte.
A block holds documents one after the other: their ids and lengths, then two
bits per token that tell how many bytes it takes, then the bytes themselves.
The ranking of the ids lies beside the files.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.files import read_files, write_blocks
from ledgerstar.llm.groups import written
from ledgerstar.llm.tables import binaries, compressed, decompressed, read_table, shuffle_width, texts
from ledgerstar.llm.words import Lists, Words, WordTable, find_words, slices
from ledgerstar.session import run_workspace

#: Bytes of text worked on at a time, and words a task remembers before it starts afresh.
SLICE_BYTES = 2 << 20
MOST_WORDS = 400_000
#: Rules of a tokenizer under which letters, digits and signs are always separate tokens and case does not matter.
_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]}
_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True,
          "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}}
_SPECIAL = re.compile(r"<\|[a-z]+\|>")
#: Words of letters that are single characters in any normal form, and how many of them are encoded as one text.
_PLAIN = re.compile(rb"(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
_JOINED = 50
#: Kinds of bytes: letters, digits, signs, and others, next to which nothing is cut (an apostrophe may begin an ending).
_LETTER, _DIGIT, _SIGN = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = _SIGN
_KINDS[0x30:0x3A] = _DIGIT
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KINDS[0x27] = 0
#: Tokens per block, and the sign that ends one.
BLOCK_TOKENS = 1 << 20
END = "\n"
_HEAD = "<4sIQQ"
_HEAD_SIZE = struct.calcsize(_HEAD)
_MAGIC = b"TIDS"
#: Bytes taken by each of the four tokens that a control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    codes = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    codes[:len(values)] = extra
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    width = int(extra.max(initial=0)) + 1
    grid = np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4)[:, :width]
    return control.tobytes(), grid[np.arange(width) <= extra[:, None]].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """The numbers again: lengths by table lookup, then one gather per byte."""
    sizes = _LENGTHS[control].reshape(-1)[:count]
    starts = np.cumsum(sizes) - sizes
    out = data[starts].astype(np.uint32)
    for i in range(1, 4):
        longer = np.flatnonzero(sizes > i)
        out[longer] |= data[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return out


def squeeze(values: np.ndarray, bounds: np.ndarray) -> Iterator[bytes]:
    """Unsigned 32-bit numbers of each document, compressed: they are stored and shuffled before their ranks are known."""
    kind = "<u2" if values.max(initial=0) < 1 << 16 else "<u4"
    width, raw = np.dtype(kind).itemsize, memoryview(values.astype(kind).tobytes())
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        yield bytes([width]) + compressed(raw[a * width:b * width])


def unsqueeze(packed: bytes) -> np.ndarray:
    """The numbers of one document again."""
    return np.frombuffer(decompressed(memoryview(packed)[1:]), f"<u{packed[0]}").astype(np.uint32)


class WordCoder:
    """Token ids of single words by the public library.

    For a tokenizer with the rules above, words are cut where a letter, a digit
    and a sign meet, so that far fewer distinct ones remain, and plain words
    skip the normal form and the split pattern, which leave them as they are.
    Any other tokenizer gets whole words.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        rules = json.loads(tokenizer)
        self.full, self.plain = Tokenizer.from_str(tokenizer), None
        self.special = [t["content"] for t in rules["added_tokens"]]
        suffix = rules["model"].get("end_of_word_suffix")
        if (suffix and rules["normalizer"] == _NORMALIZER and rules["pre_tokenizer"] == {"type": "Sequence", "pretokenizers": [_SPLIT, _BYTES]}
                and all(_SPECIAL.fullmatch(s) for s in self.special)):
            split = {"type": "Sequence", "pretokenizers": [{"type": "WhitespaceSplit"}, _BYTES]}
            self.plain = Tokenizer.from_str(json.dumps(rules | {"normalizer": None, "pre_tokenizer": split}))
            vocabulary = self.full.get_vocab()
            self.last = np.zeros(max(vocabulary.values()) + 1, bool)
            self.last[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def cut(self, words: Words) -> Words:
        """The words in pieces that have the same token ids one by one."""
        raw = words.data
        if self.plain is None or not len(raw):
            return words
        kinds = _KINDS[raw]
        lead = np.flatnonzero(raw[:-1] == 0xC3)
        lead = lead[(raw[lead + 1] != 0x97) & (raw[lead + 1] != 0xB7)]
        kinds[lead] = kinds[lead + 1] = _LETTER
        before, after = kinds[:-1], kinds[1:]
        border = np.concatenate([[False], (before > 0) & (after > 0) & ((before != after) | (before == _DIGIT))])
        border[words.starts] = False
        text = raw.tobytes()
        for special in self.special:
            at = text.find(special.encode())
            while at >= 0:
                border[at + 1:at + len(special)] = False
                at = text.find(special.encode(), at + 1)
        # A capital before a mark may have no composed form where its small letter has one.
        capital = (raw >= 0x41) & (raw <= 0x5A)
        capital[:-1] &= raw[1:] < 0x80
        inside = np.flatnonzero(border)
        starts = np.sort(np.concatenate([words.starts, inside]))
        ends = np.sort(np.concatenate([words.ends, inside]))
        return Words(raw + (capital.astype(np.uint8) << 5), starts, ends, np.searchsorted(starts, np.append(words.starts, len(raw))[words.bounds]))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each has."""
        simple = np.array([self.plain is not None and _PLAIN.fullmatch(w) is not None for w in words], bool)
        plain = [words[i] for i in np.flatnonzero(simple)]
        texts_ = [b" ".join(plain[i:i + _JOINED]).decode().lower() for i in range(0, len(plain), _JOINED)]
        found = self._ids(self.plain, texts_)[0] if plain else np.zeros(0, np.int32)
        ends = np.flatnonzero(self.last[found]) + 1 if plain else np.zeros(0, np.int64)
        if len(ends) != len(plain):
            # Some word's last token is not in the vocabulary.
            return self._ids(self.full, [w.decode() for w in words])
        both = Lists()
        both.add(found, np.diff(ends, prepend=0))
        both.add(*self._ids(self.full, [words[i].decode() for i in np.flatnonzero(~simple)]))
        place = np.empty(len(words), np.int64)
        place[np.concatenate([np.flatnonzero(simple), np.flatnonzero(~simple)])] = np.arange(len(words))
        return both.take(place)

    @staticmethod
    def _ids(coder, texts_: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in coder.encode_batch_fast(texts_, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(ids), np.int32), np.fromiter(map(len, ids), np.int64)


def tokenize(docs: DataFrame, tokenizer: str, end_id: int | None) -> DataFrame:
    """``doc_id`` and ``ids``: the token ids of each text as packed by ``squeeze``.

    ``tokenizer`` is the JSON of a tokenizer for which white space only
    separates words, so that each distinct word is encoded once per task.  Null
    and empty texts have ``end_id`` alone, or no ids without it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        coder, table, known = WordCoder(shared.value), WordTable(MOST_WORDS), Lists()
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                if table.full:
                    table, known = WordTable(MOST_WORDS), Lists()
                found = coder.cut(find_words(part.column("text")))
                numbers = table.number(found, found.hashes())
                known.add(*coder.encode(table.fresh))
                table.fresh = []
                flat, sizes = known.take(numbers)
                ends = np.concatenate([[0], np.cumsum(sizes)])[found.bounds]
                if end_id is not None:
                    flat, ends = np.insert(flat, ends[1:], end_id), ends + np.arange(len(ends))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), binaries(squeeze(flat, ends))], ["doc_id", "ids"])

    return texts(docs).mapInArrow(work, "doc_id long, ids binary")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            found = np.bincount(np.concatenate([unsqueeze(x) for x in batch.column("ids").slice(at, 500).to_pylist()]), minlength=len(total))
            found[:len(total)] += total
            total = found
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["id", "n"])


def write_ids(encoded: DataFrame, path: str) -> None:
    """Write ``doc_id`` and ``ids`` of ``tokenize`` to files under ``path``, in ascending order of ``doc_id``.

    Rows without an id are left out.  Documents that share an id are all
    written, one after the other in no fixed order.
    """
    spark = encoded.sparkSession
    counts = encoded.select("ids").mapInArrow(_count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One row per id of the vocabulary: small whatever the corpus.
    ranking = [r["id"] for r in counts.orderBy(F.desc("n"), "id").collect()]
    spark.createDataFrame([(i, x) for i, x in enumerate(ranking)], "rank long, id long").coalesce(1).write.parquet(f"{path}/ranking")
    place = np.zeros(max(ranking, default=0) + 1, np.uint32)
    place[ranking] = np.arange(len(ranking))
    ranks = spark.sparkContext.broadcast(place)

    def block(ids: list[int], parts: list[np.ndarray]) -> bytes:
        control, data = pack(ranks.value[np.concatenate(parts)])
        sizes = np.array([len(p) for p in parts], "<u8")
        head = struct.pack(_HEAD, _MAGIC, len(ids), len(control), len(data))
        return b"".join([head, np.array(ids, "<i8").tobytes(), sizes.tobytes(), control, data, END.encode()])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, size = [], [], 0
        for batch in batches:
            for doc, packed in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids.append(doc)
                parts.append(unsqueeze(packed.as_py()))
                size += len(parts[-1])
                if size >= BLOCK_TOKENS:
                    yield pa.RecordBatch.from_arrays([binaries([block(ids, parts)])], ["block"])
                    ids, parts, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([binaries([block(ids, parts)])], ["block"])

    ordered = encoded.where(F.col("doc_id").isNotNull()).repartitionByRange(shuffle_width(spark), "doc_id").sortWithinPartitions("doc_id")
    write_blocks(ordered.mapInArrow(work, "block binary"), f"{path}/ids", END)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (tokens of all documents before it) and ``ids``, little-endian 32-bit numbers, from files of ``write_ids``."""
    ranking = [r["id"] for r in spark.read.parquet(f"{path}/ranking").orderBy("rank").collect()]
    shared = spark.sparkContext.broadcast(np.array(ranking, np.uint32))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                raw, at, before = np.frombuffer(content.as_buffer(), np.uint8), 0, 0
                while at < len(raw):
                    _, docs, controls, size = struct.unpack(_HEAD, raw[at:at + _HEAD_SIZE].tobytes())
                    edges = at + _HEAD_SIZE + np.cumsum([0, 8 * docs, 8 * docs, controls, size])
                    ids, sizes, control, data = (raw[a:b] for a, b in zip(edges, edges[1:]))
                    at = int(edges[-1]) + 1
                    ends = np.cumsum(np.concatenate([[0], np.frombuffer(sizes.tobytes(), "<i8")]))
                    tokens = shared.value[unpack(control, data, int(ends[-1]))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * docs), pa.array(np.frombuffer(ids.tobytes(), "<i8")), pa.array(before + ends[:-1]),
                         binaries(tokens[a:b].tobytes() for a, b in zip(ends, ends[1:]))], ["path", "doc_id", "start", "ids"])
                    before += int(ends[-1])

    files = read_files(spark, f"{path}/ids")
    found = files.mapInArrow(work, "path string, doc_id long, start long, ids binary")
    # Files are named in document order; each starts where those before it end.
    sizes = files.mapInArrow(_file_sizes, "path string, total long")
    offsets = sizes.select("path", (F.sum("total").over(Window.orderBy(F.regexp_extract("path", r"part-(\d+)", 1).cast("long"))) - F.col("total")).alias("before"))
    # One row per file, so that the ids themselves need no shuffle.
    return found.join(F.broadcast(offsets), "path").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def _file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens of each file, from the heads of its blocks."""
    for batch in batches:
        totals = []
        for content in batch.column("content"):
            raw, at, total = content.as_buffer(), 0, 0
            while at < len(raw):
                _, docs, controls, size = struct.unpack(_HEAD, raw[at:at + _HEAD_SIZE])
                lengths = at + _HEAD_SIZE + 8 * docs
                total += int(np.frombuffer(raw[lengths:lengths + 8 * docs], "<i8").sum())
                at = lengths + 8 * docs + controls + size + 1
            totals.append(total)
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(totals, pa.int64())], ["path", "total"])


def token_files_job(spark: SparkSession, folder: str, tokenizer_path: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the token ids of all documents to files and report, from the files, where each document lies."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = run_workspace(spark, "token-files")
    write_ids(written(tokenize(read_table(spark, folder, "documents"), tokenizer, end_id), "tokens"), path)
    return read_ids(spark, path).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
