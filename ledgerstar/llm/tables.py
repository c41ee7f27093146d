"""Access to the corpus tables and small helpers for Arrow tasks."""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.words import group_order

PRINTS_SCHEMA = "bucket int, prints binary, docs binary, runs binary, extra binary"
_FLUSH = 1 << 21


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text`` as bytes and the named columns; other columns are left behind at the scan."""
    return docs.select("doc_id", F.col("text").cast("binary").alias("text"), *more)


def shuffle_width(spark: SparkSession) -> int:
    """How many pieces the session deals shuffled data into; bucket counts follow it."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def int64s(batch: pa.RecordBatch | pa.Table, column: str) -> np.ndarray:
    got = batch.column(column)
    got = got.combine_chunks() if isinstance(got, pa.ChunkedArray) else got
    return got.to_numpy(zero_copy_only=False)


def binaries(parts: Iterable[bytes]) -> pa.Array:
    return pa.array(list(parts), pa.binary())


def compressed(raw: bytes | memoryview) -> bytes:
    """One value by zstd, for large values that are stored or shuffled more than once."""
    return struct.pack("<Q", len(raw)) + pa.Codec("zstd", compression_level=1).compress(raw, asbytes=True)


def decompressed(packed: bytes | memoryview) -> bytes:
    size, = struct.unpack_from("<Q", packed)
    return pa.Codec("zstd").decompress(memoryview(packed)[8:], size, asbytes=True) if size else b""


class PrintWriter:
    """Deals (fingerprint, document, extra) triples into buckets by fingerprint, as packed arrays.

    A shuffled row holds a whole block of fingerprints, so the exchange moves a
    few large rows instead of one row per fingerprint.  Documents are stored
    once per run of fingerprints.
    """

    def __init__(self, buckets: int, extra: type = np.uint32):
        self.buckets, self.extra = buckets, np.dtype(extra)
        self.held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, prints: np.ndarray, docs: np.ndarray, extra: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append((prints, docs.astype(np.int64), extra.astype(self.extra)))
        self.size += len(prints)
        if self.size >= _FLUSH:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if not self.size:
            return
        prints, docs, extra = (np.concatenate(x) for x in zip(*self.held))
        self.held, self.size = [], 0
        bucket = bucket_of(prints, self.buckets)
        order = np.argsort(bucket, kind="stable")
        low = prints.astype(np.uint32)[order]
        docs, extra = docs[order], extra[order]
        at = np.searchsorted(bucket[order], np.arange(self.buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(at)):
            d = docs[at[b]:at[b + 1]]
            heads = np.flatnonzero(np.r_[True, d[1:] != d[:-1]])
            rows.append((b, low[at[b]:at[b + 1]].tobytes(), d[heads].tobytes(),
                         np.diff(np.r_[heads, len(d)]).astype(np.uint32).tobytes(), extra[at[b]:at[b + 1]].tobytes()))
        ids, *packed = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int32()), *map(binaries, packed)],
                                         ["bucket", "prints", "docs", "runs", "extra"])


def bucket_of(prints: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket from the upper half of a fingerprint; the lower half tells fingerprints of a bucket apart."""
    return ((prints >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16 if buckets < 1 << 16 else np.uint32)


def gather_prints(batches: Iterator[pa.RecordBatch], extra: type = np.uint32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All triples of one bucket task, equal fingerprints together."""
    prints, docs, runs_, more, buckets = [], [], [], [], []
    for batch in batches:
        for b, p, d, r, e in zip(*(batch.column(i).to_pylist() for i in range(5))):
            prints.append(np.frombuffer(p, np.uint32))
            buckets.append(np.full(len(prints[-1]), b, np.uint32))
            docs.append(np.repeat(np.frombuffer(d, np.int64), np.frombuffer(r, np.uint32)))
            more.append(np.frombuffer(e, extra))
    if not prints:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, extra)
    key = np.concatenate(prints).astype(np.uint64) << np.uint64(32) | np.concatenate(buckets).astype(np.uint64)
    docs, more = np.concatenate(docs), np.concatenate(more)
    order = group_order(key)
    return key[order], docs[order], more[order]


def lists(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of equal keys in a sorted array."""
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return starts, np.diff(np.r_[starts, len(keys)])


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of equal keys from a partition sorted by those keys, one at a time."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [int64s(batch, k) for k in keys]
        change = np.zeros(batch.num_rows, bool)
        for c in cols:
            change[1:] |= c[1:] != c[:-1]
        change[0] = last is not None and last != tuple(c[0] for c in cols)
        last = tuple(c[-1] for c in cols)
        cuts = [0, *np.flatnonzero(change), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if a in cuts[1:-1] and held:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def arrow_task(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """Let a task see its batches without the empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(b for b in batches if b.num_rows)
    return run
