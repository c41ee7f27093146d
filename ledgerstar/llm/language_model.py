"""Scoring texts with a bigram model that counts every word and word pair of the training texts.

Texts are worked on in blocks.  A block asks for each of its distinct words and
pairs once and tells how often its own training texts hold it, so even the
most common pair costs one entry per block.  The askings meet by hash, are
added up, and the sums go back to where the block's texts have gone.  Nothing
that grows with the corpus is held by a single task or sent to all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.tables import binaries, bucket_of, key_groups, lists, read_table, shuffle_width, texts
from ledgerstar.llm.words import find_words, group_order, mix, slices

#: Weights of the single-word distribution against bigram counts; a text's score averages the models with each.
PRIORS = (math.inf, 10_000.0, 300.0, 10.0)
_END = np.uint64(0xD1B54A32D192ED03)
#: Distinct words that a task gathers before it sends them on.
_FLUSH = 1 << 21
_ROWS = "bucket int, home int, block long, data binary, counts binary"


class Tokens:
    """Tokens of a batch: the words of each text and one end each, with the token before."""

    def __init__(self, column: pa.Array):
        found = find_words(column, lower=True)
        self.bounds = found.bounds + np.arange(len(found.bounds))
        ends = self.bounds[1:] - 1
        self.words = np.empty(self.bounds[-1], np.uint64)
        inside = np.ones(len(self.words), bool)
        inside[ends] = False
        self.words[inside], self.words[ends] = found.hashes(), _END
        before = np.r_[_END, self.words[:-1]]
        self.pairs = mix(mix(before) + self.words)

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All words, then all pairs, as an order that puts equal ones together, and start and length of each group."""
        keys = np.concatenate([self.words, self.pairs])
        order = group_order(keys)
        return order, *lists(keys[order])


def _pack(numbers: np.ndarray) -> bytes:
    """64-bit numbers byte by byte, all first bytes first: what they have in common compresses well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(kind).ravel()


def _held_out(folds: int, fold: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _training_size(training: DataFrame, buckets: int) -> tuple[int, int]:
    """Number of tokens and of distinct tokens."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, np.zeros(0, np.uint64)

        def dealt() -> pa.RecordBatch:
            at = np.searchsorted(bucket_of(held, buckets), np.arange(buckets + 1))
            some = np.flatnonzero(np.diff(at))
            return pa.RecordBatch.from_arrays(
                [pa.array(some, pa.int32()), binaries(_pack(held[at[b]:at[b + 1]]) for b in some),
                 pa.array([total] + [0] * (len(some) - 1), pa.int64())], ["bucket", "data", "n"])

        for batch in batches:
            for part in slices(batch, "text"):
                words = Tokens(part.column("text")).words
                total += len(words)
                held = np.unique(np.concatenate([held, np.unique(words)]))
                if len(held) >= _FLUSH:
                    yield dealt()
                    total, held = 0, held[:0]
        if len(held):
            yield dealt()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = 0, [np.zeros(0, np.uint64)]
        for batch in batches:
            held += [_unpack(d, np.uint64) for d in batch.column("data").to_pylist()]
            total += sum(batch.column("n").to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array([total]), pa.array([len(np.unique(np.concatenate(held)))])], ["total", "types"])

    sizes = (texts(training).mapInArrow(emit, "bucket int, data binary, n long").repartitionById(buckets, "bucket")
             .mapInArrow(merge, "total long, types long").collect())
    return sum(r["total"] for r in sizes), sum(r["types"] for r in sizes)


def score_texts(docs: DataFrame, folds: int = 10, fold: int = 0) -> DataFrame:
    """Log10 probability of every text under a bigram model and under plain word counts.

    The model learns from documents whose ``crc32(doc_id) mod folds`` is not
    ``fold``.  ``docs`` needs ``doc_id`` (long, unique) and ``text``; further
    columns are ignored.  A null text counts as empty: its only token is its
    end.  Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` and ``score``.
    """
    buckets = shuffle_width(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull())
    total, types = _training_size(docs.where(~_held_out(folds, fold)), buckets)
    mass = total + 0.1 * (types + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every block's texts, and by bucket its distinct words and pairs with their counts in its training texts."""
        task, nth = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = Tokens(part.column("text"))
                order, starts, _ = tokens.distinct()
                learnt = np.repeat(~part.column("held_out").to_numpy(zero_copy_only=False), np.diff(tokens.bounds))
                counts = np.add.reduceat(np.tile(learnt, 2)[order].astype(np.int64), starts)
                keys = np.concatenate([tokens.words, tokens.pairs])[order[starts]]
                at = np.searchsorted(bucket_of(keys, buckets), np.arange(buckets + 1))
                some = np.flatnonzero(np.diff(at))
                home, block = (7 * task + nth) % buckets, task << 32 | nth
                nth += 1
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([home, *some], pa.int32()), pa.array([home] * (len(some) + 1), pa.int32()),
                     pa.array([block] * (len(some) + 1), pa.int64()),
                     binaries([sink.getvalue().to_pybytes(), *(_pack(keys[at[b]:at[b + 1]]) for b in some)]),
                     binaries([None, *(_pack(counts[at[b]:at[b + 1]]) for b in some)])],
                    ["bucket", "home", "block", "data", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The counts of a bucket's words and pairs over all blocks, for each block that asked; texts are passed on."""
        keys, counts, asked = [], [], []
        for batch in batches:
            own = batch.column("counts").is_null()
            if own.true_count:
                there = batch.filter(own)
                yield there.set_column(0, "bucket", pa.array([-1] * there.num_rows, pa.int32()))
            rest = batch.filter(pc.invert(own))
            keys += [_unpack(d, np.uint64) for d in rest.column("data").to_pylist()]
            counts += [_unpack(d, np.int64) for d in rest.column("counts").to_pylist()]
            asked.append(rest.select(["bucket", "home", "block"]))
        if not keys:
            return
        ends = np.cumsum([len(k) for k in keys])
        keys, counts = np.concatenate(keys), np.concatenate(counts)
        order = group_order(keys)
        starts, sizes = lists(keys[order])
        sums = np.empty(len(keys), np.int64)
        sums[order] = np.repeat(np.add.reduceat(counts[order], starts), sizes)
        answers = iter(np.split(sums, ends[:-1]))
        for rows in asked:
            if rows.num_rows:
                data = binaries(_pack(next(answers)) for _ in range(rows.num_rows))
                yield pa.RecordBatch.from_arrays([*rows.columns, data, pa.nulls(rows.num_rows, pa.binary())],
                                                 ["bucket", "home", "block", "data", "counts"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in key_groups(batches, ["block"]):
            own, *answers = rows.column("data").to_pylist()
            part = pa.ipc.open_stream(own).read_next_batch()
            tokens = Tokens(part.column("text"))
            order, _, sizes = tokens.distinct()
            counts = np.empty(len(order), np.int64)
            counts[order] = np.repeat(np.concatenate([_unpack(a, np.int64) for a in answers]), sizes)
            word, pair = np.split(counts, 2)
            # Every text's last token is its end, which also stands before the first word.
            before = np.r_[word[-1], word[:-1]]
            single, starts = (word + 0.1) / mass, tokens.bounds[:-1]
            sums = [np.add.reduceat(np.log10(single if prior == math.inf else (pair + prior * single) / (before + prior)), starts)
                    for prior in PRIORS]
            best = np.max(sums, axis=0)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(tokens.bounds)),
                 pa.array(np.add.reduceat((word > 0).astype(np.int64), starts)), pa.array(np.full(len(starts), total)),
                 pa.array(sums[0]), pa.array(best + np.log10(np.mean([10 ** (s - best) for s in sums], axis=0)))],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return (texts(docs, _held_out(folds, fold).alias("held_out")).mapInArrow(ask, _ROWS).repartitionById(buckets, "bucket")
            .mapInArrow(add_up, _ROWS).repartitionById(buckets, "home").sortWithinPartitions("block", "bucket")
            .mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
                               "score double"))


def score_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Model and base scores of all documents, a tenth of them unseen in training."""
    return score_texts(read_table(spark, folder, "documents"))
