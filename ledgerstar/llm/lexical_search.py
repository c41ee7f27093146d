"""The documents that share most with each of many short items, by weighted terms.

Documents are first cut down to the terms that items use.  Those with the same
terms, counts and length factor then score alike whatever the item: they make
one class, which is scored once and lists its documents by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.groups import written
from ledgerstar.llm.tables import binaries, int64s, read_table, shuffle_width, texts
from ledgerstar.llm.words import find_words, slices

#: Items ranked in one pass over the documents, and distinct terms after which a pass takes no further item.
PASS_ITEMS = 1024
PASS_TERMS = 200_000
SLICE_BYTES = 2 << 20
_CLASSES, _SUMS = 2048, 1 << 21
#: Terms are runs of ASCII letters, ASCII digits and all bytes beyond ASCII.
_BREAKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
RESULT = "item_id long, rank int, doc_id long, score long"


def _item_terms(items: DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Each item's id and distinct terms, as hashes, in order of the ids."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_words(batch.column("text"), lower=True, space=_BREAKS)
            codes = found.hashes()
            terms = binaries(np.unique(codes[a:b]).tobytes() for a, b in zip(found.bounds, found.bounds[1:]))
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), terms], ["item_id", "terms"])

    content = items.where("item_id is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    last, terms = None, []
    # Row by row: the driver holds the items of one pass at most.
    for row in content.mapInArrow(work, "item_id long, terms binary").orderBy("item_id").toLocalIterator():
        if terms and row["item_id"] != last:
            yield last, np.unique(np.concatenate(terms))
            terms = []
        last = row["item_id"]
        terms.append(np.frombuffer(row["terms"], np.uint64))
    if terms:
        yield last, np.unique(np.concatenate(terms))


def _passes(items: DataFrame) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Items in portions of bounded size: their ids and terms."""
    ids, terms, size = [], [], 0
    for item, found in _item_terms(items):
        if not len(found):
            continue
        if ids and (len(ids) == PASS_ITEMS or size + len(found) > PASS_TERMS):
            yield np.array(ids), terms
            ids, terms, size = [], [], 0
        ids.append(item)
        terms.append(found)
        size += len(found)
    if ids:
        yield np.array(ids), terms


def _bags(docs: DataFrame, vocabulary) -> DataFrame:
    """``doc_id``, ``size`` (terms with repeats) and ``bag``: numbers and counts of the terms that are in the vocabulary."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = find_words(part.column("text"), lower=True, space=_BREAKS)
                codes = found.hashes()
                number = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                mine = known[number] == codes
                keys, counts = np.unique(found.doc_of_word()[mine] << 32 | number[mine], return_counts=True)
                pairs = np.stack([keys & 0xFFFFFFFF, counts], 1).astype(np.uint32)
                ends = np.searchsorted(keys, np.arange(part.num_rows + 1) << 32) * 8
                bags = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(pairs)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(np.diff(found.bounds)), bags], ["doc_id", "size", "bag"])

    return texts(docs).mapInArrow(work, "doc_id long, size long, bag binary")


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        terms = np.frombuffer(b"".join(batch.column("bag").to_pylist()), np.uint32)[::2]
        found = np.bincount(terms, minlength=len(total))
        found[:len(total)] += total
        total = found
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])


def _classes(bags: DataFrame, documents: int, terms: int, best: int) -> DataFrame:
    """Documents of equal bag and length factor ``m`` together, with the ``best`` smallest ids that a task has of them.

    A result lists no more documents of one class than that.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            factor = 10 + 90 * int64s(batch, "size") * documents // terms
            members: dict[tuple[int, bytes], list[int]] = {}
            for key, doc in zip(zip(factor.tolist(), batch.column("bag").to_pylist()), batch.column("doc_id").to_pylist()):
                members.setdefault(key, []).append(doc)
            ids = binaries(np.array(sorted(set(m))[:best], np.int64).tobytes() for m in members.values())
            yield pa.RecordBatch.from_arrays([pa.array([m for m, _ in members], pa.int64()), binaries(b for _, b in members), ids], ["m", "bag", "docs"])

    some = bags.where("doc_id is not null and length(bag) > 0")
    return some.mapInArrow(work, "m long, bag binary, docs binary").withColumn("code", F.xxhash64("m", "bag"))


class _Ranking:
    """The best documents of every item among the classes scored so far."""

    def __init__(self, items: int, weight: np.ndarray, listed: np.ndarray, first: np.ndarray, best: int):
        self.items, self.weight, self.listed, self.first, self.best = items, weight, listed, first, best
        self.top = np.zeros((0, 3), np.int64)
        self.least = np.ones(items, np.int64)

    def add(self, classes: dict[tuple[int, bytes], list[bytes]]) -> None:
        """Score each class once for all items that share a term with it."""
        pairs = [np.frombuffer(bag, np.uint32).reshape(-1, 2) for _, bag in classes]
        rows = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
        term, count = np.concatenate(pairs).astype(np.int64).T
        factor = np.array([m for m, _ in classes], np.int64)[rows]
        gain = self.weight[term] * (1_000_000_000 * count // (1000 * count + 8 * factor))
        users = self.first[term + 1] - self.first[term]
        sums, total = np.zeros(len(pairs) * self.items), np.cumsum(users)
        at = 0
        while at < len(term):
            to = max(int(np.searchsorted(total, (total[at - 1] if at else 0) + _SUMS)), at + 1)
            some = users[at:to]
            item = self.listed[np.arange(some.sum()) + np.repeat(self.first[term[at:to]] - np.cumsum(some) + some, some)]
            # Sums stay far below 2^53, so they are exact.
            sums += np.bincount(np.repeat(rows[at:to] * self.items, some) + item, np.repeat(gain[at:to], some), len(sums))
            at = to
        sums = sums.astype(np.int64).reshape(-1, self.items)
        row, item = np.nonzero(sums >= self.least)
        if not len(row):
            return
        docs = [np.unique(np.frombuffer(b"".join(m), np.int64))[:self.best] for m in classes.values()]
        sizes = np.array([len(d) for d in docs])
        start = np.cumsum(sizes) - sizes
        size = sizes[row]
        doc = np.concatenate(docs)[np.arange(size.sum()) + np.repeat(start[row] - np.cumsum(size) + size, size)]
        rows = np.concatenate([self.top, np.stack([np.repeat(item, size), np.repeat(sums[row, item], size), doc], 1)])
        rows = rows[np.lexsort([rows[:, 2], -rows[:, 1], rows[:, 0]])]
        place = np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0])
        self.top = rows[place < self.best]
        full = rows[place == self.best - 1]
        self.least[full[:, 0]] = full[:, 1]


def rank_documents(docs: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` highest-scoring documents of every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  The score is the sum, over the terms
    that both have, of a weight for rarity times a share that grows with the
    term's count and falls with the document's length.  Equal scores rank by
    ``doc_id``; a score of 0 is not listed.

    Null and empty texts share no terms.  Rows without an id count in the
    statistics but are not listed.  An item given in several rows has the terms
    of all; a document given in several equal rows is listed once.  Without
    documents or items the result is empty.
    """
    spark = docs.sparkSession
    found = []
    for ids, terms in _passes(items):
        vocabulary, number = np.unique(np.concatenate(terms), return_inverse=True)
        bags = written(_bags(docs, spark.sparkContext.broadcast(vocabulary)), "bags")
        totals = bags.where("size > 0").agg(F.count("*").alias("documents"), F.sum("size").alias("terms")).first()
        if not totals["documents"]:
            break
        # One row per term of the vocabulary, whose size is bounded by the pass.
        holders = np.zeros(len(vocabulary), np.int64)
        counted = bags.select("bag").mapInArrow(_holders, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        for row in counted.collect():
            holders[row["term"]] = row["n"]
        weight = np.array([math.floor(1000 * math.log((2 * totals["documents"] + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
        order = np.argsort(number, kind="stable")
        listed = np.repeat(np.arange(len(ids)), [len(t) for t in terms])[order]
        first = np.searchsorted(number[order], np.arange(len(vocabulary) + 1))
        shared = spark.sparkContext.broadcast((ids, weight, listed, first))
        classes = _classes(bags, totals["documents"], totals["terms"], best)
        dealt = classes.repartition(shuffle_width(spark), "code").sortWithinPartitions("code")
        found.append(written(dealt.mapInArrow(_rank_task(shared, best), "item_id long, doc_id long, score long"), "ranked"))
    if not found:
        return spark.createDataFrame([], RESULT)
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def _rank_task(shared, best: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, weight, listed, first = shared.value
        ranking = _Ranking(len(ids), weight, listed, first, best)
        most = max(1, min(_CLASSES, _SUMS // len(ids)))
        classes: dict[tuple[int, bytes], list[bytes]] = {}
        last = None
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("code", "m", "bag", "docs")))
            for code, m, bag, docs in rows:
                # Rows of equal code come together; the bags tell whether they are one class.
                if len(classes) >= most and code != last:
                    ranking.add(classes)
                    classes = {}
                classes.setdefault((m, bag), []).append(docs)
                last = code
        if classes:
            ranking.add(classes)
        top = ranking.top
        yield pa.RecordBatch.from_arrays([pa.array(ids[top[:, 0]]), pa.array(top[:, 2]), pa.array(top[:, 1])], ["item_id", "doc_id", "score"])
    return work


def ranked_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
