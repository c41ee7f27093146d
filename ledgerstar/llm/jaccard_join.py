"""Exact join of documents by the Jaccard similarity of their word shingles, and the groups it forms.

Two sets as similar as asked share at least ``l`` tokens among their first
``n - required overlap + l`` tokens in any common order.  Frequent shingles
come last in that order; a document whose first tokens are still frequent
lengthens its prefix, and so needs more shared tokens before anybody compares
it in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.groups import paired_pieces, with_pieces, written
from ledgerstar.llm.tables import (
    PRINTS_SCHEMA, PrintWriter, binaries, compressed, decompressed, gather_prints, int64s, key_groups, lists, read_table, shuffle_width, texts,
)
from ledgerstar.llm.words import find_words, mix, runs, sequence_hashes, slices
from ledgerstar.operators.graph import connected_components

#: Counters of the frequency sketch: its size is the same for any corpus.
COUNTERS = 1 << 18
_SEGMENTS = 8
#: Bits of the filter of documents in groups: 8 MB for any corpus.
FILTER_BITS = 1 << 26
#: By how much of its size a set may lengthen its prefix, and how often an ordinary shingle is expected elsewhere.
EXTENSIONS = (0.0, 1 / 64, 1 / 32, 1 / 16, 1 / 8, 1 / 4)
RECURRENCE = 0.06
#: Documents of one group compared in one task; larger groups are compared part by part.
GROUP_SIZE = 1500
_HIT = np.dtype([("leader", "<i8"), ("hits", "<u4"), ("need", "<u4"), ("step", "<u2")])
_MEMBER = np.dtype([("sign", "<u8"), ("size", "<u4"), ("matches", "<u4")])


def shingles(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and their documents; a shorter text is one shingle itself."""
    starts, docs = runs(bounds, size)
    hashes = [sequence_hashes(words, starts, size)]
    owners = [docs]
    counts = np.diff(bounds)
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        hashes.append(sequence_hashes(words, bounds[:-1][short], n))
        owners.append(short)
    docs = np.concatenate(owners)
    order = np.argsort(docs, kind="stable")
    return np.concatenate(hashes)[order], docs[order]


def frequency_classes(docs: DataFrame, size: int) -> np.ndarray:
    """Magnitude of each counter of a sketch of all shingles: 0 for ordinary ones, else the bits of its excess.

    Shingles are counted by hash into a fixed number of counters, summed over
    the whole corpus.  The classes only order tokens and estimate costs; the
    join is exact under any of them.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = find_words(part.column("text"), lower=True)
                hashes, _ = shingles(found.hashes(), found.bounds, size)
                total += np.bincount((hashes & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(_SEGMENTS, dtype=np.int32)), binaries(x.tobytes() for x in np.split(total, _SEGMENTS))],
            ["segment", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[segment] = total.get(segment, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()), binaries(x.tobytes() for x in total.values())],
                                         ["segment", "counts"])

    schema = "segment int, counts binary"
    rows = texts(docs).mapInArrow(count, schema).repartitionById(_SEGMENTS, "segment").mapInArrow(add, schema).collect()
    if not rows:
        return np.zeros(COUNTERS, np.uint8)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["segment"])])
    usual = np.median(counts)
    return np.frexp(np.maximum(counts - usual - 5 * np.sqrt(usual + 1), 0))[1].clip(0).astype(np.uint8)


def token_sets(texts_: pa.Array, size: int, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens of each text in join order, and where each text's begin.

    A token is a shingle's hash under its frequency class in the top six bits,
    so that plain sorting puts rare shingles first.
    """
    found = find_words(texts_, lower=True)
    hashes, docs = shingles(found.hashes(), found.bounds, size)
    tokens = hashes >> np.uint64(6) | classes[(hashes & np.uint64(COUNTERS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(58)
    at = np.searchsorted(docs, np.arange(len(texts_) + 1))
    for a, b in zip(at, at[1:]):
        tokens[a:b].sort()
    new = np.r_[True, (tokens[1:] != tokens[:-1]) | (docs[1:] != docs[:-1])] if len(tokens) else np.zeros(0, bool)
    return tokens[new], np.searchsorted(docs[new], np.arange(len(texts_) + 1))


def prefixes(tokens: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Length of each set's prefix and how many shared tokens in it call for a comparison.

    A longer prefix costs its tokens; a shorter one lets more documents through
    that share a passage only, and each costs a comparison of whole sets.
    """
    size = np.diff(bounds)
    overlap = (percent * size + 99) // 100
    elsewhere = np.exp2((tokens >> np.uint64(58)).astype(np.float64)) - 1 + RECURRENCE
    elsewhere = np.concatenate([[0.0], np.cumsum(elsewhere)])
    matches, length, best = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64), np.full(len(size), np.inf)
    for part in EXTENSIONS:
        l = np.maximum((part * size).astype(np.int64), 1)
        end = size - overlap + l
        fits = (l <= overlap) & (size > 0)
        found = elsewhere[bounds[:-1] + np.where(fits, end, 0)] - elsewhere[bounds[:-1]]
        total = np.where(fits, end + size * found / l, np.inf)
        better = total < best
        best, matches, length = np.where(better, total, best), np.where(better, l, matches), np.where(better, end, length)
    return length, matches


def _signatures(tokens: np.ndarray, bounds: np.ndarray, salt: int) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(tokens + np.uint64(salt)))])
    return mix(sums[bounds[1:]] - sums[bounds[:-1]])


def shingle_counts(docs: DataFrame, size: int, classes) -> DataFrame:
    """``doc_id``, ``n_shingles`` and a 128-bit digest of each document's set (null when it is empty)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, bounds = token_sets(part.column("text"), size, classes.value)
                n, empty = np.diff(bounds), np.diff(bounds) == 0
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(n.astype(np.int64)),
                     *(pa.array(_signatures(tokens, bounds, s).view(np.int64), mask=empty) for s in (1, 2))],
                    ["doc_id", "n_shingles", "sign_a", "sign_b"])
    return texts(docs).mapInArrow(work, "doc_id long, n_shingles long, sign_a long, sign_b long")


def candidate_groups(docs: DataFrame, size: int, percent: int, classes) -> DataFrame:
    """``(leader, doc_id)``: documents of similar size with a prefix token in common, filed under one label.

    The label stands for the first of them and their size.  Similar sets differ
    in size by ``percent`` at most, so each set takes part in two steps of a
    ladder of sizes, and any two similar ones meet in one.  Copies with equal
    sets are represented by the one with the smallest id.
    """
    buckets = shuffle_width(docs.sparkSession)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = PrintWriter(buckets, _MEMBER)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, bounds = token_sets(part.column("text"), size, classes.value)
                length, matches = prefixes(tokens, bounds, percent)
                doc = np.repeat(np.arange(part.num_rows), length)
                at = np.arange(len(doc)) - np.repeat(np.cumsum(length) - length, length) + bounds[:-1][doc]
                member = np.empty(part.num_rows, _MEMBER)
                member["sign"], member["size"], member["matches"] = _signatures(tokens, bounds, 1), np.diff(bounds), matches
                yield from out.add(mix(tokens[at]), int64s(part, "doc_id")[doc], member[doc])
        yield from out.flush()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, members = gather_prints(batches, _MEMBER)
        _, sizes = lists(keys)
        several = np.repeat(sizes > 1, sizes)
        keys, ids, members = keys[several], ids[several], members[several]
        step = np.floor(np.log(members["size"]) / np.log(100 / percent) + 1e-9).astype(np.uint64) if percent < 100 else members["size"].astype(np.uint64)
        step = np.concatenate([step, step + np.uint64(1)])
        keys, ids, signs = mix(np.tile(keys, 2) + mix(step)), np.tile(ids, 2), np.tile(members["sign"], 2)
        order = np.lexsort((ids, signs, keys))
        keys, ids, signs, step, need = keys[order], ids[order], signs[order], step[order], np.tile(members["matches"], 2)[order]
        first = np.r_[True, (keys[1:] != keys[:-1]) | (signs[1:] != signs[:-1])] if len(keys) else np.zeros(0, bool)
        keys, ids, step, need = keys[first], ids[first], step[first], need[first].astype(np.int64)
        starts, sizes = lists(keys)
        if not len(keys) or sizes.max() < 2:
            return
        leader = mix(np.minimum.reduceat(ids, starts).view(np.uint64) + mix(step[starts])).view(np.int64)
        several = np.repeat(sizes > 1, sizes)
        leader, step, ids = np.repeat(leader, sizes)[several], step[several], ids[several]
        need = np.repeat(np.minimum.reduceat(need, starts), sizes)[several]
        order = np.lexsort((leader, ids))
        leader, step, ids, need = leader[order], step[order], ids[order], need[order]
        heads = np.flatnonzero(np.r_[True, (leader[1:] != leader[:-1]) | (ids[1:] != ids[:-1])])
        found = np.empty(len(heads), _HIT)
        found["leader"], found["step"], found["hits"] = leader[heads], step[heads], np.diff(np.r_[heads, len(ids)])
        found["need"] = np.minimum.reduceat(need, heads)
        out = PrintWriter(buckets, _HIT)
        yield from out.add(mix(ids[heads].view(np.uint64)), ids[heads], found)
        yield from out.flush()

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A similar document shares at least ``need`` tokens, so a set with fewer shared ones in all has none."""
        _, ids, found = gather_prints(batches, _HIT)
        if not len(ids):
            return
        order = np.lexsort((found["leader"], found["step"], ids))
        ids, found = ids[order], found[order]
        starts = np.flatnonzero(np.r_[True, (ids[1:] != ids[:-1]) | (found["step"][1:] != found["step"][:-1])])
        enough = np.add.reduceat(found["hits"].astype(np.int64), starts) >= np.minimum.reduceat(found["need"], starts)
        keep = np.repeat(enough, np.diff(np.r_[starts, len(ids)]))
        keep[1:] &= (ids[1:] != ids[:-1]) | (found["leader"][1:] != found["leader"][:-1])
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found["leader"][keep])), pa.array(ids[keep])], ["leader", "doc_id"])

    return (texts(docs).where(F.col("doc_id").isNotNull()).mapInArrow(emit, PRINTS_SCHEMA)
            .repartitionById(buckets, "bucket").mapInArrow(match, PRINTS_SCHEMA)
            .repartitionById(buckets, "bucket").mapInArrow(settle, "leader long, doc_id long"))


def distinct_groups(members: DataFrame) -> DataFrame:
    """``(leader, doc_id)`` without lone documents and with only one of the groups that hold the same documents.

    Groups that merely overlap stay apart: merging them would chain unrelated
    documents into ever larger groups as the corpus grows.
    """
    same = (F.count("*").alias("n"), F.min("doc_id").alias("first"), F.bit_xor(F.xxhash64("doc_id")).alias("print"))
    groups = members.groupBy("leader").agg(*same).where("n > 1")
    return members.join(groups.groupBy("n", "first", "print").agg(F.min("leader").alias("leader")).select("leader"), "leader")


def packed_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``doc_id`` and compressed ``text``, without most documents that ``members`` lacks, so that a join with it moves fewer texts.

    The filter has a fixed size and lets a few more documents through as it fills, but never drops a member.
    Documents are filtered where they are packed: a filter of its own would take a second Python worker per task.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    rows = (members.select((place + 1).alias("at")).groupBy(F.bitmap_bucket_number("at").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bits[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    known = docs.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                at = int64s(part, "at")
                part = part.filter(pa.array((known.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), binaries(compressed(x or b"") for x in part.column("text").to_pylist())], ["doc_id", "text"])

    return texts(docs, place.alias("at")).mapInArrow(pack, "doc_id long, text binary")


def _overlaps(tokens: np.ndarray, owner: np.ndarray, count: int, block: int = 4096) -> np.ndarray:
    """How many tokens every two of ``count`` sets share, at ``[smaller, larger]``; ``owner`` ascends.

    Tokens that few of the sets hold are counted pair by pair, the others as products of whole columns.
    """
    order = np.argsort(tokens, kind="stable")
    starts, sizes = lists(tokens[order])
    owner = owner[order]
    total = np.zeros((count, count), np.float32)
    few = np.repeat(sizes <= count // 8, sizes)
    end = np.repeat(starts + sizes, sizes)
    at, step = np.flatnonzero(few), 1
    while len(at := at[at + step < end[at]]):
        np.add.at(total.reshape(-1), owner[at] * count + owner[at + step], np.float32(1))
        step += 1
    many = (sizes > 1) & (sizes > count // 8)
    column = np.repeat(np.cumsum(many) - 1, sizes)[np.repeat(many, sizes)]
    owner = owner[np.repeat(many, sizes)]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, block):
        a, b = np.searchsorted(column, [at, at + block])
        found = np.zeros((count, min(block, int(column[-1]) + 1 - at)), np.float32)
        found[owner[a:b], column[a:b] - at] = 1
        total += found @ found.T
    return total


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each member's component."""
    label = np.arange(count)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _compare(size: int, percent: int, classes):
    """Links within each group, as one link from every document to the first of those it is connected with.

    The sets are made here: a text takes a fraction of the room that its
    shingles take, and it is sent once per group.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in key_groups(batches, ["leader", "first", "second"]):
            count = group.num_rows
            if count < 2:
                continue
            ids, packed = int64s(group, "doc_id"), group.column("text").to_pylist()
            order, sets = np.argsort(ids), []
            ids = ids[order]
            for at in range(0, count, 100):
                some = pa.RecordBatch.from_arrays([binaries(decompressed(packed[i]) for i in order[at:at + 100])], ["text"])
                sets += [token_sets(part.column("text"), size, classes.value) for part in slices(some, "text")]
            sizes = np.concatenate([np.diff(ends) for _, ends in sets])
            tokens, bounds = np.concatenate([found for found, _ in sets]), np.concatenate([[0], np.cumsum(sizes)])
            owner = np.repeat(np.arange(count), sizes)
            length, matches = prefixes(tokens, bounds, percent)
            front = np.arange(len(tokens)) - bounds[:-1][owner] < length[owner]
            near = np.triu(_overlaps(tokens[front], owner[front], count) >= np.minimum(matches[:, None], matches), 1)
            use = np.flatnonzero(near.any(0) | near.any(1))
            if not len(use):
                continue
            mine = np.full(count, -1)
            mine[use] = np.arange(len(use))
            inside = mine[owner] >= 0
            both = _overlaps(tokens[inside], mine[owner[inside]], len(use)).astype(np.int64)
            n = sizes[use]
            a, b = np.nonzero(near[np.ix_(use, use)] & (100 * both >= percent * (n[:, None] + n - both)))
            root = _roots(len(use), a, b)
            linked = np.flatnonzero(root != np.arange(len(use)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[use[root[linked]]]), pa.array(ids[use[linked]])], ["a", "b"])
    return work


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Connected groups of documents whose word shingles have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (long, unique) and ``text``; further columns are
    ignored.  Returns ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest id reachable over links.  Texts with fewer than ``size`` words are
    one shingle; null texts and texts without words have none and stand alone.
    """
    spark = docs.sparkSession
    classes = spark.sparkContext.broadcast(frequency_classes(docs, size))
    counts = written(shingle_counts(docs, size, classes), "shingles")
    members = written(distinct_groups(written(candidate_groups(docs, size, percent, classes), "candidates")), "groups")
    per_doc = with_pieces(members, F.lit(1), GROUP_SIZE).groupBy("doc_id").agg(
        F.collect_list(F.struct("leader", "pieces")).alias("groups"))

    placed = (packed_members(docs, members).join(per_doc.hint("shuffle_hash"), "doc_id")
              .select("doc_id", "text", F.explode("groups").alias("g")).select("doc_id", "text", "g.leader", "g.pieces")
              .select("leader", F.explode(paired_pieces()).alias("pair"), "doc_id", "text")
              .select("leader", "pair.first", "pair.second", "doc_id", "text"))
    links = written(placed.repartition(shuffle_width(spark), "leader", "first", "second")
                    .sortWithinPartitions("leader", "first", "second")
                    .mapInArrow(_compare(size, percent, classes), "a long, b long"), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_components(nodes, links)
    same = ["n_shingles", "sign_a", "sign_b"]
    firsts = counts.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("node"))
    named = firsts.join(groups, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    return counts.join(named, same, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return similar_groups(read_table(spark, folder, "documents"))
