"""Removal of word passages that an earlier document already has.

Documents are compared only where they can share a passage: every window of
words selects one short fingerprint (winnowing), equal windows select equal
ones, and documents with a fingerprint in common are filed under the first of
them.  Each such group is a shard with an FM-index of its own, against which
the group's documents are streamed to find the stretches that occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.fm_index import FmIndex, earlier_matches
from ledgerstar.llm.groups import paired_pieces, with_pieces, written
from ledgerstar.llm.tables import (
    PRINTS_SCHEMA, PrintWriter, binaries, gather_prints, int64s, lists, read_table, shuffle_width, texts,
)
from ledgerstar.llm.words import find_words, runs, sequence_hashes, slices

#: Anchors of one shard; a larger group is compared part by part.
SHARD_ANCHORS = 200_000
#: Words held by one index.
INDEX_WORDS = 500_000


def select_anchors(words: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Winnowing: fingerprint, document and first word of the smallest ``gram`` of every window."""
    starts, docs = runs(bounds, gram)
    prints = sequence_hashes(words, starts, gram)
    counts = np.maximum(np.diff(bounds) - gram + 1, 0)
    first, _ = runs(np.concatenate([[0], np.cumsum(counts)]), window - gram + 1)
    least, at = prints[first], first.copy()
    for i in range(1, window - gram + 1):
        other = prints[first + i]
        less = other < least
        np.copyto(least, other, where=less)
        np.copyto(at, first + i, where=less)
    chosen = at[np.r_[True, at[1:] != at[:-1]]] if len(at) else at
    return prints[chosen], docs[chosen], starts[chosen] - bounds[:-1][docs[chosen]]


def shared_anchors(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """``(leader, doc_id, pos)``: anchors found in several documents; ``leader`` is the first of them."""
    buckets = shuffle_width(docs.sparkSession)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = PrintWriter(buckets)
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                prints, at, pos = select_anchors(words.hashes(), words.bounds, window, gram)
                yield from out.add(prints, int64s(part, "doc_id")[at], pos)
        yield from out.flush()

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, pos = gather_prints(batches)
        starts, sizes = lists(keys)
        if not len(keys):
            return
        leader = np.minimum.reduceat(ids, starts)
        several = np.repeat(leader != np.maximum.reduceat(ids, starts), sizes)
        leader = np.repeat(leader, sizes)[several]
        rows = pa.RecordBatch.from_arrays(
            [pa.array(leader), pa.array(ids[several]), pa.array(pos[several].astype(np.int32))], ["leader", "doc_id", "pos"])
        for at in range(0, rows.num_rows, 100_000):
            yield rows.slice(at, 100_000)

    return (texts(docs).where(F.col("doc_id").isNotNull()).mapInArrow(emit, PRINTS_SCHEMA)
            .repartitionById(buckets, "bucket").mapInArrow(match, "leader long, doc_id long, pos int"))


def _regions(window: int, gram: int):
    """Cut the stretches around shared anchors out of the texts, one row per leader and stretch."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part.column("text"))
                codes, bounds = words.hashes(), words.bounds
                anchors = part.column("anchors")
                doc = np.repeat(np.arange(part.num_rows), anchors.value_lengths().to_numpy(zero_copy_only=False))
                fields = anchors.flatten()
                leader, pos, pieces = (fields.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                at = bounds[:-1][doc] + pos
                order = np.lexsort((at, leader, doc))
                doc, leader, at, pieces = doc[order], leader[order], at[order], pieces[order]
                first = np.maximum(at + gram - window, bounds[:-1][doc])
                end = np.minimum(at + window, bounds[1:][doc])
                new = np.r_[True, (doc[1:] != doc[:-1]) | (leader[1:] != leader[:-1]) | (first[1:] > end[:-1])]
                head = np.flatnonzero(new)
                tail = np.r_[head[1:], len(new)] - 1
                ids = int64s(part, "doc_id")[doc[head]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(leader[head]), pa.array(pieces[head]), pa.array(ids),
                    pa.array((first[head] - bounds[:-1][doc[head]]).astype(np.int32)),
                    binaries(codes[a:b].tobytes() for a, b in zip(first[head], end[tail]))],
                    ["leader", "pieces", "doc_id", "start", "words"])
    return work


def _match_shard(regions: list[tuple[int, int, np.ndarray]], window: int) -> pa.RecordBatch:
    """Stretches of the given regions that an earlier document among them has."""
    regions.sort(key=lambda r: r[:2])
    seen: dict[bytes, int] = {}
    out, kept = [], []
    for doc, start, words in regions:
        # A region that repeats an earlier document's word for word is wholly covered; no need to index it again.
        if seen.setdefault(words, doc) < doc:
            out.append((doc, start, start + len(words) // 8))
        else:
            kept.append((doc, start, np.frombuffer(words, np.uint64)))
    sizes = np.array([len(w) for _, _, w in kept])
    starts = np.cumsum(sizes + 1) - sizes - 1
    ids = np.array([d for d, _, _ in kept])
    if len(np.unique(ids)) > 1:
        text = np.zeros(sizes.sum() + len(kept), np.int64)
        inside = np.ones(len(text), bool)
        inside[starts + sizes] = False
        _, text[inside] = np.unique(np.concatenate([w for _, _, w in kept]), return_inverse=True)
        text[inside] += 1
        owner = np.unique(ids, return_inverse=True)[1]
        index = FmIndex(text, np.repeat(owner, sizes + 1))
        piece, a, b = earlier_matches(index, text, starts, starts + sizes, owner, window)
        shift = np.array([s for _, s, _ in kept])[piece] - starts[piece]
        out.extend(zip(ids[piece].tolist(), (a + shift).tolist(), (b + shift).tolist()))
    docs, a, b = zip(*out) if out else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(a, pa.int32()), pa.array(b, pa.int32())],
                                      ["doc_id", "start", "end"])


def _search(window: int):
    """Gather whole groups into shards of about ``INDEX_WORDS`` and match each."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in ("leader", "first", "second")))
            rows = zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "words")))
            for key, row in zip(keys, rows):
                if key != last and size >= INDEX_WORDS:
                    yield _match_shard(held, window)
                    held, size = [], 0
                last = key
                held.append(row)
                size += len(row[2]) // 8
        if held:
            yield _match_shard(held, window)
    return work


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the found words out of the texts; untouched texts stay as they are."""
    for batch in batches:
        for part in slices(batch, "text"):
            spans = part.column("spans")
            found = find_words(part.column("text"))
            counts, removed = np.diff(found.bounds), np.zeros(part.num_rows, np.int64)
            kept = part.column("text").to_pylist()
            for i in np.flatnonzero(np.asarray(spans.is_valid())):
                gone = np.zeros(counts[i] + 1, bool)
                for span in spans[i].as_py():
                    gone[span["start"]:span["end"]] = True
                removed[i] = gone.sum()
                starts = found.starts[found.bounds[i]:found.bounds[i + 1]]
                edge = np.flatnonzero(np.diff(np.r_[False, gone]))
                text, base = kept[i], int(found.starts[found.bounds[i]]) if counts[i] else 0
                lead = len(text) - len(text.lstrip(b" \t\n\v\f\r"))
                at = np.r_[starts - base + lead, len(text)]
                cuts = [0, *at[edge].tolist(), len(text)]
                kept[i] = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), binaries(kept), pa.array(counts.astype(np.int64)), pa.array(removed),
                 *([part.column("rest")] if "rest" in part.schema.names else [])],
                ["doc_id", "text", "n_words", "n_removed", *(["rest"] if "rest" in part.schema.names else [])])


def remove_repeated_passages(docs: DataFrame, window: int = 13, gram: int = 8, carry: list[str] | None = None) -> DataFrame:
    """Drop every word covered by ``window`` words in a row that a document with a smaller id also has.

    ``docs`` needs ``doc_id`` (long) and ``text``; further columns are ignored,
    but for those named in ``carry``, which come back in the struct ``rest``.
    Returns ``doc_id``, ``text`` (what is left, white space kept), ``n_words``
    and ``n_removed``, one row per document.  A null text stays null and counts
    no words; texts shorter than the window, and copies of a passage within one
    document, are left alone; rows without an id are compared with nothing.
    Repeated ids count as one document.
    """
    anchors = written(shared_anchors(docs, window, gram), "anchors")
    per_doc = with_pieces(anchors, F.lit(1), SHARD_ANCHORS).groupBy("doc_id").agg(
        F.collect_list(F.struct("leader", "pos", "pieces")).alias("anchors"))
    content = texts(docs)
    regions = (content.join(per_doc.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "anchors")
               .mapInArrow(_regions(window, gram), "leader long, pieces int, doc_id long, start int, words binary"))
    width = shuffle_width(docs.sparkSession)
    shards = regions.select("leader", F.explode(paired_pieces()).alias("pair"), "doc_id", "start", "words").select(
        "leader", "pair.first", "pair.second", "doc_id", "start", "words")
    found = (shards.repartition(width, "leader", "first", "second").sortWithinPartitions("leader", "first", "second")
             .mapInArrow(_search(window), "doc_id long, start int, end int"))
    spans = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    schema = "doc_id long, text binary, n_words long, n_removed long"
    if carry:
        content = texts(docs, F.struct(*carry).alias("rest"))
        schema += f", rest {content.schema['rest'].dataType.simpleString()}"
    return (content.join(spans.hint("shuffle_hash"), "doc_id", "left").mapInArrow(_cut, schema)
            .withColumn("text", F.col("text").cast("string")))


def repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, how many an earlier document already has, and a digest of the rest."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(words), 256).alias("kept_sha256"))
