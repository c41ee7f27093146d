"""Toxicity scores from the character n-grams of a text's words.

Every word is the mean of vectors of its character n-grams, a text the mean of
its words, and a linear softmax tells the two classes apart.  Vectors and
softmax are trained together.  A misspelt word shares most n-grams with the
word it comes from, and so its vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.tables import read_table, texts
from ledgerstar.llm.words import WordTable, find_words, mix, slices

#: Vectors of the n-gram table and their length; sizes of the n-grams.
BUCKETS = 1 << 18
DIMENSION = 8
GRAMS = (3, 4, 5)
#: Labelled texts that the model learns from, half of each class where there are enough.
TRAINING_TEXTS = 4_000
#: Texts count as toxic from this score.  Higher values lose more in recall than they gain in precision.
TOXIC_FROM = 0.3
#: Bytes of text scored at a time, and words whose scores a task remembers before it starts afresh.
SLICE_BYTES = 1 << 20
MOST_WORDS = 300_000
#: New words whose n-grams are looked up at a time; each takes about a kilobyte meanwhile.
WORDS_AT_ONCE = 8_000
#: Letters, digits and all bytes beyond ASCII make words; other signs part them.
_BREAKS = np.array([not (chr(b).isalnum() or b >= 0x80) for b in range(256)])


def word_grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Table places of every word's n-grams, begin and end marked, and how many each word has."""
    text = b"".join(b"<%b>" % w for w in words)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    first = np.cumsum(sizes) - sizes
    codes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
    places, owners = [], []
    # The whole word counts as one n-gram.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(codes + (np.arange(len(codes)) - np.repeat(first, sizes)).astype(np.uint64) * np.uint64(257)))])
    places.append(mix(sums[first + sizes] - sums[first]) if len(words) else sums[:0])
    owners.append(np.arange(len(words)))
    for n in GRAMS:
        count = np.maximum(sizes - n + 1, 0)
        owner = np.repeat(np.arange(len(words)), count)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count - first, count)
        value = np.full(len(at), n, np.uint64)
        for i in range(n):
            value = value * np.uint64(1_000_003) + codes[at + i]
        places.append(mix(value))
        owners.append(owner)
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return (np.concatenate(places)[order] % np.uint64(BUCKETS)).astype(np.int64), np.bincount(owner, minlength=len(words))


@dataclass
class Classifier:
    """A trained model, folded into one number per n-gram: its vector along the softmax direction."""

    weight: np.ndarray
    bias: float

    def words(self, words: list[bytes]) -> np.ndarray:
        """What each word adds to the log odds of a text made of it alone."""
        sums = [np.zeros(0)]
        for at in range(0, len(words), WORDS_AT_ONCE):
            places, counts = word_grams(words[at:at + WORDS_AT_ONCE])
            sums.append(np.add.reduceat(self.weight[places], np.cumsum(counts) - counts) / counts)
        return np.concatenate(sums)


def _sparse(texts_: pa.Array, table: WordTable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word number and share of the text's words, for each distinct word of each text."""
    found = find_words(texts_, lower=True, space=_BREAKS)
    word = table.number(found, found.hashes()).astype(np.int64)
    docs = found.doc_of_word()
    keys, count = np.unique(docs << 32 | word, return_counts=True)
    doc = keys >> 32
    return doc, keys & 0xFFFFFFFF, count / np.diff(found.bounds)[doc]


def train(texts_: list[bytes], toxic: np.ndarray, share: float, epochs: int = 10, rate: float = 30.0, least: int = 40,
          seed: int = 7) -> Classifier:
    """Fit n-gram vectors and softmax together, with Adagrad steps on batches of texts.

    N-grams of fewer than ``least`` texts keep a zero vector, or they would
    learn single texts by heart.  ``share`` is the part of all labelled texts
    that is toxic; the bias is moved to it from that of the given texts.  With
    two classes the softmax depends on the difference of its columns alone,
    which is what is trained.
    """
    table = WordTable(1 << 62)
    doc, word, part = _sparse(pa.array(texts_, pa.binary()), table)
    places, counts = word_grams(table.fresh)
    first = np.cumsum(counts) - counts
    in_texts = np.bincount(places, np.repeat(np.bincount(word, minlength=len(counts)), counts), BUCKETS)
    used_grams = in_texts >= min(least, max(len(texts_) // 20, 2))
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, DIMENSION)) * used_grams[:, None]
    softmax = random.normal(0, 1, DIMENSION)
    softmax *= 1.3 / np.linalg.norm(softmax)
    bias, past, past_softmax = 0.0, np.full(BUCKETS, 1e-6), np.full(DIMENSION, 1e-2)
    bounds = np.searchsorted(doc, np.arange(len(texts_) + 1))
    for _ in range(epochs):
        order = random.permutation(len(texts_))
        for batch in np.array_split(order, max(1, len(order) // 128)):
            at = np.concatenate([np.arange(bounds[d], bounds[d + 1]) for d in batch])
            if not len(at):
                continue
            row = np.repeat(np.arange(len(batch)), (bounds[1:] - bounds[:-1])[batch])
            used, local = np.unique(word[at], return_inverse=True)
            size = counts[used]
            gram = places[np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - first[used], size)]
            of_word = np.add.reduceat(vectors[gram], np.cumsum(size) - size, axis=0) / size[:, None]
            mean = np.stack([np.bincount(row, part[at] * of_word[local, i], len(batch)) for i in range(DIMENSION)], 1)
            error = 1 / (1 + np.exp(-np.clip(mean @ softmax + bias, -30, 30))) - toxic[batch]
            pull = np.repeat(np.bincount(local, part[at] * error[row], len(used)) / size, size)
            slope = np.bincount(gram, pull, BUCKETS) * used_grams
            moved = np.flatnonzero(slope)
            past[moved] += slope[moved] ** 2
            vectors[moved] -= (rate * slope[moved] / np.sqrt(past[moved]))[:, None] * softmax
            turn = mean.T @ error
            past_softmax += turn ** 2
            softmax -= 0.05 * turn / np.sqrt(past_softmax)
            bias -= 0.02 * error.mean()
    given, share = np.clip([toxic.mean(), share], 1e-3, 1 - 1e-3)
    shift = np.log(share / (1 - share)) - np.log(given / (1 - given))
    return Classifier((vectors @ softmax).astype(np.float32), float(bias + shift))


def _constant(share: float) -> Classifier:
    """A model that gives every text the same score."""
    return Classifier(np.zeros(BUCKETS, np.float32), float(np.log(max(share, 1e-3) / max(1 - share, 1e-3))))


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Classifier:
    """Train on at most ``most`` labelled texts, chosen by a hash of their id, half toxic if there are so many.

    Without labels of both classes, or without labelled texts, every text gets the share of toxic labels as its score.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic").distinct()
    totals = dict(known.groupBy("toxic").count().collect())
    share = totals.get(1, 0) / max(sum(totals.values()), 1)
    if len(totals) < 2:
        return _constant(share)
    some = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2) for c in (0, 1)]
    # At most ``most`` ids: small beside any corpus.
    chosen = F.broadcast(some[0].union(some[1]))
    rows = sorted(texts(docs).join(chosen, "doc_id").collect())
    if not rows:
        return _constant(share)
    return train([bytes(r["text"] or b"") for r in rows], np.array([r["toxic"] for r in rows]), share)


class _Scorer:
    """Scores batches of texts, remembering what each word adds."""

    def __init__(self, model: Classifier):
        self.model, self.table, self.values = model, WordTable(MOST_WORDS), np.zeros(0)

    def __call__(self, column: pa.Array) -> np.ndarray:
        if self.table.full:
            self.table, self.values = WordTable(MOST_WORDS), np.zeros(0)
        found = find_words(column, lower=True, space=_BREAKS)
        word = self.table.number(found, found.hashes())
        self.values = np.concatenate([self.values, self.model.words(self.table.fresh)])
        self.table.fresh = []
        total = np.bincount(found.doc_of_word(), self.values[word], len(column))
        odds = total / np.maximum(np.diff(found.bounds), 1) + self.model.bias
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def score(docs: DataFrame, model: Classifier) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the text is toxic; null and empty texts get that of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scorer(part.column("text")))], ["doc_id", "score"])

    return texts(docs).mapInArrow(work, "doc_id long, score double")


def keep_clean(docs: DataFrame, model: Classifier, threshold: float = TOXIC_FROM) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                yield part.filter(pa.array(scorer(part.column("text")) < threshold))

    return docs.mapInArrow(work, docs.schema)


def unseen(folds: int = 4, fold: int = 2):
    """Documents kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def toxicity_job(spark: SparkSession, folder: str, threshold: float = TOXIC_FROM) -> DataFrame:
    """Toxicity of all documents, a quarter of them unseen in training."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return score(docs, fit(docs, labels.where(~unseen()))).select(
        "doc_id", unseen().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
